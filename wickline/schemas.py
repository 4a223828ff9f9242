"""Schemas of the input tables and of the intermediate tables shared between jobs."""

PRICES = ("open", "high", "low", "close")
BAR_VALUES = (*PRICES, "volume")
BAR_KEY = ("symbol", "ts")
BAR_COLUMNS = (*BAR_KEY, *BAR_VALUES)

# Sort key that orders feed messages by arrival.
ARRIVAL_ORDER = ("received_at", "msg_id")

# Classifier input columns, in feature vector order.
FEATURES = (
    "log_ret_1",
    "log_ret_3",
    "log_ret_5",
    "candle_body",
    "candle_range",
    "rsi_5",
    "rsi_9",
    "rsi_14",
    "ema9_dist",
    "ema21_dist",
    "atr_7",
    "atr_14",
    "ret_std_5",
    "ret_std_15",
    "vol_zscore",
    "vol_spike",
)
FEATURE_TYPES = {**dict.fromkeys(FEATURES, "double"), "vol_spike": "int"}

FEATURE_SCHEMA = {"symbol": "string", "ts": "timestamp", **FEATURE_TYPES}
LABEL_SCHEMA = {"symbol": "string", "ts": "timestamp", "label": "int"}
LABELED_SCHEMA = {**FEATURE_SCHEMA, "label": "int"}
SPLIT_SCHEMA = {**LABELED_SCHEMA, "split": "string"}

_BAR_SCHEMA = {"ts": "timestamp", **dict.fromkeys(BAR_VALUES, "double")}
_BAR_ARRAY_TYPE = f"array<struct<{','.join(f'{name}:{dtype}' for name, dtype in _BAR_SCHEMA.items())}>>"

TABLE_SCHEMAS = {
    "candles": {"symbol": "string", **_BAR_SCHEMA},
    "candle_pages": {
        "page_id": "bigint",
        "symbol": "string",
        "since_ms": "bigint",
        "fetched_at": "timestamp",
        "payload": "string",
    },
    "candle_feed": {
        "msg_id": "bigint",
        "symbol": "string",
        **_BAR_SCHEMA,
        "received_at": "timestamp",
    },
    "candle_polls": {
        "poll_id": "bigint",
        "symbol": "string",
        "polled_at": "timestamp",
        "bars": _BAR_ARRAY_TYPE,
        "error_text": "string",
    },
    "model_scores": {"symbol": "string", "ts": "timestamp", "prob": "double"},
    "logged_signals": {
        "symbol": "string",
        "logged_at": "timestamp",
        "price": "double",
        "probability": "double",
    },
    "backtest_runs": {
        "run_id": "bigint",
        "symbol": "string",
        "mode": "string",
        "take_profit": "double",
        "threshold": "double",
        "leverage": "double",
        "initial_capital": "double",
        "capital_fraction": "double",
        "written_at": "timestamp",
        "note": "string",
    },
    "trade_log": {
        "trade_id": "bigint",
        "run_id": "bigint",
        "entry_time": "timestamp",
        "exit_time": "timestamp",
        "entry_price": "double",
        "exit_price": "double",
        "result": "string",
        "pnl": "double",
        "leverage": "double",
    },
}


def to_ddl(schema: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
