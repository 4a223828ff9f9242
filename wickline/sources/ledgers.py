"""Reader for stored trade ledgers with varying schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.sources.tables import SchemaError, read_validated_parquet

# Fallback key column and its constant value, for ledgers with neither `run_id` nor `symbol`.
WHOLE_KEY, WHOLE_LEDGER = "series", "all"

# Sort tie-breakers. Identical rows are separate trades, distinguished by file and row index.
ROW_POSITION_COLUMNS = ("_booked", "_file", "_row")

_KEY_COLUMNS = ("run_id", "symbol")
_ORDER_COLUMNS = ("entry_time", "trade_id")
_OPTIONAL_COLUMNS = (
    "exit_time",
    "entry_price",
    "exit_price",
    "result",
    "leverage",
    "equity",
    "drawdown",
)


def read_ledger(spark: SparkSession, path: str) -> tuple[DataFrame, str, list[str]]:
    """Read a ledger and return its rows, series key column and sort columns.

    Requires `pnl` and either `entry_time` or `trade_id`. The key is `run_id` if present, then
    `symbol`, and otherwise a constant. Trades with the same time and id are ordered by `pnl`.
    """
    stored_df = read_validated_parquet(
        spark,
        path,
        {"pnl": "double"},
        (*_KEY_COLUMNS, *_ORDER_COLUMNS, *_OPTIONAL_COLUMNS),
    )
    order_columns = [name for name in _ORDER_COLUMNS if name in stored_df.columns]
    if not order_columns:
        raise SchemaError(
            f"{path}: a ledger needs {' or '.join(_ORDER_COLUMNS)} to order its trades"
        )
    tie_breakers = (
        F.col("pnl"),
        F.xxhash64("_metadata.file_path"),
        F.col("_metadata.row_index"),
    )
    ledger_df = stored_df.withColumns(
        dict(zip(ROW_POSITION_COLUMNS, tie_breakers, strict=True))
    )
    key_column = next(
        (name for name in _KEY_COLUMNS if name in stored_df.columns), WHOLE_KEY
    )
    if key_column == WHOLE_KEY:
        ledger_df = ledger_df.withColumn(WHOLE_KEY, F.lit(WHOLE_LEDGER))
    return ledger_df, key_column, [*order_columns, *ROW_POSITION_COLUMNS]
