"""Small synthetic market dataset covering the edge cases that the table schemas allow."""

import json
import math
import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wickline.functions.clock import DAY, MINUTE
from wickline.schemas import BAR_VALUES, TABLE_SCHEMAS

SECOND = 1_000_000
INVALID_NUMBERS = (None, math.nan, math.inf, -math.inf, -1.0)

_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_BAR = pa.struct(
    [("ts", _TYPES["timestamp"]), *((name, pa.float64()) for name in BAR_VALUES)]
)


def micros(*parts: int) -> int:
    return int(datetime(*parts, tzinfo=UTC).timestamp()) * SECOND


START = micros(2024, 2, 28, 20)


def to_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow input table from tuples in schema order, with timestamps in microseconds."""
    dtypes = TABLE_SCHEMAS[table_name].items()
    schema = pa.schema(
        [(column, _TYPES.get(dtype, pa.list_(_BAR))) for column, dtype in dtypes]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def append_table_file(input_dir: Path, table_name: str, rows: list[tuple]) -> str:
    """Append rows to a table as a new Parquet file and return the input directory."""
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    temp_path = table_dir / ".landing"
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    pq.write_table(to_arrow_table(table_name, rows), temp_path)
    temp_path.rename(part_path)
    return str(input_dir)


def minute_timestamps(count: int, start: int = START) -> list[int]:
    return [start + i * MINUTE for i in range(count)]


def random_walk_candles(
    symbol: str, timestamps: list[int], price: float = 20_000.0
) -> list[tuple]:
    """Generate valid candles with autocorrelated returns and low- and high-volatility regimes."""
    rng = random.Random(symbol)
    bar_return = 0.0
    rows = []
    for i, ts in enumerate(timestamps):
        volatility = 0.0012 if i % 90 > 65 else 0.0003
        bar_return = 0.6 * bar_return + rng.gauss(0, volatility)
        open_price = price
        price = float(f"{price * (1 + bar_return):.6g}")
        high = max(open_price, price) * (1 + rng.random() * volatility)
        low = min(open_price, price) * (1 - rng.random() * volatility)
        rows.append(
            (symbol, ts, open_price, high, low, price, round(rng.expovariate(0.1), 3))
        )
    return rows


def _maybe_corrupt_row(rng: random.Random, row: tuple, probability: float) -> tuple:
    """With the given probability, set one of the last five values to an invalid number or zero."""
    if rng.random() > probability:
        return row
    index = len(row) - rng.randint(1, min(len(row), 5))
    return (*row[:index], rng.choice((*INVALID_NUMBERS, 0.0)), *row[index + 1 :])


def _with_duplicates(
    rng: random.Random, rows: list[tuple], of_first: int = 0
) -> list[tuple]:
    all_rows = rows + rng.sample(rows, len(rows) // 20) + rows[:1] * of_first
    return rng.sample(all_rows, len(all_rows))


def _make_histories(rng: random.Random) -> dict[str, list[tuple]]:
    times_with_gaps = [
        ts
        for ts in minute_timestamps(700) + minute_timestamps(700, START + 90 * DAY)
        if rng.random() > 0.04
    ]
    main_bars = random_walk_candles("AB/Q", times_with_gaps)
    main_bars[300:330] = [
        (*row[:2], *[main_bars[299][5]] * 4, 0.0) for row in main_bars[300:330]
    ]
    main_bars[500:525] = [(*row[:6], 7.1) for row in main_bars[500:525]]
    main_bars[800] = (*main_bars[800][:5], 50 * main_bars[800][5], 1.0)
    leap_day = micros(2400, 2, 29, 11, 30)
    six_months_later = micros(2400, 8, 31, 11, 1)
    histories = [
        main_bars,
        random_walk_candles("ab/Q", [START + i * 700_001 for i in range(400)]),
        random_walk_candles(
            " AB/Q ", [START + i * i * 97 * MINUTE for i in range(260)]
        ),
        random_walk_candles("", minute_timestamps(260, -130 * MINUTE), price=0.5),
        random_walk_candles(
            'a,"b"\\',
            minute_timestamps(60, leap_day) + minute_timestamps(60, six_months_later),
        ),
        random_walk_candles(
            "two\r\nlines",
            [ts + rng.randrange(MINUTE) for ts in minute_timestamps(240)[::2]],
        ),
        random_walk_candles("\u00e9", minute_timestamps(20)),
        random_walk_candles("e\u0301", minute_timestamps(19)),
        random_walk_candles("\U0001f56f", [-DAY]),
        random_walk_candles("\uff21", [-DAY]),
        [("broken", START, 1.0, 1.0, None, 1.0, 1.0)],
    ]
    return {rows[0][0]: rows for rows in histories}


def _make_pages(rng: random.Random, histories: dict[str, list[tuple]]) -> list[tuple]:
    def to_entries(rows: list[tuple]) -> list[list]:
        return [[row[1] // 1000, *row[2:]] for row in rows]

    last_ts = histories["AB/Q"][-1][1]
    valid_bar = f"[{START // 1000}, 1, 2, 1, 2, 0]"
    edge_entries = [
        [],
        [60_000, 1, 2],
        [60_000, 1, 1, 1, 1, 1, 1],
        [60_001, 1, 1, 1, 1, 1],
    ]
    edge_timestamps = (None, -60_000, 0, 60_000.5, 6e25, 253402300800000)
    edge_entries += [[epoch_ms, 1, 1, 1, 1, 1] for epoch_ms in edge_timestamps]
    edge_entries += [
        [120_000, 1, None, 1, 1, 1],
        [120_000, 0, 1, 1, 1, 1],
        [120_000, 3, 3, 3, 3, 3],
    ]
    responses = [
        (
            "AB/Q",
            json.dumps(
                to_entries(random_walk_candles("refetched", minute_timestamps(400)))
            ),
        ),
        (
            "AB/Q",
            json.dumps(
                to_entries(
                    random_walk_candles(
                        "top-up", minute_timestamps(40, last_ts - 5 * MINUTE)
                    )
                ),
                indent=1,
            ),
        ),
        (
            "AB/Q",
            json.dumps(
                to_entries(
                    random_walk_candles(
                        "overlap", minute_timestamps(40, last_ts + 20 * MINUTE)
                    )
                )[::-1]
            ),
        ),
        (
            "ab/Q",
            json.dumps(
                to_entries(random_walk_candles("on the grid", minute_timestamps(12)))
            ),
        ),
        (
            "e\u0301",
            json.dumps(to_entries(random_walk_candles("short", minute_timestamps(25)))),
        ),
        (
            "broken",
            json.dumps(
                to_entries(
                    random_walk_candles("one", minute_timestamps(2))
                    + random_walk_candles("other", minute_timestamps(2))
                )
            ),
        ),
        (
            "new",
            json.dumps(
                to_entries(
                    random_walk_candles("new", minute_timestamps(30, START + DAY))
                )
                + edge_entries
            ),
        ),
        ("new", f" [ [1.8E5,1,1,1,1e999,1] ,\t[2.4e+5,1,1,1,1,-0],{valid_bar}]\n"),
    ]
    # Synthetic malformed responses, none of which should produce a bar.
    malformed = [
        None,
        "",
        "[]",
        "null",
        '{"error": "busy"}',
        "<p>busy</p>",
        valid_bar,
        f"[{valid_bar}",
    ]
    malformed += [
        f"[{valid_bar}] x",
        f"[{valid_bar}, null]",
        f"[{valid_bar},]",
        f"[{valid_bar}, 1]",
        f"[[{valid_bar}]]",
    ]
    malformed += [
        f"[{valid_bar}, [{token}]]" for token in ('"1"', "NaN", "true", "01", "1.")
    ]
    responses += [("unread", payload) for payload in malformed]
    ids = rng.sample(range(1000), len(responses))
    return [
        (page_id, symbol, 0, START + rng.randint(0, 1), payload)
        for page_id, (symbol, payload) in zip(ids, responses, strict=True)
    ]


def _make_feed(rng: random.Random, histories: dict[str, list[tuple]]) -> list[tuple]:
    messages = []
    for rows in [
        *histories.values(),
        random_walk_candles("unlisted", minute_timestamps(30)),
    ]:
        for row in rows[-420:]:
            for copy_index in range(rng.choice((0, 1, 1, 1, 1, 1, 1, 2, 3))):
                delay = rng.randint(2, 200) * MINUTE if rng.random() < 0.08 else 0
                bar = (*row[:6], row[6] + copy_index * rng.randint(0, 1))
                received_at = row[1] - row[1] % SECOND + MINUTE + delay
                messages.append((*_maybe_corrupt_row(rng, bar, 0.02), received_at))
    ids = rng.sample(range(10 * len(messages)), len(messages))
    return [(msg_id, *message) for msg_id, message in zip(ids, messages, strict=True)]


def _make_polls(rng: random.Random, histories: dict[str, list[tuple]]) -> list[tuple]:
    bars = [row[1:] for row in histories["AB/Q"]]
    end_indices = (19, 20, 21, 200, 200, 310, 524, 700, 701, 705, 900)
    payloads = [
        [_maybe_corrupt_row(rng, bar, 0.02) for bar in bars[:end][-260:]]
        for end in end_indices
    ]
    payloads += [None, [], [None], bars[:20], bars[:50][::-1], bars[:30] * 2]
    payloads += [
        [*bars[:40], entry]
        for entry in (None, (None, *bars[40][1:]), (*bars[40][:5], -1.0))
    ]
    payloads += [[None, *bars[:30], (None, *bars[40][1:]), *bars[30:40]]]
    responses = [("AB/Q", entries) for entries in payloads] + [("down", None)]
    responses += [
        (symbol, [row[1:] for row in rows])
        for symbol, rows in list(histories.items())[1:]
    ]
    return [
        (
            poll_id,
            symbol,
            START + poll_id * 11 * MINUTE,
            entries,
            None if entries else "timed out",
        )
        for poll_id, (symbol, entries) in enumerate(responses)
    ]


def _random_probability(rng: random.Random) -> float | None:
    if rng.random() < 0.2:
        return rng.choice(
            (*INVALID_NUMBERS, 1.5, 0.0, 0.07, 0.29, 0.5, 0.55, 0.65, 0.7, 0.75, 1.0)
        )
    return round(rng.random() ** 0.5, 3)


def _runs(rng: random.Random, symbols: list[str]) -> list[tuple]:
    def sample_option(*choices: float) -> float | None:
        return rng.choice(
            (*INVALID_NUMBERS, 0.0) if rng.random() < 0.12 else (None, *choices)
        )

    return [
        (
            run_id,
            "AB/Q" if run_id % 3 else rng.choice([*symbols, "unlisted"]),
            rng.choice(("No Leverage", "With Leverage", "With Leverage", "other")),
            sample_option(0.001, 0.0023, 0.01, -2.5),
            sample_option(0.2, 0.65, 0.9, 1.0),
            sample_option(2.5, 10.0, 2000.0),
            sample_option(250.0),
            sample_option(0.25, 0.5, 1.0, 1.0, 2.0),
            START + rng.randint(0, 2),
            None,
        )
        for run_id in range(120)
    ]


def _trades(rng: random.Random) -> list[tuple]:
    entry_times_by_run = {
        run_id: minute_timestamps(rng.randint(1, 25), -5 * MINUTE)
        for run_id in range(0, 60)
    }
    entry_times_by_run[1] = [START + rng.randrange(1500) * MINUTE for _ in range(500)]
    entry_times_by_run[2] = [START + rng.randint(0, 1) * MINUTE for _ in range(400)]
    entry_times_by_run[999] = minute_timestamps(300)
    trades = []
    for run_id, entry_times in entry_times_by_run.items():
        price = 0.8 if run_id % 7 == 3 else 5000.0
        shock_probability = (
            0.0 if run_id in (2, 999) or run_id % 4 == 0 else 2 / len(entry_times)
        )
        leverages = rng.sample(
            (None, math.nan, 3.0, 2.5, 0.125, 2e7, 10.0), rng.randint(1, 3)
        )
        for entry_time in entry_times:
            price_return = rng.gauss(0.001, 0.004)
            hold_minutes = rng.choice((-1, 0, 1, 2, 3, 5, 5, 5, 5, 120))
            pnl = rng.choice((price_return, price_return, price_return, 0.0))
            if rng.random() < shock_probability:
                price_return = rng.choice((-0.995, -0.2, 3.0))
                pnl = rng.choice((-1.0, -1.5, -3.0, 2.0))
            *prices, pnl = _maybe_corrupt_row(
                rng, (price, price * (1 + price_return), pnl), 0.06
            )
            result = rng.choice(("tp", "sl", "timeout", "TP"))
            exit_time = entry_time + (5 if run_id == 999 else hold_minutes) * MINUTE
            trades.append(
                (
                    run_id,
                    entry_time,
                    exit_time,
                    *prices,
                    result,
                    pnl,
                    rng.choice(leverages),
                )
            )
    ids = rng.sample(range(-len(trades), len(trades)), len(trades))
    return [(trade_id, *trade) for trade_id, trade in zip(ids, trades, strict=True)]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate all eight input tables, including out-of-order and duplicate rows."""
    rng = random.Random(seed)
    histories = _make_histories(rng)
    bars = [row for rows in histories.values() for row in rows]
    offsets = (0, 1, 5 * MINUTE - 1, 5 * MINUTE, -1, 30 * SECOND)
    signals = [
        (
            symbol,
            ts + rng.choice(offsets),
            rng.choice((*INVALID_NUMBERS, price)),
            _random_probability(rng),
        )
        for symbol, ts, price, *_ in rng.sample(bars, 900)
    ]
    score_keys = [row[:2] for row in bars if rng.random() < 0.9] + [
        ("AB/Q", 1),
        ("unlisted", START),
    ]
    return {
        "candles": _with_duplicates(
            rng, [_maybe_corrupt_row(rng, row, 0.01) for row in bars], of_first=400
        ),
        "candle_pages": _with_duplicates(rng, _make_pages(rng, histories), of_first=1),
        "candle_feed": _with_duplicates(rng, _make_feed(rng, histories), of_first=200),
        "candle_polls": _with_duplicates(rng, _make_polls(rng, histories)[::-1]),
        "model_scores": _with_duplicates(
            rng, [(*key, _random_probability(rng)) for key in score_keys]
        ),
        "logged_signals": _with_duplicates(rng, signals),
        "backtest_runs": _runs(rng, list(histories)),
        "trade_log": _with_duplicates(rng, _trades(rng), of_first=200),
    }
