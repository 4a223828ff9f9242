"""What happens after a bar: which barrier is touched first, and how a trade would end.

The look-ahead counts bars, so it spans gaps in time and includes bars without features.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickline.functions import barriers
from wickline.functions.barriers import (
    STOP_LOSS,
    TAKE_PROFIT,
    UNDECIDED,
    lead_values,
    is_decided,
)
from wickline.operators.batches import BatchStep
from wickline.operators.series import Rolling
from wickline.operators.summaries import aggregate_summary_rows
from wickline.operators.vectorized import build_lookahead_step
from wickline.schemas import BAR_KEY
from wickline.settings import Strategy

_LOOKAHEAD_COLUMNS = ("ts", "high", "low", "close")
_TRADE_TYPES = {
    "exit_time": "timestamp",
    "exit_price": "double",
    "result": "string",
    "bars_held": "int",
    "both_touched": "boolean",
}


def with_barrier_outlook(strategy: Strategy) -> Rolling:
    """Add the columns of `barriers.outlook`, from which any take-profit's outcome follows."""

    def step(rows: DataFrame, window: WindowSpec) -> DataFrame:
        return rows.withColumns(barriers.lookahead_columns(window, strategy))

    return Rolling(step, after=strategy.max_hold)


def first_touches(strategy: Strategy) -> Rolling:
    """Add `label`: 1 if the take-profit comes first, 0 if the stop-loss does, -1 if neither."""

    def step(rows: DataFrame, window: WindowSpec) -> DataFrame:
        label = barriers.lookahead_label(strategy.take_profit).alias("label")
        return rows.withColumns(barriers.lookahead_columns(window, strategy)).select(
            *rows.columns, label
        )

    return Rolling(
        step,
        after=strategy.max_hold,
        batched=_outcome_batch_step(strategy, {"label": "int"}),
    )


def following_bars(count: int) -> Rolling:
    """Add `following`: up to `count` next bars, each with `ts`, `high`, `low` and `close`."""

    def step(rows: DataFrame, window: WindowSpec) -> DataFrame:
        later = lead_values(F.struct(*_LOOKAHEAD_COLUMNS), window, count)
        return rows.withColumn("following", F.array_compact(F.array(*later)))

    return Rolling(step, after=count)


def trade_exits(strategy: Strategy) -> Rolling:
    """Add the columns of `trade_outcomes`, and keep only the bars that have a later bar."""
    return replace(
        trade_outcomes(strategy), finish=lambda rows: rows.where("bars_held > 0")
    )


def trade_outcomes(strategy: Strategy) -> Rolling:
    """Add the trade opened at each bar.

    A trade has `exit_time`, `exit_price`, `bars_held`, `both_touched` and `result`, which is 'tp',
    'sl' or 'timeout'. That of a series' last bar is a timeout without an exit.
    """
    target = barriers.upper_barrier(strategy.take_profit)
    stop = barriers.lower_barrier(strategy.stop_loss)
    steps = range(1, strategy.max_hold + 1)
    won = F.col("exit_high") >= target
    lost = F.col("exit_low") <= stop
    exit_price = F.when(won, target).when(lost, stop).otherwise(F.col("exit_close"))

    def step(rows: DataFrame, window: WindowSpec) -> DataFrame:
        def later(name: str, held: int) -> Column:
            return F.col(f"{name}_{held}")

        def touches(held: int) -> Column:
            return (later("high", held) >= target) | (later("low", held) <= stop)

        def at_exit(name: str) -> Column:
            choices = (f"WHEN {held} THEN {name}_{held}" for held in steps)
            return F.expr(f"CASE bars_held {' '.join(choices)} END")

        leads = {
            f"{name}_{held}": F.lead(name, held).over(window)
            for name, held in product(_LOOKAHEAD_COLUMNS, steps)
        }
        touching = (F.when(touches(held), held) for held in steps)
        last = (F.when(later("ts", held).isNotNull(), held) for held in reversed(steps))
        return (
            rows.withColumns(leads)
            .withColumn("bars_held", F.coalesce(*touching, *last))
            .withColumns({f"exit_{name}": at_exit(name) for name in _LOOKAHEAD_COLUMNS})
            .select(
                *rows.columns,
                F.col("exit_ts").alias("exit_time"),
                exit_price.alias("exit_price"),
                F.when(won, "tp").when(lost, "sl").otherwise("timeout").alias("result"),
                "bars_held",
                (won & lost).alias("both_touched"),
            )
        )

    return Rolling(
        step,
        after=strategy.max_hold,
        batched=_outcome_batch_step(strategy, _TRADE_TYPES),
    )


def _outcome_batch_step(strategy: Strategy, outputs: dict[str, str]) -> BatchStep:
    """For valid bars that go to a kernel anyway. A window would read them once for every lead."""
    return build_lookahead_step(
        partial(_compute_outcomes, strategy),
        _LOOKAHEAD_COLUMNS,
        outputs,
        strategy.max_hold,
    )


def _compute_outcomes(
    strategy: Strategy, bars: dict[str, pa.Array], position: np.ndarray
) -> dict[str, pa.Array]:
    """The label and the trade of each bar, for series that lie end to end."""
    high, low, close = (bars[name].to_numpy() for name in ("high", "low", "close"))
    target = close * (1 + strategy.take_profit)
    stop = close * (1 - strategy.stop_loss)
    held = np.zeros(len(close), np.int32)
    is_open = np.ones(len(close), bool)
    for step in range(1, strategy.max_hold + 1):
        is_open[-step:] = False
        is_open[:-step] &= position[step:] >= step
        held += is_open
        is_open[:-step] &= (high[step:] < target[:-step]) & (low[step:] > stop[:-step])
    last = np.arange(len(close)) + held
    exits = held > 0
    won = exits & (high[last] >= target)
    lost = exits & (low[last] <= stop)
    return {
        "label": pa.array(
            np.select([won, lost], [TAKE_PROFIT, STOP_LOSS], UNDECIDED), pa.int32()
        ),
        "exit_time": bars["ts"].take(pa.array(last, mask=~exits)),
        "exit_price": pa.array(
            np.select([won, lost], [target, stop], close[last]), mask=~exits
        ),
        "result": pa.array(["tp", "sl", "timeout"]).take(
            np.select([won, lost], [0, 1], 2)
        ),
        "bars_held": pa.array(held, mask=~exits),
        "both_touched": pa.array(won & lost, mask=~exits),
    }


def attach_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Give each feature row the label of its bar. The query fails if a row has no bar."""
    complaint = F.concat_ws(" ", F.lit("No bar for the feature row of"), *BAR_KEY)
    joined = features.join(labels.select(*BAR_KEY, "label"), list(BAR_KEY), "left")
    return joined.withColumn("label", F.coalesce("label", F.raise_error(complaint)))


def label_shares(labeled: DataFrame) -> DataFrame:
    """Per symbol and label: its rows, their share of all and of the decided rows, and its rank."""
    labels = Window.partitionBy("symbol")
    count = F.col("row_count")
    decided = F.when(is_decided(), count)
    counts = labeled.groupBy("symbol", "label").agg(F.count("*").alias("row_count"))
    return counts.withColumns(
        {
            "share": count / F.sum(count).over(labels),
            "resolved_share": decided / F.sum(decided).over(labels),
            "frequency_rank": F.row_number().over(
                labels.orderBy(count.desc(), "label")
            ),
        }
    )


def label_counts_by_target(bars: DataFrame, take_profits: Sequence[float]) -> DataFrame:
    """Per symbol and take-profit, the count of each label among bars that carry an outlook."""
    outcomes = {"tp_first": TAKE_PROFIT, "sl_first": STOP_LOSS, "undecided": UNDECIDED}

    def counts(take_profit: float) -> Column:
        label = barriers.lookahead_label(take_profit)
        found = (
            F.count_if(label == value).alias(name) for name, value in outcomes.items()
        )
        return F.struct(F.lit(float(take_profit)).alias("take_profit"), *found)

    lines = aggregate_summary_rows(bars, map(counts, take_profits), "symbol")
    return lines.withColumn(
        "hit_rate", F.expr("try_divide(tp_first, tp_first + sl_first)")
    )
