"""Stream deduplication that processes each row once, however late or often it arrives.

A watermark would drop late rows, and keyed state without one would grow into a second copy of the
table. Instead, each micro-batch looks up its keys in the stored day partitions that it touches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.decisions import paper_signal
from wickline.functions.validity import is_probability, is_valid_bar
from wickline.schemas import ARRIVAL_ORDER, BAR_KEY
from wickline.sources.folders import checkpoint
from wickline.sources.plain_tables import DayTable

JOIN_SIDE_COLUMNS = {
    "symbol": "string",
    "ts": "timestamp",
    "half": "string",
    "value": "double",
}
JOIN_SIDE_KEY = (*BAR_KEY, "half")
SIGNAL_LOG_COLUMNS = {
    "symbol": "string",
    "ts": "timestamp",
    "price": "double",
    "probability": "double",
    "signal": "string",
}


def filter_unseen_rows(df: DataFrame, seen_table: DayTable, batch_id: int) -> DataFrame:
    """Drop rows whose keys were stored by an earlier batch, and checkpoint the result."""
    batch_df = checkpoint(df)
    if not batch_id:
        return batch_df
    join_key = F.struct(*seen_table.keys).alias("_key")
    seen_keys = seen_table.matching(batch_df.select(*seen_table.keys)).select(join_key)
    return checkpoint(
        batch_df.select("*", join_key).join(seen_keys, "_key", "left_anti").drop("_key")
    )


def union_join_sides(scores_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Union valid scores and prices into one stream, with `half` naming each `value`'s join side."""
    prices_df = feed_df.where(is_valid_bar()).selectExpr(
        *BAR_KEY, "'price' AS half", "close AS value", *ARRIVAL_ORDER
    )
    valid_scores_df = scores_df.where(is_probability(F.col("prob")))
    probabilities_df = valid_scores_df.selectExpr(
        *BAR_KEY, "'probability' AS half", "prob AS value"
    )
    return prices_df.unionByName(probabilities_df, allowMissingColumns=True)


def deduplicate_join_sides(sides_df: DataFrame) -> DataFrame:
    first_value = F.min(F.struct(*ARRIVAL_ORDER, "value"))["value"]
    return sides_df.groupBy(*JOIN_SIDE_KEY).agg(first_value.alias("value"))


def build_completed_log_lines(
    new_sides_df: DataFrame, seen_table: DayTable, threshold: float
) -> DataFrame:
    """Build signal log rows for the price/probability pairs completed by `new_sides_df`."""
    stored_sides_df = seen_table.matching(new_sides_df.select(*BAR_KEY))
    sides_by_bar = stored_sides_df.unionByName(new_sides_df).groupBy(*BAR_KEY)
    completed_df = (
        sides_by_bar.pivot("half", ["price", "probability"]).max("value").dropna()
    )
    return completed_df.withColumn("signal", paper_signal("probability", threshold))
