"""Split labelled rows chronologically so a model is always evaluated on later data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.operators.candles import series_by_symbol
from wickline.operators.lookups import broadcast_by_count
from wickline.operators.series import Series
from wickline.operators.summaries import aggregate_summary_rows
from wickline.schemas import BAR_KEY, FEATURES
from wickline.sources.folders import checkpoint

SPLITS = ("train", "val", "test")

# Cumulative row fractions at which the train and validation sets end.
SPLIT_ENDS = {"train": 0.70, "val": 0.85}

# Accuracy for `percentile_approx`: a cutoff's relative rank error is at most 1 / accuracy.
_CUTOFF_ACCURACY = 10_000


def with_split(labeled: Series, ends: dict[str, float] = SPLIT_ENDS) -> Series:
    """Add `split`. Boundaries are floored floating-point products, so 90 rows split 62/14/14."""
    split_cases = [
        F.when(F.col("row_no") < F.floor(F.col("row_total") * fraction), name)
        for name, fraction in ends.items()
    ]
    split = F.coalesce(*split_cases, F.lit("test"))
    numbered = labeled.numbered("row_no", "row_total")
    return numbered.with_columns(split=split).keep(*labeled.columns, "split")


def assign_splits_by_cutoff(
    labeled: DataFrame, series: Series | None = None
) -> DataFrame:
    """Assign the same splits as `with_split` to a stored or checkpointed table without shuffling it.

    Only the keys are ranked. This gives each symbol's split start times, which are joined back to
    the table. Pass `series` if the same rows are already available as a `Series`.
    """
    series = series or series_by_symbol(labeled)
    ts = F.col("ts")
    start_exprs, is_ambiguous = [], F.lit(False)
    for index, name in enumerate(SPLITS[1:], start=1):
        is_later = F.col("split").isin(*SPLITS[index:])
        start = F.min(F.when(is_later, ts))
        previous_end = F.max(F.when(~is_later, ts))
        start_exprs.append(start.alias(f"_{name}_start"))
        is_ambiguous |= (start == previous_end) | F.bool_or(is_later & ts.isNull())
    bounds = checkpoint(
        with_split(series.keep()).aggregate(*start_exprs, is_ambiguous.alias("_parted"))
    )
    symbol_count, ambiguous_count = bounds.selectExpr(
        "count(*)", "count_if(_parted)"
    ).first()
    if ambiguous_count:
        # A split starts among duplicates or null timestamps, which a time cutoff cannot separate.
        return with_split(series).rows
    bounds = broadcast_by_count(
        bounds.withColumnRenamed("symbol", "_symbol"), symbol_count
    )
    split_cases = (
        F.when(ts >= F.col(f"_{name}_start"), name) for name in reversed(SPLITS[1:])
    )
    joined_df = labeled.join(bounds, F.expr("symbol <=> _symbol"))
    return joined_df.select(
        *labeled.columns, F.coalesce(*split_cases, F.lit(SPLITS[0])).alias("split")
    )


def with_block(labeled: Series, blocks: int) -> Series:
    """Divide each series into `blocks` consecutive, equal-sized blocks and add the `block` index."""
    block = F.expr(f"CAST({blocks} * row_no div row_total AS INT)")
    numbered = labeled.numbered("row_no", "row_total")
    return numbered.with_columns(block=block).keep(*labeled.columns, "block")


def features_and_labels(rows: DataFrame, split: str) -> tuple[DataFrame, DataFrame]:
    """Return the features and labels of one split, both keyed by symbol and timestamp."""
    split_df = rows.where(F.col("split") == split)
    return split_df.select(*BAR_KEY, *FEATURES), split_df.select(*BAR_KEY, "label")


def split_sizes(rows: DataFrame) -> DataFrame:
    """Return each symbol's row count, positive count and time range per split and for 'all'."""

    def build_summary(name: str, in_split: Column) -> Column:
        ts = F.when(in_split, F.col("ts"))
        return F.struct(
            F.lit(name).alias("split"),
            F.count(ts).alias("row_count"),
            F.count_if(in_split & (F.col("label") == 1)).alias("positives"),
            F.min(ts).alias("first_ts"),
            F.max(ts).alias("last_ts"),
        )

    summaries = [build_summary(name, F.col("split") == name) for name in SPLITS]
    return aggregate_summary_rows(
        rows, [*summaries, build_summary("all", F.lit(True))], "symbol"
    )


def pooled_cutoffs(
    labeled: DataFrame, ends: dict[str, float] = SPLIT_ENDS
) -> DataFrame:
    """Return approximate cutoff times shared by all symbols, with exact counts on either side."""
    micros = F.unix_micros("ts")
    percentiles = F.percentile_approx(micros, list(ends.values()), _CUTOFF_ACCURACY)
    cutoffs = labeled.agg(percentiles).first()[0] or [0] * len(ends)
    summaries = [
        F.struct(
            F.lit(f"{name}_end").alias("cut"),
            F.lit(fraction).alias("fraction"),
            F.timestamp_micros(F.lit(cutoff)).alias("cutoff_ts"),
            F.count_if(micros < cutoff).alias("rows_before"),
            F.count_if(micros <= cutoff).alias("rows_through"),
            F.count("*").alias("total_rows"),
        )
        for (name, fraction), cutoff in zip(ends.items(), cutoffs, strict=True)
    ]
    return aggregate_summary_rows(labeled, summaries).where("total_rows > 0")
