"""Audit how document filters interact by counting what each removes in every possible order.

Five filters have 32 subsets, so one 32-bit mask records which subsets a document passes. A
positional popcount over all masks gives each subset's survivor count, and the metrics for every
order follow from differences of those counts. The filters therefore run once, not once per order.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.literals import explode_literal_rows
from wickline.llm.arrays import lengths_to_offsets, concat_ranges

MAX_FILTERS = 5

_WORD_BITS = 1 << MAX_FILTERS
_ALL_BITS = -1

# Carry-save adders reduce this many words to six bit planes, one per binary digit of the counts.
_BLOCK_WORDS = 63


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, Column],
    group_key: Column,
    labels: Mapping[str, Column] | None = None,
    separator: str = ",",
) -> DataFrame:
    """Count documents per `part`, `filter_order` and `step`, for all orders of up to five filters.

    `part` is the value of `group_key`. `filters` maps each name to its failure condition, and an order
    is the names joined by `separator`. Each step has one row, with its `filter` and these counts:

    - `kept` and `removed`: documents remaining after the step, and documents it removed.
    - `redundant`: documents that fail the filter but were removed by an earlier step.
    - `unique_fails`: documents that fail only this filter.
    - `<label>_lost`: removed documents that match the corresponding condition in `labels`.
    - `shapley`: the filter's `removed` summed over all orders.

    A null condition is treated as false, and a null group key as the empty string. All rows are
    counted, including duplicates. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(
            f"An audit takes 1 to {MAX_FILTERS} filters, not {len(filters)}"
        )
    labels = labels or {}
    subset_counts = count_subset_survivors(
        docs, list(filters.values()), group_key, list(labels.values())
    )
    survivors = F.col("survivors")
    prior_mask = F.col("before")
    filter_bit = F.col("own")
    full_mask = F.lit((1 << len(filters)) - 1)

    def count_removed(counts: Column) -> Column:
        return counts[prior_mask] - counts[prior_mask + filter_bit]

    totals = F.array(
        *(
            _sum_removals_over_orders(index, len(filters))
            for index in range(len(filters))
        )
    )
    steps = subset_counts.withColumn("totals", totals).select(
        "*", _explode_order_steps(list(filters), separator)
    )
    return steps.select(
        "part",
        "filter_order",
        "step",
        survivors[prior_mask + filter_bit].alias("kept"),
        count_removed(survivors).alias("removed"),
        (survivors[0] - survivors[filter_bit] - count_removed(survivors)).alias(
            "redundant"
        ),
        (survivors[full_mask - filter_bit] - survivors[full_mask]).alias(
            "unique_fails"
        ),
        *(
            count_removed(F.col("labelled")[index]).alias(f"{name}_lost")
            for index, name in enumerate(labels)
        ),
        F.col("totals")[F.col("place")].alias("shapley"),
        "filter",
    )


def survival_bitmask(fail_conditions: Sequence[Column]) -> Column:
    """Build a bitmask in which bit `s` is set if the row passes every filter in subset `s`.

    Bit `i` of `s` represents filter `i`. Failing a filter clears the bit of every subset containing it.
    """

    def build_mask(filter_index: int, fails: Column) -> Column:
        unaffected_subsets = sum(
            1 << subset
            for subset in range(_WORD_BITS)
            if not subset >> filter_index & 1
        )
        return F.when(fails, unaffected_subsets).otherwise(_ALL_BITS)

    return reduce(
        lambda a, b: a.bitwiseAND(b),
        (build_mask(*item) for item in enumerate(fail_conditions)),
    )


def count_subset_survivors(
    docs: DataFrame,
    fail_conditions: Sequence[Column],
    group_key: Column,
    labels: Sequence[Column] = (),
) -> DataFrame:
    """Count the `survivors` of each filter subset per `part`, with per-label counts in `labelled`.

    Bitmasks are counted map-side, so even a heavily skewed group key shuffles only a few counts.
    """
    label_cols = [f"label_{index}" for index in range(len(labels))]
    bitmasks = docs.select(
        F.coalesce(group_key.cast("string"), F.lit("")).alias("part"),
        *(
            label.eqNullSafe(True).alias(name)
            for label, name in zip(labels, label_cols, strict=True)
        ),
        survival_bitmask(fail_conditions).alias("word"),
    )

    def count_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(["part", *label_cols], use_threads=False)
            groups = grouped.aggregate([("word", "list")])
            word_lists = groups["word_list"].combine_chunks()
            sizes = word_lists.value_lengths().to_numpy()
            counts = positional_popcounts(word_lists.flatten().to_numpy(), sizes)
            offsets = np.arange(len(sizes) + 1) * _WORD_BITS
            count_lists = pa.ListArray.from_arrays(offsets, counts.ravel())
            yield from groups.select(["part", *label_cols]).append_column(
                "counts", count_lists
            ).to_batches()

    def sum_counts(condition: Column) -> Column:
        counts = (
            F.when(condition, F.col("counts")[bit]).otherwise(0)
            for bit in range(_WORD_BITS)
        )
        return F.array(*map(F.sum, counts))

    schema = ", ".join(
        [
            "part string",
            *(f"{name} boolean" for name in label_cols),
            "counts array<bigint>",
        ]
    )
    label_counts = F.array(*(sum_counts(F.col(name)) for name in label_cols)).cast(
        "array<array<bigint>>"
    )
    partial_counts = bitmasks.mapInArrow(count_bits, schema).groupBy("part")
    return partial_counts.agg(
        sum_counts(F.lit(True)).alias("survivors"), label_counts.alias("labelled")
    )


def positional_popcounts(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the set bits at each position for each run of 32-bit words. Runs must be non-empty."""
    n_blocks = -(-sizes // _BLOCK_WORDS)
    block_offsets = lengths_to_offsets(n_blocks)[:-1]
    padded = np.zeros(n_blocks.sum() * _BLOCK_WORDS, "<i4")
    padded[concat_ranges(block_offsets * _BLOCK_WORDS, sizes)] = words
    counts = np.zeros((n_blocks.sum(), _WORD_BITS), np.uint8)
    for digit, plane in enumerate(
        _sum_bit_planes(list(padded.reshape(-1, _BLOCK_WORDS).T))
    ):
        bits = np.unpackbits(plane.view(np.uint8), bitorder="little")
        counts |= bits.reshape(counts.shape) << digit
    return np.add.reduceat(counts, block_offsets, dtype=np.int64)


def _sum_bit_planes(addends: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Sum `2 ** k - 1` words at all bit positions in parallel, yielding the sums' `k` bit planes.

    Each carry-save adder reduces three words to a sum of the same weight and a carry of twice that.
    """
    while addends:
        total, carries = addends[0], []
        for a, b in zip(addends[1::2], addends[2::2], strict=True):
            partial_sum = total ^ a
            carries.append(total & a | partial_sum & b)
            total = partial_sum ^ b
        yield total
        addends = carries


def _explode_order_steps(names: list[str], separator: str) -> Column:
    """Generate a row per step of each order, with its filter's bit (`own`) and prior filters' mask (`before`)."""
    rows = []
    for order in permutations(range(len(names))):
        order_name = separator.join(names[index] for index in order)
        prior_mask = 0
        for step, index in enumerate(order, start=1):
            rows.append((order_name, step, names[index], index, 1 << index, prior_mask))
            prior_mask |= 1 << index
    int_cols = dict.fromkeys(("place", "own", "before"), "int")
    return explode_literal_rows(
        rows, filter_order="string", step="int", filter="string", **int_cols
    )


def _sum_removals_over_orders(filter_index: int, n_filters: int) -> Column:
    """Sum a filter's removals after each subset of the others, weighted by the number of such orders."""
    survivors = F.col("survivors")
    filter_bit = 1 << filter_index

    def compute_contribution(subset: int) -> Column:
        n_orders = factorial(subset.bit_count()) * factorial(
            n_filters - 1 - subset.bit_count()
        )
        return n_orders * (survivors[subset] - survivors[subset | filter_bit])

    return sum(
        compute_contribution(subset)
        for subset in range(1 << n_filters)
        if not subset & filter_bit
    )
