"""Quartile-based locality-sensitive digests: similar texts get similar short fingerprints.

Based on Oliver, Cheng and Chen, "TLSH: a locality sensitive hash" (2013), with a custom hash
function and layout. A digest has 68 hex digits: two for the log-scaled text length, one each for
the ratios of the first and second quartile to the third, and 64 that encode which quartile each of
the 128 bucket counts falls in.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.arrays import flatten_bytes, hashed_counts
from wickline.llm.tasks import with_computed_columns

MAX_DIFFERENCE = 400

_WINDOW = 5
_TRIPLETS = [(0, *others) for others in combinations(range(1, _WINDOW), 2)]
_BUCKET_BITS = 7
_LENGTH_STEPS_PER_DOUBLING = 4
_HEADER_DIGITS = 4
_LOW_BITS = 0x55555555

# Distance penalties per unit of difference in the header fields, and the cap on the length penalty.
_LENGTH_STEP_COST = 6
_RATIO_STEP_COST = 4
_MAX_LENGTH_COST = 96


def with_fingerprint(
    docs: DataFrame,
    text_column: str = "text",
    output_column: str = "fingerprint",
    keep_text: bool = True,
) -> DataFrame:
    """Add a column with the digest of each full text, without a shuffle.

    Every row gets a digest: null is treated as empty, and short texts are padded. Identical texts,
    including duplicate rows, get identical digests. An existing `output_column` is replaced and
    other columns pass through. Empty input returns an empty DataFrame.
    """
    return with_computed_columns(
        docs, text_column, _compute_digests, f"`{output_column}` string", keep_text
    )


def difference(left: Column, right: Column) -> Column:
    """Return the distance between two digests, from 0 to `MAX_DIFFERENCE`; null if either is null."""

    def header_field_diff(start: int, digits: int) -> Column:
        left_value, right_value = (
            _hex_to_bigint(F.substring(digest, start, digits))
            for digest in (left, right)
        )
        return F.abs(left_value - right_value)

    def parse_body(digest: Column) -> Column:
        digits = F.substr(digest, F.lit(_HEADER_DIGITS + 1))
        return F.transform(
            F.regexp_extract_all(digits, F.lit(".{8}"), 0), _hex_to_bigint
        )

    length_distance = F.least(
        header_field_diff(1, 2) * _LENGTH_STEP_COST, F.lit(_MAX_LENGTH_COST)
    )
    header_distance = (
        length_distance
        + (header_field_diff(3, 1) + header_field_diff(4, 1)) * _RATIO_STEP_COST
    )
    return F.aggregate(
        F.zip_with(parse_body(left), parse_body(right), _bucket_distance),
        header_distance,
        lambda acc, distance: acc + distance,
        lambda acc: F.least(acc, F.lit(MAX_DIFFERENCE)),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return a similarity score from 0 (maximum distance) to 1 (identical digests)."""
    return 1 - difference(left, right) / MAX_DIFFERENCE


def _compute_digests(texts: pa.Array) -> list[pa.Array]:
    padding = bytes(_WINDOW - 1)
    data, offsets = flatten_bytes(texts, prefix=padding)
    counts = hashed_counts(data, offsets, _TRIPLETS, _BUCKET_BITS)
    quartiles = np.quantile(counts, [0.25, 0.5, 0.75], axis=1, method="lower")
    quartile_codes = (counts > quartiles[:, :, None]).sum(axis=0)
    body = quartile_codes.reshape(len(texts), -1, 4) @ np.array([64, 16, 4, 1])
    log_length = _LENGTH_STEPS_PER_DOUBLING * np.log2(
        np.diff(offsets) - len(padding) + 1
    )
    q1_ratio, q2_ratio = 15 * quartiles[:2] // np.maximum(quartiles[2], 1)
    digests = np.column_stack((log_length, 16 * q1_ratio + q2_ratio, body)).astype(
        np.uint8
    )
    return [pa.array([digest.tobytes().hex() for digest in digests], pa.string())]


def _hex_to_bigint(digits: Column) -> Column:
    return F.conv(digits, 16, 10).cast("bigint")


def _bucket_distance(left: Column, right: Column) -> Column:
    """Sum the absolute differences of 16 two-bit codes. Opposite quartiles score 6 instead of 3."""

    def above_quartile_masks(codes: Column) -> tuple[Column, ...]:
        low = codes.bitwiseAND(_LOW_BITS)
        high = F.shiftright(codes, 1).bitwiseAND(_LOW_BITS)
        return high.bitwiseOR(low), high, high.bitwiseAND(low)

    mask_pairs = zip(
        above_quartile_masks(left), above_quartile_masks(right), strict=True
    )
    diff_masks = [
        left_mask.bitwiseXOR(right_mask) for left_mask, right_mask in mask_pairs
    ]
    return sum(map(F.bit_count, diff_masks)) + 3 * F.bit_count(
        diff_masks[0].bitwiseAND(diff_masks[2])
    )
