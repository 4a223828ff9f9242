"""Check the approximate quantile jobs against exact counts."""

import math

import numpy as np
import pytest

from tests.support import data_dir
from wickline.plans import features, labels


@pytest.fixture(params=["supplied", "awkward"])
def folder(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else data_dir("sf0.1")


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    features_pdf = (
        features.feature_matrix(spark, folder).drop("ts").toArrow().to_pandas()
    )
    features_by_symbol = dict(list(features_pdf.groupby("symbol")))
    quantile_rows = features.approx_feature_quantiles(spark, folder).collect()
    assert len(quantile_rows) == 15 * len(features_by_symbol)
    for symbol, feature, count, *estimates in quantile_rows:
        values = np.sort(features_by_symbol[symbol][feature])
        assert count == len(values)
        for quantile, estimate in zip(
            (0.01, 0.25, 0.5, 0.75, 0.99), estimates, strict=True
        ):
            ranks = math.floor((quantile - 0.005) * count) - 1, math.ceil(
                (quantile + 0.005) * count
            )
            lower_bound, upper_bound = values.take(ranks, mode="clip")
            assert lower_bound <= estimate <= upper_bound


def test_split_cutoff_rank_error_is_within_a_tenth_of_a_percent(spark, folder):
    timestamps = (
        labels.training_set(spark, folder)
        .selectExpr("unix_micros(ts)")
        .toArrow()[0]
        .to_numpy()
    )
    cutoffs_df = labels.approx_split_cutoffs(spark, folder)
    cutoffs = cutoffs_df.selectExpr("*", "unix_micros(cutoff_ts) AS at").collect()
    total = len(timestamps)
    assert [(row.cut, row.fraction) for row in cutoffs] == [
        ("train_end", 0.7),
        ("val_end", 0.85),
    ]
    for row in cutoffs:
        assert row.total_rows == total
        assert (
            row.rows_before
            == (timestamps < row.at).sum()
            <= (row.fraction + 0.001) * total + 1
        )
        assert (
            row.rows_through
            == (timestamps <= row.at).sum()
            >= (row.fraction - 0.001) * total - 1
        )
        assert row.rows_before < row.rows_through
