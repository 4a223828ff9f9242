"""Tests for classification metrics, using five rows that can be verified by hand."""

import pytest

from tests.support import collect_column
from wickline.operators import evaluation


@pytest.fixture(scope="module")
def scored(spark):
    return spark.sql(
        """SELECT 'X' AS symbol, 'test' AS split, *
        FROM VALUES (1, 0.9d), (1, 0.5d), (1, 0.4d), (0, 0.6d), (0, 0.5d) AS (label, prob)"""
    )


def test_empty_split_has_zero_precision_and_recall(scored):
    metrics_df = evaluation.split_precision_recall(scored)
    assert collect_column(metrics_df, "precision", "split") == [0.5, 0]
    assert collect_column(metrics_df, "recall", "split") == [2 / 3, 0]


def test_report_lists_only_observed_classes(scored):
    report_df = evaluation.class_report(scored.where("prob = 0.9"))
    assert collect_column(report_df, "line", "line") == [
        "1",
        "accuracy",
        "macro avg",
        "weighted avg",
    ]


def test_accuracy_is_reported_in_f1_column(scored):
    accuracy_row = evaluation.class_report(scored).where("line = 'accuracy'").first()
    assert accuracy_row == ("accuracy", None, None, 0.4, 5)


def test_score_on_bin_edge_falls_in_lower_bin(scored):
    assert collect_column(
        evaluation.confidence_bins(scored), "row_count", "bin_no"
    ) == [3, 1, 0, 0, 0, 1]


def test_auc_counts_tied_scores_as_half(scored):
    assert evaluation.ranking_metrics(scored, "symbol").first().auc == 2.5 / 6
