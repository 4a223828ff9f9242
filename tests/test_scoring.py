"""Tests that vectorized batch scoring matches MLlib's row-by-row scoring."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tests.support import collect_column, to_pandas
from wickline import Boosting
from wickline.ml.classifier import fit_classifier, with_probability
from wickline.ml.scoring import Ensemble
from wickline.ml.validation import loss_by_tree_count
from wickline.schemas import FEATURES


@pytest.fixture(scope="module")
def rows(spark):
    """Generate random features of widely varying scale and a label that depends on all of them."""
    random_cols = [F.randn(100 * i) for i in range(len(FEATURES))]
    feature_cols = {
        name: random_cols[i] * 100.0 ** (i - 8) for i, name in enumerate(FEATURES)
    }
    keys_df = spark.range(0, 3000, 1, 2).selectExpr(
        "id", "'X' symbol", "timestamp_seconds(id) ts"
    )
    return keys_df.withColumns(
        {**feature_cols, "label": (sum(random_cols) > 1).cast("int")}
    ).localCheckpoint()


@pytest.fixture(scope="module")
def fit(rows):
    return fit_classifier(rows, Boosting(trees=6, min_leaf_rows=50))


def assert_scores_match_mllib(model, rows) -> None:
    scored_df = model.transform(with_probability(model, rows))
    scores_pdf = to_pandas(
        scored_df.select("prob", vector_to_array("probability")[1].alias("expected"))
    )
    np.testing.assert_allclose(scores_pdf.prob, scores_pdf.expected, rtol=0, atol=1e-12)


def test_scoring_is_vectorized(rows, fit, capsys):
    with_probability(fit.model, rows).explain()
    plan = capsys.readouterr().out
    assert "ArrowEvalPython" in plan and "UDF(" not in plan
    assert_scores_match_mllib(fit.model, rows)


def test_scores_match_mllib_at_and_near_split_thresholds(spark, fit):
    thresholds = np.concatenate(Ensemble.of(fit.model).limits)
    boundaries = [
        *thresholds,
        *np.nextafter(thresholds, np.inf),
        *np.nextafter(thresholds, -np.inf),
    ]
    records = [
        (float(value),) * len(FEATURES)
        for value in (*boundaries, np.inf, -np.inf, -0.0)
    ]
    assert_scores_match_mllib(fit.model, spark.createDataFrame(records, list(FEATURES)))


@pytest.mark.parametrize(
    "boosting",
    [
        Boosting(trees=2, min_leaf_rows=3000, min_leaf_share=1),
        Boosting(trees=1, max_depth=10, min_leaf_rows=1),
    ],
    ids=["no_split", "hundreds_of_nodes"],
)
def test_scores_match_mllib_for_any_tree_size(rows, boosting):
    assert_scores_match_mllib(fit_classifier(rows, boosting).model, rows)


@pytest.mark.parametrize("missing", ["NULL", "double('NaN')"])
def test_scoring_fails_on_null_or_nan_feature(rows, fit, missing):
    invalid_df = rows.withColumn("rsi_5", F.expr(f"if(id = 5, {missing}, rsi_5)"))
    with pytest.raises(Exception, match="null or NaN feature"):
        with_probability(fit.model, invalid_df).collect()


def test_vectorized_loss_matches_mllib_for_each_iteration(rows, fit, monkeypatch):
    assembler, gbt_model = fit.model.stages
    # MLlib's logistic loss is twice the standard log loss.
    expected = [
        loss / 2 for loss in gbt_model.evaluateEachIteration(assembler.transform(rows))
    ]
    monkeypatch.delattr(type(gbt_model), "evaluateEachIteration")
    loss_df = loss_by_tree_count(fit, rows.repartition(5, "label"))
    assert collect_column(loss_df, "round_no", "round_no") == [1, 2, 3, 4, 5, 6]
    assert collect_column(loss_df, "log_loss", "round_no") == pytest.approx(
        expected, rel=1e-12
    )
