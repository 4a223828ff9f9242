"""Tests that split assignment matches a rank-based split without shuffling feature columns."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame

from tests.market import append_table_file, minute_timestamps, random_walk_candles
from tests.support import assert_same_rows
from wickline import Boosting, Strategy
from wickline.operators.candles import series_by_symbol
from wickline.operators.series import Series
from wickline.operators.splits import assign_splits_by_cutoff, with_split
from wickline.plans import labels, models, research, stages
from wickline.sources.workspace import Workspace


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    candles = [
        *random_walk_candles("X", minute_timestamps(900)),
        *random_walk_candles("Y", minute_timestamps(120)),
    ]
    return append_table_file(tmp_path_factory.mktemp("market"), "candles", candles)


def has_shuffle(df: DataFrame, capsys) -> bool:
    df.explain()
    return bool(re.search(r"\bExchange", capsys.readouterr().out))


@pytest.mark.parametrize(
    "minute",
    [
        "id",
        "id div 3",
        "if(id % 9 = 0 AND size > 80, NULL, id)",
        "if(id % 9 = 0, id, NULL)",
    ],
    ids=["distinct", "repeated", "few_missing", "most_missing"],
)
def test_cutoff_split_matches_rank_based_split(cramped_spark, minute):
    df = cramped_spark.sql(
        f"""
        SELECT nullif(string(size), '20') symbol, timestamp_seconds(60 * ({minute})) ts, size label
        FROM explode(array(1, 2, 3, 7, 20, 90)) sizes(size), range(90) WHERE id < size"""
    )
    assert_same_rows(assign_splits_by_cutoff(df), with_split(series_by_symbol(df)).rows)


def test_long_history_is_split_without_shuffle(cramped_spark, capsys):
    key_exprs = (
        "if(id % 10 = 0, 'short', 'long') symbol",
        "timestamp_seconds(60 * id) ts",
    )
    df = cramped_spark.range(1000).selectExpr(*key_exprs)
    actual_df = assign_splits_by_cutoff(df)
    assert not has_shuffle(actual_df, capsys)
    assert_same_rows(actual_df, with_split(series_by_symbol(df)).rows)


def test_stored_labelled_table_is_split_without_shuffle(
    spark, market, monkeypatch, capsys
):
    written_dfs, original_store = {}, Workspace.store

    def store_spy(workspace, name, df, *partition_by):
        written_dfs[name] = df
        return original_store(workspace, name, df, *partition_by)

    monkeypatch.setattr(Workspace, "store", store_spy)
    research.update_research(spark, market, boosting=Boosting(trees=1))
    assert not has_shuffle(written_dfs["splits"], capsys)


def test_model_comparison_splits_archive_once_for_fit_and_evaluation(
    spark, market, monkeypatch
):
    features_spy = Mock(wraps=stages.decided_features)
    monkeypatch.setattr(stages, "decided_features", features_spy)
    assert not models.compare_model_versions(
        spark, market, boosting=Boosting(trees=1)
    ).isEmpty()
    assert features_spy.call_count == 1


def test_training_data_is_checkpointed_without_shuffling_features(
    cramped_spark, market, monkeypatch
):
    bars = stages.read_archive_bars(cramped_spark, market)
    split_spy = Mock(wraps=with_split)
    expected_df = with_split(stages.decided_features(bars, Strategy())).rows
    monkeypatch.setattr(stages.splits, "with_split", split_spy)
    assert_same_rows(stages.build_split_rows(bars, Strategy()), expected_df)
    assert [call.args[0].columns for call in split_spy.call_args_list] == [
        ["symbol", "ts"]
    ]


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (models.train_classifier, {"boosting": Boosting(trees=1)}),
        (labels.training_set, {}),
    ],
    ids=["train_classifier", "training_set"],
)
def test_new_splits_are_stored_without_shuffle(
    spark, market, monkeypatch, capsys, job, options
):
    store_spy = Mock(wraps=stages.store_splits)
    monkeypatch.setattr(stages, "store_splits", store_spy)
    job(spark, market, **options)
    _, splits_df, _ = store_spy.call_args.args
    assert not has_shuffle(splits_df, capsys)


def test_features_are_computed_once_for_training_and_scoring(
    spark, market, monkeypatch
):
    rolling_spy = Mock(wraps=Series.rolling)
    monkeypatch.setattr(Series, "rolling", lambda *args: rolling_spy(*args))
    scored_df = models.score_rows(spark, market, boosting=Boosting(trees=1))
    assert rolling_spy.call_count == 1
    expected_df = labels.training_set(spark, market).select(
        "symbol", "ts", "label", "split"
    )
    assert_same_rows(scored_df.where("split IS NOT NULL").drop("prob"), expected_df)
    assert scored_df.where("split IS NULL").select("label").distinct().collect() == [
        (-1,)
    ]
