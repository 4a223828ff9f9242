"""Append-only run and trade tables, committed one complete batch at a time."""

from pyspark.sql import DataFrame

from wickline.operators.runs import options_join_condition, assign_new_ids
from wickline.schemas import TABLE_SCHEMAS
from wickline.sources.tables import read_table
from wickline.sources.workspace import Workspace


class RunTables:
    """The `backtest_runs` and `trade_log` tables in a workspace that jobs can use as `data_dir`.

    Both are seeded from the tables in `data_dir`. A batch's trades are staged first and are
    committed when its runs are written.
    """

    def __init__(self, workspace: Workspace, data_dir: str) -> None:
        self._runs, self._trades = (
            workspace.versioned(f"{name}.parquet", TABLE_SCHEMAS[name])
            for name in ("backtest_runs", "trade_log")
        )
        if self._runs.is_new():
            self._trades.stage(
                read_table(workspace.spark, data_dir, "trade_log").distinct(), 0
            )
            self._runs.commit(read_table(workspace.spark, data_dir, "backtest_runs"), 0)

    def record(self, runs: DataFrame, trades: DataFrame) -> DataFrame:
        """Append new runs and their trades, and return the stored row for every input run.

        Expects one run per `symbol` and `mode`, which form the join key between trades and runs.
        """
        version = self._runs.next_version()
        existing_runs = self._runs.read(since=1)
        existing_trades = self._trades.read(before=version)
        used_run_ids = (
            self._runs.read().select("run_id").union(existing_trades.select("run_id"))
        )
        unrecorded_runs = runs.join(
            existing_runs, options_join_condition(runs, existing_runs), "left_anti"
        )
        new_runs = assign_new_ids(unrecorded_runs, "run_id", used_run_ids)
        new_trades = trades.join(
            new_runs.select("symbol", "mode", "run_id"), ["symbol", "mode"]
        )
        self._trades.stage(
            assign_new_ids(new_trades, "trade_id", existing_trades), version
        )
        self._runs.commit(new_runs, version)
        stored_runs = self._runs.read(since=1)
        return stored_runs.join(
            runs, options_join_condition(runs, stored_runs), "left_semi"
        )
