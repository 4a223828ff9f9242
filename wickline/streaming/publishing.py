"""Publish the signal log and alerts for external consumers."""

from pyspark.sql import Column, DataFrame

from wickline.schemas import to_ddl
from wickline.settings import Pace
from wickline.sources.folders import make_folder
from wickline.sources.plain_tables import CsvLog
from wickline.sources.workspace import Workspace
from wickline.streaming.runner import build_parquet_stream_writer, run_streams


class SignalOutputs:
    """Manage the `<name>_log` (CSV) and `<name>_alerts` (Parquet) outputs.

    Any CSV reader sees each log record exactly once. Alerts are derived from the published log,
    so every alert has a matching log record. They are written by Spark's file sink, so a stream
    that reads its commit log receives each alert exactly once.
    Both outputs are append-only: files are never rewritten or deleted.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        columns: dict[str, str],
        time_col: str,
        is_alert: Column,
    ) -> None:
        self.log = workspace.plain(CsvLog, f"{name}_log", columns, (time_col, "symbol"))
        self._workspace = workspace
        self._alerts = f"{name}_alerts"
        self._is_alert = is_alert
        # Create the directories up front, since consumers may start before the first write.
        for path in (self.log.path, workspace.path(self._alerts)):
            make_folder(workspace.spark, path)

    def send_alerts(self) -> None:
        """Publish alerts for matching records logged since the last call."""
        alerts_df = self.log.follow().where(self._is_alert)
        writer = build_parquet_stream_writer(
            alerts_df, self._workspace.path(self._alerts)
        )
        run_streams(self._workspace, Pace(), **{self._alerts: writer})

    def alerts(self) -> DataFrame:
        reader = self._workspace.spark.read.schema(to_ddl(self.log.columns))
        return reader.parquet(self._workspace.path(self._alerts))
