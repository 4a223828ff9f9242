"""Atomically publish a model together with its provenance.

Each model is written to a new `version=<n>` folder. Provenance is written last as the commit
marker, and the highest committed version is active. An interrupted publish therefore leaves either
the old or the new version active. Earlier versions are retained for comparison and rollback.
"""

import re
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from wickline.sources.folders import children, exists
from wickline.sources.provenance import Provenance


def save_model(
    spark: SparkSession, model: PipelineModel | None, path: str, provenance: Provenance
) -> None:
    """Publish a new active version. It supersedes the previous model even if `model` is None."""
    folder = f"{path}/version={max(_list_versions(spark, path), default=-1) + 1}"
    if model is not None:
        model.save(folder)
    provenance.save(spark, folder)


def find_published_folder(spark: SparkSession, path: str) -> str | None:
    """Return the active version's folder, or None if no version is committed.

    To pin a version, pass its folder as `path`.
    """
    newest_first = (
        f"{path}/version={n}" for n in sorted(_list_versions(spark, path), reverse=True)
    )
    return next(
        (folder for folder in (*newest_first, path) if Provenance.of(spark, folder)),
        None,
    )


def require_published_folder(
    spark: SparkSession,
    path: str,
    settings: Mapping[str, float],
    stage: str = "training",
) -> str:
    """Return the active version's folder, raising if it is missing or does not match `settings`."""
    folder = find_published_folder(spark, path)
    if folder is None:
        raise FileNotFoundError(
            f"No model is published at {path}; run the {stage} first"
        )
    Provenance.required(spark, folder, stage, settings)
    return folder


def load_model(
    spark: SparkSession,
    path: str,
    settings: Mapping[str, float] | None = None,
    stage: str = "training",
) -> PipelineModel | None:
    """Load the active model, validating any given `settings`.

    Returns None if the last training run produced no model.
    """
    folder = require_published_folder(spark, path, settings or {}, stage)
    return PipelineModel.load(folder) if _has_model(spark, folder) else None


def list_published_versions(
    spark: SparkSession, path: str, settings: Mapping[str, float]
) -> dict[int, str]:
    """Map version numbers to folders for all committed models that match `settings`.

    A restored model is listed once, under its latest version number.
    """
    by_edition = {}
    for version in sorted(_list_versions(spark, path)):
        folder = f"{path}/version={version}"
        provenance = Provenance.of(spark, folder)
        if (
            provenance
            and settings.items() <= provenance.settings.items()
            and _has_model(spark, folder)
        ):
            by_edition[provenance.edition] = version, folder
    return dict(by_edition.values())


def restore_model(spark: SparkSession, path: str, version: int) -> None:
    """Roll back to an earlier version by republishing it, unless it is already active.

    Its provenance is preserved, so outputs derived from it are considered up to date again.
    """
    folder = require_published_folder(spark, f"{path}/version={version}", {})
    provenance = Provenance.of(spark, folder)
    if provenance != Provenance.of(spark, find_published_folder(spark, path)):
        save_model(spark, load_model(spark, folder), path, provenance)


def _has_model(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/metadata")


def _list_versions(spark: SparkSession, path: str) -> list[int]:
    matches = (re.fullmatch(r"version=(\d+)", name) for name in children(spark, path))
    return [int(match[1]) for match in matches if match]
