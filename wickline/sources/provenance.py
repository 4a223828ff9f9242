"""Lineage and settings metadata for stored stages, so downstream stages can reject stale input."""

import logging
import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from typing import Self

from pyspark.sql import SparkSession

from wickline.sources.folders import exists, read_record, write_record

log = logging.getLogger(__name__)

# Table readers skip underscore-prefixed files, and overwriting the table deletes this file too.
_PROVENANCE_FILE = "_provenance.json"


class StaleStageError(ValueError):
    """A stored stage does not match the requested settings or its upstream stage."""


@dataclass(frozen=True)
class Provenance:
    """Lineage metadata for one write of a pipeline stage.

    `settings` covers this stage and all upstream stages. `edition` uniquely identifies the write,
    and `sources` maps each direct or transitive upstream stage to its edition.
    """

    stage: str
    settings: Mapping[str, float] = field(default_factory=dict)
    sources: Mapping[str, str] = field(default_factory=dict)
    edition: str = field(default_factory=lambda: uuid.uuid4().hex)

    def then(self, stage: str, settings: Mapping[str, float] | None = None) -> Self:
        """Return the provenance of a downstream stage derived from this one."""
        sources = {**self.sources, self.stage: self.edition}
        return type(self)(stage, {**self.settings, **(settings or {})}, sources)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the provenance file. Call this only after all other output in `path` is complete."""
        write_record(spark, f"{path}/{_PROVENANCE_FILE}", asdict(self))

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> Self | None:
        if not exists(spark, f"{path}/{_PROVENANCE_FILE}"):
            return None
        return cls(**read_record(spark, f"{path}/{_PROVENANCE_FILE}"))

    @classmethod
    def required(
        cls,
        spark: SparkSession,
        path: str,
        stage: str,
        settings: Mapping[str, float],
        source: Self | None = None,
    ) -> Self:
        """Load provenance, checking that the stage is complete and matches `settings` and `source`."""
        provenance = cls.of(spark, path)
        if provenance is None or provenance.stage != stage:
            raise StaleStageError(
                f"The {stage} stage at {path} was not completed; run it again"
            )
        require_settings(stage, path, provenance.settings, settings)
        if source and provenance.sources.get(source.stage) != source.edition:
            reason = f"was not made from the stored {source.stage} stage"
            raise StaleStageError(f"The {stage} stage at {path} {reason}; run it again")
        return provenance

    @classmethod
    def handed_over(
        cls, spark: SparkSession, path: str, stage: str, settings: Mapping[str, float]
    ) -> Self:
        """Like `required`, but accept an external table without provenance and log a warning."""
        if cls.of(spark, path):
            return cls.required(spark, path, stage, settings)
        log.warning(
            "%s has no provenance, and is trusted to go with %s", path, settings
        )
        return cls(stage, settings, edition="unverified")


def require_settings(
    stage: str, path: str, actual: Mapping[str, float], expected: Mapping[str, float]
) -> None:
    mismatches = [
        f"{name} {actual.get(name)} instead of {value}"
        for name, value in expected.items()
        if actual.get(name) != value
    ]
    if mismatches:
        raise StaleStageError(
            f"The {stage} stage at {path} was made with {', '.join(mismatches)}"
        )
