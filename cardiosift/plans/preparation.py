"""From raw exams to train, validation and test sets that can't leak into each other.

Repeats go before the split, so no record lies in two splits, and the scaler sees train rows only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from cardiosift.models.inference import Scaler
from cardiosift.operators.cleaning import clean_records
from cardiosift.operators.scaling import (
    observe_scaler,
    scaler_from,
    scaler_statistics,
    standardize,
)
from cardiosift.operators.splitting import Split, stratified_split
from cardiosift.sources.store import Edition, SnapshotStore
from cardiosift.study import CARDIAC, Study


@dataclass(frozen=True)
class PreparedData:
    """What the models train on. Without train rows there is no scaler, and the features are null."""

    scaled: Split
    scaler: Scaler | None
    study: Study

    @classmethod
    def from_edition(cls, edition: Edition, study: Study = CARDIAC) -> PreparedData:
        """The sets that `publish_preparation` stored."""
        sizes = {name: tuple(size) for name, size in edition.notes["sizes"].items()}
        return cls(
            Split(edition.read("scaled"), sizes),
            scaler_from(edition.read("scaler"), study),
            study,
        )


def split_exams(exams: DataFrame, study: Study = CARDIAC) -> Split:
    """The clean, unscaled records of the raw exams, each with its split."""
    return stratified_split(clean_records(exams, study))


def prepare(exams: DataFrame, study: Study = CARDIAC) -> PreparedData:
    """Clean, split and standardize raw exams for use within this application."""
    split = split_exams(exams, study)
    scaler = scaler_from(scaler_statistics(split.train, study), study)
    return PreparedData(
        Split(standardize(split.rows, scaler, study), split.sizes), scaler, study
    )


def publish_preparation(
    exams: DataFrame,
    out: str,
    study: Study = CARDIAC,
    least_rows_per_class: dict[str, int] | None = None,
) -> Edition:
    """Publish `unscaled` and `scaled`, each with a folder per split, and the `scaler` for later scoring.

    Nothing is published if a split falls short of `least_rows_per_class`.
    """
    split = split_exams(exams, study)
    split.require_classes(**least_rows_per_class or {})
    edition = SnapshotStore(exams.sparkSession, out).draft()
    rows, gathered = observe_scaler(split.rows, study)
    unscaled = edition.write("unscaled", rows, partition_by="split")
    statistics = edition.write("scaler", gathered())
    edition.write(
        "scaled",
        standardize(unscaled, scaler_from(statistics, study), study),
        partition_by="split",
    )
    return edition.publish(sizes=split.sizes)
