"""Study configuration: features, their valid ranges, and the warning and risk factor rules for forms.

Operators resolve features by name through a `Study`, so they work on any table with a binary (0/1) outcome.
Four column names are fixed by convention: `row_id` identifies an exam, `request_id` a form, `site_id` the
submitting site, and `target` is the outcome.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple


@dataclass(frozen=True)
class Feature:
    """A model input feature.

    Attributes:
        allowed: the minimum and maximum values accepted by the entry form.
        clamp: the range the models were built for. Set for continuous features only.
        dtype: the Spark data type after numeric conversion.
        exam_texts: the exam labels for category codes 0, 1, ... if they arrive as text.
        form_texts: the form labels for the same codes.
        band_edges: the fixed bin edges used to report outcomes.
    """

    name: str
    allowed: tuple[float, float]
    clamp: tuple[float, float] | None = None
    dtype: str = "int"
    exam_texts: tuple[str, ...] = ()
    form_texts: tuple[str, ...] = ()
    band_edges: tuple[float, ...] = ()


class Rule(NamedTuple):
    """A code reported for rows that match a SQL condition."""

    code: str
    condition: str


@dataclass(frozen=True)
class Study:
    """A study's features in model input order, with its rules and chart settings.

    Attributes:
        statuses: display names for targets 0 and 1.
        warnings: rules that flag high-impact or implausible form values.
        risk_factors: rules that explain a form's risk.
        compared_measurements: the two continuous features charted per outcome.
        compared_codes: the categorical features counted per outcome.
        decisions: display names for predictions 0 and 1.
    """

    features: tuple[Feature, ...]
    statuses: tuple[str, str] = ("healthy", "disease")
    warnings: tuple[Rule, ...] = ()
    risk_factors: tuple[Rule, ...] = ()
    compared_measurements: tuple[str, ...] = ()
    compared_codes: tuple[str, ...] = ()
    decisions: tuple[str, str] = ("healthy", "at risk")

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    @property
    def record(self) -> list[str]:
        """The columns that form an exam's deduplication key."""
        return [*self.names, "target"]

    @property
    def clamp_ranges(self) -> dict[str, tuple[float, float]]:
        return {
            feature.name: feature.clamp for feature in self.features if feature.clamp
        }

    @property
    def band_edges(self) -> dict[str, tuple[float, ...]]:
        return {
            feature.name: feature.band_edges
            for feature in self.features
            if feature.band_edges
        }

    @property
    def measurements(self) -> list[str]:
        return list(self.clamp_ranges)

    @property
    def codes(self) -> list[str]:
        return [feature.name for feature in self.features if not feature.clamp]

    @property
    def numeric_columns(self) -> list[str]:
        """The feature and target columns that are numeric in raw exams."""
        return [feature.name for feature in self.features if not feature.exam_texts] + [
            "target"
        ]


def evenly_spaced_edges(start: float, end: float, step: float) -> tuple[float, ...]:
    """Return bin edges from `start` to `end`, inclusive."""
    return tuple(start + step * i for i in range(round((end - start) / step) + 1))


# The cardiac exercise exam: form bounds, clamp ranges, bin edges and clinical rules, in reporting order.
CARDIAC = Study(
    features=(
        Feature(
            "age",
            allowed=(20, 80),
            clamp=(29, 77),
            band_edges=evenly_spaced_edges(25, 80, 5),
        ),
        Feature(
            "sex",
            allowed=(0, 1),
            exam_texts=("female", "male"),
            form_texts=("Female", "Male"),
        ),
        Feature("cp", allowed=(0, 3)),
        Feature(
            "trestbps",
            allowed=(94, 200),
            clamp=(94, 200),
            band_edges=evenly_spaced_edges(90, 210, 10),
        ),
        Feature(
            "chol",
            allowed=(126, 564),
            clamp=(126, 564),
            band_edges=evenly_spaced_edges(120, 580, 20),
        ),
        Feature("fbs", allowed=(0, 1)),
        Feature("restecg", allowed=(0, 2)),
        Feature(
            "thalach",
            allowed=(71, 202),
            clamp=(71, 202),
            band_edges=evenly_spaced_edges(70, 210, 10),
        ),
        Feature("exang", allowed=(0, 1)),
        Feature(
            "oldpeak",
            allowed=(0.0, 6.2),
            clamp=(0.0, 6.2),
            dtype="double",
            band_edges=evenly_spaced_edges(0, 6.5, 0.5),
        ),
        Feature("slope", allowed=(0, 2)),
        Feature("ca", allowed=(0, 3)),
        Feature("thal", allowed=(0, 2)),
    ),
    warnings=(
        Rule("cp", "cp = 3"),
        Rule("ca", "ca >= 2"),
        Rule("thalach", "thalach < 100"),
        Rule("chol", "chol < 150"),
        Rule("trestbps", "trestbps < 95"),
    ),
    risk_factors=(
        Rule("ca", "ca > 0"),
        Rule("cp", "cp = 3"),
        Rule("exang", "exang = 1"),
        Rule("oldpeak", "oldpeak > 1.5"),
        Rule("slope", "slope = 0"),
        Rule("thalach", "thalach < 130"),
    ),
    compared_measurements=("age", "thalach"),
    compared_codes=("sex", "cp"),
)
