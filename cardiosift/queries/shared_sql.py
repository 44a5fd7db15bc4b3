"""Shared fragments of the DuckDB reference SQL that the queries are tested against.

They define the cardiac study independently and share no code with the operators, so a bug in one
implementation is not masked by the other. Each table is registered as a view with the same name.
"""

from __future__ import annotations

from collections.abc import Iterable

FEATURES = (
    "age",
    "sex",
    "cp",
    "trestbps",
    "chol",
    "fbs",
    "restecg",
    "thalach",
    "exang",
    "oldpeak",
    "slope",
    "ca",
    "thal",
)
RECORD_COLUMNS = (*FEATURES, "target")
# Continuous features and the ranges they are clamped to.
CLAMP_BOUNDS = {
    "age": (29, 77),
    "trestbps": (94, 200),
    "chol": (126, 564),
    "thalach": (71, 202),
    "oldpeak": (0.0, 6.2),
}
CATEGORICAL_FEATURES = tuple(name for name in FEATURES if name not in CLAMP_BOUNDS)


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for `#` in the template and join the results with `separator`."""
    return separator.join(template.replace("#", name) for name in names)


def union_all_sql(template: str, names: Iterable[str]) -> str:
    return expand_template(template, names, " UNION ALL ")


def round_half_even_sql(numerator: str, denominator: str) -> str:
    """Build SQL for an exact integer ratio rounded half-even to four decimals, or null if the denominator is zero."""
    dividend = f"(({numerator})::HUGEINT * 10000)"
    divisor = f"nullif(({denominator})::HUGEINT, 0)"
    quotient = f"({dividend} // {divisor})"
    twice_remainder = f"(2 * ({dividend} % {divisor}))"
    return f"(({quotient} + ({twice_remainder} > {divisor} OR {twice_remainder} = {divisor} AND {quotient} % 2 = 1)::INT) / 10000)"


def pearson_sql(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate over non-null pairs. The result is null if either input is constant."""
    denoised_corr = f"if(abs(corr({x}, {y})) < 1e-12, 0, corr({x}, {y}))"
    return f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN {denoised_corr} END"


def assign_split_sql(relation: str) -> str:
    """Build SQL that assigns a stratified train/val/test `split` by ranking every row of the relation."""

    def assign_holdout_sql(source: str, split_name: str, per_mille: int) -> str:
        return f"""
            SELECT * EXCLUDE (n, n_ones, place, held, held_ones) REPLACE (
                CASE WHEN split = 'train' AND place <= if(target = 1, held_ones, held - held_ones)
                     THEN '{split_name}' ELSE split END AS split)
            FROM (SELECT *, ({per_mille} * n + 999) // 1000 AS held, (2 * held * n_ones + n) // (2 * n) AS held_ones
                  FROM (SELECT *, count(*) OVER (PARTITION BY split) AS n,
                               sum(target) OVER (PARTITION BY split) AS n_ones,
                               row_number() OVER (PARTITION BY split, target
                                                  ORDER BY md5('42:{split_name}:' || row_id), row_id) AS place
                        FROM ({source})))"""

    return assign_holdout_sql(
        assign_holdout_sql(f"SELECT *, 'train' AS split FROM {relation}", "test", 150),
        "val",
        176,
    )


ENCODED_EXAMS = """(
    SELECT * REPLACE (CASE sex WHEN 'male' THEN 1 WHEN 'female' THEN 0 END AS sex,
                      CASE WHEN isfinite(oldpeak) THEN oldpeak END AS oldpeak),
           CASE target WHEN 0 THEN 'healthy' WHEN 1 THEN 'disease' END AS status
    FROM exams)"""

COMPLETE_EXAMS = f"""
    (SELECT * FROM {ENCODED_EXAMS} WHERE target IN (0, 1) AND {expand_template('# IS NOT NULL', FEATURES, ' AND ')})"""

CLEAN_RECORDS = f"""
    (SELECT min(row_id) AS row_id, {expand_template('#', RECORD_COLUMNS)}, count(*) AS copies FROM {COMPLETE_EXAMS} GROUP BY ALL)"""

SPLIT_RECORDS = f"({assign_split_sql(CLEAN_RECORDS)})"

TRAIN_RECORDS = f"(SELECT * FROM {SPLIT_RECORDS} WHERE split = 'train')"

SUBMITTED_FORMS = "(SELECT * REPLACE (CASE WHEN isfinite(oldpeak) THEN oldpeak END AS oldpeak) FROM intake_forms)"

REQUESTS = f"(SELECT DISTINCT ON (request_id) * FROM {SUBMITTED_FORMS})"

CLAMP_EXPRESSIONS = {
    name: f"CASE WHEN {name} IS NOT NULL THEN least(greatest({name}, {low}), {high}) END"
    for name, (low, high) in CLAMP_BOUNDS.items()
}
CLAMP_SELECT_LIST = ", ".join(
    f"{expr} AS {name}" for name, expr in CLAMP_EXPRESSIONS.items()
)

FORM_INPUTS = f"(SELECT * REPLACE ((sex = 'Male')::INT AS sex, {CLAMP_SELECT_LIST}) FROM {REQUESTS})"
