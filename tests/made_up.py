"""Synthetic test data. None of it describes a real patient, clinic or model."""

import datetime as dt
import math
import random
import shutil

import pyarrow as pa
import pyarrow.parquet as pq

from cardiosift import CARDIAC, Feature, Study
from cardiosift.sources.tables import exam_schema, form_schema, create_small_df
from tests.compare import TABLES

BASE_TIMESTAMP = dt.datetime(2024, 1, 1, 9)
DEFAULT_FEATURE_VALUES = dict(
    zip(
        CARDIAC.names,
        (50, "male", 2, 120, 220, 0, 0, 155, 0, 0.0, 2, 0, 0),
        strict=True,
    )
)
RING_STUDY = Study(
    tuple(
        Feature(name, allowed=(-2, 2), clamp=(-2, 2), dtype="double")
        for name in ("x", "y axis")
    )
)


class Stopped(Exception):
    """Raised to simulate a job being killed mid-run."""


def stop(*_args, **_kwargs):
    raise Stopped


def exam(row_id, **changes):
    metadata = {
        "site_id": 1,
        "exam_date": BASE_TIMESTAMP.date(),
        "loaded_at": BASE_TIMESTAMP,
    }
    return {
        "row_id": row_id,
        **metadata,
        **DEFAULT_FEATURE_VALUES,
        "target": 0,
        **changes,
    }


def form(request_id, **changes):
    return {
        "request_id": request_id,
        "site_id": 1,
        "submitted_at": BASE_TIMESTAMP,
        **DEFAULT_FEATURE_VALUES,
        "sex": "Male",
        **changes,
    }


def create_exams_df(spark, rows):
    return create_small_df(spark, list(rows), exam_schema())


def create_forms_df(spark, rows):
    return create_small_df(spark, list(rows), form_schema())


def generate_learnable_exams(count, seed=0):
    """Yield distinct, complete exams whose target is a noisy function of age and maximum heart rate."""
    rng = random.Random(seed)
    for row_id in range(1, count + 1):
        age = rng.randint(30, 75)
        thalach = rng.randint(90, 200)
        target = int(2 * age - thalach + rng.gauss(0, 20) > -40)
        other_features = {
            "sex": rng.choice(["male", "female"]),
            "cp": rng.randrange(4),
            "oldpeak": row_id / count,
        }
        yield exam(row_id, age=age, thalach=thalach, target=target, **other_features)


def generate_ring_points(count, seed=0):
    rng = random.Random(seed)
    for row_id in range(count):
        x, y = rng.uniform(-2, 2), rng.uniform(-2, 2)
        yield {"row_id": row_id, "x": x, "y axis": y, "target": int(x * x + y * y < 2)}


def write_data_dir(data_dir, template_dir, **tables):
    """Write the given tables using the schemas in `template_dir`, and copy the remaining tables from it."""
    for name in TABLES:
        source_path = f"{template_dir}/{name}.parquet"
        dest_path = f"{data_dir}/{name}.parquet"
        if name in tables:
            pq.write_table(
                pa.Table.from_pylist(list(tables[name]), pq.read_schema(source_path)),
                dest_path,
                row_group_size=97,
            )
        else:
            shutil.copyfile(source_path, dest_path)
    return str(data_dir)


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    feature_dictionary = [
        {
            "feature": "age",
            "feature_no": 1,
            "description": "(all in brackets)",
            "code_labels": None,
        },
        {
            "feature": "sex",
            "feature_no": 2,
            "description": "  padded \t (a) (b)",
            "code_labels": ["it's ${x}", None],
        },
        {"feature": "cp", "feature_no": 3, "description": "", "code_labels": []},
        {
            "feature": "ca",
            "feature_no": 12,
            "description": "no list",
            "code_labels": None,
        },
        {
            "feature": "Thal",
            "feature_no": 13,
            "description": "another case",
            "code_labels": ["x"],
        },
        {
            "feature": "target",
            "feature_no": 14,
            "description": "short list",
            "code_labels": ["only zero"],
        },
    ]
    return {
        "exams": list(_generate_edge_case_exams(rng)),
        "intake_forms": list(_generate_edge_case_forms(rng)),
        "holdout_scores": list(_generate_edge_case_scores(rng)),
        "feature_dictionary": feature_dictionary,
    }


def _maybe_edge_case(rng, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.08 else default


def _generate_edge_case_exams(rng):
    """Yield exams of which a third duplicate one record. `fbs` is constant; `restecg` varies only where `chol` is null."""
    for i in range(900):
        metadata = {
            "site_id": rng.choice([1, 1, 2, 3, None]),
            "exam_date": _maybe_edge_case(
                rng, BASE_TIMESTAMP.date() + dt.timedelta(rng.randrange(90)), None
            ),
            "loaded_at": BASE_TIMESTAMP + dt.timedelta(hours=rng.randrange(2000)),
        }
        row_id = (i - 450) * 10**15 + 7
        if i % 3 == 0:
            yield exam(row_id, oldpeak=rng.choice([0.0, -0.0]), **metadata)
            continue
        chol = _maybe_edge_case(rng, rng.choice([200, 240]), None, 0, 2**31 - 1)
        yield exam(
            row_id,
            age=_maybe_edge_case(rng, rng.randint(40, 43), None, -(2**31), 120),
            sex=_maybe_edge_case(
                rng, rng.choice(["male", "female"]), None, "", "Male", "male ", "1"
            ),
            cp=_maybe_edge_case(rng, rng.randrange(2), None, -1, 9),
            chol=chol,
            restecg=rng.randrange(3) if chol is None else 1,
            thalach=_maybe_edge_case(rng, 150, 60, 210),
            oldpeak=_maybe_edge_case(
                rng,
                rng.choice([0.1, rng.random()]),
                None,
                math.nan,
                math.inf,
                -math.inf,
                -1.5,
            ),
            target=_maybe_edge_case(rng, rng.randrange(2), None, 2, -1),
            **metadata,
        )


def _generate_edge_case_forms(rng):
    """Yield forms with feature values at, near and far from their bounds. One request ID has a third of the rows."""
    for request_id in range(-5, 300):
        values = {}
        for feature in CARDIAC.features:
            boundary_values = [
                bound + offset
                for bound in (*feature.allowed, *(feature.clamp or ()))
                for offset in (-1, 0, 1)
            ]
            values[feature.name] = _maybe_edge_case(
                rng,
                rng.choice(boundary_values),
                2**31 - 1,
                -(2**31),
                None,
                95,
                100,
                130,
                150,
            )
        values["sex"] = _maybe_edge_case(
            rng, rng.choice(["Male", "Female"]), None, "", "male", " Male"
        )
        values["oldpeak"] = rng.choice(
            [values["oldpeak"]] * 6 + [1.5, -0.0, math.nan, math.inf, -math.inf]
        )
        submitted_at = BASE_TIMESTAMP + dt.timedelta(hours=rng.randrange(200))
        row = form(
            request_id,
            site_id=rng.choice([1, 2, None]),
            submitted_at=submitted_at,
            **values,
        )
        yield from [row] * (170 if request_id == 0 else _maybe_edge_case(rng, 1, 2, 3))


def _generate_edge_case_scores(rng):
    """Yield holdout scores for edge-case runs.

    Covers tied, tightly clustered, constant and inverted scores, single-class splits, very small
    runs, and runs missing a split or a model.
    """
    score_fns = {
        1: lambda target: round(0.3 * target + 0.7 * rng.random(), 1),
        2: lambda target: 0.5 + (target + 3 * rng.random()) * 1e-12,
        3: lambda target: 0.5,
        4: lambda target: 0.9 - 0.8 * target,
        5: lambda target: rng.choice([0.0, -0.0, 1.0, 0.4, 0.65]),
        **{run_id: lambda target: rng.random() for run_id in range(6, 40)},
    }
    case_ids = iter(range(10**6))
    for run_id, score_fn in score_fns.items():
        for _ in range(400 if run_id < 10 else run_id):
            split = "test" if run_id == 6 else rng.choice(["val", "test"])
            target = (
                1 if (run_id, split) in ((7, "val"), (8, "test")) else rng.randrange(2)
            )
            yield {
                "case_id": next(case_ids),
                "run_id": run_id,
                "site_id": rng.choice([1, 1, 2, None]),
                "split": _maybe_edge_case(rng, split, None, "Test", "train"),
                "target": _maybe_edge_case(rng, target, None, 2),
                "ann_prob": _maybe_edge_case(
                    rng, score_fn(target), None, math.nan, 1.0000001, -1e-9, math.inf
                ),
                "svm_prob": (
                    None
                    if run_id == 9
                    else _maybe_edge_case(rng, score_fn(target), None, math.nan)
                ),
            }
