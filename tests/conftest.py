"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest

from cardiosift.plans.preparation import prepare
from cardiosift.session import build_session
from cardiosift.sources.tables import read_table
from tests import made_up


def data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(4, {"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_data():
    """Tables with nulls, duplicate rows and duplicate keys."""
    if not os.path.isdir(data_folder("odd")):
        pytest.skip("TEST_DATA_DIR holds no folder 'odd'.")
    return data_folder("odd")


@pytest.fixture(scope="session")
def hostile_data(tmp_path_factory, small_data):
    """Small edge-case tables with ties, extreme values, constants and missing values."""
    return made_up.write_data_dir(
        tmp_path_factory.mktemp("hostile"),
        small_data,
        **made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory, small_data):
    """A dataset in which all tables are empty except the saved models and the feature dictionary."""
    tables = {
        name: [] for name in ("exams", "workbooks", "intake_forms", "holdout_scores")
    }
    return made_up.write_data_dir(
        tmp_path_factory.mktemp("empty"), small_data, **tables
    )


@pytest.fixture(scope="session")
def prepared(spark, small_data):
    return prepare(read_table(spark, small_data, "exams"))


@pytest.fixture(scope="session")
def scaled_frame(prepared):
    """The prepared rows as a pandas DataFrame indexed by `row_id`."""
    return prepared.scaled.rows.toPandas().set_index("row_id").sort_index()


@pytest.fixture(scope="session")
def bundles(spark, small_data):
    return read_table(spark, small_data, "model_bundles")


@pytest.fixture(scope="session")
def ring(spark):
    """A prepared two-feature study whose classes are not linearly separable."""
    return prepare(
        spark.createDataFrame(made_up.generate_ring_points(1500)), made_up.RING_STUDY
    )
