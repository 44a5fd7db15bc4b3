"""Model bundles: the scaler, both models and both thresholds from one training run, stored as a single table row."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc

from cardiosift.errors import InputError
from cardiosift.models.inference import Scaler
from cardiosift.models.network import Layer, Network
from cardiosift.models.svm import Kernel, Sigmoid, Svm
from cardiosift.sources.scratch import checkpoint
from cardiosift.sources.tables import create_small_df

# Number of bundles to load and serialize with the tasks per batch. Each bundle is about 50 KB.
BUNDLES_AT_ONCE = 32

COLUMN_TYPES = {
    "bundle_id": "bigint",
    "scaler_mean": "array<double>",
    "scaler_scale": "array<double>",
    "ann_w1": "array<array<double>>",
    "ann_b1": "array<double>",
    "ann_w2": "array<array<double>>",
    "ann_b2": "array<double>",
    "ann_w3": "array<double>",
    "ann_b3": "double",
    "ann_threshold": "double",
    "svm_kernel": "string",
    "svm_gamma": "double",
    "svm_vectors": "array<array<double>>",
    "svm_coefs": "array<double>",
    "svm_intercept": "double",
    "svm_a": "double",
    "svm_b": "double",
    "svm_threshold": "double",
}

_NO_BUNDLE = "There is no saved model bundle; train the models first."


@dataclass(frozen=True)
class Bundle:
    bundle_id: int
    scaler: Scaler
    network: Network
    ann_threshold: float
    svm: Svm
    sigmoid: Sigmoid
    svm_threshold: float

    @property
    def thresholds(self) -> dict[str, float]:
        return {"ann": self.ann_threshold, "svm": self.svm_threshold}

    @classmethod
    def from_row(cls, row: Row) -> Bundle:
        layers = (
            (row.ann_w1, row.ann_b1),
            (row.ann_w2, row.ann_b2),
            ([row.ann_w3], [row.ann_b3]),
        )
        vectors = np.array(row.svm_vectors).reshape(-1, len(row.scaler_mean))
        return cls(
            row.bundle_id,
            Scaler(tuple(row.scaler_mean), tuple(row.scaler_scale)),
            Network(
                tuple(
                    Layer(np.array(weights), np.array(biases))
                    for weights, biases in layers
                )
            ),
            row.ann_threshold,
            Svm(
                Kernel(row.svm_kernel, row.svm_gamma),
                vectors,
                np.array(row.svm_coefs),
                row.svm_intercept,
            ),
            Sigmoid(row.svm_a, row.svm_b),
            row.svm_threshold,
        )


def network_columns(
    scaler: Scaler, network: Network, threshold: float
) -> dict[str, object]:
    """Serialize the scaler, network and threshold to bundle columns. The network must have two hidden layers."""
    hidden1, hidden2, output = network.layers
    return {
        **_scaler_columns(scaler),
        "ann_w1": hidden1.weights.tolist(),
        "ann_b1": hidden1.biases.tolist(),
        "ann_w2": hidden2.weights.tolist(),
        "ann_b2": hidden2.biases.tolist(),
        "ann_w3": output.weights[0].tolist(),
        "ann_b3": float(output.biases[0]),
        "ann_threshold": threshold,
    }


def svm_columns(
    scaler: Scaler, svm: Svm, sigmoid: Sigmoid, threshold: float
) -> dict[str, object]:
    """Serialize the scaler, SVM, sigmoid and threshold to bundle columns."""
    return {
        **_scaler_columns(scaler),
        "svm_kernel": svm.kernel.name,
        "svm_gamma": svm.kernel.gamma,
        "svm_vectors": svm.vectors.tolist(),
        "svm_coefs": svm.coefs.tolist(),
        "svm_intercept": svm.intercept,
        "svm_a": sigmoid.a,
        "svm_b": sigmoid.b,
        "svm_threshold": threshold,
    }


def _scaler_columns(scaler: Scaler) -> dict[str, object]:
    return {"scaler_mean": list(scaler.mean), "scaler_scale": list(scaler.scale)}


def build_model_table(spark: SparkSession, columns: Mapping[str, object]) -> DataFrame:
    """Build a single-row DataFrame from all or a subset of the bundle columns."""
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in COLUMN_TYPES.items() if name in columns
    )
    return create_small_df(spark, [columns], schema)


def load_latest_bundle(bundles: DataFrame) -> Bundle:
    """Load the bundle with the highest `bundle_id`."""
    row = bundles.orderBy(desc("bundle_id")).first()
    if row is None:
        raise InputError(_NO_BUNDLE)
    return Bundle.from_row(row)


def iter_bundles(bundles: DataFrame) -> Iterator[Bundle]:
    """Yield all saved bundles in ascending `bundle_id` order, loading one at a time."""
    row = bundles.orderBy("bundle_id").first()
    if row is None:
        raise InputError(_NO_BUNDLE)
    while row is not None:
        yield Bundle.from_row(row)
        row = (
            bundles.where(col("bundle_id") > row.bundle_id).orderBy("bundle_id").first()
        )


def map_bundles(
    bundles: DataFrame, job: Callable[[list[Bundle]], DataFrame]
) -> DataFrame:
    """Apply `job` to all saved bundles, in batches to limit task size, and union the results."""
    results = []
    remaining_df = bundles.orderBy("bundle_id")
    while rows := remaining_df.head(BUNDLES_AT_ONCE + 1):
        result_df = job([Bundle.from_row(row) for row in rows[:BUNDLES_AT_ONCE]])
        if len(rows) <= BUNDLES_AT_ONCE:
            return reduce(DataFrame.unionByName, results, result_df)
        results.append(checkpoint(result_df))
        remaining_df = bundles.where(col("bundle_id") >= rows[-1].bundle_id).orderBy(
            "bundle_id"
        )
    raise InputError(_NO_BUNDLE)
