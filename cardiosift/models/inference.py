"""Batch inference on feature vector columns using Arrow UDFs."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType

# Small enough for a tile's kernel values to fit in CPU cache, and a multiple of common SIMD widths.
TILE_ROWS = 384

# Maps an (n_samples, n_features) matrix to one score per sample.
RowModel = Callable[[np.ndarray], np.ndarray]


class Scaler(NamedTuple):
    """Per-feature mean and scale, in model input order."""

    mean: tuple[float, ...]
    scale: tuple[float, ...]


def model_output(
    model: RowModel, scaler: Scaler | None = None, features_col: str = "features"
) -> Column:
    """Score an array column, applying `scaler` first if provided. The score is null if any element is null."""
    mean, scale = scaler or (0.0, 1.0)

    def predict_batch(vectors: pa.Array) -> pa.Array:
        values = (_to_matrix(vectors) - mean) / scale
        is_incomplete = np.isnan(values).any(axis=1)
        values[is_incomplete] = 0.0
        return pa.array(predict_in_tiles(model, values), mask=is_incomplete)

    return arrow_udf(predict_batch, DoubleType())(features_col)


def ablation_outputs(model: RowModel, scaler: Scaler) -> Column:
    """Score `features`, then rescore it with each element in turn replaced by its baseline from `stand_ins`.

    The result is null if any feature is null. Rescoring is skipped when a feature already equals its baseline.
    """

    def predict_batch(vectors: pa.Array, baseline_vectors: pa.Array) -> pa.Array:
        values, baselines = (
            (_to_matrix(col) - scaler.mean) / scaler.scale
            for col in (vectors, baseline_vectors)
        )
        is_incomplete = np.isnan(values).any(axis=1)
        values[is_incomplete] = baselines[is_incomplete] = 0.0
        outputs = np.repeat(
            predict_in_tiles(model, values)[:, None], 1 + values.shape[1], axis=1
        )
        for feature_idx, is_changed in enumerate((values != baselines).T):
            if is_changed.any():
                ablated = values[is_changed]
                ablated[:, feature_idx] = baselines[is_changed, feature_idx]
                outputs[is_changed, 1 + feature_idx] = predict_in_tiles(model, ablated)
        offsets = np.arange(0, outputs.size + 1, outputs.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, outputs.ravel(), mask=pa.array(is_incomplete)
        )

    return arrow_udf(predict_batch, ArrayType(DoubleType()))("features", "stand_ins")


def predict_in_tiles(model: RowModel, values: np.ndarray) -> np.ndarray:
    """Apply the model to fixed-size, zero-padded tiles.

    Matrix multiplication rounds remainder rows differently. Padding removes the remainder, so identical rows get
    bitwise-identical scores in any batch. This preserves ties and keeps streaming and batch results consistent.
    """
    padded = np.pad(values, ((0, -len(values) % TILE_ROWS), (0, 0)))
    return np.concatenate(
        [model(tile) for tile in padded.reshape(-1, TILE_ROWS, values.shape[1])]
    )[: len(values)]


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list, mapping nulls to NaN."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
