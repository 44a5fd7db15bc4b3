"""Tests for Platt scaling. The log loss is convex, so a zero gradient confirms that the fit minimizes it."""

import numpy as np
import pandas as pd
import pytest

from cardiosift.models.bundle import Bundle
from cardiosift.queries import preparation, scoring
from tests import brute_force


def assert_minimizes_log_loss(margins, targets, a, b, log_loss):
    positives = targets.sum()
    negatives = (1 - targets).sum()
    smoothed_labels = np.where(
        targets, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    log_p = -np.logaddexp(0, a * margins + b)
    log_q = -np.logaddexp(0, -a * margins - b)
    residuals = smoothed_labels - np.exp(log_p)
    gradient = [
        residuals.mean(),
        (residuals * (margins - margins.mean())).mean() / margins.std(),
    ]
    assert gradient == pytest.approx([0, 0], abs=1e-9)
    assert log_loss == pytest.approx(
        -(smoothed_labels * log_p + (1 - smoothed_labels) * log_q).mean(), rel=1e-9
    )


def test_every_saved_svm_is_calibrated_on_clean_records(spark, small_data, bundles):
    records = preparation.assemble_features(spark, small_data).toPandas()
    calibrations = {
        row.bundle_id: row
        for row in scoring.calibrate_margins(spark, small_data).collect()
    }
    for bundle in map(Bundle.from_row, bundles.collect()):
        inputs, (kernel, support_vectors, coefs, intercept) = (
            np.vstack(records.features),
            bundle.svm,
        )
        inputs = (inputs - bundle.scaler.mean) / bundle.scaler.scale
        kernel_matrix = (
            inputs @ support_vectors.T
            if kernel.name == "linear"
            else brute_force.rbf(inputs, support_vectors, kernel.gamma)
        )
        row = calibrations.pop(bundle.bundle_id)
        assert (row.negatives, row.positives) == tuple(np.bincount(records.label))
        assert_minimizes_log_loss(
            kernel_matrix @ coefs + intercept,
            records.label.to_numpy(),
            row.a,
            row.b,
            row.log_loss,
        )
    assert not calibrations


def test_empty_input_returns_one_row_per_bundle(spark, empty_data, bundles):
    rows = scoring.calibrate_margins(spark, empty_data).drop("bundle_id").collect()
    assert list(map(tuple, rows)) == [(0, 0, None, None, None)] * bundles.count()
