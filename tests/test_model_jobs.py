"""Tests for model training and diagnostic jobs, using NumPy references and held-out accuracy."""

import numpy as np
import pandas as pd
import pytest

from barcast.columns import MODEL_INPUTS
from barcast.plans import forecast
from barcast.plans.inputs_sql import SHARED_CTES
from tests.support import read_csv_folder, run_sql


@pytest.fixture(scope="module")
def clean(small_data):
    return run_sql(f"{SHARED_CTES} FROM clean", small_data)


@pytest.fixture(scope="module")
def month(clean):
    return clean[clean.horizon == "month"]


def read_model_row(path, horizon="month"):
    return pd.read_parquet(path).set_index("horizon").loc[horizon]


def predict(model, features_pdf):
    activations = (
        features_pdf[model.feature_columns].to_numpy() - model.scaler_mean
    ) / model.scaler_scale
    for layer in model.layers:
        output = activations @ np.stack(layer["weights"]) + layer["bias"]
        activations = output.clip(min=0)
    return output[:, 0]


def rmse(labels_pdf, predictions):
    return np.sqrt(np.mean((labels_pdf.y - predictions) ** 2))


def test_forecast_run_exceeds_monthly_directional_accuracy_threshold(
    spark, large_data, tmp_path
):
    forecast.forecast_run(spark, large_data, str(tmp_path))
    (month_metrics,) = [
        row
        for row in read_csv_folder(tmp_path / "metrics")
        if row["target"] == "target_month"
    ]
    assert float(month_metrics["test_directional_accuracy"]) > 0.54
