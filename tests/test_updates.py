"""Tests for streaming table updates with late, duplicate, out-of-order or interrupted input."""

import re

import pytest

from barcast.columns import MACD_COLUMNS, MODEL_INPUTS
from barcast.models.network import flatten
from barcast.sources.tables import SCHEMAS
from barcast.streaming.errors import ForecastErrorStream
from tests.support import make_bars, day, numbered, create_input_df


def make_update_message(update_id, ticker, time, **values):
    return {
        "update_id": update_id,
        "sent_at": day(0),
        "ticker": ticker,
        "bar_time": time,
        **values,
    }


def feed_and_run_stream(job, rows, table="bar_feed"):
    """Append rows to the job's input directory, then resume from its checkpoint and process all available data."""
    input_dir = f"{job.folder}/inbox"
    if rows:
        create_input_df(job.spark, table, rows).write.mode("append").parquet(input_dir)
    job.start(
        job.spark.readStream.schema(SCHEMAS[table]).parquet(input_dir)
    ).awaitTermination()


def test_forecast_updated_to_null_is_removed_from_metrics(spark, tmp_path):
    def make_forecast(forecast_id, horizon, prediction):
        key = {"run_id": 1, "ticker": "A", "bar_time": day(0), "horizon": horizon}
        return {**key, "forecast_id": forecast_id, "predicted_return": prediction}

    job = ForecastErrorStream(
        str(tmp_path),
        create_input_df(
            spark, "price_bars", numbered(make_bars("A", [1.0] + [2.0] * 5))
        ),
    )
    feed_and_run_stream(
        job,
        [make_forecast(1, "day", 0.5), make_forecast(5, "week", 0.75)],
        "forecast_log",
    )
    assert sorted(job.metrics.read().select("horizon", "mae").collect()) == [
        ("day", 0.5),
        ("week", 0.25),
    ]
    feed_and_run_stream(
        job,
        [make_forecast(2, "day", None), make_forecast(4, "week", 9.0)],
        "forecast_log",
    )
    assert job.metrics.read().select("horizon", "mae").collect() == [("week", 0.25)]
