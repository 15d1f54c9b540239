"""Tests for shuffle volume in the forecast error stream."""

from barcast.operators.joins import lookup_join
from barcast.settings import BROADCAST_ROWS
from barcast.streaming import errors
from tests.support import make_bars, override_conf, day, numbered, create_input_df


def test_batch_above_broadcast_threshold_shuffles_only_required_returns(
    spark, tmp_path, monkeypatch
):
    shuffled_row_counts = []

    def lookup_join_spy(returns_df, *args):
        shuffled_row_counts.append(returns_df.count())
        return lookup_join(returns_df, *args)

    monkeypatch.setattr(errors, "lookup_join", lookup_join_spy)
    history_df = create_input_df(
        spark, "price_bars", numbered(make_bars("A", [1.0] + [2.0] * 300))
    )
    forecast = {
        "run_id": 1,
        "ticker": "A",
        "bar_time": day(0),
        "horizon": "day",
        "predicted_return": 0.5,
    }
    job = errors.ForecastErrorStream(str(tmp_path), history_df)
    with override_conf(spark, {BROADCAST_ROWS.key: 0}):
        job.process(
            create_input_df(spark, "forecast_log", numbered([forecast], "forecast_id")),
            "batch-0",
        )
    assert shuffled_row_counts == [1]
    assert job.metrics.read().select("horizon", "mae").collect() == [("day", 0.5)]
