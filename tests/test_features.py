"""Tests for indicators and targets on synthetic series, with and without slicing."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from barcast.columns import BAR_KEY, INDICATOR_COLUMNS, MACD_COLUMNS, MODEL_INPUTS
from barcast.horizons import TARGET_COLUMNS
from barcast.operators.features import add_features
from barcast.operators.formulas import moving_average, relative_change, volatility
from barcast.operators.slicing import plan_slices
from barcast.sources.tables import nullify_non_finite
from tests.support import make_bars, numbered, random_walk, create_input_df, to_pandas

ALL_COLUMNS = [*MODEL_INPUTS, *TARGET_COLUMNS, "bar_no"]
WINDOWED_COLUMNS = [name for name in ALL_COLUMNS if name not in MACD_COLUMNS]
NULL = float("nan")

SHORT_SERIES = {
    "THREE": make_bars(
        "THREE",
        [10.0, 11.0, 12.0],
        open_price=[10.0, 12.0, None],
        volume=[100.0, 0.0, 50.0],
    ),
    "GAP": make_bars("GAP", [10.0, None, 12.0]),
    "ZERO": make_bars("ZERO", [5.0, 0.0, 5.0]),
    "RISING": make_bars("RISING", [float(close) for close in range(1, 21)]),
    "FALLING": make_bars("FALLING", [float(close) for close in range(20, 0, -1)]),
    "SWINGING": make_bars("SWINGING", [10.0, 11.0] * 101),
    "FLAT": make_bars("FLAT", [0.1] * 25),
    "SPIKE": make_bars("SPIKE", [1e15, *[0.1] * 7]),
}


def create_bars_df(spark, rows):
    shuffled_rows = random.Random(0).sample(numbered(rows), len(rows))
    return nullify_non_finite(create_input_df(spark, "price_bars", shuffled_rows))


@pytest.fixture(
    scope="module", params=[[], WINDOWED_COLUMNS], ids=["at once", "windows first"]
)
def short_features(spark, request):
    bars_df = create_bars_df(
        spark, [bar for series in SHORT_SERIES.values() for bar in series]
    )
    bars_df = add_features(bars_df, request.param, "bar_id")
    return (
        to_pandas(add_features(bars_df, ALL_COLUMNS, "bar_id"))
        .sort_values("bar_time")
        .groupby("ticker")
    )


@pytest.mark.parametrize(
    ("ticker", "feature", "expected"),
    [
        ("THREE", "return_1d", [NULL, 0.1, 0.090909]),
        ("THREE", "target_day", [0.1, 0.090909, NULL]),
        ("THREE", "macd_signal", [0, 0.015954, 0.056990]),
        ("THREE", "oc_gap", [NULL, 0.2, 0]),
        ("THREE", "volume_change", [NULL, -1, NULL]),
        ("GAP", "return_1d", [NULL, 0, 0.2]),
        ("GAP", "target_day", [NULL, NULL, NULL]),
        ("ZERO", "target_day", [-1, NULL, NULL]),
        ("ZERO", "return_1d", [NULL, -1, NULL]),
        ("RISING", "ma_5", [NULL] * 4 + list(range(3, 19))),
        ("RISING", "rsi_14", [NULL] * 20),
        ("RISING", "bollinger_pos", [NULL] * 19 + [0.901448]),
        ("FALLING", "rsi_14", [NULL] * 14 + [0] * 6),
        ("SWINGING", "rsi_14", [NULL] * 14 + [50] * 188),
        ("FLAT", "bollinger_pos", [NULL] * 25),
    ],
)
def test_features_match_known_values(short_features, ticker, feature, expected):
    np.testing.assert_allclose(
        short_features.get_group(ticker)[feature], expected, atol=1e-6
    )


def test_constant_close_produces_exact_zeros(short_features):
    last_row = short_features.get_group("FLAT").iloc[-1]
    assert last_row[["volatility_20", "return_20d", *MACD_COLUMNS]].tolist() == [0] * 5


def test_outlier_outside_window_does_not_affect_rolling_features(short_features):
    last_row = short_features.get_group("SPIKE").iloc[-1]
    assert (last_row.ma_5, last_row.volatility_5) == (0.1, 0)


def test_model_inputs_are_first_complete_at_bar_201(short_features):
    complete_pdf = short_features.get_group("SWINGING").dropna(
        subset=list(MODEL_INPUTS)
    )
    assert complete_pdf.bar_no.tolist() == [201, 202]


@pytest.fixture(scope="module")
def odd_rows():
    """Return long series with null gaps longer than a slice, invalid values, uneven density and corrected bars."""
    rng = random.Random(1)
    gap_closes = random_walk(2600, 1)
    gap_closes[:300], gap_closes[700:1500], gap_closes[2590:] = (
        [None] * 300,
        [None] * 800,
        [None] * 10,
    )
    invalid_values = [None, np.inf, np.nan, 0.0]
    dirty_closes = [
        rng.choice(invalid_values) if rng.random() < 0.003 else close
        for close in random_walk(1400, 2)
    ]
    sparse_closes = [
        close if index % 290 == 0 else None
        for index, close in enumerate(random_walk(1200, 3))
    ]
    rows = make_bars(
        "GAPPY",
        gap_closes,
        volume=gap_closes[::-1],
        open_price=gap_closes[400:] + gap_closes[:400],
    )
    rows += make_bars("Ø +%", dirty_closes, step=timedelta(microseconds=3))
    rows += (
        make_bars("SPARSE", sparse_closes)
        + make_bars("NO CLOSE", [None] * 600)
        + make_bars("ONE", [3.0])
    )
    return rows + [
        {**row, "close_price": rng.choice([None, 51.0])} for row in rng.sample(rows, 12)
    ]


def test_indicator_values_are_independent_of_other_requested_features(spark, odd_rows):
    bars_df = create_bars_df(spark, odd_rows)
    columns = [*BAR_KEY, *WINDOWED_COLUMNS]
    subset_df, full_df = [
        add_features(bars_df, names, "bar_id").select(*columns)
        for names in (WINDOWED_COLUMNS, ALL_COLUMNS)
    ]
    assert set(subset_df.collect()) == set(full_df.collect())


def test_slice_boundaries_adapt_to_data_density(spark, as_if_large):
    rows = (
        make_bars("HOT", [1.0] * 3000, step=timedelta(microseconds=1))
        + make_bars("HOT", [1.0] * 900)[1:]
    )
    bars_df = create_bars_df(spark, rows)
    slices = (
        plan_slices(bars_df, ["ticker"], "bar_time").assign(bars_df).groupBy("slice")
    )
    stats = (
        to_pandas(slices.agg(F.count("*"), F.min("bar_time"), F.max("bar_time")))
        .sort_values("slice")
        .to_numpy()
    )
    assert stats[:, 1].max() <= 256
    assert (stats[:-1, 3] < stats[1:, 2]).all()


def test_sample_too_large_for_one_task_is_sliced_recursively(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("barcast.operators.slicing.SAMPLES_PER_SLICE", 2)
    df = spark.range(1040).selectExpr(
        "if(id < 1000, 'hot', 'ordinary') AS ticker", "id"
    )
    slices = plan_slices(df, ["ticker"], "id").assign(df).groupBy("ticker", "slice")
    stats_pdf = to_pandas(
        slices.agg(F.count("*").alias("rows"), F.min("id").alias("start"))
    ).sort_values("start")
    hot_key_pdf = stats_pdf[stats_pdf.ticker == "hot"]
    assert (hot_key_pdf.slice.tolist(), stats_pdf.rows.iloc[-1]) == (
        list(range(len(hot_key_pdf))),
        40,
    )
    assert (
        hot_key_pdf.rows.between(2, 64).all()
        and hot_key_pdf.rows.cumsum().tolist() == stats_pdf.start.tolist()[1:]
    )


def test_formulas_support_custom_window_sizes(spark, as_if_large):
    closes = random_walk(1300, 6)
    formulas = {
        "mean_300": moving_average("close_price", 300),
        "deviation_21": volatility(21),
    }
    result_pdf = to_pandas(
        add_features(create_bars_df(spark, make_bars("A", closes)), formulas)
    ).sort_values("bar_time")
    np.testing.assert_allclose(
        result_pdf.mean_300, result_pdf.close_price.rolling(300).mean()
    )
    np.testing.assert_allclose(
        result_pdf.deviation_21, result_pdf.close_price.pct_change().rolling(21).std()
    )


def test_relative_change_propagates_nulls_without_gap_filling(spark):
    formulas = {
        "change": relative_change("close_price", 1, fill_gaps=False),
        "mean": moving_average("close_price", 2),
    }
    result_df = add_features(
        create_bars_df(spark, make_bars("A", [10.0, None, 12.0, 15.0])), formulas
    ).orderBy("bar_time")
    assert result_df.select(*formulas).collect() == [(None, None)] * 3 + [(0.25, 13.5)]


def test_add_features_rejects_column_name_collision(spark):
    with pytest.raises(ValueError, match="owned"):
        add_features(create_bars_df(spark, []).withColumn("owned", F.lit(False)))


def test_add_features_handles_empty_input(spark):
    assert (
        add_features(create_bars_df(spark, []), INDICATOR_COLUMNS, "bar_id").collect()
        == []
    )
