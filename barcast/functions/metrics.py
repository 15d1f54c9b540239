"""Statistical aggregates. Drop rows with a null prediction before computing error metrics."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000


def mae(actual: Column, predicted: Column) -> Column:
    """Return the mean absolute error."""
    return F.avg(F.abs(actual - predicted))


def mse(actual: Column, predicted: Column) -> Column:
    """Return the mean squared error."""
    error = actual - predicted
    return F.avg(error * error)


def rmse(actual: Column, predicted: Column) -> Column:
    """Return the root mean squared error."""
    return F.sqrt(mse(actual, predicted))


def r2(actual: Column, predicted: Column) -> Column:
    """Return the coefficient of determination, or null for fewer than two rows.

    If the actual values are constant (zero variance), a perfect fit scores 1 and any other fit scores 0.
    """
    return _r2_from_variance(
        mse(actual, predicted),
        F.var_pop(actual),
        F.min(actual) == F.max(actual),
        F.count(actual),
    )


def _r2_from_variance(
    mean_sq_error: Column, variance: Column, is_constant: Column, row_count: Column
) -> Column:
    return F.when(
        row_count >= 2,
        F.when(is_constant, (mean_sq_error == 0).cast("double")).otherwise(
            1 - F.try_divide(mean_sq_error, variance)
        ),
    )


def directional_accuracy(actual: Column, predicted: Column) -> Column:
    """Return the fraction of rows where the values are both positive or both non-positive (including zero)."""
    return F.avg(((actual > 0) == (predicted > 0)).cast("double"))


METRICS = {
    "mae": mae,
    "rmse": rmse,
    "r2": r2,
    "directional_accuracy": directional_accuracy,
}


def error_metrics(actual: str, predicted: str) -> list[Column]:
    """Return ``agg`` expressions for ``row_count`` and the four error metrics."""
    metrics = [
        metric(F.col(actual), F.col(predicted)).alias(name)
        for name, metric in METRICS.items()
    ]
    return [F.count("*").alias("row_count"), *metrics]


def partial_error_aggregates(actual: str, predicted: str) -> list[Column]:
    """Return per-group partial aggregates that ``pooled_error_metrics`` can merge across groups."""
    aggregations = {
        "row_count": F.count,
        "mean": F.avg,
        "variance": F.var_pop,
        "least": F.min,
        "greatest": F.max,
    }
    _, *metrics = error_metrics(actual, predicted)
    return [
        *metrics,
        *[agg_fn(actual).alias(name) for name, agg_fn in aggregations.items()],
    ]


def pooled_error_metrics(pooled_mean_column: str) -> list[Column]:
    """Merge ``partial_error_aggregates`` rows into ``error_metrics``, given a column with the overall actual mean."""

    def weighted_mean(expr: str) -> Column:
        return F.sum(F.col("row_count") * F.expr(expr)) / F.sum("row_count")

    mean_sq_error = weighted_mean("rmse * rmse")
    variance = weighted_mean(f"variance + pow(mean - {pooled_mean_column}, 2)")
    return [
        F.sum("row_count").alias("row_count"),
        weighted_mean("mae").alias("mae"),
        F.sqrt(mean_sq_error).alias("rmse"),
        _r2_from_variance(
            mean_sq_error,
            variance,
            F.min("least") == F.max("greatest"),
            F.sum("row_count"),
        ).alias("r2"),
        weighted_mean("directional_accuracy").alias("directional_accuracy"),
    ]


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation over rows where both are non-null, or null if either is constant on those rows."""
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def approx_quantiles(value: Column, percentiles: Sequence[int]) -> list[Column]:
    """Return columns ``p01``, ``p50``, ... from one mergeable sketch. Each is an observed value near that rank."""
    quantiles = F.percentile_approx(
        value, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return [
        quantiles[index].alias(f"p{percentile:02d}")
        for index, percentile in enumerate(percentiles)
    ]
