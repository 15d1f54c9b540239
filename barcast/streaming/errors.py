"""Incremental error metrics over a stream of logged forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.columns import BAR_KEY
from barcast.functions.metrics import partial_error_aggregates, pooled_error_metrics
from barcast.horizons import TARGET_COLUMNS
from barcast.operators.bloom import BloomFilter
from barcast.operators.features import add_features
from barcast.operators.forecast_log import FORECAST_KEY, with_outcomes
from barcast.operators.joins import lookup_join
from barcast.plans.inputs import price_bars
from barcast.sources.stores import HISTORY, bar_partitions
from barcast.sources.tables import read_table, nullify_non_finite
from barcast.sources.upsert_table import UpsertTable
from barcast.streaming.job import StreamJob
from barcast.workspace import checkpoint_df, resolve_output_dir


class ForecastErrorStream(StreamJob):
    """Maintains error metrics per horizon against a static price history, whose returns are computed once.

    A retry supersedes an earlier forecast, so the runs affected by a batch are re-aggregated from their latest stored
    forecasts. These partial aggregates are then merged into the metrics.
    """

    def __init__(self, output_dir: str, history: DataFrame):
        super().__init__(history.sparkSession, output_dir)
        partitions = bar_partitions(self.spark)
        self.returns = UpsertTable(
            self.spark,
            f"{output_dir}/realised_returns",
            BAR_KEY,
            partitions,
            regroups=False,
        )
        self.forecasts = UpsertTable(
            self.spark,
            f"{output_dir}/final_forecasts",
            FORECAST_KEY,
            partition_by="run_id",
        )
        self.runs = UpsertTable(
            self.spark, f"{output_dir}/run_errors", ["run_id", "horizon"]
        )
        self.metrics = UpsertTable(
            self.spark, f"{output_dir}/error_metrics", ["horizon"]
        )
        if not self.returns.has(HISTORY):
            self.returns.replace(
                add_features(history, TARGET_COLUMNS, "bar_id").select(
                    *BAR_KEY, *TARGET_COLUMNS
                ),
                HISTORY,
            )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return nullify_non_finite(stream)

    def process(self, batch: DataFrame, label: str) -> None:
        batch_keys = checkpoint_df(batch.select(*BAR_KEY).distinct())
        key_expr = f"struct({', '.join(BAR_KEY)})"
        # Without the Bloom filter, a batch too large to broadcast would shuffle all returns in the matching partitions.
        returns = BloomFilter.of(batch_keys, key_expr).possible_hits(
            self.returns.read(self.returns.parts_of(batch_keys)), key_expr
        )
        returns = lookup_join(returns, batch_keys, BAR_KEY)
        self.forecasts.upsert(
            with_outcomes(self.forecasts.newer_rows(batch, "forecast_id"), returns),
            label,
        )

        # Keep rows missing a prediction or outcome as nulls, so a run with no evaluable forecasts left is reset to empty.
        evaluable_outcome = F.when(
            F.col("predicted_return").isNotNull(), F.col("outcome")
        )
        affected_forecasts = self.forecasts.read(
            self.forecasts.parts_written(label)
        ).withColumn("outcome", evaluable_outcome)
        self.runs.upsert(
            affected_forecasts.groupBy(*self.runs.keys).agg(
                *partial_error_aggregates("outcome", "predicted_return")
            ),
            label,
        )

        weighted_mean_sql = "sum(row_count * mean) OVER (PARTITION BY horizon) / sum(row_count) OVER (PARTITION BY horizon)"
        run_aggregates = (
            self.runs.read()
            .filter("row_count > 0")
            .withColumn("horizon_mean", F.expr(weighted_mean_sql))
        )
        self.metrics.replace(
            run_aggregates.groupBy("horizon").agg(
                *pooled_error_metrics("horizon_mean")
            ),
            label,
        )


def stream_forecast_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the forecast log as a stream and return the error metrics per horizon, pooled over all runs."""
    job = ForecastErrorStream(
        resolve_output_dir(spark, output_dir, "error-stream"),
        price_bars(spark, data_dir),
    )
    job.replay(read_table(spark, data_dir, "forecast_log"), "forecast_id")
    return job.metrics.read()
