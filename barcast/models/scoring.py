"""Batch scoring and feature ablation."""

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.arrays import to_numpy_matrix, to_struct_array
from barcast.functions.numbers import all_finite_sql
from barcast.horizons import prediction_column
from barcast.models.return_model import ReturnModel


def get_input_columns(models: Mapping[str, ReturnModel]) -> list[str]:
    """Return the distinct input columns across all models."""
    return list(
        dict.fromkeys(
            name for model in models.values() for name in model.scaler.columns
        )
    )


def with_predictions(
    df: DataFrame, models: Mapping[str, ReturnModel], names: Iterable[str] = ()
) -> DataFrame:
    """Add ``pred_<name>`` for each of ``names`` (default: all models) using a single Arrow UDF.

    A prediction is null if any of that model's inputs is null. A name without a model gets an all-null column.
    """
    names = list(names or models)
    models_by_column = {
        prediction_column(name): models[name] for name in names if name in models
    }
    inputs = get_input_columns(models_by_column)

    def predict(*columns: pa.Array) -> pa.Array:
        arrays = dict(zip(inputs, columns))
        results = [
            model.predict(to_numpy_matrix([arrays[c] for c in model.scaler.columns]))
            for model in models_by_column.values()
        ]
        return to_struct_array(dict(zip(models_by_column, results)))

    if models_by_column:
        schema = ", ".join(f"{column} double" for column in models_by_column)
        # Mark the UDF nondeterministic, or Spark would copy it into any filter on a prediction and score twice.
        predict_udf = F.arrow_udf(predict, schema).asNondeterministic()
        df = df.withColumn("predicted", predict_udf(*inputs))
    prediction_exprs = [
        (
            f"predicted.{column}"
            if column in models_by_column
            else f"double(NULL) AS {column}"
        )
        for column in map(prediction_column, names)
    ]
    return df.selectExpr("*", *prediction_exprs).drop("predicted")


def compute_ablation_errors(df: DataFrame, model: ReturnModel) -> DataFrame:
    """Compute, for each feature, the baseline RMSE and the RMSE with that feature fixed at its scaler mean.

    Tasks return only sums of squared errors, to avoid transferring one prediction per row and feature.
    """
    features = list(model.scaler.columns)

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = to_numpy_matrix(batch.columns[:-1])
            targets = batch.columns[-1].to_numpy()
            base_sse = np.sum((model.predict(inputs) - targets) ** 2)
            masked_sse = []
            for column, mean in zip(inputs.T, model.scaler.means):
                original, column[:] = column.copy(), mean
                masked_sse.append(np.sum((model.predict(inputs) - targets) ** 2))
                column[:] = original
            sums = {
                "rows": np.full(len(features), len(inputs)),
                "base": np.full(len(features), base_sse),
            }
            yield pa.record_batch({"feature": features, **sums, "masked": masked_sse})

    columns = [*features, model.target_column]
    return (
        df.filter(all_finite_sql(columns))
        .selectExpr(*columns)
        .mapInArrow(
            sum_squared_errors,
            "feature string, rows bigint, base double, masked double",
        )
        .groupBy("feature")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sqrt(F.sum("base") / F.sum("rows")).alias("base_rmse"),
            F.sqrt(F.sum("masked") / F.sum("rows")).alias("masked_rmse"),
        )
        .withColumn("rmse_increase", F.col("masked_rmse") - F.col("base_rmse"))
    )
