"""The fitted return model and its table storage format."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.horizons import HORIZONS
from barcast.models.network import Layers, forward_pass
from barcast.models.scaler import Scaler
from barcast.sources import storage
from barcast.sources.outputs import write_table
from barcast.sources.tables import SCHEMAS, create_literal_df

MODELS_FOLDER = "models"

# Multiply rows in fixed-size tiles so that equal inputs give bit-identical predictions in any batch.
_TILE_ROWS = 576


@dataclass(frozen=True, eq=False)
class ReturnModel:
    """A fitted network with its scaler, input columns (``scaler.columns``) and target column name."""

    target_column: str
    scaler: Scaler
    layers: Layers

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return one prediction per row of unscaled inputs, or NaN where an input is missing."""
        is_valid = np.isfinite(inputs).all(axis=1)
        predictions = np.empty(len(inputs))
        means = np.array(self.scaler.means)
        scales = np.array(self.scaler.scales)
        tile = np.zeros((_TILE_ROWS, len(means)), order="F")
        with np.errstate(invalid="ignore", over="ignore"):
            for start in range(0, len(inputs), _TILE_ROWS):
                rows = inputs[start : start + _TILE_ROWS]
                np.divide(rows - means, scales, out=tile[: len(rows)])
                predictions[start : start + _TILE_ROWS] = forward_pass(
                    self.layers, tile
                )[-1][: len(rows), 0]
        return np.where(is_valid, predictions, np.nan)


def models_from_table(models_df: DataFrame) -> dict[str, ReturnModel]:
    """Deserialise a table with the ``saved_models`` schema, one row per model, into models keyed by horizon."""
    models = {
        row.horizon: ReturnModel(
            row.target_column,
            Scaler(
                tuple(row.feature_columns),
                tuple(row.scaler_mean),
                tuple(row.scaler_scale),
            ),
            [(np.array(layer.weights), np.array(layer.bias)) for layer in row.layers],
        )
        for row in models_df.collect()
    }
    return {horizon: models[horizon] for horizon in HORIZONS if horizon in models}


def models_to_table(
    spark: SparkSession, models: Mapping[str, ReturnModel]
) -> DataFrame:
    """Serialise models to a DataFrame; the inverse of ``models_from_table``."""
    rows = [
        (
            horizon,
            model.target_column,
            model.scaler.columns,
            model.scaler.means,
            model.scaler.scales,
            [
                {"weights": weights.tolist(), "bias": bias.tolist()}
                for weights, bias in model.layers
            ],
        )
        for horizon, model in models.items()
    ]
    return create_literal_df(spark, rows, SCHEMAS["saved_models"])


def save_models(
    spark: SparkSession, models: Mapping[str, ReturnModel], output_dir: str
) -> None:
    """Write each model to its ``models/horizon=<name>`` partition, preserving the partitions of other horizons."""
    write_table(
        models_to_table(spark, models),
        output_dir,
        MODELS_FOLDER,
        partition_by="horizon",
        keep_others=True,
    )


def load_models(
    spark: SparkSession, output_dir: str, horizons: Collection[str] = HORIZONS
) -> dict[str, ReturnModel]:
    """Load the models written by ``save_models`` in the order of ``horizons``, skipping any that are missing."""
    return read_models(spark, f"{output_dir}/{MODELS_FOLDER}", horizons)


def read_models(
    spark: SparkSession, models_dir: str, horizons: Collection[str] = HORIZONS
) -> dict[str, ReturnModel]:
    """Like ``load_models``, but take the path of the models directory itself."""
    if not storage.exists(spark, models_dir):
        return {}
    models_df = spark.read.schema(SCHEMAS["saved_models"]).parquet(models_dir)
    models = models_from_table(models_df.filter(F.col("horizon").isin(list(horizons))))
    return {horizon: models[horizon] for horizon in horizons if horizon in models}
