"""Standardising model inputs by their mean and population standard deviation."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barcast.arrays import to_numpy_matrix, to_numpy_array
from barcast.columns import MODEL_INPUTS
from barcast.models.linear import Moments, aggregate_moments


@dataclass(frozen=True)
class Scaler:
    """Standardises each model input x as (x - mean) / scale."""

    columns: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the scaler's columns with their standardised values, preserving column order."""
        scaled_exprs = {
            name: f"({name} - {mean!r}D) / {scale!r}D AS {name}"
            for name, mean, scale in zip(self.columns, self.means, self.scales)
        }
        return df.selectExpr(*[scaled_exprs.get(name, name) for name in df.columns])


def fit_scalers(
    df: DataFrame, subsets: Mapping[str, str], inputs: Sequence[str] = MODEL_INPUTS
) -> tuple[dict[str, Scaler], dict[str, int]]:
    """Return a fitted scaler per non-empty subset and the row count of every subset. Constant columns get scale 1.

    ``subsets`` maps names to SQL predicates on rows with no missing values. Subsets may overlap, but each row is
    processed only once, because the rows of each Arrow batch are grouped by their exact subset membership.
    """
    names = list(subsets)

    def compute_moments(batch: pa.RecordBatch) -> Iterator[tuple[str, Moments]]:
        columns = to_numpy_matrix(batch.columns[:-1]).T
        memberships = to_numpy_array(batch["membership"])
        for membership in np.unique(memberships):
            moments = Moments.of(columns.compress(memberships == membership, axis=1).T)
            yield from (
                (name, moments)
                for bit, name in enumerate(names)
                if membership >> bit & 1
            )

    bit_exprs = [
        f"if({condition}, {1 << bit}L, 0L)"
        for bit, condition in enumerate(subsets.values())
    ]
    flagged_df = df.selectExpr(
        *[f"double({name})" for name in inputs],
        f"{' | '.join(bit_exprs)} AS membership",
    )
    subset_moments = aggregate_moments(
        flagged_df.filter("membership != 0"), compute_moments
    )
    scalers = {
        name: _scaler_from_moments(inputs, subset_moments[name])
        for name in names
        if name in subset_moments
    }
    return scalers, {
        name: subset_moments[name].count if name in subset_moments else 0
        for name in names
    }


def _scaler_from_moments(inputs: Sequence[str], moments: Moments) -> Scaler:
    stddevs = np.sqrt(np.diag(moments.products) / moments.count).tolist()
    return Scaler(
        tuple(inputs),
        tuple(moments.means.tolist()),
        tuple(stddev or 1.0 for stddev in stddevs),
    )
