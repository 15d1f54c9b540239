"""Single-pass linear statistics: correlations, and a ridge model per horizon with its error metrics.

The pass sums about 900 cross products per horizon. Computing them as one matrix product per Arrow batch is several
times faster than using the equivalent built-in aggregates.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barcast.arrays import to_numpy_matrix
from barcast.models.partials import PARTIAL_SCHEMA, merge_partials, to_partial_batch
from barcast.operators.splits import SPLITS


@dataclass(frozen=True, eq=False)
class Moments:
    """Row count, means and centred cross products of a set of columns. The target, if any, is the last column."""

    count: int
    means: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Moments":
        """Compute the moments of a matrix. Shifting by the first row keeps a constant column at exactly zero."""
        shifted = matrix - matrix[0]
        means = shifted.mean(axis=0)
        shifted -= means
        return cls(len(matrix), matrix[0] + means, shifted.T @ shifted)

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        count = self.count + other.count
        delta = other.means - self.means
        correction = np.outer(delta, delta) * (self.count * other.count / count)
        return Moments(
            count,
            self.means + delta * (other.count / count),
            self.products + other.products + correction,
        )

    def target_correlations(self) -> list[float | None]:
        """Return each input's Pearson correlation with the target, or None if either is constant."""
        *input_norms, target_norm = np.sqrt(np.diag(self.products))
        return [
            product / (norm * target_norm) if norm and target_norm else None
            for product, norm in zip(self.products[-1], input_norms)
        ]

    def pack(self) -> np.ndarray:
        """Serialise the moments to a flat vector."""
        return np.concatenate([[self.count], self.means, self.products.ravel()])

    @classmethod
    def unpack(cls, packed: np.ndarray) -> "Moments":
        """Deserialise a vector produced by ``pack``."""
        width = isqrt(len(packed))
        return cls(
            int(packed[0]),
            packed[1 : width + 1],
            packed[width + 1 :].reshape(width, width),
        )


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A linear model with an intercept and one weight per unscaled input."""

    intercept: float
    weights: np.ndarray

    @classmethod
    def fit(cls, moments: Moments, l2_penalty: float) -> "LinearModel":
        """Fit a ridge regression, minimising MSE plus an L2 penalty on the weights of the standardised inputs."""
        covariance = moments.products / moments.count
        scales = np.sqrt(np.diag(covariance)[:-1])
        scales[scales == 0] = 1
        penalised = covariance[:-1, :-1] / np.outer(
            scales, scales
        ) + l2_penalty * np.eye(len(scales))
        weights = np.linalg.solve(penalised, covariance[:-1, -1] / scales) / scales
        return cls(moments.means[-1] - weights @ moments.means[:-1], weights)

    def rmse(self, moments: Moments) -> float:
        """Return the root mean squared error over the rows summarised by ``moments``."""
        residual = np.append(self.weights, -1)
        variance = max(residual @ moments.products @ residual / moments.count, 0)
        return float(
            np.sqrt(variance + (self.intercept + residual @ moments.means) ** 2)
        )


def aggregate_moments(
    df: DataFrame,
    compute_moments: Callable[[pa.RecordBatch], Iterable[tuple[str, Moments]]],
) -> dict[str, Moments]:
    """Aggregate the per-batch results of ``compute_moments`` by name. Each task emits one partial result per name."""

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for name, moments in compute_moments(batch):
                totals[name] = totals[name] + moments if name in totals else moments
        yield to_partial_batch(
            {name: moments.pack() for name, moments in totals.items()}
        )

    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (Moments.unpack(left) + Moments.unpack(right)).pack()

    merged = merge_partials(df.mapInArrow(accumulate, PARTIAL_SCHEMA), merge)
    return {name: Moments.unpack(packed) for name, packed in merged.items()}


def compute_split_moments(
    df: DataFrame, inputs: Sequence[str], targets: Sequence[str]
) -> dict[tuple[str, str], Moments]:
    """Compute moments per target and split, skipping rows with a null target. Inputs must have no missing values."""

    def compute_moments(batch: pa.RecordBatch) -> Iterator[tuple[str, Moments]]:
        for split in SPLITS:
            split_batch = batch.filter(pc.equal(batch["split"], split))
            for target in targets:
                matrix = to_numpy_matrix(
                    split_batch.select([*inputs, target]).drop_null().columns
                )
                if len(matrix):
                    yield f"{target} {split}", Moments.of(matrix)

    moments_by_name = aggregate_moments(
        df.selectExpr("split", *inputs, *targets), compute_moments
    )
    return {tuple(name.split()): moments for name, moments in moments_by_name.items()}
