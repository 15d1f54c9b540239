"""Between Arrow and NumPy inside tasks. Null on one side is NaN on the other."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa


def to_numpy_array(column: pa.Array) -> np.ndarray:
    """One Arrow column."""
    return column.to_numpy(zero_copy_only=False)


def to_numpy_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Numeric Arrow columns side by side."""
    return np.array([to_numpy_array(column) for column in columns]).T


def to_struct_array(columns: Mapping[str, np.ndarray]) -> pa.StructArray:
    """Named columns as the result of a UDF, with null for every number that is not finite."""
    fields = [
        pa.array(values, mask=~np.isfinite(values)) for values in columns.values()
    ]
    return pa.StructArray.from_arrays(fields, list(columns))
