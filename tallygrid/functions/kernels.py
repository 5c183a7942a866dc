"""Turn a function over Arrow arrays into a function over columns."""

import sys
from collections.abc import Callable
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Kernels travel with their tasks, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

# A kernel sees about this much input at a time, so its temporary arrays stay in the CPU's cache.
SLICE_BYTES = 1 << 20


def arrow_kernel(
    return_type: str,
) -> Callable[[Callable[..., pa.Array]], Callable[..., Column]]:
    """Decorate a function of equally long Arrow arrays; it is then called with column names."""

    def decorate(function: Callable[..., pa.Array]) -> Callable[..., Column]:
        def in_slices(*arrays: pa.Array) -> pa.Array:
            pieces = (
                function(*(a[rows] for a in arrays))
                for rows in split_batch_by_bytes(arrays[0])
            )
            return pa.concat_arrays(list(pieces))

        in_slices.__name__ = function.__name__

        @wraps(function)
        def over_columns(*columns: str) -> Column:
            return F.arrow_udf(in_slices, return_type)(*columns)

        return over_columns

    return decorate


def split_batch_by_bytes(data: pa.Array | pa.RecordBatch) -> list[slice]:
    """Cut the rows of a batch into runs of about ``SLICE_BYTES``."""
    step = 1 + len(data) * SLICE_BYTES // (1 + data.nbytes)
    return [slice(start, start + step) for start in range(0, len(data), step)]


def build_nullable_struct(
    present: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.StructArray:
    """Structs from fields that have a value only for the ``present`` rows; other rows are null."""
    positions = pa.array(np.cumsum(present) - 1, mask=~present)
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields)).take(
        positions
    )
