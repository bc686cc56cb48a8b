"""Running Python over Arrow batches in slices of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 2 << 20


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The array in successive parts, each within ``max_bytes`` or else a single value."""
    if len(values) <= 1 or values.nbytes <= max_bytes:
        yield values
        return
    n_parts = min(len(values), values.nbytes * 5 // (4 * max_bytes) + 1)
    for start, end in pairwise(
        len(values) * part // n_parts for part in range(n_parts + 1)
    ):
        yield from iter_slices(values[start:end], max_bytes)


def apply_batch_udf(
    function: Callable[..., pa.Array], returns: str, *arguments: Column, name: str = ""
) -> Column:
    """``function`` applied to `slices` of the ``arguments``, each an Arrow array. ``name`` is shown in query plans."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            function(*part.flatten())
            for batch in batches
            for part in iter_slices(batch)
        )

    apply.__name__ = name or _get_function_name(function)
    named = (
        argument.alias(f"argument_{number}")
        for number, argument in enumerate(arguments)
    )
    return arrow_udf(apply, returns)(struct(*named))


def apply_row_udf(
    function: Callable[..., Any], returns: str, *arguments: Column
) -> Column:
    """``function`` applied to each row's ``arguments``. Arrays of numbers arrive as NumPy arrays."""
    kind = to_arrow_type(DataType.fromDDL(returns))

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(
                map(
                    function,
                    *(column.to_numpy(zero_copy_only=False) for column in columns),
                )
            ),
            kind,
        )

    return apply_batch_udf(
        apply, returns, *arguments, name=_get_function_name(function)
    )


def _get_function_name(function: Callable) -> str:
    return getattr(function, "func", function).__name__


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return (data == ord(" ")) | (data - np.uint8(ord("\t")) <= ord("\r") - ord("\t"))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings in one array, and the offsets at which each starts and the last one ends."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of `flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
