"""Split Arrow batches into size-bounded slices for processing with NumPy."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from adtally.llm.ragged import sizes_to_offsets, run_offsets

# Small enough that the arrays derived from a slice of text fit in the CPU cache.
SLICE_BYTES = 256 * 1024


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose total size, excluding the last row, is less than ``limit``."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(sizes_to_offsets(sizes)[:-1] // limit).tolist()
        )
    )


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Iterate over consecutive slices of about ``limit`` bytes. Individual texts are never split."""
    return (
        texts[row_slice]
        for row_slice in slice_by_size(
            pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit
        )
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to slices of ``text`` in an Arrow UDF. It must return one value per row.

    Invalid UTF-8 bytes are converted to replacement characters first.
    """

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts)]
        )

    return F.arrow_udf(apply_to_slices, return_type)(F.make_valid_utf8(text))


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *key_cols: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Stream one iterator of batches per group. The partition must be sorted by the non-null ``key_cols``."""

    def iter_key_runs() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[name].to_numpy(zero_copy_only=False) for name in key_cols]
            for start, end in pairwise(run_offsets(*columns).tolist()):
                yield [column[start] for column in columns], batch[start:end]

    return (
        map(itemgetter(1), group)
        for _, group in groupby(iter_key_runs(), itemgetter(0))
    )
