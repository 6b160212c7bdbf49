"""Limit Python task memory by sizing batches by text bytes rather than row count."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches at row boundaries into slices with about `target_bytes` of `text`."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // target_bytes
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), batch.num_rows]
        ):
            yield batch.slice(start, end - start)
