"""Limit Python worker memory usage for wide rows, such as texts, vectors or shards."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
# Python strings can take up to four times the memory of their UTF-8 encoding.
TEXT_SLICE_BYTES = 1 << 19


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap Arrow batches sent to Python at `BATCH_BYTES` (the default is 10,000 rows or 64 MB).

    The limit is session-wide and read when a job runs, so it is set once and never restored.
    A value already configured on the session is preserved.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    return df


def map_texts(
    convert: Callable[[str], object], batches: Iterable[pa.Array], kind: pa.DataType
) -> Iterator[pa.Array]:
    """Apply `convert` to each full text and yield results in small batches, preserving nulls."""
    for batch in batches:
        byte_lengths = pc.binary_length(batch).fill_null(0).to_numpy()
        slice_starts = np.unique(
            (np.cumsum(byte_lengths) - byte_lengths) // TEXT_SLICE_BYTES,
            return_index=True,
        )[1]
        for start, stop in pairwise([*slice_starts, len(batch)]):
            texts = batch[start:stop].to_pylist()
            yield pa.array(
                [None if text is None else convert(text) for text in texts], kind
            )
