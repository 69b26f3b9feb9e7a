"""Small pieces of Arrow batches, so that one task's memory does not depend on how long texts are."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 2 << 20
SENT_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
SENT_BYTES = 4 << 20


def send_small_batches(spark: SparkSession) -> None:
    """Lets Spark send Python workers about ``SENT_BYTES`` of rows at a time, unless the session has a setting of its own.

    Spark's default is 64 MB, which each task holds several times over, in its executor and in its worker. The setting
    stays on the session, because Spark reads it when results are computed, not when they are planned.
    """
    if spark.conf.get(SENT_BYTES_CONF, None) is None:
        spark.conf.set(SENT_BYTES_CONF, str(SENT_BYTES))


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in slices of at most ``max_bytes`` of text (or one longer row).

    Memory that Arrow no longer uses goes back to the system after each batch: workers outlive their tasks, and would
    keep it while they wait for the next.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(text_lengths(batch.column(column)))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop
        del batch
        pa.default_memory_pool().release_unused()


def text_lengths(texts: pa.Array) -> np.ndarray:
    """Bytes of each text; 0 for null."""
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def text_bytes(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; empty for null."""
    kind = pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()
    return [value or b"" for value in texts.cast(kind).to_pylist()]
