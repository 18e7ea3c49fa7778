"""Arrow UDF helpers that limit memory use by batching texts by byte size, not row count."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

BATCH_BYTES = 1 << 20

# Fixed per-item overhead, so that empty items also count towards the batch size.
_ITEM_BYTES = 256
# Spark defaults to 64 MB Arrow batches, which the JVM and Python each hold twice off-heap.
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 4 << 20

BatchFunction = Callable[[list[bytes]], Iterable]


def batch_by_bytes(
    chunked_texts: Iterable[Iterable[bytes]], batch_bytes: int = BATCH_BYTES
) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Yield chunks in batches of about ``batch_bytes``, with the index of each chunk's text."""
    text_indices, batch, size = [], [], 0
    for text_index, chunks in enumerate(chunked_texts):
        for chunk in chunks:
            text_indices.append(text_index)
            batch.append(chunk)
            size += len(chunk) + _ITEM_BYTES
            if size >= batch_bytes:
                yield np.array(text_indices), batch
                text_indices, batch, size = [], [], 0
    if batch:
        yield np.array(text_indices), batch


def to_valid_utf8(text: Column) -> Column:
    """Encode text as valid UTF-8. Null becomes empty, and invalid sequences become U+FFFD."""
    return make_valid_utf8(coalesce(text.cast("string"), lit(""))).cast("binary")


def map_texts(
    docs: DataFrame,
    make_batch_fn: Callable[[], BatchFunction],
    result_type: pa.DataType,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply a batch function to ``text``. It takes UTF-8 texts and returns one value for each.

    Each task calls ``make_batch_fn`` once to create that function, so it can load a model there.
    """

    def process_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        values = ([value.as_py()] for array in arrays for value in array)
        for _, texts in batch_by_bytes(values, batch_bytes):
            yield pa.array(batch_fn(texts), result_type)

    if docs.sparkSession.conf.get(_TRANSFER_SETTING, None) is None:
        docs.sparkSession.conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)
    return arrow_udf(process_batches, from_arrow_type(result_type))(
        to_valid_utf8(col("text"))
    )
