"""Helpers for identifying documents and passing batches of text to NumPy code on executors."""

from collections.abc import Callable, Iterator, Sequence
from typing import Generic, TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

WHITE_SPACE = " \t\n\v\f\r"

# Keep batches small: vectorised code uses a few dozen bytes of memory per byte of text.
_BATCH_BYTES = 1 << 19

Built = TypeVar("Built")


def doc_id() -> Column:
    """Cast the `doc_id` column from any integer type to `bigint`."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def to_utf8_bytes(column: str = "text") -> Column:
    """Convert a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def document_key() -> Column:
    """Build the key that identifies and sorts documents: ID (nulls last), then text hash.

    Only duplicate rows share a key, so null or reused IDs neither conflate texts nor cause skew.
    """
    key = F.struct(
        F.isnull("doc_id"), F.zeroifnull(doc_id()), F.xxhash64(to_utf8_bytes())
    )
    # Match the stored type exactly, so joins avoid a cast and the extra shuffle it would cause.
    return key.cast("struct<lacks_id boolean, id bigint, text_hash bigint>").alias(
        "document_key"
    )


def iter_batch_slices(texts: pa.Array, batch_bytes: int) -> Iterator[slice]:
    """Yield slices covering about `batch_bytes` each, without splitting individual texts."""
    start, n_bytes = 0, 0
    for end, length in enumerate(pc.binary_length(texts).to_pylist(), start=1):
        n_bytes += length
        if n_bytes >= batch_bytes or end == len(texts):
            yield slice(start, end)
            start, n_bytes = end, 0


def iter_text_batches(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield the texts in order, in batches of about half a megabyte."""
    return (
        texts[batch].to_pylist() for batch in iter_batch_slices(texts, _BATCH_BYTES)
    )


def per_text(
    func: Callable[..., Sequence],
    result_type: str,
    *extra_cols: Column,
    column: str = "text"
) -> Column:
    """Apply `func` to a text column as a batched Arrow UDF.

    `func` receives a list of texts and the matching rows of `extra_cols` as Arrow arrays, and
    returns one value per text.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        texts, *extras = columns
        results = [
            pa.array(
                func(texts[batch].to_pylist(), *(col[batch] for col in extras)),
                arrow_type,
            )
            for batch in iter_batch_slices(texts, _BATCH_BYTES)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(apply_in_batches, spark_type)(to_utf8_bytes(column), *extra_cols)


class WorkerCache(Generic[Built]):
    """Builds an object from broadcast data once per Python worker and caches it across tasks.

    `data` must be bounded in size and contain only built-in, NumPy or Arrow types.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Built], *data: object
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self) -> Built:
        """Return this worker's instance, building it on first access."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["data"])
        return state["built"]
