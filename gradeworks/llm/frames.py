"""Shared DataFrame helpers for the corpus operators."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gradeworks.llm.arrays import bounded_slices, lengths_to_offsets
from gradeworks.session import default_settings, set_if_unset
from gradeworks.storage import materialize

Columns = Mapping[str, np.ndarray | pa.Array]

# Bytes of text processed by NumPy at a time. Intermediate arrays are about fifty times as large.
SLICE_BYTES = 1 << 19
# Just under a multiple of the slice size, because a batch includes the row that exceeds this limit.
_BATCH_BYTES = 4_000_000


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    With the default size, off-heap copies of a text batch can make an executor run out of memory.
    """
    set_if_unset(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES)}
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes`` within a task. An oversized text gets its own slice."""
    return bounded_slices(
        lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy()), max_bytes
    )


def iter_bounded_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches within a task to limit the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def with_text_columns(
    docs: DataFrame,
    compute_columns: Callable[[pa.Array], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_columns`` to size-limited slices of texts.

    Only ``text`` is sent to Python workers. All rows and other columns are preserved, except that an output
    column replaces an existing column with the same name.
    """
    configure_arrow_batch_size(docs.sparkSession)
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_text_slices(texts, slice_bytes):
                columns = compute_columns(texts[row_slice])
                values = [
                    pa.array(columns[field.name]).cast(field.type)
                    for field in arrow_type
                ]
                yield pa.StructArray.from_arrays(values, fields=list(arrow_type))

    # Marked as nondeterministic only to stop the optimiser from duplicating the UDF call in a downstream filter.
    compute_udf = F.arrow_udf(process_batches, struct_type).asNondeterministic()
    result_col = f"_{uuid.uuid4().hex}"
    new_columns = {name: F.col(result_col)[name] for name in struct_type.names}
    return (
        docs.withColumn(result_col, compute_udf(F.col("text").cast("string")))
        .withColumns(new_columns)
        .drop(result_col)
    )


def settle(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` to shared storage and clean up its upstream shuffle files, which are no longer needed."""
    with default_settings(
        frame.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(frame.select("*"))


def is_held_out(n_folds: int = 5) -> Column:
    """Return whether a document is in the evaluation fold, which is excluded from training. False for a null id."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == 0, F.lit(False)
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_docs: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_docs`` labelled ids, sampled by hash.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and conflicts resolve to 0.
    """
    valid_df = labels.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    deduped_df = valid_df.groupBy("doc_id").agg(
        F.min("label").cast("int").alias("label")
    )
    return select_id_and_text(docs).join(
        F.broadcast(deduped_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)),
        "doc_id",
    )
