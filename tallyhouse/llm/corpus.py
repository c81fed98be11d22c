"""Helpers for reading a corpus, applying vectorized UDFs to its texts, and joining results back to its documents."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import quoted
from tallyhouse.joins import Lookup
from tallyhouse.llm.texts import iter_text_chunks
from tallyhouse.sources.tables import table_path
from tallyhouse.storage import get_size_bytes

# Join key for per-document results. The text hash distinguishes documents with null or duplicate ids.
DOCUMENT_KEY = ("doc_id", "text_hash")

_MIN_SPLIT_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it is too small to provide one input split per core."""
    docs = read_corpus_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    is_small = (
        get_size_bytes(spark, table_path(data_dir, "documents"))
        < n_cores * _MIN_SPLIT_BYTES
    )
    return docs.repartition(n_cores, "doc_id") if is_small else docs


def key_columns() -> list[Column]:
    """Return the column expressions for ``DOCUMENT_KEY``."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def as_doc_struct(docs: DataFrame) -> Column:
    """Pack all columns into a ``doc`` struct to avoid name collisions with intermediate columns."""
    return F.struct(*map(quoted, docs.columns)).alias("doc")


def map_texts(
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    result_type: str,
    text: Column,
) -> Column:
    """Apply ``func`` to size-bounded chunks of texts as an Arrow UDF. It must produce one result per text."""

    def apply_to_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(iter_text_chunks(batches))

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for every filter on its result.
    return F.arrow_udf(apply_to_chunks, result_type).asNondeterministic()(text)


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results``, which must have at most one row per ``DOCUMENT_KEY``, onto the documents.

    The texts are not shuffled if ``results`` is small. The original columns are returned in the ``doc`` struct.
    """
    keyed_docs = docs.select(*key_columns(), as_doc_struct(docs))
    return Lookup.of(results).join_onto(keyed_docs, DOCUMENT_KEY, how, null_safe=True)


def unpack_doc_struct(
    df: DataFrame, columns: Sequence[str], **computed: Column
) -> DataFrame:
    """Select ``columns`` from the ``doc`` struct. ``computed`` columns replace same-named ones or are appended."""
    selected = {name.lower(): F.col("doc")[name].alias(name) for name in columns}
    selected.update({name: column.alias(name) for name, column in computed.items()})
    return df.select(*selected.values())


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
