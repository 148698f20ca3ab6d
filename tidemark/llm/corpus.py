"""Corpus table readers and column expressions shared by all operators."""

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGE_SCHEMA = "page_id bigint, url string, html string"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``<data_dir>/documents.parquet``."""
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``<data_dir>/pages.parquet``."""
    return spark.read.schema(PAGE_SCHEMA).parquet(f"{data_dir}/pages.parquet")


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce("text", lit(""))


def document_key() -> Column:
    """Return a compact join key that distinguishes rows even with null or duplicate IDs.

    The key is never null, and is equal only for rows with the same ID and text.
    """
    key = struct("doc_id", xxhash64(text_or_empty()))
    # Use a fixed type so that joins on the key need no implicit cast and preserve partitioning.
    return key.cast("struct<doc_id: bigint, text_hash: bigint>")


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def file_order_key(docs: DataFrame) -> Column:
    """Return a key that sorts input splits in file order, which may differ from partition order.

    Falls back to the partition ID if the rows do not come from a single file-based table.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return spark_partition_id()
    return struct(
        metadata["file_path"].alias("file"), metadata["file_block_start"].alias("start")
    )


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and reuse it throughout ``body``, even inside array functions."""
    return transform(array(value), lambda bound: body(bound))[0]
