"""Read JSON Lines files as raw text so that no data is lost before validation."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    left,
    length,
    lit,
    octet_length,
    replace,
    sha2,
    substring_index,
    url_decode,
    url_encode,
    when,
    xxhash64,
)

from tidemark import storage
from tidemark.sources.tables import file_stream, list_files

# A ``file=<name>.parts`` directory holds the part files of one logical file.
_PARTS_SUFFIX = ".parts"
_MAX_NAME_LENGTH = 240
# Lookup table of file names too long for a directory name, relative to the landing directory.
_LONG_NAMES = "_names/long"
# Split on line feeds only; a preceding carriage return is valid JSON whitespace.
_LINE_END = "\n"


def list_line_files(spark: SparkSession, path: str) -> DataFrame:
    """List the files that :func:`read_lines` would read, without opening them.

    Each row has a ``file_name``, the IDs of its ``parts`` and a ``stamp``, which is a fingerprint
    of their paths, sizes and modification times.
    """
    parts_df = _with_file_name(list_files(spark, path), col("path"), path)
    return parts_df.groupBy("file_name").agg(
        collect_list(xxhash64("path")).alias("parts"),
        bit_xor(xxhash64("path", "length", "modified_at")).alias("stamp"),
    )


def read_lines(
    spark: SparkSession, path: str, part_ids: Collection[int] | None = None
) -> DataFrame:
    """Read a file, a glob or all files under a directory as ``(file_name, line)``.

    If ``part_ids`` from :func:`list_line_files` are given, only those files are opened.
    """
    text_df = spark.read.options(lineSep=_LINE_END, recursiveFileLookup=True).text(path)
    if part_ids is not None:
        ids = ", ".join(f"{part_id:d}L" for part_id in part_ids)
        text_df = text_df.filter(
            f"xxhash64(_metadata.file_path) IN ({ids})" if ids else "false"
        )
    return _to_named_lines(text_df, path)


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files that arrive anywhere under ``folder`` as ``(file_name, line)``."""
    return _to_named_lines(
        file_stream(spark, files_per_batch).text(folder, lineSep=_LINE_END), folder
    )


def parts_partition_column(file_name: Column) -> Column:
    """Build the partition column that groups part files into one logical file on read.

    The name is URL-encoded with ``~`` in place of ``%`` to avoid double escaping by Spark or in a
    URI. Names too long for a directory are hashed; :func:`store_long_names` saves the mapping.
    """
    name = when(_is_long_name(file_name), sha2(file_name, 256)).otherwise(
        _escape_file_name(file_name)
    )
    return concat(name, lit(_PARTS_SUFFIX)).alias("file")


def store_long_names(lines: DataFrame, landing_dir: str) -> None:
    """Write the lookup table that readers use to restore hashed ``file_name`` values."""
    name = col("file_name")
    names_df = lines.select(name).distinct().filter(_is_long_name(name))
    if not names_df.isEmpty():
        lookup_df = names_df.select(
            sha2(name, 256).alias("file_name"), name.alias("long_name")
        )
        lookup_df.write.parquet(f"{landing_dir}/{_LONG_NAMES}")


def _escape_file_name(file_name: Column) -> Column:
    encoded = replace(url_encode(file_name), lit("*"), lit("%2A"))
    return replace(encoded, lit("%"), lit("~"))


def _is_long_name(file_name: Column) -> Column:
    # Escaping at most triples the byte length, so most names can be ruled out without escaping.
    may_be_long = octet_length(file_name) > _MAX_NAME_LENGTH // 3
    return may_be_long & (length(_escape_file_name(file_name)) > _MAX_NAME_LENGTH)


def _with_file_name(df: DataFrame, path: Column, landing_dir: str) -> DataFrame:
    parent_dir = substring_index(substring_index(path, "/", -2), "/", 1)
    value = substring_index(parent_dir, "=", -1)
    escaped = replace(
        left(value, length(value) - len(_PARTS_SUFFIX)), lit("~"), lit("%")
    )
    is_part_file = parent_dir.startswith("file=") & parent_dir.endswith(_PARTS_SUFFIX)
    named_df = df.withColumn(
        "file_name", when(is_part_file, url_decode(escaped)).otherwise(path)
    )
    if not storage.exists(df.sparkSession, f"{landing_dir}/{_LONG_NAMES}"):
        return named_df
    lookup_df = df.sparkSession.read.parquet(f"{landing_dir}/{_LONG_NAMES}")
    original_name = coalesce("long_name", "file_name")
    return named_df.join(lookup_df, "file_name", "left").withColumn(
        "file_name", original_name
    )


def _to_named_lines(text_df: DataFrame, landing_dir: str) -> DataFrame:
    named_df = _with_file_name(text_df, col("_metadata.file_path"), landing_dir)
    return named_df.select("file_name", col("value").alias("line"))
