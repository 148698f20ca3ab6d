"""Helpers for small files and directories on any file system that Spark can access.

Watermarks, reports and catalogs are stored alongside the tables, so they use the Hadoop FileSystem
API rather than the local disk of the machine that submitted the job.
"""

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import batched, chain
from typing import Any

from pyspark.sql import SparkSession

_PIECES_PER_WRITE = 50_000


def _hadoop(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _hadoop(spark, "Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getUri().getScheme() == "file":
        # Bypass local checksum files, which would make a manually edited file unreadable.
        fs = fs.getRawFileSystem()
    return fs, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly inside ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within one file system. Raises if the target already exists."""
    fs, target_path = _resolve_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_hadoop(spark, "Path")(source), target_path):
        raise OSError(f"could not move {source} to {target}")


@contextmanager
def staging_folder(
    spark: SparkSession, parent: str, prefix: str = "_staging"
) -> Iterator[str]:
    """Create a uniquely named directory in ``parent`` and delete it on exit.

    Spark's readers skip names that start with an underscore, so with the default prefix the
    directory can be placed inside a table without being read as part of it.
    """
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into memory."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def read_document(spark: SparkSession, path: str) -> Any:
    """Read a JSON document."""
    return json.loads(read_text(spark, path))


def _json_pieces(value: Any, indent: str = "") -> Iterator[str]:
    if isinstance(value, str) or not isinstance(value, Iterable):
        yield json.dumps(value)
        return
    if isinstance(value, Mapping):
        brackets = "{}"
        items = ((f"{json.dumps(str(key))}: ", item) for key, item in value.items())
    else:
        brackets = "[]"
        items = (("", item) for item in value)
    yield brackets[0]
    separator = ""
    for key_prefix, item in items:
        yield f"{separator}\n{indent}  {key_prefix}"
        yield from _json_pieces(item, f"{indent}  ")
        separator = ","
    yield f"\n{indent}{brackets[1]}" if separator else brackets[1]


def write_document(spark: SparkSession, path: str, document: Any) -> None:
    """Write a JSON document, streaming any iterators as arrays without materializing them."""
    write_text(spark, path, chain(_json_pieces(document), "\n"))


def write_text(spark: SparkSession, path: str, pieces: Iterable[str]) -> None:
    """Write to a hidden temporary file, then rename it, so readers never see a partial write."""
    fs, hadoop_path = _resolve_path(spark, path)
    temp_path = _hadoop(spark, "Path")(
        hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        for batch in batched(pieces, _PIECES_PER_WRITE):
            stream.write("".join(batch).encode("utf-8"))
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        # HDFS and object stores need the OVERWRITE option to rename onto an existing file.
        rename_enum = _hadoop(spark, "Options$Rename")
        options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = _hadoop(spark, "FileContext").getFileContext(
            fs.getUri(), fs.getConf()
        )
        context.rename(temp_path, hadoop_path, options)
