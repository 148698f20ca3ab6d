"""Working space in the folder that the whole cluster shares, ``spark.checkpoint.dir``.

Intermediate results kept there outlive any executor.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tidemark import storage
from tidemark.session import is_single_process


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode.

    Local mode falls back to a temporary directory that is removed when the process exits.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_single_process(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tidemark-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path under the scratch root."""
    return f"{get_scratch_root(spark)}/tidemark/{prefix}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Create a directory under the scratch root that is removed when the context exits."""
    return storage.staging_folder(spark, f"{get_scratch_root(spark)}/tidemark", prefix)


def checkpoint_to_scratch(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to scratch space so later steps do not recompute it."""
    spark = frame.sparkSession
    root = get_scratch_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return frame.checkpoint()


@contextmanager
def temporary_table(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``frame`` as Parquet in scratch space until the context exits.

    Every step in the context sees the same rows and benefits from column pruning.
    """
    spark = frame.sparkSession
    with temporary_folder(spark, "table") as temp_dir:
        frame.write.parquet(f"{temp_dir}/rows")
        yield spark.read.schema(frame.schema).parquet(f"{temp_dir}/rows")
