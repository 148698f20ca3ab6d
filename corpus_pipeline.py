"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` applied to the previous stage's full output.
All but the last return rows of ``docs`` with their columns unchanged. Null texts are treated as
empty and dropped by the first stage; duplicate rows are dropped by the second. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.corpus import read_documents
from tidemark.llm.exact_dedup import drop_exact_duplicates
from tidemark.llm.mixing import mix_sources
from tidemark.llm.quality import drop_low_quality, train_quality_model
from tidemark.llm.queries import TRAINING_CURRICULUM, packing_layout
from tidemark.llm.simhash import drop_near_duplicates
from tidemark.scratch import new_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the documents and drop low-quality and empty texts."""
    return drop_low_quality(docs, train_quality_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each cluster linked by SimHash Hamming distance <= 3."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample each document up to twice to meet its source's target, sorted in training order."""
    return mix_sources(docs, TRAINING_CURRICULUM)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign the chunks of every row, including duplicates, to 2,048-token sequences."""
    return packing_layout(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet`` and return the last one's result.

    Every stage's result is written as Parquet to a new folder under ``spark.checkpoint.dir`` and
    read back, so a lost executor never sets the job back by more than part of a stage.
    """
    docs = read_documents(spark, sf_dir)
    checkpoint_dir = new_folder(spark, "corpus")
    for stage_name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{checkpoint_dir}/{stage_name}")
        docs = spark.read.schema(stage_df.schema).parquet(
            f"{checkpoint_dir}/{stage_name}"
        )
    return docs
