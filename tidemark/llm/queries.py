"""Predefined corpus queries: functions of ``(spark, data_dir)`` that use production settings."""

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from tidemark.llm.corpus import read_documents, file_order_key
from tidemark.llm.exact_dedup import find_exact_duplicates
from tidemark.llm.line_dedup import MIN_SITES, remove_boilerplate_lines
from tidemark.llm.mixing import Curriculum, plan_mix
from tidemark.llm.packing import tokenize_and_chunk, pack_chunks
from tidemark.llm.pseudonyms import pseudonymise
from tidemark.llm.quality import score_quality, train_quality_model
from tidemark.llm.simhash import find_near_duplicates
from tidemark.llm.substring_dedup import remove_repeated_passages

logger = logging.getLogger(__name__)

# Averaged over training, source weights cycle through 5, 2 and 1. The highest weights decay while
# the lowest ramp up.
TRAINING_CURRICULUM = Curriculum(
    [(6, 5, 4), (2, 2, 2), (0.5, 0.75, 2)], volume=1.5, max_epochs=2
)
TOKENIZER_FILE = "byte_bpe_50k.json"
# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.tidemark.pseudonym.secret"
_INSECURE_DEMO_KEY = "trial key that protects nothing"


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id to keep."""
    return find_exact_duplicates(read_documents(spark, data_dir))


EXACT_COPY_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document substring deduplication statistics and a digest of the remaining text."""
    deduped = remove_repeated_passages(read_documents(spark, data_dir))
    removed_bytes = aggregate(
        "removed",
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return deduped.select(
        "doc_id",
        (length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the unlabelled corpus."""
    docs = read_documents(spark, data_dir)
    return score_quality(docs, train_quality_model(docs)).select(
        "doc_id", "quality_score", "kept"
    )


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents and return each chunk's position, with a checksum instead of its token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_and_chunk(docs, tokenizer_file, split=file_order_key(docs))
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's positions after packing the corpus into 2,048-token sequences."""
    return packing_layout(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and positions in the training curriculum."""
    plan = plan_mix(read_documents(spark, data_dir), TRAINING_CURRICULUM)
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        array_min("positions").alias("first_position"),
        array_max("positions").alias("last_position"),
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines that appear in five or more sources."""
    cleaned = remove_boilerplate_lines(read_documents(spark, data_dir))
    removed_count = size("removed_lines").cast("bigint")
    return cleaned.select("doc_id", "text", removed_count.alias("n_removed_lines"))


TEXTS_WITHOUT_BOILERPLATE_SQL = f"""
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
), trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines
), judged AS (
    SELECT *, content != ''
        AND count(DISTINCT [source]) OVER (PARTITION BY content) >= {MIN_SITES} AS goes
    FROM trimmed
), cleaned AS (
    SELECT doc_id, count(*) FILTER (goes) AS removed,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), '') AS text
    FROM judged GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(removed, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)"""


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by format-preserving pseudonyms."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, _INSECURE_DEMO_KEY)
    if key == _INSECURE_DEMO_KEY:
        logger.warning(
            "%s is not set; anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    pseudonymised = pseudonymise(read_documents(spark, data_dir), key.encode())
    return pseudonymised.select(
        "doc_id", "text", size("replaced").cast("bigint").alias("n_replaced")
    )
