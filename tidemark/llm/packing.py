"""Pack documents into fixed-length training sequences, splitting only oversized documents.

Packing is planned on a histogram of chunk lengths, which has one entry per possible length
regardless of corpus size. Spark then ranks the chunks of each length in input order and distributes
them evenly across the configurations that use that length. Each configuration's sequences are
therefore spread over the whole input, so packing preserves the overall training order.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    get,
    lit,
    make_valid_utf8,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tidemark.functions.general import exact_product
from tidemark.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
    slice_by_size,
)
from tidemark.llm.configuration_lp import Configuration, plan_sequences
from tidemark.llm.corpus import row_struct, text_or_empty
from tidemark.llm.running_totals import sum_by_bucket, with_prefix_sum
from tidemark.llm.tokens import WordEncoder, check_byte_level_bpe
from tidemark.scratch import checkpoint_to_scratch
from tidemark.sources.tables import literal_table

MAX_SEQUENCE_LENGTH = 2048

_TOKEN_ID_DTYPE = np.dtype("<u4")
_TEXT_BYTES_PER_BATCH = 8 << 20
_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
# A slot covers the positions for one chunk length across all sequences of one configuration.
_SLOT_FIELDS = ("configuration", "sequences", "per_sequence", "offset")


def _build_chunk_batch(
    docs: pa.RecordBatch, token_ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunk_counts = -(-token_counts // capacity)
    doc_indices = np.repeat(np.arange(len(token_counts)), chunk_counts)
    chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    end = (
        token_counts[doc_indices]
        - (chunk_counts[doc_indices] - 1 - chunk_indices) * capacity
    )
    start = np.maximum(end - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": to_binary_array(
                token_ids, sizes_to_offsets(end - start) * _TOKEN_ID_DTYPE.itemsize
            ),
            "split": docs["split"].take(doc_indices),
        }
    )


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = 0,
    split: Column | None = None,
) -> DataFrame:
    """Tokenize documents, append ``eos_token_id``, and chunk those longer than ``capacity``.

    Only a document's first chunk can be shorter than ``capacity``. Each chunk has a ``doc_id``, an
    index ``piece``, a ``start`` and ``length`` in tokens, and token ``ids`` as little-endian 32-bit
    integers. Null or empty text produces just the EOS token. Duplicate rows and rows with a null id
    are processed normally. Other columns are ignored, and empty input returns an empty DataFrame.

    Each chunk also records its input ``split``, which defaults to the partition id.
    ``tokenizer_file`` must be a byte-level BPE; it is read on the driver and sent to the executors.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    check_byte_level_bpe(tokenizer_json)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or WordEncoder(tokenizer_json)
            byte_lengths = pc.binary_length(batch["text"]).to_numpy()
            for row_slice in slice_by_size(byte_lengths, _TEXT_BYTES_PER_BATCH):
                token_ids, offsets = encoder.encode(batch["text"][row_slice])
                token_ids = np.insert(token_ids, offsets[1:], eos_token_id).astype(
                    _TOKEN_ID_DTYPE, copy=False
                )
                yield _build_chunk_batch(
                    batch[row_slice], token_ids, np.diff(offsets) + 1, capacity
                )

    text = make_valid_utf8(text_or_empty()).alias("text")
    split = spark_partition_id() if split is None else split
    texts = docs.select(col("doc_id").cast("bigint"), text, split.alias("split"))
    return texts.mapInArrow(
        tokenize_batches, StructType.fromDDL(_CHUNK_SCHEMA).add(texts.schema["split"])
    )


def _build_slots(spark: SparkSession, plan: Mapping[Configuration, int]) -> DataFrame:
    """Build a lookup of ``slots`` and total chunk count (``places``) by length (``group``)."""
    slots = defaultdict(list)
    chunk_counts = defaultdict(int)
    for config_index, (configuration, num_sequences) in enumerate(plan.items()):
        offset = 0
        for length, count in configuration:
            slots[length].append(
                dict(zip(_SLOT_FIELDS, (config_index, num_sequences, count, offset)))
            )
            chunk_counts[length] += num_sequences * count
            offset += length * count
    rows = [
        {"group": length, "places": chunk_counts[length], "slots": slots[length]}
        for length in slots
    ]
    slot_ddl = ", ".join(f"{name}: bigint" for name in _SLOT_FIELDS)
    return literal_table(
        spark, rows, f"group bigint, places bigint, slots array<struct<{slot_ddl}>>"
    )


def _scale_and_round(value: Column, numerator: Column, denominator: Column) -> Column:
    """Round ``value * numerator / denominator`` to the nearest integer without overflow."""
    dividend = 2 * exact_product(value, numerator) + denominator
    return call_function("div", dividend, 2 * denominator)


def _assign_slot(rank: Column, num_chunks: Column, slots: Column) -> Column:
    """Map a chunk's rank among same-length chunks to a ``slot`` and its ``rank`` in that slot.

    Slots are filled in order, each taking an evenly spaced subset of the unassigned chunks.
    """

    def make_state(rank: Column, num_chunks: Column, slot: Column) -> Column:
        return struct(
            rank.alias("rank"), num_chunks.alias("places"), slot.alias("slot")
        )

    def try_assign(acc: Column, slot: Column) -> Column:
        rank, num_chunks = acc["rank"], acc["places"]
        slot_size = slot["sequences"] * slot["per_sequence"]
        num_assigned = _scale_and_round(rank, slot_size, num_chunks)
        return (
            when(acc["slot"].isNotNull(), acc)
            .when(
                _scale_and_round(rank + 1, slot_size, num_chunks) > num_assigned,
                make_state(num_assigned, slot_size, slot),
            )
            .otherwise(
                make_state(rank - num_assigned, num_chunks - slot_size, acc["slot"])
            )
        )

    return aggregate(slots, make_state(rank, num_chunks, get(slots, -1)), try_assign)


def pack_chunks(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``, aiming to minimise the sequence count.

    Requires ``doc_id``, ``piece``, a ``length`` from 1 to ``capacity``, and ``split``, which is
    dropped. Other columns are preserved; existing ``sequence_id`` and ``offset`` are overwritten.
    Sequences are filled without gaps. Their ids approximately follow input split order, more
    closely for larger corpora. Duplicate chunks are each packed, and the result is deterministic.
    """
    keyed_chunks = checkpoint_to_scratch(
        chunks.drop("sequence_id", "offset").select(
            row_struct().dropFields("split").alias("row"),
            col("length").cast("bigint").alias("group"),
            struct("split").alias("lane"),
            xxhash64("doc_id", "piece").alias("draw"),
            lit(1).alias("amount"),
        )
    )
    length = col("group")
    demand = np.zeros(capacity + 1, np.int64)
    histogram = keyed_chunks.groupBy(
        when(length.between(1, capacity), length).otherwise(0)
    ).count()
    for chunk_length, count in histogram.collect():
        demand[chunk_length] = count
    if demand[0]:
        raise ValueError(f"{demand[0]} pieces have no length between 1 and {capacity}")

    plan = plan_sequences(demand)
    rank = col("place.rank")
    slot = col("place.slot")
    sequence_index = call_function("div", rank, slot["per_sequence"])
    global_position = _scale_and_round(
        2 * sequence_index + 1, lit(sum(plan.values())), 2 * slot["sequences"]
    )
    return (
        with_prefix_sum(keyed_chunks, sum_by_bucket(keyed_chunks))
        # Safe to broadcast: the solver takes at most two steps per length, so the capacity bounds
        # the plan's size.
        .join(broadcast(_build_slots(chunks.sparkSession, plan)), "group")
        .withColumn("place", _assign_slot(col("before"), col("places"), col("slots")))
        .select(
            "row.*",
            (global_position * len(plan) + slot["configuration"]).alias("sequence_id"),
            (slot["offset"] + rank % slot["per_sequence"] * length).alias("offset"),
        )
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Aggregate chunks into one row per ``sequence_id``, with ``ids``, ``doc_ids`` and ``offsets``.

    The offsets mark where each document starts, for building attention masks. No padding is added.
    """
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select("sequence_id", token_ids, "parts.doc_id", "parts.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )
