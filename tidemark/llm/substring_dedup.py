"""Deduplicate long substrings across the corpus, keeping the first occurrence of each.

Documents are shuffled once into blocks of a few megabytes and parsed into phrases as described in
:mod:`tidemark.llm.prefix_free_parsing`. Then:

1. Triggers are counted by hash. A phrase with a unique trigger cannot be a duplicate and is
   skipped.
2. The remaining phrases and their lookaheads are sharded by trigger. Duplicates are reduced to
   their first occurrence, which keeps the dictionary small for a repetitive corpus.
3. Each shard sorts the suffixes of its dictionary and its parse, combines them into corpus order,
   and emits the first occurrence of each window.
4. Each block removes the bytes covered by its remaining windows with repeated triggers.

Hashes only determine where bytes are compared, so collisions cannot change the result. A trigger is
*skewed* (the ``crowded`` column) if it has too many distinct contexts for one shard, for example at
the edge of common boilerplate. Its windows are then sharded by their own content instead.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, length, lit, pmod, struct

from tidemark.functions.general import row_salt
from tidemark.llm.batches import (
    to_binary_array,
    to_bytes_and_offsets,
    sizes_to_offsets,
    concat_ranges,
    slice_by_size,
    rebatch_by_key,
)
from tidemark.llm.corpus import text_or_empty
from tidemark.llm.prefix_free_parsing import PrefixFreeParser, Phrases, hash_strings
from tidemark.session import shuffle_tasks

MIN_MATCH_BYTES = 100

_BLOCKS_PER_BUCKET = 4
# Limit any one trigger to 1 / _SHARDS_PER_TASK of a task's workload.
_SHARDS_PER_TASK = 4
_CONTEXT_BYTES_PER_BATCH = 1 << 20
_TRIGGERS_SCHEMA = "bucket int, block int, hashes array<int>"
_FIRST_WINDOWS_SCHEMA = "block int, starts array<int>, sizes array<int>"
_CONTEXT_SCHEMA = (
    "context binary, lead int, shard int, start int, doc_id bigint, block int"
)
_RESULT_SCHEMA = (
    "doc_id bigint, kept binary, removed array<struct<start: bigint, end: bigint>>"
)


class _DedupConfig(NamedTuple):
    """The parser, the number of buckets for counting triggers, and the skew threshold."""

    parser: PrefixFreeParser
    buckets: int
    shard_contexts: int


class _Block(NamedTuple):
    """A block's documents in deterministic order, with their phrases and trigger ids."""

    number: np.int32
    doc_ids: pa.Array
    data: np.ndarray
    offsets: np.ndarray
    phrases: Phrases
    trigger_ids: np.ndarray


def _trigger_ids(buckets: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Pack each bucket and hash into a 64-bit trigger id.

    The bucket count grows with the corpus, so a 32-bit hash within a bucket suffices at any scale.
    """
    return buckets.astype(np.int64) << 32 | hashes.astype(np.uint32)


def _parse_block(config: _DedupConfig, docs: pa.Table) -> _Block:
    docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    data, offsets = to_bytes_and_offsets(docs["text"].combine_chunks())
    phrases = config.parser.parse(data, offsets)
    hashes = hash_strings(data, phrases.trigger, config.parser.trigger_width)
    trigger_ids = _trigger_ids((hashes >> 32) % config.buckets, hashes)
    block_id = np.int32(docs["block"][0].as_py())
    return _Block(
        block_id, docs["doc_id"].combine_chunks(), data, offsets, phrases, trigger_ids
    )


def _pack_by_key(key_col: str, keys: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Collect the columns into one row of lists per key to reduce shuffle size."""
    order = np.argsort(keys, kind="stable")
    distinct_keys, sizes = np.unique(keys, return_counts=True)
    as_lists = partial(pa.ListArray.from_arrays, sizes_to_offsets(sizes))
    lists = {
        name: as_lists(values[order].astype(np.int32))
        for name, values in columns.items()
    }
    return pa.table({key_col: distinct_keys.astype(np.int32), **lists})


def _flatten_column(table: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(table[name]).to_numpy()


def _repeat_per_hash(table: pa.Table, name: str) -> np.ndarray:
    return np.repeat(
        table[name].to_numpy(), pc.list_value_length(table["hashes"]).to_numpy()
    )


def _count_triggers(config: _DedupConfig, docs: pa.Table) -> pa.Table:
    """Count each trigger's occurrences in a block, and its distinct contexts beyond the first."""
    block = _parse_block(config, docs)
    ids, inverse, counts = np.unique(
        block.trigger_ids, return_inverse=True, return_counts=True
    )
    is_repeated = counts[inverse] > 1
    context_hashes = config.parser.hash_contexts(
        block.data, block.phrases.take(is_repeated)
    )
    context_triggers = inverse[is_repeated][
        np.unique(context_hashes, return_index=True)[1]
    ]
    variants = np.maximum(np.bincount(context_triggers, minlength=len(ids)) - 1, 0)
    trigger_counts = _pack_by_key(
        "bucket", ids >> 32, hashes=ids, counts=counts, variants=variants
    )
    return trigger_counts.append_column(
        "block", [np.full(len(trigger_counts), block.number)]
    )


def _find_repeated_triggers(config: _DedupConfig, counts: pa.Table) -> pa.Table:
    """Return one bucket's repeated triggers, grouped by block and flagged if skewed."""
    hashes = _flatten_column(counts, "hashes")
    inverse = np.unique(hashes, return_inverse=True)[1]
    is_repeated = np.bincount(inverse, _flatten_column(counts, "counts"))[inverse] > 1
    variants = np.bincount(inverse, _flatten_column(counts, "variants"))[
        inverse[is_repeated]
    ]
    blocks = _repeat_per_hash(counts, "block")[is_repeated]
    is_skewed = variants > config.shard_contexts
    repeated = _pack_by_key(
        "block", blocks, hashes=hashes[is_repeated], crowded=is_skewed
    )
    return repeated.append_column("bucket", counts["bucket"][: len(repeated)])


def _find_candidate_phrases(
    block: _Block, repeated: pa.Table
) -> tuple[Phrases, np.ndarray]:
    """Return a block's phrases with repeated triggers, and a mask of those with skewed triggers."""
    ids = _trigger_ids(
        _repeat_per_hash(repeated, "bucket"), _flatten_column(repeated, "hashes")
    )
    index = pc.index_in(block.trigger_ids, pa.array(ids)).fill_null(-1).to_numpy()
    return (
        block.phrases.take(index >= 0),
        _flatten_column(repeated, "crowded")[index[index >= 0]] > 0,
    )


def _distinct_contexts(
    parser: PrefixFreeParser, data: np.ndarray, phrases: Phrases
) -> pa.Table:
    """Return each distinct ``context`` with its ``lead`` and the ``index`` of its first phrase."""

    def deduplicate(table: pa.Table) -> pa.Table:
        groups = table.group_by(["context", "lead"], use_threads=False)
        return groups.aggregate([("index", "min")]).rename_columns(
            {"index_min": "index"}
        )

    def extract_contexts(batch: slice) -> pa.Table:
        text = data[concat_ranges(phrases.first[batch], sizes[batch])]
        contexts = to_binary_array(text, sizes_to_offsets(sizes[batch]))
        return deduplicate(
            pa.table({"context": contexts, "lead": leads[batch], "index": index[batch]})
        )

    sizes = phrases.last - phrases.first + parser.depth
    index = np.arange(len(phrases.first))
    leads = (phrases.trigger - phrases.first).astype(np.int32)
    batches = list(slice_by_size(sizes, _CONTEXT_BYTES_PER_BATCH)) or [slice(0)]
    return deduplicate(pa.concat_tables(map(extract_contexts, batches)))


def _block_contexts(
    config: _DedupConfig, docs: pa.Table, repeated: pa.Table
) -> pa.Table:
    """Return a block's first occurrence of each context whose trigger is repeated in the corpus."""
    parser = config.parser
    block = _parse_block(config, docs)
    doc_ids = block.doc_ids.fill_null(np.iinfo(np.int64).max)

    def assign_shards(
        phrases: Phrases, key_starts: np.ndarray, key_width: int
    ) -> pa.Table:
        contexts = _distinct_contexts(parser, block.data, phrases)
        indices = contexts["index"].to_numpy()
        starts = phrases.trigger[indices]
        return pa.table(
            {
                "context": contexts["context"],
                "lead": contexts["lead"],
                "shard": hash_strings(
                    block.data, key_starts[indices], key_width
                ).astype(np.int32),
                "start": starts.astype(np.int32),
                "doc_id": doc_ids.take(
                    np.searchsorted(block.offsets, starts, side="right") - 1
                ),
                "block": np.full(len(starts), block.number),
            }
        )

    candidates, is_skewed = _find_candidate_phrases(block, repeated)
    regular = candidates.take(~is_skewed)
    skewed = candidates.take(is_skewed)
    distinct_indices = _distinct_contexts(parser, block.data, skewed)[
        "index"
    ].to_numpy()
    # Restore corpus order after grouping, since it determines a window's first occurrence.
    windows = skewed.take(np.sort(distinct_indices)).one_per_window()
    by_trigger = assign_shards(regular, regular.trigger, parser.trigger_width)
    return pa.concat_tables(
        [by_trigger, assign_shards(windows, windows.first, parser.depth)]
    )


def _mask_to_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def _ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the positions covered by non-overlapping ranges."""
    edges = np.sort(np.concatenate([[0], starts, ends, [size]]))
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def _find_first_windows(
    parser: PrefixFreeParser, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort complete shards and yield, per block, the ranges where first-occurrence windows start."""
    corpus_order = [(name, "ascending") for name in ("doc_id", "block", "start")]
    for shards in rebatch_by_key(batches, "shard"):
        shards = shards.sort_by(corpus_order)
        data, offsets = to_bytes_and_offsets(shards["context"])
        is_first = parser.first_windows(data, offsets, shards["lead"].to_numpy())
        # Pad with an extra column so that runs from adjacent contexts do not merge.
        low, high = _mask_to_ranges(np.pad(is_first, [(0, 0), (0, 1)]).ravel())
        rows, lead = np.divmod(low, is_first.shape[1] + 1)
        sizes = high - low
        starts = shards["start"].to_numpy()[rows] - lead - sizes + 1
        blocks = shards["block"].to_numpy()[rows]
        yield from _pack_by_key(
            "block", blocks, starts=starts, sizes=sizes
        ).to_batches()


def _remove_duplicate_spans(
    config: _DedupConfig, docs: pa.Table, match_info: pa.Table
) -> pa.Table:
    """Remove a block's duplicate spans, given its repeated triggers and first-occurrence ranges."""
    block = _parse_block(config, docs)
    size, offsets = len(block.data), block.offsets
    candidates, _ = _find_candidate_phrases(block, match_info)
    first_starts = _flatten_column(match_info, "starts")
    is_first = _ranges_to_mask(
        size, first_starts, first_starts + _flatten_column(match_info, "sizes")
    )
    starts, ends = _mask_to_ranges(
        _ranges_to_mask(size, candidates.first, candidates.last + 1) & ~is_first
    )
    ends = ends + config.parser.depth - 1

    # Merge adjacent or overlapping ranges within each document.
    doc_index = np.searchsorted(offsets, starts, side="right") - 1
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > ends[:-1]) | (doc_index[1:] != doc_index[:-1])
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    doc_index = doc_index[is_new_span]

    span_offsets = np.searchsorted(starts, offsets)
    output_offsets = offsets - sizes_to_offsets(ends - starts)[span_offsets]
    bounds = [starts - offsets[doc_index], ends - offsets[doc_index]]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "kept": to_binary_array(
                block.data[~_ranges_to_mask(size, starts, ends)], output_offsets
            ),
            "removed": pa.ListArray.from_arrays(span_offsets, spans),
        }
    )


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_MATCH_BYTES,
    block_bytes: int = 4 << 20,
    shard_contexts: int = 50_000,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs earlier.

    Texts are read in full as UTF-8, and matches never span documents. An earlier occurrence is one
    in a document with a smaller id, or at a lower offset in the same document; occurrences may
    overlap. Each output row has the ``doc_id``, the ``kept`` bytes, which may end mid-character,
    and the maximal ``[start, end)`` byte ranges that were ``removed``.

    Null texts are treated as empty. Rows with null ids sort last. Rows with null or duplicate ids
    are separate documents in unspecified order, so only one of two duplicate rows keeps its text.
    Other columns are ignored, and empty input gives empty output.

    The remaining parameters only affect partitioning. A task holds one block at a time, of
    ``block_bytes``, or about 25 MB for a 100 TB corpus. A trigger with more than ``shard_contexts``
    context variants is treated as skewed.
    """
    parser = PrefixFreeParser(min_bytes)
    num_tasks = shuffle_tasks(docs.sparkSession)
    texts = docs.select(
        col("doc_id").cast("bigint"), text_or_empty().cast("binary").alias("text")
    )
    total_bytes = (
        texts.select(F.sum(length("text").cast("bigint") + 16)).first()[0] or 0
    )
    num_phrases = total_bytes // parser.mean_step
    # Cap the block count so that a trigger present in every block at most doubles its bucket's size.
    max_blocks = math.isqrt(_BLOCKS_PER_BUCKET * num_phrases)
    num_blocks = max(num_tasks, min(-(-total_bytes // block_bytes), max_blocks))
    num_buckets = max(num_tasks, num_blocks // _BLOCKS_PER_BUCKET)
    config = _DedupConfig(
        parser,
        num_buckets,
        min(shard_contexts, num_phrases // (_SHARDS_PER_TASK * num_tasks)),
    )
    block = pmod(row_salt(texts), lit(num_blocks)).cast("int")
    # All three passes reuse this shuffle.
    blocks = (
        texts.withColumn("block", block)
        .repartition(num_tasks, "block")
        .groupBy("block")
    )

    trigger_counts = blocks.applyInArrow(
        lambda docs: _count_triggers(config, docs),
        f"{_TRIGGERS_SCHEMA}, counts array<int>, variants array<int>",
    )
    repeated = trigger_counts.groupBy("bucket").applyInArrow(
        lambda counts: _find_repeated_triggers(config, counts),
        f"{_TRIGGERS_SCHEMA}, crowded array<int>",
    )
    contexts = blocks.cogroup(repeated.groupBy("block")).applyInArrow(
        lambda docs, triggers: _block_contexts(config, docs, triggers), _CONTEXT_SCHEMA
    )
    dictionary = (
        contexts.repartition("shard")
        .groupBy("shard", "context", "lead")
        .agg(F.min(struct("doc_id", "block", "start")).alias("first"))
        .select("shard", "context", "lead", "first.*")
    )
    sorted_shards = dictionary.sortWithinPartitions("shard")
    first_windows = sorted_shards.mapInArrow(
        partial(_find_first_windows, parser), _FIRST_WINDOWS_SCHEMA
    )
    # Spark transfers empty arrays to Python much faster than null arrays.
    match_info = repeated.withColumns(
        {"starts": array(), "sizes": array()}
    ).unionByName(
        first_windows.withColumns(
            {"bucket": lit(0), "hashes": array(), "crowded": array()}
        )
    )
    return blocks.cogroup(match_info.groupBy("block")).applyInArrow(
        lambda docs, matches: _remove_duplicate_spans(config, docs, matches),
        _RESULT_SCHEMA,
    )
