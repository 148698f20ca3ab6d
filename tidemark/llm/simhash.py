"""Group near-duplicates by the Hamming distance between their SimHash fingerprints.

If two fingerprints within distance ``k`` are split into ``k // 2 + 1`` segments, at least one
segment differs by at most one bit. Each distinct segment is indexed by its single-bit wildcard
variants, and an equi-join on those finds the segments one bit apart. Only fingerprints with equal
or neighbouring segments are compared, with no false negatives.

No step is quadratic in the size of a duplicate group. Fingerprints are deduplicated, at most two
segments share a variant, the fingerprints of a skewed segment are compared in blocks distributed
across the cluster, and each task returns a spanning forest of the edges it verified.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
)
from xxhash import xxh64_intdigest

from tidemark.functions.general import nulls_last_sort_fields
from tidemark.llm.batches import sizes_to_offsets, apply_row_udf
from tidemark.llm.components import connected_components, union_sets
from tidemark.llm.corpus import document_key, row_struct, text_or_empty
from tidemark.operators.joins import lookup_join
from tidemark.scratch import checkpoint_to_scratch

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
# A segment is packed into one integer: its value in the low bits, then its index in the
# fingerprint. A variant also stores the position of its wildcard bit above these.
_PLACE_SHIFT, _WILDCARD_SHIFT = 32, 40
_SHINGLES_PER_BATCH = 65_535


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit fingerprint: the bits set in over half of its XXH64 shingle hashes.

    The text is split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts.
    A text with fewer than ``shingle_words`` words is a single shingle. Null and blank texts have a
    fingerprint of zero.
    """
    content = coalesce(text, lit("")).cast("binary")
    return apply_row_udf(
        partial(_compute_fingerprint, shingle_words=shingle_words), "bigint", content
    )


def _split_fingerprint(fingerprint: Column, num_segments: int) -> Column:
    def encode_segment(index: int, low: int, high: int) -> Column:
        bits = shiftrightunsigned(fingerprint, low).bitwiseAND((1 << high - low) - 1)
        return bits + (index << _PLACE_SHIFT)

    offsets = [64 * index // num_segments for index in range(num_segments + 1)]
    return array(
        *[
            encode_segment(index, *bounds)
            for index, bounds in enumerate(pairwise(offsets))
        ]
    )


def _pair_one_bit_neighbours(segments: DataFrame, width: int) -> DataFrame:
    """Pair distinct segments that differ by exactly one bit, keeping each side's block count."""

    def bit_mask(bit: Column) -> Column:
        return call_function("shiftleft", lit(1).cast("bigint"), bit.cast("int"))

    bit = col("bit")
    segment = col("segment")
    variant = col("variant")
    wildcard = shiftleft(bit.cast("bigint"), _WILDCARD_SHIFT)
    variants = segments.withColumn("bit", explode(lit(list(range(width))))).select(
        (wildcard + segment.bitwiseOR(bit_mask(bit))).alias("variant"),
        (segment.bitwiseAND(bit_mask(bit)) != 0).alias("is_set"),
        "blocks",
    )
    left = variants.filter(~col("is_set")).select(
        variant, col("blocks").alias("left_blocks")
    )
    right = variants.filter("is_set").select(
        variant, col("blocks").alias("right_blocks")
    )
    right_segment = variant.bitwiseAND((1 << _WILDCARD_SHIFT) - 1)
    return left.join(right.hint("shuffle_merge"), "variant").select(
        right_segment.bitwiseXOR(bit_mask(shiftright(variant, _WILDCARD_SHIFT))).alias(
            "left_segment"
        ),
        "left_blocks",
        right_segment.alias("right_segment"),
        "right_blocks",
    )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each row's two blocks and link matches to their component's minimum fingerprint."""
    for batch in filter(len, batches):
        left, right = (column.flatten().to_numpy() for column in batch.columns)
        left_sizes, right_sizes = (
            column.value_lengths().to_numpy() for column in batch.columns
        )
        nodes, node_ids = np.unique(np.concatenate([left, right]), return_inverse=True)
        bits = nodes.view(np.uint64)
        root = np.arange(len(nodes))

        # Vectorised scan: all left fingerprints advance through their right blocks in lockstep.
        bounds = len(left) + sizes_to_offsets(right_sizes)
        left_ids = node_ids[: len(left)]
        pos = np.repeat(bounds[:-1], left_sizes)
        end = np.repeat(bounds[1:], left_sizes)
        while len(left_ids):
            right_ids = node_ids[pos]
            is_match = (
                np.bitwise_count(bits[left_ids] ^ bits[right_ids]) <= max_distance
            )
            union_sets(root, left_ids[is_match], right_ids[is_match])
            has_next = pos + 1 < end
            left_ids = left_ids[has_next]
            pos = pos[has_next] + 1
            end = end[has_next]

        is_linked = root != np.arange(len(nodes))
        yield pa.record_batch(
            {"left": nodes[is_linked], "right": nodes[root[is_linked]]}
        )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, block_size: int = 512
) -> DataFrame:
    """Return edges so that any two ``fingerprint`` values within ``max_distance`` bits are connected.

    Edges run from ``left`` to ``right`` and only connect direct or transitive matches.
    ``block_size`` only controls how finely the work for a skewed segment is split.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    num_segments = max(2, max_distance // 2 + 1)
    fingerprint = col("fingerprint")
    segment = col("segment")
    members = checkpoint_to_scratch(
        fingerprints.select(fingerprint)
        .distinct()
        .withColumn("segment", explode(_split_fingerprint(fingerprint, num_segments)))
    )
    segments = checkpoint_to_scratch(
        members.groupBy(segment)
        .count()
        .withColumn("blocks", ceil(col("count") / block_size).cast("int"))
    )
    skewed_segments = segments.filter(col("blocks") > 1).select(segment, "blocks")
    block = pmod(F.hash(fingerprint), coalesce("blocks", lit(1)))
    blocks = (
        lookup_join(members, skewed_segments, ["segment"], "left")
        .groupBy(segment, block.alias("block"))
        .agg(collect_list(fingerprint))
    )

    self_pairs = segments.filter(col("count") > 1).select(
        segment, "blocks", segment, "blocks"
    )
    pairs = _pair_one_bit_neighbours(segments, width=-(-64 // num_segments)).union(
        self_pairs
    )
    for side in ("left", "right"):
        join_keys = [f"{side}_segment", f"{side}_block"]
        block_ids = explode(sequence(lit(0), col(f"{side}_blocks") - 1))
        side_blocks = blocks.toDF(*join_keys, side).hint("shuffle_merge")
        pairs = pairs.withColumn(f"{side}_block", block_ids).join(
            side_blocks, join_keys
        )
    candidates = pairs.filter(
        "left_segment != right_segment OR left_block <= right_block"
    )
    verify = partial(_verify_candidate_pairs, max_distance=max_distance)
    edges = candidates.select("left", "right").mapInArrow(
        verify, "left bigint, right bigint"
    )
    # A retried task may produce a different spanning forest, and mixing two can lose connectivity.
    return checkpoint_to_scratch(edges)


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key fields, ``fingerprint`` and connected component ``root``."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    keyed = docs.select(document_key().alias("key"), fingerprint)
    fingerprints = checkpoint_to_scratch(keyed.select("key.*", "fingerprint"))
    roots = connected_components(link_fingerprints(fingerprints, max_distance))
    joined = lookup_join(
        fingerprints, roots.toDF("fingerprint", "root"), ["fingerprint"], "left"
    )
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, :func:`simhash` ``fingerprint`` and ``component_id``.

    ``component_id`` is the minimum id in the row's connected component, where fingerprints at most
    ``max_distance`` bits apart are connected. Texts are read in full; empty and null texts match on
    their zero fingerprint. Duplicate rows and rows with null ids are treated like any other, and a
    component with only null ids gets a null id. Other columns are ignored, and empty input gives
    empty output.
    """
    df = checkpoint_to_scratch(
        _assign_components(docs, shingle_words, max_distance).drop("text_hash")
    )
    groups = df.groupBy("root").agg(
        F.min("doc_id").alias("least"), count("*").alias("rows")
    )
    duplicate_groups = checkpoint_to_scratch(
        groups.filter(col("rows") > 1).drop("rows")
    )
    return lookup_join(df, duplicate_groups, ["root"], "left").select(
        "doc_id", "fingerprint", coalesce("least", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicates` component, with all its columns.

    The row with the minimum id is kept, with nulls sorted last. Ties are broken by text hash.
    """
    min_key = F.min(struct(*nulls_last_sort_fields("doc_id"), "text_hash")).alias(
        "first"
    )
    canonical = (
        _assign_components(docs, shingle_words, max_distance)
        .groupBy("root")
        .agg(min_key)
    )
    keys = canonical.select(struct("first.doc_id", "first.text_hash").alias("key"))
    return (
        docs.select(row_struct(), document_key().alias("key"))
        .join(keys.hint("shuffle_merge"), "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )
