"""Tests for tokenization, sequence planning and packing."""

import json
import os
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    create_corpus_df,
    create_edge_case_corpus_df,
    make_edge_case_documents,
    load_sample_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, sample_dir
from tidemark.llm.configuration_lp import (
    backtrack_configuration,
    pack_best_fit_decreasing,
    solve_knapsack,
    plan_sequences,
)
from tidemark.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from tidemark.llm.queries import TOKENIZER_FILE, packed_sequences, packing_layout
from tidemark.llm.tokens import WordEncoder, check_byte_level_bpe

TOKENIZER_PATH = Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
TOKENIZER_JSON = TOKENIZER_PATH.read_text(encoding="utf-8")
TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
ENCODER = WordEncoder(TOKENIZER_JSON)
FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000'.<",
    "  ",
    "'s",
    "'ll",
    "the",
    "42",
    "é",
    "×",
    "日本",
]


def plain_ids(text: str | None) -> list[int]:
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def reference_chunks(documents) -> list[tuple]:
    rows = []
    for doc_id, text, _ in documents:
        ids = np.array([*plain_ids(text), 0], "<u4")
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(end - 2048, 0)
            rows.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    crc32(ids[start:end].tobytes()),
                )
            )
    return rows


def count_gapless_sequences(rows, capacity: int = 2048) -> int:
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


def count_planned_sequences(demand: np.ndarray) -> int:
    plan = plan_sequences(demand)
    assigned_counts = np.zeros_like(demand)
    for configuration, num_sequences in plan.items():
        assert num_sequences > 0 and sum(
            length * count for length, count in configuration
        ) < len(demand)
        for length, count in configuration:
            assigned_counts[length] += count * num_sequences
    assert (assigned_counts == demand).all()
    return sum(plan.values())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"]) | st.text(max_size=3))
    )
)
def test_encoder_matches_tokenizer_on_full_texts(fragments):
    texts = ["".join(parts) for parts in fragments]
    ids, offsets = ENCODER.encode(pa.array(["skipped", *texts], pa.string())[1:])
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(plain_ids, texts))


def test_encoder_matches_tokenizer_on_common_unicode_scripts():
    text = "".join(f" a{c}a 1{c}1 a.{c}. a {c}{c} a{c}" for c in map(chr, range(0x600)))
    assert ENCODER.encode(pa.array([text]))[0].tolist() == plain_ids(text)


def test_encodes_very_long_words_and_whitespace_runs():
    texts = ["a " + filler * 1_200_000 + " b" for filler in ("x", " ")]
    assert ENCODER.encode(pa.array(texts))[0].tolist() == plain_ids(
        texts[0]
    ) + plain_ids(texts[1])


def test_rejects_tokenizer_with_normalizer():
    with pytest.raises(ValueError, match="byte-level"):
        check_byte_level_bpe(
            json.dumps(json.loads(TOKENIZER_JSON) | {"normalizer": {"type": "NFC"}})
        )


@given(st.lists(st.integers(0, 50), min_size=1, max_size=10), st.integers(0, 9))
def test_backtracking_finds_optimum_using_dp_table_for_higher_prices(
    values, price_delta
):
    def max_value(capacity: int) -> int:
        return max(
            [
                0,
                *(
                    value + max_value(capacity - n)
                    for n, value in enumerate(values[:capacity], 1)
                ),
            ]
        )

    prices = np.array([0, *values], float)
    optimum = max_value(len(values))
    assert solve_knapsack(prices)[-1] == optimum
    assert (
        backtrack_configuration(
            optimum + 1, prices, solve_knapsack(prices + price_delta)
        )
        == ()
    )
    configuration = backtrack_configuration(
        optimum, prices, solve_knapsack(prices + price_delta)
    )
    assert sum(length * count for length, count in configuration) < len(prices)
    assert sum(prices[length] * count for length, count in configuration) == optimum


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1_000, 10**11]), min_size=1, max_size=40)
)
def test_plan_assigns_each_chunk_exactly_once(counts):
    count_planned_sequences(np.array([0, *counts]))


def test_lp_plan_is_optimal_where_best_fit_decreasing_is_not():
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = 6_000, 6_000, 6_000, 12_000
    assert sum(pack_best_fit_decreasing({}, demand).values()) == 11_000
    assert count_planned_sequences(demand) == 9_000


def test_plan_reserves_short_chunks_to_pair_with_long_chunks():
    # Four 25-token chunks fill a sequence exactly, but each 70-token chunk needs to pair with one.
    demand = np.zeros(101, np.int64)
    demand[[70, 25]] = 4_000, 4_400
    assert count_planned_sequences(demand) == 4_100


def test_large_corpus_plan_is_close_to_lower_bound():
    lengths = np.random.default_rng(1).lognormal(5, 1, 200_000).astype(int) % 512 + 1
    demand = np.bincount(lengths) * 100_000
    assert count_planned_sequences(demand) <= 1.001 * (demand @ np.arange(513)) / 512


def test_sample_chunks_match_reference_and_pack_near_optimally(spark):
    rows = packed_sequences(spark, sample_dir("sf0.001")).collect()
    assert_same_rows(
        [row[:5] for row in rows], reference_chunks(load_sample_documents("sf0.001"))
    )
    assert (
        count_gapless_sequences(rows) <= -(-sum(row.length for row in rows) // 2048) + 1
    )


def test_documents_round_trip_through_assembled_sequences(spark):
    texts = ["a" + " a" * (num_tokens - 2) for num_tokens in (15, 16, 17, 32, 33)] + [
        "Some other words."
    ]
    docs = create_corpus_df(
        spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    )
    packed_df = pack_chunks(
        tokenize_and_chunk(docs, str(TOKENIZER_PATH), capacity=16), capacity=16
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    chunks = sorted(packed_df.collect())
    restored_ids = defaultdict(list)
    for chunk in chunks:
        sequence = sequences[chunk.sequence_id]
        assert (chunk.doc_id, chunk.offset) in zip(sequence.doc_ids, sequence.offsets)
        ids = np.frombuffer(sequence.ids, "<u4")[chunk.offset :][: chunk.length]
        restored_ids[chunk.doc_id] += ids.tolist()
    assert list(restored_ids.values()) == [[*plain_ids(text), 0] for text in texts]
    assert [chunk.length for chunk in chunks] == [15, 16, 1, 16, 16, 16, 1, 16, 16, 5]


def test_packing_skewed_lengths_is_independent_of_partitioning(spark, setting):
    chunks_df = spark.range(3_000).selectExpr("id", "nullif(id % 7, 0) AS split")
    chunks_df = with_conflicting_columns(chunks_df).drop("length")
    chunks_df = chunks_df.selectExpr(
        "*",
        "id AS doc_id",
        "0 AS piece",
        "IF(id % 3 = 0, 6, 5) AS length",
        "9 AS offset",
    )
    baseline = pack_chunks(chunks_df, capacity=16).collect()
    assert count_gapless_sequences(baseline, 16) == 1_000
    setting("spark.sql.shuffle.partitions", "11")
    assert Counter(
        pack_chunks(chunks_df.repartition(7), capacity=16).collect()
    ) == Counter(baseline)
    with pytest.raises(ValueError, match="1000 pieces"):
        pack_chunks(chunks_df, capacity=5)


def test_sequences_follow_input_file_order(spark, tmp_path):
    # Later files are larger, and Spark reads the largest first.
    docs = spark.range(0, 20_000, numPartitions=10).selectExpr(
        "id AS doc_id",
        "repeat(' a', 255 + 256 * pmod(hash(id), 5)) AS text",
        "repeat(sha2(string(id), 256), id DIV 2000) AS padding",
    )
    docs.write.parquet(str(tmp_path / "docs"), compression="none")
    rows = packing_layout(spark.read.parquet(str(tmp_path / "docs"))).collect()
    file_indices = np.array(
        [row.doc_id // 2_000 for row in sorted(rows, key=lambda row: row.sequence_id)]
    )
    assert np.mean(file_indices == np.arange(20_000) // 2_000) > 0.9
    count_gapless_sequences(rows)


def test_handles_edge_case_rows(spark):
    rows = packing_layout(create_edge_case_corpus_df(spark)).collect()
    assert_same_rows(
        [row[:5] for row in rows], reference_chunks(make_edge_case_documents())
    )
    count_gapless_sequences(rows)
    assert packing_layout(create_corpus_df(spark, [])).collect() == []
