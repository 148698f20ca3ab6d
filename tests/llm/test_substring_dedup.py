"""Substring deduplication, checked against a brute-force reference that stores every window."""

import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    create_corpus_df,
    get_executed_plan,
    make_documents,
    create_edge_case_corpus_df,
    prose,
    load_sample_documents,
)
from tests.support import assert_same_rows, sample_dir
from tidemark.llm.batches import sizes_to_offsets, concat_ranges, rebatch_by_key
from tidemark.llm.prefix_free_parsing import PrefixFreeParser
from tidemark.llm.queries import repeated_passages
from tidemark.llm.substring_dedup import remove_repeated_passages


def reference_substring_dedup(documents, width: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text, _ in sorted(documents):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                duplicate_mask[start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        rows.append(
            (
                doc_id,
                kept_bytes,
                [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
            )
        )
    return rows


def run_substring_dedup(docs, **settings) -> list[tuple]:
    rows = remove_repeated_passages(docs, **settings).collect()
    return [
        (row.doc_id, bytes(row.kept), list(map(tuple, row.removed))) for row in rows
    ]


def make_overlapping_texts(width: int) -> list[str]:
    """Generate texts from a shared source, with repeats of varying length around ``width``."""
    rng = random.Random(width)
    source_text = prose(width, 4 * width)

    def make_fragment() -> str:
        size = rng.randint(width // 2, 2 * width)
        start = rng.randrange(len(source_text))
        periodic = (rng.choice(["a", "\0", "ab", "spam ", "日本"]) * size)[:size]
        noise = "".join(rng.choices("ab", [12, 1], k=size))
        return rng.choices(
            [source_text[start : start + size], periodic, noise, "#"], [5, 1, 1, 1]
        )[0]

    return [
        "".join(make_fragment() for _ in range(rng.randrange(6))) for _ in range(150)
    ]


def test_sample_data_matches_reference(spark):
    documents = load_sample_documents("sf0.001")
    expected = [
        (
            doc_id,
            len(kept_bytes) + removed_size,
            removed_size,
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, kept_bytes, spans in reference_substring_dedup(documents, 100)
        for removed_size in [sum(end - start for start, end in spans)]
    ]
    assert_same_rows(
        repeated_passages(spark, sample_dir("sf0.001")).collect(), expected
    )


@pytest.mark.parametrize(
    ("width", "settings"),
    [(100, {"block_bytes": 2_000}), (100, {"shard_contexts": 0}), (16, {}), (41, {})],
)
def test_overlapping_texts_match_reference_regardless_of_partitioning(
    spark, setting, width, settings
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    documents = make_documents(make_overlapping_texts(width))
    actual = run_substring_dedup(
        create_corpus_df(spark, documents[::-1]), min_bytes=width, **settings
    )
    assert_same_rows(actual, reference_substring_dedup(documents, width))


def test_frequent_boilerplate_is_removed_from_all_but_first_document(spark):
    boilerplate = prose(0, 40)
    texts = [
        prose(n, 6) + boilerplate * (n % 3 == 0) + prose(n + 9_000, 6)
        for n in range(1, 9_000)
    ]
    actual = run_substring_dedup(
        create_corpus_df(spark, make_documents(texts)), shard_contexts=50
    )
    assert_same_rows(actual, reference_substring_dedup(make_documents(texts), 100))
    assert sum(boilerplate.encode() in kept_bytes for _, kept_bytes, _ in actual) == 1


def test_duplicate_span_boundary_conditions(spark):
    text = prose(1, 200).replace("ä", "a")
    texts = [text[:300], "<" + text[:99] + ">", "[" + text[:100] + "]", text[300:360]]
    texts += [text[360:420], text[300:420], "z" * 100, "y" * 101]
    spans = [
        spans
        for _, _, spans in sorted(
            run_substring_dedup(create_corpus_df(spark, make_documents(texts)))
        )
    ]
    assert spans == [[], [], [(1, 101)], [], [], [], [], [(1, 101)]]


def test_edge_cases(spark):
    actual = [
        (doc_id, kept_bytes.decode())
        for doc_id, kept_bytes, _ in run_substring_dedup(
            create_edge_case_corpus_df(spark)
        )
    ]
    unchanged = [
        (1, prose(1)),
        (6, prose(6, 60_000)),
        (7, prose(7)),
        (8, prose(8)),
        (8, prose(9)),
    ]
    unchanged += [
        (5, " \t\n"),
        (None, prose(10)),
        (-(2**63), "Ünïcödé 日本語のテキスト 🙂\x00\r\nend"),
    ]
    assert_same_rows(
        actual, unchanged + [(doc_id, "") for doc_id in (2, 3, 4, 7, None, None)]
    )
    assert run_substring_dedup(create_corpus_df(spark, [])) == []
    assert run_substring_dedup(create_corpus_df(spark, make_documents([None]))) == [
        (0, b"", [])
    ]


def test_texts_are_scanned_once(spark):
    assert (
        get_executed_plan(repeated_passages(spark, sample_dir("sf0.001"))).count(
            "FileScan"
        )
        == 1
    )


@given(
    st.lists(
        st.binary(max_size=150) | st.text("ab", max_size=150).map(str.encode),
        min_size=1,
    )
)
def test_each_window_maps_to_one_phrase_and_contains_its_trigger(texts):
    parser = PrefixFreeParser(24)
    offsets = sizes_to_offsets(np.array(list(map(len, texts))))
    phrases = parser.parse(np.frombuffer(b"".join(texts), np.uint8), offsets)
    window_starts = [
        pos
        for start, end in zip(offsets, offsets[1:])
        for pos in range(start, end - 23)
    ]
    assert (
        concat_ranges(phrases.first, phrases.last - phrases.first + 1).tolist()
        == window_starts
    )
    assert (phrases.trigger - phrases.first <= parser.reach).all()


def test_rebatch_by_key_splits_only_at_key_boundaries():
    keys = [[1, 1], [1, 2], [], [2], [2], [3], [4, 4, 5]]
    batches = [
        pa.record_batch({"key": pa.array(batch_keys, pa.int32())})
        for batch_keys in keys
    ]
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert rebatched == [[1, 1, 1], [2, 2, 2], [3, 4, 4], [5]]
