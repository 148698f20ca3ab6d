"""Tests for Merkle tree fingerprints and document diffs."""

from hashlib import sha256

import pytest
from pyspark.sql.functions import col, flatten, size, when
from xxhash import xxh64_intdigest

from tests.llm.support import (
    create_corpus_df,
    make_documents,
    create_edge_case_corpus_df,
    make_edge_case_documents,
    prose,
)
from tidemark.llm.merkle import compare_trees, fingerprint_documents, merkle_tree

LINES = [prose(seed, 20).replace("\n", " ") for seed in range(80)]


def reference_merkle_root(text: str | None) -> str:
    def hash_node(level: str, *parts: str) -> str:
        return sha256("".join([level, *parts]).encode()).hexdigest()

    paragraphs, sections = [""], [[]]
    for character in text or "":
        if len(paragraphs[-1]) > 64 and paragraphs[-1][-1] == "\n" != character:
            paragraphs.append("")
        paragraphs[-1] += character
    for paragraph in filter(None, paragraphs):
        sections[-1].append(hash_node("P", paragraph))
        if (
            paragraph.endswith("\n\n")
            or xxh64_intdigest(paragraph.encode(), 42) % 8 == 0
        ):
            sections.append([])
    return hash_node("D", *(hash_node("S", *leaves) for leaves in sections if leaves))


def compare_text_pairs(spark, *pairs: tuple[str | None, str | None]) -> list:
    pairs_df = spark.createDataFrame(pairs, "old string, new string")
    trees_df = pairs_df.select(
        *[merkle_tree(col(name)).alias(name) for name in pairs_df.columns]
    )
    return [
        row[0]
        for row in trees_df.select(compare_trees(col("old"), col("new"))).collect()
    ]


def test_root_hashes_match_reference_on_edge_case_rows(spark):
    rows = fingerprint_documents(create_edge_case_corpus_df(spark)).collect()
    assert [row[:3] for row in rows] == make_edge_case_documents()
    assert [row.fingerprint for row in rows] == [
        reference_merkle_root(row.text) for row in rows
    ]
    assert fingerprint_documents(create_corpus_df(spark, [])).collect() == []


def test_distinct_texts_have_distinct_root_hashes(spark):
    texts = [
        "a\nb",
        "b\na",
        "a\n\nb",
        "a\nb\n",
        "a b",
        "ab",
        "a\r\nb",
        "A\nb",
        "",
        "\n",
    ]
    rows = fingerprint_documents(
        create_corpus_df(spark, make_documents(texts))
    ).collect()
    assert len({row.fingerprint for row in rows}) == len(texts)


def test_inserting_paragraph_preserves_other_section_hashes(spark):
    texts = ["\n".join(LINES), "\n".join([LINES[0], "Inserted.", *LINES[1:]])]
    rows = fingerprint_documents(
        create_corpus_df(spark, make_documents(texts))
    ).collect()
    old_hashes, new_hashes = (
        {section.hash for section in row.tree.sections} for row in rows
    )
    assert len(old_hashes) > 5 and len(old_hashes - new_hashes) <= 1


def test_diff_reports_added_and_removed_spans(spark):
    lines = [f"{line}\n" for line in LINES]
    inserted = "Nëw " * 20 + "öne.\n"
    old = "".join(lines)
    new = "".join([*lines[:10], inserted, *lines[12:50], *lines[51:], lines[3]])
    [diff] = compare_text_pairs(spark, (old, new))
    assert [old[start:end] for start, end in diff.removed] == [
        lines[10] + lines[11],
        lines[50],
    ]
    assert [new[start:end] for start, end in diff.added] == [inserted, lines[3]]
    assert 0.95 < diff.likeness < 1


def test_diff_narrows_paragraph_edit_to_changed_sentence(spark):
    old = "This is the first one. Here is the second! And is this the third?"
    [diff] = compare_text_pairs(spark, (old, old.replace("second", "next")))
    assert (diff.removed, diff.added) == ([(23, 43)], [(23, 41)])
    assert diff.likeness == pytest.approx(1 - (20 + 18) / (65 + 63))


def test_similarity_is_fraction_of_unchanged_text(spark):
    a, b, c = (letter * 70 + "\n" for letter in "abc")
    pairs = [(None, ""), (a + b, a + c), (a, b), ("", a), (a + b, b + a), (a * 3, a)]
    similarities = [diff.likeness for diff in compare_text_pairs(spark, *pairs)]
    assert similarities == pytest.approx([1, 0.5, 0, 0, 1, 0.5])


def test_short_lines_are_merged_to_limit_tree_size(spark):
    trees_df = fingerprint_documents(
        create_corpus_df(spark, make_documents(["\n" * 400_000, "a\n" * 200_000]))
    )
    paragraph_counts = trees_df.select(
        size(flatten("tree.sections.paragraphs"))
    ).collect()
    assert [count for (count,) in paragraph_counts] == [1, 6_061]


def test_null_tree_returns_null_diff(spark):
    trees_df = fingerprint_documents(
        create_corpus_df(spark, make_documents(["a", "b"]))
    )
    diffs_df = trees_df.select(
        compare_trees(col("tree"), when(col("doc_id") > 0, col("tree")))
    )
    assert [row[0] and row[0].likeness for row in diffs_df.collect()] == [None, 1]
