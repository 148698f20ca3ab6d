"""Merkle tree fingerprints for checking text equality and locating differences.

The tree's leaves are paragraphs, grouped into sections. A paragraph is a line plus any preceding
short lines and trailing blank lines. Section boundaries are content-defined: a section ends at a
blank line or after a paragraph selected by hash (one in eight), so an edit does not affect the
surrounding sections. Paragraphs also store short sentence hashes to locate edits more precisely.
Trees are built without a shuffle, and can be stored and compared later without the source text.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    length,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    struct,
    transform,
    xxhash64,
)

from tidemark.functions.general import evaluate_once
from tidemark.llm.batches import apply_row_udf
from tidemark.llm.corpus import bind

# Minimum match lengths keep tree size proportional to text length, even with very short lines.
_PARAGRAPH_PATTERN = r"(?s).{1,64}[^\n]*\n*"
_SENTENCE_PATTERN = r"(?s).{1,16}[^.!?\n]*[.!?]*\s*"
_PARAGRAPHS_PER_SECTION = 8
_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
_COMPARISON_SCHEMA = (
    f"struct<likeness: double, removed: {_SPANS_SCHEMA}, added: {_SPANS_SCHEMA}>"
)

Node = Mapping
NodeWithOffset = tuple[int, Node]


def _hash_node(level_prefix: str, content: Column) -> Column:
    """Hash ``content`` with a level prefix so that nodes at different levels cannot collide."""
    return sha2(concat(lit(level_prefix), content), 256)


def _build_sentence_node(text: Column) -> Column:
    return struct(xxhash64(text).alias("hash"), length(text).alias("chars"))


def _build_paragraph_node(text: Column) -> Column:
    sentences = regexp_extract_all(text, lit(_SENTENCE_PATTERN), 0)
    return struct(
        _hash_node("P", text).alias("hash"),
        length(text).alias("chars"),
        transform(sentences, _build_sentence_node).alias("sentences"),
    )


def _build_section_node(paragraphs: Column) -> Column:
    return struct(
        _hash_node("S", concat_ws("", paragraphs["hash"])).alias("hash"),
        aggregate(paragraphs["chars"], lit(0), lambda acc, n: acc + n).alias("chars"),
        paragraphs.alias("paragraphs"),
    )


def _build_sections(paragraphs: Column) -> Column:
    def is_section_boundary(index: Column) -> Column:
        previous = get(paragraphs, index - 1)
        is_hash_boundary = pmod(xxhash64(previous), _PARAGRAPHS_PER_SECTION) == 0
        return (
            index.isin(0, size(paragraphs))
            | previous.endswith("\n\n")
            | is_hash_boundary
        )

    def split_at(boundaries: Column) -> Column:
        def build_paragraph_nodes(end: Column, section_index: Column) -> Column:
            # Spark's slice would copy all paragraphs for every section.
            indices = sequence(boundaries[section_index], end - 1)
            return transform(indices, lambda i: _build_paragraph_node(paragraphs[i]))

        return transform(
            transform(array_remove(boundaries, 0), build_paragraph_nodes),
            _build_section_node,
        )

    return bind(
        F.filter(sequence(lit(0), size(paragraphs)), is_section_boundary), split_at
    )


def merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of ``text`` as a struct of its SHA-256 ``root`` and ``sections``.

    Sections, their ``paragraphs`` and their ``sentences`` each have a ``hash`` and a length in
    ``chars``. Null is treated as empty text. Roots are equal if and only if the texts are equal.
    Select the tree as a separate column so that it is computed once across all references.
    """

    def build_tree(sections: Column) -> Column:
        root = _hash_node("D", concat_ws("", sections["hash"]))
        return struct(root.alias("root"), sections.alias("sections"))

    paragraphs = regexp_extract_all(coalesce(text, lit("")), lit(_PARAGRAPH_PATTERN), 0)
    return evaluate_once(bind(bind(paragraphs, _build_sections), build_tree))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add each row's :func:`merkle_tree` as ``tree``, and its root hash as ``fingerprint``.

    Null and empty texts have the same fingerprint. Duplicate rows and null ids are preserved, empty
    input returns an empty DataFrame, and existing columns with either name are overwritten.
    """
    docs_with_trees = docs.withColumn("tree", merkle_tree(col("text")))
    return docs_with_trees.withColumn("fingerprint", col("tree.root"))


def _get_children(
    parents: Iterable[NodeWithOffset], level: str
) -> list[NodeWithOffset]:
    children = []
    for offset, parent in parents:
        for node in parent[level]:
            children.append((offset, node))
            offset += node["chars"]
    return children


def _find_unmatched_nodes(
    nodes: Sequence[NodeWithOffset], other_nodes: Sequence[NodeWithOffset]
) -> Iterator[NodeWithOffset]:
    """Yield the multiset difference ``nodes - other_nodes`` by hash, ignoring offsets."""
    remaining_counts = Counter(node["hash"] for _, node in other_nodes)
    for offset, node in nodes:
        if remaining_counts.get(node["hash"]):
            remaining_counts[node["hash"]] -= 1
        else:
            yield offset, node


def _leaves_to_spans(leaves: Iterable[NodeWithOffset]) -> list[tuple[int, int]]:
    spans = []
    for start, leaf in leaves:
        end = start + leaf["chars"]
        if spans and spans[-1][1] == start:
            start = spans.pop()[0]
        spans.append((start, end))
    return spans


def _diff_trees(before: Node | None, after: Node | None) -> tuple | None:
    if before is None or after is None:
        return None
    if before["root"] == after["root"]:
        return 1.0, [], []
    removed, added = [(0, before)], [(0, after)]
    for level in ("sections", "paragraphs", "sentences"):
        old = _get_children(removed, level)
        new = _get_children(added, level)
        removed, added = list(_find_unmatched_nodes(old, new)), list(
            _find_unmatched_nodes(new, old)
        )
    total_chars = sum(
        section["chars"] for tree in (before, after) for section in tree["sections"]
    )
    similarity = 1 - sum(leaf["chars"] for _, leaf in removed + added) / total_chars
    return similarity, _leaves_to_spans(removed), _leaves_to_spans(added)


def compare_trees(before: Column, after: Column) -> Column:
    """Diff two Merkle trees, traversing only subtrees that differ. Return null if either is null.

    ``removed`` and ``added`` are the sentences found only in ``before`` and only in ``after``, as
    half-open code point ranges ``[start, end)``. ``likeness`` is a similarity score from 0 to 1:
    the fraction of both texts outside those ranges. Moved text does not count as an edit.
    """
    return apply_row_udf(_diff_trees, _COMPARISON_SCHEMA, before, after)
