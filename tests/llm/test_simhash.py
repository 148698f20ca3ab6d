"""SimHash fingerprints, near-duplicate edges and their connected components."""

import random
import re
import string
from itertools import combinations, pairwise

import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    create_corpus_df,
    collect_documents,
    get_executed_plan,
    make_documents,
    create_edge_case_corpus_df,
    make_edge_case_documents,
    prose,
    load_sample_documents,
    write_documents,
)
from tests.support import assert_same_rows
from tidemark.llm.components import connected_components
from tidemark.llm.queries import near_copy_groups
from tidemark.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_components_match_brute_force_pairwise_comparison(spark, tmp_path):
    words = prose(1, 3_000).split(" ")
    near_duplicates = [
        " ".join(words[:i] + words[i + 2 :]) for i in range(0, 3_000, 500)
    ]
    short_texts = [
        None,
        "",
        "\x0b",
        "One",
        "one",
        "one\ttwo",
        "ÉA b\xa0c",
        "éa b\xa0c",
        "a b c d",
    ]
    texts = (
        [text for _, text, _ in load_sample_documents("sf0.001")]
        + near_duplicates
        + short_texts
    )
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    component_ids = reference_connected_components(fingerprints, edges)
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)

    result = near_copy_groups(spark, write_documents(tmp_path, make_documents(texts)))
    assert_same_rows(
        result.collect(),
        [(n, f"{fingerprints[n]:016x}", component_ids[n]) for n in fingerprints],
    )


@pytest.mark.parametrize(
    ("max_distance", "block_size"), [(3, 512), (3, 4), (1, 512), (5, 16)]
)
def test_edges_yield_same_components_as_all_pairs_within_max_distance(
    spark, max_distance, block_size
):
    rng, fingerprints = random.Random(max_distance), set()

    def flip_random_bits(value: int, bits: range, count: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(bits, count))

    for i in range(300):
        base = rng.getrandbits(64)
        fingerprints |= {base, flip_random_bits(base, range(64), i % 8)}
    dense_cluster = [
        flip_random_bits(2**64 - 1, range(32), rng.randint(3, 6)) for _ in range(200)
    ]
    fingerprints |= {
        flip_random_bits(value, range(32, 64), rng.randint(0, 1))
        for value in dense_cluster
    }
    signed = [value - 2**64 * (value >> 63) for value in fingerprints]
    reference_edges = [
        pair
        for pair in combinations(signed, 2)
        if hamming_distance(*pair) <= max_distance
    ]

    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed * 2], "fingerprint bigint"
    )
    edges = link_fingerprints(fingerprints_df, max_distance, block_size).collect()
    assert reference_connected_components(
        signed, edges
    ) == reference_connected_components(signed, reference_edges)


def test_connected_components_of_long_chains_stars_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [
        *pairwise(range(200)),
        *pairwise(rng.sample(range(1_000, 1_100), 100)),
        *((2_500, leaf) for leaf in range(2_000, 2_300)),
        *((rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(170)),
        (5, 5),
        (1, 0),
    ]
    component_ids = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        spark.createDataFrame(edges, "left bigint, right bigint")
    )
    assert_same_rows(
        components_df.collect(),
        [pair for pair in component_ids.items() if pair[0] != pair[1]],
    )


def test_edge_cases(spark):
    rows = find_near_duplicates(create_edge_case_corpus_df(spark)).collect()
    pairs = [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 3),
        (5, 3),
        (6, 6),
        (7, 7),
        (7, 7),
        (8, 8),
        (8, 8),
    ]
    pairs += [(None, None), (None, 1), (None, 3), (-(2**63), -(2**63))]
    expected = [
        (*pair, plain_fingerprint(row[1]))
        for pair, row in zip(pairs, make_edge_case_documents())
    ]
    assert_same_rows(
        [(r.doc_id, r.component_id, r.fingerprint % 2**64) for r in rows], expected
    )

    deduplicated_df = drop_near_duplicates(create_edge_case_corpus_df(spark))
    assert_same_rows(
        collect_documents(deduplicated_df),
        [make_edge_case_documents()[n] for n in (0, 2, 5, 6, 8, 9, 10, 13)],
    )
    assert (
        get_executed_plan(deduplicated_df).count("Exchange hashpartitioning(key") == 2
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_corpus_df(spark, [])).collect() == []
