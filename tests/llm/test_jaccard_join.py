"""Tests for near-duplicate clustering against a brute-force all-pairs reference."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from ridemill.llm import jaccard_join as joining
from ridemill.llm.arrays import sizes_to_offsets
from ridemill.llm.components import connected_components
from ridemill.llm.count_tree import CountTree
from ridemill.llm.jaccard_join import drop_near_duplicates, jaccard_join, similar_pairs
from tests.llm.corpora import (
    assert_rows,
    documents,
    sort_corpus,
    mutate_text,
    assign_random_ids,
    generate_text,
    make_corpus_with_duplicates,
    words,
)

JACCARD_THRESHOLD = Fraction(3, 4)


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def reference_shingles(text, width=5):
    tokens = [word.encode().lower() for word in words(text)]
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def reference_jaccard_clusters(rows, threshold=JACCARD_THRESHOLD):
    shingle_sets = [
        (doc_id, reference_shingles(text)) for doc_id, text in sort_corpus(rows)
    ]
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in itertools.combinations(shingle_sets, 2)
        if a and len(a & b) >= threshold * (len(a) + len(b) - len(a & b))
    ]
    component_ids = reference_components(dict(shingle_sets), edges)
    return [
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in shingle_sets
    ]


def crowded(seed):
    """Build a corpus with many near duplicates above and below the similarity threshold.

    Also includes a chain of successive mutations whose endpoints are dissimilar.
    """
    rng = random.Random(seed)
    base = generate_text(rng, 120)
    template = generate_text(rng, 80)
    texts = [base] * 30 + [
        mutate_text(rng, base, rng.randint(1, 5)) for _ in range(150)
    ]
    texts += [template + generate_text(rng, rng.randint(5, 25)) for _ in range(60)]
    texts += itertools.accumulate(
        range(25), lambda text, _: mutate_text(rng, text, 2), initial=base
    )
    return assign_random_ids(rng, texts)


def test_count_tree_finds_all_similar_sets_and_prunes_most_candidates():
    rng = np.random.default_rng(1)
    pools = [
        rng.integers(0, 2**63, size, dtype=np.uint64)
        for size in rng.integers(40, 200, 30)
    ]
    arrays = [pool[rng.random(len(pool)) < 0.87] for pool in pools for _ in range(10)]
    sizes = np.array([len(hashes) for hashes in arrays])
    tree = CountTree(np.concatenate(arrays), sizes_to_offsets(sizes), sizes)
    sets = [set(hashes.tolist()) for hashes in arrays]
    mask = np.ones(300, bool)
    n_candidates = 0
    for probe, a in enumerate(sets):
        expected = {i for i, b in enumerate(sets) if 4 * len(a & b) >= 3 * len(a | b)}
        assert set(tree.similar(probe, mask, JACCARD_THRESHOLD)[0]) == expected
        n_candidates += len(tree.candidates(probe, mask, JACCARD_THRESHOLD))
    assert n_candidates <= 300 * 10


def test_connected_components_handles_long_path_star_and_self_loops(spark):
    nodes = random.Random(1).sample(range(1000), 80)
    edges = [
        *itertools.pairwise(nodes[:40]),
        *((nodes[40], node) for node in nodes[40:]),
    ] * 2
    result = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    component_ids = reference_components(nodes, edges)
    assert_rows(
        result,
        [(node, component_ids[node]) for node in nodes if node != component_ids[node]],
    )


@pytest.mark.parametrize(
    "rows, settings",
    [
        (make_corpus_with_duplicates(3), {"block_bytes": 20_000}),
        (crowded(1), {}),
        (crowded(2), {"block_bytes": 20_000, "tile_documents": 12}),
    ],
)
def test_clusters_match_all_pairs_reference(spark, rows, settings):
    clusters, edges = jaccard_join(documents(spark, rows), **settings)
    expected, edges = reference_jaccard_clusters(rows), edges.collect()
    assert_rows(clusters, expected)

    component_ids = {doc_id: component_id for doc_id, _, component_id in expected}
    assert (
        reference_components(component_ids, [edge[:2] for edge in edges])
        == component_ids
    )
    for *endpoints, similarity in edges:
        shingle_sets = [
            [reference_shingles(text) for doc_id, text in rows if doc_id == node]
            for node in endpoints
        ]
        assert similarity in [
            len(a & b) / len(a | b) for a, b in itertools.product(*shingle_sets)
        ]


@pytest.mark.parametrize(
    "rows, settings",
    [
        (make_corpus_with_duplicates(5), {}),
        (crowded(3), {"block_bytes": 20_000, "tile_documents": 12}),
        ([], {}),
    ],
)
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, rows, settings):
    ids_by_shingles = {}
    for doc_id, text in sort_corpus(rows):
        if shingles := frozenset(reference_shingles(text)):
            ids_by_shingles.setdefault(shingles, []).append(doc_id)
    max_similarity = {}
    for (a, (left_id, *_)), (b, (right_id, *_)) in itertools.combinations(
        ids_by_shingles.items(), 2
    ):
        similarity = Fraction(len(a & b), len(a) + len(b) - len(a & b))
        if left_id != right_id and similarity >= JACCARD_THRESHOLD:
            max_similarity[left_id, right_id] = max(
                float(similarity), max_similarity.get((left_id, right_id), 0)
            )
    expected_duplicates = {
        (doc_id, ids[0])
        for ids in ids_by_shingles.values()
        for doc_id in ids
        if doc_id != ids[0]
    }
    assert bool(max_similarity) == bool(expected_duplicates) == bool(rows)

    pairs, duplicates = similar_pairs(documents(spark, rows), **settings)
    assert_rows(
        pairs, [(*pair, similarity) for pair, similarity in max_similarity.items()]
    )
    assert_rows(duplicates, expected_duplicates)


def test_templated_pages_are_clustered_without_second_pass(spark, monkeypatch):
    rng = random.Random(4)
    template = [f"common{i}" for i in range(104)]
    suffix_lengths = [2, *(rng.randint(18, 36) for _ in range(300))]
    pages = [
        template + [f"own{page}.{i}" for i in range(n)]
        for page, n in enumerate(suffix_lengths)
    ]
    rows = assign_random_ids(rng, list(map(" ".join, pages)))
    second_pass_assignments = []
    original_fn = joining._outsider_seats

    def record_assignments(*args):
        second_pass_assignments.append(original_fn(*args))
        return second_pass_assignments[-1]

    monkeypatch.setattr(joining, "_outsider_seats", record_assignments)
    assert_rows(
        jaccard_join(documents(spark, rows), tile_documents=32).groups,
        reference_jaccard_clusters(rows),
    )
    assert [df.count() for df in second_pass_assignments] == [0]


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e"),
        (2, "A B C"),
        (3, "k l m n o p"),
        (4, "k l m"),
        (5, "É"),
        (6, "é"),
    ]
    result = jaccard_join(
        documents(spark, rows), similarity=0.6, shingle_words=1
    ).groups
    assert_rows(
        result, [(1, 5, 1), (2, 3, 1), (3, 6, 3), (4, 3, 4), (5, 1, 5), (6, 1, 6)]
    )


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    rows = [
        (2, "same"),
        (1, "SAME"),
        (1, "SAME"),
        (None, "same"),
        (3, None),
        (4, None),
        (5, ""),
    ]
    docs = documents(spark, rows)
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert_rows(deduped.select("doc_id", "text"), rows[1:])


def test_jaccard_join_handles_empty_input(spark):
    assert_rows(jaccard_join(documents(spark, [])).groups, [])
