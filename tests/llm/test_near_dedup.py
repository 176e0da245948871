"""Test near-duplicate clustering against a brute-force, all-pairs edit distance comparison."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from playlens.llm.components import connected_components
from playlens.llm.near_dedup import (
    CandidatePoolConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from playlens.llm.order_minhash import OrderMinHash
from tests.llm.corpus import (
    make_documents,
    edit_distance,
    apply_random_edits,
    sorted_rows,
    random_text,
    with_edge_case_rows,
)


def connected(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return set(components.values())


def is_similar(left: list, right: list) -> bool:
    max_length = max(len(left), len(right))
    is_candidate = 5 * (Counter(left) & Counter(right)).total() >= 4 * max_length
    return is_candidate and (
        left == right or 5 * edit_distance(left, right) <= max_length
    )


@pytest.fixture(scope="module")
def rows():
    """Return variants on both sides of the similarity threshold, an edit chain, and short texts dominated by one passage."""
    rng = random.Random(4)
    texts = [
        apply_random_edits(rng, text, rng.randint(0, 4))
        for text in (random_text(rng, 60), random_text(rng, 70))
        for _ in range(20)
    ]
    texts += [random_text(rng, 60)]
    for _ in range(8):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    passage = random_text(rng, 40)
    texts += [
        f"{random_text(rng, rng.randint(0, 9))} {passage} {random_text(rng, rng.randint(0, 9))}"
        for _ in range(30)
    ]
    texts += [
        texts[0].replace("a", "A").replace(" ", "\n "),
        "one two",
        "One  two",
        "two one",
        "la " * 90,
        "la " * 99,
    ]
    rng.shuffle(texts)
    return with_edge_case_rows(texts, 5000)


@pytest.fixture(scope="module")
def expected(rows):
    """Return (document ID, cluster ID, cluster size) for each row, grouped by cluster."""
    tokenized = [(text or "").lower().split() for _, text in rows]
    shingles = [
        [
            hash(tuple(words[start : start + 5]))
            for start in range(max(len(words) - 4, 1))
        ]
        for words in tokenized
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if is_similar(shingles[a], shingles[b])
    ]
    clusters = [
        [rows[i][0] for i in component]
        for component in connected(range(len(rows)), edges)
    ]
    return [
        [(doc_id, min(set(ids) - {None}, default=None), len(ids)) for doc_id in ids]
        for ids in clusters
    ]


def assert_duplicate_clusters(actual, expected):
    actual = actual.collect()
    assert sorted_rows(row[:3] for row in actual) == sorted_rows(
        row for cluster in expected for row in cluster
    )
    assert Counter(row.doc_id for row in actual if row.kept) == Counter(
        cluster[0][1] for cluster in expected
    )


def test_clusters_match_brute_force(spark, rows, expected):
    assert_duplicate_clusters(
        cluster_near_duplicates(make_documents(spark, rows)), expected
    )


def test_small_candidate_pool_limits_preserve_clusters(
    spark, rows, expected, nothing_fits_in_memory
):
    pool_config = CandidatePoolConfig(tile_texts=4, crowd_texts=3)
    assert_duplicate_clusters(
        cluster_near_duplicates(make_documents(spark, rows), sizes=pool_config),
        expected,
    )


def test_keeps_one_row_per_cluster(spark, rows, expected):
    docs = make_documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.schema == docs.schema
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        cluster[0][1] for cluster in expected
    )


def sketch_overlap_ratio(left: str, right: str) -> float:
    buckets = (
        OrderMinHash(n_sketches=2000)
        .sketch(pa.array([left, right]))
        .field("buckets")
        .to_pylist()
    )
    return len(set(buckets[0]) & set(buckets[1])) / 2000


def test_sketches_are_sensitive_to_order_and_repetition():
    rng = random.Random(5)
    parts = [random_text(rng, 200) for _ in range(8)]
    assert (
        sketch_overlap_ratio(
            " ".join(parts), apply_random_edits(rng, " ".join(parts), 6)
        )
        > 0.8
    )
    assert sketch_overlap_ratio(" ".join(parts), " ".join(reversed(parts))) < 0.05
    assert sketch_overlap_ratio(parts[0], " ".join([parts[0]] * 4)) < 0.05


def test_sketch_overlap_at_threshold_matches_collision_probability():
    rng = random.Random(6)
    shared_prefix = random_text(rng, 804)
    overlap = sketch_overlap_ratio(
        f"{shared_prefix} {random_text(rng, 200)}",
        f"{shared_prefix} {random_text(rng, 200)}",
    )
    assert overlap == pytest.approx((2 / 3) ** 3, abs=0.03)


def test_contraction_finds_components_of_path_and_star_graphs(spark):
    edges = (
        [(i, i + 1) for i in range(20)]
        + [(100, i) for i in range(101, 140)]
        + [(7, 7), (201, 200)] * 2
    )
    node_labels = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), finish_links=2
    ).collect()
    actual = {
        frozenset(node for node, label in node_labels if label == component)
        for _, component in node_labels
    }
    assert actual == connected({node for edge in edges for node in edge}, edges)
