"""Tests that near-duplicate clusters match a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from nearframe.llm import near_dedup
from nearframe.llm.components import connected_components
from nearframe.llm.minhash import SimilarityConfig
from nearframe.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    create_documents_df,
    collect_sorted_tuples,
    add_extra_columns,
)
from tests.support import create_session_with_sizes, values


def label_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def brute_force_clusters(texts, threshold_percent):
    def extract_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        }

    shingle_ids = {}
    shingle_sets = [
        {
            shingle_ids.setdefault(shingle, len(shingle_ids))
            for shingle in extract_shingles(text)
        }
        for text in texts
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    labels = label_connected_components(len(shingle_sets), edges)
    return [
        (n, len(shingle_sets[n]), label, n == label) for n, label in enumerate(labels)
    ]


def edited(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(4)}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("percent", "block_bytes", "sizes"),
    [(85, 1 << 20, {}), (80, 100_000, {"broadcastBytes": 0})],
)
def test_clusters_match_brute_force(spark, percent, block_bytes, sizes):
    rng = random.Random(percent)
    variants = [
        edited(generate_text(0, 150), rng.randrange(6), rng) for _ in range(250)
    ]
    edit_chain = [generate_text(1, 120)]
    for _ in range(40):
        edit_chain.append(edited(edit_chain[-1], 1, rng))
    boilerplate = [
        f"{generate_text(2, 100)} {generate_text(n, rng.randrange(5, 40))}"
        for n in range(3, 80)
    ]
    texts = (
        variants
        + edit_chain
        + boilerplate
        + EDGE_CASE_TEXTS[:-1] * 2
        + ["a b c d", "a b c d a b c d"]
    )
    rng.shuffle(texts)
    docs = documents(create_session_with_sizes(spark, **sizes), texts)
    result_df = find_near_duplicates(docs, SimilarityConfig(percent), block_bytes)
    assert values(result_df, *result_df.columns) == brute_force_clusters(texts, percent)


def test_large_cluster_has_bounded_tile_size_and_linear_work(spark, monkeypatch):
    tile_sizes = []
    original_confirm = near_dedup._confirm

    def confirm_spy(assignments_df, *args):
        tile_sizes.extend(values(assignments_df.groupBy("tile").count(), "count"))
        return original_confirm(assignments_df, *args)

    monkeypatch.setattr(near_dedup, "_confirm", confirm_spy)
    near_duplicates = [f"{generate_text(0, 80)} tail{n}" for n in range(3000)]
    below_threshold = [
        f"{generate_text(1, 80)} " + " ".join(f"own{n}x{k}" for k in range(15))
        for n in range(2000)
    ]
    result_df = find_near_duplicates(
        documents(spark, near_duplicates + below_threshold)
    )
    assert values(result_df.filter("kept"), "doc_id") == [0, *range(3000, 5000)]
    assert max(tile_sizes) < 300
    assert sum(tile_sizes) < 1.5 * 5000


def generate_templated_pages(num_pages, num_variants):
    """Generate pages from a 200-word template with four slots, each filled with a random passage."""
    rng = random.Random(num_pages)

    def generate_passage(prefix, num_words):
        return " ".join(f"{prefix}x{n}" for n in range(num_words))

    def generate_page():
        slots = (
            generate_passage(f"s{slot}v{rng.randrange(num_variants)}", 20)
            for slot in range(4)
        )
        return " ".join(
            f"{generate_passage(slot, 50)} {text}" for slot, text in enumerate(slots)
        )

    return [generate_page() for _ in range(num_pages)]


@pytest.mark.parametrize(("percent", "block_bytes"), [(85, 1 << 20), (80, 20_000)])
def test_templated_page_clusters_match_brute_force(spark, percent, block_bytes):
    texts = generate_templated_pages(600, 14)
    result_df = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(percent), block_bytes
    )
    assert values(result_df, *result_df.columns) == brute_force_clusters(texts, percent)


def test_templated_pages_have_bounded_shuffle_replication(spark, monkeypatch):
    shuffled_row_counts = []
    original_confirm = near_dedup._confirm

    def confirm_spy(assignments_df, *args):
        shuffled_row_counts.append(assignments_df.count())
        return original_confirm(assignments_df, *args)

    monkeypatch.setattr(near_dedup, "_confirm", confirm_spy)
    find_near_duplicates(
        documents(spark, generate_templated_pages(4000, 60)), SimilarityConfig(85)
    )
    assert sum(shuffled_row_counts) < 5 * 4000


def test_tensored_lsh_needs_few_hashes_and_matches_expected_collision_rate():
    config = SimilarityConfig(percent=85)
    num_tables = config.collections * (config.collections - 1) // 2
    assert (config.collections, num_tables) == (20, 190)
    word_lists = [[f"{n}w{k}" for k in range(104)] for n in range(1000)]
    texts = [" ".join(words[:length]) for words in word_lists for length in (104, 89)]
    half_keys = np.array(config.sketch(pa.array(texts))["halves"].to_pylist())
    collisions = half_keys[::2] == half_keys[1::2]
    assert collisions.mean() == pytest.approx(0.85**4, abs=0.015)
    assert collisions.sum(axis=1).std() == pytest.approx(
        (20 * 0.522 * 0.478) ** 0.5, rel=0.1
    )
    assert collisions.sum(axis=1).min() >= 2


def test_long_chain_forms_single_component(spark):
    components_df = connected_components(spark.range(70_000).selectExpr("id", "id + 1"))
    assert values(components_df, "count(*)", "max(component_id)") == [(70_000, 0)]


def test_components_of_shuffled_paths_and_random_graphs_match_brute_force(spark):
    rng = random.Random(0)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *(rng.choices(range(200, 500), k=2) for _ in range(170)),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = [
        pair
        for pair in enumerate(label_connected_components(500, edges))
        if pair[0] != pair[1]
    ]
    assert values(components_df, "doc_id", "component_id") == expected


def test_handles_nulls_duplicates_long_texts_and_extra_columns(spark):
    long_text = EDGE_CASE_TEXTS[-1]
    rows = [
        (None, long_text),
        (1, long_text),
        (1, long_text),
        (2, f"{long_text} end"),
        (3, None),
        (4, None),
        (5, "a"),
    ]
    docs = add_extra_columns(
        create_documents_df(spark, [*rows, (5, "b")]), "kept", "weight", "component_id"
    )
    assert collect_sorted_tuples(
        find_near_duplicates(docs), "doc_id", "component_id", "kept"
    ) == [
        (None, None, True),
        *[(1, 1, True)] * 2,
        (2, 1, False),
        *[(n, n, True) for n in (3, 4, 5, 5)],
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (None,),
        (1,),
        (3,),
        (4,),
        (5,),
        (5,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
