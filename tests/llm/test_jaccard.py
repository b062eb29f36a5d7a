import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from copydesk.llm import frames, jaccard, signature_tree
from copydesk.llm.components import connected_components
from copydesk.llm.jaccard import (
    SimilarityConfig,
    keep_one_per_class,
    cluster_near_duplicates,
)
from copydesk.llm.shingles import partition_sets, shingle_sets
from copydesk.operators import sizing
from tests.llm.support import (
    create_df,
    lower_ascii,
    generate_words,
    sort_rows,
    with_edge_case_rows,
    split_words,
)
from tests.support import count_shuffled_rows, settings


def get_shingles(text, shingle_size):
    words = split_words(lower_ascii(text))
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return {tuple(words[start : start + shingle_size]) for start in starts}


def find_similar_pairs(texts, shingle_size, threshold_percent):
    doc_shingles = [get_shingles(text, shingle_size) for text in texts]
    return {
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(doc_shingles), 2)
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    }


def find_connected_components(n_nodes, edges):
    components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        merged = components[a] | components[b]
        for node in merged:
            components[node] = merged
    return components


def generate_near_duplicates(seed, n_texts=120):
    """Generate texts of varying length, mostly by applying small edits to earlier ones."""
    rng = random.Random(seed)
    texts = [generate_words(rng, size) for size in (150, 150, 70, 45, 24, 12, 4, 2)]
    while len(texts) < n_texts:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            pos = rng.choice([len(words), rng.randrange(len(words) + 1)])
            words[pos : pos + rng.randrange(3)] = generate_words(rng, rng.randrange(4))
        texts.append(words)
    return [rng.choice([str, str.upper])(" ".join(words)) for words in texts]


@pytest.mark.parametrize("percent", [30, 80, 90, 100])
def test_similar_sets_share_a_signature_among_their_largest_partitions(percent):
    texts = generate_near_duplicates(percent, 250)
    partitions = partition_sets(*shingle_sets(pa.array(texts), 3), percent)
    top_signatures = [
        set(
            partitions.signatures[
                partitions.is_among_fullest & (partitions.rows == row)
            ]
        )
        for row in range(len(texts))
    ]
    assert all(
        top_signatures[a] & top_signatures[b]
        for a, b in find_similar_pairs(texts, 3, percent)
    )


@pytest.mark.parametrize("n_right", [0, 1, 70])
def test_tree_traversal_matches_brute_force_pairs(n_right):
    texts = [text for text in generate_near_duplicates(n_right, 200) if text]
    right_mask = np.arange(len(texts)) < n_right
    blocks = signature_tree.similar_pairs(
        *shingle_sets(pa.array(texts), 3), right_mask, 80
    )
    actual = sorted(
        tuple(sorted(pair)) for a, b in blocks for pair in zip(a.tolist(), b.tolist())
    )
    expected = [
        (a, b)
        for a, b in find_similar_pairs(texts, 3, 80)
        if not n_right or a < n_right <= b
    ]
    assert actual == sorted(expected)


def test_tree_traversal_prunes_most_pairs_of_unrelated_sets(monkeypatch):
    rng = random.Random(0)
    comparison_counts = []
    may_link = signature_tree.may_link

    def may_link_spy(left, right, a, b, percent):
        comparison_counts.append(len(a))
        return may_link(left, right, a, b, percent)

    monkeypatch.setattr(signature_tree, "may_link", may_link_spy)
    texts = pa.array([" ".join(generate_words(rng, 50)) for _ in range(300)] * 2)
    blocks = signature_tree.similar_pairs(
        *shingle_sets(texts, 3), np.zeros(600, bool), 90
    )
    assert sum(len(a) for a, _ in blocks) == 300
    assert sum(comparison_counts) < 600 * 599 / 2 / 20


def test_chain_and_star_graphs_each_form_one_component_across_partitions(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1_000, i) for i in range(1_001, 1_200)]
    components = connected_components(
        create_df(spark, edges, "a bigint, b bigint").repartition(5)
    )
    stats = components.groupBy("component").agg(
        F.min("node"), F.max("node"), count("*")
    )
    assert sort_rows(stats.drop("component").collect()) == [
        (0, 300, 301),
        (1_000, 1_199, 200),
    ]


def test_clusters_and_edge_counts_match_brute_force_across_tiles(spark):
    exactly_at_threshold = ["a b c d e f g h i j k l", "a b c d e f g h i j k"]
    rows = with_edge_case_rows(
        generate_near_duplicates(1) + exactly_at_threshold + ["two WORDS", "ünï", "ÜNÏ"]
    )
    edges = find_similar_pairs([text for _, text in rows], 3, 90)
    expected = [
        (
            doc_id,
            len(get_shingles(text, 3)),
            min(
                (rows[i][0] for i in component if rows[i][0] is not None), default=None
            ),
            sum(row in edge for edge in edges),
        )
        for row, ((doc_id, text), component) in enumerate(
            zip(rows, find_connected_components(len(rows), edges))
        )
    ]
    docs = create_df(spark, rows).withColumn("component_id", lit("mine"))
    result_df = cluster_near_duplicates(
        docs, SimilarityConfig(3, 90, tile_shingles=1_500), count_links=True
    )
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_large_cluster_has_exact_edge_counts_with_few_tile_comparisons(
    spark, monkeypatch
):
    rng = random.Random(0)
    compare = jaccard._compare
    tile_and_pair_counts = []
    base_words = generate_words(rng, 250)

    def make_variant(n_edits):
        replacements = dict(
            zip(
                rng.sample(range(len(base_words)), n_edits),
                generate_words(rng, n_edits),
            )
        )
        return " ".join(
            replacements.get(pos, word) for pos, word in enumerate(base_words)
        )

    def compare_spy(tiled_df, pairs, *args):
        tile_and_pair_counts.append(
            (tiled_df.select("family", "tile").distinct().count(), pairs.count())
        )
        return compare(tiled_df, pairs, *args)

    monkeypatch.setattr(jaccard, "_compare", compare_spy)
    texts = [make_variant(n_edits) for n_edits in [1, 2] * 150 + [3, 3, 3, 4, 4, 9]]
    texts += texts[:3] + texts[-6:]
    edges = find_similar_pairs(texts, 3, 90)
    docs = create_df(spark, list(enumerate(texts)))
    config = SimilarityConfig(3, 90, tile_shingles=2_560)
    result_df = cluster_near_duplicates(docs, config, count_links=True).drop(
        "n_shingles"
    )
    assert sorted(result_df.collect()) == [
        (row, min(component), sum(row in edge for edge in edges))
        for row, component in enumerate(find_connected_components(len(texts), edges))
    ]
    [(n_tiles, n_pairs)] = tile_and_pair_counts
    assert 30 <= n_tiles and n_pairs <= n_tiles


def track_shuffled_rows(monkeypatch, column, column_type):
    """Return a list that collects shuffled row counts for each materialization using ``column``.

    Only rows that carry a ``column_type`` column are counted.
    """
    materialize, counts = frames.settle, []

    def materialize_spy(df):
        if f"{column}#" in df._jdf.queryExecution().executedPlan().toString():
            df.collect()
            counts.append(count_shuffled_rows(df, column_type))
        return materialize(df)

    monkeypatch.setattr(frames, "settle", materialize_spy)
    return counts


def test_large_candidate_group_does_not_shuffle_unrelated_shingle_sets(
    spark, monkeypatch
):
    rng = random.Random(0)
    base_words = generate_words(rng, 100)
    near_duplicates = [" ".join([*base_words, f"end{i}"]) for i in range(12)]
    unrelated_texts = [" ".join(generate_words(rng, 30)) for _ in range(100)]
    shuffled_row_counts = track_shuffled_rows(monkeypatch, "shingles", "array<bigint>")
    with settings(spark, autoBroadcastJoinThreshold="-1"):
        docs = create_df(spark, list(enumerate(near_duplicates + unrelated_texts * 2)))
        result_df = cluster_near_duplicates(
            docs, SimilarityConfig(3, 90, tile_shingles=1_000), count_links=True
        )
        assert sorted(result_df.collect()) == [
            *((row, 99, 0, 11) for row in range(12)),
            *((12 + row, 28, 12 + row % 100, 1) for row in range(200)),
        ]
    assert shuffled_row_counts and sum(shuffled_row_counts) < len(unrelated_texts)


def test_shuffles_only_candidate_texts_and_keeps_edge_cases_without_broadcast(
    spark, monkeypatch
):
    rng = random.Random(0)
    unrelated_texts = [" ".join(generate_words(rng, 30)) for _ in range(100)]
    rows = [
        *with_edge_case_rows(generate_near_duplicates(3, 30) + unrelated_texts),
        (None, None),
        (7, ""),
        (7, ""),
    ]
    edges = find_similar_pairs([text for _, text in rows], 3, 90)
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", 0)
    shuffled_row_counts = track_shuffled_rows(monkeypatch, "text", "string")
    with settings(spark, autoBroadcastJoinThreshold="-1"):
        actual = cluster_near_duplicates(
            create_df(spark, rows), SimilarityConfig(3, 90), True
        ).collect()
    assert sort_rows(actual) == sort_rows(
        (
            doc_id,
            len(get_shingles(text, 3)),
            min(
                (rows[i][0] for i in component if rows[i][0] is not None), default=None
            ),
            sum(row in edge for edge in edges),
        )
        for row, ((doc_id, text), component) in enumerate(
            zip(rows, find_connected_components(len(rows), edges))
        )
    )
    assert 0 < sum(shuffled_row_counts) < len(unrelated_texts)


def test_task_per_file_applies_only_inside_context_manager(spark):
    n_files = 2 * spark.sparkContext.defaultParallelism
    materialized_df = frames.settle(spark.range(n_files, numPartitions=n_files))
    with frames.task_per_file(materialized_df):
        assert materialized_df.select("id").rdd.getNumPartitions() == n_files
    assert materialized_df.select("id").rdd.getNumPartitions() < n_files


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = list(enumerate([*generate_near_duplicates(2, 150), None, ""]))
    components = find_connected_components(
        len(rows), find_similar_pairs([text for _, text in rows], 5, 80)
    )
    docs = create_df(spark, [*rows, rows[0], (None, rows[1][1])]).withColumn(
        "key", lit("mine")
    )
    deduplicated_df = keep_one_per_class(docs, SimilarityConfig(tile_shingles=1_000))
    assert sort_rows(deduplicated_df.collect()) == sort_rows(
        {(*rows[min(component)], "mine") for component in components}
    )


def test_empty_table_has_no_clusters(spark):
    assert cluster_near_duplicates(create_df(spark, [])).collect() == []
