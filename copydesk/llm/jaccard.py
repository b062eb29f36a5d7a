"""Exact Jaccard similarity self-join of documents on word shingles, using signature trees.

In a single tree over the whole corpus, the upper-level bitmaps would all overlap and prune nothing.
Spark therefore first splits it into candidate groups (*families*) that no similarity edge crosses:

1. Documents that share none of their fullest parts (see ``shingles``) cannot match. This filters
   out most of a corpus after shuffling only its signatures.
2. The rest are deduplicated to one *node* per distinct set, so exact duplicates add no more work.
3. Nodes that share one of their rarest parts belong to the same family. Using the rarest prevents
   boilerplate from grouping unrelated documents.
4. Each family is sorted by set size and split into *tiles* of bounded weight. For each tile pair
   whose size ranges allow an edge, a task builds and traverses both trees (see ``signature_tree``).
5. Each task returns a spanning forest and edge counts, never the pairs themselves.

A family with many tiles has a *core* whose tiles need not be compared with each other: a clique if
edges are counted (see ``cliques``), and otherwise a component already known to be connected.

Shingle sets are larger than their texts, so they stay where they were first staged. Nodes, families
and tiles are computed on ids, and a step that needs shingles joins in those of its own nodes last.

Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes. A null or wordless text has
an empty set and matches nothing. Text is never truncated. Repeated rows are duplicates of each
other, and rows with a null or duplicate id are treated as separate documents. Empty input produces
an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    desc,
    every,
    explode,
    expr,
    floor,
    get,
    greatest,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from copydesk.llm import arrays, frames
from copydesk.llm.cliques import find_clique_edges
from copydesk.llm.components import connected_components, find_component_roots
from copydesk.llm.shingles import partition_sets, shingle_sets
from copydesk.llm.signature_tree import similar_pairs
from copydesk.operators.ordered import with_running_totals
from copydesk.operators.sizing import broadcast_if_small, lookup_join, prefiltered_join

# Minimum weight of a set in a tile, which also bounds the number of sets per tile.
_LEAST_WEIGHT = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match when their ``shingle_words``-grams reach ``percent`` Jaccard similarity.

    ``tile_shingles`` controls task size and has no effect on the result.
    """

    shingle_words: int = 5
    percent: int = 80
    tile_shingles: int = 2**18

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the threshold is from 1 to 100 percent"
            )


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row, ignoring other columns.

    ``component_id`` is the lowest id in the connected component, and is null only if all ids are.
    ``count_links`` adds ``n_links``, the number of documents that match this one. Counting takes
    linear time for near-duplicates that stay close to one text, but those near the threshold must
    be compared with their whole family, which clustering alone does not require.
    """
    key = frames.document_key(frames.has_unique_ids(docs))
    keyed_docs = docs.select(key, "doc_id", frames.to_valid_utf8())
    signatures = frames.settle(_compute_signatures(keyed_docs, similarity))
    candidate_keys = _find_candidate_keys(signatures)
    singletons = signatures.join(
        broadcast_if_small(candidate_keys), "key", "left_anti"
    ).select(
        "key",
        "doc_id",
        "n_shingles",
        _document_sort_key().alias("first"),
        lit(0).alias("n_links"),
    )
    clusters = _classify(
        keyed_docs, candidate_keys, similarity, count_links
    ).unionByName(singletons)
    count_cols = ["n_links"] if count_links else []
    return clusters.select(
        "doc_id", "n_shingles", col("first.id").alias("component_id"), *count_cols
    )


def keep_one_per_class(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to the row with the lowest id in each component, leaving its columns unchanged.

    Null ids sort last, and a hash of the text breaks ties. Among rows with the same id and text,
    only one is kept.
    """
    unique_ids = frames.has_unique_ids(docs)
    keyed_docs = frames.pack_columns(docs).select(frames.document_key(unique_ids), "*")
    candidate_keys = _find_candidate_keys(_compute_signatures(keyed_docs, similarity))
    clusters = _classify(
        keyed_docs.drop("aside"), candidate_keys, similarity, count_links=False
    )
    duplicate_keys = frames.settle(
        clusters.where(col("key") != col("first.key")).select("key")
    )
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicate_keys), "key", "left_anti"
    )
    if not unique_ids:
        deduplicated = deduplicated.groupBy("key", "text").agg(
            min_by("aside", to_json("aside")).alias("aside")
        )
    return frames.unpack_columns(deduplicated, docs)


def _document_sort_key() -> Column:
    """Return the sort key whose minimum identifies a component's ``first`` document."""
    return struct(
        col("doc_id").isNull().alias("last"), col("doc_id").alias("id"), "key"
    )


def _compute_signatures(
    keyed_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute each document's ``n_shingles`` and its fullest parts' signatures and copy numbers."""

    def compute_chunk_signatures(texts: pa.Array) -> arrays.Columns:
        rows, shingles = shingle_sets(texts, similarity.shingle_words)
        parts = partition_sets(rows, shingles, similarity.percent)
        signatures = parts.signatures[parts.is_among_fullest]
        counts = np.bincount(parts.rows[parts.is_among_fullest], minlength=len(texts))
        list_cols = (
            arrays.to_lists(x, counts)
            for x in (signatures, arrays.copy_numbers(signatures))
        )
        return np.bincount(rows, minlength=len(texts)), *list_cols

    schema = "n_shingles bigint, signatures array<bigint>, copy_numbers array<int>"
    return frames.annotate(
        keyed_docs, ["key", "doc_id"], compute_chunk_signatures, schema
    )


def _find_candidate_keys(signatures: DataFrame) -> DataFrame:
    """Return the keys of documents that may have a near-duplicate."""
    exploded = signatures.select(
        "*", posexplode("signatures").alias("place", "fingerprint")
    )
    parts = exploded.select(
        "fingerprint", get("copy_numbers", "place").alias("copy"), "key"
    )
    return frames.settle(
        frames.find_duplicate_fingerprints(parts).select("key").distinct()
    )


def _classify(
    keyed_docs: DataFrame,
    candidate_keys: DataFrame,
    similarity: SimilarityConfig,
    count_links: bool,
) -> DataFrame:
    """Label each candidate document with the ``first`` document of its component."""
    doc_sets = _build_shingle_sets(
        prefiltered_join(keyed_docs, candidate_keys, "key"), similarity
    )
    # Choosing each set's lowest node id would skew the nodes toward the first files.
    node_hash = when(col("node").isNotNull(), xxhash64("node"))
    nodes = frames.settle(
        doc_sets.groupBy("set_id").agg(
            min_by("node", node_hash).alias("node"),
            F.min(_document_sort_key()).alias("first"),
            count("*").alias("copies"),
            F.max("n_shingles").alias("size"),
        )
    )
    sets = doc_sets.select("node", "shingles")
    members = _build_candidate_groups(nodes, sets, similarity.percent)
    edges = (_find_all_edges if count_links else _find_spanning_edges)(
        members, sets, similarity
    )

    doc_cols = ["key", "doc_id", "n_shingles"]
    labeled = lookup_join(
        doc_sets.select(*doc_cols, "set_id"),
        _summarize_components(nodes, edges),
        "set_id",
        "copies",
    )
    return labeled.select(*doc_cols, "first", "n_links")


def _build_shingle_sets(
    keyed_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute each set's size and ``set_id``. Rows that store its shingles get a ``node`` id."""

    def compute_chunk_sets(texts: pa.Array) -> arrays.Columns:
        rows, shingles = shingle_sets(texts, similarity.shingle_words)
        sizes = np.bincount(rows, minlength=len(texts))
        high, low = (
            arrays.sum_by(rows, x, len(texts))
            for x in (shingles, arrays.mix64(shingles))
        )
        # Among duplicates within a chunk, only one needs to store the shingles.
        is_first = arrays.copy_numbers(high) <= 1
        shingle_lists = arrays.to_lists(
            shingles[is_first[rows]].view(np.int64), sizes * is_first
        )
        return sizes, high.view(np.int64), low.view(np.int64), shingle_lists

    schema = "n_shingles bigint, high bigint, low bigint, shingles array<bigint>"
    doc_sets = frames.annotate(
        keyed_docs, ["key", "doc_id"], compute_chunk_sets, schema
    )
    set_id = concat(F.hex("high"), lit("-"), F.hex("low")).alias("set_id")
    # Duplicate rows share a key, but a node must identify one row. Staging makes these ids stable.
    node = when(size("shingles") > 0, monotonically_increasing_id()).alias("node")
    return frames.settle(
        doc_sets.select("key", "doc_id", "n_shingles", set_id, node, "shingles")
    )


def _build_candidate_groups(
    nodes: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return ``family``, ``size`` and ``copies`` for each ``node`` that shares a rarest part."""

    def compute_part_signatures(batches):
        for batch in batches:
            rows, shingles = arrays.flatten_lists(batch["shingles"])
            parts = partition_sets(rows, shingles.to_numpy().view(np.uint64), percent)
            columns = [
                batch["node"].take(parts.rows),
                parts.scales,
                parts.needed,
                parts.signatures,
            ]
            yield pa.record_batch(columns, ["node", "scale", "needed", "signature"])

    schema = "node bigint, scale bigint, needed bigint, signature bigint"
    distinct_sets = prefiltered_join(sets, nodes.select("node"), "node")
    parts = frames.settle(distinct_sets.mapInArrow(compute_part_signatures, schema))
    counts = parts.groupBy("signature").agg(
        count("*").alias("n"), F.min("node").alias("host")
    )
    # Most signatures occur once, so a task's partial aggregate has an entry for nearly every row.
    with frames.task_per_file(parts):
        shared_signatures = frames.settle(counts.where(col("n") > 1))

    # Unshared parts are the rarest and were filtered out, so rank the rest by descending frequency.
    n_skipped = expr("shiftleft(1L, int(scale)) - needed")
    frequency_window = Window.partitionBy("node", "scale").orderBy(
        desc("n"), "signature"
    )
    ranked = lookup_join(parts, shared_signatures, "signature", "n").withColumn(
        "is_rare", row_number().over(frequency_window) > n_skipped
    )
    edges = ranked.where(col("is_rare") & (col("node") != col("host")))
    families = connected_components(edges.select("node", "host").distinct()).toDF(
        "node", "family"
    )
    members = families.join(nodes.select("node", "size", "copies"), "node")
    return frames.settle(members.withColumn("in_core", lit(False)))


def _weight() -> Column:
    return greatest("size", lit(_LEAST_WEIGHT))


def _assign_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each family's members to tiles. Members ``in_core`` come last, in separate tiles."""
    weight = _weight()
    with_totals = with_running_totals(
        members, ["in_core", "size", "node"], ["family"], {"filled": weight}
    )
    tile = floor((col("filled") - weight) / similarity.tile_shingles)
    tiled = with_totals.withColumn("tile", tile + col("in_core").cast("int"))
    return frames.settle(tiled.drop("filled"))


def _compare_tiles(tiled: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare tile pairs whose size ranges allow an edge, unless both are in the family's core."""
    tiles = tiled.groupBy("family", "tile").agg(
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        every("in_core").alias("in_core"),
    )
    pairs = (
        tiles.where(~col("in_core"))
        .alias("a")
        .join(tiles.alias("b"), "family")
        .where(col("a.tile") <= col("b.tile"))
        .where(100 * col("a.largest") >= percent * col("b.smallest"))
        .where(100 * col("b.largest") >= percent * col("a.smallest"))
    )
    return _compare(tiled, pairs.select("family", "a.tile", "b.tile"), sets, percent)


def _find_all_edges(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count every edge exactly once, either in a large family's clique or in a tile pair."""
    totals = members.groupBy("family").agg(
        F.sum(_weight()).alias("sum"), count("*").alias("n")
    )
    large_families = frames.settle(
        totals.where(col("sum") > 2 * similarity.tile_shingles).drop("sum")
    )
    if large_families.isEmpty():
        return _compare_tiles(
            _assign_tiles(members, similarity), sets, similarity.percent
        )
    large_family_members = lookup_join(
        members.select("family", "node", "copies"), large_families, "family", "n"
    )
    large_family_sets = prefiltered_join(
        sets, frames.settle(large_family_members), "node"
    )
    clique_edges = find_clique_edges(
        frames.settle(large_family_sets), similarity.percent
    )
    flagged = members.join(clique_edges, "node", "left").withColumn(
        "in_core", col("root").isNotNull()
    )
    tiled = _assign_tiles(frames.settle(flagged.select(*members.columns)), similarity)
    return clique_edges.union(_compare_tiles(tiled, sets, similarity.percent))


def _find_spanning_edges(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find enough edges to span every component, in linear time for a densely connected family.

    Each tile is compared with itself and the next. The largest resulting component is the family's
    core, where further edges are redundant. Only nodes outside it are compared with all tiles.
    """
    tiled = _assign_tiles(members, similarity)
    tiles = tiled.select("family", "tile").distinct()
    left_tile = explode(sequence(greatest(col("tile") - 1, lit(0)), "tile"))
    edges = _compare(
        tiled, tiles.select("family", left_tile, "tile"), sets, similarity.percent
    )

    family_stats = tiled.groupBy("family").agg(
        F.max("tile").alias("last"), count("*").alias("n")
    )
    large_families = frames.settle(family_stats.where(col("last") > 1))
    if large_families.isEmpty():
        return edges
    components = connected_components(edges.select("node", "root"))
    large_family_members = lookup_join(members, large_families, "family", "n").join(
        components, "node", "left"
    )
    large_family_members = frames.settle(
        large_family_members.select(
            *members.columns, coalesce("component", "node").alias("part")
        )
    )
    cores = large_family_members.groupBy("family", "part").count().groupBy("family")
    cores = cores.agg(max_by("part", "count").alias("core"), F.sum("count").alias("n"))
    flagged = lookup_join(large_family_members, frames.settle(cores), "family", "n")
    flagged = flagged.withColumn("in_core", col("part") == col("core"))
    retiled = _assign_tiles(flagged.select(*members.columns), similarity)
    return edges.union(_compare_tiles(retiled, sets, similarity.percent))


def _compare(
    tiled: DataFrame, pairs: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return each tile pair's matched nodes, with their component ``root`` and edge count ``n``."""

    def join_tiles(tile_pair: pa.Table) -> pa.Table:
        rows, shingles = arrays.flatten_lists(tile_pair["shingles"].combine_chunks())
        ids, copies, on_right = (
            tile_pair[name].to_numpy() for name in ("node", "copies", "on_right")
        )
        roots = np.arange(len(ids))
        n_links = np.zeros(len(ids), np.int64)
        for a, b in similar_pairs(rows, shingles.to_numpy(), on_right, percent):
            roots = find_component_roots(len(ids), roots[a], roots[b])[roots]
            n_links += arrays.sum_by(a, copies[b], len(ids)) + arrays.sum_by(
                b, copies[a], len(ids)
            )
        has_edges = n_links > 0
        return pa.table(
            {
                "node": ids[has_edges],
                "root": ids[roots[has_edges]],
                "n": n_links[has_edges],
            }
        )

    tile = explode(array_distinct(array("left", "right")))
    pair_tiles = pairs.toDF("family", "left", "right").withColumn("tile", tile)
    on_right = (col("tile") != col("left")).alias("on_right")
    pair_nodes = tiled.join(pair_tiles, ["family", "tile"])
    pair_nodes = frames.settle(
        pair_nodes.select("node", "copies", "family", "left", "right", on_right)
    )
    by_pair = prefiltered_join(sets, pair_nodes, "node").groupBy(
        "family", "left", "right"
    )
    return frames.settle(
        by_pair.applyInArrow(join_tiles, "node bigint, root bigint, n bigint")
    )


def _summarize_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """For each set, return its component's ``first`` document and the edge count per document."""
    components = connected_components(edges.select("node", "root"))
    counts = edges.groupBy("node").agg(F.sum("n").alias("n"))
    joined = nodes.join(components, "node", "left").join(counts, "node", "left")
    labeled = frames.settle(
        joined.select(
            "set_id",
            "copies",
            "first",
            coalesce("component", "node").alias("component"),
            (coalesce("n", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    representatives = labeled.groupBy("component").agg(
        F.min("first").alias("first"), count("*").alias("n")
    )
    summary = lookup_join(
        labeled.drop("first"), frames.settle(representatives), "component", "n"
    )
    return frames.settle(summary.select("set_id", "copies", "first", "n_links"))
