"""Edge counting for large groups of near-duplicates without pairwise comparisons.

The *centre* of a family is the set of shingles present in most of its members. Two sets containing
a and b of the centre's c shingles overlap in at least a + b - c. Both this lower bound and the
overlap required for an edge are sums of one term per set. All sets whose own term meets their half
of the required overlap are therefore pairwise connected and form a clique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    size,
)

from copydesk.llm import frames
from copydesk.operators.sizing import lookup_join, salted_join


def find_clique_edges(shingle_sets: DataFrame, threshold_percent: int) -> DataFrame:
    """Return each ``node`` in a family's clique, the clique's ``root`` and in-clique degree ``n``.

    ``shingle_sets`` is a materialized table of ``node``, ``shingles``, ``copies``, ``family`` and
    the family's node count ``n``. Edges to a node's own copies are not counted.
    """
    overlap = size(array_intersect("shingles", "centre")).cast("bigint")
    scaled_threshold = 2 * threshold_percent * size("shingles").cast("bigint")
    meets_threshold = (100 + threshold_percent) * (
        2 * overlap - size("centre")
    ) >= scaled_threshold
    with_centres = salted_join(
        shingle_sets, _select_centres(shingle_sets), "family", salt_by="node"
    )
    members = frames.settle(
        with_centres.where(meets_threshold).select("family", "node", "copies")
    )

    cliques = members.groupBy("family").agg(
        F.min("node").alias("root"),
        F.sum("copies").alias("total"),
        count("*").alias("n"),
    )
    with_cliques = lookup_join(members, frames.settle(cliques), "family", "n")
    degree = col("total") - col("copies")
    return frames.settle(with_cliques.select("node", "root", degree.alias("n")))


def _select_centres(shingle_sets: DataFrame) -> DataFrame:
    """Compute each family's ``centre``, which is always under twice its average set size."""
    exploded = shingle_sets.select("family", "n", explode("shingles").alias("shingle"))
    majority_shingles = (
        exploded.groupBy(*exploded.columns).count().where(2 * col("count") > col("n"))
    )
    return frames.settle(
        majority_shingles.groupBy("family").agg(collect_list("shingle").alias("centre"))
    )
