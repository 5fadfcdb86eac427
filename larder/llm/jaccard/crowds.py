"""Find links in large near-duplicate clusters without pairwise comparison.

For any reference set (the core), the intersection of two sets contains at least the core minus
the elements missing from either one. Sets that overlap the core enough are therefore pairwise
similar and form a clique, whose links can be counted in time linear in the number of sets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.ordering import top_n_per_group
from larder.sources.folders import materialized

# Number of members sampled to build the core by majority vote. The choice of core affects
# performance only, not which sets are linked.
_CONSENSUS_SAMPLE_SIZE = 15


def find_clique_members(
    members: DataFrame, shingles: Column, threshold: float
) -> DataFrame:
    """Return ``node, component, copies`` for members guaranteed to be pairwise similar."""
    sample_df = top_n_per_group(
        members, ["component"], ["node"], _CONSENSUS_SAMPLE_SIZE, "turn"
    )
    cores = (
        sample_df.select("component", F.explode(shingles).alias("shingle"))
        .groupBy("component", "shingle")
        .count()
        .filter(F.col("count") > _CONSENSUS_SAMPLE_SIZE // 2)
        .groupBy("component")
        .agg(F.collect_list("shingle").alias("core"))
    )
    excess_overlap = F.size(F.array_intersect(shingles, "core")) - F.size("core") / 2
    in_clique = (1 + threshold) * excess_overlap > threshold * F.col("size")
    clique_members = members.join(materialized(cores), "component").filter(in_clique)
    return materialized(clique_members.select("node", "component", "copies"))


def clique_links(clique_members: DataFrame) -> DataFrame:
    """Return ``node, other, links`` for the output of :func:`find_clique_members`.

    ``other`` is the clique's smallest node, and ``links`` counts the copies of all other members.
    """
    totals = clique_members.groupBy("component").agg(
        F.min("node").alias("other"), F.sum("copies").alias("all_copies")
    )
    joined_df = clique_members.join(materialized(totals), "component")
    return joined_df.select(
        "node", "other", (F.col("all_copies") - F.col("copies")).alias("links")
    )
