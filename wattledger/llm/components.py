"""Connected components by iterative graph contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from wattledger.llm.frames import SaltedJoin, Stage


def _edge(source: str, target: str) -> Column:
    return struct(col(source).alias("node"), col(target).alias("neighbour"))


def _select_parent(iteration: int) -> Column:
    """Select the minimum of a node and its neighbours as the node's parent.

    Even iterations order by node ID, which contracts a star centred on its smallest node in one
    pass. Odd iterations order by a reseeded hash, which shrinks any graph by a constant fraction,
    even a sequentially numbered path.
    """
    if iteration % 2 == 0:
        return least(F.min("neighbour"), "node")
    node_hash = xxhash64("node", lit(iteration))
    neighbour_hash = xxhash64("neighbour", lit(iteration))
    return when(node_hash < F.min(neighbour_hash), col("node")).otherwise(
        min_by("neighbour", neighbour_hash)
    )


def relabel(labels_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Remap each `label` that matches a `node` in `mapping_df`, leaving the rest unchanged."""
    lookup_df = mapping_df.select(
        col("node").alias("label"), col("label").alias("new_label")
    )
    joined_df = SaltedJoin(labels_df, "label", "node").look_up(lookup_df, "left")
    return joined_df.select("node", coalesce("new_label", "label").alias("label"))


def connected_components(links_df: DataFrame, stage: Stage) -> DataFrame:
    """Return each `node` of a (source, target) edge list with its component `label`.

    The label is a representative node of the component. Each iteration merges every node into a
    parent and keeps the edges between different parents, so the number of iterations is
    logarithmic in the size of the largest component.
    """
    bidirectional_edges = array(_edge("source", "target"), _edge("target", "source"))
    edges_df = stage(links_df.select(inline(bidirectional_edges)))
    mappings = []
    while not mappings or not edges_df.isEmpty():
        node_join = SaltedJoin(edges_df, "node", "neighbour")
        parents_df = stage(
            node_join.summarize(_select_parent(len(mappings)).alias("label"))
        )
        mappings.append(parents_df.select("node", "label"))
        # The edge set is symmetric, so the reversed edges use the same salts.
        reversed_df = node_join.join(parents_df).toDF(
            "neighbour", "node", "other_label"
        )
        contracted_df = (
            SaltedJoin(reversed_df, "node", "neighbour")
            .join(parents_df)
            .filter("label != other_label")
        )
        edges_df = stage(
            contracted_df.select("label", "other_label")
            .toDF("node", "neighbour")
            .distinct()
        )

    labels_df = mappings.pop()
    while mappings:
        labels_df = relabel(mappings.pop(), labels_df)
    return labels_df
