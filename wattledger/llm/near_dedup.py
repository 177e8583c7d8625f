"""Near-duplicate document clustering with b-bit MinHash and exact verification of every edge.

1. Identical texts are collapsed into one node, and each node is assigned one LSH bucket per band.
2. Each node is compared only with the leader (minimum node) of each of its buckets. This takes
   linear time and connects nearly all of a duplicate cluster, regardless of its size.
3. Buckets that still contain multiple components are split into tiles of bounded size, within which
   pairs from different components are compared. This covers every candidate pair without
   materializing pairs as rows.

Steps 2 and 3 filter on signatures first, and shuffle text only for the members that pass.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    sign,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from wattledger.llm.components import connected_components, relabel
from wattledger.llm.frames import (
    SaltedJoin,
    Stage,
    null_to_empty,
    row_key,
    unique_column_name,
    workspace,
)
from wattledger.llm.minhash import MinHash
from wattledger.operators.joins import broadcast_if_small, look_up
from wattledger.scratch import checkpoint

TEXTS_PER_BLOCK = 512
# A text with more shingles than this counts as multiple texts when sizing blocks.
_SHINGLES_PER_TEXT = 1_000


def _build_leader_groups(members: DataFrame) -> DataFrame:
    """Group each node with its bucket leaders (at most one per band) for comparison."""

    def make_member(node_column: str, side: int) -> Column:
        return struct(col(node_column).alias("node"), lit(side).alias("side"))

    non_leaders = members.filter("node != leader")
    group_members = inline(array(make_member("node", 1), make_member("leader", -1)))
    groups = non_leaders.select(col("node").alias("group"), group_members).distinct()
    return groups.withColumn("label", col("node"))


def _build_tile_groups(members: DataFrame, block_texts: int) -> DataFrame:
    """Build groups covering all pairs in each bucket, except those within its largest component."""
    components = members.groupBy("bucket", "label").agg(F.sum("weight").alias("weight"))
    buckets = components.groupBy("bucket").agg(
        F.max(struct("weight", "label")).alias("major"), F.sum("weight").alias("total")
    )
    unresolved = SaltedJoin(members, "bucket", "node").look_up(
        buckets.filter("total > major.weight")
    )

    num_minor_blocks = ceil((col("total") - col("major.weight")) / block_texts)
    num_major_blocks = ceil(col("major.weight") / block_texts)
    is_major = col("label") == col("major.label")
    node_hash = xxhash64("node")
    block = when(is_major, num_minor_blocks + pmod(node_hash, num_major_blocks))
    block = block.otherwise(pmod(node_hash, num_minor_blocks))
    num_paired_blocks = num_minor_blocks + when(is_major, 0).otherwise(num_major_blocks)
    replicated = unresolved.withColumn(
        "faced", explode(sequence(lit(0), num_paired_blocks - 1))
    )
    tile = xxhash64("bucket", least(block, "faced"), greatest(block, "faced"))
    side = sign(block - col("faced")).cast("int")
    return replicated.select(tile.alias("group"), "node", "label", side.alias("side"))


class _EdgeFinder:
    """Finds near-duplicate edges within groups of nodes, given as (group, node, label, side) rows."""

    def __init__(
        self, texts: DataFrame, nodes: DataFrame, minhash: MinHash, stage: Stage
    ) -> None:
        # Cast to the exact type of the stored keys so that joins preserve the input partitioning.
        self._texts = texts.withColumn(
            "key", col("key").cast(nodes.schema["key"].dataType)
        )
        self._nodes = nodes
        self._scheme = minhash
        self._stage = stage

    def _suspects(self, group_members: DataFrame) -> DataFrame:
        with_signatures = SaltedJoin(group_members, "node", "group").look_up(
            self._nodes.select("node", "signature")
        )
        member = struct("node", "label", "side", "signature")
        groups = with_signatures.groupBy("group").agg(
            sort_array(collect_list(member)).alias("members")
        )
        candidates = groups.filter("size(members) > 1").select(
            self._scheme.screen(col("members")).alias("members")
        )
        # The same candidate group often occurs in several bands; deduplicate to verify it only once.
        return candidates.select(
            xxhash64("members").alias("group"), inline("members")
        ).distinct()

    def components(self, group_members: DataFrame, has_hot_nodes: bool) -> DataFrame:
        """Return each connected input label as a `node`, with its component's `label`."""
        # Salting replicates a node's text, so it only pays off if a node can appear in most groups.
        salt_column = "group" if has_hot_nodes else "node"
        by_node = SaltedJoin(
            self._stage(self._suspects(self._stage(group_members))), "node", salt_column
        )
        candidate_keys = self._stage(
            by_node.summarize().join(self._nodes.select("node", "key"), "node")
        )
        texts = look_up(self._texts, candidate_keys, ["key"]).dropDuplicates(["key"])
        members = by_node.join(candidate_keys.join(texts, "key"))
        member = struct("label", "side", "signature", "text")
        groups = members.groupBy("group").agg(collect_list(member).alias("members"))
        edges = groups.select(inline(self._scheme.confirm(col("members"))))
        return connected_components(edges, self._stage)


def _label_components(
    nodes: DataFrame, edge_finder: _EdgeFinder, block_texts: int, stage: Stage
) -> DataFrame:
    """Return each node that has a near duplicate, with its component's `label`."""
    by_bucket = SaltedJoin(
        nodes.select("node", explode("buckets").alias("bucket")), "bucket", "node"
    )
    buckets = by_bucket.summarize(
        F.min("node").alias("leader"), count("*").alias("size")
    )
    members = stage(by_bucket.join(buckets.filter("size > 1")))
    initial_labels = stage(
        edge_finder.components(_build_leader_groups(members), has_hot_nodes=True)
    )

    weighted_nodes = nodes.join(initial_labels, "node", "left").select(
        "node",
        coalesce("label", "node").alias("label"),
        ceil(col("n_shingles") / _SHINGLES_PER_TEXT).alias("weight"),
    )
    non_leaders = members.filter("size > 2 AND node != leader").select("bucket", "node")
    tiles = _build_tile_groups(
        stage(non_leaders.join(weighted_nodes, "node")), block_texts
    )
    merged_labels = stage(edge_finder.components(tiles, has_hot_nodes=False))
    return relabel(initial_labels, merged_labels).union(merged_labels).distinct()


def _assign_representatives(
    texts: DataFrame, minhash: MinHash, block_texts: int
) -> DataFrame:
    """Return each row's `key`, `n_shingles` and `keeper` (the minimum key in its component)."""
    with workspace() as stage:
        digest = unhex(sha2(null_to_empty("text"), 256)).alias("digest")
        sketches = texts.select("key", digest, minhash.sketch("text").alias("sketch"))
        by_text = SaltedJoin(
            stage(sketches.select("key", "digest", "sketch.*")), "digest", "key"
        )
        sketch_aggs = [
            first(name).alias(name) for name in ("n_shingles", "signature", "buckets")
        ]
        distinct_texts = by_text.summarize(
            F.min("key").alias("key"), *sketch_aggs
        ).filter("n_shingles > 0")
        nodes = stage(distinct_texts.withColumn("node", monotonically_increasing_id()))

        labels = _label_components(
            nodes, _EdgeFinder(texts, nodes, minhash, stage), block_texts, stage
        )
        by_label = SaltedJoin(
            stage(labels.join(nodes.select("node", "key"), "node")), "label", "node"
        )
        representatives = by_label.join(
            by_label.summarize(F.min("key").alias("keeper"))
        )
        text_representatives = nodes.join(
            representatives.select("node", "keeper"), "node", "left"
        ).select("digest", "salts", coalesce("keeper", "key").alias("keeper"))
        assignments = by_text.join(text_representatives, "left")
        return checkpoint(
            assignments.select(
                "key", "n_shingles", coalesce("keeper", "key").alias("keeper")
            )
        )


def find_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    minhash: MinHash = MinHash(),
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Return the id, `n_shingles`, `component_id` and `kept` flag for every input row.

    Rows are connected if the Jaccard similarity of their shingle sets meets the `minhash` threshold.
    Each component is identified by its minimum id, and that row is kept. A task holds about twice
    `block_texts` texts at a time.

    Null, empty and blank texts never match. Null ids sort last, so `component_id` is null only if
    every id in the component is null. Rows that share an id are separate documents unless their
    texts are also equal, in which case they get the same result. Other columns are ignored.
    """
    texts = docs.select(row_key(id_column, text_column), text_column).toDF(
        "key", "text"
    )
    return _assign_representatives(texts, minhash, block_texts).select(
        col("key.id").alias(id_column),
        "n_shingles",
        col("keeper.id").alias("component_id"),
        (col("key") == col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    minhash: MinHash = MinHash(),
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component, preserving all columns."""
    key = unique_column_name(docs, "key")
    keyed = docs.withColumn(key, row_key(id_column, text_column))
    assignments = _assign_representatives(
        keyed.select(key, text_column).toDF("key", "text"), minhash, block_texts
    )
    is_representative = (col("key") == col("keeper")).alias("kept")
    counts = assignments.groupBy(col("key").alias(key), is_representative).count()
    duplicate_keys = checkpoint(counts.filter("NOT kept OR count > 1"))

    unique_docs = keyed.join(
        broadcast_if_small(duplicate_keys.select(key)), key, "left_anti"
    )
    repeated_docs = keyed.join(
        broadcast_if_small(duplicate_keys.filter("kept").select(key)), key, "left_semi"
    )
    return unique_docs.union(repeated_docs.dropDuplicates([key])).drop(key)
