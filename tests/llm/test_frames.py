from pyspark.sql.functions import col, collect_list, count, when

from tests.llm.support import executed_plan
from wattledger.llm.components import connected_components
from wattledger.llm.frames import SaltedJoin, unique_column_name, workspace


def test_salted_join_attaches_aggregates_to_all_rows_and_salts_hot_key(spark):
    skewed_df = spark.range(3_000).withColumn(
        "key", when(col("id") < 2_000, -1).otherwise(col("id"))
    )
    salted_join = SaltedJoin(skewed_df, "key", "id")
    joined_df = salted_join.join(
        salted_join.summarize(count("*").alias("size")).hint("merge")
    )

    sizes = {row.id: row.size for row in joined_df.collect()}
    assert sizes == {row_id: 2_000 if row_id < 2_000 else 1 for row_id in range(3_000)}
    assert joined_df.count() == 3_000
    assert "salt" in executed_plan(joined_df).split("SortMergeJoin")[1].splitlines()[0]


def test_unique_column_name_avoids_case_insensitive_collisions(table):
    assert unique_column_name(table([], "_key int, _KEY_ int"), "key") == "_key__"


def test_connected_components_on_sequential_chain_star_and_pair(table):
    chain = [(node, node + 1) for node in range(40)]
    star = [(500, leaf) for leaf in range(100, 200)]
    edges_df = table(
        [*chain, *star, (901, 900), (901, 900)], "source bigint, target bigint"
    )
    with workspace() as stage:
        components_df = (
            connected_components(edges_df, stage)
            .groupBy("label")
            .agg(collect_list("node"))
        )
        components = {label: sorted(nodes) for label, nodes in components_df.collect()}

    assert sorted(components.values()) == [
        list(range(41)),
        [*range(100, 200), 500],
        [900, 901],
    ]
    assert all(label in nodes for label, nodes in components.items())
