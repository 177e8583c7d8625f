"""Tests for the catalog, Parquet merges, and recovery from interrupted writes."""

import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, input_file_name, lit, nullif, repeat

from tests.builders import (
    NOW,
    at,
    make_offset_commit,
    landed,
    make_prediction,
    make_reading,
)
from tests.compare import files, physical_plan, rows
from wattledger import scratch
from wattledger.operators import joins
from wattledger.sources import tables
from wattledger.sources.lakehouse import Lakehouse
from wattledger.sources.table import Table


@pytest.mark.parametrize(
    "namespace", ["", "1st", "a.b", "a b", "a;DROP TABLE b", "a\n", "zähler"]
)
def test_rejects_invalid_namespace(spark, namespace):
    with pytest.raises(ValueError, match="simple identifier"):
        Lakehouse(spark, namespace)


def test_create_applies_schemas_and_is_idempotent(frames, lake):
    lake.create()
    lake.table(tables.BRONZE).append(
        frames.bronze([landed("007", "text", partition="01")])
    )
    lake.create()
    assert rows(lake.read(tables.BRONZE)) == [("01", "007", "m1", "text", NOW, "text")]
    for spec in tables.CORE_TABLES:
        assert lake.read(spec).dtypes == list(spec.columns.items())


def test_drop_tables_only_affects_own_namespace(spark, frames, new_lake):
    dropped_lake, other_lake = new_lake(), new_lake()
    dropped_lake.drop_tables()
    for lake in (dropped_lake, other_lake):
        lake.table(tables.CHECKPOINTS).append(
            frames.table(tables.CHECKPOINTS, [make_offset_commit(1)])
        )
    kpis = dropped_lake.table(tables.LAYER_KPIS)
    dropped_lake.drop_tables()
    assert not spark.catalog.tableExists(kpis.name)
    assert [
        lake.read(tables.CHECKPOINTS).count() for lake in (dropped_lake, other_lake)
    ] == [0, 1]


def test_mounted_table_is_read_only(spark, frames):
    lake = Lakehouse(
        spark, "mounted", mounts={tables.SILVER: frames.silver([make_reading()])}
    )
    assert lake.read(tables.SILVER).count() == 1
    with pytest.raises(ValueError, match="read-only"):
        lake.table(tables.SILVER)


def test_insert_missing_preserves_existing_rows_and_pushes_down_key_range(frames, lake):
    bronze = lake.table(tables.BRONZE)
    out_of_range_rows = [landed(50, "other"), landed(99, "other", partition="1")]
    bronze.append(frames.bronze([landed(99, "first"), *out_of_range_rows]))
    new_rows = [
        landed(100, "new"),
        landed(100, "new"),
        landed(7_000, "new", partition="1"),
    ]
    batch_df = frames.bronze([landed(99, "again"), *new_rows])
    for _ in range(2):
        bronze.insert_missing(batch_df)
    assert rows(bronze.read(), "raw_value") == [
        ("first",),
        *[("new",)] * 2,
        *[("other",)] * 2,
    ]
    in_range_df = bronze.read_near(batch_df, bronze.spec.keys)
    assert "GreaterThanOrEqual(stream_offset,100)" in physical_plan(in_range_df)
    assert rows(in_range_df, "raw_value") == [("first",), ("new",), ("new",)]


def test_upsert_moves_rows_and_rewrites_only_affected_partitions(frames, lake):
    silver = lake.table(tables.SILVER)
    silver.upsert(
        frames.silver(
            [make_reading(slot=-1), make_reading(slot=0), make_reading(slot=96)]
        )
    )
    unaffected_files = files(silver, ["2025-03-09"])
    for _ in range(2):
        silver.upsert(
            frames.silver([make_reading(slot=1, event_id="m1@-1", voltage_v=None)])
        )
    assert rows(silver.read(), "event_id", "interval_start_utc", "voltage_v") == [
        ("m1@-1", at(1), None),
        ("m1@0", at(0), 230.0),
        ("m1@96", at(96), 230.0),
    ]
    assert silver.partitions() == {"2025-03-08", "2025-03-09"}
    assert files(silver, ["2025-03-09"]) == unaffected_files


def test_upsert_writes_updated_partition_once_and_rerun_is_noop(frames, lake):
    silver = lake.table(tables.SILVER)
    silver.append(frames.silver([make_reading(slot=0), make_reading(slot=96)]))
    (stale_file,), retained_files = files(silver, ["2025-03-08"]), files(
        silver, ["2025-03-09"]
    )
    batch_df = frames.silver(
        [
            make_reading(slot=0, voltage_v=math.nan, device_events=None),
            make_reading(slot=97),
        ]
    )
    with silver.upserting(batch_df) as merge:
        written_files = set(merge.rows.inputFiles())
    assert files(silver, ["2025-03-08"]) <= written_files - {stale_file}
    assert not Path(stale_file.removeprefix("file://")).exists()
    assert retained_files < files(silver, ["2025-03-09"])

    files_before = files(silver)
    silver.upsert(batch_df)
    assert files(silver) == files_before


def test_upsert_appends_new_keys_and_ignores_older_versions(frames, lake):
    silver = lake.table(tables.SILVER)
    silver.upsert(frames.silver([make_reading(ingested_at=NOW)]))
    files_before = files(silver)
    batch_df = frames.silver(
        [make_reading(consumption_kwh=9.0), make_reading(slot=1, consumption_kwh=2.0)]
    )
    silver.upsert(batch_df, version=col("ingested_at"))
    assert rows(silver.read(), "consumption_kwh") == [(1.0,), (2.0,)]
    assert files_before < files(silver)


def test_supports_arbitrary_string_partition_values(frames, lake):
    partition_values = [
        "",
        "${env:HOME}",
        "007",
        "V1",
        "a/b=c%",
        "it's \\n",
        "v1",
        "β 2",
    ]
    table = lake.table(tables.PREDICTIONS)
    for slot, kwh in [(0, 1.0), (0, 2.0), (1, 3.0)]:
        table.upsert(
            frames.table(
                table.spec, [make_prediction(v, v, slot, kwh) for v in partition_values]
            )
        )
    stored_rows = rows(table.read(), "model_version", "meter_id", "prediction_kwh")
    assert stored_rows == [(v, v, kwh) for v in partition_values for kwh in (2.0, 3.0)]
    table.replace(frames.table(table.spec, [make_prediction("v1", "m1", 0, 3.0)]))
    assert table.partitions() == {"v1"}


def test_replace_overwrites_outdated_schema(spark, frames, lake):
    table = lake.table(tables.LAYER_KPIS)
    spark.sql(f"ALTER TABLE {table.name} ADD COLUMN retired INT")
    table.replace(frames.table(table.spec, [("GOLD", "Feeders covered", "1")]))
    assert spark.table(table.name).columns == ["layer", "kpi", "value"]


def test_failed_upsert_rolls_back_and_cleans_up_scratch_files(
    frames, lake, monkeypatch, tmp_path
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path / "shared"))
    silver = lake.table(tables.SILVER)
    for kwh in (1.0, 2.0):
        silver.upsert(frames.silver([make_reading(consumption_kwh=kwh)]))
    batch_df = frames.silver([make_reading(consumption_kwh=3.0)])
    with pytest.raises(InterruptedError), silver.upserting(batch_df) as merge:
        assert rows(merge.rows, "consumption_kwh") == [(3.0,)]
        raise InterruptedError
    assert rows(silver.read(), "consumption_kwh") == [(2.0,)]
    assert not list(Path(tmp_path, "shared", "wattledger").iterdir())


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert scratch.shared_folder(configured_spark) == "hdfs:///shared"


def test_broadcast_respects_row_and_byte_thresholds(spark):
    at_limit_df, over_limit_df = (
        spark.range(joins.MAX_BROADCAST_ROWS + extra) for extra in (0, 1)
    )
    assert joins.broadcast_if_small(at_limit_df) is not at_limit_df
    assert joins.broadcast_if_small(over_limit_df) is over_limit_df
    large_rows_df = spark.range(2).select(
        repeat(F.bin("id"), joins.MAX_BROADCAST_BYTES // 2)
    )
    assert joins.broadcast_if_small(large_rows_df) is large_rows_df


def test_large_batch_lookup_is_exact_with_bloom_filter(spark):
    stored_df = spark.range(1_000_000).select(
        nullif("id", lit(0)).cast("string").alias("key")
    )
    batch_df = stored_df.filter(col("key").isNull() | col("key").startswith("7"))
    expected_count = batch_df.count()
    assert expected_count > joins.MAX_BROADCAST_ROWS
    assert (
        expected_count
        <= joins.bloom_filter(stored_df, batch_df, ["key"]).count()
        < 1.01 * expected_count
    )
    assert joins.look_up(stored_df, batch_df, ["key"]).count() == expected_count


def test_compaction_preserves_rows_and_reduces_file_count(frames, lake):
    checkpoints = lake.table(tables.CHECKPOINTS)
    for offset in (1, 1, 2):
        checkpoints.append(frames.table(checkpoints.spec, [make_offset_commit(offset)]))
    rows_before = rows(checkpoints.read())
    with pytest.raises(ValueError, match="no partitions"):
        checkpoints.compact([])
    checkpoints.compact()
    assert (rows(checkpoints.read()), len(files(checkpoints))) == (rows_before, 1)


def test_bulk_load_writes_date_partitions_without_sorting(spark, frames, lake):
    silver = lake.table(tables.SILVER)
    interleaved = [
        make_reading(meter, 96 * day) for meter in ("m1", "m2") for day in range(20)
    ]
    silver.bulk_load(frames.silver(interleaved).coalesce(1))
    assert rows(silver.read(), "event_id") == sorted(
        (row["event_id"],) for row in interleaved
    )
    assert len(files(silver)) == 20

    ((plan,),) = rows(
        spark.sql(f"EXPLAIN INSERT INTO {silver.name} TABLE {silver.name}")
    )
    assert "WriteFiles" in plan and "Sort" not in plan


@pytest.mark.parametrize("broadcast_rows", [0, joins.MAX_BROADCAST_ROWS])
def test_upsert_does_not_shuffle_unchanged_rows(
    frames, lake, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    silver = lake.table(tables.SILVER)
    silver.append(frames.silver(make_reading(slot=slot) for slot in range(4)))
    silver.upsert(frames.silver([make_reading(slot=1, consumption_kwh=7.0)]))
    by_file = silver.read().withColumn("file", input_file_name()).groupBy("file")
    file_stats_df = by_file.agg(count("*"), F.sum("consumption_kwh")).drop("file")
    assert rows(file_stats_df) == [(1, 7.0), (3, 3.0)]


def test_upsert_preserves_bloom_filter_false_positives(frames, lake, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "_SIEVE_WORDS", 1)
    silver = lake.table(tables.SILVER)
    silver.append(frames.silver(make_reading(slot=slot) for slot in range(90)))
    silver.upsert(
        frames.silver(
            make_reading(slot=slot, consumption_kwh=7.0) for slot in range(30)
        )
    )
    expected = [(at(slot), 7.0 if slot < 30 else 1.0) for slot in range(90)]
    assert rows(silver.read(), "interval_start_utc", "consumption_kwh") == expected
