import pytest

from tests.builders import NOW, at, make_meter_read, make_reading, write_parquet
from tests.compare import rows
from wattledger import cli
from wattledger.sources import tables
from wattledger.sources.snapshot import Snapshot


@pytest.fixture
def command(spark, lake):
    def run(name, *options):
        cli.main(
            [name, lake.namespace, "--location", lake.location, *map(str, options)],
            spark,
        )

    return run


@pytest.fixture
def log(command, tmp_path):
    """Publish just over a day of readings for one meter and return the message log path."""
    reads = [
        make_meter_read(n, time=at(n + 1), consumption_kwh=n % 3) for n in range(120)
    ]
    write_parquet(tmp_path / "reads.parquet", tables.READ_COLUMNS, reads)
    command("publish", "--reads", tmp_path / "reads.parquet", "--log", tmp_path / "log")
    return tmp_path / "log"


def test_end_to_end_from_ingest_to_kpis_and_reset(command, lake, log, tmp_path, capsys):
    command("alerts", "--log", log)
    assert "CONSUMER_STALLED" in capsys.readouterr().out
    command("alerts", "--log", log, "--output", tmp_path / "alerts")
    assert ("CONSUMER_STALLED",) in rows(
        lake.spark.read.parquet(str(tmp_path / "alerts")), "alert"
    )
    command("ingest", "--log", log, "--drain")
    command("alerts", "--log", log)
    assert "CONSUMER_STALLED" not in capsys.readouterr().out

    command("refine")
    command("train", "--models", tmp_path / "models", "--trees", 2)
    command("score", "--model", capsys.readouterr().out.strip(), "--version", "first")
    command("report")
    kpis = dict(rows(lake.read(tables.LAYER_KPIS), "kpi", "value"))
    assert kpis["Validated readings"] == "120"
    assert kpis["Latest interval energy kWh"] == "2.00"
    assert kpis["Last forecast interval"] == "2025-03-09 06:00:00"
    assert rows(lake.read(tables.DASHBOARD_PREDICTIONS), "model_version") == [
        ("first",)
    ]
    command("dashboard", "--at", at(120).isoformat())
    assert "|RESIDENTIAL|1|2.0|4.0|" in capsys.readouterr().out.replace(" ", "")

    command(
        "promote", "--models", tmp_path / "models", "--trees", 1, "--version", "second"
    )
    command("pin", "--version", "second")
    command("models")
    assert "|true|true|" in capsys.readouterr().out.replace(" ", "")

    with pytest.raises(SystemExit):
        command("reset")
    command("reset", "--yes")
    assert set(rows(lake.inventory(), "row_count")) == {(0,)}


def test_late_streaming_readings_are_quarantined_and_replayed(
    command, lake, log, tmp_path
):
    command("stream-ingest", "--log", log, "--checkpoint", tmp_path / "ingest")
    command("stream-usage", "--late-hours", 48, "--checkpoint", tmp_path / "usage")
    assert (
        rows(lake.read(tables.QUARANTINE), "validation_reason")
        == [("LATE_ARRIVAL",)] * 120
    )
    assert lake.read(tables.DAILY_USAGE).isEmpty()

    command("replay", "--at", NOW.isoformat())
    daily_usage = rows(
        lake.read(tables.DAILY_USAGE), "reading_date", "interval_count", "refreshed_at"
    )
    assert daily_usage == [(at(0).date(), 96, NOW), (at(96).date(), 24, NOW)]


def test_plans_can_be_listed_and_run(spark, sample_folder, tmp_path, capsys):
    cli.main(["plans"])
    assert "top_forecasts: The 100 largest forecasts" in capsys.readouterr().out
    cli.main(
        ["plan", "top_forecasts", sample_folder, "--output", str(tmp_path / "top")],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 100


def test_plan_reads_exported_snapshot_as_of_given_time(
    spark, frames, command, lake, tmp_path
):
    lake.table(tables.SILVER).append(
        frames.silver([make_reading(slot=0), make_reading(slot=1)])
    )
    snapshot_path = str(tmp_path / "snapshot")
    trend_path = str(tmp_path / "trend")
    command("export", "--snapshot", snapshot_path)
    options = ["--at", at(97).isoformat(), "--output", trend_path]
    cli.main(["plan", "usage_trend", snapshot_path, *options], spark)
    assert rows(spark.read.parquet(trend_path)) == [(at(1), 1.0, 4.0)]


def test_load_is_idempotent(spark, command, lake, sample_folder):
    for _ in range(2):
        command("load", "--snapshot", sample_folder)
    exported = Snapshot(spark, sample_folder).read(tables.CHECKPOINTS)
    assert rows(lake.read(tables.CHECKPOINTS)) == rows(exported)
