"""Streaming tests with out-of-order input, duplicates, and restarts between micro-batches."""

import threading

import pytest

from tests import builders as make
from tests.builders import (
    MINUTE,
    NOW,
    at,
    body,
    landed,
    make_message,
    make_prediction,
    make_reading,
)
from tests.compare import rows
from wattledger.streaming import forecasts, messages
from wattledger.streaming.replay import replay


@pytest.fixture
def feed(spark, tmp_path):
    return lambda columns, name="feed": make.FileStreamSource(
        spark, tmp_path / name, columns
    )


def test_replay_delivers_each_row_exactly_once(spark, frames, tmp_path):
    timestamps = [None, *(at(i % 5) for i in range(40))]
    source_df = frames.of({"time": "timestamp"}, zip(timestamps))
    output_dir = str(tmp_path / "feed")
    snapshots = [
        rows(spark.read.parquet(output_dir))
        for _ in replay(source_df, "time", output_dir)
    ]
    assert 0 < len(snapshots[0]) < len(snapshots[1]) < len(snapshots[2])
    assert snapshots[2] == rows(source_df)
