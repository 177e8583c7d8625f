"""Tests that the skew-safe operators exactly match a brute-force computation for each group."""

import math
import random
import statistics
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, lag, lead, row_number, when

from tests.builders import at
from tests.compare import physical_plan, rows
from wattledger.functions import utc
from wattledger.operators.ordered import OrderedGroups, top_per_group
from wattledger.operators.runs import slot_runs

GROUP_SIZES = {"hot": 2_000, None: 900, "one": 1} | {f"k{i}": 30 for i in range(40)}


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(3)
    return {
        key: [rng.randrange(500) for _ in range(size)]
        for key, size in GROUP_SIZES.items()
    }


@pytest.fixture
def source(frames, groups):
    records = [
        (key, position, v) for key in groups for position, v in enumerate(groups[key])
    ]
    random.Random(4).shuffle(records)
    return frames.of({"key": "string", "place": "int", "value": "int"}, records)


@pytest.fixture(params=["plain", "sliced"])
def ordered(request, source):
    if request.param == "sliced":
        request.getfixturevalue("split_hot_groups")
    ordered_groups = OrderedGroups.measure(source, ["key"], ["place"])
    assert bool(ordered_groups.hot_buckets) == (request.param == "sliced")
    return ordered_groups


def collect_by_group(df, column):
    records = rows(df, "key", "place", column)
    return {
        key: [row[2] for row in group]
        for key, group in groupby(records, lambda row: row[0])
    }


def test_row_numbers(ordered, source):
    row_numbers = collect_by_group(ordered.with_row_number(source, "n"), "n")
    assert row_numbers == {
        key: list(range(1, size + 1)) for key, size in GROUP_SIZES.items()
    }


def test_running_sums(ordered, source, groups):
    sums = collect_by_group(
        ordered.with_running_sum(source, "sum", col("value")), "sum"
    )
    assert sums == {key: list(accumulate(values)) for key, values in groups.items()}


def test_running_max_propagates_across_all_null_slices(ordered, source):
    sparse_col = when(col("place").isin(200, 1_500), col("place"))
    running_max = collect_by_group(
        ordered.with_running_max(source, "max", sparse_col), "max"
    )
    expected = [None] * 200 + [200] * 1_300 + [1_500] * 500
    assert running_max == {key: expected[:size] for key, size in GROUP_SIZES.items()}


def test_lag_and_lead_across_block_boundaries(ordered, source, groups):
    def with_lag_and_lead(df, window):
        lag_and_lead = array(
            lag("value", 150).over(window), lead("value", 2).over(window)
        )
        return df.withColumn("both", lag_and_lead)

    def compute_expected(values):
        padded = [None] * 150 + values + [None] * 2
        return [[padded[i], padded[i + 152]] for i in range(len(values))]

    result_df = ordered.with_neighbours(source, with_lag_and_lead, before=150, after=2)
    assert collect_by_group(result_df, "both") == {
        key: compute_expected(values) for key, values in groups.items()
    }


def test_skewed_group_is_split_into_small_window_partitions(source, split_hot_groups):
    def with_window_size(df, window):
        return df.withColumn("size", row_number().over(window))

    ordered_groups = OrderedGroups.measure(source, ["key"], ["place"])
    sizes_df = ordered_groups.with_neighbours(source, with_window_size, before=4)
    assert sizes_df.agg(F.max("size")).first()[0] < GROUP_SIZES["hot"] / 10


def test_top_per_group_applies_limit_before_shuffle(source):
    top_df = top_per_group(source, ["key"], [desc("place")], 97, "rank")
    pre_shuffle_plan = physical_plan(top_df).split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert collect_by_group(top_df, "rank")["hot"] == list(range(97, 0, -1))


def test_slot_runs_across_bitmap_word_and_epoch_boundaries(frames):
    rng = random.Random(5)
    epoch_slot = -int(at(0).timestamp()) // 900
    slots_by_key = {
        "unbroken": list(range(300)),
        "patchy": [slot for slot in range(400) if rng.random() < 0.7],
        "ancient": [
            slot
            for slot in range(epoch_slot - 100, epoch_slot + 100)
            if rng.random() < 0.95
        ],
    }
    readings_df = frames.of(
        {"key": "string", "interval_start_utc": "timestamp"},
        [
            (key, at(slot + fraction))
            for key in slots_by_key
            for slot in slots_by_key[key]
            for fraction in (0, 0.5)
        ],
    )
    expected = []
    for key, slots in slots_by_key.items():
        for _, run in groupby(enumerate(slots), lambda pair: pair[1] - pair[0]):
            run_slots = [slot for _, slot in run]
            expected.append((key, at(run_slots[0]), at(run_slots[-1])))
    bounds = [utc.slot_start(col(name)) for name in ("first_slot", "last_slot")]
    assert rows(slot_runs(readings_df, "key").select("key", *bounds)) == sorted(
        expected
    )
