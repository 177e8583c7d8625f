import os
import uuid
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests import builders
from tests.odd_snapshot import write_snapshot
from wattledger.operators.ordered import MIN_HOT_ROWS_SETTING
from wattledger.plans.catalog import all_plans
from wattledger.session import build_session
from wattledger.sources.lakehouse import Lakehouse

pytest.register_assert_rewrite("tests.compare")

# Spark local property, inherited by the threads and streaming queries that a plan starts.
_RUNNING_PLAN_PROPERTY = "wattledger.tests.plan"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session with a DST transition within the data, which must not affect results."""
    session = build_session(
        "wattledger tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.default.parallelism": "8",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder():
    """Return the path to a snapshot of about 50 meters."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def frames(spark, tmp_path):
    return builders.DataFrameFactory(spark, tmp_path / "frames")


@pytest.fixture
def new_lake(spark, tmp_path):
    return lambda: Lakehouse(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "lake"))


@pytest.fixture
def lake(new_lake):
    return new_lake()


@contextmanager
def _lower_hot_key_threshold(spark):
    spark.conf.set(MIN_HOT_ROWS_SETTING, "1")
    yield
    spark.conf.unset(MIN_HOT_ROWS_SETTING)


@pytest.fixture
def split_hot_groups(spark):
    """Force the ordered operators to use their hot-key splitting code path."""
    with _lower_hot_key_threshold(spark):
        yield


@contextmanager
def _record_write_plans(spark):
    """Record the physical plan of each written or checkpointed DataFrame, keyed by plan name."""
    write_plans = defaultdict(list)

    def with_plan_recording(action):
        def wrapper(df, *args):
            name = spark.sparkContext.getLocalProperty(_RUNNING_PLAN_PROPERTY)
            # Plan a copy to avoid triggering query planning on the original before it is used.
            write_plans[name].append(
                df.alias("copy")._jdf.queryExecution().sparkPlan().toString()
            )
            return action(df, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame, "write", property(with_plan_recording(DataFrame.write.fget))
        )
        patch.setattr(
            DataFrame, "checkpoint", with_plan_recording(DataFrame.checkpoint)
        )
        yield write_plans


class PlanResult(NamedTuple):
    frame: DataFrame
    rows: pa.Table
    writes: list[str]


class PlanRuns:
    """Results on one snapshot for the plans that selected tests request via their `name` parameter.

    On small data, runtime is dominated by idle time between jobs, so all plans run concurrently up
    front. If a plan fails, its exception is raised in the test that accesses its result.
    """

    def __init__(self, spark, snapshot_dir, request, write_plans=None):
        def run_plan(name):
            spark.sparkContext.setLocalProperty(_RUNNING_PLAN_PROPERTY, name)
            df = all_plans()[name](spark, snapshot_dir)
            return PlanResult(
                df, df.toArrow(), [] if write_plans is None else write_plans[name]
            )

        tests = [
            test
            for test in request.session.items
            if request.fixturename in test.fixturenames
        ]
        requested = {test.callspec.params["name"] for test in tests}
        self.folder = snapshot_dir
        with ThreadPoolExecutor(max_workers=5) as pool:
            self._runs = {
                name: pool.submit(run_plan, name)
                for name in all_plans()
                if name in requested
            }

    def __getitem__(self, name) -> PlanResult:
        return self._runs[name].result()


@pytest.fixture(scope="session")
def on_sample(spark, sample_folder, request):
    with _record_write_plans(spark) as write_plans:
        return PlanRuns(spark, sample_folder, request, write_plans)


@pytest.fixture(scope="session")
def on_odd_rows(spark, tmp_path_factory, request):
    with _lower_hot_key_threshold(spark):
        return PlanRuns(
            spark, write_snapshot(tmp_path_factory.mktemp("odd"), seed=7), request
        )


@pytest.fixture(scope="session")
def on_empty_tables(spark, tmp_path_factory, request):
    return PlanRuns(
        spark, write_snapshot(tmp_path_factory.mktemp("empty"), seed=None), request
    )
