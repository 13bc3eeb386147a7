"""Shared fixtures for the Spark session and input tables."""

from __future__ import annotations

import functools
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from cellmill.queries.inputs import Inputs
from cellmill.session import create_session
from tests import made_up

SHARED_STAGES = ["raw", "filtered", "preprocessed", "learnable_cells"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "8",
        "spark.driver.memory": "6g",
        # The tests run a lot of code on few rows, so the optimizing JIT compiler (C2) costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def shared_stages():
    """Cache shared stages per data directory to speed up the suite, as many queries start from the same matrix."""
    with pytest.MonkeyPatch.context() as patch:
        for stage in SHARED_STAGES:
            patch.setattr(Inputs, stage, functools.cache(getattr(Inputs, stage)))
        yield


@pytest.fixture(scope="session")
def odd_rows():
    return made_up.generate_edge_case_tables()


@pytest.fixture(scope="session")
def odd_data(spark, odd_rows, tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("odd"), odd_rows)


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def configure(spark):
    """Override Spark config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def without_broadcasts(configure, monkeypatch):
    """Disable broadcast joins and partition coalescing to simulate large tables, and bypass the stage cache."""
    for stage in SHARED_STAGES:
        monkeypatch.setattr(Inputs, stage, getattr(Inputs, stage).__wrapped__)
    monkeypatch.setattr("cellmill.operators.joins.BROADCAST_LIMIT", 0)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def outcomes():
    return {}


@pytest.fixture
def side_by_side(request, outcomes):
    """Run `job(**params)` concurrently for all selected cases of a test and return the current case's result.

    Small Spark jobs spend most of their time waiting, so running several at once takes little longer than one.
    """

    def run(job):
        if request.node not in outcomes:
            cases = [
                case
                for case in request.session.items
                if case.function is request.function
            ]
            with ThreadPoolExecutor(4) as pool:
                outcomes.update(
                    {case: pool.submit(job, **case.callspec.params) for case in cases}
                )
        return outcomes.pop(request.node).result()

    return run
