from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from gridpanel.datasets import DATASETS
from gridpanel.session import build_session
from gridpanel.sources.files import Location
from tests.helpers import run_reference_sql, make_record, write_inputs
from tests.odd_rows import make_edge_case_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a local session in a time zone far from UTC to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # Tests run thousands of tiny jobs, so compilation and file creation dominate runtime.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Honolulu",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest sample of the input tables."""
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """Return the path to a sample with enough countries to measure model accuracy."""
    return _sample_dir("sf0.01")


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    """Create an empty directory whose name needs escaping in a URI."""
    return Location.of(spark, str(tmp_path / "a folder%20é")).make()


@pytest.fixture(scope="session")
def odd_dir(spark, sample_dir, tmp_path_factory) -> str:
    """Write a copy of the sample with edge-case rows appended to every table."""
    return write_inputs(
        tmp_path_factory.mktemp("odd"), make_edge_case_rows(), sample_dir
    )


@pytest.fixture(scope="session")
def revised_dir(odd_dir, tmp_path_factory) -> str:
    """Write raw tables with the revisions in ``odd_dir`` applied, simulating a full reload."""
    staged = run_reference_sql("upsert_revisions", odd_dir).to_pylist()

    def to_raw_row(dataset, row):
        date = row["month"] and row["month"].isoformat()
        fields = (row["country_code"], date, row["reading"], row["energy_source"])
        return make_record(dataset, *fields, entity=row["country_name"])

    rows = {
        d.raw_table: [to_raw_row(d, r) for r in staged if r["dataset"] == d.name]
        for d in DATASETS
    }
    return write_inputs(tmp_path_factory.mktemp("revised"), rows)


@pytest.fixture(scope="module")
def run_ahead(request) -> Iterator[Callable[[Callable], dict[str, Future]]]:
    """Provide a function that submits a task for the ``name`` of each selected test in a module.

    On small inputs a plan mostly waits for Spark's scheduler, so a thread pool saves minutes.
    """
    tests = (item for item in request.session.items if item.module is request.module)
    names = [
        item.callspec.params["name"] for item in tests if "name" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield lambda task: {name: pool.submit(task, name) for name in names}
    pool.shutdown(cancel_futures=True)


def _sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
