import os
from pathlib import Path

import pytest

from appmarts.session import build_session
from tests.support.awkward import make_edge_case_tables
from tests.support.rows import write_inputs

pytest.register_assert_rewrite("tests.support.compare")

# The test data is so small that full JIT optimization costs more time than it saves.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "3",
            # No job uses this zone, so it exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function that maps a scale factor to its sample data directory."""
    root = Path(os.environ["TEST_DATA_DIR"])
    return lambda scale: str(root / f"sf{scale}")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture
def inputs(spark, tmp_path_factory):
    """Return a function that writes the given rows as input tables, leaving other tables empty."""
    return lambda **tables: write_inputs(tmp_path_factory.mktemp("inputs"), **tables)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
