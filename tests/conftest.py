from __future__ import annotations

import os

import pytest

from tests.awkward import write_edge_case_tables
from tickframe.operators.blocks import MAX_GROUP_ROWS
from tickframe.session import local_session, setting
from tickframe.sources.tables import default_specs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(
        8,
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a DST zone far from both markets to verify that results are timezone-independent.
            "spark.sql.session.timeZone": "America/St_Johns",
            # Tests run a lot of generated code on few rows, so full JIT compilation never pays off.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.01", False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="module", params=["tables", "awkward_tables"])
def folder(request) -> str:
    """Parametrize tests over the sample and edge-case table directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def specs(spark):
    return default_specs(spark)


@pytest.fixture
def cut_groups(spark):
    """Lower the group size limit so that even small groups are split across tasks."""
    with setting(spark, MAX_GROUP_ROWS, 24):
        yield


@pytest.fixture(params=["whole", "cut"])
def whole_or_cut(request):
    if request.param == "cut":
        request.getfixturevalue("cut_groups")
    return request.param
