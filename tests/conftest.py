import os
from pathlib import Path

import pytest

from spendprint.session import build_session
from spendprint.sources.warehouse import Warehouse
from tests import samples


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "spendprint-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.sql.shuffle.partitions": "4",
            # Keep small tables in multiple partitions to exercise the code that merges per-partition results.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            # Use a zone with daylight saving time; results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Directory of small edge-case versions of all standard tables, with nulls, ties, duplicates and hot keys."""
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), samples.edge_case_tables()
    )


@pytest.fixture(scope="session")
def odd(spark, odd_dir) -> Warehouse:
    return Warehouse(spark, odd_dir)


@pytest.fixture(scope="session")
def idle_dir(tmp_path_factory) -> str:
    """Directory of the standard tables, with the transaction tables and score log left empty."""
    tables = samples.edge_case_tables()
    for name in ("business_transactions", "consumer_transactions", "score_log"):
        tables[name] = tables[name].slice(0, 0)
    return samples.write_tables(tmp_path_factory.mktemp("idle"), tables)
