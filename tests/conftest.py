"""Shared fixtures: one local Spark session with its own checkpoint and warehouse folders."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from civicstar.session import build_session

    run = tmp_path_factory.mktemp("run")
    session = build_session(
        "local[*]",
        app_name="civicstar-tests",
        shuffle_partitions=8,
        extra_conf={
            "spark.checkpoint.dir": str(run / "checkpoint"),
            "spark.civicstar.warehouse": str(run / "warehouse"),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 (and odd), from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")
