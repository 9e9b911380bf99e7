"""Shared fixtures: one local Spark session and a fresh folder."""

from __future__ import annotations

import tempfile

import pytest

from adledger.session import build_session


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    session = build_session("local[8]", "adledger-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="adledger-test-")
