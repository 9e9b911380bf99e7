"""Erased people are gone from storage with all their cookies, also after a run that stopped halfway."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from adledger.operators import erasure
from adledger.sources.tables import IMPRESSIONS

START = dt.datetime(2024, 1, 1)


def store(spark, table):
    """Made-up impressions: in account 1, cookies a and b share a click id, b and c an address."""
    def seen(number, account, cookie, click, address):
        return (number, account, cookie, "Visitor", f"http://shop.example/?gclid={click}", address, "agent",
                "en", START)

    rows = [seen(1, 1, "a", "x", "1"), seen(2, 1, "b", "x", "2"), seen(3, 1, "c", "y", "2"),
            seen(4, 1, "d", "z", "3"), seen(5, 2, "a", "x", "1"), seen(6, 2, "c", "y", "2"),
            seen(7, 1, None, "v", "4"), (8, 1, "e", None, None, None, None, None, START)]
    erasure.store_impressions(spark.createDataFrame(rows, IMPRESSIONS), table)


def ids(spark, table):
    return sorted(r.impression_id for r in erasure.stored_impressions(spark, table).collect())


def requests(spark, *cookies):
    return spark.createDataFrame([(c,) for c in cookies], "cookie_id string")


def counts(spark, runs):
    return sorted((r.run, r.erased, r.kept) for r in spark.read.parquet(runs).collect())


def test_merged_cookies_go_and_a_second_run_finds_nothing(spark, scratch):
    table, runs = os.path.join(scratch, "table"), os.path.join(scratch, "runs")
    store(spark, table)
    wanted = requests(spark, "c", "c", "e", "unknown", None)
    for _ in range(2):
        assert erasure.erase_visitors(spark, table, wanted, runs) == []
        assert ids(spark, table) == [4, 5, 7]
    assert counts(spark, runs) == [(1, 5, 3), (2, 0, 3)]
    assert [name for name in os.listdir(table) if name.startswith("v=")] == ["v=2"]


def test_a_run_that_stopped_before_its_count_is_completed(spark, scratch, monkeypatch):
    table, runs = os.path.join(scratch, "table"), os.path.join(scratch, "runs")
    store(spark, table)
    with monkeypatch.context() as patch:
        patch.setattr(erasure, "remove_made", lambda *_: 1 / 0)
        patch.setattr(erasure, "exists", lambda spark, path, real=erasure.exists:
                      1 / 0 if path.startswith(runs) else real(spark, path))
        with pytest.raises(ZeroDivisionError):
            erasure.erase_visitors(spark, table, requests(spark, "d"), runs)
    assert ids(spark, table) == [1, 2, 3, 5, 6, 7, 8]
    erasure.erase_visitors(spark, table, requests(spark, "d"), runs)
    assert counts(spark, runs) == [(1, 1, 7), (2, 0, 7)]
    assert [name for name in os.listdir(table) if name.startswith("v=")] == ["v=2"]


def test_versions_of_others_are_left_and_named(spark, scratch, monkeypatch):
    table, runs = os.path.join(scratch, "table"), os.path.join(scratch, "runs")
    store(spark, table)
    monkeypatch.setattr("adledger.sources.paths._made", set())
    assert erasure.erase_visitors(spark, table, requests(spark, "d"), runs) == [os.path.join(table, "v=0")]
