"""Visitor jobs agree with their reference SQL, and worked cases of the order of events."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from adledger.operators import visitors as ops
from adledger.plans import visitors as v
from adledger.sources.tables import GA4_TRAFFIC, IMPRESSIONS, ORDERS_REFUNDS
from compare import assert_same_rows
from sample_tables import duck, scale_dir

CASES = [
    (v.new_and_returning_visitors, v.NEW_AND_RETURNING_VISITORS_SQL),
    (v.channel_funnel, v.CHANNEL_FUNNEL_SQL),
    (v.visitor_progress, v.VISITOR_PROGRESS_SQL),
    (v.refund_reserve, v.REFUND_RESERVE_SQL),
]
DAY = dt.timedelta(days=1)
START = dt.datetime(2024, 5, 1, 12)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, scale, job, sql):
    folder = scale_dir(scale)
    found = job(spark, folder)
    expected = duck(folder).execute(sql)
    assert found.columns == [d[0] for d in expected.description]
    assert_same_rows(found.collect(), expected.fetchall())


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_visitors_return_only_after_another_session(spark):
    hits = [(1, "a", 7, "u", START), (1, "a", 7, "u", START + DAY),
            (1, "b", None, None, START + DAY), (2, "b", 7, "u", START + 2 * DAY),
            (1, "c", 8, None, START), (1, "d", None, "w", START), (1, "e", None, "w", START),
            (1, None, None, "x", START), (None, "f", None, "x", START + DAY)]
    orders = [(7, "DE", START, Decimal(5), None, None, START), (8, "DE", START, None, None, None, START)]
    found = ops.new_and_returning_visitors(spark.createDataFrame(hits, GA4_TRAFFIC),
                                           spark.createDataFrame(orders, ORDERS_REFUNDS))
    assert rows(found) == {(1, "new", 3, 1, 5), (1, "returning", 1, 0, 0), (2, "returning", 1, 1, 5),
                           (1, "unknown", 1, 1, 0), (None, "new", 1, 0, 0)}


def test_funnel_steps_count_in_order(spark):
    def event(session, day, name):
        return session, START + day * DAY, name

    events = [event("a", 0, " View_Item "), event("a", 0, "add_to_cart"),
              event("b", 0, "add_to_cart"), event("b", 1, "view_item"), event("b", 3, "ADD_TO_CART"),
              event("c", 1, "add_to_cart"), event("c", 2, "view_item"), event("e", 1, None)]
    hits = [(1, "a", 1, "u", START), (2, "a", None, "u", START + DAY), (1, "b", 2, "u", START + 2 * DAY),
            (1, "c", None, "u", START), (1, "d", 3, "u", START), (1, None, 4, "u", START)]
    found = ops.channel_funnel(spark.createDataFrame(hits, GA4_TRAFFIC), spark.createDataFrame(
        events, "session_id string, event_time timestamp_ntz, event_name string"))
    assert rows(found) == {(1, 4, 3, 2, 1, 2), (2, 1, 1, 1, 1, 0)}


def test_progress_counts_people_known_after_an_anonymous_visit(spark):
    def seen(account, cookie, category, day):
        return 0, account, cookie, category, None, None, None, None, START + day * DAY

    found = ops.visitor_progress(spark.createDataFrame([
        seen(1, "a", "Visitor", 0), seen(1, "a", "Lead", 3), seen(1, "b", " visitor", 0),
        seen(1, "b", "client", 1), seen(1, "c", "visitor", 1), seen(1, "c", "lead", 1),
        seen(1, "d", "visitor", 0), seen(1, "d", "", 1), seen(1, None, "visitor", 0),
        seen(2, "a", "lead", 0), seen(3, None, "visitor", 0)], IMPRESSIONS))
    assert rows(found) == {(1, 3, 2, 66.67, 1), (2, 0, 0, None, None), (3, 0, 0, None, None)}


def test_reserve_follows_settled_orders_of_the_same_age(spark):
    def order(number, day, revenue, lag=None, country="DE"):
        refund = (START + (day + lag) * DAY).date() if lag is not None else None
        return number, country, START + day * DAY, Decimal(revenue), refund, lag and Decimal(revenue), START

    orders = [order(1, -90, 100, 5), order(2, -90, 300), order(3, -90, 100, 20), order(4, -90, 100, 40),
              order(5, 0, 10), order(6, -10, 50, 15), order(7, -10, 50, 9), order(8, 1, 70, country="IT")]
    found = ops.refund_reserve(spark.createDataFrame(orders, ORDERS_REFUNDS), "2024-05-01")
    assert_same_rows(found.collect(), [("DE", 2, 60, 10 * 200 / 600 + 50 * 100 / 500, 50)])
    alone = spark.createDataFrame(orders[4:5], ORDERS_REFUNDS)
    assert_same_rows(ops.refund_reserve(alone, "2024-05-01").collect(), [("DE", 1, 10, 0.0, 0)])
