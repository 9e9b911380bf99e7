"""Revenue shared among visits: worked edges of the time span, and a very active buyer."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from adledger.operators.attribution import hits_before, multi_touch_revenue
from adledger.sources.tables import GA4_TRAFFIC, ORDERS_REFUNDS

DAY = dt.timedelta(days=1)
START = dt.datetime(2024, 1, 1, 7, 30)


def order(number: int, revenue: int):
    return number, "DE", START, Decimal(revenue), None, None, START


def test_both_ends_of_the_span_count(spark):
    bought = START + 40 * DAY
    second = dt.timedelta(seconds=1)
    hits = [(1, "a", None, "u", bought - 30 * DAY), (2, "b", None, "u", bought - 30 * DAY - second),
            (3, "c", 7, "u", bought), (4, "d", None, "u", bought + second), (5, "e", None, "v", bought),
            (6, "f", 7, None, None), (6, "f", 8, None, bought)]
    orders = spark.createDataFrame([order(7, 10), order(8, 5), order(9, 1)], ORDERS_REFUNDS)
    found = multi_touch_revenue(spark.createDataFrame(hits, GA4_TRAFFIC), orders).collect()
    assert {tuple(r) for r in found} == {(1, 1, 5.0), (3, 1, 5.0), (None, 1, 5.0)}


def test_active_buyer_does_not_multiply_all_hits_by_all_orders(spark):
    hours = dt.timedelta(hours=1)
    times = [START + i * 7 * hours for i in range(1200)]
    hits = [(i % 5, f"s{i}", i if i % 6 == 0 else None, "u", t) for i, t in enumerate(times)]
    traffic = spark.createDataFrame(hits, GA4_TRAFFIC)
    sold = [(i, t) for i, t in enumerate(times) if i % 6 == 0]
    orders = spark.createDataFrame([order(i, 10) for i, _ in sold], ORDERS_REFUNDS)
    shares = dict.fromkeys(range(5), 0.0)
    for _, bought in sold:
        near = [i % 5 for i, t in enumerate(times) if bought - 30 * DAY <= t <= bought]
        for channel in near:
            shares[channel] += 10 / len(near)
    found = {r.channel_id: r.revenue for r in multi_touch_revenue(traffic, orders).collect()}
    assert found.keys() == shares.keys()
    assert all(abs(found[c] - shares[c]) < 1e-6 for c in shares)
    purchases = spark.createDataFrame([("u", t) for _, t in sold], "buyer string, bought timestamp_ntz")
    met = hits_before(purchases, traffic.selectExpr("user_pseudo_id buyer", "event_time"), 30).count()
    assert met < len(hits) * len(sold) / 8
