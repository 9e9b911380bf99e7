"""Hand-worked cases for the marketing reports and identity stitching, plus plan checks."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adledger.operators import identity as ident
from adledger.operators import marketing
from adledger.sources.tables import CHANNELS, GA4_TRAFFIC, IMPRESSIONS, ORDERS_REFUNDS
from sample_tables import scale_dir


def _orders(spark):
    t = dt.datetime
    rows = [
        (1, "DE", t(2024, 1, 1, 9), Decimal("100.00"), None, None),
        (2, "DE", t(2024, 1, 1, 18), Decimal("50.00"), None, None),
        (3, "DE", t(2024, 1, 3, 10), Decimal("30.01"), None, None),
        (4, "IT", t(2024, 1, 2, 10), Decimal("200.00"), dt.date(2024, 2, 10), Decimal("200.00")),
        (5, "IT", t(2024, 1, 2, 11), Decimal("80.00"), None, None),
        (6, "SE", t(2024, 1, 4, 12), Decimal("40.00"), None, None),
        (7, "DE", t(2024, 1, 5, 12), Decimal("60.00"), None, None),
    ]
    return spark.createDataFrame([r + (r[2],) for r in rows], ORDERS_REFUNDS)


def _traffic(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(1, "s1", 1, "u1"), (1, "s2", 2, "u2"), (1, "s3", 3, "u3"), (1, "s4", None, "u4"),
            (2, "s5", 5, "u5"), (2, "s5", 5, "u6"), (3, "s6", 4, "u7"), (4, "s7", 6, "u8"),
            (5, "s8", None, "u9"), (None, "s9", 7, "u10")]
    return spark.createDataFrame([r + (t,) for r in rows], GA4_TRAFFIC)


def _channels(spark):
    rows = [(1, Decimal("100")), (2, Decimal("0")), (3, Decimal("500")), (5, Decimal("0")),
            (6, Decimal("300"))]
    return spark.createDataFrame(rows, CHANNELS)


def test_channel_efficiency_worked_case(spark):
    got = [tuple(r) for r in marketing.channel_efficiency(
        _traffic(spark), _orders(spark), _channels(spark)).collect()]
    assert got == [
        (None, 100.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, "Inactive channel", "Inefficient"),
        (1, 75.0, 90.01, 2700.3, 180.01, 100.0, 47.37, 31.04, 27.0, "Active paid channel",
         "Efficient"),
        (2, 100.0, 160.0, 4800.0, 160.0, 0.0, 42.1, 55.17, 0.0, "Organic / unpaid success",
         "Undefined / No Spend"),
        (3, 100.0, 0.0, 0.0, 0.0, 500.0, 0.0, 0.0, 0.0, "Unprofitable / wasted spend",
         "Inefficient"),
        (4, 100.0, 40.0, 1200.0, 40.0, 0.0, 10.53, 13.79, 0.0, "Inactive channel", "Inefficient"),
        (5, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, "Inactive channel", "Undefined / No Spend"),
    ]


def test_refund_reports_worked_case(spark):
    summary = marketing.refund_summary(_orders(spark)).first()
    assert tuple(summary) == (7, 1, 14.29, 560.01, 200.0, 35.71)
    by_country = {r.country: tuple(r)[1:] for r in marketing.refunds_by_country(_orders(spark)).collect()}
    assert by_country == {
        "DE": (4, 0, 0.0, 240.01, None, None, None),
        "IT": (2, 1, 50.0, 280.0, 200.0, 71.43, 200.0),
        "SE": (1, 0, 0.0, 40.0, None, None, None),
    }
    assert tuple(marketing.top_country(_orders(spark)).first()) == ("DE", 4, 57.14)
    late = {r.country: r.late_refunds for r in marketing.audit_refund_policy(_orders(spark)).collect()}
    assert late == {"DE": 0, "IT": 1, "SE": 0}


def _impressions(spark):
    visitor, lead = "Visitor", "Lead"
    agent, lang = "Mozilla/5.0", "en"
    rows = [
        (1, "a", visitor, "?gclid=G1", "ip1"), (2, "b", visitor, "?gclid=G1&x=1", "ip2"),
        (3, "c", lead, None, "ip2"), (4, "b", visitor, "/home", "ip3"),
        (5, "d", visitor, "/home", "ip3"), (6, "e", visitor, "?gclid=G1&x=1&y=2", "ip4"),
        (7, "f", lead, "?gclid=G1", "ip5"), (8, "g", visitor, None, "ip1"),
        (9, "h", visitor, "/home", "ip1"), (10, "i", visitor, "/home", "ip1"),
        (11, "b", None, "/home", "ip9"), (12, None, visitor, "?gclid=G1", "ip6"),
        (13, "j", visitor, "/home", "ip6"),
    ]
    start = dt.datetime(2024, 1, 1)
    out = [(i, 1, c, cat, url, ip, agent, lang, start + dt.timedelta(minutes=i))
           for i, c, cat, url, ip in rows]
    extra = 100
    for cookie, n in (("h", 150), ("i", 149)):
        for k in range(n):
            extra += 1
            out.append((extra, 2, cookie, lead, None, "ipx", agent, lang,
                        start + dt.timedelta(days=1, minutes=k)))
    return spark.createDataFrame(out, IMPRESSIONS)


def test_stitch_worked_case(spark):
    impressions = _impressions(spark)
    scoped = ident.account_impressions(impressions, 1)
    got = {r.impression_id: r.cookie_id for r in ident.stitch(scoped, impressions).collect()}
    assert got == {1: "a", 2: "a", 3: "a", 4: "a", 5: "b", 6: "e", 7: "f", 8: "g", 9: "h",
                   10: "a", 11: "a", 12: None, 13: "a"}


@pytest.mark.parametrize("url,expected", [
    ("?gclid=A", "A"), ("?x=1&gclid=A", "A"), ("?gclid=A&x=1", "A"), ("?gclid=A&x=1&y=2", "A&x=1"),
    ("?gclid=&x=1", ""), ("?gclid=A#top", "A#top"), ("?xgclid=A", "A"), ("?GCLID=A", None)])
def test_click_id_cases(spark, url, expected):
    df = spark.createDataFrame([(1, "c", url)], "impression_id long, cookie_id string, custom_9 string")
    got = ident.impression_click_ids(df).collect()
    assert (got[0].click_id if got else None) == expected


def _components_brute_force(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_key = {}
    for account, cookie, click, fp in rows:
        if cookie is None:
            continue
        find((account, cookie))
        for key in ([("c", click)] if click else []) + ([("f", fp)] if fp else []):
            by_key.setdefault((account, key), []).append((account, cookie))
    for members in by_key.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    return {node: min(m[1] for m in members) for members in groups.values() for node in members}


def test_identity_components_match_union_find(spark):
    rng = random.Random(11)
    rows = [(rng.randint(1, 2), rng.choice([None] + [f"k{i:02d}" for i in range(40)]),
             rng.choice(["", "", f"g{rng.randint(1, 15)}"]),
             rng.choice([None, "", f"f{rng.randint(1, 25)}"])) for _ in range(300)]
    keys = spark.createDataFrame(rows, "account_id long, cookie_id string, click_id string, "
                                 "fingerprint string")
    keys = keys.withColumn("master_ind", F.col("cookie_id")).withColumn("client_ip_address", F.lit("x"))
    got = {(r.account_id, r.cookie_id): r.component_id
           for r in ident.identity_components(keys).collect()}
    assert got == _components_brute_force(rows)


def test_filters_reach_the_scan_and_no_cartesian_product(spark):
    folder = scale_dir("sf0.01")
    impressions = spark.read.parquet(os.path.join(folder, "impressions.parquet"))
    plan = ident.account_impressions(impressions, 7)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(account_id), EqualTo(account_id,7)]" in plan
    orders = spark.read.parquet(os.path.join(folder, "orders_refunds.parquet"))
    plan = marketing.filter_net_orders(orders)._jdf.queryExecution().executedPlan().toString()
    assert "IsNull(refund_date)" in plan
    traffic = spark.read.parquet(os.path.join(folder, "ga4_traffic.parquet"))
    channels = spark.read.parquet(os.path.join(folder, "channels.parquet"))
    for df in (marketing.channel_efficiency(traffic, orders, channels),
               ident.stitch(impressions, impressions)):
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text


def test_identity_components_long_chain(spark):
    # A path of 300 cookies in shuffled order: link i joins cookies i and i + 1, alternating
    # between click ids and fingerprints; one stray cookie and one NULL cookie stay alone.
    rng = random.Random(5)
    names = [f"p{i:03d}" for i in range(300)]
    rng.shuffle(names)
    rows = []
    for i in range(299):
        key = f"link{i}"
        click, fp = (key, None) if i % 2 == 0 else ("", key)
        rows += [(3, names[i], click, fp), (3, names[i + 1], click, fp)]
    rows += [(3, "zz-alone", "", "solo"), (3, None, "link0", None)]
    keys = spark.createDataFrame(rows, "account_id long, cookie_id string, click_id string, "
                                 "fingerprint string")
    keys = keys.withColumn("master_ind", F.col("cookie_id")).withColumn("client_ip_address", F.lit("x"))
    got = {(r.account_id, r.cookie_id): r.component_id
           for r in ident.identity_components(keys).collect()}
    assert got == _components_brute_force(rows)
    assert set(got.values()) == {min(names), "zz-alone"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_identity_components_job_matches_union_find(spark, scale):
    from adledger.plans import identity as identity_jobs
    folder = scale_dir(scale)
    impressions = spark.read.parquet(os.path.join(folder, "impressions.parquet"))
    after_click = ident.propagate_label(ident.seed_match_keys(impressions), "click_id")
    suppressed = ident.suppress_heavy_fingerprints(after_click,
                                                   ident.heavy_cookies(impressions, 150))
    rows = [(r.account_id, r.cookie_id, r.click_id, r.fingerprint)
            for r in suppressed.collect()]
    got = {(r.account_id, r.cookie_id): r.component_id
           for r in identity_jobs.identity_components(spark, folder).collect()}
    expected = _components_brute_force(rows)
    assert got == expected
    assert all(component <= cookie for (_, cookie), component in got.items())
