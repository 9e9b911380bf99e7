"""Merges that keep earlier rows, values kept as written, and joins without a hot task."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adledger.operators import identity
from adledger.operators.estimates import approx_distinct
from adledger.operators.orders import merge_order_refunds
from adledger.sources import loaders
from adledger.sources.tables import IMPRESSIONS, ORDERS_REFUNDS

DAY = dt.datetime(2024, 3, 31, 2, 30)


def orders(spark, *ids):
    rows = [(i, "DE", DAY, Decimal("10.00"), None, None, DAY) for i in ids]
    return spark.createDataFrame(rows, ORDERS_REFUNDS)


def impressions(spark, *ids):
    rows = [(i, 7, "c", "Visitor", None, "1.1.1.1", "agent", "en", DAY) for i in ids]
    return spark.createDataFrame(rows, IMPRESSIONS)


def test_merging_twice_keeps_earlier_orders(spark, scratch):
    target, rejects = os.path.join(scratch, "t"), os.path.join(scratch, "r")
    merge_order_refunds(orders(spark, 1), target, rejects)
    merge_order_refunds(orders(spark, 2, None), target, rejects)
    again = merge_order_refunds(orders(spark, 2), target, rejects)
    assert sorted(r["order_id"] for r in again.collect()) == [1, 2]
    assert spark.read.parquet(rejects).count() == 1


def test_blank_keys_do_not_meet_in_one_task(spark):
    rows = spark.range(20_000).select(
        F.lit(1).cast("long").alias("account_id"), F.col("id").cast("string").alias("master_ind"),
        F.col("id").cast("string").alias("cookie_id"),
        F.when(F.col("id") % 40 == 0, (F.col("id") % 200).cast("string")).otherwise("").alias("click_id"),
        F.lit("1.1.1.1").alias("client_ip_address"), F.lit("f").alias("fingerprint"))
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold",
                                             "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        joined = identity.propagate_label(rows, "click_id")
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        labels = {r["master_ind"] for r in joined.where("click_id = '40'").collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 20_000 and max(sizes) < 6_000 and labels == {"10040"}


def workbook(cell: str, shared: str = "") -> bytes:
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook {main} xmlns:r="{rel}"><sheets>'
                                         '<sheet name="a" r:id="r1"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.'
                      'org/package/2006/relationships"><Relationship Id="r1" Target="s.xml"/></Relationships>')
        book.writestr("xl/s.xml", f'<worksheet {main}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>h'
                                  f'</t></is></c></row><row r="2">{cell}</row></sheetData></worksheet>')
    return held.getvalue()


def test_impressions_load_once_with_their_types(spark, scratch):
    table = os.path.join(scratch, "table")
    loaded = loaders.load_impressions(impressions(spark, 1, 2), table)
    assert dict(loaded.dtypes)["account_id"] == "bigint"
    assert loaders.load_impressions(impressions(spark, 2, 3), table).count() == 3
    assert loaders.load_impressions(impressions(spark), os.path.join(scratch, "none")).count() == 0


def test_order_load_stores_rejects_and_counts(spark, scratch):
    out = os.path.join(scratch, "orders")
    result = loaders.load_orders_refunds(orders(spark, 1, 1, None), out)
    assert result["table"].count() == 1 and spark.read.parquet(result["rejects"]).count() == 1
    assert tuple(spark.read.parquet(os.path.join(out, "counts")).first()) == (3, 1, 1)
    with pytest.raises(Exception):
        loaders.load_orders_refunds(orders(spark, 1).drop("revenue_eur"), os.path.join(scratch, "bad"))


def test_empty_identifiers_count_as_a_value(spark):
    rows = spark.createDataFrame([("",), ("a",), (None,)], "x string")
    assert rows.agg(approx_distinct("x")).first()[0] == pytest.approx(2)
