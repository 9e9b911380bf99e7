"""Marketing jobs agree with their reference SQL on the sample tables, clean and dirty."""

from __future__ import annotations

import pytest

from adledger.plans import attribution
from adledger.plans import marketing as m
from compare import assert_same_rows
from sample_tables import duck, scale_dir

CASES = [
    (m.orders_by_country, m.ORDERS_BY_COUNTRY_SQL),
    (m.top_country, m.TOP_COUNTRY_SQL),
    (m.refund_summary, m.REFUND_SUMMARY_SQL),
    (m.refunds_by_country, m.REFUNDS_BY_COUNTRY_SQL),
    (m.monthly_refund_trend, m.MONTHLY_REFUND_TREND_SQL),
    (m.net_orders, m.NET_ORDERS_SQL),
    (m.daily_country_revenue, m.DAILY_COUNTRY_REVENUE_SQL),
    (m.audit_refund_policy, m.AUDIT_REFUND_POLICY_SQL),
    (m.refund_lag_by_country, m.REFUND_LAG_BY_COUNTRY_SQL),
    (m.repeated_order_ids, m.REPEATED_ORDER_IDS_SQL),
    (m.session_conversions, m.SESSION_CONVERSIONS_SQL),
    (m.daily_net_revenue, m.DAILY_NET_REVENUE_SQL),
    (m.channel_revenue, m.CHANNEL_REVENUE_SQL),
    (m.channel_performance, m.CHANNEL_PERFORMANCE_SQL),
    (m.channel_efficiency, m.CHANNEL_EFFICIENCY_SQL),
    (m.monthly_channel_efficiency, m.MONTHLY_CHANNEL_EFFICIENCY_SQL),
    (m.channel_order_value, m.CHANNEL_ORDER_VALUE_SQL),
    (m.channel_country_revenue, m.CHANNEL_COUNTRY_REVENUE_SQL),
    (m.weekly_channel_report, m.WEEKLY_CHANNEL_REPORT_SQL),
    (m.attributed_order_rows, m.ATTRIBUTED_ORDER_ROWS_SQL),
    (m.audit_users_vs_sessions, m.AUDIT_USERS_VS_SESSIONS_SQL),
    (m.audit_wasted_spend, m.AUDIT_WASTED_SPEND_SQL),
    (m.orphan_transactions, m.ORPHAN_TRANSACTIONS_SQL),
    (m.transaction_fanout, m.TRANSACTION_FANOUT_SQL),
    (m.unattributed_orders, m.UNATTRIBUTED_ORDERS_SQL),
    (m.multi_channel_sessions, m.MULTI_CHANNEL_SESSIONS_SQL),
    (attribution.product_refunds, attribution.PRODUCT_REFUNDS_SQL),
    (attribution.multi_touch_revenue, attribution.MULTI_TOUCH_REVENUE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, scale, job, sql):
    folder = scale_dir(scale)
    got = job(spark, folder)
    expected = duck(folder).execute(sql)
    names = [d[0] for d in expected.description]
    assert got.columns == names
    assert_same_rows(got.collect(), expected.fetchall())
