"""Identity-stitching jobs agree with their reference SQL on clean and dirty samples."""

from __future__ import annotations

import pytest

from adledger.plans import identity as i
from compare import assert_same_rows
from sample_tables import duck, scale_dir

CASES = [
    (i.account_impressions, i.ACCOUNT_IMPRESSIONS_SQL),
    (i.route_impressions, i.ROUTE_IMPRESSIONS_SQL),
    (i.impression_click_ids, i.IMPRESSION_CLICK_IDS_SQL),
    (i.browser_fingerprints, i.BROWSER_FINGERPRINTS_SQL),
    (i.seed_match_keys, i.SEED_MATCH_KEYS_SQL),
    (i.shared_click_id_labels, i.SHARED_CLICK_ID_LABELS_SQL),
    (i.propagate_click_label, i.PROPAGATE_CLICK_LABEL_SQL),
    (i.cookie_activity, i.COOKIE_ACTIVITY_SQL),
    (i.heavy_cookies, i.HEAVY_COOKIES_SQL),
    (i.suppress_heavy_fingerprints, i.SUPPRESS_HEAVY_FINGERPRINTS_SQL),
    (i.shared_fingerprint_labels, i.SHARED_FINGERPRINT_LABELS_SQL),
    (i.propagate_fingerprint_label, i.PROPAGATE_FINGERPRINT_LABEL_SQL),
    (i.cookie_label_map, i.COOKIE_LABEL_MAP_SQL),
    (i.stitch_identities, i.STITCH_IDENTITIES_SQL),
    (i.stitch_all_accounts, i.STITCH_ALL_ACCOUNTS_SQL),
    (i.identity_merge_summary, i.IDENTITY_MERGE_SUMMARY_SQL),
    (i.top_merged_labels, i.TOP_MERGED_LABELS_SQL),
    (i.daily_stitched_visitors, i.DAILY_STITCHED_VISITORS_SQL),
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
