"""Identity-stitching jobs over a folder of tables, each ``job(spark, folder)``.

Single-account jobs stitch the account with most impression rows (the smallest id on a
tie). Jobs that produce stitched impressions write them to a table under the session's
checkpoint folder and return that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adledger.operators import identity as ident
from adledger.plans.common import largest_account, read
from adledger.session import cut_lineage, work_dir

HEAVY_LIMIT = 150
TOP_LABELS = 10


def _impressions(spark, folder):
    return read(spark, folder, "impressions")


def _account_stages(spark: SparkSession, folder: str) -> dict:
    impressions = _impressions(spark, folder)
    account = largest_account(impressions)
    scoped = ident.account_impressions(impressions, account)
    stages = ident.stitch_stages(scoped, impressions, limit=HEAVY_LIMIT, stage=cut_lineage)
    stages["scoped"] = scoped
    return stages


_KEYS = ["master_ind", "cookie_id", "click_id", "client_ip_address", "fingerprint"]


# ---------------------------------------------------------------- reference SQL

def _stitch_sql(scope: str) -> str:
    """DuckDB CTEs of the stitch; ``scope`` is '' for one account or 'account_id, ' for all."""
    on = "USING (account_id, {k})" if scope else "USING ({k})"
    acct_filter = ("" if scope else
                   "WHERE account_id = (SELECT account_id FROM impressions GROUP BY account_id "
                   "ORDER BY count(*) DESC, account_id LIMIT 1)")
    return f"""
WITH acct AS (SELECT * FROM impressions {acct_filter}),
routed AS (
  SELECT *,
    CASE WHEN custom_5 = 'Visitor' AND strpos(custom_9, 'gclid=') > 0 THEN 'visitor_click'
         WHEN custom_5 = 'Visitor' AND strpos(custom_9, 'gclid=') = 0 THEN 'visitor_plain'
         WHEN custom_5 <> 'Visitor' THEN 'other' END AS branch,
    CASE WHEN regexp_matches(custom_9, '(?s)gclid=.*&')
         THEN regexp_extract(custom_9, '(?s)gclid=(.*)&', 1)
         ELSE regexp_extract(custom_9, '(?s)gclid=(.*)', 1) END AS click,
    client_ip_address || substr(browser_agent_string, 1, 60) || browser_language AS fp
  FROM acct),
seed AS (
  SELECT DISTINCT {scope}cookie_id AS master_ind, cookie_id,
    CASE WHEN branch = 'visitor_click' THEN click ELSE '' END AS click_id,
    client_ip_address, fp AS fingerprint
  FROM routed WHERE branch IS NOT NULL),
l1 AS (SELECT {scope}click_id, min(master_ind) AS shared, count(*) AS key_rows FROM seed
       WHERE click_id <> '' GROUP BY ALL HAVING count(*) > 1),
p1 AS (SELECT {scope}COALESCE(l1.shared, seed.master_ind) AS master_ind, cookie_id, click_id,
              client_ip_address, fingerprint
       FROM seed LEFT JOIN l1 {on.format(k='click_id')}),
heavy AS (SELECT cookie_id, count(DISTINCT impression_date_time) AS impcnt,
                 count(DISTINCT account_id) AS accounts
          FROM impressions WHERE cookie_id IS NOT NULL GROUP BY cookie_id
          HAVING count(DISTINCT impression_date_time) > 150),
sup AS (SELECT {scope}master_ind, cookie_id, click_id, client_ip_address,
               CASE WHEN cookie_id IN (SELECT cookie_id FROM heavy) AND fingerprint <> ''
                    THEN '' ELSE fingerprint END AS fingerprint
        FROM p1),
l2 AS (SELECT {scope}fingerprint, min(master_ind) AS shared, count(*) AS key_rows FROM sup
       WHERE fingerprint <> '' GROUP BY ALL HAVING count(*) > 1),
p2 AS (SELECT {scope}COALESCE(l2.shared, sup.master_ind) AS master_ind, cookie_id, click_id,
              client_ip_address, fingerprint
       FROM sup LEFT JOIN l2 {on.format(k='fingerprint')}),
labels AS (SELECT {scope}cookie_id, min(master_ind) AS master_ind FROM p2
           WHERE cookie_id IS NOT NULL GROUP BY ALL),
stitched AS (
  SELECT a.impression_id, a.account_id, COALESCE(labels.master_ind, a.cookie_id) AS cookie_id,
         a.custom_5, a.custom_9, a.client_ip_address, a.browser_agent_string,
         a.browser_language, a.impression_date_time, a.cookie_id AS original_cookie_id
  FROM acct a LEFT JOIN labels {on.format(k='cookie_id')})
"""


_ONE = _stitch_sql("")
_ALL = _stitch_sql("account_id, ")
_IMPRESSION_COLUMNS = ("impression_id, account_id, cookie_id, custom_5, custom_9, "
                       "client_ip_address, browser_agent_string, browser_language, "
                       "impression_date_time")

ACCOUNT_IMPRESSIONS_SQL = _ONE + "SELECT * FROM acct"
SEED_MATCH_KEYS_SQL = _ONE + "SELECT " + ", ".join(_KEYS) + " FROM seed"
SHARED_CLICK_ID_LABELS_SQL = (_ONE + "SELECT click_id, shared AS master_ind, "
                              "CAST(key_rows AS BIGINT) AS key_rows FROM l1")
PROPAGATE_CLICK_LABEL_SQL = _ONE + "SELECT " + ", ".join(_KEYS) + " FROM p1"
SUPPRESS_HEAVY_FINGERPRINTS_SQL = _ONE + "SELECT " + ", ".join(_KEYS) + " FROM sup"
SHARED_FINGERPRINT_LABELS_SQL = (_ONE + "SELECT fingerprint, shared AS master_ind, "
                                 "CAST(key_rows AS BIGINT) AS key_rows FROM l2")
PROPAGATE_FINGERPRINT_LABEL_SQL = _ONE + "SELECT " + ", ".join(_KEYS) + " FROM p2"
COOKIE_LABEL_MAP_SQL = (_ONE + "SELECT cookie_id, master_ind, master_ind <> cookie_id AS changed "
                        "FROM labels")
STITCH_IDENTITIES_SQL = _ONE + f"SELECT {_IMPRESSION_COLUMNS} FROM stitched"
STITCH_ALL_ACCOUNTS_SQL = _ALL + f"SELECT {_IMPRESSION_COLUMNS} FROM stitched"
STITCHED_WITH_ORIGINAL_SQL = _ALL + "SELECT * FROM stitched"
HEAVY_COOKIES_SQL = (_ONE + "SELECT cookie_id, CAST(impcnt AS BIGINT) AS impcnt, "
                     "CAST(accounts AS BIGINT) AS accounts FROM heavy")
IDENTITY_MERGE_SUMMARY_SQL = _ALL + """
SELECT account_id, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT original_cookie_id) AS BIGINT) AS cookies_before,
  CAST(count(DISTINCT cookie_id) AS BIGINT) AS cookies_after,
  CAST(count(*) FILTER (WHERE cookie_id IS DISTINCT FROM original_cookie_id) AS BIGINT)
    AS rows_relabelled,
  CAST(count(DISTINCT original_cookie_id) FILTER (
    WHERE original_cookie_id IN (SELECT cookie_id FROM heavy)) AS BIGINT) AS heavy_cookies
FROM stitched GROUP BY account_id
"""
TOP_MERGED_LABELS_SQL = _ALL + """
, c AS (SELECT account_id, cookie_id AS label, count(DISTINCT original_cookie_id) AS cookies
        FROM stitched WHERE original_cookie_id IS NOT NULL GROUP BY 1, 2 HAVING cookies >= 2),
r AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY cookies DESC, label) AS rank
      FROM c)
SELECT account_id, label, CAST(cookies AS BIGINT) AS cookies, CAST(rank AS INTEGER) AS rank
FROM r WHERE rank <= 10
"""
DAILY_STITCHED_VISITORS_SQL = _ALL + """
SELECT account_id, CAST(impression_date_time AS DATE) AS day,
  CAST(count(*) AS BIGINT) AS impressions,
  CAST(count(DISTINCT original_cookie_id) AS BIGINT) AS cookies_raw,
  CAST(count(DISTINCT cookie_id) AS BIGINT) AS cookies_stitched
FROM stitched GROUP BY 1, 2
"""
COOKIE_ACTIVITY_SQL = """
SELECT cookie_id, CAST(count(DISTINCT impression_date_time) AS BIGINT) AS impcnt,
  CAST(count(*) AS BIGINT) AS rows
FROM impressions GROUP BY cookie_id
"""
IMPRESSION_CLICK_IDS_SQL = """
SELECT impression_id, cookie_id,
  CASE WHEN regexp_matches(custom_9, '(?s)gclid=.*&')
       THEN regexp_extract(custom_9, '(?s)gclid=(.*)&', 1)
       ELSE regexp_extract(custom_9, '(?s)gclid=(.*)', 1) END AS click_id
FROM impressions WHERE strpos(custom_9, 'gclid=') > 0
"""
BROWSER_FINGERPRINTS_SQL = """
SELECT impression_id, cookie_id,
  client_ip_address || substr(browser_agent_string, 1, 60) || browser_language AS fingerprint
FROM impressions
"""
ROUTE_IMPRESSIONS_SQL = """
SELECT impression_id, account_id, cookie_id,
  CASE WHEN custom_5 = 'Visitor' AND strpos(custom_9, 'gclid=') > 0 THEN 'visitor_click'
       WHEN custom_5 = 'Visitor' AND strpos(custom_9, 'gclid=') = 0 THEN 'visitor_plain'
       WHEN custom_5 <> 'Visitor' THEN 'other' END AS branch
FROM impressions
"""


# ---------------------------------------------------------------- jobs

def account_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """All impressions of the largest account."""
    impressions = _impressions(spark, folder)
    return ident.account_impressions(impressions, largest_account(impressions))


def route_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Each impression tagged visitor with click id, visitor without, or other."""
    return ident.route_impressions(_impressions(spark, folder))


def impression_click_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Click id of each impression whose landing URL carries one."""
    return ident.impression_click_ids(_impressions(spark, folder))


def browser_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Browser fingerprint of every impression."""
    return ident.browser_fingerprints(_impressions(spark, folder), agent_chars=60)


def seed_match_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct key rows of the largest account."""
    return _account_stages(spark, folder)["seed"].select(*_KEYS)


def shared_click_id_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest label per click id shared by several key rows."""
    keys = _account_stages(spark, folder)["seed"]
    return ident.shared_key_labels(keys, "click_id").select("click_id", "master_ind", "key_rows")


def propagate_click_label(spark: SparkSession, folder: str) -> DataFrame:
    """Key rows after the click-id pass."""
    return _account_stages(spark, folder)["after_click"].select(*_KEYS)


def cookie_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct impression times and rows per cookie over all accounts."""
    return ident.cookie_activity(_impressions(spark, folder))


def heavy_cookies(spark: SparkSession, folder: str) -> DataFrame:
    """Cookies with more than 150 distinct impression times."""
    return ident.heavy_cookies(_impressions(spark, folder), HEAVY_LIMIT)


def suppress_heavy_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Key rows after the click pass with heavy cookies' fingerprints blanked."""
    return _account_stages(spark, folder)["suppressed"].select(*_KEYS)


def shared_fingerprint_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest pass-1 label per fingerprint shared by several key rows."""
    keys = _account_stages(spark, folder)["suppressed"]
    return (ident.shared_key_labels(keys, "fingerprint")
            .select("fingerprint", "master_ind", "key_rows"))


def propagate_fingerprint_label(spark: SparkSession, folder: str) -> DataFrame:
    """Key rows after the fingerprint pass."""
    return _account_stages(spark, folder)["after_fingerprint"].select(*_KEYS)


def cookie_label_map(spark: SparkSession, folder: str) -> DataFrame:
    """Final merged label of every cookie of the largest account that has key rows."""
    return _account_stages(spark, folder)["label_map"].select("cookie_id", "master_ind", "changed")


def stitch_identities(spark: SparkSession, folder: str) -> DataFrame:
    """The largest account's impressions with merged cookies, written to an output table."""
    stages = _account_stages(spark, folder)
    stitched = ident.rewrite_cookies(stages["scoped"], stages["label_map"])
    out = work_dir(spark, "stitch_identities")
    stitched.write.parquet(out)
    return spark.read.parquet(out)


def stitched_impressions(spark: SparkSession, folder: str, keep_original: bool = False) -> DataFrame:
    """Every impression stitched within its own account."""
    impressions = _impressions(spark, folder)
    return ident.stitch(impressions, impressions, limit=HEAVY_LIMIT, stage=cut_lineage,
                        keep_original=keep_original)


def stitch_all_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Every impression stitched within its own account, written partitioned by account.

    The rebalance hint lets adaptive execution split a very large account over several
    writer tasks instead of one.
    """
    stitched = stitched_impressions(spark, folder, keep_original=False)
    out = work_dir(spark, "stitch_all_accounts")
    (stitched.hint("rebalance", "account_id")
     .write.partitionBy("account_id").parquet(out))
    schema = _impressions(spark, folder).schema
    return spark.read.schema(schema).parquet(out).select(*schema.names)


def identity_merge_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, how much stitching merges cookies."""
    impressions = _impressions(spark, folder)
    stitched = cut_lineage(stitched_impressions(spark, folder, keep_original=True))
    return ident.identity_merge_summary(stitched, ident.heavy_cookies(impressions, HEAVY_LIMIT))


def top_merged_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, the ten stitched labels that absorbed most cookies."""
    return ident.top_merged_labels(stitched_impressions(spark, folder, keep_original=True), TOP_LABELS)


def daily_stitched_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Daily distinct visitors per account before and after stitching."""
    return ident.daily_stitched_visitors(stitched_impressions(spark, folder, keep_original=True))


def identity_components(spark: SparkSession, folder: str) -> DataFrame:
    """Transitive cookie groups per account through shared click ids or fingerprints."""
    impressions = _impressions(spark, folder)
    seeded = ident.seed_match_keys(impressions)
    after_click = ident.propagate_label(seeded, "click_id")
    suppressed = cut_lineage(ident.suppress_heavy_fingerprints(
        after_click, ident.heavy_cookies(impressions, HEAVY_LIMIT)))
    return ident.identity_components(suppressed, stage=cut_lineage)
