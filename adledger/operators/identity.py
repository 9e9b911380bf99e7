"""Identity stitching: merge cookies that share an ad click id or a browser fingerprint.

The stitch works on *key rows*: the distinct (cookie, click id, address, fingerprint) tuples
of an account's impressions, each labelled with its own cookie. Two ordered passes follow:

1. rows sharing a non-empty click id take the smallest label among them;
2. after the fingerprints of very active cookies are blanked, rows sharing a fingerprint take
   the smallest of their pass-1 labels.

Labels do not spread further, so the result is deliberately not transitive. Finally every
cookie with key rows takes the smallest of its labels on all of its impressions.

Every step is keyed by the ``scope`` columns (the account) plus the key, so stitching all
accounts at once spreads one very large account across many tasks. Shared-key labels are
aggregated (min and count combine map-side) and joined back, which lets adaptive execution
split a hot key; no window gathers a key's rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adledger.functions.identity_keys import click_id, fingerprint, route
from adledger.session import cut_lineage

KEY_COLUMNS = ("master_ind", "cookie_id", "click_id", "client_ip_address", "fingerprint")
SCOPE = ("account_id",)


def account_impressions(impressions: DataFrame, account_id: int) -> DataFrame:
    """All impressions of one account, every column unchanged (pushed down to the scan)."""
    return impressions.where(F.col("account_id") == F.lit(account_id))


def route_impressions(impressions: DataFrame) -> DataFrame:
    """Each impression tagged as a visitor with a click id, a visitor without, or other."""
    return impressions.select("impression_id", "account_id", "cookie_id",
                              route(F.col("custom_5"), F.col("custom_9")).alias("branch"))


def impression_click_ids(impressions: DataFrame) -> DataFrame:
    """The ad click id of each impression whose landing URL carries one."""
    return (impressions.where(F.col("custom_9").contains("gclid="))
            .select("impression_id", "cookie_id", click_id(F.col("custom_9")).alias("click_id")))


def browser_fingerprints(impressions: DataFrame, agent_chars: int = 60) -> DataFrame:
    """Fingerprint of each impression: address + agent prefix + language."""
    return impressions.select(
        "impression_id", "cookie_id",
        fingerprint(F.col("client_ip_address"), F.col("browser_agent_string"),
                    F.col("browser_language"), agent_chars).alias("fingerprint"))


def seed_match_keys(impressions: DataFrame, scope=SCOPE, agent_chars: int = 60) -> DataFrame:
    """Distinct key rows per scope, each labelled with its own cookie (one scan, one shuffle)."""
    branch = route(F.col("custom_5"), F.col("custom_9"))
    rows = (impressions.where(branch.isNotNull())
            .select(*scope, "cookie_id",
                    F.when(branch == "visitor_click", click_id(F.col("custom_9")))
                    .otherwise(F.lit("")).alias("click_id"),
                    "client_ip_address",
                    fingerprint(F.col("client_ip_address"), F.col("browser_agent_string"),
                                F.col("browser_language"), agent_chars).alias("fingerprint"))
            .distinct())
    return rows.select(*scope, F.col("cookie_id").alias("master_ind"), "cookie_id", "click_id",
                       "client_ip_address", "fingerprint")


def join_usable(rows: DataFrame, labels: DataFrame, scope, key: str, usable) -> DataFrame:
    """Left join on a text key in which rows whose key is not usable match nothing.

    Such rows are common, and joined as they are they would all meet in one task. Each gets a
    key of its own instead, behind a NUL character that no real key starts with.
    """
    own = F.concat(F.lit("\0"), F.xxhash64(*[F.col(c) for c in rows.columns]).cast("string"))
    return (rows.withColumn("_key", F.when(usable, F.col(key)).otherwise(own))
            .join(labels.withColumnRenamed(key, "_key"), [*scope, "_key"], "left").drop("_key"))


def shared_key_labels(keys: DataFrame, key: str, scope=SCOPE) -> DataFrame:
    """Per usable key on two or more key rows: smallest non-NULL label and the row count."""
    usable = keys.where(F.col(key).isNotNull() & (F.col(key) != ""))
    return (usable.groupBy(*scope, key)
            .agg(F.min("master_ind").alias("master_ind"), F.count("*").alias("key_rows"))
            .where(F.col("key_rows") > 1))


def propagate_label(keys: DataFrame, key: str, scope=SCOPE) -> DataFrame:
    """Key rows whose key is shared take the group's smallest label (one pass, same rows)."""
    labels = (shared_key_labels(keys, key, scope)
              .select(*scope, key, F.col("master_ind").alias("_shared")))
    joined = join_usable(keys, labels, scope, key, F.col(key) != "")
    return joined.select(*scope, F.coalesce("_shared", "master_ind").alias("master_ind"),
                         "cookie_id", "click_id", "client_ip_address", "fingerprint")


def cookie_activity(impressions: DataFrame) -> DataFrame:
    """Distinct impression times and rows per cookie, over every account."""
    return impressions.groupBy("cookie_id").agg(
        F.count_distinct("impression_date_time").alias("impcnt"),
        F.count("*").alias("rows"))


def heavy_cookies(impressions: DataFrame, limit: int = 150) -> DataFrame:
    """Cookies with more than ``limit`` distinct impression times over all accounts."""
    return (impressions.where(F.col("cookie_id").isNotNull())
            .groupBy("cookie_id")
            .agg(F.count_distinct("impression_date_time").alias("impcnt"),
                 F.count_distinct("account_id").alias("accounts"))
            .where(F.col("impcnt") > limit))


def suppress_heavy_fingerprints(keys: DataFrame, heavy: DataFrame) -> DataFrame:
    """Blank the fingerprint of key rows whose cookie is heavy; nothing else changes."""
    flags = heavy.select("cookie_id", F.lit(True).alias("_heavy"))
    joined = join_usable(keys, flags, [], "cookie_id", F.col("cookie_id").isNotNull())
    usable = F.col("fingerprint").isNotNull() & (F.col("fingerprint") != "")
    blanked = F.when(F.col("_heavy") & usable, F.lit("")).otherwise(F.col("fingerprint"))
    scope_cols = [c for c in keys.columns if c not in KEY_COLUMNS]
    return joined.select(*scope_cols, "master_ind", "cookie_id", "click_id", "client_ip_address",
                         blanked.alias("fingerprint"))


def cookie_label_map(keys: DataFrame, scope=SCOPE) -> DataFrame:
    """Final label per non-NULL cookie: the smallest label over its key rows."""
    return (keys.where(F.col("cookie_id").isNotNull())
            .groupBy(*scope, "cookie_id")
            .agg(F.min("master_ind").alias("master_ind"))
            .withColumn("changed", F.col("master_ind") != F.col("cookie_id")))


def rewrite_cookies(impressions: DataFrame, label_map: DataFrame, scope=SCOPE,
                    keep_original: bool = False) -> DataFrame:
    """Replace each cookie by its label; cookies without key rows and NULL cookies stay."""
    labels = label_map.select(*scope, "cookie_id", F.col("master_ind").alias("_label"))
    joined = join_usable(impressions, labels, scope, "cookie_id",
                          F.col("cookie_id").isNotNull())
    cols = [F.coalesce("_label", "cookie_id").alias("cookie_id") if c == "cookie_id" else F.col(c)
            for c in impressions.columns]
    if keep_original:
        cols.append(F.col("cookie_id").alias("original_cookie_id"))
    return joined.select(*cols)


def stitch_stages(impressions_in_scope: DataFrame, all_impressions: DataFrame, scope=SCOPE,
                  limit: int = 150, agent_chars: int = 60, stage=lambda df: df) -> dict:
    """Every intermediate of the stitch, keyed by name.

    ``impressions_in_scope`` are the rows to stitch; ``all_impressions`` decide which cookies
    are heavy. ``stage`` materialises results that are read twice (for example a checkpoint).
    """
    seeded = stage(seed_match_keys(impressions_in_scope, scope, agent_chars))
    after_click = propagate_label(seeded, "click_id", scope)
    heavy = heavy_cookies(all_impressions, limit)
    suppressed = stage(suppress_heavy_fingerprints(after_click, heavy))
    after_fp = propagate_label(suppressed, "fingerprint", scope)
    label_map = cookie_label_map(after_fp, scope)
    return {
        "seed": seeded, "after_click": after_click, "heavy": heavy,
        "suppressed": suppressed, "after_fingerprint": after_fp, "label_map": label_map,
    }


def stitch(impressions_in_scope: DataFrame, all_impressions: DataFrame, scope=SCOPE,
           limit: int = 150, agent_chars: int = 60, stage=lambda df: df,
           keep_original: bool = False) -> DataFrame:
    """Impressions with cookies replaced by their merged label; row count unchanged."""
    stages = stitch_stages(impressions_in_scope, all_impressions, scope, limit, agent_chars, stage)
    return rewrite_cookies(impressions_in_scope, stages["label_map"], scope, keep_original)


def _star_round(edges: DataFrame, scope) -> DataFrame:
    """One large-star then one small-star step over undirected edges stored as (hi, lo), hi > lo.

    Large-star links every node to the smallest node among itself and its neighbours,
    seen from each smaller end; small-star then hangs every node's smaller neighbours and
    the node itself on the smallest of them. Both steps keep the components unchanged.
    """
    keys = [*scope]
    both = (edges.select(*keys, F.col("hi").alias("node"), F.col("lo").alias("nbr"))
            .unionByName(edges.select(*keys, F.col("lo").alias("node"), F.col("hi").alias("nbr"))))
    low = (both.groupBy(*keys, "node").agg(F.min("nbr").alias("_m"))
           .select(*keys, F.col("node").alias("lo"), F.least("node", "_m").alias("_m")))
    large = (edges.join(low, [*keys, "lo"])
             .select(*keys, "hi", F.col("_m").alias("lo")).distinct())
    small_min = large.groupBy(*keys, "hi").agg(F.min("lo").alias("_m"))
    hung = (large.join(small_min, [*keys, "hi"])
            .select(*keys, F.col("lo").alias("hi"), F.col("_m").alias("lo"))
            .where(F.col("hi") != F.col("lo")))
    own = small_min.select(*keys, "hi", F.col("_m").alias("lo"))
    return hung.unionByName(own).distinct()


def _is_star_forest(edges: DataFrame, scope) -> bool:
    """True when every larger end has one edge and no smaller end is itself a larger end.

    One aggregation over both ends of every edge: a node fails when it is the larger end of
    two edges, or the larger end of one and the smaller end of another.
    """
    keys = [*scope]
    ends = (edges.select(*keys, F.col("hi").alias("node"), F.lit(1).alias("_up"))
            .unionByName(edges.select(*keys, F.col("lo").alias("node"), F.lit(0).alias("_up"))))
    per_node = ends.groupBy(*keys, "node").agg(F.sum("_up").alias("_ups"),
                                               F.count("*").alias("_ends"))
    broken = (F.col("_ups") > 1) | ((F.col("_ups") == 1) & (F.col("_ends") > 1))
    return per_node.where(broken).limit(1).count() == 0


def identity_components(suppressed: DataFrame, scope=SCOPE, stage=None) -> DataFrame:
    """Transitive groups of cookies linked by shared click ids or fingerprints.

    Each key shared by two or more cookies first becomes a star: its cookies are linked to
    the smallest of them (never all pairs), and keys held by one cookie drop out. On that
    cookie graph, alternating large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) turn each component into a star around its
    smallest cookie in O(log² n) rounds, however long its chains; each round is a few keyed
    aggregations and joins, and a hot node's minimum combines map-side. Every cookie then
    reads its component off its single star edge, or is a centre itself.

    ``stage`` materialises the edges of each round; it defaults to a reliable checkpoint,
    since each round reads the previous edges several times.
    """
    stage = stage or cut_lineage
    keys = [*scope]
    cookies = (suppressed.where(F.col("cookie_id").isNotNull())
               .select(*keys, "cookie_id").distinct())
    click_keys = (suppressed.where(F.col("cookie_id").isNotNull() & (F.col("click_id") != ""))
                  .select(*keys, "cookie_id", F.concat(F.lit("c"), "click_id").alias("key")))
    fp_keys = (suppressed.where(F.col("cookie_id").isNotNull() & F.col("fingerprint").isNotNull()
                                & (F.col("fingerprint") != ""))
               .select(*keys, "cookie_id", F.concat(F.lit("f"), "fingerprint").alias("key")))
    holders = click_keys.unionByName(fp_keys)
    roots = (holders.groupBy(*keys, "key")
             .agg(F.min("cookie_id").alias("lo"), F.count("*").alias("_holders"))
             .where(F.col("_holders") > 1).drop("_holders"))
    edges = stage(holders.join(roots, [*keys, "key"])
                  .where(F.col("cookie_id") != F.col("lo"))
                  .select(*keys, F.col("cookie_id").alias("hi"), "lo").distinct())
    while not _is_star_forest(edges, keys):
        edges = stage(_star_round(edges, keys))
    centre = edges.select(*keys, F.col("hi").alias("cookie_id"), F.col("lo").alias("_centre"))
    return (cookies.join(centre, [*keys, "cookie_id"], "left")
            .select(*keys, "cookie_id",
                    F.coalesce("_centre", "cookie_id").alias("component_id")))


def top_k_per_group(df: DataFrame, group_cols: list[str], order_cols: list, k: int,
                    rank_name: str = "rank", buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group under ``order_cols``, ranked from 1.

    Candidates are cut to ``k`` inside (group, hash bucket) first, so even a group holding a
    large share of the rows is sorted in ``buckets`` pieces; the final ranking then sees at
    most ``buckets × k`` rows per group.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets))
    first = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    candidates = (df.withColumn("_bucket", bucket)
                  .withColumn("_rn", F.row_number().over(first))
                  .where(F.col("_rn") <= k).drop("_rn", "_bucket"))
    final = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (candidates.withColumn(rank_name, F.row_number().over(final))
            .where(F.col(rank_name) <= k))


def identity_merge_summary(stitched_with_original: DataFrame, heavy: DataFrame) -> DataFrame:
    """Per account: rows, cookies before and after, rows relabelled, heavy cookies present."""
    per_account = stitched_with_original.groupBy("account_id").agg(
        F.count("*").alias("rows"),
        F.count_distinct("original_cookie_id").alias("cookies_before"),
        F.count_distinct("cookie_id").alias("cookies_after"),
        F.count_if(~F.col("cookie_id").eqNullSafe(F.col("original_cookie_id")))
        .alias("rows_relabelled"))
    heavy_in_account = (stitched_with_original
                        .select("account_id", F.col("original_cookie_id").alias("cookie_id"))
                        .distinct()
                        .join(heavy.select("cookie_id"), "cookie_id", "left_semi")
                        .groupBy("account_id")
                        .agg(F.count_distinct("cookie_id").alias("heavy_cookies")))
    return (per_account.join(heavy_in_account, "account_id", "left")
            .select("account_id", "rows", "cookies_before", "cookies_after", "rows_relabelled",
                    F.coalesce("heavy_cookies", F.lit(0)).alias("heavy_cookies")))


def top_merged_labels(stitched_with_original: DataFrame, k: int = 10) -> DataFrame:
    """Per account, the ``k`` labels that absorbed most distinct original cookies (≥ 2)."""
    counts = (stitched_with_original.where(F.col("original_cookie_id").isNotNull())
              .groupBy("account_id", F.col("cookie_id").alias("label"))
              .agg(F.count_distinct("original_cookie_id").alias("cookies"))
              .where(F.col("cookies") >= 2))
    ranked = top_k_per_group(counts, ["account_id"], [F.desc("cookies"), F.asc("label")], k)
    return ranked.select("account_id", "label", "cookies", F.col("rank").cast("int"))


def daily_stitched_visitors(stitched_with_original: DataFrame) -> DataFrame:
    """Daily impressions and distinct cookies per account, before and after stitching."""
    return (stitched_with_original
            .groupBy("account_id", F.to_date("impression_date_time").alias("day"))
            .agg(F.count("*").alias("impressions"),
                 F.count_distinct("original_cookie_id").alias("cookies_raw"),
                 F.count_distinct("cookie_id").alias("cookies_stitched")))
