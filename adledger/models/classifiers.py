"""Spark ML models: refund risk, conversion propensity and bot or shared-device cookies.

Each model builds one feature row per entity with DataFrame aggregates, splits it by time
(or by a stable hash of the key), fits a logistic regression in a Spark ML pipeline and
scores every row. Training and scoring are distributed; only model coefficients live on
the driver. ``holdout_metrics`` reports accuracy and area under the ROC curve on the rows
held out from training.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adledger.operators.marketing import latest_order_versions
from adledger.session import cut_lineage, work_dir

HOLDOUT = "holdout"
TRAIN = "train"


def _hash_split(key, holdout_percent: int = 20):
    bucket = F.pmod(F.xxhash64(key), F.lit(100))
    return F.when(bucket < holdout_percent, F.lit(HOLDOUT)).otherwise(F.lit(TRAIN))


def _fitted(stages: list, training: DataFrame) -> PipelineModel:
    """The pipeline fitted on ``training``, as read back from the shared checkpoint folder.

    A model fresh from fitting keeps a summary of its training, and with it the session. Tasks cannot
    be sent such a model once anything in the session has observed metrics; a stored one has no summary.
    """
    path = work_dir(training.sparkSession, "models")
    Pipeline(stages=stages).fit(training).save(path)
    return PipelineModel.load(path)


def _fit_and_score(rows: DataFrame, categorical: list[str], numeric: list[str],
                   label: str, weight: str | None = None, stage=cut_lineage) -> DataFrame:
    """Fit the pipeline on the training rows and score every row.

    The feature rows are materialised once with ``stage``: fitting the indexers, the
    encoder and the regression, and scoring, all read them again.
    """
    rows = stage(rows)
    stages = []
    encoded = []
    for name in categorical:
        stages.append(StringIndexer(inputCol=name, outputCol=f"{name}_ix", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{name}_ix", outputCol=f"{name}_vec",
                                    handleInvalid="keep"))
        encoded.append(f"{name}_vec")
    stages.append(VectorAssembler(inputCols=encoded + numeric, outputCol="features",
                                  handleInvalid="keep"))
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=0.01,
                            standardization=True)
    if weight:
        lr = lr.setWeightCol(weight)
    stages.append(lr)
    training = rows.where(F.col("split") == TRAIN)
    if training.isEmpty():
        raise ValueError("no rows to train on outside the holdout")
    scored = _fitted(stages, training).transform(rows)
    return scored.withColumn("probability", vector_to_array("probability")[1])


def holdout_metrics(scored: DataFrame, label: str, probability: str) -> dict:
    """Accuracy at 0.5 and area under the ROC curve on held-out rows."""
    held = scored.where(F.col("split") == HOLDOUT).select(
        F.col(label).cast("double").alias("label"), F.col(probability).alias("p"))
    stats = held.agg(F.count("*").alias("n"),
                     F.avg(((F.col("p") >= 0.5).cast("double") == F.col("label")).cast("double"))
                     .alias("accuracy")).first()
    with_raw = held.withColumn("raw", F.col("p"))
    auc = None
    if stats["n"] and held.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label",
                                            metricName="areaUnderROC").evaluate(with_raw)
    return {"rows": stats["n"], "accuracy": stats["accuracy"], "auc": auc}


# ---------------------------------------------------------------- refund risk

def refund_features(orders: DataFrame) -> DataFrame:
    """One row per order (its latest version) with country, value, timing and the label."""
    latest = latest_order_versions(orders)
    value = F.coalesce(F.col("revenue_eur").cast("double"), F.lit(0.0))
    return latest.select(
        "order_id", F.col("order_site_country").alias("country"), "order_date", "revenue_eur",
        F.coalesce(F.col("order_site_country"), F.lit("(none)")).alias("country_key"),
        value.alias("value"), F.log1p(F.greatest(value, F.lit(0.0))).alias("log_value"),
        F.hour("order_date").cast("double").alias("hour"),
        F.dayofweek("order_date").cast("double").alias("weekday"),
        F.month("order_date").cast("double").alias("month"),
        F.col("refund_date").isNotNull().cast("double").alias("refunded"),
        _hash_split(F.col("order_id")).alias("split"))


def refund_risk_model(orders: DataFrame) -> DataFrame:
    """Refund probability of every order, learnt from country, value and timing."""
    scored = _fit_and_score(refund_features(orders), ["country_key"],
                            ["value", "log_value", "hour", "weekday", "month"], "refunded")
    return scored.select("order_id", "country", "order_date", "revenue_eur",
                         F.col("refunded").cast("boolean").alias("refunded"),
                         F.col("probability").alias("refund_probability"), "split")


# ---------------------------------------------------------------- conversion propensity

def session_features(traffic: DataFrame) -> DataFrame:
    """One row per (channel, session) with activity measures and whether it converted.

    The measures leave purchase hits out: they are there only in sessions that converted.
    """
    browsing = F.col("transaction_id").isNull()
    sessions = (traffic.where(F.col("session_id").isNotNull())
                .groupBy("channel_id", "session_id")
                .agg(F.count("*").alias("hits"),
                     F.greatest(F.count_if(browsing), F.lit(1)).alias("views"),
                     F.greatest(F.count_distinct(F.when(browsing, F.col("user_pseudo_id"))),
                                F.lit(1)).alias("users"),
                     F.min("event_time").alias("first_hit"),
                     F.max(F.when(browsing, F.col("event_time"))).alias("last_hit"),
                     F.max(F.col("transaction_id").isNotNull()).alias("converted")))
    seconds = (F.unix_timestamp(F.col("last_hit").cast("timestamp"))
               - F.unix_timestamp(F.col("first_hit").cast("timestamp")))
    return sessions.select(
        "channel_id", "session_id", "hits", "first_hit",
        F.coalesce(F.col("channel_id").cast("string"), F.lit("(none)")).alias("channel_key"),
        F.log1p(F.col("views").cast("double")).alias("log_hits"),
        F.col("users").cast("double").alias("users_d"),
        F.log1p(F.greatest(F.coalesce(seconds, F.lit(0)), F.lit(0)).cast("double")).alias("log_seconds"),
        F.hour("first_hit").cast("double").alias("hour"),
        F.dayofweek("first_hit").cast("double").alias("weekday"),
        F.col("converted").cast("double").alias("converted_d"),
        _hash_split(F.col("session_id")).alias("split"))


def conversion_propensity_model(traffic: DataFrame) -> DataFrame:
    """Conversion probability of every session, learnt from its channel and activity."""
    scored = _fit_and_score(session_features(traffic), ["channel_key"],
                            ["log_hits", "users_d", "log_seconds", "hour", "weekday"],
                            "converted_d")
    return scored.select("channel_id", "session_id", "hits", "first_hit",
                         F.col("converted_d").cast("boolean").alias("converted"),
                         F.col("probability").alias("conversion_probability"), "split")


# ---------------------------------------------------------------- bot and shared cookies

def cookie_features(impressions: DataFrame, limit: int = 150) -> DataFrame:
    """One row per cookie over all accounts; the label is the fixed activity limit.

    Features leave out the distinct-time count that defines the label, so the model learns
    what else marks such cookies (spread over accounts, addresses, agents and days, repeat
    firing) and can flag cookies below the limit that look the same. Only the label needs
    an exact distinct count; the spread features use HyperLogLog sketches, which keeps the
    aggregate from expanding every row once per distinct column.
    """
    per_cookie = (impressions.where(F.col("cookie_id").isNotNull())
                  .groupBy("cookie_id")
                  .agg(F.count("*").alias("rows"),
                       F.count_distinct("impression_date_time").alias("impcnt"),
                       F.approx_count_distinct("account_id").alias("accounts"),
                       F.approx_count_distinct("client_ip_address").alias("addresses"),
                       F.approx_count_distinct("browser_agent_string").alias("agents"),
                       F.approx_count_distinct("browser_language").alias("languages"),
                       F.approx_count_distinct(F.to_date("impression_date_time")).alias("days"),
                       F.avg(F.col("custom_5").isNull().cast("double")).alias("no_category")))
    heavy = (F.col("impcnt") > limit).cast("double")
    return per_cookie.select(
        "cookie_id", "rows", "impcnt",
        F.log1p(F.col("accounts").cast("double")).alias("log_accounts"),
        F.log1p(F.col("addresses").cast("double")).alias("log_addresses"),
        F.log1p(F.col("agents").cast("double")).alias("log_agents"),
        F.col("languages").cast("double").alias("languages_d"),
        F.log1p(F.col("days").cast("double")).alias("log_days"),
        F.coalesce("no_category", F.lit(0.0)).alias("no_category"),
        heavy.alias("heavy"),
        _hash_split(F.col("cookie_id")).alias("split"))


def over_limit_classifier(impressions: DataFrame, limit: int = 150) -> DataFrame:
    """Probability that each cookie looks like those over the activity limit, without reviewed labels.

    Rare positives are up-weighted by the inverse of their share, computed as one scalar.
    """
    rows = cookie_features(impressions, limit)
    share = rows.agg(F.avg("heavy").alias("s")).first()["s"] or 0.0
    weight = 0.5 / share if 0 < share < 1 else 1.0
    weighted = rows.withColumn(
        "w", F.when(F.col("heavy") == 1.0, F.lit(weight)).otherwise(F.lit(1.0)))
    scored = _fit_and_score(weighted, [], ["log_accounts", "log_addresses", "log_agents",
                                           "languages_d", "log_days", "no_category"],
                            "heavy", weight="w")
    return scored.select("cookie_id", "rows", "impcnt",
                         F.col("heavy").cast("boolean").alias("over_limit"),
                         F.col("probability").alias("bot_probability"),
                         (F.col("probability") >= 0.5).alias("predicted_bot"), "split")


# ---------------------------------------------------------------- reviewed cookies

REVIEWED_FEATURES = ["log_times", "log_accounts", "log_addresses", "log_clicks", "times_a_day",
                     "night", "repeats", "close", "log_gap", "gap_spread"]


def cookie_habits(impressions: DataFrame) -> DataFrame:
    """``cookie_id, rows, impcnt`` and how the cookie behaves: where it shows up, when, how regularly.

    Regularity is read from the gaps between its times within a day, so the history of a very active
    cookie is sorted day by day and never in one piece.
    """
    rows = impressions.where(F.col("cookie_id").isNotNull())
    time = F.col("impression_date_time")
    spread = rows.groupBy("cookie_id").agg(
        F.count("*").alias("rows"),
        F.approx_count_distinct("account_id").alias("accounts"),
        F.approx_count_distinct("client_ip_address").alias("addresses"),
        F.approx_count_distinct(F.regexp_extract("custom_9", "(?i)gclid=([^&#]+)", 1)).alias("clicks"))
    day = Window.partitionBy("cookie_id", "day").orderBy("at")
    seconds = F.unix_seconds(F.col("at").cast("timestamp"))
    gap = F.log1p((seconds - F.lag(seconds).over(day)).cast("double"))
    gaps = (rows.where(time.isNotNull()).select("cookie_id", time.alias("at")).distinct()
            .withColumn("day", F.to_date("at")).withColumn("gap", gap)
            .groupBy("cookie_id").agg(
                F.count("*").alias("impcnt"), F.count_distinct("day").alias("days"),
                F.avg((F.hour("at") < 6).cast("double")).alias("night"),
                F.avg(F.col("gap").isNotNull().cast("double")).alias("close"),
                F.avg("gap").alias("log_gap"), F.stddev("gap").alias("gap_spread")))
    zero = F.lit(0.0)
    times = F.coalesce("impcnt", F.lit(0))
    return spread.join(gaps, "cookie_id", "left").select(
        "cookie_id", "rows", times.alias("impcnt"), F.log1p(times.cast("double")).alias("log_times"),
        *[F.log1p(F.col(c).cast("double")).alias(f"log_{c}") for c in ("accounts", "addresses", "clicks")],
        F.coalesce(times / F.col("days"), zero).alias("times_a_day"), F.coalesce("night", zero).alias("night"),
        (1 - times / F.col("rows")).alias("repeats"), F.coalesce("close", zero).alias("close"),
        # No two times on one day, or only one gap: neither regular nor irregular.
        F.coalesce("log_gap", F.lit(12.0)).alias("log_gap"),
        F.coalesce("gap_spread", F.lit(1.0)).alias("gap_spread"))


def reviewed_cookies(labelled: DataFrame) -> DataFrame:
    """``cookie_id, automated``: 1 for bots and shared devices, 0 for people.

    Cookies that reviewers never judged, or judged differently, are left out.
    """
    return (labelled.where(F.col("cookie_id").isNotNull() & F.col("label").isNotNull())
            .groupBy("cookie_id").agg(F.min("label").alias("label"), F.max("label").alias("other"))
            .where("label = other")
            .select("cookie_id", (F.col("label") != "person").cast("double").alias("automated")))


def bot_cookie_classifier(impressions: DataFrame, labelled: DataFrame, limit: int = 150
                          ) -> tuple[DataFrame, DataFrame]:
    """Scores of all cookies in ``impressions``, and those of reviewed cookies with their ``split``.

    A random forest learns from the reviewed cookies outside the holdout, which reaches bots and
    shared devices far below the activity limit. Both results have ``over_limit``, what the fixed
    limit says, beside ``predicted_bot``.
    """
    reviewed = cut_lineage(cookie_habits(labelled).join(reviewed_cookies(labelled), "cookie_id")
                           .withColumn("split", _hash_split(F.col("cookie_id"), 30)))
    training = reviewed.where(F.col("split") == TRAIN)
    if training.select("automated").distinct().count() < 2:
        raise ValueError("the reviewed cookies outside the holdout are all of one kind")
    forest = RandomForestClassifier(featuresCol="features", labelCol="automated", numTrees=60,
                                    maxDepth=6, seed=7)
    model = _fitted([VectorAssembler(inputCols=REVIEWED_FEATURES, outputCol="features"), forest], training)

    def scored(cookies: DataFrame, *more: str) -> DataFrame:
        probability = vector_to_array("probability")[1]
        return model.transform(cookies).select(
            "cookie_id", "rows", "impcnt", (F.col("impcnt") > limit).alias("over_limit"),
            probability.alias("bot_probability"), (probability >= 0.5).alias("predicted_bot"), *more)

    return scored(cookie_habits(impressions)), scored(reviewed, "automated", "split")


def precision_and_recall(scored: DataFrame, label: str, predicted: str) -> tuple[float, float]:
    """How many held-out rows marked by ``predicted`` are right, and how many right ones it marks."""
    hit, marked, right = scored.where(F.col("split") == HOLDOUT).agg(
        F.count_if(F.col(predicted) & (F.col(label) == 1)), F.count_if(F.col(predicted)),
        F.count_if(F.col(label) == 1)).first()
    return hit / max(marked, 1), hit / max(right, 1)
