"""Exact deduplication with streaming state that never expires.

Arriving documents leave a narrow record (digest, identifier, content locator) in a landing
folder. A Structured Streaming aggregation keyed by digest keeps, in a disk-backed RocksDB state
store, the smallest identifier seen with that digest, where its content is, and the number of
rows. There is no watermark, so a copy is recognised however late it arrives. Rows that hit an
existing digest are then compared byte for byte with the text of the row that stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adledger.llm.storage import staged, table
from adledger.session import work_dir
from adledger.streaming.core import UpsertLog, run_until_caught_up, table_stream

LANDING = T.StructType([
    T.StructField("digest", T.StringType()), T.StructField("doc_id", T.LongType()),
    T.StructField("locator", T.StringType())])
STATE = T.StructType([
    T.StructField("digest", T.StringType()), T.StructField("keep_id", T.LongType()),
    T.StructField("locator", T.StringType()), T.StructField("group_size", T.LongType())])
#: State on disk; each partition's database is closed after its commit, so idle ones hold no space.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true"}


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def digest_of(text: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of the text in UTF-8."""
    return F.sha2(text.cast("binary"), 256)


class DigestStore:
    """Landing folder, stream checkpoint and state log of one growing corpus.

    Construct it again with the same folder to go on with the same state.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.log = UpsertLog(f"{folder}/state", ["digest"])

    def ingest(self, records: DataFrame) -> None:
        """Add (digest, doc_id, locator) records and update the state for all of them."""
        records.select(*[F.col(f.name).cast(f.dataType) for f in LANDING.fields]) \
            .write.mode("append").parquet(f"{self.folder}/landing")
        before = {name: self.spark.conf.get(name, None) for name in STATE_CONF}
        arrivals = table_stream(self.spark, f"{self.folder}/landing", LANDING)
        state = (arrivals.groupBy("digest")
                 .agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "locator")).alias("first"),
                      F.count("*").alias("group_size"))
                 .select("digest", F.col("first.doc_id").alias("keep_id"),
                         F.col("first.locator").alias("locator"), "group_size"))
        try:
            for name, value in STATE_CONF.items():
                self.spark.conf.set(name, value)
            run_until_caught_up(state, f"{self.folder}/checkpoint",
                                batch_writer=self.log.write_batch)
        finally:
            for name, value in before.items():
                self.spark.conf.unset(name) if value is None else self.spark.conf.set(name, value)

    def groups(self) -> DataFrame:
        """Per digest: the identifier that stays, its content locator and the rows seen."""
        return self.log.current(self.spark, STATE)


def deduplicate(docs: DataFrame, store: DigestStore | None = None,
                digest=digest_of) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Documents are equal when their normalised texts are; the smallest ``doc_id`` of equal texts
    stays. Null and empty texts form one group. Of rows that repeat a ``doc_id`` as well as the
    text, each counts in ``group_size`` and each is reported. Other columns of ``docs`` are not
    used, whatever their names. An empty table gives no rows.
    """
    spark = docs.sparkSession
    store = store or DigestStore(spark, work_dir(spark, "digests"))
    text = normalised(F.col("text"))
    records = staged(docs.select(digest(text).alias("digest"), "doc_id",
                                 F.input_file_name().alias("locator")), "digest_records")
    store.ingest(records)
    groups = staged(store.groups(), "digest_groups")
    repeated = groups.where("group_size > 1").select("digest", "keep_id")

    members = staged(docs.select("doc_id", text.alias("body"), digest(text).alias("digest"))
                     .join(repeated, "digest"), "digest_members")
    keeper = (members.where("doc_id = keep_id")
              .select("digest", F.col("body").alias("kept_body")).dropDuplicates(["digest"]))
    other = staged(members.where("doc_id <> keep_id").join(keeper, "digest")
                   .where("body <> kept_body").select("digest", "doc_id", "body"), "false_hits")
    return _resolved(records.select("digest", "doc_id"), groups, other)


def _resolved(records: DataFrame, groups: DataFrame, other: DataFrame) -> DataFrame:
    """Group rows by digest, with digest hits whose bytes differ as groups of their own."""
    own = (other.groupBy("digest", "body")
           .agg(F.min("doc_id").alias("own_id"), F.count("*").alias("own_size")))
    apart = (other.join(own, ["digest", "body"])
             .select("digest", "doc_id", "own_id", "own_size").distinct())
    fewer = other.groupBy("digest").agg(F.count("*").alias("left"))
    keep = F.coalesce("own_id", "keep_id")
    size = F.coalesce("own_size", F.col("group_size") - F.coalesce("left", F.lit(0)))
    return (records.join(groups.drop("locator"), "digest")
            .join(fewer, "digest", "left").join(apart, ["digest", "doc_id"], "left")
            .select("doc_id", keep.alias("keep_id"), size.alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def first_copies(docs: DataFrame, digest=digest_of) -> DataFrame:
    """``docs`` with one row of each text, all columns as they are: that of the smallest ``doc_id``.

    Of rows that repeat both text and ``doc_id`` one stays.
    """
    found = deduplicate(docs.select("doc_id", "text"), digest=digest)
    gone = found.where("not kept").select(F.struct("doc_id", "text_sha256").alias("which"))
    rows = docs.select(F.struct("*").alias("row"), F.struct(
        "doc_id", digest(normalised(F.col("text"))).alias("text_sha256")).alias("which"))
    again = Window.partitionBy("which").orderBy(F.lit(0))
    return (rows.join(gone.distinct(), "which", "left_anti")
            .withColumn("turn", F.row_number().over(again)).where("turn = 1").select("row.*"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact-copy groups over the ``documents`` table."""
    return deduplicate(table(spark, folder, "documents"))
