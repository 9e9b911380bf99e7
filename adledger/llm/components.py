"""Connected documents, from links between pairs of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.llm.storage import staged


def components(links: DataFrame) -> DataFrame:
    """``doc_id, class_id`` of linked documents: the smallest identifier each one reaches.

    ``links`` has ``doc_id, centre``. Large-star and small-star steps alternate, so the rounds grow
    with the logarithm of a chain. Documents without a link to another one are not returned.
    """
    edges = staged(links.select(F.greatest("doc_id", "centre").alias("hi"),
                                F.least("doc_id", "centre").alias("lo"))
                   .where("hi <> lo").distinct(), "edges")
    while True:
        both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.least(F.min("lo"), F.col("hi")).alias("root"))
        large = (both.join(least, "hi").where("lo > hi")
                 .select(F.col("lo").alias("hi"), F.col("root").alias("lo")))
        root = large.groupBy("hi").agg(F.min("lo").alias("root"))
        small = (large.join(root, "hi").where("lo <> root")
                 .select(F.col("lo").alias("hi"), F.col("root").alias("lo")))
        after = staged(root.select("hi", F.col("root").alias("lo")).unionByName(small)
                       .where("hi <> lo").distinct(), "edges")
        state = F.struct(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo")))
        if after.agg(state).first() == edges.agg(state).first():
            return after.groupBy(F.col("hi").alias("doc_id")).agg(F.min("lo").alias("class_id"))
        edges = after
