"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest.  A new load is
reduced to one row for each text, joined against the index bucket by bucket,
and only digests that the index lacks are appended.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 64


def folded(text: Column) -> Column:
    """The text with A-Z as a-z and nothing else changed; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    # For plain ASCII the built-in lower-casing does the same and is faster.
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def with_digest(docs: DataFrame) -> DataFrame:
    """doc_id and the SHA-256 digest of each row's folded text."""
    return docs.select("doc_id", F.unhex(F.sha2(folded(F.col("text")), 256)).alias("digest"))


class DigestIndex:
    """The digests of all texts taken in so far, with the document that stands for each text."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        """Open the index stored at ``path``, or start one there.  The number of buckets is fixed at the start."""
        self.table = f"digests_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
        self.spark = spark
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT, group_size BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )
        self.buckets = buckets

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame) -> None:
        """Append the texts of ``docs`` that the index does not hold yet.

        The document with the largest doc_id stands for the equal texts of a
        load; a text from an earlier load keeps its document.  Adding the same
        load again changes nothing.
        """
        groups = with_digest(docs).groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        new = groups.join(self.rows().select("digest").hint("merge"), "digest", "left_anti")
        # One writer for each bucket leaves one sorted file for each bucket and load.
        new = new.repartition(self.buckets, "digest")
        new.write.format("parquet").mode("append").bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table)

    def answers(self, docs: DataFrame) -> DataFrame:
        """For each row its digest, the document that stands for its text, that text's rows in its load, and kept.

        Null texts count as empty.  Where equal texts have no doc_id at all,
        keep_id is null and every row is kept.
        """
        kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
        return with_digest(docs).join(self.rows(), "digest").select("doc_id", "digest", "keep_id", "group_size", kept.alias("kept"))
