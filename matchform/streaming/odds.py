"""Streaming jobs over weekly odds snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions import expressions as X
from matchform.session import work_folder
from matchform.streaming.common import batch_folder_writer, latest_by_batch, run_available, table_stream

SNAPSHOT_COLUMNS = ("Div", "Season", "Date", "Time", "HomeTeam", "AwayTeam", "B365H", "B365D", "B365A", "AvgH", "AvgD", "AvgA")


def latest_snapshot_stream(snapshots: DataFrame) -> DataFrame:
    """Stateful streaming aggregate per fixture: its newest snapshot and its distinct capture times.

    A snapshot that arrives after a newer one does not replace it, and
    repeats change nothing.  The set of capture times per fixture holds one
    entry per weekly snapshot, bounded by the weeks of a season.
    """
    return snapshots.groupBy("match_id").agg(
        F.max(F.struct("captured_at", *SNAPSHOT_COLUMNS)).alias("_v"),
        F.collect_set("captured_at").alias("_times"),
    )


def stream_latest_fixture_odds(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Keep the latest odds snapshot of every fixture as snapshots arrive; returns the final table."""
    root = root or work_folder(spark, "stream_fixture_odds")
    updates = latest_snapshot_stream(table_stream(spark, folder, "fixture_odds"))
    writer = updates.writeStream.outputMode("update").foreachBatch(batch_folder_writer(f"{root}/changes"))
    run_available(writer, f"{root}/_checkpoint")
    final = latest_by_batch(spark, f"{root}/changes", "match_id")
    return final.select(
        "match_id",
        F.col("_v.captured_at").alias("captured_at"),
        F.col("_v.Div").alias("Div"),
        F.col("_v.Season").alias("Season"),
        X.day_first_date(F.col("_v.Date")).alias("match_date"),
        *[F.col(f"_v.{c}").alias(c) for c in SNAPSHOT_COLUMNS[3:]],
        F.size("_times").cast("bigint").alias("snapshots"),
    )
