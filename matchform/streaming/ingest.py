"""Incremental ingest of downloaded season files and continuous value bets."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.operators import betting, cleaning, merge, model
from matchform.operators.features import HotSeries
from matchform.plans.betting import BET_COLUMNS, score_fixture_rows
from matchform.plans.inputs import latest_results, usable_ratings
from matchform.plans.training import train_prematch_model
from matchform.session import work_folder
from matchform.sources import downloads, store, tables
from matchform.streaming.common import BATCH, path_exists, run_available, table_stream


def _ingest_step(spark: SparkSession, folder: str, root: str):
    """foreachBatch step: land, quarantine and parse the batch's files, then republish the seasons they belong to."""
    starting_store = latest_results(spark, folder)

    def step(batch: DataFrame, batch_id: int) -> None:
        lines = batch.persist(StorageLevel.MEMORY_AND_DISK)
        files = lines.filter(F.col("line_no") == 1).count()
        downloads.land_raw_files(lines, f"{root}/raw")
        rows = downloads.bound_lines(lines, files).persist(StorageLevel.MEMORY_AND_DISK)
        bad = rows.where("reason is not null").select("file_name", "line_no", "reason", "line")
        bad.write.mode("overwrite").parquet(f"{root}/quarantine/{BATCH}={batch_id}")
        parsed = rows.where("reason is null").select("file_name", "line_no", "fetched_at", "Season", *downloads.MATCH_COLUMNS)
        seasons = [r.Season for r in parsed.select("Season").distinct().collect()]
        parsed.withColumn("part", F.col("Season")).write.mode("overwrite").partitionBy("part").parquet(f"{root}/parsed/{BATCH}={batch_id}")
        lines.groupBy("file_name").agg(F.max("fetched_at").alias("fetched_at")).write.mode("overwrite").parquet(
            f"{root}/files/{BATCH}={batch_id}"
        )
        if not store.current_parts(spark, f"{root}/store"):
            store.publish_parts(merge.upsert_match_results(starting_store, parsed.limit(0)), f"{root}/store", "Season")
        if seasons:
            # The folders below ``parsed`` are named by season, so other seasons are not read.
            schema = parsed.withColumn("part", F.col("Season")).schema
            every_file = spark.read.schema(schema).option("basePath", f"{root}/parsed").parquet(f"{root}/parsed")
            every_file = every_file.where(F.col("part").isin(*seasons)).drop("part", BATCH)
            started = starting_store.where(F.col("Season").isin(*seasons))
            store.publish_parts(merge.upsert_match_results(started, every_file), f"{root}/store", "Season")
        rows.unpersist()
        lines.unpersist()

    return step


def incremental_download_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Ingest downloaded season files as they arrive and merge them into the match store.

    The stream's checkpoint records which files were processed, so each file
    is handled once across restarts; a batch replayed after a failure
    rewrites its own folders.  Every batch lands its files in the raw area,
    writes its failing lines to the quarantine side table, adds its parsed
    rows, and publishes the store anew.  Only the seasons of its files are
    merged and written; readers see one whole version all the same.  A file
    that arrives again with the same content merges to the same table.
    """
    root = root or work_folder(spark, "download_ingest")
    lines = table_stream(spark, folder, "download_lines")
    writer = lines.writeStream.foreachBatch(_ingest_step(spark, folder, root))
    run_available(writer, f"{root}/_checkpoint")
    return store.read_parts(spark, f"{root}/store").select(*merge.MERGED_COLUMNS)


def snapshots_to_price(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, all_fixtures: bool) -> DataFrame:
    """The latest snapshot of each match of the batch, or of all matches seen so far; older ones that come late are left out.

    The snapshots of every batch are kept below ``root``.  Only those up to
    ``batch_id`` are read, so a replayed batch gives the same rows.
    """
    batch.write.mode("overwrite").parquet(f"{root}/{BATCH}={batch_id}")
    seen = spark.read.parquet(root).where(F.col(BATCH) <= batch_id)
    newest = seen.groupBy("match_id").agg(F.max("captured_at").alias("captured_at"))
    chosen = seen if all_fixtures else seen.where(F.col(BATCH) == batch_id)
    return cleaning.latest_fixture_odds(chosen.drop(BATCH).join(newest, ["match_id", "captured_at"], "left_semi"))


def _bets_step(spark: SparkSession, folder: str, root: str):
    """foreachBatch step: refresh the model when new results have landed, then price the fixtures that they or new snapshots concern."""
    ratings, bound = usable_ratings(spark, folder)
    hot = HotSeries.of(tables.match_results(spark, folder))

    def step(batch: DataFrame, batch_id: int) -> None:
        results = tables.match_results(spark, folder)
        mark = results.agg(F.max("loaded_at")).first()[0]
        model_path = f"{root}/models/{mark:%Y%m%dT%H%M%S%f}" if mark else f"{root}/models/none"
        # The marker is written after the model, so a half-saved model is fitted again.
        if path_exists(spark, f"{model_path}-saved"):
            fitted = model.load_model(model_path)
        else:
            fitted = train_prematch_model(spark, folder, model_path)
            spark.range(1).write.mode("overwrite").parquet(f"{model_path}-saved")
        latest = cleaning.latest_match_results(results)
        landed = not batch.where("snapshot is null").isEmpty()
        prices = snapshots_to_price(spark, batch.where("snapshot is not null").select("snapshot.*"), batch_id, f"{root}/prices", landed)
        snapshots = betting.unplayed_fixtures(prices, latest)
        frame = betting.finish_fixture_features(
            betting.fixture_features(snapshots, latest, ratings, bound, hot), extra=(*BET_COLUMNS[1:5], "captured_at")
        )
        scored = score_fixture_rows(fitted, frame, keep=(*BET_COLUMNS[:5], "captured_at"))
        bets = betting.value_bets(scored).withColumn("results_through", F.lit(mark))
        bets.write.mode("overwrite").parquet(f"{root}/bets/{BATCH}={batch_id}")

    return step


def stream_value_bets(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Emit value bets continuously as odds snapshots and results arrive.

    A batch of snapshots prices the fixtures it holds.  New results change the
    form behind every fixture, so they price all that are still unplayed, even
    if no snapshot comes with them.  For each batch the pre-match model is refitted when results
    have landed since the last fit (and reloaded otherwise), and the bets with positive
    expected value are appended to the bets log with the landing time of
    the results the model saw.
    """
    root = root or work_folder(spark, "stream_value_bets")
    odds = table_stream(spark, folder, "fixture_odds")
    snapshots = odds.select(F.struct(*odds.columns).alias("snapshot"))
    # Of results, only their arrival matters here; the step reads the table itself.
    results = table_stream(spark, folder, "match_results").select(F.lit(None).cast(snapshots.schema["snapshot"].dataType).alias("snapshot"))
    writer = snapshots.union(results).writeStream.foreachBatch(_bets_step(spark, folder, root))
    run_available(writer, f"{root}/_checkpoint")
    bets = spark.read.parquet(f"{root}/bets")
    return bets.select(BATCH, *BET_COLUMNS, "captured_at", "results_through")
