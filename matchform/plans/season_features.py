"""Stored season features: one Parquet table partitioned by Season.

Each catalogued season is built with its own ratings and its own form
windows (form restarts each season because Season leads every window
partition).  Seasons outside the catalog are not built.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.operators import features as feat
from matchform.operators.cleaning import latest_match_results
from matchform.plans.inputs import FeatureInputs, feature_inputs
from matchform.session import work_folder
from matchform.sources import tables

STORED_COLUMNS = ("match_id", "Season", *feat.FEATURES)


def catalog_seasons(spark: SparkSession, folder: str) -> list[str]:
    """Season names of the catalog (one row per season; it does not grow with the data)."""
    return sorted(r["Season"] for r in tables.season_catalog(spark, folder).select("Season").collect())


def season_features(spark: SparkSession, folder: str, seasons: list[str]) -> DataFrame:
    """The ten features of every match of ``seasons``.

    A match's season is that of its current version, so the filter applies
    after that has been picked; from there on only these seasons are shuffled.
    """
    f = feature_inputs(spark, folder)
    return _features_of(f, f.latest, seasons)


def _features_of(f: FeatureInputs, latest: DataFrame, seasons: list[str]) -> DataFrame:
    chosen = F.col("Season").isin(*seasons)
    return feat.match_features(latest.filter(chosen), f.ratings.filter(chosen), f.ratings_bound, True, f.hot)


def current_by_season(latest: DataFrame) -> DataFrame:
    """Store current versions in one folder for each season, so that a job on one season reads no other."""
    path = work_folder(latest.sparkSession, "current_results")
    latest.repartition("Season", F.pmod("match_id", F.lit(16))).write.partitionBy("Season").parquet(path)
    return latest.sparkSession.read.schema(latest.schema).parquet(path)


def write_season_features(features: DataFrame, table_path: str) -> None:
    """Write features partitioned by Season, replacing only the seasons present in ``features``."""
    (
        features.select(*STORED_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("Season")
        .parquet(table_path)
    )


def read_season_features(spark: SparkSession, table_path: str, seasons: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path)
    if seasons is not None:
        df = df.filter(F.col("Season").isin(*seasons))
    return df.select(*STORED_COLUMNS)


def build_season_features(
    spark: SparkSession, folder: str, table_path: str | None = None, seasons: list[str] | None = None
) -> DataFrame:
    """Build and store the features of the catalogued seasons (or of ``seasons`` among them).

    Returns the stored rows of the seasons built, read back from the table.
    """
    wanted = catalog_seasons(spark, folder)
    if seasons is not None:
        wanted = [s for s in wanted if s in set(seasons)]
    path = table_path or work_folder(spark, "season_features")
    write_season_features(season_features(spark, folder, wanted), path)
    return read_season_features(spark, path, wanted)


# The stored seasons equal the match features of the catalogued seasons.
SEASON_FEATURES_SQL = f"""SELECT * FROM ({feat.MATCH_FEATURES_SQL.replace(chr(10), chr(10) + "  ")}) AS f
WHERE Season IN (SELECT Season FROM season_catalog)"""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def _touch(spark: SparkSession, path: str) -> None:
    fs, p, _ = _fs(spark, path)
    fs.create(p, True).close()


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s, jvm = _fs(spark, src)
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(dst).getParent())
    if not fs.rename(s, jvm.org.apache.hadoop.fs.Path(dst)):
        raise RuntimeError(f"could not move {src} to {dst}")


# Readers of Parquet pass over names that begin with an underscore.
COMPLETE = "_complete"


def restart_season_features(
    spark: SparkSession, folder: str, table_path: str | None = None, stop_after: int | None = None
) -> DataFrame:
    """Build the catalogued seasons one at a time, resuming where an earlier run stopped.

    Current versions are picked once and stored by season; each season then
    reads only its own.  Each season is written to its own staging folder, marked complete there
    and then moved into place as ``Season=<name>`` with one rename, so marker
    and rows arrive together.  A restarted run skips marked seasons.  A season
    folder without the marker is set aside under ``_replaced`` and built
    again.  ``stop_after`` ends the run after that many seasons were built
    (used to exercise restarts).
    """
    path = table_path or work_folder(spark, "season_features")
    built, inputs, latest = 0, None, None
    for season in catalog_seasons(spark, folder):
        target = f"{path}/Season={season}"
        if _exists(spark, f"{target}/{COMPLETE}"):
            continue
        if stop_after is not None and built >= stop_after:
            break
        run = f"{season}-{uuid.uuid4().hex}"
        staging = f"{path}/_staging/{run}"
        if inputs is None:
            inputs = feature_inputs(spark, folder)
            latest = current_by_season(inputs.latest)
        _features_of(inputs, latest, [season]).select("match_id", *feat.FEATURES).write.parquet(staging)
        _touch(spark, f"{staging}/{COMPLETE}")
        if _exists(spark, target):
            _rename(spark, target, f"{path}/_replaced/{run}")
        _rename(spark, staging, target)
        built += 1
    return read_finished_seasons(spark, path)


def read_finished_seasons(spark: SparkSession, table_path: str) -> DataFrame:
    """The seasons of a resumable build that are complete."""
    fs, p, _ = _fs(spark, table_path)
    folders = [s.getPath().getName() for s in fs.listStatus(p)]
    finished = [f for f in folders if f.startswith("Season=") and _exists(spark, f"{table_path}/{f}/{COMPLETE}")]
    df = spark.read.option("basePath", table_path).parquet(*[f"{table_path}/{f}" for f in finished])
    return df.select(*STORED_COLUMNS)


def feature_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The matches whose stored features differ from the new ones: match_id, change, Season and the new features."""
    before = old.select("match_id", F.struct("Season", *feat.FEATURES).alias("_old"))
    after = new.select("match_id", F.struct("Season", *feat.FEATURES).alias("_new"))
    moved = F.col("_old.Season") != F.col("_new.Season")
    for c in feat.FEATURES:
        moved = moved | (F.abs(F.col(f"_old.{c}") - F.col(f"_new.{c}")) > 1e-9)
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").when(moved, "changed")
    found = before.join(after, "match_id", "full").withColumn("change", change).where("change is not null")
    season = F.coalesce("_new.Season", "_old.Season").alias("Season")
    return found.select("match_id", "change", season, *[F.col(f"_new.{c}").alias(c) for c in feat.FEATURES], F.col("_old.Season").alias("_left"))


def update_stored_features(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Bring stored features up to date with the last day of landings; returns the matches that changed.

    Only seasons that a landed match belongs or belonged to are computed and
    compared, and only those with a change are written again.  Without
    ``table_path``, the features as they stood before that day are stored first.
    """
    results = tables.match_results(spark, folder)
    day = F.to_date("loaded_at")
    last = results.agg(F.max(day)).first()[0]
    inputs = feature_inputs(spark, folder)
    narrow = results.select("match_id", "loaded_at", *feat.FEATURE_INPUT_COLUMNS)
    path = table_path
    if path is None:
        path = work_folder(spark, "season_features")
        earlier = latest_match_results(narrow.where(day < F.lit(last)))
        write_season_features(feat.match_features(earlier, inputs.ratings, inputs.ratings_bound, True, inputs.hot), path)
    landed = results.where(day == F.lit(last)).select("match_id").distinct()
    seasons = [r.Season for r in results.join(landed, "match_id", "left_semi").select("Season").distinct().collect()]

    schema = feat.match_features(inputs.latest, inputs.ratings, inputs.ratings_bound, True, inputs.hot).schema
    stored = spark.read.schema(schema).parquet(path).where(F.col("Season").isin(*seasons))
    run = work_folder(spark, "feature_changes")
    feature_changes(stored, _features_of(inputs, inputs.latest, seasons)).write.parquet(f"{run}/changes")
    changes = spark.read.parquet(f"{run}/changes")

    touched = sorted({s for r in changes.select("Season", "_left").distinct().collect() for s in r if s is not None})
    kept = stored.where(F.col("Season").isin(*touched)).join(changes.select("match_id"), "match_id", "left_anti")
    new = changes.where("change <> 'removed'")
    kept.select(*STORED_COLUMNS).unionByName(new.select(*STORED_COLUMNS)).write.parquet(f"{run}/seasons")
    updated = spark.read.parquet(f"{run}/seasons")
    write_season_features(updated, path)
    left = {r.Season for r in updated.select("Season").distinct().collect()}
    for season in touched:
        if season not in left:
            # All matches of the season are gone.
            updated.limit(0).drop("Season").write.mode("overwrite").parquet(f"{path}/Season={season}")
    return changes.drop("_left")
