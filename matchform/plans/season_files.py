"""Jobs that start from files: downloaded season files, ratings CSVs and the weekly fixtures."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchform.operators import betting, cleaning, linkage, model
from matchform.operators import features as feat
from matchform.operators import training as tr
from matchform.operators.joins import lookup_join
from matchform.plans.betting import BET_COLUMNS, score_fixture_rows, write_bets
from matchform.plans.inputs import latest_results, usable_ratings
from matchform.plans.ingest import parse_downloads
from matchform.session import saved, work_folder
from matchform.sources import csv_files, store, tables

STORED_COLUMNS = ("match_id", "Season", "HomeTeam", "AwayTeam", "match_date", *feat.FEATURES)
RESULT_COLUMNS = ("match_id", *feat.FEATURE_INPUT_COLUMNS)


def downloaded_matches(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """One row for each match of the downloaded files, with its lasting id, as stored by this run.

    Lines that cannot be a match, those without a date or a team included, are
    written to a quarantine table with the reason.
    """
    good = parse_downloads(spark, folder, quarantine_path, linkage.line_faults)
    sides = ("Season", "HomeTeam", "AwayTeam")
    landed = [table(spark, folder).select("match_id", *sides) for table in (tables.match_results, tables.fixture_odds)]
    path = work_folder(spark, "team_names")
    linkage.canonical_names(good, *landed).write.parquet(path)
    names = spark.read.parquet(path)
    bound = names.count()
    lines = saved(linkage.latest_lines(linkage.with_match_key(good, names, bound)), "download_lines")
    # Only the ids of downloaded matches are asked for.
    known = linkage.with_match_key(landed[0].union(landed[1]), names, bound)
    known = lookup_join(known, lines.select(*linkage.MATCH_KEY), linkage.MATCH_KEY, lines.count(), "left_semi")
    matches = linkage.with_lasting_ids(lines, known)
    path = work_folder(spark, "downloaded_matches")
    matches.drop("_home", "_away", "reason").write.parquet(path)
    return spark.read.parquet(path)


def download_features(matches: DataFrame, ratings: DataFrame, ratings_bound: int | None) -> DataFrame:
    """The ten features of downloaded matches, with each other as their only history.

    Matches of one day follow each other as in the files, by file name and line.
    """
    # One row for each file.
    files = matches.select("file_name").distinct()
    files = files.withColumn("_file", F.row_number().over(Window.orderBy("file_name")))
    placed = lookup_join(matches, files, ["file_name"], files.count())
    position = F.shiftleft(F.col("_file").cast("bigint"), 32) + F.col("line_no")
    placed = placed.withColumns({"_id": F.col("match_id"), "match_id": position})
    frame = feat.feature_frame(placed, ratings, ratings_bound, True, feat.HotSeries.of(matches))
    frame = frame.withColumn("match_id", F.col("_id"))
    return feat.finish_features(frame, True, keep=STORED_COLUMNS[:5])


def season_file_features(
    spark: SparkSession, folder: str, ratings_files: Mapping[str | None, str], table_path: str | None = None
) -> DataFrame:
    """Features of the downloaded season files, with ratings from one CSV for each season, stored by season.

    ``ratings_files`` gives each season's path.  A ratings file that lacks a
    required column is an error that names the column.  Seasons that are stored
    again replace their former rows; others stay.
    """
    raw = csv_files.ratings_files(spark, ratings_files)
    ratings = cleaning.clean_team_ratings(raw)
    features = download_features(downloaded_matches(spark, folder), ratings, raw.count())
    path = table_path or work_folder(spark, "season_file_features")
    writer = features.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("Season").parquet(path)
    return spark.read.schema(features.schema).parquet(path).select(*STORED_COLUMNS)


def merged_results(spark: SparkSession, folder: str) -> DataFrame:
    """The current results, where the downloaded files replace the matches they hold."""
    downloaded = downloaded_matches(spark, folder).select(*RESULT_COLUMNS)
    landed = latest_results(spark, folder, feat.FEATURE_INPUT_COLUMNS).select(*RESULT_COLUMNS)
    return landed.join(downloaded.select("match_id"), "match_id", "left_anti").unionByName(downloaded)


def weekly_betting_run(
    spark: SparkSession, folder: str, results_root: str | None = None, model_path: str | None = None, bets_path: str | None = None
) -> DataFrame:
    """Merge the downloaded results, refit the pre-match model, and write the value bets on unplayed fixtures.

    The merged results are published as a new version of the table at
    ``results_root``, the model is saved at ``model_path``, and the bets are
    written as CSV to ``bets_path``.
    """
    results = spark.read.parquet(store.publish(merged_results(spark, folder), results_root or work_folder(spark, "merged_results")))
    ratings, bound = usable_ratings(spark, folder)
    hot = feat.HotSeries.of(results)
    # Cached rows would take the memory that sorts and the fit need.
    rows = saved(tr.labelled_features(feat.feature_frame(results, ratings, bound, False, hot)), "labelled_rows")
    fitted = model.fit_outcome_model(rows, frame_mode=model.FRAME_MODE_PREMATCH)
    model.save_model(fitted, model_path or work_folder(spark, "prematch_model"))
    fixtures = betting.unplayed_fixtures(cleaning.latest_fixture_odds(tables.fixture_odds(spark, folder)), results)
    frame = betting.finish_fixture_features(betting.fixture_features(fixtures, results, ratings, bound, hot), BET_COLUMNS[1:3] + ("B365H",))
    bets = betting.value_bets(score_fixture_rows(fitted, frame)).select(*BET_COLUMNS)
    return write_bets(bets, bets_path or work_folder(spark, "value_bets"))


def matchday_file_bets(spark: SparkSession, fixtures_path: str, model_path: str, bets_path: str) -> DataFrame:
    """Score the weekly fixtures file as it stands with a saved model, and write its value bets as CSV.

    Bets keep all columns of the file, unchanged; a missing feature counts as 0.
    """
    fixtures = csv_files.matchday_file(spark, fixtures_path)
    row = F.struct(*[F.col(f"`{c}`") for c in fixtures.columns]).alias("row")
    rows = fixtures.select(row, "B365H", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in feat.FEATURES])
    scored = score_fixture_rows(model.load_model(model_path), rows, keep=("row", "B365H"))
    return write_bets(betting.value_bets(scored).select("row.*", "Prob_H", "EV"), bets_path)
