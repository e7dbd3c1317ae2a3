"""Betting jobs: fixture features, scoring with the saved pre-match model, bets and settlement."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions import expressions as X
from matchform.operators import betting, cleaning, joint_fits, model
from matchform.operators import features as feat
from matchform.operators.windows import HOT_SERIES_ROWS
from matchform.plans.inputs import latest_results, usable_ratings
from matchform.plans.training import labelled_rows, published_prematch_model
from matchform.session import work_folder
from matchform.sources import tables

BET_COLUMNS = ("match_id", "HomeTeam", "AwayTeam", "match_date", "B365H", "Prob_H", "EV")


def _fixture_rows(spark: SparkSession, folder: str, played: bool) -> tuple[DataFrame, DataFrame]:
    latest = latest_results(spark, folder, feat.FEATURE_INPUT_COLUMNS)
    odds = cleaning.latest_fixture_odds(tables.fixture_odds(spark, folder))
    pick = betting.played_fixtures if played else betting.unplayed_fixtures
    return pick(odds, latest), latest


def fixture_feature_frame(
    spark: SparkSession, folder: str, played: bool = False, hot_rows: int = HOT_SERIES_ROWS
) -> DataFrame:
    fixtures, latest = _fixture_rows(spark, folder, played)
    ratings, bound = usable_ratings(spark, folder)
    hot = feat.HotSeries.of(tables.match_results(spark, folder), hot_rows)
    frame = betting.fixture_features(fixtures, latest, ratings, bound, hot)
    return betting.finish_fixture_features(frame, extra=("HomeTeam", "AwayTeam", "B365H", "captured_at"))


def prematch_fixture_features(spark: SparkSession, folder: str, hot_rows: int = HOT_SERIES_ROWS) -> DataFrame:
    """The ten pre-match features of every unplayed fixture."""
    return fixture_feature_frame(spark, folder, hot_rows=hot_rows).select("match_id", "Season", "match_date", *feat.FEATURES)


def _prematch_model(spark: SparkSession, folder: str, model_path: str | None) -> PipelineModel:
    return model.load_model(model_path or published_prematch_model(spark, folder))


def score_fixture_rows(fitted: PipelineModel, rows: DataFrame, keep=BET_COLUMNS[:5]) -> DataFrame:
    if model.scaler_of(fitted).getOrDefault("frameMode") != model.FRAME_MODE_PREMATCH:
        raise ValueError("fixtures must be scored with a model trained on pre-match features")
    scored = model.score(fitted, rows, keep=tuple(keep))
    return betting.priced(scored.withColumnRenamed("prob_home", "Prob_H")).select(*keep, "Prob_H", "EV")


def score_fixtures(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Home-win probability and expected value of a unit home bet for every unplayed fixture."""
    fitted = _prematch_model(spark, folder, model_path)
    return score_fixture_rows(fitted, fixture_feature_frame(spark, folder))


def write_bets(bets: DataFrame, path: str) -> DataFrame:
    """Write bets as CSV with a header, no index column and text exactly as it is (no trimming)."""
    writer = bets.write.mode("overwrite").option("header", True).option("escape", '"')
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    return bets


def weekly_value_bets(spark: SparkSession, folder: str, model_path: str, bets_path: str) -> DataFrame:
    """The weekly betting job: load the saved pre-match model, score fixtures, write positive-EV bets."""
    fitted = model.load_model(model_path)
    return write_bets(betting.value_bets(score_fixture_rows(fitted, fixture_feature_frame(spark, folder))), bets_path)


def value_bets(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly betting job with the model that is published for the folder's tables."""
    return weekly_value_bets(spark, folder, published_prematch_model(spark, folder), work_folder(spark, "value_bets"))


def backtest_value_bets(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the value-bet rule on the held-out season's played matches, per division."""
    rows = labelled_rows(spark, folder, include_current=False, extra=("Div", "B365H", "FTR"))
    fitted = model.fit_outcome_model(rows, frame_mode=model.FRAME_MODE_PREMATCH)
    test = rows.filter(F.col("split") == "test")
    scored = model.score(fitted, test, keep=("match_id", "Div", "B365H", "FTR"))
    bets = betting.value_bets(betting.priced(scored.withColumnRenamed("prob_home", "Prob_H")))
    settled = bets.withColumn("profit", F.when(F.col("FTR") == "H", F.col("B365H") - 1.0).otherwise(F.lit(-1.0)))
    return betting.backtest_by_division(settled)


def settle_value_bets(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Settle current-season value bets priced from the latest pre-match snapshot of played fixtures."""
    fitted = _prematch_model(spark, folder, model_path)
    rows = fixture_feature_frame(spark, folder, played=True)
    scored = score_fixture_rows(fitted, rows, keep=("match_id", "captured_at", "B365H"))
    bets = betting.value_bets(scored)
    results = latest_results(spark, folder, ("FTR",)).select("match_id", "FTR")
    settled = bets.join(results, "match_id", "left")
    return settled.select(
        "match_id", "captured_at", "B365H", "Prob_H", "EV", "FTR", betting.home_bet_profit().alias("profit")
    )


def weekly_model_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Walk forward through the current season one week at a time.

    For each Monday on which odds snapshots were taken, the pre-match model
    is refitted on every decided match dated before that Monday, and the
    fixtures of the following seven days are scored from the latest snapshot
    taken by that Monday.  Fixtures already played are settled.  All weeks are
    fitted together, and one lookup gives the form of all their fixtures.
    """
    odds = tables.fixture_odds(spark, folder)
    weeks = sorted(r.week for r in odds.select(F.to_date("captured_at").alias("week")).distinct().collect())
    rows = labelled_rows(spark, folder, include_current=False)
    fits = joint_fits.fit_before(rows, weeks)
    latest = latest_results(spark, folder, feat.FEATURE_INPUT_COLUMNS)

    day = X.day_first_date("Date")
    starts = F.array(*[F.when((day >= F.lit(week)) & (day < F.lit(week + dt.timedelta(days=7))), F.lit(week)) for week in weeks])
    snapshots = odds.withColumn("week_start", F.explode(F.array_compact(starts.cast("array<date>"))))
    snapshots = snapshots.where(F.to_date("captured_at") <= F.col("week_start"))
    # Snapshots that tie on match and time are copies.
    fixtures = cleaning.latest_versions(snapshots, ["week_start", "match_id"], "captured_at").withColumn("played_on", day)
    # Form as it stood when the week began: none of its own results count.
    asked = fixtures.withColumn("match_date", F.col("week_start"))
    hot = feat.HotSeries.of(tables.match_results(spark, folder))
    frame = betting.fixture_features(asked, latest, *usable_ratings(spark, folder), hot)
    frame = feat.finish_features(frame, True, keep=("week_start", "match_id", "HomeTeam", "AwayTeam", F.col("played_on").alias("match_date"), "B365H"))
    number = F.array_position(F.array(*map(F.lit, weeks)).cast("array<date>"), F.col("week_start")) - 1
    scored = joint_fits.score_each(frame.withColumn("fit", number.cast("int")), fits)
    settled = betting.priced(scored.withColumnRenamed("prob_home", "Prob_H")).join(latest.select("match_id", "FTR"), "match_id", "left")
    return settled.select("week_start", *BET_COLUMNS, "FTR", F.when(F.col("EV") > 0, betting.home_bet_profit()).alias("profit"))
