"""Feature jobs over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchform.operators import features as feat
from matchform.operators.cleaning import undated_matches
from matchform.operators.windows import HOT_SERIES_ROWS
from matchform.plans.inputs import feature_inputs, latest_results, usable_ratings
from matchform.session import work_folder


def _features(spark: SparkSession, folder: str, include_current: bool, with_ratings: bool, hot_rows: int) -> DataFrame:
    f = feature_inputs(spark, folder, hot_rows)
    ratings = f.ratings if with_ratings else None
    return feat.match_features(f.latest, ratings, f.ratings_bound, include_current, f.hot)


def match_features(
    spark: SparkSession, folder: str, hot_rows: int = HOT_SERIES_ROWS, quarantine_path: str | None = None
) -> DataFrame:
    """The ten features of every dated match, current match inside its own frames.

    Matches whose date does not parse are written to a quarantine side table
    (by default below the checkpoint folder).
    """
    f = feature_inputs(spark, folder, hot_rows)
    # Current versions are picked once for both tables.
    path = work_folder(spark, "current_results")
    f.latest.write.parquet(path)
    latest = spark.read.schema(f.latest.schema).parquet(path)
    undated = undated_matches(latest).select("match_id", "loaded_at", "Season", "Date", "HomeTeam", "AwayTeam", "match_date")
    undated.write.mode("overwrite").parquet(quarantine_path or work_folder(spark, "undated_matches"))
    return feat.match_features(latest, f.ratings, f.ratings_bound, True, f.hot)


def prematch_features(spark: SparkSession, folder: str, hot_rows: int = HOT_SERIES_ROWS) -> DataFrame:
    """The ten features as they stood before kick-off (earlier matches only)."""
    return _features(spark, folder, False, True, hot_rows)


def match_features_without_ratings(spark: SparkSession, folder: str, hot_rows: int = HOT_SERIES_ROWS) -> DataFrame:
    """The six form and price features, without reading any ratings."""
    return _features(spark, folder, True, False, hot_rows)


def _frame(spark: SparkSession, folder: str, hot_rows: int = HOT_SERIES_ROWS) -> tuple[DataFrame, feat.HotSeries]:
    f = feature_inputs(spark, folder, hot_rows)
    return f.latest, f.hot


def rolling_home_form(spark: SparkSession, folder: str, hot_rows: int = HOT_SERIES_ROWS) -> DataFrame:
    """Home team's five-match home form of every dated match."""
    latest, hot = _frame(spark, folder, hot_rows)
    return feat.rolling_home_form(latest, hot=hot)


def rolling_away_form(spark: SparkSession, folder: str, hot_rows: int = HOT_SERIES_ROWS) -> DataFrame:
    """Away team's five-match away form of every dated match."""
    latest, hot = _frame(spark, folder, hot_rows)
    return feat.rolling_away_form(latest, hot=hot)


def recent_home_win_rate(spark: SparkSession, folder: str, hot_rows: int = HOT_SERIES_ROWS) -> DataFrame:
    """Share of the home team's last three home matches that it won."""
    latest, hot = _frame(spark, folder, hot_rows)
    return feat.recent_home_win_rate(latest, hot=hot)


def recent_away_win_rate(spark: SparkSession, folder: str, hot_rows: int = HOT_SERIES_ROWS) -> DataFrame:
    """Share of the away team's last three away matches that it won."""
    latest, hot = _frame(spark, folder, hot_rows)
    return feat.recent_away_win_rate(latest, hot=hot)


def form_differentials(spark: SparkSession, folder: str, hot_rows: int = HOT_SERIES_ROWS) -> DataFrame:
    """Home-minus-away form differences before nulls are filled."""
    latest, hot = _frame(spark, folder, hot_rows)
    return feat.form_differentials(latest, hot=hot)


def implied_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Implied outcome probabilities and overround of every current match."""
    return feat.implied_probabilities(latest_results(spark, folder, ("Season", "B365H", "B365D", "B365A")))


def join_match_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Both teams' season ratings and their differences for every current match."""
    ratings, bound = usable_ratings(spark, folder)
    return feat.join_match_ratings(latest_results(spark, folder, ("Season", "HomeTeam", "AwayTeam")), ratings, bound)


def feature_summary_by_season(spark: SparkSession, folder: str, hot_rows: int = HOT_SERIES_ROWS) -> DataFrame:
    """Missing values before filling and mean and spread after, per season and feature."""
    f = feature_inputs(spark, folder, hot_rows)
    frame = feat.feature_frame(f.latest, f.ratings, f.ratings_bound, True, f.hot)
    return feat.feature_summary_by_season(frame)


def team_form_table(spark: SparkSession, folder: str, hot_rows: int = HOT_SERIES_ROWS) -> DataFrame:
    """Each team's current five-match home and away form per season."""
    latest, hot = _frame(spark, folder, hot_rows)
    return feat.team_form_table(latest, hot)
