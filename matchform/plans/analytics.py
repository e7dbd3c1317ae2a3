"""Report jobs over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchform.operators import analytics, cleaning, strengths
from matchform.plans.inputs import latest_results, usable_ratings
from matchform.sources import tables


def league_table(spark: SparkSession, folder: str) -> DataFrame:
    """Season standings of every team in every division from the current results."""
    return analytics.league_table(latest_results(spark, folder))


def home_advantage_by_division(spark: SparkSession, folder: str) -> DataFrame:
    """Result shares and mean goals per division and season."""
    return analytics.home_advantage_by_division(latest_results(spark, folder))


def favourite_win_rate(spark: SparkSession, folder: str) -> DataFrame:
    """How often the bookmaker's favourite won, per division and season."""
    return analytics.favourite_win_rate(latest_results(spark, folder))


def bookmaker_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Mean bookmaker and market overround per division and season."""
    return analytics.bookmaker_margin(latest_results(spark, folder))


def market_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Bookmaker home probability in tenths against the observed home-win share."""
    return analytics.market_calibration(latest_results(spark, folder))


def odds_movement(spark: SparkSession, folder: str) -> DataFrame:
    """First-to-last snapshot price moves of every fixture with two or more snapshots."""
    return analytics.odds_movement(tables.fixture_odds(spark, folder))


def closing_line_value(spark: SparkSession, folder: str) -> DataFrame:
    """Latest snapshot home price against the closing price of the landed result."""
    latest_odds = cleaning.latest_fixture_odds(tables.fixture_odds(spark, folder))
    return analytics.closing_line_value(latest_odds, latest_results(spark, folder))


def late_landed_results(spark: SparkSession, folder: str) -> DataFrame:
    """Rows landed more than a week after their match, per season and division."""
    return analytics.late_landed_results(tables.match_results(spark, folder))


def rating_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each season's matches with both teams rated."""
    ratings, bound = usable_ratings(spark, folder)
    return analytics.rating_coverage(latest_results(spark, folder), ratings, bound)


def unrated_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Team names that find no usable rating for their season."""
    raw = tables.team_ratings(spark, folder)
    ratings, bound = usable_ratings(spark, folder)
    duplicates = cleaning.reject_duplicate_ratings(raw)
    return analytics.unrated_teams(latest_results(spark, folder), ratings, duplicates, bound)


def season_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Landed matches, teams, ratings and date problems of every catalogued season."""
    results = tables.match_results(spark, folder)
    return analytics.season_inventory(
        tables.season_catalog(spark, folder),
        results,
        cleaning.latest_match_results(results),
        tables.team_ratings(spark, folder),
    )


def approx_teams_by_division(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct matches (exact) and team names (estimated) per division and season."""
    return analytics.approx_teams_by_division(tables.match_results(spark, folder))


def odds_quantiles_by_division(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of home-win odds per division."""
    return analytics.odds_quantiles_by_division(latest_results(spark, folder))


def team_strengths(spark: SparkSession, folder: str) -> DataFrame:
    """The strength of every team in each season, and the season's home advantage, from results alone."""
    return strengths.team_strengths(latest_results(spark, folder, ("Season", "HomeTeam", "AwayTeam", "FTHG", "FTAG")))
