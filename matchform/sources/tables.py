"""Readers of the landed tables.

Each table is one Parquet dataset below a folder; readers return lazy
DataFrames so that Catalyst can push filters and column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MATCH_RESULTS = "match_results"
TEAM_RATINGS = "team_ratings"
FIXTURE_ODDS = "fixture_odds"
DOWNLOAD_LINES = "download_lines"
SEASON_CATALOG = "season_catalog"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def match_results(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed version of every played match."""
    return read_table(spark, folder, MATCH_RESULTS)


def team_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Published ratings, one row per team and season (names not yet cleaned)."""
    return read_table(spark, folder, TEAM_RATINGS)


def fixture_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly odds snapshots of current-season matches."""
    return read_table(spark, folder, FIXTURE_ODDS)


def download_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of the downloaded season files."""
    return read_table(spark, folder, DOWNLOAD_LINES)


def season_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One row per season with its calendar bounds and source paths."""
    return read_table(spark, folder, SEASON_CATALOG)
