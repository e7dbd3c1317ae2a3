"""Jobs that reduce, check and describe the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.operators import cleaning
from matchform.operators.windows import ID_SPAN
from matchform.plans.inputs import latest_results
from matchform.session import work_folder
from matchform.sources import tables


def dedupe_match_results(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every match (greatest loaded_at), all columns unchanged."""
    return latest_results(spark, folder)


def parse_match_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Day-first match dates of the current matches, with 'ok', 'missing' or 'bad' status."""
    return cleaning.parse_match_dates(latest_results(spark, folder))


def chronological_order(spark: SparkSession, folder: str, id_span: int = ID_SPAN) -> DataFrame:
    """Each season's current matches numbered by date (unknown dates last), then match_id."""
    return cleaning.chronological_order(parse_match_dates(spark, folder), id_span)


def clean_team_ratings(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """One usable ratings row per team and season.

    Keys that occur more than once are left out and written to a quarantine
    side table (by default below the checkpoint folder).
    """
    ratings = tables.team_ratings(spark, folder)
    repeated = cleaning.reject_duplicate_ratings(ratings)
    repeated.write.mode("overwrite").parquet(quarantine_path or work_folder(spark, "quarantined_ratings"))
    return cleaning.clean_team_ratings(ratings)


def reject_duplicate_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Team-season ratings keys that occur more than once after trimming."""
    return cleaning.reject_duplicate_ratings(tables.team_ratings(spark, folder))


def validate_match_results(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Rules broken by the current matches, one row per (match_id, rule).

    The flagged rows themselves, with the names of their rules, are written
    to a quarantine side table (by default below the checkpoint folder).
    """
    latest = latest_results(spark, folder).persist()
    path = quarantine_path or work_folder(spark, "quarantined_matches")
    cleaning.flagged_match_rows(latest).write.mode("overwrite").parquet(path)
    return cleaning.validate_match_results(latest)


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated rows per source file."""
    return cleaning.duplicate_rows_report(tables.match_results(spark, folder))


def conflicting_match_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Matches landed with different contents, with first and latest score."""
    return cleaning.conflicting_match_versions(tables.match_results(spark, folder))


def team_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Team names that differ only by case, white space or Unicode composition."""
    return cleaning.team_name_variants(
        tables.match_results(spark, folder), tables.fixture_odds(spark, folder), tables.team_ratings(spark, folder)
    )


def unify_team_names(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Current matches with one spelling for each team, and whether that changed a name.

    Results, fixtures and ratings with the unified names are written below
    ``root`` (by default below the checkpoint folder), as tables of the same names.
    """
    root = root or work_folder(spark, "unified_names")
    results, fixtures, ratings = (read(spark, folder) for read in (tables.match_results, tables.fixture_odds, tables.team_ratings))
    cleaning.renamed_spellings(cleaning.team_spellings(results, fixtures, ratings)).write.parquet(f"{root}/renamed")
    renamed = spark.read.parquet(f"{root}/renamed")
    sides = ("HomeTeam", "AwayTeam")
    for name, table, columns in (
        (tables.MATCH_RESULTS, results, sides),
        (tables.FIXTURE_ODDS, fixtures, sides),
        (tables.TEAM_RATINGS, ratings, ("Team",)),
    ):
        cleaning.with_unified_names(table, renamed, columns).write.parquet(tables.table_path(root, name))
    landed = latest_results(spark, folder, ("Season", *sides)).withColumn("_landed", F.struct(*sides))
    unified = cleaning.with_unified_names(landed, renamed, sides)
    return unified.select("match_id", "Season", *sides, (~F.struct(*sides).eqNullSafe(F.col("_landed"))).alias("renamed"))


def latest_fixture_odds(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent odds snapshot of every current-season fixture."""
    return cleaning.latest_fixture_odds(tables.fixture_odds(spark, folder))


def match_points(spark: SparkSession, folder: str) -> DataFrame:
    """Points and win flags of both sides of every current match."""
    return cleaning.match_points(latest_results(spark, folder))


def match_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Coded result of every current match, to label stored features by match_id."""
    return cleaning.match_labels(latest_results(spark, folder))


def match_version_history(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Every landed version of each match with its period of validity, stored as a table and read back."""
    path = table_path or work_folder(spark, "match_versions")
    cleaning.match_version_history(tables.match_results(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
