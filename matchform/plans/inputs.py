"""Shared inputs of the jobs: current results, usable ratings and hot series of a table folder."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from matchform.operators import cleaning
from matchform.operators.features import FEATURE_INPUT_COLUMNS, HotSeries
from matchform.operators.windows import HOT_SERIES_ROWS
from matchform.sources import tables


def latest_results(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The current version of every landed match.

    With ``columns``, only those (plus match_id and loaded_at) are read and
    carried through the current-version pick.  Rows that tie on match_id and
    loaded_at are identical, so projecting first gives the same rows.
    """
    raw = tables.match_results(spark, folder)
    if columns is not None:
        raw = raw.select("match_id", "loaded_at", *[c for c in columns if c not in ("match_id", "loaded_at")])
    return cleaning.latest_of_repeated(raw, "match_id", "loaded_at")


def usable_ratings(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """Clean ratings and an upper bound on their rows (the raw table's row count)."""
    raw = tables.team_ratings(spark, folder)
    return cleaning.clean_team_ratings(raw), raw.count()


@dataclass
class FeatureInputs:
    latest: DataFrame
    ratings: DataFrame
    ratings_bound: int
    hot: HotSeries


def feature_inputs(spark: SparkSession, folder: str, hot_rows: int = HOT_SERIES_ROWS) -> FeatureInputs:
    """Narrow current results, clean ratings with their bound, and the hot series to split."""
    ratings, bound = usable_ratings(spark, folder)
    hot = HotSeries.of(tables.match_results(spark, folder), hot_rows)
    return FeatureInputs(latest_results(spark, folder, FEATURE_INPUT_COLUMNS), ratings, bound, hot)
