"""Readers of published CSV files: team ratings by season and the weekly fixtures.

Columns are bound by the names in each file's own header, in any order; a
byte-order mark before the header is ignored.  Quoted fields may hold commas,
quotes and line breaks.  An empty field is null.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions import expressions as X
from matchform.operators.cleaning import RATING_COLUMNS, RATING_VALUES, require_columns
from matchform.operators.features import FEATURES

FIXTURE_TYPES = {"match_id": "bigint", "match_date": "date", "HomeTeam": "string", "AwayTeam": "string", "B365H": "double"} | {
    c: "double" for c in FEATURES
}


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """The records of one CSV file with a header, every column as text."""
    reader = spark.read.option("header", True).option("multiLine", True).option("quote", '"').option("escape", '"')
    rows = reader.csv(path)
    rows = rows.toDF(*[c.lstrip("\ufeff").strip('"') for c in rows.columns])
    return rows.select([F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).alias(c) for c in rows.columns])


def ratings_files(spark: SparkSession, files: Mapping[str | None, str]) -> DataFrame:
    """One typed ratings table from the files, given as season and path.

    Team names lose outer white space.  A file that lacks a required column
    is an error that names the column.
    """
    seasons = []
    for season, path in files.items():
        rows = require_columns(read_csv(spark, path), RATING_COLUMNS, path)
        team = X.strip_outer_space("Team")
        seasons.append(
            rows.select(
                F.lit(season).cast("string").alias("Season"),
                F.when(team != "", team).alias("Team"),
                *[F.col(c).try_cast("int").alias(c) for c in RATING_VALUES],
            )
        )
    return reduce(DataFrame.unionByName, seasons)


def matchday_file(spark: SparkSession, path: str) -> DataFrame:
    """The upcoming fixtures of a weekly file, with their features and home odds typed; further columns stay text."""
    rows = require_columns(read_csv(spark, path), FIXTURE_TYPES, path)
    further = [c for c in rows.columns if c not in FIXTURE_TYPES]
    return rows.select(*[F.col(c).cast(t).alias(c) for c, t in FIXTURE_TYPES.items()], *[F.col(f"`{c}`") for c in further])
