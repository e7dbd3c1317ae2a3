"""Lasting match ids for rows that come without one, such as lines of downloaded season files.

A match is its season and its two teams, since each pair meets once a season at
each ground.  Names are compared in canonical form, so case, outer white space
and Unicode composition never part a match from its id, and neither do
corrected dates or scores.  A match that a table with ids already knows keeps
that id.  Any other gets one derived from its season and teams, so every run
finds the same; these ids are negative and never meet those of the tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions import expressions as X
from matchform.operators.cleaning import canonical_team_name
from matchform.operators.joins import lookup_join

MATCH_KEY = ("Season", "_home", "_away")


def canonical_names(*tables: DataFrame) -> DataFrame:
    """The canonical form of every distinct team name of tables with a HomeTeam and an AwayTeam: name and canonical."""
    sides = [table.select(F.col(side).alias("name")) for table in tables for side in ("HomeTeam", "AwayTeam")]
    names = reduce(DataFrame.unionAll, sides).where("name is not null").groupBy("name").agg(F.count("*").alias("rows"))
    return names.select("name", canonical_team_name(F.col("name")).alias("canonical"))


def with_match_key(rows: DataFrame, names: DataFrame, names_bound: int | None = None) -> DataFrame:
    """Add the teams' canonical names as ``_home`` and ``_away``; null for a null name."""
    for side, key in (("HomeTeam", "_home"), ("AwayTeam", "_away")):
        rows = lookup_join(rows, names.select(F.col("name").alias(side), F.col("canonical").alias(key)), [side], names_bound)
    return rows


def line_faults(parsed: DataFrame) -> DataFrame:
    """Parsed download lines, where one without a date or a team also has a ``reason`` to be left out."""
    blank = [F.coalesce(X.strip_outer_space(side), F.lit("")) == "" for side in ("HomeTeam", "AwayTeam")]
    reason = F.when(F.col("match_date").isNull(), "no_date").when(blank[0] | blank[1], "no_team")
    return parsed.withColumn("reason", F.coalesce("reason", reason))


def latest_lines(keyed: DataFrame) -> DataFrame:
    """The line of each match that counts: the latest fetched, then of the last file, then the lowest in it."""
    order = ["fetched_at", "file_name", "line_no"]
    rest = [c for c in keyed.columns if c not in order and c not in MATCH_KEY]
    best = keyed.groupBy(*MATCH_KEY).agg(F.max(F.struct(*order, *rest)).alias("_line"))
    return best.select(*MATCH_KEY, "_line.*")


def with_lasting_ids(matches: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``match_id`` to one row for each match: the least id that ``known`` has for it, or else a new one."""
    ids = known.groupBy(*MATCH_KEY).agg(F.min("match_id").alias("_known"))
    new = F.bitwise_not(F.shiftrightunsigned(F.xxhash64(*MATCH_KEY), 1))
    return matches.join(ids, list(MATCH_KEY), "left").withColumn("match_id", F.coalesce("_known", new)).drop("_known")
