"""Trailing row-frame means over per-team series, safe against hot keys.

A series is the matches of one (Season, team) in (match_date, match_id)
order, and every frame looks back at most a few rows.  Three kinds of rows
are handled differently, all exactly:

- Rows whose team is null belong to no series; their results are null.  They
  are spread over many window partitions by a salt instead of being gathered
  into one partition per season.
- Ordinary series are evaluated by one shuffle and sort on (Season, team),
  every frame of the venue in one ``Window`` node.
- Hot series, those that could hold more than ``hot_rows`` rows, are cut
  into chunks of consecutive positions.  A row's position is the series'
  rows on earlier days plus its rank within its day (see
  :func:`rank_in_groups`).  Each chunk also receives
  the few rows just before it (a halo, as long as the longest frame), so
  every chunk is evaluated independently and no task holds more than a
  chunk, however the matches fall on days.  Hot candidates are found from
  key counts of the raw table, which bound the current-version counts from
  above and cost one narrow scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Series longer than this are cut into chunks of about this many rows.
HOT_SERIES_ROWS = 1_000_000
# Groups in which the rows of all series of a venue are counted.
COUNTERS = 65_536
# Number of window partitions that rows without a team are spread over.
NULL_TEAM_SALT = 64
ORDER = ("match_date", "match_id")
# Rows that one task sorts in a large table; they fit in its memory.
TASK_ROWS = 250_000


def dealt(df: DataFrame, keys: Sequence[str], rows: int, task_rows: int = TASK_ROWS) -> DataFrame:
    """``df`` dealt by ``keys`` to so many tasks that each gets about ``task_rows`` of its ``rows``.

    Tasks of a fixed number would get more rows as the table grows, and sorts
    and groups that outgrow their memory go to disk.  Tables of a few tasks
    are left to Spark.
    """
    if rows <= 4 * task_rows:
        return df
    return df.repartition(max(-(-rows // task_rows), df.sparkSession.sparkContext.defaultParallelism), *keys)


def hot_series(raw: DataFrame, team: str, hot_rows: int = HOT_SERIES_ROWS) -> list[tuple[str, str]]:
    """(Season, team) keys that may hold more than ``hot_rows`` rows.

    The count runs on the raw table (two columns, partial aggregation); at
    most ``rows / hot_rows`` keys qualify, so the list is small by
    construction.
    """
    counts = raw.filter(F.col(team).isNotNull()).groupBy("Season", team).count()
    return [(r["Season"], r[team]) for r in counts.filter(F.col("count") > hot_rows).collect()]


def hot_series_by_venue(raw: DataFrame, hot_rows: int = HOT_SERIES_ROWS) -> dict[str, list[tuple[str, str]]]:
    """Hot (Season, team) keys of the home and the away series.

    Series are first counted together in ``COUNTERS`` groups for each venue,
    so the pass needs little memory however many teams there are.  Only the
    series of a group with more than ``hot_rows`` rows are counted one by one.
    """
    sides = raw.select(
        "Season",
        F.explode(
            F.array(
                F.struct(F.lit("HomeTeam").alias("venue"), F.col("HomeTeam").alias("team")),
                F.struct(F.lit("AwayTeam").alias("venue"), F.col("AwayTeam").alias("team")),
            )
        ).alias("_s"),
    ).select("Season", "_s.venue", "_s.team")
    sides = sides.filter(F.col("team").isNotNull()).withColumn("_group", F.pmod(F.xxhash64("Season", "team"), F.lit(COUNTERS)))
    full = sides.groupBy("venue", "_group").count().filter(F.col("count") > hot_rows).select("venue", "_group").collect()
    out: dict[str, list[tuple[str, str]]] = {"HomeTeam": [], "AwayTeam": []}
    if not full:
        return out
    groups = F.broadcast(raw.sparkSession.createDataFrame(full, "venue string, _group long"))
    counts = sides.join(groups, ["venue", "_group"], "left_semi").groupBy("venue", "Season", "team").count()
    for r in counts.filter(F.col("count") > hot_rows).collect():
        out[r["venue"]].append((r["Season"], r["team"]))
    return out


def _frame_means(spec: Window, means: Mapping[str, tuple[str, tuple[int, int]]]) -> dict[str, Column]:
    return {out: F.avg(src).over(spec.rowsBetween(lo, hi)) for out, (src, (lo, hi)) in means.items()}


def _plain(df: DataFrame, team: str, means, rows: int = 0) -> DataFrame:
    salt = F.when(F.col(team).isNull(), F.pmod(F.xxhash64("match_id"), F.lit(NULL_TEAM_SALT))).otherwise(F.lit(0))
    salted = dealt(df.withColumn("_salt", salt), ["Season", team, "_salt"], rows)
    spec = Window.partitionBy("Season", team, "_salt").orderBy(*ORDER)
    known = F.col(team).isNotNull()
    cols = {out: F.when(known, c) for out, c in _frame_means(spec, means).items()}
    return salted.withColumns(cols).drop("_salt")


def _chunked(rows: DataFrame, team: str, means, chunk_rows: int) -> DataFrame:
    halo = max(-lo for _, (lo, _) in means.values())
    size = max(chunk_rows, halo, 1)
    series = ["Season", team]
    days = rows.groupBy(*series, "match_date").agg(F.count("*").alias("_n"))
    by_series = Window.partitionBy(*series).orderBy("match_date")
    days = days.withColumn(
        "_start", F.coalesce(F.sum("_n").over(by_series.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    starts = days.select(*series, "match_date", "_start")
    ranked = rank_in_groups(rows, [*series, "match_date"], "match_id")
    placed = ranked.join(starts, [*series, "match_date"]).withColumn("_pos", F.col("_start") + F.col("_within"))
    chunk = F.floor(F.col("_pos") / F.lit(size))
    own = placed.withColumn("_chunk", chunk).withColumn("_own", F.lit(True))
    # The last `halo` rows of a chunk are also the look-back rows of the next one.
    tail = placed.filter(F.pmod(F.col("_pos"), F.lit(size)) >= size - halo)
    halo_rows = tail.withColumn("_chunk", chunk + 1).withColumn("_own", F.lit(False))
    merged = own.unionByName(halo_rows)
    spec = Window.partitionBy(*series, "_chunk").orderBy("_pos")
    out = merged.withColumns(_frame_means(spec, means)).filter(F.col("_own"))
    return out.drop("_chunk", "_own", "_pos", "_within", "_start")


def with_trailing_means(
    df: DataFrame,
    team: str,
    means: Mapping[str, tuple[str, tuple[int, int]]],
    hot: Sequence[tuple[str, str]] = (),
    chunk_rows: int = HOT_SERIES_ROWS,
    rows: int = 0,
) -> DataFrame:
    """Add ``out = mean of src over rows (lo, hi) of the team's series`` for each entry of ``means``.

    ``hot`` lists the (Season, team) keys to split into chunks of about
    ``chunk_rows`` rows (see :func:`hot_series`).  ``rows`` bounds the rows of
    ``df`` (see :func:`dealt`); 0 leaves the tasks to Spark.
    """
    if not hot:
        return _plain(df, team, means, rows)
    keys = df.sparkSession.createDataFrame(list(hot), f"Season string, {team} string")
    # The hot list holds at most rows / HOT_SERIES_ROWS keys.
    keys = F.broadcast(keys)
    cold = df.join(keys, ["Season", team], "left_anti")
    warm = df.join(keys, ["Season", team], "left_semi")
    return _plain(cold, team, means, rows).unionByName(_chunked(warm, team, means, chunk_rows))


# Match ids that one window partition ranks at most.
ID_SPAN = 1_000_000


def rank_in_groups(df: DataFrame, group: Sequence[str], order: str, id_span: int = ID_SPAN) -> DataFrame:
    """Add ``_within``, the 0-based position of each row inside its ``group`` in ``order``.

    ``order`` is an integer that is unique inside a group; group keys may be
    null, and null equals null.  A group is cut into buckets of ``id_span``
    consecutive values of ``order``, so no window partition holds more rows
    than that, however large the group is.  Rows are ranked inside their
    bucket and shifted by the rows of the group's earlier buckets.
    """
    keys = [*group, "_bucket"]
    bucketed = df.withColumn("_bucket", F.col(order) - F.pmod(F.col(order), F.lit(id_span)))
    ranked = bucketed.withColumn("_within", F.row_number().over(Window.partitionBy(*keys).orderBy(order)) - 1)
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = bucketed.groupBy(*keys).agg(F.count("*").alias("_n")).withColumn("_earlier", F.sum("_n").over(earlier))
    # Most groups fit in one bucket; only rows of later buckets need a shift.
    shifts = sizes.filter(F.col("_earlier").isNotNull()).select(*[F.col(c).alias(f"_k{c}") for c in keys], "_earlier")
    on = F.lit(True)
    for c in keys:
        on = on & F.col(c).eqNullSafe(F.col(f"_k{c}"))
    placed = ranked.join(shifts, on, "left").withColumn("_within", F.col("_within") + F.coalesce("_earlier", F.lit(0)))
    return placed.select(*df.columns, "_within")
