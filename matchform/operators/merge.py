"""Merge of parsed downloads into the current match store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions import sql as S
from matchform.sources.downloads import BOUND_LINES_CTE

# Natural key of a match in downloaded files, compared as exact text.
NATURAL_KEY = ("Season", "HomeTeam", "AwayTeam")
# Store columns a download row replaces when it matches.
REPLACED = ("Div", "Date", "FTHG", "FTAG", "FTR", "HST", "AST", "B365H", "B365D", "B365A")
MERGED_COLUMNS = ("match_id", *NATURAL_KEY, *REPLACED, "loaded_at", "origin")


def latest_download_per_key(downloads: DataFrame) -> DataFrame:
    """One download row per natural key: the later fetch, then the greater line number.

    ``downloads`` are parsed rows with ``fetched_at`` kept.  The pick is a
    partial aggregate, so a key repeated in many files is combined early.
    """
    rows = downloads.select(
        *NATURAL_KEY,
        "fetched_at",
        "line_no",
        "Div",
        F.date_format("match_date", "dd/MM/yyyy").alias("Date"),
        *REPLACED[2:],
    )
    best = rows.groupBy(*NATURAL_KEY).agg(
        F.max(F.struct("fetched_at", "line_no", *REPLACED)).alias("_d")
    )
    return best.select(
        *NATURAL_KEY, *[F.col(f"_d.{c}").alias(c) for c in REPLACED], F.col("_d.fetched_at").alias("loaded_at")
    )


def upsert_match_results(latest: DataFrame, downloads: DataFrame) -> DataFrame:
    """Replace store matches that a download matches by natural key, and add the new ones.

    A matched store row keeps its match_id and takes the download's values,
    nulls included, with origin 'download' and loaded_at the fetch time.
    Other store rows stay as they are with origin 'store'; download keys that
    match no store row are added with a null match_id.  A null name matches
    nothing.
    """
    dl = latest_download_per_key(downloads)
    store = latest.select("match_id", *NATURAL_KEY, *REPLACED, "loaded_at")
    incoming = dl.select(
        *NATURAL_KEY, *[F.col(c).alias(f"_in_{c}") for c in (*REPLACED, "loaded_at")], F.lit(True).alias("_hit")
    )
    joined = store.join(incoming, list(NATURAL_KEY), "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    kept = joined.select(
        "match_id",
        *NATURAL_KEY,
        *[F.when(hit, F.col(f"_in_{c}")).otherwise(F.col(c)).alias(c) for c in (*REPLACED, "loaded_at")],
        F.when(hit, F.lit("download")).otherwise(F.lit("store")).alias("origin"),
    )
    added = dl.join(store.select(*NATURAL_KEY), list(NATURAL_KEY), "left_anti").select(
        F.lit(None).cast("bigint").alias("match_id"), *NATURAL_KEY, *REPLACED, "loaded_at", F.lit("download").alias("origin")
    )
    return kept.unionByName(added).select(*MERGED_COLUMNS)


UPSERT_MATCH_RESULTS_SQL = f"""WITH {S.LATEST_RESULTS_CTE}, {BOUND_LINES_CTE},
d AS (
  SELECT Season, HomeTeam, AwayTeam, Div, strftime(match_date, '%d/%m/%Y') AS Date, FTHG, FTAG, FTR, HST, AST,
         B365H, B365D, B365A, fetched_at AS loaded_at,
         row_number() OVER (PARTITION BY Season, HomeTeam, AwayTeam ORDER BY fetched_at DESC, line_no DESC) AS rn
  FROM t WHERE reason IS NULL
), dk AS (SELECT * EXCLUDE (rn) FROM d WHERE rn = 1)
SELECT s.match_id, s.Season, s.HomeTeam, s.AwayTeam,
       {", ".join(f"CASE WHEN dk.loaded_at IS NOT NULL THEN dk.{c} ELSE s.{c} END AS {c}" for c in (*REPLACED, "loaded_at"))},
       CASE WHEN dk.loaded_at IS NOT NULL THEN 'download' ELSE 'store' END AS origin
FROM latest s LEFT JOIN dk ON s.Season = dk.Season AND s.HomeTeam = dk.HomeTeam AND s.AwayTeam = dk.AwayTeam
UNION ALL
SELECT CAST(NULL AS BIGINT), Season, HomeTeam, AwayTeam, {", ".join(REPLACED)}, loaded_at, 'download'
FROM dk WHERE NOT EXISTS (
  SELECT 1 FROM latest s WHERE s.Season = dk.Season AND s.HomeTeam = dk.HomeTeam AND s.AwayTeam = dk.AwayTeam)"""
