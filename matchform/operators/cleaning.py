"""Cleaning of the landed tables: current versions, dates, ratings and checks.

The landed results keep every version of a match.  Everything downstream
reads the current version, so :func:`latest_versions` reduces a table to one
row per key with a map-side partial aggregate: a match landed thousands of
times is combined before the shuffle instead of being gathered into one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchform.functions import expressions as X
from matchform.functions import sql as S
from matchform.operators.joins import BROADCAST_ROW_LIMIT
from matchform.operators.windows import ID_SPAN, dealt, rank_in_groups
from matchform.session import saved

RATING_COLUMNS = ("Team", "Overall", "Attack", "Midfield", "Defense")
RATING_VALUES = ("Overall", "Attack", "Midfield", "Defense")


def require_columns(df: DataFrame, required: Iterable[str], what: str = "table") -> DataFrame:
    """Fail with a ``ValueError`` naming every required column that is absent."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")
    return df


def latest_versions(df: DataFrame, key: str | Sequence[str], order: str) -> DataFrame:
    """Keep, for every key, the row with the greatest ``order`` value.

    Rows that tie on key and order must be identical (the landing promise),
    so all columns come from the same row.  Each column is an aggregate of its
    own: the scan reads only those that are used later, and each map task
    keeps one row per key before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c != order]
    best = df.groupBy(*keys).agg(F.max(order).alias(order), *[F.max_by(c, order).alias(c) for c in rest])
    return best.select(*df.columns)


def latest_of_repeated(stored: DataFrame, key: str, order: str, most_repeated: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """The rows of :func:`latest_versions` for a stored table in which few keys have several rows.

    A count of the keys alone finds those with several rows; as few repeat,
    they are not combined before their shuffle.  All other rows
    are current as they stand and pass without a sort or a shuffle.  Where
    more than ``most_repeated`` keys are repeated, every row goes through
    :func:`latest_versions`.
    """
    keys = dealt(stored.select(key), [key], stored.count())
    repeated = saved(keys.groupBy(key).count().where("count > 1").select(key), "repeated_keys")
    if repeated.count() > most_repeated:
        return latest_versions(stored, key, order)
    marked = stored.join(F.broadcast(repeated.withColumn("_several", F.lit(True))), key, "left")
    # A join never finds the null key.
    several = F.coalesce("_several", F.col(key).isNull())
    once, more = (marked.where(which).select(*stored.columns) for which in (~several, several))
    return once.unionByName(latest_versions(more, key, order))


def latest_match_results(results: DataFrame) -> DataFrame:
    """The current version of every match: its row with the greatest ``loaded_at``."""
    return latest_versions(results, "match_id", "loaded_at")


LATEST_MATCH_RESULTS_SQL = f"""WITH {S.LATEST_RESULTS_CTE}
SELECT match_id, source_file, loaded_at, Div, Season, Date, Time, HomeTeam, AwayTeam, FTHG, FTAG,
       FTR, HTHG, HTAG, HTR, HS, "AS", HST, AST, B365H, B365D, B365A, AvgH, AvgD, AvgA
FROM latest"""


def parse_match_dates(latest: DataFrame) -> DataFrame:
    """Read each match's Date as a day-first date and say why it failed when it did."""
    parsed = X.day_first_date("Date")
    text = X.strip_outer_space("Date")
    status = (
        F.when(F.col("Date").isNull() | (text == ""), F.lit("missing"))
        .when(parsed.isNull(), F.lit("bad"))
        .otherwise(F.lit("ok"))
    )
    return latest.select("match_id", "Season", "Date", parsed.alias("match_date"), status.alias("status"))


PARSE_MATCH_DATES_SQL = f"""WITH {S.LATEST_RESULTS_CTE}
SELECT match_id, Season, Date, {S.day_first_date('Date')} AS match_date,
       CASE WHEN Date IS NULL OR {S.strip_outer_space('Date')} = '' THEN 'missing'
            WHEN {S.day_first_date('Date')} IS NULL THEN 'bad' ELSE 'ok' END AS status
FROM latest"""


def with_match_date(df: DataFrame) -> DataFrame:
    return df.withColumn("match_date", X.day_first_date("Date"))


def dated_matches(latest: DataFrame) -> DataFrame:
    """Current matches whose Date reads as a day-first date, with ``match_date`` added."""
    return with_match_date(latest).filter(F.col("match_date").isNotNull())


def undated_matches(latest: DataFrame) -> DataFrame:
    """Current matches kept out of the feature jobs because their Date does not parse."""
    return with_match_date(latest).filter(F.col("match_date").isNull())


def chronological_order(dates: DataFrame, id_span: int = ID_SPAN) -> DataFrame:
    """Number each season's matches by date, unknown dates last, then by match_id.

    A window over a whole season would put the season in one task, so the
    position is split in two: the rank inside a (Season, match_date) group and
    the number of the season's matches on earlier dates.  The per-date counts
    are a small table (seasons x calendar days), summed with a window.  Dates
    with very many matches are ranked in buckets of ``id_span`` match ids (see
    :func:`rank_in_groups`).
    """
    day_counts = dates.groupBy("Season", "match_date").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(
        Window.partitionBy("Season")
        .orderBy(F.asc_nulls_last("match_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = day_counts.select(
        F.col("Season").alias("_season"), F.col("match_date").alias("_day"), F.coalesce(before, F.lit(0)).alias("_before")
    )
    ranked = rank_in_groups(dates.select("match_id", "Season", "match_date"), ["Season", "match_date"], "match_id", id_span)
    on = (F.col("Season") == F.col("_season")) & F.col("match_date").eqNullSafe(F.col("_day"))
    return ranked.join(offsets, on, "left").select(
        "match_id", "Season", "match_date", (F.col("_before") + F.col("_within") + 1).cast("int").alias("seq")
    )


CHRONOLOGICAL_ORDER_SQL = f"""WITH {S.LATEST_RESULTS_CTE}
SELECT match_id, Season, match_date,
       CAST(row_number() OVER (PARTITION BY Season ORDER BY match_date ASC NULLS LAST, match_id) AS INT) AS seq
FROM (SELECT match_id, Season, {S.day_first_date('Date')} AS match_date FROM latest)"""


def trimmed_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings with team names stripped of outer Unicode white space; null names dropped."""
    require_columns(ratings, RATING_COLUMNS, "ratings")
    return ratings.select(
        "Season", X.strip_outer_space("Team").alias("Team"), *RATING_VALUES
    ).filter(F.col("Team").isNotNull())


def clean_team_ratings(ratings: DataFrame) -> DataFrame:
    """One usable ratings row per (Season, trimmed Team).

    A key that occurs more than once is ambiguous and is left out entirely
    (see :func:`reject_duplicate_ratings`), so a join on the result can never
    multiply matches.
    """
    grouped = trimmed_ratings(ratings).groupBy("Season", "Team").agg(
        F.count("*").alias("_n"), F.max(F.struct(*RATING_VALUES)).alias("_r")
    )
    return grouped.filter(F.col("_n") == 1).select(
        "Season", "Team", *[F.col(f"_r.{c}").alias(c) for c in RATING_VALUES]
    )


CLEAN_TEAM_RATINGS_SQL = f"""WITH {S.CLEAN_RATINGS_CTE}
SELECT Season, Team, Overall, Attack, Midfield, Defense FROM clean_ratings"""


def reject_duplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Team-season keys that occur more than once after trimming, with how many value sets."""
    t = trimmed_ratings(ratings)
    per_value = t.groupBy("Season", "Team", *RATING_VALUES).agg(F.count("*").alias("_n"))
    return (
        per_value.groupBy("Season", "Team")
        .agg(F.sum("_n").alias("rows"), F.count("*").alias("distinct_values"))
        .filter(F.col("rows") > 1)
    )


REJECT_DUPLICATE_RATINGS_SQL = f"""WITH t AS (
  SELECT Season, {S.strip_outer_space('Team')} AS Team, Overall, Attack, Midfield, Defense
  FROM team_ratings WHERE Team IS NOT NULL
), v AS (
  SELECT Season, Team, Overall, Attack, Midfield, Defense, count(*) AS n
  FROM t GROUP BY Season, Team, Overall, Attack, Midfield, Defense
)
SELECT Season, Team, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_values
FROM v GROUP BY Season, Team HAVING sum(n) > 1"""


# Rules a current match row must keep for the feature and training jobs.
def _match_rules():
    result_ok = F.col("FTR").isin("H", "D", "A")
    goals = (
        F.when(F.col("FTHG") > F.col("FTAG"), F.lit("H"))
        .when(F.col("FTHG") == F.col("FTAG"), F.lit("D"))
        .when(F.col("FTHG") < F.col("FTAG"), F.lit("A"))
    )
    odds_bad = F.lit(False)
    for c in ("B365H", "B365D", "B365A"):
        odds_bad = odds_bad | F.coalesce(F.col(c) <= 1.0, F.lit(False))
    return [
        ("bad_date", X.day_first_date("Date").isNull()),
        ("null_team", F.col("HomeTeam").isNull() | F.col("AwayTeam").isNull()),
        ("bad_result", ~F.coalesce(result_ok, F.lit(False))),
        ("result_mismatch", F.coalesce(result_ok & ~goals.eqNullSafe(F.col("FTR")), F.lit(False))),
        ("bad_odds", odds_bad),
    ]


def validate_match_results(latest: DataFrame) -> DataFrame:
    """One row per (match_id, rule) that a current match breaks; clean matches give none."""
    flags = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in _match_rules()]))
    return latest.select("match_id", F.explode(flags).alias("rule"))


def flagged_match_rows(latest: DataFrame) -> DataFrame:
    """Current match rows that break any rule, with the names of the rules they break."""
    flags = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in _match_rules()]))
    return latest.withColumn("rules", flags).filter(F.size("rules") > 0)


VALIDATE_MATCH_RESULTS_SQL = f"""WITH {S.LATEST_RESULTS_CTE},
flags AS (
  SELECT match_id, 'bad_date' AS rule FROM latest WHERE {S.day_first_date('Date')} IS NULL
  UNION ALL SELECT match_id, 'null_team' FROM latest WHERE HomeTeam IS NULL OR AwayTeam IS NULL
  UNION ALL SELECT match_id, 'bad_result' FROM latest WHERE FTR IS NULL OR FTR NOT IN ('H', 'D', 'A')
  UNION ALL SELECT match_id, 'result_mismatch' FROM latest
    WHERE FTR IN ('H', 'D', 'A') AND FTR IS DISTINCT FROM
      (CASE WHEN FTHG > FTAG THEN 'H' WHEN FTHG = FTAG THEN 'D' WHEN FTHG < FTAG THEN 'A' END)
  UNION ALL SELECT match_id, 'bad_odds' FROM latest WHERE B365H <= 1.0 OR B365D <= 1.0 OR B365A <= 1.0
)
SELECT match_id, rule FROM flags"""


def duplicate_rows_report(results: DataFrame) -> DataFrame:
    """Exact repeated rows per source file.

    Rows are first grouped on every column, which spreads even a file that
    holds most of the rows over many tasks; the per-file totals are then
    partial aggregates.
    """
    distinct_rows = results.groupBy(*results.columns).agg(F.count("*").alias("_n"))
    per_match = distinct_rows.groupBy("source_file", "match_id").agg(
        F.sum("_n").alias("_rows"), F.count("*").alias("_distinct")
    )
    return per_match.groupBy("source_file").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.sum("_distinct").cast("bigint").alias("distinct_rows"),
        (F.sum("_rows") - F.sum("_distinct")).cast("bigint").alias("repeated"),
        F.count("*").alias("matches"),
    )


DUPLICATE_ROWS_REPORT_SQL = """WITH d AS (
  SELECT *, count(*) AS n FROM match_results GROUP BY ALL
)
SELECT source_file, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated, count(DISTINCT match_id) AS matches
FROM d GROUP BY source_file"""


def conflicting_match_versions(results: DataFrame) -> DataFrame:
    """Matches landed with two or more different contents, with first and latest score."""
    content = [c for c in results.columns if c not in ("loaded_at", "source_file")]
    probe = F.struct("loaded_at", "FTHG", "FTAG", "FTR")
    versions = results.groupBy(*content).agg(F.min(probe).alias("_lo"), F.max(probe).alias("_hi"))
    per_match = versions.groupBy("match_id").agg(
        F.count("*").alias("versions"), F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi")
    )

    def score(s):
        return F.concat_ws(
            "-",
            F.coalesce(F.col(f"{s}.FTHG").cast("string"), F.lit("null")),
            F.coalesce(F.col(f"{s}.FTAG").cast("string"), F.lit("null")),
        )

    return per_match.filter(F.col("versions") >= 2).select(
        "match_id",
        "versions",
        score("_lo").alias("first_score"),
        score("_hi").alias("last_score"),
        (~F.col("_lo.FTR").eqNullSafe(F.col("_hi.FTR"))).alias("result_changed"),
    )


CONFLICTING_MATCH_VERSIONS_SQL = """WITH v AS (
  SELECT match_id, count(*) AS versions FROM (
    SELECT DISTINCT * EXCLUDE (loaded_at, source_file) FROM match_results) GROUP BY match_id
), e AS (
  SELECT match_id,
         arg_min(struct_pack(FTHG, FTAG, FTR), loaded_at) AS lo,
         arg_max(struct_pack(FTHG, FTAG, FTR), loaded_at) AS hi
  FROM match_results GROUP BY match_id
)
SELECT match_id, versions,
       coalesce(CAST(lo.FTHG AS VARCHAR), 'null') || '-' || coalesce(CAST(lo.FTAG AS VARCHAR), 'null') AS first_score,
       coalesce(CAST(hi.FTHG AS VARCHAR), 'null') || '-' || coalesce(CAST(hi.FTAG AS VARCHAR), 'null') AS last_score,
       lo.FTR IS DISTINCT FROM hi.FTR AS result_changed
FROM v JOIN e USING (match_id) WHERE versions >= 2"""


def nfc_normalize(name) -> F.Column:
    """Unicode NFC form of a string column.

    Spark has no built-in normalizer, so this is a pandas UDF; the function is
    defined locally so that it ships to the Python workers by value.
    """

    def nfc(names: pd.Series) -> pd.Series:
        import unicodedata

        return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))

    return F.pandas_udf(nfc, T.StringType())(name)


def canonical_team_name(name) -> F.Column:
    """NFC form, every white-space character a space, outer spaces trimmed, runs collapsed, lower case."""
    spaced = F.regexp_replace(nfc_normalize(name), X.WHITE_SPACE_CLASS, " ")
    return F.lower(F.regexp_replace(F.trim(spaced), " +", " "))


def team_spellings(results: DataFrame, fixtures: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every spelling of a team name, with its number of occurrences and its canonical form.

    Names are counted with partial aggregates first; the Python normalization
    then runs on distinct names only, in Arrow batches.
    """
    names = (
        results.select(F.col("HomeTeam").alias("name"))
        .unionAll(results.select(F.col("AwayTeam").alias("name")))
        .unionAll(fixtures.select(F.col("HomeTeam").alias("name")))
        .unionAll(fixtures.select(F.col("AwayTeam").alias("name")))
        .unionAll(ratings.select(F.col("Team").alias("name")))
        .filter(F.col("name").isNotNull())
    )
    counted = names.groupBy("name").agg(F.count("*").alias("rows"))
    return counted.withColumn("canonical", canonical_team_name(F.col("name")))


def team_name_variants(results: DataFrame, fixtures: DataFrame, ratings: DataFrame) -> DataFrame:
    """Names that differ only by case, outer or no-break white space, or Unicode composition."""
    keyed = team_spellings(results, fixtures, ratings)
    spellings = F.count("*").over(Window.partitionBy("canonical"))
    return keyed.withColumn("_names", spellings).filter(F.col("_names") >= 2).select("name", "canonical", "rows")


def renamed_spellings(spellings: DataFrame) -> DataFrame:
    """``(name, unified)`` for each spelling that gives way to its team's most frequent one.

    Ties go to the spelling that comes first in code-point order.
    """
    best = F.min(F.struct((-F.col("rows")).alias("fewer"), "name")).alias("best")
    chosen = spellings.groupBy("canonical").agg(best).select("canonical", F.col("best.name").alias("unified"))
    return spellings.join(chosen, "canonical").filter("name <> unified").select("name", "unified")


def with_unified_names(df: DataFrame, renamed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with the team names in ``columns`` replaced by their unified spelling."""
    order = df.columns
    for c in columns:
        names = renamed.select(F.col("name").alias(c), F.col("unified").alias("_unified"))
        df = df.join(names, c, "left").withColumn(c, F.coalesce("_unified", F.col(c))).drop("_unified")
    return df.select(*order)


TEAM_NAME_VARIANTS_SQL = f"""WITH names AS (
  SELECT HomeTeam AS name FROM match_results UNION ALL SELECT AwayTeam FROM match_results
  UNION ALL SELECT HomeTeam FROM fixture_odds UNION ALL SELECT AwayTeam FROM fixture_odds
  UNION ALL SELECT Team FROM team_ratings
), counted AS (
  SELECT name, count(*) AS rows FROM names WHERE name IS NOT NULL GROUP BY name
), keyed AS (
  SELECT name, rows,
         lower(regexp_replace(trim(regexp_replace(nfc_normalize(name), '{X.WHITE_SPACE_CLASS}', ' ', 'g')),
                              ' +', ' ', 'g')) AS canonical
  FROM counted
)
SELECT name, canonical, rows FROM keyed
WHERE canonical IN (SELECT canonical FROM keyed GROUP BY canonical HAVING count(*) >= 2)"""


def latest_fixture_odds(odds: DataFrame) -> DataFrame:
    """The most recent snapshot of every fixture, with its parsed date and snapshot count.

    Exact repeats are collapsed per (match_id, captured_at) first, then the
    latest snapshot and the count are both partial aggregates per match.
    """
    rest = [c for c in odds.columns if c not in ("match_id", "captured_at")]
    snaps = odds.groupBy("match_id", "captured_at").agg(F.max(F.struct(*rest)).alias("_s"))
    latest = snaps.groupBy("match_id").agg(
        F.max(F.struct("captured_at", "_s")).alias("_v"), F.count("*").alias("snapshots")
    )
    return latest.select(
        "match_id",
        F.col("_v.captured_at").alias("captured_at"),
        F.col("_v._s.Div").alias("Div"),
        F.col("_v._s.Season").alias("Season"),
        X.day_first_date(F.col("_v._s.Date")).alias("match_date"),
        *[
            F.col(f"_v._s.{c}").alias(c)
            for c in ("Time", "HomeTeam", "AwayTeam", "B365H", "B365D", "B365A", "AvgH", "AvgD", "AvgA")
        ],
        "snapshots",
    )


LATEST_FIXTURE_ODDS_CTE = f"""fixture_latest AS (
  SELECT match_id, captured_at, Div, Season, {S.day_first_date('Date')} AS match_date, Time, HomeTeam,
         AwayTeam, B365H, B365D, B365A, AvgH, AvgD, AvgA, snapshots
  FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY captured_at DESC) AS rn,
           count(DISTINCT captured_at) OVER (PARTITION BY match_id) AS snapshots
    FROM fixture_odds) WHERE rn = 1
)"""

LATEST_FIXTURE_ODDS_SQL = f"""WITH {LATEST_FIXTURE_ODDS_CTE}
SELECT * FROM fixture_latest"""


def match_points(latest: DataFrame) -> DataFrame:
    """Points each side earned and the home-win and away-win flags."""
    return latest.select(
        "match_id",
        "Season",
        X.match_points("FTR", "H").alias("Home_Pts"),
        X.match_points("FTR", "A").alias("Away_Pts"),
        X.result_flag("FTR", "H").alias("Home_Win"),
        X.result_flag("FTR", "A").alias("Away_Win"),
    )


MATCH_POINTS_SQL = f"""WITH {S.LATEST_RESULTS_CTE}
SELECT match_id, Season, CAST({S.match_points('FTR', 'H')} AS INT) AS Home_Pts,
       CAST({S.match_points('FTR', 'A')} AS INT) AS Away_Pts,
       CAST({S.result_flag('FTR', 'H')} AS INT) AS Home_Win, CAST({S.result_flag('FTR', 'A')} AS INT) AS Away_Win
FROM latest"""


def match_labels(latest: DataFrame) -> DataFrame:
    """The coded result of every current match, for labelling stored features by match_id."""
    return latest.select(
        "match_id",
        "Season",
        X.encode_result("FTR").alias("label"),
        X.result_flag("FTR", "H").alias("Home_Win"),
        X.result_flag("FTR", "A").alias("Away_Win"),
    )


MATCH_LABELS_SQL = f"""WITH {S.LATEST_RESULTS_CTE}
SELECT match_id, Season, {S.encode_result('FTR')} AS label,
       CAST({S.result_flag('FTR', 'H')} AS INT) AS Home_Win, CAST({S.result_flag('FTR', 'A')} AS INT) AS Away_Win
FROM latest"""


def match_version_history(results: DataFrame) -> DataFrame:
    """Every content that a match was landed with, and from when to when it was the current one.

    Copies are combined before the shuffle.  A landing that repeats the one
    before it starts no new version; one that goes back to an older content does.
    """
    content = [c for c in results.columns if c not in ("match_id", "loaded_at", "source_file")]
    landings = results.groupBy("match_id", "loaded_at").agg(F.max(F.struct(*content)).alias("_now"))
    in_order = Window.partitionBy("match_id").orderBy("loaded_at")
    changed = landings.withColumn("_before", F.lag("_now").over(in_order)).where(~F.col("_now").eqNullSafe(F.col("_before")))
    return changed.select(
        "match_id",
        F.row_number().over(in_order).alias("version"),
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(in_order).alias("valid_to"),
        "_now.*",
    )


MATCH_VERSION_HISTORY_SQL = """WITH landings AS (
  SELECT DISTINCT * EXCLUDE (source_file) FROM match_results
), compared AS (
  SELECT *, row(Div, Season, Date, Time, HomeTeam, AwayTeam, FTHG, FTAG, FTR, HTHG, HTAG, HTR, HS, "AS", HST, AST,
                B365H, B365D, B365A, AvgH, AvgD, AvgA) AS now FROM landings
), changed AS (
  SELECT *, row_number() OVER w AS landing, lag(now) OVER w AS before FROM compared
  WINDOW w AS (PARTITION BY match_id ORDER BY loaded_at)
)
SELECT match_id, CAST(row_number() OVER v AS INT) AS version, loaded_at AS valid_from, lead(loaded_at) OVER v AS valid_to,
       Div, Season, Date, Time, HomeTeam, AwayTeam, FTHG, FTAG, FTR, HTHG, HTAG, HTR, HS, "AS", HST, AST,
       B365H, B365D, B365A, AvgH, AvgD, AvgA
FROM changed WHERE landing = 1 OR now IS DISTINCT FROM before
WINDOW v AS (PARTITION BY match_id ORDER BY loaded_at)"""
