"""Descriptive reports over current results, ratings and odds.

Every report is a grouped aggregate with map-side partial aggregation, so a
division or season that holds most of the rows is combined before the
shuffle.  Per-team reports first unpivot each match into its two sides with a
narrow ``explode``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions import expressions as X
from matchform.functions import sql as S
from matchform.operators.cleaning import LATEST_FIXTURE_ODDS_CTE
from matchform.operators.joins import lookup_join

DECIDED = ("H", "D", "A")


def decided(latest: DataFrame) -> DataFrame:
    """Matches whose result is exactly H, D or A."""
    return latest.filter(F.col("FTR").isin(*DECIDED))


def _valid_odds(prefix: str) -> F.Column:
    cond = F.lit(True)
    for side in "HDA":
        c = F.col(f"{prefix}{side}")
        cond = cond & c.isNotNull() & (c > 0)
    return cond


def team_sides(matches: DataFrame) -> DataFrame:
    """One row per match and side: Team, goals for and against, and its result."""
    home = F.struct(
        F.col("HomeTeam").alias("Team"),
        F.col("FTHG").alias("gf"),
        F.col("FTAG").alias("ga"),
        F.when(F.col("FTR") == "H", "W").when(F.col("FTR") == "D", "D").otherwise("L").alias("res"),
    )
    away = F.struct(
        F.col("AwayTeam").alias("Team"),
        F.col("FTAG").alias("gf"),
        F.col("FTHG").alias("ga"),
        F.when(F.col("FTR") == "A", "W").when(F.col("FTR") == "D", "D").otherwise("L").alias("res"),
    )
    return matches.select("match_id", "Season", "Div", F.explode(F.array(home, away)).alias("_s")).select(
        "match_id", "Season", "Div", "_s.*"
    )


def league_table(latest: DataFrame) -> DataFrame:
    """Standings per (Season, Div, Team) from decided current results; names compare exactly."""
    m = decided(latest).filter(F.col("HomeTeam").isNotNull() & F.col("AwayTeam").isNotNull())
    sides = team_sides(m)
    table = sides.groupBy("Season", "Div", "Team").agg(
        F.count("*").alias("played"),
        F.count_if(F.col("res") == "W").alias("won"),
        F.count_if(F.col("res") == "D").alias("drawn"),
        F.count_if(F.col("res") == "L").alias("lost"),
        F.sum(F.coalesce(F.col("gf"), F.lit(0))).cast("bigint").alias("goals_for"),
        F.sum(F.coalesce(F.col("ga"), F.lit(0))).cast("bigint").alias("goals_against"),
    )
    return table.withColumns(
        {
            "goal_diff": F.col("goals_for") - F.col("goals_against"),
            "points": F.col("won") * 3 + F.col("drawn"),
        }
    )


LEAGUE_TABLE_SQL = f"""WITH {S.LATEST_RESULTS_CTE},
m AS (SELECT * FROM latest WHERE FTR IN ('H', 'D', 'A') AND HomeTeam IS NOT NULL AND AwayTeam IS NOT NULL),
sides AS (
  SELECT Season, Div, HomeTeam AS Team, FTHG AS gf, FTAG AS ga,
         CASE FTR WHEN 'H' THEN 'W' WHEN 'D' THEN 'D' ELSE 'L' END AS res FROM m
  UNION ALL
  SELECT Season, Div, AwayTeam, FTAG, FTHG, CASE FTR WHEN 'A' THEN 'W' WHEN 'D' THEN 'D' ELSE 'L' END FROM m
), t AS (
  SELECT Season, Div, Team, count(*) AS played, count(*) FILTER (WHERE res = 'W') AS won,
         count(*) FILTER (WHERE res = 'D') AS drawn, count(*) FILTER (WHERE res = 'L') AS lost,
         CAST(sum(coalesce(gf, 0)) AS BIGINT) AS goals_for, CAST(sum(coalesce(ga, 0)) AS BIGINT) AS goals_against
  FROM sides GROUP BY Season, Div, Team
)
SELECT *, goals_for - goals_against AS goal_diff, 3 * won + drawn AS points FROM t"""


def home_advantage_by_division(latest: DataFrame) -> DataFrame:
    """Result shares and mean goals per (Div, Season) of decided current matches."""
    return (
        decided(latest)
        .groupBy("Div", "Season")
        .agg(
            F.count("*").alias("matches"),
            F.avg(X.result_flag("FTR", "H")).alias("home_share"),
            F.avg(X.result_flag("FTR", "D")).alias("draw_share"),
            F.avg(X.result_flag("FTR", "A")).alias("away_share"),
            F.avg("FTHG").alias("home_goals"),
            F.avg("FTAG").alias("away_goals"),
        )
    )


HOME_ADVANTAGE_BY_DIVISION_SQL = f"""WITH {S.LATEST_RESULTS_CTE}
SELECT Div, Season, count(*) AS matches,
       avg(CASE WHEN FTR = 'H' THEN 1 ELSE 0 END) AS home_share,
       avg(CASE WHEN FTR = 'D' THEN 1 ELSE 0 END) AS draw_share,
       avg(CASE WHEN FTR = 'A' THEN 1 ELSE 0 END) AS away_share,
       avg(FTHG) AS home_goals, avg(FTAG) AS away_goals
FROM latest WHERE FTR IN ('H', 'D', 'A') GROUP BY Div, Season"""


def favourite_win_rate(latest: DataFrame) -> DataFrame:
    """How often the strictly shortest-priced outcome won, per (Div, Season)."""
    h, d, a = F.col("B365H"), F.col("B365D"), F.col("B365A")
    fav = F.when((h < d) & (h < a), "H").when((d < h) & (d < a), "D").when((a < h) & (a < d), "A")
    rows = decided(latest).filter(_valid_odds("B365")).withColumn("_fav", fav).filter(F.col("_fav").isNotNull())
    return rows.groupBy("Div", "Season").agg(
        F.count("*").alias("matches"),
        F.avg(F.when(F.col("FTR") == F.col("_fav"), 1.0).otherwise(0.0)).alias("favourite_share"),
        F.avg(F.when(F.col("_fav") == "H", 1.0).otherwise(0.0)).alias("home_favourite_share"),
    )


FAVOURITE_WIN_RATE_SQL = f"""WITH {S.LATEST_RESULTS_CTE},
f AS (
  SELECT Div, Season, FTR,
         CASE WHEN B365H < B365D AND B365H < B365A THEN 'H' WHEN B365D < B365H AND B365D < B365A THEN 'D'
              WHEN B365A < B365H AND B365A < B365D THEN 'A' END AS fav
  FROM latest
  WHERE FTR IN ('H', 'D', 'A') AND B365H > 0 AND B365D > 0 AND B365A > 0
)
SELECT Div, Season, count(*) AS matches,
       avg(CASE WHEN FTR = fav THEN 1.0 ELSE 0.0 END) AS favourite_share,
       avg(CASE WHEN fav = 'H' THEN 1.0 ELSE 0.0 END) AS home_favourite_share
FROM f WHERE fav IS NOT NULL GROUP BY Div, Season"""


def _margin(prefix: str) -> F.Column:
    total = X.inverse_odds(f"{prefix}H") + X.inverse_odds(f"{prefix}D") + X.inverse_odds(f"{prefix}A")
    return F.when(_valid_odds(prefix), total - F.lit(1.0))


def bookmaker_margin(latest: DataFrame) -> DataFrame:
    """Mean overround of the bookmaker's and the market-average odds per (Div, Season)."""
    return latest.groupBy("Div", "Season").agg(
        F.count("*").alias("matches"),
        F.avg(_margin("B365")).alias("b365_margin"),
        F.avg(_margin("Avg")).alias("avg_margin"),
    )


def _margin_sql(p: str) -> str:
    return (
        f"CASE WHEN {p}H > 0 AND {p}D > 0 AND {p}A > 0 "
        f"THEN 1.0 / {p}H + 1.0 / {p}D + 1.0 / {p}A - 1.0 END"
    )


BOOKMAKER_MARGIN_SQL = f"""WITH {S.LATEST_RESULTS_CTE}
SELECT Div, Season, count(*) AS matches, avg({_margin_sql('B365')}) AS b365_margin,
       avg({_margin_sql('Avg')}) AS avg_margin
FROM latest GROUP BY Div, Season"""


def market_calibration(latest: DataFrame) -> DataFrame:
    """Margin-free bookmaker home probability in tenths against the home-win share."""
    inv = [X.inverse_odds(f"B365{s}") for s in "HDA"]
    p = inv[0] / (inv[0] + inv[1] + inv[2])
    rows = decided(latest).filter(_valid_odds("B365")).withColumn("_p", p)
    bucket = F.least(F.floor(F.col("_p") * 10), F.lit(9)).cast("int")
    return (
        rows.withColumn("bucket", bucket)
        .groupBy("bucket")
        .agg(
            F.count("*").alias("matches"),
            F.avg("_p").alias("mean_p"),
            F.avg(F.when(F.col("FTR") == "H", 1.0).otherwise(0.0)).alias("home_win_share"),
        )
    )


MARKET_CALIBRATION_SQL = f"""WITH {S.LATEST_RESULTS_CTE},
p AS (
  SELECT FTR, (1.0 / B365H) / (1.0 / B365H + 1.0 / B365D + 1.0 / B365A) AS p
  FROM latest WHERE FTR IN ('H', 'D', 'A') AND B365H > 0 AND B365D > 0 AND B365A > 0
)
SELECT CAST(least(floor(p * 10), 9) AS INT) AS bucket, count(*) AS matches, avg(p) AS mean_p,
       avg(CASE WHEN FTR = 'H' THEN 1.0 ELSE 0.0 END) AS home_win_share
FROM p GROUP BY 1"""


def odds_movement(odds: DataFrame) -> DataFrame:
    """First and last snapshot prices of every fixture with two or more snapshots."""
    prices = F.struct("captured_at", "B365H", "B365D", "B365A")
    snaps = odds.groupBy("match_id", "captured_at").agg(F.max(prices).alias("_p"))
    per = snaps.groupBy("match_id").agg(
        F.count("*").alias("snapshots"), F.min("_p").alias("_first"), F.max("_p").alias("_last")
    )
    out = per.filter(F.col("snapshots") >= 2).select(
        "match_id",
        "snapshots",
        *[
            F.col(f"_{which}.B365{s}").alias(f"{which}_b365{s.lower()}")
            for s in "HDA"
            for which in ("first", "last")
        ],
    )
    out = out.select(
        "match_id",
        "snapshots",
        "first_b365h",
        "last_b365h",
        "first_b365d",
        "last_b365d",
        "first_b365a",
        "last_b365a",
    )
    # A price of 0 stands for a missing one.
    priced = (F.col("first_b365h") != 0) & (F.col("last_b365h") != 0)
    return out.withColumn("home_change", F.when(priced, F.col("last_b365h") / F.col("first_b365h") - F.lit(1.0)))


ODDS_MOVEMENT_SQL = """WITH s AS (
  SELECT DISTINCT match_id, captured_at, B365H, B365D, B365A FROM fixture_odds
), r AS (
  SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY captured_at) AS a,
         row_number() OVER (PARTITION BY match_id ORDER BY captured_at DESC) AS z,
         count(*) OVER (PARTITION BY match_id) AS snapshots
  FROM s
)
SELECT f.match_id, f.snapshots, f.B365H AS first_b365h, l.B365H AS last_b365h,
       f.B365D AS first_b365d, l.B365D AS last_b365d, f.B365A AS first_b365a, l.B365A AS last_b365a,
       CASE WHEN f.B365H <> 0 AND l.B365H <> 0 THEN l.B365H / f.B365H - 1.0 END AS home_change
FROM r f JOIN r l ON f.match_id = l.match_id AND f.a = 1 AND l.z = 1
WHERE f.snapshots >= 2"""


def closing_line_value(latest_odds: DataFrame, latest: DataFrame) -> DataFrame:
    """Latest snapshot home price against the closing price of the landed result."""
    snap = latest_odds.select("match_id", F.col("B365H").alias("snapshot_b365h"))
    close = latest.select("match_id", F.col("B365H").alias("closing_b365h"))
    out = snap.join(close, "match_id", "inner")
    clv = F.when(
        (F.col("snapshot_b365h") != 0) & (F.col("closing_b365h") != 0),
        F.col("snapshot_b365h") / F.col("closing_b365h") - F.lit(1.0),
    )
    return out.withColumn("clv", clv)


CLOSING_LINE_VALUE_SQL = f"""WITH {S.LATEST_RESULTS_CTE}, {LATEST_FIXTURE_ODDS_CTE}
SELECT f.match_id, f.B365H AS snapshot_b365h, m.B365H AS closing_b365h,
       CASE WHEN f.B365H <> 0 AND m.B365H <> 0 THEN f.B365H / m.B365H - 1.0 END AS clv
FROM fixture_latest f JOIN latest m USING (match_id)"""


def late_landed_results(results: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Rows landed more than ``late_after_days`` days after the match, per (Season, Div)."""
    lag = F.datediff(F.to_date("loaded_at"), X.day_first_date("Date"))
    rows = results.select("Season", "Div", lag.alias("lag_days")).filter(F.col("lag_days").isNotNull())
    return rows.groupBy("Season", "Div").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("lag_days") > late_after_days).alias("late_rows"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
    )


LATE_LANDED_RESULTS_SQL = f"""WITH l AS (
  SELECT Season, Div, CAST(CAST(loaded_at AS DATE) - {S.day_first_date('Date')} AS BIGINT) AS lag_days
  FROM match_results
)
SELECT Season, Div, count(*) AS rows, count(*) FILTER (WHERE lag_days > 7) AS late_rows,
       CAST(max(lag_days) AS INT) AS max_lag_days
FROM l WHERE lag_days IS NOT NULL GROUP BY Season, Div"""


def _rated_keys(ratings: DataFrame) -> DataFrame:
    return ratings.select("Season", "Team", F.lit(True).alias("_rated"))


def rating_coverage(latest: DataFrame, ratings: DataFrame, ratings_bound: int | None) -> DataFrame:
    """Per season, how many current matches have both, one or neither team rated."""
    keys = _rated_keys(ratings)
    home = keys.select("Season", F.col("Team").alias("HomeTeam"), F.col("_rated").alias("_home"))
    away = keys.select("Season", F.col("Team").alias("AwayTeam"), F.col("_rated").alias("_away"))
    m = latest.select("match_id", "Season", "HomeTeam", "AwayTeam")
    m = lookup_join(m, home, ["Season", "HomeTeam"], ratings_bound)
    m = lookup_join(m, away, ["Season", "AwayTeam"], ratings_bound)
    h = F.coalesce(F.col("_home"), F.lit(False))
    a = F.coalesce(F.col("_away"), F.lit(False))
    out = m.groupBy("Season").agg(
        F.count("*").alias("matches"),
        F.count_if(h & a).alias("both_rated"),
        F.count_if(h & ~a).alias("home_only"),
        F.count_if(~h & a).alias("away_only"),
        F.count_if(~h & ~a).alias("neither"),
    )
    return out.withColumn("both_share", F.col("both_rated") / F.col("matches"))


RATING_COVERAGE_SQL = f"""WITH {S.LATEST_RESULTS_CTE}, {S.CLEAN_RATINGS_CTE},
m AS (
  SELECT l.Season, h.Team IS NOT NULL AS h, a.Team IS NOT NULL AS a
  FROM latest l
  LEFT JOIN clean_ratings h ON h.Season = l.Season AND h.Team = l.HomeTeam
  LEFT JOIN clean_ratings a ON a.Season = l.Season AND a.Team = l.AwayTeam
)
SELECT Season, count(*) AS matches, count(*) FILTER (WHERE h AND a) AS both_rated,
       count(*) FILTER (WHERE h AND NOT a) AS home_only, count(*) FILTER (WHERE NOT h AND a) AS away_only,
       count(*) FILTER (WHERE NOT h AND NOT a) AS neither,
       count(*) FILTER (WHERE h AND a) / count(*) AS both_share
FROM m GROUP BY Season"""


def unrated_teams(
    latest: DataFrame, ratings: DataFrame, duplicate_keys: DataFrame, ratings_bound: int | None
) -> DataFrame:
    """Team names of current matches that find no usable rating in their season."""
    names = latest.select(
        "match_id", "Season", F.explode(F.array_distinct(F.array("HomeTeam", "AwayTeam"))).alias("Team")
    ).filter(F.col("Team").isNotNull())
    unrated = lookup_join(names, ratings.select("Season", "Team"), ["Season", "Team"], ratings_bound, "left_anti")
    counted = unrated.groupBy("Season", "Team").agg(F.count("*").alias("matches"))
    dups = duplicate_keys.select(
        "Season", F.col("Team").alias("_trimmed"), F.lit(True).alias("duplicate_rating")
    )
    out = counted.withColumn("_trimmed", X.strip_outer_space("Team"))
    out = lookup_join(out, dups, ["Season", "_trimmed"], ratings_bound)
    return out.select(
        "Season", "Team", "matches", F.coalesce(F.col("duplicate_rating"), F.lit(False)).alias("duplicate_rating")
    )


UNRATED_TEAMS_SQL = f"""WITH {S.LATEST_RESULTS_CTE}, {S.CLEAN_RATINGS_CTE},
names AS (
  SELECT DISTINCT match_id, Season, Team FROM (
    SELECT match_id, Season, HomeTeam AS Team FROM latest UNION ALL SELECT match_id, Season, AwayTeam FROM latest)
  WHERE Team IS NOT NULL
), u AS (
  SELECT Season, Team, count(*) AS matches FROM names n
  WHERE NOT EXISTS (SELECT 1 FROM clean_ratings r WHERE r.Season = n.Season AND r.Team = n.Team)
  GROUP BY Season, Team
)
SELECT u.Season, u.Team, u.matches,
       EXISTS (SELECT 1 FROM rating_keys k WHERE k.n > 1 AND k.Season = u.Season
               AND k.Team = {S.strip_outer_space('u.Team')}) AS duplicate_rating
FROM u"""


def season_inventory(catalog: DataFrame, results: DataFrame, latest: DataFrame, ratings: DataFrame) -> DataFrame:
    """Landed matches, teams, rated teams and date problems of every catalogued season.

    The catalog holds one row per season and does not grow with the data,
    so it is broadcast to every join.
    """
    seasons = F.broadcast(catalog.select("Season", "starts_on", "ends_on"))
    matches = results.select("Season", "match_id").distinct().groupBy("Season").agg(F.count("*").alias("matches"))
    teams = (
        results.select("Season", F.explode(F.array("HomeTeam", "AwayTeam")).alias("Team"))
        .filter(F.col("Team").isNotNull())
        .distinct()
        .groupBy("Season")
        .agg(F.count("*").alias("teams"))
    )
    rated = (
        ratings.select("Season", X.strip_outer_space("Team").alias("Team"))
        .filter(F.col("Team").isNotNull())
        .distinct()
        .groupBy("Season")
        .agg(F.count("*").alias("rated_teams"))
    )
    dated = latest.select("Season", X.day_first_date("Date").alias("_d")).join(seasons, "Season")
    dates = dated.groupBy("Season").agg(
        F.count_if(F.col("_d").isNull()).alias("undated"),
        F.count_if((F.col("_d") < F.col("starts_on")) | (F.col("_d") > F.col("ends_on"))).alias("outside"),
    )
    out = seasons.select("Season")
    for part in (matches, teams, rated, dates):
        out = out.join(part, "Season", "left")
    return out.select(
        "Season",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("matches", "teams", "rated_teams", "undated", "outside")],
    )


SEASON_INVENTORY_SQL = f"""WITH {S.LATEST_RESULTS_CTE},
m AS (SELECT Season, count(DISTINCT match_id) AS matches FROM match_results GROUP BY Season),
t AS (
  SELECT Season, count(DISTINCT Team) AS teams FROM (
    SELECT Season, HomeTeam AS Team FROM match_results UNION ALL SELECT Season, AwayTeam FROM match_results)
  WHERE Team IS NOT NULL GROUP BY Season
),
r AS (
  SELECT Season, count(DISTINCT {S.strip_outer_space('Team')}) AS rated_teams FROM team_ratings GROUP BY Season
),
d AS (
  SELECT l.Season, count(*) FILTER (WHERE x IS NULL) AS undated,
         count(*) FILTER (WHERE x < c.starts_on OR x > c.ends_on) AS outside
  FROM (SELECT Season, {S.day_first_date('Date')} AS x FROM latest) l JOIN season_catalog c USING (Season)
  GROUP BY l.Season
)
SELECT c.Season, CAST(coalesce(m.matches, 0) AS BIGINT) AS matches, CAST(coalesce(t.teams, 0) AS BIGINT) AS teams,
       CAST(coalesce(r.rated_teams, 0) AS BIGINT) AS rated_teams, CAST(coalesce(d.undated, 0) AS BIGINT) AS undated,
       CAST(coalesce(d.outside, 0) AS BIGINT) AS outside
FROM season_catalog c LEFT JOIN m USING (Season) LEFT JOIN t USING (Season) LEFT JOIN r USING (Season)
LEFT JOIN d USING (Season)"""


def approx_teams_by_division(results: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct match count (exact) and distinct team names (HyperLogLog++) per (Div, Season).

    The exact match count groups (Div, Season, match_id) first, so no group of
    copies is gathered into one task; the team estimate is a mergeable sketch.
    """
    names = results.select(
        "Div", "Season", F.explode(F.array("HomeTeam", "AwayTeam")).alias("_team")
    )
    teams = names.groupBy("Div", "Season").agg(
        F.approx_count_distinct("_team", rsd).alias("teams")
    )
    matches = (
        results.select("Div", "Season", "match_id").distinct().groupBy("Div", "Season").agg(F.count("*").alias("matches"))
    )
    return matches.join(teams, ["Div", "Season"], "inner").select("Div", "Season", "matches", "teams")


def odds_quantiles_by_division(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of the home price per division (mergeable quantile sketches)."""
    rows = latest.filter(F.col("B365H").isNotNull() & (F.col("B365H") > 0))
    q = F.percentile_approx("B365H", [0.25, 0.5, 0.75], accuracy)
    out = rows.groupBy("Div").agg(F.count("*").alias("rows"), q.alias("_q"))
    return out.select("Div", "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(("q25", "q50", "q75"))])
