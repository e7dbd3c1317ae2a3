"""Pre-match features of fixtures, home-bet pricing and settlement.

A fixture's form is its teams' form after their last played match of the
season dated strictly before the fixture.  That is an as-of lookup: the
played matches carry their form (their own match included) as a state,
reduced to the last state of each team and day; the fixture days are merged
into the same series sorted before any match of their own date, and each
takes the last non-null state before it.  One window per venue does it,
fixtures never enter each other's frames, and the fixtures are joined back
on (Season, team, day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions import expressions as X
from matchform.functions import sql as S
from matchform.operators import features as feat
from matchform.operators.cleaning import LATEST_FIXTURE_ODDS_CTE, dated_matches
from matchform.session import saved

HOME_STATE = [name for name, _ in feat.HOME_FORM] + ["Home_Last3_Wins"]
AWAY_STATE = [name for name, _ in feat.AWAY_FORM] + ["Away_Last3_Losses"]


def unplayed_fixtures(latest_odds: DataFrame, latest: DataFrame) -> DataFrame:
    """Latest snapshots of fixtures that have no landed result."""
    return latest_odds.join(latest.select("match_id"), "match_id", "left_anti")


def played_fixtures(latest_odds: DataFrame, latest: DataFrame) -> DataFrame:
    """Latest snapshots of fixtures that have a landed result."""
    return latest_odds.join(latest.select("match_id"), "match_id", "left_semi")


def _asof_state(history: DataFrame, fixtures: DataFrame, team: str, state: list[str]) -> DataFrame:
    """The team's state after its last played match dated before each fixture day.

    Played matches are first reduced to the last state of each (Season, team,
    day), and fixtures to their distinct (Season, team, day), so the window
    holds at most two rows per calendar day of a series: a team with a huge
    number of matches never puts them all into one task.
    """
    hist = history.filter(F.col(team).isNotNull()).select(
        "Season", F.col(team).alias("_team"), "match_date", F.struct("match_id", F.struct(*state).alias("s")).alias("_m")
    )
    days = hist.groupBy("Season", "_team", "match_date").agg(F.max("_m").alias("_m"))
    state_type = days.schema["_m"].dataType["s"].dataType
    played = days.select("Season", "_team", "match_date", F.lit(1).alias("_kind"), F.col("_m.s").alias("_state"))
    wanted = (
        fixtures.filter(F.col(team).isNotNull() & F.col("match_date").isNotNull())
        .select("Season", F.col(team).alias("_team"), "match_date")
        .distinct()
        .select("Season", "_team", "match_date", F.lit(0).alias("_kind"), F.lit(None).cast(state_type).alias("_state"))
    )
    w = (
        Window.partitionBy("Season", "_team")
        .orderBy("match_date", "_kind")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = played.unionByName(wanted).withColumn("_prev", F.last("_state", ignorenulls=True).over(w))
    return merged.filter(F.col("_kind") == 0).select(
        "Season", F.col("_team").alias(team), "match_date", *[F.col(f"_prev.{c}").alias(c) for c in state]
    )


def fixture_features(
    fixtures: DataFrame,
    latest: DataFrame,
    ratings: DataFrame | None,
    ratings_bound: int | None,
    hot: feat.HotSeries | None = None,
) -> DataFrame:
    """The ten pre-match features of each fixture row (one row per fixture match_id).

    ``fixtures`` are snapshot rows with match_id, Season, match_date,
    HomeTeam, AwayTeam and B365H; the history is the dated current results.
    ``hot`` lists the series of the history to split into chunks.
    """
    hot = hot or feat.HotSeries()
    # Both venues, the seasons and the result read the fixtures, which come from a join with all matches.
    fixtures = saved(fixtures, "fixtures")
    # A season's form comes from its own matches only.
    seasons = F.broadcast(fixtures.select("Season").distinct())
    latest = latest.join(seasons, "Season", "left_semi")
    history = feat.with_home_form(feat.with_points(dated_matches(latest)), True, hot.home, hot.chunk_rows, hot.rows)
    history = feat.with_away_form(history, True, hot.away, hot.chunk_rows, hot.rows)
    home = _asof_state(history, fixtures, "HomeTeam", HOME_STATE)
    away = _asof_state(history, fixtures, "AwayTeam", AWAY_STATE)
    out = fixtures.join(home, ["Season", "HomeTeam", "match_date"], "left").join(
        away, ["Season", "AwayTeam", "match_date"], "left"
    )
    out = feat.with_form_differentials(out).withColumn("Avg_Odds_Home_Prob", X.inverse_odds("B365H"))
    if ratings is not None:
        out = feat.with_ratings(out, ratings, ratings_bound)
    return out


def finish_fixture_features(frame: DataFrame, extra=()) -> DataFrame:
    return feat.finish_features(frame, True, keep=("match_id", "Season", "match_date", *extra))


def priced(scored: DataFrame) -> DataFrame:
    """Add the expected value of a unit home bet: Prob_H x B365H - 1 (null for null or 0 odds)."""
    return scored.withColumn("EV", X.expected_value("Prob_H", "B365H"))


def value_bets(priced_rows: DataFrame) -> DataFrame:
    """Rows whose expected value is strictly positive; null and zero EV are dropped."""
    return priced_rows.filter(F.col("EV") > 0)


def home_bet_profit(ftr: str = "FTR", odds: str = "B365H") -> F.Column:
    """Profit of a unit home bet: odds - 1 on a home win, -1 on a draw or away win, else null (void)."""
    r = F.col(ftr)
    return F.when(r == "H", F.col(odds) - F.lit(1.0)).when(r.isin("D", "A"), F.lit(-1.0))


def backtest_by_division(bets: DataFrame) -> DataFrame:
    """Bets, wins, profit and return on stake per division of settled value bets."""
    return bets.groupBy("Div").agg(
        F.count("*").alias("bets"),
        F.count_if(F.col("FTR") == "H").alias("wins"),
        F.sum("profit").alias("profit"),
        (F.sum("profit") / F.count("*")).alias("roi"),
    )


def fixture_history_sql() -> str:
    """CTEs ending in ``fx``: unplayed fixtures with their as-of form and features, nulls kept."""
    ff = feat.feature_frame_sql(True)
    return f"""{ff}, {LATEST_FIXTURE_ODDS_CTE},
fixtures AS (
  SELECT * FROM fixture_latest WHERE match_id NOT IN (SELECT match_id FROM match_results)
), hh AS (
  SELECT f.match_id, {", ".join(f"h.{c}" for c in HOME_STATE)} FROM fixtures f
  JOIN ff h ON h.Season = f.Season AND h.HomeTeam = f.HomeTeam AND h.match_date < f.match_date
  QUALIFY row_number() OVER (PARTITION BY f.match_id ORDER BY h.match_date DESC, h.match_id DESC) = 1
), ah AS (
  SELECT f.match_id, {", ".join(f"a.{c}" for c in AWAY_STATE)} FROM fixtures f
  JOIN ff a ON a.Season = f.Season AND a.AwayTeam = f.AwayTeam AND a.match_date < f.match_date
  QUALIFY row_number() OVER (PARTITION BY f.match_id ORDER BY a.match_date DESC, a.match_id DESC) = 1
), fx AS (
  SELECT f.match_id, f.Season, f.match_date,
         hh.Home_FTHG - ah.Away_FTAG AS Diff_Goals, hh.Home_Home_Pts - ah.Away_Away_Pts AS Diff_Points,
         hh.Home_HST - ah.Away_AST AS Diff_Shots_Target, {S.inverse_odds('f.B365H')} AS Avg_Odds_Home_Prob,
         hh.Home_Last3_Wins, ah.Away_Last3_Losses,
         {", ".join(f"CAST(hr.{c} - ar.{c} AS DOUBLE) AS Diff_FIFA_{c}" for c in ("Overall", "Attack", "Midfield", "Defense"))}
  FROM fixtures f LEFT JOIN hh USING (match_id) LEFT JOIN ah USING (match_id)
  LEFT JOIN clean_ratings hr ON hr.Season = f.Season AND hr.Team = f.HomeTeam
  LEFT JOIN clean_ratings ar ON ar.Season = f.Season AND ar.Team = f.AwayTeam
)"""


PREMATCH_FIXTURE_FEATURES_SQL = f"""WITH {fixture_history_sql()}
SELECT match_id, Season, match_date,
       {", ".join(f"CAST(coalesce({c}, 0) AS DOUBLE) AS {c}" for c in feat.FEATURES)}
FROM fx"""
