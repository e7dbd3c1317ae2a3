"""Per-match model features: rolling form, recent win rates, ratings and prices.

A team's home series is its home matches of one season in date order (ties
broken by match_id); its away series likewise.  Form is the mean over the last
five matches of a series, win rates over the last three.  In the default mode
the current match is inside its own frames, as the original pipeline computed
them; ``include_current=False`` gives the pre-match view, where only earlier
matches count, which is the only form that exists before kick-off.

Plan shape: the current versions are one partial aggregate on match_id, then
one shuffle and sort by (Season, HomeTeam) evaluates every home frame in one
Window node, and one by (Season, AwayTeam) every away frame.  The ratings are
a broadcast lookup when their size bound allows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions import expressions as X
from matchform.functions import sql as S
from matchform.operators.cleaning import RATING_VALUES, dated_matches
from matchform.operators.joins import is_broadcast, lookup_join
from matchform.operators.windows import HOT_SERIES_ROWS, dealt, hot_series_by_venue, with_trailing_means

# The ten model features, in model order.
FEATURES = (
    "Diff_Goals",
    "Diff_Points",
    "Diff_Shots_Target",
    "Avg_Odds_Home_Prob",
    "Home_Last3_Wins",
    "Away_Last3_Losses",
    "Diff_FIFA_Overall",
    "Diff_FIFA_Attack",
    "Diff_FIFA_Midfield",
    "Diff_FIFA_Defense",
)
FORM_FEATURES = FEATURES[:6]
RATING_FEATURES = FEATURES[6:]

# Home-series form columns and the match column each averages.
HOME_FORM = (
    ("Home_FTHG", "FTHG"),
    ("Home_FTAG", "FTAG"),
    ("Home_HST", "HST"),
    ("Home_AST", "AST"),
    ("Home_Home_Pts", "Home_Pts"),
)
# Away-series form columns and the match column each averages.
AWAY_FORM = (
    ("Away_FTAG", "FTAG"),
    ("Away_FTHG", "FTHG"),
    ("Away_AST", "AST"),
    ("Away_HST", "HST"),
    ("Away_Away_Pts", "Away_Pts"),
)

FORM_ROWS = 5
WIN_RATE_ROWS = 3


# Current-version columns the feature jobs read; pruning them before the
# current-version pick keeps the scan and the shuffle narrow.
FEATURE_INPUT_COLUMNS = (
    "Div", "Season", "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "FTR", "HST", "AST", "B365H", "B365D", "B365A",
)


@dataclass(frozen=True)
class HotSeries:
    """(Season, team) series of each venue long enough to be cut into chunks, the chunk size, and a bound on all rows."""

    home: tuple = ()
    away: tuple = ()
    chunk_rows: int = HOT_SERIES_ROWS
    rows: int = 0

    @classmethod
    def of(cls, raw: DataFrame, hot_rows: int = HOT_SERIES_ROWS) -> HotSeries:
        # No series can be longer than the table; a Parquet count reads footers only.
        rows = raw.count()
        if rows <= hot_rows:
            return cls(rows=rows)
        found = hot_series_by_venue(raw, hot_rows)
        return cls(tuple(found["HomeTeam"]), tuple(found["AwayTeam"]), hot_rows, rows)


def frame_bounds(rows: int, include_current: bool) -> tuple[int, int]:
    """Row offsets of a trailing frame of ``rows`` matches."""
    return (-(rows - 1), 0) if include_current else (-rows, -1)


def with_points(matches: DataFrame) -> DataFrame:
    """Add each side's points and the home-win and away-win flags."""
    return matches.withColumns(
        {
            "Home_Pts": X.match_points("FTR", "H"),
            "Away_Pts": X.match_points("FTR", "A"),
            "Home_Win": X.result_flag("FTR", "H"),
            "Away_Win": X.result_flag("FTR", "A"),
        }
    )


def _series_means(stats, flag: str, flag_out: str, include_current: bool) -> dict[str, tuple[str, tuple[int, int]]]:
    means = {name: (src, frame_bounds(FORM_ROWS, include_current)) for name, src in stats}
    means[flag_out] = (flag, frame_bounds(WIN_RATE_ROWS, include_current))
    return means


def with_home_form(
    matches: DataFrame, include_current: bool = True, hot=(), chunk_rows: int = HOT_SERIES_ROWS, rows: int = 0
) -> DataFrame:
    """Add the home team's five-match form means and three-match win share.

    ``hot`` lists (Season, HomeTeam) series to split into chunks of about
    ``chunk_rows`` rows, and ``rows`` bounds the number of matches (see
    :mod:`matchform.operators.windows`).
    """
    means = _series_means(HOME_FORM, "Home_Win", "Home_Last3_Wins", include_current)
    return with_trailing_means(matches, "HomeTeam", means, hot, chunk_rows, rows)


def with_away_form(
    matches: DataFrame, include_current: bool = True, hot=(), chunk_rows: int = HOT_SERIES_ROWS, rows: int = 0
) -> DataFrame:
    """Add the away team's five-match form means and three-match away-win share."""
    means = _series_means(AWAY_FORM, "Away_Win", "Away_Last3_Losses", include_current)
    return with_trailing_means(matches, "AwayTeam", means, hot, chunk_rows, rows)


def with_form_differentials(df: DataFrame) -> DataFrame:
    """Home form minus away form; null when either side is null."""
    return df.withColumns(
        {
            "Diff_Goals": F.col("Home_FTHG") - F.col("Away_FTAG"),
            "Diff_Points": F.col("Home_Home_Pts") - F.col("Away_Away_Pts"),
            "Diff_Shots_Target": F.col("Home_HST") - F.col("Away_AST"),
        }
    )


def with_implied_probabilities(df: DataFrame) -> DataFrame:
    """Add 1/odds for home, draw and away (null for null or 0 odds) and the overround."""
    out = df.withColumns(
        {
            "Avg_Odds_Home_Prob": X.inverse_odds("B365H"),
            "Avg_Odds_Draw_Prob": X.inverse_odds("B365D"),
            "Avg_Odds_Away_Prob": X.inverse_odds("B365A"),
        }
    )
    return out.withColumn(
        "overround",
        F.col("Avg_Odds_Home_Prob") + F.col("Avg_Odds_Draw_Prob") + F.col("Avg_Odds_Away_Prob") - F.lit(1.0),
    )


def with_ratings(matches: DataFrame, ratings: DataFrame, ratings_bound: int | None) -> DataFrame:
    """Attach both teams' ratings by exact name and season, and the differences.

    ``ratings`` must hold one row per (Season, Team), as
    :func:`~matchform.operators.cleaning.clean_team_ratings` returns, so each
    match keeps exactly one row.
    """
    for side in ("Home", "Away"):
        matches = _with_side_ratings(matches, ratings, ratings_bound, side)
    return _with_rating_differences(matches)


def _with_side_ratings(matches: DataFrame, ratings: DataFrame, ratings_bound: int | None, side: str, rows: int = 0) -> DataFrame:
    """``rows`` bounds the matches; with many, both tables are dealt alike by season and team."""
    named = ratings.select("Season", F.col("Team").alias(f"{side}Team"), *[F.col(c).alias(f"{side}_FIFA_{c}") for c in RATING_VALUES])
    key = ["Season", f"{side}Team"]
    return lookup_join(dealt(matches, key, rows), dealt(named, key, rows), key, ratings_bound)


def _with_rating_differences(rated: DataFrame) -> DataFrame:
    return rated.withColumns(
        {
            f"Diff_FIFA_{c}": (F.col(f"Home_FIFA_{c}") - F.col(f"Away_FIFA_{c}")).cast("double")
            for c in RATING_VALUES
        }
    )


def feature_frame(
    latest: DataFrame,
    ratings: DataFrame | None = None,
    ratings_bound: int | None = None,
    include_current: bool = True,
    hot: HotSeries | None = None,
) -> DataFrame:
    """Every dated current match with all form, price and rating columns, nulls kept.

    Ratings too many for a broadcast are joined just before the form of the
    same team, so one shuffle by team serves both.
    """
    hot = hot or HotSeries()
    df = with_points(dated_matches(latest))
    shuffled = ratings is not None and not is_broadcast(ratings_bound)
    undealt = 0 if shuffled else hot.rows
    if shuffled:
        df = _with_side_ratings(df, ratings, ratings_bound, "Home", hot.rows)
    df = with_home_form(df, include_current, hot.home, hot.chunk_rows, undealt)
    if shuffled:
        df = _with_side_ratings(df, ratings, ratings_bound, "Away", hot.rows)
    df = with_away_form(df, include_current, hot.away, hot.chunk_rows, undealt)
    df = with_implied_probabilities(with_form_differentials(df))
    if shuffled:
        return _with_rating_differences(df)
    return df if ratings is None else with_ratings(df, ratings, ratings_bound)


def feature_columns(with_rating_features: bool = True) -> list[str]:
    return list(FEATURES if with_rating_features else FORM_FEATURES)


def finish_features(frame: DataFrame, with_rating_features: bool = True, keep=("match_id", "Season")) -> DataFrame:
    """Select the keys and the model features in model order, nulls set to 0."""
    cols = feature_columns(with_rating_features)
    return frame.select(*keep, *[F.col(c).cast("double").alias(c) for c in cols]).na.fill(0.0, subset=cols)


def match_features(
    latest: DataFrame,
    ratings: DataFrame | None = None,
    ratings_bound: int | None = None,
    include_current: bool = True,
    hot: HotSeries | None = None,
) -> DataFrame:
    """The model features of every dated current match, keyed by match_id and Season."""
    frame = feature_frame(latest, ratings, ratings_bound, include_current, hot)
    return finish_features(frame, ratings is not None)


def rolling_home_form(latest: DataFrame, include_current: bool = True, hot: HotSeries | None = None) -> DataFrame:
    hot = hot or HotSeries()
    df = with_home_form(with_points(dated_matches(latest)), include_current, hot.home, hot.chunk_rows, hot.rows)
    return df.select("match_id", "Season", "HomeTeam", *[name for name, _ in HOME_FORM])


def rolling_away_form(latest: DataFrame, include_current: bool = True, hot: HotSeries | None = None) -> DataFrame:
    hot = hot or HotSeries()
    df = with_away_form(with_points(dated_matches(latest)), include_current, hot.away, hot.chunk_rows, hot.rows)
    return df.select("match_id", "Season", "AwayTeam", *[name for name, _ in AWAY_FORM])


def recent_home_win_rate(latest: DataFrame, include_current: bool = True, hot: HotSeries | None = None) -> DataFrame:
    hot = hot or HotSeries()
    df = with_home_form(with_points(dated_matches(latest)), include_current, hot.home, hot.chunk_rows, hot.rows)
    return df.select("match_id", "Season", "HomeTeam", "Home_Last3_Wins")


def recent_away_win_rate(latest: DataFrame, include_current: bool = True, hot: HotSeries | None = None) -> DataFrame:
    hot = hot or HotSeries()
    df = with_away_form(with_points(dated_matches(latest)), include_current, hot.away, hot.chunk_rows, hot.rows)
    return df.select("match_id", "Season", "AwayTeam", "Away_Last3_Losses")


def form_differentials(latest: DataFrame, include_current: bool = True, hot: HotSeries | None = None) -> DataFrame:
    """Goal, shots-on-target and points form differences before any null is filled."""
    hot = hot or HotSeries()
    df = with_points(dated_matches(latest))
    df = with_home_form(df, include_current, hot.home, hot.chunk_rows, hot.rows)
    df = with_form_differentials(with_away_form(df, include_current, hot.away, hot.chunk_rows, hot.rows))
    return df.select("match_id", "Season", "Diff_Goals", "Diff_Shots_Target", "Diff_Points")


def implied_probabilities(latest: DataFrame) -> DataFrame:
    """Implied outcome probabilities of every current match and the bookmaker's overround."""
    return with_implied_probabilities(latest).select(
        "match_id", "Season", "Avg_Odds_Home_Prob", "Avg_Odds_Draw_Prob", "Avg_Odds_Away_Prob", "overround"
    )


def join_match_ratings(latest: DataFrame, ratings: DataFrame, ratings_bound: int | None) -> DataFrame:
    """Both teams' ratings and their differences for every current match."""
    df = with_ratings(latest, ratings, ratings_bound)
    return df.select(
        "match_id",
        "Season",
        *[f"Home_FIFA_{c}" for c in RATING_VALUES],
        *[f"Away_FIFA_{c}" for c in RATING_VALUES],
        *[f"Diff_FIFA_{c}" for c in RATING_VALUES],
    )


def feature_summary_by_season(frame: DataFrame, with_rating_features: bool = True) -> DataFrame:
    """Per season and feature: missing values before filling, and mean and spread after.

    The ten features are unpivoted into (Season, feature, raw value) rows and
    aggregated with partial aggregates, one pass over the feature frame.
    """
    cols = feature_columns(with_rating_features)
    long = frame.select(
        "Season",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("raw")) for c in cols])
        ).alias("_f"),
    ).select("Season", "_f.feature", "_f.raw")
    filled = F.coalesce(F.col("raw"), F.lit(0.0))
    return long.groupBy("Season", "feature").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("raw").isNull()).alias("nulls"),
        F.avg(filled).alias("mean"),
        F.stddev_pop(filled).alias("std"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the feature queries.


def _frame_sql(rows: int, include_current: bool) -> str:
    lo, hi = frame_bounds(rows, include_current)
    start = f"{-lo} PRECEDING"
    end = "CURRENT ROW" if hi == 0 else f"{-hi} PRECEDING"
    return f"ROWS BETWEEN {start} AND {end}"


def feature_frame_sql(include_current: bool = True) -> str:
    """CTEs ending in ``ff``: every dated current match with form, price and rating columns."""
    f5 = _frame_sql(FORM_ROWS, include_current)
    f3 = _frame_sql(WIN_RATE_ROWS, include_current)
    home = ",\n         ".join(
        f"CASE WHEN HomeTeam IS NOT NULL THEN avg({src}) OVER (hs {f5}) END AS {name}" for name, src in HOME_FORM
    )
    away = ",\n         ".join(
        f"CASE WHEN AwayTeam IS NOT NULL THEN avg({src}) OVER (aws {f5}) END AS {name}" for name, src in AWAY_FORM
    )
    home_ratings = ", ".join(f"hr.{c} AS Home_FIFA_{c}" for c in RATING_VALUES)
    away_ratings = ", ".join(f"ar.{c} AS Away_FIFA_{c}" for c in RATING_VALUES)
    return f"""{S.LATEST_RESULTS_CTE}, {S.CLEAN_RATINGS_CTE},
dm AS (
  SELECT *, {S.day_first_date('Date')} AS match_date,
         {S.match_points('FTR', 'H')} AS Home_Pts, {S.match_points('FTR', 'A')} AS Away_Pts,
         {S.result_flag('FTR', 'H')} AS Home_Win, {S.result_flag('FTR', 'A')} AS Away_Win
  FROM latest
), fm AS (
  SELECT *,
         {home},
         CASE WHEN HomeTeam IS NOT NULL THEN avg(Home_Win) OVER (hs {f3}) END AS Home_Last3_Wins,
         {away},
         CASE WHEN AwayTeam IS NOT NULL THEN avg(Away_Win) OVER (aws {f3}) END AS Away_Last3_Losses
  FROM dm WHERE match_date IS NOT NULL
  WINDOW hs AS (PARTITION BY Season, HomeTeam ORDER BY match_date, match_id),
         aws AS (PARTITION BY Season, AwayTeam ORDER BY match_date, match_id)
), ff AS (
  SELECT fm.*, Home_FTHG - Away_FTAG AS Diff_Goals, Home_Home_Pts - Away_Away_Pts AS Diff_Points,
         Home_HST - Away_AST AS Diff_Shots_Target, {S.inverse_odds('B365H')} AS Avg_Odds_Home_Prob,
         {home_ratings}, {away_ratings},
         {", ".join(f"CAST(hr.{c} - ar.{c} AS DOUBLE) AS Diff_FIFA_{c}" for c in RATING_VALUES)}
  FROM fm
  LEFT JOIN clean_ratings hr ON hr.Season = fm.Season AND hr.Team = fm.HomeTeam
  LEFT JOIN clean_ratings ar ON ar.Season = fm.Season AND ar.Team = fm.AwayTeam
)"""


def features_sql(include_current: bool = True, with_rating_features: bool = True) -> str:
    cols = ",\n       ".join(
        f"CAST(coalesce({c}, 0) AS DOUBLE) AS {c}" for c in feature_columns(with_rating_features)
    )
    return f"""WITH {feature_frame_sql(include_current)}
SELECT match_id, Season,
       {cols}
FROM ff"""


MATCH_FEATURES_SQL = features_sql(True, True)
PREMATCH_FEATURES_SQL = features_sql(False, True)
MATCH_FEATURES_WITHOUT_RATINGS_SQL = features_sql(True, False)

ROLLING_HOME_FORM_SQL = f"""WITH {feature_frame_sql(True)}
SELECT match_id, Season, HomeTeam, {", ".join(name for name, _ in HOME_FORM)} FROM ff"""

ROLLING_AWAY_FORM_SQL = f"""WITH {feature_frame_sql(True)}
SELECT match_id, Season, AwayTeam, {", ".join(name for name, _ in AWAY_FORM)} FROM ff"""

RECENT_HOME_WIN_RATE_SQL = f"""WITH {feature_frame_sql(True)}
SELECT match_id, Season, HomeTeam, Home_Last3_Wins FROM ff"""

RECENT_AWAY_WIN_RATE_SQL = f"""WITH {feature_frame_sql(True)}
SELECT match_id, Season, AwayTeam, Away_Last3_Losses FROM ff"""

FORM_DIFFERENTIALS_SQL = f"""WITH {feature_frame_sql(True)}
SELECT match_id, Season, Diff_Goals, Diff_Shots_Target, Diff_Points FROM ff"""

IMPLIED_PROBABILITIES_SQL = f"""WITH {S.LATEST_RESULTS_CTE}, p AS (
  SELECT match_id, Season, {S.inverse_odds('B365H')} AS Avg_Odds_Home_Prob,
         {S.inverse_odds('B365D')} AS Avg_Odds_Draw_Prob, {S.inverse_odds('B365A')} AS Avg_Odds_Away_Prob
  FROM latest
)
SELECT *, Avg_Odds_Home_Prob + Avg_Odds_Draw_Prob + Avg_Odds_Away_Prob - 1.0 AS overround FROM p"""

JOIN_MATCH_RATINGS_SQL = f"""WITH {S.LATEST_RESULTS_CTE}, {S.CLEAN_RATINGS_CTE}
SELECT m.match_id, m.Season,
       {", ".join(f"hr.{c} AS Home_FIFA_{c}" for c in RATING_VALUES)},
       {", ".join(f"ar.{c} AS Away_FIFA_{c}" for c in RATING_VALUES)},
       {", ".join(f"CAST(hr.{c} - ar.{c} AS DOUBLE) AS Diff_FIFA_{c}" for c in RATING_VALUES)}
FROM latest m
LEFT JOIN clean_ratings hr ON hr.Season = m.Season AND hr.Team = m.HomeTeam
LEFT JOIN clean_ratings ar ON ar.Season = m.Season AND ar.Team = m.AwayTeam"""

FEATURE_SUMMARY_BY_SEASON_SQL = f"""WITH {feature_frame_sql(True)}, long AS (
  {" UNION ALL ".join(f"SELECT Season, '{c}' AS feature, CAST({c} AS DOUBLE) AS raw FROM ff" for c in FEATURES)}
)
SELECT Season, feature, count(*) AS rows, count(*) FILTER (WHERE raw IS NULL) AS nulls,
       avg(coalesce(raw, 0)) AS mean, stddev_pop(coalesce(raw, 0)) AS std
FROM long GROUP BY Season, feature"""


# Per-venue form columns of the form table: (output name, home-series column, away-series column).
FORM_TABLE_COLUMNS = (
    ("goals_for", "Home_FTHG", "Away_FTAG"),
    ("goals_against", "Home_FTAG", "Away_FTHG"),
    ("shots_on_target_for", "Home_HST", "Away_AST"),
    ("shots_on_target_against", "Home_AST", "Away_HST"),
    ("points", "Home_Home_Pts", "Away_Away_Pts"),
)


def team_form_table(latest: DataFrame, hot: HotSeries | None = None) -> DataFrame:
    """Each team's current five-match form per season and venue, after its latest dated match.

    The windows are those of the match features (current match included);
    the latest row of each series is picked with a partial aggregate.
    """
    hot = hot or HotSeries()
    df = with_points(dated_matches(latest))
    parts = []
    for venue, team, fn, hot_keys, pick in (
        ("home", "HomeTeam", with_home_form, hot.home, 1),
        ("away", "AwayTeam", with_away_form, hot.away, 2),
    ):
        form = fn(df, True, hot_keys, hot.chunk_rows, hot.rows).filter(F.col(team).isNotNull())
        state = F.struct("match_date", "match_id", *[F.col(c[pick]).alias(c[0]) for c in FORM_TABLE_COLUMNS])
        last = form.groupBy("Season", F.col(team).alias("Team")).agg(
            F.count("*").alias("matches"), F.max(state).alias("_s")
        )
        parts.append(
            last.select(
                "Season",
                "Team",
                F.lit(venue).alias("venue"),
                "matches",
                F.col("_s.match_date").alias("last_match_date"),
                *[F.col(f"_s.{c[0]}").alias(c[0]) for c in FORM_TABLE_COLUMNS],
            )
        )
    return parts[0].unionByName(parts[1])


TEAM_FORM_TABLE_SQL = f"""WITH {feature_frame_sql(True)},
sides AS (
  SELECT Season, HomeTeam AS Team, 'home' AS venue, match_date, match_id,
         {", ".join(f"{h} AS {n}" for n, h, _ in FORM_TABLE_COLUMNS)},
         count(*) OVER (PARTITION BY Season, HomeTeam) AS matches
  FROM ff WHERE HomeTeam IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Season, HomeTeam ORDER BY match_date DESC, match_id DESC) = 1
  UNION ALL
  SELECT Season, AwayTeam, 'away', match_date, match_id,
         {", ".join(f"{a}" for _, _, a in FORM_TABLE_COLUMNS)},
         count(*) OVER (PARTITION BY Season, AwayTeam)
  FROM ff WHERE AwayTeam IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Season, AwayTeam ORDER BY match_date DESC, match_id DESC) = 1
)
SELECT Season, Team, venue, matches, match_date AS last_match_date,
       {", ".join(n for n, _, _ in FORM_TABLE_COLUMNS)}
FROM sides"""
