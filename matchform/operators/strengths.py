"""Team strengths from results alone: a ridge regression of goal differences in each season.

A season's home advantage h and strengths s minimize the squared errors of
``h + s_home - s_away`` against the goal differences, plus the squared strengths.
For a given h the strengths solve a sparse linear system with a row for each
team, and they are linear in h.  So two systems are solved side by side by
conjugate gradients, and h follows from their sums.

Teams that no chain of matches links do not touch each other's equations.  So
each group of linked teams, a league as a rule, is solved by itself inside one
task.  A group of very many matches is solved across tasks instead, where each
round is one join of the pairs that met with their strengths.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.operators.components import connected_components
from matchform.session import saved

# The squared residual, relative to the squared goal differences, that is good enough.
TOLERANCE = 1e-14
MOST_ROUNDS = 500
SIDES = ("goals", "home")
# Leagues of more matches are solved across tasks.
LEAGUE_MATCHES = 1_000_000
# Matches of whole leagues that one task takes at a time, about.
SHARE_MATCHES = 200_000
SOLVED = "Season string, Team string, matches bigint, home double, goals_x double, home_x double"


def _by_season(df: DataFrame, **sums) -> dict:
    """The sums of each season; there are as many as there have been years."""
    return {r.Season: r for r in df.groupBy("Season").agg(*[F.sum(value).alias(name) for name, value in sums.items()]).collect()}


def _factor(values: dict[str, float]):
    """Each season's number as a column."""
    pairs = [F.lit(x) for season, value in values.items() for x in (season, float(value))]
    return F.coalesce(F.element_at(F.create_map(*pairs), F.col("Season")), F.lit(0.0))


def _ratio(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return np.divide(part, whole, out=np.zeros_like(part), where=whole > 0)


def _solve_leagues(rows: pd.DataFrame) -> pd.DataFrame:
    """Both solutions for every team of some whole leagues; each league takes steps of its own."""
    sides = pd.concat([rows[["Season", "league", side]].set_axis(["Season", "league", "Team"], axis=1) for side in ("HomeTeam", "AwayTeam")])
    team = sides.groupby(["Season", "Team"], sort=False).ngroup().to_numpy()
    teams = sides[~pd.Series(team).duplicated().to_numpy()]
    league = pd.factorize(teams["league"])[0]
    home, away = np.split(team, 2)

    def summed(at: np.ndarray, values: np.ndarray, size: int = len(teams)) -> np.ndarray:
        return np.column_stack([np.bincount(at, column, size) for column in values.T])

    goals = np.column_stack([rows["margin"].to_numpy(float), np.ones(len(rows))])
    target = summed(home, goals) - summed(away, goals)
    apart = home != away
    one, other = home[apart], away[apart]
    met = np.bincount(one, minlength=len(teams)) + np.bincount(other, minlength=len(teams))
    found, left, ahead = np.zeros_like(target), target.copy(), target.copy()
    size = first = summed(league, left**2)
    for _ in range(20 * MOST_ROUNDS):
        # A league is small, so it can be solved nearly exactly.
        if (size <= TOLERANCE**1.5 * first).all():
            break
        applied = (1 + met)[:, None] * ahead - summed(one, ahead[other]) - summed(other, ahead[one])
        step = _ratio(size, summed(league, ahead * applied))[league]
        found += step * ahead
        left -= step * applied
        before, size = size, summed(league, left**2)
        ahead = left + _ratio(size, before)[league] * ahead
    else:
        raise RuntimeError("the strengths of a league didn't settle")
    matches = np.bincount(team, minlength=len(teams))
    return pd.DataFrame({"Season": teams["Season"], "Team": teams["Team"], "matches": matches, "home": target[:, 1], "goals_x": found[:, 0], "home_x": found[:, 1]})


def _solve_across_tasks(played: DataFrame) -> DataFrame:
    """Both solutions for every team of leagues of any size."""
    seen = [
        played.select("Season", F.col(own).alias("Team"), F.col(other).alias("other"), (sign * F.col("margin")).alias("goals"), F.lit(sign).alias("home"))
        for own, other, sign in (("HomeTeam", "AwayTeam", 1), ("AwayTeam", "HomeTeam", -1))
    ]
    pairs = seen[0].unionAll(seen[1]).groupBy("Season", "Team", "other").agg(F.count("*").alias("n"), F.sum("goals").alias("goals"), F.sum("home").alias("home"))
    pairs = saved(pairs, "team_pairs")
    own = F.when(F.col("Team") == F.col("other"), F.col("n")).otherwise(0)
    teams = pairs.groupBy("Season", "Team").agg(F.sum("n").alias("matches"), F.sum(F.col("n") - own).alias("met"), *[F.sum(c).cast("double").alias(c) for c in SIDES])
    state = teams.withColumns({f"{c}_{part}": F.lit(0.0) if part == "x" else F.col(c) for c in SIDES for part in "xrp"})
    state = saved(state, "team_strengths")
    squares = lambda df: _by_season(df, **{c: F.col(f"{c}_r") ** 2 for c in SIDES})
    size = first = squares(state)
    for _ in range(MOST_ROUNDS):
        if all(row[c] <= TOLERANCE * first[season][c] for season, row in size.items() for c in SIDES):
            break
        ahead = state.select("Season", F.col("Team").alias("other"), *[f"{c}_p" for c in SIDES])
        near = pairs.where("Team <> other").select("Season", "Team", "other", "n").join(ahead, ["Season", "other"])
        near = near.groupBy("Season", "Team").agg(*[F.sum(F.col("n") * F.col(f"{c}_p")).alias(f"{c}_near") for c in SIDES])
        applied = {f"{c}_q": (1 + F.col("met")) * F.col(f"{c}_p") - F.coalesce(f"{c}_near", F.lit(0.0)) for c in SIDES}
        state = saved(state.join(near, ["Season", "Team"], "left").withColumns(applied).drop(*[f"{c}_near" for c in SIDES]), "team_strengths")
        along = _by_season(state, **{c: F.col(f"{c}_p") * F.col(f"{c}_q") for c in SIDES})
        step = {c: _factor({s: size[s][c] / row[c] if row[c] > 0 else 0 for s, row in along.items()}) for c in SIDES}
        state = state.withColumns({f"{c}_x": F.col(f"{c}_x") + step[c] * F.col(f"{c}_p") for c in SIDES})
        state = state.withColumns({f"{c}_r": F.col(f"{c}_r") - step[c] * F.col(f"{c}_q") for c in SIDES})
        before, size = size, squares(state)
        keep = {c: _factor({s: row[c] / before[s][c] if before[s][c] > 0 else 0 for s, row in size.items()}) for c in SIDES}
        state = state.withColumns({f"{c}_p": F.col(f"{c}_r") + keep[c] * F.col(f"{c}_p") for c in SIDES}).drop(*[f"{c}_q" for c in SIDES])
    else:
        raise RuntimeError(f"team strengths didn't settle in {MOST_ROUNDS} rounds")
    return state.select("Season", "Team", "matches", "home", "goals_x", "home_x")


def team_strengths(matches: DataFrame, league_matches: int = LEAGUE_MATCHES) -> DataFrame:
    """For each Season and Team that played: matches, strength in goals and the season's home_advantage.

    ``matches`` are current results; those without a team or a score are left
    out.  A team that met itself gains nothing by it.  Leagues of more than
    ``league_matches`` matches are solved across tasks.
    """
    played = matches.select("Season", "HomeTeam", "AwayTeam", (F.col("FTHG") - F.col("FTAG")).alias("margin")).dropna()
    played = saved(played, "team_matches")
    # Two teams that share a number only join their leagues, which changes no strength.
    number = {side: F.xxhash64("Season", side) for side in ("HomeTeam", "AwayTeam")}
    leagues = connected_components(played.select(number["HomeTeam"].alias("u"), number["AwayTeam"].alias("v")))
    leagues = leagues.select(F.col("node").alias("team"), F.col("root").alias("league"))
    league = F.coalesce("league", "team").alias("league")
    sizes = played.groupBy(number["HomeTeam"].alias("team")).count().join(leagues, "team", "left").groupBy(league).agg(F.sum("count").alias("n"))
    # At most one for every ``league_matches`` matches.
    large = [r.league for r in sizes.where(F.col("n") > league_matches).collect()]
    placed = played.withColumn("team", number["HomeTeam"]).join(leagues, "team", "left").select(*played.columns, league)
    share = F.pmod("league", F.lit(played.count() // SHARE_MATCHES + 1))
    state = placed.where(~F.col("league").isin(large)).groupBy(share).applyInPandas(_solve_leagues, SOLVED)
    if large:
        state = state.unionByName(_solve_across_tasks(placed.where(F.col("league").isin(large)).drop("league")))
    state = saved(state, "team_strengths")
    # Each match counts once in ``played`` and twice among the teams.
    sums = _by_season(state, goals=F.col("home") * F.col("goals_x"), home=F.col("home") * F.col("home_x"))
    totals = _by_season(played, margin=F.col("margin"), n=F.lit(1))
    advantage = {s: (row.margin - sums[s].goals) / (row.n - sums[s].home) for s, row in totals.items()}
    h = _factor(advantage) if advantage else F.lit(0.0)
    return state.select("Season", "Team", "matches", (F.col("goals_x") - h * F.col("home_x")).alias("strength"), h.alias("home_advantage"))
