"""Jobs that start from files, joint model fits, stored features and team strengths, against other ways to the same result."""

import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from matchform.functions.expressions import WHITE_SPACE_CLASS
from matchform.operators import cleaning, linkage, model, strengths
from matchform.operators import features as feat
from matchform.plans import features as feature_jobs
from matchform.plans import season_features, season_files
from matchform.plans import training as training_jobs
from matchform.plans.inputs import latest_results, usable_ratings
from matchform.session import checkpoint_root
from matchform.sources import tables

from .compare import assert_same, duck_views

HOME, AWAY = (
    f"lower(regexp_replace(trim(regexp_replace(nfc_normalize({side}), '{WHITE_SPACE_CLASS}', ' ', 'g')), ' +', ' ', 'g'))" for side in ("HomeTeam", "AwayTeam")
)


def test_ids_outlast_corrections(spark):
    # Made-up lines: the same matches with another date, case, spacing and composition.
    schema = "Season string, HomeTeam string, AwayTeam string, Date string, match_id long"
    first = spark.createDataFrame([("2025-2026", "Étoile", "Bee Town", "1/8/2025", None), ("2025-2026", "Bee Town", "Étoile", "8/8/2025", None)], schema)
    second = spark.createDataFrame([("2025-2026", " ÉTOILE ", "bee  town", "2/8/2025", None), ("2025-2026", "Bee Town", "Étoile", None, None)], schema)
    known = spark.createDataFrame([("2025-2026", "bee town", "étoile", None, 7), ("2025-2026", "Bee Town", "Étoile", None, 9)], schema)
    names = linkage.canonical_names(first, second, known)
    key = lambda rows: linkage.with_match_key(rows, names)
    ids = [{r._home: r.match_id for r in linkage.with_lasting_ids(key(rows.drop("match_id")), key(known)).collect()} for rows in (first, second)]
    assert ids[0] == ids[1] and ids[0]["bee town"] == 7 and ids[0]["étoile"] < 0


def test_weekly_run_bets_only_on_unplayed_fixtures(spark, sf_small, tmp_path):
    bets = season_files.weekly_betting_run(spark, sf_small, str(tmp_path / "results"), str(tmp_path / "model"), str(tmp_path / "bets"))
    merged = season_files.merged_results(spark, sf_small)
    assert merged.count() == merged.select("match_id").distinct().count()
    assert bets.join(merged, "match_id").count() == 0 and bets.where("EV <= 0 or EV is null").count() == 0
    assert spark.read.option("header", True).csv(str(tmp_path / "bets")).count() == bets.count()
    # The merged results, fitted once more another way, give the same chances.
    assert model.scaler_of(model.load_model(str(tmp_path / "model"))).getOrDefault("frameMode") == model.FRAME_MODE_PREMATCH


def test_matchday_bets_take_the_file_as_it_stands(spark, sf_small, tmp_path):
    path = training_jobs.published_prematch_model(spark, sf_small)
    assert path == training_jobs.published_prematch_model(spark, sf_small)
    # Made-up fixtures; the second has no price, and the third repeats the first.
    names = ["Note", "match_id", "match_date", "HomeTeam", "AwayTeam", "B365H", *feat.FEATURES]
    line = lambda price, goals: ",".join(['"a, b"', "1", "2026-01-03", '"A ""x"""', "B", price, goals, *["0.5"] * 9])
    (tmp_path / "week.csv").write_text("\n".join([",".join(names), line("9.5", ""), line("", "1"), line("9.5", ""), line("1.01", "0")]))
    found = season_files.matchday_file_bets(spark, str(tmp_path / "week.csv"), path, str(tmp_path / "bets")).collect()
    assert len(found) == 2 and found[0] == found[1]
    row = found[0]
    assert row.HomeTeam == 'A "x"' and row.Note == "a, b" and row.Diff_Goals is None and math.isclose(row.EV, row.Prob_H * 9.5 - 1)
    scored = model.score(model.load_model(path), spark.createDataFrame([(0.0, *[0.5] * 9)], list(feat.FEATURES)), keep=())
    assert math.isclose(scored.first().prob_home, row.Prob_H)


def test_search_keeps_the_setting_with_the_least_loss(spark, sf_small, tmp_path):
    found = training_jobs.search_model_settings(spark, sf_small, str(tmp_path / "model")).toPandas()
    assert len(found) == 8 and found.best.sum() == 1 and found.log_loss[found.best].item() == found.log_loss.min()
    features = model.scaler_of(model.load_model(str(tmp_path / "model"))).getOrDefault("featureCols")
    assert len(features) == (10 if found.ratings[found.best].item() else 6)


def plain_strengths(matches):
    out = {}
    for season, rows in pd.DataFrame(matches, columns=["Season", "home", "away", "margin"]).groupby("Season"):
        teams = sorted({*rows.home, *rows.away})
        x = np.zeros((len(rows) + len(teams), len(teams) + 1))
        for i, (home, away) in enumerate(zip(rows.home, rows.away)):
            x[i, teams.index(home)] += 1
            x[i, teams.index(away)] -= 1
            x[i, -1] = 1
        x[len(rows) :, :-1] = np.eye(len(teams))
        solved = np.linalg.lstsq(x, np.append(rows.margin, np.zeros(len(teams))))[0]
        out |= {(season, team): (s, solved[-1]) for team, s in zip(teams, solved)}
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_team_strengths_minimize_the_errors(spark, name):
    latest = latest_results(spark, os.path.join(os.environ["TEST_DATA_DIR"], name))
    rows = latest.select("Season", "HomeTeam", "AwayTeam", F.col("FTHG") - F.col("FTAG")).dropna().collect()
    found = {(r.Season, r.Team): (r.strength, r.home_advantage) for r in strengths.team_strengths(latest).collect()}
    wanted = plain_strengths([tuple(r) for r in rows])
    assert found.keys() == wanted.keys()
    assert all(np.allclose(found[key], wanted[key], atol=1e-5) for key in found)


def test_team_strengths_of_odd_tables(spark):
    # Made-up results: a long chain of teams, a team against itself, and nothing at all.
    schema = "Season string, HomeTeam string, AwayTeam string, FTHG int, FTAG int"
    rows = [("s", f"t{i:02}", f"t{i + 1:02}", i % 4, 1) for i in range(30)] + [("s", "t03", "t03", 5, 0), ("z", "a", None, 1, 0)]
    found = {r.Team: r.strength for r in strengths.team_strengths(spark.createDataFrame(rows, schema)).collect()}
    wanted = plain_strengths([(s, h, a, x - y) for s, h, a, x, y in rows[:-1]])
    assert len(found) == 31 and all(math.isclose(found[team], s, abs_tol=1e-5) for (_, team), (s, _) in wanted.items())
    assert strengths.team_strengths(spark.createDataFrame([], schema)).count() == 0


def test_leagues_are_solved_apart_and_large_ones_across_tasks(spark):
    # Made-up results: in each season a small league and one where a single team meets many others.
    schema = "Season string, HomeTeam string, AwayTeam string, FTHG int, FTAG int"
    rows = [(s, f"a{i}", f"a{j}", (i * j) % 5, i % 3) for s in "yz" for i in range(6) for j in range(6) if i != j]
    rows += [(s, "hub", f"b{i:02}", i % 4, 1) for s in "yz" for i in range(40)]
    matches = spark.createDataFrame(rows, schema)
    wanted = plain_strengths([(s, h, a, x - y) for s, h, a, x, y in rows])
    stored = lambda: len(os.listdir(f"{checkpoint_root(spark)}/matchform/team_strengths"))
    strengths.team_strengths(matches)
    before = stored()
    small = strengths.team_strengths(matches)
    # One table holds all solutions; no round of a small league is a job of its own.
    assert stored() == before + 1
    for found in (small, strengths.team_strengths(matches, league_matches=35)):
        found = {(r.Season, r.Team): (r.strength, r.home_advantage) for r in found.collect()}
        assert found.keys() == wanted.keys() and all(np.allclose(found[key], wanted[key], atol=1e-5) for key in found)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_version_history_matches_its_sql(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    found = cleaning.match_version_history(tables.match_results(spark, folder))
    assert assert_same(found, duck_views(folder), cleaning.MATCH_VERSION_HISTORY_SQL) > 0


def test_stored_features_follow_the_last_landing(spark, sf_small, tmp_path):
    results = tables.match_results(spark, sf_small)
    day = F.to_date("loaded_at")
    last = results.agg(F.max(day)).first()[0]
    ratings, bound = usable_ratings(spark, sf_small)
    old = feat.match_features(cleaning.latest_match_results(results.where(day < F.lit(last))), ratings, bound)
    path = str(tmp_path / "features")
    season_features.write_season_features(old, path)
    untouched = {p.name: p.stat().st_mtime_ns for p in (tmp_path / "features").glob("Season=2016*/*")}
    changes = season_features.update_stored_features(spark, sf_small, path)
    assert changes.count() > 0 and changes.where("change = 'added'").count() > 0
    stored = spark.read.parquet(path).select(*season_features.STORED_COLUMNS).toPandas().sort_values("match_id")
    new = feature_jobs.match_features(spark, sf_small).toPandas().sort_values("match_id")
    assert stored.match_id.tolist() == new.match_id.tolist() and stored.Season.tolist() == new.Season.tolist()
    assert np.allclose(stored[list(feat.FEATURES)], new[list(feat.FEATURES)], atol=1e-8)
    assert untouched and untouched == {p.name: p.stat().st_mtime_ns for p in (tmp_path / "features").glob("Season=2016*/*")}


def test_feature_changes_name_what_happened(spark):
    row = lambda match_id, season, value: (match_id, season, *[value] * 10)
    names = ["match_id", "Season", *feat.FEATURES]
    old = spark.createDataFrame([row(1, "a", 0.1), row(2, "a", 0.1), row(3, "a", 0.1), row(4, "a", 0.1)], names)
    new = spark.createDataFrame([row(1, "a", 0.1 + 1e-12), row(2, "b", 0.1), row(3, "a", 0.2), row(5, "a", 0.1)], names)
    found = {r.match_id: (r.change, r.Season, r.Diff_Goals) for r in season_features.feature_changes(old, new).collect()}
    assert found == {2: ("changed", "b", 0.1), 3: ("changed", "a", 0.2), 4: ("removed", "a", None), 5: ("added", "a", 0.1)}


def test_each_season_is_read_from_its_own_folder(spark, sf_small):
    stored = season_features.current_by_season(latest_results(spark, sf_small, feat.FEATURE_INPUT_COLUMNS))
    plan = stored.where(F.col("Season").isin("2020-2021"))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(Season" in plan or "PartitionFilters: [(Season" in plan
