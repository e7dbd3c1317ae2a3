"""Steps that keep memory and shuffles small on large tables give the same rows as the plain ones."""

import datetime as dt
import re

import numpy as np
import pytest

from matchform.operators import cleaning, linkage, windows
from matchform.operators import features as feat
from matchform.operators import training as tr
from matchform.plans import season_files
from matchform.plans import training as training_jobs
from matchform.plans.inputs import feature_inputs
from matchform.sources import tables


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("most_repeated", [0, 100])
def test_only_repeated_matches_are_compared(spark, most_repeated):
    # Made-up landings: match 1 comes once, 2 twice, 3 three times with a copy, and two have no id.
    day = lambda n: dt.datetime(2025, 1, n)
    rows = [(1, day(1), "a"), (2, day(1), "b"), (2, day(2), None), (3, day(3), "d"), (3, day(3), "d"), (3, day(1), "e"), (None, day(1), "f"), (None, day(2), "g")]
    landed = spark.createDataFrame(rows, "match_id long, loaded_at timestamp, HomeTeam string")
    current = cleaning.latest_of_repeated(landed, "match_id", "loaded_at", most_repeated)
    assert sorted_rows(current) == sorted([(1, day(1), "a"), (2, day(2), None), (3, day(3), "d"), (None, day(2), "g")], key=str)


def test_matches_landed_once_are_not_shuffled(spark, sf_small):
    plan = feature_inputs(spark, sf_small).latest._jdf.queryExecution().executedPlan().toString()
    once = re.split(r"SortAggregate|HashAggregate", plan)[0]
    assert "Union" in once and "Scan parquet" in once and "Exchange hashpartitioning" not in once


def test_result_shares_need_no_features(spark, sf_small):
    plan = training_jobs.class_distribution(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    read = {part.split(":")[0] for schema in re.findall(r"ReadSchema: struct<(.*?)>", plan) for part in schema.split(",")}
    assert "InMemoryRelation" not in plan and read == {"match_id", "loaded_at", "Season", "Date", "FTR"}


@pytest.mark.parametrize("hot_rows", [5, 12, 10_000])
def test_long_series_are_found_by_group_counts(spark, sf_small, hot_rows):
    raw = tables.match_results(spark, sf_small)
    found = windows.hot_series_by_venue(raw, hot_rows)
    assert {side: sorted(keys) for side, keys in found.items()} == {side: sorted(windows.hot_series(raw, side, hot_rows)) for side in found}


def test_shuffled_ratings_give_the_same_features(spark, odd_dir):
    f = feature_inputs(spark, odd_dir)
    small, large = (feat.match_features(f.latest, f.ratings, bound, True, f.hot) for bound in (f.ratings_bound, None))
    assert sorted_rows(large) == sorted_rows(small)


def test_stored_training_rows_are_those_of_a_single_pass(spark, sf_small):
    for current in (True, False):
        stored = training_jobs.labelled_rows(spark, sf_small, current)
        assert "InMemoryRelation" not in stored._jdf.queryExecution().withCachedData().toString()
        assert sorted_rows(stored) == sorted_rows(training_jobs.labelled_matches(spark, sf_small, current))


def test_sorts_of_large_tables_get_tasks_by_their_rows(spark, sf_small, monkeypatch):
    monkeypatch.setattr(windows.dealt, "__defaults__", (200,))
    f = feature_inputs(spark, sf_small)
    rows = f.hot.rows
    wanted = max(-(-rows // 200), spark.sparkContext.defaultParallelism)
    for bound in (f.ratings_bound, None):
        frame = feat.match_features(f.latest, f.ratings, bound, True, f.hot)
        plan = frame._jdf.queryExecution().executedPlan().toString()
        for team in ("HomeTeam", "AwayTeam"):
            # One exchange of the matches for each venue, the ratings have their own.
            dealt = re.findall(rf"Exchange hashpartitioning\(Season#\d+, {team}#\d+(?:, _salt#\d+L)?, (\d+)\)", plan)
            assert dealt == [str(wanted)] * (1 if bound else 2)
    plain = feat.match_features(f.latest, f.ratings, f.ratings_bound, True, feat.HotSeries())
    assert sorted_rows(frame) == sorted_rows(plain)


def test_rows_are_not_moved_to_find_their_folds(spark, sf_small):
    rows = tr.train_rows(training_jobs.labelled_rows(spark, sf_small))
    placed = tr.with_folds(rows)
    assert "Exchange hashpartitioning" not in placed._jdf.queryExecution().executedPlan().toString()
    assert placed.columns == [*rows.columns, "fold"] and placed.count() == rows.count()


def test_only_ids_of_downloaded_matches_are_looked_up(spark, sf_small, monkeypatch):
    asked = []
    find = linkage.with_lasting_ids
    monkeypatch.setattr(linkage, "with_lasting_ids", lambda matches, known: asked.append((matches, known)) or find(matches, known))
    season_files.downloaded_matches(spark, sf_small)
    [(matches, known)] = asked
    assert known.count() and known.join(matches, list(linkage.MATCH_KEY), "left_anti").isEmpty()
