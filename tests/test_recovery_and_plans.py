"""Replayed and interrupted jobs, price changes with missing prices, and what queries read."""

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from matchform.operators import analytics
from matchform.plans import analytics as analytics_jobs
from matchform.plans import data_quality
from matchform.plans import season_features as season_jobs
from matchform.streaming import ingest as stream_ingest


def test_a_season_folder_without_its_marker_is_built_again(spark, sf_small):
    root = os.path.join(tempfile.mkdtemp(prefix="seasons-"), "t")
    whole = season_jobs.restart_season_features(spark, sf_small, root, stop_after=1)
    season = whole.first().Season
    rows = whole.filter(F.col("Season") == season).count()
    stale = os.path.join(tempfile.mkdtemp(prefix="seasons-"), "t")
    whole.drop("Season").limit(3).write.parquet(f"{stale}/Season={season}")
    assert season_jobs.restart_season_features(spark, sf_small, stale, stop_after=1).count() == rows > 3


def test_a_price_of_zero_has_no_change(spark):
    schema = "match_id long, captured_at timestamp, B365H double, B365D double, B365A double"
    day = lambda n: __import__("datetime").datetime(2025, 9, n)
    rows = [(m, day(d), p, 3.0, 3.0) for m, prices in enumerate([(2.0, 3.0), (2.0, 0.0), (0.0, 2.0), (None, 2.0)]) for d, p in zip((1, 8), prices)]
    moved = analytics.odds_movement(spark.createDataFrame(rows, schema))
    assert {r.match_id: r.home_change for r in moved.collect()} == {0: 0.5, 1: None, 2: None, 3: None}


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (data_quality.match_points, {"match_id", "loaded_at", "Season", "FTR"}),
        (analytics_jobs.league_table, {"match_id", "loaded_at", "Div", "Season", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "FTR"}),
    ],
)
def test_current_results_read_only_the_columns_in_use(spark, sf_small, query, columns):
    plan = query(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    for schema in re.findall(r"ReadSchema: struct<(.*?)>", plan):
        assert {part.split(":")[0] for part in schema.split(",")} <= columns


def test_python_runs_on_distinct_team_names_only(spark, sf_small):
    plan = data_quality.team_name_variants(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"ArrowEvalPython|BatchEvalPython", plan)) == 1
    assert "Aggregate" in plan[re.search(r"ArrowEvalPython|BatchEvalPython", plan).end() :]


def test_a_late_old_snapshot_is_not_priced_again(spark):
    schema = "match_id long, captured_at timestamp, Season string, Date string, Time string, Div string, HomeTeam string, AwayTeam string, " + ", ".join(
        f"{c} double" for c in ("B365H", "B365D", "B365A", "AvgH", "AvgD", "AvgA")
    )
    day = lambda n: __import__("datetime").datetime(2025, 9, n)
    odds = lambda *rows: spark.createDataFrame([(m, day(d), "2025-2026", "20/09/2025", None, "D1", "A", "B", *[2.0] * 6) for m, d in rows], schema)
    root = tempfile.mkdtemp(prefix="prices-")
    priced = lambda batch, n: sorted((r.match_id, r.captured_at.day) for r in stream_ingest.snapshots_to_price(spark, batch, n, root, False).collect())
    assert priced(odds((1, 8), (2, 1)), 0) == [(1, 8), (2, 1)]
    late = odds((1, 1), (2, 8), (3, 1), (3, 8))
    assert priced(late, 1) == [(2, 8), (3, 8)] == priced(late, 1)
