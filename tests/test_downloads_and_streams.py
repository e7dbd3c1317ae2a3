"""Downloaded files, the raw landing round trip, the upsert, and streaming and restart laws."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F
from matchform.plans import season_features as season_jobs
from matchform.sources import store, tables
from matchform.streaming import ingest as stream_ingest

FETCH = dt.datetime(2025, 12, 23, 5, 0, 0)

# Two made-up files in different layouts: a byte-order mark, carriage returns, NA,
# a short line, a bad number, a bad date and the trailing empty line.
FILE_A = [
    "\ufeffDiv,Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR,B365H\r",
    "RG1,08/08/2025,Alpha ,Beta,2,1,H,1.9\r",
    "RG1,09/08/2025,Gamma,Delta,NA,0,,2.5\r",
    "RG1,10/08/2025,Gamma,Beta,1,1\r",
    "RG1,11/08/2025,Beta,Alpha,x,1,A,3.0\r",
    "",
]
FILE_B = [
    "Date,Div,AwayTeam,HomeTeam,FTAG,FTHG,FTR,B365H,AvgH",
    "12/08/25,RG2,Alpha,Delta,0,3,H,N/A,2.1",
    "31/02/2025,RG2,Beta,Gamma,1,0,A,2.2,2.3",
    "",
]


def _lines(spark):
    rows = [("RG1_2025_2026_g0.csv", FETCH, i + 1, t) for i, t in enumerate(FILE_A)]
    rows += [("RG2_2025_2026_g1.csv", FETCH, i + 1, t) for i, t in enumerate(FILE_B)]
    return spark.createDataFrame(rows, "file_name string, fetched_at timestamp_ntz, line_no int, line string")


def _store(spark):
    rows = [
        (1, dt.datetime(2025, 8, 20), "2025-2026", "RG1", "08/08/2025", "Alpha ", "Beta", 0, 0, "D", 1, 1, 2.0, 3.0, 4.0),
        (2, dt.datetime(2025, 8, 20), "2025-2026", "RG1", "01/08/2025", "Omega", "Beta", 1, 0, "H", 1, 1, 2.0, 3.0, 4.0),
        (3, dt.datetime(2025, 8, 20), "2025-2026", "RG1", "02/08/2025", None, "Beta", 1, 0, "H", 1, 1, 2.0, 3.0, 4.0),
    ]
    cols = (
        "match_id bigint, loaded_at timestamp_ntz, Season string, Div string, Date string, HomeTeam string, "
        "AwayTeam string, FTHG int, FTAG int, FTR string, HST int, AST int, B365H double, B365D double, B365A double"
    )
    return spark.createDataFrame(rows, cols)


def test_publish_switches_versions_whole(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="store-"), "t")
    store.publish(spark.range(3), root)
    store.publish(spark.range(5), root)
    assert store.read_current(spark, root).count() == 5


def _land(df, folder, name, part):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet", f"part={part}"))


def test_interrupted_season_build_resumes_to_the_clean_result(spark, sf_small):
    root = os.path.join(tempfile.mkdtemp(prefix="seasons-"), "t")
    partial = season_jobs.restart_season_features(spark, sf_small, root, stop_after=3)
    assert partial.select("Season").distinct().count() == 3
    resumed = season_jobs.restart_season_features(spark, sf_small, root)
    clean = season_jobs.build_season_features(spark, sf_small, os.path.join(tempfile.mkdtemp(prefix="seasons-"), "c"))
    assert resumed.exceptAll(clean).count() == 0 and clean.exceptAll(resumed).count() == 0


def test_rebuilding_one_season_replaces_only_that_season(spark, sf_small):
    root = os.path.join(tempfile.mkdtemp(prefix="seasons-"), "t")
    season_jobs.build_season_features(spark, sf_small, root)
    before = spark.read.parquet(root).filter(F.col("Season") != "2020-2021").collect()
    season_jobs.build_season_features(spark, sf_small, root, seasons=["2020-2021"])
    after = spark.read.parquet(root)
    assert sorted(map(tuple, after.filter(F.col("Season") != "2020-2021").collect())) == sorted(map(tuple, before))
    assert after.filter(F.col("Season") == "2020-2021").count() > 0


def test_a_batch_writes_only_the_seasons_it_touches(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "Season string, n int")
    root = str(tmp_path / "table")
    store.publish_parts(rows, root, "Season")
    before = store.current_parts(spark, root)
    store.publish_parts(spark.createDataFrame([("b", 4), ("c", 5)], "Season string, n int"), root, "Season")
    after = store.current_parts(spark, root)
    assert after["part=a"] == before["part=a"] and after["part=b"] != before["part=b"]
    assert sorted(map(tuple, store.read_parts(spark, root).collect())) == [("a", 1), ("a", 2), ("b", 4), ("c", 5)]


def test_new_results_alone_bring_new_bets(spark, sf_small, tmp_path):
    results, day = tables.match_results(spark, sf_small), F.to_date("loaded_at")
    last = results.agg(F.max(day)).first()[0]
    for name in ("fixture_odds", "team_ratings"):
        tables.read_table(spark, sf_small, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    landed = str(tmp_path / "match_results.parquet")
    results.where(day < F.lit(last)).write.parquet(landed)
    root = str(tmp_path / "bets")
    first = stream_ingest.stream_value_bets(spark, str(tmp_path), root).select("batch").distinct().count()
    results.where(day == F.lit(last)).write.mode("append").parquet(landed)
    found = stream_ingest.stream_value_bets(spark, str(tmp_path), root)
    later = found.where(F.col("batch") >= first)
    assert later.count() > 0 and later.join(results, "match_id").count() == 0
    assert later.agg(F.min(F.to_date("results_through"))).first()[0] == last
