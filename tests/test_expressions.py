"""Scalar expressions on small hand-made rows, including the awkward ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from matchform.functions import expressions as X


def test_day_first_dates(spark):
    rows = ["06/08/2021", "6/8/2021", "06/08/21", " 6/8/21 ", "31/02/2021", "TBC", None, "", "08/06/2021x", "29/02/20"]
    df = spark.createDataFrame([(r,) for r in rows], "d string")
    got = [r[0] for r in df.select(X.day_first_date("d")).collect()]
    aug6 = dt.date(2021, 8, 6)
    assert got == [aug6, aug6, aug6, aug6, None, None, None, None, None, dt.date(2020, 2, 29)]


def test_dates_without_outer_space_are_read_without_stripping(spark):
    df = spark.createDataFrame([("06/08/2021\n",), ("06/08/2021\n1",), ("31/02/21",)], "d string")
    dates = df.select(X.day_first_date("d").alias("date"))
    assert [r.date for r in dates.collect()] == [dt.date(2021, 8, 6), None, None]
    assert "CASE WHEN RLIKE(d#" in dates._jdf.queryExecution().optimizedPlan().toString()


def test_strip_outer_space_keeps_inner_text(spark):
    df = spark.createDataFrame([("\t Queen's Park　",), ("  B ",), ("A B",), (None,)], "t string")
    got = [r[0] for r in df.select(X.strip_outer_space("t")).collect()]
    assert got == ["Queen's Park", "B", "A B", None]


def test_points_flags_and_codes(spark):
    df = spark.createDataFrame([("H",), ("D",), ("A",), (None,), ("X",), ("h",)], "r string")
    got = df.select(
        X.match_points("r", "H"), X.match_points("r", "A"), X.result_flag("r", "H"), X.result_flag("r", "A"),
        X.encode_result("r"),
    ).collect()
    assert [tuple(r) for r in got] == [
        (3, 0, 1, 0, 0.0),
        (1, 1, 0, 0, 1.0),
        (0, 3, 0, 1, 2.0),
        (0, 0, 0, 0, None),
        (0, 0, 0, 0, None),
        (0, 0, 0, 0, None),
    ]


def test_inverse_odds_treats_zero_as_missing(spark):
    df = spark.createDataFrame([(2.0,), (None,), (0.0,)], "o double")
    assert [r[0] for r in df.select(X.inverse_odds("o")).collect()] == [0.5, None, None]


def test_expected_value_and_positive_filter(spark):
    df = spark.createDataFrame(
        [(0.6, 2.0), (0.5, 2.0), (0.25, 3.0), (0.6, None), (0.6, float("nan"))], "p double, o double"
    )
    kept = df.withColumn("EV", X.expected_value("p", "o")).filter(F.col("EV") > 0).collect()
    assert len(kept) == 1 and abs(kept[0]["EV"] - 0.2) < 1e-12
