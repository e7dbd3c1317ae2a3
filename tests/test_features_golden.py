"""The hand-worked seven-match season, in both frame modes, and feature laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from matchform.operators import cleaning
from matchform.operators import features as feat

MATCHES = [
    (1, "01/08/2021", "A", "B", 2, 0, "H", 5, 2, 2.0),
    (2, "08/08/2021", "A", "C", 1, 1, "D", 3, 3, 2.5),
    (3, "15/08/2021", "A", "B", 0, 2, "A", None, 6, 4.0),
    (4, "22/08/2021", "B", "A", 1, 3, "A", 4, 7, 5.0),
    (5, "29/08/2021", "A", "B", 3, 1, "H", 7, 1, 2.0),
    (6, "05/09/2021", "A", "C", 4, 0, "H", 9, 1, 1.25),
    (7, "12/09/2021", "A", "B", 1, 1, "D", 1, 3, None),
]
SCHEMA = (
    "match_id bigint, Date string, HomeTeam string, AwayTeam string, FTHG int, FTAG int, FTR string, "
    "HST int, AST int, B365H double"
)

EXPECTED_WITH_CURRENT = {
    1: (2, 3, 3, 0.5, 1, 0, 5, 3, 4, 4),
    2: (0.5, 1, 1, 0.4, 0.5, 0, 0, 0, 0, 0),
    3: (0, -0.166667, 0, 0.25, 0.333333, 0.5, 5, 3, 4, 4),
    4: (-2, -3, -3, 0.2, 0, 1, -5, -3, -4, -4),
    5: (0.5, 0.75, 2, 0.5, 0.333333, 0.333333, 5, 3, 4, 4),
    6: (1.5, 1.5, 4, 0.8, 0.666667, 0, 0, 0, 0, 0),
    7: (0.8, 0.6, 2, 0, 0.666667, 0.333333, 5, 3, 4, 4),
}
# Form columns only (Diff_Goals, Diff_Points, Diff_Shots_Target, Home_Last3_Wins, Away_Last3_Losses).
EXPECTED_PREMATCH = {
    1: (0, 0, 0, 0, 0),
    2: (0, 0, 0, 1, 0),
    3: (1.5, 2, 2, 0.5, 0),
    4: (0, 0, 0, 0, 0),
    5: (0, -0.166667, 0, 0.333333, 0.5),
    6: (0.5, 0.75, 2, 0.333333, 0),
    7: (1, 1, 3, 0.666667, 0.333333),
}


def golden_matches(spark):
    df = spark.createDataFrame(MATCHES, SCHEMA)
    return df.withColumns({"Season": F.lit("2021-2022"), "B365D": F.lit(4.0), "B365A": F.lit(4.0)})


def golden_ratings(spark):
    rows = [("A", 75, 74, 73, 72, "2021-2022"), (" B ", 70, 71, 69, 68, "2021-2022")]
    return spark.createDataFrame(rows, "Team string, Overall int, Attack int, Midfield int, Defense int, Season string")


def _features(spark, include_current):
    ratings = cleaning.clean_team_ratings(golden_ratings(spark))
    out = feat.match_features(golden_matches(spark), ratings, 2, include_current)
    return {r["match_id"]: r for r in out.collect()}


def test_golden_case_with_current_match(spark):
    got = _features(spark, True)
    assert sorted(got) == sorted(EXPECTED_WITH_CURRENT)
    for mid, expected in EXPECTED_WITH_CURRENT.items():
        values = [got[mid][c] for c in feat.FEATURES]
        assert values == pytest.approx(expected, abs=1e-6), mid


def test_golden_case_prematch(spark):
    got = _features(spark, False)
    with_current = _features(spark, True)
    form = ("Diff_Goals", "Diff_Points", "Diff_Shots_Target", "Home_Last3_Wins", "Away_Last3_Losses")
    for mid, expected in EXPECTED_PREMATCH.items():
        assert [got[mid][c] for c in form] == pytest.approx(expected, abs=1e-6), mid
        for c in ("Avg_Odds_Home_Prob", *feat.RATING_FEATURES):
            assert got[mid][c] == with_current[mid][c]


def test_without_ratings_gives_six_features(spark):
    out = feat.match_features(golden_matches(spark))
    assert out.columns == ["match_id", "Season", *feat.FORM_FEATURES]
    assert out.count() == 7


def test_ratings_without_defense_are_rejected(spark):
    bad = golden_ratings(spark).drop("Defense")
    with pytest.raises(ValueError, match="Defense"):
        cleaning.clean_team_ratings(bad)


def test_repeated_rating_keys_never_multiply_matches(spark):
    twice = golden_ratings(spark).unionByName(golden_ratings(spark).filter(F.col("Team") == "A"))
    ratings = cleaning.clean_team_ratings(twice)
    out = feat.match_features(golden_matches(spark), ratings, 3)
    assert out.count() == 7
    dup = cleaning.reject_duplicate_ratings(twice).collect()
    assert [(r["Team"], r["rows"], r["distinct_values"]) for r in dup] == [("A", 2, 1)]


def test_only_ratings_side_is_trimmed(spark):
    matches = golden_matches(spark).withColumn("AwayTeam", F.when(F.col("AwayTeam") == "B", "B ").otherwise(F.col("AwayTeam")))
    ratings = cleaning.clean_team_ratings(golden_ratings(spark))
    out = feat.join_match_ratings(matches, ratings, 2).filter(F.col("match_id") == 1).first()
    assert out["Away_FIFA_Overall"] is None and out["Diff_FIFA_Overall"] is None


def test_null_home_teams_form_no_group(spark):
    rows = [(10, "01/08/2021", None, "B", 5, 0, "H", 5, 2, 2.0), (11, "02/08/2021", None, "C", 0, 0, "D", 1, 1, 2.0)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("Season", F.lit("2021-2022"))
    got = feat.rolling_home_form(df).collect()
    assert len(got) == 2
    assert all(r["Home_FTHG"] is None and r["Home_Home_Pts"] is None for r in got)


def test_unknown_results_count_in_frames_as_zero(spark):
    rows = [(20, "01/08/2021", "A", "B", 1, 0, None, 1, 1, 2.0), (21, "08/08/2021", "A", "C", 2, 0, "H", 1, 1, 2.0)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("Season", F.lit("2021-2022"))
    got = {r["match_id"]: r for r in feat.recent_home_win_rate(df).collect()}
    assert got[20]["Home_Last3_Wins"] == 0.0 and got[21]["Home_Last3_Wins"] == 0.5


def test_prematch_row_ignores_its_own_result(spark):
    base = feat.match_features(golden_matches(spark), None, None, include_current=False)
    changed = golden_matches(spark).withColumns(
        {
            "FTHG": F.when(F.col("match_id") == 5, 0).otherwise(F.col("FTHG")),
            "FTR": F.when(F.col("match_id") == 5, "A").otherwise(F.col("FTR")),
        }
    )
    after = feat.match_features(changed, None, None, include_current=False)
    def row(df):
        return df.filter(F.col("match_id") == 5).first().asDict()

    assert row(base) == row(after)


def test_row_order_and_partitioning_change_nothing(spark):
    df = golden_matches(spark)
    a = sorted(tuple(r) for r in feat.match_features(df).collect())
    b = sorted(tuple(r) for r in feat.match_features(df.repartition(5).orderBy(F.rand(7))).collect())
    assert a == b


def test_seasons_are_independent(spark):
    one = golden_matches(spark)
    two = one.withColumns({"Season": F.lit("2022-2023"), "match_id": F.col("match_id") + 100})
    both = {r["match_id"]: tuple(r)[2:] for r in feat.match_features(one.unionByName(two)).collect()}
    alone = {r["match_id"]: tuple(r)[2:] for r in feat.match_features(one).collect()}
    for mid, values in alone.items():
        assert both[mid] == values == both[mid + 100]
