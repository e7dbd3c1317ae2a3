"""Model reports, the feature stage, unified names and CSV files, against values worked out another way."""

import datetime as dt
import math
import tempfile

import pytest
from pyspark.ml import Pipeline

from matchform.operators import  model
from matchform.operators import features as feat
from matchform.operators.feature_stage import MatchFeatures
from matchform.plans import data_quality
from matchform.plans import features as feature_jobs
from matchform.plans import training as training_jobs
from matchform.sources import csv_files, tables


def by_key(df, *key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def close(a, b):
    return all(x == b[k] or math.isclose(x, b[k], abs_tol=1e-9) for k, x in a.items())


def test_feature_stage_reloads_inside_a_pipeline(spark, sf_small):
    landed = tables.match_results(spark, sf_small)
    stage = MatchFeatures(ratingsPath=tables.table_path(sf_small, tables.TEAM_RATINGS))
    path = tempfile.mkdtemp(prefix="stage-")
    model.save_model(Pipeline(stages=[stage]).fit(landed), path)
    found = by_key(model.load_model(path).transform(landed.unionAll(landed)), "match_id")
    wanted = by_key(feature_jobs.match_features(spark, sf_small), "match_id")
    assert found.keys() == wanted.keys() and all(close(row, wanted[k]) if None not in row.values() else row == wanted[k] for k, row in found.items())
    assert MatchFeatures().transform(landed).columns == ["match_id", "Season", *feat.FORM_FEATURES]
    bad = tempfile.mkdtemp(prefix="ratings-")
    spark.createDataFrame([("A", "2020-2021")], "Team string, Season string").write.mode("overwrite").parquet(bad)
    with pytest.raises(ValueError, match="Overall"):
        MatchFeatures(ratingsPath=bad).transform(landed)


def test_a_reloaded_model_scores_landed_matches(spark, sf_small):
    found = by_key(training_jobs.raw_match_model(spark, sf_small), "match_id")
    wanted = by_key(training_jobs.predict_outcome(spark, sf_small).drop("split", "label"), "match_id")
    assert wanted.keys() <= found.keys()
    assert all(math.isclose(row["prob_home"], found[k]["prob_home"], abs_tol=1e-6) for k, row in wanted.items())


def test_every_team_gets_its_most_frequent_spelling(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="names-")
    renamed = data_quality.unify_team_names(spark, odd_dir, root).filter("renamed").count()
    assert renamed > 0
    assert data_quality.team_name_variants(spark, root).count() == 0
    assert data_quality.unify_team_names(spark, root, f"{root}/again").filter("renamed").count() == 0


def test_csv_columns_are_bound_by_name(spark, tmp_path):
    # Made-up teams with marks that need quoting.
    first, second = tmp_path / "a.csv", tmp_path / "b.csv"
    first.write_text('\ufeffTeam,Overall,Attack,Midfield,Defense\n"  Ab, ""C""\nD\t",70,,71,72\n,1,2,3,4\n', encoding="utf-8")
    second.write_text("Defense,Note,Team,Midfield,Attack,Overall\n1,x,É f,2,3,4\n1,x,É f,2,3,4\n", encoding="utf-8")
    rows = csv_files.ratings_files(spark, {"2020-2021": str(first), "2021-2022": str(second)})
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(
        [("2020-2021", 'Ab, "C"\nD', 70, None, 71, 72), ("2020-2021", None, 1, 2, 3, 4), *[("2021-2022", "É f", 4, 3, 2, 1)] * 2], key=str
    )
    second.write_text("Team,Overall\nA,1\n")
    with pytest.raises(ValueError, match="Attack, Midfield, Defense"):
        csv_files.ratings_files(spark, {"2021-2022": str(second)})
