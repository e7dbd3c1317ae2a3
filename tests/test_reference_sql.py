"""Every job that has reference SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest
from matchform.operators import betting, cleaning, features, training
from matchform.plans import betting as betting_jobs
from matchform.plans import data_quality
from matchform.plans import training as training_jobs
from matchform.plans import features as feature_jobs
from tests.compare import assert_same, duck_views


@pytest.fixture(scope="module")
def duck_small(sf_small):
    return duck_views(sf_small)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck_views(odd_dir)


SPLIT_CASES = [
    ("match_features", feature_jobs.match_features, features.MATCH_FEATURES_SQL),
    ("prematch_features", feature_jobs.prematch_features, features.PREMATCH_FEATURES_SQL),
    ("rolling_home_form", feature_jobs.rolling_home_form, features.ROLLING_HOME_FORM_SQL),
    ("recent_away_win_rate", feature_jobs.recent_away_win_rate, features.RECENT_AWAY_WIN_RATE_SQL),
    ("prematch_fixture_features", betting_jobs.prematch_fixture_features, betting.PREMATCH_FIXTURE_FEATURES_SQL),
]

# Buckets of few match ids, so most days are ranked in several buckets.
BUCKET_CASES = [
    ("chronological_order", data_quality.chronological_order, cleaning.CHRONOLOGICAL_ORDER_SQL, 25),
    ("stratified_folds", training_jobs.stratified_folds, training.STRATIFIED_FOLDS_SQL, 8),
]


@pytest.mark.parametrize("name,job,sql", SPLIT_CASES, ids=[c[0] for c in SPLIT_CASES])
def test_series_split_into_chunks_gives_the_same_rows(spark, odd_dir, duck_odd, name, job, sql):
    # A threshold of two rows sends almost every series through the chunked path, in chunks of
    # five positions (the longest look-back), so most frames reach into the previous chunk.
    assert_same(job(spark, odd_dir, hot_rows=2), duck_odd, sql) >= 0


@pytest.mark.parametrize("name,job,sql,id_span", BUCKET_CASES, ids=[c[0] for c in BUCKET_CASES])
def test_groups_ranked_in_buckets_give_the_same_rows(spark, odd_dir, duck_odd, name, job, sql, id_span):
    assert_same(job(spark, odd_dir, id_span=id_span), duck_odd, sql) >= 0
