"""A uniform shuffle with exact shard sizes."""

from collections import Counter

import numpy as np

from matchform.llm import sharding

from .samples import corpus, frame


def test_the_matrix_has_exact_sums():
    matrix = sharding.communication_matrix([5, 0, 17, 8], [10, 11, 9])
    assert matrix.sum(axis=1).tolist() == [5, 0, 17, 8] and matrix.sum(axis=0).tolist() == [10, 11, 9]


def test_all_rows_are_dealt_into_even_shards_without_gaps(spark):
    rows = corpus()
    docs = frame(spark, rows)
    for shards, blocks, pieces in ((8, 1024, 32), (3, 4, 2), (200, 5, 1)):
        found = sharding.into_shards(docs, shards, blocks=blocks, pieces=pieces)
        assert found.columns == [*docs.columns, "shard", "slot"]
        found = found.collect()
        assert Counter((r.doc_id, r.text) for r in found) == Counter((r[0], r[1]) for r in rows)
        sizes = Counter(r.shard for r in found)
        assert max(sizes.values()) - min(sizes[s] for s in range(shards)) <= 1
        assert sorted((r.shard, r.slot) for r in found) == [(s, i) for s in range(shards) for i in range(sizes[s])]


def test_neighbours_are_spread_evenly_and_runs_repeat(spark):
    docs = spark.range(4000).withColumnRenamed("id", "doc_id")
    found = sharding.into_shards(docs, 4).toPandas().sort_values("doc_id")
    # Of rows next to each other, a quarter shares a shard, give or take four standard deviations.
    same = (found.shard.to_numpy()[1:] == found.shard.to_numpy()[:-1]).mean()
    assert abs(same - 0.25) < 0.03
    assert abs(np.corrcoef(found.doc_id, found.slot)[0, 1]) < 0.07
    again = sharding.into_shards(docs.repartition(7), 4).toPandas().sort_values("doc_id")
    assert (again.shard.to_numpy() == found.shard.to_numpy()).all() and (again.slot.to_numpy() == found.slot.to_numpy()).all()
    other = sharding.into_shards(docs, 4, seed=1).toPandas().sort_values("doc_id")
    assert (other.shard.to_numpy() != found.shard.to_numpy()).any()


def test_an_empty_table_stays_empty(spark):
    assert sharding.into_shards(frame(spark, corpus()).limit(0)).count() == 0
