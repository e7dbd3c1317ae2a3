"""The corpus pipeline on planted documents.  All texts are made up, the insult too."""

import random

import corpus_pipeline

from .samples import frame, sentence


def test_each_stage_drops_what_it_is_for(spark, tmp_path):
    draw = random.Random(11)
    clean = [sentence(draw, 60) for _ in range(120)]
    toxic = [f"{sentence(draw, 30)} you grumblewort {sentence(draw, 30)}" for _ in range(30)]
    question = "which old bridge was built across the seven rivers before the first long winter came"
    texts = [*clean, *toxic, clean[0], clean[1] + " end", f"{sentence(draw, 40)} {question} {sentence(draw, 20)}", None, ""]
    copies, leak = {150, 151}, 152
    docs = frame(spark, [(i, text, "en", "ab"[i % 2], len(text or "")) for i, text in enumerate(texts)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(120 <= i < 150)) for i in range(150)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q1", question)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    ids, left = set(range(len(texts))), spark.read.parquet(f"{tmp_path}/documents.parquet")
    gone = {"toxicity": set(range(120, 150)), "near_duplicates": copies, "decontamination": {leak}}
    for name, stage in corpus_pipeline.STAGES[:3]:
        left = stage(spark, left, str(tmp_path))
        ids -= gone[name]
        assert sorted(r.doc_id for r in left.select("doc_id").collect()) == sorted(ids), name
        assert left.columns == docs.columns

    shards = corpus_pipeline.run(spark, str(tmp_path))
    found = shards.collect()
    assert found and {r.doc_id for r in found} <= ids
    assert len({r.doc_id for r in found}) == len(found)
