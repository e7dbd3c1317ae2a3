"""Manifests against trees that plain Python builds."""

import hashlib

from pyspark.sql import functions as F

from matchform.llm import manifest

from .samples import SCHEMA, corpus, frame


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def encoded(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def leaf(row):
    return sha("".join(encoded(row[name]) for name in manifest.FIELDS))


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i : i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def siblings(levels, place):
    path = []
    for nodes in levels[:-1]:
        start = place - place % 8
        path.append(("".join(nodes[start:place]), "".join(nodes[place + 1 : start + 8])))
        place //= 8
    return path


def plain_manifest(rows):
    """(doc_id, leaf, subroot, root, path) of each row."""
    groups = {}
    for row in sorted(rows, key=lambda row: (row["doc_id"], leaf(row))):
        groups.setdefault(row["lang"], []).append(row)
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [tree([leaf(row) for row in groups[lang]]) for lang in langs]
    top = tree([levels[-1][0] for levels in trees])
    return [
        (row["doc_id"], leaf(row), levels[-1][0], top[-1][0], siblings(levels, place) + siblings(top, k))
        for k, (lang, levels) in enumerate(zip(langs, trees))
        for place, row in enumerate(groups[lang])
    ]


def sealed_rows(sealed):
    return sorted((r.doc_id, r.leaf, r.subroot, r.root, [tuple(step) for step in r.path]) for r in sealed.collect())


def test_leaves_paths_and_roots_match_plain_trees(spark):
    rows = corpus(size=90)
    names = [part.split()[0] for part in SCHEMA.split(", ")]
    assert sealed_rows(manifest.seal(frame(spark, rows))) == sorted(plain_manifest([dict(zip(names, row)) for row in rows]))


def test_many_languages_get_a_tree_of_several_levels(spark):
    rows = [{"doc_id": i, "text": str(i), "lang": f"l{i % 70}" if i % 71 else None, "source": None, "n_chars": None} for i in range(150)]
    docs = spark.createDataFrame([tuple(row[name] for name in ("doc_id", "text", "lang", "source", "n_chars")) for row in rows], SCHEMA)
    assert sealed_rows(manifest.seal(docs)) == sorted(plain_manifest(rows))


def test_any_change_breaks_the_way_to_the_root(spark):
    docs = frame(spark, corpus()[:40]).withColumn("claim", F.when(F.col("doc_id") % 2 == 0, manifest.leaf_digest(lang=F.lit("other"))).otherwise(manifest.leaf_digest()))
    sealed = manifest.seal(docs, ["claim"])
    checked = sealed.select("doc_id", (manifest.fold(F.col("claim"), F.col("path")) == F.col("root")).alias("same"))
    assert all(row.same == (row.doc_id % 2 == 1) for row in checked.collect())


def test_tiny_tables(spark):
    assert manifest.seal(frame(spark, [])).count() == 0
    only = manifest.seal(frame(spark, [(None, None, None, None, None)])).first()
    assert only.leaf == only.subroot == only.root == sha("-" * 5) and only.path == []
