"""Exact and near duplicates against plain comparisons of all pairs."""

import hashlib
import re
import string

from matchform.llm import exact_dedup, near_dedup
from matchform.session import work_folder

from .samples import corpus, frame

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def near_groups(rows, percent):
    sets = {r[0]: shingle_set(r[1]) for r in rows}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_near_duplicates_match_all_pairs(spark):
    for seed in (1, 2):
        rows = corpus(seed)
        found = near_dedup.near_duplicates(frame(spark, rows)).collect()
        assert len(found) == len(rows)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == near_groups(rows, near_dedup.SIMILARITY_PERCENT)
        assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_one_document_of_each_group_stays(spark):
    docs = frame(spark, corpus())
    left = near_dedup.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    groups = near_groups(corpus(), near_dedup.SIMILARITY_PERCENT)
    assert sorted(r.doc_id for r in left.collect()) == sorted({root for _, root in groups.values()})


def test_long_chains_of_similar_texts_are_one_group(spark):
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(words[3 * i : 3 * i + 200]), None, None, 0) for i in range(60)]
    found = near_dedup.near_duplicates(frame(spark, rows)).collect()
    assert {r.component_id for r in found} == {0}


def test_exact_duplicates_follow_the_largest_id(spark):
    rows = corpus()
    index = exact_dedup.DigestIndex(spark, work_folder(spark, "test"), buckets=4)
    docs = frame(spark, rows)
    index.add(docs)
    groups = {}
    for r in rows:
        groups.setdefault((r[1] or "").translate(FOLD), []).append(r[0])
    expected = sorted(
        (r[0], hashlib.sha256((key := (r[1] or "").translate(FOLD)).encode()).hexdigest(), max(groups[key]), len(groups[key]), r[0] == max(groups[key]))
        for r in rows
    )
    found = lambda: sorted((r[0], r[1].hex(), *r[2:]) for r in index.answers(docs).collect())
    assert found() == expected
    index.add(docs)
    assert found() == expected


def test_texts_of_earlier_loads_keep_their_document(spark):
    index = exact_dedup.DigestIndex(spark, work_folder(spark, "test"), buckets=4)
    index.add(frame(spark, [(1, "one", None, None, 0)]))
    later = frame(spark, [(5, "ONE", None, None, 0), (6, "two", None, None, 0)])
    index.add(later)
    assert sorted((r.doc_id, r.keep_id, r.kept) for r in index.answers(later).collect()) == [(5, 1, False), (6, 6, True)]


def test_empty_tables_give_no_rows(spark):
    docs = frame(spark, corpus()).limit(0)
    assert near_dedup.near_duplicates(docs).count() == 0
    assert near_dedup.drop_near_duplicates(docs).columns == docs.columns
    index = exact_dedup.DigestIndex(spark, work_folder(spark, "test"), buckets=4)
    index.add(docs)
    assert index.answers(docs).count() == 0
