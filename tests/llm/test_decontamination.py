"""Benchmark passages in documents, against a plain comparison of word windows."""

import re
import string

from matchform.llm import decontamination

from .samples import WORDS, corpus, frame

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))


def plain_hits(text, items):
    words, hit, ids = words_of(text), set(), set()
    for item_id, item in items:
        theirs = words_of(item)
        for i in range(max(1, len(theirs) - 9) if theirs else 0):
            window = theirs[i : i + 10]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    ids.add(str(item_id))
    return len(words), len(hit), sorted(ids)


def samples(spark):
    rows = [r for r in corpus() if len(r[1] or "") < 10_000]
    items = [(i, rows[i][1].replace(" ", ", ").title() if i % 2 else rows[i][1]) for i in range(12)]
    items += [(20, "Seven Winter"), (21, None), (22, "?!"), (23, ""), (3, rows[3][1]), (24, "é ß")]
    rows += [(900, "É é ß! É ß", None, None, 0), (901, " ".join(WORDS) + rows[2][1].upper(), None, None, 0)]
    return rows, items, frame(spark, rows), spark.createDataFrame(items, "item_id long, text string")


def test_hits_match_a_plain_comparison_in_one_block_and_in_many(spark):
    rows, items, docs, benchmark = samples(spark)
    expected = sorted((r[0], *plain_hits(r[1], items)) for r in rows)
    for block_bytes in (decontamination.BLOCK_BYTES, 300):
        found = decontamination.benchmark_hits(docs, benchmark, block_bytes=block_bytes)
        assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()) == expected


def test_character_ranges_point_at_the_original_text(spark):
    rows, _, docs, benchmark = samples(spark)
    texts = {r[0]: r[1] for r in rows}
    for r in decontamination.benchmark_hits(docs, benchmark).where("n_hit > 0").collect():
        for m in r.matches:
            assert words_of(texts[r.doc_id][m.start : m.end]) == words_of(texts[r.doc_id])[m.first : m.stop]


def test_clean_rows_stay_whole(spark):
    rows, items, docs, benchmark = samples(spark)
    left = decontamination.drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(r[0] for r in rows if not plain_hits(r[1], items)[1])
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)
    assert decontamination.benchmark_hits(docs.limit(0), benchmark).count() == 0
