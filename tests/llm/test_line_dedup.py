"""Repeated lines against a comparison of all pairs of lines."""

import re

from matchform.llm import line_dedup

from .samples import corpus, frame
from .test_deduplication import FOLD


def plain_answer(rows, percent):
    lines = []
    for r in sorted({(r[0], r[1]) for r in rows if r[1] is not None}):
        lines += [(r[0], i, frozenset(re.findall(r"[^\x20\x09-\x0D]+", x.translate(FOLD))), x) for i, x in enumerate(r[1].split("\n"))]
    similar = lambda a, b: 100 * len(a & b) >= percent * len(a | b)
    first = {}
    for doc_id, _, words, _ in lines:
        first.setdefault(words, doc_id)
    out = {r[0]: [0, None if r[1] is None else []] for r in rows}
    for i, (doc_id, _, words, text) in enumerate(lines):
        if not words or not any(similar(words, other[2]) for other in lines[:i] if other[2]):
            out[doc_id][1].append(text)
    for words, doc_id in first.items():
        out[doc_id][0] += sum(bool(words and other and words != other and similar(words, other)) for other in first)
    return {k: (n, text if text is None else "\n".join(text)) for k, (n, text) in out.items()}


def test_kept_lines_and_links_match_all_pairs(spark):
    rows = corpus(3)
    found = line_dedup.repeated_lines(frame(spark, rows)).select("row.doc_id", "n_links", "kept_text", "n_lines", "n_removed").collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_links, r.kept_text) for r in found} == plain_answer(rows, line_dedup.SIMILARITY_PERCENT)
    for r in found:
        assert r.n_lines - r.n_removed == len((r.kept_text or "").split("\n")) or not r.kept_text


def test_an_empty_table_stays_empty(spark):
    assert line_dedup.repeated_lines(frame(spark, corpus()).limit(0)).count() == 0


def test_long_lists_in_blocks_give_the_same_links(spark, monkeypatch):
    rows = corpus(4)
    monkeypatch.setattr(line_dedup, "BLOCK_SETS", 4)
    found = line_dedup.repeated_lines(frame(spark, rows)).select("row.doc_id", "n_links", "kept_text").collect()
    assert {r.doc_id: (r.n_links, r.kept_text) for r in found} == plain_answer(rows, line_dedup.SIMILARITY_PERCENT)
