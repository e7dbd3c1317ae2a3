"""Token counts against the tokens of whole texts, with a small vocabulary that the test writes."""

import base64
import random
import re

from matchform.llm import token_counts

from .samples import corpus, frame

PAIRS = [b"th", b"the", b" t", b" the", b"er", b"in", b" s", b"\n\n", "é".encode()]


def vocabulary(folder):
    tokens = [bytes([b]) for b in range(256)] + PAIRS
    path = folder / "small.tiktoken"
    path.write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens)))
    return str(path)


def test_sections_cover_the_text_and_share_out_all_tokens(spark, tmp_path):
    rows = [*corpus(4, 20), (900, "one\n\n\nthe end\n", None, None, 0), (901, "\n", None, None, 0)]
    path = vocabulary(tmp_path)
    encoder, _ = token_counts.load_vocabulary(open(path, "rb").read())
    texts = {r[0]: r[1] for r in rows}
    found = token_counts.count_tokens(frame(spark, rows), path).collect()
    assert len(found) == len(rows)
    for r in found:
        text = texts[r.doc_id] or ""
        assert r.n_tokens == len(encoder.encode_ordinary(text)) == sum(s.n_tokens for s in r.sections)
        assert "".join(text[s.start : s.end] for s in r.sections) == text
        assert [text[s.start : s.end] for s in r.sections] == [x + "\n" for x in text.split("\n")[:-1]] + [x for x in text.split("\n")[-1:] if x]


def test_documents_without_text_keep_a_row(spark, tmp_path):
    docs = frame(spark, [(1, None, None, None, 0), (2, "", None, None, 0)])
    found = token_counts.by_section(token_counts.count_tokens(docs, vocabulary(tmp_path))).collect()
    assert sorted((r.doc_id, r.document_tokens, r.section) for r in found) == [(1, 0, None), (2, 0, None)]
    assert token_counts.count_tokens(docs.limit(0), vocabulary(tmp_path)).count() == 0


def test_long_white_space_is_cut_out_as_the_pattern_would(tmp_path, monkeypatch):
    ranks = open(vocabulary(tmp_path), "rb").read()
    encoder, _ = token_counts.load_vocabulary(ranks)
    for text in (" " * 5_000_000, "a" + " \n" * 1_000_000 + "the end"):
        tokens, sections = token_counts.section_tokens(text, ranks)
        assert tokens == sections[3].sum() and encoder.decode(token_counts.encode(encoder, text)) == text
    draw = random.Random(3)
    texts = ["".join(draw.choice(["the", "é", "!", " ", " ", "\n", "\u3000", "\x1f", "  "]) for _ in range(40)) for _ in range(500)]
    plain = [encoder.encode_ordinary(text) for text in texts]
    monkeypatch.setattr(token_counts, "LONG_SPACE", re.compile(token_counts.LONG_SPACE.pattern.replace("100000", "3")))
    monkeypatch.setattr(token_counts, "LONG_TEXT", 0)
    assert [token_counts.encode(encoder, text) for text in texts] == plain
