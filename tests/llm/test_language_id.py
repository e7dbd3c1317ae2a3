"""Language identification against a plain context model, and its accuracy on held-out texts."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from matchform.llm import language_id
from matchform.llm.common import in_fold, read_table

TEXTS = {
    "en": ["The cat sat on the mat, and the dog ran to it.", "What is this thing that they have there? 42 apples!"],
    "de": ["Der Hund und die Katze schlafen über Nacht.", "Das ist nicht schön, aber es muß sein."],
}
ODD = ["the dog and the cat", "die schöne Nacht", "zzz qqq ÿ", "", "1234 !!!", "A", "   ", "ключ"]


def plain(text):
    out = bytearray()
    for b in text.lower().encode():
        out.append(b if b >= 128 or 97 <= b <= 122 else 32)
    return bytes(out)


def places(text):
    """Each byte with the three before it; two spaces in a row are passed over."""
    data = b"   " + plain(text)
    return [data[i - 3 : i + 1] for i in range(3, len(data)) if data[i - 1 : i + 1] != b"  "]


def code_length(text, learned):
    tree = defaultdict(Counter)
    for t in learned:
        for run in places(t):
            for order in range(4):
                tree[run[3 - order : 3]][run[3]] += 1
    bits = 0.0
    for run in places(text):
        for order in (3, 2, 1, 0):
            seen = tree[run[3 - order : 3]]
            total = sum(seen.values()) + len(seen)
            if seen[run[3]]:
                bits += math.log2(total / seen[run[3]])
                break
            bits += math.log2(total / len(+seen)) if +seen else 0
        else:
            bits += 8
    return bits


def trees_of(texts):
    counts = []
    for learned in texts.values():
        found = Counter(int.from_bytes(run, "big") for t in learned for run in places(t))
        counts.append((np.array(list(found), np.uint32), np.array(list(found.values()), float)))
    return language_id.ContextTrees(list(texts), counts)


def test_code_lengths_match_a_plain_context_model():
    trees = trees_of(TEXTS)
    for text in [*ODD, *TEXTS["en"], *TEXTS["de"]]:
        data = np.frombuffer(text.lower().encode(), np.uint8)
        runs, _ = language_id.byte_runs(data, np.array([0, len(data)]))
        assert [int(r) for r in runs] == [int.from_bytes(r, "big") for r in places(text)]
        expected = [code_length(text, learned) for learned in TEXTS.values()]
        assert np.allclose(trees.bits(runs).sum(axis=0), expected, atol=1e-3)


def test_a_row_is_coded_alike_alone_and_among_others():
    trees = trees_of(TEXTS)
    column = pa.array([*ODD, None, *TEXTS["de"], "x" * 100_000])
    names, scores = trees.classify(column)
    for i, text in enumerate(column):
        alone, score = trees.classify(pa.array([text.as_py()], pa.string()))
        assert (alone[0], round(score[0], 6)) == (names[i], round(scores[i], 6))
    assert names[: len(ODD)] == ["en", "de", names[2], "und", "und", names[5], "und", names[7]]
    assert names[len(ODD)] == "und" and scores[len(ODD)] == 0


def test_held_out_accuracy(spark, sf_mid):
    docs = read_table(spark, sf_mid, "documents")
    held = in_fold("doc_id", 4, 2)
    trees = language_id.fit_languages(docs.where(~held))
    found = language_id.predict_languages(docs.where(held), trees).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "hola", "es", "x")], "doc_id long, text string, lang string, score string")
    trees = language_id.fit_languages(docs.limit(0))
    assert language_id.predict_languages(docs, trees).collect() == [(1, "und", 0.0)]
    assert language_id.predict_languages(docs.limit(0), language_id.fit_languages(docs)).collect() == []


def test_a_small_language_is_learned_beside_large_ones(spark):
    draw = random.Random(2)
    # Made-up languages, each with letters of its own; the last has one short text.
    word = lambda k: "".join(chr(0x4E00 + 300 * k + draw.randrange(300)) for _ in range(4))
    rows = [(" ".join(word(k) for _ in range(3000)), f"l{k}") for k in range(12) for _ in range(8)] + [("zum zem zim", "small")]
    trees = language_id.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert trees.classify(pa.array(["zem zum", rows[0][0][:50]]))[0] == ["small", "l0"]
