"""Log-probabilities of texts under a log-bilinear model over word classes.

Every word belongs to a class given by its last letters, and the end of a text
is a class of its own.  A log-bilinear neural model predicts the class of a
word from the classes of the two words before it; within its class, a word has
its smoothed share of the corpus.  Both sum to one, so texts get normalised
probabilities.

The corpus is counted once: words, and runs of three classes.  The network is
trained on these counts by noise-contrastive estimation.  As the counts are
complete, each step uses the exact expectation over data and noise instead of
drawn examples.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.common import map_text
from matchform.llm.words import KeyTable, Slice, Words, mix, split_words, text_slices
from matchform.session import saved

CLASSES = 96
END = CLASSES - 1
END_KEY = np.uint64(0)
# Words whose counts every task holds, at most; all other words are counted by a join.
FREQUENT = 1 << 20


class Tokens(NamedTuple):
    """The tokens of a slice in order: for each its row, key and class; every row closes with an end."""

    row: np.ndarray
    key: np.ndarray
    kind: np.ndarray


def _classes(part: Slice, words: Words) -> np.ndarray:
    """The class of each word, from a hash of its last two bytes; A-Z count as a-z."""
    lower = np.arange(256, dtype=np.uint64)
    lower[65:91] += np.uint64(32)
    last = lower[part.data[words.end - 1]]
    before = np.where(words.end - words.start > 1, lower[part.data[words.end - 2]], 0)
    return (mix(last + (before << np.uint64(8))) % np.uint64(CLASSES - 1)).astype(np.int64)


def tokens_of(part: Slice) -> Tokens:
    words = split_words(part)
    at = np.cumsum(np.bincount(words.row, minlength=part.rows))
    row = np.insert(words.row, at, np.arange(part.rows))
    key = np.insert(words.key, at, END_KEY)
    kind = np.insert(_classes(part, words), at, END) if len(words.key) else np.full(part.rows, END)
    return Tokens(row, key, kind)


def class_runs(tokens: Tokens) -> np.ndarray:
    """The classes of each token and the two before it as one number; ends stand before a text."""
    one, two = np.full(len(tokens.kind), END), np.full(len(tokens.kind), END)
    one[1:], two[2:] = tokens.kind[:-1], tokens.kind[:-2]
    # Right after a text's first token, the token two back belongs to the text before.
    two[1:][tokens.kind[:-1] == END] = END
    return (two * CLASSES + one) * CLASSES + tokens.kind


def _corpus_counts(docs: DataFrame) -> DataFrame:
    """(kind, key, n): for words their class, key and count; for runs of classes the kind is -1."""

    def count(batches):
        for batch in batches:
            for part in text_slices(batch.column("text"), 8 << 20):
                tokens = tokens_of(part)
                key, first, n = np.unique(tokens.key, return_index=True, return_counts=True)
                run, runs = np.unique(class_runs(tokens), return_counts=True)
                columns = (
                    np.concatenate([tokens.kind[first], np.full(len(run), -1)]).astype(np.int32),
                    np.concatenate([key.view(np.int64), run]),
                    np.concatenate([n, runs]),
                )
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["kind", "key", "n"])

    found = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "kind int, key long, n long")
    return found.groupBy("kind", "key").agg(F.sum("n").alias("n"))


def train_log_bilinear(counts: np.ndarray, size: int = 16, noise: int = 8, steps: int = 250, seed: int = 0) -> np.ndarray:
    """Normalised log10 probabilities of a class after each pair of classes, in the shape of ``counts``.

    The two context vectors are each turned by a matrix of their position and
    added; their product with a target's vector, plus its bias, is its score.
    Training tells the counted targets from ``noise`` times as many drawn by
    class frequency.
    """
    n = counts.shape[-1]
    total = counts.sum()
    target = counts.sum(axis=(0, 1)) + 1.0
    target /= target.sum()
    two, one = np.nonzero(counts.sum(axis=2))
    seen = (counts[two, one] / max(total, 1)).astype(np.float32)
    drawn = noise * seen.sum(axis=1, keepdims=True) * target.astype(np.float32)
    shift = np.log(noise * target).astype(np.float32)

    draw = np.random.default_rng(seed)
    start = lambda *shape: (draw.normal(size=shape) * 0.1).astype(np.float32)
    weights = [start(n, size), start(size, size) + np.eye(size, dtype=np.float32), start(size, size) + np.eye(size, dtype=np.float32)]
    weights += [start(n, size), np.log(target).astype(np.float32)]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1 if total else 1):
        context, far, near, output, bias = weights
        hidden = context[two] @ far + context[one] @ near
        told = 1 / (1 + np.exp(np.clip(shift - bias - hidden @ output.T, -30, 30)))
        slope = drawn * told - seen * (1 - told)
        back = slope @ output
        by_two, by_one = np.zeros((n, size), np.float32), np.zeros((n, size), np.float32)
        np.add.at(by_two, two, back)
        np.add.at(by_one, one, back)
        slopes = [by_two @ far.T + by_one @ near.T, context.T @ by_two, context.T @ by_one, slope.T @ hidden, slope.sum(axis=0)]
        rate = 0.03 * min(1.0, 3 * (1 - step / (steps + 1)))
        for w, g, m, v in zip(weights, slopes, mean, square, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)

    context, far, near, output, bias = weights
    hidden = (context @ far)[:, None] + (context @ near)[None]
    score = hidden @ output.T + bias
    score -= score.max(axis=2, keepdims=True)
    return ((score - np.log(np.exp(score).sum(axis=2, keepdims=True))) / np.log(10)).astype(np.float32)


class LanguageModel(NamedTuple):
    """Word counts and class probabilities; the frequent words' counts go to every task, the others stay in a table."""

    frequent: KeyTable
    counts: np.ndarray
    others: DataFrame
    tokens: int
    different: int
    class_sizes: np.ndarray
    transitions: np.ndarray


def fit_language_model(docs: DataFrame, frequent: int = FREQUENT) -> LanguageModel:
    """Count all ``docs`` and train the model; null texts count as empty, and no rows give an even model."""
    counted = saved(_corpus_counts(docs), "word-counts")
    runs = np.zeros(CLASSES**3)
    found = counted.where("kind = -1").select("key", "n").toArrow()
    runs[np.array(found["key"], np.int64)] = np.array(found["n"], np.float64)

    words = counted.where("kind >= 0")
    totals = words.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("different")).collect()
    class_sizes = np.ones(CLASSES)
    for r in totals:
        # One share more is for words that the corpus lacks; the end is the only token of its class.
        class_sizes[r.kind] += r.n + (r.different if r.kind != END else 0)

    # The least power of two at which the words that occur so often fit the table.
    least, room = 2**63 - 1, frequent
    for r in words.groupBy(F.length(F.bin("n")).alias("bits")).count().orderBy(F.desc("bits")).collect():
        room -= r["count"]
        if room < 0:
            break
        least = 2 ** (r.bits - 1)
    found = words.where(F.col("n") >= least).select("key", "n").toArrow()
    key = np.array(found["key"], np.int64).view(np.uint64)
    order = np.argsort(key)
    return LanguageModel(
        frequent=KeyTable(key[order]),
        counts=np.array(found["n"], np.float64)[order],
        others=words.where(F.col("n") < least).select("key", "n"),
        tokens=sum(r.n for r in totals),
        different=sum(r.different for r in totals),
        class_sizes=class_sizes,
        transitions=train_log_bilinear(runs.reshape(CLASSES, CLASSES, CLASSES)),
    )


def _scorer(table: KeyTable, counts: np.ndarray, by_run: np.ndarray):
    """For each text its tokens, the known ones, their summed log10(count + 1), the class part of its score and the other words."""
    counts = np.append(np.log10(counts + 1), 0.0)

    def compute(column: pa.Array) -> list[pa.Array]:
        parts, others = [], []
        for part in text_slices(column):
            tokens = tokens_of(part)
            n = np.bincount(tokens.row, minlength=part.rows)
            at = table.find(tokens.key)
            starts = np.cumsum(n) - n
            sums = (np.add.reduceat(x, starts) for x in ((at >= 0).astype(np.int64), counts[at], by_run[class_runs(tokens)]))
            parts.append([n, *sums])
            others.append(tokens.key[at < 0])
        if not parts:
            return [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64()))]
        n, known, seen, score = (np.concatenate(x) for x in zip(*parts, strict=True))
        ends = np.append(0, np.cumsum(n - known)).astype(np.int32)
        rest = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(others).view(np.int64)))
        return [pa.array(n), pa.array(known), pa.array(seen), pa.array(score), rest]

    return compute


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """For each row doc_id, n_tokens, n_known, base_score and score.

    Scores are log10 probabilities of the whole text: ``base_score`` from
    smoothed word counts alone, ``score`` from the model.  Null texts count as
    empty; an empty text is one end.  Repeated rows are scored each, and other
    columns are ignored.
    """
    by_run = model.transitions.ravel() - np.tile(np.log10(model.class_sizes), CLASSES**2)
    fields = "n_tokens long, n_frequent long, seen double, class_score double, others array<long>"
    scored = map_text(docs, fields, _scorer(model.frequent, model.counts, by_run))
    scored = saved(scored.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rest = (
        scored.select("row", F.explode("others").alias("key"))
        .join(model.others, "key")
        .groupBy("row")
        .agg(F.count("*").alias("n_other"), F.sum(F.log10(F.col("n") + 1)).alias("seen_other"))
    )
    seen = F.col("seen") + F.coalesce("seen_other", F.lit(0.0))
    return scored.join(rest, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_other", F.lit(0))).alias("n_known"),
        (seen - F.col("n_tokens") * float(np.log10(model.tokens + model.different + 1))).alias("base_score"),
        (seen + F.col("class_score")).alias("score"),
    )
