"""Toxicity scores from weak supervision.

Many weak voters look at a document: one for each insulting word stem that
labelled documents single out, some for its writing style, and one that votes
"clean" when no insult occurs.  Some stems tell insults only where they come
repeatedly, as their words also have harmless uses.  A generative label model estimates how
accurate each voter is and how strongly voters repeat each other, and turns
the votes into posterior labels.  A linear classifier is trained on those and
scores every text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.common import filter_text, map_text
from matchform.llm.phrases import automaton
from matchform.session import saved

THRESHOLD = 0.3
# Different labelled texts that the fit reads at most, in expectation; they are chosen by a hash.
FIT_ROWS = 20_000
# Texts whose votes are held as one matrix while scoring.
BLOCK = 1000
STEM_LETTERS = (4, 5, 6, 7)
# Shorter words count as a whole, with the space after them, where no stem tells why a text is toxic.
SHORT_WORDS = (2, 3)
REPEATS = (1, 2, 3)
STYLES = ("several insults", "dense insults", "shouting", "exclaiming")

_WORD = re.compile(r"[^\W\d_]+")


class Stem(NamedTuple):
    """The first letters of insulting words, or a short word and a space, and how often they must occur in a document to count."""

    letters: str
    least: int


class ToxicityModel(NamedTuple):
    """Word stems that voters look for, and the linear classifier over their votes."""

    stems: tuple[Stem, ...]
    weights: np.ndarray
    bias: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probabilities of being toxic, from 0 to 1; a null or empty text scores as one without any vote."""
        blocks = [features(texts[i : i + BLOCK], self.stems) @ self.weights for i in range(0, len(texts), BLOCK)]
        margin = np.concatenate([*blocks, np.zeros(0)]) + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _insults(text: str, stems: tuple[Stem, ...]) -> Counter:
    line = f" {text.translate(_ASCII) if text.isascii() else ' '.join(_WORD.findall(text))} "
    found = Counter(i for _, i in automaton(tuple(f" {s.letters}" for s in stems)).iter(line))
    return Counter({i: n for i, n in found.items() if n >= stems[i].least})


_ASCII = {i: " " for i in range(128) if not chr(i).isalpha()}


def features(texts: list[str | None], stems: tuple[Stem, ...]) -> np.ndarray:
    """One row for each text: how often each stem occurs (as a logarithm), then the style marks."""
    out = np.zeros((len(texts), len(stems) + len(STYLES)), np.float64)
    for row, text in zip(out, texts, strict=True):
        if not text:
            continue
        found = _insults(text.lower(), stems) if stems else {}
        total = sum(found.values())
        for i, n in found.items():
            row[i] = math.log1p(n)
        row[len(stems) :] = total > 1, total * 400 > len(text), text.isupper(), text.count("!") * 20 > len(text)
    return out


def _stem_counts(labelled: DataFrame, known: tuple[Stem, ...] | None = None) -> DataFrame:
    """For each word stem, the number of toxic and of clean documents that hold it once, twice or more often.

    With ``known`` stems, short words are counted instead, in the documents that hold none of those.
    """

    def run(batches):
        for batch in batches:
            counts = (Counter(), Counter())
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                text = (text or "").lower()
                if known and _insults(text, known):
                    continue
                words = Counter(_WORD.findall(text))
                stems: Counter = Counter()
                for word, n in words.items():
                    if known is not None:
                        if len(word) in SHORT_WORDS:
                            stems[f"{word} "] += n
                        continue
                    for letters in STEM_LETTERS:
                        if len(word) >= letters:
                            stems[word[:letters]] += n
                counts[toxic].update((stem, least) for stem, n in stems.items() for least in REPEATS if n >= least)
            keys = list(counts[0] | counts[1])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([stem for stem, _ in keys], pa.string()),
                    pa.array([least for _, least in keys], pa.int32()),
                    *(pa.array([c[k] for k in keys], pa.int64()) for c in reversed(counts)),
                ],
                names=["stem", "least", "toxic", "clean"],
            )

    found = labelled.select("text", "toxic").mapInArrow(run, "stem string, least int, toxic long, clean long")
    return found.groupBy("stem", "least").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def choose_stems(counts: DataFrame, toxic: int, clean: int) -> tuple[Stem, ...]:
    """All stems that point to toxic documents beyond chance, strongest first; none begins with another."""
    share = toxic / max(1, toxic + clean)
    evidence = F.col("toxic") * F.log(F.col("toxic") / (F.col("toxic") + F.col("clean")) / share)
    strong = counts.where((F.col("toxic") >= 3) & (F.col("toxic") > 3 * F.col("clean"))).withColumn("evidence", evidence)
    # Above this level, chance alone gives less than one stem in a vocabulary of a hundred million.
    best = strong.where("evidence > 9").orderBy(F.desc("evidence"), F.desc(F.length("stem")), "stem", "least").collect()
    stems: list[Stem] = []
    taken: set[str] = set()
    beginnings: set[str] = set()
    for row in best:
        parts = {row.stem[:n] for n in STEM_LETTERS}
        if row.stem not in beginnings and not parts & taken:
            stems.append(Stem(row.stem, row.least))
            taken.add(row.stem)
            beginnings |= parts
    return tuple(stems)


def label_posteriors(
    votes: np.ndarray, prior: float, rounds: int = 30, times: np.ndarray | float = 1.0
) -> tuple[np.ndarray, np.ndarray]:
    """Posterior probabilities of "toxic" from a generative model of the voters, and each voter's accuracy.

    ``votes`` has a row for each document and a column for each voter: 1 for
    toxic, -1 for clean, 0 for no opinion; ``times`` says how many documents a
    row stands for.  Expectation and maximisation steps
    estimate how often each voter speaks up on toxic and on clean documents.
    What votes still have in common within a class is estimated as the
    voters' correlation, and a voter that repeats others counts for less.
    """
    given = (votes != 0).astype(float)
    times = np.broadcast_to(times, len(votes))
    posterior = np.where((votes > 0).any(axis=1), 0.9, 0.1)
    sure = math.log(prior / (1 - prior))
    for _ in range(rounds):
        toxic, clean = times * posterior, times * (1 - posterior)
        on_toxic = (toxic @ given + 0.1) / (toxic.sum() + 0.2)
        on_clean = (clean @ given + 0.1) / (clean.sum() + 0.2)
        rest = given - np.outer(posterior, on_toxic) - np.outer(1 - posterior, on_clean)
        spread = np.sqrt(times @ rest**2) + 1e-9
        related = np.maximum((rest.T * times) @ rest / np.outer(spread, spread), 0) ** 2
        np.fill_diagonal(related, 1)
        # Voters that repeat each other share one say, but only where they speak up together.
        say = given * np.log(on_toxic / on_clean) / np.maximum(given @ related, 1)
        margin = sure + say.sum(axis=1)
        posterior = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
    right = np.where((votes > 0).any(axis=0), (times * posterior) @ given, (times * (1 - posterior)) @ given)
    return posterior, right / np.maximum(times @ given, 1)


def fit_linear(
    x: np.ndarray, target: np.ndarray, penalty: float = 0.5, rounds: int = 25, times: np.ndarray | float = 1.0
) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on soft labels, by Newton steps; a row counts ``times`` over."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (times * (p - target)) + ridge * w
        w -= np.linalg.solve((x.T * (times * (p * (1 - p) + 1e-6))) @ x + np.diag(ridge), slope)
    return w[:-1], float(w[-1])


def fit_toxicity(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Fit on rows ``(text, toxic)``, of whose different texts about ``fit_rows`` are read at most.

    A text counts once, however many copies it has, or its ordinary words
    would pass for insults; where labels of copies differ, most of them decide.
    Rows without a label are ignored.  Without toxic rows the model gives every
    text a low score.
    """
    labelled = labelled.where("toxic is not null").select("text", F.col("toxic").cast("int").alias("toxic"))
    place = F.pmod(F.xxhash64("text", F.lit("fit")), F.lit(1 << 20))
    # One part in 64 tells how many different texts there are, so that not all of them are shuffled.
    different = 64 * labelled.where(place < (1 << 14)).select(F.xxhash64("text")).distinct().count()
    chosen = place < int(min(1.0, fit_rows / max(1, different)) * (1 << 20))
    once = labelled.where(chosen).groupBy("text").agg((F.avg("toxic") >= 0.5).cast("int").alias("toxic"))
    labelled = saved(once, "toxicity")
    sizes = dict(labelled.groupBy("toxic").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic:
        return ToxicityModel((), np.zeros(len(STYLES)), -4.0)
    stems = choose_stems(_stem_counts(labelled), toxic, clean)
    stems += choose_stems(_stem_counts(labelled, stems), toxic, clean)

    def marks(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i in range(0, len(texts), BLOCK):
                found = [(np.flatnonzero(row), row[row != 0]) for row in features(texts[i : i + BLOCK], stems)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([at for at, _ in found], pa.list_(pa.int64())), pa.array([v for _, v in found], pa.list_(pa.float64()))],
                    names=["at", "value"],
                )

    # Most texts hold no insult, so few rows are different.
    rows = labelled.select("text").mapInArrow(marks, "at array<long>, value array<double>").groupBy("at", "value").count().collect()
    x = np.zeros((len(rows), len(stems) + len(STYLES)))
    for row, r in zip(x, rows, strict=True):
        row[np.array(r["at"], np.int64)] = r["value"]
    times = np.array([r["count"] for r in rows], float)
    votes = np.column_stack([x > 0, -(x[:, : len(stems)].sum(axis=1) == 0).astype(int)]).astype(float)
    posterior, _ = label_posteriors(votes, toxic / (toxic + clean), times=times)
    return ToxicityModel(stems, *fit_linear(x, posterior, times=times))


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score for each row; nothing but the text enters the score."""
    return map_text(docs, "score double", lambda column: [pa.array(model.score(column.to_pylist()))])


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score below ``threshold``."""
    return filter_text(docs, lambda column: pa.array(model.score(column.to_pylist()) < threshold))
