"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to three bytes long.  A byte that
a context has seen costs by its share there; one that it has not seen costs an
escape and is then coded by the next shorter context.  The statistics are
frozen after the fit, and a text gets the language that codes it shortest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.common import map_text
from matchform.llm.words import KeyTable, text_slices
from matchform.session import saved

CONTEXT_BYTES = 3
# Labelled rows of a language that the fit reads at most, in expectation; they are chosen by a hash of their text.
FIT_ROWS = 4000

UNKNOWN = "und"


def _plain_bytes() -> np.ndarray:
    """Bytes as they are coded: ASCII other than lower-case letters counts as a space."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = 32
    table[97:123] = np.arange(97, 123)
    return table


_PLAIN = _plain_bytes()


def byte_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last four bytes at each place, as one number, and where each row starts; rows begin after spaces.

    Places with a space after a space are left out, as they say nothing about
    a language.
    """
    plain = _PLAIN[data].astype(np.uint32)
    run = plain.copy()
    starts = offsets[:-1][np.diff(offsets) > 0]
    for back in range(1, CONTEXT_BYTES + 1):
        before = np.full(len(plain), 32, np.uint32)
        before[back:] = plain[:-back]
        for i in range(back):
            inside = starts[starts + i < len(plain)] + i
            before[inside] = 32
        run |= before << np.uint32(8 * back)
    told = (run & 0xFFFF) != 0x2020
    return run[told], np.append(0, np.cumsum(told))[offsets]


def _low_bytes(n: int) -> np.uint32:
    return np.uint32((1 << (8 * n)) - 1)


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(keys, return_inverse=True)
    return found, np.bincount(at, n, len(found))


class ContextTrees:
    """The code lengths of all languages, from counts of each language's byte runs."""

    def __init__(self, languages: list[str], counts: list[tuple[np.ndarray, np.ndarray]]):
        """``counts`` has for each language its runs of four bytes and how often each occurs."""
        self.languages = languages
        self.runs: list[KeyTable] = []
        self.codes: list[np.ndarray] = []
        self.contexts: list[KeyTable] = []
        self.escapes: list[np.ndarray] = []
        for order in range(CONTEXT_BYTES + 1):
            self._add(order, [_summed(runs & _low_bytes(order + 1), n) for runs, n in counts])

    def _add(self, order: int, counts: list[tuple[np.ndarray, np.ndarray]]) -> None:
        runs = np.unique(np.concatenate([np.zeros(0, np.uint32), *(r for r, _ in counts)]))
        contexts = np.unique(runs >> np.uint32(8))
        self.contexts.append(KeyTable(contexts.astype(np.uint64), 16))
        self.escapes.append(np.zeros((len(contexts) or 1, len(self.languages)), np.float32))
        seen = []
        for i, (own, n) in enumerate(counts):
            after, place, kinds = np.unique(own >> np.uint32(8), return_inverse=True, return_counts=True)
            total = np.bincount(place, n, len(after)) + kinds
            self.escapes[order][np.searchsorted(contexts, after), i] = np.log2(total / kinds)
            seen.append((np.searchsorted(runs, own), np.log2(total[place] / n)))
        codes = self._escaped(runs, order)
        for i, (at, bits) in enumerate(seen):
            codes[at, i] = bits
        self.runs.append(KeyTable(runs.astype(np.uint64)))
        self.codes.append(codes)

    def _escaped(self, runs: np.ndarray, order: int) -> np.ndarray:
        """The code lengths of bytes that their context has not seen; a context that is new itself costs nothing."""
        context = self.contexts[order].find(runs.astype(np.uint64) >> np.uint64(8))
        escape = self.escapes[order][context] * (context >= 0)[:, None]
        return escape + (self.bits(runs & _low_bytes(order), order - 1) if order else np.float32(8))

    def bits(self, runs: np.ndarray, order: int = CONTEXT_BYTES) -> np.ndarray:
        """The code length of each run's last byte after the ``order`` bytes before it, a column for each language."""
        at = self.runs[order].find(runs.astype(np.uint64))
        new = np.flatnonzero(at < 0)
        out = self.codes[order][at] if len(new) < len(at) else np.zeros((len(runs), len(self.languages)), np.float32)
        if len(new):
            out[new] = self._escaped(runs[new], order)
        return out

    def classify(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language that codes each text shortest, and its share of the languages' total probability."""
        rows = len(column)
        total = np.zeros((rows, len(self.languages)))
        lower = pc.utf8_lower(column.cast(pa.large_string()))
        for part in text_slices(lower, 1 << 19):
            runs, starts = byte_runs(part.data, part.offsets)
            if len(runs):
                sums = np.add.reduceat(np.append(self.bits(runs), np.zeros((1, len(self.languages))), axis=0), starts[:-1], axis=0, dtype=np.float64)
                total[part.first : part.first + part.rows] = np.where(np.diff(starts)[:, None] > 0, sums, 0)
        letters = np.array(pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False))
        if not self.languages:
            return [UNKNOWN] * rows, np.zeros(rows)
        best = total.min(axis=1)
        share = 1 / np.exp2(np.maximum(best[:, None] - total, -1000)).sum(axis=1)
        names = [self.languages[i] if known else UNKNOWN for i, known in zip(total.argmin(axis=1), letters, strict=True)]
        return names, np.where(letters, share, 0.0)


def fit_languages(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> ContextTrees:
    """Fit on rows ``(text, lang)``; rows without a language or text are ignored.

    About ``fit_rows`` rows of each language are read at most.  All their byte
    runs are kept, so a language with few rows has its say beside large ones.
    """
    labelled = labelled.where("lang is not null and text is not null").select("text", F.col("lang").cast("string").alias("lang"))
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return ContextTrees([], [])
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, fit_rows / n))])
    chosen = F.pmod(F.xxhash64("text", F.lit("fit")), F.lit(1 << 30)) < shares[F.col("lang")] * (1 << 30)

    def count(batches):
        for batch in batches:
            names = batch.column("lang")
            for name in pc.unique(names):
                text = pc.utf8_lower(batch.column("text").filter(pc.equal(names, name)).cast(pa.large_string()))
                for part in text_slices(text, 8 << 20):
                    runs, n = np.unique(byte_runs(part.data, part.offsets)[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(name, len(runs)), pa.array(runs.astype(np.int64)), pa.array(n)], names=["lang", "run", "n"]
                    )

    runs = labelled.where(chosen).mapInArrow(count, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))
    found = saved(runs, "languages").toPandas().sort_values("run")
    languages = sorted(set(found.lang))
    return ContextTrees(languages, [(own.run.to_numpy(np.uint32), own.n.to_numpy(float)) for own in (found[found.lang == x] for x in languages)])


def predict_languages(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """doc_id, lang_pred and score for each row, from nothing but the text.

    Texts that are null or have no letter are "und" with a score of 0, and so
    is every text if no language was learned.
    """
    def compute(column: pa.Array) -> list[pa.Array]:
        names, score = trees.classify(column)
        return [pa.array(names, pa.string()), pa.array(score)]

    return map_text(docs, "lang_pred string, score double", compute)
