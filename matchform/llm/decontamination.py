"""Find and remove documents that repeat passages of a benchmark.

Benchmark items are cut into windows of ten consecutive words.  One
Aho-Corasick automaton holds all windows, and each document is read through
it once.  Matches are mapped back to words and characters of the original.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.common import filter_text, map_text
from matchform.llm.phrases import automaton, plain_words, spaced

WINDOW_WORDS = 10
# Benchmark text, in bytes, that one automaton takes; it needs about 30 times as much memory.
BLOCK_BYTES = 4_000_000

MATCHES = "array<struct<item:string,first:int,stop:int,start:int,end:int>>"

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


class Windows:
    """The windows of some benchmark items, each with the items that hold it."""

    def __init__(self, items: list[tuple[object, str]], size: int = WINDOW_WORDS):
        owners = defaultdict(set)
        for item_id, text in items:
            words = plain_words(text)
            for i in range(max(1, len(words) - size + 1) if words else 0):
                owners[spaced(words[i : i + size])].add(str(item_id))
        self.phrases = tuple(owners)
        self.owners = [sorted(x) for x in owners.values()]
        self.lengths = [phrase.count(" ") - 1 for phrase in self.phrases]

    def matches(self, text: str | None) -> tuple[int, list[dict]]:
        """The number of words, and the stretches of words that repeat windows of an item.

        A stretch has its item, its first word, the word after its last, and
        its start and end in characters of the original text.
        """
        words = plain_words(text)
        line = spaced(words)
        hits = list(automaton(self.phrases).iter(line)) if words and self.phrases else []
        if not hits:
            return len(words), []
        spaces = np.flatnonzero(np.frombuffer(line.encode("utf-32-le"), np.uint32) == 32)
        stops = np.searchsorted(spaces, [end for end, _ in hits]).tolist()
        places = [m.span() for m in _WORD.finditer(text)]
        covered = sorted((item, stop - self.lengths[w], stop) for stop, (_, w) in zip(stops, hits, strict=True) for item in self.owners[w])
        found: list[dict] = []
        for item, first, stop in covered:
            if found and found[-1]["item"] == item and first <= found[-1]["stop"]:
                stop = max(stop, found[-1]["stop"])
                first = found.pop()["first"]
            found.append({"item": item, "first": first, "stop": stop, "start": places[first][0], "end": places[stop - 1][1]})
        return len(words), found


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> list[Windows]:
    """The windows of all items, in blocks of bounded size; a usual benchmark makes one block.

    Null and empty items have no windows.  Repeated item ids count as one item.
    """
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    items = benchmark.select("item_id", "text")
    return [Windows([tuple(r) for r in items.where(part == i).collect()], size) for i in range(blocks)]


def _find(windows: Windows, keep_text: bool):
    shape = pa.list_(pa.struct([("item", pa.string()), *((n, pa.int32()) for n in ("first", "stop", "start", "end"))]))

    def compute(column: pa.Array) -> list[pa.Array]:
        counts, found = zip(*(windows.matches(text.as_py()) for text in column), strict=True) if len(column) else ((), ())
        return [column] * keep_text + [pa.array(counts, pa.int64()), pa.array(found, shape)]

    return compute


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Where documents repeat benchmark windows: one row for each row of ``docs``.

    Returns doc_id, n_words, n_hit (words inside any match), items (the ids of
    items with matches, as sorted text) and matches (item, word range and
    character range of each stretch).  Null texts have no words.  An item with
    fewer words than a window is one window.  Other columns are ignored.
    """
    blocks = benchmark_windows(benchmark, size, block_bytes)
    rows = docs.select("doc_id", "text", F.array().cast(MATCHES).alias("matches"))
    for i, windows in enumerate(blocks):
        more = i + 1 < len(blocks)
        rows = map_text(rows, "text string, " * more + f"n_words long, more {MATCHES}", _find(windows, more), ["doc_id", "matches"])
        rows = rows.withColumn("matches", F.concat("matches", "more")).drop("more")
    words = F.flatten(F.transform("matches", lambda m: F.sequence(m["first"], m["stop"] - 1)))
    return rows.select(
        "doc_id",
        "n_words",
        F.when(F.size("matches") == 0, 0).otherwise(F.size(F.array_distinct(words))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct("matches.item")).alias("items"),
        "matches",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs``, with all their columns, that repeat no benchmark window."""
    for windows in benchmark_windows(benchmark, size):
        docs = filter_text(docs, lambda column, w=windows: pa.array([not w.matches(t.as_py())[1] for t in column], pa.bool_()))
    return docs
