"""Near-duplicate documents: similarity sketches, banding and exact verification.

Each document is the set of its five-word runs.  A sketch has a fixed number
of bins.  In each round every run is hashed to one bin, and a bin keeps the
least value of the first round that reached it; the closing rounds visit one
bin each, so none stays empty.  A bin agrees between two documents with a
probability equal to their Jaccard similarity.

Documents whose bins agree in a whole band share a bucket.  Buckets first
compare everyone with one leader, which joins most of a large group at linear
cost.  Buckets that still hold documents apart are merged into families, and
all texts of a family are compared in blocks by matrix products, so that no
row is made for a pair that is not linked.  Every link is confirmed on the full
sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.common import map_text, row_key
from matchform.operators.components import connected_components
from matchform.llm.words import mix, shingles, split_words, text_slices
from matchform.session import saved

RUN_WORDS = 5
SIMILARITY_PERCENT = 85
BANDS = 40
BAND_BINS = 8
# Texts of one family that a task compares with as many others.
BLOCK_TEXTS = 512

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def similarity_sketches(row: np.ndarray, key: np.ndarray, rows: int, bins: int) -> np.ndarray:
    """The sketches, one of ``bins`` values for each row, of the sets given as (row, key) pairs in row order."""
    sketch = np.full(rows * bins, _EMPTY)
    for turn in range(2 * bins):
        if not len(key):
            break
        hashed = mix(key ^ mix(np.array([turn], np.uint64)))
        place = hashed % np.uint64(bins) if turn < bins else np.uint64(turn - bins)
        value = (hashed >> np.uint64(12)) | np.uint64(turn << 52)
        np.minimum.at(sketch, row * bins + place.astype(np.int64), value)
        present = row[np.flatnonzero(np.diff(row, prepend=-1))]
        waiting = np.zeros(rows, bool)
        waiting[present] = (sketch.reshape(rows, bins)[present] == _EMPTY).any(axis=1)
        if not waiting[present].all():
            still = waiting[row]
            row, key = row[still], key[still]
    return sketch.reshape(rows, bins)


def _sketch_column(bands: int, band_bins: int):
    weights = mix(np.arange(1, band_bins + 1, dtype=np.uint64)) | np.uint64(1)

    def compute(column: pa.Array) -> list[pa.Array]:
        sizes, sets, keys = [], [], []
        for part in text_slices(column, 2 << 20):
            row, key = shingles(split_words(part), part.rows, RUN_WORDS)
            size = np.bincount(row, minlength=part.rows)
            total = np.zeros(part.rows, np.uint64)
            np.add.at(total, row, mix(key))
            sketch = similarity_sketches(row, key, part.rows, bands * band_bins).reshape(-1, bands, band_bins)
            band = mix((sketch * weights).sum(axis=2, dtype=np.uint64) + np.arange(bands, dtype=np.uint64))
            sizes.append(size)
            sets.append(mix(total + size.astype(np.uint64)))
            keys.append(band[size > 0].ravel())
        size = np.concatenate(sizes) if sizes else np.zeros(0, np.int64)
        ends = np.concatenate([[0], np.cumsum(np.where(size > 0, bands, 0))]).astype(np.int32)
        whole = lambda parts: np.concatenate(parts).view(np.int64) if parts else np.zeros(0, np.int64)
        return [pa.array(size), pa.array(whole(sets)), pa.ListArray.from_arrays(pa.array(ends), pa.array(whole(keys)))]

    return compute


def _sets(column: pa.Array, run_words: int = RUN_WORDS) -> list[np.ndarray]:
    found = []
    for part in text_slices(column):
        row, key = shingles(split_words(part), part.rows, run_words)
        found += np.split(key, np.cumsum(np.bincount(row, minlength=part.rows))[:-1])
    return found


def _similar(percent: int, run_words: int):
    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ok = []
                for a, b in zip(_sets(part.column("text_u"), run_words), _sets(part.column("text_v"), run_words), strict=True):
                    common = len(np.intersect1d(a, b, assume_unique=True))
                    ok.append(100 * common >= percent * (len(a) + len(b) - common))
                yield part.select(["u", "v"]).filter(pa.array(ok, pa.bool_()))

    return run


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int, run_words: int = RUN_WORDS) -> DataFrame:
    """The pairs ``(u, v)`` of set keys whose full sets of word runs are similar enough."""
    side = lambda c: texts.select(F.col("set_key").alias(c), F.col("text").alias(f"text_{c}"))
    return pairs.join(side("u"), "u").join(side("v"), "v").mapInArrow(_similar(percent, run_words), "u long, v long")


def _links_in_block(percent: int):
    """The links ``(u, v)`` between texts of different components, of one block or between two."""

    def run(table: pa.Table) -> pa.Table:
        node, root = (np.array(table.column(c)) for c in ("node", "root"))
        sets = _sets(table.column("text").combine_chunks())
        size = np.array([len(s) for s in sets])
        _, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = np.flatnonzero(times > 1)
        # Only runs that two texts have in common need a column.
        both = np.flatnonzero(times[place] > 1)
        both = both[np.argsort(place[both], kind="stable")]
        place, row = np.searchsorted(shared, place[both]), np.repeat(np.arange(len(node)), size)[both]
        common = np.zeros((len(node), len(node)), np.float32)
        for first in range(0, len(shared), 4096):
            part = slice(*np.searchsorted(place, (first, first + 4096)))
            held = np.zeros((len(node), 4096), np.float32)
            held[row[part], place[part] - first] = 1
            common += held @ held.T
        linked = 100 * common >= percent * (size[:, None] + size - common)
        u, v = np.nonzero(linked & (root[:, None] < root))
        return pa.table({"u": node[u], "v": node[v]})

    return run


def _links_in_families(placed: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """All links between components that meet in a bucket; ``placed`` has the bucket, node and root of documents."""
    split = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.min("node").alias("first"))
    apart = saved(placed.join(split.where("low < high"), "bucket").select("node", "root", "first"), "apart")
    family = connected_components(apart.select(F.col("node").alias("u"), F.col("first").alias("v")))
    family = family.select("node", F.col("root").alias("family"))
    blocks = family.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (
        apart.select("node", "root").distinct()
        .join(family, "node")
        .join(blocks, "family")
        .select("node", "root", "family", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .join(texts.withColumnRenamed("set_key", "node"), "node")
    )
    pair = ["family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]
    return dealt.groupBy(*pair).applyInArrow(_links_in_block(percent), "u long, v long")


def near_duplicates(
    docs: DataFrame, percent: int = SIMILARITY_PERCENT, bands: int = BANDS, band_bins: int = BAND_BINS
) -> DataFrame:
    """Group the documents that are linked, directly or through others, by a Jaccard similarity of ``percent``.

    Returns one row for each row of ``docs``: doc_id, row_key, n_shingles (the
    size of its set), component_id (the least doc_id of its group) and kept,
    which is true for one text of each group.  With the standard bands, a pair
    at the threshold is missed with a probability of about 3 in a million.
    Documents without words are linked with nothing and kept.  Rows that
    repeat both doc_id and text get the same answer.  A group without any
    doc_id has a null component_id.  Other columns are ignored.
    """
    keyed = docs.select("doc_id", "text", row_key("doc_id", "text").alias("row_key"))
    rows = saved(
        map_text(keyed, "n_shingles long, set_key long, bands array<long>", _sketch_column(bands, band_bins), ["doc_id", "row_key"]),
        "sketches",
    )
    # Equal sets have equal sketches, so the first row stands for all copies from here on.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key", "bands"))
    classes = saved(rows.where("n_shingles > 0").groupBy("set_key").agg(first.alias("first")).select("set_key", "first.*"), "sets")
    members = classes.select(F.explode("bands").alias("bucket"), F.col("set_key").alias("node"))
    shared = members.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    members = saved(members.join(shared.select("bucket"), "bucket"), "buckets")
    chosen = classes.select("set_key", "row_key").join(members.select(F.col("node").alias("set_key")).distinct(), "set_key")
    texts = saved(
        keyed.select("row_key", "text").join(chosen, "row_key").dropDuplicates(["set_key"]).select("set_key", "text"), "candidates"
    )

    leaders = members.groupBy("bucket").agg(F.min(F.struct(F.xxhash64("node").alias("rank"), F.col("node").alias("v"))).alias("leader"))
    met = members.join(leaders, "bucket").select(F.col("node").alias("u"), "leader.v").where("u <> v").distinct()
    edges = saved(confirmed(met, texts, percent), "links")
    roots = connected_components(edges)
    placed = members.join(roots, "node", "left").select("bucket", "node", F.coalesce("root", "node").alias("root"))
    edges = edges.union(saved(_links_in_families(placed, texts, percent), "links"))
    roots = connected_components(edges)

    grouped = classes.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left").select(
        "set_key", F.coalesce("root", "set_key").alias("root"), F.struct("unnamed", "doc_id", "row_key").alias("first")
    )
    least = grouped.groupBy("root").agg(F.min("first").alias("least"))
    kept = grouped.join(least, "root").select("set_key", F.col("least.doc_id").alias("component_id"), F.col("least.row_key").alias("kept_key"))
    alone = F.col("n_shingles") == 0
    return rows.join(kept, "set_key", "left").select(
        "doc_id",
        "row_key",
        "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        (alone | (F.col("row_key") == F.col("kept_key"))).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The rows of ``docs``, with all their columns, that `near_duplicates` keeps; one of each group stays."""
    kept = near_duplicates(docs, percent).where("kept").select("row_key").distinct()
    rows = docs.select(F.struct("*").alias("row"), row_key("doc_id", "text").alias("row_key"))
    return rows.join(kept, "row_key").dropDuplicates(["row_key"]).select("row.*")
