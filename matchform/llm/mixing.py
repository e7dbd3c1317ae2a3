"""Mix a corpus to target weights of its sources, languages and topics.

Documents are counted into cells by source, language and topic.  Iterative
proportional fitting scales the cells' tokens until each margin has its target
shares, and documents are then sampled with their cell's probability.

Sources can be as many as web domains, so they and the cells stay in tables.
Languages and topics are few: each turn sums the cells to one number for each
pair of them, and the pairs are fitted at once.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.session import saved

MARGINS = ("source", "language", "topic")
# Default targets are the corpus's own shares to this power, which lifts the small ones.
EVENNESS = 0.7

# Each topic's marks in lower case, and the exact pattern where marks alone say too little.  A text has the first topic that fits.
TOPICS = {
    "licences": (("licens", "licenc", "copyright"), r"(?i)\blicen[sc]ed? under\b|\bcopyright\b"),
    "contacts": (("@",), r"[\w.]@\w"),
    "web": (("http://", "https://", "www."), None),
    "technical": (("{", "}", ";", "="), None),
}


def topic_of(text: Column) -> Column:
    """A coarse topic from marks in the text; prose, also null text, has the topic "general".

    Patterns are slow, so they only run on texts that hold one of their marks.
    """
    found = F.lit("general")
    for topic, (marks, pattern) in reversed(TOPICS.items()):
        fits = reduce(or_, [F.lower(text).contains(mark) for mark in marks])
        found = F.when(fits & text.rlike(pattern) if pattern else fits, topic).otherwise(found)
    return found


def token_estimate(text: Column) -> Column:
    """Words and marks, as tokens are counted here; every document has one at least."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")).cast("long") + 1


def fit_margins(
    tokens: np.ndarray, levels: list[np.ndarray], targets: list[np.ndarray], turns: int = 200
) -> np.ndarray:
    """Weights of the cells, 1 on average, under which each margin's tokens have its target shares.

    ``levels`` holds each cell's position in a margin and ``targets`` the
    shares of these positions.  Where no such weights meet all targets, the
    shares are as near as fitting brings them.
    """
    weight = np.ones(len(tokens))
    for _ in range(turns):
        before = weight.copy()
        for level, target in zip(levels, targets, strict=True):
            mass = np.bincount(level, tokens * weight, len(target))
            weight = weight * np.divide(target * mass.sum(), mass, out=np.zeros(len(mass)), where=mass > 0)[level]
        weight = weight * (tokens.sum() / max((tokens * weight).sum(), 1e-300))
        if np.allclose(weight, before, rtol=1e-9, atol=0):
            break
    return weight


def _share_targets(cells: DataFrame, margin: str, wanted: Mapping[str, float] | None) -> DataFrame:
    """Each value of a margin and its target share.  Values without a wanted share divide what is left by their tokens."""
    found = cells.groupBy(margin).agg(F.sum("tokens").alias("mass"))
    if wanted is None:
        found = found.select(margin, F.pow("mass", F.lit(EVENNESS)).alias("share"))
    else:
        given = cells.sparkSession.createDataFrame([(k, float(v)) for k, v in wanted.items()], f"{margin} string, wanted double")
        found = found.join(given, margin, "left")
        named, free = found.agg(F.sum("wanted"), F.sum(F.when(F.col("wanted").isNull(), F.col("mass")))).first()
        left = max(0.0, 1 - (named or 0.0)) / (free or 1)
        found = found.select(margin, F.coalesce("wanted", F.col("mass") * left).alias("share"))
    total = found.agg(F.sum("share")).first()[0] or 1.0
    return found.withColumn("share", F.col("share") / total)


def _weigh(batch: pa.RecordBatch, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, pair, tokens and weight of the cells in a batch of sources, so that each source has its target share."""
    cells = batch.column("cells")
    row = np.repeat(np.arange(len(cells)), cells.value_lengths().to_numpy(zero_copy_only=False))
    pair, tokens = (x.to_numpy(zero_copy_only=False) for x in cells.flatten().flatten())
    mass = np.bincount(row, tokens * weight[pair], len(cells))
    factor = np.divide(batch.column("share").to_numpy(), mass, out=np.zeros(len(mass)), where=mass > 0)
    return row, pair, tokens, factor[row]


def _pair_masses(sources: DataFrame, weight: np.ndarray) -> np.ndarray:
    """Tokens of each pair once the sources are weighted to their shares, before the pairs' own weights."""

    def run(batches):
        mass = np.zeros(len(weight))
        for batch in batches:
            _, pair, tokens, factor = _weigh(batch, weight)
            mass += np.bincount(pair, tokens * factor, len(weight))
        pair = np.flatnonzero(mass)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(mass[pair])], names=["pair", "mass"])

    found = sources.mapInArrow(run, "pair long, mass double").groupBy("pair").agg(F.sum("mass").alias("mass")).toArrow()
    masses = np.zeros(len(weight))
    masses[found["pair"].to_numpy()] = found["mass"].to_numpy()
    return masses


def cell_probabilities(cells: DataFrame, targets: Mapping[str, Mapping[str, float]], turns: int = 200) -> DataFrame:
    """The three margins and the probability of each cell, under which the kept tokens have the target shares."""
    spark = cells.sparkSession
    pairs = sorted(tuple(r) for r in cells.select("language", "topic").distinct().collect())
    numbered = F.broadcast(spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "pair long, language string, topic string"))
    levels, shares = [], []
    for i, margin in enumerate(("language", "topic")):
        wanted = sorted(tuple(r) for r in _share_targets(cells, margin, targets.get(margin)).collect())
        place = {name: at for at, (name, _) in enumerate(wanted)}
        levels.append(np.array([place[p[i]] for p in pairs], np.int64))
        shares.append(np.array([share for _, share in wanted], float))

    grouped = cells.join(numbered, ["language", "topic"]).groupBy("source").agg(F.collect_list(F.struct("pair", "tokens")).alias("cells"))
    sources = saved(grouped.join(_share_targets(cells, "source", targets.get("source")), "source"), "mixture-sources")
    weight = np.ones(len(pairs))
    for _ in range(turns if pairs else 0):
        before, weight = weight, fit_margins(_pair_masses(sources, weight), levels, shares)
        if np.allclose(weight, before, rtol=1e-4, atol=1e-9):
            break

    def run(batches):
        for batch in batches:
            row, pair, _, factor = _weigh(batch, weight)
            columns = [batch.column("source").take(pa.array(row)), pa.array(pair), pa.array(factor * weight[pair])]
            yield pa.RecordBatch.from_arrays(columns, names=["source", "pair", "weight"])

    rates = saved(sources.mapInArrow(run, "source string, pair long, weight double").join(numbered, "pair"), "mixture-rates")
    most = rates.agg(F.max("weight")).first()[0] or 1.0
    return rates.select(*MARGINS, (F.col("weight") / most).alias("probability"))


def mix(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, seed: int = 0) -> DataFrame:
    """For each row of ``docs``: row (all its columns), tokens, the three margins, probability and kept.

    ``targets`` maps a margin (source, language or topic) to the wanted share
    of tokens by value.  A margin without targets gets its own shares, evened
    out.  Documents are only left out, never repeated: the cell whose share
    grows most keeps all it has, and the others are thinned to match it, so the
    further the targets are from the corpus, the fewer tokens stay.  The choice
    depends on the row's id and text only: repeated rows are kept or left
    together.  Null sources and languages are a value of their own, written as
    an empty string.
    """
    placed = docs.select(
        F.struct("*").alias("row"),
        token_estimate(F.col("text")).alias("tokens"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("language"),
        topic_of(F.col("text")).alias("topic"),
    )
    cells = saved(placed.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")), "mixture-cells")
    keyed = placed.join(cell_probabilities(cells, targets or {}), list(MARGINS))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("row.doc_id"), F.col("row.text")), F.lit(1 << 40)) / float(1 << 40)
    return keyed.select("row", "tokens", *MARGINS, "probability", (draw < F.col("probability")).alias("kept"))


def draw_mixture(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, seed: int = 0) -> DataFrame:
    """The rows of ``docs``, with all their columns, that `mix` keeps."""
    return mix(docs, targets, seed).where("kept").select("row.*")
