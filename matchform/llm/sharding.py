"""A uniform shuffle of a table into shards of exact size.

Rows lie in blocks.  A random communication matrix says how many rows of each
block go to each piece of each shard; its row sums are the sizes of the blocks
and its column sums the sizes of the pieces, so drawing it from the
hypergeometric law makes every arrangement equally likely.  Rows are permuted
within their block, exchanged by the matrix, and permuted within their piece.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 8
# Together they bound the communication matrix.  A task sorts the rows of a block or of a piece.
BLOCKS = 1024
PIECES = 32


def _random(docs: DataFrame, seed: int, turn: str) -> Column:
    """A random-looking number that depends on all columns; equal rows share it and can stand for each other."""
    columns = [F.to_json(F.struct(F.col(f"`{c}`"))) if kind.startswith(("map", "variant")) else F.col(f"`{c}`") for c, kind in docs.dtypes]
    # Nulls leave the running hash as it is, so their places are hashed too.
    return F.xxhash64(F.lit(f"{seed} {turn}"), *columns, F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in columns]))


def communication_matrix(blocks: list[int], bins: list[int], seed: int = 0) -> np.ndarray:
    """Random counts with the given row sums and column sums, by sequential hypergeometric draws."""
    draw = np.random.default_rng(seed)
    left = np.array(bins, np.int64)
    out = np.zeros((len(blocks), len(bins)), np.int64)
    for i, size in enumerate(blocks):
        out[i] = draw.multivariate_hypergeometric(left, size, method="marginals")
        left -= out[i]
    return out


def even_sizes(total: int, parts: int) -> list[int]:
    """Sizes that sum to ``total`` and differ by one at most."""
    return [total // parts + (i < total % parts) for i in range(parts)]


def into_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 0, blocks: int = BLOCKS, pieces: int = PIECES) -> DataFrame:
    """All rows and columns of ``docs``, with ``shard`` and the row's place in it, ``slot``.

    Shard sizes differ by one row at most; slots run from 0 without gaps.  The
    same rows and seed give the same shards, whatever their order or files.
    Columns of ``docs`` named shard or slot are replaced.  Nulls and repeated
    rows are rows like any other; an empty table stays empty.
    """
    block = F.pmod(_random(docs, seed, "block"), F.lit(blocks)).cast("int")
    sizes = dict(sorted(docs.groupBy(block.alias("block")).count().collect()))
    shard_sizes = even_sizes(sum(sizes.values()), shards)
    bins = [even_sizes(size, pieces) for size in shard_sizes]
    matrix = communication_matrix(list(sizes.values()), [n for parts in bins for n in parts], seed)
    matrix = matrix.reshape(len(sizes), shards, pieces)
    # For each block: the first rank of each shard, and within a shard the first rank of each piece.
    shard_from = np.cumsum(matrix.sum(axis=2), axis=1) - matrix.sum(axis=2)
    piece_from = np.cumsum(matrix, axis=2) - matrix
    plan = docs.sparkSession.createDataFrame(
        list(zip(sizes, shard_from.tolist(), piece_from.tolist(), strict=True)),
        "block int, shard_from array<long>, piece_from array<array<long>>",
    )
    first_slot = F.lit([(np.cumsum(parts) - parts).tolist() for parts in bins])

    # The last start at or below a rank is the place of its bin; empty bins share their start with the next one.
    place = lambda starts, rank: F.size(F.filter(starts, lambda start: start <= rank)) - 1
    mixed = (
        docs.select(F.struct("*").alias("row"), block.alias("block"), _random(docs, seed, "first").alias("first"), _random(docs, seed, "second").alias("second"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("block").orderBy("first")) - 1)
        .join(F.broadcast(plan), "block")
        .withColumn("shard", place(F.col("shard_from"), F.col("rank")))
        .withColumn("rank", F.col("rank") - F.col("shard_from")[F.col("shard")])
        .withColumn("piece", place(F.col("piece_from")[F.col("shard")], F.col("rank")))
        .select("row", "shard", "piece", "second")
    )
    within = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("second")) - 1
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot")]
    return mixed.withColumn("slot", first_slot[F.col("shard")][F.col("piece")] + within).select(*kept, "shard", F.col("slot").cast("long"))
