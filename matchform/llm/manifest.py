"""Merkle manifest of a document table.

Each document is a leaf, and the leaves of a language form a tree in the order
of their ids.  Every node is labelled with the interval of leaf ranks that it
covers, so intervals nest as the tree does.  The root of each language is again
a leaf of one tree over all languages, whose root seals the whole table.

A document's path to the root comes from joins down the levels: a node joins
the interval that contains its own among those of the level above, and the
other intervals inside it are its siblings.  An interval has at most eight
children, so no key is hot, however many documents a language has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.session import saved

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Children of a node.
FANOUT = 8
# Runs of leaves, one for each tree in a partition, that are sent to every task at most.
MOST_SENT = 500_000
PATH = "array<struct<left:string,right:string>>"


def _encoded(value: Column) -> Column:
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(**changed: Column) -> Column:
    """The digest of a document's fields; ``changed`` gives other values for some of them.

    Each field counts with its length in bytes, and null differs from every value.
    """
    return F.sha2(F.concat(*[_encoded(changed.get(name, F.col(name))) for name in FIELDS]).cast("binary"), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings on the way up lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]).cast("binary"), 256))


def proof_digest(path: Column) -> Column:
    """A digest of all siblings on a path, from the leaf up and from left to right."""
    siblings = F.transform(path, lambda step: F.concat(step["left"], step["right"]))
    return F.sha2(F.array_join(siblings, "").cast("binary"), 256)


def _leaves(rows: DataFrame, order: Sequence[str]) -> tuple[DataFrame, int]:
    """Label each row with its rank in its ``tree``, as the interval from ``low`` to ``high``, and the tree's ``size``.

    Also returns the size of the largest tree.

    The rows are sorted over all partitions.  Ranks follow from the number of
    rows that each partition holds of each tree.
    """
    keys = ["tree", *order]
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", F.monotonically_increasing_id())
    placed = saved(placed.withColumn("part", F.shiftright("row", 33)), "manifest_leaves")
    runs = placed.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = saved(runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size")), "manifest_runs")
    count, largest = runs.agg(F.count("*"), F.max("size")).first()
    found = placed.join(F.broadcast(runs) if count <= MOST_SENT else runs, ["tree", "part"])
    low = F.col("row") + F.col("shift")
    return found.select(*rows.columns, "size", low.alias("low"), (low + 1).alias("high")), largest or 0


def _containing(width: int) -> Column:
    """The start of the interval of ``width`` leaves that contains a node."""
    return F.col("low") - F.col("low") % width


def _levels(leaves: DataFrame, largest: int) -> list[DataFrame]:
    """The inner nodes, level by level from the bottom; a tree ends with the node that covers it."""
    nodes, levels, width = leaves, [], 1
    while width < largest:
        width *= FANOUT
        # A node that covers its tree has no parent.
        children = F.array_sort(F.collect_list(F.struct("low", "high", "digest")))
        groups = nodes.where(F.col("size") > width // FANOUT).groupBy("tree", "size", _containing(width).alias("low")).agg(children.alias("children"))
        digest = F.sha2(F.array_join("children.digest", "").cast("binary"), 256)
        nodes = saved(groups.withColumns({"high": F.least(F.col("low") + width, "size"), "digest": digest}), "manifest_nodes")
        levels.append(nodes)
    return levels


def _covering(nodes: DataFrame) -> Column:
    return nodes["high"] - nodes["low"] == nodes["size"]


def _with_paths(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Add to each leaf its path and its tree's digest; ``tops`` has both for the node that covers each tree."""
    upper = None
    for level in range(len(levels), -1, -1):
        nodes = levels[level - 1] if level else leaves
        found = nodes.where(_covering(nodes)).join(tops, "tree")
        if upper is not None:
            inside = upper.select("tree", F.col("low").alias("around"), F.col("children").alias("family"), F.col("path").alias("rest"), "subroot")
            joined = nodes.where(~_covering(nodes)).withColumn("around", _containing(FANOUT ** (level + 1))).join(inside, ["tree", "around"])
            left = F.filter("family", lambda other: other["high"] <= F.col("low"))
            right = F.filter("family", lambda other: other["low"] >= F.col("high"))
            step = F.struct(F.array_join(left["digest"], "").alias("left"), F.array_join(right["digest"], "").alias("right"))
            joined = joined.withColumn("path", F.concat(F.array(step), "rest")).drop("around", "family", "rest")
            found = joined.unionByName(found)
        upper = found
    return upper


def seal(docs: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """For each row doc_id, leaf, subroot, root and path, and the columns named in ``carried``.

    ``leaf`` is the document's digest, ``subroot`` that of its language and
    ``root`` that of the whole table; `fold` leads from one to the other along
    ``path``.  Rows with equal ids follow the order of their digests; repeated
    rows are leaves each.  Documents without a language form a tree of their
    own, the first one.  An empty table has no rows and no root.  Other columns
    are ignored.
    """
    # Null comes first, and no language sorts like it.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    extra = F.struct(F.lit(0).alias("_"), *[F.col(name) for name in carried]).alias("carried")
    leaves, largest = _leaves(docs.select("doc_id", tree.alias("tree"), leaf_digest().alias("digest"), extra), ["doc_id", "digest"])
    levels = _levels(leaves, largest)
    covering = [nodes.where(_covering(nodes)).select(F.lit("").alias("tree"), F.col("tree").alias("language"), "digest") for nodes in [leaves, *levels]]
    roots = covering[0]
    for nodes in covering[1:]:
        roots = roots.union(nodes)
    roots, languages = _leaves(roots, ["language"])
    upper_levels = _levels(roots, languages)
    last = (upper_levels or [roots])[-1].select("digest").first()
    top = docs.sparkSession.range(1).select(F.lit("").alias("tree"), F.array().cast(PATH).alias("path"), F.lit("").alias("subroot"))
    tops = _with_paths(roots, upper_levels, top).select(F.col("language").alias("tree"), "path", F.col("digest").alias("subroot"))
    sealed = _with_paths(leaves, levels, saved(tops, "manifest_roots"))
    names = [F.col(f"carried.{name}") for name in carried]
    return sealed.select("doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(last and last[0]).alias("root"), "path", *names)
