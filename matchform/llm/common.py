"""Helpers shared by the corpus operators: saved tables, held-out rows and Arrow text passes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of ``folds`` stable parts; a null id counts as empty text."""
    text = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % folds == fold


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's values; rows that agree in all of them share it."""
    return F.xxhash64(*[part for c in columns for part in (F.col(c), F.col(c).isNull())])


def map_text(
    docs: DataFrame,
    fields: str,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Keep ``columns`` and add the ``fields`` that ``compute`` derives from each Arrow batch of ``text``.

    Only the named columns and the text leave the scan.
    """
    kept = docs.select(*columns, F.col("text").cast("string").alias("text"))
    added = T._parse_datatype_string(fields)
    schema = T.StructType(kept.schema.fields[:-1] + added.fields)
    names = schema.names

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *compute(batch.columns[-1])], names=names)

    return kept.mapInArrow(run, schema)


def filter_text(docs: DataFrame, keep: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """The rows, with all their columns, whose ``text`` passes ``keep``; nothing is shuffled."""
    position = docs.columns.index("text")

    def run(batches):
        for batch in batches:
            yield batch.filter(keep(batch.columns[position]))

    return docs.mapInArrow(run, docs.schema)
