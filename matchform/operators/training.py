"""Training data: labelled features, the season holdout, class statistics, scaling and folds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions import expressions as X
from matchform.functions import sql as S
from matchform.operators import features as feat
from matchform.operators.windows import ID_SPAN, rank_in_groups
from matchform.session import saved

# Seasons whose name contains this text are held out for testing.
HOLDOUT_SEASON = "2024-2025"
FOLDS = 5


def labelled_features(
    frame: DataFrame, with_rating_features: bool = True, holdout: str = HOLDOUT_SEASON, extra: Sequence[str] = ()
) -> DataFrame:
    """Finished features of a feature frame with the coded result and the split.

    The label travels on the match's own row from the current version of the
    match, so features and labels can never be paired by position.  Matches
    whose result is not exactly H, D or A are dropped.  ``match_date`` is
    kept for ordering the cross-validation folds; ``extra`` columns of the
    frame are kept after the features.
    """
    done = feat.finish_features(
        frame.withColumn("label", X.encode_result("FTR")),
        with_rating_features,
        keep=("match_id", "Season", "match_date", "label", *extra),
    )
    split = F.when(F.col("Season").contains(holdout), F.lit("test")).otherwise(F.lit("train"))
    cols = feat.feature_columns(with_rating_features)
    return done.filter(F.col("label").isNotNull()).select(
        "match_id", "Season", "match_date", split.alias("split"), "label", *cols, *extra
    )


def training_set(labelled: DataFrame) -> DataFrame:
    """The training set as published: keys, split, label and the features."""
    return labelled.drop("match_date")


def training_set_sql(include_current: bool = True) -> str:
    cols = ",\n       ".join(f"CAST(coalesce({c}, 0) AS DOUBLE) AS {c}" for c in feat.FEATURES)
    return f"""WITH {feat.feature_frame_sql(include_current)}
SELECT match_id, Season, CASE WHEN contains(Season, '{HOLDOUT_SEASON}') THEN 'test' ELSE 'train' END AS split,
       {S.encode_result('FTR')} AS label,
       {cols}
FROM ff WHERE FTR IN ('H', 'D', 'A')"""


TRAINING_SET_SQL = training_set_sql(True)


def train_rows(labelled: DataFrame) -> DataFrame:
    return labelled.filter(F.col("split") == "train")


def class_distribution(labelled: DataFrame) -> DataFrame:
    """Share of each result among the rows of each split."""
    counts = labelled.groupBy("split", "label").agg(F.count("*").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("split"))
    return counts.withColumn("share", F.col("rows") / total)


CLASS_DISTRIBUTION_SQL = f"""WITH ts AS ({TRAINING_SET_SQL}), c AS (
  SELECT split, label, count(*) AS rows FROM ts GROUP BY split, label
)
SELECT split, label, rows, rows / sum(rows) OVER (PARTITION BY split) AS share FROM c"""


def feature_moments(labelled: DataFrame, features: Sequence[str] = feat.FEATURES) -> DataFrame:
    """Mean and population standard deviation of each feature over the training rows, in one pass."""
    aggs = []
    for c in features:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__std")]
    wide = train_rows(labelled).agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("feature"), F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__std").alias("std"))
            for c in features
        ]
    )
    return wide.select(F.explode(rows).alias("_m")).select("_m.*")


FEATURE_MOMENTS_SQL = f"""WITH ts AS ({TRAINING_SET_SQL})
{" UNION ALL ".join(f"SELECT '{c}' AS feature, avg({c}) AS mean, stddev_pop({c}) AS std FROM ts WHERE split = 'train'" for c in feat.FEATURES)}"""


def collect_moments(moments: DataFrame) -> dict[str, tuple[float, float]]:
    """The moments as a small dict (one entry per feature) for building scaling expressions."""
    return {r["feature"]: (float(r["mean"]), float(r["std"])) for r in moments.collect()}


def scaled(c: str, mean: float, std: float) -> F.Column:
    """(x - mean) / std, where a std of 0 counts as 1."""
    return (F.col(c) - F.lit(mean)) / F.lit(std if std != 0 else 1.0)


def standardize(labelled: DataFrame, moments: dict[str, tuple[float, float]]) -> DataFrame:
    """Scale every row's features with the training moments."""
    return labelled.withColumns({c: scaled(c, m, s) for c, (m, s) in moments.items()})


def standardize_sql(include_current: bool = True) -> str:
    ts = training_set_sql(include_current)
    moments = " UNION ALL ".join(
        f"SELECT '{c}' AS feature, avg({c}) AS mean, stddev_pop({c}) AS std FROM ts WHERE split = 'train'"
        for c in feat.FEATURES
    )
    scaled_cols = ",\n       ".join(
        f"({c} - (SELECT mean FROM m WHERE feature = '{c}')) / "
        f"(SELECT CASE WHEN std = 0 THEN 1.0 ELSE std END FROM m WHERE feature = '{c}') AS {c}"
        for c in feat.FEATURES
    )
    return f"""WITH ts AS ({ts}), m AS ({moments})
SELECT match_id, split, label,
       {scaled_cols}
FROM ts"""


STANDARDIZE_SQL = standardize_sql(True)


def balanced_class_weights(rows: DataFrame) -> DataFrame:
    """Weight of each label present: all rows / (labels present x rows of the label)."""
    counts = rows.groupBy("label").agg(F.count("*").alias("rows"))
    whole = Window.partitionBy()
    return counts.withColumn("weight", F.sum("rows").over(whole) / (F.count("*").over(whole) * F.col("rows")))


BALANCED_CLASS_WEIGHTS_SQL = f"""WITH ts AS ({TRAINING_SET_SQL}), c AS (
  SELECT label, count(*) AS rows FROM ts WHERE split = 'train' GROUP BY label
)
SELECT label, rows, sum(rows) OVER () / (count(*) OVER () * rows) AS weight FROM c"""


def stratified_folds(labelled: DataFrame, k: int = FOLDS, id_span: int = ID_SPAN) -> DataFrame:
    """The fold of each training row (see :func:`with_folds`)."""
    rows = train_rows(labelled).select("match_id", "label", "Season", "match_date")
    return with_folds(rows, k, id_span).select("match_id", "label", "fold")


def with_folds(rows: DataFrame, k: int = FOLDS, id_span: int = ID_SPAN) -> DataFrame:
    """``rows`` with the number of each one's stratified, unshuffled fold out of ``k``; a row without a season is left out.

    Rows are ordered by Season, match date and match_id; classes by their
    first appearance in that order.  For a class of ``n`` rows with ``o`` rows
    in earlier classes, fold ``i`` takes the next
    ``floor((o+n-1-i)/k) - floor((o-1-i)/k)`` rows of the class.

    The folds of a class follow each other, so a row's fold is known from the
    first row of each.  A small table of per-day counts gives the days of these
    first rows, and only those days are ranked, in buckets of ``id_span`` match
    ids (see :func:`rank_in_groups`).  The rows themselves stay where they are.
    """
    group = ["label", "Season", "match_date"]
    day = rows.groupBy(*group).agg(F.count("*").alias("_day_rows"), F.min("match_id").alias("_first_id"))
    by_class = Window.partitionBy("label").orderBy("Season", "match_date")
    day = day.withColumn(
        "_before", F.coalesce(F.sum("_day_rows").over(by_class.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    classes = day.groupBy("label").agg(
        F.sum("_day_rows").alias("_n"), F.min(F.struct("Season", "match_date", "_first_id")).alias("_first")
    )
    order = Window.orderBy("_first")
    classes = classes.withColumn(
        "_o", F.coalesce(F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    n, o = F.col("_n"), F.col("_o")
    firsts = []
    total = F.lit(0)
    for i in range(k - 1):
        total = total + F.floor((o + n - 1 - i) / k) - F.floor((o - 1 - i) / k)
        firsts.append(F.struct(F.lit(i + 1).alias("fold"), total.alias("position")))
    classes = classes.select("label", F.explode(F.array(*firsts)).alias("_next"))
    within = F.col("_next.position") - F.col("_before")
    # At most k - 1 rows for each class.
    wanted = day.join(F.broadcast(classes), "label").where((within >= 0) & (within < F.col("_day_rows")))
    wanted = F.broadcast(wanted.select(*[F.col(c).alias(f"_k{c}") for c in group], F.col("_next.fold").alias("_fold"), within.alias("_at")))
    same_day = F.lit(True)
    for c in group:
        same_day = same_day & F.col(c).eqNullSafe(F.col(f"_k{c}"))
    ranked = rank_in_groups(rows.select("match_id", *group).join(wanted, same_day, "left_semi"), group, "match_id", id_span)
    place = F.struct("Season", "match_date", "match_id")
    starts = ranked.join(wanted, same_day & (F.col("_within") == F.col("_at"))).groupBy("label").agg(
        *[F.min(F.when(F.col("_fold") == i, place)).alias(f"_start{i}") for i in range(1, k)]
    )
    placed = rows.where("Season is not null").join(F.broadcast(saved(starts, "fold_starts")), "label", "left")
    fold = F.lit(k - 1)
    for i in reversed(range(1, k)):
        # A fold without a start has no rows of the class, nor has any after it.
        fold = F.when(F.col(f"_start{i}").isNull() | (place < F.col(f"_start{i}")), F.lit(i - 1)).otherwise(fold)
    return placed.withColumn("fold", fold.cast("int")).select(*rows.columns, "fold")


def stratified_folds_sql(k: int = FOLDS) -> str:
    ff = feat.feature_frame_sql(True)
    quota = " + ".join
    ends = []
    for i in range(k):
        parts = [f"(floor((o + n - 1 - {j}) / {k}) - floor((o - 1 - {j}) / {k}))" for j in range(i + 1)]
        ends.append(f"{quota(parts)} AS end{i}")
    fold = "CASE " + " ".join(f"WHEN pos < end{i} THEN {i}" for i in range(k - 1)) + f" ELSE {k - 1} END"
    return f"""WITH {ff},
tr AS (
  SELECT match_id, Season, match_date, {S.encode_result('FTR')} AS label FROM ff
  WHERE FTR IN ('H', 'D', 'A') AND NOT contains(Season, '{HOLDOUT_SEASON}')
), r AS (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY Season, match_date, match_id) - 1 AS pos,
         row_number() OVER (ORDER BY Season, match_date, match_id) AS g FROM tr
), c AS (SELECT label, count(*) AS n, min(g) AS first_g FROM r GROUP BY label
), co AS (SELECT label, n, coalesce(sum(n) OVER (ORDER BY first_g ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS o FROM c
), e AS (SELECT label, {", ".join(ends)} FROM co)
SELECT match_id, label, CAST({fold} AS INT) AS fold FROM r JOIN e USING (label)"""


STRATIFIED_FOLDS_SQL = stratified_folds_sql(FOLDS)
