"""Training and evaluation jobs over a folder of landed tables.

Jobs that pass over the labelled feature rows many times, as the optimizer
does, store them once; jobs of a single pass compute only the columns they
use.  The fitted models, moments and reports that reach the driver are a few
dozen numbers.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.operators import features as feat
from matchform.operators import joint_fits, metrics, model, training as tr
from matchform.operators.feature_stage import MatchFeatures
from matchform.operators.windows import ID_SPAN
from matchform.plans.inputs import feature_inputs
from matchform.session import checkpoint_root, saved, work_folder
from matchform.sources import store, tables

QUANTILE_LEVELS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def labelled_matches(spark: SparkSession, folder: str, include_current: bool = True, extra=()) -> DataFrame:
    """Labelled, split feature rows of every decided, dated current match, for a single pass."""
    f = feature_inputs(spark, folder)
    frame = feat.feature_frame(f.latest, f.ratings, f.ratings_bound, include_current, f.hot)
    return tr.labelled_features(frame, extra=extra)


def labelled_rows(spark: SparkSession, folder: str, include_current: bool = True, extra=()) -> DataFrame:
    """The rows of :func:`labelled_matches`, stored for jobs that read them many times.

    Cached rows would take the memory that sorts and fits need.
    """
    return saved(labelled_matches(spark, folder, include_current, extra), "labelled_rows")


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Features labelled with the coded result and split into train and held-out test rows."""
    return tr.training_set(labelled_matches(spark, folder))


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each result among training rows and among test rows."""
    return tr.class_distribution(labelled_matches(spark, folder))


def feature_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Training mean and population standard deviation of each feature."""
    return tr.feature_moments(labelled_matches(spark, folder))


def balanced_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Class weights that balance the results in training."""
    return tr.balanced_class_weights(tr.train_rows(labelled_matches(spark, folder)))


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Every row's features scaled with the training moments."""
    rows = labelled_rows(spark, folder)
    moments = tr.collect_moments(tr.feature_moments(rows))
    return tr.standardize(rows, moments).select("match_id", "split", "label", *feat.FEATURES)


def stratified_folds(spark: SparkSession, folder: str, id_span: int = ID_SPAN) -> DataFrame:
    """Five stratified, unshuffled cross-validation folds of the training rows."""
    return tr.stratified_folds(labelled_matches(spark, folder), tr.FOLDS, id_span)


def fitted_model(spark: SparkSession, folder: str, balanced: bool = True, include_current: bool = True):
    rows = labelled_rows(spark, folder, include_current)
    mode = model.FRAME_MODE_MATCH if include_current else model.FRAME_MODE_PREMATCH
    return rows, model.fit_outcome_model(rows, balanced=balanced, frame_mode=mode)


def fit_outcome_model(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the class-balanced logistic regression on the training seasons."""
    _, fitted = fitted_model(spark, folder)
    return model.coefficient_table(spark, fitted)


def fit_unweighted_model(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the same regression with every row weighted 1."""
    _, fitted = fitted_model(spark, folder, balanced=False)
    return model.coefficient_table(spark, fitted)


def train_prematch_model(spark: SparkSession, folder: str, model_path: str) -> PipelineModel:
    """Fit the balanced model on pre-match features and save it to ``model_path``."""
    _, fitted = fitted_model(spark, folder, include_current=False)
    model.save_model(fitted, model_path)
    return fitted


def published_prematch_model(spark: SparkSession, folder: str) -> str:
    """The path of the pre-match model published for the folder's results and ratings.

    Betting jobs find the model here and never fit one themselves.  Where none
    is published for these tables yet, the training job runs once.
    """
    key = "-".join(store.fingerprint(table(spark, folder)) for table in (tables.match_results, tables.team_ratings))
    root = f"{checkpoint_root(spark)}/matchform/models/{key}"
    found = store.current_version(spark, root)
    if found is None:
        name = uuid.uuid4().hex
        train_prematch_model(spark, folder, f"{root}/versions/{name}")
        found = store.make_current(spark, root, name)
    return found


def prematch_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Coefficients of the balanced model on pre-match features; the model is saved."""
    fitted = train_prematch_model(spark, folder, model_path or work_folder(spark, "prematch_model"))
    return model.coefficient_table(spark, fitted)


def scored_rows(spark: SparkSession, folder: str) -> DataFrame:
    rows, fitted = fitted_model(spark, folder)
    return model.score(fitted, rows)


def predict_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Class probabilities and predicted result of every training and test row."""
    return scored_rows(spark, folder)


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of correct predictions on the training rows and on the test rows."""
    return metrics.accuracy(scored_rows(spark, folder))


def class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision, recall, F1 and support on the held-out rows."""
    scored = scored_rows(spark, folder)
    return metrics.class_report(scored.filter(F.col("split") == "test"))


def report_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Macro and support-weighted averages of the held-out class metrics."""
    return metrics.report_averages(class_report(spark, folder))


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Mean absolute standardized coefficient of each feature."""
    return metrics.feature_importance(fit_outcome_model(spark, folder))


def top_features(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most important features, largest first."""
    return metrics.top_features(feature_importance(spark, folder))


def model_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out home-win probability in tenths against the observed home-win share."""
    scored = scored_rows(spark, folder)
    return metrics.model_calibration(scored.filter(F.col("split") == "test"))


def save_and_reload_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Save the fitted model, load it back and compare the two models' probabilities on every row."""
    rows, fitted = fitted_model(spark, folder)
    path = model_path or work_folder(spark, "outcome_model")
    model.save_model(fitted, path)
    reloaded = model.load_model(path)
    if model.scaler_of(reloaded).getOrDefault("featureCols") != model.scaler_of(fitted).getOrDefault("featureCols"):
        raise AssertionError("reloaded model lost its feature list")
    if model.scaler_of(reloaded).getOrDefault("frameMode") != model.scaler_of(fitted).getOrDefault("frameMode"):
        raise AssertionError("reloaded model lost its frame mode")
    before = model.score(fitted, rows, keep=("match_id",))
    after = model.score(reloaded, rows, keep=("match_id",))
    cols = ("prob_home", "prob_draw", "prob_away")
    both = before.join(after.select("match_id", *[F.col(c).alias(f"_r_{c}") for c in cols]), "match_id")
    diff = F.greatest(*[F.abs(F.col(c) - F.col(f"_r_{c}")) for c in cols])
    return both.agg(F.count("*").alias("rows"), F.coalesce(F.max(diff), F.lit(0.0)).alias("max_abs_diff"))


def _held_out(fold: Column, k: int, first: int = 0) -> list[Column]:
    """The numbers from ``first`` on of the fits that use a row: those of all folds but its own."""
    return [F.when(fold != f, F.lit(first + f)) for f in range(k)]


def fold_accuracies(rows: DataFrame, k: int = tr.FOLDS, balanced: bool = True) -> list[tuple[int, int, float]]:
    """(fold, rows, accuracy) of each fold, fitting on the other folds with their own weights.

    Features are scaled with the moments of all training rows; each fold's
    fit takes the class weights from its own training rows.
    """
    placed = tr.with_folds(tr.train_rows(rows), k)
    users = F.array_compact(F.array(*_held_out(F.col("fold"), k)))
    fits = joint_fits.fit_together(placed, users, [joint_fits.Setting(balanced=balanced)] * k, own_moments=False)
    if None in fits:
        raise ValueError("the other folds of each fold must hold all three results")
    right = model.predicted_label("prob_home", "prob_draw", "prob_away") == F.col("label")
    scored = joint_fits.score_each(placed, fits, "fold").groupBy("fold")
    found = scored.agg(F.count("*").alias("rows"), F.avg(right.cast("double")).alias("accuracy"))
    return sorted((r.fold, r.rows, r.accuracy) for r in found.collect())


def search_model_settings(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Accuracy and log loss of eight settings of the pre-match model over five folds; the best one is fitted on all rows and saved.

    The settings differ in ratings, class weights and the strength of the
    penalty.  Their forty fits share every pass over the rows.
    """
    rows = labelled_rows(spark, folder, include_current=False)
    choices = [(ratings, balanced, c) for ratings in (True, False) for balanced in (True, False) for c in (0.001, 1.0)]
    settings = [joint_fits.Setting(tuple(feat.feature_columns(ratings)), balanced, c) for ratings, balanced, c in choices]
    placed = tr.with_folds(tr.train_rows(rows))
    fold, k = F.col("fold"), tr.FOLDS
    users = F.array_compact(F.array(*[user for n in range(len(settings)) for user in _held_out(fold, k, n * k)]))
    fits = joint_fits.fit_together(placed, users, [setting for setting in settings for _ in range(k)], own_moments=False)
    asked = placed.withColumn("setting", F.explode(F.array(*map(F.lit, range(len(settings)))))).withColumn("fit", F.col("setting") * k + fold)
    right = model.predicted_label("prob_home", "prob_draw", "prob_away") == F.col("label")
    losses = (F.avg(right.cast("double")).alias("accuracy"), F.sum(-F.log(metrics.given_probability())).alias("loss"), F.count("*").alias("n"))
    folds = joint_fits.score_each(asked, fits).groupBy("setting", "fold").agg(*losses)
    found = folds.groupBy("setting").agg(F.avg("accuracy").alias("accuracy"), (F.sum("loss") / F.sum("n")).alias("log_loss")).collect()
    best = min(found, key=lambda r: (r.log_loss, r.setting)).setting if found else None
    if best is not None:
        chosen = settings[best]
        fitted = model.fit_outcome_model(rows, chosen.features, chosen.balanced, model.FRAME_MODE_PREMATCH, chosen.c)
        model.save_model(fitted, model_path or work_folder(spark, "best_model"))
    table = [(*choices[r.setting], r.accuracy, r.log_loss, r.setting == best) for r in found]
    return spark.createDataFrame(table, "ratings boolean, balanced boolean, c double, accuracy double, log_loss double, best boolean")


def cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold cross-validated accuracy of the balanced model, with mean and spread."""
    scores = fold_accuracies(labelled_rows(spark, folder))
    table = spark.createDataFrame(scores, "fold int, rows bigint, accuracy double")
    return metrics.cv_summary(table)


def approx_feature_quantiles(spark: SparkSession, folder: str, accuracy_param: int = 10_000) -> DataFrame:
    """Approximate percentiles of every feature over the training rows (mergeable sketches)."""
    train = tr.train_rows(labelled_matches(spark, folder))
    long = train.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("v")) for c in feat.FEATURES])).alias("_f")
    ).select("_f.*")
    q = long.groupBy("feature").agg(F.percentile_approx("v", list(QUANTILE_LEVELS), accuracy_param).alias("_q"))
    levels = F.array(*[F.lit(p) for p in QUANTILE_LEVELS])
    return q.select("feature", F.explode(F.arrays_zip(levels.alias("p"), F.col("_q").alias("value"))).alias("_z")).select(
        "feature", F.col("_z.p").alias("p"), F.col("_z.value").alias("value")
    )


def train_and_evaluate(
    spark: SparkSession, folder: str, model_path: str | None = None, report_path: str | None = None
) -> DataFrame:
    """The full training run: labels, scaling, cross-validation, final fit, report and saved model.

    The final model is fitted once on all training rows after the folds; it
    is saved with its feature list, moments and frame mode, and the report
    table is stored next to it.
    """
    rows = labelled_rows(spark, folder)
    shares = tr.class_distribution(rows).select(
        F.lit("share").alias("metric"), "split", "label", F.col("share").alias("value")
    )
    cv = fold_accuracies(rows)
    accs = [a for _, _, a in cv]
    mean = sum(accs) / len(accs)
    std = (sum((a - mean) ** 2 for a in accs) / len(accs)) ** 0.5
    cv_rows = spark.createDataFrame(
        [("cv_mean", "train", -1.0, mean), ("cv_std", "train", -1.0, std)],
        "metric string, split string, label double, value double",
    )
    fitted = model.fit_outcome_model(rows)
    model.save_model(fitted, model_path or work_folder(spark, "outcome_model"))
    scored = model.score(fitted, rows).persist(StorageLevel.MEMORY_AND_DISK)
    acc = metrics.accuracy(scored).select(
        F.lit("accuracy").alias("metric"), "split", F.lit(-1.0).alias("label"), F.col("accuracy").alias("value")
    )
    report = metrics.class_report(scored.filter(F.col("split") == "test"))
    per_class = report.select(
        F.lit("test").alias("split"),
        "label",
        F.explode(
            F.array(
                *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                  for m in ("precision", "recall", "f1", "support")]
            )
        ).alias("_m"),
    ).select("_m.metric", "split", "label", "_m.value")
    averages = metrics.report_averages(report).select(
        "average",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("m"), F.col(m).alias("value")) for m in ("precision", "recall", "f1")])
        ).alias("_m"),
    ).select(
        F.concat_ws("_", "average", "_m.m").alias("metric"),
        F.lit("test").alias("split"),
        F.lit(-1.0).alias("label"),
        F.col("_m.value").alias("value"),
    )
    full = shares.unionByName(cv_rows).unionByName(acc).unionByName(per_class).unionByName(averages)
    path = report_path or work_folder(spark, "training_report")
    full.write.mode("overwrite").parquet(path)
    scored.unpersist()
    return spark.read.parquet(path)


def raw_match_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Class probabilities of every dated match, from a reloaded model that takes landed matches as they are."""
    path = model_path or work_folder(spark, "raw_match_model")
    rows, fitted = fitted_model(spark, folder)
    stage = MatchFeatures(ratingsPath=tables.table_path(folder, tables.TEAM_RATINGS))
    model.save_model(PipelineModel(stages=[stage, *fitted.stages]), path)
    return model.score(model.load_model(path), tables.match_results(spark, folder), keep=("match_id",))


def model_metrics_by_season(spark: SparkSession, folder: str, metrics_path: str | None = None) -> DataFrame:
    """Accuracy, log loss and betting return of each season, by a pre-match model of all earlier seasons.

    Seasons whose past does not hold all three results yet have no row.  The
    metrics are stored as a table and read back.
    """
    rows = labelled_rows(spark, folder, include_current=False, extra=("B365H",))
    seasons = sorted(r.Season for r in rows.where("Season is not null").select("Season").distinct().collect())
    number = F.array_position(F.array(*map(F.lit, seasons)), F.col("Season")) - 1 if seasons else F.lit(0)
    later = F.array_compact(F.array(*[F.when(F.col("Season") < season, F.lit(k)) for k, season in enumerate(seasons)]))
    # Moments and weights come from the earlier seasons, whatever split they are in.
    past = rows.withColumn("split", F.lit("train"))
    fits = joint_fits.fit_together(past, later, [joint_fits.Setting()] * len(seasons))
    scored = joint_fits.score_each(rows.withColumn("fit", number.cast("int")), fits)
    scored = scored.withColumn("prediction", model.predicted_label("prob_home", "prob_draw", "prob_away"))
    path = metrics_path or work_folder(spark, "season_metrics")
    metrics.season_metrics(scored).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
