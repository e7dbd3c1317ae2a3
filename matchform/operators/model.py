"""The outcome model: a standardizing stage and a class-balanced multinomial logistic regression.

The fit minimizes ``C * sum_i w_i * (-log p_{y_i}(x_i)) + 1/2 * sum_c ||b_c||^2`` with
unpenalized intercepts, where ``w_i`` is the balanced weight of row ``i``'s
class (or 1).  MLlib minimizes the weighted *mean* loss plus
``regParam / 2 * ||B||^2``, so the same optimum is reached with
``regParam = 1 / (C * sum_i w_i)``.  The optimizer's steps are distributed
aggregations over the training rows, which MLlib caches; only coefficients and gradient
sums reach the driver.

A fitted model is one ``PipelineModel``: the standardizing stage (feature
list, training moments and frame mode as parameters), the vector assembler
and the logistic regression.  It saves and loads as a unit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.operators import training as tr

FRAME_MODE_MATCH = "match"
FRAME_MODE_PREMATCH = "pre-match"
CLASSES = (0.0, 1.0, 2.0)


class StandardizeFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Scales each feature column by the training mean and population standard deviation.

    A standard deviation of 0 counts as 1.  The stage also records which
    feature frame the model was trained on, so a scorer can refuse features
    of the wrong kind.
    """

    featureCols = Param(Params._dummy(), "featureCols", "feature columns in model order", TypeConverters.toListString)
    means = Param(Params._dummy(), "means", "training means", TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "training population standard deviations", TypeConverters.toListFloat)
    frameMode = Param(Params._dummy(), "frameMode", "'match' or 'pre-match' form windows", TypeConverters.toString)

    def __init__(self, featureCols=None, means=None, stds=None, frameMode=FRAME_MODE_MATCH):
        super().__init__()
        self._setDefault(frameMode=FRAME_MODE_MATCH)
        kwargs = {"frameMode": frameMode}
        if featureCols is not None:
            kwargs.update(featureCols=list(featureCols), means=list(means), stds=list(stds))
        self._set(**kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = self.getOrDefault(self.featureCols)
        means = self.getOrDefault(self.means)
        stds = self.getOrDefault(self.stds)
        return dataset.withColumns({c: tr.scaled(c, m, s) for c, m, s in zip(cols, means, stds)})

    def moments(self) -> dict[str, tuple[float, float]]:
        cols = self.getOrDefault(self.featureCols)
        return dict(zip(cols, zip(self.getOrDefault(self.means), self.getOrDefault(self.stds))))


def regularization(weight_sum: float, c: float = 1.0) -> float:
    """MLlib ``regParam`` equal to an L2 penalty of 1/2 ||B||^2 on a summed loss scaled by ``c``."""
    return 1.0 / (c * weight_sum)


def with_weights(rows: DataFrame, balanced: bool = True) -> tuple[DataFrame, float]:
    """Rows with a weight column ``w`` and the sum of the weights.

    Balanced weights come from the three-row class table, which is broadcast;
    a class missing from the rows is an error, since the model needs all three.
    """
    classes = tr.balanced_class_weights(rows)
    stats = classes.collect()
    present = sorted(r["label"] for r in stats)
    if present != list(CLASSES):
        raise ValueError(f"training rows must hold all three results, found labels {present}")
    n = float(sum(r["rows"] for r in stats))
    if not balanced:
        return rows.withColumn("w", F.lit(1.0)), n
    weighted = rows.join(F.broadcast(classes.select("label", F.col("weight").alias("w"))), "label")
    return weighted, n


def logistic_regression(reg: float, max_iter: int = 1000, tol: float = 1e-10) -> LogisticRegression:
    return LogisticRegression(
        featuresCol="features",
        labelCol="label",
        weightCol="w",
        family="multinomial",
        regParam=reg,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
    )


def fit_classifier(
    scaled_rows: DataFrame, features: Sequence[str], balanced: bool = True, c: float = 1.0
) -> LogisticRegressionModel:
    """Fit the logistic regression on already standardized rows."""
    weighted, n = with_weights(scaled_rows, balanced)
    assembled = VectorAssembler(inputCols=list(features), outputCol="features").transform(weighted)
    # Balanced weights sum to the row count, as unit weights do.  The optimizer caches the rows itself.
    return logistic_regression(regularization(n, c)).fit(assembled.select("features", "label", "w"))


def fit_outcome_model(
    labelled: DataFrame,
    features: Sequence[str] = tuple(tr.feat.FEATURES),
    balanced: bool = True,
    frame_mode: str = FRAME_MODE_MATCH,
    c: float = 1.0,
) -> PipelineModel:
    """Fit scaler and classifier on the training rows of ``labelled`` as one pipeline model."""
    train = tr.train_rows(labelled)
    moments = tr.collect_moments(tr.feature_moments(train, features))
    scaler = StandardizeFeatures(
        featureCols=list(features),
        means=[moments[f][0] for f in features],
        stds=[moments[f][1] for f in features],
        frameMode=frame_mode,
    )
    classifier = fit_classifier(scaler.transform(train), features, balanced, c)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return PipelineModel(stages=[scaler, assembler, classifier])


def scaler_of(model: PipelineModel) -> StandardizeFeatures:
    return next(stage for stage in model.stages if isinstance(stage, StandardizeFeatures))


def classifier_of(model: PipelineModel) -> LogisticRegressionModel:
    return model.stages[-1]


def coefficient_rows(model: PipelineModel) -> list[tuple[float, str, float]]:
    """(label, term, coefficient) of a fitted model; intercepts shifted to sum to 0 over labels."""
    clf = classifier_of(model)
    features = scaler_of(model).getOrDefault("featureCols")
    matrix = clf.coefficientMatrix.toArray()
    intercepts = list(clf.interceptVector.toArray())
    shift = sum(intercepts) / len(intercepts)
    out = []
    for k, label in enumerate(CLASSES):
        out += [(label, f, float(matrix[k][j])) for j, f in enumerate(features)]
        out.append((label, "intercept", float(intercepts[k] - shift)))
    return out


def coefficient_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """The model's coefficients as a (label, term, coefficient) table."""
    return spark.createDataFrame(coefficient_rows(model), "label double, term string, coefficient double")


def score(model: PipelineModel, rows: DataFrame, keep: Sequence[str] = ("match_id", "split", "label")) -> DataFrame:
    """Class probabilities and predicted result of every row, from raw (unscaled) features.

    The prediction is the label of highest probability, the lower label on
    an exact tie.
    """
    scored = model.transform(rows)
    probs = vector_to_array("probability")
    out = scored.select(*keep, probs[0].alias("prob_home"), probs[1].alias("prob_draw"), probs[2].alias("prob_away"))
    return out.withColumn("prediction", predicted_label("prob_home", "prob_draw", "prob_away"))


def predicted_label(home: str, draw: str, away: str) -> F.Column:
    """The label of highest probability; an exact tie goes to the lower label."""
    h, d, a = F.col(home), F.col(draw), F.col(away)
    return F.when((h >= d) & (h >= a), F.lit(0.0)).when(d >= a, F.lit(1.0)).otherwise(F.lit(2.0))


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
