"""The match features as a stage of an ML pipeline."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from matchform.operators import cleaning
from matchform.operators import features as feat


class MatchFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Turns landed match rows into one row of features for each dated match.

    The stage learns nothing from the data.  It takes the current version of
    each match itself, so repeated rows and their order do not matter.
    ``ratingsPath`` names a Parquet table of team ratings, read anew at each
    use; without it the stage gives the six form and price features.
    """

    ratingsPath = Param(Params._dummy(), "ratingsPath", "Parquet table of team ratings; empty for none", TypeConverters.toString)
    includeCurrent = Param(Params._dummy(), "includeCurrent", "whether form counts the match itself", TypeConverters.toBoolean)

    def __init__(self, ratingsPath: str = "", includeCurrent: bool = True):
        super().__init__()
        self._setDefault(ratingsPath="", includeCurrent=True)
        self._set(ratingsPath=ratingsPath, includeCurrent=includeCurrent)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ratings, bound = None, None
        if path := self.getOrDefault(self.ratingsPath):
            landed = dataset.sparkSession.read.parquet(path)
            ratings, bound = cleaning.clean_team_ratings(landed), landed.count()
        rows = dataset.select("match_id", "loaded_at", *feat.FEATURE_INPUT_COLUMNS)
        latest = cleaning.latest_of_repeated(rows, "match_id", "loaded_at")
        return feat.match_features(latest, ratings, bound, self.getOrDefault(self.includeCurrent), feat.HotSeries.of(rows))
