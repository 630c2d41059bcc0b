"""The attack detector: a random forest over the nine features."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from flowlake.datasets import FEATURES
from flowlake.models.forest import ForestConfig
from flowlake.models.inputs import as_label, count_cells, feature_vector
from flowlake.sources.location import Location
from flowlake.sources.scratch import cached

logger = logging.getLogger(__name__)

ALERT_THRESHOLD = 0.5


@dataclass(frozen=True)
class Detector:
    """Scores flows from 0 to 1. If the training set was empty, every flow scores 0."""

    model: PipelineModel

    @classmethod
    def train(cls, flows: DataFrame, config: ForestConfig = ForestConfig()) -> Detector:
        """Train on all ``flows`` to predict ``binary_label``, scanning the input once."""
        with cached(count_cells(flows, ["binary_label"], grid=config.grid)) as cells:
            return cls.train_on_cells(cells, config)

    @classmethod
    def train_on_cells(cls, cells: DataFrame, config: ForestConfig) -> Detector:
        """Train on flows pre-aggregated by ``count_cells`` to predict ``binary_label``."""
        if cells.isEmpty():
            logger.warning("no flows to train on: the detector will raise no alerts")
            return cls(PipelineModel([]))
        return cls(PipelineModel([config.fit(cells, as_label("binary_label", 2))]))

    @classmethod
    def load(cls, location: Location) -> Detector:
        """Load a saved detector from ``location``."""
        return cls(PipelineModel.load(location.pattern))

    def save(self, location: Location) -> None:
        """Save the detector to ``location``, overwriting any existing model."""
        location.overwrite(self.model.save)

    @property
    def is_trained(self) -> bool:
        """Whether the detector was fitted on a non-empty training set."""
        return bool(self.model.stages)

    def score(self, flows: DataFrame) -> DataFrame:
        """Add ``score`` (higher means more likely an attack). Supports streaming DataFrames."""
        if not self.is_trained:
            return flows.withColumn("score", lit(0.0))
        scored = self.model.transform(flows.select("*", feature_vector()))
        return scored.select(
            *flows.columns, vector_to_array("probability")[1].alias("score")
        )

    def importances(self) -> dict[str, float]:
        """Return the normalised impurity-based importance of each feature."""
        if not self.is_trained:
            return dict.fromkeys(FEATURES, 0.0)
        return dict(
            zip(FEATURES, self.model.stages[0].featureImportances.toArray().tolist())
        )
