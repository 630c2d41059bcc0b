"""Random forest configuration shared by the detector and the family classifier."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame

from flowlake.models.inputs import feature_vector
from flowlake.operators.sampling import SEED


@dataclass(frozen=True)
class ForestConfig:
    """Random forest hyperparameters and an optional quantisation ``grid`` for ``count_cells``."""

    n_trees: int = 20
    max_depth: int = 8
    grid: int | None = None

    def fit(self, cells: DataFrame, label: Column) -> RandomForestClassificationModel:
        """Fit a forest to predict ``label`` on ``count_cells`` output, weighted by ``n_flows``."""
        forest = RandomForestClassifier(
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            maxBins=64,
            weightCol="n_flows",
            # One cell can represent an entire flood attack, so subsample features but not rows.
            bootstrap=False,
            seed=SEED,
        )
        return forest.fit(cells.select(feature_vector(), label, "n_flows"))
