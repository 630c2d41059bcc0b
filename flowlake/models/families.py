"""Multiclass classifier that predicts the attack family."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IndexToString
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, lit

from flowlake.functions.labels import NORMAL, family_key, is_attack
from flowlake.models.forest import ForestConfig
from flowlake.models.inputs import as_label, count_cells, feature_vector
from flowlake.sources.location import Location
from flowlake.sources.scratch import cached


def filter_attacks_with_family(flows: DataFrame) -> DataFrame:
    """Return the attack flows that have a family, with a ``family_key`` column added."""
    keyed_flows = flows.withColumn("family_key", family_key(col("attack_family")))
    return keyed_flows.filter(is_attack() & (col("family_key") != NORMAL.lower()))


@dataclass(frozen=True)
class FamilyClassifier:
    """A random forest and the mapping from its class indices to family keys."""

    model: PipelineModel

    @classmethod
    def train(
        cls,
        attacks: DataFrame,
        config: ForestConfig = ForestConfig(),
        max_families: int = 256,
    ) -> FamilyClassifier:
        """Train on ``attacks`` to predict ``family_key``, scanning the input once.

        Only the ``max_families`` most frequent keys are used; the default allows one per tree leaf.
        This bounds the model size even though the number of junk labels grows with the data.
        """
        with cached(count_cells(attacks, ["family_key"], grid=config.grid)) as cells:
            family_counts = cells.groupBy("family_key").agg(
                F.sum("n_flows").alias("n_flows")
            )
            top_families = family_counts.orderBy(desc("n_flows"), "family_key").take(
                max_families
            )
            families = sorted(row.family_key for row in top_families)
            if not families:
                return cls(PipelineModel([]))
            family_idx = array_position(lit(families), col("family_key")) - 1
            indexed_cells = cells.withColumn("family_no", family_idx).filter(
                col("family_no") >= 0
            )
            forest_model = config.fit(
                indexed_cells, as_label("family_no", len(families))
            )
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="predicted_key", labels=families
        )
        return cls(PipelineModel([forest_model, label_decoder]))

    @classmethod
    def load(cls, location: Location) -> FamilyClassifier:
        """Load a saved classifier from ``location``."""
        return cls(PipelineModel.load(location.pattern))

    def save(self, location: Location) -> None:
        """Save the forest and its family keys to ``location``, overwriting any existing model."""
        location.overwrite(self.model.save)

    def predict(self, flows: DataFrame) -> DataFrame:
        """Add ``predicted_key``, which is null only if the training set was empty."""
        if not self.model.stages:
            return flows.withColumn("predicted_key", lit(None).cast("string"))
        predictions = self.model.transform(flows.select("*", feature_vector()))
        return predictions.select(*flows.columns, "predicted_key")
