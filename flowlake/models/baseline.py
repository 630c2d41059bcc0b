"""Interpretable logistic regression baseline that classifies flows as attack or normal."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from flowlake.datasets import FEATURES
from flowlake.functions.labels import is_attack
from flowlake.models.inputs import as_label, log_features
from flowlake.operators.frames import create_small_df


def fit_logistic_weights(flows: DataFrame, l2_penalty: float = 0.005) -> DataFrame:
    """Fit weights that minimise the mean log loss plus ``l2_penalty`` times their sum of squares.

    The intercept is not regularised. If either class is missing, there is no minimum and the
    result is empty. ``flows`` is scanned several times and should be materialised.
    """
    n_flows, n_attack = flows.agg(count("*"), count_if(is_attack())).first()
    weights = {}
    if 0 < n_attack < n_flows:
        # MLlib halves its penalty, and by default would apply it to standardised weights.
        regression = LogisticRegression(
            regParam=2 * l2_penalty, standardization=False, maxIter=500, tol=1e-8
        )
        features = array_to_vector(log_features()).alias("features")
        model = regression.fit(flows.select(features, as_label("binary_label", 2)))
        weights = dict(
            zip(FEATURES, model.coefficients.toArray()), intercept=model.intercept
        )
    rows = [(term, float(weight), n_flows) for term, weight in weights.items()]
    return create_small_df(
        flows.sparkSession, rows, "term string, weight double, n_flows bigint"
    )
