"""A fitted random forest as one SQL expression, so that scoring stays in generated code."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from pyspark.ml.classification import RandomForestClassificationModel


def vote_fraction_sql(
    forest: RandomForestClassificationModel, features: Sequence[str]
) -> str:
    """The share of trees that vote for class 1, over continuous columns named ``features``."""

    def subtree(lines: Iterator[str]) -> str:
        line = next(lines).strip()
        if line.startswith("Predict: "):
            return str(round(float(line.split()[1])))
        index, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        at_most = subtree(lines)
        _ = next(lines)
        above = subtree(lines)
        return f"if({features[int(index)]} <= {threshold}D, {at_most}, {above})"

    votes = [
        subtree(iter(tree.toDebugString.splitlines()[1:])) for tree in forest.trees
    ]
    return f"({' + '.join(votes)}) / {len(votes)}"
