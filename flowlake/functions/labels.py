"""Derive a flow's class and attack family from dataset-specific labels.

A flow is normal only if explicitly labelled as such. Anything else, including a missing label, is
treated as an attack, so corrupt attack records never contaminate the normal class.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, lower, regexp_replace, trim, when

from flowlake.functions.numbers import to_number
from flowlake.functions.text import null_if_empty

NORMAL = "Normal"


class LabelRule(Protocol):
    """Interface for interpreting a dataset's labels."""

    @property
    def columns(self) -> tuple[str, ...]:
        """The rule's raw input columns, with the label column first."""

    def says_normal(self) -> Column:
        """Return true for normal traffic labels, and false or null otherwise."""

    def says_attack(self) -> Column:
        """Return true for attack labels, and false or null for normal or invalid labels."""

    def family(self) -> Column:
        """Return the attack family."""


@dataclass(frozen=True)
class CodedLabels:
    """Labels stored as a 0/1 code plus a category column that is blank for normal traffic."""

    code: str
    category: str

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.code, self.category)

    def says_normal(self) -> Column:
        return to_number(col(self.code)) == 0

    def says_attack(self) -> Column:
        return to_number(col(self.code)) == 1

    def family(self) -> Column:
        return coalesce(null_if_empty(trim(self.category)), lit(NORMAL))


@dataclass(frozen=True)
class NamedLabels:
    """Labels stored in one column as an attack name or the case-insensitive ``benign`` value."""

    name: str
    benign: str

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.name,)

    def says_normal(self) -> Column:
        return lower(trim(self.name)) == self.benign

    def says_attack(self) -> Column:
        return (trim(self.name) != "") & ~self.says_normal()

    def family(self) -> Column:
        return when(self.says_normal(), NORMAL).otherwise(trim(self.name))


def is_attack() -> Column:
    """Return whether a cleaned flow is labelled as an attack."""
    return col("binary_label") == 1


def class_name(binary_label: Column) -> Column:
    """Map a binary label to its display name for reports."""
    return when(binary_label == 0, NORMAL).when(binary_label == 1, "Attack")


def family_key(family: Column) -> Column:
    """Normalize a family's spelling variants to a lowercase alphanumeric key, or null if empty."""
    return null_if_empty(lower(regexp_replace(family, "[^A-Za-z0-9]", "")))
