"""Labelled bins for numeric measures."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column

from obsflow.functions.columns import as_column, first_matching_label


@dataclass(frozen=True)
class CategoryBins:
    """Labelled bins defined by their lower edges, in ascending order.

    Each bin is a half-open interval ``(lower, upper]``; the last has no upper bound.
    Out-of-range and non-finite values have no category. ``include_lowest`` makes the first bin's
    lower edge inclusive.
    """

    lower_edges: dict[str, float]
    include_lowest: bool = False

    @property
    def labels(self) -> list[str]:
        return list(self.lower_edges)

    def holds(self, label: str, value: Column | str) -> Column:
        """Return whether ``value`` falls in the bin named ``label``."""
        value = as_column(value)
        index = self.labels.index(label)
        lower_edge, *higher_edges = list(self.lower_edges.values())[index:]
        meets_lower_bound = (
            value >= lower_edge
            if self.include_lowest and index == 0
            else value > lower_edge
        )
        return meets_lower_bound & (
            value <= higher_edges[0] if higher_edges else value < math.inf
        )

    def category(self, value: Column | str) -> Column:
        return first_matching_label(
            {label: self.holds(label, value) for label in self.labels}
        )


# Wind categories with their lower edges in km/h. A wind speed of exactly 0 has no category.
WIND_BINS = CategoryBins(
    {"Calm": 0, "Light": 5, "Moderate": 20, "Strong": 40, "Storm": 60}
)

# Precipitation categories with their lower edges in mm. "None" is a label, not a missing value.
PRECIPITATION_BINS = CategoryBins(
    {"None": -0.1, "Light": 0, "Moderate": 2.5, "Heavy": 7.5, "Extreme": 50}
)
