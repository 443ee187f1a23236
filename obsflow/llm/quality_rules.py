"""Interpretable quality rules, learned from labelled documents as a decision list.

Sequential covering learns one rule at a time and then removes the documents that it covers. A rule
is a conjunction of thresholds on text statistics. It is grown on two thirds of the remaining documents
by adding the condition with the highest information gain until it covers only junk. Its trailing
conditions are then pruned to maximise its score on the held-out third (Cohen, ICML 1995).

The list is learned from a bounded sample and applied as a single ``CASE WHEN`` expression.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions.columns import all_of, first_matching_label
from obsflow.llm.documents import pack_columns, unpack_columns
from obsflow.llm.staging import staged
from obsflow.llm.statistics import (
    FEATURES,
    sample_features,
    compute_features,
    text_counts,
)

SAMPLE_ROWS = 50_000
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, value: Column | np.ndarray) -> Column | np.ndarray:
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Rejection rules in evaluation order. Documents that match no rule are kept."""

    rules: tuple[Rule, ...]

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Return the description of the first matching rule, or null if none match."""
        cases = {
            " AND ".join(map(str, rule)): all_of(
                condition.holds(features[condition.feature]) for condition in rule
            )
            for rule in self.rules
        }
        return first_matching_label(cases) if cases else F.lit(None).cast("string")


def learn_decision_list(
    docs: DataFrame,
    labels_df: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    min_support: int = 2,
    seed: int = 0,
) -> DecisionList:
    """Learn a decision list from ``labels_df``, which has ``doc_id`` and ``quality`` (0 for junk, 1 for good text).

    At most ``sample_rows`` labelled documents are collected to the driver, with 17 values each. A rule must
    reject at least ``min_support`` more junk than good documents in the sample. Labels containing nulls and
    documents with conflicting labels are ignored. The list is empty unless both classes are present.
    """
    doc_labels_df = labels_df.groupBy("doc_id").agg(
        (F.max("quality") == 0).alias("junk"), F.min("quality").alias("lowest")
    )
    consistent_labels_df = staged(
        doc_labels_df.where("junk OR lowest > 0").drop("lowest")
    )
    labelled_df = staged(
        docs.select("doc_id", text_counts("text").alias("counts")).join(
            consistent_labels_df, "doc_id"
        )
    )
    sample = sample_features(labelled_df, sample_rows, seed, "junk")
    return fit_sequential_covering(
        sample[:, :-1], sample[:, -1] > 0, FEATURES, min_support
    )


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the :data:`BASE_COUNTS` of the full text, ``base_failed``, ``kept`` and ``rule`` to every row.

    The fixed base checks fail text with fewer than 50 words, or with more than half of its words in
    repeated trigrams; null or empty text has no words. ``rule`` describes the first learned rule that
    rejects the text, and ``kept`` is true if the base checks pass and no rule matches. A value equal to
    a threshold does not exceed it. Duplicate rows are kept, and empty input produces empty output. Other
    columns are preserved unless their names collide with an output column. No shuffle is required.
    """
    counts = F.col("counts")
    evaluated_df = pack_columns(docs, counts=text_counts("text")).withColumn(
        "rule", rules.first_match(compute_features(counts))
    )
    n_words = counts["n_words"]
    failed = (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )
    base_counts = {name: counts[name] for name in BASE_COUNTS}
    return unpack_columns(
        evaluated_df,
        **base_counts,
        base_failed=failed,
        kept=~failed & F.col("rule").isNull(),
        rule=F.col("rule"),
    )


def fit_sequential_covering(
    features: np.ndarray,
    is_junk: np.ndarray,
    feature_names: Sequence[str],
    min_support: int,
) -> DecisionList:
    """Fit a decision list to a matrix with one row per document, in random order, and one column per feature name."""
    examples = _Examples(dict(zip(feature_names, features.T)), is_junk)
    rules = []
    while examples.junk.any() and not examples.junk.all():
        rank_in_class = np.where(
            examples.junk, np.cumsum(examples.junk), np.cumsum(~examples.junk)
        )
        candidates = []
        # Try each fold as the pruning set so that one bad split does not stop training early.
        for fold in range(3):
            pruning_set = examples.where(rank_in_class % 3 == fold)
            rule = _prune_rule(
                _grow_rule(examples.where(rank_in_class % 3 != fold)), pruning_set
            )
            if rule and _score_rule(rule, pruning_set) >= 0:
                covered_labels = examples.junk[examples.covered_by(rule)]
                candidates.append(
                    (2 * covered_labels.sum() - len(covered_labels), rule)
                )
        support, rule = max(candidates, default=(0, ()))
        if support < max(min_support, 1):
            break
        rules.append(_drop_redundant_conditions(rule))
        examples = examples.where(~examples.covered_by(rule))
    return DecisionList(tuple(rules))


class _Examples(NamedTuple):
    features: dict[str, np.ndarray]
    junk: np.ndarray

    def where(self, mask: np.ndarray) -> _Examples:
        return _Examples(
            {name: values[mask] for name, values in self.features.items()},
            self.junk[mask],
        )

    def covered_by(self, rule: Rule) -> np.ndarray:
        covered = np.ones(len(self.junk), bool)
        for condition in rule:
            covered &= condition.holds(self.features[condition.feature])
        return covered


def _grow_rule(examples: _Examples) -> Rule:
    rule: Rule = ()
    while examples.junk.any() and not examples.junk.all():
        candidates = [
            split
            for feature in examples.features
            for split in _find_best_splits(feature, examples)
        ]
        gain, _, condition = max(candidates, default=(0, 0, None))
        if gain <= 0:
            break
        rule += (condition,)
        examples = examples.where(examples.covered_by((condition,)))
    return rule


def _find_best_splits(
    feature: str, examples: _Examples
) -> list[tuple[float, float, Condition]]:
    """Return a feature's best upper and lower bound as ``(gain, margin, condition)``. The margin breaks ties."""
    values, inverse = np.unique(examples.features[feature], return_inverse=True)
    if len(values) < 2:
        return []
    cum_junk = np.cumsum(np.bincount(inverse, examples.junk))
    cum_rows = np.cumsum(np.bincount(inverse))
    candidates = []
    for above, n_junk, n_covered in (
        (False, cum_junk[:-1], cum_rows[:-1]),
        (True, cum_junk[-1] - cum_junk[:-1], cum_rows[-1] - cum_rows[:-1]),
    ):
        gains = n_junk * np.log(
            np.maximum(n_junk, 1) * cum_rows[-1] / (n_covered * cum_junk[-1])
        )
        low, high = values[gains.argmax() :][:2]
        margin = (high - low) / (values[-1] - values[0])
        candidates.append(
            (
                gains.max(),
                margin,
                Condition(feature, above, _rounded_midpoint(low, high)),
            )
        )
    return candidates


def _rounded_midpoint(low: float, high: float) -> float:
    """Round the midpoint to the fewest significant digits that keep it in the central half of the interval."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 16))
    return next(
        (
            value
            for value in rounded
            if abs(value - midpoint) < (high - low) / 4 and value < high
        ),
        float(low),
    )


def _score_rule(rule: Rule, examples: _Examples) -> float:
    """Score a rule from -1 (covers only good documents) to 1 (only junk), smoothed towards 0 at low coverage."""
    covered_labels = examples.junk[examples.covered_by(rule)]
    return (2 * covered_labels.sum() - len(covered_labels)) / (len(covered_labels) + 2)


def _prune_rule(rule: Rule, examples: _Examples) -> Rule:
    return max(
        (rule[:length] for length in range(1, len(rule) + 1)),
        key=lambda r: _score_rule(r, examples),
        default=(),
    )


def _drop_redundant_conditions(rule: Rule) -> Rule:
    """Keep only the last condition per feature and direction, since it is tighter than earlier ones."""
    return tuple({condition[:2]: condition for condition in rule}.values())
