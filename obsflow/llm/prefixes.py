"""Prefix filtering with k-wise signatures (based on Wang, Xiao, Qin, Wang, Zhang and Ishikawa, SIGMOD 2016).

Tokens are sorted by ascending frequency and grouped into frequency classes. In the rarest class each
token is a signature; in class ``k`` signatures are combinations of ``k`` tokens, because single frequent
tokens would generate too many candidate pairs. Each class is hashed into buckets (*cells*), with more
for larger sets. Combinations are formed within a cell, so their count is linear in the set size.

While scanning a set, each token that completes a signature counts as a *mismatch*: another set that
shares none of the signatures so far must lack at least that many tokens. The prefix is extended until
the mismatches exceed what the threshold allows, so two similar sets always share a signature. The
mismatch count at their first shared signature gives an upper bound on the size of either set.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np

# Maximum token frequencies for classes 1 and 2; all other tokens are in class 3.
CLASS_LIMITS = (32, 2048)

_TOKENS_PER_CELL = 8


@dataclass(frozen=True)
class PrefixScheme:
    threshold: Fraction
    class_limits: tuple[int, ...] = CLASS_LIMITS

    def signatures(self, tokens: np.ndarray, frequencies: np.ndarray) -> dict[int, int]:
        """Map each signature of a sorted set to the maximum size of a match for which it is the first shared signature.

        Tokens unique to this set sort first and all count as mismatches. Most sets are pruned on these alone.
        """
        size = len(tokens)
        min_match_size = math.ceil(size * self.threshold)
        max_mismatches = size - min_match_size
        n_unique = int(np.count_nonzero(frequencies == 1))
        if n_unique > max_mismatches:
            return {}
        order = np.argsort(frequencies, kind="stable")[n_unique:]
        classes = np.searchsorted(self.class_limits, frequencies[order]) + 1
        sorted_tokens = list(zip(tokens[order].tolist(), classes.tolist()))

        numerator, denominator = self.threshold.as_integer_ratio()
        size_limits: dict[int, int] = {}
        # A pair of sets is matched using the cell count of the smaller set.
        for band in range(self._band(min_match_size), self._band(size) + 1):
            for n_mismatches, new_signatures in zip(
                range(n_unique, max_mismatches + 1),
                _generate_signatures(sorted_tokens, cells=1 << band >> 1),
            ):
                size_limit = (size - n_mismatches) * (
                    numerator + denominator
                ) // numerator - size
                for signature in new_signatures:
                    size_limits[signature] = max(
                        size_limit, size_limits.get(signature, 0)
                    )
        return size_limits

    def reached(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlap * denominator >= (size_sum - overlap) * numerator

    def _band(self, size: int) -> int:
        """Return the size band, which limits the cell count so tokens shared by similar sets always form a signature."""
        slack_per_cell = math.comb(len(self.class_limits) + 1, 2)
        return (
            size // max(_TOKENS_PER_CELL, slack_per_cell // self.threshold + 1)
        ).bit_length()


def _generate_signatures(
    sorted_tokens: list[tuple[int, int]], cells: int
) -> Iterator[list[int]]:
    """Yield the signatures completed by each token, if any. Sets too small for a cell use single tokens."""
    tokens_by_cell = defaultdict(list)
    for token, k in sorted_tokens:
        if k == 1 or not cells:
            yield [token]
        else:
            cell_tokens = tokens_by_cell[k, token % cells]
            if len(cell_tokens) >= k - 1:
                yield [
                    reduce(xor, other_tokens, token)
                    for other_tokens in combinations(cell_tokens, k - 1)
                ]
            cell_tokens.append(token)
