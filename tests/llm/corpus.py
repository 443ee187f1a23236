"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.sources.literals import create_local_df

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_COMMON = "the of and to a in is that it was".split()

# Synthetic edge cases: null, empty and whitespace-only text, non-delimiter whitespace, and 1- to 4-byte characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "ONE",
    "É é ß\x1c\x85x \x00 İ",
    "\n\ntwo words\r\n",
    "天気 は 晴れ 🌦️ é",
    "#*$%&|<> <|endoftext|> #",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text: str | None, width: int) -> frozenset[tuple[str, ...]]:
    words = split_words((text or "").translate(_LOWER))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate random sentences and lines from a mix of pseudowords and stop words."""

    def generate_word() -> str:
        pseudoword = "".join(
            rng.choices(
                ["ka", "lo", "mir", "un", "te", "sha", "vo", "ri"], k=rng.randint(1, 4)
            )
        )
        return rng.choice(_COMMON) if rng.random() < 0.35 else pseudoword

    return "".join(
        generate_word() + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        for _ in range(n_words)
    ).strip()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema_suffix: str = ""
) -> DataFrame:
    return create_local_df(spark, rows, f"doc_id long, text string{schema_suffix}")


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(spark, enumerate(texts))


def with_conflicting_columns(docs: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns, plus one whose name needs quoting."""
    return docs.withColumns(
        {name: F.lit(f"my {name}") for name in ("doc", "a.b", *column_names)}
    )


def preserves_conflicting_columns(rows: Iterable, *column_names: str) -> bool:
    return all(
        row[name] == f"my {name}"
        for row in rows
        for name in ("doc", "a.b", *column_names)
    )


def uses_python_workers(df: DataFrame) -> bool:
    return (
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
        is not None
    )
