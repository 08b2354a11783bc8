"""Synthetic texts and DataFrames for testing the corpus operators."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "a\xa0b\x85c\x1cd",
    "É é ß İ 😀 漢字",
    "\x00",
    "12 34 ?!",
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.translate(_ASCII_LOWER)


def generate_text(
    rng: random.Random,
    n_words: int,
    syllables: str = "ba ke li mo nu ra se ti vo zu pa de",
) -> str:
    """Generate sentences of random words built from ``syllables``."""
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) + "." * (n % 9 == 8)
        for n in range(n_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    return make_df(
        spark, "doc_id bigint, text string, lang string, source string", rows
    ).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or intermediate columns, or that need quoting."""
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in (*names, "row", "id", "size", "results", "a.b")
        }
    )


def connected_component_labels(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
