"""Helpers for building small test corpora. All texts, addresses and numbers in these tests are synthetic."""

import random
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymart.sources.literals import create_literal_df

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "note",
    "notekey",
    "owner",
    "position",
    "rank",
    "count",
    "x",
    "score",
    "matches",
    "others",
    "a.b",
)


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, text string").repartition(2)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words with a skewed frequency distribution."""
    syllables = ["ba", "de", "ki", "lo", "mu", "ne", "ré", "so", "ta", "vü"]
    return [
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3, 4])))
        for _ in range(count)
    ]


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
