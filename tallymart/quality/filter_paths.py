"""Detect ambiguous filter paths, where a dimension filters a fact table through more than one join path."""

from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_max, array_min, col, count_if, expr, lit

from tallymart.operators.summaries import compute_summary_rows, union_all
from tallymart.plans.paths import join_along_paths, find_join_paths
from tallymart.schema.gold import FACTS, RELATIONSHIPS, Relationship

# The reporting model, and a variant with every relationship active.
MODELS = {
    "report": RELATIONSHIPS,
    "all_links": tuple(replace(rel, active=True) for rel in RELATIONSHIPS),
}


def check_paths(
    gold: Mapping[str, DataFrame],
    models: Mapping[str, Collection[Relationship]] = MODELS,
) -> DataFrame:
    """Count active ``paths`` and fact rows with no match or conflicting matches, per model, fact and dimension.

    Multiple paths fail the check even if they resolve to the same row. Each fact table is read once for all models.
    """
    metrics_df = union_all(_check_fact(gold, fact, models) for fact in FACTS)
    return metrics_df.withColumn("status", expr("IF(paths = 1, 'PASS', 'FAIL')"))


def _check_fact(
    gold: Mapping[str, DataFrame],
    fact: str,
    models: Mapping[str, Collection[Relationship]],
) -> DataFrame:
    join_paths = {
        (model, dimension): paths
        for model, relationships in models.items()
        for dimension, paths in find_join_paths(
            fact, (rel for rel in relationships if rel.active)
        ).items()
    }
    distinct_paths = dict.fromkeys(
        path for paths in join_paths.values() for path in paths
    )
    # Join the relationship that starts the most paths last, so their columns are not carried through later joins.
    first_hop_counts = Counter(path[0] for path in distinct_paths)
    ordered_paths = sorted(distinct_paths, key=lambda path: first_hop_counts[path[0]])
    aliases = {path: f"reached_{index}" for index, path in enumerate(ordered_paths)}
    joined_df = join_along_paths(
        gold[fact],
        gold,
        {alias: (path, col(path[-1].parent_column)) for path, alias in aliases.items()},
    )

    def build_summary_exprs(model: str, dimension: str) -> dict[str, Column]:
        paths = join_paths[model, dimension]
        resolved_keys = array(*(aliases[path] for path in paths))
        return {
            "model": lit(model),
            "fact_table": lit(fact),
            "dimension_table": lit(dimension),
            "paths": lit(len(paths)).cast("long"),
            "unreached_rows": count_if(array_min(resolved_keys).isNull()),
            "conflicting_rows": count_if(
                array_min(resolved_keys) != array_max(resolved_keys)
            ),
        }

    return compute_summary_rows(
        joined_df,
        (
            build_summary_exprs(*model_and_dimension)
            for model_and_dimension in join_paths
        ),
    )
