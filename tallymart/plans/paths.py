"""Resolve the join paths that propagate dimension filters to a fact table, and join along them."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallymart.operators.joins import join_parent
from tallymart.schema.gold import Relationship

Path = tuple[Relationship, ...]


class AmbiguousPathError(ValueError):
    """Raised when a dimension can filter a fact through multiple join paths, which may give different results."""


def find_join_paths(
    table: str, relationships: Iterable[Relationship]
) -> dict[str, list[Path]]:
    """Return all child-to-parent join paths from ``table``, grouped by target dimension."""
    relationships, paths = list(relationships), defaultdict(list)
    for rel in relationships:
        if rel.child == table:
            paths[rel.parent].append((rel,))
            for name, subpaths in find_join_paths(
                rel.parent, (other for other in relationships if other != rel)
            ).items():
                paths[name] += ((rel, *subpath) for subpath in subpaths)
    return dict(paths)


def resolve_filter_paths(
    fact: str, relationships: Collection[Relationship], using: Collection[str] = ()
) -> dict[str, Path]:
    """Return the unique join path from a fact to each dimension that filters it, plus an empty path to itself.

    A relationship named in ``using`` overrides the active path to its dimension, if it is reachable from the fact.
    """
    if unknown := set(using) - {rel.name for rel in relationships}:
        raise ValueError(f"Unknown relationships: {sorted(unknown)}")
    resolved_paths = {fact: ()}
    for dimension, paths in find_join_paths(
        fact, (rel for rel in relationships if rel.active or rel.name in using)
    ).items():
        active_paths = [path for path in paths if all(rel.active for rel in path)]
        preferred_paths = [
            path for path in paths if any(rel.name in using for rel in path)
        ] or active_paths
        if len(active_paths) > 1 or len(preferred_paths) > 1:
            path_labels = [" > ".join(rel.name for rel in path) for path in paths]
            raise AmbiguousPathError(
                f"{dimension} filters {fact} along several paths: {path_labels}"
            )
        resolved_paths[dimension] = preferred_paths[0]
    return resolved_paths


def join_along_paths(
    df: DataFrame,
    gold: Mapping[str, DataFrame],
    column_specs: Mapping[str, tuple[Path, Column]],
) -> DataFrame:
    """Add columns, each evaluated on the last table of its join path. Unmatched rows get null.

    Paths with a common prefix share their joins, and only join keys and requested columns are selected from parents.
    """
    df = df.withColumns(
        {name: expr for name, (path, expr) in column_specs.items() if not path}
    )
    for rel in dict.fromkeys(path[0] for path, _ in column_specs.values() if path):
        parent_specs = {
            name: (path[1:], expr)
            for name, (path, expr) in column_specs.items()
            if path[:1] == (rel,)
        }
        parent_df = join_along_paths(gold[rel.parent], gold, parent_specs).select(
            col(rel.parent_column).alias(rel.column), *parent_specs
        )
        df = join_parent(df, parent_df, rel.column, "left")
    return df
