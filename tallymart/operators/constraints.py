"""Validate a DataFrame against a table's declared rules and keys, which Parquet does not enforce."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, length, lit, xxhash64

from tallymart.operators.summaries import (
    aggregate_key_groups,
    compute_summary_rows,
    union_all,
)
from tallymart.schema.table import TEXT, Rule, Table


class ConstraintError(Exception):
    """Raised when rows violate a table's constraints. ``violations`` holds the row count per constraint."""

    def __init__(self, table: str, violations: Mapping[str, int]):
        super().__init__(f"Rows of {table} break constraints: {dict(violations)}")
        self.violations = violations


def violates_any_rule(table: Table) -> Column:
    """Return a non-null flag for rows with a missing required value, an over-length string or a failed check."""
    conditions = " AND ".join(f"({rule.condition})" for rule in table.rules)
    return expr(f"({conditions}) IS FALSE")


def violated_rule_names(table: Table) -> Column:
    """Return the comma-separated names of the rules that a row violates, or null if there are none."""
    name_exprs = ", ".join(
        f"IF({rule.broken}, '{rule.name}', NULL)" for rule in table.rules
    )
    return expr(f"nullif(concat_ws(',', {name_exprs}), '')")


def count_rule_violations(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``kind``, ``subject``, ``checked_rows`` and ``violating_rows`` per rule, plus ``longest`` for length rules."""
    return compute_summary_rows(
        rows,
        (
            {
                "kind": lit(rule.kind),
                "subject": lit(rule.subject),
                "checked_rows": F.count("*"),
                "violating_rows": count_if(expr(rule.broken)),
                "longest": (
                    F.max(length(rule.subject))
                    if rule.kind == "length"
                    else lit(None).cast("int")
                ),
            }
            for rule in rules
        ),
    )


def find_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count`` and number of distinct ``versions``, ignoring keys with nulls."""
    version_counts = rows.dropna(subset=list(key)).groupBy(*rows.columns).count()
    key_counts = version_counts.groupBy(*key).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("versions")
    )
    return key_counts.filter("row_count > 1")


def audit(rows: DataFrame, table: Table) -> DataFrame:
    """Return one row with ``row_count``, ``breaking_rows`` and ``repeated_key_rows`` (rows beyond the first per key)."""
    return _audit(rows, table, table.key)


def enforce(
    rows: DataFrame, table: Table, parent_keys: Sequence[DataFrame] = ()
) -> int:
    """Return the row count, or raise ConstraintError on any rule, uniqueness or foreign key violation.

    Each DataFrame in ``parent_keys`` lists the allowed values for the foreign key columns of the same name.

    Distinct hashes imply unique keys, so the ids themselves are only shuffled if a hash is duplicated.
    """
    unique_constraint = f"unique:{'+'.join(table.key)}"
    checks = [
        _audit_by_hashes(rows, table).selectExpr(
            f"stack(3, 'rows', row_count, 'rules', breaking_rows, '{unique_constraint}', repeated_key_rows) AS (finding, n)"
        )
    ]
    if table.surrogate:
        key_groups = aggregate_key_groups(rows, [table.surrogate])
        duplicates_expr = "sum(row_count - distinct_keys)"
        checks.append(
            key_groups.selectExpr(
                f"'unique:{table.surrogate}' AS finding", f"{duplicates_expr} AS n"
            )
        )
    for allowed_keys in parent_keys:
        orphans = (
            rows.groupBy(*allowed_keys.columns)
            .count()
            .join(allowed_keys, allowed_keys.columns, "left_anti")
        )
        checks.append(
            orphans.selectExpr(
                f"'parent:{'+'.join(allowed_keys.columns)}' AS finding",
                "sum(count) AS n",
            )
        )

    counts = dict(union_all(checks).collect())
    row_count = counts.pop("rows")
    if counts[unique_constraint]:
        counts[unique_constraint] = audit(rows, table).first().repeated_key_rows
    if counts.pop("rules"):
        rule_results = count_rule_violations(rows, table.rules).collect()
        counts |= {
            rule.name: result.violating_rows
            for rule, result in zip(table.rules, rule_results, strict=True)
        }
    if violations := {name: count for name, count in counts.items() if count}:
        raise ConstraintError(table.name, violations)
    return row_count


def _audit_by_hashes(rows: DataFrame, table: Table) -> DataFrame:
    """Run ``audit`` with string key columns hashed. Duplicates may be overcounted, but never undercounted."""
    string_cols = [name for name in table.key if table.field(name).type == TEXT]
    hashed = rows.withColumns({f"_{name}_hash": xxhash64(name) for name in string_cols})
    return _audit(
        hashed,
        table,
        [f"_{name}_hash" if name in string_cols else name for name in table.key],
    )


def _audit(rows: DataFrame, table: Table, key: Sequence[str]) -> DataFrame:
    return aggregate_key_groups(
        rows, key, count_if(violates_any_rule(table)).alias("breaking")
    ).selectExpr(
        "coalesce(sum(row_count), 0) AS row_count",
        "coalesce(sum(breaking), 0) AS breaking_rows",
        "coalesce(sum(row_count - distinct_keys) FILTER (WHERE is_complete), 0) AS repeated_key_rows",
    )
