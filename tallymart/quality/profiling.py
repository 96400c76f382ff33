"""Profile data quality issues in the extracts before loading. Counts include duplicate rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, expr, lit

from tallymart.functions.amounts import rounded_ratio
from tallymart.functions.labels import is_canceled
from tallymart.operators import constraints
from tallymart.operators.summaries import compute_summary_rows, union_all
from tallymart.plans.silver import clean
from tallymart.schema.extracts import EXTRACTS, ORDERS
from tallymart.schema.gold import DATE_ROLES

# Pairs of order timestamps in which the first must not precede the second.
TIMESTAMP_ORDER_PAIRS = (
    ("approval", "purchase"),
    ("carrier", "approval"),
    ("delivery", "carrier"),
    ("delivery", "purchase"),
)


def count_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the null count and percentage for every column of the given tables, using one scan per table."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        positional_df = df.toDF(
            *(f"column_{position}" for position in range(len(df.columns)))
        )
        return compute_summary_rows(
            positional_df,
            (
                {
                    "table_name": lit(name),
                    "column_name": lit(column),
                    "row_count": count("*"),
                    "null_count": expr(f"count_if({alias} IS NULL)"),
                }
                for column, alias in zip(df.columns, positional_df.columns, strict=True)
            ),
        )

    counts_df = union_all(profile_table(name, df) for name, df in tables.items())
    percentage = rounded_ratio(col("null_count") * 100, "row_count")
    return counts_df.withColumn("null_percentage", percentage.cast("decimal(5,2)"))


def count_order_time_anomalies(raw_orders_df: DataFrame) -> DataFrame:
    """Count orders with out-of-sequence timestamps, and canceled orders with no carrier or delivery timestamp."""
    timestamps = {name: col(role.time) for name, role in DATE_ROLES.items()}
    never_shipped = timestamps["carrier"].isNull() & timestamps["delivery"].isNull()
    return clean(raw_orders_df, ORDERS).agg(
        count("*").alias("total_orders"),
        *(
            count_if(timestamps[step] < timestamps[prior]).alias(
                f"{step}_before_{prior}"
            )
            for step, prior in TIMESTAMP_ORDER_PAIRS
        ),
        count_if(is_canceled() & never_shipped).alias("canceled_without_delivery"),
    )


def summarize_calendar_years(calendar_df: DataFrame) -> DataFrame:
    """Return each calendar year's date range, day count and number of days in the previous and next ISO years."""
    return calendar_df.groupBy("year").agg(
        F.min("full_date").alias("first_day"),
        F.max("full_date").alias("last_day"),
        count("*").alias("days"),
        expr("count_if(iso_year < year) AS days_in_previous_iso_year"),
        expr("count_if(iso_year > year) AS days_in_next_iso_year"),
    )


def count_required_and_length_violations(
    extracts: Mapping[str, DataFrame],
) -> DataFrame:
    """Count the cleaned rows that violate each required-value and length rule, omitting rules with no violations."""
    return (
        _count_violations(extracts, "required", "length")
        .filter("violating_rows > 0")
        .selectExpr(
            "table_name",
            "subject AS column_name",
            "kind AS rule",
            "violating_rows",
            "longest",
        )
    )


def count_check_violations(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows that violate each range and timestamp-order constraint."""
    violations_df = _count_violations(extracts, "check")
    return violations_df.selectExpr(
        "subject AS constraint_name", "table_name", "checked_rows", "violating_rows"
    )


def profile_duplicate_keys(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """List duplicate keys, labeled 'copies' if their rows are identical or 'conflict' if they differ."""
    return union_all(
        constraints.find_duplicate_keys(
            clean(raw_df, EXTRACTS[name]), EXTRACTS[name].key
        ).select(
            lit(name).alias("table_name"),
            concat_ws("|", *EXTRACTS[name].key).alias("key_value"),
            "row_count",
            "versions",
            expr("IF(versions = 1, 'copies', 'conflict') AS kind"),
        )
        for name, raw_df in extracts.items()
    )


def _count_violations(extracts: Mapping[str, DataFrame], *rule_kinds: str) -> DataFrame:
    return union_all(
        constraints.count_rule_violations(
            clean(raw_df, EXTRACTS[name]), rules
        ).withColumn("table_name", lit(name))
        for name, raw_df in extracts.items()
        if (rules := [rule for rule in EXTRACTS[name].rules if rule.kind in rule_kinds])
    )
