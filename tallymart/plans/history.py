"""Customer history as a type 2 slowly changing dimension (SCD): every version with its validity period.

A no-op change can start a new version once an earlier change arrives late. All changes are therefore
retained, and the versions of each customer in a batch are recomputed from them. This makes applying
batches idempotent and order-independent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from tallymart.operators.constraints import violates_any_rule
from tallymart.operators.joins import semi_join
from tallymart.operators.keys import add_row_number_by_time
from tallymart.operators.versions import get_latest_rows
from tallymart.plans.feeds import stage_ignored_updates
from tallymart.plans.silver import clean
from tallymart.schema.extracts import CUSTOMER_UPDATES, CUSTOMERS
from tallymart.schema.gold import DIM_CUSTOMER
from tallymart.session import materialize
from tallymart.sources.warehouse import Warehouse

HISTORY = "history.dim_customer"
CHANGES = "history.customer_changes"

TRACKED_COLUMNS = [
    name
    for name in CUSTOMERS.columns
    if name in DIM_CUSTOMER.columns and name not in CUSTOMERS.key
]


def initialize_history(warehouse: Warehouse, customers_df: DataFrame) -> None:
    """Create an initial version for each valid customer, with an unbounded validity period."""
    null_timestamp = lit(None).cast("timestamp_ntz")
    null_update_id = lit(None).cast("long").alias("update_id")
    staged_changes = warehouse.stage(
        CHANGES,
        customers_df.select(
            "customer_id",
            null_timestamp.alias("valid_from"),
            null_update_id,
            *TRACKED_COLUMNS
        ),
    )
    initial_df = warehouse.read(staged_changes).withColumns(
        {"version_no": lit(1), "valid_to": null_timestamp}
    )
    warehouse.commit(
        {
            CHANGES: staged_changes,
            HISTORY: warehouse.stage(HISTORY, _select_history_columns(initial_df)),
        }
    )


def apply_changes(warehouse: Warehouse, updates_df: DataFrame) -> None:
    """Merge a batch of customer updates into the history by event time, and quarantine invalid rows."""
    valid_df = clean(updates_df, CUSTOMER_UPDATES).filter(
        ~violates_any_rule(CUSTOMER_UPDATES)
    )
    valid_df = valid_df.selectExpr(
        "customer_id", "changed_at AS valid_from", "update_id", *TRACKED_COLUMNS
    )
    staged_batch = warehouse.stage(CHANGES, valid_df)
    affected_keys = staged_batch.keeping("customer_id")
    combined_df = semi_join(
        warehouse.table(CHANGES), warehouse.read(affected_keys)
    ).unionByName(warehouse.read(staged_batch))
    staged_changes = warehouse.stage(
        CHANGES,
        get_latest_rows(combined_df, ["customer_id", "valid_from"], ["update_id"]),
    )
    staged = {
        CHANGES: staged_changes,
        HISTORY: warehouse.stage(HISTORY, _versions(warehouse.read(staged_changes))),
    }
    versions = {
        name: warehouse.replacing(name, affected_keys, version)
        for name, version in staged.items()
    }
    warehouse.commit(
        versions | stage_ignored_updates(warehouse, CUSTOMER_UPDATES, updates_df)
    )


def _versions(changes_df: DataFrame) -> DataFrame:
    """Build SCD versions. Adjacent changes are self-joined by row number so a skewed customer can't overload one task."""
    numbered_df = materialize(
        add_row_number_by_time(changes_df, "customer_id", "valid_from", "number"),
        "changes",
    )
    previous_df = numbered_df.select(
        "customer_id",
        expr("number + 1 AS number"),
        struct(TRACKED_COLUMNS).alias("before"),
    )
    has_changed = ~struct(TRACKED_COLUMNS).eqNullSafe(col("before"))
    version_starts_df = (
        numbered_df.join(previous_df, ["customer_id", "number"], "left")
        .filter(has_changed)
        .select(changes_df.columns)
    )

    versions_df = materialize(
        add_row_number_by_time(
            version_starts_df, "customer_id", "valid_from", "version_no"
        ),
        "versions",
    )
    version_ends_df = versions_df.selectExpr(
        "customer_id", "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    return _select_history_columns(
        versions_df.join(version_ends_df, ["customer_id", "version_no"], "left")
    )


def _select_history_columns(versions_df: DataFrame) -> DataFrame:
    validity_exprs = ("valid_from", "valid_to", "valid_to IS NULL AS is_current")
    return versions_df.selectExpr(
        "customer_id", "int(version_no)", *validity_exprs, "update_id", *TRACKED_COLUMNS
    )
