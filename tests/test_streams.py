"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from tallymart.crosscheck import load_job_sql
from tallymart.schema.extracts import (
    CSV_RECORDS,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_UPDATES,
)
from tallymart.sources.parquet import SourceFolder
from tallymart.sources.warehouse import Warehouse
from tallymart.streaming import (
    cancellations,
    delivery_sla,
    jobs,
    landing,
    reconciliation,
)
from tests import marketplace
from tests.compare import assert_matches_sql, rows_of
from tests.marketplace import make_order_line, make_order, payment, update

# Maps each job to the functions that start its stream and read its result.
STREAMS = {
    jobs.stream_csv_landing: (
        lambda source, store: landing.land_records(source.stream(CSV_RECORDS), store),
        landing.landed_counts,
    ),
    jobs.stream_cancellation_monitor: (
        lambda source, store: cancellations.monitor_cancellations(
            source.stream(ORDER_UPDATES), store
        ),
        lambda store: store.table(cancellations.DAILY_CANCELLATIONS),
    ),
    jobs.stream_delivery_sla: (
        lambda source, store: delivery_sla.monitor_delivery_sla(
            source.stream(ORDER_UPDATES), store
        ),
        lambda store: store.table(delivery_sla.BREACHES),
    ),
    jobs.stream_payment_reconciliation: (
        lambda source, store: reconciliation.reconcile_payments(
            source.stream(ORDER_ITEMS), source.stream(ORDER_PAYMENTS), store
        ),
        lambda store: store.table(reconciliation.UNBALANCED_ORDERS),
    ),
}


class FailAfterCommit(Warehouse):
    """Warehouse that fails after committing a micro-batch, before the stream checkpoints it."""

    def commit(self, versions, marks=None):
        super().commit(versions, marks)
        raise InterruptedError


def iter_batch_results(spark, tmp_path, job, batches, stop_at=None):
    """Write each batch to the source, restart the stream, and yield its result."""
    start_stream, read_result = STREAMS[job]
    root = str(tmp_path / "warehouse")
    for batch_index, batch in enumerate(batches):
        source = SourceFolder(
            spark, marketplace.write_source(tmp_path / "source", batch, batch_index)
        )
        if batch_index == stop_at:
            with pytest.raises(StreamingQueryException):
                start_stream(source, FailAfterCommit(spark, root)).awaitTermination()
        store = Warehouse(spark, root)
        start_stream(source, store).awaitTermination()
        yield read_result(store)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_matches_batch_result_with_out_of_order_input_and_restarts(
    spark, tmp_path, odd_dir, job
):
    dataset = marketplace.read_source(odd_dir)
    for rows in dataset.values():
        random.Random(1).shuffle(rows)
    batches = [
        {name: rows[batch_index::3] for name, rows in dataset.items()}
        for batch_index in range(3)
    ]
    for result_df in iter_batch_results(spark, tmp_path, job, batches, stop_at=1):
        assert_matches_sql(result_df, load_job_sql(job), str(tmp_path / "source"))


def test_sla_breach_appears_as_event_time_advances_and_is_retracted_by_update(
    spark, tmp_path
):
    shipped_order = make_order("o1", "c1", "2026-01-01", None, order_status="Shipped")
    changes = [
        update(1, "2026-01-15", shipped_order),
        update(2, "2026-01-16", make_order("o2", "c2", "2026-01-16", None)),
        update(3, "2026-01-02", shipped_order),
        update(4, "2026-01-17", make_order("o1", "c1", "2026-01-01", days=14)),
    ]
    batches = [{"order_updates": [change]} for change in changes]
    results = iter_batch_results(spark, tmp_path, jobs.stream_delivery_sla, batches)
    assert [rows_of(df["order_id", "days"]) for df in results] == [
        [],
        [("o1", 15)],
        [("o1", 15)],
        [],
    ]


def test_late_conflicting_line_unbalances_reconciled_order(spark, tmp_path):
    batches = [
        {"order_items": [make_order_line("o1")]},
        {"order_items": [make_order_line("o1")], "order_payments": [payment("o1")]},
        {"order_items": [make_order_line("o1", price="-1.00")]},
    ]
    results = iter_batch_results(
        spark, tmp_path, jobs.stream_payment_reconciliation, batches
    )
    assert list(map(rows_of, results)) == [
        [("o1", 25, None, "no_payments")],
        [],
        [("o1", None, 25, "no_lines")],
    ]
