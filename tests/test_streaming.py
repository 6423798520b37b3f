"""Tests that streams match batch results regardless of arrival order, batching and restarts."""

import os
import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from orderloom.jobs import discover_jobs
from orderloom.plans.load import reject_log
from orderloom.schemas import TABLES
from orderloom.sources.files import Folder
from orderloom.sources.store import OrderStore
from orderloom.statements import all_statements
from tests.comparing import assert_matches_sql, to_sorted_rows, run_sql
from tests.running import start_checks

JOBS = discover_jobs()
STATEMENTS = all_statements()
FEEDS = {
    "stream_order_ingest": ["raw_orders"],
    "stream_revenue_by_category": ["raw_order_items"],
    "stream_order_payment_match": ["raw_orders", "raw_payments"],
    "stream_order_state": ["order_updates"],
    "stream_status_windows": ["order_updates"],
    "stream_overdue_orders": ["order_updates"],
    "stream_kpi_dashboard": ["stored_orders"],
    "stream_repeat_customers": ["stored_orders"],
}
NUM_BATCHES = 3


def write_input_batch(
    source_dir: str, input_dir: Path, feeds: list[str], batch_index: int
) -> None:
    """Write a random third of each feed to `input_dir`. Write static tables in full in batch 0."""
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        if name in feeds:
            shuffled_indices = random.Random(name).sample(
                range(table.num_rows), table.num_rows
            )
            table = table.take(shuffled_indices[batch_index::NUM_BATCHES])
        if name in feeds or batch_index == 0:
            path = input_dir / f"{name}.parquet" / f"part-{batch_index}.parquet"
            path.parent.mkdir(parents=True, exist_ok=True)
            pq.write_table(table, path)
            # Give later batches older modification times to simulate files copied from an archive.
            mtime = time.time() - batch_index * 30 * 86_400
            os.utime(path, (mtime, mtime))


@pytest.fixture(scope="module")
def interrupted(request, spark, awkward_dir, tmp_path_factory):
    """Run each stream in three batches, injecting a failure after every commit in the second."""
    base_dir = tmp_path_factory.mktemp("streams")
    failing_outputs = set()
    original_publish = Folder.publish_text

    def publish_and_inject_failure(folder, name, text):
        original_publish(folder, name, text)
        if folder.path.startswith(tuple(failing_outputs)):
            raise InterruptedError("stopped by the test")

    def run_with_restarts(name):
        input_dir = base_dir / name / "inbox"
        output_dir = str(base_dir / name / "output")
        restarts = 0
        for batch_index in range(NUM_BATCHES):
            write_input_batch(awkward_dir, input_dir, FEEDS[name], batch_index)
            if batch_index == 1:
                failing_outputs.add(output_dir)
            result_df = None
            while result_df is None:
                try:
                    result_df = JOBS[name](spark, str(input_dir), output=output_dir)
                except StreamingQueryException as error:
                    restarts += 1
                    assert "stopped by the test" in str(error) and restarts < 10
            failing_outputs.discard(output_dir)
        assert restarts
        return result_df, output_dir

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish_text", publish_and_inject_failure)
        yield from start_checks(request, run_with_restarts)


@pytest.mark.parametrize("name", sorted(FEEDS.keys() & STATEMENTS))
def test_stream_matches_batch_result(interrupted, awkward_dir, name):
    result_df, _ = interrupted[name].result()
    assert_matches_sql(result_df, STATEMENTS[name], awkward_dir)


@pytest.mark.parametrize("name", ["stream_order_ingest"])
def test_ingest_stores_one_input_document_per_id(interrupted, spark, awkward_dir, name):
    result_df, output_dir = interrupted[name].result()
    stored_rows = to_sorted_rows(result_df)
    input_rows = to_sorted_rows(run_sql(STATEMENTS["order_documents"], awkward_dir))
    assert set(stored_rows) <= set(input_rows)
    assert sorted(row[0] for row in stored_rows) == sorted(
        {row[0] for row in input_rows} - {None}
    )
    rejected_count = (
        reject_log(OrderStore(spark, output_dir))
        .read()
        .agg(F.sum("rejected"))
        .first()[0]
    )
    assert len(stored_rows) + rejected_count == len(input_rows)


def test_missing_feed_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="order_updates"):
        JOBS["stream_order_state"](spark, str(tmp_path))
