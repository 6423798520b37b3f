"""Multi-run store and rollup tests: incremental loads, reruns, interruptions and anonymization."""

from datetime import datetime

import pytest

from orderloom.plans import maintenance
from orderloom.plans.dashboard import kpi_dashboard
from orderloom.plans.load import reject_log
from orderloom.plans.lookups import find_orders, update_index
from orderloom.plans.retention import anonymize_inactive_customers_job
from orderloom.plans.rollup import incremental_revenue_rollup_job
from orderloom.schemas import DOCUMENT, TYPED_UPDATES
from orderloom.sources.files import Folder
from orderloom.sources.store import OrderStore, working_copy
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.shops import make_document, frame, write_tables


def item(category, price=1.0):
    return (1, "p", category, price, 0.0)


def interrupt_after_write(monkeypatch, table):
    original_publish = Folder.publish_text

    def publish_and_interrupt(folder, name, text):
        original_publish(folder, name, text)
        if f"/{table}/" in folder.path:
            monkeypatch.undo()
            raise InterruptedError

    monkeypatch.setattr(Folder, "publish_text", publish_and_interrupt)
    return pytest.raises(InterruptedError)


def test_rollup_counts_latest_version_of_each_order_once(spark, tmp_path, monkeypatch):
    def run_rollup(folder, **prices):
        (tmp_path / folder).mkdir(exist_ok=True)
        tables = {
            "stored_orders": [
                make_document(_id, items=[item("toys", 1000.0)]) for _id in "az"
            ],
            "raw_orders": [
                (_id, "c", "created", "2023-01-15", None, None, None) for _id in prices
            ],
            "raw_order_items": [
                (_id, 1, "p", price, 0.0) for _id, price in prices.items() if price
            ],
            "raw_customers": [("c", "u", "1", "Vila", "VQ")],
            "raw_products": [("p", "toys", None, None)],
        }
        data_dir = write_tables(tmp_path / folder, tables)
        (row,) = incremental_revenue_rollup_job(
            spark, data_dir, str(tmp_path / "out")
        ).collect()
        return row.items_count, row.total_revenue

    assert run_rollup("first", a=1.0, b=2.0) == (3, 1003)
    assert run_rollup("same export elsewhere", a=1.0, b=2.0) == (3, 1003)
    with interrupt_after_write(monkeypatch, "ledger"):
        run_rollup("first", b=20.0, c=30.0)
    assert run_rollup("first", a=None, c=300.0) == (3, 1320)


def test_stale_update_does_not_overwrite_newer_update_across_runs(spark, tmp_path):
    store = OrderStore(spark, tmp_path)
    store.replace_all(frame(spark, DOCUMENT, [make_document("a")]))

    def apply_update(update_id, day, status):
        timestamp = datetime(2023, 2, day)
        update = (
            update_id,
            timestamp,
            timestamp,
            "a",
            "u1",
            status,
            None,
            None,
            None,
            None,
        )
        applied_df = maintenance.apply_order_updates(
            store, frame(spark, TYPED_UPDATES, [update])
        )
        return applied_df.select("status", "update_id").first()

    assert apply_update(5, day=2, status="shipped") == ("shipped", 5)
    assert apply_update(9, day=1, status="created") == ("shipped", 5)
    assert apply_update(6, day=2, status="delivered") == ("delivered", 6)


def test_resumed_run_matches_running_stages_separately(
    spark, awkward_dir, tmp_path, monkeypatch
):
    expected_store, store = (
        OrderStore(spark, tmp_path / name) for name in ("staged", "whole")
    )
    for stage in (
        maintenance.upsert_order_documents_job,
        maintenance.attach_late_rows_job,
        maintenance.apply_order_updates_job,
        maintenance.recategorize_stored_items_job,
    ):
        stage(spark, awkward_dir, output=expected_store.root)

    with interrupt_after_write(monkeypatch, "applied_changes"):
        maintenance.store_maintenance_run_job(spark, awkward_dir, output=store.root)
    assert maintenance.kpi_report(store).manifest().version == 0
    for _ in range(2):
        documents = maintenance.store_maintenance_run_job(
            spark, awkward_dir, output=store.root
        )
        assert_same_rows(documents, expected_store.read())
    for get_table in (reject_log, maintenance.unmatched_changes):
        assert_same_rows(get_table(store).read(), get_table(expected_store).read())
    assert_same_rows(maintenance.kpi_report(store).read(), kpi_dashboard(documents))


def test_lookups_are_correct_with_stale_index(spark, tmp_path):
    def create_documents_df(*documents):
        return frame(spark, DOCUMENT, list(documents))

    def find_toy_orders(**filters):
        rows = to_sorted_rows(find_orders(store, category="toys", **filters))
        return {row[0]: row[-1] for row in rows}

    store = OrderStore(spark, tmp_path)
    toys = [item("toys"), item(None), item("toys")]
    store.replace_all(
        create_documents_df(
            make_document("a", items=toys),
            make_document("b", state=None, items=toys[:1]),
        )
    )
    update_index(store)
    assert (find_toy_orders(), find_toy_orders(state="VQ")) == (
        {"a": 2, "b": 1},
        {"a": 2},
    )
    assert (
        find_toy_orders(bought_from="2023-01-15"),
        find_toy_orders(bought_before="2023-01-15"),
    ) == (find_toy_orders(), {})

    store.upsert(
        create_documents_df(
            make_document("a", items=[item("books")]),
            make_document("c", None, items=toys),
        )
    )
    for step in (
        lambda: None,
        lambda: update_index(store),
        lambda: store.compact(1),
    ) * 2:
        step()
        assert (
            find_toy_orders() == {"b": 1, "c": 2}
            and find_orders(store, city="Vila").count() == 3
        )


def test_anonymization_leaves_no_inactive_customer_pii_in_new_store(spark, tmp_path):
    def make_order(_id, purchased_at, customer_id, unique_id):
        return (
            *make_document(_id, purchased_at)[:2],
            (customer_id, unique_id, 1000, f"{_id} town", "VQ"),
            [],
            [],
        )

    cutoff = datetime(2023, 1, 1)
    before_cutoff = datetime(2022, 12, 31, 23, 59, 59, 999_999)
    active = [
        make_order("a", cutoff, "c1", "x"),
        make_order("b", before_cutoff, "c2", "x"),
    ]
    active.append(make_order("c", cutoff, None, None))
    inactive = [
        make_order("d", before_cutoff, "x", None),
        make_order("e", None, "c1", "y"),
    ]
    inactive.append(make_order("f", before_cutoff, None, None))
    data_dir = write_tables(tmp_path, {"stored_orders": active + inactive})
    anonymized = [
        (*row[:2], (None, None, None, None, "VQ"), [], []) for row in inactive
    ]

    for _ in range(2):
        documents = anonymize_inactive_customers_job(
            spark, data_dir, output=f"{tmp_path}/new"
        )
        assert_same_rows(documents, frame(spark, DOCUMENT, active + anonymized))
    recursive_reader = spark.read.schema(DOCUMENT).option("recursiveFileLookup", "true")
    assert_same_rows(
        recursive_reader.parquet(f"{tmp_path}/new/documents/data"), documents
    )
    with pytest.raises(FileExistsError):
        anonymize_inactive_customers_job(
            spark, data_dir, output=working_copy(spark, data_dir).root
        )
