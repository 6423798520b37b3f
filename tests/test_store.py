"""Tests for store writes: data preservation, rejected writes and idempotency."""

import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, raise_error, when

from orderloom.plans import maintenance
from orderloom.plans.documents import order_documents
from orderloom.plans.load import (
    append_documents,
    append_export,
    quarantine_rejects,
    reject_log,
)
from orderloom.plans.rollup import incremental_revenue_rollup_job
from orderloom.schemas import DOCUMENT, LONG, TEXT, record
from orderloom.sources.files import Folder
from orderloom.sources.json_lines import current_export, write_json_lines
from orderloom.sources.store import OrderStore, working_copy
from orderloom.sources.tables import read_export
from orderloom.sources.versioned import Batch
from orderloom.sources.workspace import new_folder, save, scratch_space
from orderloom.statements import all_statements, with_views
from orderloom.streaming.base import KeyedTable
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    to_sorted_rows,
    run_sql,
)
from tests.running import start_checks
from tests.shops import make_document, frame

JANUARY, FEBRUARY, MARCH = (datetime(2023, month, 10) for month in (1, 2, 3))
MAINTENANCE_JOBS = {
    "upsert": maintenance.upsert_order_documents_job,
    "updates": maintenance.apply_order_updates_job,
    "late_rows": maintenance.attach_late_rows_job,
    "categories": maintenance.recategorize_stored_items_job,
}


@pytest.fixture
def store(spark, tmp_path) -> OrderStore:
    store = OrderStore(spark, tmp_path)
    documents = [
        make_document("a", JANUARY),
        make_document("b", FEBRUARY),
        make_document("c", None),
    ]
    store.replace_all(frame(spark, DOCUMENT, documents))
    return store


def bought(documents_df) -> list[tuple]:
    return to_sorted_rows(documents_df.select("_id", "order.purchase_timestamp"))


def test_upsert_moves_documents_between_partitions_without_rewriting_others(
    spark, store
):
    before_df = store.read()
    old_files = set(store.read().inputFiles())
    store.upsert(
        frame(spark, DOCUMENT, [make_document("a", MARCH), make_document("c", JANUARY)])
    )

    assert bought(store.read()) == [("a", MARCH), ("b", FEBRUARY), ("c", JANUARY)]
    assert bought(before_df) == [("a", JANUARY), ("b", FEBRUARY), ("c", None)]
    assert old_files < set(store.read().inputFiles())

    store.upsert(frame(spark, DOCUMENT, [make_document("c", MARCH)]))
    store.compact(max_writes=1)
    assert bought(store.read()) == [("a", MARCH), ("b", FEBRUARY), ("c", MARCH)]
    assert store.table.read().count() == 3
    (unchanged_file,) = old_files & set(store.read().inputFiles())
    assert "purchase_month=202302" in unchanged_file
    unused_partitions = [path.split("=")[-1] for path in store.table.unused_folders()]
    assert len(unused_partitions) == 4 and unused_partitions[2:] == ["0", "202301"]


def test_compaction_rewrites_only_fragmented_partitions(spark, store):
    store.append(frame(spark, DOCUMENT, [make_document("d", JANUARY)]))
    before_df = store.read()
    old_folders = store.table.manifest().folders
    store.compact(max_writes=1)
    assert_same_rows(store.read(), before_df)
    folders = store.table.manifest().folders
    partition_reuse = [
        (folder.split("=")[-1], folder in old_folders) for folder in folders
    ]
    assert sorted(partition_reuse) == [("0", True), ("202301", False), ("202302", True)]


def test_failed_write_task_leaves_store_unchanged(store):
    failing_expr = when(col("_id") == "b", raise_error(lit("lost"))).otherwise(
        col("payments")
    )
    with pytest.raises(Exception, match="lost"):
        store.replace_all(store.read().withColumn("payments", failing_expr))
    assert store.read().count() == 3


def test_append_deduplicates_ids_within_and_across_batches(spark, store):
    batch = [
        make_document("a", MARCH),
        make_document("d", MARCH),
        make_document("d", None),
        make_document(None),
    ]
    report = append_documents(store, frame(spark, DOCUMENT, batch))

    assert (report.joined_rows, report.documents_stored) == (4, 1)
    assert bought(store.read()) == [
        ("a", JANUARY),
        ("b", FEBRUARY),
        ("c", None),
        ("d", None),
    ]
    assert to_sorted_rows(reject_log(store).read()) == [
        ("a", "already_stored", 1, 1),
        ("d", "duplicate_in_batch", 2, 1),
        (None, "missing_id", 1, 1),
    ]

    manifest = store.table.manifest()
    for noop_batch in (batch, []):
        append_documents(store, frame(spark, DOCUMENT, noop_batch))
    assert store.table.manifest() == manifest


def test_every_document_is_either_inserted_or_quarantined(
    strained, awkward_dir, tmp_path
):
    export = read_export(strained, awkward_dir)
    store = working_copy(strained, awkward_dir)
    before_df = store.read()
    rejects_df = quarantine_rejects(export, before_df, str(tmp_path / "quarantine"))
    append_export(store, export)

    quarantined_df = strained.read.parquet(str(tmp_path / "quarantine"))
    inserted_df = store.read().join(before_df, "_id", "left_anti")
    assert_same_rows(
        inserted_df.unionByName(quarantined_df.drop("reason")), order_documents(export)
    )
    assert_same_rows(
        quarantined_df.groupBy("_id", "reason").count(), rejects_df.drop("offered")
    )


def test_find_by_category_matches_every_category_regardless_of_sort_order(
    spark, awkward_dir
):
    store = working_copy(spark, awkward_dir)
    expected_sql = (
        "SELECT product_category, count(DISTINCT _id) FROM item_facts GROUP BY 1"
    )
    for category, order_count in to_sorted_rows(
        run_sql(with_views(expected_sql), awkward_dir)
    ):
        if category is not None:
            assert store.find(category=category).count() == order_count


@pytest.fixture(scope="module")
def run_twice(request, spark, awkward_dir):
    def collect_snapshots(name):
        root, snapshots = new_folder(spark, "twice"), []
        for _ in range(2):
            MAINTENANCE_JOBS[name](spark, awkward_dir, output=root)
            snapshots.append(to_sorted_rows(OrderStore(spark, root).read()))
        return snapshots

    yield from start_checks(request, collect_snapshots)


@pytest.mark.parametrize(
    ("name", "untouched"),
    [
        ("upsert", ["_id"]),
        ("updates", ["_id", "customer", "items", "payments"]),
        ("late_rows", ["_id", "order", "customer"]),
        ("categories", ["_id", "order", "customer", "payments"]),
    ],
)
def test_maintenance_is_idempotent_and_preserves_unrelated_columns(
    run_twice, awkward_dir, name, untouched
):
    def select_untouched_columns(rows):
        return {
            tuple(row[DOCUMENT.names.index(column)] for column in untouched)
            for row in rows
        }

    original_rows = to_sorted_rows(run_sql(with_views("FROM store"), awkward_dir))
    first_run_rows, second_run_rows = run_twice[name].result()
    assert first_run_rows == second_run_rows != original_rows
    assert select_untouched_columns(original_rows) <= select_untouched_columns(
        first_run_rows
    )
    assert len(first_run_rows) == len({row[0] for row in first_run_rows})


def test_unmatched_updates_are_saved_for_replay(spark, awkward_dir, tmp_path):
    maintenance.apply_order_updates_job(spark, awkward_dir, output=str(tmp_path))
    unmatched_sql = with_views("FROM typed_updates ANTI JOIN store ON _id = order_id")
    store = OrderStore(spark, tmp_path)
    unmatched_table = maintenance.unmatched_changes(store)
    assert_matches_sql(unmatched_table.read(), unmatched_sql, awkward_dir)

    pending_df = unmatched_table.read()
    is_new_order = col("order_id").eqNullSafe("o0")
    store.append(frame(spark, DOCUMENT, [make_document("o0")]))
    applied_df = maintenance.apply_order_updates(store, pending_df.filter(is_new_order))
    assert to_sorted_rows(applied_df.dropna(subset="update_id").select("_id")) == [
        ("o0",)
    ]
    assert_same_rows(unmatched_table.read(), pending_df.filter(~is_new_order))


def test_rollup_does_not_double_count_replayed_export(spark, awkward_dir, tmp_path):
    for _ in range(2):
        rollup_df = incremental_revenue_rollup_job(
            spark, awkward_dir, output=str(tmp_path)
        )
    assert_matches_sql(
        rollup_df, all_statements()["incremental_revenue_rollup"], awkward_dir
    )


def test_json_export_writes_explicit_nulls_and_replaces_previous_export(
    spark, tmp_path
):
    item = (1, "p", None, float("nan"), 0.1)
    document = make_document(
        "é", datetime(2023, 3, 12, 2, 30, 0, 123_456), items=[item]
    )
    for documents in ([make_document("earlier")], [document]):
        write_json_lines(frame(spark, DOCUMENT, documents), str(tmp_path))

    assert spark.read.json(f"{tmp_path}/current").count() == 1
    part_files = Path(current_export(spark, str(tmp_path))).glob("*.json")
    (line,) = "".join(path.read_text("utf-8") for path in part_files).splitlines()
    parsed = json.loads(line)
    assert parsed["_id"] == "é" and parsed["payments"] == []
    assert parsed["order"]["purchase_timestamp"] == "2023-03-12T02:30:00.123456"
    assert list(parsed["items"][0].values()) == [1, "p", None, None, 0.1]


def test_json_export_refuses_to_replace_unmanaged_directory(spark, tmp_path):
    (tmp_path / "current").mkdir()
    with pytest.raises(FileExistsError):
        write_json_lines(frame(spark, DOCUMENT, []), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["current"]


def test_keyed_table_keeps_latest_rows_after_compaction_and_batch_replay(
    spark, tmp_path
):
    schema = record(key=TEXT, value=LONG)
    table = KeyedTable(spark, str(tmp_path), schema, max_writes=2)
    batches = [
        (0, [("a", 1), ("b", 1)]),
        (1, [("a", None)]),
        (2, [("c", 3)]),
        (2, [("c", 9)]),
    ]
    for batch_id, rows in [*batches, (3, [("b", 4)])]:
        table.upsert(frame(spark, schema, rows), Batch("feed", batch_id))
    assert to_sorted_rows(table.read()) == [("a", None), ("b", 4), ("c", 3)]


def test_second_writer_cannot_commit_same_version(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_only_scratch_tables_are_removed_and_named_tables_are_not_overwritten(
    spark, tmp_path
):
    with scratch_space(spark) as scratch_dir:
        named_df = save(save(spark.range(3)), str(tmp_path / "named"))
        assert Folder(spark, scratch_dir).names()
    assert Folder(spark, scratch_dir).names() == []
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        save(spark.range(1), str(tmp_path / "named"))
    assert named_df.count() == 3
