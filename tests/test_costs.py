"""Use Spark task metrics to check that small batches and lookups do I/O proportional to size."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql.functions import array, col, explode, expr, lit, sequence

from orderloom.plans.baskets import products_bought_together
from orderloom.plans.lookups import find_orders, update_index
from orderloom.schemas import DOCUMENT, TABLES
from orderloom.sources.store import OrderStore
from orderloom.sources.tables import Export, cast_raw_columns
from orderloom.sources.versioned import Batch
from orderloom.sources.workspace import save
from orderloom.streaming.ingest import OrderIngest
from orderloom.streaming.reports import LiveDashboard, RepeatCustomers
from tests.shops import make_document, frame

LARGE = 200_000


@pytest.fixture(scope="module")
def session(spark):
    """Create a session whose broadcast threshold allows small batches but not the large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    return session


@contextmanager
def rows_moved(spark, folder: Path) -> Iterator[Counter]:
    """Collect ``read``, ``shuffled`` and ``wrote`` row counts for the block from an event log."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = Counter()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        context.applicationAttemptId(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "events").read_text().splitlines())
    for task in (event["Task Metrics"] for event in events if "Task Metrics" in event):
        metrics["read"] += task["Input Metrics"]["Records Read"]
        metrics["shuffled"] += task["Shuffle Write Metrics"]["Shuffle Records Written"]
        metrics["wrote"] += task["Output Metrics"]["Records Written"]
        metrics["shuffled_bytes"] += task["Shuffle Write Metrics"][
            "Shuffle Bytes Written"
        ]
        metrics["written_bytes"] += task["Output Metrics"]["Bytes Written"]


def documents(spark, start: int, end: int):
    """Generate one order per customer ID, uniform over 20 states, 40 cities and 30 categories."""
    template_df = frame(
        spark, DOCUMENT, [make_document("", items=[(1, "p", "k", 1.0, 1.0)])]
    )
    numbered_df = template_df.withColumn(
        "n", explode(sequence(lit(start), lit(end - 1)))
    )
    _id, state, city, category = (
        expr(f"string({value})") for value in ("n", "n % 20", "n % 40", "n div 40 % 30")
    )
    customer = col("customer").withField("id", _id).withField("state", state)
    item = col("items")[0].withField("product_category", category)
    columns = {
        "_id": _id,
        "customer": customer.withField("city", city),
        "items": array(item),
    }
    return save(numbered_df.withColumns(columns).drop("n"))


@pytest.fixture(scope="module")
def history(session):
    return documents(session, 0, LARGE)


@pytest.fixture(scope="module")
def store(session, history, tmp_path_factory):
    store = OrderStore(session, tmp_path_factory.mktemp("large"))
    store.replace_all(history)
    return update_index(store)


@pytest.mark.parametrize("condition", ["state", "city", "category"])
def test_lookup_has_low_read_amplification(session, tmp_path, store, condition):
    with rows_moved(session, tmp_path) as metrics:
        match_count = find_orders(store, **{condition: "7"}).count()
    assert 0 < match_count <= metrics["read"] < 3 * match_count


def test_sparse_upsert_writes_only_changed_documents(session, tmp_path, store, history):
    changed_df = save(history.filter(col("_id").endswith("1234")))
    with rows_moved(session, tmp_path) as metrics:
        store.upsert(changed_df)
    assert metrics["wrote"] + metrics["shuffled"] < 10 * changed_df.count()
    assert store.read().count() == LARGE


@pytest.mark.parametrize("stream", [LiveDashboard, RepeatCustomers])
def test_small_batch_avoids_full_scan_of_accounts(session, tmp_path, history, stream):
    job = stream(session)
    batch_df = documents(session, LARGE - 5, LARGE + 5)
    job.apply(job.prepare(history), Batch("stream", 0))
    with rows_moved(session, tmp_path) as metrics:
        job.apply(job.prepare(batch_df), Batch("stream", 1))
    assert metrics["shuffled"] < 1_000 and metrics["read"] < LARGE / 10


def test_small_ingest_avoids_full_scan_of_store_and_export(session, tmp_path, history):
    def make_table(source, start=0):
        schema = TABLES[f"raw_{source}"]
        columns = (col("id").cast(field.dataType).alias(field.name) for field in schema)
        return cast_raw_columns(session.range(start, LARGE + 10).select(*columns))

    job = OrderIngest(session, Export(*map(make_table, Export._fields)))
    job.store.replace_all(history)
    job.apply(make_table("orders").limit(0), Batch("stream", 0))
    with rows_moved(session, tmp_path) as metrics:
        job.apply(make_table("orders", start=LARGE), Batch("stream", 1))
    assert metrics["shuffled"] < 1_000 and metrics["read"] < LARGE / 10
    assert (
        job.read()
        .filter("size(payments) = 1 AND items[0].product_category = _id")
        .count()
        == 10
    )


def test_infrequent_products_in_large_baskets_are_pruned_before_pairing(
    session, tmp_path
):
    def make_overlapping_order(i):
        product_ids = (f"{min(i, j)}+{max(i, j)}" for j in range(100) if j != i)
        return make_document(
            str(i), items=[(1, product_id, "k", 1.0, 1.0) for product_id in product_ids]
        )

    orders_df = frame(
        session, DOCUMENT, [make_overlapping_order(i) for i in range(100)]
    )
    with rows_moved(session, tmp_path) as metrics:
        assert products_bought_together(orders_df).collect() == []
    assert metrics["wrote"] == 100
