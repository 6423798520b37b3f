"""Tests for the shuffle and write volumes of large jobs, using Spark metrics on synthetic data."""

import pytest
from pyspark.sql.functions import array, col, concat, explode, expr, lit, sequence, sha2

from orderloom.models.catalog import fit_categories, predict_categories
from orderloom.operators import joins
from orderloom.operators.pagerank import basket_pagerank
from orderloom.plans import maintenance
from orderloom.plans.imports import import_documents_json_job
from orderloom.plans.load import replace_store
from orderloom.schemas import DOCUMENT, TABLES
from orderloom.sources.store import OrderStore
from orderloom.sources.tables import Export, cast_raw_columns
from orderloom.sources.workspace import save
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.shops import make_document, frame
from tests.test_costs import rows_moved

NUM_ORDERS = 12_000
TENTH_OF_ORDERS = NUM_ORDERS // 10
# Approximate size of one full shuffle or write: each order has a synthetic 1,024-character status.
TOTAL_BYTES = NUM_ORDERS * 1_024


def make_long_status(id_col):
    return concat(*(sha2(concat(id_col, lit(f"/{salt}")), 512) for salt in range(8)))


def documents(spark, start: int, end: int):
    """Build single-item order documents, distributed evenly across product IDs 0 to 9."""
    template_df = frame(
        spark, DOCUMENT, [make_document("", items=[(1, "p", "k", 1.0, 1.0)])]
    )
    numbered_df = template_df.withColumn(
        "n", explode(sequence(lit(start), lit(end - 1)))
    )
    _id = expr("string(n)")
    order = col("order").withField("status", make_long_status(_id))
    item = col("items")[0].withField("product_id", expr("string(n % 10)"))
    columns = {"_id": _id, "order": order, "items": array(item)}
    return save(numbered_df.withColumns(columns).drop("n"))


def force_evaluation(df) -> None:
    df.write.format("noop").mode("append").save()


@pytest.fixture
def store(strained, tmp_path):
    store = OrderStore(strained, tmp_path / "store")
    store.replace_all(documents(strained, 0, NUM_ORDERS))
    return store


def test_partial_update_and_read_do_not_shuffle_unchanged_orders(
    strained, store, tmp_path
):
    product_rows = [("6", "k", None, None), ("7", "toys", None, None)]
    products_df = frame(strained, TABLES["raw_products"], product_rows)
    with rows_moved(strained, tmp_path) as metrics:
        maintenance.recategorize_stored_items(store, products_df)
        force_evaluation(store.read())
    assert metrics["shuffled_bytes"] < 0.7 * TOTAL_BYTES
    category_counts_df = store.read().groupBy(col("items")[0].product_category).count()
    assert to_sorted_rows(category_counts_df) == [
        ("k", NUM_ORDERS - TENTH_OF_ORDERS),
        ("toys", TENTH_OF_ORDERS),
    ]


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_sparse_join_is_exact_when_prefilter_exceeds_capacity(
    strained, monkeypatch, how
):
    monkeypatch.setattr(joins, "_MAX_SIEVE_ROWS", 2)
    facts_df = strained.range(1_000).selectExpr(
        "id AS fact", "nullif(id % 500, 0) AS key"
    )
    lookup_df = strained.range(100).selectExpr(
        "id AS found", "nullif(id % 60, 0) AS key"
    )
    expected_df = facts_df.join(lookup_df, "key", how)
    assert_same_rows(joins.sparse_join(facts_df, lookup_df, "key", how), expected_df)


def test_pagerank_does_not_broadcast_scores(spark, tmp_path):
    star_graph_df = save(
        spark.range(1, 5).selectExpr(
            "id AS basket", "array('0', string(id)) AS members"
        )
    )
    with rows_moved(spark, tmp_path):
        scores = dict(to_sorted_rows(basket_pagerank(star_graph_df)))
    assert (tmp_path / "events").read_text().count("BroadcastExchange") == 0
    assert scores["0"] == pytest.approx(0.88 / 1.85, rel=1e-3)


def export(spark, start: int, end: int) -> Export:
    """Build an export with one customer, item, product and payment per order."""

    def make_table(name):
        schema = TABLES[f"raw_{name}"]
        columns = (col("id").cast(field.dataType).alias(field.name) for field in schema)
        return cast_raw_columns(spark.range(start, end).select(*columns))

    tables = Export(*map(make_table, Export._fields))
    return tables._replace(
        orders=tables.orders.withColumn("order_status", make_long_status("order_id"))
    )


def test_upsert_compares_only_overlapping_orders(strained, store, tmp_path):
    batch = export(
        strained, NUM_ORDERS - TENTH_OF_ORDERS, 2 * NUM_ORDERS - TENTH_OF_ORDERS
    )
    with rows_moved(strained, tmp_path) as metrics:
        action_counts = to_sorted_rows(
            maintenance.upsert_export(store, batch).groupBy("action").count()
        )
    assert metrics["shuffled_bytes"] < 5 * TOTAL_BYTES
    assert action_counts == [
        ("inserted", NUM_ORDERS - TENTH_OF_ORDERS),
        ("kept", NUM_ORDERS - TENTH_OF_ORDERS),
        ("replaced", TENTH_OF_ORDERS),
    ]


def test_load_nests_grouped_orders_without_extra_shuffle(strained, tmp_path):
    store = OrderStore(strained, tmp_path / "store")
    with rows_moved(strained, tmp_path) as metrics:
        replace_store(store, export(strained, 0, NUM_ORDERS))
    assert metrics["shuffled_bytes"] + metrics["written_bytes"] < 5 * TOTAL_BYTES
    assert (
        store.read().filter("size(items) = 1 AND size(payments) = 1").count()
        == NUM_ORDERS
    )


def test_import_does_not_shuffle_existing_documents_or_accepted_raw_json(
    strained, store, tmp_path
):
    incoming_df = documents(
        strained, NUM_ORDERS - TENTH_OF_ORDERS, 2 * NUM_ORDERS - TENTH_OF_ORDERS
    )
    json_lines_df = incoming_df.selectExpr(
        "bigint(_id) AS line_id", "to_json(struct(*)) AS json_text"
    )
    save(json_lines_df, f"{tmp_path}/incoming_documents.parquet")
    with rows_moved(strained, tmp_path) as metrics:
        result_df = import_documents_json_job(
            strained, str(tmp_path), output=store.root
        )
        force_evaluation(result_df)
    assert metrics["shuffled_bytes"] < 2.5 * TOTAL_BYTES
    outcome_counts = dict(to_sorted_rows(result_df.groupBy("outcome").count()))
    assert outcome_counts == {
        "already_stored": TENTH_OF_ORDERS,
        "inserted": NUM_ORDERS - TENTH_OF_ORDERS,
        "kept": NUM_ORDERS,
    }


@pytest.fixture(scope="module")
def listings(spark):
    """Build 600 listings in 30 categories, with words used by all, a few or just one category."""
    words_expr = (
        "array('all', 'all', 'few' || id % 50, 'some' || id % 7, 'one' || id % 270)"
    )
    columns = [
        "string(id) AS product_id",
        "string(id % 30) AS known_category",
        "id AS listing",
    ]
    return save(spark.range(600).selectExpr(*columns, f"{words_expr} AS words"))


def test_scoring_does_not_shuffle_listing_category_cross_product(
    spark, listings, tmp_path
):
    model = fit_categories(listings)
    with rows_moved(spark, tmp_path) as metrics:
        predictions = to_sorted_rows(predict_categories(model, listings))
    assert metrics["shuffled"] < 2 * len(predictions)
    assert [row[2] for row in predictions] == [row[1] for row in predictions]


def test_predictions_are_independent_of_broadcast_threshold(listings):
    model = fit_categories(listings.filter("listing < 100"))
    expected_rows = to_sorted_rows(predict_categories(model, listings))
    for threshold in (0, 130):
        assert (
            to_sorted_rows(
                predict_categories(model, listings, max_broadcast_uses=threshold)
            )
            == expected_rows
        )
