"""Test that physical plans prune scans, minimize shuffles and avoid Python UDFs."""

import io
import re
from contextlib import redirect_stdout
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import array, col, explode, expr, lit, sequence

from orderloom.jobs import discover_jobs
from orderloom.operators.joins import HOT_KEY_ROWS_SETTING
from orderloom.schemas import DOCUMENT
from orderloom.sources.store import OrderStore, working_copy
from orderloom.sources.workspace import shared_folder
from tests.shops import make_document, frame

JOBS = discover_jobs()
CATEGORY_REVENUE_FIELDS = "product_category price freight_value"


@pytest.fixture(scope="module")
def planner(spark):
    """Return a session that plans for large tables without hot keys and prints plans in full."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    session.conf.set(HOT_KEY_ROWS_SETTING, "1000000000")
    return session


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def get_scanned_fields(plan: str) -> set[str]:
    schemas = " ".join(re.findall(r"ReadSchema: (\S+)", plan))
    return set(re.findall(r"(\w+):(?!struct|array)", schemas))


@pytest.mark.parametrize(
    ("name", "shuffles", "fields"),
    [
        ("revenue_by_category", 1, CATEGORY_REVENUE_FIELDS),
        ("revenue_by_state", 1, "state price freight_value"),
        ("avg_delivery_delay", 1, "delivered_customer_date estimated_delivery_date"),
        ("repeat_customer_rate", 2, "id"),
        ("payment_mix", 2, "payment_type payment_value"),
        ("payment_combinations", 2, "payment_type payment_value"),
        ("revenue_cube", 2, f"purchase_timestamp state {CATEGORY_REVENUE_FIELDS}"),
        (
            "top_products_per_category",
            3,
            f"unique_id product_id {CATEGORY_REVENUE_FIELDS}",
        ),
        ("cohort_retention", 4, "unique_id purchase_timestamp price freight_value"),
        (
            "category_payment_allocation",
            1,
            f"{CATEGORY_REVENUE_FIELDS} payment_type payment_value",
        ),
    ],
)
def test_reports_scan_once_and_prune_columns(
    planner, sample_dir, name, shuffles, fields
):
    plan = get_query_plan(JOBS[name](planner, sample_dir))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == shuffles
    assert get_scanned_fields(plan) == set(fields.split())
    assert "Python" not in plan


@pytest.mark.parametrize(
    ("name", "widths"),
    [
        ("kpi_dashboard", [1, 8]),
        ("state_scorecard", [2, 6]),
        ("customer_lifetime_summary", [2, 7]),
        ("revenue_change_effects", [5]),
    ],
)
def test_scans_prune_columns_when_exploding_arrays(planner, sample_dir, name, widths):
    scans = re.findall("FileScan.*", get_query_plan(JOBS[name](planner, sample_dir)))
    assert sorted(len(get_scanned_fields(scan)) for scan in scans) == widths


def test_documents_shuffle_each_table_once_per_join_key(planner, sample_dir):
    plan = get_query_plan(JOBS["order_documents"](planner, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (5, 7)
    assert "product_description" not in get_scanned_fields(plan)
    assert not re.search("Python|Cartesian|NestedLoop|Broadcast", plan)


def test_rankings_apply_top_n_limit_before_shuffle(planner, sample_dir):
    assert "TakeOrderedAndProject" in get_query_plan(
        JOBS["revenue_by_category"](planner, sample_dir)
    )
    plan = get_query_plan(JOBS["top_products_per_category"](planner, sample_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_lookups_use_predicate_pushdown_and_partition_pruning(planner, sample_dir):
    store = working_copy(planner, sample_dir)
    plan = get_query_plan(store.find(status="s", state="t", city="c", category="k"))
    for predicate in (
        "order.status,s",
        "customer.state,t",
        "customer.city,c",
        "first_category,k",
    ):
        assert f"EqualTo({predicate})" in plan

    plan = get_query_plan(
        store.find(bought_from="2023-11-20", bought_before="2023-12-04")
    )
    assert re.search(r"PartitionFilters: \[.*>= 202311.*<= 202312", plan)


def test_cluster_does_not_fall_back_to_local_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_lookups_skip_most_rows_in_large_month_partition(spark, tmp_path):
    status, state, city, category = (
        f"string(pmod(hash(id, {n}), 4))" for n in range(4)
    )
    template = frame(
        spark, DOCUMENT, [make_document("", items=[(1, "p", "k", 1.0, 1.0)])]
    )
    documents = template.withColumn(
        "id", explode(sequence(lit(1), lit(300_000)))
    ).select(
        col("id").cast("string").alias("_id"),
        col("order").withField("status", expr(status)).alias("order"),
        col("customer")
        .withField("state", expr(state))
        .withField("city", expr(f"{state} || {city}"))
        .alias("customer"),
        array(col("items")[0].withField("product_category", expr(category))).alias(
            "items"
        ),
        "payments",
    )
    store = OrderStore(spark, tmp_path)
    store.replace_all(documents)

    for filters in ({"status": "1"}, {"state": "1"}, {"city": "11"}, {"category": "1"}):
        matched_df = store.find(**filters).select("_id")
        match_count = matched_df.toArrow().num_rows
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert (
            0 < match_count <= scan.metrics().apply("numOutputRows").value() < 150_000
        )
