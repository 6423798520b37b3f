"""Check that sketches and samples stay within their stated error bounds of the exact results."""

import math
from collections import Counter

import pytest

from orderloom.plans import estimates
from orderloom.plans.baskets import product_copurchase_rank_job
from orderloom.sources.tables import read_orders
from orderloom.statements import with_views
from tests.comparing import assert_same_rows, to_sorted_rows, run_sql


@pytest.fixture(params=["large", "awkward"])
def shop(request, spark, strained, data_root, awkward_dir):
    datasets = {
        "large": (spark, str(data_root / "sf0.1")),
        "awkward": (strained, awkward_dir),
    }
    return datasets[request.param]


def run_reference_query(query: str, data_dir: str) -> list[tuple]:
    return to_sorted_rows(run_sql(with_views(query), data_dir))


def test_distinct_buyers(shop):
    query = """
        SELECT ['category_month', 'category', 'month', 'all']
                   [grouping(product_category, purchase_month) + 1],
               product_category, purchase_month, count(DISTINCT unique_id)
        FROM item_facts WHERE unique_id IS NOT NULL AND purchase_month IS NOT NULL
        GROUP BY CUBE (product_category, purchase_month)"""
    actual = {
        row[:3]: row[3]
        for row in to_sorted_rows(estimates.approx_distinct_buyers_job(*shop))
    }
    expected = {row[:3]: row[3] for row in run_reference_query(query, shop[1])}
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_quantiles(shop):
    query = """
        SELECT purchase_month, measure, list(amount ORDER BY amount)
        FROM (UNPIVOT (SELECT purchase_month, order_revenue::DOUBLE AS order_value, delay
                       FROM order_facts)
              ON order_value, delay INTO NAME measure VALUE amount)
        GROUP BY ALL"""
    values_by_group = {row[:2]: row[2] for row in run_reference_query(query, shop[1])}
    actual = to_sorted_rows(estimates.approx_kpi_quantiles_job(*shop))
    assert Counter(row[:2] for row in actual) == dict.fromkeys(values_by_group, 4)
    for month, measure, percentile, n, estimate in actual:
        sorted_values = values_by_group[month, measure]
        min_rank = max(math.floor(n * (percentile - 0.5) / 100), 1)
        max_rank = math.ceil(n * (percentile + 0.5) / 100)
        assert n == len(sorted_values)
        assert (
            sorted_values[min_rank - 1] - 1e-9
            <= estimate
            <= sorted_values[max_rank - 1] + 1e-9
        )


def test_best_sellers(shop):
    query = "SELECT product_id, count(*) FROM typed_items WHERE product_id IS NOT NULL GROUP BY 1"
    units = Counter(dict(run_reference_query(query, shop[1])))
    actual = dict(to_sorted_rows(estimates.approx_best_sellers_job(*shop)))
    total_units = units.total()
    assert {product for product, n in units.items() if n >= 0.005 * total_units} <= set(
        actual
    )
    for product, estimate in actual.items():
        assert units[product] >= 0.004 * total_units
        assert abs(estimate - units[product]) <= total_units / 1000


def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = """CASE WHEN id % 1000 < 5 THEN 'wanted' WHEN id % 1000 < 9 AND id > 9 THEN 'too rare'
                      WHEN id % 1000 > 666 THEN 'hot' ELSE string(id) END AS product_id"""
    items_df = spark.range(0, 600_000, 1, 12).selectExpr(product_expr)
    actual = dict(to_sorted_rows(estimates.approx_best_sellers(items_df)))
    assert actual == pytest.approx({"wanted": 3_000, "hot": 199_800}, abs=600)


def test_stratified_sample_has_exact_sizes_and_ignores_row_order(shop, tmp_path):
    session, data_dir = shop
    output_path = str(tmp_path / "sample")
    sample = to_sorted_rows(
        estimates.stratified_order_sample_job(session, data_dir, output_path)
    )
    stratum_sizes = dict(
        run_reference_query(
            "SELECT state, count(*) FROM order_facts GROUP BY 1", data_dir
        )
    )
    quotas = {
        state: min(n, max(30, math.ceil(n / 20))) for state, n in stratum_sizes.items()
    }
    assert Counter(row[1] for row in set(sample)) == quotas
    assert all(
        weight == stratum_sizes[state] / quotas[state] for _, state, _, weight in sample
    )

    ((delivered_count,),) = run_reference_query(
        "SELECT count(*) FROM order_facts WHERE status = 'delivered'", data_dir
    )
    estimate = sum(weight for *_, status, weight in sample if status == "delivered")
    assert abs(estimate - delivered_count) / sum(
        stratum_sizes.values()
    ) <= 3 / math.sqrt(len(sample))

    repartitioned_df = read_orders(session, data_dir).repartition(5, "customer.city")
    assert_same_rows(
        estimates.stratified_order_sample(repartitioned_df),
        session.read.parquet(output_path),
    )


def test_copurchase_rank_counts_neighbors_and_is_a_fixed_point(spark, awkward_dir):
    query = """
        WITH held AS (SELECT DISTINCT _id, product_id FROM item_facts WHERE product_id IS NOT NULL)
        SELECT a.product_id, b.product_id AS other, count(*)
        FROM held a JOIN held b ON a._id = b._id AND a.product_id <> b.product_id GROUP BY ALL"""
    edges = run_reference_query(query, awkward_dir)
    ranked = to_sorted_rows(product_copurchase_rank_job(spark, awkward_dir))
    assert {row[0]: row[1] for row in ranked if row[1]} == Counter(
        edge[0] for edge in edges
    )

    scores = {row[0]: row[2] for row in ranked}
    degrees = Counter()
    contributions = Counter()
    for product, _, weight in edges:
        degrees[product] += weight
    for product, neighbor, weight in edges:
        contributions[neighbor] += 0.85 * scores[product] * weight / degrees[product]
    teleport = (1 - contributions.total()) / len(scores)
    next_scores = {product: contributions[product] + teleport for product in scores}
    assert scores == pytest.approx(next_scores, rel=1e-3)
