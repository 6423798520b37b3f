"""Test models for quality on held-out data, data leakage and robustness to dirty rows."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from orderloom.jobs import discover_jobs
from orderloom.models.catalog import (
    CategoryModel,
    predict_categories,
    build_product_listings,
)
from orderloom.schemas import RAW_PRODUCTS
from orderloom.statements import with_views
from tests.comparing import to_sorted_rows, run_sql
from tests.running import start_checks
from tests.shops import make_document, frame, write_tables

JOBS = discover_jobs()


def exclude_orders_since(cutoff_date: str) -> tuple[str, str]:
    return (
        "stored_orders",
        f"""FROM stored_orders WHERE "order".purchase_timestamp < '{cutoff_date}'""",
    )


MASKED_OUTCOMES = (
    "stored_orders",
    """SELECT * REPLACE (if("order".purchase_timestamp >= '2023-07-01',
           struct_update("order", status := 'hidden', approved_at := NULL::TIMESTAMP,
                         delivered_customer_date := TIMESTAMP '2023-06-01'), "order") AS "order")
       FROM stored_orders""",
)
MASKED_CATEGORIES = (
    "raw_products",
    """SELECT * REPLACE (if(product_id[-1] IN ('0', '1', '2'), 'hidden', product_category_name)
                         AS product_category_name)
       FROM raw_products""",
)
# Per model: key columns, prediction column, and (input table, query that masks held-out data).
MODELS = {
    "late_delivery_risk": (["_id"], "risk", MASKED_OUTCOMES),
    "delivery_time_estimate": (["_id"], "predicted_days", MASKED_OUTCOMES),
    "repeat_purchase_propensity": (
        ["unique_id"],
        "propensity",
        exclude_orders_since("2023-10-01"),
    ),
    "product_recommendations": (
        ["unique_id", "product_id"],
        "score",
        exclude_orders_since("2023-10-01"),
    ),
    "category_revenue_forecast": (
        ["product_category", "day"],
        "forecast_revenue",
        exclude_orders_since("2023-10-02"),
    ),
    "unknown_category_fill": (["product_id"], "predicted_category", MASKED_CATEGORIES),
}


def run_reference_query(query: str, data_dir) -> list[tuple]:
    return to_sorted_rows(run_sql(with_views(query), data_dir))


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positive = labels.astype(bool)
    return (scores.rank()[positive].mean() - (positive.sum() + 1) / 2) / (
        ~positive
    ).sum()


def get_products_by_person(comparison_op: str, data_dir) -> dict[str, set]:
    query = f"""SELECT unique_id, list(product_id) FROM item_facts
                WHERE unique_id IS NOT NULL AND product_id IS NOT NULL
                  AND purchase_timestamp {comparison_op} '2023-10-01' GROUP BY 1"""
    return {
        person: set(products)
        for person, products in run_reference_query(query, data_dir)
    }


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def on_large(request, spark, large_dir):
    yield from start_checks(
        request, lambda name: JOBS[name](spark, large_dir).toPandas()
    )


@pytest.mark.parametrize("name", ["late_delivery_risk"])
def test_late_delivery_risk_meets_auc_threshold(on_large, name):
    labeled = on_large[name].result().dropna(subset="was_late")
    assert area_under_roc(labeled.was_late, labeled.risk) >= 0.70


@pytest.mark.parametrize("name", ["delivery_time_estimate"])
def test_delivery_time_estimate_beats_median_baseline(on_large, large_dir, name):
    ((median,),) = run_reference_query(
        """SELECT median(epoch(delivered_customer_date - purchase_timestamp)) / 86400
           FROM order_facts
           WHERE purchase_timestamp < '2023-07-01' AND delivered_customer_date < '2023-07-01'""",
        large_dir,
    )
    labeled = on_large[name].result().dropna(subset="actual_days")
    mae = (labeled.predicted_days - labeled.actual_days).abs().mean()
    assert mae <= 0.92 * (median - labeled.actual_days).abs().mean()


@pytest.mark.parametrize("name", ["repeat_purchase_propensity"])
def test_repeat_purchase_propensity_meets_auc_threshold(on_large, name):
    predictions = on_large[name].result()
    assert area_under_roc(predictions.bought_again, predictions.propensity) >= 0.78


@pytest.mark.parametrize("name", ["customer_segments"])
def test_segments_have_low_within_cluster_variance(on_large, name):
    rfm = on_large[name].result()
    features = np.log([1 + rfm.recency_days, rfm.frequency, 1 + rfm.monetary.clip(0)]).T
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(rfm.segment) == set(range(5))
    centroids = np.array(
        [features[rfm.segment == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == rfm.segment).mean() >= 0.9
    assert ((features - centroids[rfm.segment]) ** 2).sum() <= 0.42 * (
        features**2
    ).sum()


@pytest.mark.parametrize("name", ["product_recommendations"])
def test_recommendations_beat_popularity_baseline(on_large, large_dir, name):
    history, holdout = (get_products_by_person(op, large_dir) for op in ("<", ">="))
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recommended = on_large[name].result().groupby("unique_id").product_id.agg(set)

    hits = baseline_hits = 0
    for person in holdout.keys() & history:
        candidates = [
            product for product in best_sellers if product not in history[person]
        ]
        hits += bool(recommended[person] & holdout[person] - history[person])
        baseline_hits += bool(holdout[person].intersection(candidates[:5]))
    assert hits >= 1.1 * baseline_hits


@pytest.mark.parametrize("name", ["unknown_category_fill"])
def test_category_model_meets_holdout_accuracy_threshold(on_large, name):
    holdout = on_large[name].result().dropna(subset="known_category")
    assert (holdout.predicted_category == holdout.known_category).mean() >= 0.55


@pytest.mark.parametrize("name", ["category_revenue_forecast"])
def test_forecast_beats_seasonal_naive_baseline(on_large, large_dir, name):
    query = """SELECT product_category, isodow(purchase_timestamp), sum(revenue)::DOUBLE
               FROM item_facts WHERE purchase_timestamp::DATE BETWEEN '2023-09-25' AND '2023-10-01'
               GROUP BY ALL"""
    last_week = {row[:2]: row[2] for row in run_reference_query(query, large_dir)}
    forecast = on_large[name].result()
    weekdays = (day.isoweekday() for day in forecast.day)
    baseline = [
        last_week.get(key, 0) for key in zip(forecast.product_category, weekdays)
    ]
    error = (forecast.forecast_revenue - forecast.actual_revenue).abs().sum()
    assert error <= 0.85 * (baseline - forecast.actual_revenue).abs().sum()


@pytest.fixture(scope="module")
def with_and_without_future(request, strained, awkward_dir, tmp_path_factory):
    masked_root = tmp_path_factory.mktemp("blinded")

    def collect_predictions(name):
        key_columns, prediction_column, (table, masking_query) = MODELS[name]
        (masked_root / name).mkdir()
        pq.write_table(
            run_sql(masking_query, awkward_dir), masked_root / name / f"{table}.parquet"
        )
        results = (
            JOBS[name](strained, str(folder))
            for folder in (awkward_dir, masked_root / name)
        )
        return [
            {
                row[:-1]: row[-1]
                for row in to_sorted_rows(df.select(*key_columns, prediction_column))
            }
            for df in results
        ]

    yield from start_checks(request, collect_predictions)


@pytest.mark.parametrize("name", sorted(MODELS))
def test_predictions_on_dirty_rows_are_valid_and_free_of_leakage(
    with_and_without_future, name
):
    unmasked, masked = with_and_without_future[name].result()
    assert unmasked and unmasked == pytest.approx(masked)
    assert all(
        isinstance(value, str) or 0 <= value < math.inf for value in unmasked.values()
    )


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_dir):
    yield from start_checks(
        request, lambda name: to_sorted_rows(JOBS[name](spark, awkward_dir))
    )


GROUND_TRUTH_QUERIES = {
    "late_delivery_risk": """
        SELECT _id, delay > 0 FROM order_facts
        WHERE purchase_timestamp >= '2023-07-01' AND estimated_delivery_date IS NOT NULL""",
    "delivery_time_estimate": """
        SELECT _id, epoch(delivered_customer_date - purchase_timestamp) / 86400 FROM order_facts
        WHERE purchase_timestamp >= '2023-07-01'""",
    "repeat_purchase_propensity": """
        SELECT unique_id, count(*) FILTER (purchase_timestamp < '2023-10-01') AS past,
               count(*) > past
        FROM person_orders WHERE purchase_timestamp < '2024-01-01' GROUP BY 1 HAVING past > 0""",
    "customer_segments": """
        SELECT unique_id,
               max(max(purchase_timestamp::DATE)) OVER () - max(purchase_timestamp::DATE),
               count(*), sum(order_revenue)::DOUBLE
        FROM person_orders GROUP BY 1""",
    "unknown_category_fill": """
        FROM current_categories WHERE product_id IS NOT NULL
         AND (current_category IS NULL OR product_id[-1] IN ('0', '1', '2'))""",
    "category_revenue_forecast": """
        SELECT product_category, d::DATE, sum(if(purchase_timestamp::DATE = d, revenue, 0))::DOUBLE
        FROM item_facts, range(DATE '2023-10-02', DATE '2023-10-30', INTERVAL 1 DAY) days(d)
        GROUP BY 1, 2 HAVING min(purchase_timestamp) < '2023-10-02'""",
}


@pytest.mark.parametrize("name", sorted(GROUND_TRUTH_QUERIES))
def test_non_prediction_columns_match_ground_truth(on_awkward, awkward_dir, name):
    actual = {row[:-2]: row[-2] for row in on_awkward[name].result()}
    assert len(actual) == len(on_awkward[name].result())
    assert actual == pytest.approx(
        {
            row[:-1]: row[-1]
            for row in run_reference_query(GROUND_TRUTH_QUERIES[name], awkward_dir)
        }
    )


@pytest.mark.parametrize("name", ["product_recommendations"])
def test_top_five_recommendations_match_brute_force_scoring(
    on_awkward, awkward_dir, name
):
    history = get_products_by_person("<", awkward_dir)
    query = """SELECT product_id, min(nullif(product_category, 'unknown')) FROM item_facts
               WHERE unique_id IS NOT NULL AND purchase_timestamp < '2023-10-01' GROUP BY 1"""
    categories = dict(run_reference_query(query, awkward_dir))
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    category_counts = Counter(
        categories[product] for product in buyer_counts.elements()
    )

    actual = defaultdict(list)
    for person, rank, product, score in on_awkward[name].result():
        actual[person].append((rank, product, score))
    assert actual.keys() == history.keys()
    for person, products in history.items():
        affinity = Counter(categories[product] for product in products)
        scores = {
            product: n
            * affinity[categories[product]]
            / category_counts[categories[product]]
            + n * 5 / buyer_counts.total()
            for product, n in buyer_counts.items()
            if product not in products
        }
        ranks, recommended, actual_scores = zip(*actual[person])
        assert ranks == (1, 2, 3, 4, 5)[: len(scores)] and len(set(recommended)) == len(
            recommended
        )
        assert actual_scores == pytest.approx(
            [scores[product] for product in recommended]
        )
        assert actual_scores == pytest.approx(sorted(scores.values(), reverse=True)[:5])


def test_assigns_single_segment_when_all_customers_are_identical(spark, tmp_path):
    write_tables(
        tmp_path, {"stored_orders": [make_document(name, person=name) for name in "ab"]}
    )
    assert [
        row[-1]
        for row in to_sorted_rows(JOBS["customer_segments"](spark, str(tmp_path)))
    ] == [0, 0]


def test_saved_category_model_does_not_truncate_long_descriptions(spark, tmp_path):
    labeled = [("p7", "toys", "soft bear", None), ("p8", "tools", "steel drill", None)]
    write_tables(tmp_path, {"raw_products": labeled})
    JOBS["unknown_category_fill"](spark, str(tmp_path), output=str(tmp_path / "model"))

    unlabeled = [
        (word, None, "filler " * 20_000 + word, None) for word in ("bear", "drill")
    ]
    listings = build_product_listings(frame(spark, RAW_PRODUCTS, unlabeled))
    predictions = predict_categories(
        CategoryModel.load(spark, str(tmp_path / "model")), listings
    )
    assert to_sorted_rows(predictions) == [
        ("bear", None, "toys"),
        ("drill", None, "tools"),
    ]


def test_category_model_keeps_rare_words_in_large_vocabulary(spark, tmp_path):
    filler = " ".join(f"w{i}" for i in range(100_000))
    labeled = [
        ("p7", "toys", f"{filler} bear", None),
        ("p8", "tools", f"{filler} drill", None),
    ]
    unlabeled = [("bear", None, "bear", None), ("drill", None, "drill", None)]
    data_dir = write_tables(tmp_path, {"raw_products": labeled + unlabeled})
    predictions = JOBS["unknown_category_fill"](spark, data_dir)
    assert to_sorted_rows(predictions) == [
        ("bear", None, "toys"),
        ("drill", None, "tools"),
    ]
