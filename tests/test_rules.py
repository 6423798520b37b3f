"""Boundary tests for business rules, using small synthetic orders and hand-calculated results."""

from datetime import date, datetime, timedelta

import pytest

from orderloom.plans import audits, customers, delivery, kpis, revenue
from orderloom.plans.documents import build_order_headers
from orderloom.schemas import DOCUMENT, RAW_CUSTOMERS, RAW_ORDER_ITEMS, RAW_ORDERS
from orderloom.sources.tables import cast_raw_columns
from orderloom.streaming.changes import stream_status_windows_job
from tests.comparing import to_sorted_rows
from tests.shops import make_document, frame, write_tables

START = datetime(2023, 1, 1)


def day(offset: float | None) -> datetime | None:
    return None if offset is None else START + timedelta(days=offset)


def make_order_items(*prices, product="p", category="toys") -> list[tuple]:
    return [(1, product, category, price, 0.0) for price in prices]


def make_delivery_document(
    _id,
    purchase_day,
    delivery_day=None,
    estimated_day=None,
    status="delivered",
    person="u",
) -> tuple:
    order = (status, day(purchase_day), None, day(delivery_day), day(estimated_day))
    return (_id, order, *make_document(_id, person=person)[2:])


def test_revenue_by_state_breaks_ties_by_name_with_nulls_last(spark):
    state_prices = {"b": 5.0, None: 5.0, "a": 5.0, "c": 5.01}
    orders = [
        make_document(str(state), state=state, items=make_order_items(price))
        for state, price in state_prices.items()
    ]
    ranking = kpis.revenue_by_state(frame(spark, DOCUMENT, orders)).collect()
    assert [row.state for row in ranking] == ["c", "a", "b", None]


def test_customer_join_fans_out_on_duplicate_keys_and_keeps_unmatched_orders(spark):
    order_keys = [("o1", "twice"), ("o2", "unlisted"), ("o3", "NA")]
    orders_df = frame(spark, RAW_ORDERS, [(*row, *[None] * 5) for row in order_keys])
    raw_customers = [
        ("twice", "u1", "01", "a b", "sp"),
        ("twice", "u2", None, None, None),
    ]
    raw_customers = frame(
        spark, RAW_CUSTOMERS, [*raw_customers, ("NA", "u3", "3", "c", "rj")]
    )
    assert to_sorted_rows(
        build_order_headers(
            cast_raw_columns(orders_df), cast_raw_columns(raw_customers)
        ).select("_id", "customer")
    ) == [
        ("o1", ("twice", "u1", 1, "A B", "SP")),
        ("o1", ("twice", "u2", None, None, None)),
        ("o2", ("unlisted", None, None, None, None)),
        ("o3", (None, None, None, None, None)),
    ]


def test_revenue_by_status_groups_nulls_separately_and_counts_payments_once(spark):
    orders = [
        make_document(
            "a",
            items=make_order_items(10.0, 20.0, None),
            payments=[(1, "boleto", 1, 25.0)],
        ),
        make_document("b"),
        make_document("c", status=None, items=make_order_items(10.0)),
    ]
    assert to_sorted_rows(
        revenue.revenue_by_status(frame(spark, DOCUMENT, orders))
    ) == [
        ("delivered", 2, 30, 75, 25),
        (None, 1, 10, 25, 0),
    ]


def test_revenue_effects_sum_to_total_change_and_do_not_match_null_products(spark):
    january_items = (
        make_order_items(10.0, 10.0)
        + make_order_items(7.0, product="old")
        + make_order_items(100.0, product=None)
    )
    february_items = (
        make_order_items(12.0, 12.0, 12.0, None)
        + make_order_items(3.0, product="new")
        + make_order_items(400.0, product=None)
    )
    orders = [
        make_document("a", day(0), items=january_items),
        make_document("b", day(31), items=february_items),
    ]
    assert to_sorted_rows(
        revenue.revenue_change_effects(frame(spark, DOCUMENT, orders))
    ) == [(date(2023, 2, 1), "toys", 312, 10, 6, 403, -107)]


def test_delivery_curve_censors_pending_orders_at_end_of_observation(spark):
    included = [
        make_delivery_document("a", 0, 2),
        make_delivery_document("b", 0, 5),
        make_delivery_document("c", 0, status="shipped"),
    ]
    censored_early = [
        make_delivery_document("d", 7, 30),
        make_delivery_document("today", 10, status="created"),
    ]
    excluded = [
        make_delivery_document("e", 0),
        make_delivery_document("f", 0, status="canceled"),
        make_delivery_document("g", 3, 1),
    ]
    curve_df = delivery.delivery_curve(
        frame(spark, DOCUMENT, included + censored_early + excluded)
    )
    assert to_sorted_rows(curve_df) == [("VQ", 2, 4, 1, 25), ("VQ", 5, 2, 1, 62.5)]


def test_repeat_rate_resolves_identities_transitively_across_export_and_store(spark):
    links = [("a", "x"), ("c", "y"), ("d", None), ("e", None), (None, "x")]
    orders = [
        (*make_document(str(link))[:2], (*link, None, None, None), [], [])
        for link in links
    ]
    customers_df = frame(
        spark, RAW_CUSTOMERS, [("b", person, None, None, None) for person in "xy"]
    )
    rate_df = customers.repeat_rate_by_identity(
        frame(spark, DOCUMENT, orders), customers_df
    )
    assert rate_df.first() == pytest.approx((3, 1, 100 / 3, 1))


def test_first_delivery_is_late_after_estimate_and_very_late_after_seven_days(spark):
    delays = [0, 1e-5, 7, 7 + 1e-5]
    orders = [
        make_delivery_document(str(delay), -9, delay, 0, person=str(delay))
        for delay in delays
    ]
    report_df = customers.late_delivery_repeat_rate(frame(spark, DOCUMENT, orders))
    assert [row[:2] for row in to_sorted_rows(report_df)] == [
        ("late", 2),
        ("on_time", 1),
        ("very_late", 1),
    ]


def test_price_at_exactly_five_times_or_one_fifth_of_median_is_not_an_outlier(spark):
    prices = [1.99, 2.0, 10.0, 10.0, 10.0, 50.0, 50.01]
    items_df = frame(
        spark, RAW_ORDER_ITEMS, [("o", 1, "p", price, 0.0) for price in prices]
    )
    outliers_df = audits.item_price_outliers(items_df).select("direction", "price")
    assert to_sorted_rows(outliers_df) == [("high", 50.01), ("low", 1.99)]


def test_update_sent_after_exactly_24_hours_is_on_time(spark, tmp_path):
    sent_times = [day(1), day(1) + timedelta(microseconds=1)]
    updates = [
        (update_id, START, sent_at, "o", "c", "created", *[None] * 4)
        for update_id, sent_at in enumerate(sent_times)
    ]
    data_dir = write_tables(tmp_path, {"order_updates": updates * 2})
    assert to_sorted_rows(stream_status_windows_job(spark, data_dir)) == [
        (START.date(), "created", 1, 1)
    ]
