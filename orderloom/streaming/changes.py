"""Streaming jobs for the order change feed, whose rows may be late, out of order or duplicated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, struct, to_date, when

from orderloom.functions.times import HOUR, days_between, seconds_between
from orderloom.operators.totals import add_to_totals
from orderloom.plans.delivery import ABANDONED_STATUSES
from orderloom.plans.maintenance import get_latest_changes
from orderloom.schemas import AMOUNT, DAY, INT, LONG, ORDER_TIMES, TEXT, TIME, record
from orderloom.sources.store import month_number
from orderloom.sources.tables import stream_typed
from orderloom.sources.versioned import Batch
from orderloom.sources.workspace import save
from orderloom.streaming.base import StreamJob

CLOSING_STATUSES = ("delivered", *ABANDONED_STATUSES)
LATE_AFTER_SECONDS = 24 * HOUR


class OrderState(StreamJob):
    """Maintains the latest change per order. Stale or duplicate changes never overwrite it."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root)
        schema = record(
            order_id=TEXT,
            update_id=LONG,
            changed_at=TIME,
            customer_id=TEXT,
            status=TEXT,
            **dict.fromkeys(ORDER_TIMES, TIME),
        )
        self._orders = self.keyed_table("orders", schema)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        return get_latest_changes(*streams)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        self._orders.upsert(batch_df, batch)

    def read(self) -> DataFrame:
        return self._orders.read()


class StatusWindows(StreamJob):
    """Counts distinct changes by day and status, counting those sent over a day late separately.

    Duplicates can arrive arbitrarily late, so a watermark cannot safely evict deduplication state.
    Seen ids are instead stored in a table partitioned by month; a batch scans only its own months.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root)
        self._seen = self.table(
            "seen", record(update_id=LONG, month=INT), partition="month"
        )
        self._counts = self.table(
            "counts",
            record(day=DAY, status=TEXT, timely_changes=LONG, late_changes=LONG),
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        (updates,) = streams
        changed_at = col("changed_at")
        is_late = seconds_between(changed_at, col("sent_at")) > LATE_AFTER_SECONDS
        return updates.select(
            "update_id",
            month_number(changed_at).alias("month"),
            to_date(changed_at).alias("day"),
            col("order_status").alias("status"),
            (~is_late).cast("long").alias("timely_changes"),
            is_late.cast("long").alias("late_changes"),
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        months = batch_df.agg(collect_set("month")).first()[0]
        seen_ids = self._seen.read().filter(col("month").isin(months))
        new_changes = save(batch_df.distinct().join(seen_ids, "update_id", "left_anti"))
        # Commit the counts first: once the ids are marked as seen, a retry would filter them out.
        add_to_totals(self._counts, new_changes, ["day", "status"], batch)
        self._seen.append(_rebalance_by_month(new_changes), batch)
        self._seen.compact(_rebalance_by_month)

    def read(self) -> DataFrame:
        return self._counts.read()


def _rebalance_by_month(ids: DataFrame) -> DataFrame:
    return ids.hint("rebalance", "month")


class OverdueOrders(StreamJob):
    """Alerts on orders that were still open after their original estimated delivery date.

    The current time is the maximum event time seen. A closed order's delay is written only when
    the order changes. Delays of open orders grow over time, so they are kept in a small separate
    table that each batch overwrites. A late change may move an order between the two tables or
    clear its alert.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root)
        fields = {
            "order_id": TEXT,
            "promised_at": TIME,
            "closed_at": TIME,
            "overdue_days": AMOUNT,
        }
        self._closed = self.keyed_table("closed", record(**fields))
        self._open = self.table("open", record(**fields))
        self._clock = self.table("clock", record(changed_at=TIME))

    def prepare(self, *streams: DataFrame) -> DataFrame:
        (updates,) = streams
        estimate = col("order_estimated_delivery_date")
        change = struct("changed_at", "update_id", estimate.alias("at"))
        change_with_estimate = when(estimate.isNotNull(), change)
        closed_at = when(col("order_status").isin(*CLOSING_STATUSES), col("changed_at"))
        return updates.groupBy("order_id").agg(
            F.min(change_with_estimate)["at"].alias("promised_at"),
            F.min(closed_at).alias("closed_at"),
            F.max("changed_at").alias("changed_at"),
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        updates = save(batch_df)
        event_times = updates.select("changed_at").unionByName(self._clock.read())
        self._clock.replace(
            event_times.agg(F.max("changed_at").alias("changed_at")), batch
        )
        max_event_time = self._clock.read().agg(F.max("changed_at")).scalar()

        with_estimate = updates.dropna(subset=["order_id", "promised_at"]).drop(
            "changed_at"
        )
        closed_at = col("closed_at")
        closed_orders = with_estimate.filter(closed_at.isNotNull())
        self._closed.upsert(_with_overdue_days(closed_orders, closed_at), batch)

        unchanged = (
            self._open.read()
            .drop("overdue_days")
            .join(updates, "order_id", "left_anti")
        )
        open_orders = with_estimate.filter(closed_at.isNull()).unionByName(unchanged)
        self._open.replace(_with_overdue_days(open_orders, max_event_time), batch)

    def read(self) -> DataFrame:
        return (
            self._closed.read()
            .unionByName(self._open.read())
            .filter(col("overdue_days") > 0)
        )


def _with_overdue_days(orders: DataFrame, end: Column) -> DataFrame:
    return orders.withColumn("overdue_days", days_between(col("promised_at"), end))


def stream_order_state_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the current status and timestamps of every order in the change feed."""
    return OrderState(spark, output).catch_up(
        stream_typed(spark, data_dir, "order_updates")
    )


def stream_status_windows_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the daily volume of changes and how many are published late."""
    return StatusWindows(spark, output).catch_up(
        stream_typed(spark, data_dir, "order_updates")
    )


def stream_overdue_orders_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Raise and clear alerts for orders that miss their original estimated delivery date."""
    return OverdueOrders(spark, output).catch_up(
        stream_typed(spark, data_dir, "order_updates")
    )
