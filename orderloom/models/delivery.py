"""Models that predict delivery time and late-delivery risk at checkout.

Both use only features known when the order is placed, never its status or later timestamps.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    expm1,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    lower,
    month,
    to_date,
    trim,
    try_divide,
    upper,
)

from orderloom.functions.documents import sum_cents
from orderloom.functions.money import cents_to_amount
from orderloom.functions.times import days_between, time_literal
from orderloom.models.fitting import fit_and_save, positive_probability
from orderloom.sources.tables import read_orders

CUTOFF = "2023-07-01"

_CATEGORICAL_FEATURES = ["state", "payment_type", "month_of_year"]
_NUMERIC_FEATURES = ["has_promise", "log_promised_days", "log_items", "log_freight"]
_MAX_LOG_DAYS = 10


def build_checkout_features(orders: DataFrame) -> DataFrame:
    """Return each order's features along with the targets ``actual_days`` and ``was_late``."""

    def clipped_log1p(value: Column) -> Column:
        return log1p(greatest(value, lit(0)))

    purchased_at = col("order.purchase_timestamp")
    estimated_date = col("order.estimated_delivery_date")
    delivered_at = col("order.delivered_customer_date")
    item_count = array_size("items.freight_value")
    return orders.select(
        "_id",
        upper(trim("customer.state")).alias("state"),
        lower(get("payments.payment_type", 0)).alias("payment_type"),
        month(to_date(purchased_at)).cast("string").alias("month_of_year"),
        estimated_date.isNotNull().cast("double").alias("has_promise"),
        clipped_log1p(days_between(purchased_at, estimated_date)).alias(
            "log_promised_days"
        ),
        clipped_log1p(item_count).alias("log_items"),
        clipped_log1p(
            try_divide(cents_to_amount(sum_cents("items.freight_value")), item_count)
        ).alias("log_freight"),
        days_between(purchased_at, delivered_at).alias("actual_days"),
        (delivered_at > estimated_date).alias("was_late"),
    )


def filter_delivered_before(orders: DataFrame, cutoff: str) -> DataFrame:
    """Return orders purchased and delivered before ``cutoff``, whose outcome was known by then."""
    cutoff_ts = time_literal(cutoff)
    return orders.filter(
        (col("order.purchase_timestamp") < cutoff_ts)
        & (col("order.delivered_customer_date") < cutoff_ts)
    )


def filter_purchased_since(orders: DataFrame, cutoff: str) -> DataFrame:
    """Return orders purchased at or after ``cutoff``."""
    return orders.filter(col("order.purchase_timestamp") >= time_literal(cutoff))


def _build_feature_stages() -> list:
    # Feature hashing keeps the model size fixed, however many state spellings the data contains.
    return [
        FeatureHasher(
            inputCols=_CATEGORICAL_FEATURES, outputCol="hashed_labels", numFeatures=512
        ),
        VectorAssembler(
            inputCols=["hashed_labels", *_NUMERIC_FEATURES], outputCol="features"
        ),
    ]


def fit_late_risk(
    delivered_orders: DataFrame, path: str | None = None
) -> PipelineModel:
    """Fit a logistic regression for late delivery on delivered orders with an estimated date."""
    training = build_checkout_features(delivered_orders).filter(isnotnull("was_late"))
    classifier = LogisticRegression(
        family="binomial", regParam=0.002, maxIter=30, tol=1e-4
    )
    labeled = training.withColumn("label", col("was_late").cast("double"))
    return fit_and_save(
        [*_build_feature_stages(), classifier], labeled, path, default=0.5
    )


def score_late_risk(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """Return the late-delivery ``risk`` and any known outcome for orders with an estimated date."""
    with_estimate = orders.filter(isnotnull("order.estimated_delivery_date"))
    scored = model.transform(build_checkout_features(with_estimate))
    return scored.select("_id", "was_late", positive_probability(scored).alias("risk"))


def fit_delivery_time(
    delivered_orders: DataFrame, path: str | None = None
) -> PipelineModel:
    """Fit a ridge regression on log delivery time, solved in one pass.

    The log transform limits the influence of slow outliers and keeps predictions near the median.
    Deliveries dated before their purchase are data errors and are excluded from training.
    """
    training = build_checkout_features(delivered_orders).filter(col("actual_days") >= 0)
    regression = LinearRegression(solver="normal", regParam=0.001)
    labeled = training.withColumn("label", log1p("actual_days"))
    return fit_and_save([*_build_feature_stages(), regression], labeled, path)


def score_delivery_time(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """Return each order's ``predicted_days`` to delivery, with ``actual_days`` if known."""
    clipped = least(greatest("prediction", lit(0)), lit(_MAX_LOG_DAYS))
    scored = model.transform(build_checkout_features(orders))
    return scored.select("_id", "actual_days", expm1(clipped).alias("predicted_days"))


def late_delivery_risk_job(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, output: str | None = None
) -> DataFrame:
    """Score late-delivery risk for orders since ``cutoff``, training on earlier orders."""
    orders = read_orders(spark, data_dir)
    model = fit_late_risk(filter_delivered_before(orders, cutoff), output)
    return score_late_risk(model, filter_purchased_since(orders, cutoff))


def delivery_time_estimate_job(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, output: str | None = None
) -> DataFrame:
    """Predict days to delivery for orders since ``cutoff``, training on earlier orders."""
    orders = read_orders(spark, data_dir)
    model = fit_delivery_time(filter_delivered_before(orders, cutoff), output)
    return score_delivery_time(model, filter_purchased_since(orders, cutoff))
