"""Customer models: repeat-purchase propensity and RFM segmentation."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnull,
    lit,
    ln,
    log1p,
    to_date,
    when,
)

from orderloom.functions.times import day_literal
from orderloom.models.fitting import fit_and_save, positive_probability
from orderloom.plans.customers import purchases, rfm_profiles
from orderloom.sources.tables import read_orders
from orderloom.sources.workspace import checkpoint

CUTOFF = "2023-10-01"
HORIZON_MONTHS = 3

_PURCHASE_FEATURES = [
    "log_orders",
    "log_orders_in_quarter",
    "log_orders_in_year",
    "log_idle",
    "log_tenure",
]
_RFM_FEATURES = ["log_recency", "log_frequency", "log_monetary"]


def build_purchase_features(
    orders: DataFrame, cutoff: str, months_earlier: int = 0
) -> DataFrame:
    """Build purchase history features and the ``bought_again`` label for each existing customer.

    Features use purchases before the as-of date, which is ``months_earlier`` months before
    ``cutoff``. The label marks a purchase within the prediction horizon starting on that date.
    """
    as_of_date = add_months(day_literal(cutoff), -months_earlier)
    horizon_end = add_months(day_literal(cutoff), HORIZON_MONTHS - months_earlier)
    purchase_date = to_date("purchase_timestamp")
    age_days = when(
        purchase_date < as_of_date, datediff(as_of_date, purchase_date)
    ).alias("age")
    purchase_ages = (
        purchases(orders)
        .filter(purchase_date < horizon_end)
        .select("unique_id", age_days)
    )
    features = purchase_ages.groupBy("unique_id").agg(
        count("age").alias("past_orders"),
        bool_or(isnull("age")).alias("bought_again"),
        log1p(count("age")).alias("log_orders"),
        log1p(count_if(col("age") <= 91)).alias("log_orders_in_quarter"),
        log1p(count_if(col("age") <= 365)).alias("log_orders_in_year"),
        log1p(F.min("age")).alias("log_idle"),
        log1p(F.max("age")).alias("log_tenure"),
    )
    return features.filter(col("past_orders") > 0)


def fit_repeat_propensity(
    orders: DataFrame, cutoff: str, path: str | None = None
) -> PipelineModel:
    """Train a repeat-purchase classifier on the last complete horizon before ``cutoff``."""
    features = build_purchase_features(orders, cutoff, months_earlier=HORIZON_MONTHS)
    label = col("bought_again").cast("double").alias("label")
    training = checkpoint(features.select(*_PURCHASE_FEATURES, label))
    stages = [
        VectorAssembler(inputCols=_PURCHASE_FEATURES, outputCol="features"),
        LogisticRegression(family="binomial", regParam=0.002, maxIter=30, tol=1e-4),
    ]
    return fit_and_save(stages, training, path, default=0.5)


def score_repeat_propensity(
    model: PipelineModel, orders: DataFrame, cutoff: str
) -> DataFrame:
    """Return each existing customer's ``propensity`` and outcome in the horizon from ``cutoff``."""
    scored = model.transform(build_purchase_features(orders, cutoff))
    propensity = positive_probability(scored).alias("propensity")
    return scored.select("unique_id", "past_orders", "bought_again", propensity)


def _with_rfm_features(profiles: DataFrame) -> DataFrame:
    feature_cols = (
        log1p("recency_days"),
        ln("frequency"),
        log1p(greatest("monetary", lit(0))),
    )
    return profiles.withColumns(dict(zip(_RFM_FEATURES, feature_cols)))


def fit_segments(
    profiles: DataFrame, path: str | None = None, num_segments: int = 5, seed: int = 0
) -> PipelineModel:
    """Fit k-means on log-transformed, standardized recency, frequency and monetary (RFM) features.

    The fitted pipeline stages hold the scaler statistics and the cluster centers.
    """
    stages = [
        VectorAssembler(inputCols=_RFM_FEATURES, outputCol="point"),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        # The block solver fails when there are fewer distinct points than clusters.
        KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01, solver="row"),
    ]
    return fit_and_save(stages, _with_rfm_features(profiles), path)


def assign_segments(model: PipelineModel, profiles: DataFrame) -> DataFrame:
    """Add a ``segment`` column identifying each profile's nearest cluster center."""
    scored = model.transform(_with_rfm_features(profiles))
    return scored.select(
        *profiles.columns, col("prediction").cast("int").alias("segment")
    )


def repeat_purchase_propensity_job(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, output: str | None = None
) -> DataFrame:
    """Predict each customer's repeat-purchase propensity for the three months from ``cutoff``."""
    orders = read_orders(spark, data_dir)
    model = fit_repeat_propensity(orders, cutoff, output)
    return score_repeat_propensity(model, orders, cutoff)


def customer_segments_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster customers into five segments by RFM profile."""
    profiles = rfm_profiles(read_orders(spark, data_dir))
    return assign_segments(fit_segments(profiles, output), profiles)
