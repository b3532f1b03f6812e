"""Learned models: delivery duration (ETA) and cancellation risk.

Both are Spark ML pipelines trained on order-grain features built with DataFrame
operations, so feature engineering, training and scoring are distributed. Train and
hold-out sets are split by a hash of ``order_id``, which is stable across runs and
partitionings (unlike a random split of a shuffled DataFrame). Fitting and scoring both
read the features, so pass a written table. Couriers are hashed to a fixed number of
features: the model's size does not grow with them.

Customer history for the cancellation model counts the customer's orders and
cancellations on earlier days only. It is computed from per-(customer, day) totals, so
the window that accumulates them holds at most one row per active day of a customer,
however many orders the busiest account places.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import FeatureHasher, Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.cleaning import is_present, iso_weekday
from orderlens.plans.orders import delivery_records, order_summary

HOLDOUT_BUCKETS = 5  # one in five orders is held out
COURIER_FEATURES = 1024


def holdout_flag(order_id: str = "order_id"):
    return F.pmod(F.xxhash64(order_id), F.lit(HOLDOUT_BUCKETS)) == 0


# ---------------------------------------------------------------------------
# delivery duration


def order_features(lines: DataFrame, deliveries: DataFrame, couriers: DataFrame) -> DataFrame:
    """One row per order with lines: size, time of day, weekday, courier, tenure, measures."""
    changed = is_present("exclusions") | is_present("extras")
    summary = order_summary(lines, [F.count_if(changed).alias("changed_items")])
    records = delivery_records(
        deliveries, "runner_id", "distance_km", "duration_min", "delivered"
    ).withColumn("assigned", F.lit(True))
    tenure = couriers.select("runner_id", "registration_date")
    return (
        summary.join(records, "order_id", "left")
        .join(tenure, "runner_id", "left")
        .select(
            "order_id",
            "customer_id",
            "runner_id",
            F.col("items").cast("double").alias("items"),
            F.col("changed_items").cast("double").alias("changed_items"),
            "order_time",
            F.hour("order_time").cast("double").alias("hour"),
            iso_weekday("order_time").cast("double").alias("weekday"),
            F.datediff(F.to_date("order_time"), "registration_date").cast("double").alias("tenure_days"),
            F.col("distance_km").cast("double").alias("distance_km"),
            F.col("duration_min").cast("double").alias("duration_min"),
            F.coalesce("assigned", F.lit(False)).alias("assigned"),
            F.coalesce("delivered", F.lit(False)).alias("delivered"),
        )
    )


def _courier_hasher() -> FeatureHasher:
    return FeatureHasher(inputCols=["runner_key"], outputCol="courier", numFeatures=COURIER_FEATURES)


def _with_runner_key(df: DataFrame) -> DataFrame:
    return df.withColumn("runner_key", F.coalesce(F.col("runner_id").cast("string"), F.lit("none")))


def _timed_orders(features: DataFrame) -> DataFrame:
    """Delivered orders with a known duration."""
    known = F.col("delivered") & F.col("duration_min").isNotNull() & F.col("order_time").isNotNull()
    return _with_runner_key(features.where(known))


def fit_eta_model(features: DataFrame) -> PipelineModel:
    """Linear model of duration over the orders that are not held out."""
    imputer = Imputer(
        inputCols=["distance_km", "tenure_days"],
        outputCols=["distance_f", "tenure_f"],
        strategy="median",
    )
    assembler = VectorAssembler(
        inputCols=["distance_f", "tenure_f", "items", "hour", "weekday", "courier"],
        outputCol="features",
        handleInvalid="keep",
    )
    regression = LinearRegression(
        featuresCol="features", labelCol="duration_min", solver="normal", regParam=0.01
    )
    pipeline = Pipeline(stages=[imputer, _courier_hasher(), assembler, regression])
    return pipeline.fit(_timed_orders(features).where(~holdout_flag()))


def eta_errors(model: PipelineModel, features: DataFrame) -> tuple[float, float]:
    """Mean absolute error in minutes on held-out orders: the model's and the mean's."""
    known = _timed_orders(features)
    evaluator = RegressionEvaluator(labelCol="duration_min", predictionCol="prediction", metricName="mae")
    test = known.where(holdout_flag())
    mean = known.where(~holdout_flag()).agg(F.avg("duration_min")).first()[0]
    return evaluator.evaluate(model.transform(test)), evaluator.evaluate(test.withColumn("prediction", F.lit(mean)))


def eta_model(features: DataFrame) -> DataFrame:
    """Train on delivered orders and predict the duration of open orders.

    Open orders have lines and an order time but no delivery duration yet, and are not
    cancelled: unassigned orders, and delivered orders whose duration is missing.
    """
    open_orders = _with_runner_key(
        features.where(
            F.col("order_time").isNotNull()
            & F.col("duration_min").isNull()
            & (~F.col("assigned") | F.col("delivered"))
        )
    )
    return fit_eta_model(features).transform(open_orders).select(
        "order_id",
        "runner_id",
        F.col("items").cast("bigint").alias("items"),
        "distance_km",
        F.col("prediction").alias("predicted_duration_min"),
    )


# ---------------------------------------------------------------------------
# cancellation risk


def customer_history(orders: DataFrame) -> DataFrame:
    """Per (customer, day): the customer's orders and cancellations on earlier days."""
    daily = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", F.to_date("order_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("cancelled")).alias("c"),
        )
    )
    earlier = Window.partitionBy("customer_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return daily.select(
        "customer_id",
        "day",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).cast("double").alias("prior_orders"),
        F.coalesce(F.sum("c").over(earlier), F.lit(0)).cast("double").alias("prior_cancelled"),
    )


def cancellation_features(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Assigned orders with lines and a time, labelled cancelled or not, with features."""
    empty_couriers = deliveries.sparkSession.createDataFrame(
        [], "runner_id bigint, registration_date date"
    )
    orders = (
        order_features(lines, deliveries, empty_couriers)
        .where(F.col("assigned") & F.col("order_time").isNotNull())
        .withColumn("cancelled", ~F.col("delivered"))
    )
    history = customer_history(orders)
    return (
        orders.withColumn("day", F.to_date("order_time"))
        .join(history, ["customer_id", "day"], "left")
        .select(
            "*",
            F.coalesce("prior_orders", F.lit(0.0)).alias("prior_orders_f"),
            F.when(
                F.col("prior_orders") > 0, F.col("prior_cancelled") / F.col("prior_orders")
            ).otherwise(F.lit(0.0)).alias("prior_cancel_rate"),
            F.col("cancelled").cast("double").alias("label"),
        )
    )


def fit_cancellation_model(features: DataFrame) -> PipelineModel:
    """Logistic regression for cancellation over the orders that are not held out."""
    assembler = VectorAssembler(
        inputCols=[
            "items", "changed_items", "hour", "weekday",
            "prior_orders_f", "prior_cancel_rate", "courier",
        ],
        outputCol="features",
        handleInvalid="keep",
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=20)
    pipeline = Pipeline(stages=[_courier_hasher(), assembler, lr])
    return pipeline.fit(_with_runner_key(features).where(~holdout_flag()))


def cancellation_auc(model: PipelineModel, features: DataFrame) -> float:
    """Area under the ROC curve on held-out orders; 0.5 means nothing was learned."""
    evaluator = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC")
    return evaluator.evaluate(model.transform(_with_runner_key(features).where(holdout_flag())))


def cancellation_model(features: DataFrame) -> DataFrame:
    """Per assigned order: courier, whether it was cancelled, and the learned risk."""
    scored = fit_cancellation_model(features).transform(_with_runner_key(features))
    return scored.select(
        "order_id",
        "runner_id",
        "cancelled",
        vector_to_array("probability")[1].alias("cancel_probability"),
    )
