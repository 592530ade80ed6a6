"""Churn models: which traits go with a year of inactivity, and who is at risk.

A customer is *active* at a cutoff date when it placed a DOTCOM order in the
365 days up to it, and *churns* when it places none in the 365 days after.
Features describe the customer's history up to the cutoff:

* ``recency_days``, ``tenure_days`` - days since the last and the first order (by the customer base, if earlier)
* ``orders``, ``orders_last_year``  - distinct orders, all time and last 365 days
* ``avg_order_value``, ``avg_basket_units`` - per order, over all orders
* ``pickup_share``   - share of orders fulfilled by pickup (service 8 or 11)
* ``app_share``      - share of orders placed in the app
* ``return_share``   - share of lines with a negative quantity
* ``also_og``        - 1 when the customer also has online grocery lines

``churn_reason_model`` fits a logistic regression at ``as_of - 365`` days (so
the outcome year is fully observed) and reports, per feature, the
standardised coefficient, its odds ratio and the churn of the customers who
are low and high in the feature.  ``churn_propensity`` trains the same model
and scores the customers active at ``as_of``.

Everything is one row per customer, built with hash aggregations; Spark ML
fits the model with distributed tree aggregation, and only the coefficient
vector reaches the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnilens.functions import calendar as cal
from omnilens.functions.keys import order_key
from omnilens.operators import distinct_lines
from omnilens.session import ensure_checkpoint_dir
from omnilens.sources import tables

FEATURES = [
    "recency_days",
    "tenure_days",
    "orders",
    "orders_last_year",
    "avg_order_value",
    "avg_basket_units",
    "pickup_share",
    "app_share",
    "return_share",
    "also_og",
]
HORIZON = 365


def customer_features(txn: DataFrame, base: DataFrame, cutoff: dt.date, channel: str = "DOTCOM") -> DataFrame:
    """One row per customer active at ``cutoff`` with the feature columns.

    Tenure starts with the first purchase in ``base`` (the channel customer
    base), which reaches further back than the lines; customers whom it lacks
    start with their first line.  Nothing later than ``cutoff`` is used.
    """
    rows = txn.where(
        F.col("channel").isin(channel, "OG")
        & F.col("ugc_id").isNotNull()
        & (F.col("visit_date") <= F.lit(cutoff))
    )
    lines = distinct_lines(
        rows,
        ["ugc_id", "channel", "visit_date", "group_order_nbr", "visit_nbr", "service_id",
         "platform", "qty", "total_auth_amount"],
    )
    own = lines.where(F.col("channel") == channel)
    orders = own.groupBy("ugc_id", "visit_date", order_key().alias("ok")).agg(
        F.sum("total_auth_amount").cast("double").alias("value"),
        F.sum("qty").cast("double").alias("units"),
        F.max(F.col("service_id").isin(8, 11).cast("int")).alias("pickup"),
        F.max((F.col("platform") == "APP").cast("int")).alias("app"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("qty") < 0).alias("n_returns"),
    )
    recent = F.col("visit_date") > F.lit(cutoff - dt.timedelta(days=HORIZON))
    per = orders.groupBy("ugc_id").agg(
        F.max("visit_date").alias("last_order"),
        F.min("visit_date").alias("first_order"),
        F.count(F.lit(1)).cast("double").alias("orders"),
        F.count_if(recent).cast("double").alias("orders_last_year"),
        F.avg("value").alias("avg_order_value"),
        F.avg("units").alias("avg_basket_units"),
        F.avg(F.coalesce(F.col("pickup"), F.lit(0))).alias("pickup_share"),
        F.avg(F.coalesce(F.col("app"), F.lit(0))).alias("app_share"),
        (F.sum("n_returns") / F.sum("n_lines")).alias("return_share"),
    )
    og = lines.where(F.col("channel") == "OG").select("ugc_id").distinct().withColumn(
        "also_og", F.lit(1.0)
    )
    active = per.where(F.col("orders_last_year") > 0)
    joined = base.where((F.col("channel") == channel) & (F.col("fp_dt") <= F.lit(cutoff))).groupBy("ugc_id").agg(
        F.min("fp_dt").alias("joined")
    )
    return active.join(og, "ugc_id", "left").join(joined, "ugc_id", "left").select(
        "ugc_id",
        F.datediff(F.lit(cutoff), "last_order").cast("double").alias("recency_days"),
        F.datediff(F.lit(cutoff), F.least("first_order", "joined")).cast("double").alias("tenure_days"),
        "orders",
        "orders_last_year",
        "avg_order_value",
        "avg_basket_units",
        "pickup_share",
        "app_share",
        "return_share",
        F.coalesce("also_og", F.lit(0.0)).alias("also_og"),
    )


def labelled_customers(txn: DataFrame, base: DataFrame, cutoff: dt.date, channel: str = "DOTCOM") -> DataFrame:
    """Features at ``cutoff`` plus ``churned`` = 1 with no order in the next 365 days.

    The table is stored once, because fitting reads it many times.
    """
    features = customer_features(txn, base, cutoff, channel)
    later = (
        txn.where(
            (F.col("channel") == channel)
            & F.col("ugc_id").isNotNull()
            & cal.in_range("visit_date", cutoff + dt.timedelta(days=1), cutoff + dt.timedelta(days=HORIZON))
        )
        .select("ugc_id")
        .distinct()
        .withColumn("stayed", F.lit(1))
    )
    labelled = features.join(later, "ugc_id", "left").withColumn(
        "churned", F.when(F.col("stayed").isNull(), 1.0).otherwise(0.0)
    ).drop("stayed")
    ensure_checkpoint_dir(txn.sparkSession)
    return _filled(labelled).checkpoint()


def churn_pipeline() -> Pipeline:
    """Assemble, standardise and fit a logistic regression on ``churned``."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="keep"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="churned", regParam=0.01, maxIter=50),
        ]
    )


def _filled(df: DataFrame) -> DataFrame:
    return df.fillna(0.0, subset=FEATURES)


def churn_by_trait(data: DataFrame) -> DataFrame:
    """Churn of the customers who are low and high in each feature of ``data``.

    Low and high are the bottom and top quarter.  Where most customers share
    one value, so that the quarters meet, that value is set against the larger
    ones, or against the smaller ones if none is larger.
    """
    long = data.unpivot(["churned"], FEATURES, "feature", "value")
    limits = long.groupBy("feature").agg(
        F.percentile_approx("value", [0.25, 0.75], 10_000).alias("q"), F.max("value").alias("most")
    )
    low, top = F.col("q")[0], F.col("q")[1]
    value = F.col("value")
    meet = low == top
    is_low = F.when(meet & (F.col("most") == top), value < low).otherwise(value <= low)
    is_high = F.when(meet & (F.col("most") > top), value > top).otherwise(value >= top)
    return long.join(F.broadcast(limits), "feature").groupBy("feature").agg(
        F.count_if(is_low).alias("customers_low"),
        F.max(F.when(is_low, value)).alias("low_up_to"),
        F.avg(F.when(is_low, F.col("churned"))).alias("churn_rate_low"),
        F.count_if(is_high).alias("customers_high"),
        F.min(F.when(is_high, value)).alias("high_from"),
        F.avg(F.when(is_high, F.col("churned"))).alias("churn_rate_high"),
    )


def churn_reason_model(
    txn: DataFrame, base: DataFrame, as_of: str | dt.date = "2018-03-31", channel: str = "DOTCOM"
) -> DataFrame:
    """Per feature: its weight in a churn model, and the churn of customers low and high in it.

    ``coefficient`` and ``odds_ratio`` are per standard deviation, with all
    other features equal; the churn rates compare customers as they are.
    """
    data = labelled_customers(txn, base, cal.as_date(as_of) - dt.timedelta(days=HORIZON), channel)
    weights = churn_pipeline().fit(data).stages[-1].coefficients.toArray().tolist()
    coefficients = txn.sparkSession.createDataFrame(
        list(zip(FEATURES, weights, strict=True)), "feature string, coefficient double"
    )
    direction = F.when(F.col("coefficient") > 0, "raises churn").otherwise("lowers churn")
    return coefficients.withColumns({"odds_ratio": F.exp("coefficient"), "direction": direction}).join(
        churn_by_trait(data), "feature"
    )


def churn_propensity(
    txn: DataFrame, base: DataFrame, as_of: str | dt.date = "2018-03-31", channel: str = "DOTCOM"
) -> DataFrame:
    """Chance of a year without a purchase for each customer active at ``as_of``.

    The model learns from the customers active one year before.
    """
    as_of = cal.as_date(as_of)
    model = churn_pipeline().fit(labelled_customers(txn, base, as_of - dt.timedelta(days=HORIZON), channel))
    current = _filled(customer_features(txn, base, as_of, channel))
    scored = model.transform(current)
    return scored.select(
        "ugc_id",
        "recency_days",
        "orders",
        vector_to_array("probability")[1].alias("churn_probability"),
    )


def held_out_auc(
    txn: DataFrame, base: DataFrame, as_of: str | dt.date = "2018-03-31", channel: str = "DOTCOM"
) -> float:
    """Area under ROC on a fifth of the customers held out of training."""
    cutoff = cal.as_date(as_of) - dt.timedelta(days=HORIZON)
    data = labelled_customers(txn, base, cutoff, channel)
    fold = F.pmod(F.xxhash64("ugc_id"), F.lit(5))
    train, test = data.where(fold != 0), data.where(fold == 0)
    model = churn_pipeline().fit(train)
    evaluator = BinaryClassificationEvaluator(labelCol="churned", rawPredictionCol="rawPrediction")
    return float(evaluator.evaluate(model.transform(test)))


def churn_reason_model_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_reason_model(tables.txn_lines(spark, tables_dir), tables.channel_base(spark, tables_dir))


def churn_propensity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_propensity(tables.txn_lines(spark, tables_dir), tables.channel_base(spark, tables_dir))
