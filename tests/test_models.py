"""Churn models: held-out accuracy, the groups compared, and the first purchase."""

import datetime as dt
import os

from pyspark.sql import functions as F

from omnilens.plans import churn_model
from omnilens.sources import tables
from tests.conftest import data_dir


def _tables(spark, folder):
    return tables.txn_lines(spark, folder), tables.channel_base(spark, folder)


def test_churn_model_beats_chance_on_held_out_customers(spark):
    assert churn_model.held_out_auc(*_tables(spark, os.path.join(data_dir(), "sf0.1"))) > 0.65


def test_reason_model_reports_every_feature(spark, sf001):
    out = churn_model.churn_reason_model(*_tables(spark, sf001)).collect()
    assert sorted(r.feature for r in out) == sorted(churn_model.FEATURES)
    assert all(r.low_up_to < r.high_from for r in out if r.customers_low and r.customers_high)
    rates = {r.feature: (r.churn_rate_low, r.churn_rate_high) for r in out}
    assert rates["recency_days"][0] < rates["recency_days"][1]


def test_traits_that_most_customers_share_are_set_against_the_rest(spark):
    flat = dict.fromkeys(churn_model.FEATURES, 0.0)
    rows = [flat | {"orders": float(i), "return_share": 0.5 * (i == 9), "app_share": float(i > 0), "churned": float(i > 7)} for i in range(10)]
    found = {r.feature: r for r in churn_model.churn_by_trait(spark.createDataFrame(rows)).collect()}
    assert (found["orders"].customers_low, found["orders"].customers_high) == (3, 3)
    returns, app, tenure = found["return_share"], found["app_share"], found["tenure_days"]
    assert (returns.customers_low, returns.customers_high, returns.churn_rate_high) == (9, 1, 1.0)
    assert (app.customers_low, app.customers_high, app.churn_rate_low) == (1, 9, 0.0)
    assert (tenure.customers_low, tenure.customers_high) == (0, 10)


def test_tenure_starts_with_the_customer_base(spark, sf001):
    txn, base = _tables(spark, sf001)
    cutoff = dt.date(2017, 3, 31)
    earlier = base.withColumn("fp_dt", F.lit(dt.date(2010, 3, 31)))
    tenure = [
        {r.ugc_id: r.tenure_days for r in churn_model.customer_features(txn, b, cutoff).collect()}
        for b in (base.limit(0), base, earlier)
    ]
    assert tenure[0].keys() == tenure[1].keys() == tenure[2].keys()
    assert all(tenure[1][c] >= days for c, days in tenure[0].items())
    assert max(tenure[2].values()) == (cutoff - dt.date(2010, 3, 31)).days


def test_propensity_scores_active_customers(spark, sf001):
    scores = churn_model.churn_propensity(*_tables(spark, sf001))
    assert scores.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    assert scores.count() == scores.select("ugc_id").distinct().count() > 0
