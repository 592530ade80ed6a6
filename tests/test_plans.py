"""Physical plans: filters reach the Parquet scan, scans read only needed
columns, and customer-level jobs never funnel rows into a single partition."""

import re

import pytest

from omnilens.plans import churn, cohorts, customers, products, revenue, stores
from omnilens.sources import tables
from omnilens.sources.ingest import split_txn_lines


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_rolling_date_filter_is_pushed_to_parquet(spark, sf001, capsys):
    text = plan_text(revenue.vehicle_distribution_query(spark, sf001), capsys)
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("visit_date" in line and "GreaterThanOrEqual" in line for line in pushed)
    assert any("channel" in line for line in pushed)


def test_scan_reads_only_needed_columns(spark, sf001, capsys):
    text = plan_text(churn.churn_rate_query(spark, sf001), capsys)
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("ugc_id" not in s and "fp_dt" not in s for s in schemas)
    text = plan_text(products.top_categories_query(spark, sf001), capsys)
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("subcat" not in s and "loaded_at" not in s for s in schemas)


@pytest.mark.parametrize(
    "job",
    [
        churn.churn_by_order_number_query,
        cohorts.cohort_second_purchase_query,
        customers.tag_first_transaction_query,
        customers.customer_scorecard_query,
        stores.preferred_store_by_sales_query,
        stores.tag_preferred_store_query,
        products.basket_affinity_query,
    ],
    ids=lambda f: f.__name__,
)
def test_no_single_partition_exchange_of_rows(spark, sf001, capsys, job):
    """Only partial-aggregate buffers (one row per task) may go to one partition."""
    text = plan_text(job(spark, sf001), capsys)
    for block in text.split("\n\n"):
        if "Exchange" in block.splitlines()[0] and "SinglePartition" in block:
            inputs = next(line for line in block.splitlines() if line.startswith("Input"))
            names = [n.strip().split("#")[0] for n in inputs.split("[", 2)[2].rstrip("]").split(",")]
            assert all(n.startswith(("count", "sum", "max", "min")) for n in names), block


def test_hash_aggregation_is_partial_before_shuffle(spark, sf001, capsys):
    text = plan_text(stores.preferred_store_by_visits_query(spark, sf001), capsys)
    assert "partial_" in text


@pytest.mark.parametrize(
    "job",
    [
        products.cheapest_department_query,
        products.basket_affinity_query,
        stores.tag_preferred_store_query,
        stores.store_scorecard_query,
        revenue.monthly_channel_kpis_query,
    ],
    ids=lambda f: f.__name__,
)
def test_deduplication_is_a_hash_aggregation(spark, sf001, capsys, job):
    """Removing repeated lines must not fall back to sorting every line.

    (``first_by`` may sort: its struct minimum runs over rows already
    aggregated per key, not over lines.)
    """
    job(spark, sf001).explain(mode="simple")
    text = capsys.readouterr().out
    by_line = [ln for ln in text.splitlines() if "Aggregate" in ln and "keys=[" in ln and "line_id" in ln]
    assert by_line and all("HashAggregate" in ln for ln in by_line)
    assert not any("SortAggregate" in ln and "line_id" in ln for ln in text.splitlines())


def test_orders_are_not_gathered_before_removing_copies(spark, sf001, capsys):
    """Copies collapse map-side before the first shuffle; no repartition by order key alone."""
    from omnilens.plans import orders

    text = plan_text(orders.build_orders_query(spark, sf001), capsys)
    assert "REPARTITION_BY_COL" not in text
    assert "SortAggregate" not in text


def _widths_of_shuffles(df, capsys) -> list[int]:
    """Columns that each shuffle of the plan moves."""
    return [int(n) for n in re.findall(r"\(\d+\) Exchange\nInput \[(\d+)\]", plan_text(df, capsys))]


def test_tagging_shuffles_whole_lines_once(spark, sf0001, capsys):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        widths = _widths_of_shuffles(stores.tag_preferred_store_query(spark, sf0001), capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sum(w >= 20 for w in widths) == 1


def test_loads_are_shuffled_before_copies_are_removed(spark, sf0001, capsys):
    clean, _ = split_txn_lines(tables.txn_lines(spark, sf0001))
    clean.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.index("Exchange") > plan.rindex("HashAggregate")
