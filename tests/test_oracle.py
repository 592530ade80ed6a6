"""Every job with reference SQL returns the same rows as DuckDB running it.

Checked on the sf0.01 tables and on the small "odd" copy, which carries nulls,
repeated rows and repeated keys.
"""

import os

import pytest

from omnilens.plans import churn as ch
from omnilens.plans import cohorts as co
from omnilens.plans import customers as cu
from omnilens.plans import lifetimes, merchandise, vehicles
from omnilens.plans import orders as o
from omnilens.plans import products as p
from omnilens.plans import quality as q
from omnilens.plans import revenue as r
from omnilens.plans import stores as s
from omnilens.sources import customer_base as cb
from omnilens.sources import delivery, ingest, partitioned, store_report
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    (delivery.apply_delivery_query, delivery.APPLY_DELIVERY_SQL),
    (vehicles.vehicle_retention_query, vehicles.VEHICLE_RETENTION_SQL),
    (lifetimes.churn_survival_query, lifetimes.CHURN_SURVIVAL_SQL),
    (merchandise.build_merchandise_hierarchy_query, merchandise.BUILD_MERCHANDISE_HIERARCHY_SQL),
    (merchandise.sales_change_drivers_query, merchandise.SALES_CHANGE_DRIVERS_SQL),
    (co.active_customers_query, co.ACTIVE_CUSTOMERS_SQL),
    (co.active_ids_with_households_query, co.ACTIVE_IDS_WITH_HOUSEHOLDS_SQL),
    (co.first_purchase_cohorts_query, co.FIRST_PURCHASE_COHORTS_SQL),
    (co.cohort_second_purchase_query, co.COHORT_SECOND_PURCHASE_SQL),
    (co.cohort_second_purchase_cumulative_query, co.COHORT_SECOND_PURCHASE_CUMULATIVE_SQL),
    (co.cohort_second_purchase_line_grain_query, co.COHORT_SECOND_PURCHASE_LINE_GRAIN_SQL),
    (co.cohort_retention_matrix_query, co.COHORT_RETENTION_MATRIX_SQL),
    (co.quarterly_repeat_rate_query, co.QUARTERLY_REPEAT_RATE_SQL),
    (co.quarterly_repeat_rate_unbounded_query, co.QUARTERLY_REPEAT_RATE_UNBOUNDED_SQL),
    (r.pickup_never_above_query, r.PICKUP_NEVER_ABOVE_SQL),
    (r.pickup_never_above_order_grain_query, r.PICKUP_NEVER_ABOVE_ORDER_GRAIN_SQL),
    (r.cumulative_channel_revenue_query, r.CUMULATIVE_CHANNEL_REVENUE_SQL),
    (r.cumulative_channel_revenue_calendar_order_query, r.CUMULATIVE_CHANNEL_REVENUE_CALENDAR_ORDER_SQL),
    (r.vehicle_distribution_query, r.VEHICLE_DISTRIBUTION_SQL),
    (r.vehicle_distribution_calendar_year_query, r.VEHICLE_DISTRIBUTION_CALENDAR_YEAR_SQL),
    (r.rolling_spend_running_query, r.ROLLING_SPEND_RUNNING_SQL),
    (r.rolling_spend_split_query, r.ROLLING_SPEND_SPLIT_SQL),
    (r.daily_channel_trend_query, r.DAILY_CHANNEL_TREND_SQL),
    (r.daily_channel_trend_union_query, r.DAILY_CHANNEL_TREND_UNION_SQL),
    (r.daily_channel_trend_wide_query, r.DAILY_CHANNEL_TREND_WIDE_SQL),
    (r.monthly_channel_kpis_query, r.MONTHLY_CHANNEL_KPIS_SQL),
    (r.weekly_mdse_sales_query, r.WEEKLY_MDSE_SALES_SQL),
    (r.pickup_adoption_query, r.PICKUP_ADOPTION_SQL),
    (cu.tag_first_transaction_query, cu.TAG_FIRST_TRANSACTION_SQL),
    (cu.tag_first_transaction_all_rows_query, cu.TAG_FIRST_TRANSACTION_ALL_ROWS_SQL),
    (cu.rolling_new_repeat_query, cu.ROLLING_NEW_REPEAT_SQL),
    (cu.single_order_label_query, cu.SINGLE_ORDER_LABEL_SQL),
    (cu.spend_deciles_query, cu.SPEND_DECILES_SQL),
    (cu.three_year_active_spend_query, cu.THREE_YEAR_ACTIVE_SPEND_SQL),
    (cu.acquisition_vehicle_query, cu.ACQUISITION_VEHICLE_SQL),
    (cu.average_basket_size_query, cu.AVERAGE_BASKET_SIZE_SQL),
    (cu.platform_split_query, cu.PLATFORM_SPLIT_SQL),
    (cu.customer_channel_split_query, cu.CUSTOMER_CHANNEL_SPLIT_SQL),
    (cu.channel_overlap_query, cu.CHANNEL_OVERLAP_SQL),
    (cu.new_customers_by_month_query, cu.NEW_CUSTOMERS_BY_MONTH_SQL),
    (cu.customer_scorecard_query, cu.CUSTOMER_SCORECARD_SQL),
    (cu.channel_migration_query, cu.CHANNEL_MIGRATION_SQL),
    (cu.customer_lifetime_value_query, cu.CUSTOMER_LIFETIME_VALUE_SQL),
    (cu.rfm_segments_query, cu.RFM_SEGMENTS_SQL),
    (s.preferred_store_by_visits_query, s.PREFERRED_STORE_BY_VISITS_SQL),
    (s.preferred_store_by_sales_query, s.PREFERRED_STORE_BY_SALES_SQL),
    (s.preferred_store_share_query, s.PREFERRED_STORE_SHARE_SQL),
    (s.preferred_store_share_per_customer_query, s.PREFERRED_STORE_SHARE_PER_CUSTOMER_SQL),
    (s.store_status_report_query, s.STORE_STATUS_REPORT_SQL),
    (s.store_status_households_query, s.STORE_STATUS_HOUSEHOLDS_SQL),
    (s.tag_preferred_store_query, s.TAG_PREFERRED_STORE_SQL),
    (s.store_scorecard_query, s.STORE_SCORECARD_SQL),
    (s.snapshot_reconciliation_query, s.SNAPSHOT_RECONCILIATION_SQL),
    (s.build_store_visits_query, s.BUILD_STORE_VISITS_SQL),
    (s.store_visit_frequency_query, s.STORE_VISIT_FREQUENCY_SQL),
    (s.store_retention_query, s.STORE_RETENTION_SQL),
    (store_report.load_store_report_query, store_report.LOAD_STORE_REPORT_SQL),
    (p.top_categories_query, p.TOP_CATEGORIES_SQL),
    (p.bottom_categories_query, p.BOTTOM_CATEGORIES_SQL),
    (p.mdse_order_list_query, p.MDSE_ORDER_LIST_SQL),
    (p.mdse_order_count_query, p.MDSE_ORDER_COUNT_SQL),
    (p.mdse_order_count_with_null_query, p.MDSE_ORDER_COUNT_WITH_NULL_SQL),
    (p.subcat_share_of_top_query, p.SUBCAT_SHARE_OF_TOP_SQL),
    (p.basket_affinity_query, p.BASKET_AFFINITY_SQL),
    (p.cheapest_department_query, p.CHEAPEST_DEPARTMENT_SQL),
    (p.category_penetration_query, p.CATEGORY_PENETRATION_SQL),
    (ch.churn_rate_query, ch.CHURN_RATE_SQL),
    (ch.inactive_customers_query, ch.INACTIVE_CUSTOMERS_SQL),
    (ch.churned_baskets_query, ch.CHURNED_BASKETS_SQL),
    (ch.orders_before_churn_query, ch.ORDERS_BEFORE_CHURN_SQL),
    (ch.churn_by_order_number_query, ch.CHURN_BY_ORDER_NUMBER_SQL),
    (ch.customers_to_date_query, ch.CUSTOMERS_TO_DATE_SQL),
    (ch.churn_percent_query, ch.CHURN_PERCENT_SQL),
    (ch.churn_percent_equal_date_query, ch.CHURN_PERCENT_EQUAL_DATE_SQL),
    (ch.reactivated_customers_query, ch.REACTIVATED_CUSTOMERS_SQL),
    (ch.next_order_interval_query, ch.NEXT_ORDER_INTERVAL_SQL),
    (o.build_orders_query, o.BUILD_ORDERS_SQL),
    (q.txn_quality_report_query, q.TXN_QUALITY_REPORT_SQL),
    (q.fiscal_calendar_check_query, q.FISCAL_CALENDAR_CHECK_SQL),
    (q.base_consistency_check_query, q.BASE_CONSISTENCY_CHECK_SQL),
    (ingest.ingest_txn_lines_query, ingest.INGEST_TXN_LINES_SQL),
    (ingest.ingest_visit_scans_query, ingest.INGEST_VISIT_SCANS_SQL),
    (cb.build_customer_base_query, cb.BUILD_CUSTOMER_BASE_SQL),
    (cb.upsert_customer_base_query, cb.UPSERT_CUSTOMER_BASE_SQL),
    (partitioned.write_store_partitioned_query, partitioned.WRITE_STORE_PARTITIONED_SQL),
]

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, folder, job, sql):
    tables_dir = os.path.join(data_dir(), folder)
    assert assert_same(job(spark, tables_dir), sql, tables_dir) >= 0
