"""Edge cases on hand-built rows, each with its expected answer written out."""

from decimal import Decimal

from omnilens.plans import churn, cohorts, customers, merchandise, products, revenue, stores
from omnilens.sources import tables
from omnilens.sources.store_report import parse_store_report
from tests import rows as R


def collect(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_two_lines_of_one_order_are_one_order(spark):
    t = R.txn(spark, [
        {"visit_date": "2017-03-05", "group_order_nbr": 1},
        {"visit_date": "2017-03-05", "group_order_nbr": 1},
        {"visit_date": "2017-04-10", "group_order_nbr": 2},
    ])
    by_order = cohorts.cohort_second_purchase(t, fy=2018, cohort_month=3)
    assert collect(by_order, "visit_month", "second_purchase_count") == [(4, 1)]
    by_line = cohorts.cohort_second_purchase(t, fy=2018, cohort_month=3, grain="line")
    assert collect(by_line, "visit_month", "second_purchase_count") == [(3, 1)]


def test_empty_cohort_gives_no_rows(spark):
    t = R.txn(spark, [{"visit_date": "2017-05-05"}])
    assert cohorts.cohort_second_purchase_cumulative(t, fy=2018, cohort_month=3).count() == 0


def test_january_accumulates_last_in_fiscal_order(spark):
    t = R.txn(spark, [
        {"visit_date": "2017-02-10", "amount": "1.00"},
        {"visit_date": "2017-12-10", "amount": "2.00"},
        {"visit_date": "2018-01-10", "amount": "4.00"},
    ])
    out = revenue.cumulative_channel_revenue(t, fy=2018)
    assert collect(out, "calendar_month", "cumulative_sum") == [
        (1, Decimal("7.00")), (2, Decimal("1.00")), (12, Decimal("3.00"))
    ]
    calendar = revenue.cumulative_channel_revenue(t, fy=2018, order="calendar")
    assert collect(calendar, "calendar_month", "cumulative_sum") == [
        (1, Decimal("4.00")), (2, Decimal("5.00")), (12, Decimal("7.00"))
    ]


def test_threshold_equality_stays_under(spark):
    t = R.txn(spark, [
        {"ugc_id": 1, "amount": "35.00", "visit_date": "2017-06-01"},
        {"ugc_id": 2, "amount": "35.01", "visit_date": "2017-06-01"},
        {"ugc_id": 3, "amount": "99.00", "service_id": None, "visit_date": "2017-06-01"},
    ])
    out = revenue.pickup_never_above(t, fy=2018).first()
    assert (out.customer_under_35_count, out.pickup_customers, out.percentage) == (1, 2, 0.5)


def test_null_service_left_out_of_baskets(spark):
    t = R.txn(spark, [
        {"service_id": None, "qty": 9, "visit_date": "2017-06-01"},
        {"service_id": 19, "qty": 9, "visit_date": "2017-06-01", "group_order_nbr": 2},
        {"service_id": 8, "qty": 2, "visit_date": "2017-06-01", "group_order_nbr": 3},
        {"service_id": 8, "qty": 4, "visit_date": "2017-06-02", "group_order_nbr": 4},
    ])
    out = customers.average_basket_size(t, fy=2018)
    assert collect(out, "service_id", "average_basket_size") == [(8, 3.0)]


def test_null_order_number_counted_only_when_asked(spark):
    t = R.txn(spark, [
        {"visit_date": "2018-03-20", "group_order_nbr": 1},
        {"visit_date": "2018-03-20", "group_order_nbr": None, "visit_nbr": 77},
        {"visit_date": "2018-03-21", "group_order_nbr": None, "visit_nbr": 78},
    ])
    assert products.mdse_order_count(t).first().total_orders == 1
    assert products.mdse_order_count(t, null_order="count").first().total_orders == 2
    assert collect(products.mdse_order_list(t), "group_order_nbr", "total_orders") == [(1, 1)]


def test_gap_of_365_days_is_churn_and_364_is_not(spark):
    t = R.txn(spark, [
        {"ugc_id": 1, "visit_date": "2015-03-01", "group_order_nbr": 1},
        {"ugc_id": 1, "visit_date": "2016-02-29", "group_order_nbr": 2},   # 365 days later
        {"ugc_id": 2, "visit_date": "2016-01-01", "group_order_nbr": 3},
        {"ugc_id": 2, "visit_date": "2016-12-30", "group_order_nbr": 4},   # 364 days later
        {"ugc_id": 2, "visit_date": "2016-12-30", "group_order_nbr": 5},   # same day
        {"ugc_id": 2, "visit_date": "2018-05-01", "group_order_nbr": 6},   # after as_of
    ])
    events = churn.churn_events(t, as_of="2018-03-31")
    assert collect(events, "ugc_id", "txn_number") == [(1, 1), (1, 2), (2, 3)]
    b = R.base(spark, [(1, "DOTCOM", "2015-03-01", "2017-03-31"), (2, "DOTCOM", "2016-01-01", "2017-04-01")])
    rate = churn.churn_rate(b, as_of="2018-03-31").first()
    assert (rate.churned, rate.customers) == (1, 2)


def test_churn_percent_denominator_is_as_of(spark):
    t = R.txn(spark, [
        {"ugc_id": 1, "visit_date": "2016-01-05", "group_order_nbr": 1},
        {"ugc_id": 2, "visit_date": "2016-01-07", "group_order_nbr": 2},
    ])
    b = R.base(spark, [(1, "DOTCOM", "2016-01-05", "2016-01-05"), (9, "DOTCOM", "2016-01-06", "2016-01-06")])
    out = churn.churn_percent(t, b, as_of="2018-03-31")
    assert collect(out, "ugc_id", "churn_percent") == [(1, 1.0), (2, 1.0)]
    equal = churn.churn_percent(t, b, as_of="2018-03-31", denominator="equal_date")
    assert collect(equal, "ugc_id", "churn_percent") == [(1, 1.0)]


def test_churn_running_count_over_one_crowded_day(spark):
    # Most customers churn after an order on the same day; the running count
    # inside an order number must still follow (date, customer) exactly.
    crowded = [{"ugc_id": u, "visit_date": "2016-01-05", "group_order_nbr": u} for u in range(400, 0, -1)]
    others = [{"ugc_id": u, "visit_date": "2016-01-04", "group_order_nbr": 1000 + u} for u in (1000, 1001)]
    late = [{"ugc_id": 2000, "visit_date": "2016-01-06", "group_order_nbr": 3000}]
    # Customer 7 ordered before, so its crowded-day order is its second.
    earlier = [{"ugc_id": 7, "visit_date": "2015-06-01", "group_order_nbr": 8}]
    t = R.txn(spark, crowded + others + late + earlier)
    b = R.base(spark, [(1, "DOTCOM", "2015-01-01", "2015-01-01")])
    out = churn.churn_percent(t, b, as_of="2018-03-31")
    got = {(r.txn_number, r.ugc_id): r.churn_percent for r in out.collect()}
    firsts = [(d, u) for u, d in [(1000, "2016-01-04"), (1001, "2016-01-04"), (2000, "2016-01-06")]]
    firsts += [("2016-01-05", u) for u in range(1, 401) if u != 7]
    expected = {(1, u): float(i + 1) for i, (_, u) in enumerate(sorted(firsts))}
    expected[(2, 7)] = 1.0
    assert got == expected


def test_store_ties_and_repeated_visit_numbers(spark):
    s = R.scans(spark, [
        {"store_nbr": 7, "visit_date": "2017-03-01", "visit_nbr": 1, "retail_price": "1.00"},
        {"store_nbr": 7, "visit_date": "2017-03-02", "visit_nbr": 1, "retail_price": "1.00"},
        {"store_nbr": 3, "visit_date": "2017-03-01", "visit_nbr": 2, "retail_price": "1.00"},
        {"store_nbr": 3, "visit_date": "2017-03-03", "visit_nbr": 5, "retail_price": None},
        {"store_nbr": 9, "visit_date": "2017-03-04", "visit_nbr": 6, "retail_price": "1.00"},
    ])
    by_visits = stores.preferred_store(s)
    assert collect(by_visits, "store_nbr", "num_visits") == [(3, 2)]
    by_sales = stores.preferred_store(s, tie_break="sales")
    assert collect(by_sales, "store_nbr", "num_visits", "total_sales") == [(7, 2, Decimal("2.00"))]


def test_store_open_every_day_and_new_store(spark):
    s = R.scans(spark, [
        {"store_nbr": 1, "visit_date": d, "visit_nbr": i} for i, d in enumerate(["2017-03-01", "2017-03-02", "2017-03-03"])
    ] + [{"store_nbr": 2, "visit_date": "2017-03-02", "visit_nbr": 9, "customer": None}])
    report = R.report_raw(spark, ["store_nbr,new_to_profile,open_all_days,total_households", " 1 , Y ,0,10\r"])
    out = stores.store_status_report(s, report, "2017-03-01", "2017-03-03", households=True)
    assert collect(out, "store_nbr", "store_status", "open_all_days", "days_open", "total_households_impacted") == [
        (1, "EXISTING", 1, 3, 1), (2, "NEW", 0, 1, 0)
    ]


def test_store_report_rejects_malformed_lines(spark):
    # Made-up report lines covering each defect of the delivered file.
    raw = R.report_raw(spark, [
        "store_nbr,new_to_profile,open_all_days,total_households",
        "12,Y,0,100",
        "12,N,1,5",
        "",
        "13;N;0;1",
        "14,N,n/a,3",
        "15,N,0,3,extra",
        "16 , y , 1 , 7\r",
        "99999,N,0,1",
        "TOTAL,,,",
    ])
    report, quarantine = parse_store_report(raw)
    assert collect(report, "store_nbr", "new_to_profile", "open_all_days", "total_households") == [
        (12, "Y", 0, 100), (16, "y", 1, 7)
    ]
    assert sorted(r.line_nbr for r in quarantine.collect()) == [5, 6, 7, 9, 10]


def test_zero_quantity_department_never_wins(spark):
    t = R.txn(spark, [
        {"dept": "A", "qty": 0, "amount": "0.00"},
        {"dept": "B", "qty": 2, "amount": "10.00"},
        {"dept": "C", "qty": 4, "amount": "20.00"},
    ])
    assert collect(products.cheapest_department(t), "dept", "avg_item_price") == [("B", 5.0), ("C", 5.0)]


def test_fewer_customers_than_deciles(spark):
    t = R.txn(spark, [{"ugc_id": i, "amount": str(i), "visit_date": "2018-03-01"} for i in range(1, 6)])
    out = customers.spend_deciles(t)
    assert collect(out, "cust_id", "decile", "top_decile_customers") == [(i, i, 0) for i in range(1, 6)]


def test_missing_year_drops_customer(spark):
    t = R.txn(spark, [
        {"ugc_id": 1, "visit_date": "2016-05-01"}, {"ugc_id": 1, "visit_date": "2017-05-01"},
        {"ugc_id": 1, "visit_date": "2018-01-01"},
        {"ugc_id": 2, "visit_date": "2016-05-01"}, {"ugc_id": 2, "visit_date": "2018-01-01"},
    ])
    out = customers.three_year_active_spend(t)
    assert collect(out, "cust_id", "spend_total", "decile") == [(1, Decimal("30.00"), 1)]


def test_tied_top_subcategories_both_labelled(spark):
    t = R.txn(spark, [
        {"subcat": "A", "amount": "10.00"}, {"subcat": "B", "amount": "10.00"},
        {"subcat": "C", "amount": "0.99"}, {"subcat": "D", "amount": "1.00"},
    ])
    out = products.subcat_share_of_top(t)
    assert collect(out, "subcat", "subcat_sale_desc") == [
        ("A", "TOP Sub Category"), ("B", "TOP Sub Category"), ("D", "ATLEAST 1/10 of Top subcat")
    ]


def test_date_in_one_channel_only_is_null_filled(spark):
    t = R.txn(spark, [
        {"channel": "DOTCOM", "visit_date": "2018-03-10", "group_order_nbr": 1},
        {"channel": "STORE", "visit_date": "2018-03-11", "visit_nbr": 4, "store_nbr": 1},
    ])
    out = revenue.daily_channel_trend(t, layout="wide")
    rows = [tuple(r) for r in out.collect()]
    assert [(str(r[0]), r[2], r[4]) for r in rows] == [("2018-03-10", 1, None), ("2018-03-11", None, 1)]


def test_repeated_lines_do_not_change_sums(spark):
    t = R.txn(spark, [{"line_id": 1, "amount": "3.00"}, {"line_id": 1, "amount": "3.00"}, {"line_id": 2, "amount": "4.00"}])
    out = revenue.weekly_mdse_sales(t).first()
    assert (out.lines, out.sales) == (2, Decimal("7.00"))


def test_rows_after_as_of_never_counted(spark):
    t = R.txn(spark, [
        {"channel": "OG", "ugc_id": 1, "visit_date": "2018-03-30"},
        {"channel": "OG", "ugc_id": 2, "visit_date": "2018-04-02"},
        {"channel": "OG", "ugc_id": 3, "visit_date": "2014-01-01"},
        {"channel": "OG", "ugc_id": 3, "visit_date": "2018-01-01"},
    ])
    out = customers.rolling_new_repeat(t)
    assert collect(out, "customer_type", "customers") == [("NEW", 2)]


def test_reactivation_needs_a_full_year_gap(spark):
    t = R.txn(spark, [
        {"ugc_id": 1, "visit_date": "2016-03-01", "group_order_nbr": 1},
        {"ugc_id": 1, "visit_date": "2017-03-01", "group_order_nbr": 2},   # 365 days later
        {"ugc_id": 2, "visit_date": "2016-03-02", "group_order_nbr": 3},
        {"ugc_id": 2, "visit_date": "2017-03-01", "group_order_nbr": 4},   # 364 days later
        {"ugc_id": 3, "visit_date": "2017-03-01", "group_order_nbr": 5},   # first order ever
        {"ugc_id": 3, "visit_date": "2017-03-01", "group_order_nbr": 6},   # same day
    ])
    out = churn.reactivated_customers(t, fy=2018).collect()
    assert [(r.fiscal_month, r.active_customers, r.new_customers, r.reactivated_customers) for r in out] == [
        (2, 3, 1, 1)
    ]


def test_store_retention_counts_each_customer_once(spark):
    t = R.txn(spark, [
        {"channel": "STORE", "individual_id": 1, "store_nbr": 5, "visit_date": "2016-05-01"},
        {"channel": "STORE", "individual_id": 1, "store_nbr": 5, "visit_date": "2016-06-01"},
        {"channel": "STORE", "individual_id": 1, "store_nbr": 5, "visit_date": "2017-05-01"},
        {"channel": "STORE", "individual_id": 2, "store_nbr": 5, "visit_date": "2016-05-01"},
        {"channel": "STORE", "individual_id": 3, "store_nbr": 5, "visit_date": "2017-07-01"},
        {"channel": "STORE", "individual_id": 3, "store_nbr": 6, "visit_date": "2017-07-01"},
        {"channel": "STORE", "individual_id": 4, "store_nbr": None, "visit_date": "2017-07-01"},
    ])
    out = stores.store_retention(t, fy=2018)
    assert collect(out, "store_nbr", "last_year_customers", "retained_customers", "new_customers",
                   "retention_rate") == [(5, 2, 1, 1, 0.5), (6, 0, 0, 1, None)]


def test_same_day_orders_follow_each_other_after_zero_days(spark):
    t = R.txn(spark, [
        {"ugc_id": 1, "visit_date": "2016-01-10", "group_order_nbr": 1},
        {"ugc_id": 1, "visit_date": "2016-01-10", "group_order_nbr": 2},
        {"ugc_id": 1, "visit_date": "2016-02-19", "group_order_nbr": 3},   # 40 days later
        {"ugc_id": 2, "visit_date": "2016-06-01", "group_order_nbr": 4},   # never again
        {"ugc_id": 3, "visit_date": "2017-12-01", "group_order_nbr": 5},   # too recent to count
    ])
    out = churn.next_order_interval(t, as_of="2018-03-31")
    assert collect(out, "txn_number", "orders", "reordered_share", "within_30_share", "within_90_share") == [
        (1, 2, 0.5, 0.5, 0.5), (2, 1, 1.0, 0.0, 1.0), (3, 1, 0.0, 0.0, 0.0)
    ]


def test_hierarchy_reads_the_lines_once_and_leaves_out_places_without_a_name(spark):
    made = [
        {"line_id": 1, "subcat": "Pans", "cat": "Kitchen"},
        {"line_id": 1, "subcat": "Pans", "cat": "Kitchen"},  # delivered twice
        {"line_id": 2, "subcat": " pans", "cat": "KITCHEN"},
        {"line_id": 3, "subcat": "Pans", "cat": "Kitchen"},
        {"line_id": 4, "subcat": "Pans", "cat": None},
        {"line_id": 5, "subcat": "Pots", "cat": None},
        {"line_id": 6, "subcat": None, "cat": "kitchen"},
        {"line_id": 7, "subcat": None, "cat": "kitchen"},
        {"line_id": 8, "subcat": "Lids", "cat": "kitchen", "dept": None},
        {"line_id": 9, "subcat": "", "cat": "KITCHEN", "dept": " home "},
    ]
    read = spark.sparkContext.accumulator(0)

    def seen(row):
        read.add(1)
        return row

    lines = spark.createDataFrame(R.txn(spark, made).rdd.map(seen), tables.TXN_LINES)
    got = sorted(map(tuple, merchandise.merchandise_hierarchy(lines).collect()))
    # Lines without a subcategory still count for the spelling of their category.
    assert got == [("", "kitchen", "HOME", 50000, 1, 0), ("Pans", "kitchen", "HOME", 50000, 4, 1)]
    assert read.value == len(made)
    assert merchandise.merchandise_hierarchy(lines.where("false")).count() == 0
