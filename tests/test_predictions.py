"""Recommendations, forecasts, breaks, attribution and sketches against plain versions and later sales."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import numpy as np
import pytest

from omnilens.plans import lifetimes, merchandise, series, vehicles
from omnilens.sources import tables
from tests import rows
from tests.compare import duck
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def sf01() -> str:
    return os.path.join(data_dir(), "sf0.1")


def test_recommendations_find_a_third_of_what_best_sellers_find(spark, sf01):
    con = duck(sf01)
    lists = merchandise.subcat_recommendations_query(spark, sf01).toPandas()
    con.register("lists", lists)
    con.execute("""
        CREATE TABLE bought AS SELECT DISTINCT ugc_id, trim(subcat) AS subcat, visit_date <= DATE '2018-03-31' AS known
        FROM txn_lines WHERE channel IN ('DOTCOM', 'OG') AND ugc_id IS NOT NULL AND qty > 0 AND visit_date <= DATE '2018-06-29'""")
    best = con.sql("""
        WITH pop AS (SELECT subcat, count(*) AS n FROM bought WHERE known GROUP BY ALL),
        c AS (SELECT DISTINCT ugc_id FROM lists),
        r AS (SELECT ugc_id, subcat, row_number() OVER (PARTITION BY ugc_id ORDER BY n DESC, subcat) AS rank
              FROM c CROSS JOIN pop ANTI JOIN (SELECT * FROM bought WHERE known) b USING (ugc_id, subcat))
        SELECT count(*) FROM r JOIN (SELECT * FROM bought WHERE NOT known) b USING (ugc_id, subcat) WHERE rank <= 10""").fetchall()[0][0]
    hits = con.sql("SELECT count(*) FROM lists JOIN (SELECT * FROM bought WHERE NOT known) b USING (ugc_id, subcat)").fetchall()[0][0]
    known = con.sql("SELECT count(*) FROM lists JOIN (SELECT * FROM bought WHERE known) b USING (ugc_id, subcat)").fetchall()[0][0]
    assert known == 0 and best > 100 and hits > best / 3
    ranks = lists.groupby("ugc_id")["rank"].agg(list).map(sorted)
    left = con.sql("""
        SELECT ugc_id, least(10, (SELECT count(DISTINCT subcat) FROM bought WHERE known) - count(*))
        FROM bought WHERE known GROUP BY ugc_id""").fetchall()
    left = dict(left)
    assert all(r == list(range(1, left[c] + 1)) for c, r in ranks.items())


def test_recommendations_rest_on_own_purchases(spark):
    pairs = [(1, "tent"), (1, "stove"), (2, "tent"), (2, "stove"), (3, "tent"), (4, "doll"), (5, "doll"), (6, "doll"), (6, "kite"), (7, " kite ")]
    lines = rows.txn(spark, [{"ugc_id": c, "subcat": s} for c, s in pairs])
    first = {r.ugc_id: r.subcat for r in merchandise.subcat_recommendations(lines, k=2).collect() if r.rank == 1}
    assert (first[3], first[7]) == ("stove", "doll")
    assert merchandise.subcat_recommendations(lines.where("false")).count() == 0


def test_forecast_is_no_worse_than_last_year(spark, sf01):
    con = duck(sf01)
    con.register("f", series.store_demand_forecast_query(spark, sf01).toPandas())
    error, naive, sold, least = con.sql("""
        WITH l AS (SELECT DISTINCT line_id, store_nbr, dept, visit_date, qty FROM txn_lines WHERE channel = 'STORE' AND store_nbr IS NOT NULL),
        a AS (SELECT f.store_nbr, f.dept, f.week_start, any_value(forecast_units) AS guess,
                     coalesce(sum(qty) FILTER (WHERE date_diff('day', f.week_start::DATE, visit_date) BETWEEN 0 AND 6), 0) AS now,
                     coalesce(sum(qty) FILTER (WHERE date_diff('day', f.week_start::DATE, visit_date) BETWEEN -364 AND -358), 0) AS before
              FROM f LEFT JOIN l USING (store_nbr, dept) GROUP BY ALL)
        SELECT sum((guess - now) ** 2), sum((before - now) ** 2), sum(now), min(guess) FROM a""").fetchall()[0]
    assert sold > 1000 and least >= 0
    assert error <= naive


def test_breaks_of_small_series():
    def cost(values, starts, shortest):
        spans = list(zip(starts, [*starts[1:], len(values)], strict=True))
        v = np.mean(np.diff(values) ** 2) / 2
        within = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in spans)
        return within + 3 * v * np.log(len(values)) * (len(spans) - 1) if all(b - a >= shortest for a, b in spans) else np.inf

    random = np.random.default_rng(4)
    for _ in range(30):
        values = random.normal(size=12) + np.repeat(random.integers(0, 5, 3), 4)
        cuts = [[0, *c] for n in range(4) for c in itertools.combinations(range(1, 12), n)]
        assert series.best_spans(values, 3) == min(cuts, key=lambda c: (round(cost(values, c, 3), 9), len(c)))
    assert series.best_spans(np.full(400, 7.3)) == [0]
    assert series.best_spans(np.r_[np.zeros(100), np.full(80, 5.0)] + random.normal(size=180) / 5) == [0, 100]


def test_attribution_equals_walking_the_paths(spark, sf0001):
    lines = tables.txn_lines(spark, sf0001)
    steps = {(r["here"], r["there"]): r["count"] for r in vehicles.path_steps(lines, "2018-03-31", 365).collect()}

    def reached(without=None):
        here = {vehicles.START: 1.0}
        kept = 0.0
        for _ in range(3000):
            there: dict[str, float] = {}
            for (a, b), n in steps.items():
                if a in here and b != without:
                    there[b] = there.get(b, 0) + here[a] * n / sum(m for (x, _), m in steps.items() if x == a)
            kept += there.pop(vehicles.KEPT, 0)
            there.pop(vehicles.LOST, 0)
            here = there
            if sum(here.values()) < 1e-12:
                break
        return kept

    whole = reached()
    rows_found = vehicles.vehicle_attribution(lines).collect()
    for row in rows_found:
        mark = vehicles.NONE if row.mkt_veh is None else f"={row.mkt_veh}"
        assert row.removal_effect == pytest.approx(1 - reached(mark) / whole, abs=1e-6)
    kept = sum(n for (_, there), n in steps.items() if there == vehicles.KEPT)
    assert sum(r.credited_customers for r in rows_found) == pytest.approx(kept)
    assert vehicles.vehicle_attribution(lines.where("false")).count() == 0


def test_combinations_equal_plain_counting(spark, sf0001):
    baskets: dict[tuple, set] = {}
    found = duck(sf0001).sql("""
        SELECT channel, visit_date, coalesce(group_order_nbr, visit_nbr), trim(subcat) FROM txn_lines
        WHERE qty > 0 AND visit_date BETWEEN DATE '2017-12-31' AND DATE '2018-03-31'""").fetchall()
    for *key, subcat in found:
        baskets.setdefault(tuple(key), set()).add(subcat)
    held: dict[tuple, int] = {}
    for items in baskets.values():
        for size in (1, 3, 4):
            for some in itertools.combinations(sorted(items), size):
                held[some] = held.get(some, 0) + 1
    total = len(baskets)
    want = {s: n for s, n in held.items() if len(s) > 2 and n >= max(2, total / 500)}
    got = {tuple(r.subcats): r for r in merchandise.basket_combinations_query(spark, sf0001).collect()}
    assert want and {s: r.baskets for s, r in got.items() if len(s) < 5} == want
    for s, r in got.items():
        assert r.lift == pytest.approx(r.baskets / total / np.prod([held[(x,)] / total for x in s]))


def test_customers_of_any_period(spark, sf01):
    exact = duck(sf01)
    for r in lifetimes.customers_any_period_query(spark, sf01).collect()[::10]:
        dotcom, og, store, either = exact.execute("""
            SELECT count(DISTINCT ugc_id) FILTER (WHERE channel = 'DOTCOM'), count(DISTINCT ugc_id) FILTER (WHERE channel = 'OG'),
                   count(DISTINCT individual_id) FILTER (WHERE channel = 'STORE'), count(DISTINCT ugc_id) FILTER (WHERE channel <> 'STORE')
            FROM txn_lines WHERE visit_date BETWEEN ? AND ?""", [r.period_start, r.period_end]).fetchone()
        assert [r.dotcom_customers, r.og_customers, r.store_customers] == pytest.approx([dotcom, og, store], rel=0.05)
        assert abs(r.both_customers - (dotcom + og - either)) <= 0.05 * either
    sketches = lifetimes.daily_customer_sketches(tables.txn_lines(spark, sf01))
    none = lifetimes.customers_any_period(sketches, [(dt.date(1999, 1, 1), dt.date(1999, 2, 1))]).collect()
    assert [tuple(r)[2:] for r in none] == [(0.0, 0.0, 0.0, 0.0)]


def test_sample_of_customers(spark, sf01):
    con = duck(sf01)
    con.register("s", lifetimes.customer_sample_query(spark, sf01).toPandas())
    n = con.sql("SELECT count(DISTINCT ugc_id) FROM txn_lines").fetchall()[0][0]
    drawn, lines, ids = con.sql("SELECT count(DISTINCT ugc_id), count(*), count(DISTINCT line_id) FROM s").fetchall()[0]
    assert abs(drawn - n * 0.01) <= 5 * (n * 0.01 * 0.99) ** 0.5 + 1
    assert lines == ids == con.sql("SELECT count(DISTINCT line_id) FROM txn_lines WHERE ugc_id IN (SELECT ugc_id FROM s)").fetchall()[0][0]
