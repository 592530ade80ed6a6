"""The merchandise hierarchy, what moves its sales, and what is bought together."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from omnilens.functions import calendar as cal
from omnilens.functions.keys import ONLINE_CHANNELS, order_key
from omnilens.operators import distinct_lines, first_by
from omnilens.session import ensure_checkpoint_dir, run_folder
from omnilens.sources import tables

LEVELS = ["subcat", "cat", "dept"]
# Similarities between subcategories that are held at once.
PAIRS = 2_000_000


def trimmed(name: str) -> Column:
    return F.trim(F.col(name))


# ------------------------------------------------------------- hierarchy


def merchandise_hierarchy(txn: DataFrame) -> DataFrame:
    """One place for each subcategory, and how many of its lines say otherwise.

    Names are compared without outer spaces and without regard to case.  A
    subcategory's place is the one most of its lines have, ties going to the
    lowest level number, then to department and category in code-point order;
    each name is shown in the spelling of most lines.

    This is an action: it checkpoints how many lines there are of each spelled place.
    """
    ensure_checkpoint_dir(txn.sparkSession)
    lines = distinct_lines(txn, [*LEVELS, "mdse_l0"]).groupBy(*LEVELS, "mdse_l0").count()
    # Places, totals and spellings all come from these few rows; without the checkpoint each would read and shuffle all lines.
    lines = lines.checkpoint()
    lines = lines.select(*[trimmed(c).alias(c) for c in LEVELS], *[F.lower(trimmed(c)).alias(f"_{c}") for c in LEVELS], "mdse_l0", "count")
    places = lines.groupBy("_subcat", "_cat", "_dept", "mdse_l0").agg(F.sum("count").alias("n"))
    best = first_by(places, ["_subcat"], [-F.col("n"), F.col("mdse_l0"), F.col("_dept"), F.col("_cat")], ["_cat", "_dept", "mdse_l0", "n"])
    out = best.join(lines.groupBy("_subcat").agg(F.sum("count").alias("lines")), "_subcat")
    for level in LEVELS:
        spellings = lines.groupBy(f"_{level}", level).agg(F.sum("count").alias("said"))
        out = out.join(first_by(spellings, [f"_{level}"], [-F.col("said"), F.col(level)], [level]), f"_{level}")
    return out.select(*LEVELS, "mdse_l0", "lines", (F.col("lines") - F.col("n")).alias("misplaced_lines"))


def build_merchandise_hierarchy_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the hierarchy as a table and return it."""
    path = run_folder(spark, "merchandise_hierarchy")
    merchandise_hierarchy(tables.txn_lines(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


BUILD_MERCHANDISE_HIERARCHY_SQL = """
WITH l AS (SELECT DISTINCT line_id, trim(subcat) AS subcat, trim(cat) AS cat, trim(dept) AS dept, mdse_l0 FROM txn_lines),
p AS (SELECT lower(subcat) AS s, lower(cat) AS c, lower(dept) AS d, mdse_l0, count(*) AS n FROM l GROUP BY ALL),
b AS (SELECT *, sum(n) OVER (PARTITION BY s) AS total,
             row_number() OVER (PARTITION BY s ORDER BY n DESC, mdse_l0, d, c) AS r FROM p),
ss AS (SELECT lower(subcat) AS k, subcat AS v, row_number() OVER (PARTITION BY lower(subcat) ORDER BY count(*) DESC, subcat) AS r FROM l GROUP BY subcat),
sc AS (SELECT lower(cat) AS k, cat AS v, row_number() OVER (PARTITION BY lower(cat) ORDER BY count(*) DESC, cat) AS r FROM l GROUP BY cat),
sd AS (SELECT lower(dept) AS k, dept AS v, row_number() OVER (PARTITION BY lower(dept) ORDER BY count(*) DESC, dept) AS r FROM l GROUP BY dept)
SELECT ss.v AS subcat, sc.v AS cat, sd.v AS dept, b.mdse_l0, CAST(b.total AS BIGINT) AS lines, CAST(b.total - b.n AS BIGINT) AS misplaced_lines
FROM b JOIN ss ON ss.k = b.s AND ss.r = 1 JOIN sc ON sc.k = b.c AND sc.r = 1 JOIN sd ON sd.k = b.d AND sd.r = 1
WHERE b.r = 1
"""


# ----------------------------------------------------------- sales change


def sales_change_drivers(txn: DataFrame, as_of: str | dt.date = "2018-03-31") -> DataFrame:
    """Each department's change in yearly sales, split by what caused it.

    Subcategories sold in both years change by units (at last year's price) and
    by price (at this year's units); all others are a change of range.  The
    three effects add up to the whole change.
    """
    first, last = cal.rolling_bounds(as_of, 730)
    rows = txn.where(cal.in_range("visit_date", first, last))
    rows = distinct_lines(rows, ["channel", "dept", "subcat", "visit_date", "qty", "total_auth_amount"])
    now = cal.days_before("visit_date", as_of) <= 365

    def yearly(value: str, kind: str) -> list[Column]:
        sides = (("new", now), ("old", ~now))
        return [F.coalesce(F.sum(F.when(side, F.col(value))), F.lit(0)).cast(kind).alias(f"{value}_{n}") for n, side in sides]

    by = rows.groupBy("channel", "dept", trimmed("subcat").alias("subcat")).agg(
        *yearly("qty", "bigint"), *yearly("total_auth_amount", "decimal(28,2)")
    )
    new, old = F.col("total_auth_amount_new"), F.col("total_auth_amount_old")
    units, before = F.col("qty_new"), F.col("qty_old")
    goes_on = (units > 0) & (before > 0)
    price, price_before = new.cast("double") / units, old.cast("double") / before
    zero = F.lit(0.0)
    return by.groupBy("channel", "dept").agg(
        F.sum(old).cast("decimal(28,2)").alias("sales_last_year"),
        F.sum(new).cast("decimal(28,2)").alias("sales_this_year"),
        F.coalesce(F.sum(F.when(goes_on, (units - before) * price_before)), zero).alias("volume_effect"),
        F.coalesce(F.sum(F.when(goes_on, (price - price_before) * units)), zero).alias("price_effect"),
        F.coalesce(F.sum(F.when(~goes_on, new - old)), F.lit(0)).cast("decimal(28,2)").alias("range_effect"),
    )


def sales_change_drivers_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_change_drivers(tables.txn_lines(spark, tables_dir))


SALES_CHANGE_DRIVERS_SQL = """
WITH l AS (SELECT DISTINCT line_id, channel, dept, trim(subcat) AS subcat, qty, total_auth_amount,
                  date_diff('day', visit_date, DATE '2018-03-31') <= 365 AS now
           FROM txn_lines WHERE visit_date BETWEEN DATE '2018-03-31' - 730 AND DATE '2018-03-31'),
s AS (SELECT channel, dept, subcat, coalesce(sum(qty) FILTER (WHERE now), 0) AS u1, coalesce(sum(qty) FILTER (WHERE NOT now), 0) AS u0,
             coalesce(sum(total_auth_amount) FILTER (WHERE now), 0) AS s1, coalesce(sum(total_auth_amount) FILTER (WHERE NOT now), 0) AS s0
      FROM l GROUP BY ALL)
SELECT channel, dept, CAST(sum(s0) AS DECIMAL(28,2)) AS sales_last_year, CAST(sum(s1) AS DECIMAL(28,2)) AS sales_this_year,
       coalesce(sum(CAST(u1 - u0 AS DOUBLE) * CAST(s0 AS DOUBLE) / u0) FILTER (WHERE u1 > 0 AND u0 > 0), 0) AS volume_effect,
       coalesce(sum((CAST(s1 AS DOUBLE) / u1 - CAST(s0 AS DOUBLE) / u0) * u1) FILTER (WHERE u1 > 0 AND u0 > 0), 0) AS price_effect,
       CAST(coalesce(sum(s1 - s0) FILTER (WHERE NOT (u1 > 0 AND u0 > 0)), 0) AS DECIMAL(28,2)) AS range_effect
FROM s GROUP BY ALL
"""


# ------------------------------------------------------ basket combinations


def basket_combinations(txn: DataFrame, as_of: str | dt.date = "2018-03-31", days: int = 90, one_in: int = 500) -> DataFrame:
    """Sets of three or more subcategories that many baskets hold, with their lift over chance.

    Spark's FP-growth builds prefix trees split by item, so no task sees all
    baskets.  ``lift`` is the share of baskets with the set over the product of
    the shares of its members.
    """
    rows = txn.where((F.col("qty") > 0) & cal.in_range("visit_date", *cal.rolling_bounds(as_of, days)))
    baskets = rows.groupBy("channel", "visit_date", order_key().alias("order_key")).agg(F.collect_set(trimmed("subcat")).alias("items"))
    baskets = baskets.select("items").persist()
    total = baskets.count()
    least = max(2, -(-total // one_in))
    # Half a basket less keeps rounding from moving the threshold.
    found = FPGrowth(minSupport=min(1.0, (least - 0.5) / max(total, 1))).fit(baskets).freqItemsets
    sets = found.where(F.size("items") > 2).select(F.array_sort("items").alias("subcats"), F.col("freq").alias("baskets"))
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("freq") / total).alias("own"))
    chance = sets.select("subcats", "baskets", F.explode("subcats").alias("item")).join(single, "item")
    share = F.col("baskets") / total
    out = chance.groupBy("subcats", "baskets").agg(F.product("own").alias("chance"))
    return out.select("subcats", "baskets", share.alias("share"), (share / F.col("chance")).alias("lift"))


def basket_combinations_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basket_combinations(tables.txn_lines(spark, tables_dir))


# ------------------------------------------------------- recommendations


def subcat_recommendations(txn: DataFrame, as_of: str | dt.date = "2018-03-31", k: int = 10, active_days: int = 365) -> DataFrame:
    """``k`` subcategories for every active online customer that it has not bought yet.

    Two subcategories are as similar as the customers who bought both are many,
    against those who bought either (cosine).  A subcategory's score for a
    customer is the sum of its similarities to what the customer has bought, so
    equal purchases give equal lists; ties go to the one with more buyers, then
    by name.  Similarities are held for a bounded number of subcategories at a
    time; the best of all parts make the list.
    """
    day = cal.as_date(as_of)
    rows = txn.where(F.col("channel").isin(*ONLINE_CHANNELS) & F.col("ugc_id").isNotNull() & (F.col("qty") > 0) & (F.col("visit_date") <= F.lit(day)))
    bought = rows.groupBy("ugc_id", trimmed("subcat").alias("subcat")).agg(F.max("visit_date").alias("last"))
    buyers = bought.groupBy("subcat").count().orderBy(F.desc("count"), "subcat").collect()
    place = {r["subcat"]: i for i, r in enumerate(buyers)}
    spark, size = txn.sparkSession, len(buyers)
    if not size:
        return spark.createDataFrame([], "ugc_id long, rank int, subcat string")
    places = F.broadcast(spark.createDataFrame(list(place.items()), "subcat string, item int"))
    baskets = bought.join(places, "subcat").groupBy("ugc_id").agg(F.collect_list("item").alias("items"), F.max("last").alias("last"))
    baskets = baskets.persist()
    popular = np.array([r["count"] for r in buyers], float)

    def taken(frame: pd.DataFrame) -> np.ndarray:
        held = np.zeros((len(frame), size), np.float32)
        held[np.repeat(np.arange(len(frame)), frame["items"].map(len)), np.concatenate(frame["items"].to_list())] = 1
        return held

    parts, step = [], max(1, PAIRS // size)
    for start in range(0, size, step):
        end = min(start + step, size)

        def together(frames: Iterator[pd.DataFrame], start: int = start, end: int = end) -> Iterator[pd.DataFrame]:
            both = np.zeros((size, end - start))
            for frame in frames:
                for at in range(0, len(frame), 1000):
                    held = taken(frame[at : at + 1000])
                    both += held.T @ held[:, start:end]
            one, other = np.nonzero(both)
            yield pd.DataFrame({"one": one, "other": other + start, "n": both[one, other].astype(np.int64)})

        pairs = baskets.mapInPandas(together, "one long, other long, n long").groupBy("one", "other").agg(F.sum("n").alias("n")).toPandas()
        alike = np.zeros((size, end - start), np.float32)
        alike[pairs["one"], pairs["other"] - start] = pairs["n"] / np.sqrt(popular[pairs["one"]] * popular[pairs["other"]])
        shared = spark.sparkContext.broadcast(alike)

        def best(frames: Iterator[pd.DataFrame], start: int = start, end: int = end, shared=shared) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for at in range(0, len(frame), 1000):
                    some = frame[at : at + 1000]
                    held = taken(some)
                    score = np.where(held[:, start:end] > 0, -1, np.round(held @ shared.value, 4))
                    order = np.argsort(-score, axis=1, kind="stable")[:, :k]
                    found = np.take_along_axis(score, order, 1)
                    row, column = np.nonzero(found >= 0)
                    yield pd.DataFrame(
                        {"ugc_id": some["ugc_id"].to_numpy()[row], "item": order[row, column] + start, "score": found[row, column]}
                    )

        active = baskets.where(F.col("last") >= F.lit(day - dt.timedelta(days=active_days)))
        parts.append(active.select("ugc_id", "items").mapInPandas(best, "ugc_id long, item int, score double"))
    lists = parts[0]
    for part in parts[1:]:
        lists = lists.union(part)
    order = Window.partitionBy("ugc_id").orderBy(F.desc("score"), "item")
    ranked = lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(places, "item").select("ugc_id", "rank", "subcat")


def subcat_recommendations_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subcat_recommendations(tables.txn_lines(spark, tables_dir))
