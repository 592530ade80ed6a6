"""Small hand-built transaction and scan frames for edge-case tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from omnilens.sources import tables

_next_id = [1000]


def _d(value):
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def txn(spark, rows: list[dict]):
    """Transaction lines; unspecified columns get plain defaults."""
    out = []
    for r in rows:
        _next_id[0] += 1
        day = _d(r.get("visit_date", "2018-03-01"))
        channel = r.get("channel", "DOTCOM")
        fy = day.year + (1 if day.month >= 2 else 0)
        week = (day - dt.date(fy - 1, 2, 1)).days // 7 + 1
        rec = {
            "line_id": r.get("line_id", _next_id[0]),
            "visit_date": day,
            "channel": channel,
            "ugc_id": r.get("ugc_id", 1 if channel != "STORE" else None),
            "individual_id": r.get("individual_id", None),
            "household_id": r.get("household_id", None),
            "group_order_nbr": r.get("group_order_nbr", 500 if channel != "STORE" else None),
            "visit_nbr": r.get("visit_nbr", r.get("group_order_nbr", 500)),
            "store_nbr": r.get("store_nbr", None),
            "service_id": r.get("service_id", 8 if channel != "STORE" else None),
            "platform": r.get("platform", "APP" if channel != "STORE" else None),
            "mkt_veh": r.get("mkt_veh", "EMAIL" if channel != "STORE" else None),
            "mdse_l0": r.get("mdse_l0", 50000),
            "dept": r.get("dept", "HOME"),
            "cat": r.get("cat", "Kitchen"),
            "subcat": r.get("subcat", "Pans"),
            "qty": r.get("qty", 1),
            "total_auth_amount": Decimal(str(r.get("amount", "10.00"))),
            "retail_price": Decimal(str(r.get("retail_price", "10.00"))),
            "fiscal_year_nbr": r.get("fiscal_year_nbr", fy),
            "wm_week_nbr": r.get("wm_week_nbr", week),
            "loaded_at": dt.datetime.combine(day + dt.timedelta(days=1), dt.time(2, 0)),
        }
        out.append(tuple(rec[f.name] for f in tables.TXN_LINES.fields))
    return spark.createDataFrame(out, tables.TXN_LINES)


def scans(spark, rows: list[dict]):
    out = []
    for r in rows:
        _next_id[0] += 1
        price = r.get("retail_price", "5.00")
        out.append(
            (
                r.get("scan_id", _next_id[0]),
                r.get("customer", 1),
                r["store_nbr"],
                _d(r["visit_date"]),
                r["visit_nbr"],
                None if price is None else Decimal(str(price)),
            )
        )
    return spark.createDataFrame(out, tables.VISIT_SCANS)


def base(spark, rows: list[tuple]):
    """(ugc_id, channel, fp_dt, lp_dt) rows."""
    return spark.createDataFrame(
        [(u, c, _d(f), _d(l)) for u, c, f, l in rows], tables.CHANNEL_BASE
    )


def report_raw(spark, lines: list[str]):
    return spark.createDataFrame(
        [(i + 1, line) for i, line in enumerate(lines)], tables.STORE_REPORT_RAW
    )


__all__ = ["txn", "scans", "base", "report_raw"]
