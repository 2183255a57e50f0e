"""Small hand-built tables for the marts, with expected results worked out by hand.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from martlane import schemas


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def calendar_rows(start="2024-01-01", end="2024-01-31"):
    d0, d1 = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    rows = []
    d = d0
    while d <= d1:
        rows.append((d, d.year, (d.month - 1) // 3 + 1, d.month, d.strftime("%B"), d.isoweekday(), d.strftime("%A"), d.isoweekday() >= 6, False))
        d += dt.timedelta(days=1)
    return rows


def product_rows():
    def p(pid, price):
        return (pid, f"Item {pid}", "Books", "Fiction", Decimal(price), Decimal("1.00"), "Acme", "Supplier A", ts("2023-01-01 00:00:00"))

    return [p(10, "10.00"), p(20, "25.50"), p(30, "99.99"), p(40, "30.00")]


def user_rows():
    def u(uid):
        return (uid, f"user{uid}", f"u{uid}@example.com", "Ann", "Lee", 30, "Female", "USA", "Springfield",
                dt.date(2023, 1, 1), True, ts("2023-01-01 00:00:00"))

    return [u(1), u(2), u(3), u(4)]


def activity_rows():
    def a(log_id, user_id, session, url, t, rt):
        return (log_id, user_id, session, url, "page_view", ts(t), "10.0.0.1", "agent", rt, 200, ts(t))

    return [
        a(1, 1, "s1", "/product/10", "2024-01-15 00:00:00", 1200),
        a(2, 1, "s1", "/cart", "2024-01-15 00:10:00", 799),
        a(3, 1, "s2", "/product/30", "2024-01-15 12:00:00", None),
        a(4, 2, "s3", "/products", "2024-01-15 23:59:59", 500),
        a(5, 2, "s3", "/product/10", "2024-01-16 00:00:00", 700),
        a(6, 2, "s4", "/product/", "2024-01-15 09:00:00", 1501),
        a(7, 4, None, "/home", "2024-01-15 08:00:00", 2000),
        a(8, 1, "s5", "/home", "2025-01-01 08:00:00", 100),
    ]


def transaction_rows():
    def t(tid, uid, pid, price, total, when, status):
        return (tid, uid, pid, 1, Decimal(price), total, ts(when), "PayPal", status, "1 Road\nTown", ts(when))

    return [
        t(1, 1, 10, "10.00", "20.00", "2024-01-15 00:11:00", "Completed"),
        t(2, 1, 10, "9.00", "9.00", "2024-01-15 13:00:00", "Completed"),
        t(3, 3, 20, "25.50", "76.50", "2024-01-15 10:00:00", "Completed"),
        t(4, 2, 30, "99.99", "99.99", "2024-01-15 11:00:00", "Refunded"),
        t(5, 2, 10, "10.00", "10.00", "2024-01-16 00:05:00", "Completed"),
    ]


def click_rows():
    def c(cid, pid, when):
        return (cid, 1, pid, "product", ts(when), "direct", "Desktop", "Firefox", 30, ts(when))

    return [c(1, 10, "2024-01-15 00:01:00"), c(2, 10, "2024-01-15 09:01:00"), c(3, 20, "2024-01-16 00:01:00")]


def write_tables(spark, folder: str, overrides: dict | None = None) -> str:
    """Write the fixture as raw Parquet tables under ``folder``; return it."""
    rows = {
        "calendar_days": calendar_rows(),
        "shop_products": product_rows(),
        "shop_users": user_rows(),
        "activity_logs": activity_rows(),
        "shop_transactions": transaction_rows(),
        "clickstream": click_rows(),
    }
    rows.update(overrides or {})
    for name, data in rows.items():
        spark.createDataFrame(data, schemas.RAW[name]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
