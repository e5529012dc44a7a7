"""Small table builders for unit tests."""

from __future__ import annotations

import datetime as dt

LINE_SCHEMA = (
    "invoice_no string, stock_code string, description string, quantity bigint, invoice_date timestamp_ntz, "
    "unit_price double, customer_id double, country string, loaded_at timestamp_ntz"
)
CLEAN_SCHEMA = (
    "customer_id string, invoice_no string, stock_code string, description string, quantity bigint, "
    "unit_price double, invoice_date timestamp_ntz, country string, total_sales double"
)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def line(inv, code, qty, when, price, cust, country="UK", desc="Item", loaded=None):
    when_ts = ts(when) if isinstance(when, str) else when
    return (inv, code, desc, qty, when_ts, price, cust, country, loaded or when_ts)


def clean_line(cust, inv, when, total, qty=1, code="A"):
    return (cust, inv, code, "Item", qty, float(total) / qty, ts(when), "UK", float(total))
