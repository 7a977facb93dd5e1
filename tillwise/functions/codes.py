"""Column expressions for stock codes and comma-separated sets of codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, array_join, sort_array, split

# Stock codes for postage, fees and adjustments rather than products. Matched exactly.
NON_PRODUCT_CODES = (
    "POST",
    "D",
    "DOT",
    "M",
    "CRUK",
    "C2",
    "S",
    "A",
    "B",
    "P",
    "ADJUST",
    "AMAZONFEE",
    "BANK CHARGES",
    "CASH",
    "DCGS",
    "DISCOUNT",
    "FEES",
    "FW",
    "GIFT",
    "GOWARE",
    "INVOICE",
    "MANUAL",
    "MISSING",
    "PADS",
    "PAID",
    "PB",
    "PC",
    "READYMADE",
    "REC",
    "SPARE",
    "TEST",
    "VOUCHER",
    "SM",
)


def is_product(code: Column) -> Column:
    """Return whether a stock code identifies a product."""
    return ~code.isin(*NON_PRODUCT_CODES)


def join_codes(codes: Column | str) -> Column:
    """Join an array of codes into a comma-separated string."""
    return array_join(codes, ",")


def split_codes(text: Column | str) -> Column:
    """Split comma-separated codes into an array, preserving order."""
    return split(text, ",")


def parse_code_set(text: Column | str) -> Column:
    """Parse comma-separated codes into a sorted, deduplicated array."""
    return sort_array(array_distinct(split_codes(text)))
