"""Structured Streaming loads of arriving sales lines."""

from starmart.streaming.sales import (
    daily_sales,
    fact_from_stream,
    read_sales_stream,
    start_clean_sales,
    start_daily_sales,
    start_fact_sales,
    start_orphan_counts,
)

__all__ = [
    "daily_sales",
    "fact_from_stream",
    "read_sales_stream",
    "start_clean_sales",
    "start_daily_sales",
    "start_fact_sales",
    "start_orphan_counts",
]
