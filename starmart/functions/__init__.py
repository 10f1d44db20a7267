"""Column expressions used by the cleaning steps; all are native Spark expressions."""

from starmart.functions.dates import (
    ISO_DATE_TIME,
    null_future_dates,
    parse_date_lenient,
    parse_yyyymmdd,
    run_start,
    timestamp_literal,
)
from starmart.functions.keys import (
    category_id_from_key,
    product_number_from_key,
    remove_key_separators,
    strip_key_prefix,
)
from starmart.functions.money import (
    default_cost,
    invalid_price,
    invalid_sales,
    recomputed_sales,
    repair_price,
    repair_sales,
    round_money,
)
from starmart.functions.text import (
    UNKNOWN,
    WHITESPACE,
    decode,
    decode_crm_gender,
    decode_erp_gender,
    decode_marital_status,
    decode_product_line,
    is_blank,
    prefer,
    standardize_country,
    strip,
)

__all__ = [
    "ISO_DATE_TIME",
    "UNKNOWN",
    "WHITESPACE",
    "category_id_from_key",
    "decode",
    "decode_crm_gender",
    "decode_erp_gender",
    "decode_marital_status",
    "decode_product_line",
    "default_cost",
    "invalid_price",
    "invalid_sales",
    "is_blank",
    "null_future_dates",
    "parse_date_lenient",
    "parse_yyyymmdd",
    "prefer",
    "product_number_from_key",
    "recomputed_sales",
    "remove_key_separators",
    "repair_price",
    "repair_sales",
    "round_money",
    "run_start",
    "standardize_country",
    "strip",
    "strip_key_prefix",
    "timestamp_literal",
]
