"""DataFrame operators: dedup, version end dates, dense keys, lookups, checks, profiles."""

from starmart.operators.dedup import drop_null_keys, latest_per_key
from starmart.operators.lookup import key_condition, left_lookup, match_counts
from starmart.operators.surrogate import with_dense_key
from starmart.operators.versions import current_versions, open_version, with_end_date

__all__ = [
    "current_versions",
    "drop_null_keys",
    "key_condition",
    "latest_per_key",
    "left_lookup",
    "match_counts",
    "open_version",
    "with_dense_key",
    "with_end_date",
]
