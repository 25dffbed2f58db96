"""Column-level helpers: time keys, cycle and month text, keys and fixed lookups."""

from ledgerflow.functions.keys import code_digits, surrogate_key
from ledgerflow.functions.lookups import SERVICE_NAMES, V4_USAGE_SERVICES, WALLET_NAMES, lookup
from ledgerflow.functions.timekeys import (
    LOCAL_TZ,
    cycle_date,
    cycle_month,
    cycle_of,
    date_id,
    lookback_cursor,
    month_key,
    month_start_utc,
    parse_utc_instant,
    shift_month,
    to_local,
    to_utc,
)

__all__ = [
    "LOCAL_TZ", "SERVICE_NAMES", "V4_USAGE_SERVICES", "WALLET_NAMES", "code_digits", "cycle_date", "cycle_month",
    "cycle_of", "date_id", "lookback_cursor", "lookup", "month_key", "month_start_utc",
    "parse_utc_instant", "shift_month", "surrogate_key", "to_local", "to_utc",
]
