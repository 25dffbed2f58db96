"""Time keys in the business's local zone.

Stored times are ``timestamp_ntz`` holding UTC.  The business reads them in
local time (UTC+7).  Every helper here names both zones explicitly, so no
result depends on the session time zone.

Three text encodings act as types: a billing cycle ``01-MM-YYYY`` (does not
sort by time), a month ``YYYY-MM`` (sorts as text) and a date id
``YYYY-MM-DD``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_TZ = "Asia/Ho_Chi_Minh"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant(value) -> Column:
    """A ``timestamp_ntz`` column of an instant given as text, a naive ``datetime`` or a column.

    A ``datetime`` is passed as its ISO text, so no session or process time
    zone ever shifts it.
    """
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("timestamp_ntz")


def to_local(ts: Column | str, tz: str = LOCAL_TZ) -> Column:
    """Local wall time of a UTC ``timestamp_ntz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), _col(ts))


def to_utc(ts: Column | str, tz: str = LOCAL_TZ) -> Column:
    """UTC ``timestamp_ntz`` of a local wall time."""
    return F.convert_timezone(F.lit(tz), F.lit("UTC"), _col(ts))


def date_id(local_ts: Column | str) -> Column:
    """``yyyy-MM-dd`` of a wall time (a date cast to text is ISO, with no formatter per row)."""
    return F.to_date(_col(local_ts)).cast("string")


def month_key(local_ts: Column | str) -> Column:
    """``yyyy-MM`` of a wall time or date."""
    return F.substring(date_id(local_ts), 1, 7)


def cycle_of(local_ts: Column | str) -> Column:
    """Billing cycle ``01-MM-yyyy`` of the month holding a wall time or date."""
    d = date_id(local_ts)
    return F.concat(F.lit("01-"), F.substring(d, 6, 2), F.lit("-"), F.substring(d, 1, 4))


def _parse_or_fail(text: Column, parsed: Column, what: str) -> Column:
    return F.when(text.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"malformed {what}: "), text))).otherwise(parsed)


def cycle_date(cycle: Column | str) -> Column:
    """First day of a ``01-MM-YYYY`` cycle as a date; malformed text is an error."""
    c = _col(cycle)
    return _parse_or_fail(c, F.try_to_date(c, "dd-MM-yyyy"), "billing cycle")


def cycle_month(cycle: Column | str) -> Column:
    """The ``yyyy-MM`` month of a ``01-MM-yyyy`` cycle; NULL for any other text."""
    c = _col(cycle)
    return F.when(c.rlike(r"^01-(0[1-9]|1[0-2])-[0-9]{4}\z"), F.concat(F.substring(c, 7, 4), F.lit("-"), F.substring(c, 4, 2)))


def month_date(month: Column | str) -> Column:
    """First day of a ``yyyy-MM`` month; malformed text is an error."""
    m = _col(month)
    return _parse_or_fail(m, F.try_to_date(m, "yyyy-MM"), "month")


def shift_month(month: Column | str, n: int) -> Column:
    """The ``yyyy-MM`` month ``n`` months after (negative: before) a month."""
    return F.date_format(F.add_months(month_date(month), n), "yyyy-MM")


def month_start_utc(ts: Column | str, tz: str = LOCAL_TZ) -> Column:
    """UTC instant of the local midnight that starts the local month holding ``ts``."""
    local = to_local(ts, tz)
    start = F.make_timestamp_ntz(F.year(local), F.month(local), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return to_utc(start, tz)


def lookback_cursor(ts: Column | str, hours: int = 31) -> Column:
    """Midnight UTC of the instant's UTC day minus ``hours`` hours (daily balance look-back)."""
    t = _col(ts)
    midnight = F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.lit(0), F.lit(0), F.lit(0))
    return midnight - F.expr(f"INTERVAL {int(hours)} HOURS")


_OFFSET = r":\d{2}(\.\d+)?\s*(Z|[+-]\d{2}(:?\d{2})?)$"


def parse_utc_instant(text: Column | str) -> Column:
    """UTC ``timestamp_ntz`` of an ISO-8601 text.

    Text with an offset (``Z``, ``+07:00``) is converted to UTC; text without
    one is taken as UTC already.  Unreadable text is an error, not a null.
    """
    s = F.trim(_col(text))
    with_offset = F.timestamp_add("MICROSECOND", F.unix_micros(F.to_timestamp(s)),
                                 F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    naive = F.to_timestamp_ntz(s)
    parsed = F.when(s.rlike(_OFFSET), with_offset).otherwise(naive)
    return _parse_or_fail(s, parsed, "timestamp")
