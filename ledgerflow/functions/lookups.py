"""Fixed lookups of the billing system, applied as constant-folded CASE expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Wallet names by balance_type_id; other ids have no name.
WALLET_NAMES: dict[int, str] = {1: "primary", 2: "promotion", 3: "referral"}

# Service names by bills.service_id; other ids have no name.
SERVICE_NAMES: dict[int, str] = {
    1: "cloud_server", 2: "dbaas", 3: "container_registry", 4: "kubernetes_engine",
    5: "api_gateway", 6: "ddos", 7: "vod", 8: "kas", 9: "app_engine", 10: "lms",
    11: "traffic_manager", 12: "cdn", 13: "object_storage", 14: "backup",
}

# Services whose version-4 usage bills count towards usage.
V4_USAGE_SERVICES: tuple[str, ...] = (
    "cloud_server", "dbaas", "container_registry", "kubernetes_engine", "api_gateway", "ddos",
    "vod", "kas", "app_engine", "lms", "traffic_manager",
)


def lookup(col: Column | str, mapping: Mapping, default=None) -> Column:
    """Value of ``mapping`` for the column, ``default`` when absent or NULL."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for k, v in mapping.items():
        expr = F.when(c == F.lit(k), F.lit(v)) if expr is None else expr.when(c == F.lit(k), F.lit(v))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def names_by_id(table: DataFrame, most: int = 10_000) -> dict[int, str]:
    """The names in a small lookup table (id, name), for use as a mapping above.

    Rows without an id or name give none; of an id with several names the
    first in order counts.  A table of more than ``most`` rows is refused.
    """
    rows = table.where("id is not null and name is not null").select("id", "name").take(most + 1)
    if len(rows) > most:
        raise ValueError(f"a lookup table may have {most} rows")
    return dict(sorted(((r["id"], r["name"]) for r in rows), reverse=True))
