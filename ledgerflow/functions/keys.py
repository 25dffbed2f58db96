"""Keys built from columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text standing for NULL inside a hashed surrogate key (the convention of the
# dbt-utils surrogate_key macro, which the customer history is keyed with).
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the columns as text joined by ``-``, NULL as a marker text."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(SURROGATE_NULL))
             for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def code_digits(code: Column | str) -> Column:
    """Integer formed by the digits of a code such as ``TP0000007``.

    NULL stays NULL; a code without digits is an error.
    """
    c = F.col(code) if isinstance(code, str) else code
    digits = F.regexp_replace(c, r"[^0-9]", "")
    return (F.when(c.isNull(), F.lit(None).cast("int"))
            .when(digits == "", F.raise_error(F.concat(F.lit("code without digits: "), c)))
            .otherwise(digits.cast("int")))
