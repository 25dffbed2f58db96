"""Keeping tables current: incremental extracts, upserts with tombstones, merges and history.

All operators are joins and aggregates keyed on the table key, so they
partition by key and never collect a table.  Picking the latest change per
key is an aggregate of ``max(struct(order, tombstone, ...))``, which Spark
combines map-side, so a key with many changes never lands whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.timekeys import instant


def _as_list(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def incremental_extract(source: DataFrame, bookmark, cursor_col: str = "_updated") -> tuple[DataFrame, Column]:
    """Rows changed at or after ``bookmark`` and the next bookmark.

    The bound is inclusive, so rows exactly at the bookmark are extracted
    again; rows with a NULL cursor never are.  The next bookmark is returned
    as a scalar column: the greatest cursor of the extract, or ``bookmark``
    when it is empty.
    """
    b = instant(bookmark)
    changes = source.where(F.col(cursor_col) >= b)
    nxt = changes.agg(F.coalesce(F.max(cursor_col), b).alias("next_bookmark")).scalar()
    return changes, nxt


def latest_changes(changes: DataFrame, keys, order_col: str | None = None,
                   deleted_col: str = "deleted_at", null_keys: bool = False) -> DataFrame:
    """The winning change per key: greatest ``order_col`` (NULL lowest), a tombstone winning ties.

    Changes whose key parts are all NULL are ignored unless ``null_keys`` makes
    NULL a key value like any other.  Exact repeats count once.
    """
    keys = _as_list(keys)
    others = [c for c in changes.columns if c not in keys and c != order_col and c != deleted_col]
    valid = changes if null_keys else changes.where(reduce(lambda a, b: a | b, [F.col(k).isNotNull() for k in keys]))
    order = [F.col(order_col).alias("_o")] if order_col else []
    packed = F.struct(*order, F.col(deleted_col).isNotNull().alias("_tomb"), F.col(deleted_col).alias("_del"),
                      *[F.col(c) for c in others])
    best = valid.groupBy(*keys).agg(F.max(packed).alias("_c"))
    cols = [F.col(k) for k in keys] + [F.col(f"_c.{c}").alias(c) for c in others]
    if order_col:
        cols.append(F.col("_c._o").alias(order_col))
    cols.append(F.col("_c._del").alias(deleted_col))
    return best.select(*cols).select(*[c for c in changes.columns])


def upsert_with_deletes(target: DataFrame, changes: DataFrame, keys, order_col: str | None = "_updated",
                        deleted_col: str = "deleted_at", null_keys: bool = False, key_ranges: bool = False) -> DataFrame:
    """Apply a batch of keyed changes with tombstones to ``target``.

    Per key the latest change wins (see ``latest_changes``): a tombstone
    removes the key, any other change replaces the target row.  Keys absent
    from ``changes`` keep the target row.  Keys compare NULL-safely.  The
    result has the target's columns.

    With ``key_ranges`` every row is shuffled just once and each task returns
    a range of keys, as suits a table kept in buckets of keys.  All changes of
    a key then meet in one task, so use it where keys change a few times only.
    """
    keys = _as_list(keys)
    cols = target.columns
    if key_ranges:
        return _upsert_by_range(target, changes, keys, order_col, deleted_col, null_keys)
    win = latest_changes(changes, keys, order_col, deleted_col, null_keys)
    kept = target.join(win.select(*keys), _null_safe_on(target, win, keys), "left_anti")
    fresh = win.where(F.col(deleted_col).isNull()).select(*cols)
    return kept.select(*cols).unionByName(fresh)


def _upsert_by_range(target: DataFrame, changes: DataFrame, keys: list[str], order_col: str | None,
                     deleted_col: str, null_keys: bool) -> DataFrame:
    others = [c for c in changes.columns if c not in keys and c != order_col and c != deleted_col]
    valid = changes if null_keys else changes.where(reduce(lambda a, b: a | b, [F.col(k).isNotNull() for k in keys]))
    both = target.withColumn("_change", F.lit(False)).unionByName(
        valid.withColumn("_change", F.lit(True)), allowMissingColumns=True).repartitionByRange(*keys)
    # changes before target rows, the winner first among them, as in ``latest_changes``
    order = [*([order_col] if order_col else []), F.col(deleted_col).isNotNull(), deleted_col, *others]
    w = (Window.partitionBy(*keys).orderBy(F.desc("_change"), *[F.desc(c) if isinstance(c, str) else c.desc() for c in order])
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = both.withColumns({"_changed": F.first("_change").over(w), "_place": F.row_number().over(w)})
    wins = (F.col("_place") == 1) & F.col(deleted_col).isNull()
    return ranked.where(~F.col("_changed") | wins).select(*target.columns)


def merge_latest(state: DataFrame, changes: DataFrame, keys, order_col: str,
                 deleted_col: str = "deleted_at") -> DataFrame:
    """Merge changes into a state that keeps tombstones and their order values.

    The state holds the winning change per key, tombstones included, so a
    late change older than a deletion stays without effect.  The live table is
    ``state.where(deleted_col IS NULL)``.
    """
    keys = _as_list(keys)
    both = state.select(*changes.columns).unionByName(changes)
    return latest_changes(both, keys, order_col, deleted_col)


def incremental_merge(existing: DataFrame | None, fresh: DataFrame, unique_key) -> DataFrame:
    """Rows of ``fresh`` replace all rows of ``existing`` with the same key; other rows stay.

    Repeats of a key in ``fresh`` all stay.  A NULL key equals no other, so
    rows with one stay from both sides.
    """
    keys = _as_list(unique_key)
    if existing is None:
        return fresh
    kept = existing.join(fresh.select(*keys).distinct(), keys, "left_anti")
    return kept.select(*fresh.columns).unionByName(fresh)


def scd2_snapshot(history: DataFrame | None, current: DataFrame, key, check_cols: list[str], as_of,
                  valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Type-2 history: close changed versions and open new ones.

    ``current`` must have unique, non-NULL keys and the history's columns
    except the two validity columns.  A key without an open version is
    inserted open from ``as_of``; a key whose open version differs in a check
    column (NULL equals NULL) has that version closed at ``as_of`` and the new
    row opened; unchanged keys and keys missing from ``current`` are left
    alone; closed versions never change.  If a damaged history holds several
    open versions of a current key, the latest is compared and the others are
    closed, so a run leaves at most one open.  One join of open versions with
    the current rows does all of it.
    """
    keys = _as_list(key)
    at = instant(as_of)
    data_cols = [c for c in current.columns]
    all_cols = data_cols + [valid_from, valid_to]
    if history is None:
        return current.select(*data_cols, at.alias(valid_from), F.lit(None).cast("timestamp_ntz").alias(valid_to))
    history = history.select(*all_cols)
    closed = history.where(F.col(valid_to).isNotNull())
    open_h = history.where(F.col(valid_to).isNull())
    # ranked by the key the join shuffles on anyway
    latest = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(valid_from), *check_cols)) == 1
    h = open_h.select(*[F.col(k).alias(f"_hk_{k}") for k in keys], F.struct(*all_cols).alias("_h"), latest.alias("_latest"))
    types = dict(history.dtypes)
    r = current.select(*[F.col(k).alias(f"_rk_{k}") for k in keys],
                       F.struct(*[F.col(c).cast(types[c]).alias(c) for c in data_cols], at.alias(valid_from),
                                F.lit(None).cast("timestamp_ntz").alias(valid_to)).alias("_r"))
    on = reduce(lambda a, b: a & b, [h[f"_hk_{k}"] == r[f"_rk_{k}"] for k in keys])
    j = h.join(r, on, "full")
    same = reduce(lambda a, b: a & b, [F.col(f"_h.{c}").eqNullSafe(F.col(f"_r.{c}")) for c in check_cols])
    changed = F.col("_h").isNotNull() & F.col("_r").isNotNull() & ~(same & F.col("_latest"))
    h_version = F.when(F.col("_h").isNotNull(),
                       F.col("_h").withField(valid_to, F.when(changed, at).otherwise(F.col(f"_h.{valid_to}"))))
    r_version = F.when(F.col("_r").isNotNull() & (F.col("_h").isNull() | (changed & F.col("_latest"))), F.col("_r"))
    versions = (j.select(F.explode(F.array(h_version, r_version)).alias("_v"))
                .where(F.col("_v").isNotNull()).select("_v.*"))
    return closed.unionByName(versions)
