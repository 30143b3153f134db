"""Declarative data-quality checks whose results are DataFrames.

Every check returns rows of ``(table_name, check_name, columns, observed,
expected, status)``; a few add one explanatory column. A check never raises:
failures are reported so a refresh can record them next to its load audit.
Checks of one table fuse their counts into a single aggregation where they
can, and key checks pre-aggregate to distinct keys before any join. Parent keys
are as many as a table's rows, so they are shuffled and never broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promoscope.functions.joins import shuffled_join
from promoscope.schemas import SPEND

PASS, FAIL, NOTE = "PASS", "FAIL", "NOTE"
REPORT_COLUMNS = ["table_name", "check_name", "columns", "observed", "expected", "status"]


def _status(ok: Column, failing: str = FAIL) -> Column:
    return F.when(ok, F.lit(PASS)).otherwise(F.lit(failing))


def _row(agg: DataFrame, table: str, check: str, columns: str, observed: Column, expected: Column,
         ok: Column, failing: str = FAIL, extra: dict[str, Column] | None = None) -> DataFrame:
    """Shape a one-row aggregate into a report row."""
    cols = [
        F.lit(table).alias("table_name"),
        F.lit(check).alias("check_name"),
        F.lit(columns).alias("columns"),
        observed.alias("observed"),
        expected.alias("expected"),
        _status(ok, failing).alias("status"),
    ]
    cols += [c.alias(name) for name, c in (extra or {}).items()]
    return agg.select(*cols)


def _zero() -> Column:
    return F.lit(0).cast("bigint")


def dq_not_null(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Per required column: NULL rows, and their share of all rows (0.0 when empty)."""
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)],
    )
    entries = F.array(*[
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit("not_null").alias("check_name"),
            F.lit(c).alias("columns"),
            F.col(f"_n{i}").alias("observed"),
            _zero().alias("expected"),
            _status(F.col(f"_n{i}") == 0).alias("status"),
            F.when(F.col("_rows") == 0, F.lit(0.0)).otherwise(F.col(f"_n{i}") / F.col("_rows")).alias("null_rate"),
        )
        for i, c in enumerate(columns)
    ])
    return agg.select(F.inline(entries))


def dq_any_null(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Rows where any of the required columns is NULL, as one check."""
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    agg = df.agg(F.count_if(any_null).alias("_n"))
    return _row(agg, table, "not_null", ", ".join(columns), F.col("_n"), _zero(), F.col("_n") == 0)


def _duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c")).filter(F.col("_c") > 1)
    return dup.agg(F.count(F.lit(1)).alias("_n"))


def dq_unique_key(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Key values (NULLs equal) carried by more than one row."""
    agg = _duplicate_keys(df, keys)
    return _row(agg, table, "unique_key", ", ".join(keys), F.col("_n"), _zero(), F.col("_n") == 0)


def dq_key_and_not_null(df: DataFrame, table: str, required: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """The not-null check of ``required`` and the key check of ``keys`` from one aggregation.

    Needs ``required`` to be part of ``keys``: rows are grouped by key once,
    and since every required column is a key column, a group's NULLs are the
    same on all its rows, so the NULL rows are the summed sizes of groups with
    a NULL required column.
    """
    if not set(required) <= set(keys):
        raise ValueError("required columns must be key columns")
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"), any_null.alias("_null"))
    agg = grouped.agg(
        F.count_if(F.col("_c") > 1).alias("_dups"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_c"))), F.lit(0)).cast("bigint").alias("_nulls"),
    )
    entries = F.array(
        F.struct(
            F.lit(table).alias("table_name"), F.lit("not_null").alias("check_name"),
            F.lit(", ".join(required)).alias("columns"), F.col("_nulls").alias("observed"),
            _zero().alias("expected"), _status(F.col("_nulls") == 0).alias("status"),
        ),
        F.struct(
            F.lit(table).alias("table_name"), F.lit("unique_key").alias("check_name"),
            F.lit(", ".join(keys)).alias("columns"), F.col("_dups").alias("observed"),
            _zero().alias("expected"), _status(F.col("_dups") == 0).alias("status"),
        ),
    )
    return agg.select(F.inline(entries))


def dq_join_safety(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Advisory form of the key check: NOTE instead of FAIL, for keys that joins rely on."""
    agg = _duplicate_keys(df, keys)
    return _row(agg, table, "join_safety", ", ".join(keys), F.col("_n"), _zero(), F.col("_n") == 0, NOTE)


def orphan_rows(child: DataFrame, keys: Sequence[str], parent: DataFrame, parent_keys: Sequence[str] | None = None) -> DataFrame:
    """Count of child rows whose non-NULL key matches no parent key, as ``_n``.

    Child keys are first reduced to (key, row count) pairs, so a hot key costs
    one row in the shuffle; parent keys are reduced to distinct values.
    """
    parent_keys = list(parent_keys or keys)
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    child_keys = child.filter(present).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    parents = parent.select(*[F.col(p).alias(k) for p, k in zip(parent_keys, keys)]).distinct()
    orphans = shuffled_join(child_keys, parents, list(keys), "left_anti")
    return orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("_n"))


def dq_foreign_key(child: DataFrame, table: str, keys: Sequence[str], parent: DataFrame,
                   parent_keys: Sequence[str] | None = None, parent_name: str | None = None) -> DataFrame:
    """Child rows whose non-NULL key has no parent row (rows, not distinct keys)."""
    agg = orphan_rows(child, keys, parent, parent_keys)
    return _row(agg, table, "foreign_key", ", ".join(keys), F.col("_n"), _zero(), F.col("_n") == 0)


def dq_foreign_keys(child: DataFrame, table: str, parents: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`dq_foreign_key` for several columns in one pass over the child.

    ``parents`` maps each column to its parent table, whose key has the same
    name. The child's values of all columns are counted side by side, so a
    large child is read once, whatever the number of its parents.
    """
    def values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("columns"), F.col(c).cast("string").alias("value")) for c in columns])
        return df.select(F.inline(pairs)).where(F.col("value").isNotNull())

    known = reduce(DataFrame.union, [values(parent, [column]) for column, parent in parents.items()]).distinct()
    found = values(child, list(parents)).groupBy("columns", "value").agg(F.count(F.lit(1)).alias("_rows"))
    counts = shuffled_join(found, known, ["columns", "value"], "left_anti").agg(*[
        F.coalesce(F.sum(F.when(F.col("columns") == c, F.col("_rows"))), _zero()).alias(f"_n{i}") for i, c in enumerate(parents)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit("foreign_key").alias("check_name"), F.lit(c).alias("columns"),
                 F.col(f"_n{i}").alias("observed"), _zero().alias("expected"), _status(F.col(f"_n{i}") == 0).alias("status"))
        for i, c in enumerate(parents)])))


def dq_lookup_resolved(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Rows where a looked-up column is NULL, meaning the lookup found nothing."""
    miss = F.lit(False)
    for c in columns:
        miss = miss | F.col(c).isNull()
    agg = df.agg(F.count_if(miss).alias("_n"))
    return _row(agg, table, "lookup_resolved", ", ".join(columns), F.col("_n"), _zero(), F.col("_n") == 0)


def dq_flag_consistency(df: DataFrame, table: str, code: str, flag: str, unknown_code: str = "0") -> DataFrame:
    """Rows where the flag is 1 but the code is not ``unknown_code``, or the reverse.

    A row with either value NULL never counts.
    """
    mismatch = (F.col(code) == unknown_code) != (F.col(flag) == 1)
    agg = df.agg(F.count_if(mismatch).alias("_n"))
    return _row(agg, table, "flag_consistency", f"{code}, {flag}", F.col("_n"), _zero(), F.col("_n") == 0)


def dq_expected_count(df: DataFrame, table: str, column: str, condition: Column, expected: int) -> DataFrame:
    """Rows meeting ``condition`` must number exactly ``expected``."""
    agg = df.agg(F.count_if(condition).alias("_n"))
    exp = F.lit(expected).cast("bigint")
    return _row(agg, table, "expected_count", column, F.col("_n"), exp, F.col("_n") == exp)


def _count(df: DataFrame, alias: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(alias))


def dq_row_count_match(table: str, observed: DataFrame, expected: DataFrame) -> DataFrame:
    """``observed`` must have as many rows as ``expected``."""
    agg = _count(observed, "_o").crossJoin(_count(expected, "_e"))
    return _row(agg, table, "row_count_match", "", F.col("_o"), F.col("_e"), F.col("_o") == F.col("_e"))


def dq_sum_match(table: str, observed: DataFrame, expected: DataFrame, column: str) -> DataFrame:
    """Exact decimal totals of ``column`` must be equal; a NULL total equals only NULL."""
    o = observed.agg(F.sum(column).cast(SPEND).alias("_o"))
    e = expected.agg(F.sum(column).cast(SPEND).alias("_e"))
    agg = o.crossJoin(e)
    return _row(agg, table, "sum_match", column, F.col("_o"), F.col("_e"), F.col("_o").eqNullSafe(F.col("_e")))


def dq_calendar_coverage(calendar: DataFrame, column: str, sources: Sequence[tuple[DataFrame, str]],
                         table: str = "dim_date") -> DataFrame:
    """The calendar's last day must reach the last day used by every source (NULLs ignored)."""
    last = calendar.agg(F.max(column).cast("bigint").alias("_o"))
    used = None
    for df, c in sources:
        m = df.agg(F.max(c).cast("bigint").alias("_m"))
        used = m if used is None else used.unionByName(m)
    agg = last.crossJoin(used.agg(F.max("_m").alias("_e")))
    ok = F.col("_e").isNull() | (F.col("_o") >= F.col("_e"))
    return _row(agg, table, "calendar_coverage", column, F.col("_o"), F.col("_e"), ok)


def dq_sequence_gaps(df: DataFrame, table: str, column: str) -> DataFrame:
    """Rows must equal max - min + 1 and the distinct count: no gap and no repeat."""
    agg = df.agg(
        F.count(F.lit(1)).alias("_o"),
        (F.max(column).cast("bigint") - F.min(column).cast("bigint") + 1).alias("_e"),
        F.count_distinct(column).alias("_d"),
    )
    ok = (F.col("_o") == F.col("_e")) & (F.col("_e") == F.col("_d"))
    return _row(agg, table, "sequence_gaps", column, F.col("_o"), F.col("_e"), ok,
                extra={"distinct_days": F.col("_d")})


def dq_min_value(df: DataFrame, table: str, columns: Sequence[str], minimum) -> DataFrame:
    """Rows where any listed column is below ``minimum``; NULL values never count."""
    below = F.lit(False)
    for c in columns:
        below = below | (F.col(c) < minimum)
    agg = df.agg(F.count_if(below).alias("_n"))
    return _row(agg, table, "min_value", ", ".join(columns), F.col("_n"), _zero(), F.col("_n") == 0)


def dq_cardinality_bound(df: DataFrame, table: str, source_pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` may not have more rows than distinct ``keys`` values of ``source_pairs`` (NULL is a value)."""
    o = _count(df, "_o")
    e = source_pairs.select(*keys).distinct().agg(F.count(F.lit(1)).alias("_e"))
    agg = o.crossJoin(e)
    return _row(agg, table, "cardinality_bound", ", ".join(keys), F.col("_o"), F.col("_e"), F.col("_o") <= F.col("_e"))


def dq_distinct_events(df: DataFrame, table: str, key: str, source: DataFrame) -> DataFrame:
    """Distinct event keys after a fan-out must equal the source's rows."""
    o = df.select(key).distinct().agg(F.count(F.col(key)).alias("_o"))
    e = _count(source, "_e")
    agg = o.crossJoin(e)
    return _row(agg, table, "distinct_events", key, F.col("_o"), F.col("_e"), F.col("_o") == F.col("_e"))


def failing_rows(check: str, columns: Sequence[str], fails: Callable[[Column], Column]) -> tuple[str, str, Column]:
    """A check for :func:`dq_rows`: rows in which any of ``columns`` fails; an unknown outcome never counts."""
    any_fails = F.lit(False)
    for c in columns:
        any_fails = any_fails | F.coalesce(fails(F.col(c)), F.lit(False))
    return check, ", ".join(columns), any_fails


def _compared(agg: DataFrame, table: str, named: Sequence[tuple[str, str, Column]], measure: str) -> DataFrame:
    """One report row for each ``(check, columns, expected)``, whose observed value is ``measure`` and its position."""
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), F.lit(columns).alias("columns"),
                 F.col(f"{measure}{i}").alias("observed"), expected.cast(SPEND).alias("expected"),
                 _status(F.col(f"{measure}{i}").eqNullSafe(expected.cast(SPEND))).alias("status"))
        for i, (check, columns, expected) in enumerate(named)
    ])))


def dq_rows(df: DataFrame, table: str, checks: Sequence[tuple[str, str, Column]],
            totals: Sequence[tuple[str, str, Column, Column]] = (), others: DataFrame | None = None) -> DataFrame:
    """Many checks of one table from a single pass over it.

    ``checks`` name what they count: rows that meet a condition, none of which
    may exist. ``totals`` are ``(check, columns, total, expected)``: an
    aggregate of the table that must equal ``expected``, a column of
    ``others``, which is one row of figures from elsewhere, or a literal.
    Observed and expected values are decimals.
    """
    measures = [F.count_if(fails) for _, _, fails in checks] + [total for _, _, total, _ in totals]
    agg = df.agg(*[measure.cast(SPEND).alias(f"_m{i}") for i, measure in enumerate(measures)])
    agg = agg if others is None else agg.crossJoin(others)
    named = [(check, columns, F.lit(0)) for check, columns, _ in checks] + [
        (check, columns, expected) for check, columns, _, expected in totals]
    return _compared(agg, table, named, "_m")


def dq_rows_and_foreign_keys(df: DataFrame, table: str, parents: Mapping[str, DataFrame],
                             checks: Sequence[tuple[str, str, Column]] = (),
                             totals: Sequence[tuple[str, str, Column, Column]] = (), others: DataFrame | None = None) -> DataFrame:
    """:func:`dq_foreign_keys` and :func:`dq_rows` together, from a single pass over a large table.

    Grouping sets count the rows of every key column's values, and the whole
    table as one more set. An empty table has no rows and no other totals.
    """
    keys = list(parents)
    counted = [F.count_if(fails) for _, _, fails in checks] + [total for _, _, total, _ in totals]
    everything = 2 ** len(keys) - 1
    sets = {everything - 2 ** (len(keys) - 1 - i): key for i, key in enumerate(keys)}
    grouped = df.groupingSets([[F.col(key)] for key in keys] + [[]], *keys).agg(
        F.grouping_id().alias("_set"), F.count(F.lit(1)).alias("_rows"),
        *[measure.cast(SPEND).alias(f"_m{i}") for i, measure in enumerate(counted)])
    value = F.coalesce(*[F.col(key).cast("string") for key in keys])
    known = reduce(DataFrame.union, [
        parents[key].select(F.lit(number).cast("long").alias("_set"), F.col(key).cast("string").alias("_value"))
        for number, key in sets.items()]).dropna().distinct().withColumn("_known", F.lit(True))
    found = shuffled_join(grouped.withColumn("_value", value).drop(*keys), known, ["_set", "_value"], "left")
    orphan = F.col("_value").isNotNull() & F.col("_known").isNull()
    none = F.lit(0).cast(SPEND)
    missing = [F.coalesce(F.sum(F.when(orphan & (F.col("_set") == number), F.col("_rows"))).cast(SPEND), none) for number in sets]
    whole = [F.max(F.when(F.col("_set") == everything, F.col(f"_m{i}"))) for i in range(len(counted))]
    named = [("foreign_key", key, F.lit(0)) for key in keys] + [(check, columns, F.lit(0)) for check, columns, _ in checks] + [
        (check, columns, expected) for check, columns, _, expected in totals]
    observed = missing + [measure if check == "sum_match" else F.coalesce(measure, none)
                          for measure, (check, _, _) in zip(whole, named[len(keys):])]
    agg = found.agg(*[measure.alias(f"_o{i}") for i, measure in enumerate(observed)])
    return _compared(agg if others is None else agg.crossJoin(others), table, named, "_o")


def as_report(check: DataFrame, layer: str) -> DataFrame:
    """A check's rows in the common suite report shape (counts and sums as decimal)."""
    return check.select(
        F.lit(layer).alias("layer"),
        "table_name",
        "check_name",
        "columns",
        F.col("observed").cast(SPEND).alias("observed"),
        F.col("expected").cast(SPEND).alias("expected"),
        "status",
    )


def union_reports(reports: Sequence[DataFrame]) -> DataFrame:
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def dq_summary(report: DataFrame) -> DataFrame:
    """Checks run, failed and noted per layer and overall, with the overall verdict."""
    per_layer = report.groupBy("layer").agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(F.col("status") == FAIL).alias("failed"),
        F.count_if(F.col("status") == NOTE).alias("noted"),
    )
    overall = report.agg(
        F.lit("all").alias("layer"),
        F.count(F.lit(1)).alias("checks"),
        F.count_if(F.col("status") == FAIL).alias("failed"),
        F.count_if(F.col("status") == NOTE).alias("noted"),
    )
    out = per_layer.unionByName(overall)
    return out.withColumn("all_passed", F.col("failed") == 0)
