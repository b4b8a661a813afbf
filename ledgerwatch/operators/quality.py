"""Data-quality checks as named boolean Columns, evaluated in one pass.

A check is ``(name, failed)`` where ``failed`` is a Column that is true when
the row fails. ``with_reasons`` lists the failed names in check order, so
valid rows plus quarantined rows always equal the input, row for row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Check = tuple[str, Column]


def null_check(col: str, name: str | None = None) -> Check:
    return (name or f"MISSING_{col.upper()}", F.col(col).isNull())


def range_check(col: Column | str, lo, hi, name: str) -> Check:
    """Fails when the value lies outside [lo, hi]; NULL passes."""
    c = F.col(col) if isinstance(col, str) else col
    return (name, F.coalesce(~c.between(F.lit(lo), F.lit(hi)), F.lit(False)))


def enum_check(col: Column | str, values, name: str) -> Check:
    """Fails when the value is not in ``values``; NULL passes."""
    c = F.col(col) if isinstance(col, str) else col
    return (name, F.coalesce(~c.isin(*values), F.lit(False)))


def text_length_check(col: Column | str, lo: int, hi: int, name: str) -> Check:
    """Fails when the length in code points lies outside [lo, hi]; NULL passes."""
    c = F.col(col) if isinstance(col, str) else col
    return (name, F.coalesce(~F.char_length(c).between(lo, hi), F.lit(False)))


def date_check(col: Column | str, name: str) -> Check:
    """Fails when a present value is not a real date."""
    c = F.col(col) if isinstance(col, str) else col
    return (name, c.isNotNull() & F.try_to_date(c.cast("string")).isNull())


def date_order_check(first: str, second: str, name: str) -> Check:
    """Fails when both dates are present and ``first`` lies after ``second``."""
    return (name, F.coalesce(F.col(first) > F.col(second), F.lit(False)))


def with_reasons(df: DataFrame, checks: list[Check], reasons: str = "reasons",
                 valid: str = "is_valid") -> DataFrame:
    """Add the ordered list of failed checks and a validity flag."""
    listed = F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in checks]))
    return df.withColumn(reasons, listed).withColumn(valid, F.size(F.col(reasons)) == 0)


def failure_counts(df: DataFrame, names: list[str], reasons: str = "reasons") -> DataFrame:
    """One row per check name with the number of rows listing it, zeros included."""
    aggs = [F.count_if(F.array_contains(F.col(reasons), n)).alias(f"c{i}") for i, n in enumerate(names)]
    aggs.append(F.count_if(F.size(F.col(reasons)) > 0).alias("c_all"))
    aggs.append(F.count(F.lit(1)).alias("total"))
    wide = df.agg(*aggs)
    pairs = ", ".join([f"'{n}', c{i}" for i, n in enumerate(names)] + ["'ALL', c_all"])
    return wide.selectExpr(f"stack({len(names) + 1}, {pairs}) as (check_name, failed_rows)", "total")


def enforce_schema(df: DataFrame, schema, required: list[str] | None = None,
                   reasons: str = "reasons", valid: str = "is_valid") -> DataFrame:
    """Cast every declared column to its declared type and flag the row.

    A value that does not convert becomes NULL and lists ``BAD_TYPE_<COL>``;
    a NULL in a required (non-nullable) column lists ``MISSING_<COL>``.
    ``required`` defaults to the fields the schema marks non-nullable.
    """
    required = required if required is not None else [f.name for f in schema.fields if not f.nullable]
    checks: list[Check] = []
    cast_cols = []
    for field in schema.fields:
        source = F.col(field.name) if field.name in df.columns else F.lit(None)
        converted = source.try_cast(field.dataType)
        cast_cols.append(converted.alias(field.name))
        checks.append((f"BAD_TYPE_{field.name.upper()}", source.isNotNull() & converted.isNull()))
        if field.name in required:
            checks.append((f"MISSING_{field.name.upper()}", source.isNull()))
    listed = F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in checks]))
    return (df.select(*cast_cols, listed.alias(reasons))
            .withColumn(valid, F.size(F.col(reasons)) == 0))
