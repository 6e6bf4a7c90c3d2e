"""Distributed data-quality checks.

Each check is a DataFrame of violation counts, so it runs as ordinary Spark
aggregations (one pass per table for the per-row checks, one shuffle per
key for uniqueness and references).  Nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _stack(df_row: DataFrame, keys: list[tuple[str, ...]], value_names: list[str],
           key_names: list[str]) -> DataFrame:
    """Turn one wide aggregate row into one row per key (a bounded unpivot)."""
    width = len(value_names)
    spec = F.inline(F.array(*[
        F.struct(*[*(F.lit(k).alias(n) for k, n in zip(key, key_names)),
                   *(F.col(f"_v{i}_{j}").alias(value_names[j]) for j in range(width))])
        for i, key in enumerate(keys)]))
    return df_row.select(spec)


def count_nulls(df: DataFrame, table: str, columns: list[str],
                when: Column | None = None) -> DataFrame:
    """(table_name, column_name, null_rows) for each column, zero counts included.

    ``when`` restricts the rows a column is required on.
    """
    gate = when if when is not None else F.lit(True)
    row = df.agg(*[F.count_if(gate & F.col(c).isNull()).alias(f"_v{i}_0")
                   for i, c in enumerate(columns)])
    return _stack(row, [(table, c) for c in columns], ["null_rows"],
                  ["table_name", "column_name"])


def count_rule_violations(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """(rule_name, violating_rows): rows where a rule is false; NULL passes."""
    names = list(rules)
    row = df.agg(*[F.count_if(~F.coalesce(rules[n], F.lit(True))).alias(f"_v{i}_0")
                   for i, n in enumerate(names)])
    return _stack(row, [(n,) for n in names], ["violating_rows"], ["rule_name"])


def count_overlong(df: DataFrame, table: str, limits: dict[str, int]) -> DataFrame:
    """(table_name, column_name, max_length, overlong_rows): text longer than allowed.

    Length counts Unicode characters, untrimmed; NULL passes.
    """
    cols = list(limits)
    row = df.agg(*[F.count_if(F.length(F.col(c)) > limits[c]).alias(f"_v{i}_0")
                   for i, c in enumerate(cols)])
    out = _stack(row, [(table, c) for c in cols], ["overlong_rows"],
                 ["table_name", "column_name"])
    limit_of = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(limits[c]))])
    return out.select("table_name", "column_name",
                      limit_of[F.col("column_name")].cast("int").alias("max_length"),
                      "overlong_rows")


def duplicated_values(df: DataFrame, table: str, column: str) -> DataFrame:
    """(table_name, column_name, duplicated_values, rows_involved) for one unique rule.

    Values compare exactly; NULLs are never duplicates.
    """
    counts = (df.filter(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1))
    return counts.agg(F.count(F.lit(1)).alias("duplicated_values"),
                      F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows_involved")) \
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                "duplicated_values", "rows_involved")


def repeated_current_versions(dim: DataFrame, key: str) -> DataFrame:
    """(key, current_versions) for keys with two or more current rows."""
    return (dim.filter(F.col("is_current")).groupBy(key)
            .agg(F.count(F.lit(1)).alias("current_versions"))
            .filter(F.col("current_versions") > 1))


def orphans(child: DataFrame, table: str, column: str, parent_keys: DataFrame) -> DataFrame:
    """(table_name, column_name, orphan_rows, orphan_values) for one reference.

    ``parent_keys`` has one column, ``key``.  NULL references are not orphans.
    """
    missing = (child.select(F.col(column).alias("key")).filter(F.col("key").isNotNull())
               .join(parent_keys.distinct(), "key", "left_anti"))
    return missing.agg(F.count(F.lit(1)).alias("orphan_rows"),
                       F.count_distinct("key").alias("orphan_values")) \
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                "orphan_rows", "orphan_values")


def batch_conflicts(df: DataFrame, table: str, code: str, compared: list[str]) -> DataFrame:
    """(table_name, feed_date, code, distinct_rows) for codes one delivery carries
    with two or more different rows over ``compared`` (NULLs equal)."""
    distinct_rows = (df.filter(F.col(code).isNotNull())
                     .select("feed_date", code, *[c for c in compared if c != code])
                     .distinct())
    return (distinct_rows.groupBy("feed_date", code)
            .agg(F.count(F.lit(1)).alias("distinct_rows"))
            .filter(F.col("distinct_rows") > 1)
            .select(F.lit(table).alias("table_name"), "feed_date",
                    F.col(code).alias("code"), "distinct_rows"))
