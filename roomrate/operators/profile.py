"""Profiles of the scoring and training tables: shares, counts and group statistics.

Each operator is one or two partial aggregates; results are small tables.
Group statistics are computed once per group and joined back, never with a
window over a low-cardinality key (which would run in a handful of tasks).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomrate.operators.joins import broadcast_if_small
from roomrate.operators.windows import join_null_safe


def segment_ratio(df: DataFrame, segment: str = "mobile", value: str = "price") -> DataFrame:
    """Mean ``value`` where ``segment`` = 0 and = 1, and their ratio (NULL when undefined)."""
    first = F.avg(F.when(F.col(segment) == 0, F.col(value)))
    second = F.avg(F.when(F.col(segment) == 1, F.col(value)))
    out = df.agg(first.alias("desktop_mean"), second.alias("mobile_mean"))
    return out.withColumn("ratio", F.try_divide("desktop_mean", "mobile_mean"))


def count_by(df: DataFrame, column: str, out: str = "count") -> DataFrame:
    """Rows per value of ``column``."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(out))


def singleton_keys(df: DataFrame, key: list[str], id_col: str) -> DataFrame:
    """Keys held by exactly one row, with that row's id."""
    return (df.groupBy(*key)
            .agg(F.count(F.lit(1)).alias("_n"), F.min(id_col).alias(id_col))
            .where("_n = 1").drop("_n"))


def field_values(df: DataFrame, fields: dict[str, Column], *keep: str) -> DataFrame:
    """One row per row and field: the ``keep`` columns, the field's name and its value as text."""
    pairs = [F.struct(F.lit(name).alias("field"), value.cast("string").alias("value"))
             for name, value in fields.items()]
    return df.select(*keep, F.explode(F.array(*pairs)).alias("_f")).select(*keep, "_f.*")


def marginals(df: DataFrame, fields: dict[str, Column], domain: DataFrame) -> DataFrame:
    """Share of rows holding each value of each field; domain values never used get 0.

    ``domain`` has columns (field, value). The per-value counts are a partial
    aggregate; the total comes from the same aggregate, so ``df`` is read once.
    """
    counts = field_values(df, fields).groupBy(F.col("field").alias("feature"), "value").agg(
        F.count(F.lit(1)).alias("_n"))
    dom = domain.select(F.col("field").alias("feature"), "value").distinct()
    both = counts.join(dom, ["feature", "value"], "full")
    per_feature = Window.partitionBy("feature")
    total = F.sum(F.coalesce(F.col("_n"), F.lit(0))).over(per_feature)
    return both.select("feature", "value",
                       F.coalesce(F.try_divide(F.coalesce(F.col("_n"), F.lit(0)).cast("double"),
                                               total), F.lit(0.0)).alias("probability"))


def searches_per_unit(df: DataFrame, unit: str, search: str = "query_id") -> DataFrame:
    """Distinct searches per ``unit`` (an avatar), as (unit, searches)."""
    return (df.select(unit, search).distinct().groupBy(unit)
            .agg(F.count(F.lit(1)).alias("searches")))


def session_lengths(df: DataFrame, unit: str = "avatar_id",
                    search: str = "query_id") -> DataFrame:
    """Share of units by their number of distinct searches."""
    per = searches_per_unit(df, unit, search).groupBy("searches").agg(
        F.count(F.lit(1)).alias("avatars"))
    total = F.sum("avatars").over(Window.partitionBy(F.lit(1)))
    return per.select("searches", "avatars", (F.col("avatars") / total).alias("share"))


def user_profiles(df: DataFrame, unit: str = "avatar_id", search: str = "query_id",
                  min_searches: int = 2) -> DataFrame:
    """Patterns of distinct city, language, day and device counts of multi-search units."""
    per = (df.groupBy(unit).agg(
        F.countDistinct(search).alias("_searches"),
        F.countDistinct("city").cast("int").alias("cities"),
        F.countDistinct("language").cast("int").alias("languages"),
        F.countDistinct("lead_days").cast("int").alias("dates"),
        F.countDistinct("mobile").cast("int").alias("mobile"))
        .where(F.col("_searches") >= min_searches))
    pattern = ["cities", "languages", "dates", "mobile"]
    grouped = per.groupBy(*pattern).agg(F.count(F.lit(1)).alias("count"),
                                        F.min(unit).alias(unit))
    total = F.sum("count").over(Window.partitionBy(F.lit(1)))
    return grouped.select(unit, *pattern, "count", (F.col("count") / total).alias("prob"))


def group_stat(df: DataFrame, group: list[str], stat: Column, name: str,
               id_col: str) -> DataFrame:
    """Per-group statistic joined back onto every row as (id, name).

    The statistic is one partial aggregate per group; the group table is bounded
    by the product of the group columns' domains and broadcast after a size check.
    """
    stats = df.groupBy(*group).agg(stat.alias(name))
    return join_null_safe(df.select(id_col, *group), broadcast_if_small(stats), group,
                          "left").select(id_col, name)


def group_median(df: DataFrame, group: list[str], value: str, id_col: str,
                 name: str = "median") -> DataFrame:
    """Median of non-null ``value`` per group on every row (exact, interpolated)."""
    return group_stat(df, group, F.median(value), name, id_col)


def group_zscore(df: DataFrame, group: list[str], value: str, id_col: str,
                 name: str = "z") -> DataFrame:
    """(value - group mean) / group sample deviation; NULL when undefined or zero."""
    stats = df.groupBy(*group).agg(F.avg(value).alias("_mean"),
                                   F.stddev_samp(value).alias("_sd"))
    joined = join_null_safe(df.select(id_col, value, *group), broadcast_if_small(stats),
                            group, "left")
    z = F.when(F.col("_sd") > 0, F.try_divide(F.col(value) - F.col("_mean"), F.col("_sd")))
    return joined.select(id_col, z.alias(name))


def coverage_of_levels(wanted: DataFrame, stored: DataFrame, group: str,
                       fields: dict[str, Column], search: str = "query_id") -> DataFrame:
    """How many stored searches use each value that ``wanted`` rows use, per group and field.

    ``complete`` is 1 on all rows of a (group, field) whose every wanted value has a stored
    search. Values that only stored rows use are left out.
    """
    level = [group, "field", "value"]
    levels = field_values(wanted, fields, group).distinct()
    used = (field_values(stored, fields, group, search).groupBy(*level)
            .agg(F.count_distinct(search).alias("searches")))
    counted = levels.join(used, level, "left").withColumn(
        "searches", F.coalesce("searches", F.lit(0)))
    least = F.min("searches").over(Window.partitionBy(group, "field"))
    return counted.withColumn("complete", (least > 0).cast("int"))
