"""Running counts and first-per-key selection that stay balanced under skewed keys.

One avatar (a sweep account) may make a large share of all searches. A plain
``Window.partitionBy(avatar_id)`` would put that whole avatar in one task, so
running counts here split every group into ranges of the order column, count
each range with a partial aggregate, and add the range offsets back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of one range of the (integer) order column. A range of one group never
# holds more rows than this, whatever the group's total size.
RANGE_WIDTH = 1 << 16


def join_null_safe(left: DataFrame, right: DataFrame, cols: list[str],
                   how: str) -> DataFrame:
    """Equi-join on ``cols`` where NULL matches NULL, keeping one copy of each column."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols],
                     *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in cols])


def running_rank(units: DataFrame, group_cols: list[str], order_col: str,
                 out_col: str, range_width: int = RANGE_WIDTH,
                 coarse_cols: list[str] | None = None,
                 tie_cols: list[str] | None = None) -> DataFrame:
    """Add ``out_col``: the number of rows of the same group that sort before the row.

    Rows sort by ``coarse_cols`` (ascending, each of small domain) and then by the
    integral ``order_col``, then by ``tie_cols``; ``units`` must hold one row per
    (group, coarse, order, ties).
    Equivalent to ``row_number() - 1`` over ``partitionBy(group).orderBy(coarse, order)``,
    but no task ever sorts more than ``range_width`` rows of one group: the order
    column is cut into ranges, each range is counted with a partial aggregate, the
    (small) table of range counts is prefix-summed, and local ranks add the offsets.
    """
    coarse = list(coarse_cols or [])
    bucket = F.floor(F.col(order_col) / F.lit(range_width)).cast("long")
    with_bucket = units.withColumn("_range", bucket)
    parts = [*group_cols, *coarse, "_range"]
    counts = with_bucket.groupBy(*parts).agg(F.count(F.lit(1)).alias("_n"))
    spec = Window.partitionBy(*group_cols) if group_cols else Window
    before = spec.orderBy(*coarse, "_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*parts,
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy(*parts).orderBy(order_col, *(tie_cols or []))
    ranked = with_bucket.withColumn("_local", F.row_number().over(local) - 1)
    return (join_null_safe(ranked, offsets, parts, "inner")
            .withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_range", "_offset", "_local"))


def dense_running_rank(df: DataFrame, group_cols: list[str], order_col: str,
                       out_col: str, range_width: int = RANGE_WIDTH) -> DataFrame:
    """Like :func:`running_rank`, but many rows may share one order value (``dense_rank() - 1``).

    The distinct (group, order) units are ranked, then joined back on both columns,
    which spreads a hot group over its many order values.
    """
    units = df.select(*group_cols, order_col).distinct()
    ranks = running_rank(units, group_cols, order_col, out_col, range_width)
    return join_null_safe(df, ranks, [*group_cols, order_col], "left")


def first_per_key(df: DataFrame, key: list[str], order_col: str,
                  carry: list[str]) -> DataFrame:
    """Keep the row with the smallest ``order_col`` per ``key``, with the ``carry`` columns.

    Written as ``min(struct(order, carry...))`` so the work is a partial aggregate:
    each task pre-reduces its rows before the shuffle, and a hot key costs one
    small buffer instead of a sorted partition.
    """
    best = F.min(F.struct(F.col(order_col), *[F.col(c) for c in carry])).alias("_first")
    return df.groupBy(*key).agg(best).select(
        *key, F.col(f"_first.{order_col}").alias(order_col),
        *[F.col(f"_first.{c}").alias(c) for c in carry])


def forward_fill(df: DataFrame, group_cols: list[str], order_col: str, value_col: str,
                 out_col: str, range_width: int = RANGE_WIDTH) -> DataFrame:
    """Add ``out_col``: the latest non-null ``value_col`` of a strictly earlier row of the group.

    An as-of lookup ("nearest earlier record") that stays balanced when one group
    (one log file, say) is huge: rows are cut into ranges of ``order_col``; inside
    a range a window carries the last value forward; a range that starts without
    one takes the last value of the nearest earlier range, found on the small
    per-range table.
    """
    bucket = F.floor(F.col(order_col) / F.lit(range_width)).cast("long")
    rows = df.withColumn("_range", bucket)
    parts = [*group_cols, "_range"]
    last_in_range = (rows.where(F.col(value_col).isNotNull()).groupBy(*parts)
                     .agg(F.max_by(F.col(value_col), F.col(order_col)).alias("_range_last")))
    spec = Window.partitionBy(*group_cols) if group_cols else Window
    prior = spec.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (rows.select(*parts).distinct().join(last_in_range, parts, "left")
              .select(*parts, F.last("_range_last", ignorenulls=True).over(prior)
                      .alias("_carry")))
    inner = Window.partitionBy(*parts).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1)
    local = rows.withColumn("_local", F.last(F.col(value_col), ignorenulls=True).over(inner))
    return (join_null_safe(local, ranges, parts, "left")
            .withColumn(out_col, F.coalesce(F.col("_local"), F.col("_carry")))
            .drop("_range", "_local", "_carry"))


def nested_sequence(df: DataFrame, outer_col: str, order_col: str, out_col: str,
                    range_width: int = RANGE_WIDTH) -> DataFrame:
    """0-based position of each row in the global order (outer_col, order_col).

    The outer column (a file name, say) is counted per value and prefix-summed on
    that small table; positions inside one outer value come from
    :func:`running_rank`, so a single huge file is still split across tasks.
    ``df`` must hold one row per (outer, order).
    """
    sizes = df.groupBy(outer_col).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(outer_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(outer_col, F.coalesce(F.sum("_n").over(before), F.lit(0))
                           .alias("_outer_offset"))
    inner = running_rank(df, [outer_col], order_col, "_inner", range_width)
    return (join_null_safe(inner, offsets, [outer_col], "inner")
            .withColumn(out_col, (F.col("_outer_offset") + F.col("_inner")).cast("long"))
            .drop("_outer_offset", "_inner"))


def order_number(df: DataFrame, order_cols: list[str], out_col: str) -> DataFrame:
    """Add ``out_col``: the 0-based position of each row in the order of ``order_cols``.

    Rows are dealt to tasks in ranges of about equal size, whatever the values are, and
    numbered there; the small table of range sizes gives each range its offset. The
    columns must tell all rows apart for the positions to be the same on every run.
    """
    dealt = (df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
             .withColumn("_at", F.monotonically_increasing_id()).checkpoint())
    # the id holds the task above 33 bits and the row's place in the task below
    placed = dealt.withColumn("_task", F.shiftright("_at", 33))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("_task").agg(F.count(F.lit(1)).alias("_n"))
               .select("_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    return (placed.join(offsets, "_task")
            .withColumn(out_col, F.col("_offset") + F.col("_at").bitwiseAND((1 << 33) - 1))
            .drop("_task", "_at", "_offset"))


def events_until(events: DataFrame, times: DataFrame, count_col: str) -> DataFrame:
    """For each distinct time in ``times``, the sum of ``count_col`` over events up to and at it.

    Both tables hold their time in ``at``. Times are summed up first, then each day is run
    through by itself, and the table of days gives it the sum of the days before.
    """
    asked = times.select("at", F.lit(0).cast("long").alias(count_col), F.lit(True).alias("_asked"))
    points = (events.select("at", count_col, F.lit(False).alias("_asked")).unionByName(asked)
              .where(F.col("at").isNotNull()).groupBy("at")
              .agg(F.sum(count_col).alias("_n"), F.max("_asked").alias("_asked"))
              .withColumn("_day", F.to_date("at")))
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = points.groupBy("_day").agg(F.sum("_n").alias("_n")).select(
        "_day", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return (points.withColumn("_sum", F.sum("_n").over(within)).where("_asked").join(days, "_day")
            .select("at", (F.col("_sum") + F.col("_offset")).alias(count_col)))
