"""Fitted encoders and scalers: fit on training rows once, apply to any table.

Every fit is one aggregate over the training rows that yields a small table
(a vocabulary, a row of statistics); applying it is a broadcast join or a
column expression, so nothing is fitted separately on the scoring side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomrate.operators.filters import category_levels
from roomrate.operators.joins import broadcast_if_small


# ------------------------------------------------------------------ vocabularies

def fit_vocabulary(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, level, code): 0-based code of each non-null level in code-point order.

    Levels are compared as text, so case and spaces are part of a level. The
    vocabulary is bounded by the columns' domains; ranking it is a small window.
    """
    levels = category_levels(df, columns)
    rank = F.row_number().over(Window.partitionBy("column_name").orderBy("level")) - 1
    return levels.select("column_name", "level", rank.cast("int").alias("code"))


def apply_vocabulary(df: DataFrame, vocab: DataFrame, column: str,
                     out: str | None = None) -> DataFrame:
    """Add the code of ``column``'s value; unseen levels and NULL get NULL."""
    out = out or f"{column}_code"
    codes = broadcast_if_small(vocab.where(F.col("column_name") == column)
                               .select(F.col("level").alias("_lv"), F.col("code").alias(out)))
    return df.join(codes, F.col(column).cast("string") == F.col("_lv"), "left").drop("_lv")


def one_hot_long(df: DataFrame, id_col: str, vocab: DataFrame,
                 columns: list[str]) -> DataFrame:
    """(id, column_name, level, flag) for every fitted level of every column, per row.

    The fitted levels travel to each task as one scalar array; every row
    compares its own values with them, so there is no join and no shuffle.
    Unseen or NULL values set no flag.
    """
    levels = vocab.where(F.col("column_name").isin(columns)).select(
        F.array_sort(F.collect_list(F.struct("column_name", "level")))).scalar()
    values = F.create_map(*[x for c in columns for x in (F.lit(c), F.col(c).cast("string"))])
    rows = df.select(id_col, values.alias("_vals"), levels.alias("_levels"))
    flags = F.transform("_levels", lambda e: F.struct(
        e["column_name"].alias("column_name"), e["level"].alias("level"),
        F.coalesce((F.element_at(F.col("_vals"), e["column_name"]) == e["level"])
                   .cast("int"), F.lit(0)).alias("flag")))
    return rows.select(id_col, F.inline(flags))


def indicator_columns(vocab_rows: list[tuple[str, str]], prefix_sep: str = "_") -> list[Column]:
    """Wide 0/1 columns ``<column>_<level>`` for a collected (small) list of levels."""
    return [F.coalesce((F.col(c).cast("string") == F.lit(lv)).cast("double"), F.lit(0.0))
            .alias(f"{c}{prefix_sep}{lv}") for c, lv in vocab_rows]


def spread_by_level(df: DataFrame, id_col: str, key: str, value: str,
                    levels: DataFrame) -> DataFrame:
    """(id, <key>_level, value): the row's value under its own level, 0 under the others.

    A NULL value stays NULL under its own level and is 0 elsewhere.
    """
    arr = levels.select(F.array_sort(F.collect_set(key))).scalar()
    rows = df.select(id_col, key, value, arr.alias("_levels"))
    cells = F.transform("_levels", lambda lv: F.struct(
        lv.alias(f"{key}_level"),
        F.when(F.col(key) == lv, F.col(value)).otherwise(F.lit(0)).alias("value")))
    return rows.select(id_col, F.inline(cells))


# ------------------------------------------------------------------ scalers

def fit_minmax(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row: min and max of each column (NULLs ignored)."""
    return df.agg(*[F.min(c).cast("double").alias(f"{c}_min") for c in columns],
                  *[F.max(c).cast("double").alias(f"{c}_max") for c in columns])


def minmax_expr(c: str, stats: DataFrame) -> Column:
    """(x - min) / (max - min) with training statistics; 0.0 for a constant column.

    The statistics enter as scalar subqueries, evaluated once per query.
    """
    lo = stats.select(f"{c}_min").scalar()
    hi = stats.select(f"{c}_max").scalar()
    x = F.col(c).cast("double")
    return F.when(x.isNull(), F.lit(None).cast("double")).when(hi == lo, F.lit(0.0)).otherwise(
        (x - lo) / (hi - lo))


def minmax_literal_expr(c: str, lo: float | None, hi: float | None) -> Column:
    """(x - min) / (max - min) with already collected training bounds (0.0 when equal)."""
    x = F.col(c).cast("double")
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0))
    return (x - F.lit(float(lo))) / F.lit(float(hi - lo))


def fit_minmax_values(df: DataFrame, columns: list[str]) -> dict[str, tuple]:
    """Training (min, max) per column as numbers (one aggregate row)."""
    row = fit_minmax(df, columns).collect()[0]
    return {c: (row[f"{c}_min"], row[f"{c}_max"]) for c in columns}


def fit_quartiles(df: DataFrame, columns: list[str], approx_accuracy: int | None = None
                  ) -> DataFrame:
    """One row: 25th, 50th and 75th percentiles of each column.

    Exact percentiles interpolate linearly at q(n - 1); their aggregation buffer
    holds one count per distinct value, so low-cardinality columns stay cheap.
    With ``approx_accuracy`` a quantile sketch is used instead (rank error at most
    about n / accuracy), whose buffer size does not grow with the data.
    """
    qs = [0.25, 0.5, 0.75]
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        if approx_accuracy:
            vals = F.percentile_approx(x, qs, approx_accuracy)
        else:
            vals = F.percentile(x, F.array(*[F.lit(q) for q in qs]))
        aggs.append(vals.alias(f"{c}_q"))
    return df.agg(*aggs)


def robust_expr(c: str, quartiles: DataFrame) -> Column:
    """(x - median) / IQR with training quartiles; an IQR of 0 divides by 1."""
    q = quartiles.select(f"{c}_q").scalar()
    iqr = F.element_at(q, 3) - F.element_at(q, 1)
    scale = F.when(iqr == 0, F.lit(1.0)).otherwise(iqr)
    return (F.col(c).cast("double") - F.element_at(q, 2)) / scale


def polynomial_terms(a: Column, b: Column, degree: int = 3) -> list[Column]:
    """All products a^i b^j with 1 <= i + j <= degree, ordered by degree, then by falling i.

    For degree 3: a, b, a^2, ab, b^2, a^3, a^2 b, a b^2, b^3.
    """
    terms = []
    for d in range(1, degree + 1):
        for i in range(d, -1, -1):
            j = d - i
            term = None
            for _ in range(i):
                term = a if term is None else term * a
            for _ in range(j):
                term = b if term is None else term * b
            terms.append(term)
    return [t.alias(f"poly_{k}") for k, t in enumerate(terms)]


# ------------------------------------------------------------------ combination codes

def combo_codes(df: DataFrame, cols: list[str], value: str, name: str = "code") -> DataFrame:
    """Code each observed combination of ``cols`` by ascending order, with its median ``value``."""
    combos = df.groupBy(*cols).agg(F.median(value).alias(f"{value}_median"))
    rank = F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(*cols)) - 1
    return combos.select(rank.cast("int").alias(name), *cols, f"{value}_median")
