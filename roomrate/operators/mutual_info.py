"""Mutual information between discrete features and a binned label.

The label is cut into equal-count bins by rank; every feature is taken as
discrete values (NULL is a value of its own). All counts are partial aggregates
over an unpivoted (feature, x, y) table, so the work is one pass plus small joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomrate.operators.joins import broadcast_if_small


def rank_bins(df: DataFrame, label: str, bins: int = 10, out: str = "_y") -> DataFrame:
    """Add ``out`` = floor(bins * (r - 1) / n), r = 1 + rows with a smaller label.

    Ranks come from a histogram of label values (one partial aggregate) with a
    prefix sum over its (small) distinct values, joined back by value.
    """
    hist = df.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    return df.join(broadcast_if_small(_bins_of_histogram(hist, label, bins, out)), label,
                   "left")


def _bins_of_histogram(hist: DataFrame, label: str, bins: int, out: str) -> DataFrame:
    """(label value, bin) from a (label value, count ``_c``) histogram.

    The window runs over distinct label values only, which the label's domain bounds.
    """
    order = Window.orderBy(label).rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("_c").over(Window.partitionBy(F.lit(1)))
    ranks = hist.select(label, F.coalesce(F.sum("_c").over(order), F.lit(0)).alias("_below"),
                        total.alias("_n"))
    return ranks.select(label, F.floor(F.lit(bins) * F.col("_below") / F.col("_n"))
                        .cast("int").alias(out))


def bin_values(df: DataFrame, columns: list[str], bins: int = 10) -> DataFrame:
    """``df`` with each numeric column replaced by its bin, cut at approximate quantiles.

    A column of real numbers must be binned before it is scored: taken as they are, nearly
    all its values differ, and each would seem to tell the label. NULL stays NULL.
    """
    if not columns:
        return df
    shares = [k / bins for k in range(1, bins)]
    cuts = df.agg(*[F.percentile_approx(c, shares, 1000).alias(c) for c in columns]).first()

    def place(c: str) -> Column:
        above = F.when(F.col(c).isNotNull(), F.lit(0))
        for cut in cuts[c] or []:
            above = above + (F.col(c) > F.lit(cut)).cast("int")
        return above
    return df.withColumns({c: place(c) for c in columns})


def mutual_information(df: DataFrame, features: list[str], label: str,
                       bins: int = 10) -> DataFrame:
    """(feature, mi): mutual information in nats of each feature with the binned label.

    The rows are read once: one partial aggregate counts (feature, value, label
    value) cells, and that cell table (bounded by the value domains, not by the
    row count) is checkpointed. Binning the label, the joint counts and the
    marginals are then computed on cells only.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("x"))
                      for f in features])
    cells = (df.select(F.inline(pairs), label)
             .groupBy("feature", "x", label).agg(F.count(F.lit(1)).alias("_c"))
             .checkpoint())
    hist = (cells.where(F.col("feature") == features[0]).groupBy(label)
            .agg(F.sum("_c").alias("_c")))
    binned = _bins_of_histogram(hist, label, bins, "_y")
    joint = (cells.join(broadcast_if_small(binned), label, "left")
             .groupBy("feature", "x", "_y").agg(F.sum("_c").alias("n_xy")))
    n = hist.select(F.sum("_c").cast("double")).scalar()
    per_x = Window.partitionBy("feature", "x")
    per_y = Window.partitionBy("feature", "_y")
    scored = joint.select(
        "feature", F.col("n_xy").cast("double").alias("n_xy"),
        F.sum("n_xy").over(per_x).cast("double").alias("n_x"),
        F.sum("n_xy").over(per_y).cast("double").alias("n_y"))
    term = (F.col("n_xy") / n) * F.log(F.col("n_xy") * n / (F.col("n_x") * F.col("n_y")))
    return scored.groupBy("feature").agg(F.sum(term).alias("mi"))


def ranked(scores: DataFrame) -> DataFrame:
    """Add ``rank`` 1.. by mi descending, ties by feature name (a small table)."""
    r = F.row_number().over(Window.orderBy(F.desc("mi"), "feature"))
    return scores.select("feature", "mi", r.cast("int").alias("rank"))


def keep_informative(scores: DataFrame, threshold: float | Column) -> DataFrame:
    """(feature, mi, kept): kept = 1 when mi reaches the threshold (a number, or one per feature)."""
    return scores.select("feature", "mi", (F.col("mi") >= threshold).cast("int").alias("kept"))


def drop_uninformative(frames: list[DataFrame], decisions: DataFrame) -> list[DataFrame]:
    """Drop the unkept feature columns from every frame (training and scoring alike).

    Only the list of feature names reaches the driver; it is as long as the
    feature list, whatever the row count.
    """
    dropped = [r["feature"] for r in decisions.where("kept = 0").select("feature").collect()]
    return [f.drop(*dropped) for f in frames]
