"""Merges of stored batches, replies and logs: nothing is added twice, ids run on."""

from __future__ import annotations

from pyspark.sql import functions as F

from roomrate.operators.windows import order_number


def test_order_numbers_do_not_depend_on_partitions(spark):
    rows = spark.range(1000).select((F.col("id") * 7 % 1000).alias("a"))
    for parts in (1, 9):
        found = order_number(rows.repartition(parts), ["a"], "at")
        assert found.where("a <> at").isEmpty() and found.count() == 1000
