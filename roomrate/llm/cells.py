"""Comparing the members of table cells in blocks, inside tasks.

A cell may hold any number of members. It is cut into blocks of bounded size, every
pair of blocks is one group of rows, and a task reads its groups one after the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_block_pairs(entries: DataFrame, keys: list[str], id_col: str, block_rows: int) -> DataFrame:
    """``entries`` with columns ``cell`` and ``side``, once for each pair of blocks that a row belongs to.

    Rows of cells with one member are left out. ``side`` tells the two blocks of a pair
    apart and is 0 for all rows where a block meets itself. Partitions hold whole cells, in order.
    """
    cells = (entries.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1")
             .select(*keys, F.ceil(F.col("n") / block_rows).alias("blocks")))
    met = (entries.join(cells, keys).withColumn("own", F.pmod(F.xxhash64(id_col), F.col("blocks")))
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    return met.withColumn("side", (F.col("own") > F.col("other")).cast("int")).withColumn(
        "cell", F.xxhash64(*keys, F.least("own", "other"), F.greatest("own", "other"))).drop("own", "other", "blocks")


def by_cell(rows: DataFrame) -> DataFrame:
    """Partitions that hold whole cells, in order."""
    return rows.repartition("cell").sortWithinPartitions("cell")


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Runs of complete cells from ordered batches, with the bounds of the cells in them."""
    waiting = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        rows = rows if waiting is None else pa.concat_tables([waiting, rows])
        cell = rows.column("cell").to_numpy()
        cuts = np.flatnonzero(cell[1:] != cell[:-1]) + 1
        if len(cuts):
            yield rows.slice(0, int(cuts[-1])), np.append(0, cuts)
            rows = rows.slice(int(cuts[-1]))
        waiting = rows
    if waiting is not None:
        yield waiting, np.array([0, waiting.num_rows])


def local_groups(one: np.ndarray, two: np.ndarray, size: int) -> np.ndarray:
    """Smallest position linked to each position, over any number of links."""
    group = np.arange(size)
    while True:
        least = group.copy()
        np.minimum.at(least, one, group[two])
        np.minimum.at(least, two, group[one])
        least = least[least]
        if (least == group).all():
            return group
        group = least
