"""How many tasks a fit is dealt over.

Every task of a fit's pass returns statistics whose size depends on the model, not on
the task's rows. With many small tasks these statistics outweigh the rows, so rows are
dealt over as many tasks as the cluster runs at once, and over more only if they are many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def in_few_parts(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The same rows in fewer, larger partitions; partitions are joined, never shuffled."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(max(cores, -(-rows.count() // rows_per_task)))
