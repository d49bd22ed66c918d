"""Exact best matches of query vectors by inner product, with MaxScore pruning.

Components are integers. For a query every dimension is a term, and a vector's
contribution to it lies between bounds known for each block of vectors. Terms are split
by these bounds: the essential ones are summed for all vectors of the block, and the
others are probed only for vectors that can still reach the query's current k-th best
score. Vectors are held in blocks; each block of queries meets each block of
vectors, and the best of every pair of blocks are merged per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomrate.llm.vectors import usable

BLOCK_ROWS = 4096
PROBED_AT_ONCE = 8
#: Pairs of blocks are dealt over up to this many tasks.
MOST_TASKS = 10_000


class Block:
    """Vectors of one block with the value range of every dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.columns = np.ascontiguousarray(self.vectors.T)
        self.low, self.high = self.vectors.min(axis=0), self.vectors.max(axis=0)

    def best(self, query_id: int, query: np.ndarray, k: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of up to ``k`` vectors that score ``floor`` or more, the query's own row left out.

        Only scores below the k-th best are dropped, so ties at the end are complete.
        """
        upper = np.maximum(query * self.low, query * self.high)
        spread = upper - np.minimum(query * self.low, query * self.high)
        terms = np.argsort(-spread, kind="stable")
        left = upper.sum() - np.cumsum(upper[terms])
        first = self.vectors[:4 * k] @ query
        first = first[self.ids[:4 * k] != query_id]
        if len(first) >= k:
            floor = max(floor, np.partition(first, len(first) - k)[len(first) - k])
        gap = np.cumsum(spread[terms[::-1]])[::-1]
        essential = max(1, int((gap > spread.sum() / 2).sum()))
        alive = np.flatnonzero(self.ids != query_id)
        done = essential
        score = (query[terms[:done]] @ self.columns[terms[:done]])[alive]
        while True:
            rest = left[done - 1] if done < len(terms) else 0.0
            fits = score + rest >= floor
            alive, score = alive[fits], score[fits]
            if done >= len(terms) or not len(alive):
                break
            some = terms[done:done + PROBED_AT_ONCE]
            score = score + query[some] @ self.columns[np.ix_(some, alive)]
            done += len(some)
        if len(alive) > k:
            order = np.lexsort((self.ids[alive], -score))[:k]
            alive, score = alive[order], score[order]
        return self.ids[alive], score


def _matrix(batch: pa.RecordBatch, name: str, row: int) -> tuple[np.ndarray, np.ndarray]:
    held = batch.column(name).slice(row, 1).flatten()
    ids = held.field("id").to_numpy(zero_copy_only=False)
    return ids, held.field("v").flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1).astype(np.float64)


def top_matches(vectors: DataFrame, queries: DataFrame, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best rows of ``vectors`` for each query.

    Both tables hold ``id`` (long) and ``v`` (array of long). Rows with the query's id
    are left out, ties go to the smaller id, and repeated rows each take a rank. Shorter
    vectors are filled up with zeros. Scores are exact up to 2**53.
    """
    both = vectors.select(F.size("v").alias("n"), F.lit(1).alias("a"), F.lit(0).alias("q")).union(
        queries.select(F.size("v"), F.lit(0), F.lit(1)))
    size, n_vectors, n_queries = both.agg(F.max("n"), F.sum("a"), F.sum("q")).first()
    parts = [max(1, -(-(n or 0) // block_rows)) for n in (n_vectors, n_queries)]

    tasks = min(4 * parts[0] * parts[1], MOST_TASKS)

    def blocks(rows: DataFrame, count: int, others: int, name: str, cell: str) -> DataFrame:
        """Blocks of ``rows``, each once for every block of the other table, dealt by the pair's number."""
        full = F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(size or 0) - F.size("v")))
        return (rows.select("id", full.alias("v")).groupBy(F.pmod(F.xxhash64("id", "v"), F.lit(count)).alias("own"))
                .agg(F.collect_list(F.struct("id", "v")).alias(name))
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
                .select(F.expr(cell).cast("long").alias("cell"), name).repartition(tasks, "cell"))

    pairs = (blocks(vectors, parts[0], parts[1], "rows", f"own * {parts[1]} + other")
             .join(blocks(queries, parts[1], parts[0], "queries", f"other * {parts[1]}L + own"), "cell"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors: dict[int, float] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                block = Block(*_matrix(batch, "rows", row))
                query_ids, values = _matrix(batch, "queries", row)
                found = []
                for query_id, query in zip(query_ids.tolist(), values):
                    key = hash((query_id, query.tobytes()))
                    ids, scores = block.best(query_id, query, k, floors.get(key, -np.inf))
                    if len(scores) == k:
                        floors[key] = max(floors.get(key, -np.inf), float(scores.min()))
                    found.append((np.full(len(ids), query_id), ids, scores.astype(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*found)], ["query_id", "vec_id", "score"])

    hits = pairs.select("rows", "queries").mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_steps(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", steps: int = 64) -> DataFrame:
    """(id, v) with components floor(steps * x); rows without an id or with a null, empty or non-finite vector are left out."""
    v = F.col(vector_col).cast("array<double>")
    return (vectors.select(F.col(id_col).cast("long").alias("id"), v.alias("v")).where(F.col("id").isNotNull() & usable(F.col("v")))
            .select("id", F.transform("v", lambda x: F.floor(x * steps)).alias("v")))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches among all ``embeddings`` for every row whose vec_id is divisible by 20."""
    rows = whole_steps(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return top_matches(rows, rows.where("id % 20 = 0"), 20)
