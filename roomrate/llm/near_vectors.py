"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

A rotation that makes the signs of the rotated components balanced and close to the
vectors is learned on a bounded sample. Signs give every vector a binary code, and
disjoint parts of the code are the keys of several tables. Vectors that agree on
one part are candidates; their cosine is computed from the original vectors.

Equal vectors are folded into one with a count. A table cell with many
vectors is cut into blocks, and each pair of blocks is compared as a matrix product that
returns sums per vector and local groups, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrate.llm.cells import by_cell, in_block_pairs, local_groups, whole_cells
from roomrate.llm.components import connected_components
from roomrate.llm.vectors import usable
from roomrate.session import scratch_path


@dataclass(frozen=True)
class NearVectorRule:
    """Least cosine of a link, and the index. ``sample`` bounds the rows that the rotation is learned from."""

    cosine: float = 0.98
    tables: int = 12
    bits: int = 10
    sample: int = 8_192
    rounds: int = 30
    block_rows: int = 1_024
    seed: int = 5


def learn_rotations(sample: np.ndarray, bits: int, rounds: int, seed: int) -> np.ndarray:
    """Columns whose signs are the code: as many learned rotations side by side as ``bits`` needs.

    Each one alternates between the nearest binary codes and the rotation that brings
    the vectors closest to them (an orthogonal Procrustes problem).
    """
    size, rng, columns = sample.shape[1], np.random.default_rng(seed), []
    for _ in range(-(-bits // size)):
        turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(np.sign(sample @ turn).T @ sample)
            turn = (u @ v).T
        columns.append(turn)
    return np.hstack(columns)[:, :bits]


def code_keys(units: np.ndarray, rotation: np.ndarray, tables: int) -> np.ndarray:
    """One integer key per vector and table from consecutive bits of the code."""
    signs = (units @ rotation > 0).reshape(len(units), tables, -1)
    return (signs * (1 << np.arange(signs.shape[2]))).sum(axis=2)


def _units(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    scaled = flat / np.abs(flat).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _compare(rule: NearVectorRule, rotation: np.ndarray):
    def cell(ids, copies, side, table, vectors: pa.Array) -> tuple[np.ndarray, ...]:
        order = np.argsort(ids, kind="stable")
        ids, copies, side = ids[order], copies[order], side[order]
        units = _units(vectors)[order]
        one, two = np.nonzero(np.triu(units @ units.T >= rule.cosine, 1))
        if side.any():
            across = side[one] != side[two]
            one, two = one[across], two[across]
        keys = code_keys(units, rotation, rule.tables)
        first = np.argmax(keys[one] == keys[two], axis=1) == table if len(one) else np.empty(0, bool)
        one, two = one[first], two[first]
        links = np.bincount(one, copies[two], len(ids)) + np.bincount(two, copies[one], len(ids))
        group = local_groups(one, two, len(ids))
        linked = np.flatnonzero(links)
        return ids[linked], links[linked].astype(np.int64), ids[group[linked]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in whole_cells(batches):
            columns = [rows.column(c).to_numpy() for c in ("id", "copies", "side", "tbl")]
            vectors, found = rows.column("v").combine_chunks(), []
            for a, b in zip(bounds, bounds[1:]):
                if b - a > 1:
                    ids, copies, side, table = (c[a:b] for c in columns)
                    found.append(cell(ids, copies, side, table[0], vectors.slice(a, b - a)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["id", "links", "root"])
    return run


def near_vector_groups(vectors: DataFrame, rule: NearVectorRule = NearVectorRule(), id_col: str = "vec_id",
                       vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per input row: id, n_links, component_id and kept.

    Rows are linked when their labels are equal and not null and their cosine reaches
    ``rule.cosine``. Vectors that are null, empty, zero or hold null or non-finite
    components link with nothing, nor do vectors of different length. Repeated rows
    link with each other. Rows without an id have no links, a null component and are kept.
    Extra columns are ignored.
    """
    spark = vectors.sparkSession
    v = F.col(vector_col)
    source = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), v.alias("v"))
    fit = F.col("id").isNotNull() & F.col("label").isNotNull() & usable(F.col("v")) & F.exists("v", lambda x: x != 0)
    classes_at = scratch_path(spark, "vector-classes")
    (source.where(fit).groupBy("label", "v").agg(F.min("id").alias("id"), F.count("*").alias("copies")).write.parquet(classes_at))
    classes = spark.read.parquet(classes_at)

    links_at = scratch_path(spark, "vector-links")
    for k, size in enumerate(r[0] for r in classes.select(F.size("v")).distinct().collect()):
        _links(classes.where(F.size("v") == size), rule).write.parquet(f"{links_at}/part={k}")
    schema = "id long, links long, root long"
    partial = spark.read.schema(schema).parquet(f"{links_at}/part=*") if not classes.isEmpty() else spark.createDataFrame([], schema)
    counts = partial.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(partial.select("id", "root"))
    named = (classes.withColumnRenamed("id", "class_id").join(counts.withColumnRenamed("id", "class_id"), "class_id", "left")
             .join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
             .select("label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "class_id").alias("component")))
    linked = source.join(named, ["label", "v"], "left").select(
        F.col("id").alias(id_col), F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
    return linked.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))


def _links(classes: DataFrame, rule: NearVectorRule) -> DataFrame:
    """(id, links, root) sums per vector, table and pair of blocks for vectors of one length."""
    sample = classes.orderBy(F.xxhash64("id"), "id").limit(rule.sample).select("v").toArrow().column(0).combine_chunks()
    rotation = learn_rotations(_units(sample), rule.tables * rule.bits, rule.rounds, rule.seed)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = code_keys(_units(batch.column("v")), rotation, rule.tables) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(found), pa.list_(pa.int64()))], [*batch.schema.names, "keys"])

    kind = dict(classes.dtypes)
    entries = (classes.mapInArrow(keys, f"label {kind['label']}, v {kind['v']}, id long, copies long, keys array<long>")
               .select("id", "copies", "label", "v", F.posexplode("keys").alias("tbl", "part")))
    met = in_block_pairs(entries, ["label", "tbl", "part"], "id", rule.block_rows)
    return by_cell(met.select("id", "copies", "v", "tbl", "side", "cell")).mapInArrow(
        _compare(rule, rotation), "id long, links long, root long")


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-copy groups of all ``embeddings`` with equal labels at a cosine of 0.98."""
    return near_vector_groups(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
