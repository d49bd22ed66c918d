"""Packing tokenized documents into training sequences by column generation.

Documents are cut into whole sequences and a remainder. Remainders are counted
by length class. A linear program over patterns (how many pieces of each class
share a sequence) is solved by column generation: a knapsack over the current
class prices proposes the next pattern. Patterns are used a whole number of
times, what is left by rounding is packed first-fit, and pieces ranked within their
class take the places of the patterns through a join. The driver only sees the
length histogram, whose size does not depend on the number of documents.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomrate.llm.tokens import kept_table, slices, tokenizer_file
from roomrate.session import scratch_path

SEQUENCE = 4096
UNIT = 16
END_ID = 2


def lower_words(text: bytes) -> list[bytes]:
    """Words of a text for a tokenizer that lower-cases, drops white space and never joins letters and marks.

    A-Z are lower-cased and sentence marks cut off first, so that fewer words differ. Texts that may
    hold special tokens, which are told apart by case, are left as they are.
    """
    return text.split() if b"<|" in text else re.sub(rb"([a-z])([.,])(?=\s)", rb"\1 \2", text.lower()).split()


def best_pattern(prices: np.ndarray, widths: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: the pattern of highest total price that fits into ``room``."""
    best, taken = np.zeros(room + 1), np.full(room + 1, -1)
    for size in range(1, room + 1):
        best[size] = best[size - 1]
        fits = widths <= size
        values = np.where(fits, best[np.maximum(size - widths, 0)] + prices, -1.0)
        k = int(values.argmax())
        if values[k] > best[size] + 1e-12:
            best[size], taken[size] = values[k], k
    pattern, size = np.zeros(len(widths)), room
    while size > 0:
        if taken[size] < 0:
            size -= 1
        else:
            pattern[taken[size]] += 1
            size -= widths[taken[size]]
    return float(best[room]), pattern


def solve_patterns(widths: np.ndarray, demand: np.ndarray, room: int, tolerance: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and how often to use each, for the fewest sequences.

    Revised simplex over one basis column per class. It ends when the bound that the
    prices give is within ``tolerance`` of the current total, or no pattern improves it.
    """
    m = len(widths)
    columns = np.diag((room // widths).astype(float))
    inverse = np.diag(1 / np.diag(columns))
    use = inverse @ demand
    for step in range(40 * m + 100):
        prices = inverse.sum(axis=0)
        value, pattern = best_pattern(prices, widths, room)
        if value <= 1 + 1e-9 or use.sum() * (1 - 1 / value) <= tolerance * use.sum():
            break
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, use / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        columns[:, out] = pattern
        if step % 64 == 63:
            inverse = np.linalg.inv(columns)
        else:
            row = inverse[out] / change[out]
            inverse -= np.outer(change, row)
            inverse[out] = row
        use = np.maximum(inverse @ demand, 0)
    return columns.astype(int), use


def plan_places(histogram: dict[int, int], room: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces: (width, first rank, end rank, pieces per sequence, first sequence, slot).

    Within a class, the pieces ranked from ``first rank`` up to ``end rank`` fill
    consecutive sequences, so many to each.
    """
    widths = np.array(sorted(histogram), dtype=int)
    if not len(widths):
        return []
    left = np.array([histogram[w] for w in widths], dtype=np.int64)
    columns, use = solve_patterns(widths, left.astype(float), room)
    runs: list[tuple[np.ndarray, int]] = []
    for k in np.argsort(-use):
        held = columns[:, k] > 0
        times = min(int(use[k] + 1e-6), int((left[held] // columns[held, k]).min()))
        if times:
            runs.append((columns[:, k], times))
            left = left - columns[:, k] * times
    while left.any():
        pattern, free = np.zeros(len(widths), int), room
        for i in range(len(widths) - 1, -1, -1):
            pattern[i] = min(left[i], free // widths[i])
            free -= pattern[i] * widths[i]
        held = pattern > 0
        times = int((left[held] // pattern[held]).min())
        runs.append((pattern, times))
        left = left - pattern * times
    places, rank, sequence = [], np.zeros(len(widths), np.int64), 0
    for pattern, times in runs:
        for slot, i in enumerate(np.flatnonzero(pattern)):
            end = rank[i] + pattern[i] * times
            places.append((int(widths[i]), int(rank[i]), int(end), int(pattern[i]), sequence, slot))
            rank[i] = end
        sequence += times
    return places


def _pieces(content: str, room: int, end_id: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = kept_table(content)
        for batch in batches:
            texts, at = [t or b"" for t in batch.column("text").to_pylist()], 0
            for part in slices(texts):
                owner, starts, lengths, sums, totals, kept = [], [], [], [], [], []
                for k, row in enumerate(table.encode_texts(part, lower_words), at):
                    row = np.append(row, end_id).astype("<u4")
                    for start in range(0, len(row), room):
                        piece = row[start:start + room]
                        owner.append(k)
                        starts.append(start)
                        lengths.append(len(piece))
                        sums.append(zlib.crc32(piece.tobytes()))
                        totals.append(len(row))
                        kept.append(piece.astype("int32") if with_ids else None)
                at += len(part)
                longs = [pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(owner, pa.int64())), *longs, pa.array(kept, pa.list_(pa.int32()))],
                    ["id", "start", "length", "ids_crc32", "doc_tokens", "ids"])
    return run


def pack_documents(docs: DataFrame, content: str, id_col: str = "doc_id", text_col: str = "text",
                   room: int = SEQUENCE, unit: int = UNIT, end_id: int = END_ID, with_ids: bool = True) -> DataFrame:
    """One row per piece: id, start, length, ids_crc32, doc_tokens, sequence_id, offset and, if asked for, ids.

    Every document ends with ``end_id``; a null or empty text is that id alone. Each
    token lies in exactly one piece, and the pieces of a sequence follow each other
    from offset 0 without gaps. Repeated rows and null ids are packed like any
    other row. No documents: no rows. Extra columns are ignored.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "pieces")
    (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
     .mapInArrow(_pieces(content, room, end_id, with_ids),
                 f"id {dict(docs.dtypes)[id_col]}, start long, length long, ids_crc32 long, doc_tokens long, ids array<int>")
     .withColumn("width", F.ceil(F.col("length") / unit).cast("int"))
     .withColumn("piece", F.monotonically_increasing_id()).write.parquet(path))
    stored = spark.read.parquet(path)
    pieces = stored.drop("ids") if with_ids else stored.drop("ids", "piece")
    histogram = {r.width: r.n for r in pieces.groupBy("width").agg(F.count("*").alias("n")).collect()}
    places = spark.createDataFrame(
        plan_places(histogram, room // unit),
        "width int, first long, last long, each long, sequence long, slot int")

    chunks = 64 + sum(histogram.values()) // 50_000
    numbered = pieces.withColumn("chunk", F.pmod(F.xxhash64("id", "start", "ids_crc32"), F.lit(chunks)))
    before = (numbered.groupBy("width", "chunk").agg(F.count("*").alias("n"))
              .withColumn("before", F.sum("n").over(Window.partitionBy("width").orderBy("chunk")) - F.col("n")).drop("n"))
    in_chunk = Window.partitionBy("width", "chunk").orderBy("id", "start", "ids_crc32")
    ranked = (numbered.withColumn("k", F.row_number().over(in_chunk) - 1).join(before, ["width", "chunk"])
              .withColumn("rank", F.col("before") + F.col("k")))
    placed = (ranked.join(F.broadcast(places), "width").where("rank >= first and rank < last")
              .withColumn("sequence_id", F.expr("sequence + (rank - first) div each"))
              .withColumn("place", F.expr("(rank - first) % each")))
    order = Window.partitionBy("sequence_id").orderBy("slot", "place").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("offset", F.sum("length").over(order) - F.col("length"))
    if with_ids:  # the ids are long: they join at the end and are moved once, not with every window
        placed = placed.join(stored.select("piece", "ids"), "piece")
    return placed.select(F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset",
                         *(["ids"] if with_ids else []))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of 4,096 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file("word_bpe_49k.json"), with_ids=False)
