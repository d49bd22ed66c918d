"""Near-duplicate documents by MinHash.

A document is the set of its word shingles. Its signature holds the minima of
many universal hash functions ``a * x + b``; bands of consecutive minima are
bucket keys. Documents that share a bucket are candidates, each candidate pair is
checked with low bits of the signatures and confirmed on the full sets, and the
links are joined into components by alternating large-star and small-star.

Equal sets are folded into one class before any bucket is built, and a bucket is
first compared with its smallest member only, so a large group of copies costs one
comparison per member and band. Buckets whose members are still in different components
after that are compared in blocks inside tasks, which return links but never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrate.llm.cells import by_cell, in_block_pairs, local_groups, whole_cells
from roomrate.llm.components import connected_components
from roomrate.session import scratch_path

WORD_TABLE_SIZE = 250_000
SLICE = 4096


@dataclass(frozen=True)
class NearTextRule:
    """What counts as a near copy, and how candidates are found.

    ``percent``: least Jaccard similarity in percent. With 30 bands of 5 minima a
    pair at 80 percent is missed about once in 150,000 pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 30
    band_rows: int = 5
    block_rows: int = 512
    seed: int = 7


class _WordHashes(dict):
    """Hash of a word, kept for words seen before (the table is emptied when full)."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORD_TABLE_SIZE:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingle_set(text: bytes | None, size: int, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles of one text.

    A-Z are lower-cased and words are split at ASCII white space. A text with
    fewer words than ``size`` is one shingle; one without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    ids = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(ids))
    n = len(ids) - size + 1
    mixed = np.full(n, size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ ids[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def _signature_functions(rule: NearTextRule) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(rule.seed)
    count = rule.bands * rule.band_rows
    return (rng.integers(0, 2**31, (count, 1), np.uint32) * np.uint32(2) + np.uint32(1),
            rng.integers(0, 2**32, (count, 1), np.uint32))


def signature(shingles: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Minimum of each universal hash function over a non-empty set."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(a), 2**32 - 1, np.uint32)
    for at in range(0, len(x), SLICE):
        np.minimum(least, (a * x[at:at + SLICE] + b).min(axis=1), out=least)
    return least


def _profile(rule: NearTextRule):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _signature_functions(rule)
        weights = np.random.default_rng(rule.seed + 1).integers(0, 2**63, rule.band_rows, np.uint64)
        weights = weights * np.uint64(2) + np.uint64(1)
        offsets = np.arange(rule.bands, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)
        hashes = _WordHashes()
        for batch in batches:
            sizes, keys, bands, bits = [], [], [], []
            for text in batch.column("text"):
                found = shingle_set(text.as_py(), rule.shingle_words, hashes)
                sizes.append(len(found))
                if not len(found):
                    keys.append(None)
                    bands.append(None)
                    bits.append(None)
                    continue
                keys.append(xxhash.xxh128_digest(found.tobytes()))
                least = signature(found, a, b)
                mixed = (least.reshape(rule.bands, rule.band_rows).astype(np.uint64) * weights).sum(axis=1)
                mixed = (mixed ^ offsets) * np.uint64(0x9E3779B97F4A7C15)
                bands.append((mixed ^ (mixed >> np.uint64(31))).view(np.int64))
                bits.append(np.packbits((least[:128] >> np.uint32(13)) & np.uint32(1)).view(np.int64))
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(bands, longs), pa.array(bits, longs)],
                ["id", "n_shingles", "set_key", "bands", "bits"])
    return run


def _sets(rule: NearTextRule):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            sets = [shingle_set(t.as_py(), rule.shingle_words, hashes).view(np.int64) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])
    return run


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    two = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    common = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(one, "a").join(two, "b")
            .select("a", "b", F.size("sa").alias("na"), F.size("sb").alias("nb"), common.alias("common"))
            .where(F.col("common") * 100 >= (F.col("na") + F.col("nb") - F.col("common")) * percent)
            .select("a", "b"))


def _compare_sets(percent: int):
    """Links between different components of the same cell, each linked member to the first of its local group."""
    def cell(ids, component, side, sizes, owner, shingles) -> tuple[np.ndarray, np.ndarray]:
        _, column, count = np.unique(shingles, return_inverse=True, return_counts=True)
        common = count[column] > 1
        owner, (_, column) = owner[common], np.unique(column[common], return_inverse=True)
        both = np.zeros((len(ids), len(ids)), np.float32)
        for at in range(0, int(column.max(initial=-1)) + 1, SLICE):
            here = (column >= at) & (column < at + SLICE)
            held = np.zeros((len(ids), SLICE), np.float32)
            held[owner[here], column[here] - at] = 1
            both += held @ held.T
        alike = both * 100 >= (sizes[:, None] + sizes[None] - both) * percent
        alike &= component[:, None] != component[None]
        if side.any():
            alike &= side[:, None] != side[None]
        one, two = np.nonzero(np.triu(alike, 1))
        group = local_groups(one, two, len(ids))
        linked = np.flatnonzero(group != np.arange(len(ids)))
        return ids[linked], ids[group[linked]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in whole_cells(batches):
            ids, component, side = (rows.column(c).to_numpy() for c in ("id", "component", "side"))
            lists, found = rows.column("shingles").combine_chunks(), []
            for a, b in zip(bounds, bounds[1:]):
                own = lists.slice(a, b - a)
                sizes = own.value_lengths().to_numpy()
                found.append(cell(ids[a:b], component[a:b], side[a:b], sizes, np.repeat(np.arange(b - a), sizes), own.flatten().to_numpy()))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["a", "b"])
    return run


def near_text_groups(docs: DataFrame, rule: NearTextRule = NearTextRule(), id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per input row: id, n_shingles, component_id, kept.

    ``component_id`` is the smallest id reachable over links, itself included, and
    ``kept`` marks the row that bears it. Null or wordless texts have no shingles
    and link with nothing. Rows with equal ids count as one document with several
    texts. A row without an id takes part in no link; its component is null and it
    is kept. Extra columns are ignored.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    profile = _stored(source.mapInArrow(
        _profile(rule), "id long, n_shingles long, set_key binary, bands array<long>, bits array<long>"), "near-text")
    classes = (profile.where("n_shingles > 0 and id is not null").groupBy("set_key")
               .agg(F.min("id").alias("class_id")))
    entries = (profile.join(classes, (profile.set_key == classes.set_key) & (profile.id == classes.class_id), "left_semi")
               .select("id", "n_shingles", F.col("bits")[0].alias("bits0"), F.col("bits")[1].alias("bits1"),
                       F.explode("bands").alias("band")))
    buckets = entries.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    shared = _stored(entries.join(buckets, "band"), "near-text-buckets")

    def similar_bits(left: str, right: str):
        """Signature check: sizes allow the similarity, and enough low bits agree.

        At the least similarity s a bit agrees with chance (1 + s) / 2; the limit lies
        more than five standard deviations below the expected agreement of 128 bits.
        """
        s = rule.percent / 100
        expected = 128 * (1 + s) / 2
        limit = int(expected - 5.5 * (128 * (1 + s) / 2 * (1 - s) / 2) ** 0.5)
        na, nb = F.col(f"{left}.n_shingles"), F.col(f"{right}.n_shingles")
        differ = sum(F.bit_count(F.col(f"{left}.{c}").bitwiseXOR(F.col(f"{right}.{c}"))) for c in ("bits0", "bits1"))
        return (F.least(na, nb) * 100 >= F.greatest(na, nb) * rule.percent) & (differ <= 128 - limit)

    members = shared.select("id", "n_shingles", "bits0", "bits1").distinct()
    sets = _stored(source.join(members.select("id").distinct(), "id", "left_semi")
                   .mapInArrow(_sets(rule), "id long, shingles array<long>"), "near-text-sets")

    def verify(pairs: DataFrame) -> DataFrame:
        checked = (pairs.join(members.alias("x"), F.col("a") == F.col("x.id"))
                   .join(members.alias("y"), F.col("b") == F.col("y.id"))
                   .where(similar_bits("x", "y")).select("a", "b"))
        return _confirmed(checked, sets, rule.percent)

    stars = shared.where("id <> low").select(F.col("id").alias("a"), F.col("low").alias("b"))
    ends = shared.where("id <> high").select(F.col("id").alias("a"), F.col("high").alias("b"))
    links = _stored(verify(stars.union(ends).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()), "near-text-links")
    labels = connected_components(links)

    open_entries = (shared.select("band", "id")
                    .join(labels, F.col("id") == F.col("node"), "left")
                    .withColumn("component", F.coalesce("component", "id")).drop("node"))
    unsettled = (open_entries.groupBy("band").agg(F.min("component").alias("c0"), F.max("component").alias("c1"))
                 .where("c0 < c1").select("band"))
    rest = _stored(open_entries.join(unsettled, "band", "left_semi"), "near-text-open")
    met = in_block_pairs(rest, ["band"], "id", rule.block_rows)
    more = _stored(by_cell(met.select("id", "component", "side", "cell").join(sets, "id"))
                   .mapInArrow(_compare_sets(rule.percent), "a long, b long").distinct(), "near-text-late-links")
    if not more.isEmpty():
        labels = connected_components(links.union(more))

    named = classes.join(labels, F.col("class_id") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "class_id").alias("component_id"))
    return (profile.select("id", "n_shingles", "set_key").join(named, "set_key", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-copy groups of all ``documents`` on four-word shingles at 80 percent."""
    return near_text_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), NearTextRule(shingle_words=4))
