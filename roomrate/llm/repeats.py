"""Removal of long byte strings that occur more than once in a corpus.

Finding where texts may share a string. Every window of ``length`` bytes is filed
under the smallest hash of the short strings in it, so equal windows are filed
alike. Neighbouring windows with the same smallest hash form a segment. Segments
whose hash occurs once in the corpus cannot repeat and are dropped; segments that are
equal as a whole are counted, not compared.

Finding the repeats. The remaining segments are indexed by groups of equal hash: their
Burrows-Wheeler transform is run-length compressed, with text positions sampled at
the run ends. The length of a suffix's match with its neighbour in suffix order only
needs to be measured at run ends; inside a run it follows from the sample before it
in text order, one byte shorter per step. Matches of ``length`` bytes or more are marked.

A group with very many different segments is not gathered in one task. It is split by
more of what its windows have in common: all hold the same short string, so windows that have
about as much before it are filed under the text that they all must hold. Each further split
halves what is open, until the groups are small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrate.session import scratch_path

LENGTH = 200
SEED_BYTES = 32
SLICE_WINDOWS = 1 << 22
SEGMENT_WINDOWS = 1 << 16
HOT_GROUP = 2_000
INDEX_BYTES = 2_000_000
_ODD = np.random.default_rng(11).integers(0, 2**63, 8, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES = np.random.default_rng(12).integers(0, 2**63, 256, np.uint64)


def _mix(h: np.ndarray) -> np.ndarray:
    h ^= h >> np.uint64(32)
    h *= _ODD[7]
    h ^= h >> np.uint64(29)
    return h


def _string_hashes(text: bytes, powers: np.ndarray) -> np.ndarray:
    """Prefix sums that give the hash of any substring with ``_substring_hash``."""
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[np.frombuffer(text, np.uint8)] * powers[:len(text)], out=sums[1:])
    return sums


def _substring_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray, inverse: np.ndarray) -> np.ndarray:
    return _mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


class _Powers:
    """Powers of an odd number modulo 2**64 and their inverses, grown on demand."""

    def __init__(self) -> None:
        self.base = int(_ODD[5])
        self.size = 0

    def upto(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if size > self.size:
            self.size = max(size, 2 * self.size, 1 << 16)
            fill = lambda x: np.cumprod(np.concatenate([[np.uint64(1)], np.full(self.size, x, np.uint64)]))
            self.powers, self.inverse = fill(self.base), fill(pow(self.base, -1, 2**64))
        return self.powers, self.inverse


def _short_hashes(padded: bytes, at: int, count: int, seed: int) -> np.ndarray:
    """Hashes of the ``count`` strings of ``seed`` bytes from ``at`` on, above 24 zero bits; eight further bytes must follow."""
    words = np.ndarray(count + seed, "<u8", padded, at, (1,))
    h = np.zeros(count, np.uint64)
    for k, step in enumerate([*range(0, seed - 7, 8), *([seed - 8] if seed % 8 and seed > 8 else [])] or [0]):
        h += words[step:step + count] * _ODD[k % 5]
    return _mix(h) & np.uint64(0xFFFFFFFFFF000000)


def segments(text: bytes, length: int, powers: _Powers) -> tuple[np.ndarray, ...]:
    """(group, content hash, start, end, weight) of the segments of one text.

    Bytes ``start`` to ``end`` hold all windows of a segment. ``weight`` counts the places
    of the smallest short string in it: with two, a window may repeat inside the segment.
    """
    seed = min(SEED_BYTES, length)
    windows = len(text) - length + 1
    if windows <= 0:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.int64))
    found = []
    padded = text + bytes(8)
    for at in range(0, windows, SLICE_WINDOWS):
        count = min(SLICE_WINDOWS, windows - at)
        grams = count + length - seed
        h = _short_hashes(padded, at, grams, seed) | np.arange(grams, dtype=np.uint64)
        width, span = length - seed + 1, 1
        while 2 * span <= width:
            h = np.minimum(h[:-span], h[span:])
            span *= 2
        if span < width:
            h = np.minimum(h[:len(h) - (width - span)], h[width - span:])
        group, place = h >> np.uint64(24), h & np.uint64(0xFFFFFF)
        cut = np.ones(count, bool)
        cut[1:] = group[1:] != group[:-1]
        cut[::SEGMENT_WINDOWS] = True
        first = np.flatnonzero(cut)
        last = np.append(first[1:], count) - 1
        moves = np.cumsum(np.append(0, place[1:] != place[:-1]))
        found.append((group[first].view(np.int64), first + at, last + at + length, 1 + moves[last] - moves[first]))
    group, start, end, weight = (np.concatenate(x) for x in zip(*found))
    power, inverse = powers.upto(len(text) + 1)
    content = _substring_hash(_string_hashes(text, power), start, end, inverse)
    return group, content.view(np.int64), start, end, weight


def split_segment(piece: bytes, short: int, width: int, length: int, powers: _Powers) -> tuple[np.ndarray, ...]:
    """(group, content hash, start, end) of the parts of a segment, for a split of its group.

    ``short`` is the hash of the string that all its windows hold. Windows go together if they have the same
    first place of it, and as many bytes before it up to a multiple of ``width``. Their group is the text that any such window
    holds, so equal windows stay together; with a width of 1 a group is one string.
    """
    seed, windows = min(SEED_BYTES, length), len(piece) - length + 1
    found = np.flatnonzero(_short_hashes(piece + bytes(8), 0, windows + length - seed, seed) >> np.uint64(24) == np.uint64(short))
    first = np.arange(windows)
    place = found[np.searchsorted(found, first)]
    band = (place - first) // width
    cut = np.ones(windows, bool)
    cut[1:] = (place[1:] != place[:-1]) | (band[1:] != band[:-1])
    start, place, band = first[cut], place[cut], band[cut]
    end = np.append(start[1:], windows) - 1 + length
    power, inverse = powers.upto(len(piece) + 1)
    sums = _string_hashes(piece, power)
    most = np.minimum((band + 1) * width, length - seed + 1) - 1
    group = _mix(_substring_hash(sums, place - band * width, place - most + length, inverse) + band.astype(np.uint64) * _ODD[6])
    return group.view(np.int64), _substring_hash(sums, start, end, inverse).view(np.int64), start, end


def suffix_order(codes: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Suffix array of pieces that end in 0, each end mark smaller than the next.

    ``left`` is the distance of every position to the end mark of its piece.
    """
    n, step = len(codes), 7
    wide = np.concatenate([codes, np.zeros(step, codes.dtype)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for k in range(step):
        key = (key << np.uint64(9)) | np.where(left >= k, wide[k:k + n], np.uint64(0))
    order = np.argsort(key, kind="stable")
    key = key[order]
    new = np.ones(n, bool)
    new[1:] = (key[1:] != key[:-1]) | (left[order[1:]] < step)
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    while True:
        slots = np.flatnonzero(~new | np.append(~new[1:], False))
        if not len(slots):
            return order
        at = order[slots]
        key = (rank[at] << 32) | rank[at + step]
        by = np.argsort(key, kind="stable")
        at, key = at[by], key[by]
        order[slots] = at
        new[slots[1:]] |= key[1:] != key[:-1]
        rank[at] = np.maximum.accumulate(np.where(new[slots], slots, 0))
        step *= 2


def repeated_ranges(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(piece, start, end) of byte ranges that occur at two places or more in ``pieces``.

    Together the ranges cover exactly the strings of ``length`` bytes that repeat.
    """
    sizes = np.array([len(p) + 1 for p in pieces])
    ends = np.cumsum(sizes) - 1
    text = b"\0".join(pieces) + b"\0"
    owner = np.repeat(np.arange(len(pieces)), sizes)
    left = ends[owner] - np.arange(len(text))
    codes = np.frombuffer(text, np.uint8).astype(np.uint16) + np.uint16(1)
    codes[ends] = 0
    order = suffix_order(codes, left)
    before = codes[order - 1]
    run_start = np.ones(len(order), bool)
    run_start[1:] = (before[1:] != before[:-1]) | (before[1:] == 0)
    heads = np.flatnonzero(run_start)[1:]
    one, two = order[heads], order[heads - 1]
    room = np.minimum(left[one], left[two])
    keep = room >= length
    one, two, room = one[keep], two[keep], room[keep]
    words = np.ndarray(len(text), "<u8", text + bytes(8), 0, (1,))
    match, active, step = np.zeros(len(one), np.int64), np.arange(len(one)), 0
    while len(active):
        differ = words[one[active] + step] ^ words[two[active] + step]
        low = differ & (~differ + np.uint64(1))
        same = np.where(differ == 0, 8, np.log2(np.maximum(low, 1).astype(float)).astype(np.int64) // 8)
        match[active] += same
        step += 8
        active = active[(same == 8) & (room[active] > step)]
    match = np.minimum(match, room)
    long = match >= length
    at = np.concatenate([one[long], two[long]])
    reach = np.concatenate([match[long], match[long]])
    first = at - (ends[owner[at]] + 1 - sizes[owner[at]])
    return owner[at], first, first + reach


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs covered by the ranges; touching ranges join."""
    by = np.argsort(starts, kind="stable")
    starts, reach = starts[by], np.maximum.accumulate(ends[by])
    cut = np.ones(len(starts), bool)
    cut[1:] = starts[1:] > reach[:-1]
    first = np.flatnonzero(cut)
    return starts[first], reach[np.append(first[1:], len(starts)) - 1]


_TEXT_KEY = ("t0", "t1")


def _keyed(docs: DataFrame, text_col: str) -> DataFrame:
    """Texts as bytes with a 128-bit key: rows with equal texts share one result."""
    body = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    return docs.withColumn("text", body).withColumn("t0", F.xxhash64("text")).withColumn("t1", F.xxhash64(F.lit(1), "text"))


def _emit_segments(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = _Powers()
        for batch in batches:
            rows, parts, held = [], [], 0
            for k, text in enumerate(batch.column("text")):
                parts.append(segments(text.as_py(), length, powers))
                rows.append(np.full(len(parts[-1][0]), k))
                held += len(rows[-1])
                if held > 200_000 or k == batch.num_rows - 1:
                    keys = pa.array(np.concatenate(rows), pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("t0").take(keys), batch.column("t1").take(keys),
                         *(pa.array(np.concatenate(x), pa.int64()) for x in zip(*parts))],
                        ["t0", "t1", "grp", "content", "start", "end", "weight"])
                    rows, parts, held = [], [], 0
    return run


def _cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            text = batch.column("text")[k].as_py()
            held = batch.column("held").slice(k, 1).flatten()
            pieces = [text[a:b] for a, b in zip(held.field("start").to_pylist(), held.field("end").to_pylist())]
            same = lambda c: pa.array([batch.column(c)[k].as_py()] * len(pieces), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [same("t0"), same("t1"), *(held.field(c) for c in ("grp", "short", "start", "places", "hot")), pa.array(pieces, pa.binary())],
                ["t0", "t1", "grp", "short", "start", "places", "hot", "piece"])


def _index_groups(length: int):
    """Marks for the pieces that stand at one place only; pieces arrive ordered by group."""
    def marks(rows: pa.Table) -> pa.RecordBatch:
        piece, start, end = repeated_ranges(rows.column("piece").to_pylist(), length)
        single = rows.column("places").to_numpy()[piece] == 1
        piece, start, end = piece[single], start[single], end[single]
        at = rows.column("start").to_numpy()[piece]
        return pa.RecordBatch.from_arrays(
            [pa.array(rows.column(c).to_numpy()[piece], pa.int64()) for c in _TEXT_KEY] + [pa.array(at + start), pa.array(at + end)],
            [*_TEXT_KEY, "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.column("piece").nbytes for b in waiting) < INDEX_BYTES:
                continue
            rows = pa.Table.from_batches(waiting)
            group = rows.column("grp").to_numpy()
            size = np.cumsum([len(p) for p in rows.column("piece").to_pylist()])
            done, cuts = 0, np.append(np.flatnonzero(group[1:] != group[:-1]) + 1, len(group))
            for cut, after in zip(cuts, cuts[1:]):
                if size[after - 1] - (size[done - 1] if done else 0) > INDEX_BYTES:
                    yield marks(rows.slice(done, cut - done))
                    done = int(cut)
            waiting = rows.slice(done).combine_chunks().to_batches()
        if waiting:
            yield marks(pa.Table.from_batches(waiting))
    return run


def _split_pieces(length: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = _Powers()
        for batch in batches:
            for k, piece in enumerate(batch.column("piece")):
                of = {c: batch.column(c)[k].as_py() for c in ("t0", "t1", "short", "start", "places")}
                group, content, start, end = split_segment(piece.as_py(), of["short"], width, length, powers)
                same = lambda value: pa.array(np.full(len(group), value, np.int64))
                yield pa.RecordBatch.from_arrays(
                    [same(of["t0"]), same(of["t1"]), pa.array(group), same(of["short"]), pa.array(content), pa.array(start + of["start"]),
                     pa.array(end + of["start"]), same(1), same(of["places"])], SEGMENT)
    return run


SEGMENT = ["t0", "t1", "grp", "short", "content", "start", "end", "weight", "places"]


def _repeats(keyed: DataFrame, length: int, hot_group: int) -> DataFrame:
    """(t0, t1, held): for each text key with repeats, the byte ranges to remove, which may overlap."""
    spark = keyed.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    row = "t0 long, t1 long, grp long, content long, start long, end long, weight long"
    every = keyed.select("text", *_TEXT_KEY).mapInArrow(_emit_segments(length), row).select(
        "*", F.col("grp").alias("short"), F.lit(1).cast("long").alias("places")).select(*SEGMENT)
    marks, width = [], length
    while True:
        every = stored(every, "segments")
        shared = every.groupBy("grp").agg(F.sum(F.greatest("weight", "places")).alias("n")).where("n > 1").select("grp")
        repeated = stored(every.join(shared, "grp", "left_semi"), "shared-segments")
        distinct = stored(repeated.groupBy("grp", "content").agg(
            F.sum("places").alias("places"), F.sum("weight").alias("weight"), F.min("short").alias("short"),
            F.min(F.struct("t0", "t1", "start", "end")).alias("own")), "distinct-segments")
        marks.append(repeated.join(distinct.where("places > 1").select("grp", "content"), ["grp", "content"], "left_semi")
                     .select(*_TEXT_KEY, "start", "end").distinct())

        open_groups = (distinct.groupBy("grp").agg(F.count("*").alias("n"), F.sum("weight").alias("weight"), F.min("places").alias("least"))
                       .where("least = 1 and (n > 1 or weight > 1)").select("grp", (F.col("n") > hot_group).alias("hot")))
        wanted = (distinct.join(open_groups, "grp").select("own.*", "grp", "short", "places", "hot").groupBy(*_TEXT_KEY)
                  .agg(F.collect_list(F.struct("grp", "short", "start", "end", "places", "hot")).alias("held")))
        pieces = stored(keyed.select("text", *_TEXT_KEY).join(wanted, list(_TEXT_KEY)).mapInArrow(
            _cut_pieces, "t0 long, t1 long, grp long, short long, start long, places long, hot boolean, piece binary")
            .dropDuplicates(["t0", "t1", "grp", "start"]), "segment-texts")
        marks.append(pieces.where("not hot").repartition("grp").sortWithinPartitions("grp")
                     .select(*_TEXT_KEY, "grp", "start", "places", "piece")
                     .mapInArrow(_index_groups(length), "t0 long, t1 long, start long, end long"))
        hot = pieces.where("hot")
        if hot.isEmpty():
            break
        width = (width + 1) // 2
        every = hot.mapInArrow(_split_pieces(length, width), ", ".join(f"{c} long" for c in SEGMENT))
    return reduce(DataFrame.union, marks).groupBy(*_TEXT_KEY).agg(F.collect_list(F.struct("start", "end")).alias("held"))


def _kept(text: bytes, held) -> tuple[bytes, int]:
    """What is left of a text, and how many runs went. ``held``: starts and ends of the ranges to remove."""
    if held is None or held[0] is None or not len(held[0]):
        return text, 0
    start, end = merge_ranges(np.asarray(held[0]), np.asarray(held[1]))
    return b"".join(text[a:b] for a, b in zip([0, *end], [*start, len(text)])), len(start)


def repeat_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                  hot_group: int = HOT_GROUP) -> DataFrame:
    """One row per input row: id, n_bytes, n_removed, n_spans and kept_sha256.

    A byte goes if it lies in a string of ``length`` bytes that also starts elsewhere in
    the corpus, the same text included. Matches never cross texts; null texts count as
    empty. Repeated rows are repeats of each other. Extra columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, runs, digests = [], [], [], []
            for text, starts, ends in zip(batch.column("text"), batch.column("starts"), batch.column("ends")):
                text = text.as_py()
                held = (starts.values.to_numpy(), ends.values.to_numpy()) if starts.is_valid else None
                kept, count = _kept(text, held)
                sizes.append(len(text))
                removed.append(len(text) - len(kept))
                runs.append(count)
                digests.append(hashlib.sha256(kept).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, pa.int64()) for c in (sizes, removed, runs)), pa.array(digests, pa.string())],
                ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    keyed = _keyed(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text")
    ranges = _repeats(keyed, length, hot_group)
    return keyed.join(ranges, list(_TEXT_KEY), "left").select(
        "id", "text", F.col("held.start").alias("starts"), F.col("held.end").alias("ends")).mapInArrow(
        run, f"id {dict(docs.dtypes)[id_col]}, n_bytes long, n_removed long, n_spans long, kept_sha256 string").withColumnRenamed("id", id_col)


def remove_repeats(docs: DataFrame, text_col: str = "text", length: int = LENGTH, hot_group: int = HOT_GROUP) -> DataFrame:
    """``docs`` with the repeated strings cut out of the text; null texts become empty.

    Of a character that loses some of its bytes the others go too.
    """
    @F.pandas_udf("string")
    def kept(texts: pd.Series, helds: pd.Series) -> pd.Series:
        return pd.Series([_kept(t, h)[0].decode("utf-8", "ignore") for t, h in zip(texts, helds)], dtype=object)

    keyed = _keyed(docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(text_col).alias("text")), "text")
    repeats = _repeats(keyed.select("text", *_TEXT_KEY), length, hot_group).select(
        *_TEXT_KEY, F.col("held.start").alias("starts"), F.col("held.end").alias("ends"))
    return (keyed.join(repeats, list(_TEXT_KEY), "left").withColumn("cleaned", kept("text", F.array("starts", "ends")))
            .select(*(F.col("cleaned").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns)))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Strings of 200 bytes that repeat in all ``documents``, removed."""
    return repeat_report(spark.read.parquet(f"{sf_dir}/documents.parquet"))
