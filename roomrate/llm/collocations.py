"""Phrases whose words stand together far more often than apart.

Counting. Texts are cut into pieces at punctuation and pieces into words. Prefix
polynomials over the bytes give every word a fingerprint, prefix polynomials over the
words give one to every phrase of up to three words. Each task sends one row for each
different fingerprint of a run of texts: its count, a check value and a pointer to a text
that holds the phrase. Spark adds them up by fingerprint. Three words are only counted
where both pairs in them are frequent, by a table of bits that may keep a few too many.

Reading. Only phrases that are frequent enough are read from the texts behind their
pointers. Different phrases under one fingerprint show by their check values; these few
are counted again by their words.

The phrase of no words stands for its language: its count is the number of all words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomrate.session import scratch_path

LONGEST = 3
#: Bytes hashed at once, and bytes of text whose equal phrases are added up before they are sent.
SLICE_BYTES = 1_000_000
RUN_BYTES = 8_000_000
PIECE_END = re.compile(rb"[.,;:!?\x0A-\x0D]")
WORD_GAP = re.compile(rb"[\x20\x09]+")
_BYTES = np.random.default_rng(21).integers(0, 2**63, (2, 256), np.uint64)
_ODD = [int(x) | 1 for x in np.random.default_rng(22).integers(0, 2**63, 6, np.uint64)]
_ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_IN_WORD = ~(_ENDS_PIECE | np.isin(np.arange(256), list(b" \t")))


@dataclass(frozen=True)
class PhraseRule:
    """``least`` is the lowest count of a phrase, ``inside`` the share of its places in one longer
    phrase that drops it, ``top`` the number of phrases reported for each language."""

    least: int = 10
    inside: float = 0.5
    top: int = 2000


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(_ODD[5])
    return h ^ (h >> np.uint64(29))


class _Rolling:
    """Hashes of ranges of a number sequence, from prefix sums of a polynomial modulo 2**64."""

    def __init__(self, base: int) -> None:
        self.base, self.size = base, 0

    def __call__(self, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        if len(values) >= self.size:
            self.size = 2 * len(values) + 2
            powers = lambda x: np.cumprod(np.concatenate([[np.uint64(1)], np.full(self.size, x, np.uint64)]))
            self.power, self.inverse = powers(self.base), powers(pow(self.base, -1, 2**64))
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.power[:len(values)], out=sums[1:])
        return _mix((sums[end] - sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


class KnownMarks:
    """Bits of frequent fingerprints, about eight for each and 16 MB at most. Says yes to all of them and to a few others."""

    def __init__(self, marks: DataFrame) -> None:
        self.size = 1 << min(max((8 * marks.count()).bit_length(), 10), 27)
        place = F.col("mark").bitwiseAND(self.size - 1)
        one = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))
        found = marks.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(one).alias("bits")).toArrow()
        self.bits = np.zeros(self.size >> 6, np.uint64)
        self.bits[found.column("at").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)

    def __call__(self, marks: np.ndarray) -> np.ndarray:
        place = marks & np.uint64(self.size - 1)
        return (self.bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


class PhraseHasher:
    """Fingerprints of ``bits`` bits, the last one set for the longest phrases, and check values of all phrases of a text."""

    def __init__(self, bits: int = 64) -> None:
        self.over_bytes = [_Rolling(_ODD[0]), _Rolling(_ODD[1])]
        self.over_words = [_Rolling(_ODD[2]), _Rolling(_ODD[3])]
        self.mask = np.uint64(2**bits - 2)

    def phrases(self, body: bytes, tags: np.ndarray, ends: np.ndarray, sizes: range = range(LONGEST + 1),
                known: KnownMarks | None = None) -> Iterator[tuple[np.ndarray, ...]]:
        """(fingerprint, check, text number, first byte, end byte) of all phrases, one result for each of ``sizes``.

        Phrases of no words stand at every word. ``body`` holds texts one after the other, each with a piece end
        behind it at ``ends``. Their ``tags`` keep phrases of different languages apart. With ``known``, phrases with a
        shorter phrase inside that is not known are left out.
        """
        codes = np.frombuffer(body, np.uint8)
        inside = np.concatenate([[False], _IN_WORD[codes], [False]])
        start, end = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
        text = np.searchsorted(ends, start)
        piece = np.cumsum(_ENDS_PIECE[codes])[start]
        words = [rolling(table[codes], start, end) for rolling, table in zip(self.over_bytes, _BYTES)]
        hashed = lambda k, first, size: _mix(self.over_words[k](words[k], first, first + size) ^ tags[text[first]])
        for size in sizes if known is None else range(1, sizes.stop):
            last = max(size - 1, 0)
            first = np.flatnonzero(piece[last:] == piece[:max(len(piece) - last, 0)])
            if known and last:
                first = first[alive[first] & alive[first + 1]]
            mark = hashed(0, first, size) & self.mask | np.uint64(size == LONGEST)
            if size in sizes:
                check = (hashed(1, first, size) >> np.uint64(32)).astype(np.uint32)
                yield mark, check, text[first], start[first], end[first + last]
            if known:
                alive = np.zeros(len(start) + 1, bool)
                alive[first] = known(mark)


def text_slices(text: bytes) -> Iterator[bytes]:
    """A text in parts of about ``SLICE_BYTES``, cut at ends of pieces only."""
    done = 0
    while len(text) - done > SLICE_BYTES and (stop := PIECE_END.search(text, done + SLICE_BYTES)):
        yield text[done:stop.start()]
        done = stop.end()
    yield text[done:]


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """Lower-cased texts joined to about ``SLICE_BYTES``, the end of each part, and the row that it belongs to."""
    parts, rows, held = [], [], 0
    for row, text in enumerate(batch.column("text")):
        for part in text_slices(text.as_py()):
            parts.append(part.lower())
            rows.append(row)
            held += len(part) + 1
            if held >= SLICE_BYTES:
                yield b"\n".join(parts) + b"\n", np.cumsum([len(p) + 1 for p in parts]) - 1, np.array(rows)
                parts, rows, held = [], [], 0
    if parts:
        yield b"\n".join(parts) + b"\n", np.cumsum([len(p) + 1 for p in parts]) - 1, np.array(rows)


def _added_up(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """One row for each different phrase, in the order of the texts, which packs well: ``fact`` is the count above the check."""
    mark, check, key = (np.concatenate(x) for x in zip(*found))
    by = np.argsort(mark, kind="stable")
    new = np.ones(len(by), bool)
    new[1:] = (mark[by[1:]] != mark[by[:-1]]) | (check[by[1:]] != check[by[:-1]])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(by))).astype(np.uint64)
    place = by[first]
    order = np.argsort(place)
    place, fact = place[order], count[order] << np.uint64(32) | check[place[order]]
    return pa.RecordBatch.from_arrays([pa.array(mark[place].view(np.int64)), pa.array(key[place]), pa.array(fact.view(np.int64))],
                                      ["mark", "key", "fact"])


def _count(bits: int, sizes: range, known: KnownMarks | None = None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, found, held = PhraseHasher(bits), [[] for _ in sizes], 0
        for batch in batches:
            tags, keys = batch.column("tag").to_numpy().view(np.uint64), batch.column("key").to_numpy()
            for body, ends, rows in _slices(batch):
                for part, (mark, check, text, _, _) in zip(found, hasher.phrases(body, tags[rows], ends, sizes, known)):
                    part.append((mark, check, keys[rows[text]]))
                held += len(body)
                if held >= RUN_BYTES:
                    yield from map(_added_up, found)
                    found, held = [[] for _ in sizes], 0
        if held:
            yield from map(_added_up, found)
    return run


def _read(bits: int, wanted: np.ndarray | None = None):
    """(mark, check, lang, size, phrase, places) of the phrases in a text that are in its column ``marks``, or in ``wanted``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = PhraseHasher(bits)
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                tags, lang = row.column("tag").to_numpy().view(np.uint64), row.column("lang")[0].as_py()
                marks = wanted if wanted is not None else row.column("marks").flatten().to_numpy().view(np.uint64)
                counts: dict[tuple, int] = {}
                for body, ends, rows in _slices(row):
                    for size, (mark, check, _, start, end) in enumerate(hasher.phrases(body, tags[rows], ends)):
                        for i in np.flatnonzero(np.isin(mark, marks)):
                            phrase = WORD_GAP.sub(b" ", body[start[i]:end[i]]) if size else b""
                            at = (int(mark[i].view(np.int64)), int(check[i]), size, phrase)
                            counts[at] = counts.get(at, 0) + 1
                mark, check, size, phrase = zip(*counts) if counts else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(mark, pa.int64()), pa.array(check, pa.int64()), pa.array([lang] * len(mark), pa.string()), pa.array(size, pa.int32()),
                     pa.array(phrase, pa.binary()), pa.array(counts.values(), pa.int64())], ["mark", "check", "lang", "size", "phrase", "places"])
    return run


def frequent_phrases(docs: DataFrame, least: int = 10, text_col: str = "text", lang_col: str = "lang", bits: int = 64) -> DataFrame:
    """(lang, size, phrase, a): all phrases of up to three words that occur ``least`` times or more in their language.

    Words keep to A-Z in lower case and are joined by one space. The row of size 0 holds the number of all words.
    Null texts are empty; a null language is ``und``. Repeated rows count each time; extra columns are ignored.
    ``bits`` shortens the fingerprints; the result does not depend on it.
    """
    spark = docs.sparkSession
    lang = F.coalesce(F.col(lang_col), F.lit("und"))
    texts = docs.select(F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"), lang.alias("lang"),
                        F.xxhash64(lang).alias("tag"), F.xxhash64(lang, text_col).alias("key"))
    check = F.col("fact").bitwiseAND(0xFFFFFFFF)

    def counted(sizes: range, known: KnownMarks | None = None) -> DataFrame:
        rows = texts.select("text", "tag", "key").mapInArrow(_count(bits, sizes, known), "mark long, key long, fact long")
        sums = rows.repartition("mark").groupBy("mark").agg(
            F.sum(F.shiftrightunsigned("fact", 32)).alias("a"), F.min("key").alias("key"), F.min(check).alias("check"), (F.min(check) != F.max(check)).alias("mixed"))
        at = scratch_path(spark, "phrase-counts")
        sums.where(F.col("a") >= least).write.parquet(at)
        return spark.read.parquet(at)

    short = counted(range(LONGEST))
    long = counted(range(LONGEST, LONGEST + 1), KnownMarks(short.select("mark")))
    found = short.union(long)

    row = "mark long, check long, lang string, size int, phrase binary, places long"
    pointers = found.where("not mixed").groupBy("key").agg(F.collect_list("mark").alias("marks"))
    read = (texts.join(pointers, "key").select("text", "lang", "tag", "marks").mapInArrow(_read(bits), row)
            .join(found, ["mark", "check"]).dropDuplicates(["mark"]).select("lang", "size", "phrase", "a"))
    # Two frequent phrases share all 64 bits about once in a corpus of a billion different phrases.
    mixed = np.array([r.mark for r in found.where("mixed").select("mark").collect()], np.int64).view(np.uint64)
    if len(mixed):
        again = texts.select("text", "lang", "tag").mapInArrow(_read(bits, mixed), row).groupBy("lang", "size", "phrase").agg(F.sum("places").alias("a"))
        read = read.union(again.where(F.col("a") >= least))
    return read.withColumn("phrase", F.col("phrase").cast("string"))


def collocations(docs: DataFrame, rule: PhraseRule = PhraseRule(), text_col: str = "text", lang_col: str = "lang", bits: int = 64) -> DataFrame:
    """The best phrases of two and three words of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase of ``a`` places is cut where its parts, of ``l`` and ``r`` places, make it least surprising; the
    score is a million times a * a / (l * r), rounded down. Phrases that mostly stand inside one longer
    phrase are dropped. Inputs are treated as in ``frequent_phrases``.
    """
    spark = docs.sparkSession
    at = scratch_path(spark, "frequent-phrases")
    frequent_phrases(docs, rule.least, text_col, lang_col, bits).write.parquet(at)
    found = spark.read.parquet(at)
    counts = found.where("size > 0").select("lang", "phrase", "a")
    long = found.where("size > 1").withColumn("words", F.split("phrase", " "))
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    cuts = (long.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("words")).alias("right"))
            .join(counts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
            .join(counts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"]))
    wide = lambda name: F.col(name).cast("decimal(16,0)")
    score = F.call_function("div", wide("a") * wide("a") * F.lit(1_000_000).cast("decimal(7,0)"), wide("l") * wide("r"))
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = (long.where("size > 2").select("lang", F.col("a").alias("longer"), F.explode(F.array(part(F.lit(1), F.lit(2)), part(F.lit(2), F.lit(2)))).alias("phrase"))
             .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    held = F.coalesce(F.col("longer") >= F.col("a") * rule.inside, F.lit(False))
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    place = lambda *group: F.row_number().over(Window.partitionBy("lang", *group).orderBy(*order))
    return (scored.join(inner, ["lang", "phrase"], "left").where(~held).select("lang", "phrase", "a", "cut.*")
            .withColumn("part", F.pmod(F.hash("phrase"), F.lit(64))).withColumn("rank", place("part")).where(F.col("rank") <= rule.top)
            .withColumn("rank", place()).where(F.col("rank") <= rule.top)
            .join(found.where("size = 0").select("lang", F.col("a").alias("n")), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 best phrases of every language of all ``documents``."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
