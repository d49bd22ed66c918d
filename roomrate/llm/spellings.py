"""Groups of words that differ by one letter, each with its most common form.

Words with one letter inserted, deleted or replaced have nearly the same letters: their
letter counts differ by one more, one less, or both. So words of one length are put into
a k-d tree over letter counts, and a word looks for others in the boxes that one edit can
reach, among words of its own length and of the next. Only what it finds there is compared letter
by letter.

The upper levels of the trees come from a bounded sample and deal the words to tasks as
cells; a word is also sent to the further cells that it can reach. Each task builds the
lower levels of its cells.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrate.session import scratch_path

#: Runs of A-Z and the letters U+00C0 to U+00FF, in lower-cased UTF-8.
LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
HELD_WORDS = 400_000
#: Letter counts: one for each of a-z, the other letters share six.
COUNTS = 32
_PLACE = np.concatenate([26 + np.arange(97) % 6, np.arange(26), 26 + np.arange(133) % 6])
FOUND = "word string, near string, near_n long"


@dataclass(frozen=True)
class SpellingRule:
    """Words have ``letters`` letters and ``least`` occurrences or more. A form is at least ``times`` as common as the word.

    One word in ``slips`` (0: none) loses a letter where it stands, drawn by its text's id: typing slips for trials.
    Cells hold about ``cell_words`` words; their bounds come from ``sample_words`` words.
    """

    letters: int = 5
    least: int = 3
    times: int = 2
    slips: int = 0
    cell_words: int = 10_000
    sample_words: int = 100_000


# ------------------------------------------------------------------ words

def _count_words(rule: SpellingRule):
    def rows(totals: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.string()), pa.array(totals.values(), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter = Counter()
        for batch in batches:
            for name, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                start = zlib.crc32(f"{name}:".encode())
                for word, count in Counter(LETTERS.findall(text.as_py().lower())).items():
                    draw = zlib.crc32(word, start)
                    word = word.decode()
                    if rule.slips and draw % rule.slips == 0:
                        at = draw % len(word)
                        word = word[:at] + word[at + 1:]
                    if len(word) >= rule.letters:
                        totals[word] += count
                if len(totals) > HELD_WORDS:
                    yield rows(totals)
                    totals = Counter()
        yield rows(totals)
    return run


def common_words(docs: DataFrame, id_col: str, text_col: str, rule: SpellingRule) -> DataFrame:
    """(word, n) of the words that are long and frequent enough; each word is one row."""
    texts = docs.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"),
                        F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    return texts.mapInArrow(_count_words(rule), "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= rule.least)


# ------------------------------------------------------------------ k-d trees

def _codes(words: list[str]) -> np.ndarray:
    """Words of one length as rows of letter codes."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each letter (or group of letters) occurs in each word."""
    at = np.arange(len(codes))[:, None] * COUNTS + _PLACE[codes]
    return np.bincount(at.ravel(), minlength=len(codes) * COUNTS).reshape(-1, COUNTS).astype(np.int32)


class LetterTree:
    """A k-d tree over letter counts. Every node has a box that holds its points.

    With ``open_boxes`` the boxes cover all counts, so the tree also places points that it was not built from.
    """

    def __init__(self, points: np.ndarray, leaf: int, open_boxes: bool = False) -> None:
        self.order = np.arange(len(points))
        low, high, child, span = [], [], [], []
        wide = np.zeros(COUNTS, np.int32), np.full(COUNTS, 2**30, np.int32)
        todo = [(0, len(points), *wide, -1, 0)]
        while todo:
            start, end, lo, hi, parent, side = todo.pop()
            node, mine = len(child), points[self.order[start:end]]
            if parent >= 0:
                child[parent][side] = node
            if not open_boxes and len(mine):
                lo, hi = mine.min(0), mine.max(0)
            low.append(lo)
            high.append(hi)
            child.append([-1, -1])
            span.append((start, end))
            if end - start <= leaf:
                continue
            letter = int(mine.var(0).argmax())
            values = mine[:, letter]
            cut = min(int(np.median(values)), int(values.max()) - 1)
            if cut < values.min():
                continue
            less = values <= cut
            self.order[start:end] = np.concatenate([self.order[start:end][less], self.order[start:end][~less]])
            middle, top, bottom = start + int(less.sum()), hi.copy(), lo.copy()
            top[letter], bottom[letter] = cut, cut + 1
            todo += [(start, middle, lo, top, node, 0), (middle, end, bottom, hi, node, 1)]
        self.low, self.high, self.child, self.span = (np.array(x) for x in (low, high, child, span))

    def reach(self, points: np.ndarray, more: int, less: int) -> tuple[np.ndarray, np.ndarray]:
        """(point, leaf) pairs: leaves whose box holds counts with at most ``more`` letters added and ``less`` taken."""
        point, node, found = np.arange(len(points)), np.zeros(len(points), np.int64), []
        while len(point):
            added = np.maximum(self.low[node] - points[point], 0).sum(1)
            taken = np.maximum(points[point] - self.high[node], 0).sum(1)
            near = (added <= more) & (taken <= less)
            point, node = point[near], node[near]
            leaf = self.child[node, 0] < 0
            found.append((point[leaf], node[leaf]))
            point, node = np.repeat(point[~leaf], 2), self.child[node[~leaf]].ravel()
        return tuple(np.concatenate(x) for x in zip(*found))


def one_edit_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether words in the same row of two code tables differ by one replaced, or one further, letter."""
    size = short.shape[1]
    if long.shape[1] == size:
        return (short != long).sum(1) == 1
    ahead, behind = short == long[:, :size], short == long[:, 1:]
    first = np.where(ahead.all(1), size, ahead.argmin(1))
    last = np.where(behind.all(1), size, behind[:, ::-1].argmin(1))
    return first + last >= size


def near_pairs(words: list[str], others: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the pairs one edit apart between ``words`` of one length and ``others`` of the same length or one more."""
    codes, among = _codes(words), _codes(others)
    more, less = 1, 1 if codes.shape[1] == among.shape[1] else 0
    counts, held = letter_counts(codes), letter_counts(among)
    tree = LetterTree(held, 16)
    step = max(1, 400_000 // (COUNTS + codes.shape[1]))
    for at in range(0, len(words), 2_000):
        word, leaf = tree.reach(counts[at:at + 2_000], more, less)
        start, size = tree.span[leaf, 0], tree.span[leaf, 1] - tree.span[leaf, 0]
        ends = np.cumsum(size)
        for low in range(0, int(ends[-1]) if len(ends) else 0, step):
            slot = np.arange(low, min(low + step, int(ends[-1])))
            pair = np.searchsorted(ends, slot, "right")
            one, two = word[pair] + at, tree.order[start[pair] + slot - (ends[pair] - size[pair])]
            change = held[two] - counts[one]
            fits = (np.maximum(change, 0).sum(1) <= more) & (np.maximum(-change, 0).sum(1) <= less)
            one, two = one[fits], two[fits]
            same = one_edit_apart(codes[one], among[two])
            yield one[same], two[same]


# ------------------------------------------------------------------ cells

def _deal(trees: dict[int, LetterTree]):
    """Each word to its own cell (role 0), and as a searcher to the cells one edit can reach (role 1)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(w) for w in batch.column("word").to_pylist()], np.int64)
            for size in np.unique(sizes):
                rows = batch.take(pa.array(np.flatnonzero(sizes == size)))
                counts = letter_counts(_codes(rows.column("word").to_pylist()))
                for length, role, more, less in ((size, 0, 0, 0), (size, 1, 1, 1), (size + 1, 1, 1, 0)):
                    tree = trees.get(int(length))
                    point, leaf = tree.reach(counts, more, less) if tree else (np.arange(len(counts)), np.zeros(len(counts), np.int64))
                    same = lambda x: pa.array(np.full(len(point), x, np.int64))
                    yield pa.RecordBatch.from_arrays([same(length), pa.array(leaf), same(role), *rows.take(pa.array(point)).columns],
                                                     ["length", "cell", "role", "word", "n"])
    return run


def _search(cell: pa.Table) -> pa.Table:
    """Links between the words of a cell and those that search it, in both directions where lengths differ."""
    role, word, n = cell.column("role").to_numpy(), np.array(cell.column("word").to_pylist(), object), cell.column("n").to_numpy()
    length = cell.column("length")[0].as_py() if len(cell) else 0
    held = np.flatnonzero(role == 0)
    links = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for size in (length, length - 1):
        seekers = np.flatnonzero((role == 1) & (np.array([len(w) for w in word]) == size))
        if len(held) and len(seekers):
            for one, two in near_pairs(list(word[seekers]), list(word[held])):
                links.append((seekers[one], held[two]))
                if size < length:
                    links.append((held[two], seekers[one]))
    one, two = (np.concatenate(x) for x in zip(*links))
    return pa.table({"word": pa.array(word[one], pa.string()), "near": pa.array(word[two], pa.string()), "near_n": pa.array(n[two], pa.int64())})


def _upper_trees(words: DataFrame, rule: SpellingRule) -> dict[int, LetterTree]:
    """For each length with more than one cell, a tree whose leaves are its cells."""
    total = words.count()
    if total <= rule.cell_words:
        return {}
    drawn = words.select("word").orderBy(F.xxhash64("word"), "word").limit(rule.sample_words).toArrow().column("word").to_pylist()
    leaf = max(8, rule.cell_words * len(drawn) // total)
    by_length: dict[int, list[str]] = {}
    for word in drawn:
        by_length.setdefault(len(word), []).append(word)
    return {size: LetterTree(letter_counts(_codes(some)), leaf, True) for size, some in by_length.items() if len(some) > leaf}


def near_words(words: DataFrame, rule: SpellingRule = SpellingRule()) -> DataFrame:
    """(word, near, near_n): every ordered pair of ``words`` (word, n; each word once) that are one edit apart."""
    dealt = words.select("word", "n").mapInArrow(_deal(_upper_trees(words, rule)), "length long, cell long, role long, word string, n long")
    return dealt.groupBy("length", "cell").applyInArrow(_search, FOUND)


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): where following the forms ends. Each round doubles the steps taken."""
    spark, roots = forms.sparkSession, forms.select("word", F.col("form").alias("root"))
    while True:
        at = scratch_path(spark, "word-roots")
        roots.write.parquet(at)
        roots = spark.read.parquet(at)
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        roots = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def spelling_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rule: SpellingRule = SpellingRule()) -> DataFrame:
    """One row per word: word, form, root, n, n_near and form_n.

    Words are runs of Latin letters with A-Z in lower case. The form is the most common of the ``n_near`` words one edit
    away (ties: the first in code-point order), null unless common enough; the root is the last form reached by going from form to form.
    Null texts have no words, repeated rows count each time, extra columns are ignored.
    """
    spark = docs.sparkSession
    at = scratch_path(spark, "common-words")
    common_words(docs, id_col, text_col, rule).write.parquet(at)
    words = spark.read.parquet(at)
    best = near_words(words, rule).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    common = F.col("n") * rule.times <= -F.col("best.less")
    formed_at = scratch_path(spark, "word-forms")
    (words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.near")).alias("form"),
                                              F.when(common, -F.col("best.less")).alias("form_n")).write.parquet(formed_at))
    formed = spark.read.parquet(formed_at)
    roots = last_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spelling groups of all words of all ``documents``, with a slip in about one word in 97."""
    return spelling_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), rule=SpellingRule(slips=97))
