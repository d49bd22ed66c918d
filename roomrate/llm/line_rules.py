"""Cleaning of texts line by line, and rejection of texts that lose too much.

Lines that look like navigation, boilerplate, shouting, strings of symbols or copies of
earlier lines are removed first. A text is rejected when too little of it is left, when
it has too few words, or when most of its words stand in repeated three-word windows.

Only DataFrame functions are used, and each text is judged within its own row, so
nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrate.llm.columns import let

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
#: Menus and link bars: short items between these marks.
SEPARATORS = "[|»›•·]"
#: Phrases of page furniture; they count in short lines only.
BOILERPLATE = (r"(?i)\b(?:all rights reserved|privacy policy|cookie (?:policy|settings)|terms of (?:use|service)"
               r"|(?:click|read|learn|show) (?:here|more)|sign (?:in|up)|log ?in|subscribe|enable javascript|skip to content)\b")


@dataclass(frozen=True)
class LineRule:
    """Limits of the line and text rules.

    ``marks`` is the most punctuation a word may carry on average; ``capitals`` the highest share
    of capitals among characters; ``variety`` the least share of different words in a long
    line; ``lost`` the highest share of its word characters that a kept text may lose.
    """

    marks: float = 1.0
    capitals: float = 0.5
    variety: float = 0.2
    short_line: int = 20
    lost: float = 0.5
    least_words: int = 50
    repeated: float = 0.5


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII blanks."""
    return F.array_remove(F.split(text, BLANKS), "")


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a three-word window found at least twice; ``words`` may be long."""
    places = F.when(F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>"))
    windows = F.transform(places, lambda i: F.concat_ws(" ", F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        same = lambda s, x, k: F.coalesce(F.get(s, k)["w"] == x["w"], F.lit(False))
        again = let(placed, lambda s: F.filter(s, lambda x, k: same(s, x, k - 1) | same(s, x, k + 1)))
        return F.size(F.array_distinct(F.flatten(F.transform(again, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))


def _good_line(line: Column, rule: LineRule) -> Column:
    """Whether a line with words passes every rule for lines."""
    words = F.size(words_of(line))
    marks = F.length(F.regexp_replace(line, r"[\p{L}\p{M}\p{N}\s]+", ""))
    capitals = F.length(F.regexp_replace(line, r"\P{Lu}+", ""))
    items = F.size(F.split(line, SEPARATORS))

    def judged(words: Column) -> Column:
        symbols = marks > words * rule.marks + 2
        navigation = (items > 3) & (words < items * 5)
        shouting = (words >= 5) & (capitals > F.length(line) * rule.capitals)
        furniture = (words <= rule.short_line) & line.rlike(BOILERPLATE)
        dull = (words > rule.short_line) & (F.size(F.array_distinct(F.split(line, " "))) < words * rule.variety)
        return ~(symbols | navigation | shouting | furniture | dull)

    return let(words, judged)


def _judged(text: Column, rule: LineRule) -> Column:
    """Counts, the lines that stay, and the verdict on one text."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def counted(words: Column, lines: Column, different: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(different)).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            F.array_join(F.filter(different, lambda x: _good_line(x, rule)), "\n").alias("left"))

    found = let(words_of(text), lambda w: let(lines, lambda x: let(F.array_distinct(x), lambda d: counted(w, x, d))))

    def verdict(c: Column) -> Column:
        left_chars = F.length(F.regexp_replace(c["left"], BLANKS, ""))
        failed = (c["n_words"] < rule.least_words) | (c["n_repeat_words"] > c["n_words"] * rule.repeated)
        return F.struct(*(c[name].alias(name) for name in COUNTS), c["left"].alias("left"), failed.alias("base_failed"),
                        (~failed & (left_chars >= c["word_chars"] * (1 - rule.lost))).alias("kept"))

    return let(found, verdict)


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def line_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rule: LineRule = LineRule()) -> DataFrame:
    """One row per input row: its id, the five counts of ``COUNTS``, ``base_failed`` and ``kept``.

    A line is a duplicate if it holds a word and equals an earlier line of its text. Null and
    empty texts have no words, so they fail. Rows may repeat; extra columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    judged = docs.select(F.col(id_col), _judged(text, rule).alias("judged"))
    return judged.select(id_col, *(f"judged.{c}" for c in (*COUNTS, "base_failed", "kept")))


def clean_lines(docs: DataFrame, text_col: str = "text", rule: LineRule = LineRule()) -> DataFrame:
    """The rows of ``docs`` that are kept, with failed, repeated and blank lines cut out of their text.

    All columns stay, whatever their names. Null and empty texts are rejected.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    judged = docs.select(row, _judged(F.coalesce(F.col(f"`{text_col}`"), F.lit("")), rule).alias("judged")).where("judged.kept")
    return judged.select(*(F.col("judged.left").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns))


def cleaned_line_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line and text rules applied to all ``documents``: counts and verdict per document."""
    return line_report(spark.read.parquet(f"{sf_dir}/documents.parquet"))
