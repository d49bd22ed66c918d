"""License notices in texts, exact and with small errors.

A notice may differ from its usual wording in a bounded number of characters. Cut
into one more part than that number, it must keep at least one part whole
(the pigeonhole rule), so exact searches for the parts locate the candidates.
Bounded-error matching then verifies each candidate and reports its place.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Names of licenses that count wherever they stand, with their labels.
PHRASES = {b"mit license": "mit", b"apache license": "apache", b"general public license": "gpl"}
#: Opening words of common license notices (lower case, words only), with their labels.
NOTICES = {
    b"permission is hereby granted free of charge to any person obtaining a copy": "mit",
    b"released under the mit license": "mit",
    b"licensed under the apache license version 2 0": "apache",
    b"this program is free software you can redistribute it and or modify it": "gpl",
    b"under the terms of the gnu general public license": "gpl",
    b"redistribution and use in source and binary forms with or without modification": "bsd",
    b"permission to use copy modify and or distribute this software for any purpose": "isc",
    b"subject to the terms of the mozilla public license": "mpl",
    b"this work is licensed under a creative commons": "cc",
    b"licensed under cc by": "cc",
}
ERROR_SHARE = 0.1

#: A-Z to lower case; other ASCII characters that are no digits or letters to a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


class _Notice:
    """One notice with its allowed errors, its exact parts and its fuzzy pattern."""

    def __init__(self, words: bytes, label: str) -> None:
        self.words, self.label = words, label
        self.errors = max(1, int(len(words) * ERROR_SHARE))
        cuts = [len(words) * k // (self.errors + 1) for k in range(self.errors + 2)]
        self.parts = [(a, words[a:b]) for a, b in zip(cuts, cuts[1:])]
        self.pattern = regex.compile(rb"(?b)(?:%s){e<=%d}" % (regex.escape(words, literal_spaces=True), self.errors))

    def find(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """(start, end, errors) of the notice's places in a text of words joined by spaces."""
        windows = []
        for offset, part in self.parts:
            at = text.find(part)
            while at >= 0:
                start = max(0, at - offset - self.errors)
                windows.append((start, at - offset + len(self.words) + self.errors))
                at = text.find(part, at + 1)
        done = 0
        for start, end in sorted(windows):
            if end > done and (m := self.pattern.search(text, max(start, done), min(end, len(text)))):
                yield m.start(), m.end(), sum(m.fuzzy_counts)
                done = m.end()


def find_notices(text: bytes, notices: list[_Notice]) -> dict:
    """Word count, exact phrase places and notice spans of one text."""
    words = text.translate(WORD_BYTES).split()
    joined = b" " + b" ".join(words) + b" "
    places, spans = [], []
    for phrase, label in PHRASES.items():
        at = joined.find(b" " + phrase + b" ")
        while at >= 0:
            places.append((joined.count(b" ", 0, at), label))
            at = joined.find(b" " + phrase + b" ", at + 1)
    for notice in notices:
        for start, end, errors in notice.find(joined):
            first = joined.count(b" ", 0, start + (joined[start] == 32)) if start else 1
            last = joined.count(b" ", 0, end - (joined[end - 1] == 32))
            spans.append({"label": notice.label, "first_word": first - 1, "last_word": last - 1,
                          "similarity": 1 - errors / len(notice.words)})
    starts = [p for p, _ in places]
    base = {label for _, label in places}
    return {
        "n_words": len(words), "n_base": len(places),
        "first_word": min(starts, default=None), "last_word": max(starts, default=None),
        "base_labels": ",".join(sorted(base)),
        "labels": ",".join(sorted(base | {s["label"] for s in spans})),
        "score": 1.0 if places else max((s["similarity"] for s in spans), default=0.0),
        "spans": spans,
    }


SPAN = "array<struct<label string, first_word long, last_word long, similarity double>>"
_COLUMNS = [("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
            ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
            ("spans", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()),
                                          ("last_word", pa.int64()), ("similarity", pa.float64())])))]


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row with the license names and notices of its whole text.

    ``n_base`` counts places of the exact names in ``PHRASES``; ``first_word`` and
    ``last_word`` are the smallest and largest word position where one starts (null
    without any). ``spans`` lists the notices found with at most a tenth of their
    characters wrong, by first and last word. ``score`` is 1 with an exact name, else the
    similarity of the closest notice, else 0. Null texts count as empty. Extra
    columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notices = [_Notice(*item) for item in NOTICES.items()]
        for batch in batches:
            rows = [find_notices(t.as_py() or b"", notices) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array([r[c] for r in rows], kind) for c, kind in _COLUMNS)],
                ["id", *(c for c, _ in _COLUMNS)])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return source.mapInArrow(run, f"id {dict(docs.dtypes)[id_col]}, n_words long, n_base long, first_word long, last_word long, "
                                  f"base_labels string, labels string, score double, spans {SPAN}").withColumnRenamed("id", id_col)


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License names and notices of all ``documents``."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
