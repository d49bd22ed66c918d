"""Byte-pair encoding and decoding of whole texts over a table of distinct words.

All texts are split into words and counted. The most frequent words are encoded
once, in Spark, and that table (bounded in rows and word length) is sent to the
tasks, which replace each word position by the word's ids. Rarer words are encoded
where they occur, once per table of a task. Decoding looks up the bytes of
each id in the vocabulary.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrate.llm.tokens import LONG_WORD, WordTable, load_tokenizer, slices, tokenizer_file

SHARED_WORDS = 150_000
#: A word with the white space before it. The tokenizer's own white space leaves out \x1c to \x1f.
WORD = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words that occur more than once in a batch of texts, with their counts."""
    for batch in batches:
        for texts in slices([t or "" for t in batch.column(0).to_pylist()], 32_000_000):
            counts = Counter()
            for text in texts:
                counts.update(WORD.findall(text))
            common = [(w, n) for w, n in counts.items() if n > 1 and len(w) <= LONG_WORD]
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in common], pa.string()), pa.array([n for _, n in common], pa.int64())], ["word", "n"])


def word_table(texts: DataFrame, content: str, size: int = SHARED_WORDS) -> DataFrame:
    """(word, ids) of the ``size`` most frequent words of a one-column text table."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(content)
        for batch in batches:
            encoded = tokenizer.encode_batch(batch.column(0).to_pylist(), add_special_tokens=False)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([e.ids for e in encoded], pa.list_(pa.int32()))], ["word", "ids"])

    counted = texts.mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.orderBy(F.desc("n"), "word").limit(size).select("word").mapInArrow(encode, "word string, ids array<int>")


def piece_bytes(content: str) -> list[bytes]:
    """Bytes of every id of a byte-level vocabulary.

    Byte-level vocabularies write printable bytes as themselves and the others, in
    order, as the characters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    table = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    tokenizer = load_tokenizer(content)
    words = (tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size(with_added_tokens=True)))
    return [bytes(table[c] for c in word) if all(c in table for c in word) else word.encode() for word in words]


def encode_decode(docs: DataFrame, content: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ids (array of int), decoded text.

    Null texts count as empty and give no ids. Special tokens written in a text become
    their ids, as the tokenizer does by default. Extra columns are ignored.
    """
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        _coder(docs, content, text_col, digest=False),
        f"id {dict(docs.dtypes)[id_col]}, ids array<int>, decoded string").withColumnRenamed("id", id_col)


def encode_decode_digests(docs: DataFrame, content: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """As ``encode_decode``, with n_tokens and SHA-256 digests of ids and decoded text instead of both."""
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        _coder(docs, content, text_col, digest=True),
        f"id {dict(docs.dtypes)[id_col]}, n_tokens long, ids_sha256 string, decoded_sha256 string").withColumnRenamed("id", id_col)


def _coder(docs: DataFrame, content: str, text_col: str, digest: bool):
    known = word_table(docs.select(F.col(text_col).cast("string")), content).toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(
        (content, known.column(0).to_pylist(), known.column(1).to_pylist()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, words, ids = shared.value
        table, pieces = WordTable(source, zip(words, ids)), piece_bytes(source)
        for batch in batches:
            texts, at = [t or "" for t in batch.column("text").to_pylist()], 0
            for part in slices(texts):
                rows = table.encode_texts(part, WORD.findall)
                decoded = [b"".join(map(pieces.__getitem__, row.tolist())).decode("utf-8", "replace") for row in rows]
                own = batch.column("id").slice(at, len(part))
                at += len(part)
                if digest:
                    yield pa.RecordBatch.from_arrays(
                        [own, pa.array([len(r) for r in rows], pa.int64()),
                         pa.array([hashlib.sha256(r.astype("<u4").tobytes()).hexdigest() for r in rows], pa.string()),
                         pa.array([hashlib.sha256(d.encode()).hexdigest() for d in decoded], pa.string())],
                        ["id", "n_tokens", "ids_sha256", "decoded_sha256"])
                else:
                    yield pa.RecordBatch.from_arrays(
                        [own, pa.array([r.astype("int32") for r in rows], pa.list_(pa.int32())), pa.array(decoded, pa.string())],
                        ["id", "ids", "decoded"])
    return run


def token_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded text of all ``documents``."""
    return encode_decode_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"))
