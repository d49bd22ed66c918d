"""Text quality from trusted positives and unlabelled text.

A linear model over character-class pairs is fitted by minimising the non-negative
unbiased risk of positive-unlabelled learning: unlabelled text stands for the
mixture of both classes, and the positives' share in it (the class prior) is
estimated from the labelled rows. Labelled rows then set the scale of the scores.
The fit uses a bounded sample; every text is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrate.session import scratch_path

LETTERS = {c: k for k, c in enumerate("abcdefghijklmnopqrstuvwxyz")}
#: Character classes after the letters: capitals, digits, white space, line ends, sentence marks, other marks, bytes above ASCII.
CLASSES = len(LETTERS) + 7
FEATURES = CLASSES * CLASSES + 3
#: Character pairs by which shares are shrunk, so that a short text says little.
PRIOR_PAIRS = 200
PIECE = 4_000_000
#: Texts whose features are held at once while scoring.
SCORED = 256
#: Upper ends, in bytes, of the lengths that have a rejection limit of their own; longer texts share one.
LENGTHS = (25, 50, 100, 200, 400, 1_000)


def _byte_class(b: int) -> int:
    c = chr(b)
    kinds = (b < 128 and c.isupper(), b < 128 and c.isdigit(), c in " \t", c in "\r\n", c in ".,;:'\"()-?", b < 128)
    return LETTERS.get(c, len(LETTERS) + next((k for k, yes in enumerate(kinds) if yes), 6))


BYTE_CLASS = bytes(map(_byte_class, range(256)))


@dataclass(frozen=True)
class QualityRule:
    """Sample sizes and settings of the fit. At most ``positives`` + ``labelled`` + ``unlabelled`` rows reach the driver."""

    positives: int = 6_000
    unlabelled: int = 12_000
    labelled: int = 4_000
    steps: int = 400
    rate: float = 0.05
    penalty: float = 1e-3
    threshold: float = 0.7
    #: Share of the labelled clean texts of a length that rejection may lose.
    lost: float = 0.005
    #: With so many labelled clean texts of a length, the odds of its limit are halved; with more they are lowered less.
    doubt: int = 200


@dataclass(frozen=True)
class QualityModel:
    """Weights over the features, and scale and shift of the score."""

    weights: np.ndarray
    scale: float
    shift: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        margin = features @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(self.scale * margin + self.shift, -30, 30)))


def text_features(text: bytes | None) -> np.ndarray:
    """Square roots of the shares of character-class pairs of a whole text, and the shares of words
    that repeat the word before them, of repeated lines and of very long words."""
    counts = np.zeros(CLASSES * CLASSES)
    classes = (text or b"").translate(BYTE_CLASS)
    for at in range(0, len(classes), PIECE):
        codes = np.frombuffer(classes[at:at + PIECE + 1], np.uint8).astype(np.uint16)
        counts += np.bincount(codes[:-1] * np.uint16(CLASSES) + codes[1:], minlength=len(counts))
    words, lines = (text or b"").split(), (text or b"").splitlines()
    echoes = sum(map(eq, words, words[1:])) / (len(words) + 5)
    repeats = (len(lines) - len(set(lines))) / (len(lines) + 5)
    long = sum(n > 30 for n in map(len, words)) / (len(words) + 5)
    return np.append(np.sqrt(counts / (counts.sum() + PRIOR_PAIRS)), [echoes, repeats, long]).astype(np.float32)


def _margins(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Linear scores in the precision of ``x``, so that no wider copy of the features is made."""
    narrow = weights.astype(x.dtype)
    return x @ narrow[:-1] + narrow[-1]


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, rule: QualityRule) -> np.ndarray:
    """Weights (bias last) that minimise the non-negative unbiased risk with logistic loss.

    The risk of negatives is that of the unlabelled text less the positives' part in it.
    Where this estimate falls below zero, the step undoes the overfit instead.
    """
    w = np.zeros(positive.shape[1] + 1)
    first, second = np.zeros_like(w), np.zeros_like(w)

    def mean_slope(chance: np.ndarray, x: np.ndarray) -> np.ndarray:
        return np.append(chance @ x, chance.sum()) / len(x)

    for step in range(1, rule.steps + 1):
        mp, mu = _margins(positive, w), _margins(unlabelled, w)
        chance_p, chance_u = (1 / (1 + np.exp(-np.clip(m, -30, 30))) for m in (mp, mu))
        negative_risk = np.logaddexp(0, mu).mean() - prior * np.logaddexp(0, mp).mean()
        negative = mean_slope(chance_u, unlabelled) - prior * mean_slope(chance_p, positive)
        gradient = -prior * mean_slope(1 - chance_p, positive) + negative if negative_risk >= 0 else -negative
        gradient = gradient + rule.penalty * w
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        w -= rule.rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return w


def _calibrate(margin: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Scale and shift of a logistic curve through labelled margins (Newton steps, lightly penalised)."""
    spread = margin.std() or 1.0
    x = np.column_stack([(margin - margin.mean()) / spread, np.ones(len(margin))])
    w = np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (chance - label) + 0.1 * (w - [1.0, 0.0])
        w = w - np.linalg.solve(x.T @ (x * (chance * (1 - chance))[:, None]) + 0.1 * np.eye(2), slope)
    return float(w[0] / spread), float(w[1] - w[0] * margin.mean() / spread)


def held_out(id_col: str):
    """Whether a row's label stays unseen: the CRC-32 of its id, as text, leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _role(sample: DataFrame, name: str) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the sampled rows of one role; the other roles are not read."""
    rows = sample.where(F.col("role") == name).select("label", "x").toArrow()
    x = np.empty((len(rows), FEATURES), np.float32)
    at = 0
    for batch in rows.to_batches():
        for value in batch.column("x"):
            x[at] = np.frombuffer(value.as_buffer(), np.float16)
            at += 1
    return x, rows.column("label").fill_null(-1).to_numpy()


def fit_quality(docs: DataFrame, labels: DataFrame, rule: QualityRule = QualityRule(), id_col: str = "doc_id",
                text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit on ``docs`` with 0/1 ``labels``; held-out rows take no part.

    Rows are drawn by the hash of their id. Without any labelled positive the model gives
    every text the score 0.5.
    """
    ids = docs.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull() & ~held_out("id"))
    marks = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
             .where("label in (0, 1)").groupBy("id").agg(F.max("label").alias("label")))
    known = ids.join(marks, "id", "left")
    prior = marks.where(~held_out("id")).agg(F.avg("label")).first()[0]
    if not prior:
        return QualityModel(np.zeros(FEATURES + 1), 1.0, 0.0)

    def drawn(part: DataFrame, role: str, count: int) -> DataFrame:
        return part.orderBy(F.xxhash64("id", F.lit(role)), "id").limit(count).select("id", "label", F.lit(role).alias("role"))

    sample = (drawn(known.where("label = 1"), "positive", rule.positives)
              .union(drawn(known.where("label is null"), "unlabelled", rule.unlabelled))
              .union(drawn(known.where("label is not null"), "labelled", rule.labelled)))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(t.as_py()).astype(np.float16).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("role"), batch.column("label"), pa.array(rows, pa.binary())], ["role", "label", "x"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    at = scratch_path(docs.sparkSession, "quality-sample")
    (texts.join(F.broadcast(sample), "id").select("role", "label", "text")
     .mapInArrow(features, "role string, label int, x binary").write.parquet(at))
    drawn_rows = docs.sparkSession.read.parquet(at)
    positive, _ = _role(drawn_rows, "positive")
    if not len(positive):
        return QualityModel(np.zeros(FEATURES + 1), 1.0, 0.0)
    unlabelled, _ = _role(drawn_rows, "unlabelled")
    seen, label = _role(drawn_rows, "labelled")
    pa.default_memory_pool().release_unused()
    weights = fit_positive_unlabelled(positive, unlabelled if len(unlabelled) else seen, float(prior), rule)
    return QualityModel(weights, *_calibrate(_margins(seen, weights).astype(float), label))


def _scores_of(texts: Iterable[bytes | None], model: QualityModel) -> np.ndarray:
    """Scores of texts, with the features of a few hundred of them in memory at a time."""
    texts = iter(texts)
    found = [np.empty(0)]
    while part := list(islice(texts, SCORED)):
        found.append(model.scores(np.stack([text_features(t) for t in part])))
    return np.concatenate(found)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the score of every whole text (null: empty) in column ``name``, from 0 to 1."""
    fields = [F.col(f"`{c}`") for c in docs.columns if c != name]

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(_scores_of(texts, model))

    return docs.select(*fields, score(F.col(text_col).cast("binary")).alias(name))


def _length_band(text_col: str):
    size = F.coalesce(F.octet_length(text_col), F.lit(0))
    return sum(((size > end).cast("int") for end in LENGTHS), F.lit(0))


def rejection_limits(docs: DataFrame, labels: DataFrame, model: QualityModel, rule: QualityRule = QualityRule(),
                     id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> list[float]:
    """Scores below which texts are rejected, one for each band of ``LENGTHS`` and one for longer texts.

    Short texts say little, so clean ones can score low. Each limit keeps the labelled clean
    texts of its length that are not held out, but for the share ``rule.lost``, and is lowered
    further where few are labelled. None is above ``rule.threshold`` or above the limit of
    longer texts.
    """
    scored = score_quality(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), _length_band(text_col).alias("band")), model)
    clean = labels.where(F.col(label_col) == 1).select(F.col(id_col).alias("id")).where(~held_out("id")).distinct()
    found = (scored.select("id", "band", "score").join(clean, "id").groupBy("band")
             .agg(F.percentile_approx("score", rule.lost, 10_000), F.count("*")).collect())
    lowest = {}
    for band, score, count in found:
        trust = count / (count + rule.doubt)
        lowest[band] = score * trust / (score * trust + 1 - score)
    limits = [rule.threshold]
    for band in range(len(LENGTHS), -1, -1):
        limits.append(min(limits[-1], lowest.get(band, limits[-1])))
    return limits[:0:-1]


def keep_clean(docs: DataFrame, model: QualityModel, limits: list[float], text_col: str = "text") -> DataFrame:
    """``docs`` whose score reaches the limit of their length."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    limit = F.element_at(F.array(*map(F.lit, limits)), _length_band(text_col) + 1).alias("limit")
    scored = score_quality(docs.select(row, F.col(f"`{text_col}`").alias("text"), limit), model)
    return scored.where("score >= limit").select("row.*")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of all ``documents``, learned from the rows of ``labels`` that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rule = QualityRule()
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), rule)
    return (score_quality(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out("doc_id").alias("held_out"), "score",
                    (F.col("score") >= rule.threshold).cast("int").alias("predicted")))
