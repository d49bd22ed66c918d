"""From raw documents to packed training sequences in five stages.

Low-quality texts go, one document of each group of near copies stays, long
repeated passages are cut, personal data is masked, and what is left is packed.
Each stage's result is stored and read again as the input of the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrate.llm.near_text import near_text_groups
from roomrate.llm.packing import pack_documents
from roomrate.llm.private import mask_private
from roomrate.llm.quality import fit_quality, keep_clean, rejection_limits
from roomrate.llm.repeats import remove_repeats
from roomrate.llm.tokens import tokenizer_file
from roomrate.session import scratch_path, ship_package


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score reaches the limit for texts of their length."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = fit_quality(docs, labels)
    return keep_clean(docs, model, rejection_limits(docs, labels, model))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies (five-word shingles, 80 percent alike)."""
    copies = near_text_groups(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 200 bytes or more that stand elsewhere too."""
    return remove_repeats(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return mask_private(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents, with their token ids and places in the training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicate removal", keep_one_copy),
    ("repeated passage removal", cut_repeats),
    ("personal data masking", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    ship_package(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
