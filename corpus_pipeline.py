"""Turn raw documents into tokenised training text, one stage after the other.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is stored before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.llm.decontaminate import without_contaminated
from flightlens.llm.frames import saved
from flightlens.llm.jobs import piece_model
from flightlens.llm.language import UNKNOWN, identify_languages, train_language_model
from flightlens.llm.near_duplicates import keep_one_per_class
from flightlens.llm.secret_scan import scan_secrets
from flightlens.llm.sentencepiece_bpe import encode_and_decode
from pyspark.sql import functions as F


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter; ``lang`` becomes the predicted language."""
    net = train_language_model(docs)
    found = identify_languages(docs, net, with_text=True).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_per_class(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return without_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by a mark; ``n_chars`` follows the new text."""
    found = scan_secrets(docs, redacted=True).withColumn("text", F.col("redacted"))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed token ids and their count, with the text read back from them."""
    coded = encode_and_decode(docs, piece_model())
    return coded.withColumn("n_tokens", (F.octet_length("packed_ids") / 4).cast("long"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("secrets", without_secrets),
    ("tokens", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
