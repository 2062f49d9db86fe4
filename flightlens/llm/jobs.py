"""Named jobs over a folder of landed tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm.collocations import find_collocations
from flightlens.llm.decontaminate import find_contamination
from flightlens.llm.frames import saved
from flightlens.llm.language import identify_languages, train_language_model
from flightlens.llm.near_duplicates import near_duplicate_classes
from flightlens.llm.nearest import nearest_neighbours
from flightlens.llm.quality import score_quality, train_quality_model
from flightlens.llm.secret_scan import scan_secrets
from flightlens.llm.sentencepiece_bpe import encode_and_decode
from flightlens.llm.sharding import assign_shards
from flightlens.llm.warc import normalise_archives, read_archives, write_archives
from flightlens.session import work_path

QUALITY_CUT = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(id_col: str, folds: int) -> F.Column:
    return F.crc32(F.col(id_col).cast("string")) % folds


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents say nearly the same, and how many others is each linked to?"""
    return near_duplicate_classes(_table(spark, data_dir, "documents")).drop("text_key", "class_key")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and give digests of both sides."""
    coded = encode_and_decode(_table(spark, data_dir, "documents"), piece_model(), keep=["doc_id"])
    return coded.select("doc_id", (F.octet_length("packed_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("packed_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest vectors of every hundredth embedding."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where do documents hold keys, tokens and passwords?"""
    spans = F.col("secret_spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda of: F.array_join(F.transform(of, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return scan_secrets(_table(spark, data_dir, "documents"), keep=["doc_id"]).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(F.filter(spans, lambda s: s["kind"] != "guess")), 256).alias("base_sha256"), listed(spans).alias("spans"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items?"""
    return find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by a model that never saw the held-out fifth."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = _fold("doc_id", 5) == 0
    weights = train_quality_model(docs, labels.where(~held_out))
    return score_quality(docs, weights, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= QUALITY_CUT).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document by a model that never saw the held-out third."""
    docs = _table(spark, data_dir, "documents")
    held_out = _fold("doc_id", 3) == 1
    net = train_language_model(docs.where(~held_out))
    return identify_languages(docs, net, keep=["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, normalise the archives, and read each record back."""
    raw, ready = work_path(spark, "archives"), work_path(spark, "records")
    write_archives(_table(spark, data_dir, "pages"), raw)
    archives = saved(normalise_archives(spark, raw, ready), "archive-list")
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which shard does each document go to, copies together and all shards equally long?"""
    dealt = assign_shards(_table(spark, data_dir, "documents"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which phrases does each language use far more often than their parts would suggest?"""
    return find_collocations(_table(spark, data_dir, "documents"))
