"""Jobs that run the corpus operators on the corpus tables with production parameters.

Each job takes a SparkSession and the data directory, and reports a result for every row.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length, sha2

from dimhist.llm.frames import text_or_empty, use_small_arrow_batches
from dimhist.llm.learned_index import build_index, search_index
from dimhist.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from dimhist.llm.minhash import MinHashConfig
from dimhist.llm.mixing import MixConfig, plan_mix
from dimhist.llm.near_dedup import find_near_duplicate_groups
from dimhist.llm.quality import quality_score, train_quality
from dimhist.llm.sentence_pieces import load_model, round_trip
from dimhist.llm.sharding import assign_shards, build_uniform_tree, shard_for_key
from dimhist.llm.url_filter import UrlRule, classify_urls
from dimhist.llm.voronoi_search import search_top_k

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}

QUALITY_THRESHOLD = 0.3
# A line is boilerplate if it appears in at least this many documents.
BOILERPLATE_MIN_DOCUMENTS = 10
NUM_SHARDS = 16
MIX_CONFIG = MixConfig(weights=(5, 2, 1), share=1.0, max_epochs=3, shards=NUM_SHARDS)
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate the classifier."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def fit_quality_weights(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> np.ndarray:
    """Train the quality classifier on the labels of ``docs``, excluding the holdout set."""
    return train_quality(docs, read(spark, data_dir, "labels").where(~held_out()))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by linking those whose four-word shingles have at least 80% Jaccard similarity."""
    return find_near_duplicate_groups(
        read(spark, data_dir, "documents"), MinHashConfig(shingle_words=4, percent=80)
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and decoded text."""
    return round_trip(read(spark, data_dir, "documents"), load_model()).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', cast(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read(spark, data_dir, "documents")
    score = quality_score(fit_quality_weights(spark, docs, data_dir))
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th embedding."""
    embeddings = read(spark, data_dir, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.where("vec_id % 20 = 0"), k=20
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, and its assignment if one shard were added."""
    text = text_or_empty("text")
    doc_metadata = read(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = shard_for_key(
        col("doc_id"), build_uniform_tree(NUM_SHARDS + 1)
    )
    return assign_shards(doc_metadata, build_uniform_tree(NUM_SHARDS)).withColumn(
        "grown_shard", shard_after_resize
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    plan = plan_mix(read(spark, data_dir, "documents"), MIX_CONFIG)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "get(spans, 0).shard AS first_shard",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rule, falling back to host reputation."""
    classified = classify_urls(read(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 neighbours by inner product for every 50th embedding, with vectors quantized to 1/256."""
    embeddings = read(spark, data_dir, "embeddings")
    return search_top_k(embeddings.where("vec_id % 50 = 0"), embeddings, k=5, scale=256)


def boilerplate_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and boilerplate line counts, with a digest of the cleaned text."""
    use_small_arrow_batches(spark)
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = apply_bitmaps(
        docs,
        build_keep_bitmaps(docs, BOILERPLATE_MIN_DOCUMENTS, keep_first=False),
        counts=True,
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty("text"), 256).alias("kept_sha256"),
    )
