"""Corpus preprocessing pipeline: quality filtering, line and near-duplicate removal, source mixing, tokenization.

Each stage consumes the full output of the previous one. All but the last preserve the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from dimhist.llm.frames import use_small_arrow_batches
from dimhist.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from dimhist.llm.minhash import MinHashConfig
from dimhist.llm.mixing import resample_documents, plan_mix
from dimhist.llm.near_dedup import drop_near_duplicates
from dimhist.llm.quality import filter_by_quality_score
from dimhist.llm.queries import (
    BOILERPLATE_MIN_DOCUMENTS,
    MIX_CONFIG,
    QUALITY_THRESHOLD,
    fit_quality_weights,
    read,
)
from dimhist.llm.sentence_pieces import load_model, round_trip
from dimhist.sources.scratch import new_scratch_path, tidying_up


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the quality classifier."""
    use_small_arrow_batches(spark)
    return filter_by_quality_score(
        docs, fit_quality_weights(spark, docs, sf_dir), QUALITY_THRESHOLD
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by many documents, keeping the first occurrence. No documents are dropped.

    Dropping the first occurrence too would remove a heavily duplicated document from the corpus entirely.
    """
    use_small_arrow_batches(spark)
    cleaned_df = apply_bitmaps(
        docs, build_keep_bitmaps(docs, BOILERPLATE_MIN_DOCUMENTS, keep_first=True)
    )
    return cleaned_df.withColumn("n_chars", length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using 80% similarity on five-word shingles."""
    use_small_arrow_batches(spark)
    return drop_near_duplicates(docs, MinHashConfig(shingle_words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the mix plan. Each one appears zero to three times."""
    return resample_documents(docs, plan_mix(docs, MIX_CONFIG))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, token count and the SHA-256 of the decoded text."""
    use_small_arrow_batches(spark)
    encoded_df = round_trip(docs, load_model())
    return encoded_df.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", drop_boilerplate),
    ("minhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output as Parquet to the shared scratch directory."""
    docs = read(spark, sf_dir, "documents")
    output_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        with tidying_up():
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
