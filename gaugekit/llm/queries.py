"""The text operators over the tables of a data folder, each a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugekit.llm import (
    decontamination,
    html_extraction,
    lexical_search,
    license_scan,
    mixing,
    near_duplicates,
    paragraph_dedup,
    quality_model,
    quality_rules,
    sharding,
    substring_dedup,
    toxicity,
)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept from training: one in five, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learnt_quality(spark: SparkSession, sf_dir: str):
    """Weights of the quality classifier, from the labels that are not held out."""
    labels = _table(spark, sf_dir, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return quality_model.fit(_table(spark, sf_dir, "documents"), labels)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality classifier's score of every document, learnt from the labels that are not held out."""
    scored = quality_model.score(_table(spark, sf_dir, "documents"), learnt_quality(spark, sf_dir))
    predicted = (F.col("score") >= quality_model.THRESHOLD).cast("int")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words."""
    return decontamination.contamination(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License names and notices in every document."""
    return license_scan.licenses(_table(spark, sf_dir, "documents"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rules' counts and verdict for every document, trusting those labelled good."""
    good = _table(spark, sf_dir, "labels").where("quality = 1")
    return quality_rules.judge(_table(spark, sf_dir, "documents"), good)


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a mix by source weights takes of every document."""
    return mixing.mixture(_table(spark, sf_dir, "documents"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard and slot of every document, in shards of near equal bytes."""
    placed = sharding.assignments(_table(spark, sf_dir, "documents"))
    return placed.select(
        *("doc_id", "size", "text_crc32"), F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document, and its number of similar documents."""
    return near_duplicates.duplicate_classes(_table(spark, sf_dir, "documents"))


def shared_paragraphs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every paragraph that others repeat or nearly repeat, with its class, and every passage that repeats earlier words."""
    return paragraph_dedup.repeats(_table(spark, sf_dir, "documents"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = html_extraction.extract(_table(spark, sf_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many bytes of every document repeat earlier strings, and a digest of the rest."""
    cut = substring_dedup.without_repeats(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select("doc_id", n_bytes.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by its terms."""
    return lexical_search.search(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How toxic every document is, learnt from the labels that are not held out."""
    docs = _table(spark, sf_dir, "documents")
    labels = _table(spark, sf_dir, "labels").where(~held_out()).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score(docs, toxicity.fit(docs, labels))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"))
