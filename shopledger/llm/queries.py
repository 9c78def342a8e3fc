"""Corpus queries that run each operator with production settings on an input directory's tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.columns import in_fold
from shopledger.llm.embedding_dedup import find_near_duplicate_vectors
from shopledger.llm.html_extraction import extract_main_text
from shopledger.llm.jaccard_join import jaccard_components
from shopledger.llm.language_model import score_documents, train_language_model
from shopledger.llm.license_scan import scan_licenses
from shopledger.llm.mixing import MixTarget, plan_mix
from shopledger.llm.packing import pack_pieces
from shopledger.llm.quality import QualityModel, fit_quality_model
from shopledger.llm.tables import read_table, repartition_single_file
from shopledger.llm.tokenizing import tokenize_into_pieces
from shopledger.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls

QUALITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 1024
TOKENIZER_FILE = "byte_bpe_50k.json"
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
# (number of folds, held-out fold) for each model's train/test split on doc_id.
_LANGUAGE_FOLD = (7, 2)
_QUALITY_FOLD = (5, 0)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of same-label embeddings with cosine similarity >= 0.98."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on 6/7 of the corpus."""
    documents = repartition_single_file(read_table(spark, data_dir, "documents"))
    is_held_out = in_fold("doc_id", *_LANGUAGE_FOLD)
    model = train_language_model(documents.filter(~is_held_out))
    return score_documents(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.8 on 5-word shingles."""
    return jaccard_components(
        repartition_single_file(read_table(spark, data_dir, "documents"))
    )


def source_mix(
    spark: SparkSession, data_dir: str, target: MixTarget = MixTarget(budget=1.5)
) -> DataFrame:
    """Plan a training run's read order, by default over 1.5x the corpus with rebalanced sources."""
    return plan_mix(
        repartition_single_file(read_table(spark, data_dir, "documents")), target
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its token ID checksum."""
    pieces = checksummed_pieces(
        repartition_single_file(read_table(spark, data_dir, "documents")), tokenizer_dir
    )
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rules, falling back to models trained on the matched URLs."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES).drop("url")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 4/5 of the labels."""
    documents = read_table(spark, data_dir, "documents")
    score = train_quality_model(documents, data_dir).score(F.col("text"))
    is_held_out = in_fold("doc_id", *_QUALITY_FOLD)
    scored = repartition_single_file(documents).select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    extracted = extract_main_text(
        repartition_single_file(read_table(spark, data_dir, "pages"))
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "path")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the license mentions and license notices found in each document."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(
        repartition_single_file(read_table(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.start").alias("first_word"),
        F.array_max("mentions.start").alias("last_word"),
        format_labels(F.col("mentions.label")).alias("base_labels"),
        format_labels(F.concat("mentions.label", "notices.label")).alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
    )


def train_quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labels in ``data_dir``, excluding the held-out fold."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return fit_quality_model(
        documents, labels.filter(~in_fold("doc_id", *_QUALITY_FOLD))
    )


def checksummed_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces up to one sequence long, each with a CRC-32 of its token IDs.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_into_pieces(documents, tokenizer_path, SEQUENCE_TOKENS).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )
