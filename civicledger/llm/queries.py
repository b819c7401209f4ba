"""Queries over the ``documents`` table, one for each operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicledger.llm.exact_dedup import exact_duplicates
from civicledger.llm.fertility import tokenizer_fertility
from civicledger.llm.jaccard_join import similar_documents
from civicledger.llm.language_id import identify_language, learn_profiles
from civicledger.llm.license_scan import scan_licenses
from civicledger.llm.mixing import mix_sources, taken_words
from civicledger.llm.packing import pack_documents
from civicledger.llm.secret_scan import BASE_RULES, find_secrets, span_list
from civicledger.llm.token_counts import token_counts
from civicledger.llm.toxicity import fit_toxicity, score_toxicity
from civicledger.sources.tables import read_table


def tokenizer_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Basic text measures and tokenizer figures of each document, and whether it is kept."""
    return tokenizer_fertility(read_table(spark, sf_dir, "documents"))


def held_out() -> Column:
    """Whether a document is in the third that no profile learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, by profiles learned from two thirds of them."""
    docs = read_table(spark, sf_dir, "documents")
    profiles = learn_profiles(docs.filter(~held_out()))
    predicted = identify_language(docs.select("doc_id", "text"), profiles)
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document with the document that stays of its group of equal texts."""
    return exact_duplicates(read_table(spark, sf_dir, "documents"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 512 tokens."""
    return token_counts(read_table(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pieces of all documents packed into sequences, with a checksum of each piece's token ids."""
    pieces = pack_documents(read_table(spark, sf_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2, 1 in turn, takes of each document."""
    taken = taken_words(mix_sources(read_table(spark, sf_dir, "documents")))
    return taken.select("doc_id", "size", "source_size", "target", "taken")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in each document: counts and a digest of the three basic kinds, and all spans."""
    found = find_secrets(read_table(spark, sf_dir, "documents"))
    basic = [rule.kind for rule in BASE_RULES]

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base_spans = F.filter("spans", lambda s: s["kind"].isin(basic))
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in basic],
        F.sha2(span_list(base_spans), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that each document names or quotes."""
    return scan_licenses(read_table(spark, sf_dir, "documents")).drop("spans")


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's group of texts that have 85 % of their four-word shingles in common."""
    found = similar_documents(read_table(spark, sf_dir, "documents"), width=4, percent=85)
    return found.select("doc_id", "n_shingles", "component_id")


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How toxic each document is, by a model learned from the labels of two thirds of them."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels").filter(~held_out()))
    score = F.col("toxicity")
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), score.alias("score"), (score >= 0.7).cast("int").alias("predicted")
    )
