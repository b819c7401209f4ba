"""From raw documents to packed training sequences, in stages.

Every stage takes the documents that the stage before kept and returns a table
with the same columns; the last one returns pieces of token sequences.  Between
stages the documents are written to the shared work folder, so a lost executor
costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicledger.llm.components import written
from civicledger.llm.exact_dedup import drop_exact_duplicates
from civicledger.llm.jaccard_join import drop_similar_documents
from civicledger.llm.language_id import UNKNOWN, identify_language, learn_profiles
from civicledger.llm.mixing import repeat_documents
from civicledger.llm.packing import pack_documents
from civicledger.sources.tables import read_table


def limit_batches(spark: SparkSession) -> None:
    """Hands texts to the Python workers in batches of about 4 MB for the rest of the session.

    Spark's limit of 64 MB holds for each task, and a batch has a copy in the executor's JVM and in the worker.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a language: null texts and texts without letters.

    A corpus without labels gives no profiles to compare with; its texts with letters stay.
    """
    limit_batches(spark)
    predicted = identify_language(docs, learn_profiles(docs))
    return predicted.filter(~F.col("lang_pred").eqNullSafe(UNKNOWN)).select(docs.columns)


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group whose texts differ in white space only."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group linked by 80 % of five-word shingles in common."""
    limit_batches(spark)
    return drop_similar_documents(docs, width=5, percent=80)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources come near their target weights."""
    return repeat_documents(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenises all documents and places them in sequences of 2048 tokens."""
    limit_batches(spark)
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", keep_one_of_equal_texts),
    ("near duplicates", keep_one_of_similar_texts),
    ("mixing", mix_by_source),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "corpus-stage")
    return docs
