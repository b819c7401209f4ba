"""Language identification by rank-order profiles.

A profile lists the most frequent letter n-grams of a language in order.  A
document is compared by the out-of-place distance: how far each of its own most
frequent n-grams lies from its place in the profile, with a fixed penalty for
those that the profile lacks.  The language with the least distance is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from civicledger.llm.words import slices_by_bytes

LETTER = regex.compile(r"\p{L}")
NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")
PROFILE_SIZE = 400
SAMPLE_DOCS = 4000
BATCH_BYTES = 2_000_000
CHAR_BITS = 21
UNKNOWN = "und"


def letter_grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three characters within words, and how often each occurs.

    An n-gram is a number: 21 bits for each character.  Words are lower-cased
    runs of letters and their marks with a space on both sides; n-grams of spaces alone are left out.
    A text without letters has none.
    """
    words = NOT_LETTERS.sub(" ", text.lower()).strip() if text and LETTER.search(text) else ""
    if not words:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    c = np.frombuffer(f" {words} ".encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    two = c[:-1] << CHAR_BITS | c[1:]
    three = two[:-1] << CHAR_BITS | c[2:]
    inner = c[1:-1] != ord(" ")  # a space in the middle joins two words
    return np.unique(np.concatenate([c[c != ord(" ")], two, three[inner]]), return_counts=True)


def most_frequent(grams: np.ndarray, counts: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The ``size`` most frequent n-grams in order; ties go by the n-gram's number."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE, sample_docs: int = SAMPLE_DOCS) -> dict[str, list[int]]:
    """Profiles of all languages in ``labelled`` (``doc_id, text, lang``), from about ``sample_docs`` documents each.

    The label ``und`` names no language and counts as none.
    The sample is a share of each language by a hash of id and text, so it is the same on every
    run.  Only the profiles, ``size`` numbers for each language, reach the Spark driver.
    """
    known = labelled.filter((F.col("lang") != UNKNOWN) & F.col("text").isNotNull())
    shares = known.groupBy("lang").agg((F.lit(float(sample_docs)) / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) / 1_000_000.0
    # One row for each language, as few as the profiles returned.
    sample = known.join(F.broadcast(shares), "lang").filter(place < F.col("share")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, "text", BATCH_BYTES):
                by_lang: dict[str, list[str]] = {}
                for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
                    by_lang.setdefault(lang, []).append(text)
                for lang, texts in by_lang.items():
                    grams, counts = letter_grams("\n".join(texts))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)],
                        ["lang", "gram", "n"],
                    )

    counted = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked = counted.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")))
    profiles: dict[str, list[int]] = {}
    for row in ranked.filter(F.col("rank") <= size).orderBy("lang", "rank").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


class Profiles:
    """Looks up the place of n-grams in all profiles at once."""

    def __init__(self, profiles: dict[str, list[int]], size: int = PROFILE_SIZE):
        self.langs, self.size = sorted(profiles), size
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p], np.int64))
        self.places = np.full((len(self.grams) + 1, len(self.langs)), -1)
        for column, lang in enumerate(self.langs):
            self.places[np.searchsorted(self.grams, profiles[lang]), column] = np.arange(len(profiles[lang]))

    def predict(self, text: str | None) -> tuple[str | None, float]:
        """The nearest language and a score: 1 for the profile itself, 0 for nothing in common."""
        top = most_frequent(*letter_grams(text), self.size)
        if not len(top):
            return UNKNOWN, 0.0
        if not self.langs:
            return None, 0.0
        at = np.searchsorted(self.grams, top)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != top] = len(self.grams)
        places = self.places[at]
        distance = np.where(places < 0, self.size, np.abs(places - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(distance.argmin())
        return self.langs[best], 1.0 - float(distance[best]) / (self.size * len(top))


def identify_language(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) from the whole ``text``.

    A null text or one without a letter is ``und`` with score 0.  Without any
    profile, texts with letters have a null ``lang_pred`` and score 0.  Ties go to
    the first language by name.  Columns of ``docs`` named like the new ones are replaced.
    """
    kept = docs.drop("lang_pred", "score")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Profiles(profiles, size)
        for batch in batches:
            for part in slices_by_bytes(batch, "text", BATCH_BYTES):
                found = [known.predict(text) for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                    [*part.schema.names, "lang_pred", "score"],
                )

    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return kept.mapInArrow(predict, StructType(kept.schema.fields + added))
