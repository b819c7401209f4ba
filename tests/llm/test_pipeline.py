import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = [f"{a}{b}{c}" for a in ("ta", "ri", "mo", "le") for b in ("na", "ko", "su", "vi") for c in ("l", "r", "s", "n", "m")]


def prose(seed, n=80):
    return " ".join(WORDS[(seed * 31 + i * i * (seed % 7 + 1) + i) % len(WORDS)] for i in range(n))


ROWS = [
    (1, prose(1), "en", "a"),
    (2, prose(1).replace(" ", "\n", 3), "en", "a"),
    (3, prose(1) + " more", "en", "b"),
    (4, prose(2), "de", "b"),
    (5, prose(3), None, None),
    (6, "12 34 !!", "en", "a"),
    (7, None, "en", "a"),
    (4, prose(2), "de", "b"),
    (None, prose(5), "de", "c"),
    (4, prose(11), "en", "c"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(*r, len(r[1] or "")) for r in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def ids(df):
    return sorted((r.doc_id for r in df.collect()), key=lambda i: (i is None, i or 0))


def test_each_stage_keeps_what_it_should(spark, docs):
    known = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert ids(known) == [1, 2, 3, 4, 4, 4, 5, None]
    distinct = corpus_pipeline.keep_one_of_equal_texts(spark, known, "")
    assert ids(distinct) == [1, 3, 4, 4, 5, None]
    unlike = corpus_pipeline.keep_one_of_similar_texts(spark, distinct, "")
    assert ids(unlike) == [1, 4, 4, 5, None]
    mixed = corpus_pipeline.mix_by_source(spark, unlike, "")
    for stage in (known, distinct, unlike, mixed):
        assert stage.columns == docs.columns
    pieces = corpus_pipeline.pack_into_sequences(spark, mixed, "")
    assert pieces.filter("start = 0").count() == mixed.count()


@pytest.mark.parametrize("label", [None, "und"])
def test_corpus_without_labels_keeps_texts_with_letters(spark, docs, label):
    unlabelled = docs.withColumn("lang", F.lit(label).cast("string"))
    assert ids(corpus_pipeline.keep_known_languages(spark, unlabelled, "")) == [1, 2, 3, 4, 4, 4, 5, None]


def test_whole_run_and_empty_table(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "full" / "documents.parquet"))
    docs.limit(0).write.parquet(str(tmp_path / "empty" / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "full")).count() > 0
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).count() == 0


@pytest.mark.parametrize("stage", ["keep_known_languages", "keep_one_of_similar_texts", "pack_into_sequences"])
def test_texts_reach_the_workers_in_small_batches(spark, docs, stage):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["n_bytes"])

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    getattr(corpus_pipeline, stage)(spark, docs.limit(0), "")
    texts = spark.range(0, 9000, 1, 1).select(F.repeat(F.lit("x"), 1000).alias("text"))
    found = [r.n_bytes for r in texts.mapInArrow(sizes, "n_bytes long").collect()]
    assert sum(found) > 9_000_000 and max(found) < 5_000_000
