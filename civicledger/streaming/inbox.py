"""Land page envelopes as they arrive, and track per-resource progress.

The inbox (fetched page envelopes) is read as a file stream.  Each
micro-batch goes through ``foreachBatch``:

1. validate the envelopes and keep the earliest valid delivery of each
   (run, resource, page) in the batch;
2. drop pages of which an earlier micro-batch landed an older delivery;
3. write the batch's pages, records and quarantined envelopes into
   sub-folders named by the micro-batch id, replacing that sub-folder.

Step 3 makes a micro-batch idempotent: after a crash Spark replays the
same batch id, which overwrites its own partial output instead of adding
to it.  Of a page that landed in several batches, readers get the oldest
delivery, so the result does not depend on the order of arrival.  The
checkpoint folder records which input files were consumed, so a restart
resumes where the last committed batch ended.  Progress per run and
resource is recomputed from the landed page table after every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicledger.operators import landing
from civicledger.session import new_output_dir

INBOX_SCHEMA = T.StructType(
    [
        T.StructField("ingestion_id", T.StringType()),
        T.StructField("resource_name", T.StringType()),
        T.StructField("requested_page", T.IntegerType()),
        T.StructField("requested_page_size", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

PAGE_KEY = ["ingestion_id", "resource_name", "requested_page"]


class InboxLanding:
    """A restartable landing stream from an inbox folder (or file) into ``out_dir``.

    ``out_dir`` holds ``pages/``, ``records/``, ``quarantine/``, ``seen/``
    and the stream checkpoint; reuse the same ``out_dir`` to resume.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox_dir: str,
        out_dir: str,
        file_glob: str = "*.parquet",
        resources: DataFrame | None = None,
    ):
        self.spark = spark
        self.inbox_dir = inbox_dir
        self.file_glob = file_glob
        self.out_dir = out_dir.rstrip("/")
        self.resources = resources

    def _path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def _read(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        path = self._path(name)
        try:
            reader = self.spark.read
            if schema is not None:
                reader = reader.schema(schema)
            return reader.parquet(path)
        except Exception as exc:  # an empty target has no folder yet
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise

    def _land_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            pages = landing.first_valid_deliveries(batch)
            earlier = self._read("pages")
            if earlier is not None:
                landed = (
                    earlier.filter(F.col("batch_id") < batch_id).groupBy(*PAGE_KEY).agg(F.min("received_at").alias("_landed"))
                )
                older = F.col("_landed").isNull() | (F.col("received_at") < F.col("_landed"))
                pages = pages.join(landed, PAGE_KEY, "left").filter(older).drop("_landed")
            pages = pages.persist()
            tag = f"batch_id={batch_id}"
            page_rows = pages.select(
                *PAGE_KEY, F.col("_n_items").cast("bigint").alias("items"), F.col("received_at")
            )
            page_rows.write.mode("overwrite").parquet(f"{self._path('pages')}/{tag}")
            landing.landed_records(pages).write.mode("overwrite").parquet(f"{self._path('records')}/{tag}")
            landing.quarantined_pages(batch).write.mode("overwrite").parquet(f"{self._path('quarantine')}/{tag}")
            batch.select("ingestion_id", "resource_name").distinct().write.mode("overwrite").parquet(
                f"{self._path('seen')}/{tag}"
            )
            pages.unpersist()
            if self.resources is not None:
                # Progress is rewritten after every micro-batch from the landed pages (idempotent).
                self.progress(self.resources).write.mode("overwrite").parquet(
                    f"{self._path('progress_snapshots')}/{tag}"
                )
        finally:
            batch.unpersist()

    def run(self) -> None:
        """Process everything available now, then stop (resumable with the same ``out_dir``)."""
        stream = (
            self.spark.readStream.schema(INBOX_SCHEMA)
            .option("pathGlobFilter", self.file_glob)
            .option("maxFilesPerTrigger", 64)
            .parquet(self.inbox_dir)
        )
        query = (
            stream.writeStream.foreachBatch(self._land_batch)
            .option("checkpointLocation", self._path("_checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def latest_progress(self) -> DataFrame | None:
        """Progress as written after the last processed micro-batch (None before the first)."""
        snapshots = self._read("progress_snapshots")
        if snapshots is None:
            return None
        last = snapshots.agg(F.max("batch_id")).first()[0]
        return snapshots.filter(F.col("batch_id") == last).drop("batch_id")

    def _landed_pages(self) -> DataFrame | None:
        """The oldest landed delivery of each page, with its batch and number of items."""
        pages = self._read("pages")
        if pages is None:
            return None
        oldest = pages.groupBy(*PAGE_KEY).agg(F.min(F.struct("received_at", "batch_id", "items")).alias("page"))
        return oldest.select(*PAGE_KEY, "page.batch_id", "page.items")

    def records(self) -> DataFrame:
        """Landed raw records (one row per item of each landed page)."""
        df = self._read("records")
        if df is None:
            return self.spark.createDataFrame([], RECORD_SCHEMA)
        kept = self._landed_pages().select(
            "ingestion_id", "resource_name", F.col("requested_page").alias("page_number"), "batch_id"
        )
        df = df.join(kept, ["ingestion_id", "resource_name", "page_number", "batch_id"], "left_semi")
        return df.select(*[f.name for f in RECORD_SCHEMA.fields])

    def progress(self, resources: DataFrame) -> DataFrame:
        """Pages and items landed per (run, resource) seen in the inbox, against announced totals."""
        seen = self._read("seen")
        if seen is None:
            return self.spark.createDataFrame([], PROGRESS_SCHEMA)
        seen = seen.select("ingestion_id", "resource_name").distinct()
        pages = self._landed_pages()
        per = (
            pages.groupBy("ingestion_id", "resource_name").agg(
                F.count_distinct("requested_page").alias("pages_landed"), F.sum("items").alias("items_landed")
            )
            if pages is not None
            else None
        )
        out = seen
        if per is not None:
            out = out.join(per, ["ingestion_id", "resource_name"], "left")
        else:
            out = out.withColumn("pages_landed", F.lit(None).cast("bigint")).withColumn(
                "items_landed", F.lit(None).cast("bigint")
            )
        totals = resources.select("ingestion_id", "resource_name", "total_pages", "total_items")
        zero = F.lit(0).cast("bigint")
        out = out.join(totals, ["ingestion_id", "resource_name"], "left").select(
            "ingestion_id",
            "resource_name",
            F.coalesce("pages_landed", zero).alias("pages_landed"),
            F.coalesce(F.col("items_landed").cast("bigint"), zero).alias("items_landed"),
            "total_pages",
            "total_items",
        )
        complete = (
            F.col("total_pages").isNotNull()
            & F.col("total_items").isNotNull()
            & (F.col("pages_landed") == F.col("total_pages"))
            & (F.col("items_landed") == F.col("total_items"))
        )
        return out.withColumn("complete", F.coalesce(complete, F.lit(False)))


RECORD_SCHEMA = T.StructType(
    [
        T.StructField("resource_name", T.StringType()),
        T.StructField("ingestion_id", T.StringType()),
        T.StructField("page_number", T.IntegerType()),
        T.StructField("page_size", T.IntegerType()),
        T.StructField("record_index", T.IntegerType()),
        T.StructField("payload", T.StringType()),
        T.StructField("record_hash", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("ingestion_id", T.StringType()),
        T.StructField("resource_name", T.StringType()),
        T.StructField("pages_landed", T.LongType()),
        T.StructField("items_landed", T.LongType()),
        T.StructField("total_pages", T.IntegerType()),
        T.StructField("total_items", T.IntegerType()),
        T.StructField("complete", T.BooleanType()),
    ]
)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system it lies."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return file_system.getFileStatus(hadoop_path).isDirectory()


def land_inbox_stream(
    spark: SparkSession,
    inbox_dir: str,
    file_glob: str = "*.parquet",
    out_dir: str | None = None,
    resources: DataFrame | None = None,
) -> InboxLanding:
    """Run the landing stream over the inbox files into ``out_dir`` (a fresh work folder by default).

    ``file_glob`` may also name a table inside ``inbox_dir`` that is a folder of part files.
    """
    table = f"{inbox_dir.rstrip('/')}/{file_glob}"
    if "*" not in file_glob and is_folder(spark, table):
        inbox_dir, file_glob = table, "*.parquet"
    job = InboxLanding(spark, inbox_dir, out_dir or new_output_dir(spark, "inbox-landing"), file_glob, resources)
    job.run()
    return job


# File name of the fetched-envelope table inside a landed-tables folder.
INBOX_FILE = "page_inbox.parquet"
