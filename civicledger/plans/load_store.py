"""Tables whose new rows appear together: staged writes made visible by one marker.

A landing writes several tables: records of eight resources, the page audit,
quarantined pages, the outcome of each resource and of the load.  Parquet has
no transaction over folders, so every table is written into a part folder named after the
commit, and readers see only parts whose commit has a marker.  The marker is one
small file, created last: a landing that stops earlier leaves nothing that
anyone reads, and running it again starts from the same state.

Markers are numbered, and a number can be taken once.  Of two landings that
started from the same state only the first to finish is kept; the other fails
with :class:`CommitConflict` and can simply run again.

Layout: ``<root>/<table>/ingestion_id=<load>/commit=<token>/`` and
``<root>/commits/<number>`` holding the token.  Tables are partitioned by load,
so looking up what a load has landed reads that load's folders only.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class CommitConflict(RuntimeError):
    """Another job committed since this one looked at the store."""


class LoadStore:
    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, str]):
        """``schemas``: columns of each table as DDL; every table has an ``ingestion_id``."""
        self.spark, self.root, self.schemas = spark, root.rstrip("/"), schemas

    def commits(self) -> list[str]:
        """Tokens of all commits, oldest first (one for each landing that ended)."""
        try:
            markers = self.spark.read.text(f"{self.root}/commits").select("value", F.input_file_name().alias("file"))
            return [row.value for row in markers.orderBy("file").collect()]
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def table(self, name: str, loads: list[str] | None = None) -> DataFrame:
        """Committed rows of a table, of all loads or of ``loads`` only; no rows before its first commit."""
        schema = self.schemas[name]
        commits = self.commits()
        try:
            rows = self.spark.read.schema(f"{schema}, commit STRING").parquet(f"{self.root}/{name}")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)
        rows = rows.filter(F.col("commit").isin(commits))
        if loads is not None:
            rows = rows.filter(F.col("ingestion_id").isin(loads))
        return rows.select(*self.spark.createDataFrame([], schema).columns)

    def commit(self, tables: dict[str, DataFrame], seen: int, parallelism: int = 4) -> None:
        """Write ``tables``, then make all their rows visible at once.

        ``seen`` is the number of commits that the rows were computed from.
        """
        token = uuid.uuid4().hex
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            for done in [pool.submit(self._stage, name, rows, token) for name, rows in tables.items()]:
                done.result()
        self._mark(seen, token)

    def _stage(self, name: str, rows: DataFrame, token: str) -> None:
        rows = rows.select(*self.spark.createDataFrame([], self.schemas[name]).columns, F.lit(token).alias("commit"))
        rows.write.mode("append").partitionBy("ingestion_id", "commit").parquet(f"{self.root}/{name}")

    def _mark(self, number: int, token: str) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/commits/{number:012d}")
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        try:
            marker = files.create(path, False)
        except Py4JJavaError as exc:
            if "AlreadyExists" not in exc.java_exception.getClass().getName():
                raise
            raise CommitConflict(f"commit {number} of {self.root} was taken by another job") from exc
        marker.write(token.encode())
        marker.close()
