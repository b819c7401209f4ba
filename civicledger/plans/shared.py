"""Reuse of written layers, within an application and across applications.

A warehouse is built once per Spark application and landed-tables folder,
then every query of that application reads the written Silver and Gold
tables.  The reuse key includes a fingerprint of the folder's entries
(name, size, modification time), so new or replaced landed tables lead to a
new build instead of stale answers.

What has landed from an inbox outlives the application: :func:`lasting_folder`
gives the same folder again as long as every file seen before is still there
unchanged, so a later application lands new files only.
"""

from __future__ import annotations

import hashlib
import threading
from itertools import count

from pyspark.sql import SparkSession

from civicledger.plans.build import BuildResult, finish_build, materialize_warehouse
from civicledger.plans.landing_job import LandedLoads, land_load
from civicledger.plans.warehouse import Warehouse
from civicledger.session import work_dir
from civicledger.sources import RawInputs
from civicledger.streaming.inbox import INBOX_FILE, InboxLanding, land_inbox_stream

_LOCK = threading.Lock()
_WAREHOUSES: dict[tuple, tuple[str, Warehouse]] = {}
_BUILDS: dict[tuple, BuildResult] = {}
_LANDINGS: dict[tuple, InboxLanding] = {}


def folder_fingerprint(spark: SparkSession, path: str) -> tuple:
    """(name, length, modification time) of the folder's direct entries, via the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return tuple(
        sorted((st.getPath().getName(), st.getLen(), st.getModificationTime()) for st in fs.listStatus(hpath))
    )


def _key(spark: SparkSession, raw_dir: str) -> tuple:
    return (spark.sparkContext.applicationId, raw_dir.rstrip("/"), folder_fingerprint(spark, raw_dir))


def shared_warehouse(spark: SparkSession, raw_dir: str) -> Warehouse:
    key = _key(spark, raw_dir)
    with _LOCK:
        if key not in _WAREHOUSES:
            _WAREHOUSES[key] = materialize_warehouse(spark, raw_dir)
        return _WAREHOUSES[key][1]


def shared_build(spark: SparkSession, raw_dir: str) -> BuildResult:
    """The shared warehouse, checked and with its current views published."""
    shared_warehouse(spark, raw_dir)
    key = _key(spark, raw_dir)
    with _LOCK:
        if key not in _BUILDS:
            _BUILDS[key] = finish_build(*_WAREHOUSES[key])
        return _BUILDS[key]


def lasting_folder(spark: SparkSession, label: str, inbox: str) -> str:
    """The folder under the work folder that holds what has landed from ``inbox`` (a file or a folder of files).

    Files may be added to an inbox.  If one that was seen before has changed or gone, what landed from it no longer
    holds, and a new folder is begun.
    """
    jvm = spark.sparkContext._jvm
    present = {f"{name} {size} {time}" for name, size, time in folder_fingerprint(spark, inbox)}
    base = f"{work_dir(spark)}/{label}-{hashlib.sha256(inbox.rstrip('/').encode()).hexdigest()[:16]}"
    for generation in count(1):
        folder = f"{base}/{generation}"
        path = jvm.org.apache.hadoop.fs.Path(f"{folder}/inputs/files.txt")
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        before = {row.value for row in spark.read.text(path.toString()).collect()} if files.exists(path) else set()
        if before <= present:
            if before != present:
                listing = files.create(path, True)
                listing.write("\n".join(sorted(present)).encode())
                listing.close()
            return folder


def shared_landing(spark: SparkSession, raw_dir: str) -> InboxLanding:
    """The inbox of ``raw_dir`` landed by the stream, which resumes where an earlier application stopped."""
    key = _key(spark, raw_dir)
    with _LOCK:
        if key not in _LANDINGS:
            raw_dir = raw_dir.rstrip("/")
            resources = spark.read.parquet(f"{raw_dir}/ingestion_resource.parquet")
            folder = lasting_folder(spark, "inbox-stream", f"{raw_dir}/{INBOX_FILE}")
            _LANDINGS[key] = land_inbox_stream(spark, raw_dir, INBOX_FILE, folder, resources)
        return _LANDINGS[key]


def landed_loads(spark: SparkSession, raw_dir: str) -> LandedLoads:
    """The inbox of ``raw_dir`` landed and its running loads ended; what landed before is not landed again."""
    raw = RawInputs(spark, raw_dir)
    folder = lasting_folder(spark, "loads", f"{raw.base_dir.rstrip('/')}/{INBOX_FILE}")
    return land_load(spark, raw["page_inbox"], raw["ingestion_resource"], raw["ingestion_run"], folder)
