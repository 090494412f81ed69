"""Written intermediates that later jobs reuse and a stopped run resumes from.

Every table is written once under ``<root>/<fingerprint>/<name>/a<N>``, where the
fingerprint covers the input tables and the parameters. A table counts as
written when Spark's ``_SUCCESS`` marker is present; an attempt cut short by a
failure is left alone and the next attempt takes the next free number, so
nothing is ever deleted or overwritten. Reading back a written table also cuts
the lineage, which keeps plans small and lets lost executors recover from the
shared folder instead of recomputing from the raw tables.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.session import workspace_root

#: Ids and times stay nearly as large as they are under Parquet's default codec.
WRITE_OPTIONS = {"parquet": {"compression": "zstd"}}


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, checked through Spark's own file listing."""
    try:
        spark.read.format("text").load(path)
        return True
    except AnalysisException:
        return False


def _listing(spark: SparkSession, path: str) -> list:
    """Number of files under ``path`` and a digest of their names, sizes and times, on any file system."""
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        found = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
        return [path, found[0], str(found[1])]
    except AnalysisException:
        return [path]


def fingerprint(spark: SparkSession, *parts: str, paths: tuple[str, ...] = ()) -> str:
    """A short digest of parameters and of the files at ``paths`` as they are now."""
    material = [*parts, *(_listing(spark, p) for p in paths)]
    return hashlib.sha1(json.dumps(material).encode()).hexdigest()[:16]


class Workspace:
    """A folder of written tables, keyed by the fingerprint of their inputs."""

    _memo: dict[tuple[str, str, str], DataFrame] = {}

    def __init__(self, spark: SparkSession, key: str, root: str | None = None):
        self.spark = spark
        self.root = (root or workspace_root(spark)).rstrip("/")
        self.key = key
        self.base = f"{self.root}/{key}"

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    def _attempt(self, name: str) -> tuple[str | None, str]:
        """(committed attempt or None, next free attempt)."""
        n = 0
        while True:
            p = f"{self.path(name)}/a{n}"
            if not path_exists(self.spark, p):
                return None, p
            if path_exists(self.spark, p + "/_SUCCESS"):
                return p, p
            n += 1

    def committed(self, name: str) -> str | None:
        return self._attempt(name)[0]

    def table(self, name: str, build: Callable[[], DataFrame], fmt: str = "parquet",
              partition_by: list[str] | None = None) -> DataFrame:
        """Read ``name`` if it was written before, else build, write and read it.

        ``partition_by`` writes one folder per value of those (low-cardinality)
        columns, so readers filtering on them skip the other folders."""
        memo_key = (self.spark.sparkContext.applicationId, self.base, name)
        if memo_key in Workspace._memo:
            return Workspace._memo[memo_key]
        done, free = self._attempt(name)
        if done is None:
            writer = build().write.format(fmt).mode("errorifexists").options(**WRITE_OPTIONS.get(fmt, {}))
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.save(free)
            done = free
        df = self.spark.read.format(fmt).load(done)
        Workspace._memo[memo_key] = df
        return df

    def existing(self, name: str) -> DataFrame | None:
        """The table ``name`` if it was written before."""
        done = self.committed(name)
        return None if done is None else self.spark.read.parquet(done)

    def write_once(self, name: str, df: DataFrame, fmt: str = "parquet") -> str:
        """Write ``df`` as ``name`` unless it is already written; return its path."""
        done, free = self._attempt(name)
        if done is None:
            df.write.format(fmt).mode("errorifexists").save(free)
            done = free
        return done
