"""Finished runs of a job, stored as several tables that appear all at once.

Every attempt writes its tables into a folder of its own. The run exists only once
its manifest, a small file that names this folder, has been moved into place, which
is the last step. Readers go by the manifest, so a run that was cut short leaves
nothing they could see, and of two attempts at one run they see one.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


class Attempt:
    """Tables of one attempt at a run, written as they get ready; no reader of the store sees them yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.name = uuid.uuid4().hex
        self.tables: dict[str, DataFrame] = {}
        self._spark = spark
        self._folder = f"{root}/tables/{self.name}"

    def write(self, name: str, table: DataFrame) -> DataFrame:
        """Write ``table`` and return it as stored, so that later steps read it instead of computing it again."""
        table.write.parquet(f"{self._folder}/{name}")
        self.tables[name] = self._spark.read.schema(table.schema).parquet(f"{self._folder}/{name}")
        return self.tables[name]


class RunStore:
    """Runs under ``root``: ``tables/<attempt>/<table>`` and ``manifests/<run>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = _path(spark, self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def attempt(self) -> Attempt:
        """A new attempt, for tables that are written before the run is complete."""
        return Attempt(self.spark, self.root)

    def commit(self, run: str, tables: dict[str, DataFrame], attempt: Attempt | None = None) -> dict[str, DataFrame]:
        """Write ``tables`` as run ``run``, but those that ``attempt`` holds already, and return them as stored."""
        attempt = attempt or self.attempt()
        for name, table in tables.items():
            if name not in attempt.tables:
                attempt.write(name, table)
        draft = _path(self.spark, f"{self.root}/drafts/{attempt.name}")
        stream = self._files.create(draft)
        try:
            stream.write(bytearray(json.dumps({"attempt": attempt.name, "tables": list(tables)}).encode()))
        finally:
            stream.close()
        manifests = _path(self.spark, f"{self.root}/manifests")
        self._files.mkdirs(manifests)
        self._files.rename(draft, self._manifest(run))
        return self.read(run)

    def read(self, run: str) -> dict[str, DataFrame] | None:
        """The tables of a committed run, or None."""
        if not self._files.exists(self._manifest(run)):
            return None
        stream = self._files.open(self._manifest(run))
        try:
            manifest = json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
        return {name: self.spark.read.parquet(f"{self.root}/tables/{manifest['attempt']}/{name}") for name in manifest["tables"]}

    def _manifest(self, run: str):
        return _path(self.spark, f"{self.root}/manifests/{run}")


def _path(spark: SparkSession, text: str):
    return spark._jvm.org.apache.hadoop.fs.Path(text)


def fingerprint(spark: SparkSession, paths: list[str]) -> list[tuple[int, int, int]]:
    """Size, number of files and time of change of each path; it differs once the data has changed."""
    found = []
    for text in paths:
        path = _path(spark, text)
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if files.exists(path):
            content = files.getContentSummary(path)
            found.append((content.getLength(), content.getFileCount(), files.getFileStatus(path).getModificationTime()))
    return found
