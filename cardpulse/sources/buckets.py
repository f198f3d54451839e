"""A table with one row per key that changes bucket by bucket.

Rows lie in buckets by the hash of their key.  A change reads and rewrites only
the buckets that hold its keys; a small manifest names the folder with the
current rows of every bucket.  Files are never rewritten in place, so readers of
an earlier manifest are not disturbed, and a change that stops half-way leaves
the table as it was.  Choose ``buckets`` so that one bucket suits one task.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class BucketedTable:
    spark: SparkSession
    root: str
    key: str
    buckets: int = 64

    def _path(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _children(self, name: str) -> list[str]:
        path, fs = self._path(name)
        return [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []

    def is_new(self) -> bool:
        return self.manifest()["version"] == 0

    def manifest(self) -> dict:
        """Version, last batch, schema and the folder of every bucket."""
        names = [n for n in self._children("manifests") if n.endswith(".json") and not n.startswith(("_", "."))]
        if not names:
            return {"version": 0, "batch": -1, "buckets": self.buckets, "schema": None, "folders": {}}
        path, fs = self._path(f"manifests/{max(names)}")
        stream = fs.open(path)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _commit(self, manifest: dict) -> None:
        draft, fs = self._path(f"manifests/_{uuid.uuid4().hex}")
        stream = fs.create(draft, False)
        try:
            stream.write(bytearray(json.dumps(manifest).encode()))
        finally:
            stream.close()
        final, _ = self._path(f"manifests/{manifest['version']:09d}.json")
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"another writer changed {self.root}")

    def _rows(self, manifest: dict, wanted: list[str]) -> DataFrame | None:
        if manifest["schema"] is None:
            return None
        schema = T.StructType.fromJson(manifest["schema"])
        paths = [f"{self.root}/data/{manifest['folders'][b]}/_bucket={b}" for b in wanted if b in manifest["folders"]]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read(self) -> DataFrame | None:
        """All current rows, or None before the first change."""
        manifest = self.manifest()
        return self._rows(manifest, list(manifest["folders"]))

    def _bucket(self, count: int) -> F.Column:
        return F.pmod(F.xxhash64(self.key), F.lit(count)).cast("int")

    def touched(self, keys: DataFrame) -> DataFrame | None:
        """Current rows of the buckets that hold ``keys``."""
        manifest = self.manifest()
        return self._rows(manifest, self._buckets_of(keys, manifest["buckets"]))

    def _buckets_of(self, keys: DataFrame, count: int) -> list[str]:
        # At most one row per bucket reaches the driver.
        return [str(r[0]) for r in keys.select(self._bucket(count)).distinct().collect()]

    def change(
        self, changes: DataFrame, combine: Callable[[DataFrame | None, DataFrame], DataFrame],
        batch: int | None = None,
    ) -> None:
        """Replace the buckets that hold keys of ``changes`` by what ``combine``
        makes of their current rows (None for a new table) and the changes.

        With ``batch``, a batch that was applied before changes nothing.
        """
        manifest = self.manifest()
        if batch is not None and batch <= manifest["batch"]:
            return
        wanted = self._buckets_of(changes, manifest["buckets"])
        if not wanted:
            return
        self._write(manifest, combine(self._rows(manifest, wanted), changes), set(wanted), batch)

    def create(self, rows: DataFrame, batch: int | None = None) -> None:
        """Fill a new table with ``rows``."""
        self._write(self.manifest(), rows, set(), batch)

    def _write(self, manifest: dict, rows: DataFrame, replaced: set[str], batch: int | None) -> None:
        count, folder = manifest["buckets"], uuid.uuid4().hex
        rows.withColumn("_bucket", self._bucket(count)).repartition("_bucket").sortWithinPartitions(
            "_bucket", self.key
        ).write.partitionBy("_bucket").parquet(f"{self.root}/data/{folder}")
        folders = {b: f for b, f in manifest["folders"].items() if b not in replaced}
        folders |= {n.partition("=")[2]: folder for n in self._children(f"data/{folder}") if n.startswith("_bucket=")}
        self._commit({
            "version": manifest["version"] + 1, "batch": manifest["batch"] if batch is None else batch,
            "buckets": count, "schema": json.loads(rows.schema.json()), "folders": folders,
        })

    def replace(self, rows: DataFrame, batch: int | None = None) -> None:
        """Put each row in the place of the current one with its key."""

        def newest(current: DataFrame | None, changes: DataFrame) -> DataFrame:
            if current is None:
                return changes
            return current.join(changes.select(self.key), self.key, "left_anti").unionByName(changes)

        self.change(rows, newest, batch)
