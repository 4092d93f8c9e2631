"""Tables kept in versions that share the parts which did not change.

A table is cut into parts by a function of its rows. A new version writes only
the parts it changes::

    <table>/version=<n>-<token>/part=<p>/...   rows, written once and never changed
    <table>/_versions/<n>.json                 the folder of every part that belongs to n

The small file is written last, so a version exists as a whole or not at all,
and earlier versions stay readable until they are retired.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, part: Column):
        """``part`` gives a row's part as a whole number; it must not be NULL."""
        self.spark, self.path, self.schema, self.part = spark, path.rstrip("/"), schema, part.cast("long")
        self._written: set[str] = set()

    def _fs(self, path: str):
        p = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _numbers(self, kind: str) -> set[int]:
        pattern, fs = self._fs(f"{self.path}/_versions/*.{kind}")
        return {int(f.getPath().getName().partition(".")[0]) for f in fs.globStatus(pattern) or []}

    def versions(self) -> list[int]:
        """Numbers of the complete versions that are not retired, ascending."""
        return sorted(self._numbers("json") - self._numbers("retired"))

    def _parts(self, version: int | None) -> dict[int, str]:
        """Where a version's parts were written; of the latest version without a number."""
        known = self.versions()
        if version is None and not known:
            return {}
        p, fs = self._fs(f"{self.path}/_versions/{known[-1] if version is None else version}.json")
        stream = fs.open(p)
        try:
            text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return {int(part): folder for part, folder in json.loads(text).items()}

    def read(self, version: int | None = None, parts: list[int] | None = None) -> DataFrame:
        """A version's rows, the latest by default; with ``parts``, only those are read."""
        found = self._parts(version)
        paths = [f"{self.path}/{folder}/part={p}" for p, folder in found.items() if parts is None or p in parts]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*paths).select(
            *self.schema.fieldNames())

    def as_of(self, number: int) -> int | None:
        """The latest version up to a number, or None."""
        return max((v for v in self.versions() if v <= number), default=None)

    def parts_of(self, rows: DataFrame) -> list[int]:
        """The parts that rows belong to; there are never more than the table has parts, old and new."""
        return [r[0] for r in rows.select(self.part.alias("part")).distinct().collect()]

    def commit(self, version: int, rows: DataFrame, parts: list[int] | None = None) -> None:
        """Write a version in which ``rows`` are all there is in ``parts``; other parts are taken over.

        Without ``parts``, the rows replace the whole table. A number that
        exists already, or is smaller than the latest, is refused.
        """
        if any(v >= version for v in self._numbers("json")):
            raise ValueError(f"{self.path} has version {version} or a later one")
        kept = {} if parts is None else {p: f for p, f in self._parts(None).items() if p not in parts}
        folder = f"version={version}-{uuid.uuid4().hex[:8]}"
        (rows.select(*self.schema.fieldNames(), self.part.alias("part")).hint("rebalance", F.col("part"))
         .write.option("compression", "zstd").partitionBy("part").parquet(f"{self.path}/{folder}"))
        self._written.add(folder)
        pattern, fs = self._fs(f"{self.path}/{folder}/part=*")
        written = {int(f.getPath().getName().removeprefix("part=")): folder for f in fs.globStatus(pattern) or []}
        p, fs = self._fs(f"{self.path}/_versions/{version}.json")
        stream = fs.create(p, False)
        try:
            stream.write(bytearray(json.dumps(kept | written).encode()))
        finally:
            stream.close()

    def retire(self, before: int) -> list[str]:
        """Retire the versions under ``before``, except the latest; their numbers can no longer be read.

        Parts that no other version uses are deleted if this object wrote them.
        Those of earlier runs are returned for the storage's own clean-up, as
        somebody may still be reading them.
        """
        known = self.versions()
        gone = [v for v in known[:-1] if v < before]
        used = {(p, f) for version in known if version not in gone for p, f in self._parts(version).items()}
        unused = {(p, f) for version in gone for p, f in self._parts(version).items()} - used
        for version in gone:
            p, fs = self._fs(f"{self.path}/_versions/{version}.retired")
            fs.create(p, True).close()
        left = []
        for part, folder in sorted(unused):
            p, fs = self._fs(f"{self.path}/{folder}/part={part}")
            if folder in self._written:
                fs.delete(p, True)
            else:
                left.append(p.toString())
        return left
