"""The warehouse: Parquet tables in namespaces, registered in the Spark catalog.

Layout under the warehouse root::

    raw/<table>          landed source extracts and the two control logs
    quarantine/<set>     rejected rows and orphan references
    processed/<set>      cleaned tables, the fact and the daily aggregates
    staging/<table>      published cleaned tables
    analytics/<table>    published star schema
    exports/<view>       CSV exports of the reporting views

Replacing a table writes a new version into a folder of its own and then
points the catalog at it. Readers and other runs keep the version they
started with, and a write that fails leaves the table as it was. Versions
stay until a retention job removes them.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import warehouse_root

# Upper bound on table writes submitted at once by ``write_all``.
MAX_CONCURRENT_WRITES = 8

def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._own: dict[tuple[str, str], str] = {}

    @classmethod
    def for_session(cls, spark: SparkSession) -> "Warehouse":
        return cls(spark, warehouse_root(spark))

    def path(self, namespace: str, name: str) -> str:
        """Where the table's current version lies: this run's own, or else the newest complete one."""
        if (namespace, name) in self._own:
            return self._own[namespace, name]
        versions = self._versions(namespace, name)
        return versions[-1] if versions else os.path.join(self.root, namespace, name)

    def new_version(self, namespace: str, name: str) -> str:
        """An unused folder for the table's next version; later names sort behind earlier ones."""
        return os.path.join(self.root, namespace, name, f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")

    def stream_version(self, namespace: str, name: str, token: str) -> str:
        """The version that the stream named by ``token`` appends to: the same folder at every start."""
        pattern, fs = self._file_system(os.path.join(self.root, namespace, name, f"v-*-{token}"))
        found = [f.getPath().toString() for f in fs.globStatus(pattern) or []]
        return found[0] if found else os.path.join(
            self.root, namespace, name, f"v-{time.time_ns():020d}-{token}")

    def complete(self, namespace: str, name: str, version: str) -> None:
        """Make a version that a stream has appended to the table's current one."""
        p, fs = self._file_system(os.path.join(version, "_SUCCESS"))
        fs.create(p, True).close()
        self._own[namespace, name] = version
        self.register(namespace, name)

    def _file_system(self, path: str):
        p = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _versions(self, namespace: str, name: str) -> list[str]:
        """Complete versions, the one written to last at the end; a _SUCCESS file marks a finished write."""
        pattern, fs = self._file_system(os.path.join(self.root, namespace, name, "v-*", "_SUCCESS"))
        found = [(f.getModificationTime(), f.getPath().getParent().toString()) for f in fs.globStatus(pattern) or []]
        return [path for _, path in sorted(found)]

    def exists(self, namespace: str, name: str) -> bool:
        return (namespace, name) in self._own or bool(self._versions(namespace, name))

    def claim_ids(self, namespace: str, name: str, after: int, count: int) -> list[int]:
        """``count`` ids above ``after`` that no other writer gets: each is claimed by creating a file."""
        ids: list[int] = []
        while len(ids) < count:
            after += 1
            p, fs = self._file_system(os.path.join(self.root, "ids", namespace, name, str(after)))
            if fs.createNewFile(p):
                ids.append(after)
        return ids

    def read(self, namespace: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(namespace, name))

    def table_name(self, namespace: str, name: str) -> str:
        return f"{_quote(namespace)}.{_quote(name)}"

    def register(self, namespace: str, name: str) -> None:
        """Make ``namespace.name`` a catalog table over this warehouse's files.

        Idempotent; a table registered earlier at another location (another
        warehouse root) is pointed at this one. Cached file listings are
        dropped so readers and views see the files just written.
        """
        table = self.table_name(namespace, name)
        location = self.path(namespace, name).replace("'", "\\'")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(namespace)}")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{location}'")
        self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        self.spark.sql(f"REFRESH TABLE {table}")

    def write(self, df: DataFrame, namespace: str, name: str, mode: str = "overwrite",
              register: bool = True) -> int:
        """Write a table's next version, or append to the current one; returns the number of rows written.

        The count is taken with an ``Observation`` while the rows are written,
        so it costs no second pass over the data. Tables are written several
        times on their way to the reports, hence the denser compression.
        """
        obs = Observation(f"{namespace}.{name}")
        append = mode == "append" and self.exists(namespace, name)
        path = self.path(namespace, name) if append else self.new_version(namespace, name)
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").option("compression", "zstd").parquet(path)
        self._own[namespace, name] = path
        rows = obs.get.get("rows", 0)
        if register:
            self.register(namespace, name)
        return int(rows)

    def write_all(self, jobs: list[tuple[DataFrame | Callable[[], DataFrame], str, str]],
                  mode: str = "overwrite") -> dict[str, int]:
        """Write independent tables concurrently; returns rows written per name.

        Each entry is (DataFrame or a function building it, namespace, name).
        Every write, including building its input and registering the table,
        runs in its own thread and Spark job, so small tables do not wait for
        each other and large ones share the cluster. If any write fails, the
        first error is raised after the others finish.
        """
        def run(job) -> int:
            df, ns, name = job
            return self.write(df() if callable(df) else df, ns, name, mode)

        with ThreadPoolExecutor(max_workers=max(1, min(len(jobs), MAX_CONCURRENT_WRITES))) as pool:
            futures = [(name, pool.submit(run, job)) for job in jobs for name in [job[2]]]
        errors = [f.exception() for _, f in futures if f.exception() is not None]
        if errors:
            raise errors[0]
        return {name: f.result() for name, f in futures}

    def write_partitioned(self, df: DataFrame, namespace: str, name: str, partition_by: str) -> int:
        """Replace a table partitioned by one column; returns the rows written.

        Rows of a partition are brought together before, so it gets few files;
        adaptive execution splits a large one.
        """
        obs = Observation(f"{namespace}.{name}")
        path = self.new_version(namespace, name)
        (df.hint("rebalance", F.col(partition_by)).observe(obs, F.count(F.lit(1)).alias("rows"))
         .write.partitionBy(partition_by).parquet(path))
        self._own[namespace, name] = path
        self.register(namespace, name)
        return int(obs.get.get("rows", 0))

    def replace_partitions(self, df: DataFrame, namespace: str, name: str, partition_by: str) -> None:
        """Replace the partitions that ``df`` has rows of and keep the table's others."""
        if not self.exists(namespace, name):
            self.write_partitioned(df, namespace, name, partition_by)
            return
        (df.hint("rebalance", F.col(partition_by)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(partition_by).parquet(self.path(namespace, name)))
        self.register(namespace, name)

    def merge_into(self, namespace: str, name: str, arrived: DataFrame, key: str,
                   partition_by: str) -> int:
        """Upsert arrived rows by key into a partitioned table, rewriting touched partitions only.

        The table must be partitioned by a function of the key (for example
        ``operators.merge.key_range``), so that every version of a key lives
        in one partition.

        The merged rows of the touched partitions are checkpointed first (a
        reliable checkpoint in the session's checkpoint folder), so the write
        no longer reads the table it replaces; the write then uses dynamic
        partition overwrite, which swaps exactly those partitions. Returns the
        rows written.
        """
        from ..config import checkpoint_root
        from ..operators.merge import merged_partitions

        checkpoint_root(self.spark)
        staged = self.read(namespace, name)
        rows = merged_partitions(staged, arrived.select(*staged.columns), key, partition_by)
        rows = rows.hint("rebalance", F.col(partition_by)).checkpoint(eager=True)
        obs = Observation(f"merge {namespace}.{name}")
        (rows.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_by).parquet(self.path(namespace, name)))
        self.register(namespace, name)
        return int(obs.get.get("rows", 0))

    def row_counts(self, entries: list[tuple[str, str, str]], columns: list[str]) -> DataFrame:
        """A lazy report of (label..., rows) read back from written tables.

        ``entries`` holds (namespace, name, label) and ``columns`` names the
        label column(s) and the count; Parquet answers the count from file
        footers.
        """
        frames = []
        for namespace, name, label in entries:
            labels = label if isinstance(label, tuple) else (label,)
            frames.append(self.read(namespace, name).agg(F.count(F.lit(1)).alias(columns[-1])).select(
                *[F.lit(v).alias(c) for v, c in zip(labels, columns[:-1])],
                F.col(columns[-1]).cast(T.LongType()).alias(columns[-1])))
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out
