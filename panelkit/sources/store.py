"""Written tables: atomic replace, versioned partitions, appends, merges and keyed upserts.

Tables live under a root folder on the shared file system (by default below
``spark.checkpoint.dir``). Every replacement of a table is written to a folder of its
own. It takes effect when a small numbered file that names the folder is renamed into
the table's ``_versions/``; the greatest number counts. So readers and restarted jobs
see either the old or the new complete table, wherever a job stops, and running
queries keep the files they read. Replaced folders are kept; retention is left to the
operator.

A version file can also name several folders. Tables partitioned by version columns list
the folder of each partition, so a run puts all its partitions in place, and removes those it
no longer has rows for, in one step. Merged tables list layers: the first holds the whole table, and each later one the rows
of some groups together with an index of those groups. Readers take each group from the last layer that has it.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.session import shared_dir

#: Merged batches after which a table is written anew.
MOST_LAYERS = 12


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: dict[str, list[str]] = {}

    @classmethod
    def for_inputs(cls, spark: SparkSession, inputs: str, name: str = "store") -> "Store":
        """A store below the shared folder, one per input folder."""
        tag = hashlib.sha1(inputs.encode()).hexdigest()[:12]
        return cls(spark, os.path.join(shared_dir(spark), "panelkit", name, tag))

    # -- file system helpers (Hadoop FileSystem of the path's scheme)
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _rename(self, src: str, dst: str) -> None:
        fs, s = self._fs(src)
        _, d = self._fs(dst)
        parent = d.getParent()
        if not fs.exists(parent):
            fs.mkdirs(parent)
        if not fs.rename(s, d):
            raise OSError(f"could not move {src} to {dst}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[str]:
        """Version files of a table, oldest first."""
        fs, p = self._fs(f"{self.path(name)}/_versions")
        found = [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []
        return sorted(f for f in found if f.endswith(".json"))

    def _publish(self, name: str, schema: T.StructType, **content) -> None:
        """Make completely written folders the table's current version, in one rename.

        The schema is kept with it, so an empty table still reads back.
        """
        versions = self._versions(name)
        number = int(versions[-1].removesuffix(".json")) + 1 if versions else 1
        draft = f"{self.path(name)}/_versions/draft-{uuid.uuid4().hex}"
        fs, p = self._fs(draft)
        out = fs.create(p, True)
        try:
            out.write(bytearray(json.dumps({**content, "schema": schema.jsonValue()}).encode("utf-8")))
        finally:
            out.close()
        self._rename(draft, f"{self.path(name)}/_versions/{number:012d}.json")

    def _current(self, name: str) -> dict:
        """The table's current version: its schema, and its folder, partitions or layers."""
        versions = self._versions(name)
        if not versions:
            raise FileNotFoundError(f"no finished table {name} under {self.root}")
        fs, p = self._fs(f"{self.path(name)}/_versions/{versions[-1]}")
        stream = fs.open(p)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        version = json.loads(text)
        return {**version, "schema": T.StructType.fromJson(version["schema"])}

    def _write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write a folder of its own. Partitioned ones are named like a partition, so that one scan can read several."""
        folder = f"{'run=' if partition_by else 'v-'}{uuid.uuid4().hex}"
        writer = df.write
        if partition_by:
            # The rows of a partition come together first: else every task would add a file to every partition.
            writer = df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
        writer.parquet(f"{self.path(name)}/{folder}")
        self._made.setdefault(name, []).append(folder)
        return folder

    def _partitions(self, name: str, folder: str, depth: int) -> dict[str, str]:
        """The partitions in a folder, and the folder for each."""
        fs, p = self._fs(f"{self.path(name)}/{folder}" + "/*=*" * depth)
        found = [f.getPath().toString() for f in fs.globStatus(p) or []]
        return {"/".join(path.split("/")[-depth:]): folder for path in found}

    def complete(self, name: str) -> bool:
        """True once a write of the table has finished."""
        return bool(self._versions(name))

    # -- writes
    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the whole table ``name`` atomically and return it read back.

        ``df`` may read the table that it replaces.
        """
        self._publish(name, df.schema, folder=self._write(name, df, partition_by))
        return self.read(name)

    def write_versions(self, name: str, df: DataFrame, partition_by: list[str], runs: DataFrame | None = None) -> DataFrame:
        """Put the partitions (versions) of ``df`` in place of stored ones; files of others are not touched.

        ``runs`` lists the versions that ``df`` was computed for. Those without rows become
        empty. Version columns are numbers or plain names.
        """
        old = {}
        if self.complete(name):
            version = self._current(name)
            old = version["partitions"] if "partitions" in version else self._partitions(name, version["folder"], len(partition_by))
        if runs is not None:
            for row in runs.select(*partition_by).distinct().toLocalIterator():
                old.pop("/".join(f"{c}={row[c]}" for c in partition_by), None)
        new = self._partitions(name, self._write(name, df, partition_by), len(partition_by))
        self._publish(name, df.schema, partitions={**old, **new})
        return self.read(name)

    def merge(self, name: str, rows: DataFrame, groups: DataFrame, key: list[str]) -> DataFrame:
        """Replace all stored rows of ``groups`` by ``rows``; stored files stay as they are.

        ``groups`` has the columns ``key``. A batch costs what it holds, however large the
        table is. Every ``MOST_LAYERS`` merges the table is written anew, so reads stay short.
        """
        if not self.complete(name):
            return self.replace(name, rows)
        version = self._current(name)
        layers = version.get("layers") or [{"rows": version["folder"]}]
        if len(layers) > MOST_LAYERS:
            self.replace(name, self.read(name))
            layers = [{"rows": self._current(name)["folder"]}]
        layer = {"rows": self._write(name, rows), "groups": self._write(name, groups.select(*key).distinct())}
        self._publish(name, rows.select(*version["schema"].fieldNames()).schema, layers=[*layers, layer], key=key)
        return self.read(name)

    def append_new(self, name: str, df: DataFrame, key: list[str]) -> None:
        """Add the rows whose key the table does not hold yet; stored files stay as they are.

        A repeated call adds only what a stopped one left out.
        """
        if not self.complete(name):
            self.replace(name, df)
            return
        fresh = df.join(self.read(name).select(*key), key, "left_anti")
        if not fresh.isEmpty():
            fresh.write.mode("append").parquet(f"{self.path(name)}/{self._current(name)['folder']}")

    def upsert(self, name: str, df: DataFrame, key: list[str]) -> DataFrame:
        """Keyed merge: rows of ``df`` replace stored rows of the same key, others are kept."""
        if not self.complete(name):
            return self.replace(name, df)
        return self.replace(name, self.read(name).join(df.select(*key), key, "left_anti").unionByName(df))

    def discard(self, name: str) -> None:
        """Delete the folders that this store itself wrote for a staging table no longer read."""
        for folder in self._made.pop(name, []):
            fs, p = self._fs(f"{self.path(name)}/{folder}")
            fs.delete(p, True)

    def read(self, name: str) -> DataFrame:
        version = self._current(name)
        schema, root = version["schema"], self.path(name)
        # Partition columns come back last from the reader; restore the written order.
        scan = lambda folder, kind=schema: self.spark.read.schema(kind).parquet(f"{root}/{folder}").select(*kind.fieldNames())
        if "folder" in version:
            return scan(version["folder"])
        if "partitions" in version:
            paths = [f"{root}/{folder}/{partition}" for partition, folder in version["partitions"].items()]
            if not paths:
                return self.spark.createDataFrame([], schema)
            return self.spark.read.schema(schema).option("basePath", root).parquet(*paths).select(*schema.fieldNames())
        first, *later = version["layers"]
        key = T.StructType([schema[c] for c in version["key"]])
        index = [scan(layer["groups"], key).withColumn("_layer", F.lit(k)) for k, layer in enumerate(later)]
        latest = functools.reduce(DataFrame.union, index).groupBy(*version["key"]).agg(F.max("_layer").alias("_layer"))
        rows = functools.reduce(DataFrame.union, [scan(layer["rows"]).withColumn("_layer", F.lit(k)) for k, layer in enumerate(later)])
        changed = rows.join(latest, [*version["key"], "_layer"], "left_semi").select(*schema.fieldNames())
        return scan(first["rows"]).join(latest, version["key"], "left_anti").select(*schema.fieldNames()).union(changed)
