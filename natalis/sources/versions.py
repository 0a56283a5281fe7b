"""Tables with versions: rows are added, replaced and removed while readers keep a whole table.

A version is a manifest that lists layers of Parquet files. A layer adds rows and may remove
older ones by key. Files are written first and the manifest last, under a name that can be
taken only once: a writer that stops midway leaves the current version as it was, and of two
writers at the same time one is refused.
"""

from __future__ import annotations

import json
import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from natalis.operators.joins import join_small

# Removed keys that are broadcast when a table is read.
MAX_BROADCAST_ROWS = 200_000
# Layers a table may have before a change writes it anew as one.
MAX_LAYERS = 12


class ConcurrentChange(RuntimeError):
    """Another writer has published a version in the meantime."""


class VersionedTable:
    """A table at ``path`` whose rows are replaced by the columns ``key``."""

    def __init__(self, spark: SparkSession, path: str, key: list[str]):
        self.spark, self.path, self.key = spark, path, key
        jvm = spark.sparkContext._jvm
        self._hadoop = jvm.org.apache.hadoop.fs
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._hadoop.Path(path).getFileSystem(conf)
        self._context = self._hadoop.FileContext.getFileContext(self._fs.makeQualified(self._hadoop.Path(path)).toUri(), conf)

    def _place(self, *parts: str):
        return self._fs.makeQualified(self._hadoop.Path(os.path.join(self.path, *parts)))

    def versions(self) -> list[int]:
        folder = self._place("versions")
        if not self._fs.exists(folder):
            return []
        names = [f.getPath().getName() for f in self._fs.listStatus(folder)]
        return sorted(int(n) for n in names if n.isdigit())

    def manifest(self, version: int | None = None) -> dict:
        """Layers and properties of a version, by default the latest; empty before the first."""
        known = self.versions()
        if version is None and not known:
            return {"version": 0, "layers": [], "properties": {}}
        path = self._place("versions", str(version or known[-1])).toString()
        return json.loads(self.spark.read.text(path, wholetext=True).first()[0])

    def read(self, version: int | None = None) -> DataFrame | None:
        """The rows of a version, by default the latest; None before the first."""
        return self._rows(self.manifest(version)["layers"])

    def _rows(self, layers: list[dict]) -> DataFrame | None:
        rows, removed = None, None
        for layer in reversed(layers):
            own = self.spark.read.parquet(os.path.join(self.path, layer["rows"]))
            own = own if removed is None else join_small(own, removed, self.key, "left_anti", MAX_BROADCAST_ROWS)
            rows = own if rows is None else rows.unionByName(own)
            if layer["removed"]:
                keys = self.spark.read.parquet(os.path.join(self.path, layer["removed"]))
                removed = keys if removed is None else removed.union(keys).distinct()
        return rows

    def store(self, rows: DataFrame) -> str:
        """Write rows that a later version may refer to; returns their place in the table."""
        place = os.path.join("data", uuid.uuid4().hex)
        rows.write.parquet(os.path.join(self.path, place))
        return place

    def commit(self, base: dict, rows: DataFrame, removed: DataFrame | None = None, **properties) -> dict:
        """Publish the version after the manifest ``base``: its rows but for the ``removed``
        keys, and ``rows``. Properties are kept from ``base`` where none are given."""
        layer = {"rows": self.store(rows), "removed": None if removed is None else self.store(removed.select(*self.key).distinct())}
        layers = [*base["layers"], layer]
        if len(layers) > MAX_LAYERS:
            layers = [{"rows": self.store(self._rows(layers)), "removed": None}]
        new = {"version": base["version"] + 1, "layers": layers, "properties": base["properties"] | properties}
        draft, final = self._place("drafts", uuid.uuid4().hex), self._place("versions", str(new["version"]))
        self._fs.mkdirs(self._place("versions"))
        out = self._fs.create(draft)
        out.write(json.dumps(new).encode())
        out.close()
        try:
            # Unlike a plain move, this fails if the name is taken.
            self._context.rename(draft, final, self.spark.sparkContext._gateway.new_array(self._hadoop.Options.Rename, 0))
        except Py4JJavaError as error:
            if new["version"] in self.versions():
                raise ConcurrentChange(f"{self.path} has got a version {new['version']} already") from error
            raise
        return new
