"""A Parquet table that changes by switching to a new version.

Rows are stored by part (column ``_part``). A change writes the parts it touches into a folder of its own and
then one small file that lists where every part now is. Readers go by the newest such list, so a change that
stops before its list is written changes nothing, and a running query keeps its files. Folders of
earlier versions stay until an operator removes them."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.fs, lists = self._at("_lists")
        names = [f.getPath().getName() for f in self.fs.listStatus(lists)] if self.fs.exists(lists) else []
        self.version = max((int(n.removesuffix(".json")) for n in names if n.endswith(".json")), default=0)
        newest = json.loads(spark.read.text(f"{self.path}/_lists/{self.version}.json", wholetext=True).first()[0]) if self.version else {}
        self.parts: dict[str, str] = newest.get("parts", {})
        self.settings: dict = newest.get("settings", {})
        self.schema = T.StructType.fromJson(newest["schema"]) if newest else None

    def _at(self, name: str):
        p = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """All rows, or those of some parts, of which only the files are read."""
        folders = [f"{self.path}/{self.parts[p]}/_part={p}" for p in (self.parts if parts is None else parts) if p in self.parts]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*folders).select(*self.schema.names)

    def replace(self, rows: DataFrame, parts: Iterable[str], settings: dict | None = None) -> None:
        """Put ``rows``, which have a ``_part``, in place of all rows of ``parts``."""
        folder = f"_version={self.version + 1}-{uuid.uuid4().hex[:8]}"
        # Few files for each part, and more tasks for a part that is too large for one.
        rows.hint("rebalance", "_part").write.partitionBy("_part").parquet(f"{self.path}/{folder}")
        fs, written = self._at(folder)
        new = {name.removeprefix("_part="): folder for f in fs.listStatus(written) if (name := f.getPath().getName()).startswith("_part=")}
        gone = set(parts)
        self.switch({"parts": {p: f for p, f in self.parts.items() if p not in gone} | new, "settings": settings or self.settings, "schema": json.loads(rows.schema.json())})

    def switch(self, newest: dict) -> None:
        """Write the next list of parts under another name, then rename it, which happens at once or not at all."""
        fs, draft = self._at(f"_lists/.{uuid.uuid4().hex}")
        out = fs.create(draft)
        out.write(bytearray(json.dumps(newest).encode()))
        out.close()
        _, final = self._at(f"_lists/{self.version + 1}.json")
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"{self.path} was changed by someone else; merge again")
        self.__init__(self.spark, self.path)
