"""Stored tables that readers see change together.

Parquet cannot be updated in place, and overwriting a table from a plan that
reads it loses its input.  Each write therefore goes to a folder of its own, and a
table is a list of such folders, its parts.  A publication, one small file, names
the parts of all tables.  Until it is there, readers see the tables of the one
before, so a load that dies between two writes changes nothing.  Parts that did
not change are named again, not copied.  Nothing is ever removed here;
``unused_folders`` lists what no publication names.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^v=(\d+)$")
_PUBLICATION = re.compile(r"^(\d+)\.json$")
_PART = "__part"
# Keys are most of a mart's bytes, and this codec halves them where the default one cannot.
COMPRESSION = "zstd"


@dataclass(frozen=True)
class Written:
    """A table as it will be once published: its columns, and the folder of each part."""

    schema: str
    parts: dict[str, str]


class TableStore:
    """Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def _names(self, path: str) -> list[str]:
        p, fs = self._fs(path)
        return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []

    def _publications(self) -> list[int]:
        found = map(_PUBLICATION.match, self._names(f"{self.root}/published"))
        return sorted((int(m.group(1)) for m in found if m), reverse=True)

    def _published(self) -> dict[str, dict]:
        """Every table of the newest publication.  One whose writer died half-way does not parse and is passed over."""
        for number in self._publications():
            p, fs = self._fs(f"{self.root}/published/{number:08d}.json")
            stream = fs.open(p)
            try:
                text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            try:
                return json.loads(text)
            except json.JSONDecodeError:
                continue
        return {}

    def tables(self) -> list[str]:
        """Names of all tables, empty ones included."""
        return sorted(self._published())

    def version(self, name: str) -> int:
        """How often the table has been published with changes; 0 if it does not exist."""
        return self._published().get(name, {"version": 0})["version"]

    def parts(self, name: str) -> dict[str, str]:
        """The folder of each part of a table."""
        return self._published().get(name, {"parts": {}})["parts"]

    def read(self, name: str) -> DataFrame | None:
        """The table as last published, or None if it does not exist."""
        entry = self._published().get(name)
        return self.read_written(Written(entry["schema"], entry["parts"])) if entry else None

    def read_written(self, table: Written) -> DataFrame:
        """A table that may not be published yet."""
        schema = StructType.fromJson(json.loads(table.schema))
        if not table.parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.root}/{folder}" for folder in table.parts.values()))

    def prepare(
        self,
        name: str,
        df: DataFrame,
        *,
        append: bool = False,
        part_by: str | None = None,
        replacing: Iterable | None = None,
        sort_by: Iterable[str] = (),
    ) -> Written:
        """Write rows for a table without showing them to readers yet.

        By default they are the whole table; with ``append`` they join its stored
        parts.  With ``part_by`` each value of that column is a part.  If
        ``replacing`` names values, only their parts are replaced, or dropped where
        there are no rows for them, and all others stay as they are.  ``sort_by``
        orders the rows inside each file, for readers that filter on these columns.
        """
        folder = f"{name}/{uuid.uuid4().hex}"
        target = f"{self.root}/{folder}"
        schema = df.schema.json()
        if part_by is None:
            df.write.parquet(target, compression=COMPRESSION)
            return Written(schema, {**(self.parts(name) if append else {}), folder: folder})
        dealt = df.withColumn(_PART, F.col(part_by)).hint("rebalance", _PART)
        dealt.sortWithinPartitions(_PART, *sort_by).write.partitionBy(_PART).parquet(target, compression=COMPRESSION)
        new = {n.split("=", 1)[1]: f"{folder}/{n}" for n in self._names(target) if n.startswith(f"{_PART}=")}
        if replacing is None:
            return Written(schema, new)
        touched = {str(value) for value in replacing}
        kept = {part: path for part, path in self.parts(name).items() if part not in touched}
        return Written(schema, kept | new)

    def publish(self, tables: dict[str, Written]) -> None:
        """Show readers all the given tables at once; the other tables stay as they are.

        Two loads that publish at the same time do not overwrite each other: the
        second one fails.
        """
        if not tables:
            return
        record = self._published()
        for name, table in tables.items():
            version = record.get(name, {"version": 0})["version"] + 1
            record[name] = {"version": version, "schema": table.schema, "parts": table.parts}
        number = max(self._publications(), default=0) + 1
        p, fs = self._fs(f"{self.root}/published/{number:08d}.json")
        stream = fs.create(p, False)
        try:
            stream.write(bytearray(json.dumps(record).encode()))
        finally:
            stream.close()

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Replace one table and return it read back."""
        self.publish({name: self.prepare(name, df)})
        return self.read(name)

    def create(self, schemas: dict[str, StructType]) -> list[str]:
        """Declare those of the tables that do not exist yet, without rows; returns their names."""
        known = self._published()
        missing = {name: Written(schema.json(), {}) for name, schema in schemas.items() if name not in known}
        self.publish(missing)
        return list(missing)

    def register(self, prefix: str = "") -> list[str]:
        """Make every table readable as ``spark.table(prefix + name)`` in this session, as it is published now."""
        names = []
        for name, entry in self._published().items():
            self.read_written(Written(entry["schema"], entry["parts"])).createOrReplaceTempView(prefix + name)
            names.append(prefix + name)
        return sorted(names)

    def unused_folders(self) -> list[str]:
        """Folders under the root that the newest publication does not name, for whoever cleans up."""
        tables = self._published()
        used = {"/".join(folder.split("/")[:2]) for entry in tables.values() for folder in entry["parts"].values()}
        return [f"{self.root}/{t}/{n}" for t in tables for n in self._names(f"{self.root}/{t}") if f"{t}/{n}" not in used]


class BatchStore:
    """Tables versioned by micro-batch: version ``n`` is the state after batch ``n - 1``.

    A retried micro-batch finds its version already committed and leaves it as
    it is; a write that died before committing is ignored by readers and the
    retry writes a fresh attempt next to it.  Results are therefore exactly
    once, whatever the number of attempts.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._tables = TableStore(spark, root)

    def _committed_attempt(self, name: str, version: int) -> str | None:
        base = f"{self.root}/{name}/v={version:06d}"
        p, fs = self._tables._fs(base)
        if not fs.exists(p):
            return None
        for status in sorted(fs.listStatus(p), key=lambda s: s.getPath().getName()):
            path = f"{base}/{status.getPath().getName()}"
            if self._tables._exists(f"{path}/_SUCCESS"):
                return path
        return None

    def _committed(self, name: str, at_most: int | None) -> dict[int, str]:
        """Folders of the committed versions not above ``at_most``, oldest first."""
        p, fs = self._tables._fs(f"{self.root}/{name}")
        if not fs.exists(p):
            return {}
        found = [_VERSION.match(status.getPath().getName()) for status in fs.listStatus(p)]
        versions = sorted(int(m.group(1)) for m in found if m)
        paths = {v: self._committed_attempt(name, v) for v in versions if at_most is None or v <= at_most}
        return {v: path for v, path in paths.items() if path is not None}

    def newest(self, name: str, at_most: int | None = None) -> int | None:
        """The newest committed version not above ``at_most``."""
        return max(self._committed(name, at_most), default=None)

    def read(self, name: str, at_most: int | None = None) -> DataFrame | None:
        """The table at its newest committed version not above ``at_most``."""
        paths = list(self._committed(name, at_most).values())
        return self.spark.read.parquet(paths[-1]) if paths else None

    def read_all(self, name: str, after: int = 0, at_most: int | None = None) -> DataFrame | None:
        """The rows of all committed versions above ``after`` and not above ``at_most``."""
        paths = [path for v, path in self._committed(name, at_most).items() if v > after]
        return self.spark.read.parquet(*paths) if paths else None

    def write(self, name: str, version: int, df: DataFrame) -> DataFrame:
        """Commit ``df`` as ``version`` unless that version is already committed."""
        done = self._committed_attempt(name, version)
        if done is None:
            done = f"{self.root}/{name}/v={version:06d}/a={uuid.uuid4().hex[:12]}"
            df.write.mode("errorifexists").parquet(done, compression=COMPRESSION)
        return self.spark.read.parquet(done)

