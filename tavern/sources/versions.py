"""Tables made of a versioned list of Parquet folders.

Every write goes to a folder of its own, which counts only once a new version of
the table's list names it.  A version is published whole or not at all, and two
writers cannot publish the same one: the slower one applies its change to the
other's version.  So batch runs, streams and compaction can write to one table
at the same time, and readers see one complete version.  Folders that the latest
version no longer names stay for readers that still use them.
"""

from __future__ import annotations

import json
import threading
import uuid
import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Within one application, looking for a version and publishing it is one step; between applications the
# file system's rename is, on stores where it fails if the target exists.
_PUBLISHING = threading.RLock()


def drop_relation(spark: SparkSession, name: str) -> None:
    """Drop the table or view ``name`` if there is one.  Files of external tables stay."""
    found = [t.tableType for t in spark.catalog.listTables(pattern=name) if t.name == name and not t.isTemporary]
    if found:
        spark.sql(f"DROP {'VIEW' if found[0] == 'VIEW' else 'TABLE'} IF EXISTS {name}")


class VersionedTable:
    """Table ``name`` with its folders and versions under ``root/name``.

    A version is a dictionary: number, schema, folders (names), done (the last
    batch of each writer) and notes, which belong to the jobs that write.
    """

    def __init__(self, spark: SparkSession, name: str, root: str) -> None:
        self.spark, self.name, self.path = spark, name, f"{root}/{name}"

    def _file_system(self, path: str) -> tuple[object, object]:
        where = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return where.getFileSystem(self.spark._jsc.hadoopConfiguration()), where

    def version(self) -> dict:
        """The latest version; number 0, without folders, before the first."""
        fs, folder = self._file_system(f"{self.path}/versions")
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        published = sorted(n for n in names if n.endswith(".json") and n[0].isdigit())
        if not published:
            return {"number": 0, "schema": None, "folders": [], "done": {}, "notes": {}}
        stream = fs.open(self._file_system(f"{self.path}/versions/{published[-1]}")[1])
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _publish(self, version: dict) -> bool:
        fs, draft = self._file_system(f"{self.path}/versions/.{uuid.uuid4().hex}")
        final = self._file_system(f"{self.path}/versions/{version['number']:012d}.json")[1]
        out = fs.create(draft)
        out.write(bytearray(json.dumps(version).encode()))
        out.close()
        with _PUBLISHING:
            return not fs.exists(final) and fs.rename(draft, final)

    def commit(self, change: Callable[[dict], dict | None]) -> dict:
        """Publish what ``change`` makes of the latest version; None leaves it as it is."""
        while True:
            latest = self.version()
            changed = change(latest)
            if changed is None:
                return latest
            changed = latest | changed | {"number": latest["number"] + 1}
            if self._publish(changed):
                self.register()
                return changed

    def write_folder(self, rows: DataFrame) -> str:
        """Write rows to a new folder, which is not yet part of the table."""
        folder = uuid.uuid4().hex
        rows.write.option("compression", "snappy").parquet(f"{self.path}/data/folder={folder}")
        return folder

    def append(self, rows: DataFrame, writer: str | None = None, batch: int = 0, notes: dict | None = None) -> None:
        """Add rows.  A batch that ``writer`` has already added, as after a restart, is left out."""
        if writer and self.version()["done"].get(writer, -1) >= batch:
            return
        folder = self.write_folder(rows)

        def added(version: dict) -> dict | None:
            if writer and version["done"].get(writer, -1) >= batch:
                return None
            return {"schema": rows.schema.jsonValue(), "folders": [*version["folders"], folder], "notes": version["notes"] | (notes or {}),
                    "done": version["done"] | ({writer: batch} if writer else {})}

        self.commit(added)

    def declare(self, schema: StructType) -> None:
        """Make the table readable before anything is added."""
        self.commit(lambda version: None if version["schema"] else {"schema": schema.jsonValue()})
        self.register()

    def read(self, version: dict | None = None) -> DataFrame:
        """All rows of a version, the latest by default.  Columns that a folder lacks are null."""
        version = version or self.version()
        schema = StructType.fromJson(version["schema"])
        paths = [f"{self.path}/data/folder={f}" for f in version["folders"]]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def register(self) -> None:
        """Show the latest version under the table's name in the catalog, in one catalog operation."""
        with _PUBLISHING:
            version = self.version()
            schema = StructType.fromJson(version["schema"])
            names = ", ".join(f"`{f.name}`" for f in schema)
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
            # The view reads a table over all folders, one for each form that the columns ever had.
            files = f"{self.name}_folders_{zlib.crc32((self.path + columns).encode()):08x}"
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {files} ({columns}, folder STRING) USING parquet PARTITIONED BY (folder) "
                           f"LOCATION '{self.path}/data'")
            known = {r[0].removeprefix("folder=") for r in self.spark.sql(f"SHOW PARTITIONS {files}").collect()}
            new = " ".join(f"PARTITION (folder = '{f}')" for f in version["folders"] if f not in known)
            if new:
                self.spark.sql(f"ALTER TABLE {files} ADD IF NOT EXISTS {new}")
            if any(t.name == self.name and t.tableType != "VIEW" for t in self.spark.catalog.listTables(pattern=self.name)):
                drop_relation(self.spark, self.name)
            listed = ", ".join(f"'{f}'" for f in version["folders"]) or "NULL"
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS SELECT {names} FROM {files} WHERE folder IN ({listed})")

    def size(self, folder: str) -> int:
        fs, path = self._file_system(f"{self.path}/data/folder={folder}")
        return fs.getContentSummary(path).getLength()

    def compact(self, file_bytes: int = 256 << 20) -> None:
        """Rewrite the table into files of about ``file_bytes``, also while others add to it.

        What is added meanwhile stays in its own folders beside the new one.
        """
        version = self.version()
        old = set(version["folders"])
        if not old:
            return
        files = max(1, -(-sum(map(self.size, old)) // file_bytes))
        # Each new file takes whole pieces of old ones, which stay compressed on their way, unlike rows in a shuffle.
        folder = self.write_folder(self.read(version).coalesce(files))
        # If another compaction came first, its rows stand and these are not used.
        self.commit(lambda now: {"folders": [folder, *(f for f in now["folders"] if f not in old)]} if old <= set(now["folders"]) else None)
