"""Tables that keep the latest rows of all deliveries, in whole versions.

A delivery's rows go to a folder of their own. What belongs to the table is told
by its newest version, a small file that lists folders. A version appears at
once or not at all, and never changes, so a reader always sees one whole
version, and a writer stopped at any point leaves the table as it was. Two
writers can't publish the same version: the second one starts from the first
one's.

Compaction writes what the listed folders hold together to one folder, and
publishes a version that lists it in their place. Folders and versions of the
past stay, since a reader may still be at them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Folders that a read puts together at most, before they are compacted.
MOST_FOLDERS = 16


class CurrentTable:
    """``merge`` keeps the current ones of any rows; merging twice or in another order must change nothing."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.schema, self.merge = spark, path.rstrip("/"), schema, merge
        self._hadoop = spark._jvm.org.apache.hadoop.fs

    def version(self) -> tuple[int, list[str]]:
        """The newest version's number and its folders; 0 and none before the first delivery."""
        place = self._hadoop.Path(f"{self.path}/versions")
        files = place.getFileSystem(self.spark._jsc.hadoopConfiguration())
        names = [f.getPath().getName() for f in files.listStatus(place)] if files.exists(place) else []
        newest = max((int(n) for n in names if n.isdigit()), default=0)
        if not newest:
            return 0, []
        return newest, json.loads(self.spark.read.text(f"{self.path}/versions/{newest}", wholetext=True).first()[0])

    def _publish(self, number: int, folders: list[str]) -> bool:
        """Make ``folders`` version ``number``, unless there is one already."""
        draft = self._hadoop.Path(f"{self.path}/drafts/{uuid.uuid4().hex}")
        conf = self.spark._jsc.hadoopConfiguration()
        out = draft.getFileSystem(conf).create(draft)
        out.write(bytearray(json.dumps(folders).encode()))
        out.close()
        place = self._hadoop.Path(f"{self.path}/versions/{number}")
        place.getFileSystem(conf).mkdirs(place.getParent())
        never_over = self.spark.sparkContext._gateway.new_array(getattr(self._hadoop, "Options$Rename"), 0)
        try:
            self._hadoop.FileContext.getFileContext(draft.toUri(), conf).rename(draft, place, never_over)
        except Py4JJavaError as e:
            if "FileAlreadyExistsException" in str(e.java_exception):
                return False
            raise
        return True

    def _write(self, rows: DataFrame) -> str:
        folder = f"rows/{uuid.uuid4().hex}"
        rows.select(*self.schema.names).write.parquet(f"{self.path}/{folder}")
        return folder

    def _of(self, folders: list[str]) -> DataFrame:
        rows = self.spark.read.schema(self.schema)
        return rows.parquet(*[f"{self.path}/{f}" for f in folders]) if folders else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        """The current rows."""
        _, folders = self.version()
        return self._of(folders) if len(folders) < 2 else self.merge(self._of(folders))

    def add(self, rows: DataFrame) -> None:
        """Merge a delivery into the table. Its current rows are stored, those of all others are not touched."""
        self._append(self.merge(rows))

    def _append(self, merged: DataFrame) -> None:
        """Store a delivery's current rows in a folder of the next version."""
        folder = self._write(merged)
        while True:
            number, folders = self.version()
            if self._publish(number + 1, [*folders, folder]):
                break
        if len(folders) >= MOST_FOLDERS:
            self.compact()

    def add_new(self, rows: DataFrame) -> None:
        """As :meth:`add`, storing only rows that the table lacks; a repeated delivery stores none."""
        new = self.merge(rows)
        if self.version()[0]:
            new = new.select(*self.schema.names).subtract(self.read()).checkpoint()
            if new.isEmpty():
                return
        self._append(new)

    def compact(self) -> None:
        """Put all folders of the newest version in one, and keep those that are added meanwhile."""
        number, folders = self.version()
        if len(folders) < 2:
            return
        whole = self._write(self.merge(self._of(folders)))
        while not self._publish(number + 1, [whole, *[f for f in self.version()[1] if f not in folders]]):
            number = self.version()[0]
            if not set(folders) <= set(self.version()[1]):
                return  # compacted by another writer
