"""Numbered records in a folder, of which the last one counts.

A record is written under another name and then renamed, which file systems do at
once: readers see the record before or the new one, whole, and never a part of it.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import SparkSession


class CommitConflict(RuntimeError):
    """Another writer has added the record that this one was about to add."""


class CommitLog:
    """Records ``1.json``, ``2.json`` and so on, on any file system Spark reaches."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder, self._jvm = folder, spark._jvm
        self._files = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(os.path.join(self.folder, name) if name else self.folder)

    def numbers(self) -> list[int]:
        """The numbers of all records, in order."""
        if not self._files.exists(self._path("")):
            return []
        names = [status.getPath().getName() for status in self._files.listStatus(self._path(""))]
        return sorted(int(name[:-5]) for name in names if name.endswith(".json") and name[:-5].isdigit())

    def latest(self) -> int | None:
        return max(self.numbers(), default=None)

    def read(self, number: int) -> dict:
        stream = self._files.open(self._path(f"{number}.json"))
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def append(self, record: dict, after: int | None) -> int:
        """Add the record that follows number ``after`` (None: the first one)."""
        number = (after or 0) + 1
        draft, final = self._path(f".{uuid.uuid4().hex}.draft"), self._path(f"{number}.json")
        stream = self._files.create(draft, False)
        try:
            stream.write(bytearray(json.dumps(record), "utf-8"))
        finally:
            stream.close()
        if self._files.exists(final) or not self._files.rename(draft, final):
            raise CommitConflict(f"{final} exists: the table was written by another job meanwhile")
        return number
