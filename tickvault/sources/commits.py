"""Parquet tables whose partitions are added to and replaced in whole commits.

Rows go to a folder of their own, ``<table>/commit=<name>/<key>=<value>/``, which readers do not see until the
commit is recorded in ``<table>/_commits/``. A record is one small file, created only if no other has its number,
and says which partitions the commit replaces. So a write appears whole or not at all, a stop midway leaves the
table as it was, and of two writers that started from the same state one fails. Files are never changed or
deleted: whoever reads the table goes on reading the state that was current at the start.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tickvault.session import create_text, list_children, path_exists, read_text

ALL = "*"


class ConcurrentWrite(RuntimeError):
    """Raised when another writer committed to the table first. Nothing was changed."""


@dataclass
class Staged:
    """Rows that are written but not yet part of the table, and the number of commits they were worked out from."""

    name: str
    after: int


class CommittedTable:
    """The table at ``path`` with the columns ``schema``, partitioned by the column ``key``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: StructField):
        self.spark, self.path, self.schema, self.key = spark, path.rstrip("/"), schema, key

    def exists(self) -> bool:
        return path_exists(self.spark, f"{self.path}/_commits")

    def create(self) -> None:
        """Makes an empty table, or leaves an existing one alone."""
        create_text(self.spark, self._record(0), json.dumps({"name": None, "replaces": []}))

    def version(self) -> int:
        """How many commits the table has."""
        return len(list_children(self.spark, f"{self.path}/_commits"))

    def stage(self, rows: DataFrame, after: int | None = None) -> Staged:
        """Writes ``rows`` beside the table. ``after`` is the version they were worked out from, if not the current."""
        staged = Staged(uuid.uuid4().hex, self.version() if after is None else after)
        rows.select(*self.schema.names, self.key.name).write.partitionBy(self.key.name).parquet(self._folder(staged.name))
        return staged

    def staged_rows(self, staged: Staged) -> DataFrame:
        folder = self._folder(staged.name)
        return self._files([f"{folder}/{child}" for child in list_children(self.spark, folder)])

    def publish(self, staged: Staged, replaces: list | str = ()) -> None:
        """Makes staged rows part of the table, in place of the partitions ``replaces`` (or ``ALL``).

        Fails if the table has changed since the version that the rows were worked out from.
        """
        replaced = [ALL] if replaces == ALL else [str(value) for value in replaces]
        record = json.dumps({"name": staged.name, "replaces": replaced})
        if not create_text(self.spark, self._record(staged.after), record):
            raise ConcurrentWrite(f"another writer changed {self.path} first; nothing was written")

    def current(self) -> list[tuple[str, str]]:
        """``(partition, folder)`` of everything that is part of the table now.

        Records are read from the newest back to the last that replaced everything.
        """
        found, hidden = [], set()
        for number in reversed(range(self.version())):
            commit = json.loads(read_text(self.spark, self._record(number)))
            folder = self._folder(commit["name"] or "")
            for child in list_children(self.spark, folder) if commit["name"] else []:
                name, _, value = child.partition("=")
                if name == self.key.name and unquote(value) not in hidden:
                    found.append((unquote(value), f"{folder}/{child}"))
            if ALL in commit["replaces"]:
                break
            hidden |= set(commit["replaces"])
        else:
            # Partitions that lie in the folder itself are older than all commits.
            for child in list_children(self.spark, self.path):
                name, _, value = child.partition("=")
                if name == self.key.name and unquote(value) not in hidden:
                    found.append((unquote(value), f"{self.path}/{child}"))
        return found[::-1]

    def replaced(self) -> set[str]:
        """The partitions that some commit has replaced; ``ALL`` stands for every one."""
        records = (json.loads(read_text(self.spark, self._record(i))) for i in range(self.version()))
        return {value for record in records for value in record["replaces"]}

    def read(self, partitions: list | None = None) -> DataFrame:
        """All rows with the key column, or those of some ``partitions`` only."""
        wanted = None if partitions is None else {str(value) for value in partitions}
        return self._files([folder for value, folder in self.current() if wanted is None or value in wanted])

    def _record(self, number: int) -> str:
        return f"{self.path}/_commits/{number:010d}.json"

    def _folder(self, name: str) -> str:
        return f"{self.path}/commit={name}"

    def _files(self, folders: list[str]) -> DataFrame:
        schema = StructType([*self.schema.fields, self.key])
        found = self.spark.createDataFrame([], schema)
        for committed, more in ((True, [StructField("commit", StringType())]), (False, [])):
            if own := [folder for folder in folders if folder.startswith(self._folder("")) == committed]:
                reader = self.spark.read.schema(StructType([*schema.fields, *more])).option("basePath", self.path)
                part = reader.parquet(*own).select(*schema.names)
                found = part if len(own) == len(folders) else found.union(part)
        return found
