"""Tables kept in parts, of which several change at once.

Each part of a table, such as a month, is a folder of its own. A version lists the folders
that are valid together, and is written last: readers see all tables as they were before a
change or after it, and a run that stops half way has changed nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import PACKED, finished_folders, names_in, remove

_PART = "__part"


class Version:
    """The tables under ``root`` as of version ``number`` (the newest one if None; 0 is empty).

    ``replace`` writes parts of a table and shows them in this object alone, until
    ``commit`` makes it the next version.
    """

    def __init__(self, spark: SparkSession, root: str, number: int | None = None):
        self.spark, self.root = spark, root
        self.number = max(map(int, finished_folders(spark, f"{root}/versions")), default=0) if number is None else number
        rows = spark.read.schema("name string, part string, folder string, load string").json(self._path(self.number)).collect() if self.number else []
        self.load = rows[0]["load"] if rows else None  # a row per table and part
        self.folders = {(r["name"], r["part"]): r["folder"] for r in rows}

    def _path(self, number: int) -> str:
        return f"{self.root}/versions/{number:08d}"

    def parts(self, name: str) -> set[str]:
        return {part for table, part in self.folders if table == name}

    def read(self, name: str, parts: Iterable[str] | None = None) -> DataFrame | None:
        """The table, or only some ``parts`` of it, without listing any other; None if there are none."""
        wanted = self.parts(name) if parts is None else self.parts(name) & set(parts)
        return self.spark.read.parquet(*sorted(f"{self.root}/{self.folders[name, p]}" for p in wanted)) if wanted else None

    def replace(self, name: str, rows: DataFrame, part: Column, parts: Iterable[str]) -> None:
        """Let ``rows`` be all there is in ``parts`` of the table; ``part`` tells where each belongs."""
        written = self._write(name, rows, part)
        self.drop(name, parts)
        self.folders |= written

    def merge(self, name: str, rows: DataFrame, part: Column, merged: Callable[[DataFrame, DataFrame], DataFrame]) -> set[str]:
        """Add ``rows`` to the table and return the parts that they are in. In parts that are
        there already, ``merged`` makes the new rows from the stored and the added ones."""
        added = self._write(name, rows, part)
        both = added.keys() & self.folders.keys()
        if both:
            stored, new = (self.spark.read.parquet(*sorted(f"{self.root}/{folders[k]}" for k in both)) for folders in (self.folders, added))
            self.replace(name, merged(stored, new), part, [p for _, p in both])
        self.folders |= {k: folder for k, folder in added.items() if k not in both}
        for k in both:  # written above, and now part of the merged rows
            remove(self.spark, f"{self.root}/{added[k]}")
        return {p for _, p in added}

    def _write(self, name: str, rows: DataFrame, part: Column) -> dict[tuple[str, str], str]:
        folder = f"{name}/{uuid.uuid4().hex}"
        rows.withColumn(_PART, part).hint("rebalance", _PART).write.options(**PACKED).partitionBy(_PART).parquet(f"{self.root}/{folder}")
        return {(name, found[len(_PART) + 1:]): f"{folder}/{found}"
                for found in names_in(self.spark, f"{self.root}/{folder}") if found.startswith(f"{_PART}=")}

    def drop(self, name: str, parts: Iterable[str]) -> None:
        """Leave ``parts`` of the table out. Their files stay for readers of earlier versions."""
        for old in parts:
            self.folders.pop((name, old), None)

    def commit(self, load: str) -> Version:
        """Make this the next version. Fails if another run has made one meanwhile."""
        rows = [(name, part, folder, load) for (name, part), folder in sorted(self.folders.items())]
        self.spark.createDataFrame(rows, "name string, part string, folder string, load string").coalesce(1) \
            .write.mode("errorifexists").json(self._path(self.number + 1))
        return Version(self.spark, self.root, self.number + 1)
