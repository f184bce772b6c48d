"""A table of results that can be merged, kept up to date by a stream.

Each micro-batch adds one folder:

    {root}/b=<batch>/<attempt>/...

So that reads stay cheap, a batch also takes in some of the folders before it:
those of as many batches as the largest power of two that divides its number,
counted from 1. After n batches a reader merges at most log2(n) folders, and a
row is rewritten at most log2(n) times.

A folder counts once Spark's ``_SUCCESS`` marker is there, and a batch that is
run again after a stop is skipped if its folder counts. So no batch is lost or
taken twice, wherever the stream stops.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clientela.sources import fs


def _span(batch: int) -> int:
    """How many batches the folder of ``batch`` holds, itself included."""
    return (batch + 1) & -(batch + 1)


class MergedTable:
    """Rows of ``schema`` at ``root``; ``merge`` reduces rows of several batches to one per key.

    ``merge`` must not depend on the order or grouping of its input. The table
    belongs to one stream: its checkpoint numbers the batches.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.root, self.schema, self.merge = spark, root.rstrip("/"), schema, merge
        # Folders that this object wrote; it deletes no others.
        self._written: dict[int, str] = {}

    def _folder(self, batch: int) -> str | None:
        base = f"{self.root}/b={batch:012d}"
        return next((f"{base}/{a}" for a in fs.child_dirs(self.spark, base) if fs.is_committed(self.spark, f"{base}/{a}")), None)

    def _folders(self, first: int, last: int) -> dict[int, str]:
        """The folders that together hold the batches from ``first`` to ``last``."""
        found = {}
        while last >= first:
            found[last] = self._folder(last)
            if found[last] is None:
                raise FileNotFoundError(f"batch {last} is missing below {self.root}; does the table belong to this checkpoint?")
            last -= _span(last)
        return found

    def _merged(self, rows: DataFrame | None, folders: list[str]) -> DataFrame:
        stored = self.spark.read.schema(self.schema).parquet(*folders) if folders else None
        if stored is None:
            return rows
        return self.merge(stored if rows is None else rows.unionByName(stored)).select(*self.schema.fieldNames())

    def add(self, rows: DataFrame, batch: int) -> None:
        """Take in the rows of a micro-batch, one per key."""
        if self._folder(batch):
            return
        older = self._folders(batch + 1 - _span(batch), batch - 1)
        path = f"{self.root}/b={batch:012d}/{uuid.uuid4().hex}"
        self._merged(rows.select(*self.schema.fieldNames()), list(older.values())).write.parquet(path)
        self._written[batch] = path
        for number in set(older) & set(self._written):
            fs.delete_tree(self.spark, self._written.pop(number))

    def read(self) -> DataFrame:
        """The merged rows of all batches so far."""
        batches = [int(b[2:]) for b in fs.child_dirs(self.spark, self.root) if b.startswith("b=")]
        last = next((b for b in sorted(batches, reverse=True) if self._folder(b)), None)
        if last is None:
            return self.spark.createDataFrame([], self.schema)
        return self._merged(None, list(self._folders(0, last).values()))
