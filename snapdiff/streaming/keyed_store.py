"""Tables kept per key, current after every delivery of a stream.

Delivered rows land in parts chosen by the hash of their key. The parts that a
delivery touches are then worked out again from their first rows and everything
that has landed in them, and are written anew; other parts stay as they are. No
stored table is searched for the delivery's keys. So a key's result never
depends on how rows were split into deliveries or in which order they came, and
rows that come twice do no harm.

Layout under the root folder::

    landed/_part=P/                    every delivered row
    <table>/_version=V/_part=P/        the parts of a table that version V wrote
    _log/                              one record per version, written last

A version counts once its record exists: readers see all of it or nothing, and
a delivery that stopped midway is simply worked out again. One writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdiff.operators.diff import quote
from snapdiff.sources.tables import path_exists

PART, VERSION = "_part", "_version"
LOG = "number bigint, version string, parts array<int>, schemas map<string, string>"
#: From the landed rows of some keys and those keys' first rows of each table to their rows in it now, for as long as
#: the context is open.
Derive = Callable[[DataFrame, dict[str, DataFrame]], AbstractContextManager[dict[str, DataFrame]]]


class KeyedStore:
    """Tables under ``root`` whose rows all belong to a value of ``key`` (NULL is one)."""

    def __init__(self, spark: SparkSession, root: str, key: str) -> None:
        self.spark, self.root, self.key = spark, root.rstrip("/"), key
        self.log = []
        if path_exists(spark, f"{self.root}/_log"):
            self.log = spark.read.schema(LOG).parquet(f"{self.root}/_log").orderBy("number").collect()

    def create(self, tables: dict[str, DataFrame], parts: int = 64) -> None:
        """Store the first rows of every table; ``parts`` stays fixed.

        A delivery rewrites the parts of its keys, so a part should be small
        beside the table: about a hundred megabytes at most.
        """
        self._write(tables, list(range(parts)), {name: rows.schema.json() for name, rows in tables.items()})

    def read(self, table: str) -> DataFrame:
        """The rows of a table as they are now, read as stored."""
        return self._read(table, self._live()).drop(PART)

    def deliver(self, rows: DataFrame, derive: Derive) -> None:
        """Take in new rows and bring the parts they touch up to date."""
        rows = rows.withColumn(PART, self._part())
        parts = sorted(row[0] for row in rows.select(PART).distinct().collect())
        if not parts:
            return
        rows.write.mode("append").partitionBy(PART).parquet(f"{self.root}/landed")
        landed = self.spark.read.schema(rows.schema).parquet(f"{self.root}/landed").where(F.col(PART).isin(parts))
        names = self._schemas()
        first = {name: self._read(name, dict.fromkeys(parts, self.log[0]["version"])).drop(PART) for name in names}
        with derive(landed.drop(PART), first) as made:
            self._write({name: made[name] for name in names}, parts, names)

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(quote(self.key)), F.lit(len(self.log[0]["parts"]))).cast("int")

    def _schemas(self) -> dict[str, str]:
        return self.log[0]["schemas"]

    def _live(self) -> dict[int, str]:
        """The version that last wrote each part."""
        return {part: record["version"] for record in self.log for part in record["parts"]}

    def _read(self, table: str, live: dict[int, str]) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(self._schemas()[table])).add(VERSION, T.StringType()).add(PART, T.IntegerType())
        versions = sorted(set(live.values()))
        held = F.lit(False)
        for version in versions:
            held = held | ((F.col(VERSION) == version) & F.col(PART).isin([part for part, of in live.items() if of == version]))
        base = f"{self.root}/{table}"
        return self.spark.read.schema(schema).option("basePath", base).parquet(
            *(f"{base}/{VERSION}={version}" for version in versions)).where(held).drop(VERSION)

    def _write(self, tables: dict[str, DataFrame], parts: list[int], schemas: dict[str, str]) -> None:
        version = f"v{uuid.uuid4().hex}"
        count = len(self.log[0]["parts"]) if self.log else len(parts)
        for name, rows in tables.items():
            part = F.pmod(F.xxhash64(quote(self.key)), F.lit(count)).cast("int")
            # one file for each part, several for a large one
            rows.withColumn(PART, part).hint("rebalance", PART).write.partitionBy(PART).parquet(f"{self.root}/{name}/{VERSION}={version}")
        record = self.spark.createDataFrame([(len(self.log), version, parts, schemas)], LOG)
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/_log")
        self.log.append(record.first())
