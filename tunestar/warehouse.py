"""Warehouse tables stored as Parquet folders under one root path."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunestar.schemas import PARTITIONED, REQUIRED_COLUMNS, SIDE_TABLES, TABLES

_VERSION = re.compile(r"v(\d+)-\w+")
_DONE, _DROPPED = "_SUCCESS", "_DROPPED"
_MADE_HERE = "tunestar.table"


class Warehouse:
    """Named Parquet tables under ``root`` (any Hadoop-compatible URI).

    A table's folder holds versions. Replacing a table writes the next version, and
    readers take the last one that was written to its end, so a stopped write leaves the
    table as it was and a query may read the table it replaces. Every attempt to write a
    version has a name of its own; what is noted about a version never counts for another.

    With ``database``, tables created in that database of Spark's catalogue always show
    the current version, to every session.

    Only folders that this object wrote are ever deleted. What earlier runs left behind is
    listed by ``drop`` and ``forget_versions``, for the deployment to remove.
    """

    def __init__(self, spark: SparkSession, root: str, database: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self._written: set[str] = set()

    def _path(self, *parts: str):
        """A Hadoop path and its file system."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join(parts))
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _mark(self, *parts: str) -> None:
        path, fs = self._path(*parts)
        fs.create(path).close()

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[str]:
        """All versions in the order in which they were begun."""
        folder, fs = self._path(self.folder(name))
        found = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted((v for v in found if _VERSION.fullmatch(v)), key=lambda v: (int(_VERSION.fullmatch(v)[1]), v))

    def _has(self, name: str, version: str, marker: str) -> bool:
        path, fs = self._path(self.folder(name), version, marker)
        return fs.exists(path)

    def version(self, name: str) -> str:
        """The version readers see; empty if there is none."""
        last = next((v for v in reversed(self._versions(name)) if self._has(name, v, _DONE)), "")
        return "" if last and self._has(name, last, _DROPPED) else last

    def new_version(self, name: str) -> str:
        """A name for a version to be written, which no other attempt has."""
        last = max((int(_VERSION.fullmatch(v)[1]) for v in self._versions(name)), default=0)
        return f"v{last + 1}-{uuid.uuid4().hex[:8]}"

    def path(self, name: str, version: str | None = None) -> str:
        return f"{self.folder(name)}/{version or self.version(name)}"

    def exists(self, name: str) -> bool:
        return bool(self.version(name))

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """The table's rows; tables with a declared schema may be empty.

        With a schema of the caller's own, folders named ``column=value`` give columns too.
        """
        declared = TABLES.get(name) or SIDE_TABLES.get(name)
        reader = self.spark.read.schema(schema or declared) if schema or declared else self.spark.read
        whole = not schema and declared and name not in PARTITIONED
        return reader.option("recursiveFileLookup", bool(whole)).parquet(self.path(name))

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None, version: str | None = None) -> DataFrame:
        """Write ``df`` as the table's whole new content."""
        path = self.path(name, version or self.new_version(name))
        self._written.add(path)
        df.write.partitionBy(*partition_by or []).parquet(path)
        self._show(name)
        return self.read(name)

    def open(self, name: str) -> str:
        """Path of the current version; an empty first one if there is none."""
        if not self.exists(name):
            version = self.new_version(name)
            self._written.add(self.path(name, version))
            self._mark(self.folder(name), version, _DONE)
        return self.path(name)

    def replace_partitions(self, name: str, df: DataFrame, partition_by: list[str]) -> None:
        """Replace only the partitions present in ``df`` (dynamic overwrite).

        Spark stages the new files and swaps each partition at job commit, so
        rewriting the same partitions after a failure is safe and exact.
        """
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self.open(name))
        )
        self._show(name)

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.open(name))
        self._show(name)

    def _delete(self, name: str, versions: list[str]) -> list[str]:
        """Delete those of the versions that this object wrote; returns the paths of the others."""
        paths = [self.path(name, v) for v in versions]
        for written in self._written.intersection(paths):
            path, fs = self._path(written)
            fs.delete(path, True)
            self._written.remove(written)
            paths.remove(written)
        return paths

    def forget_versions(self, name: str) -> list[str]:
        """Keep no version but the current one; returns the paths of those that stay on disk."""
        current = self.version(name)
        return self._delete(name, [v for v in self._versions(name) if v != current])

    def drop(self, name: str) -> list[str]:
        """Drop a table and its versions; without one, nothing happens.

        From then on nothing of it can be read, and notes on its versions no longer count.
        Returns the paths of versions that stay on disk.
        """
        if self.database and self.spark.catalog.tableExists(self._full_name(name)):
            self._check_made_here(name)
            self.spark.sql(f"DROP TABLE {self._full_name(name)}")
        if not self.exists(name):
            return []
        old = [v for v in self._versions(name) if not self._has(name, v, _DROPPED)]
        dropped = self.new_version(name)
        self._mark(self.folder(name), dropped, _DROPPED)
        self._mark(self.folder(name), dropped, _DONE)
        return self._delete(name, old)

    # --- the catalogue ---------------------------------------------------------------

    def _full_name(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def _create_database(self) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")

    def _check_made_here(self, name: str) -> None:
        """Refuse to touch a table that happens to have the name of one of ours."""
        properties = {r["key"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self._full_name(name)}").collect()}
        if _MADE_HERE not in properties:
            raise ValueError(f"table {self._full_name(name)} exists and does not belong to a warehouse")

    def create(self, name: str) -> None:
        """Create a declared table, empty unless it has rows already, and name it in the catalogue."""
        self.open(name)
        if not self.database:
            return
        if self.spark.catalog.tableExists(self._full_name(name)):
            self._check_made_here(name)
        else:
            self._create_database()
            columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in TABLES[name].fields)
            # Loads are folders below the version; their names are no column of the table.
            self.spark.sql(
                f"CREATE TABLE {self._full_name(name)} ({columns}) USING parquet OPTIONS (recursiveFileLookup 'true') "
                f"LOCATION '{self.path(name)}' TBLPROPERTIES ('{_MADE_HERE}' = '{name}')"
            )
        self._show(name)

    def replace_bucketed(self, name: str, df: DataFrame, key: str, buckets: int) -> DataFrame:
        """Replace a table of the catalogue, its rows dealt out and sorted by ``key``.

        Two tables with the same number of buckets are joined on their keys without a
        shuffle, and so is a table grouped by its key.
        """
        self._create_database()
        if self.spark.catalog.tableExists(self._full_name(name)):
            self._check_made_here(name)
        path = self.path(name, self.new_version(name))
        self._written.add(path)
        rows = df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
        rows.option("path", path).mode("overwrite").saveAsTable(self._full_name(name))
        self.spark.sql(f"ALTER TABLE {self._full_name(name)} SET TBLPROPERTIES ('{_MADE_HERE}' = '{name}')")
        return self.spark.table(self._full_name(name))

    def _show(self, name: str) -> None:
        """Let the catalogue's table follow the current version."""
        if self.database and name in TABLES and self.spark.catalog.tableExists(self._full_name(name)):
            self._check_made_here(name)
            self.spark.sql(f"ALTER TABLE {self._full_name(name)} SET LOCATION '{self.path(name)}'")
            self.spark.sql(f"REFRESH TABLE {self._full_name(name)}")


def guard_required(df: DataFrame, table: str) -> DataFrame:
    """Fail the writing job on a NULL in a column the table declares required.

    Builders only emit required columns from checked or filtered inputs, so
    this guard costs nothing extra and never fires on good input.
    """
    required = {c for t, c in REQUIRED_COLUMNS if t == table}
    cols: list[Column] = []
    for name in df.columns:
        c = F.col(name)
        if name in required:
            message = F.lit(f"NULL in required column {table}.{name}")
            c = F.when(c.isNull(), F.raise_error(message)).otherwise(c)
        cols.append(c.alias(name))
    return df.select(*cols)


def required_null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, null_rows) for every declared required column."""
    parts = []
    for table in dict.fromkeys(t for t, _ in REQUIRED_COLUMNS):
        cols = [c for t, c in REQUIRED_COLUMNS if t == table]
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = F.inline(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).cast("bigint").alias("null_rows"))
            for c in cols
        ]))
        parts.append(counts.select(stacked))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
