"""Publishing tables into the layered warehouse (raw, staging, marts).

A table is published in two steps:

1. the DataFrame is written, complete, to a fresh version folder
   ``<root>/<layer>/<table>/v-<version>``; Spark's output committer only
   makes files visible when the write job commits;
2. the catalog table ``<layer>.<table>`` is pointed at that folder with one
   metadata operation (``CREATE TABLE`` the first time, ``ALTER TABLE ... SET
   LOCATION`` afterwards).

Readers therefore see either the complete previous version or the complete
new one. A failed or interrupted write leaves the previous version in place
and readable, and a rerun simply writes another version, so reruns are
idempotent. Superseded version folders are kept; retiring them is left to the
operator's storage retention policy.

A partitioned table keeps its partitions in the catalog, each with a version
folder of its own. Replacing some partitions writes them to a new folder and
points just their catalog entries at it, so a reader sees the old or the new
rows of each partition, and files that a running query reads stay in place.

The warehouse root comes from the session: ``salesmart.warehouse.dir`` if
set, else a folder inside the cluster's shared ``spark.checkpoint.dir``,
else the session's ``spark.sql.warehouse.dir``.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Iterable
from typing import TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LAYERS = ("raw", "staging", "marts")
# How folders and the catalog write a partition key without a value.
NO_VALUE = ("__HIVE_DEFAULT_PARTITION__", "null")
T = TypeVar("T")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by the session."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "No shared folder configured: set spark.checkpoint.dir "
            "(or salesmart.warehouse.dir) on the session"
        )
    return path.rstrip("/")


def warehouse_root(spark: SparkSession, root: str | None = None) -> str:
    """Where published tables live.

    In order: an explicit root, ``salesmart.warehouse.dir``, a folder in the
    shared ``spark.checkpoint.dir``, and finally the session's own
    ``spark.sql.warehouse.dir``.
    """
    if root:
        return root.rstrip("/")
    conf = spark.conf.get("salesmart.warehouse.dir", None)
    if conf:
        return conf.rstrip("/")
    try:
        return shared_dir(spark) + "/salesmart-warehouse"
    except RuntimeError:
        return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/salesmart"


def new_version() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def with_retries(step: Callable[[], T], retries: int = 2, pause_s: float = 1.0) -> T:
    """Run a step, retrying a failure up to `retries` more times."""
    for attempt in range(retries + 1):
        try:
            return step()
        except Exception:
            if attempt == retries:
                raise
            time.sleep(pause_s * (attempt + 1))
    raise AssertionError("unreachable")


class Warehouse:
    """Catalog namespaces raw, staging and marts backed by versioned folders."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = warehouse_root(spark, root)

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def ensure_namespace(self, layer: str) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{self.root}/{layer}'"
        )

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{layer}.{name}")

    def table(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(f"{layer}.{name}")

    def point(self, layer: str, name: str, location: str) -> None:
        """Make `<layer>.<name>` read from `location` (one catalog operation).

        A table that exists gets the folder's columns first: should the switch
        stop there, the old files still read, with NULL in added columns.
        """
        self.ensure_namespace(layer)
        qualified = f"{layer}.{name}"
        if self.exists(layer, name):
            self._set_columns(layer, name, self.spark.read.parquet(location).schema)
            self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
        else:
            self.spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{location}'")
        self.spark.sql(f"REFRESH TABLE {qualified}")

    def _set_columns(self, layer: str, name: str, found: StructType) -> None:
        """Give a published table the columns that its new version has.

        The table stays readable meanwhile. SQL can only add columns, so the
        catalog is told directly.
        """
        if found.simpleString() == self.table(layer, name).schema.simpleString():
            return
        catalog = self.spark._jsparkSession.sharedState().externalCatalog()
        schema = self.spark._jvm.org.apache.spark.sql.types.DataType.fromJson(found.json())
        catalog.alterTableSchema(layer, name, schema)

    def publish(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: list[str] | None = None,
    ) -> int:
        """Write a complete new version of a table, then switch readers to it.

        Returns the number of rows written, counted while writing. A
        partitioned table switches partition by partition.
        """
        obs = Observation(f"rows_{name}")
        counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        if partition_by:
            before = self.partitions(layer, name) if self.exists(layer, name) else set()
            self.replace_partitions(counted, layer, name, partition_by, emptied=before)
        else:
            location = f"{self.path(layer, name)}/v-{new_version()}"
            counted.write.mode("errorifexists").parquet(location)
            self.point(layer, name, location)
        return int(obs.get["rows"])

    def partitions(self, layer: str, name: str) -> set[tuple[int | None, ...]]:
        """The key values of a partitioned table's partitions."""
        shown = self.spark.sql(f"SHOW PARTITIONS {layer}.{name}").collect()
        values = [[part.split("=", 1)[1] for part in r.partition.split("/")] for r in shown]
        return {tuple(None if v in NO_VALUE else int(v) for v in row) for row in values}

    def replace_partitions(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: list[str],
        emptied: Iterable[tuple[int | None, ...]] = (),
    ) -> DataFrame:
        """Replace the partitions present in `df`; the others keep their files.

        Partition keys are whole numbers. Those in `emptied` that `df` has no
        rows for leave the table. The table is made if it doesn't exist.
        Returns the rows written, read back from their new files.
        """
        location = f"{self.path(layer, name)}/v-{new_version()}"
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(location)
        data = [f for f in df.schema if f.name not in partition_by]
        schema = StructType(data + [df.schema[k] for k in partition_by])
        written = self.spark.read.schema(schema).parquet(location)
        found = {tuple(r) for r in written.select(*partition_by).distinct().collect()}

        table = f"{layer}.{name}"
        self.ensure_namespace(layer)
        if self.exists(layer, name):
            self._set_columns(layer, name, schema)
        else:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
            keys = ", ".join(f"`{k}`" for k in partition_by)
            self.spark.sql(
                f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY ({keys}) "
                f"LOCATION '{self.path(layer, name)}'"
            )

        def spec(values: tuple) -> str:
            pairs = (f"`{k}`={'null' if v is None else v}" for k, v in zip(partition_by, values))
            return f"PARTITION ({', '.join(pairs)})"

        def folder(values: tuple) -> str:
            pairs = (f"{k}={NO_VALUE[0] if v is None else v}" for k, v in zip(partition_by, values))
            return f"'{location}/{'/'.join(pairs)}'"

        present = self.partitions(layer, name)
        for values in found & present:
            self.spark.sql(f"ALTER TABLE {table} {spec(values)} SET LOCATION {folder(values)}")
        if added := found - present:
            new = " ".join(f"{spec(v)} LOCATION {folder(v)}" for v in added)
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {new}")
        if gone := (set(emptied) - found) & present:
            self.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(map(spec, gone))}")
        self.spark.sql(f"REFRESH TABLE {table}")
        return written
