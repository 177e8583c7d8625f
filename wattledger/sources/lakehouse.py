"""A namespace of four schemas, bronze, silver, gold and ml, in the session catalog."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from wattledger.operators.joins import union_all
from wattledger.sources.table import Table
from wattledger.sources.tables import CORE_TABLES, LAYERS, OPTIONAL_TABLES, TableSpec

# Matches identifiers that are safe to use in SQL without quoting.
_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


class Lakehouse:
    """The tables of one namespace, named like `<namespace>_silver.interval_reading`.

    `location` is the folder for the schemas; by default the catalog's warehouse holds them.
    `mounts` stand in for tables that are only read, so a job can use data where it already lies.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        location: str | None = None,
        mounts: Mapping[TableSpec, DataFrame] | None = None,
    ) -> None:
        if not _IDENTIFIER.fullmatch(namespace):
            raise ValueError(f"The namespace {namespace!r} is not a simple identifier.")
        self.spark = spark
        self.namespace = namespace
        self.location = location
        self._mounts = dict(mounts or {})

    def create(self) -> None:
        """Create any missing schemas and core tables without modifying existing data."""
        for layer in LAYERS:
            self._create_schema(layer)
        for spec in CORE_TABLES:
            self._handle(spec).create()

    def drop_tables(self) -> None:
        """Drop every table that this library defines in the namespace, with its data."""
        for spec in (*OPTIONAL_TABLES, *CORE_TABLES):
            self._handle(spec).drop()

    def has(self, spec: TableSpec) -> bool:
        """Return whether a table exists in the catalog, without creating it."""
        return self.spark.catalog.tableExists(self._handle(spec).name)

    def table(self, spec: TableSpec) -> Table:
        """Return a writable table, creating it on first use."""
        if spec in self._mounts:
            raise ValueError(f"{spec.layer}.{spec.name} is mounted read-only.")
        table = self._handle(spec)
        if not self.has(spec):
            self._create_schema(spec.layer)
            table.create()
        return table

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current rows of a table."""
        return self._mounts[spec] if spec in self._mounts else self.table(spec).read()

    def read_latest_date(self, spec: TableSpec) -> DataFrame:
        """Read a table's latest date partition, or all rows if the table is mounted."""
        return (
            self._mounts[spec]
            if spec in self._mounts
            else self.table(spec).read_latest_date()
        )

    def inventory(self) -> DataFrame:
        """Return one row per core table, with its partition column and row count."""

        def describe_table(spec: TableSpec) -> DataFrame:
            table = self.table(spec)
            return table.read().select(
                lit(spec.layer).alias("layer"),
                lit(spec.name).alias("table_name"),
                lit(table.partitioned_by()).cast("string").alias("partition_column"),
                count("*").alias("row_count"),
            )

        return union_all(*map(describe_table, CORE_TABLES))

    def _handle(self, spec: TableSpec) -> Table:
        return Table(self.spark, f"{self.namespace}_{spec.layer}.{spec.name}", spec)

    def _create_schema(self, layer: str) -> None:
        schema = f"{self.namespace}_{layer}"
        if self.location is None:
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
        else:
            schema_path = f"{self.location.rstrip('/')}/{schema}"
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION ?", args=[schema_path]
            )
