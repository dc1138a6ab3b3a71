"""Storage layout and catalog registration for the warehouse's layers and tables."""

import re
from collections.abc import Callable, Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.text import sql_string_literal
from tallyhouse.sources.files import Folder
from tallyhouse.sources.schemas import LAYER_SCHEMAS
from tallyhouse.sources.tables import Table
from tallyhouse.sources.versions import VersionStore


class Warehouse:
    """Tables stored in `<root>/<layer>/<table>` and registered as `<prefix><layer>.<table>`.

    Storage is the source of truth and the catalog only references it, so `create` can attach a new
    session or metastore to an existing warehouse. Warehouses that share a catalog need different
    prefixes.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        if not re.fullmatch(r"[a-z0-9_]*", prefix):
            raise ValueError(
                f"a catalog prefix may hold only a-z, 0-9 and _, not {prefix!r}"
            )
        self.spark = spark
        self.folder = Folder(spark, root)
        self.prefix = prefix

    def name(self, layer: str, relation: str) -> str:
        """Return the qualified catalog name of a table or view."""
        return f"{self.prefix}{layer}.{relation}"

    def table(self, layer: str, name: str) -> Table:
        return Table(
            self.spark, self.folder / f"{layer}/{name}", LAYER_SCHEMAS[layer][name]
        )

    def read(self, layer: str, name: str) -> DataFrame:
        """Read the current version of a stored table, or a published view."""
        if name in LAYER_SCHEMAS[layer]:
            return self.table(layer, name).read()
        return self.spark.table(self.name(layer, name))

    def read_loaded(self, layer: str, name: str) -> DataFrame:
        """Read a stored table, raising FileNotFoundError if it has never been loaded."""
        table = self.table(layer, name)
        if not table.exists():
            raise FileNotFoundError(
                f"{layer}.{name} has never been loaded in {self.folder.path}"
            )
        return table.read()

    def create(self, layer: str, tables: Iterable[str] | None = None) -> None:
        """Register a layer and its tables (default: all) in the catalog, keeping existing data."""
        database = f"{self.prefix}{layer}"
        location = self.folder / layer
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {sql_string_literal(location)}"
        )
        registered_location = self.spark.catalog.getDatabase(database).locationUri
        if unquote(registered_location) != unquote(location):
            raise ValueError(
                f"database {database} belongs to {registered_location}; choose another prefix"
            )
        for name in LAYER_SCHEMAS[layer] if tables is None else tables:
            self._register(self.table(layer, name), self.name(layer, name))

    def replace(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> int:
        """Overwrite a table registered by `create` and return the row count.

        Readers, by path or by catalog name, see the old version until the new one is committed.
        """
        table = self.table(layer, name)
        row_count = table.replace(df, verify)
        self._register(table, self.name(layer, name))
        return row_count

    def reset(self, layer: str) -> None:
        """Create a layer's tables if needed and truncate them."""
        self.create(layer)
        for name in LAYER_SCHEMAS[layer]:
            self.replace(layer, name, self.read(layer, name).limit(0))

    def superseded(self) -> list[str]:
        """Return the paths of superseded table versions. Cleanup is left to the warehouse owner."""
        layers = [
            Folder(self.spark, self.folder / layer) for layer in self.folder.names()
        ]
        stores = [
            VersionStore(self.spark, layer / name)
            for layer in layers
            for name in layer.names()
        ]
        return [version.path for store in stores for version in store.superseded()]

    def _register(self, table: Table, catalog_name: str) -> None:
        versions = table.versions.current()
        location = sql_string_literal(
            versions[0].path if versions else table.versions.folder.make("empty")
        )
        if self.spark.catalog.tableExists(catalog_name):
            self.spark.sql(f"ALTER TABLE {catalog_name} SET LOCATION {location}")
        else:
            columns = ", ".join(
                f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema
            )
            self.spark.sql(
                f"CREATE TABLE {catalog_name} ({columns}) USING parquet LOCATION {location}"
            )
