"""Register warehouse tables in the Spark catalog so that SQL can query them by name."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_OWNER_MARKER = "playmart warehouse"
_FOLDER_PROPERTY = "playmart.folder"
_LAYOUT_PROPERTY = "playmart.layout"
_VIEW = "view"


class NameTaken(RuntimeError):
    """The catalog has a schema or table of the same name that the warehouse did not create."""


@dataclass(frozen=True)
class Catalog:
    """Manages schemas and external tables whose names start with ``prefix``.

    Dropping an external table deletes no files, but dropping another owner's schema or table
    might. Entries get an ownership marker on creation, and those without one are never modified.
    """

    spark: SparkSession
    prefix: str = ""

    def name_of(self, name: str) -> str:
        """Return the prefixed, quoted SQL identifier for a schema or table."""
        parts = f"{self.prefix}{name}".split(".")
        return ".".join("`" + part.replace("`", "``") + "`" for part in parts)

    def has_schema(self, schema: str) -> bool:
        name = self.name_of(schema)
        if not self.spark.catalog.databaseExists(name):
            return False
        if self.spark.catalog.getDatabase(name).description != _OWNER_MARKER:
            raise NameTaken(
                f"schema {name} is someone else's; give the warehouse a prefix"
            )
        return True

    def create_schema(self, schema: str, location: str) -> None:
        """Create a schema if it does not exist. Dropping the schema also deletes ``location``."""
        if not self.has_schema(schema):
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.name_of(schema)} "
                f"COMMENT '{_OWNER_MARKER}' LOCATION {_quote_literal(location)}"
            )

    def drop_schema(self, schema: str) -> None:
        if self.has_schema(schema):
            self.spark.sql(f"DROP SCHEMA IF EXISTS {self.name_of(schema)} CASCADE")

    def table_names(self, schema: str) -> list[str]:
        if not self.has_schema(schema):
            return []
        tables = self.spark.sql(f"SHOW TABLES IN {self.name_of(schema)}").collect()
        return [table.tableName for table in tables if not table.isTemporary]

    def point(
        self, name: str, location: str, column_ddl: str, clustering: str = ""
    ) -> None:
        """Register table ``name`` at ``location``. It stays available if its layout is unchanged."""
        table = self.name_of(name)
        properties = self._properties(name)
        if properties.get(_FOLDER_PROPERTY) == _digest(location):
            return
        layout_hash = _digest(column_ddl + clustering)
        properties_ddl = f"TBLPROPERTIES ('{_FOLDER_PROPERTY}' = '{_digest(location)}', '{_LAYOUT_PROPERTY}' = '{layout_hash}')"
        if properties.get(_LAYOUT_PROPERTY) == layout_hash:
            self.spark.sql(
                f"ALTER TABLE {table} SET LOCATION {_quote_literal(location)}"
            )
            self.spark.sql(f"ALTER TABLE {table} SET {properties_ddl}")
            return
        if properties:
            self.spark.sql(f"DROP TABLE {table}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({column_ddl}) USING parquet "
            f"OPTIONS (recursiveFileLookup 'true') {clustering} LOCATION {_quote_literal(location)} {properties_ddl}"
        )

    def point_partitions(
        self,
        name: str,
        root: str,
        column_ddl: str,
        partitioned_by: Sequence[str],
        locations: Mapping[tuple[str | None, ...], str],
    ) -> None:
        """Register table ``name`` with exactly the given ``locations``, keyed by partition values."""
        table = self.name_of(name)
        properties = self._properties(name)
        locations_hash = _digest(str(locations))
        if properties.get(_FOLDER_PROPERTY) == locations_hash:
            return
        self.drop_table(name)
        self.spark.sql(
            f"CREATE TABLE {table} ({column_ddl}) USING parquet "
            f"PARTITIONED BY ({', '.join(partitioned_by)}) "
            f"LOCATION {_quote_literal(root)} TBLPROPERTIES ('{_FOLDER_PROPERTY}' = 'incomplete')"
        )
        clauses = []
        for values, location in locations.items():
            pairs = (
                f"{key} = {_quote_literal(value)}"
                for key, value in zip(partitioned_by, values)
            )
            clauses.append(
                f"PARTITION ({', '.join(pairs)}) LOCATION {_quote_literal(location)}"
            )
        if clauses:
            self.spark.sql(f"ALTER TABLE {table} ADD {' '.join(clauses)}")
        self.spark.sql(
            f"ALTER TABLE {table} SET TBLPROPERTIES ('{_FOLDER_PROPERTY}' = '{locations_hash}')"
        )

    def create_view(self, name: str, query: str) -> None:
        if self._properties(name).get(_FOLDER_PROPERTY) != _VIEW:
            self.drop_table(name)
            properties_ddl = f"TBLPROPERTIES ('{_FOLDER_PROPERTY}' = '{_VIEW}')"
            self.spark.sql(
                f"CREATE VIEW {self.name_of(name)} {properties_ddl} AS {query}"
            )

    def refresh(self, name: str) -> None:
        """Refresh a table's cached metadata to pick up newly added files."""
        self.spark.catalog.refreshTable(self.name_of(name))

    def drop_table(self, name: str) -> None:
        if properties := self._properties(name):
            object_type = "VIEW" if properties[_FOLDER_PROPERTY] == _VIEW else "TABLE"
            self.spark.sql(f"DROP {object_type} IF EXISTS {self.name_of(name)}")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.name_of(name))

    def sql(self, query: str, schema: str) -> DataFrame:
        """Run a Spark SQL query, resolving unqualified table names against ``schema``."""
        previous_schema = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.name_of(schema))
        try:
            return self.spark.sql(query)
        finally:
            self.spark.catalog.setCurrentDatabase(previous_schema)

    def _properties(self, name: str) -> dict[str, str]:
        """Return a warehouse-owned table's properties, or an empty dict if it does not exist."""
        table = self.name_of(name)
        if not self.spark.catalog.tableExists(table):
            return {}
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {table}").collect())
        if _FOLDER_PROPERTY not in properties:
            raise NameTaken(f"table {table} is someone else's")
        return properties


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:32]


def _quote_literal(text: str | None) -> str:
    if text is None:
        return "NULL"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
