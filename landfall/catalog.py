"""Namespaces, tables and SQL over them.

Tables live in the session catalog.  A namespace may be given an explicit
location, under which its managed tables keep their files; dropping a managed
table removes its files with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landfall.sources import fs


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def ensure_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the namespace ``name`` if it is absent, optionally at ``location``."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name)}{loc}")


def set_namespace_location(spark: SparkSession, name: str, location: str) -> None:
    """Point the namespace ``name`` at ``location``: managed tables created from now on live there."""
    spark.sql(f"ALTER DATABASE {_quote(name)} SET LOCATION '{location}'")


def table_exists(spark: SparkSession, name: str) -> bool:
    """True if the table ``name`` (namespace.table) exists."""
    return spark.catalog.tableExists(name)


def table_schema(spark: SparkSession, name: str) -> StructType:
    """Declared schema of the table ``name``."""
    return spark.table(name).schema


def schema_mismatch(expected: StructType, actual: StructType) -> str | None:
    """Description of the first difference between two schemas by name, position and type."""
    e = [(f.name.lower(), f.dataType.simpleString()) for f in expected.fields]
    a = [(f.name.lower(), f.dataType.simpleString()) for f in actual.fields]
    for i in range(max(len(e), len(a))):
        if i >= len(e):
            return f"column {a[i][0]} is not in the table"
        if i >= len(a):
            return f"column {e[i][0]} of the table is missing"
        if e[i] != a[i]:
            return f"column {e[i][0]} is {e[i][1]} in the table but {a[i][0]} {a[i][1]} in the data"
    return None


def attach_table(spark: SparkSession, name: str, schema: StructType, provider: str = "parquet") -> bool:
    """Declare the table over the files it already has in its namespace's folder; False if there are none.

    A session whose catalog is not persistent finds the tables of earlier
    processes this way.  Dropping an attached table leaves its files.
    """
    namespace, table = name.rsplit(".", 1)
    folder = f"{spark.catalog.getDatabase(namespace).locationUri.rstrip('/')}/{table.lower()}"
    names = fs.list_names(spark, folder)
    if not names:
        return False
    if any(not n.startswith(("_", ".")) for n in names):
        diff = schema_mismatch(schema, spark.read.format(provider).load(folder).schema)
        if diff:
            raise ValueError(f"the files of table {name} have another schema: {diff}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {_quote(name)} ({cols}) USING {provider} LOCATION '{folder}'")
    return True


def ensure_table(spark: SparkSession, name: str, schema: StructType | str, provider: str = "parquet") -> None:
    """Create the table if absent, leaving existing rows alone.

    An existing table with a different schema is an error: ``CREATE TABLE IF
    NOT EXISTS`` alone would silently keep the old declaration.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if table_exists(spark, name):
        diff = schema_mismatch(table_schema(spark, name), schema)
        if diff:
            raise ValueError(f"table {name} exists with another schema: {diff}")
        return
    if attach_table(spark, name, schema, provider):
        return
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({cols}) USING {provider}")


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop the table if it exists; a managed table's files go with it."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")


def table_location(spark: SparkSession, name: str) -> str:
    """Storage location of the table ``name``."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect()
    for r in rows:
        if r.col_name == "Location":
            return r.data_type
    raise ValueError(f"table {name} has no location")


def query(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Run a user's SQL over the catalog's tables (Spark's dialect), with named parameters."""
    return spark.sql(sql, args) if args else spark.sql(sql)


def describe(spark: SparkSession, namespace: str) -> DataFrame:
    """Tables of ``namespace`` with their columns, positions and lower-case SQL types.

    Temporary views and other namespaces are not listed.  Reads catalog
    metadata only.
    """
    rows = []
    for t in spark.catalog.listTables(namespace):
        if t.isTemporary or t.tableType == "TEMPORARY":
            continue
        for i, c in enumerate(spark.catalog.listColumns(f"{namespace}.{t.name}"), start=1):
            rows.append((namespace, t.name, c.name, i, c.dataType.lower()))
    schema = "namespace string, table_name string, column_name string, position int, data_type string"
    return spark.createDataFrame(rows, schema)
