"""Stored tables: versions of Parquet folders under a store root, and a log that names the current ones.

``<root>/<namespace>/<name>/<version>`` holds one version of a table.  A replace
writes new versions first and then names them all in one appended log entry, so
tables that belong together change together, and a failed replace leaves the
earlier rows as they are.  Earlier versions stay on storage until someone removes
them.  A table may also consist of several versions, its parts, so that rows can
be added without writing the others again.  Tables are also registered in the
session catalog as ``namespace.name``; one of several parts is a view there.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG_SCHEMA = "entry bigint, name string, version string"


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet rows at ``path``, or no rows if there is no such folder; any other fault is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _namespace(root: str, namespace: str) -> str:
    return f"{root.rstrip('/')}/{namespace}"


def _log(spark: SparkSession, namespace: str, root: str) -> DataFrame:
    return read_if_present(spark, f"{_namespace(root, namespace)}/table_versions", _LOG_SCHEMA)


def new_version() -> str:
    return uuid.uuid4().hex[:12]


def write_version(spark: SparkSession, df: DataFrame, namespace: str, name: str, root: str, version: str) -> DataFrame:
    """Write a version of a table that nobody reads yet; returns the stored rows."""
    path = f"{_namespace(root, namespace)}/{name}/{version}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def _current(spark: SparkSession, namespace: str, names: list[str], root: str) -> dict[str, tuple[int, str]]:
    """The last log entry and the version of each of ``names`` that is stored."""
    found = _log(spark, namespace, root).where(F.col("name").isin(names)).groupBy("name").agg(F.max("entry").alias("entry"), F.max_by("version", "entry").alias("version"))
    return {r.name: (r.entry, r.version) for r in found.collect()}


def current_versions(spark: SparkSession, namespace: str, names: list[str], root: str) -> dict[str, str]:
    """The version string of each of ``names``: its parts, joined by ``+``."""
    return {name: version for name, (_, version) in _current(spark, namespace, names, root).items()}


def same_entry(spark: SparkSession, namespace: str, names: list[str], root: str) -> bool:
    """Whether all ``names`` are stored and were last switched together."""
    found = _current(spark, namespace, names, root)
    return len(found) == len(names) and len({entry for entry, _ in found.values()}) == 1


#: A table of more parts is written anew as one.
MOST_PARTS = 32


def append_part(spark: SparkSession, namespace: str, name: str, root: str, version: str) -> str:
    """The version string of a table to which the written ``version`` has been added as a further part."""
    parts = _current(spark, namespace, [name], root)[name][1].split("+")
    if len(parts) < MOST_PARTS:
        return "+".join([*parts, version])
    whole = f"{version}-whole"
    write_version(spark, _read(spark, f"{_namespace(root, namespace)}/{name}", [*parts, version]), namespace, name, root, whole)
    return whole


def _read(spark: SparkSession, folder: str, parts: list[str]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [spark.read.parquet(f"{folder}/{part}") for part in parts])


def read_parts(spark: SparkSession, namespace: str, name: str, root: str, parts: list[str]) -> DataFrame:
    """The rows of the given parts of a table."""
    return _read(spark, f"{_namespace(root, namespace)}/{name}", parts)


def _register(spark: SparkSession, namespace: str, name: str, folder: str, parts: list[str]) -> None:
    table = f"`{namespace}`.`{name}`"
    if spark.catalog.tableExists(f"{namespace}.{name}"):
        spark.sql(f"DROP {'VIEW' if spark.catalog.getTable(f'{namespace}.{name}').tableType == 'VIEW' else 'TABLE'} {table}")
    if len(parts) == 1:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{folder}/{parts[0]}'")
    else:
        columns = ", ".join(f"`{c}`" for c in spark.read.parquet(f"{folder}/{parts[-1]}").columns)
        spark.sql(f"CREATE VIEW {table} AS " + " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{folder}/{part}`" for part in parts))


def switch_tables(spark: SparkSession, namespace: str, names: list[str], root: str, version: str, parts: dict[str, str] | None = None) -> None:
    """Make ``version`` the current one of all ``names`` at once; ``parts`` has the version strings of tables with several parts."""
    folder = _namespace(root, namespace)
    versions = {name: version for name in names} | (parts or {})
    last = _log(spark, namespace, root).agg(F.max("entry")).first()[0] or 0
    entries = spark.createDataFrame([(last + 1, name, v) for name, v in versions.items()], _LOG_SCHEMA)
    entries.coalesce(1).write.mode("append").parquet(f"{folder}/table_versions")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{folder}'")
    for name, v in versions.items():
        _register(spark, namespace, name, f"{folder}/{name}", v.split("+"))


def table_replace(spark: SparkSession, df: DataFrame, namespace: str, name: str, root: str) -> DataFrame:
    """Create the namespace if absent, then replace the table's rows and schema. Returns the stored rows."""
    version = new_version()
    stored = write_version(spark, df, namespace, name, root, version)
    switch_tables(spark, namespace, [name], root, version)
    return stored


def table_scan(spark: SparkSession, namespace: str, name: str, root: str) -> DataFrame:
    """Read a whole stored table, with its stored schema, in this or any later session."""
    current = _current(spark, namespace, [name], root)
    if not current:
        raise LookupError(f"no table {namespace}.{name} under {root}")
    return _read(spark, f"{_namespace(root, namespace)}/{name}", current[name][1].split("+"))
