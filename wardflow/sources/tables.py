"""Scans of the hospital tables and their registration as a catalog namespace.

Tables are Parquet files named ``<base>/<table>.parquet``. Reads always
apply the declared schema, so column pruning and predicate pushdown reach
the Parquet scan and no job samples data to infer types.
"""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import DataFrame, SparkSession

from wardflow import schemas

DOMAIN_TABLES = ("patients", "billing", "appointments", "doctors", "departments")

# Marks the catalog tables that register_namespace makes, which it may replace.
EXPOSED = "wardflow.exposed"

_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def table_path(base_dir: str, name: str) -> str:
    return posixpath.join(base_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


def is_identifier(name: str | None) -> bool:
    """True for a plain ASCII SQL identifier: ``[A-Za-z_][A-Za-z0-9_]*``."""
    return name is not None and _IDENTIFIER.fullmatch(name) is not None


def _is_exposed(spark: SparkSession, namespace: str, name: str) -> bool:
    properties = spark.sql(f"SHOW TBLPROPERTIES `{namespace}`.`{name}`").collect()
    return any(row["key"] == EXPOSED for row in properties)


def register_namespace(spark: SparkSession, namespace: str, base_dir: str,
                       location: str, tables: tuple[str, ...] = DOMAIN_TABLES) -> None:
    """Expose ``<base>/<table>.parquet`` as ``<namespace>.<table>`` in the catalog.

    The tables are external: they point at the Parquet files and copy no
    data, and dropping them later never deletes the files. ``location`` is
    where the catalog keeps the namespace folder (it stays empty). Running
    it again repoints the tables, so one session can switch data sets.

    Only tables that this function made are replaced. If anyone else made a
    table of one of the names, the call is refused before anything changes.
    """
    if not is_identifier(namespace):
        raise ValueError(f"not a plain identifier: {namespace!r}")
    for name in tables:
        if spark.catalog.tableExists(f"`{namespace}`.`{name}`") and not _is_exposed(spark, namespace, name):
            raise ValueError(f"{namespace}.{name} exists and was not made by this library")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION "
              f"'{posixpath.join(location, namespace + '.db')}'")
    for name in tables:
        ddl = schemas.TABLES[name].toDDL()
        spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{name}`")
        spark.sql(f"CREATE TABLE `{namespace}`.`{name}` ({ddl}) USING parquet "
                  f"LOCATION '{table_path(base_dir, name)}' "
                  f"TBLPROPERTIES ('{EXPOSED}' = 'true')")
