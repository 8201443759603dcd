"""Stored tables: replace a named table's rows and schema, read it back.

A replace never overwrites data in place. The new rows are written to a fresh
folder below the table's root, and only when that write has fully succeeded is
the catalog entry pointed at it. A failed load therefore leaves the previous
table readable, and a table can be replaced while it is the source of the new
rows. Older version folders are left for the operator's retention policy; the
library never deletes data it did not write in the same run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rawlens.functions.columns import quote


def _qualified(name: str) -> str:
    return ".".join(quote(part) for part in name.split("."))


def replace_table(df: DataFrame, name: str, root: str, file_format: str = "parquet") -> str:
    """Store ``df`` as table ``name``, replacing its rows and schema; return the data folder.

    ``root`` is the table's folder; each replace writes ``<root>/v-<id>``.
    No index or load column is added. The old table is renamed until the new one
    stands, and gets its name back if that fails. Then an external table's old entry
    goes, which deletes no data. A managed table's data would go with its entry, so
    it stays, as ``<name>_replaced_<id>``.
    """
    spark = df.sparkSession
    version = uuid.uuid4().hex
    folder, aside = f"{root.rstrip('/')}/v-{version}", f"{name}_replaced_{version}"
    df.write.format(file_format).mode("errorifexists").save(folder)
    old = spark.catalog.getTable(name).tableType if spark.catalog.tableExists(name) else None
    if old:
        spark.sql(f"ALTER TABLE {_qualified(name)} RENAME TO {_qualified(aside)}")
    try:
        spark.catalog.createTable(name, path=folder, source=file_format)
    except Exception:
        if old:
            spark.sql(f"ALTER TABLE {_qualified(aside)} RENAME TO {_qualified(name)}")
        raise
    if old == "EXTERNAL":
        spark.sql(f"DROP TABLE {_qualified(aside)}")
    return folder


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """All rows of a stored table, as stored."""
    return spark.table(_qualified(name))
