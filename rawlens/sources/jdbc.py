"""Relational databases over JDBC: replace a table, read it in parallel ranges.

Credentials travel only as connection properties, never inside the URL. A
replace drops and recreates the target table (``truncate`` stays off), so the
new schema takes effect; rows are written in batches from every partition. A
read is split into ranges of a numeric column; the first range also takes the
rows where that column is NULL, so every row is read exactly once whatever the
bounds. Text comparisons are never pushed to the database, whose collation
could differ from exact code-point comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def connection_url(host: str, port: int | str, database: str, scheme: str = "postgresql") -> str:
    """A JDBC URL naming only the server and database (no credentials)."""
    return f"jdbc:{scheme}://{host}:{port}/{database}"


def connection_properties(user: str, password: str, driver: str | None = None, **extra: str) -> dict[str, str]:
    props = {"user": user, "password": password}
    if driver:
        props["driver"] = driver
    props.update({k: str(v) for k, v in extra.items()})
    return props


def replace_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 10_000,
                 write_partitions: int | None = None) -> None:
    """Drop and recreate ``table`` with the frame's schema and rows."""
    if "user=" in url or "password=" in url:
        raise ValueError("pass credentials as properties, not in the URL")
    out = df.repartition(write_partitions) if write_partitions else df
    props = dict(properties)
    props.setdefault("batchsize", str(batch_size))
    props.setdefault("truncate", "false")
    out.write.jdbc(url, table, mode="overwrite", properties=props)


def range_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str]) -> tuple[int, int]:
    """Smallest and largest value of a numeric column, computed by the database."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=properties).first()
    lo = 0 if row is None or row["lo"] is None else int(row["lo"])
    hi = lo if row is None or row["hi"] is None else int(row["hi"])
    return lo, hi


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str], column: str,
              num_ranges: int = 8, bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read ``table`` in ``num_ranges`` parallel ranges of ``column``."""
    lo, hi = bounds or range_bounds(spark, url, table, column, properties)
    props = dict(properties)
    props.setdefault("pushDownPredicate", "false")
    return spark.read.jdbc(url, table, column=column, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=max(1, num_ranges), properties=props)


def as_bigint(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cast integer columns a database returned as another numeric type."""
    return df.select(*[F.col(c).cast("bigint").alias(c) if c in columns else F.col(c) for c in df.columns])
