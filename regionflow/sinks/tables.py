"""Writing tables: append, full refresh, replace-as, upsert and named tables.

Tables are Parquet folders, so that jobs run the same on any cluster storage.
``name_tables`` gives finished folders their names in the catalog.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly ``schema``'s columns, in its order and types.

    A column missing from ``df`` is an error rather than a silent NULL, since
    a load that lost a column should not replace a good table.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for the target table: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_append(df: DataFrame, path: str, load: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Add the rows of a load to a table and return the whole table.

    ``load`` names what is loaded, such as the source's path. Each load has a partition
    of its own, so repeating one replaces its rows and adds none twice. Other loads are
    neither read nor written.
    """
    out = df.select(*columns) if columns else df
    (out.withColumn("load", F.lit(load)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load").parquet(path))
    return df.sparkSession.read.schema(out.schema.add("load", "string")).parquet(path).drop("load")


SWITCHES_DDL = "switch long, version string, tables array<string>"


def replace_tables(folder: str, tables: Mapping[str, DataFrame], partition_by: Sequence[str] = ()) -> dict[str, DataFrame]:
    """Replace tables of a folder together, schemas included, once all their queries have run to the end.

    Every table is written once, to ``<folder>/<name>/<version>``. The last step adds one
    row to ``<folder>/switches``, which names the version and its tables; readers take the
    newest (``current_table``). A stop at any point before leaves all old tables as they
    were, and a query may read the table that it replaces. Earlier versions stay for
    readers that have begun.
    """
    spark = next(iter(tables.values())).sparkSession
    version = uuid.uuid4().hex
    for name, df in tables.items():
        df.write.partitionBy(*partition_by).parquet(os.path.join(folder, name, version))
    last = _switches(spark, folder).agg(F.max("switch")).first()[0] or 0
    (spark.createDataFrame([(last + 1, version, list(tables))], SWITCHES_DDL).coalesce(1)
     .write.mode("append").parquet(os.path.join(folder, "switches")))
    return {name: spark.read.schema(df.schema).parquet(os.path.join(folder, name, version)) for name, df in tables.items()}


def _switches(spark: SparkSession, folder: str) -> DataFrame:
    try:
        return spark.read.schema(SWITCHES_DDL).parquet(os.path.join(folder, "switches"))
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SWITCHES_DDL)


def current_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a table written by ``replace_tables``."""
    folder, name = os.path.split(path)
    newest = (_switches(spark, folder).where(F.array_contains("tables", name))
              .agg(F.max(F.struct("switch", "version"))).first()[0])
    if newest is None:
        raise FileNotFoundError(path)
    return spark.read.parquet(os.path.join(path, newest["version"]))


def table_refresh(df: DataFrame, path: str, schema: StructType | None = None) -> DataFrame:
    """Full refresh: the table afterwards holds exactly ``df``'s rows, conformed to ``schema`` if given."""
    return table_replace_as(conform(df, schema) if schema is not None else df, path)


def table_replace_as(df: DataFrame, path: str) -> DataFrame:
    """Materialise a query as a table, replacing table and schema once the query has run to its end."""
    folder, name = os.path.split(path)
    return replace_tables(folder, {name: df})[name]


def warehouse_copy(df: DataFrame, table: str) -> str:
    """Write ``df`` to a new folder for ``table`` in Spark's warehouse folder and return its path."""
    path = os.path.join(df.sparkSession.conf.get("spark.sql.warehouse.dir"), "versions", table, uuid.uuid4().hex)
    df.write.parquet(path)
    return path


def name_tables(spark: SparkSession, folders: dict[str, str]) -> None:
    """Let each catalog table point to a finished folder, replacing what it held in full.

    Write all folders first: a load that fails before this call leaves every
    named table as it was. A table whose columns stay the same only gets a new
    location, in one step; otherwise it is created anew. The folder of the
    earlier version stays, so readers that have begun can finish.
    """
    for name, path in folders.items():
        wanted = spark.read.parquet(path).schema
        if spark.catalog.tableExists(name) and spark.table(name).schema == wanted:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
        else:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
            spark.catalog.createTable(name, path=path, source="parquet", schema=wanted)


def upsert_by_partition(batch: DataFrame, path: str, partition_col: str,
                        merge) -> DataFrame:
    """Merge ``batch`` into a table partitioned by ``partition_col``.

    Only the partitions the batch touches are read, merged with
    ``merge(old_rows, batch_rows)`` and rewritten (dynamic partition
    overwrite); other partitions are not read or written. The values of
    ``partition_col`` in a batch come to the Spark driver, so it should be a day or the like. Rows are
    rebalanced by the partition column before the write: a partition gets
    few files instead of one per task, and adaptive execution splits a
    partition too large for one task (a hot day) over several. The merged rows are
    checkpointed to the shared checkpoint folder before the overwrite, so the
    write never reads the files it replaces. ``merge`` must be idempotent for
    reruns of a batch to change nothing.
    """
    spark = batch.sparkSession
    try:
        current = spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        current = None
    if current is None:
        merged = merge(None, batch)
    else:
        touched = [r[0] for r in batch.select(partition_col).distinct().collect()]
        is_touched = F.col(partition_col).isin([v for v in touched if v is not None])
        if None in touched:
            is_touched = is_touched | F.col(partition_col).isNull()
        old = current.where(is_touched).select(*batch.columns)
        merged = merge(old, batch)
    merged = merged.select(*batch.columns).checkpoint(eager=True)
    (merged.hint("rebalance", partition_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
    return spark.read.parquet(path)
