"""Writers: overwrite a stored table, replace one partition, publish views.

Tables are folders of Parquet versions registered in the catalog. Every write
makes a new version and then points the catalog at it, so a failed write leaves the
old table readable, and running a job again leaves exactly the rows of one run.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from salesmart.sources.versions import own_version, partition_folders

# Jobs of one session may store the same table at once; they switch its catalog entry one after the other.
_CATALOG = Lock()


def table_location(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Folder of a stored table: under `root`, else under the SQL warehouse directory."""
    base = root or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/{name}"


def _quoted(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _point_partitions(spark: SparkSession, name: str, column: str, folders: Mapping[str, str | None]) -> None:
    """Point partitions of a table at new folders; None removes a partition from the catalog, not its files."""
    for value, folder in folders.items():
        partition = f"PARTITION ({column} = {_quoted(value)})"
        if folder is None:
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {partition}")
        else:
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition} LOCATION {_quoted(folder)}")
            spark.sql(f"ALTER TABLE {name} {partition} SET LOCATION {_quoted(folder)}")
    spark.catalog.refreshTable(name)


def _point_table(df: DataFrame, name: str, path: str, partition_by: Sequence[str]) -> None:
    """Point the catalog entry at `path`. A table whose columns stay the same is never dropped, so that readers always find it."""
    spark = df.sparkSession
    ordered = [f for f in df.schema.fields if f.name not in partition_by] + [df.schema[c] for c in partition_by]
    same = spark.catalog.tableExists(name) and [(c.name, c.dataType, c.isPartition) for c in spark.catalog.listColumns(name)] == [
        (f.name, f.dataType.simpleString(), f.name in partition_by) for f in ordered]
    if same and len(partition_by) < 2:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_quoted(path)}")
        if partition_by:
            new = partition_folders(spark, path, partition_by[0])
            old = [unquote(r[0].partition("=")[2]) for r in spark.sql(f"SHOW PARTITIONS {name}").collect()]
            _point_partitions(spark, name, partition_by[0], {**dict.fromkeys(old), **new})
    else:
        # The table is external: dropping its catalog entry leaves the files in place.
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ordered)
        parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet{parts} LOCATION {_quoted(path)}")
        if partition_by:
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)


def _store(df: DataFrame, name: str, location: str, partition_by: Sequence[str]) -> DataFrame:
    """Write a new version of the table and point its catalog entry there."""
    spark = df.sparkSession
    path = own_version(spark, location)
    df.write.partitionBy(*partition_by).parquet(path)
    with _CATALOG:
        _point_table(df, name, path, partition_by)
    return spark.table(name)


def overwrite_table(df: DataFrame, name: str, location: str | None = None,
                    partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace a stored table with `df`, which may be empty, and return the stored rows.

    Partition columns come last in the stored schema, as Spark lays them out.
    """
    return _store(df, name, location or table_location(df.sparkSession, name), partition_by)


def replace_partitions(df: DataFrame, name: str, location: str, column: str, values: Sequence[str]) -> DataFrame:
    """Replace the partitions `values` of a catalog table by the rows of `df`, which must lie in them.

    Only `df` is written: the other partitions keep their files. A partition without
    rows in `df` becomes empty. Read the table by its name, since the catalog
    knows where each partition lies.
    """
    spark = df.sparkSession
    path = own_version(spark, f"{location.rstrip('/')}/replaced")
    df.write.partitionBy(column).parquet(path)
    with _CATALOG:
        _point_partitions(spark, name, column, {**dict.fromkeys(map(str, values)), **partition_folders(spark, path, column)})
    return spark.table(name)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Replace a session view and return its rows; nothing is computed until read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
