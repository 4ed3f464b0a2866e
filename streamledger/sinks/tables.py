"""Table sinks: create-and-append, append-to-existing, quarantine.

Tables are catalog tables (``catalog.database.table`` or a plain name) or,
when given as a path, Parquet folders. Appends that must not create a
table check for it first, because ``saveAsTable`` in append mode would
silently create it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


class MissingTableError(RuntimeError):
    """An append-only sink was pointed at a table that does not exist."""


def is_path(table: str) -> bool:
    """A table named by a path (a Parquet folder) rather than by the catalog."""
    return "/" in table or ":" in table


def table_exists(spark: SparkSession, table: str) -> bool:
    if is_path(table):
        # With a schema given, Spark only checks that the folder exists.
        try:
            spark.read.schema("present int").parquet(table)
            return True
        except Exception:
            return False
    return spark.catalog.tableExists(table)


def create_table(spark: SparkSession, table: str, schema: str) -> None:
    """Create an empty table with ``schema`` unless it exists."""
    if table_exists(spark, table):
        return
    empty = spark.createDataFrame([], schema)
    if is_path(table):
        empty.write.mode("append").parquet(table)
    else:
        empty.write.format("parquet").saveAsTable(table)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table) if is_path(table) else spark.table(table)


def append_existing(rows: DataFrame, table: str) -> None:
    """Append to a table that must exist; columns are matched by name."""
    spark = rows.sparkSession
    if not table_exists(spark, table):
        raise MissingTableError(f"table {table} does not exist")
    target = read_table(spark, table).columns
    ordered = rows.select(*target)
    if is_path(table):
        ordered.write.mode("append").parquet(table)
    else:
        ordered.write.insertInto(table)


def plain_location(spark: SparkSession, table: str) -> str | None:
    """Folder of a Parquet table whose files lie directly in it; None for any other table."""
    if is_path(table):
        files, folder = _file_system(spark, table)
        found = files.listStatus(folder) if files.exists(folder) else []
        return table if any(s.isFile() and s.getPath().getName()[0] not in "_." for s in found) else None
    details = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    if details.get("Provider") != "parquet" or "# Partition Information" in details:
        return None
    return details["Location"]


def _file_system(spark: SparkSession, path: str):
    """The storage that holds ``path``, and the path as it names it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), folder


def append_once(rows: DataFrame, table: str, location: str, key: str) -> None:
    """Append to a plain Parquet table so that rows given again under the same ``key`` change nothing.

    The rows are first written to a hidden folder of that key inside the table, which readers
    pass over, and its finished files are then moved up. After a stop at any point the same
    call goes on from there: an unfinished write is done again, a finished one is only moved.
    The emptied folder stays behind as the record that the key is done.
    """
    spark = rows.sparkSession
    staged = f"{location.rstrip('/')}/_appended/{key}"
    files, folder = _file_system(spark, staged)
    target = read_table(spark, table).schema
    if not files.exists(_file_system(spark, f"{staged}/_SUCCESS")[1]):
        typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])
        typed.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").mode("overwrite").parquet(staged)
    for status in files.listStatus(folder):
        name = status.getPath().getName()
        if name.startswith("part-"):
            to = _file_system(spark, f"{location.rstrip('/')}/{key.replace('/', '-')}-{name}")[1]
            if not files.rename(status.getPath(), to):
                raise OSError(f"cannot move {status.getPath()} into {table}")
    if not is_path(table):
        spark.catalog.refreshTable(table)


def append_create(rows: DataFrame, table: str, schema: str) -> None:
    """Create the table from ``schema`` when missing, then append."""
    create_table(rows.sparkSession, table, schema)
    fields = DataType.fromDDL(schema).fields
    typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])
    append_existing(typed, table)
