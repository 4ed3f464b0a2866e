"""The hourly order archive: a text dataset of base64 order lines.

Layout: ``<root>/file_name=<name>/part-*.txt``, partitioned by the archive
file name. A name reads
``[<run>/]orders-<start>-<end>-pane-<n>[-last]...`` with ISO-8601 UTC window
bounds; Spark escapes the ':' and '/' inside the partition value and gives
it back unchanged on read. Because windows and panes live in the partition
value, a filter on them prunes whole folders before any line is read.

Plain text files without the ``file_name=`` folders can be scanned too; then
``file_name`` is the path relative to the archive root.
"""

from __future__ import annotations

import datetime as dt
import re
from urllib.parse import quote, urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ISO = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{3})?Z"
NAME_PATTERN = rf"orders-({ISO})-({ISO})-pane-(\d+)"


def folder_exists(spark: SparkSession, root: str) -> bool:
    """Whether ``root`` is there; failures other than a missing path are raised."""
    try:
        # A schema makes Spark only check that the folder exists.
        spark.read.schema("value string").text(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def scan_archive(spark: SparkSession, root: str, pattern: str | None = None, missing_ok: bool = False) -> DataFrame:
    """Every line of the archive files under ``root`` matching ``pattern``.

    ``pattern`` is a glob relative to ``root`` (for example
    ``"file_name=archive%2Frun-0001*"``); None reads everything. Returns
    (file_name, value), one row per line, line endings removed. A missing
    folder is an error unless ``missing_ok``, for a job's own archive before
    its first write; any other failure to read always is.
    """
    path = root if pattern is None else f"{root.rstrip('/')}/{pattern}"
    if missing_ok and not folder_exists(spark, root):
        return spark.createDataFrame([], "file_name string, value string")
    lines = spark.read.option("basePath", root).text(path)
    if "file_name" in lines.columns:
        return lines.select(F.col("file_name").cast("string"), "value")
    base = urlparse(root).path.rstrip("/")
    rel = F.regexp_replace(F.col("_metadata.file_path"), "^.*?" + re.escape(base) + "/", "")
    return lines.select(rel.alias("file_name"), "value")


def pane_file_name(window_start: Column, window_end: Column, pane: Column) -> Column:
    """Archive file name of one pane of a window."""
    iso = lambda ts: F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    return F.concat(
        F.lit("orders-"), iso(window_start), F.lit("-"), iso(window_end), F.lit("-pane-"), pane.cast("string")
    )


def read_files(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """(file_name, value) lines of the named archive files; no other folder is listed."""
    folders = [f"{root}/file_name={quote(name, safe='')}" for name in names]
    lines = spark.read.schema("value string, file_name string").option("basePath", root).text(folders)
    return lines.select("file_name", "value")


def carried_lines(spark: SparkSession, root: str, moves: DataFrame) -> DataFrame:
    """Lines of earlier panes under the names of the panes that repeat them.

    ``moves`` has (earlier, file_name), one row for each window that fires; only the files
    that it names are read.
    """
    names = [r["earlier"] for r in moves.select("earlier").collect()]
    if not names:
        return spark.createDataFrame([], "file_name string, value string")
    return read_files(spark, root, names).toDF("earlier", "value").join(moves, "earlier").select("file_name", "value")


def archive_files(spark: SparkSession, root: str, missing_ok: bool = False) -> DataFrame:
    """(file_name) of every archive file under ``root``, one row per file.

    Built from the file listing: the binary-file source reads no content when
    only the path or the partition column is selected, so no line is read.
    Names follow ``scan_archive``: the partition value, or the path relative
    to ``root`` for plain text files.
    """
    if missing_ok and not folder_exists(spark, root):
        return spark.createDataFrame([], "file_name string")
    files = spark.read.format("binaryFile").option("basePath", root).load(root)
    if "file_name" in files.columns:
        return files.select(F.col("file_name").cast("string"))
    base = urlparse(root).path.rstrip("/")
    rel = F.regexp_replace(F.col("path"), "^.*?" + re.escape(base) + "/", "")
    return files.select(rel.alias("file_name"))


def archive_run(file_name: Column) -> Column:
    """The folder part of an archive file name (empty when there is none)."""
    return F.regexp_extract(file_name, r"^(.*)/[^/]*$", 1)


def _iso(text: Column) -> Column:
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSS]X"))


def archive_window_start(file_name: Column) -> Column:
    return _iso(F.regexp_extract(file_name, NAME_PATTERN, 1))


def archive_window_end(file_name: Column) -> Column:
    return _iso(F.regexp_extract(file_name, NAME_PATTERN, 2))


def archive_pane(file_name: Column) -> Column:
    return F.regexp_extract(file_name, NAME_PATTERN, 3).try_cast("bigint")


def is_last_pane(file_name: Column) -> Column:
    """Whether the name marks its window's final pane."""
    return file_name.rlike(rf"{NAME_PATTERN}-last")


def is_archive_name(file_name: Column) -> Column:
    """Whether a name tells window and pane in full, with nothing but a shard after them."""
    window = archive_window_start(file_name).isNotNull() & archive_window_end(file_name).isNotNull()
    shape = file_name.rlike(rf"^(.*/)?{NAME_PATTERN}(-last)?(-\d+-of-\d+)?$")
    return shape & window & archive_pane(file_name).isNotNull()


def with_archive_parts(lines: DataFrame) -> DataFrame:
    """Add run, window_start, window_end and pane parsed from file_name."""
    fn = F.col("file_name")
    return lines.withColumns(
        {
            "run": archive_run(fn),
            "window_start": archive_window_start(fn),
            "window_end": archive_window_end(fn),
            "pane": archive_pane(fn),
        }
    )


def windows_in_range(file_name: Column, start: dt.datetime, end: dt.datetime) -> Column:
    """Files whose window lies inside [start, end]; prunes partitions when pushed."""
    from streamledger.operators.orders import instant

    return (archive_window_start(file_name) >= instant(start)) & (
        archive_window_end(file_name) <= instant(end)
    )


def latest_pane_lines(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Keep the lines of the highest pane of each (run, window); others are dropped.

    The highest pane is found from one row per file (a small aggregate of
    the file list) and joined back on file_name, so the lines themselves
    are never shuffled by window; Spark broadcasts the file list when its
    measured size allows and falls back to a shuffle join otherwise.
    ``files`` (see ``archive_files``) gives the file list from the listing;
    without it the list is the distinct file names of ``lines``.
    """
    parts = with_archive_parts(lines)
    listed = with_archive_parts(files) if files is not None else parts
    files = listed.select("file_name", "run", "window_start", "window_end", "pane").distinct()
    latest = files.groupBy("run", "window_start", "window_end").agg(F.max("pane").alias("pane"))
    keep = files.join(latest, ["run", "window_start", "window_end", "pane"]).select("file_name")
    return parts.join(keep, "file_name", "left_semi")


def dealt(lines: DataFrame) -> DataFrame:
    """Deal (file_name, value) lines to writing tasks: small files whole, busy ones in shares.

    Creating files costs more than writing small ones, so they are spread over all shuffle
    partitions instead of being gathered in few tasks. The size of each file is added up
    first; a share is about as large as Spark's advisory partition size.
    """
    spark = lines.sparkSession
    advised = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    size = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(advised)
    shares = lines.groupBy("file_name").agg(
        F.ceil((F.sum(F.octet_length("value").cast("long")) + 1) / size).alias("shares")
    )
    share = F.pmod(F.xxhash64("value"), F.coalesce("shares", F.lit(1)))
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return lines.join(shares, "file_name").repartition(count, "file_name", share).select("file_name", "value")


def write_archive(lines: DataFrame, root: str, mode: str = "append") -> None:
    """Write (file_name, value) lines as the partitioned archive text dataset.

    Each task writes its lines of a file as one part, in their current order.
    With ``mode="overwrite"`` only the files present in ``lines`` are
    replaced (dynamic partition overwrite), so a replayed write is harmless.
    """
    (
        lines.select("file_name", "value")
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_name")
        .text(root)
    )
