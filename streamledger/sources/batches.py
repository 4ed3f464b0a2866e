"""A table that records its own micro-batches, served as a stream.

Each row of such a table carries the number of the micro-batch in which it arrived. The
stream delivers one number per micro-batch, in rising order, and the rows of that number are
then read from the table with the number as a pushed-down filter. The checkpoint holds the
last number handled, so a restarted query resumes at the next one, or repeats the one that
it had not finished.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

NUMBER = "batch_no"


class _Numbers(SimpleDataSourceStreamReader):
    """One number per micro-batch; an offset is the last number delivered."""

    def __init__(self, numbers: list[int]):
        self.numbers = sorted(numbers)

    def initialOffset(self) -> dict:
        return {"last": None}

    def _between(self, start: dict, end: dict) -> list[int]:
        first, last = start["last"], end["last"]
        return [n for n in self.numbers if (first is None or n > first) and (last is None or n <= last)]

    def read(self, start: dict):
        following = self._between(start, {"last": None})[:1]
        return iter([(n,) for n in following]), {"last": following[0]} if following else start

    def readBetweenOffsets(self, start: dict, end: dict):
        return iter([(n,) for n in self._between(start, end)])


class BatchNumbers(DataSource):
    """Streaming source of the batch numbers given in the option ``numbers``."""

    @classmethod
    def name(cls) -> str:
        return "batch_numbers"

    def schema(self) -> str:
        return f"{NUMBER} long"

    def simpleStreamReader(self, schema) -> _Numbers:
        return _Numbers([int(n) for n in self.options["numbers"].split(",") if n])


def run_by_number(
    table: DataFrame, batch_fn: Callable[[DataFrame, int], None], checkpoint: str, number: str = NUMBER
) -> None:
    """Hand ``table`` to ``batch_fn`` one micro-batch at a time, to the last number it holds now.

    ``batch_fn`` gets the rows of one number and Spark's id of the micro-batch, which rises by
    one from 0. Its failure stops the run and is raised; a later run with the same checkpoint
    starts with the rows that failed. Rows without a number are never delivered.
    """
    spark = table.sparkSession
    numbers = [r[0] for r in table.select(number).where(F.col(number).isNotNull()).distinct().collect()]
    spark.dataSource.register(BatchNumbers)

    def handle(tick: DataFrame, batch_id: int) -> None:
        for row in tick.collect():
            batch_fn(table.where(F.col(number) == row[0]), batch_id)

    stream = spark.readStream.format(BatchNumbers.name()).option("numbers", ",".join(map(str, numbers))).load()
    query = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
