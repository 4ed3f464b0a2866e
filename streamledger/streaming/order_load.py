"""Loading orders in fail mode or in reject mode, from one checkpoint.

In fail mode a micro-batch is checked as a whole before anything of it is written; a bad
record ends the job. The same checkpoint can then go on in reject mode: the batch that
failed is delivered again, its good rows are stored and its bad ones set aside.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamledger.operators import ingest
from streamledger.schemas import ENVELOPE_COLUMNS
from streamledger.sources.batches import run_by_number
from streamledger.streaming.jobs import BatchFn, create_batch_table, write_batch

LOADED = "delivery_id bigint, batch_no bigint, type string, id string, amount double, phase string"
STOPPED = "stopped before writing: a record cannot be decoded"


class BadRecordError(RuntimeError):
    """A micro-batch held a record that cannot be decoded, and nothing of it was stored."""


def load_batch(table: str, quarantine: str, strict: bool) -> BatchFn:
    """foreachBatch function that stores decodable orders, marked with the phase of the load."""
    phase = "strict" if strict else "resumed"

    def handle(batch: DataFrame, batch_id: int) -> None:
        keep = [*ENVELOPE_COLUMNS, "delivery_id", "batch_no"]
        decoded = ingest.decode_orders(batch, keep=keep).persist()
        try:
            valid, rejects = ingest.split_rejects(decoded)
            bad = rejects.select("delivery_id", "reason").first() if strict else None
            if bad is not None:
                raise BadRecordError(f"{STOPPED}: delivery {bad['delivery_id']}, {bad['reason']}")
            rows = valid.select("delivery_id", "batch_no", "type", "id", "amount", F.lit(phase).alias("phase"))
            write_batch(rows, table, batch_id)
            write_batch(rejects.select(*keep, "reason"), quarantine, batch_id)
        finally:
            decoded.unpersist()

    return handle


def load_orders(deliveries: DataFrame, work: str, strict: bool) -> None:
    """Load numbered deliveries into ``<work>/orders``, going on where the last run ended.

    A strict run raises BadRecordError at the first micro-batch with a bad record.
    """
    create_batch_table(deliveries.sparkSession, f"{work}/orders", LOADED)
    handle = load_batch(f"{work}/orders", f"{work}/quarantine", strict)
    try:
        run_by_number(deliveries, handle, f"{work}/checkpoint")
    except StreamingQueryException as error:
        if strict and STOPPED in str(error):
            raise BadRecordError(str(error)) from error
        raise
