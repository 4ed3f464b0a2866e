"""streamledger: message-ingestion analytics on Spark.

Turns broker message streams into analytics tables: decode envelopes carried
as attributes, protobuf or Avro payloads; validate and publish API requests;
route customers to tables; archive order streams in hourly windows with late
data handling; replay the archive in batch to count orders.

Every job is a plain ``DataFrame -> DataFrame`` function or a Structured
Streaming query built from them; see ``streamledger.plans`` for the runnable
jobs over a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Ship this package's functions to executors by value, so Python workers
# need only pyspark, pyarrow and protobuf installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["schemas", "session"]
