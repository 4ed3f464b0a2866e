"""Helpers that the corpus operators share: words, worker state, written tables."""

from __future__ import annotations

import os
import sys
import types
from collections.abc import Callable
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.session import fresh_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared job folder and read it back.

    Later steps start from the files, so a lost executor repeats one step at
    most, and columns that a step does not need are not read.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """Mark a written table of short rows for broadcast if it has at most ``rows`` rows.

    A larger one is joined by a shuffle, as Spark plans it.
    """
    return F.broadcast(df) if df.count() <= rows else df


def gathered(df: DataFrame, rows: int, most: int = 100_000) -> DataFrame:
    """``df``, a table of ``rows`` short rows, in one partition if these are at most ``most``.

    Its groups and joins then need no shuffles, each of which would start a task for every
    shuffle partition and keep the driver busy. A larger table stays spread out.
    """
    return df.coalesce(1) if rows <= most else df


def worker_state(name: str, make: Callable[[], Any]) -> Any:
    """A value made once in each Python worker process and kept between tasks.

    The package ships its functions by value, so a module global would start
    empty in every task; this keeps tokenizers and word caches in a module of
    the worker's own.
    """
    holder = sys.modules.setdefault(
        "streamledger_worker_state", types.ModuleType("streamledger_worker_state")
    )
    if not hasattr(holder, name):
        setattr(holder, name, make())
    return getattr(holder, name)


def ascii_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, as UTF-8; null text has none."""
    return text.encode("utf-8", "replace").split() if text else []


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes so that any of their bits can be used."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(29))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
