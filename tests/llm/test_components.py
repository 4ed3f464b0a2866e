"""Connected components: the classes, and the work that a small graph takes."""

from __future__ import annotations

import contextlib

import pytest

from streamledger.llm import mixing
from streamledger.llm.components import components


@contextlib.contextmanager
def many_partitions(spark, partitions: int = 60):
    """Shuffles with a task for every partition; gives a function that counts the tasks so far."""
    own = {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before, context = {k: spark.conf.get(k) for k in own}, spark.sparkContext
    group = f"tasks-{partitions}-{id(own)}"

    def tasks() -> int:
        status = context.statusTracker()
        jobs = [status.getJobInfo(j) for j in status.getJobIdsForGroup(group)]
        stages = {s for job in jobs if job for s in job.stageIds}
        return sum(info.numCompletedTasks for s in stages if (info := status.getStageInfo(s)))

    for k, v in own.items():
        spark.conf.set(k, v)
    context.setJobGroup(group, "counted tasks")
    try:
        yield tasks
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for k, v in before.items():
            spark.conf.set(k, v)


def test_a_small_graph_takes_few_tasks(spark):
    path = [(i, i + 1) for i in range(100, 140)]
    edges = spark.createDataFrame([*path, (7, 7), (9, 3), (3, 9), (None, 1)], "a long, b long")
    with many_partitions(spark) as tasks:
        found = {tuple(r) for r in components(edges).collect()}
        assert 0 < tasks() < 600
    assert found == {(i, 100) for i in range(100, 141)} | {(9, 3), (3, 3)}


def test_large_graphs_give_the_same_classes(spark, monkeypatch):
    edges = spark.createDataFrame([(i, i * 7 % 50 + 50 * (i % 3)) for i in range(150)], "a long, b long")
    together = sorted(map(tuple, components(edges).collect()))
    monkeypatch.setattr("streamledger.llm.components.gathered", lambda df, rows: df)
    assert sorted(map(tuple, components(edges).collect())) == together


def test_raking_a_small_table_takes_few_tasks(spark):
    cells = spark.createDataFrame(
        [(f"s{i % 7}", ["en", "de", None][i % 3], ["prose", "tables"][i % 2], 10 + i) for i in range(42)],
        "source string, lang string, topic string, tokens long",
    )
    targets = mixing.flattened_targets(cells)
    with many_partitions(spark) as tasks:
        shares = mixing.rake(cells, targets).collect()
        assert 0 < tasks() < 1_500
    assert len(shares) == 42
    assert sum(r.tokens * r.factor for r in shares) == pytest.approx(sum(r.tokens for r in shares))
