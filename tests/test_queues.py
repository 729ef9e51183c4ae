"""Work queue: severity boundaries, actions, ordering and summaries."""

import os

import pytest
from pyspark.sql import functions as F
from opsready.plans import queues
from opsready.plans.readiness import current_cases, current_claims, current_onboarding

ITEM_SCHEMA = ("module string, record_id string, clinic_id string, payer string, readiness_status string, "
               "blocker_category string, owner_team string, age_days double, synthetic_impact double")


def items(spark, rows):
    return spark.createDataFrame(rows, ITEM_SCHEMA)


def test_queue_size_equals_open_records(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    queue = queues.queue_frame(spark, folder)
    open_records = sum(
        df.where(~F.col(col).eqNullSafe("READY")).count()
        for df, col in ((current_cases(spark, folder, ("readiness_status",)), "readiness_status"),
                        (current_onboarding(spark, folder, ("readiness_status",)), "readiness_status"),
                        (current_claims(spark, folder, ("claim_readiness_status",)), "claim_readiness_status")))
    assert queue.count() == open_records
    counts = queues.queue_severity_counts(spark, folder).first()
    assert counts.total == open_records
    backlog = queues.owner_team_backlog(spark, folder).collect()
    assert all(r.high + r.medium + r.low == r.items for r in backlog)
    assert sum(r.items for r in backlog) == open_records


def test_queue_age_quantiles_are_close_to_exact(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    queue = queues.queue_frame(spark, folder)
    exact = {}
    for r in queue.select("module", "severity", "age_days").collect():
        exact.setdefault((r.module, r.severity), []).append(r.age_days)
    for r in queues.queue_age_quantiles(spark, folder).collect():
        ages = sorted(exact[(r.module, r.severity)])
        assert r.items == len(ages)
        for quantile, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, a in enumerate(ages) if a == value]
            target = quantile * len(ages)
            assert min(abs(k - target) for k in ranks) <= max(1.0, 0.01 * len(ages))


def test_command_center_refresh_equals_its_parts(spark, data_dir):
    from opsready.plans import command_center, metrics
    from opsready.sources.storage import table_location
    from tests.helpers import assert_same, spark_rows
    folder = os.path.join(data_dir, "odd")
    kpis = command_center.command_center_refresh(spark, folder)
    assert_same(spark_rows(kpis), spark_rows(metrics.command_center_kpis(spark, folder)))
    matrix = spark.read.parquet(table_location(spark, "command_center/status_matrix", folder))
    assert_same(spark_rows(matrix), spark_rows(metrics.status_by_workflow(spark, folder)))
    top = spark.read.parquet(table_location(spark, "command_center/top_actions", folder))
    assert_same(spark_rows(top), spark_rows(queues.top_actions(spark, folder)))


def test_consecutive_pairs_split_a_hot_record(spark):
    """One record holding most rows is split across tasks; the pairs equal a
    brute-force walk over each record's versions."""
    import random
    from collections import Counter

    from pyspark.sql import functions as F
    rng = random.Random(3)
    statuses = ["READY", "BLOCKED", "NEEDS REVIEW", None]
    rows = [("HOT", t, rng.choice(statuses)) for t in range(6000)]
    rows += [(f"R{i}", t, rng.choice(statuses)) for i in range(300) for t in range(rng.randint(1, 4))]
    rows += [("HOT", 10, "READY"), ("HOT", 10, "BLOCKED")]
    df = spark.createDataFrame(rows, "id string, ts long, status string")
    got = Counter((r.from_status, r.to_status)
                  for r in queues.consecutive_pairs(df.repartition(8), "id", "ts", "status").collect())
    by_key = {}
    for k, t, v in rows:
        by_key.setdefault(k, {}).setdefault(t, []).append(v)
    want = Counter()
    for versions in by_key.values():
        ordered = [min([v for v in vs if v is not None], default=None) for _, vs in sorted(versions.items())]
        want.update(zip(ordered, ordered[1:]))
    assert got == want
    parts = (df.repartitionByRange(8, "id", "ts").where(F.col("id") == "HOT")
             .select(F.spark_partition_id().alias("p")).distinct().count())
    assert parts > 1
