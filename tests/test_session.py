"""Working folders of sessions that name no checkpoint folder."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

from tarmac.operators.dedup import keep_first
from tarmac.session import prepare


def test_plain_session_can_write_tables(sf):
    """A new process, since a session keeps the settings of the first one in its process."""
    code = textwrap.dedent("""
        import sys
        from pyspark.sql import SparkSession
        from tarmac.plans import star
        from tarmac.session import work_root
        spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
        assert star.fact_bookings(spark, sys.argv[1]).count() > 0
        assert work_root(spark) == work_root(spark)
    """)
    plain = {k: v for k, v in os.environ.items() if k not in ("SPARK_CONF_DIR", "PYSPARK_SUBMIT_ARGS")}
    done = subprocess.run([sys.executable, "-c", code, sf], env=plain, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]


def test_tasks_stay_small_in_a_session_with_few_shuffle_partitions(spark):
    """One row per key comes from more tasks than the session has shuffle partitions, if there is enough data."""
    small = {"spark.sql.shuffle.partitions": "2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
             "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    before = {k: spark.conf.get(k) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        rows = prepare(spark).range(50_000).selectExpr("cast(id % 40000 as string) as key", "id")
        kept = keep_first(rows, ["key"], ["id"])
        assert kept.rdd.getNumPartitions() > 2
        assert kept.agg({"id": "max"}).first()[0] == 39_999 and kept.count() == 40_000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
