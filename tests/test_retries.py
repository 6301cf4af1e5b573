"""Jobs give the same tables when tasks fail and are retried, as when an executor is lost.

Runs in its own Spark application on ``local[2,4]`` (local mode retries a task only when the master
allows several attempts). A test-only UDF fails the first attempt of one task in every stage where
it appears.
"""

import os
import subprocess
import sys
import tempfile
import textwrap

SCRIPT = textwrap.dedent(
    """
    import sys, tempfile
    from pyspark import TaskContext
    from pyspark.sql import SparkSession, functions as F
    spark = (SparkSession.builder.master("local[2,4]").config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", "4").config("spark.sql.session.timeZone", "UTC").getOrCreate())
    spark.sparkContext.setLogLevel("OFF")
    from seriesmart.plans.chain import DAILY_TRANSACTIONS_COLUMNS, daily_transactions
    from seriesmart.plans.market import price_offers
    from seriesmart.operators.dedup import latest_per_key
    from seriesmart.sinks import merge_latest, read_back, write_replace
    from seriesmart.sources import read_table

    @F.udf("bigint")
    def flaky(value):
        context = TaskContext.get()
        if context.attemptNumber() == 0 and context.partitionId() == 0:
            raise RuntimeError("injected task failure")
        return value

    root, scratch = sys.argv[1], sys.argv[2]
    blocks = read_table(spark, root, "blocks").repartition(3)
    clean = sorted(map(tuple, daily_transactions(blocks).collect()))
    shaky = blocks.withColumn("transaction_count", flaky("transaction_count"))
    write_replace(daily_transactions(shaky), scratch + "/t", DAILY_TRANSACTIONS_COLUMNS)
    loaded = write_replace(daily_transactions(shaky), scratch + "/t", DAILY_TRANSACTIONS_COLUMNS)
    back = sorted(map(tuple, read_back(spark, scratch + "/t", DAILY_TRANSACTIONS_COLUMNS).collect()))
    assert loaded == len(clean), (loaded, len(clean))
    assert back == clean

    responses = read_table(spark, root, "api_responses").repartition(3)
    offers = price_offers(responses)
    shaky_offers = offers.withColumn("response_id", flaky("response_id"))
    merge_latest(spark, scratch + "/h", shaky_offers, ["series_id", "date"], ["fetched_at", "response_id"])
    merge_latest(spark, scratch + "/h", shaky_offers, ["series_id", "date"], ["fetched_at", "response_id"])
    got = sorted(map(tuple, spark.read.parquet(scratch + "/h").collect()))
    want = sorted(map(tuple, latest_per_key(offers, ["series_id", "date"], ["fetched_at", "response_id"]).collect()))
    assert got == want
    print("retries ok")
    """
)


def test_results_survive_task_retries(sf001):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    env = dict(os.environ, PYTHONPATH=os.pathsep.join([os.getcwd(), os.environ.get("PYTHONPATH", "")]))
    done = subprocess.run([sys.executable, "-c", SCRIPT, sf001, scratch], capture_output=True, text=True,
                          timeout=600, env=env)
    assert "retries ok" in done.stdout, done.stderr[-3000:]
