"""Query results stay correct when shuffle outputs are lost mid-job, as on executor failure."""

import threading

from tests.expectations import assert_query_result
from tests.support import large_input_plans, run_queries

# These cover tiled joins, cross-partition ranking, graph traversal, NumPy tiles and streaming.
QUERY_NAMES = [
    "user_pair_stats",
    "lookalike",
    "lookalike_hops",
    "recommend_top_n",
    "stream_new_visitors",
]
NUM_FAILURES = 10


def test_queries_recover_from_lost_shuffle_outputs(spark, odd_tables):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    finished = threading.Event()

    def drop_shuffle_outputs():
        for _ in range(NUM_FAILURES):
            if not finished.wait(2):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    failure_thread = threading.Thread(target=drop_shuffle_outputs)
    failure_thread.start()
    try:
        with large_input_plans(spark):
            results = run_queries(spark, odd_tables, QUERY_NAMES)
    finally:
        finished.set()
        failure_thread.join()
    for name, future in results.items():
        assert_query_result(name, future.result(), odd_tables)
