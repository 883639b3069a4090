import os
import tempfile

from pyspark.sql import functions as F

from metrolens.plans.scoring import check_requests
from metrolens.streaming.recommendations import run_recommendation_stream, winners_with_drivers


def test_each_request_is_logged_once_across_restarts(spark, sf0001):
    requests = spark.read.parquet(os.path.join(sf0001, "compare_requests.parquet"))
    cities = spark.read.parquet(os.path.join(sf0001, "city_master.parquet"))
    home = tempfile.mkdtemp(prefix="stream-")

    def run():
        return run_recommendation_stream(spark, f"{home}/in", requests.schema, cities, f"{home}/out", f"{home}/checkpoint")

    early = requests.where(F.col("request_id") % 2 == 0)
    early.coalesce(1).write.mode("append").parquet(f"{home}/in")
    first = run().count()
    # The second delivery holds every request, those of the first one again.
    requests.coalesce(1).write.mode("append").parquet(f"{home}/in")
    found = sorted(map(tuple, run().collect()))
    expected = sorted(map(tuple, winners_with_drivers(check_requests(requests, cities)).collect()))
    assert found == expected
    assert 0 < first < len(found)
