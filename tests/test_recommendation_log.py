import datetime as dt
import os
import tempfile
from metrolens.plans.text import append_recommendation_log, recommendation_history, recommendation_log


def test_predictions_are_logged_once(spark, sf0001):
    users = [r.user_id for r in spark.read.parquet(os.path.join(sf0001, "user_profiles.parquet"))
             .select("user_id").distinct().orderBy("user_id").limit(3).collect()]
    city = spark.read.parquet(os.path.join(sf0001, "city_master.parquet")).orderBy("city_id").first()
    log = os.path.join(tempfile.mkdtemp(prefix="log-"), "log")

    def append(user_ids, confidence, day):
        made = spark.createDataFrame([(u, city.city_name, confidence) for u in user_ids],
                                     "user_id long, predicted_city string, confidence double")
        return append_recommendation_log(spark, sf0001, log, dt.datetime(2024, 1, day), "v1", made)

    assert append(users[:2], 0.5, 1) == (2, 2, 2)
    # Two of the three predictions are in the log already and stay as they are.
    assert append(users, 0.9, 2) == (3, 1, 3)
    rows = {r.request_id: (r.city_id, r.confidence, r.created_at.day) for r in spark.read.parquet(log).collect()}
    assert rows == {users[0]: (city.city_id, 0.5, 1), users[1]: (city.city_id, 0.5, 1), users[2]: (city.city_id, 0.9, 2)}
