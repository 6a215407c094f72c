"""Published lists over successive runs; all requests are made up for the tests."""

from datetime import date, datetime, timezone

import pytest

from seqrec.plans import building_blocks, publishing, serving

SNAPSHOTS = "user_id long, sequence_item_ids string, sequence_ratings string, sequence_timestamps string, event_time double"


def at(day, hour, minute=0):
    return datetime(2025, 3, day, hour, minute, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def snapshots(spark):
    return spark.createDataFrame([(5, "1,2", "3,3", "10,20", 1.0), (6, "", "", "", 1.0)], SNAPSHOTS)


@pytest.fixture(scope="module")
def items(spark):
    # The user vector is the mean of the history, so each item's best neighbours are those of the same direction.
    return spark.createDataFrame([(i, [float(i if d == i % 2 else 0) for d in range(50)]) for i in range(1, 9)], "item_id long, vec array<float>")


REQUESTS = [
    (1, at(1, 0), '{"user_id": 5, "top_k": 2}'),
    (2, at(1, 9), '{"user_id": "5", "top_k": 3, "sequence": [2]}'),
    (3, at(1, 9), '{"user_id": 7, "top_k": 1, "sequence": [4]}'),
    (4, at(1, 23, 59), '{"user_id": 8, "top_k": 1, "sequence": [1]}'),
    (5, at(2, 0), '{"user_id": 7, "top_k": 2, "sequence": [3]}'),
    (6, at(2, 1), '{"user_id": 8}'),
    (7, at(2, 2), '{"user_id": 8, "top_k": 0}'),
    (8, at(4, 2), "{broken"),
]
#: user: items, request and day after the last run.  User 8's second request has no history and so an empty list.
LAST = {5: ([8, 6, 4], 2, date(2025, 3, 1)), 7: ([7, 5], 5, date(2025, 3, 2)), 8: ([], 6, date(2025, 3, 2))}


def test_no_requests(spark, snapshots, items, scratch):
    none = spark.createDataFrame([], "request_id long, received_at timestamp, body string")
    assert publishing.publish_days(none, snapshots, items, scratch).count() == 0


def test_histories_go_on_from_the_last_version(spark, sf0001, scratch):
    first = serving.splice_sequences(spark, sf0001, output=scratch).toPandas().set_index("user_id").sort_index()
    second = serving.splice_sequences(spark, sf0001, output=scratch).toPandas().set_index("user_id").sort_index()
    assert first["appended"].sum() > 0 == second["appended"].sum()
    assert first["item_ids"].map(list).tolist() == second["item_ids"].map(list).tolist()


def test_summary_counts_users_and_shows_lists(spark, sf0001):
    rows = {r.outcome: r for r in building_blocks.recommendation_summary(spark, sf0001).collect()}
    answered = rows.pop("answered")
    assert 0 < answered.users <= answered.requests and len(answered.samples) == min(3, answered.users)
    assert answered.mean_list_length == round(answered.mean_list_length, 1) and answered.distinct_items > 0
    assert all(outcome.startswith("quarantined: ") and r.requests > 0 and r.users is None for outcome, r in rows.items())
