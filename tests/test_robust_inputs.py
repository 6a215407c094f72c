"""Inputs that real tables have: folders of part files, times in the future, other session zones, odd requests."""

import datetime

import pytest

from seqrec.plans.preparation import item_metadata_ingest
from seqrec.sources.requests import parse_requests
from seqrec.sources.tables import SCHEMAS

DAY = 86400


def _ratings(spark, rows):
    data = [(u, i, 4.0, ts, datetime.datetime.fromtimestamp(logged, datetime.timezone.utc)) for u, i, ts, logged in rows]
    return spark.createDataFrame(data, SCHEMAS["ratings"])


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_two_runs_in_one_second_keep_their_records_apart(spark, sf0001, scratch):
    runs = [item_metadata_ingest(spark, sf0001, f"{scratch}/features") for _ in range(2)]
    assert [r.count() for r in runs] == [r.select("item_id").distinct().count() for r in runs]


@pytest.mark.parametrize("body, reason", [('{"user_id": 5}', None), ('{"user_id": 5} trailing', "not_a_json_object"), ('{"user_id": 5, "sequence": [1, null]}', "bad_sequence")])
def test_request_bodies(spark, body, reason):
    row = spark.createDataFrame([(1, None, body)], SCHEMAS["requests"])
    assert parse_requests(row).first()["reason"] == reason
