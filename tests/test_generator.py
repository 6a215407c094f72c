"""Period-log generator: valid items within the growing catalogue, ratings in range, repeatable output."""

import numpy as np
from pyspark.sql import functions as F

from seqrec.plans import generator
from seqrec.sources.tables import read_table


def test_generated_log(spark, sf0001):
    a = generator.generate_period_log(spark, sf0001, periods=6, seed=3).toPandas()
    b = generator.generate_period_log(spark, sf0001, periods=6, seed=3).toPandas()
    key = ["user_id", "slot", "role", "pos"]
    assert a.sort_values(key).reset_index(drop=True).equals(b.sort_values(key).reset_index(drop=True))
    items = np.sort(read_table(spark, sf0001, "movies").select("item_id").distinct().toPandas()["item_id"].to_numpy())
    assert set(a["item_id"]) <= set(items)
    assert a["rating"].between(1, 5).all()
    idx = np.searchsorted(items, a["item_id"].to_numpy())
    limit = (len(items) * (generator.CATALOGUE_START + (1 - generator.CATALOGUE_START) * a["period"] / 5)).astype(int)
    assert (idx < np.maximum(limit, 1)).all()
    users = read_table(spark, sf0001, "ratings").select("user_id").distinct().count()
    active = a.groupby(["user_id", "period"]).ngroups / (users * 6)
    assert 0.55 < active < 0.85
    assert set(a["phase"]) <= {"train", "eval"} and (a[a["phase"] == "eval"]["period"] == 5).all()


def test_generated_rows_are_not_sent_to_every_task(spark):
    users = spark.range(20).select(F.col("id").alias("user_id")).distinct()
    catalogue = spark.range(50).select(F.col("id").alias("item_idx"), (F.col("id") + 100).alias("item_id"))
    rows = generator.period_rows(users, catalogue, periods=3, seed=1)
    assert {r["user_id"] for r in rows.collect()} <= set(range(20))
    assert "BroadcastHashJoin" not in rows._jdf.queryExecution().executedPlan().toString()
