"""Quality of logged ranking predictions: NE, accuracy, grouped AUC, regression errors,
trailing windows, task losses; and serving latency percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqrec.operators import metrics as M
from seqrec.sources.tables import read_table

BINARY_TASKS = ("click", "like")
REGRESSION_TASKS = ("watch_time",)


def logged_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct logged prediction rows with a prediction."""
    return read_table(spark, data_dir, "scored_candidates").distinct().filter(F.col("pred").isNotNull())


def _classification(sums: DataFrame, keys: list[str]) -> DataFrame:
    return sums.select(
        *keys, F.col("rows"), M.ne_from_sums(F.col("sw"), F.col("swy"), F.col("swl")).alias("ne"), M.ratio(F.col("swc"), F.col("sw")).alias("accuracy")
    )


def ranking_period_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """NE, accuracy and grouped AUC per (period, task) and per task over all periods."""
    rows = logged_predictions(spark, data_dir).filter(F.col("task").isin(*BINARY_TASKS))
    p, y, w = F.col("pred"), F.col("label"), F.col("weight")
    sums_cols = [F.count(F.lit(1)).alias("rows"), *M.classification_sums(p, y, w)]
    per_period = _classification(rows.groupBy("period", "task").agg(*sums_cols), ["period", "task"])
    overall = _classification(rows.groupBy("task").agg(*sums_cols), ["task"])
    auc_rows = rows.filter(F.col("weight") > 0)
    auc_period = M.grouped_auc(auc_rows, ["period", "task"])
    auc_all = M.grouped_auc(auc_rows, ["task"])
    a = per_period.join(auc_period, ["period", "task"], "left")
    b = overall.join(auc_all, ["task"], "left").withColumn("period", F.lit(None).cast("int"))
    cols = ["period", "task", F.col("rows").cast("long"), "ne", "accuracy", "gauc"]
    return a.select(*cols).unionByName(b.select(*cols))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted MSE and MAE per regression task."""
    rows = logged_predictions(spark, data_dir).filter(F.col("task").isin(*REGRESSION_TASKS))
    s = rows.groupBy("task").agg(F.count(F.lit(1)).alias("rows"), *M.regression_sums(F.col("pred"), F.col("label"), F.col("weight")))
    return s.select("task", F.col("rows").cast("long"), M.ratio(F.col("swse"), F.col("sw")).alias("mse"), M.ratio(F.col("swae"), F.col("sw")).alias("mae"))


def windowed_metrics(spark: SparkSession, data_dir: str, window: int = 3) -> DataFrame:
    """Per period and task: metrics over all periods so far and over the trailing ``window`` periods.

    Additive sums are computed once per (task, period) -- a table with one row per
    period -- and the lifetime and trailing frames are windows over that small table.
    """
    rows = logged_predictions(spark, data_dir)
    p, y, w = F.col("pred"), F.col("label"), F.col("weight")
    d = p - y
    sums = rows.groupBy("task", "period").agg(*M.classification_sums(p, y, w), F.sum(w * d * d).alias("swse"))
    life = Window.partitionBy("task").orderBy("period").rangeBetween(Window.unboundedPreceding, 0)
    trail = Window.partitionBy("task").orderBy("period").rangeBetween(-(window - 1), 0)
    names = ["sw", "swy", "swl", "swc", "swse"]
    framed = sums.select("task", "period", *[F.sum(n).over(life).alias(f"l_{n}") for n in names], *[F.sum(n).over(trail).alias(f"w_{n}") for n in names])
    binary = F.col("task").isin(*BINARY_TASKS)
    reg = F.col("task").isin(*REGRESSION_TASKS)

    def ne(pfx):
        return F.when(binary, M.ne_from_sums(F.col(f"{pfx}_sw"), F.col(f"{pfx}_swy"), F.col(f"{pfx}_swl")))

    def acc(pfx):
        return F.when(binary, M.ratio(F.col(f"{pfx}_swc"), F.col(f"{pfx}_sw")))

    def mse(pfx):
        return F.when(reg, M.ratio(F.col(f"{pfx}_swse"), F.col(f"{pfx}_sw")))

    return framed.select(
        "period", "task", ne("l").alias("lifetime_ne"), ne("w").alias("window_ne"), acc("l").alias("lifetime_accuracy"),
        acc("w").alias("window_accuracy"), mse("l").alias("lifetime_mse"), mse("w").alias("window_mse"),
    )


def multitask_loss(spark: SparkSession, data_dir: str, factors: dict[str, float] | None = None) -> DataFrame:
    """Per task Σw·loss / max(Σw, 1) times the task factor (log loss for binary tasks,
    squared error for regression), plus the total."""
    factors = factors or {}
    rows = logged_predictions(spark, data_dir)
    q = M.clamped(F.col("pred"))
    y = F.col("label")
    bce = -(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))
    se = (F.col("pred") - y) ** 2
    loss = F.when(F.col("task").isin(*REGRESSION_TASKS), se).otherwise(bce)
    factor = F.lit(1.0)
    for task, f in factors.items():
        factor = F.when(F.col("task") == task, F.lit(float(f))).otherwise(factor)
    per = rows.groupBy("task").agg(F.sum("weight").alias("weight_sum"), F.sum(F.col("weight") * loss).alias("_wl"))
    per = per.select("task", "weight_sum", (F.col("_wl") / F.greatest(F.col("weight_sum"), F.lit(1.0)) * factor).alias("loss"))
    total = per.agg(F.sum("loss").alias("loss")).select(F.lit("total").alias("task"), F.lit(None).cast("double").alias("weight_sum"), "loss")
    return per.unionByName(total)


# Percentiles reported for serving latency, by column name.
LATENCY_QUANTILES = {"p50": 0.5, "p80": 0.8, "p90": 0.9, "p95": 0.95, "p99": 0.99, "p999": 0.999}
SERVING_STAGES = ("queue", "preprocess", "predict", "postprocess")


def latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact latency percentiles and mean per stage and end to end, and overall queries per second."""
    log = read_table(spark, data_dir, "timing_log").dropDuplicates(["query_id", "stage"])
    complete = log.groupBy("query_id").agg(
        F.count_distinct("stage").alias("_stages"), F.sum("latency_us").alias("latency_us")
    ).filter(F.col("_stages") == len(SERVING_STAGES))
    values = log.select("stage", "latency_us").unionByName(complete.select(F.lit("total").alias("stage"), "latency_us"))
    pct = M.exact_percentiles(values, "stage", "latency_us", LATENCY_QUANTILES)
    stats = values.groupBy("stage").agg(F.count(F.lit(1)).alias("n"), F.avg("latency_us").alias("mean"))
    span = log.agg(
        F.count_distinct("query_id").alias("_q"),
        F.min(F.unix_micros("started_at")).alias("_t0"),
        F.max(F.unix_micros("started_at") + F.col("latency_us")).alias("_t1"),
    ).select(F.lit("total").alias("stage"), (F.col("_q") / ((F.col("_t1") - F.col("_t0")) / 1e6)).alias("qps"))
    out = stats.join(pct, "stage").join(span, "stage", "left")
    return out.select("stage", F.col("n").cast("long"), *[F.col(k).cast("double") for k in LATENCY_QUANTILES], F.col("mean").cast("double"), "qps")


# Reference SQL (DuckDB; tables as views under their names) for the jobs above.
_PRED_ROWS_SQL = "SELECT DISTINCT * FROM scored_candidates WHERE pred IS NOT NULL"
_Q = "least(greatest(pred, 1e-7), 1 - 1e-7)"
_SUMS = (
    f"count(*) AS rows, sum(weight) AS sw, sum(weight * label) AS swy, "
    f"sum(weight * -(label * ln({_Q}) + (1 - label) * ln(1 - {_Q}))) AS swl, "
    f"sum(weight * CASE WHEN (pred >= 0.5) = (label = 1) THEN 1.0 ELSE 0.0 END) AS swc"
)
_NE = (
    "CASE WHEN sw = 0 OR swy / sw <= 0 OR swy / sw >= 1 THEN NULL ELSE (swl / sw) / "
    "(-((swy / sw) * ln(swy / sw) + (1 - swy / sw) * ln(1 - swy / sw))) END"
)

RANKING_PERIOD_REPORT_SQL = f"""
WITH r AS ({_PRED_ROWS_SQL} AND task IN ('click', 'like')),
sp AS (SELECT period, task, {_SUMS} FROM r GROUP BY period, task),
sa AS (SELECT NULL::INTEGER AS period, task, {_SUMS} FROM r GROUP BY task),
pos AS (SELECT * FROM r WHERE weight > 0 AND label = 1), neg AS (SELECT * FROM r WHERE weight > 0 AND label <> 1),
ap AS (SELECT p.period, p.task, p.request_id,
              avg(CASE WHEN p.pred > n.pred THEN 1.0 WHEN p.pred = n.pred THEN 0.5 ELSE 0.0 END) AS auc
       FROM pos p JOIN neg n ON p.request_id = n.request_id AND p.task = n.task AND p.period = n.period GROUP BY 1, 2, 3),
aa AS (SELECT p.task, p.request_id, avg(CASE WHEN p.pred > n.pred THEN 1.0 WHEN p.pred = n.pred THEN 0.5 ELSE 0.0 END) AS auc
       FROM pos p JOIN neg n ON p.request_id = n.request_id AND p.task = n.task GROUP BY 1, 2),
gp AS (SELECT period, task, avg(auc) AS gauc FROM ap GROUP BY 1, 2),
ga AS (SELECT task, avg(auc) AS gauc FROM aa GROUP BY 1)
SELECT sp.period, sp.task, sp.rows, {_NE} AS ne, CASE WHEN sw = 0 THEN NULL ELSE swc / sw END AS accuracy, gp.gauc
FROM sp LEFT JOIN gp USING (period, task)
UNION ALL
SELECT sa.period, sa.task, sa.rows, {_NE}, CASE WHEN sw = 0 THEN NULL ELSE swc / sw END, ga.gauc
FROM sa LEFT JOIN ga USING (task)
"""

REGRESSION_METRICS_SQL = f"""
WITH r AS ({_PRED_ROWS_SQL} AND task = 'watch_time')
SELECT task, count(*) AS rows,
  CASE WHEN sum(weight) = 0 THEN NULL ELSE sum(weight * (pred - label) * (pred - label)) / sum(weight) END AS mse,
  CASE WHEN sum(weight) = 0 THEN NULL ELSE sum(weight * abs(pred - label)) / sum(weight) END AS mae
FROM r GROUP BY task
"""

MULTITASK_LOSS_SQL = f"""
WITH r AS ({_PRED_ROWS_SQL}),
l AS (SELECT task, weight, CASE WHEN task = 'watch_time' THEN (pred - label) * (pred - label)
        ELSE -(label * ln({_Q}) + (1 - label) * ln(1 - {_Q})) END AS loss FROM r),
t AS (SELECT task, sum(weight) AS weight_sum, sum(weight * loss) / greatest(sum(weight), 1) AS loss FROM l GROUP BY task)
SELECT task, weight_sum, loss FROM t UNION ALL SELECT 'total', NULL, sum(loss) FROM t
"""

WINDOWED_METRICS_SQL = f"""
WITH r AS ({_PRED_ROWS_SQL}),
s AS (SELECT task, period, {_SUMS}, sum(weight * (pred - label) * (pred - label)) AS swse FROM r GROUP BY task, period),
f AS (SELECT task, period,
  sum(sw) OVER l AS l_sw, sum(swy) OVER l AS l_swy, sum(swl) OVER l AS l_swl, sum(swc) OVER l AS l_swc, sum(swse) OVER l AS l_swse,
  sum(sw) OVER w AS w_sw, sum(swy) OVER w AS w_swy, sum(swl) OVER w AS w_swl, sum(swc) OVER w AS w_swc, sum(swse) OVER w AS w_swse
  FROM s WINDOW l AS (PARTITION BY task ORDER BY period RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                w AS (PARTITION BY task ORDER BY period RANGE BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT period, task,
  CASE WHEN task IN ('click', 'like') THEN {_NE.replace('sw', 'l_sw')} END AS lifetime_ne,
  CASE WHEN task IN ('click', 'like') THEN {_NE.replace('sw', 'w_sw')} END AS window_ne,
  CASE WHEN task IN ('click', 'like') AND l_sw <> 0 THEN l_swc / l_sw END AS lifetime_accuracy,
  CASE WHEN task IN ('click', 'like') AND w_sw <> 0 THEN w_swc / w_sw END AS window_accuracy,
  CASE WHEN task = 'watch_time' AND l_sw <> 0 THEN l_swse / l_sw END AS lifetime_mse,
  CASE WHEN task = 'watch_time' AND w_sw <> 0 THEN w_swse / w_sw END AS window_mse
FROM f
"""

LATENCY_REPORT_SQL = """
WITH t AS (SELECT DISTINCT ON (query_id, stage) * FROM timing_log),
tot AS (SELECT query_id, sum(latency_us) AS latency_us FROM t GROUP BY query_id HAVING count(DISTINCT stage) = 4),
v AS (SELECT stage, latency_us FROM t UNION ALL SELECT 'total', latency_us FROM tot),
s AS (SELECT stage, count(*) AS n, quantile_cont(latency_us, 0.5) AS p50, quantile_cont(latency_us, 0.8) AS p80,
        quantile_cont(latency_us, 0.9) AS p90, quantile_cont(latency_us, 0.95) AS p95, quantile_cont(latency_us, 0.99) AS p99,
        quantile_cont(latency_us, 0.999) AS p999, avg(latency_us) AS mean FROM v GROUP BY stage),
q AS (SELECT count(DISTINCT query_id) / ((max(epoch_us(started_at) + latency_us) - min(epoch_us(started_at))) / 1e6) AS qps FROM t)
SELECT s.*, CASE WHEN stage = 'total' THEN (SELECT qps FROM q) END AS qps FROM s
"""
