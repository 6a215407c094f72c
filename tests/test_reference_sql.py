"""Jobs compared with independent DuckDB SQL over the same tables at sf0.01."""

import pytest

from seqrec.plans import building_blocks, examples, preparation, ranking_metrics, retrieval
from tests.helpers import assert_same, duck

CASES = [
    (retrieval.target_rank, retrieval.TARGET_RANK_SQL, ["user_id", "target_item_id", "seen", "target_score", "rank"]),
    (retrieval.retrieval_evaluation, retrieval.RETRIEVAL_METRICS_SQL, None),
    (retrieval.positive_target_metrics, retrieval.POSITIVE_TARGET_METRICS_SQL, None),
    (preparation.dataset_profile, preparation.DATASET_PROFILE_SQL, None),
    (preparation.degree_distributions, preparation.DEGREE_DISTRIBUTIONS_SQL, None),
    (preparation.filter_distinct_times, preparation.FILTER_DISTINCT_TIMES_SQL, None),
    (preparation.task_labels, preparation.TASK_LABELS_SQL, None),
    (preparation.cyclic_time_features, preparation.CYCLIC_TIME_FEATURES_SQL, None),
    (preparation.map_ids, preparation.MAP_IDS_SQL, None),
    (preparation.validate_dataset, preparation.VALIDATE_DATASET_SQL, None),
    (examples.active_users, examples.ACTIVE_USERS_SQL, None),
    (ranking_metrics.ranking_period_report, ranking_metrics.RANKING_PERIOD_REPORT_SQL, None),
    (ranking_metrics.regression_metrics, ranking_metrics.REGRESSION_METRICS_SQL, None),
    (ranking_metrics.multitask_loss, ranking_metrics.MULTITASK_LOSS_SQL, None),
    (ranking_metrics.windowed_metrics, ranking_metrics.WINDOWED_METRICS_SQL, None),
    (ranking_metrics.latency_report, ranking_metrics.LATENCY_REPORT_SQL, None),
    (building_blocks.filter_min_support, building_blocks.FILTER_MIN_SUPPORT_SQL, None),
    (building_blocks.split_by_user, building_blocks.SPLIT_BY_USER_SQL, None),
    (building_blocks.encode_sorted, building_blocks.ENCODE_SORTED_SQL, None),
    (building_blocks.encode_first_seen, building_blocks.ENCODE_FIRST_SEEN_SQL, None),
    (building_blocks.build_sequences, building_blocks.BUILD_SEQUENCES_SQL, None),
]


@pytest.mark.parametrize("job,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql, cols):
    got = job(spark, sf001)
    expected = duck(sf001, sql)
    assert_same(got, expected, cols or list(got.columns))
