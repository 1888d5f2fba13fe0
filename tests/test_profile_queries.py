"""Profiling queries: exact ones against their reference SQL, sketches against exact counts."""

import pytest
from oracle import duck
from oracle import assert_same

from factsift.functions.counts import COUNT_COLUMNS
from factsift.plans import profile_queries as pq
from factsift.plans.common import UNIQUE_STATEMENTS_CTE, count_sql

CASES = [
    ("category_cardinality", pq.category_cardinality, pq.CATEGORY_CARDINALITY_SQL),
    ("label_distribution", pq.label_distribution, pq.LABEL_DISTRIBUTION_SQL),
    ("majority_class_baseline", pq.majority_class_baseline, pq.MAJORITY_CLASS_BASELINE_SQL),
    ("train_test_overlap", pq.train_test_overlap, pq.TRAIN_TEST_OVERLAP_SQL),
    ("speaker_history_audit", pq.speaker_history_audit, pq.SPEAKER_HISTORY_AUDIT_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_profile_matches_sql_on_odd_rows(spark, odd_dir, name, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_profile_matches_sql_small(spark, small_dir, name, query, sql):
    assert_same(query(spark, small_dir), small_dir, sql)


def test_approx_distinct_within_five_percent(spark, odd_dir):
    exact = {(r["feature"], r["split"]): r["distinct_values"] for r in pq.category_cardinality(spark, odd_dir).collect()}
    approx = {(r["feature"], r["split"]): r["approx_distinct"] for r in pq.approx_category_cardinality(spark, odd_dir).collect()}
    assert set(exact) == set(approx)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n, (key, n, approx[key])


@pytest.mark.parametrize("folder_fixture", ["odd_dir", "small_dir"])
def test_approx_quantiles_within_rank_tolerance(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    got = pq.approx_count_quantiles(spark, folder).collect()
    assert len(got) == len(COUNT_COLUMNS) * len(pq.COUNT_QUANTILES)
    con = duck(folder)
    for r in got:
        vals = [
            v
            for (v,) in con.execute(
                f"WITH {UNIQUE_STATEMENTS_CTE} SELECT {count_sql(r['count_column'])} FROM rows "
                f"WHERE {count_sql(r['count_column'])} IS NOT NULL ORDER BY 1"
            ).fetchall()
        ]
        n = len(vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r["value"]]
        assert ranks, (r, "value is not one of the column's values")
        target = r["quantile"] * n
        assert min(abs(k - target) for k in ranks) <= 0.01 * n, r
