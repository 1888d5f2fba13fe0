"""Scoring with the kept linear models against its reference SQL."""

import pytest
from oracle import assert_same

from factsift.plans import model_queries as mq

CASES = [
    ("score_svm", mq.score_svm, mq.SCORE_SVM_SQL),
    ("score_logistic_binary", mq.score_logistic_binary, mq.SCORE_LOGISTIC_BINARY_SQL),
    ("score_logistic_multiclass", mq.score_logistic_multiclass, mq.SCORE_LOGISTIC_MULTICLASS_SQL),
    ("prediction_pairs", mq.prediction_pairs, mq.PREDICTION_PAIRS_SQL),
    ("given_model_report", mq.given_model_report, mq.GIVEN_MODEL_REPORT_SQL),
    ("party_accuracy_report", mq.party_accuracy_report, mq.PARTY_ACCURACY_REPORT_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, mid_dir, name, query, sql):
    assert_same(query(spark, mid_dir), mid_dir, sql)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql_on_odd_rows(spark, odd_dir, name, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)


def test_new_codes_are_found_without_removing_copies(spark, small_dir, monkeypatch):
    extended, plans = mq.upsert_code_book, []

    def extend(book, rows):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return extended(book, rows.union(rows))

    monkeypatch.setattr(mq, "upsert_code_book", extend)
    assert_same(mq.score_logistic_binary(spark, small_dir), small_dir, mq.SCORE_LOGISTIC_BINARY_SQL)
    assert len(plans) == 1 and "Aggregate" not in plans[0]
