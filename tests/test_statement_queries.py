"""Statement cleaning and dictionary queries against their reference SQL."""

import pytest
from oracle import assert_same

from factsift.plans import cleaning_queries as cq
from factsift.plans import dictionary_queries as dq

CASES = [
    ("label_ordinal", cq.label_ordinal, cq.LABEL_ORDINAL_SQL),
    ("label_binary", cq.label_binary, cq.LABEL_BINARY_SQL),
    ("cast_counts", cq.cast_counts, cq.CAST_COUNTS_SQL),
    ("drop_redelivered_rows", cq.drop_redelivered_rows, cq.DROP_REDELIVERED_ROWS_SQL),
    ("quarantine_bad_statements", cq.quarantine_bad_statements, cq.QUARANTINE_BAD_STATEMENTS_SQL),
    ("clean_statements", cq.clean_statements, cq.CLEAN_STATEMENTS_SQL),
    ("assemble_features", cq.assemble_features, cq.ASSEMBLE_FEATURES_SQL),
    ("labeled_examples", cq.labeled_examples, cq.LABELED_EXAMPLES_SQL),
    ("dictionary_fit", dq.dictionary_fit, dq.DICTIONARY_FIT_SQL),
    ("dictionary_extend", dq.dictionary_extend, dq.DICTIONARY_EXTEND_SQL),
    ("dictionary_apply", dq.dictionary_apply, dq.DICTIONARY_APPLY_SQL),
    ("upsert_code_book", dq.upsert_code_book_query, dq.UPSERT_CODE_BOOK_SQL),
    ("label_frequency_index", dq.label_frequency_index, dq.LABEL_FREQUENCY_INDEX_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql_on_odd_rows(spark, odd_dir, name, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql_small(spark, small_dir, name, query, sql):
    assert_same(query(spark, small_dir), small_dir, sql)
