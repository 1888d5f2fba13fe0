"""Drift of category values over a stream of statements, stopped and restarted."""

import tempfile

import pytest
from oracle import assert_same
from pyspark.sql import functions as F

from factsift.operators.dictionary import CATEGORY_COLUMNS
from factsift.plans import stream_queries
from factsift.sources import tables
from factsift.streaming import jobs


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_drift_matches_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same(stream_queries.stream_category_drift(spark, folder), folder, stream_queries.STREAM_CATEGORY_DRIFT_SQL)


def test_a_restart_neither_loses_nor_repeats_rows(spark, small_dir):
    root = tempfile.mkdtemp(prefix="factsift-drift-")
    rows = tables.statements(spark, small_dir).where("split = 'test'")
    half = F.pmod("line_id", F.lit(2))
    wanted = rows.where(jobs.all_counts_valid()).select("line_id").distinct().count()
    for part in (0, 1, 1):
        # The last landing repeats rows that came before.
        rows.where(half == part).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        jobs.category_values_stream(jobs.file_stream(spark, f"{root}/landing"), f"{root}/values", f"{root}/checkpoint").awaitTermination()
    landed = spark.read.schema(jobs.DRIFT_SCHEMA).parquet(f"{root}/values")
    assert landed.count() == landed.select("line_id").distinct().count() == wanted


def test_distance_of_known_shares(spark):
    def table(values, day):
        return spark.createDataFrame([(n, day, *[v] * len(CATEGORY_COLUMNS)) for n, v in enumerate(values)], "line_id bigint, day string, " + ", ".join(f"{c} string" for c in CATEGORY_COLUMNS))

    landed, baseline = table(["a", "a", None, "new"], "2026-01-01"), table(["a", "b", "b", None], None)
    got = {tuple(r)[2:] for r in jobs.category_drift(landed, baseline).collect()}
    assert got == {(4, 1, 0.5)}
    assert {tuple(r)[2:] for r in jobs.category_drift(landed, baseline.limit(0)).collect()} == {(4, 4, None)}
