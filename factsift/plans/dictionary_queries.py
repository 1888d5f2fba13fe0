"""Queries over category dictionaries and label indexing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factsift.functions import labels as L
from factsift.operators.dictionary import CATEGORY_COLUMNS, apply_codes, fit_first_seen, upsert_code_book
from factsift.plans.cleaning_queries import DICTIONARY_CODES_SQL_CTE
from factsift.plans.common import SIX_CLASS_SQL, UNIQUE_STATEMENTS_CTE, VALID_ROWS_CTE, unique_statements, valid_statements
from factsift.session import kept, scratch_path
from factsift.sources import tables
from factsift.sources.code_book_store import CodeBookStore

_DICT_COLUMNS = ["line_id", "split", *CATEGORY_COLUMNS]


def dictionary_fit(spark: SparkSession, folder: str) -> DataFrame:
    """First-seen dictionaries of the five category columns over valid train rows."""
    rows = valid_statements(spark, folder).where(F.col("split") == "train").select(*_DICT_COLUMNS)
    return fit_first_seen(rows).select("feature", "value", "code", "first_line_id")


DICTIONARY_FIT_SQL = (
    f"WITH {VALID_ROWS_CTE.replace('FROM rows WHERE', 'FROM rows WHERE split = ' + chr(39) + 'train' + chr(39) + ' AND')},\n"
    f"{DICTIONARY_CODES_SQL_CTE}\nSELECT feature, value, code, ft AS first_line_id FROM dict"
)


def dictionary_extend(spark: SparkSession, folder: str) -> DataFrame:
    """Codes for values seen only in valid test rows, continuing each train dictionary."""
    rows = valid_statements(spark, folder).select(*_DICT_COLUMNS)
    d = fit_first_seen(rows)
    return d.where(F.col("first_split_rank") == 1).select("feature", "value", "code", "first_line_id")


DICTIONARY_EXTEND_SQL = (
    f"WITH {VALID_ROWS_CTE},\n{DICTIONARY_CODES_SQL_CTE}\n"
    "SELECT feature, value, code, fo AS first_line_id FROM dict WHERE ft IS NULL"
)


def upserted_code_book(spark: SparkSession, folder: str) -> DataFrame:
    """The kept code book extended with every unseen value of all statements."""
    rows = unique_statements(spark, folder, ["split", *CATEGORY_COLUMNS])
    return upsert_code_book(tables.code_book(spark, folder), rows)


def upsert_code_book_query(spark: SparkSession, folder: str) -> DataFrame:
    """Merge statements' category values into a versioned copy of the kept code book.

    The kept table is loaded as version 1 of a new store, the statements are
    merged in as version 2, and a second merge of the same statements is
    checked to add nothing.  Returns the latest version.
    """
    store = CodeBookStore(spark, scratch_path(spark, "code-book"))
    store.commit(tables.code_book(spark, folder))
    rows = unique_statements(spark, folder, ["split", *CATEGORY_COLUMNS])
    store.upsert(rows)
    if store.upsert(rows) is not None:
        raise RuntimeError("merging the same statements twice changed the code book")
    return store.latest()


def _upsert_sql() -> str:
    values = " UNION ALL ".join(
        f"SELECT '{c}' AS feature, {c} AS value, split, line_id FROM rows" for c in CATEGORY_COLUMNS
    )
    return (
        f"{UNIQUE_STATEMENTS_CTE},\nvals AS ({values}),\n"
        "firsts AS (SELECT feature, value, min(CASE WHEN split = 'train' THEN 0 ELSE 1 END) AS r, "
        "min(line_id) FILTER (WHERE split = 'train') AS ft, min(line_id) AS fa FROM vals GROUP BY feature, value),\n"
        "new AS (SELECT f.* FROM firsts f WHERE NOT EXISTS (SELECT 1 FROM code_book b WHERE b.feature = f.feature "
        "AND b.value IS NOT DISTINCT FROM f.value)),\n"
        "tops AS (SELECT feature, max(code) AS top FROM code_book GROUP BY feature),\n"
        "added AS (SELECT n.feature, n.value, CAST(coalesce(t.top, -1) + row_number() OVER (PARTITION BY n.feature "
        "ORDER BY n.r, coalesce(n.ft, n.fa)) AS BIGINT) AS code FROM new n LEFT JOIN tops t ON t.feature = n.feature),\n"
        "book AS (SELECT feature, value, CAST(code AS BIGINT) AS code FROM code_book UNION ALL SELECT * FROM added)"
    )


UPSERT_CODE_BOOK_SQL = f"WITH {_upsert_sql()}\nSELECT * FROM book"

# CTEs ``rows`` (one row per line_id) and ``book`` (the kept code book extended by them).
EXTENDED_CODE_BOOK_CTES = _upsert_sql()


def dictionary_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of every statement's five category columns from the extended code book."""
    rows = unique_statements(spark, folder, ["split", *CATEGORY_COLUMNS])
    book = kept(upsert_code_book(tables.code_book(spark, folder), rows))
    return apply_codes(rows, book).select("line_id", "split", *CATEGORY_COLUMNS)


DICTIONARY_APPLY_SQL = (
    f"WITH {_upsert_sql()}\nSELECT r.line_id, r.split, "
    + ", ".join(f"b_{c}.code AS {c}" for c in CATEGORY_COLUMNS)
    + " FROM rows r "
    + " ".join(
        f"LEFT JOIN book b_{c} ON b_{c}.feature = '{c}' AND b_{c}.value IS NOT DISTINCT FROM r.{c}" for c in CATEGORY_COLUMNS
    )
)


def label_frequency_index(spark: SparkSession, folder: str) -> DataFrame:
    """Six-class labels indexed by descending frequency within each split."""
    rows = valid_statements(spark, folder).select("split", L.label_ordinal("verdict").alias("label"))
    counts = rows.groupBy("split", "label").agg(F.count(F.lit(1)).alias("rows"))
    # At most splits x classes rows.
    w = Window.partitionBy("split").orderBy(F.col("rows").desc(), F.col("label").cast("string").asc())
    return counts.withColumn("label_index", (F.row_number().over(w) - 1).cast("int"))


LABEL_FREQUENCY_INDEX_SQL = (
    f"WITH {VALID_ROWS_CTE},\nc AS (SELECT split, {SIX_CLASS_SQL} AS label, count(*) AS rows FROM valid GROUP BY ALL)\n"
    "SELECT split, label, rows, CAST(row_number() OVER (PARTITION BY split ORDER BY rows DESC, CAST(label AS VARCHAR)) - 1 "
    "AS INTEGER) AS label_index FROM c"
)
