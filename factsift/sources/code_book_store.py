"""A versioned category dictionary table.

The code book lives in a folder of immutable versions, ``<root>/version=N``.
A version is written in full to a new folder and becomes visible only once
Spark's commit marks it complete (``_SUCCESS``), so readers always see a whole
dictionary: replacing the table is atomic from their point of view, and a
failed write leaves the previous version in place.  Old versions are kept,
which makes every earlier encoding reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factsift.operators.dictionary import CATEGORY_COLUMNS, extend_code_book
from factsift.session import list_dirs, path_exists

CODE_BOOK_SCHEMA = "feature string, value string, code bigint"


class CodeBookStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        """Complete versions, oldest first."""
        out = []
        for name in list_dirs(self.spark, self.root):
            if name.startswith("version="):
                number = int(name.split("=", 1)[1])
                if path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                    out.append(number)
        return sorted(out)

    def _next_number(self) -> int:
        """One more than any version number in use, complete or left unfinished by a failed writer."""
        names = [n for n in list_dirs(self.spark, self.root) if n.startswith("version=")]
        return max([int(n.split("=", 1)[1]) for n in names], default=0) + 1

    def _path(self, version: int) -> str:
        return f"{self.root}/version={version:08d}"

    def latest(self) -> DataFrame:
        """The newest complete version, or an empty dictionary."""
        versions = self.versions()
        if not versions:
            return self.spark.createDataFrame([], CODE_BOOK_SCHEMA)
        return self.spark.read.parquet(self._path(versions[-1]))

    def commit(self, book: DataFrame) -> int:
        """Write ``book`` as the next version; fails if another writer took that number."""
        number = self._next_number()
        book.select("feature", "value", F.col("code").cast("bigint")).write.mode("errorifexists").parquet(
            self._path(number)
        )
        return number

    def upsert(self, rows: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> int | None:
        """Append codes for the unseen values of ``rows``; returns the new version, or None if nothing was new."""
        book = self.latest()
        new = extend_code_book(book, rows, columns).select("feature", "value", "code")
        if new.limit(1).count() == 0:
            return None
        return self.commit(book.unionByName(new))
