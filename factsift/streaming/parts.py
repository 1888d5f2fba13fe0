"""Tables written one micro-batch at a time, exactly once across restarts.

A streaming job that writes from ``foreachBatch`` may run a batch twice: if
it stops after the write but before the stream's checkpoint records the
batch, the batch is replayed on restart with the same input.  A
:class:`PartTable` makes such replays harmless without deleting anything:

* batch ``N`` is written whole to a new folder ``<root>/batch_id=N/attempt=U``
  (``U`` unique per attempt); a folder counts only once Spark's commit has
  marked it complete with ``_SUCCESS``;
* readers take one complete attempt per batch (the first by name), so a
  replayed batch is read once, and a failed attempt is never read.

Because the stream's sources and its stateful steps are deterministic per
batch, every complete attempt of a batch holds the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factsift.session import list_dirs, path_exists


class PartTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, rows: DataFrame, batch_id: int) -> str:
        """Writes one batch's rows as a new attempt folder and returns its path."""
        path = f"{self.root}/batch_id={int(batch_id)}/attempt={uuid.uuid4().hex}"
        rows.write.mode("errorifexists").parquet(path)
        return path

    def complete_parts(self) -> dict[int, str]:
        """Batch id to the path of its chosen complete attempt."""
        chosen: dict[int, str] = {}
        for name in list_dirs(self.spark, self.root):
            if not name.startswith("batch_id="):
                continue
            batch = int(name.split("=", 1)[1])
            for attempt in sorted(list_dirs(self.spark, f"{self.root}/{name}")):
                path = f"{self.root}/{name}/{attempt}"
                if attempt.startswith("attempt=") and path_exists(self.spark, f"{path}/_SUCCESS"):
                    chosen[batch] = path
                    break
        return chosen

    def read(self, schema: StructType | str) -> DataFrame:
        """All complete batches as one table with a ``batch_id`` column (empty if none)."""
        parts = self.complete_parts()
        if not parts:
            empty = self.spark.createDataFrame([], schema)
            return empty.withColumn("batch_id", F.lit(None).cast("int"))
        paths = [parts[b] for b in sorted(parts)]
        # Partition discovery adds batch_id and attempt; the attempt is not data.
        rows = self.spark.read.option("basePath", self.root).parquet(*paths)
        return rows.drop("attempt").withColumn("batch_id", F.col("batch_id").cast("int"))
