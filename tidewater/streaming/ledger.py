"""What the batches of a stream have written, so that each counts once.

A batch writes to new folders and then adds one small file to the ledger that names them.
The file appears whole or not at all. A batch that broke off before has left folders that
no entry names, and one that is replayed after its entry is found there and skipped.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Ledger:
    """Entries of one stream below ``folder``."""

    spark: SparkSession
    folder: str

    def entries(self) -> list[dict]:
        """All entries in the order in which they were added, one for each batch."""
        try:
            rows = self.spark.read.schema("number long, batch long, facts string").json(f"{self.folder}/ledger").collect()
        except AnalysisException as missing:
            if "PATH_NOT_FOUND" not in str(missing):
                raise
            return []
        return [{"batch": r.batch, **json.loads(r.facts)} for r in sorted(rows, key=lambda r: r.number)]

    def add(self, number: int, batch: int, **facts) -> None:
        """Add entry ``number`` (from 0), the last thing that a batch does."""
        entry = self.spark.range(number, number + 1, 1, 1).select(
            F.col("id").alias("number"), F.lit(batch).cast("long").alias("batch"), F.lit(json.dumps(facts)).alias("facts"))
        entry.write.mode("append").json(f"{self.folder}/ledger")

    def new_path(self, name: str) -> str:
        """A folder that nothing has been written to."""
        return f"{self.folder}/{name}/{uuid.uuid4().hex[:12]}"
