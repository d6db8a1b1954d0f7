"""A keyed table that micro-batches upsert into, safe to replay.

Each micro-batch writes only the rows it changed, into a folder named after
its batch id, replacing that folder if the batch runs again after a failure.
Reading the table keeps, per key, the row of the latest batch. Writes grow
with the changes, not with the table; a read is one shuffle by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_COLUMN = "_batch_id"


class UpsertTable:
    """Upsert target at ``path`` keyed by ``keys``."""

    def __init__(self, path: str, keys: Sequence[str]):
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store the changed rows of micro-batch ``batch_id`` (idempotent per id)."""
        batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{self.path}/batch={batch_id}"
        )

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Latest row of every key."""
        columns = [f.name for f in schema.fields]
        full = StructType(list(schema.fields)).add(BATCH_COLUMN, "long")
        try:
            stored = spark.read.schema(full).option("basePath", self.path).parquet(f"{self.path}/batch=*")
        except Exception as error:
            if "PATH_NOT_FOUND" not in str(error) and "does not exist" not in str(error):
                raise
            return spark.createDataFrame([], schema)
        values = [c for c in columns if c not in self.keys]
        latest = stored.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), BATCH_COLUMN).alias("_row")
        )
        return latest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values]).select(*columns)
