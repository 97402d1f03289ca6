"""Written tables that cut long plans into steps.

Each run writes below a folder of its own in the shared folder that the cluster
names in ``spark.checkpoint.dir``. A lost executor then repeats one step only,
and nothing is kept in an executor's memory or on its own disk. The next step
knows the true size of a written table; a checkpointed one would carry on the guesses
of all steps before it, which grow with every join of a loop.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfspark.session import work_dir


class Scratch:
    """Tables of one run; ``drop`` removes only what this run has written."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"
        self.count = 0
        self.written: dict[int, str] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the written table."""
        self.count += 1
        path = f"{self.root}/{self.count}"
        df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self.written[id(out)] = path
        self._alive = getattr(self, "_alive", []) + [out]
        return out

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that no later step reads."""
        jvm = self.spark.sparkContext._jvm
        for df in tables:
            path = jvm.org.apache.hadoop.fs.Path(self.written.pop(id(df)))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
