"""Written tables between the steps of corpus operators, whose rows may be long texts."""

from __future__ import annotations

from pyspark.sql import SparkSession

from shelfspark.sources import scratch

#: Rows go to Python in batches of about so many bytes. Counted in rows alone, a batch of long texts could take any memory.
BATCH_BYTES = 4 << 20


class Scratch(scratch.Scratch):
    """Tables of one run, read in batches of bounded size."""

    def __init__(self, spark: SparkSession, name: str):
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
        super().__init__(spark, name)
