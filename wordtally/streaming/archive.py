"""Long-term archive of topic records by topic and day.

Each run writes whole days into a folder of its own. Of each topic and day the latest
finished run counts, so archiving a day again replaces it, and a run that broke off
changes nothing. No earlier file is removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.clock import utc_date
from ..sources.tables import TOPIC_RECORD_SCHEMA
from ..sources.topics import RECORD_ID
from .epochs import path_exists

# Offsets of one topic partition that share a task, and so a file per day, at most.
OFFSETS_PER_FILE = 1_000_000

_FOLDERS = [T.StructField("run", T.LongType()), T.StructField("in_topic", T.StringType()),
            T.StructField("day", T.DateType())]


class TopicArchive:
    """Records under ``<path>/run=<n>/in_topic=<topic>/day=<date>``."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def _runs(self, spark: SparkSession) -> list[int]:
        jvm = spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.path}/run=*/_SUCCESS")
        fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return [int(s.getPath().getParent().getName().split("=")[1]) for s in fs.globStatus(pattern) or []]

    def add(self, raw: DataFrame) -> None:
        """Archive all days in ``raw``, one row per record id.

        Records are spread by blocks of offsets, so neither a busy topic nor a busy
        partition goes to one task, and copies meet without a second shuffle.
        """
        run = max(self._runs(raw.sparkSession), default=-1) + 1
        while path_exists(raw.sparkSession, f"{self.path}/run={run}"):
            run += 1
        block = F.floor(F.col("offset") / OFFSETS_PER_FILE)
        (raw.select(*TOPIC_RECORD_SCHEMA.fieldNames(), block.alias("_block"))
         .repartition(*RECORD_ID[:2], "_block").distinct().drop("_block")
         .withColumn("in_topic", F.col("topic")).withColumn("day", utc_date("log_append_time"))
         .write.partitionBy("in_topic", "day").parquet(f"{self.path}/run={run}"))

    def read(self, spark: SparkSession) -> DataFrame:
        """All archived records with their ``day``."""
        schema = T.StructType(TOPIC_RECORD_SCHEMA.fields + _FOLDERS)
        runs = self._runs(spark)
        if not runs:
            return spark.createDataFrame([], schema).drop("run", "in_topic")
        rows = spark.read.schema(schema).parquet(self.path).where(F.col("run").isin(runs))
        latest = rows.groupBy("in_topic", "day").agg(F.max("run").alias("run"))
        return rows.join(latest, ["in_topic", "day", "run"], "left_semi").drop("run", "in_topic")


def manifest(archived: DataFrame) -> DataFrame:
    """Per topic, day and partition: records, offsets, bytes and the sum of the values' CRC-32."""
    return archived.groupBy("topic", "day", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.coalesce(F.sum(F.octet_length("value").cast("long")), F.lit(0)).alias("value_bytes"),
        F.coalesce(F.sum(F.crc32("value")), F.lit(0)).alias("value_crc"))
