"""Streaming jobs that ingest log lines as cleaned requests."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from logtally.operators.cleaning import clean_lines, fill_missing, with_date
from logtally.operators.parsing import parse_lines_with_audit
from logtally.sinks.tables import BatchTable, PartitionedTable
from logtally.sources.filesystem import join_path
from logtally.sources.tables import REQUESTS_SCHEMA
from logtally.streaming.base import ForeachBatchJob, StreamJob


class CleanRequests(ForeachBatchJob):
    """Cleans a stream of log lines and appends the requests to a table exactly once."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._requests = BatchTable(
            join_path(folder, "requests"), f"line_id bigint, {REQUESTS_SCHEMA}"
        )
        self._audit = BatchTable(
            join_path(folder, "audit"),
            "rows_in bigint, rows_kept bigint, rows_dropped bigint",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = F.col("missing") == ""
        observation = Observation()
        parsed_lines = parse_lines_with_audit(batch_df).observe(
            observation,
            F.count("*").alias("rows_in"),
            F.count_if(is_valid).alias("rows_kept"),
            F.count_if(~is_valid).alias("rows_dropped"),
        )
        requests = with_date(
            fill_missing(parsed_lines.filter(is_valid), "content_size")
        )
        self._requests.write_batch(requests, batch_id)
        audit_cols = {
            name: F.lit(count).cast("bigint") for name, count in observation.get.items()
        }
        self._audit.write_batch(
            self.spark.range(1, numPartitions=1).withColumns(audit_cols), batch_id
        )

    def result(self) -> DataFrame:
        """Return the stored requests, each with its ``line_id``."""
        return self._requests.read(self.spark).drop("batch_id")

    def audit(self) -> DataFrame:
        """Return the number of rows read, kept and dropped per ``batch_id``."""
        return self._audit.read(self.spark)


class LateRequests(StreamJob):
    """Routes requests to three partitions by whether they arrived in time for their daily report.

    A request is ``late`` if it arrived more than ``grace_days`` after its date, ``undated`` if its
    date is null, and ``on_time`` otherwise. Routing depends only on the row, not on its batch.
    """

    def __init__(self, spark: SparkSession, folder: str, grace_days: int = 2) -> None:
        super().__init__(spark, folder)
        self._grace_days = grace_days
        self._requests = PartitionedTable(
            join_path(folder, "requests"),
            f"line_id bigint, {REQUESTS_SCHEMA}, arrival_date date, delay_days int, route string",
            ("route",),
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        arrival_date = F.col("arrived_at").cast("date").alias("arrival_date")
        requests = clean_lines(stream_df.select("line_id", arrival_date, "value"))
        delay_days = F.datediff("arrival_date", "date")
        route = (
            F.when(delay_days.isNull(), "undated")
            .when(delay_days > self._grace_days, "late")
            .otherwise("on_time")
        )
        routed_requests = requests.withColumns(
            {"delay_days": delay_days, "route": route}
        )
        # The file sink records each batch's files in its metadata log, making appends exactly-once.
        writer = routed_requests.writeStream.format("parquet").partitionBy("route")
        return writer.option("path", self._requests.path)

    def requests(self) -> DataFrame:
        """Return the stored requests. Rows routed as ``late`` are corrections to finalized days."""
        return self._requests.read(self.spark)

    def result(self) -> DataFrame:
        """Return the request count and maximum delay per ``arrival_date`` and ``route``."""
        return (
            self.requests()
            .groupBy("arrival_date", "route")
            .agg(
                F.count("*").alias("requests"),
                F.max("delay_days").alias("max_delay_days"),
            )
        )
