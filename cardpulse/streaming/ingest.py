"""Streaming ingestion of CSV files from a landing directory."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.functions.aggregates import total
from cardpulse.incremental.batches import BatchTable
from cardpulse.operators.reshape import create_literal_df, union_by_name
from cardpulse.schema import ROW_SEQ
from cardpulse.session import run_concurrently
from cardpulse.sources.csv_files import (
    TEXT_OPTIONS,
    CsvExtract,
    with_file_metadata,
    parsed_extract,
)
from cardpulse.sources.csv_records import DEFAULT_FORMAT, CsvFormat
from cardpulse.sources.filesystem import join_path
from cardpulse.streaming.jobs import StreamJob

_RECEIPT_SCHEMA = (
    "file_name string, accepted_rows bigint, rejected_rows bigint, "
    "total_amount double, first_date timestamp_ntz, last_date timestamp_ntz"
)


def build_file_receipts(extract: CsvExtract) -> DataFrame:
    """Return per-file accepted and rejected row counts, plus the total amount and date range of accepted rows."""
    accepted_df = extract.payments.select("file_name", "amount", "date")
    lines_df = union_by_name(
        [accepted_df, extract.rejects.select("file_name", "reason")]
    )
    return lines_df.groupBy("file_name").agg(
        F.count_if(F.col("reason").isNull()).alias("accepted_rows"),
        F.count("reason").alias("rejected_rows"),
        total("amount").alias("total_amount"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


class CsvIngest(StreamJob):
    """Appends each input file exactly once to the ``payments``, ``quarantine`` and ``receipts`` tables.

    Micro-batches contain whole files, so every line is parsed with its own file's header. Files must appear in
    the input directory fully written, for example through an atomic move.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        csv_format: CsvFormat = DEFAULT_FORMAT,
    ) -> None:
        super().__init__(spark, output_dir)
        if csv_format.carried is None or csv_format.infer_types:
            raise ValueError(
                "A stream writes the same columns in every batch: list those to carry and infer no types"
            )
        self._format = csv_format
        self.payments = BatchTable(spark, join_path(output_dir, "payments"))
        self.quarantine = BatchTable(spark, join_path(output_dir, "quarantine"))
        self._receipts = BatchTable(spark, join_path(output_dir, "receipts"))

    def source(self, input_dir: str, options: Mapping[str, int]) -> DataFrame:
        return with_file_metadata(
            self.spark.readStream.options(**TEXT_OPTIONS, **options).text(input_dir)
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Parse the micro-batch's files once and write the results to all three tables."""
        with parsed_extract(batch_df, self._format) as extract:
            run_concurrently(
                self.spark,
                partial(self.payments.write, batch_id, extract.payments.drop(ROW_SEQ)),
                partial(self.quarantine.write, batch_id, extract.rejects),
                partial(self._receipts.write, batch_id, build_file_receipts(extract)),
            )

    def read(self) -> DataFrame:
        """Return one receipt per file name. The parts of a large file may have arrived in different batches."""
        if not self._receipts.next_batch():
            return create_literal_df(self.spark, [], _RECEIPT_SCHEMA)
        sum_exprs = (
            F.sum(name).alias(name)
            for name in ("accepted_rows", "rejected_rows", "total_amount")
        )
        date_exprs = (
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        return self._receipts.read().groupBy("file_name").agg(*sum_exprs, *date_exprs)
