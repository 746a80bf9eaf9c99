"""Incremental ingestion of CSV files into staging."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.values import count_if
from ordermart.operators.frames import union_all
from ordermart.operators.joins import null_safe_anti_join
from ordermart.schemas import INPUT_TABLES, STAGING_PREFIX
from ordermart.session import run_concurrently
from ordermart.sources import csv, csv_records, files
from ordermart.sources.exports import Export
from ordermart.sources.keyed import SegmentedTable
from ordermart.sources.scratch import materialize
from ordermart.sources.shop import Layer, has_source
from ordermart.sources.store import TableStore
from ordermart.streaming.runner import StreamRunner
from ordermart.streaming.tables import BATCH_COLUMN, batch_partition_path

# Keep undeclared columns as strings, since a type inferred from one batch may not fit the next.
_LANDING_FILES = replace(csv.FILES, infers_types=False)

_LOG_COLUMNS = {
    "file_kind": "string",
    "file_name": "string",
    "accepted_rows": "bigint",
    "rejected_rows": "bigint",
    "null_fields": "bigint",
    "last_line_id": "bigint",
}


def _build_load_log_entries(export: Export) -> DataFrame:
    is_accepted = F.isnull("reason")
    return export.records.groupBy(*csv.FILE).agg(
        F.count_if(is_accepted).alias("accepted_rows"),
        F.count_if(~is_accepted).alias("rejected_rows"),
        count_if(is_accepted, csv.missing_values()).alias("null_fields"),
        F.max("line_id").alias("last_line_id"),
    )


def _read_input_streams(runner: StreamRunner, data_dir: str) -> DataFrame:
    reader = runner.reader().options(**csv_records.TEXT_OPTIONS)
    return union_all(
        csv_records.locate_lines(reader.text(f"{data_dir}/{kind}"), data_dir, kind)
        for kind in INPUT_TABLES
    )


def ingest_files(runner: StreamRunner, data_dir: str) -> Callable[[], DataFrame]:
    """Append each new file's records to staging or quarantine; return a function that reads the load log.

    Input comes from the ``export_lines`` table in ``data_dir`` if present, otherwise from subdirectories named
    after the four input tables. Files must be complete on arrival. File names already in the log are skipped.
    """
    store = runner.store
    has_line_table = has_source(runner.spark, data_dir, "export_lines")
    load_log = SegmentedTable(store, "load_log", _LOG_COLUMNS, "file_name")
    committed_batch_count = files.AtomicValue(
        store.spark, store.path(f"{load_log.name}/_batches")
    )

    def ingest_batch(lines: DataFrame, batch_id: int) -> None:
        loaded_files = load_log.read(batch_id)
        if not has_line_table:
            (last_line_id,) = loaded_files.agg(
                F.zeroifnull(F.max("last_line_id"))
            ).first()
            lines = csv_records.records_of_lines(lines, after=last_line_id)
        export = Export(
            null_safe_anti_join(lines, loaded_files, csv.FILE),
            csv.LINE_TABLE if has_line_table else _LANDING_FILES,
        )
        tables = export.tables()
        run_concurrently(
            store.spark,
            lambda name: store.replace(
                batch_partition_path(name, batch_id), tables[name]
            ),
            tables,
        )
        load_log.append(
            materialize(_build_load_log_entries(export), "log-entries"), batch_id
        )
        committed_batch_count.write(batch_id + 1)

    if has_line_table:
        # One CSV file's lines may span several Parquet files, which a rate limit could split across batches.
        runner.start(
            "landing",
            runner.source(data_dir, "export_lines", bounded=False),
            ingest_batch,
        )
    else:
        runner.start("landing", _read_input_streams(runner, data_dir), ingest_batch)
    return lambda: load_log.read(committed_batch_count.read() or 0).drop("last_line_id")


def read_ingested_tables(store: TableStore) -> Layer:
    """Return the staging tables written by `ingest_files`, merging schemas across batches."""
    return Layer(
        lambda name: store.spark.read.parquet(
            store.path(STAGING_PREFIX + name), mergeSchema=True
        ).drop(BATCH_COLUMN)
    )


def stream_csv_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each available file exactly once, and return the load log."""
    return ingest_files(
        StreamRunner(TableStore.for_job(spark, output_dir, "landing")), data_dir
    )()
