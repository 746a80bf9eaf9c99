"""Profile and preview a CSV export before loading it. These jobs do not modify stored tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.frames import constant_rows
from ordermart.operators.ranking import top_n_per_group
from ordermart.schemas import INPUT_TABLES
from ordermart.sources import csv
from ordermart.sources.exports import read_export
from ordermart.sources.shop import has_source, read_source

log = logging.getLogger(__name__)

PREVIEW_RECORDS = 2


def preview_records(
    lines: DataFrame, headers: DataFrame, count: int = PREVIEW_RECORDS
) -> DataFrame:
    """Return the first ``count`` raw records of each input table, with one row per field."""
    first_records = top_n_per_group(
        csv.records(lines, headers), ["file_kind"], ["line_id"], count
    )
    return first_records.selectExpr(
        "file_kind",
        "file_name",
        "position AS record_no",
        "posexplode(arrays_zip(header, fields))",
    ).selectExpr(
        "file_kind AS table_name",
        "record_no",
        "file_name",
        "pos + 1 AS position",
        "col.header AS column_name",
        "col.fields AS field_text",
    )


def summarize_inputs(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the file count, row count and distinct column names across files for each of the four input tables."""
    file_kinds = constant_rows(
        lines.sparkSession, ({"file_kind": kind} for kind in INPUT_TABLES)
    )
    column_names = F.sort_array(F.collect_set("name")).alias("names")
    header_fields = headers.select(
        "file_kind", F.posexplode("header").alias("position", "name")
    )
    header_stats = header_fields.groupBy("file_kind").agg(
        F.count_if(F.col("position") == 0).alias("files"), column_names
    )
    line_counts = (
        lines.filter("line_text <> ''")
        .groupBy("file_kind")
        .agg(F.count("*").alias("lines"))
    )
    return file_kinds.join(
        header_stats.join(line_counts, "file_kind"), "file_kind", "left"
    ).selectExpr(
        "file_kind AS table_name",
        "zeroifnull(files) AS file_count",
        "zeroifnull(lines - files) AS row_count",
        "zeroifnull(array_size(names)) AS column_count",
        "concat_ws(',', names) AS column_names",
    )


def extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the files, rows and columns of each CSV input, and log its first two records."""
    export = read_export(spark, data_dir)
    lines, headers = export.lines, export.headers
    previews: dict[tuple[str, int], dict[str, str]] = {}
    for field in sorted(
        preview_records(lines, headers).collect(), key=lambda field: field[:4]
    ):
        previews.setdefault((field.table_name, field.record_no), {})[
            field.column_name
        ] = field.field_text
    for (table_name, record_no), record in previews.items():
        log.info("%s, record %d: %s", table_name, record_no, record)
    return summarize_inputs(lines, headers)


def extract_preview(
    spark: SparkSession, data_dir: str, count: int = PREVIEW_RECORDS
) -> DataFrame:
    """Preview the first records of each CSV input, for manually checking that fields align with their headers."""
    export = read_export(spark, data_dir)
    return preview_records(export.lines, export.headers, count)


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from its values to expose schema drift and text in numeric columns."""
    has_lines_table = has_source(spark, data_dir, "export_lines")
    lines = (
        read_source(spark, data_dir, "export_lines")
        if has_lines_table
        else read_export(spark, data_dir).lines
    )
    return csv.infer_types(lines)
