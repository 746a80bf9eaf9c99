"""Test the refresh pipeline from CSV files to reports against hand-calculated results."""

import logging
import re
from pathlib import Path

import pytest
from ordermart.catalog import QUERIES
from ordermart.jobs import refresh
from ordermart.jobs.extract import extract_profile
from ordermart.jobs.refresh import STAGES, full_refresh, run_refresh
from ordermart.sources.store import TableStore
from tests import shops
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    return shops.write_csv_files(
        tmp_path_factory.mktemp("export"), shops.SMALL_SHOP_CSVS
    )


@pytest.fixture(scope="module")
def loaded(spark, export, tmp_path_factory):
    store = TableStore(spark, tmp_path_factory.mktemp("loaded") / "o'brien's shop")
    assert run_refresh(spark, export, store.root) == list(STAGES)
    return store


def read_report_texts(store):
    report_dirs = sorted(Path(store.path("quality_reports")).iterdir())
    return {
        path.name: "".join(part.read_text() for part in sorted(path.glob("*.txt")))
        for path in report_dirs
    }


def test_cleaning_preserves_all_rows_in_ingestion_order(loaded):
    def collect_column(table, column):
        return [
            value
            for (value,) in collect_rows(
                loaded.read(table).orderBy("ingest_seq").select(column)
            )
        ]

    assert collect_column("clean_products", "product_weight_g") == [
        500,
        5000,
        3501,
        None,
        5003,
        3501,
    ]
    assert collect_column("clean_products", "weight_category") == [
        "Light",
        "Medium",
        "Medium",
        "Heavy",
        "Heavy",
        "Medium",
    ]
    assert collect_column("clean_orders", "delivery_time_days") == [
        7,
        0,
        10,
        -1,
        None,
        None,
        None,
    ]
    assert collect_column("clean_customers", "file_name") == ["customers.csv"] * 5


def test_revenue_reconciliation_covers_every_join_and_filter(loaded):
    assert collect_rows(
        QUERIES["revenue_reconciliation"](loaded.spark, loaded.root)
    ) == [
        ("items", 9, 1, 1360.02),
        ("with_orders", 9, 1, 1360.02),
        ("facts", 10, 1, 1880.02),
        ("delivered", 7, 1, 1359.01),
        ("delivered_with_date", 6, 1, 1355.01),
        ("delivered_with_product", 6, 1, 1355.01),
        ("delivered_with_location", 6, 1, 1355.01),
    ]


def test_audit_report_lists_failed_rules_and_invalid_statuses(loaded):
    [report] = read_report_texts(loaded).values()
    assert "Failed rules: 15 of 24\n" in report
    assert "  products.product_weight_g: not_positive, 2 rows\n" in report
    assert report.endswith(
        'Offending order statuses:\n  "DELIVERED": 1 rows\n  null: 1 rows\n'
    )


def test_partial_run_restarts_when_input_files_change(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(refresh, "STAGES", dict.fromkeys(STAGES, lambda *_: None))
    export_dir = shops.write_csv_files(tmp_path / "export", shops.SMALL_SHOP_CSVS)
    output_dir = str(tmp_path / "out")
    run_refresh(spark, export_dir, output_dir, "staging")
    shops.write_csv_files(
        tmp_path / "export",
        {"order_items": "order_id,price,freight_value\no1,7777,0\n"},
    )
    assert run_refresh(spark, export_dir, output_dir) == list(STAGES)


def test_selected_stage_runs_alone_and_invalidates_downstream_stages(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(refresh, "STAGES", dict.fromkeys(STAGES, lambda *_: None))
    with pytest.raises(RuntimeError, match="needs stage staging"):
        run_refresh(spark, "in", str(tmp_path), "cleaning")
    with pytest.raises(ValueError, match="no stage"):
        run_refresh(spark, "in", str(tmp_path), "polishing")
    run_refresh(spark, "in", str(tmp_path))
    assert run_refresh(spark, "in", str(tmp_path), "cleaning") == ["cleaning"]
    assert run_refresh(spark, "in", str(tmp_path)) == ["warehouse", "reports"]
    run_refresh(spark, "in", str(tmp_path), "staging")
    assert run_refresh(spark, "another", str(tmp_path)) == list(STAGES)


def test_profiling_logs_two_sample_records_per_input(spark, export, caplog):
    with caplog.at_level(logging.INFO, "ordermart"):
        profile_df = extract_profile(spark, export).drop("column_names")
    expected = [
        ("customers", 1, 5, 3),
        ("products", 1, 6, 3),
        ("orders", 1, 7, 5),
        ("order_items", 1, 9, 5),
    ]
    assert_same_rows(profile_df, expected)
    assert (
        len(caplog.messages) == 8
        and "'customer_city': 'SAO PAULO'" in caplog.messages[1]
    )
