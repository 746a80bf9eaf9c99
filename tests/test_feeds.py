"""Tests for merging change feeds with batched, out-of-order and replayed updates."""

from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ordermart.catalog import QUERIES
from ordermart.sources.store import TableStore
from ordermart.specifications import load_specifications
from tests import shops
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    write_sources,
)

STORED_AS = {
    "orders_upsert": "current_orders",
    "fact_incremental_refresh": "current_facts",
    "monthly_revenue_restatement": "monthly_report",
    "dim_customer_merge": "current_customers",
}


def data_files(output_dir: Path, name: str) -> set[Path]:
    return set((output_dir / STORED_AS[name]).rglob("*.parquet"))


def merge_batches_and_verify(spark, name, base_dir, tables, feed_table, batches):
    """Merge each batch, then replay the full feed and assert that the result is correct and no files are rewritten."""
    output_dir = base_dir / "out"
    for batch_id, batch in enumerate(batches):
        QUERIES[name](
            spark,
            write_sources(
                base_dir / f"batch{batch_id}", **{**tables, feed_table: batch}
            ),
            str(output_dir),
        )
    files_before_replay = data_files(output_dir, name)
    full_feed_dir = write_sources(base_dir / "whole", **tables)
    assert_matches_sql(
        QUERIES[name](spark, full_feed_dir, str(output_dir)),
        full_feed_dir,
        load_specifications()[name],
    )
    assert data_files(output_dir, name) == files_before_replay
    return TableStore(spark, output_dir)


def test_orders_upsert_handles_out_of_order_updates(spark, tmp_path):
    tables = shops.generate_messy_tables(seed=2)
    feed = sorted(tables["order_updates"], key=lambda update: update[1], reverse=True)
    batches = [feed[40:90], feed[:50], feed[80:]]
    store = merge_batches_and_verify(
        spark, "orders_upsert", tmp_path, tables, "order_updates", batches
    )
    null_key_updates = {update for update in feed if update[2] is None}
    assert_same_rows(
        store.read("refused_order_updates").drop("reason"), null_key_updates
    )


def test_fact_refresh_is_independent_of_batching(spark, tmp_path):
    tables = shops.generate_messy_tables(seed=3)
    feed = tables["order_updates"]
    merge_batches_and_verify(
        spark,
        "fact_incremental_refresh",
        tmp_path,
        tables,
        "order_updates",
        [feed[::2], feed[1::2]],
    )


def test_monthly_restatement_is_independent_of_batching(spark, tmp_path):
    tables = shops.generate_messy_tables(seed=4)
    feed = tables["order_updates"]
    merge_batches_and_verify(
        spark,
        "monthly_revenue_restatement",
        tmp_path,
        tables,
        "order_updates",
        [feed[:60], feed[60:]],
    )


def test_customer_keys_are_stable_across_batches_and_rejected_updates_are_stored(
    spark, tmp_path
):
    tables = shops.generate_messy_tables(seed=5)
    feed = sorted(tables["customer_updates"], key=lambda update: update[0])
    store = merge_batches_and_verify(
        spark,
        "dim_customer_merge",
        tmp_path,
        tables,
        "customer_updates",
        [feed[:80], feed[70:]],
    )
    null_key_count = len({update for update in feed if update[2] is None})
    overlong_counts = [
        (f"overlong customer_{field}", 1) for field in ("id", "city", "state")
    ]
    reason_counts_df = store.read("refused_customer_updates").groupBy("reason").count()
    assert_same_rows(
        reason_counts_df, [("missing customer_id", null_key_count), *overlong_counts]
    )


def move_one_order(spark, tmp_path, name):
    tables = {
        "raw_orders": [
            (1, "moved", "c", "delivered", "2017-01-05 10:00:00"),
            (2, "still", "c", "delivered", "2017-02-05 10:00:00"),
        ],
        "raw_order_items": [
            (1, "moved", 1, "p", 10.0, 1.0),
            (2, "still", 1, "p", 20.0, 2.0),
        ],
    }
    output_dir = tmp_path / "out"
    QUERIES[name](spark, write_sources(tmp_path / "before", **tables), str(output_dir))
    files_before = data_files(output_dir, name)
    correction = (
        1,
        datetime(2017, 4, 1),
        "moved",
        "c",
        "delivered",
        "2017-03-05 10:00:00",
    )
    updated_dir = write_sources(
        tmp_path / "after", **tables, order_updates=[correction]
    )
    assert_matches_sql(
        QUERIES[name](spark, updated_dir, str(output_dir)),
        updated_dir,
        load_specifications()[name],
    )
    if name == "monthly_revenue_restatement":
        assert {
            file.parent.name for file in files_before & data_files(output_dir, name)
        } == {"purchase_month=201702"}


@pytest.mark.parametrize(
    "name", ["orders_upsert", "fact_incremental_refresh", "monthly_revenue_restatement"]
)
def test_order_month_change_leaves_no_duplicate_and_preserves_other_months(
    spark, request, side_by_side, tmp_path_factory, name
):
    side_by_side(
        request,
        lambda name: partial(
            move_one_order, spark, tmp_path_factory.mktemp(name), name
        ),
    )


def change_a_key_in_every_month(spark, tmp_path, name):
    orders = [
        (n, f"o{n}", f"c{n}", "shipped", f"2017-{n % 12 + 1:02}-05 10:00:00")
        for n in range(600)
    ]
    customers = [(n, f"c{n}", None, "itu", "SP") for n in range(600)]
    tables = {
        "raw_orders": orders,
        "raw_customers": customers,
        "raw_order_items": [row[:2] for row in orders],
    }
    output_dir = tmp_path / "out"
    updated_at = datetime(2018, 1, 1)
    QUERIES[name](spark, write_sources(tmp_path / "before", **tables), str(output_dir))
    files_before = data_files(output_dir, name)
    tables["order_updates"] = [
        (n, updated_at, *orders[n][1:3], "delivered", orders[n][4]) for n in range(12)
    ]
    tables["customer_updates"] = [
        (n, updated_at, f"c{50 * n}", None, "rio", "RJ") for n in range(12)
    ]
    updated_dir = write_sources(tmp_path / "after", **tables)
    assert_matches_sql(
        QUERIES[name](spark, updated_dir, str(output_dir)),
        updated_dir,
        load_specifications()[name],
    )
    assert files_before <= data_files(output_dir, name)
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in data_files(output_dir, name) - files_before
        )
        == 12
    )


@pytest.mark.parametrize(
    "name", ["orders_upsert", "fact_incremental_refresh", "dim_customer_merge"]
)
def test_merge_writes_only_rows_for_changed_keys(
    spark, request, side_by_side, tmp_path_factory, name
):
    side_by_side(
        request,
        lambda name: partial(
            change_a_key_in_every_month, spark, tmp_path_factory.mktemp(name), name
        ),
    )


def test_later_batch_preserves_earlier_restatement(spark, tmp_path):
    orders = [
        (month, f"o{month}", "c", "delivered", f"2017-0{month}-05 10:00:00")
        for month in (1, 2)
    ]
    tables = {
        "raw_orders": orders,
        "raw_order_items": [(*order[:2], 1, "p", 10.0, 0.0) for order in orders],
    }
    for sequence_number, order_id, customer_id, _, purchased_at in orders:
        cancellation = (
            sequence_number,
            datetime(2018, 1, 1),
            order_id,
            customer_id,
            "canceled",
            purchased_at,
        )
        data_dir = write_sources(
            tmp_path / order_id, **tables, order_updates=[cancellation]
        )
        report_df = QUERIES["monthly_revenue_restatement"](
            spark, data_dir, str(tmp_path / "out")
        )
    assert (
        collect_rows(report_df.select("revenue_before", "revenue_after"))
        == [(10.0, 0.0)] * 2
    )
