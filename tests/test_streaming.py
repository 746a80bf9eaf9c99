"""Test the streaming jobs across micro-batches, restarts and crashes."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ordermart.catalog import QUERIES
from ordermart.operators import joins
from ordermart.schemas import INPUT_TABLES, SOURCE_COLUMNS
from ordermart.sources import keyed
from ordermart.sources.keyed import BucketedTable
from ordermart.sources.scratch import get_shared_dir
from ordermart.sources.store import TableStore
from ordermart.specifications import load_specifications
from ordermart.streaming import items as item_streams
from ordermart.streaming.items import append_facts
from ordermart.streaming.landing import read_ingested_tables, stream_csv_landing
from ordermart.streaming.orders import track_order_status
from ordermart.streaming.runner import StreamRunner
from ordermart.streaming.static import StaticSide, StaticSideChanged
from ordermart.streaming.tables import KeyedTable
from tests import shops
from tests.support import (
    arrow_table,
    assert_matches_sql,
    assert_same_rows,
    frame,
    collect_rows,
)

STREAMED_TABLES = {
    "stream_csv_landing": ["export_lines"],
    "stream_order_quality": ["raw_orders"],
    "stream_hourly_orders": ["raw_orders"],
    "stream_order_status": ["order_updates"],
    "stream_item_dedup": ["raw_order_items"],
    "stream_fact_append": ["raw_order_items"],
    "stream_monthly_revenue": ["raw_order_items"],
    "stream_order_item_match": ["raw_order_items", "raw_orders"],
}


class StreamingSourceSimulator:
    """Simulate a messy dataset whose streamed tables arrive in two batches, with rows in arbitrary order."""

    def __init__(self, folder: Path, streamed_tables: list[str]):
        self.tables = shops.generate_messy_tables(seed=6)
        self.streamed = streamed_tables
        self.folder = folder
        for name in streamed_tables:
            (folder / f"{name}.parquet").mkdir(parents=True)
        for name in set(SOURCE_COLUMNS) - set(streamed_tables):
            pq.write_table(
                arrow_table(SOURCE_COLUMNS[name], self.tables[name]),
                folder / f"{name}.parquet",
            )

    def add(self, name: str, file_stem: str, rows: list[tuple]) -> None:
        pq.write_table(
            arrow_table(SOURCE_COLUMNS[name], rows),
            self.folder / f"{name}.parquet" / f"{file_stem}.parquet",
        )

    def deliver(self, batch_index: int) -> str:
        for name in self.streamed:
            rows = self.tables[name]
            whole_file_lines = [
                line for line in rows if (line[2] == "part_0.csv") == bool(batch_index)
            ]
            self.add(
                name,
                str(batch_index),
                whole_file_lines if name == "export_lines" else rows[batch_index::2],
            )
        return str(self.folder)


def state_sizes(spark, output_dir: Path) -> list[int]:
    """Return the key counts, in ascending order, of the two stateful operators of the only query in `output_dir`."""
    (checkpoint,) = (output_dir / "checkpoints").iterdir()
    return sorted(
        spark.read.load(str(checkpoint), "statestore", operatorId=i).count()
        for i in range(2)
    )


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_recovers_from_restart_and_crash_after_write(
    spark, tmp_path, monkeypatch, name
):
    simulator = StreamingSourceSimulator(tmp_path / "shop", STREAMED_TABLES[name])
    output_dir = str(tmp_path / "out")
    data_dir = simulator.deliver(0)
    assert_matches_sql(
        QUERIES[name](spark, data_dir, output_dir),
        data_dir,
        load_specifications()[name],
    )

    original_start = StreamRunner.start

    def start_with_failing_writer(
        runner, query_name, stream_df, write_batch, **options
    ):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise OSError("power cut")

        original_start(runner, query_name, stream_df, write_and_crash, **options)

    simulator.deliver(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(StreamRunner, "start", start_with_failing_writer)
        QUERIES[name](spark, data_dir, output_dir)
    assert_matches_sql(
        QUERIES[name](spark, data_dir, output_dir),
        data_dir,
        load_specifications()[name],
    )


def test_running_stream_keeps_output_table_up_to_date(spark, tmp_path):
    simulator = StreamingSourceSimulator(tmp_path / "shop", ["order_updates"])
    simulator.deliver(0)
    data_dir = simulator.deliver(1)
    runner = StreamRunner(
        TableStore(spark, tmp_path / "out"),
        interval="100 milliseconds",
        maxFilesPerTrigger=1,
    )
    try:
        read_statuses = track_order_status(
            runner, runner.source(data_dir, "order_updates")
        )
        for query in runner.running:
            query.processAllAvailable()
        assert_matches_sql(
            read_statuses(), data_dir, load_specifications()["stream_order_status"]
        )
    finally:
        for query in runner.running:
            query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_order_updates_are_deduplicated_across_batches(spark, tmp_path):
    simulator = StreamingSourceSimulator(tmp_path / "shop", ["order_updates"])
    days = [datetime(2018, 1, day) for day in (1, 2, 3)]
    late_updates = [
        (3, days[2], "o", "c", None),
        (2, days[1], "o", "c", "DELIVERED"),
        (1, days[0], "o", "c", "shipped"),
    ]
    for batch_id in range(4):
        simulator.add("order_updates", str(batch_id), late_updates[: batch_id + 1] * 2)
    runner = StreamRunner(TableStore(spark, tmp_path / "out"), maxFilesPerTrigger=1)
    read_statuses = track_order_status(
        runner, runner.source(str(simulator.folder), "order_updates")
    )
    assert collect_rows(read_statuses()) == [
        ("o", None, 3, days[0], days[2], 3, days[1])
    ]
    rows_per_table = Counter()
    for file in (tmp_path / "out").rglob("*.parquet"):
        rows_per_table[file.parent] += pq.read_metadata(file).num_rows
    assert max(rows_per_table.values()) == 1
    assert state_sizes(spark, tmp_path / "out") == [1, len(late_updates)]


def test_order_is_counted_once_per_region_when_customer_changes_across_batches(
    spark, tmp_path
):
    simulator = StreamingSourceSimulator(
        tmp_path / "shop", ["raw_orders", "raw_customers", "state_regions"]
    )

    def add_records(name, file_stem, *records):
        simulator.add(
            name,
            file_stem,
            [tuple(map(record.get, SOURCE_COLUMNS[name])) for record in records],
        )

    simulator.add("state_regions", "all", [("SP", "Southeast")])
    add_records(
        "raw_customers",
        "all",
        *(
            {"ingest_seq": n, "customer_id": f"c{n}", "customer_state": "SP"}
            for n in (1, 2)
        ),
    )
    order = {"order_id": "o", "order_purchase_timestamp": "2018-01-01 09:30:00"}
    hour = datetime(2018, 1, 1, 9)
    for batch_id, customer_ids in enumerate(
        [["c1", "c1"], ["c2", None], ["c1", "unknown"]]
    ):
        add_records(
            "raw_orders",
            str(batch_id),
            *(
                {**order, "ingest_seq": batch_id, "customer_id": customer_id}
                for customer_id in customer_ids
            ),
        )
        counts_df = QUERIES["stream_hourly_orders"](
            spark, str(simulator.folder), str(tmp_path / "out")
        )
    assert_same_rows(counts_df, [(hour, "Southeast", 1), (hour, "Other", 1)])
    assert state_sizes(spark, tmp_path / "out") == [1, 4]


def test_keyed_table_reads_only_from_latest_snapshot_onward(spark, tmp_path):
    table = KeyedTable(
        TableStore(spark, tmp_path),
        "latest",
        {"key": "string", "n": "int"},
        ["key"],
        snapshot_every=3,
    )
    assert table.read().isEmpty()
    expected = {}
    batches = [
        {"a": 1, None: 1},
        {"b": 2},
        {"a": 3, "b": 3},
        {None: 4},
        {"c": 5, "a": None},
    ]
    for batch_id in (0, 0, 1, 2, 3, 3, 4):
        table.update(
            frame(spark, "key string, n int", batches[batch_id].items()), batch_id
        )
        expected.update(batches[batch_id])
        assert_same_rows(table.read(), expected.items())
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "micro_batch=3",
        "micro_batch=4",
    }


def test_order_key_that_becomes_hot_after_restart_is_split_across_tasks(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    simulator = StreamingSourceSimulator(
        tmp_path / "shop", STREAMED_TABLES["stream_order_item_match"]
    )
    output_dir = str(tmp_path / "out")
    simulator.add("raw_orders", "first", [(1, "hot")])
    assert QUERIES["stream_order_item_match"](
        session, str(simulator.folder), output_dir
    ).isEmpty()
    for part in range(8):
        simulator.add(
            "raw_order_items",
            f"rush{part}",
            [(8 * n + part, "hot", n) for n in range(3000)],
        )
    matched_df = QUERIES["stream_order_item_match"](
        session, str(simulator.folder), output_dir
    )
    rows_per_task = Counter(
        collect_rows(matched_df.select(F.input_file_name()))
    ).values()
    assert sum(rows_per_task) == 24_000 and max(rows_per_task) <= 12_000


def test_stream_raises_when_static_side_changes(spark, tmp_path):
    simulator = StreamingSourceSimulator(
        tmp_path / "shop", ["raw_order_items", "raw_orders"]
    )
    output_dir = str(tmp_path / "out")
    QUERIES["stream_monthly_revenue"](spark, simulator.deliver(0), output_dir)
    with pytest.raises(StaticSideChanged, match="raw_orders"):
        QUERIES["stream_monthly_revenue"](spark, simulator.deliver(1), output_dir)


def test_input_file_and_scratch_table_counts_stay_constant_across_small_batches(
    spark, tmp_path, monkeypatch
):
    simulator = StreamingSourceSimulator(tmp_path / "shop", ["raw_order_items"])
    for i in range(20):
        simulator.add("raw_order_items", str(i), [(i, "o0", i, "p0", 1.0, 1.0)])
    scratch_dir = Path(get_shared_dir(spark), "ordermart")
    original_read = BucketedTable.read
    counts_per_batch = []

    def count_and_read(table, near=None):
        df = original_read(table, near)
        if table.name == "keyed_orders":
            counts_per_batch.append(
                (len(df.inputFiles()), len(list(scratch_dir.iterdir())))
            )
            assert len(original_read(table).inputFiles()) > 5
        return df

    monkeypatch.setattr(keyed, "ROWS_PER_BUCKET", 30)
    monkeypatch.setattr(BucketedTable, "read", count_and_read)
    data_dir = str(simulator.folder)
    runner = StreamRunner(TableStore(spark, tmp_path / "out"), maxFilesPerTrigger=1)
    read_facts = append_facts(
        runner,
        runner.source(data_dir, "raw_order_items"),
        StaticSide.of_folder(runner, data_dir),
    )
    assert counts_per_batch == [(1, counts_per_batch[0][1])] * 20
    assert_matches_sql(
        read_facts(), data_dir, load_specifications()["stream_fact_append"]
    )


def test_large_batch_materializes_only_batch_keys_and_frequent_keys(
    spark, messy_shop, monkeypatch
):
    materialized_labels = []
    original_materialize = joins.materialize

    def record_and_materialize(df, label):
        materialized_labels.append(label)
        return original_materialize(df, label)

    for module in (joins, item_streams):
        monkeypatch.setattr(module, "MAX_FREQUENT_KEYS", 3)
        monkeypatch.setattr(module, "materialize", record_and_materialize)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 3)
    facts_df = QUERIES["stream_fact_append"](spark, messy_shop)
    assert_matches_sql(
        facts_df, messy_shop, load_specifications()["stream_fact_append"]
    )
    assert set(materialized_labels) == {"batch-keys", "frequent-keys"}


def test_redelivered_file_is_not_ingested_twice(spark, tmp_path):
    simulator = StreamingSourceSimulator(tmp_path / "shop", ["export_lines"])
    output_dir = str(tmp_path / "out")
    data_dir = simulator.deliver(0)
    log_rows = collect_rows(stream_csv_landing(spark, data_dir, output_dir))
    lines_dir = Path(data_dir, "export_lines.parquet")
    (lines_dir / "again.parquet").write_bytes((lines_dir / "0.parquet").read_bytes())
    assert_same_rows(stream_csv_landing(spark, data_dir, output_dir), log_rows)
    staged_tables = read_ingested_tables(TableStore(spark, output_dir))
    assert sum(staged_tables[name].count() for name in INPUT_TABLES) == sum(
        accepted for _, _, accepted, _, _ in log_rows
    )


def test_csv_files_are_ingested_from_landing_dirs_in_arrival_order(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    shops.write_csv_files(
        landing_dir,
        {f"{name}/monday": text for name, text in shops.SMALL_SHOP_CSVS.items()},
    )
    stream_csv_landing(spark, str(landing_dir), output_dir)
    friday_csv = 'colour,product_id,product_weight_g,colour\n"dark\r\nred",p6,,5" tin\n3" blue,p7,heavy\n'
    shops.write_csv_files(landing_dir, {"products/friday": friday_csv})
    log_df = (
        stream_csv_landing(spark, str(landing_dir), output_dir)
        .filter("file_kind = 'products'")
        .drop("file_kind")
    )
    assert_same_rows(
        log_df, [("products/monday.csv", 6, 0, 2), ("products/friday.csv", 1, 1, 1)]
    )
    products_df = read_ingested_tables(TableStore(spark, output_dir)).products.orderBy(
        "ingest_seq"
    )
    expected = [
        *((f"p{n}", None, None) for n in (1, 2, 3, 4, 5, 1)),
        ("p6", "dark\r\nred", '5" tin'),
    ]
    assert (
        collect_rows(products_df.select("product_id", "colour", "`colour.1`"))
        == expected
    )
