"""Tests for WARC files and Merkle tree audits, using synthetic pages and deliberately corrupted replicas."""

import gzip
import hashlib
import shutil

import pytest

from ordermart.llm.__main__ import main
from ordermart.llm.fixity import (
    build_merkle_trees,
    locate_corruption,
    find_mismatched_branches,
)
from ordermart.llm.warc import scan_archives, write_archives
from tests.llm.corpora import generate_prose, table, with_conflicting_columns
from tests.support import assert_same_rows

PAGE_SCHEMA = "page_id long, url string, html string"
RECORD_SCHEMA = "file string, offset long, length long, digest string, intact boolean, record_id string, target_uri string"
ROWS = [
    *(
        (page_id, f"https://example.org/{page_id}", generate_prose(page_id, 200))
        for page_id in range(60)
    ),
    *[
        (None, None, None),
        (60, "https://example.org/é\r\n", ""),
        (61, "u", "twice"),
        (61, "u", "twice"),
    ],
    (62, "u", generate_prose("long", 300_000)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "my crawl%"
    pages_df = with_conflicting_columns(table(spark, PAGE_SCHEMA, ROWS, 2))
    index_df = write_archives(
        pages_df, str(archive_dir), "2031-01-02T03:04:05Z", file_bytes=12_000
    )
    return archive_dir, sorted(
        index_df.collect(), key=lambda row: (row.file, row.offset)
    )


def test_records_round_trip_regardless_of_split_size(spark, archive):
    archive_dir, index = archive
    members = [
        (archive_dir / row.file).read_bytes()[row.offset : row.offset + row.length]
        for row in index
    ]
    bodies = [
        gzip.decompress(member).partition(b"\r\n\r\n")[2][:-4].decode()
        for member in members
    ]
    assert (
        sorted(bodies) == sorted(html or "" for *_, html in ROWS)
        and len({row.file for row in index}) > 2
    )
    expected = [
        (*row[1:], hashlib.sha256(member).hexdigest(), True)
        for row, member in zip(index, members, strict=True)
    ]
    for split_bytes in (1000, 1 << 30):
        assert_same_rows(
            scan_archives(spark, str(archive_dir), split_bytes).drop(
                "record_id", "target_uri"
            ),
            expected,
        )
    with pytest.raises(FileExistsError):
        write_archives(
            table(spark, PAGE_SCHEMA, []), str(archive_dir), "2031-01-02T03:04:05Z"
        )


def test_audit_reports_corrupt_missing_and_unexpected_records(spark, archive, tmp_path):
    archive_dir, index = archive
    replica_dirs = {
        name: shutil.copytree(archive_dir, tmp_path / name)
        for name in ("flipped", "sound", "shortened")
    }
    corrupted, last = index[3], index[-1]
    content = bytearray((archive_dir / corrupted.file).read_bytes())
    content[corrupted.offset + corrupted.length // 2] ^= 1
    (replica_dirs["flipped"] / corrupted.file).write_bytes(content)
    (replica_dirs["shortened"] / last.file).write_bytes(
        (archive_dir / last.file).read_bytes()[: last.offset]
    )
    (replica_dirs["shortened"] / "stray.warc.gz").write_bytes(
        (archive_dir / last.file).read_bytes()[last.offset :]
    )

    with pytest.raises(SystemExit, match="differ in 3 places"):
        main(
            [
                "audit",
                *map(str, replica_dirs.values()),
                "--save",
                str(tmp_path / "findings"),
            ]
        )
    findings_df = spark.read.parquet(str(tmp_path / "findings")).replace(
        {str(path): name for name, path in replica_dirs.items()}
    )
    assert_same_rows(
        findings_df.select(
            "replica", "file", "offset", "length", "problem", "trusted_replica"
        ),
        [
            ("flipped", *corrupted[1:], "corrupt", "sound"),
            ("shortened", *last[1:], "missing", "flipped"),
            ("shortened", "stray.warc.gz", 0, last.length, "unexpected", "flipped"),
        ],
    )


def test_uncompressed_scan_verifies_digests_and_covers_every_byte(
    spark, archive, tmp_path
):
    archive_dir, index = archive
    uncompressed = gzip.decompress((archive_dir / index[0].file).read_bytes())
    corrupted = (
        uncompressed + uncompressed.replace(b" the ", b" teh ", 1) + uncompressed
    )
    (tmp_path / "a.warc").write_bytes(b"junk" + corrupted + b"WARC/1.1\r\nContent-Len")
    (tmp_path / "empty.warc").touch()
    records = scan_archives(spark, str(tmp_path), 3000).orderBy("offset").collect()
    assert [row.offset for row in records] == [
        0,
        *(row.offset + row.length for row in records[:-1]),
    ]
    assert sum(row.length for row in records) == (tmp_path / "a.warc").stat().st_size
    assert (
        sum(not row.intact for row in records) == 3
        and len(records) == corrupted.count(b"WARC/1.1") + 2
    )


def test_traversal_visits_one_branch_per_level_for_single_corrupt_record(spread):
    intact_rows = [(f"f{i % 20}", i * 40_000, 10, f"d{i}", True) for i in range(2000)]
    corrupted_rows = [
        row if row[3] != "d777" else (*row[:3], "other", True) for row in intact_rows
    ]
    replicas = {"a": intact_rows, "b": intact_rows[::-1], "c": corrupted_rows}
    trees = build_merkle_trees(
        {name: table(spread, RECORD_SCHEMA, rows) for name, rows in replicas.items()}
    )
    roots = dict(trees.roots().collect())
    assert roots["a"] == roots["b"] != roots["c"]
    assert [level.count() for level in find_mismatched_branches(trees)] == [1] * 6


def test_handles_edge_case_records_and_empty_replicas(spark, tmp_path):
    first_df = with_conflicting_columns(
        table(
            spark,
            RECORD_SCHEMA,
            [(), ("f", 0, 1, "x"), ("f", 0, 1, "x"), ("f", 1, 1, "y")],
        )
    )
    second_df = table(spark, RECORD_SCHEMA, [(), ("f", 0, 1, "x"), ("f", 1, 1, "z")])
    findings_df = locate_corruption(
        build_merkle_trees(
            {
                "first": first_df,
                "second": second_df,
                "empty": scan_archives(spark, str(tmp_path)),
            }
        )
    )
    missing = [
        ("empty", "", -1, "missing"),
        ("empty", "f", 0, "missing"),
        ("empty", "f", 1, "missing"),
    ]
    assert_same_rows(
        findings_df.select("replica", "file", "offset", "problem"),
        [*missing, ("second", "f", 1, "corrupt")],
    )
    assert locate_corruption(
        build_merkle_trees(dict.fromkeys("ab", table(spark, RECORD_SCHEMA, [])))
    ).isEmpty()


def test_audit_short_circuits_when_roots_match(spark):
    trees = build_merkle_trees(
        dict.fromkeys("ab", table(spark, RECORD_SCHEMA, [("f", 0, 1, "x")]))
    )
    assert (
        len(find_mismatched_branches(trees)) == 1 and locate_corruption(trees).isEmpty()
    )
