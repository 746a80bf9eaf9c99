"""Audit the fixity of replicated WARC archives using Merkle trees.

Each replica's records are hashed into one tree. A node's path identifies the data it covers:

    root / file name shard / file / wide offset range / narrow offset range / record offset

Replicas with equal root hashes are identical. Otherwise the audit descends level by level and compares only
the children of mismatched nodes, so comparison cost scales with the amount of corruption, not archive size.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.columns import broadcast_if_small, text_or_empty
from ordermart.llm.warc import scan_archives
from ordermart.operators.frames import union_labelled
from ordermart.sources.scratch import materialize

_RANGES_PER_WIDE_RANGE = 256
_SHARD_DIGITS = 4
_LEAF_DEPTH = 5


@dataclass(frozen=True)
class MerkleTrees:
    """Materialized trees for ``replicas``, with one DataFrame of ``replica``, ``path`` and ``hash`` per level."""

    replicas: tuple[str, ...]
    levels: tuple[DataFrame, ...]

    def roots(self) -> DataFrame:
        """Return the root ``hash`` of each non-empty ``replica``."""
        return self.levels[0].select("replica", "hash")


def _parent_path() -> Column:
    return F.slice("path", 1, F.size("path") - 1)


def _sortable_hex(number: Column) -> Column:
    return F.lpad(F.hex(number), 16, "0")


def build_merkle_trees(
    replicas: Mapping[str, DataFrame], range_bytes: int = 1 << 16
) -> MerkleTrees:
    """Build a Merkle tree for each replica from the records returned by `scan_archives`.

    A node's hash covers its children's names and hashes in sorted order. Records are bucketed by start offset
    into narrow ranges of ``range_bytes``, so no single node collects all the records of a large file.

    Nulls default to the empty string for ``file``, -1 for ``offset`` and true for ``intact``. Rows at the same
    offset are deduplicated, keeping the lowest digest if they differ. Other columns are ignored.
    """
    if not replicas:
        raise ValueError("There is no replica to audit.")
    file = text_or_empty("file")
    offset = F.coalesce(F.col("offset").cast("long"), F.lit(-1))
    ranges = [
        F.floor(offset / (range_bytes * _RANGES_PER_WIDE_RANGE)),
        F.floor(offset / range_bytes),
        offset,
    ]
    path = F.array(
        F.substring(F.md5(file), 1, _SHARD_DIGITS), file, *map(_sortable_hex, ranges)
    ).alias("path")
    record = F.struct(
        F.col("digest").cast("string").alias("digest"),
        F.col("length").cast("long").alias("length"),
        F.coalesce("intact", F.lit(True)).alias("intact"),
        F.col("record_id").cast("string").alias("record_id"),
        F.col("target_uri").cast("string").alias("target_uri"),
    ).alias("record")
    keyed_records = {
        name: df.select(path, offset.alias("offset"), record)
        for name, df in replicas.items()
    }
    leaves = (
        union_labelled("replica", keyed_records)
        .groupBy("replica", "path", "offset")
        .agg(F.min("record").alias("record"))
    )
    leaf_hash = F.sha2(F.to_json(F.struct("record.digest", "record.length")), 256)

    levels = [materialize(leaves.withColumn("hash", leaf_hash), "merkle-leaves")]
    for _ in range(_LEAF_DEPTH):
        children = F.sort_array(
            F.collect_list(F.array(F.element_at("path", -1), "hash"))
        )
        nodes = (
            levels[0]
            .groupBy("replica", _parent_path().alias("parent"))
            .agg(F.sha2(F.to_json(children), 256))
        )
        levels.insert(
            0, materialize(nodes.toDF("replica", "path", "hash"), "merkle-nodes")
        )
    return MerkleTrees(tuple(replicas), tuple(levels))


def find_mismatched_branches(trees: MerkleTrees) -> list[DataFrame]:
    """Return the ``path`` of each node that differs across replicas, as one DataFrame per level from the root.

    If the roots match, stop early and return a list with a single empty DataFrame.
    """
    branches = []
    for level in trees.levels:
        nodes = (
            _filter_to_branches(level, branches[-1], _parent_path())
            if branches
            else level
        )
        all_match = (F.min("hash") == F.max("hash")) & (
            F.count("*") == len(trees.replicas)
        )
        mismatches = (
            nodes.groupBy("path")
            .agg(all_match.alias("alike"))
            .filter("NOT alike")
            .select("path")
        )
        branches.append(materialize(mismatches, "merkle-mismatches"))
        if len(branches) == 1 and branches[0].isEmpty():
            break
    return branches


def _filter_to_branches(
    nodes: DataFrame, branches: DataFrame, path: Column
) -> DataFrame:
    hashes = broadcast_if_small(branches.select(F.xxhash64("path").alias("branch")))
    return nodes.join(hashes, F.xxhash64(path) == F.col("branch"), "left_semi")


def locate_corruption(trees: MerkleTrees) -> DataFrame:
    """Return one row per replica and offset where the replica differs from the trusted version.

    The columns are ``replica``, ``file``, ``offset``, ``length``, ``problem``, ``record_id``, ``target_uri``,
    ``found_digest``, ``expected_digest`` and ``trusted_replica``. ``problem`` is ``corrupt``, ``missing`` or
    ``unexpected``. Inserted or deleted bytes shift all later offsets, so the file's first mismatch locates them.

    The trusted version is chosen by preferring, in order: an intact version, the version held by more replicas,
    a record over a missing one, and the replica listed first. Identical replicas return no rows, even if all are
    empty or share the same corruption. If just one replica is empty, all its records are reported as missing.
    """
    leaves = _filter_to_branches(
        trees.levels[-1], find_mismatched_branches(trees)[-1], F.col("path")
    )
    versions_by_replica = F.map_from_entries(
        F.collect_list(F.struct("replica", F.struct("hash", "record")))
    )
    locations = leaves.groupBy(F.col("path")[1].alias("file"), "offset").agg(
        versions_by_replica.alias("held")
    )

    def get_version(replica: Column) -> Column:
        return F.try_element_at("held", replica)

    def rank_replica(replica: Column, index: Column) -> Column:
        version = get_version(replica)
        return F.struct(
            F.coalesce(version["record"]["intact"], F.lit(True)).alias("sound"),
            F.size(
                F.filter(
                    replica_names,
                    lambda other: get_version(other)["hash"].eqNullSafe(
                        version["hash"]
                    ),
                )
            ).alias("votes"),
            version.isNotNull().alias("present"),
            (-index).alias("precedence"),
            replica.alias("replica"),
        )

    replica_names = F.array(*map(F.lit, trees.replicas))
    with_trusted = locations.withColumn(
        "trusted_replica",
        F.array_max(F.transform(replica_names, rank_replica))["replica"],
    )
    per_replica = with_trusted.withColumn("replica", F.explode(replica_names))
    version = get_version(F.col("replica"))
    trusted_version = get_version(F.col("trusted_replica"))
    found = version["record"]
    expected = trusted_version["record"]
    problem = (
        F.when(version.isNull(), "missing")
        .when(trusted_version.isNull() & found["intact"], "unexpected")
        .otherwise("corrupt")
    )
    return per_replica.filter(
        ~version["hash"].eqNullSafe(trusted_version["hash"])
    ).select(
        "replica",
        "file",
        "offset",
        F.coalesce(found["length"], expected["length"]).alias("length"),
        problem.alias("problem"),
        *[
            F.coalesce(expected[name], found[name]).alias(name)
            for name in ("record_id", "target_uri")
        ],
        found["digest"].alias("found_digest"),
        expected["digest"].alias("expected_digest"),
        "trusted_replica",
    )


def audit_folders(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Run `locate_corruption` on ``folders``, a mapping from replica name to a folder of WARC files."""
    return locate_corruption(
        build_merkle_trees(
            {name: scan_archives(spark, folder) for name, folder in folders.items()}
        )
    )
