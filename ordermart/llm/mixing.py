"""Mix sources to target weights using pivotal sampling, a form of dependent rounding (Deville and Tillé, 1998).

All documents in a source have the same expected number of copies. The integer part is guaranteed; the fraction is
the probability of an extra copy. Pairs of undecided documents randomly transfer probability mass, weighted by word
count, until one of them is decided. This preserves both the inclusion probabilities and the source's total.

Sampling runs as a tree reduction. Each node resolves all but one of its documents and passes that one to its parent,
so a source of any size is distributed across the cluster and misses its target by at most half a document.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.columns import broadcast_if_small, document_id, text_or_empty
from ordermart.llm.tasks import map_rows
from ordermart.llm.words import WORD_PATTERN
from ordermart.operators.frames import union_all
from ordermart.operators.joins import join_matching_nulls
from ordermart.operators.ordered import add_row_numbers
from ordermart.sources.scratch import materialize

_CONTENT_KEY = ("doc_id", "content_hash")


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a data mix.

    ``weights`` is either a mapping from source to weight (missing sources get 0) or a sequence of weights assigned
    round-robin to the sources in code point order, nulls last. A budget of ``volume`` times the corpus word count is
    split by weight. Each target is capped at ``max_copies`` times the source size, and the excess is redistributed.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_copies: int = 2
    seed: int = 0

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.volume < 0 or self.max_copies < 1:
            raise ValueError(
                "A recipe needs weights and a volume of 0 or more, and must allow one copy."
            )


def plan_mix(docs: DataFrame, config: MixConfig, fan_in: int = 1024) -> DataFrame:
    """Return the sampling plan, with one row per row of ``docs``.

    The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and ``source``.
    Sizes are word counts of the full texts, and ``taken`` is ``size`` times ``copies``. The plan is deterministic for
    a given input and config, regardless of partitioning. ``fan_in`` is the number of documents per tree node.

    Null text has size 0, and null is treated as a separate source. Rows with the same id, source and text
    are all counted and get the same number of copies. Ids may be null. Other columns are ignored, and empty
    input returns no rows.
    """
    sizes = _compute_document_sizes(docs)
    targets = _compute_source_targets(sizes, config)
    with_copies = join_matching_nulls(
        sizes, _sample_copy_counts(sizes, targets, config.seed, fan_in), _CONTENT_KEY
    )
    return join_matching_nulls(with_copies, targets, ["source"]).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def mix_sources(docs: DataFrame, config: MixConfig, fan_in: int = 1024) -> DataFrame:
    """Replicate each row of ``docs`` by its copy count from `plan_mix`, preserving all columns."""
    sizes = _compute_document_sizes(docs)
    copy_counts = _sample_copy_counts(
        sizes, _compute_source_targets(sizes, config), config.seed, fan_in
    ).filter("copies > 0")
    keyed_docs = docs.select(F.struct("*").alias("row"), *_content_key_columns())
    sampled_docs = join_matching_nulls(
        keyed_docs, broadcast_if_small(copy_counts), _CONTENT_KEY, "inner"
    )
    return sampled_docs.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _content_key_columns() -> list[Column]:
    source = F.col("source").cast("string")
    return [
        document_id(),
        F.xxhash64(source.isNull(), source, text_or_empty()).alias("content_hash"),
    ]


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    return materialize(
        docs.select(
            *_content_key_columns(),
            F.col("source").cast("string"),
            word_count.alias("size"),
        ),
        "document-sizes",
    )


def _with_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
        return materialize(
            join_matching_nulls(sources, weights_df, ["source"]).fillna(0.0, "weight"),
            "source-weights",
        )
    weight_array = F.array(*[F.lit(float(weight)) for weight in weights])
    ranked = add_row_numbers(sources, [F.asc_nulls_last("source")], "place", start=0)
    return ranked.withColumn(
        "weight", weight_array[F.col("place") % len(weights)]
    ).drop("place")


def _compute_source_targets(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return the word count (``source_size``), row count (``rows``) and ``target`` word count per ``source``."""
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows")
    )
    sources = _with_source_weights(totals, config.weights)
    max_target = F.col("source_size") * config.max_copies

    # Water-filling: the allocation per unit of weight grows as more sources hit their cap, and converges quickly.
    words_per_weight = Fraction(0)
    while True:
        is_capped = F.col("weight") * float(words_per_weight) > max_target
        sum_columns = [
            F.col("source_size"),
            F.when(is_capped, max_target),
            F.when(~is_capped, F.col("weight")),
        ]
        total_words, capped_words, uncapped_weight = sources.agg(
            *[F.zeroifnull(F.sum(column)) for column in sum_columns]
        ).first()
        if (
            not uncapped_weight
            or (
                updated := (Fraction(config.volume) * total_words - capped_words)
                / Fraction(uncapped_weight)
            )
            <= words_per_weight
        ):
            break
        words_per_weight = updated
    return sources.withColumn(
        "target",
        F.least(F.col("weight") * float(words_per_weight), max_target.cast("double")),
    ).drop("weight")


def _deterministic_uniform(seed: int, level: int) -> Column:
    """Return a hash-based uniform value in [0, 1) per document, so that retries and reruns are reproducible."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(level), *_CONTENT_KEY), 11)
        / 2.0**53
    )


def _sample_copy_counts(
    sizes: DataFrame, targets: DataFrame, seed: int, fan_in: int
) -> DataFrame:
    """Sample the number of ``copies`` of each document."""
    if fan_in < 2:
        raise ValueError("A node must take at least two documents.")
    documents = sizes.groupBy(*_CONTENT_KEY, "source").agg(F.sum("size").alias("size"))
    rate = F.zeroifnull(F.try_divide("target", "source_size"))
    # A document with no words has no mass to transfer, so it is rounded independently.
    base_copies = F.floor(
        F.when(F.col("size") > 0, rate).otherwise(
            rate + _deterministic_uniform(seed, -1)
        )
    ).cast("int")
    candidates = join_matching_nulls(documents, targets, ["source"]).select(
        "source",
        F.pmod(F.xxhash64(*_CONTENT_KEY), F.ceil(F.col("rows") / fan_in)).alias("node"),
        *_CONTENT_KEY,
        "size",
        base_copies.alias("copies"),
        ((rate - F.floor(rate)) * F.col("size")).alias("mass"),
    )

    schema = "source string, node long, doc_id long, content_hash long, size long, copies int, mass double"
    max_source_rows = targets.agg(F.max("rows")).first()[0] or 0
    resolved_dfs = []
    while max_source_rows > 1:
        partitioned = candidates.withColumn(
            "draw", _deterministic_uniform(seed, len(resolved_dfs))
        ).repartition("source", "node")
        # Pair long documents first, so the one left undecided is usually short.
        sorted_candidates = partitioned.sortWithinPartitions(
            "source", "node", F.desc("size"), *_CONTENT_KEY
        )
        level_result = materialize(
            map_rows(sorted_candidates, _pivotal_sample, schema), "duels"
        )
        resolved_dfs.append(level_result.filter("mass = 0"))
        candidates = level_result.filter("mass > 0").withColumn(
            "node", F.expr(f"node div {int(fan_in)}")
        )
        max_source_rows = math.ceil(max_source_rows / fan_in)
    rounded_remainder = candidates.withColumn(
        "copies", F.expr("copies + int(2 * mass > size)")
    )
    return union_all([*resolved_dfs, rounded_remainder]).select(*_CONTENT_KEY, "copies")


@dataclass
class _Contender:
    """A sampling candidate with its guaranteed ``copies`` and the word-weighted probability ``mass`` of one more."""

    key: tuple
    size: int
    copies: int
    mass: float

    def is_open(self) -> bool:
        return 0 < self.mass < self.size

    def row(self) -> tuple:
        return (
            *self.key,
            self.size,
            self.copies + (0 < self.size <= self.mass),
            self.mass * self.is_open(),
        )

    def duel(self, other: "_Contender", draw: float) -> None:
        """Randomly transfer as much mass as possible to one candidate, preserving the expected mass of both."""
        total_mass = self.mass + other.mass
        max_mass = min(self.size, total_mass)
        min_mass = max(total_mass - other.size, 0.0)
        if draw * (max_mass - min_mass) < self.mass - min_mass:
            self.mass, other.mass = max_mass, total_mass - max_mass
        else:
            self.mass, other.mass = min_mass, min(other.size, total_mass)


def _pivotal_sample(rows: Iterable[tuple]) -> Iterator[tuple]:
    for _, node_rows in groupby(rows, key=lambda row: row[:2]):
        pending = []
        for *key, size, copies, mass, draw in node_rows:
            pending.append(_Contender(tuple(key), size, copies, mass))
            if len(pending) == 2 and pending[1].is_open():
                pending[0].duel(pending[1], draw)
            yield from (
                candidate.row() for candidate in pending if not candidate.is_open()
            )
            pending = [candidate for candidate in pending if candidate.is_open()]
        yield from (candidate.row() for candidate in pending)
