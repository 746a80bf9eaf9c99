"""Detect licences by the Dice coefficient over word bigrams, using only built-in Spark functions.

A licence may be a whole file or one sentence in a long text, so a document is compared as a whole and in segments:
paragraphs, lines, sentences and runs of licence-like lines. Notices and headers may be embedded in a longer
sentence, so they are also matched against sliding windows of the template's length. Two exact filters prune most
comparisons:

- Size: sets of ``n`` and ``m`` bigrams can't score above ``2 * min(n, m) / (n + m)``, so a segment is compared
  only with templates of a similar size.
- Keywords: a few words of each template cover so many of its bigrams that any match must contain at least one.

The templates are embedded in the query plan, so the scan is a single projection with no join or shuffle.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.columns import document_id, let, text_or_empty
from ordermart.llm.license_templates import TEMPLATES, LicenseTemplate
from ordermart.llm.words import STOP_WORDS
from ordermart.operators.frames import constant_rows

# Spelling variants to normalise, and tokens to drop so that "version 2.0", "v2" and "2" compare equal.
_CANONICAL_SPELLINGS = {
    "agplv": "agpl",
    "gplv": "gpl",
    "lgplv": "lgpl",
    "licence": "license",
    "licenced": "licensed",
}
_IGNORED_TOKENS = ("0", "v", "version")

_LINE_END = r"\r\n?|\n"
_PARAGRAPH_END = r"\n[^\p{L}\p{N}]*\n"
_SENTENCE_END = r"(?<=[.!?|])\s+"
# Don't end a sentence before a number, so that a version written as "v. 2" stays with its licence name.
_WINDOW_END = rf"(?<=[.!?|])\s++(?!\p{{N}})|{_PARAGRAPH_END}"
_MATCHES_TYPE = "array<struct<dice double, bigrams int, license string, form string>>"


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+|\p{N}+"), 0)


def _ordered_bigrams(text: Column) -> Column:
    """Return the word bigrams in order, after normalising case and spelling and dropping punctuation."""
    spellings = F.create_map(
        *[F.lit(word) for pair in _CANONICAL_SPELLINGS.items() for word in pair]
    )
    tokens = F.filter(_tokenize(text), lambda word: ~word.isin(*_IGNORED_TOKENS))
    normalised = F.transform(
        tokens, lambda word: F.coalesce(F.try_element_at(spellings, word), word)
    )

    def build_bigrams(words: Column) -> Column:
        return F.transform(
            words,
            lambda word, index: F.concat(word, F.lit(" "), F.get(words, index + 1)),
        )

    return F.array_compact(let(normalised, build_bigrams))


def _distinct_bigrams(text: Column) -> Column:
    return F.array_distinct(_ordered_bigrams(text))


def _select_prefilter_keywords(bigrams: Sequence[str], min_overlap: int) -> set[str]:
    """Select keywords that leave fewer than ``min_overlap`` bigrams uncovered, preferring long (often rare) words."""
    uncovered, keywords = [set(bigram.split(" ")) for bigram in bigrams], set()
    for word in sorted(
        set().union(*uncovered), key=lambda word: (word in STOP_WORDS, -len(word), word)
    ):
        if len(uncovered) < min_overlap:
            break
        keywords.add(word)
        uncovered = [pair for pair in uncovered if word not in pair]
    return keywords | {
        spelling for spelling, word in _CANONICAL_SPELLINGS.items() if word in keywords
    }


class _TemplateMatcher:
    """Builds column expressions that match text against a list of licence templates."""

    def __init__(
        self,
        spark: SparkSession,
        templates: Sequence[LicenseTemplate],
        min_dice: Fraction,
    ):
        templates_df = constant_rows(
            spark, [template._asdict() for template in templates]
        )
        entries = []
        self.keys = set()
        self.wording = set()
        self.min_dice = min_dice
        short_entries = []
        self.short_wording = set()
        self.widest = 0
        for license, form, all_bigrams in templates_df.withColumn(
            "text", _ordered_bigrams(F.col("text"))
        ).collect():
            bigrams = list(dict.fromkeys(all_bigrams))
            if not bigrams:
                raise ValueError(f"A template of {license} has fewer than two words.")
            min_size = math.ceil(len(bigrams) * min_dice / (2 - min_dice))
            max_size = math.floor(len(bigrams) * (2 - min_dice) / min_dice)
            self.keys |= _select_prefilter_keywords(bigrams, min_size)
            self.wording |= set(bigrams)
            fields = {
                "license": license,
                "form": form,
                "fewest": min_size,
                "most": max_size,
                "width": len(all_bigrams),
            }
            bigrams_col = F.split(F.lit(",".join(bigrams)), ",").alias("bigrams")
            entries.append(
                F.struct(
                    *[F.lit(value).alias(name) for name, value in fields.items()],
                    bigrams_col,
                )
            )
            if form != "text":
                short_entries.append(entries[-1])
                self.short_wording |= set(bigrams)
                self.widest = max(self.widest, len(all_bigrams))
        self.templates = F.array(*entries)
        self.short_templates = F.array(*short_entries)

    def has_key_word(self, text: Column) -> Column:
        return F.exists(_tokenize(text), lambda word: word.isin(sorted(self.keys)))

    def units(self, text: Column) -> Column:
        """Split a text into the distinct segments to compare with the templates."""

        def is_license_like(bigrams: Column) -> Column:
            return 2 * F.size(
                F.filter(bigrams, lambda bigram: bigram.isin(sorted(self.wording)))
            ) >= F.size(bigrams)

        lines = F.split(text, _LINE_END)
        license_lines = F.transform(
            lines,
            lambda line: F.when(
                let(_distinct_bigrams(line), is_license_like), line
            ).otherwise("\n"),
        )
        segments = F.concat(
            F.array(text),
            F.split(F.array_join(license_lines, " "), "\n"),
            F.split(text, _PARAGRAPH_END),
            lines,
            F.split(text, _SENTENCE_END),
            F.split(text, f"{_SENTENCE_END}|{_LINE_END}"),
        )
        return F.filter(
            F.array_distinct(segments), lambda segment: self.has_key_word(segment)
        )

    def best_match(self, bigrams: Column) -> Column:
        """Return the best template match for a set of bigrams, or null if none reaches the threshold."""

        def score_template(template: Column) -> Column:
            size = F.size(template["bigrams"])
            dice = (
                2
                * F.size(F.array_intersect(bigrams, template["bigrams"]))
                / (F.size(bigrams) + size)
            )
            return F.struct(dice, size, template["license"], template["form"])

        candidates = F.filter(
            self.templates,
            lambda entry: F.size(bigrams).between(entry["fewest"], entry["most"]),
        )
        scored = F.transform(candidates, score_template).cast(_MATCHES_TYPE)
        return F.array_max(
            F.filter(scored, lambda match: match["dice"] >= float(self.min_dice))
        )

    def window_matches(self, text: Column) -> Column:
        """Find notices and headers embedded in sentences, keeping only the best of any overlapping windows."""
        if not self.widest:
            return F.array().cast(_MATCHES_TYPE)
        sentences = F.filter(
            F.array_distinct(F.split(text, _WINDOW_END)),
            lambda sentence: self.has_key_word(sentence),
        )
        matches = F.transform(
            sentences,
            lambda sentence: let(
                let(_ordered_bigrams(sentence), self._windows), self._unbeaten
            ),
        )
        return F.flatten(matches).cast(_MATCHES_TYPE)

    def _windows(self, bigrams: Column) -> Column:
        """Return the best window starting at each bigram, or null where none reaches the threshold.

        Shifting a window forward to its first bigram that is in the template loses no overlap, so only those starts
        are tried. A window truncated by the end of the sentence is scored as if padded with non-matching words.
        """

        def find_best_window(bigram: Column, index: Column) -> Column:
            def score_window(template: Column) -> Column:
                window = F.array_distinct(
                    F.slice(bigrams, index + 1, template["width"])
                )
                size = F.size(template["bigrams"])
                dice = (
                    2
                    * F.size(F.array_intersect(window, template["bigrams"]))
                    / (F.greatest(F.size(window), size) + size)
                )
                match = F.struct(
                    dice.alias("dice"), size, template["license"], template["form"]
                )
                return F.struct(
                    match.alias("match"),
                    index.alias("start"),
                    (index + template["width"]).alias("end"),
                )

            candidates = F.filter(
                self.short_templates,
                lambda template: F.array_contains(template["bigrams"], bigram),
            )
            matches = F.filter(
                F.transform(candidates, score_window),
                lambda w: w["match"]["dice"] >= float(self.min_dice),
            )
            return F.when(bigram.isin(sorted(self.short_wording)), F.array_max(matches))

        return F.transform(bigrams, find_best_window)

    def _unbeaten(self, windows: Column) -> Column:
        def is_local_max(window: Column, index: Column) -> Column:
            def suppresses(other: Column) -> Column:
                return (
                    (other["start"] < window["end"])
                    & (window["start"] < other["end"])
                    & (other["match"] > window["match"])
                )

            neighbours = F.slice(
                windows, F.greatest(index + 1 - self.widest, F.lit(1)), 2 * self.widest
            )
            return window.isNotNull() & ~F.exists(
                F.array_compact(neighbours), suppresses
            )

        return F.filter(windows, is_local_max)["match"]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, the best ``license`` with its ``dice`` and ``form``, and ``licenses`` for each input row.

    Each text segment is matched to its most similar template, provided the score reaches ``min_dice``. Ties go to
    the longer template, then to the licence name that sorts last. ``licenses`` lists all detected licences, sorted.
    A match inside a sentence is the best only if no whole segment matches, so a mention can't outrank a licence text.

    If nothing matches, as with null or empty text, ``licenses`` is empty and the other three are null. Texts are
    never truncated. Null and duplicate ids pass through unchanged. Other columns are ignored, and empty input
    returns no rows.
    """
    if not templates or not 0 < min_dice <= 1:
        raise ValueError(
            "A scan needs templates, and a threshold above 0 and at most 1."
        )
    matcher = _TemplateMatcher(
        docs.sparkSession, templates, Fraction(min_dice).limit_denominator(1_000_000)
    )

    def summarise_matches(matches_by_kind: Column) -> Column:
        best = F.coalesce(
            F.array_max(F.get(matches_by_kind, 0)),
            F.array_max(F.get(matches_by_kind, 1)),
        )
        licenses = F.array_sort(
            F.array_distinct(F.flatten(matches_by_kind)["license"])
        ).alias("licenses")
        return F.struct(
            *[best[name].alias(name) for name in ("license", "dice", "form")], licenses
        )

    text = text_or_empty()
    per_segment = F.transform(
        matcher.units(text),
        lambda segment: let(_distinct_bigrams(segment), matcher.best_match),
    )
    matches_by_kind = F.array(
        F.array_compact(per_segment), matcher.window_matches(text)
    )
    matches = F.when(matcher.has_key_word(text), matches_by_kind).otherwise(
        F.array().cast(f"array<{_MATCHES_TYPE}>")
    )
    return docs.select(
        document_id(), F.inline(F.transform(F.array(matches), summarise_matches))
    )
