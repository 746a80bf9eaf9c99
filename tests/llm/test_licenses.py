"""Tests for license detection against brute-force scoring of every template."""

import random
import re

import pytest

from ordermart.llm import queries
from ordermart.llm.license_templates import TEMPLATES, LicenseTemplate
from ordermart.llm.licenses import scan_licenses
from tests.llm.corpora import (
    query_duckdb,
    make_documents,
    get_physical_plan,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

LICENSE_TEXTS = {
    template.license: template.text for template in TEMPLATES if template.form == "text"
}
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def test_query_detects_expected_notices_without_python_udfs_or_shuffle(
    spark, sample_corpus
):
    phrases = {
        "Apache-2.0": "apache license",
        "CC-BY-NC-4.0": "cc by-nc",
        "GPL-3.0": "general public license",
        ALL_RIGHTS_RESERVED: "all rights reserved",
        "MIT": "mit license",
    }
    result_df = queries.document_licenses(spark, sample_corpus)
    expected = {
        doc_id: [
            name
            for name, phrase in phrases.items()
            if phrase in " ".join(text.lower().split())
        ]
        for doc_id, text in query_duckdb(
            sample_corpus, "SELECT doc_id, text FROM documents"
        )
    }
    assert {row.doc_id: row.licenses for row in result_df.collect()} == expected
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_pruning_has_no_false_negatives(spark, min_dice):
    def build_bigrams(text):
        return set(zip(text.split(), text.split()[1:], strict=False))

    def find_best_match(text):
        bigrams = build_bigrams(text)
        scores = [
            (2 * len(bigrams & other) / (len(bigrams) + len(other)), len(other), name)
            for name, other in template_bigrams.items()
        ]
        dice, _, name = max(scores)
        return (name, dice) if dice >= min_dice else (None, None)

    rng = random.Random(2)
    vocab = "aa bb cc dd ee ff gg hh".split()
    templates = [
        LicenseTemplate(f"L{size:02}", "text", " ".join(rng.choices(vocab, k=size)))
        for size in range(2, 40, 3)
    ]
    template_bigrams = {
        template.license: build_bigrams(template.text) for template in templates
    }
    texts = [
        " ".join(
            [word for word in template.text.split() if rng.random() > 0.1]
            + rng.choices(vocab, k=num_extra)
        )
        for template in templates
        for num_extra in range(12)
    ]
    result_df = scan_licenses(
        make_documents(spark, enumerate(texts)), templates, min_dice
    )
    assert_same_rows(
        result_df.select("doc_id", "license", "dice"),
        [(n, *find_best_match(text)) for n, text in enumerate(texts)],
    )


def test_detects_licenses_in_any_layout_and_handles_edge_case_rows(spark):
    commented_license = "".join(
        f" * {line}\r\n" for line in LICENSE_TEXTS["BSD-2-Clause"].upper().splitlines()
    )
    cases = [
        (1, f"Copyright (c) 2031 Example Ltd\n\n{LICENSE_TEXTS['MIT']}", ["MIT"]),
        (
            2,
            f"{generate_prose(1, 900)}\n{LICENSE_TEXTS['BSD-3-Clause']}\n{generate_prose(2, 900)}",
            ["BSD-3-Clause"],
        ),
        (
            3,
            f"/*\r\n{commented_license} */\r\n{generate_prose(3, 900)}",
            ["BSD-2-Clause"],
        ),
        (
            4,
            f"{generate_prose(4, 50)} Licenced under the GPLv2. All rights reserved.",
            ["GPL-2.0", ALL_RIGHTS_RESERVED],
        ),
        (
            5,
            f"{generate_prose(5, 100_000)}\nLicensed under the Apache License, Version 2.0.",
            ["Apache-2.0"],
        ),
        (
            6,
            "He lost his driving license under the bridge. Some rights are reserved for members.",
            [],
        ),
        (7, "Released under the Moonlight License.", []),
        (8, None, []),
        (9, "", []),
        (None, "Licensed under CC BY-SA 4.0", ["CC-BY-SA-4.0"]),
        (None, "Licensed under CC BY-SA 4.0", ["CC-BY-SA-4.0"]),
    ]
    actual = scan_licenses(
        with_conflicting_columns(make_documents(spark, [case[:2] for case in cases]))
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.licenses) for row in actual],
        [(doc_id, licenses) for doc_id, _, licenses in cases],
    )
    assert all(
        (row.license, row.dice, row.form) == (None, None, None)
        for row in actual
        if not row.licenses
    )


def test_detects_embedded_notices_without_matching_similar_licenses(spark):
    filler = generate_prose("filler", 200).replace(".", "")
    header = next(
        text
        for license, form, text in TEMPLATES
        if (license, form) == ("LGPL-2.1", "header")
    )
    # These notices are synthetic test data.
    cases = [
        ("This project is licensed under the MIT License.", ["MIT"]),
        (f"{filler} released under CC BY-NC-SA 4.0 {filler}", ["CC-BY-NC-SA-4.0"]),
        (
            f"{filler} licenced under the GNU General\nPublic License v. 2 {filler}",
            ["GPL-2.0"],
        ),
        (f"{filler} {header.rstrip('.')} {filler}", ["LGPL-2.1"]),
        (
            "The code is distributed under the ISC License, with all rights reserved for the logo.",
            ["ISC", ALL_RIGHTS_RESERVED],
        ),
        ("This project is licensed under the Moonlight License.", []),
        (
            "The members of the club have all rights. Reserved seats are at the front.",
            [],
        ),
        (
            f"{LICENSE_TEXTS['ISC']} Have fun.\n\nOne of the fonts is licensed under the MIT License.",
            ["ISC", "MIT"],
        ),
    ]
    actual = sorted(
        scan_licenses(
            make_documents(spark, enumerate(text for text, _ in cases))
        ).collect()
    )
    assert [row.licenses for row in actual] == [licenses for _, licenses in cases]
    assert actual[0][1:4] == ("MIT", 1.0, "notice") and actual[-1].license == "ISC"


def test_breaks_ties_by_descending_name_and_handles_empty_input(spark):
    tied_templates = [LicenseTemplate(name, "notice", "free for all") for name in "BA"]
    assert scan_licenses(
        make_documents(spark, [(1, "Free for all!")]), tied_templates
    ).first()[1:] == ("B", 1.0, "notice", ["B"])
    assert scan_licenses(make_documents(spark, []), tied_templates).isEmpty()
    with pytest.raises(ValueError, match="fewer than two words"):
        scan_licenses(
            make_documents(spark, []), [LicenseTemplate("A", "notice", "free")]
        )
