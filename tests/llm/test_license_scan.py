import random
import textwrap

import pyarrow.parquet as pq
import pytest

from gridpanel.llm import queries
from gridpanel.llm.license_scan import LicenseScanner, scan_licenses
from gridpanel.llm.license_templates import TRIGGER_KEYWORDS, TEMPLATES, LicenseTemplate
from gridpanel.operators.rows import create_local_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    physical_plan,
    generate_text,
)

MIT_GRANT = max((t.wording for t in TEMPLATES if t.license == "MIT"), key=len)


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner(TEMPLATES, TRIGGER_KEYWORDS, 0.75, 8)


def test_every_template_matches_exactly_in_prose_and_comments(scanner):
    rng = random.Random(7)
    for template in TEMPLATES:
        commented = textwrap.indent(textwrap.fill(template.wording.upper(), 40), " * ")
        for wording in (template.wording, commented):
            for before, after in ((0, 0), (150, 0), (3, 150), (150, 150)):
                text = f"{generate_text(rng, before)}\n{wording}\n{generate_text(rng, after)}"
                [notice] = scanner.notices(text)
                assert (notice.license, notice.verdict) == (
                    template.license,
                    "exact",
                ), text
                assert text[notice.start : notice.end] == wording.strip(" *.")
                assert notice.saved_bytes > 0


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("This work is licenced under the MIT licence", [("MIT", "exact", [], [])]),
        (
            "Licensed under Apache License version 2",
            [("Apache-2.0", "variant", ["the"], [])],
        ),
        (
            "It is not licensed under the MIT License.",
            [("MIT", "altered", [], ["not"])],
        ),
        (
            MIT_GRANT.replace("sublicense, ", ""),
            [("MIT", "variant", ["sublicense"], [])],
        ),
        (
            MIT_GRANT.replace("and/or sell", "and/or never sell"),
            [("MIT", "altered", [], ["never"])],
        ),
        ("Licensed under the Apache License, Version 1.1.", []),
        ("Licensed under the Invented License.", []),
        (
            "// SPDX-License-Identifier: LGPL-3.0-or-later",
            [("LGPL-3.0", "exact", [], [])],
        ),
        ("// SPDX-License-Identifier: EPL-2.0", []),
        (
            "Licensed under the GNU General Public License (GPL), version 3.",
            [("GPL-3.0", "variant", [], ["gpl"])],
        ),
        ("The driving license was reserved for all, with permission.", []),
    ],
)
def test_classifies_notices_by_wording_differences(scanner, text, expected):
    actual = [
        (n.license, n.verdict, n.missing_words, n.added_words)
        for n in scanner.notices(text)
    ]
    assert actual == expected


def test_detects_shortest_notice_in_random_text(scanner):
    rng = random.Random(22)
    syllables = "re er ser ved ing tion all gh ts th ou st ed es"
    for _ in range(1500):
        text = f"{generate_text(rng, 60, syllables)} All rights reserved. {generate_text(rng, 60, syllables)}"
        assert len(scanner.notices(text)) == 1, text


def test_detects_all_consecutive_notices_in_order(scanner):
    templates = random.Random(8).choices(TEMPLATES, k=120)
    notices = scanner.notices("\n".join(template.wording for template in templates))
    assert [notice.license for notice in notices] == [
        template.license for template in templates
    ]


def test_custom_templates_break_ties_by_order_and_require_trigger_keyword():
    templates = [
        LicenseTemplate(name, "own", "Shared under the house rules of the guild.")
        for name in "AB"
    ]
    [notice] = LicenseScanner(templates, ["guild"], 0.75, 8).notices(
        templates[0].wording
    )
    assert notice.license == "A"
    with pytest.raises(ValueError, match="cue"):
        LicenseScanner(templates, TRIGGER_KEYWORDS, 0.75, 8)


def test_handles_edge_case_texts_and_detects_notice_at_end_of_long_text(spark):
    long_text = generate_text(random.Random(9), 160_000) + " é😀 All rights reserved."
    scanned_df = scan_licenses(documents(spark, [*EDGE_CASE_TEXTS, long_text]))
    *edge_case_notices, [notice] = column(scanned_df, "notices")
    assert edge_case_notices == [[]] * len(EDGE_CASE_TEXTS)
    assert long_text[notice["start"] : notice["end"]] == "All rights reserved"
    plan = physical_plan(scanned_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    rows = [(None, "All rights reserved. All rights reserved.", 1, 2)] * 2
    docs = create_local_df(
        spark, rows, "doc_id long, text string, notices int, licenses int"
    )
    assert (
        column(scan_licenses(docs), "licenses")
        == [["LicenseRef-All-Rights-Reserved"]] * 2
    )
    assert scan_licenses(docs.limit(0)).collect() == []


def test_query_agrees_with_substring_search_on_sample_data(spark, larger_sample_dir):
    docs = pq.read_table(f"{larger_sample_dir}/documents.parquet").sort_by("doc_id")
    texts = [(text or "").lower() for text in docs["text"].to_pylist()]
    exact_matches = [
        {t.license for t in TEMPLATES if t.wording.lower() in text} for text in texts
    ]
    actual = column(queries.license_notices(spark, larger_sample_dir), "licenses")
    assert any(exact_matches)
    assert all(
        expected <= set(licenses)
        for expected, licenses in zip(exact_matches, actual, strict=True)
    )
    assert sum(map(len, actual)) <= 1.1 * sum(map(len, exact_matches))
