"""Tests for license detection, checked against brute-force matching of passages to templates."""

import random
from collections import Counter

import pytest

from quotelake.llm.license_templates import Template, common_templates
from quotelake.llm.licenses import scan_licenses
from quotelake.llm.queries import document_licenses
from tests.llm.corpus import EDGE_CASE_ROWS, documents_table, prose
from tests.support import get_physical_plan, collect_rows, table


def match_licenses_brute_force(text, templates, min_dice):
    """Yield the best non-overlapping license matches. Assumes single-letter words."""
    letters, candidates = text.split(), []
    bigrams = list(zip(letters, letters[1:]))
    for name, template_text in templates:
        template_bigrams = Counter(
            zip(template_text.split(), template_text.split()[1:])
        )
        for first in (
            pos for pos, bigram in enumerate(bigrams) if bigram in template_bigrams
        ):
            spans = []
            for last in range(first, len(bigrams)):
                overlap = (
                    Counter(bigrams[first : last + 1]) & template_bigrams
                ).total()
                total = last + 1 - first + template_bigrams.total()
                spans.append(
                    (total - 3 * overlap, -2 * overlap / total, first, last, name)
                )
            candidates.append(min(spans, key=lambda span: span[1]))
    matched_positions = set()
    for _, negated_dice, first, last, name in sorted(candidates):
        if -negated_dice >= min_dice and matched_positions.isdisjoint(
            range(first, last + 1)
        ):
            matched_positions.update(range(first, last + 1))
            yield name, -negated_dice, 2 * first, 2 * last + 3


def run_license_scan(spark, texts, *args):
    return sorted(
        scan_licenses(documents_table(spark, list(enumerate(texts))), *args).collect()
    )


@pytest.mark.parametrize("min_dice", [0.5, 0.8, 1.0])
def test_pruned_search_matches_brute_force(spark, min_dice):
    rng = random.Random(1)
    sizes = [1, 2, 4, 7, 12, 20]
    templates = [
        Template(f"L{size}", " ".join(rng.choices("abcd", k=size))) for size in sizes
    ]
    texts = []
    for _ in range(120):
        tokens = " ".join(
            template.text for template in rng.sample(templates, 2)
        ).split()
        edited = [
            rng.choices([word, "", "a x", "z"], [20, 1, 1, 1])[0] for word in tokens
        ]
        texts.append(" ".join(filter(None, [*rng.choices("abxyz", k=5), *edited])))
    expected = [
        list(match_licenses_brute_force(text, templates, min_dice)) for text in texts
    ]
    assert [
        row.findings for row in run_license_scan(spark, texts, templates, min_dice)
    ] == expected
    assert sum(map(len, expected)) > 60


def test_identifies_each_template_inside_block_comment(spark):
    templates = common_templates()
    commented = [text.upper().replace(" ", "\n * ") for _, text in templates]
    respelled = [text.replace("LICENSE", "Licence") for text in commented]
    results = run_license_scan(
        spark, [f"{prose(1, 50)}\n/* {text} */\n{prose(2, 50)}" for text in respelled]
    )
    assert [(row.license, row.dice) for row in results] == [
        (name, 1.0) for name, _ in templates
    ]
    assert all(len(row.findings) == 1 for row in results)


def test_finds_modified_license_and_second_license_at_end_of_long_text(spark):
    bsd_text = max(
        (text for name, text in common_templates() if name == "BSD-3-Clause"), key=len
    )
    # The copyright holder is fictional.
    modified = bsd_text.replace("the copyright holder", "Example Works Limited").strip(
        ".\n"
    )
    text = f"{prose('long', 100_000)}\n{modified}\nPictures: CC BY-SA 4.0."
    [row] = run_license_scan(spark, [text])
    matches = [
        (finding.license, text[finding.start : finding.end]) for finding in row.findings
    ]
    assert matches == [("BSD-3-Clause", modified), ("CC-BY-SA-4.0", "CC BY-SA 4.0")]
    assert 0.95 < row.dice < 1


def test_edge_case_rows_and_empty_inputs_have_no_findings(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "All rights"),
        (2, "reserved"),
        (3, "Is the MIT License short?"),
    ]
    results = scan_licenses(documents_table(spark, rows)).collect()
    assert Counter(row.doc_id for row in results) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(tuple(row)[1:] == (None, None, []) for row in results)
    assert scan_licenses(documents_table(spark, [])).isEmpty()
    assert run_license_scan(spark, ["All rights reserved"], [])[0].findings == []


def test_scans_documents_once_without_shuffle(spark):
    plan = get_physical_plan(
        scan_licenses(table(spark, "doc_id bigint, text string", [(1, "text")]))
    )
    assert "Exchange" not in plan and plan.count("over_texts") == 1


def test_query_finds_license_notices_in_sample(spark, sample_archive, ask):
    expected = ask("""SELECT doc_id, name FROM documents, (VALUES
            ('MIT', 'under the mit license'), ('Apache-2.0', 'apache license, version 2.0'),
            ('GPL-3.0', 'public license, version 3'), ('CC-BY-NC-4.0', 'cc by-nc 4.0'),
            ('All-Rights-Reserved', 'all rights reserved')
        ) notices(name, phrase)
        WHERE contains(regexp_replace(lower(text), '\\s+', ' ', 'g'), phrase)""")
    licenses_df = document_licenses(spark, sample_archive)
    result_df = licenses_df.selectExpr("doc_id", "explode(findings.license)")
    assert set(collect_rows(result_df)) == set(collect_rows(expected)) != set()
