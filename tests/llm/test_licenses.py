"""Test patience alignment against brute force, and license scanning on injected notices. The texts are synthetic."""

from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from dialtally.llm import queries
from dialtally.llm.license_templates import TEMPLATES, Template
from dialtally.llm.licenses import scan_licenses
from dialtally.llm.patience import align, longest_increasing_subsequence
from tests.llm.helpers import create_df, generate_text
from tests.support import records, collect_sorted_rows

SEQUENCES = st.lists(st.integers(0, 6), max_size=25)


def scan(spark, texts, *args):
    scanned_df = scan_licenses(create_df(spark, enumerate(texts)), *args)
    return [
        matches for _, matches in collect_sorted_rows(scanned_df, "doc_id", "licenses")
    ]


@settings(deadline=None)
@given(st.permutations(range(8)))
def test_alignment_is_optimal_for_unique_words(permutation):
    max_length = max(
        size
        for size in range(9)
        for subseq in combinations(permutation, size)
        if list(subseq) == sorted(subseq)
    )
    assert (
        len(longest_increasing_subsequence(list(enumerate(permutation))))
        == len(align(permutation, list(range(8))))
        == max_length
    )


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_alignment_is_a_maximal_common_subsequence(text, template):
    pairs = align(text, template)
    assert all(
        text[text_pos] == template[template_pos] for text_pos, template_pos in pairs
    )
    boundaries = [(-1, -1), *pairs, (len(text), len(template))]
    for left, right in zip(boundaries, boundaries[1:]):
        assert left[0] < right[0] and left[1] < right[1]
        assert not set(text[left[0] + 1 : right[0]]) & set(
            template[left[1] + 1 : right[1]]
        )


def test_aligns_gaps_on_locally_unique_words():
    text = "x the y ANCHOR z the w".split()
    template = "the ANCHOR the".split()
    assert align(text, template) == [(1, 0), (3, 1), (5, 2)]


def test_detects_correct_license_for_every_template(spark):
    texts = [
        f"{generate_text(1, 40)}\n{template.text.upper()}\n{generate_text(2, 40)}"
        for template in TEMPLATES
    ]
    for text, template, matches in zip(texts, TEMPLATES, scan(spark, texts)):
        assert [(match.license, match.coverage) for match in matches] == [
            (template.license, 1.0)
        ]
        assert text[matches[0].begin : matches[0].end] == template.text.upper().rstrip(
            "."
        )


def test_handles_edited_repeated_and_scattered_notices(spark):
    template = Template(
        "own", "lend", "anyone may copy lend and print this work without any fee"
    )
    edited, repeated, scattered, missing_keyword = scan(
        spark,
        [
            "Anyone may freely copy, lend or print this work without any fee.",
            f"{template.text}. {template.text}.",
            (" filler" * 20 + " ").join(template.text.split()),
            template.text.replace("lend", "sell"),
        ],
        [template],
    )
    assert [(match.matched_words, match.coverage) for match in edited] == [
        (10, 10 / 11)
    ]
    assert [(match.coverage, match.begin) for match in repeated] == [
        (1.0, 0),
        (1.0, len(template.text) + 2),
    ]
    assert scattered == missing_keyword == []


def test_handles_edge_case_rows(spark):
    notice = "Released under the MIT License. "
    texts = [
        None,
        "",
        "Released under the Example License.",
        f"{generate_text(1, 300_000)} {notice}",
        *[notice * 500] * 2,
    ]
    assert [len(matches) for matches in scan(spark, texts)] == [0, 0, 0, 1, 500, 500]
    tied_templates = [
        Template(name, "", "same words here") for name in ("first", "second")
    ]
    docs_df = create_df(
        spark, [(None, "same words here", 1)], "doc_id long, text string, licenses int"
    )
    assert collect_sorted_rows(
        scan_licenses(docs_df, tied_templates), "doc_id", "licenses.license"
    ) == [(None, ["first"])]
    assert scan(spark, []) == []


def test_query_matches_substring_search_on_sample_data(spark, sample_folder):
    phrases = {
        "MIT": "MIT License",
        "Apache-2.0": "Apache License, Version 2.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "proprietary": "All rights reserved",
    }
    texts = {row.doc_id: row.text for row in records(sample_folder, "documents")}
    result = queries.document_licenses(spark, sample_folder).collect()
    assert len(result) == len(texts) and any(row.license for row in result)
    for row in result:
        expected = {
            name for name, phrase in phrases.items() if phrase in texts[row.doc_id]
        }
        assert {match.license for match in row.licenses} == expected
