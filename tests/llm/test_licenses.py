"""The notices and tags are made up for the tests, and some are broken on purpose."""

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, edge_case_documents, prose, write_corpus
from tests.support import assert_same_table, physical_plan, rows, run_sql
from tonemill.llm import queries, sql
from tonemill.llm.license_expressions import (
    evaluate,
    to_postfix,
    parse_expression,
    format_expression,
)
from tonemill.llm.license_terms import LICENSES, License, Terms
from tonemill.llm.licenses import filter_by_license, scan_licenses

LICENSES_BY_ID = {
    identifier.lower(): entry for entry in LICENSES for identifier in entry.identifiers
}
OPERANDS = {
    "GPL-2.0+ WITH Classpath-exception-2.0": Terms.WEAK_COPYLEFT,
    "AGPL-3.0-only WITH Homemade": Terms.COPYLEFT,
    "CC0-1.0": Terms.PUBLIC_DOMAIN,
    "MIT": Terms.PERMISSIVE,
    "LicenseRef-Own": Terms.UNKNOWN,
    "CC-BY-NC-4.0": Terms.NON_COMMERCIAL,
}
EXPRESSIONS = st.recursive(
    st.sampled_from(list(OPERANDS)),
    lambda inner: inner.map("({})".format)
    | st.tuples(inner, st.sampled_from(["AND", "OR"]), inner).map(" ".join),
)


def run_license_scan(spark, texts, **options) -> list:
    docs = documents(spark, [(n, text, "web") for n, text in enumerate(texts)])
    return [
        row.license
        for row in scan_licenses(docs, **options).orderBy("doc_id").collect()
    ]


@settings(deadline=None)
@given(EXPRESSIONS)
def test_expression_evaluates_to_least_restrictive_satisfying_terms(expression):
    def is_satisfied(accepted: Terms) -> bool:
        bool_expr = re.sub(
            "|".join(map(re.escape, OPERANDS)),
            lambda m: str(OPERANDS[m[0]] <= accepted),
            expression,
        )
        return eval(bool_expr.replace("AND", "and").replace("OR", "or"))

    tokens, end = parse_expression(expression, 0, LICENSES_BY_ID)
    assert (format_expression(tokens), end, evaluate(tokens)) == (
        expression,
        len(expression),
        min(filter(is_satisfied, Terms)),
    )


def test_to_postfix_respects_operator_precedence():
    tokens, _ = parse_expression("a OR b WITH e AND (c OR d) OR f", 0, LICENSES_BY_ID)
    assert format_expression(to_postfix(tokens)) == "a b e WITH c d OR AND OR f OR"


@pytest.mark.parametrize(
    ("text", "read"),
    [
        ("MIT. */", "MIT"),
        ("mit or apache-2.0-->", "mit OR apache-2.0"),
        ("MIT and nothing else", "MIT"),
        ("MIT\nOR Zlib", "MIT"),
        ("MIT OR", "MIT"),
        ("MIT AND (Zlib OR ISC", "MIT"),
        ("MIT) OR Zlib", "MIT"),
        ("(MIT) WITH LLVM-exception", "(MIT)"),
        ("MIT WITH a WITH b", "MIT WITH a"),
        ("MIT WITH (a)", "MIT"),
        ("DocumentRef-x:LicenseRef-y", "DocumentRef-x:LicenseRef-y"),
        ("AND MIT", ""),
        ("()", ""),
    ],
)
def test_malformed_expression_parses_to_longest_valid_prefix(text, read):
    assert format_expression(parse_expression(text, 0, LICENSES_BY_ID)[0]) == read


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            ["MIT", "x", "AND", "or", "WITH", "LLVM-exception", "(", ")", "+", "\n"]
        )
    )
)
def test_arbitrary_token_sequences_can_be_evaluated(tokens):
    assert isinstance(
        evaluate(parse_expression(" ".join(tokens), 0, LICENSES_BY_ID)[0]), Terms
    )


def test_license_statements_are_combined_and_evaluated(spark):
    tag = "// SPDX-License-Identifier:"
    cases = {
        prose(1): (None, "unstated"),
        "Submit license forms by cc, by mail. The SPDX license identifier of it is long.": (
            None,
            "unstated",
        ),
        "Released under the MIT\nLicence.": ("mit", "permissive"),
        "All rights reserved.": ("all-rights-reserved", "reserved"),
        "All rights reserved. Redistribution and use in source and binary forms": (
            "bsd",
            "permissive",
        ),
        "Under the MIT License or, at your option, the GNU GPL v3": (
            "mit OR gpl-3",
            "permissive",
        ),
        "MIT License. Text or art: CC BY-NC-SA 4.0": (
            "mit AND cc-by-nc-sa",
            "non_commercial",
        ),
        "GPLv2 or later, parts MIT licensed": ("gpl-2 AND mit", "copyleft"),
        "MIT License. " * 3: ("mit", "permissive"),
        f"{tag} MIT OR GPL-3.0 AND CC-BY-NC-4.0": (
            "MIT OR GPL-3.0 AND CC-BY-NC-4.0",
            "permissive",
        ),
        f"{tag} (MIT OR GPL-3.0) AND CC-BY-NC-4.0": (
            "(MIT OR GPL-3.0) AND CC-BY-NC-4.0",
            "non_commercial",
        ),
        f"{tag} GPL-2.0 WITH Linux-syscall-note": (
            "GPL-2.0 WITH Linux-syscall-note",
            "weak_copyleft",
        ),
        f"{tag} MIT OR ISC\n{tag} MPL-2.0": (
            "(MIT OR ISC) AND MPL-2.0",
            "weak_copyleft",
        ),
        f"{tag} ???": ("unknown", "unknown"),
    }
    reports = run_license_scan(spark, cases)
    assert [(report.expression, report.terms) for report in reports] == list(
        cases.values()
    )
    assert [report.score for report in reports[:4]] == [0, 0, 0.25, 1]
    assert reports[9].labels == ["cc-by-nc", "gpl-3", "mit"]


def test_finding_offsets_match_source_text(spark):
    text = (
        "Été \U0001f600, (CC  BY-NC-ND) é\n# spdx-license-identifier: Zlib or ISC; end"
    )
    (report,) = run_license_scan(spark, [text])
    assert [
        (match.word, text[match.start : match.end], match.labels, match.superseded)
        for match in report.findings
    ] == [
        (2, "CC  BY-NC", ["cc-by-nc"], True),
        (2, "CC  BY-NC-ND", ["cc-by-nc-nd"], False),
        (7, "spdx-license-identifier: Zlib or ISC", ["isc", "zlib"], False),
    ]
    assert (report.n_words, report.labels) == (14, ["cc-by-nc-nd", "isc", "zlib"])


def test_detects_builtin_and_custom_licenses_by_every_phrase_and_identifier(spark):
    licenses = [
        *LICENSES,
        License(
            "house",
            Terms.NON_COMMERCIAL,
            ("LicenseRef-House",),
            ("für den Hausgebrauch",),
        ),
    ]
    cases = [(phrase, entry.label) for entry in licenses for phrase in entry.phrases]
    cases += [
        (f"SPDX-License-Identifier: {name}", entry.label)
        for entry in licenses
        for name in entry.identifiers
    ]
    reports = run_license_scan(spark, [text for text, _ in cases], licenses=licenses)
    assert [report.labels for report in reports] == [[label] for _, label in cases]


def test_base_notices_match_reference_sql(spark, medium_tables, tmp_path):
    rng = random.Random(2)
    fragments = [
        "Under the",
        "MIT license",
        "mit licenses",
        "Apache License",
        "version 2",
        "20",
        "CC by",
        "nc",
        "nd",
        "é",
    ]
    separators = [" ", " ", "-", "\n", "_", "", "\xa0", "\x7f"]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(n))
        for n in range(300)
    ]
    synthetic_dir = write_corpus(
        tmp_path, [(n, text, "web") for n, text in enumerate([None, *texts])], []
    )
    for data_dir in (medium_tables, synthetic_dir):
        report = queries.license_report(spark, data_dir).toArrow()
        expected = run_sql(sql.BASE_NOTICES, data_dir)
        assert_same_table(report.select(expected.column_names), expected)
        assert sum(report["n_base"].to_pylist()) > 10
        for row in report.to_pylist():
            labels = row["labels"].split(",")
            assert labels == sorted(set(labels)) and set(
                row["base_labels"].split(",")
            ) <= {"", *labels}
            assert 0 <= row["score"] <= 1 and (row["score"] > 0) == bool(row["labels"])


def test_handles_edge_case_rows(spark):
    deeply_nested = (
        "SPDX-License-Identifier: " + "(" * 20_000 + "MIT" + " AND ISC)" * 20_000
    )
    allowed = (
        edge_case_documents()
        + [(1, deeply_nested, "web")]
        + [(None, "GPLv3", None)] * 2
    )
    rejected = [
        (2, prose(2, 50_000) + " All rights reserved", "web"),
        (3, "cc by nc " * 20_000, "web"),
    ]
    docs = documents(spark, allowed + rejected).withColumnRenamed("anchor", "license")
    filtered_df = filter_by_license(docs)
    assert filtered_df.columns == docs.columns and Counter(
        row[:3] for row in rows(filtered_df)
    ) == Counter(allowed)
    assert physical_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in physical_plan(filtered_df)
    assert (
        run_license_scan(spark, [None, ""]) == [(0, [], [], None, "unstated", 0)] * 2
        and run_license_scan(spark, []) == []
    )
