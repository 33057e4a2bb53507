import re
import textwrap
from collections import Counter, defaultdict

import pytest

from halfhourly.llm import queries
from halfhourly.llm.licence_templates import TEMPLATES
from halfhourly.llm.licences import scan_licences
from tests.llm.corpus import (
    make_documents,
    sorted_rows,
    generate_text,
    replaced,
    sample_rows,
)


def tokenize_words(text):
    normalised = re.sub(r"(?<=\d)\.0(?!\.?\d)", " ", text.lower())
    return re.findall(r"(?:[^\W_]|(?<=\d)\.(?=\d))+", normalised)


def bigrams(words):
    return Counter(zip(words, words[1:], strict=False))


def candidate_passages(text, tokenized_templates):
    """Return groups of tokenized passages; each group contributes at most one match."""
    segments = {text, *re.split(r"\n[^\w\n]*\n", text), *text.split("\n")}
    words = tokenize_words(text)
    windows_by_start = defaultdict(list)
    for template in tokenized_templates:
        prefix = template[: min(max(len(template) // 4, 3), 12)]
        for start in (i for i, word in enumerate(words) if word == prefix[0]):
            if words[start : start + len(prefix)] == prefix:
                windows_by_start[start].append(words[start : start + len(template)])
    return [
        *([tokenize_words(segment)] for segment in segments),
        *windows_by_start.values(),
    ]


def brute_force(rows, threshold=0.8):
    """Compare every passage with every template, without pruning."""
    tokenized_templates = [tokenize_words(template) for _, template in TEMPLATES]
    templates = [
        (
            licence,
            bigrams(words),
            len(words) - 1,
            set(tokenize_words(licence)) & set(words),
        )
        for (licence, _), words in zip(TEMPLATES, tokenized_templates, strict=True)
    ]

    def find_matches(words):
        passage_bigrams = bigrams(words)
        passage_words = set(words)
        for licence, template_bigrams, size, required_words in templates:
            if required_words <= passage_words and (
                overlap := (passage_bigrams & template_bigrams).total()
            ):
                if (
                    dice := 2 * overlap / (passage_bigrams.total() + size)
                ) >= threshold:
                    yield -dice, -overlap, licence

    for doc_id, text in rows:
        grouped_matches = (
            [m for passage in group for m in find_matches(passage)]
            for group in candidate_passages(text, tokenized_templates)
        )
        best_matches = [min(matches) for matches in grouped_matches if matches]
        negated_dice, _, licence = min(
            best_matches, key=lambda m: (m[1], m), default=(None,) * 3
        )
        yield doc_id, licence, negated_dice and -negated_dice, sorted(
            {match[2] for match in best_matches}
        )


def longest_template(licence):
    return max((template for key, template in TEMPLATES if key == licence), key=len)


def test_sample_corpus_matches_brute_force(spark, small_tables):
    expected = list(
        brute_force(sample_rows(small_tables, "documents", "doc_id", "text"))
    )
    assert any(licence for _, licence, _, _ in expected)
    assert sorted_rows(queries.licence_scan(spark, small_tables)) == sorted_rows(
        expected
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_size_pruning_keeps_all_matches(spark, threshold):
    words = longest_template("MIT").split()
    texts = [" ".join(words[:n]) for n in range(20, len(words), 7)]
    texts += [
        f"{' '.join(words[n % 40 // 20 :])} {generate_text(n, n)}"
        for n in range(0, 400, 20)
    ]
    rows = list(enumerate(texts))
    actual_df = scan_licences(make_documents(spark, rows), threshold=threshold)
    assert sorted_rows(actual_df) == sorted_rows(brute_force(rows, threshold))


def test_detects_notices_and_licences_in_realistic_files(spark):
    # The copyright holders and code snippets are synthetic test data.
    bsd = longest_template("BSD-3-Clause").replace(
        "Redistributions", "* Redistributions"
    )
    bsd = re.sub(r"(?i)copyright\sholders?", "Example College", bsd)
    comment = textwrap.indent(longest_template("MIT").strip(), "// ")
    cases = {
        f"Copyright (c) Example College.\nAll rights reserved.\n\n{bsd}": "BSD-3-Clause",
        f"{comment}\n" + "int total = add(total, next);\n" * 200: "MIT",
        "Copyright 2024 Some Example and Friends Ltd. Released under the MIT License.": "MIT",
        "/* SPDX-License-Identifier: MIT */\nint x;": "MIT",
        "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "SPDX-License-Identifier: LGPL-2.1": "LGPL-2.1",
        "This work is licensed under CC BY-NC-SA 4.0, so share it.": "CC-BY-NC-SA-4.0",
        "Licensed under a Creative Commons Attribution 3.0 International License.": None,
        "This work is licensed under the Apache License, Version 1.1": None,
        "This work is licensed under the\nExample License.": None,
    }
    for licence in (
        "GPL-1.0",
        "GPL-2.0",
        "LGPL-2.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "CC0-1.0",
    ):
        edited = textwrap.fill(
            replaced(longest_template(licence), *range(30, 900, 40)), 60
        )
        cases[f"{generate_text(1, 4000)}\n{edited}\n{generate_text(2, 50)}"] = licence
    actual = (
        scan_licences(make_documents(spark, enumerate(cases)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.licence for row in actual] == list(cases.values())


def test_scans_files_paragraphs_lines_and_edge_case_rows(spark):
    comment = "\n".join(
        f"# {line}" for line in longest_template("BSD-3-Clause").splitlines()
    )
    notices = "RELEASED under the *MIT* License\nLicensed under CC BY-NC 4.0."
    rows = [
        (1, None),
        (2, ""),
        (3, replaced(longest_template("ISC"), 4, 40)),
        (4, "all rights"),
    ]
    rows += [
        (5, f"{comment}\n\n{generate_text(1, 400)}"),
        (None, f"{generate_text(2, 100_000)}\n{notices}"),
    ]
    rows += [(7, "All rights reserved here")] * 2 + [
        (8, "Released under the MIT Licence")
    ]
    rows += [(9, "That work is licensed under the MIT License")]
    actual = scan_licences(
        make_documents(spark, rows, ("licence", "size", "words"))
    ).collect()
    assert {row.doc_id: (row.licence, row.licences) for row in actual} == {
        1: (None, []),
        2: (None, []),
        3: ("ISC", ["ISC"]),
        4: (None, []),
        5: ("BSD-3-Clause", ["BSD-3-Clause"]),
        None: ("CC-BY-NC-4.0", ["CC-BY-NC-4.0", "MIT"]),
        7: ("LicenseRef-All-Rights-Reserved", ["LicenseRef-All-Rights-Reserved"]),
        8: (None, []),
        9: ("MIT", ["MIT"]),
    }
    assert {row.doc_id: row.dice for row in actual if row.doc_id in (7, 9)} == {
        7: 1,
        9: 6 / 7,
    }


def test_handles_no_documents_or_no_templates(spark):
    assert scan_licences(make_documents(spark, [])).count() == 0
    assert (
        scan_licences(make_documents(spark, [(1, "a b c")]), []).first().licence is None
    )
