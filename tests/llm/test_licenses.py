"""Tests for license detection against an unpruned reference. The surrounding texts are synthetic."""

import random
import re
from itertools import accumulate, combinations, pairwise

import pytest

from liftledger.llm.license_templates import TEMPLATES, Template
from liftledger.llm.licenses import scan_licenses
from tests.llm.corpora import (
    assert_extras_pass_through,
    documents,
    edge_case_rows,
    random_words,
)

FULL_TEXTS = {name: text for name, text in reversed(TEMPLATES)}


def dice(left, right):
    left, right = (
        set(pairwise(re.findall(r"[^\W_]+", text.lower()))) for text in (left, right)
    )
    return 2 * len(left & right) / (len(left) + len(right))


def test_detects_embedded_notices_and_full_texts(spark):
    filler = " ".join(random_words(1, 300))
    cases = {
        f"{filler}\nreleased under the MIT LICENCE!\n{filler}": ["MIT"],
        f"{filler}. Licensed under CC BY-NC 4.0. {filler}": ["CC-BY-NC-4.0"],
        "This work is licensed under the GNU General Public License, version 2.": [
            "GPL-2.0"
        ],
        f"Copyright (c) 2020 Made Up Ltd\n{FULL_TEXTS['MIT']}": ["MIT"],
        f"{filler}\n\n{FULL_TEXTS['BSD-2-Clause']}\n\n{filler}": ["BSD-2-Clause"],
        "© 2021 Made Up, all rights reserved\nLicensed under the Apache License, Version 2.0": [
            "All-Rights-Reserved",
            "Apache-2.0",
        ],
        "Our lawyers reserved the right to ask if the MIT License was ever released at all": [],
    }
    rows = [*enumerate(cases), *edge_case_rows()]
    result = scan_licenses(documents(spark, rows))
    actual = result.collect()
    assert len(actual) == len(rows)
    for row in actual:
        expected = cases.get(row.text, [])
        assert row.licenses == [(name, 1.0) for name in expected]
        assert (row.license, row.dice) == (
            (expected[0], 1.0) if expected else (None, None)
        )
    assert_extras_pass_through(result)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Python|Arrow", plan)


def test_detects_license_and_version_in_common_notice_variants(spark):
    copyright_line = "Copyright 2020 " + "Made Up and Sons, " * 30
    cases = {
        "This project is licensed under the MIT License.": ["MIT"],
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "/* SPDX-License-Identifier: GPL-2.0-or-later */": ["GPL-2.0"],
        "This work is licensed under CC BY-NC-SA 3.0.": ["CC-BY-NC-SA-3.0"],
        "Text is available under the Creative Commons Attribution-ShareAlike License": [
            "CC-BY-SA"
        ],
        "Foo is distributed under the terms of the GNU LGPLv2.1 - see COPYING": [
            "LGPL-2.1"
        ],
        "Our code is released under an Apache 2.0 licence and is free": ["Apache-2.0"],
        "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\n0. More": [
            "LGPL-3.0"
        ],
        "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\nStatement of Purpose": [
            "CC0-1.0"
        ],
        f"{copyright_line}all rights reserved": ["All-Rights-Reserved"],
        copyright_line + " ".join(FULL_TEXTS["ISC"].split()): ["ISC"],
        "She was released under supervision, and help is available under the stairs.": [],
    }
    actual = sorted(scan_licenses(documents(spark, enumerate(cases))).collect())
    assert [row.licenses for row in actual] == [
        [(name, 1.0) for name in names] for names in cases.values()
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_size_pruning_preserves_all_matches(spark, threshold):
    rng = random.Random(3)
    templates = [
        Template(f"L{n}", " ".join(random_words(n, 3 + 2 * n, 9))) for n in range(8)
    ]
    texts = [
        " ".join(
            rng.choice(templates).text.split()[rng.randrange(5) :]
            + random_words(n, n % 7, 9)
        )
        for n in range(400)
    ]
    for row in scan_licenses(
        documents(spark, enumerate(texts)), templates, threshold
    ).collect():
        neg_score, name = min((-dice(row.text, text), name) for name, text in templates)
        assert row.licenses == ([(name, -neg_score)] if -neg_score >= threshold else [])


def test_detects_line_wrapped_license_in_long_text(spark):
    filler = "\n".join(" ".join(random_words(n, 12)) for n in range(40))
    cases = {}
    for name in (
        "MIT",
        "ISC",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "Apache-2.0",
        "MPL-2.0",
        "GPL-3.0",
    ):
        words = FULL_TEXTS[name].split()
        for width, separator in ((12, "\n"), (1, "\n"), (4, "\n\n")):
            lines = (
                " ".join(words[i : i + width]) for i in range(0, len(words), width)
            )
            cases[f"{filler}\n{separator.join(lines)}\n{filler}"] = name
    actual = scan_licenses(documents(spark, enumerate(cases))).collect()
    assert [row.licenses for row in sorted(actual)] == [
        [(name, 1.0)] for name in cases.values()
    ]


def test_detects_license_interleaved_with_repeated_notices(spark):
    license_text = FULL_TEXTS["MIT"].replace(
        "\n\n", "\n" + "All rights reserved.\n" * 1000
    )
    text = (
        " ".join(random_words(1, 300)) + license_text + " ".join(random_words(2, 300))
    )
    (row,) = scan_licenses(documents(spark, [(1, text)])).collect()
    assert row.licenses == [
        ("All-Rights-Reserved", 1.0),
        ("MIT", dice(license_text, FULL_TEXTS["MIT"])),
    ]


def reference_best_matches(sentences, templates, threshold):
    words = " ".join(sentences).split()
    boundaries = sorted(
        {0, *accumulate(len(sentence.split()) for sentence in sentences)}
    )
    matches = {}
    for start, end in combinations(boundaries, 2):
        span = words[start:end]
        neg_score, name = min(
            (-dice(" ".join(span), text), name) for name, text in templates
        )
        if -neg_score >= threshold:
            matches[end, frozenset(pairwise(span))] = neg_score, name, start, end
    best_scores = {}
    for neg_score, name, start, end in sorted(matches.values()):
        if not any(
            (other_neg_score, other_start - other_end) < (neg_score, start - end)
            and 2 * (min(end, other_end) - max(start, other_start)) > end - start
            for other_neg_score, _, other_start, other_end in matches.values()
        ):
            best_scores.setdefault(name, -neg_score)
    return list(best_scores.items())


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_compares_all_contiguous_sentence_and_line_spans(spark, threshold):
    rng = random.Random(4)
    templates = [
        Template(f"L{n}", " ".join(random_words(n, 3 + 3 * n, 7))) for n in range(6)
    ]
    separators = [" "] * 6 + ["\n", ". ", "\n\n"]
    texts = []
    for n in range(150):
        first, second = (rng.choice(templates).text.split() for _ in range(2))
        words = (
            random_words(n, n % 20, 7)
            + first[n % 3 :]
            + random_words(-n, n % 15, 2)
            + second
        )
        texts.append("".join(word + rng.choice(separators) for word in words))
    for row in scan_licenses(
        documents(spark, enumerate(texts)), templates, threshold
    ).collect():
        assert row.licenses == reference_best_matches(
            re.split(r"[.\n]", row.text), templates, threshold
        )


def test_handles_empty_input_and_rejects_invalid_templates(spark):
    empty_df = documents(spark, [])
    assert not scan_licenses(empty_df, TEMPLATES[:1]).collect()
    for templates in ([], [Template("X", "word")]):
        with pytest.raises(ValueError, match="template"):
            scan_licenses(empty_df, templates)
