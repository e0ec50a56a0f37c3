"""License detection tests. The notices in this file are synthetic and do not grant any license."""

import random
import re

from pyspark.sql import functions as F

from playmart.llm import corpus, queries
from playmart.llm.license_templates import common_templates
from playmart.llm.licenses import scan_licenses
from tests.helpers import executed_plan
from tests.llm.made_up import documents, collect_sorted_by, prose, random_words

FULL_TEXTS = dict(reversed(common_templates()))


def test_detects_full_texts_headers_and_notices(spark):
    commented = "\n".join(
        f" * {line}" for line in FULL_TEXTS["BSD-3-Clause"].splitlines()
    )
    reworded = FULL_TEXTS["MIT"].replace("AUTHORS OR COPYRIGHT HOLDERS", "MAKERS")
    expected = {
        f"/*\n * Copyright (c) 2020 Ann\n{commented}\n */\n\nint main() {{}}": "BSD-3-Clause",
        f"{prose(1)}\n{FULL_TEXTS['BSD-2-Clause']}\n{prose(2)}": "BSD-2-Clause",
        f"{prose(1)}\n{reworded}\n{prose(2)}": "MIT",
        f"{prose(3)} This project is released under the MIT licence! {prose(4)}": "MIT",
        "# SPDX-License-Identifier: GPL-2.0\nimport os": "GPL-2.0",
        "This work is licensed under the GNU General\nPublic License, version 3.": "GPL-3.0",
        f"{prose(5, 200_000)}\nLicensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under CC BY-NC-SA 3.0": "CC-BY-NC-SA-3.0",
        "This work is licensed under the Made-Up License.": None,
        "She was licensed under the old law, and all her rights were reserved.": None,
    }
    actual = collect_sorted_by(scan_licenses(documents(spark, expected)))
    assert [row["license"] for row in actual] == list(expected.values())
    assert [row["dice"] == 1 for row in actual[:3]] == [True, True, False]


def test_lists_all_licenses_in_document(spark):
    text = "Copyright 2020 Ann. All rights reserved.\nReleased under the MIT License."
    (row,) = collect_sorted_by(scan_licenses(documents(spark, [text])))
    assert row["licenses"] == ["LicenseRef-All-Rights-Reserved", "MIT"]
    assert (row["license"], row["passage"]) == (
        "MIT",
        "Released under the MIT License.",
    )


def test_detects_full_texts_in_long_prose_without_blank_lines(spark):
    filler = [prose(n) for n in range(40)]
    texts, expected = [], []
    for name in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause"):
        for separator in ("\n", " "):
            license_text = separator.join(filter(None, FULL_TEXTS[name].splitlines()))
            texts.append(separator.join([*filler, license_text, *filler]))
            expected.append(([name], 1, license_text))
    actual = collect_sorted_by(scan_licenses(documents(spark, texts)))
    assert [
        (row["licenses"], row["dice"], row["passage"]) for row in actual
    ] == expected


def test_matches_span_any_number_of_lines_without_false_positives_from_fragments(spark):
    gpl_header = next(
        template
        for name, template in common_templates()
        if name == "GPL-2.0" and "Foundation" in template
    )
    first_paragraph, rest = FULL_TEXTS["MIT"].split("\n\n", 1)
    adjacent_licenses = ["BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT"]
    expected = {
        "\n".join(gpl_header.split()): ["GPL-2.0"],
        first_paragraph + "\nnext page" * 2000 + f"\n{rest}": ["MIT"],
        " ".join(
            " ".join(FULL_TEXTS[name] for name in adjacent_licenses).split()
        ): adjacent_licenses,
        "Released under the MIT License.\n" * 5000: ["MIT"],
    }
    texts = [f"{prose(1, 500)}\n{text}\n{prose(2, 500)}" for text in expected]
    actual = collect_sorted_by(scan_licenses(documents(spark, texts)))
    assert [row["licenses"] for row in actual] == list(expected.values())


def test_detects_notice_within_copyright_sentence(spark):
    reserved = "LicenseRef-All-Rights-Reserved"
    expected = {
        "Copyright (c) 2024 Acme, all rights reserved.": [reserved],
        "Copyright 2024 Acme, licensed under the MIT License.": ["MIT"],
        "Copyright 2019, 2021-2024, Ann, Bo and Acme, Inc., all rights reserved": [
            reserved
        ],
        "# Copyright © 2024 Acme All Rights Reserved": [reserved],
        "Copyright 2024 Acme - all rights reserved; released under MIT": [
            reserved,
            "MIT",
        ],
        f"Copyright (C) 2024 Acme {' '.join(FULL_TEXTS['ISC'].split())}": ["ISC"],
        "Copyright 2024 All Saints Choir, with thanks to Ann": [],
    }
    actual = collect_sorted_by(scan_licenses(documents(spark, expected)))
    assert [row["licenses"] for row in actual] == list(expected.values())
    assert [row["dice"] for row in actual] == [1] * 6 + [None]


def test_pruned_search_matches_brute_force(spark):
    rng = random.Random(0)
    tokenized_templates = [random_words(n // 2, 6 + 2 * n) for n in range(12)] * 2
    texts = []
    for _ in range(400):
        words = [
            word if rng.random() < 0.9 else "other"
            for word in rng.choice(tokenized_templates)
        ]
        texts.append(words[rng.randrange(4) :] + random_words(99, rng.randrange(8)))

    def find_best_match(text):
        bigrams = set(zip(text, text[1:]))
        candidates = [
            (set(zip(words, words[1:])), f"L{n}")
            for n, words in enumerate(tokenized_templates)
        ]
        dice, _, name = max(
            (2 * len(bigrams & s) / (len(bigrams) + len(s)), len(s), n)
            for s, n in candidates
        )
        return (name, dice) if dice >= 0.6 else (None, None)

    templates = [
        (f"L{n}", " ".join(words)) for n, words in enumerate(tokenized_templates)
    ]
    actual = collect_sorted_by(
        scan_licenses(documents(spark, map(" ".join, texts)), templates, min_dice=0.6)
    )
    assert [(row["license"], row["dice"]) for row in actual] == list(
        map(find_best_match, texts)
    )


def test_empty_template_list_returns_no_matches(spark):
    (row,) = collect_sorted_by(
        scan_licenses(documents(spark, ["All rights reserved."]), [])
    )
    assert (row["license"], row["licenses"]) == (None, [])


def test_scans_sample_in_single_pass_without_python_udfs(spark, sample_dir):
    licenses_df = queries.document_licenses(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange|Join", executed_plan(licenses_df)
    )
    docs_df = corpus.read_table(spark, sample_dir, "documents")
    expected_df = docs_df.where(
        F.col("text").rlike("[Ll]icense|rights reserved")
    ).select("doc_id")
    assert collect_sorted_by(
        licenses_df.where("license IS NOT NULL").select("doc_id")
    ) == collect_sorted_by(expected_df)
