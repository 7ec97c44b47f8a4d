"""Tests for license detection. All documents and copyright holders are synthetic."""

import random
from itertools import accumulate

from tests.llm.support import (
    BLANK_TEXTS,
    apply_random_edits,
    random_words,
    random_text,
    runs,
    split_words,
)
from tests.support import to_sorted_tuples
from turnpoint.llm.license_texts import ALL_RIGHTS_RESERVED, standard_templates
from turnpoint.llm.licenses import TemplateIndex, scan_licenses


def test_detects_every_template_in_embedded_comment_block(documents):
    rng = random.Random(18)
    templates = standard_templates()
    comments = [" * " + text.upper().replace("\n", "\n * ") for _, text in templates]
    texts = [
        f"{random_text(rng, 80)}\n/* (c) Nobody\n{comment}\n */\n{random_text(rng, 80)}"
        for comment in comments
    ]
    actual = to_sorted_tuples(
        scan_licenses(documents(texts)), "doc_id", "license", "dice", "size(matches)"
    )
    assert actual == [(n, name, 1.0, 1) for n, (name, _) in enumerate(templates)]


def test_detects_every_template_mid_sentence(documents):
    rng = random.Random(25)
    templates = standard_templates()
    prefix, suffix = (" ".join(random_words(rng, 70)) for _ in range(2))
    texts = [f"{prefix} {text.rstrip('.')} {suffix}" for _, text in templates]
    actual = to_sorted_tuples(
        scan_licenses(documents(texts)), "doc_id", "license", "dice", "size(matches)"
    )
    assert actual == [(n, name, 1.0, 1) for n, (name, _) in enumerate(templates)]


def test_detects_inline_notices_but_rejects_prefix_only_matches(documents):
    expected = {
        "It is released under the MIT License.": ["MIT"],
        "Copyright 2024 Acme Inc all rights reserved": [ALL_RIGHTS_RESERVED],
        "It ends in all rights reserved": [ALL_RIGHTS_RESERVED],
        "code released under the MIT License and art all rights reserved": [
            "MIT",
            ALL_RIGHTS_RESERVED,
        ],
        "This work is licensed under the Acme terms": [],
        "This software is distributed under the supervision of nobody": [],
    }
    actual = to_sorted_tuples(
        scan_licenses(documents(list(expected))), "doc_id", "matches.license"
    )
    assert actual == list(enumerate(expected.values()))


def test_scan_matches_brute_force(documents):
    rng = random.Random(19)
    templates = [
        (f"L{n}", " ".join(random_words(rng, n))) for n in (4, 9, 20, 24, 60, 150)
    ]
    texts = []
    for _ in range(150):
        template_text = rng.choice(templates)[1]
        words = split_words(
            apply_random_edits(
                rng, template_text, rng.randint(0, 1 + template_text.count(" ") // 6)
            )
        )
        prefix, suffix = (random_words(rng, rng.randint(0, 9)) for _ in range(2))
        texts.append(
            "".join(word + rng.choice("    \n") for word in prefix + words + suffix)
        )

    def find_best_match(text):
        bigrams = runs(split_words(text), 2)
        matches = [(-1, None, None)]
        line_boundaries = {
            0,
            *accumulate(len(split_words(line)) for line in text.split("\n")),
        }
        for start in range(len(bigrams)):
            span_set = set()
            for end, bigram in enumerate(bigrams[start:], start + 1):
                span_set.add(bigram)
                for name, template, template_set in template_entries:
                    start_aligned = (
                        start in line_boundaries or bigrams[start] == template[0]
                    )
                    end_aligned = end + 1 in line_boundaries or bigram == template[-1]
                    if end - start < len(template) and not (
                        start_aligned and end_aligned
                    ):
                        continue
                    total_size = len(span_set) + len(template_set)
                    if (dice := 2 * len(span_set & template_set) / total_size) >= 0.85:
                        matches.append(((dice - 0.85) * total_size, name, dice))
        return max(matches)[1:]

    template_bigrams = [(name, runs(split_words(text), 2)) for name, text in templates]
    template_entries = [
        (name, template, set(template)) for name, template in template_bigrams
    ]
    expected = [(n, *find_best_match(text)) for n, text in enumerate(texts)]
    licenses_df = scan_licenses(documents(texts), templates)
    assert to_sorted_tuples(licenses_df, "doc_id", "license", "dice") == expected
    assert 30 < sum(name is None for _, name, _ in expected) < 120


def test_size_bounds_are_tight():
    templates = [(str(size), " ".join(map(str, range(size + 1)))) for size in range(30)]
    index = TemplateIndex.build(templates, 0.8)
    assert [int(index.licenses[n]) for n in index.within_size_bounds(12)] == list(
        range(8, 19)
    )


def test_handles_multiple_notices_and_edge_case_rows(documents):
    rng = random.Random(20)
    notices = "(c) Nobody, all rights reserved.\n\nReleased under the MIT License."
    texts = [notices, f"{random_text(rng, 60_000)} Licensed under CC BY-NC 4.0."]
    texts += [*BLANK_TEXTS, "MIT", "* *"]
    licenses_df = scan_licenses(
        documents([*texts, (None, "Released under the Moon."), (0, notices)])
    )
    assert to_sorted_tuples(licenses_df, "doc_id", "matches.license") == [
        (None, []),
        *[(0, ["MIT", ALL_RIGHTS_RESERVED])] * 2,
        (1, ["CC-BY-NC-4.0"]),
        *((n, []) for n in range(2, 7)),
    ]
    assert to_sorted_tuples(licenses_df.filter("doc_id = 0"), "matches.first_line")[
        0
    ] == ([3, 1],)


def test_handles_empty_input_null_text_and_no_templates(documents):
    assert scan_licenses(documents([])).count() == 0
    assert to_sorted_tuples(scan_licenses(documents([None])), "license") == [(None,)]
    assert to_sorted_tuples(
        scan_licenses(documents(["All rights reserved."]), []), "license"
    ) == [(None,)]
