"""Tests for URL rule matching against a brute-force reference. All URLs are synthetic."""

import random
import re

import pytest

from tests.support import to_sorted_tuples
from turnpoint.llm.urls import RULES_SCHEMA, classify_urls
from turnpoint.operators.frames import derive

PAGE_SCHEMA = "page_id BIGINT, url STRING"


def reference_url_verdict(url, rules):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(h + p), len(h), verdict == "block", h + p, verdict)
        for h, p, verdict in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return host, path, *(max(matching_rules)[3:] if matching_rules else (None, "allow"))


@pytest.mark.parametrize(
    ("prefix_bytes", "shuffled"), [(4, False), (1, False), (1, True)]
)
def test_verdicts_match_reference_despite_prefix_collisions(
    request, frame, prefix_bytes, shuffled
):
    if shuffled:
        request.getfixturevalue("no_broadcasts")
    rng = random.Random(12)

    def random_host():
        return ".".join(rng.choices(["a", "ba", "test", "é"], k=rng.randint(1, 4)))

    def random_path():
        return "/" + "".join(rng.choices(["/", "en", "e", "😀"], k=rng.randint(0, 4)))

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    urls = [
        f"https://{random_host()}{random_path()}{rng.choice(['', '?q=/en', '#/e'])}"
        for _ in range(500)
    ]
    urls += [None, "", "a.test/en", "x://", "x:///en", "HTTP://A.TEST/En", "x://É/"]
    urls += ["x://a.test:80/", "x://a.test./", "x://me@a.test/"]
    urls += [
        "x://a.test?u=y://a/",
        "x://a\n.test/\n",
        f"x://{'a.' * 9000}test{'/e' * 9000}",
    ]
    pages_df = frame(PAGE_SCHEMA, enumerate(urls))
    classified_df = classify_urls(
        pages_df, frame(RULES_SCHEMA, rules), prefix_bytes=prefix_bytes
    )
    assert to_sorted_tuples(classified_df) == [
        (n, url, *reference_url_verdict(url, rules)) for n, url in enumerate(urls)
    ]


def test_handles_malformed_rules_duplicate_rows_and_column_name_collisions(frame):
    rules = [("A.test", None, "allow"), (None, "/", "allow"), ("b.test", "/", None)]
    rules += [("c.test", "en", "allow")] * 2
    rows = [
        (None, "x://a.test"),
        (1, "x://b.test/"),
        (2, "x://c.test/en"),
        (2, "x://c.test/en"),
    ]
    pages_df = derive(
        frame(PAGE_SCHEMA, rows), host="1", Verdict="2", location="3", document="4"
    )
    classified_df = classify_urls(pages_df, frame(RULES_SCHEMA, rules), default="block")
    assert (
        classified_df.columns
        == "page_id url location document host path rule verdict".split()
    )
    assert to_sorted_tuples(
        classified_df, "page_id", "location", "rule", "verdict"
    ) == [
        (None, 3, "a.test", "allow"),
        (1, 3, None, "block"),
        *[(2, 3, "c.test/en", "allow")] * 2,
    ]


def test_handles_empty_rules_or_pages(frame):
    assert (
        classify_urls(
            frame(PAGE_SCHEMA, []), frame(RULES_SCHEMA, [("test", "/", "block")])
        ).count()
        == 0
    )
    classified_df = classify_urls(
        frame(PAGE_SCHEMA, [(1, "x://a.test/")]), frame(RULES_SCHEMA, [])
    )
    assert to_sorted_tuples(classified_df, "rule", "verdict") == [(None, "allow")]
