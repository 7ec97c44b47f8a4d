"""Find licence texts and notices in documents by the Dice coefficient of their word bigrams.

A notice is a tiny share of a long document, so templates are compared with passages: runs of words,
which may begin and end anywhere. Each task scans its own documents, unshuffled.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from turnpoint.llm.license_texts import RESERVED, standard_templates
from turnpoint.llm.rows import readable_texts_of
from turnpoint.llm.words import Words, find, offsets, sliding, text_chunks
from turnpoint.operators.frames import project

MAX_TEMPLATE_BYTES = 16 << 20

_MATCHES = "ARRAY<STRUCT<license: STRING, dice: DOUBLE, first_line: BIGINT, last_line: BIGINT>>"
_LINES = {"first_line": pa.int64(), "last_line": pa.int64()}
_MATCH = pa.struct({"license": pa.string(), "dice": pa.float64(), **_LINES})
_CLAUSE_END = r"[.,;:!?][^\pL\pN]*$"
_ROUNDING = 1e-9


class _Match(NamedTuple):
    """Words like a template. ``margin`` grows with both the likeness and the length."""

    margin: float
    license: str
    dice: float
    first: int
    last: int


class _Text(NamedTuple):
    """A text's bigrams, the places of those in any template, and which words open a clause."""

    bigrams: list[int]
    known: list[int]
    opens: list[bool]


@dataclass(frozen=True)
class TemplateIndex:
    """Each template's bigrams as worded and as a set, smallest first, and all of them in order."""

    licenses: list[str]
    wordings: list[list[int]]
    sets: list[frozenset[int]]
    known: np.ndarray
    longest_wording: int
    threshold: float

    @classmethod
    def build(
        cls, templates: Sequence[tuple[str, str]], threshold: float
    ) -> TemplateIndex:
        """Index pairs of a licence and a wording. A wording of under two words matches nothing."""
        texts = pa.array([text for _, text in templates], pa.string())
        if texts.nbytes > MAX_TEMPLATE_BYTES:
            raise ValueError(f"the templates have more than {MAX_TEMPLATE_BYTES} bytes")
        words = Words.split(texts).normalised()
        hashes = words.hashes()
        wordings = [sliding(hashes[a:b], 2).tolist() for a, b in pairwise(words.bounds)]
        sets = [frozenset(wording) for wording in wordings]
        order = sorted(range(len(sets)), key=lambda n: len(sets[n]))
        known = np.array(sorted(frozenset().union(*sets)), np.uint64)
        licenses = [templates[n][0] for n in order]
        longest = words.counts.max(initial=0)
        wordings, sets = [wordings[n] for n in order], [sets[n] for n in order]
        return cls(licenses, wordings, sets, known, longest, threshold)

    def within_size_bounds(self, size: int) -> range:
        """The templates that a set of this size could match, were one a subset of the other."""
        ratio = self.threshold / (2 - self.threshold)
        low = bisect_left(self.sets, size * ratio - _ROUNDING, key=len)
        return range(low, bisect_right(self.sets, size / ratio + _ROUNDING, key=len))

    def least_shared(self, number: int) -> float:
        """How many of a template's bigrams a passage needs, were it to have no others."""
        return max(
            1,
            len(self.sets[number]) * self.threshold / (2 - self.threshold) - _ROUNDING,
        )

    def candidates(self, bigrams: set[int]) -> list[int]:
        """The templates that some of these bigrams could match."""
        small_enough = range(self.within_size_bounds(len(bigrams)).stop)
        return [
            n
            for n in small_enough
            if len(bigrams & self.sets[n]) >= self.least_shared(n)
        ]

    def matches(self, number: int, text: _Text) -> Iterator[_Match]:
        """The passages that match a template better than any shorter one from the same word."""
        template = self.sets[number]
        wording = self.wordings[number]
        longest = int(self.longest_wording * (2 - self.threshold) / self.threshold) + 1
        most_foreign = 2 * len(template) * (1 / self.threshold - 1) + _ROUNDING
        hits = [place for place in text.known if text.bigrams[place] in template]
        for first in _starts(
            text, hits, self.least_shared(number), most_foreign, longest
        ):
            begins_well = text.opens[first] or text.bigrams[first] == wording[0]
            passage, shared, best = set(), 0, -1.0
            for last, bigram in enumerate(
                text.bigrams[first : first + longest], first + 1
            ):
                shared += bigram in template and bigram not in passage
                passage.add(bigram)
                if len(passage) - shared > most_foreign:
                    break
                both = len(passage) + len(template)
                dice = 2 * shared / both
                margin = (dice - self.threshold) * both
                if margin < 0 or margin <= best:
                    continue
                ends_well = text.opens[last + 1] or bigram == wording[-1]
                if last - first >= len(wording) or (begins_well and ends_well):
                    best = margin
                    yield _Match(margin, self.licenses[number], dice, first, last)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = 0.85,
) -> DataFrame:
    """Per row: ``doc_id``, its ``license`` and that match's ``dice``, and all its ``matches``.

    Texts are compared in lower case and without punctuation or comment signs. A passage matches a
    template from a Dice coefficient of ``threshold``. Where matches overlap, the longer and closer
    one stays. ``matches`` lists them in that order, ties by name, with their lines counted from 1;
    "all rights reserved" comes last, because licensed works say so too.

    A passage with fewer words than the template must begin and end as the template does, or at
    punctuation or a line break. Else "This work is licensed under the Acme terms" would pass for
    the Unlicense, by leaving out the very word that differs.

    A text without a match, so also a null or empty one, has a null licence and an empty list.
    Repeated rows and null ids get their rows like any other.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    index = TemplateIndex.build(
        standard_templates() if templates is None else templates, threshold
    )

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            matches = pa.array(_scan(chunk["text"], index), pa.list_(_MATCH))
            yield pa.record_batch({"doc_id": chunk["doc_id"], "matches": matches})

    found = readable_texts_of(docs).mapInArrow(
        scan, f"doc_id BIGINT, matches {_MATCHES}"
    )
    best = {name: f"get(matches, 0).{name}" for name in ("license", "dice")}
    return project(found, "doc_id", **best, matches="matches")


def _scan(texts: pa.Array, index: TemplateIndex) -> list[list[tuple]]:
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    first_lines = offsets(lines.value_lengths().to_numpy())
    written = Words.split(lines.flatten())
    words = written.normalised()
    closing = pc.match_substring_regex(written.vocabulary, _CLAUSE_END).to_numpy(False)
    opens = np.append(True, closing[words.ids])
    opens[words.bounds] = True
    line_of = words.owners()
    bigrams = sliding(words.hashes(), 2)
    is_known = find(index.known, bigrams) < len(index.known)

    found: list[list[tuple]] = [[] for _ in range(len(texts))]
    for row, (start, end) in enumerate(pairwise(words.bounds[first_lines].tolist())):
        own = slice(start, max(start, end - 1))
        known = np.flatnonzero(is_known[own])
        if candidates := index.candidates(set(bigrams[own][known].tolist())):
            text = _Text(
                bigrams[own].tolist(), known.tolist(), opens[start : end + 1].tolist()
            )
            kept = _without_overlaps(
                [m for n in candidates for m in index.matches(n, text)]
            )
            numbers = (line_of[start:end] - first_lines[row] + 1).tolist()
            found[row] = [
                (m.license, m.dice, numbers[m.first], numbers[m.last]) for m in kept
            ]
    return found


def _starts(
    text: _Text, hits: list[int], least_shared: float, most_foreign: float, longest: int
) -> Iterator[int]:
    """The words with enough ``hits`` of a template ahead, and few other bigrams before these."""
    for passed, (previous, hit) in enumerate(pairwise([-1, *hits])):
        foreign = set()
        for first in range(hit, previous, -1):
            if first < hit:
                foreign.add(text.bigrams[first])
            ahead = bisect_left(hits, first + longest) - passed
            if ahead < least_shared or len(foreign) > most_foreign:
                break
            yield first


def _without_overlaps(matches: list[_Match]) -> list[_Match]:
    chosen, used = [], set()
    for match in sorted(
        matches, key=lambda m: (m.license == RESERVED, -m.margin, *m[1:])
    ):
        words = range(match.first, match.last + 1)
        if used.isdisjoint(words):
            used.update(words)
            chosen.append(match)
    return chosen
