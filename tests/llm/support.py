"""Synthetic text generators and reference implementations for the corpus operator tests."""

from __future__ import annotations

import random
import re

# Column names the operators use internally.
CONFLICTING_COLUMNS = (
    "size part digest document key shard slot block position score kept words pattern draw salt "
    "label hash tie node root item width n_words text_hash row_key charged_to component_id"
).split()
BLANK_TEXTS = [None, "", " \t\r\n\x0b\x0c "]

_SYLLABLES = "ba de fi go lu ma ne pi ro su ta vö wé xi yo zu".split()


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace only."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random words of one to three syllables."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate ``n_words`` words of random text, split into sentences and lines."""
    words, sentences = random_words(rng, n_words), []
    while words:
        length = rng.randint(4, 14)
        sentences.append(
            " ".join(words[:length]).capitalize() + rng.choice([". ", ". ", ".\n"])
        )
        words = words[length:]
    return "".join(sentences).strip()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply up to ``n_edits`` random word substitutions, deletions or insertions."""
    words = split_words(text)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return " ".join(words)


def runs(words: list[str], width: int) -> list[tuple[str, ...]]:
    """Return all word n-grams of length ``width``, in order."""
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def reference_component_roots(n_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    """Return the smallest node ID in each node's connected component. IDs start at 0."""
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low < high:
            labels = [low if label == high else label for label in labels]
    return labels
