"""Synthetic text generators and pure-Python reference implementations for the tests."""

from __future__ import annotations

import random
import re
import string

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def random_words(rng: random.Random, n_words: int, vocab_size: int = 5000) -> list[str]:
    """Sample words uniformly from a numbered vocabulary."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def random_prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences of random pseudo-words."""
    syllables = ["ta", "ren", "mo", "lis", "ka", "o", "ven", "dur", "pe", "sol"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    )


def connected_component_roots(
    ids: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component, using union-find."""
    parents = {id_: id_ for id_ in ids}

    def find_root(id_: int) -> int:
        while parents[id_] != id_:
            parents[id_] = id_ = parents[parents[id_]]
        return id_

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parents[high] = low
    return {id_: find_root(id_) for id_ in ids}
