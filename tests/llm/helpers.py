"""Synthetic text generators and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
import re

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def generate_random_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts with different seeds have no word sequence in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshrdlué", k=rng.randint(3, 11)))
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Replace the words at the given positions with placeholders ending in ``mark``."""
    return " ".join(
        f"changed{position}{mark}" if position in positions else word
        for position, word in enumerate(split_words(text))
    )


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    """Split the text into words, lowercasing ASCII letters only."""
    return split_words((text or "").encode().lower().decode())


def shingles(text: str | None, width: int) -> set[tuple]:
    """Return the distinct shingles of ``width`` words. A shorter, non-blank text yields one shingle."""
    words = lowercase_words(text)
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def connected_component_ids(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
