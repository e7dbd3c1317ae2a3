"""Phrase search with one Aho-Corasick automaton over texts reduced to words and single spaces."""

from __future__ import annotations

from functools import lru_cache

import ahocorasick

# Bytes of a-z, 0-9 and of letters beyond ASCII stay, A-Z become a-z, all others part words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def plain_words(text: str | None) -> list[bytes]:
    """The words of a text in order, as UTF-8; a null text has none."""
    return (text or "").encode().translate(WORD_BYTES).split()


def spaced(words: list[bytes]) -> str:
    """The words as one string in which a space precedes and follows each of them."""
    return f" {b' '.join(words).decode()} "


@lru_cache(maxsize=2)
def automaton(phrases: tuple[str, ...]) -> ahocorasick.Automaton:
    """Finds every phrase; a match reports the phrase's position in ``phrases``.  Kept for later tasks of a worker."""
    found = ahocorasick.Automaton()
    for i, phrase in enumerate(phrases):
        found.add_word(phrase, i)
    found.make_automaton()
    return found
