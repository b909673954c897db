"""Synthetic text data and helpers for the corpus operator tests."""

import random
import re
import string

# Null and empty texts, null and duplicate IDs, duplicate rows, non-ASCII text, and one long text.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \n\t"),
    (None, "a text without any id at all"),
    (None, None),
    (903, "one row that is delivered twice"),
    (903, "one row that is delivered twice"),
    (903, "another and longer text under the very same id"),
    (-904, "Ünïcödé 中文 😀 é x\r\n\0"),
    (2**62, " ".join(f"long{number}" for number in range(30_000))),
]


def random_words(rng: random.Random, count: int, vocab_size: int = 1_000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def split_words(text: str | None) -> list[str]:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def find_true_runs(flags: list[bool]) -> list[tuple[int, int]]:
    """Return the start and exclusive end of each maximal run of True values."""
    return [run.span() for run in re.finditer(b"\x01+", bytes(flags))]
