"""Candidate PII spans and their span-level features."""

import re
from collections.abc import Iterator
from itertools import accumulate

from panewise.llm.pii_patterns import iban_remainder, extract_digits, is_card_number
from panewise.llm.semi_crf import Candidates, Features

# An entity lies within one line, has at most MAX_TOKENS tokens, and contains or directly follows a
# hint: a digit, an "at" or "dot", an honorific or a credential keyword. Other text is not decoded.
MAX_TOKENS = 15
PII_HINT_PATTERN = (
    r"[0-9@]|[\[({](?:at|AT)[\])}]|\b(?:Mrs?|Ms|Dr|Prof|Herr|Frau|Mme|Sra?)\.? "
    r"|(?i:\bdot\b|\bat [^\s.]+\.[a-z])"
    r"""|(?i:password|token|secret|api_key|bearer)[ \t"':=]+[^\s"':=]"""
)

# Use a lookahead because hints may overlap, as in "secret token: value".
_PII_HINT_REGEX = re.compile(f"(?=({PII_HINT_PATTERN}))", re.ASCII)
_TOKEN = re.compile(r"[^\W_]+|\S")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")
_CUE_WINDOW = 4


def find_candidate_regions(line: str) -> Iterator["Stretch"]:
    """Yield the regions of a line that may contain an entity, with context for their features."""
    tokens = [match.span() for match in _TOKEN.finditer(line)]
    hints, index = [], 0
    for hint_end in sorted(match.end(1) for match in _PII_HINT_REGEX.finditer(line)):
        while index < len(tokens) and tokens[index][1] < hint_end:
            index += 1
        if index < len(tokens) and hints[-1:] != [index]:
            hints.append(index)

    margin, first = MAX_TOKENS + _CUE_WINDOW, 0
    for last, hint in enumerate(hints, 1):
        if last == len(hints) or hints[last] - hint > 2 * margin:
            start = max(0, hints[first] - margin)
            region_hints = {index - start for index in hints[first:last]}
            yield Stretch(line, tokens[start : hint + MAX_TOKENS + 1], region_hints)
            first = last


class Stretch:
    """A region of a line: its tokens as character ranges, and the indices of its hint tokens."""

    def __init__(self, line: str, tokens: list[tuple[int, int]], hints: set[int]):
        self._line = line
        self.tokens = tokens
        self._signs = hints
        texts = [line[start:end] for start, end in tokens]
        self._shapes = list(map(_token_shape, texts))
        self._words = [text.lower() if text.isalpha() else "" for text in texts]
        self._digits = list(
            accumulate((len(extract_digits(text)) for text in texts), initial=0)
        )
        self._plain = list(accumulate(map(bool, self._words), initial=0))

        gaps = [
            " " * (start == 0 or line[start - 1].isspace()) for start, _ in tokens
        ] + [" "]
        self._spaced = [gap + shape for gap, shape in zip(gaps, self._shapes)] + [" "]
        self._before = [" "] + [
            " " if gap else shape for shape, gap in zip(self._shapes, gaps[1:])
        ]
        self._after = [
            gap or "".join(self._spaced[i : i + 2]).partition(" ")[0]
            for i, gap in enumerate(gaps)
        ]
        self._cues = [
            next(filter(None, reversed(self._words[max(0, i - _CUE_WINDOW) : i])), "")
            for i in range(len(tokens))
        ]

    def candidates(self) -> Iterator[Candidates]:
        last_hint = -1
        for end in range(1, len(self.tokens) + 1):
            last_hint = end - 1 if end - 1 in self._signs else last_hint
            # An entity ends with a letter or digit, and starts with a letter, digit, "+" or "(".
            can_end = self._shapes[end - 1][0].isalnum()
            starts = range(max(0, end - MAX_TOKENS), last_hint + 1) if can_end else ()
            entities = {
                end - start: self._features(start, end)
                for start in starts
                if self._shapes[start][0].isalnum() or self._shapes[start] in "+("
            }
            yield Candidates(entities.get(1) or self._features(end - 1, end), entities)

    def _features(self, start: int, end: int) -> Features:
        first_shape = self._shapes[start]
        last_shape = self._shapes[end - 1]
        shape = first_shape + "".join(self._spaced[start + 1 : end])
        n_digits = self._digits[end] - self._digits[start]
        n_words = self._plain[end] - self._plain[start]
        return (
            shape,
            (first_shape, last_shape),
            end - start,
            n_words,
            shape.count(" "),
            (min(n_digits, 24), n_words > 0),
            self._checksum(start, end) if 12 < n_digits <= 32 and n_words < 2 else None,
            self._before[start],
            self._after[end],
            self._words[end - 1],
            self._cues[start],
            (self._cues[start], shape),
            (self._cues[start], self._shapes[start - 1] if start else ""),
        )

    def _checksum(self, start: int, end: int) -> str:
        text = self._line[self.tokens[start][0] : self.tokens[end - 1][1]].replace(
            " ", ""
        )
        if _IBAN.fullmatch(text) and iban_remainder(text) == 1:
            return "account"
        return "card" if is_card_number(extract_digits(text)) else "none"


def _token_shape(token: str) -> str:
    """Return a token's shape: a length bucket for numbers and alphanumerics, or a word's case.

    Punctuation is returned as is. "At" and "dot" can replace "@" and ".", so have their own shapes.
    """
    size = len(token)
    if token.lower() in ("at", "dot"):
        return token.lower()
    if token.isdigit():
        return "9" * (2 if size <= 2 else size if size <= 4 else 5 if size <= 12 else 6)
    if token.isalpha():
        return "a" if token.islower() else "A" if token.isupper() else "Aa"
    if token.isalnum():
        return "x" if size <= 5 else "xx" if size < 16 else "xxx"
    return token
