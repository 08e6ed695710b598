"""Pre-tokenisation for byte-level BPE that exactly matches tiktoken's split points.

Regex engines support different Unicode versions, so they can disagree on whether a recently
assigned character is a letter. To avoid this, the pattern's character classes are derived from
tiktoken itself and expanded into explicit code point ranges.
"""

import re
import sys
from collections.abc import Callable
from functools import partial
from itertools import groupby

import tiktoken

# The published pre-tokenisation pattern for the BPE rank files.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The same pattern with a placeholder for each character class: letters, numbers and whitespace.
_PATTERN_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHAR_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}

_MAX_BMP_CODE_POINT = 0xFFFF
_NON_BMP_PATTERN = re.compile(f"[^\0-{chr(_MAX_BMP_CODE_POINT)}]")

Splitter = Callable[[str], list[str]]


def _get_class_code_points() -> dict[str, list[int]]:
    """Return the code points in each character class. Relies on tiktoken skipping unmatched text."""
    characters = (
        "".join(map(chr, range(sys.maxunicode + 1))).encode(errors="ignore").decode()
    )
    ranks = {bytes([byte]): byte for byte in range(256)}
    code_points = {}
    for name, pattern in _CHAR_CLASSES.items():
        matcher = tiktoken.Encoding(
            name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        code_points[name] = list(
            map(ord, bytes(matcher.encode_ordinary(characters)).decode())
        )
    return code_points


def _to_regex_ranges(code_points: list[int]) -> str:
    runs = groupby(enumerate(code_points), lambda pair: pair[1] - pair[0])
    spans = ([point for _, point in run] for _, run in runs)
    return "".join(rf"\U{span[0]:08x}-\U{span[-1]:08x}" for span in spans)


def _compile_pattern(
    max_code_point: int, code_points: dict[str, list[int]]
) -> re.Pattern:
    classes = {
        name: _to_regex_ranges([point for point in points if point <= max_code_point])
        for name, points in code_points.items()
    }
    return re.compile(_PATTERN_TEMPLATE.format(**classes))


def _split(basic: re.Pattern, full: re.Pattern, text: str) -> list[str]:
    return (full if _NON_BMP_PATTERN.search(text) else basic).findall(text)


def build_pre_tokeniser() -> Splitter:
    """Return a function that splits a text into pre-tokens, which concatenate back to the text.

    Basic Multilingual Plane (BMP) characters are matched by bitmap lookup, whereas non-BMP ranges
    are scanned linearly. BMP-only text therefore uses a faster pattern that omits those ranges.
    """
    code_points = _get_class_code_points()
    basic, full = (
        _compile_pattern(limit, code_points)
        for limit in (_MAX_BMP_CODE_POINT, sys.maxunicode)
    )
    return partial(_split, basic, full)
