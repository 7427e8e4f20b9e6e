"""Cuts texts where a byte-level tokenizer's split pattern always cuts.

Words repeat, so tokenizing is mostly looking up what a word gave before.
Splitting at single spaces is much faster than running the pattern over the
whole text, and gives the same pieces as long as no space has white space on
both sides.
"""

from __future__ import annotations

import re

import regex

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SPLIT = regex.compile(SPLIT_PATTERN)
_INNER_SPACE = re.compile(r"\s \s")


def pieces(span: str) -> list[str]:
    """The parts of ``span`` that are tokenized separately."""
    return _SPLIT.findall(span)


def spans(text: str) -> tuple[str, list[str], bool]:
    """``(first, rest, spaced)``: the text is ``first`` and then each of ``rest``,
    with a space before every one of them if ``spaced``."""
    if _INNER_SPACE.search(text):
        return "", _SPLIT.findall(text), False
    first, *rest = text.split(" ")
    return first, rest, True
