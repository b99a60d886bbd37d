"""Plain versions of the operators' rules, for small made-up rows."""

import re

ALNUM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED_WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}


def alnum_words(text):
    return ALNUM_WORD.findall((text or "").translate(UPPER_TO_LOWER))


def spaced_words(text, fold=False):
    text = text or ""
    return SPACED_WORD.findall(text.translate(UPPER_TO_LOWER) if fold else text)
