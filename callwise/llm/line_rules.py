"""Line-first cleaning: judge every line, drop the bad ones, then the document.

A line fails when it is made of markup symbols, is a menu or a row of links, is
shouted, carries a known boilerplate phrase, or repeats an earlier line.  What
is left is the cleaned text; a document that loses too large a share of its
words this way is rejected as a whole.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame

from callwise.llm.texts import map_texts

SYMBOLS = b"#*$%&|<>"
_NO_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
_UPPER = bytes(range(65, 91))
_SEPARATOR = re.compile(rb"(?:^|[ \t])(?:\||>|\xc2\xbb|\xc2\xb7|\xe2\x80\xa2|/|-)(?=[ \t\r]|$)")
_BOILERPLATE = re.compile(
    rb"(?:enable|requires?) javascript|accept (?:all )?cookies|cookie (?:policy|settings)|all rights reserved|"
    rb"terms of (?:use|service)|privacy policy|sign (?:in|up) (?:to|for)|skip to (?:main )?content|lorem ipsum|"
    rb"click here|read more *(?:\.\.\.|\xe2\x80\xa6)?$|share (?:this|on)|subscribe to our", re.I)
FIELDS = {"n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint",
          "n_repeat_words": "bigint", "lost_words": "bigint", "clean_text": "string"}


def repeated_window_words(words: list[bytes]) -> int:
    """Words inside 3-word windows that occur at least twice in the list."""
    n = len(words) - 2
    if n < 2:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.array([seen.setdefault(w, len(seen)) for w in words], dtype=np.int64)
    if len(seen) > 2_000_000:
        pairs = np.unique(ids[:-1] * len(seen) + ids[1:], return_inverse=True)[1]
        windows = pairs[:-1] * len(seen) + ids[2:]
    else:
        windows = (ids[:-2] * len(seen) + ids[1:-1]) * len(seen) + ids[2:]
    order = np.argsort(windows)
    ranked = windows[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return 0
    hit = np.zeros(n + 2, dtype=bool)
    starts = np.concatenate([order[1:][same], order[:-1][same]])
    for shift in range(3):
        hit[starts + shift] = True
    return int(np.count_nonzero(hit))


def line_fails(line: bytes, words: int) -> bool:
    """Whether a line with ``words`` words breaks a punctuation, navigation or
    boilerplate rule."""
    if len(line) - len(line.translate(None, SYMBOLS)) > 0.5 * words:
        return True
    if len(_SEPARATOR.findall(line)) >= max(3, 0.25 * words):
        return True
    letters = line.translate(None, _NO_LETTERS)
    if len(letters) >= 20 and len(letters) - len(letters.translate(None, _UPPER)) > 0.7 * len(letters):
        return True
    return words <= 40 and _BOILERPLATE.search(line) is not None


def clean_lines(text: bytes) -> tuple[list[bytes], int, int]:
    """Lines kept, non-blank lines equal to an earlier one, and words removed.

    Of equal lines the first is judged by the rules and the others are dropped.
    """
    seen: set[bytes] = set()
    kept, duplicates, lost = [], 0, 0
    for line in text.split(b"\n"):
        words = len(line.split())
        if not words:
            kept.append(line)
        elif line in seen:
            duplicates += 1
            lost += words
        else:
            seen.add(line)
            if line_fails(line, words):
                lost += words
            else:
                kept.append(line)
    return kept, duplicates, lost


def _clean(texts: list[bytes], with_text: bool) -> dict:
    made: dict[str, list] = {name: [] for name in FIELDS}
    for text in texts:
        words = text.split()
        kept, duplicates, lost = clean_lines(text)
        made["n_words"].append(len(words))
        made["word_chars"].append(len(b"".join(words).decode("utf-8", "replace")))
        made["n_symbols"].append(len(text) - len(text.translate(None, SYMBOLS)))
        made["n_dup_lines"].append(duplicates)
        made["n_repeat_words"].append(repeated_window_words(words))
        made["lost_words"].append(lost)
        if with_text:
            made["clean_text"].append(b"\n".join(kept).decode("utf-8", "replace"))
    return made


def clean_documents(df: DataFrame, keep: list[str], text_col: str, min_words: int = 50, max_repeated: float = 0.5,
                    max_lost: float = 0.3, with_text: bool = True) -> DataFrame:
    """Statistics, verdict and, if wanted, the cleaned text of every document.

    ``base_failed`` holds for texts of fewer than ``min_words`` words or with
    more than ``max_repeated`` of them in repeated 3-word windows; ``kept``
    needs that to be false and at most ``max_lost`` of the words removed with
    their lines.  Null counts as an empty text, which fails.
    """
    fields = {k: v for k, v in FIELDS.items() if with_text or k != "clean_text"}
    out = map_texts(df, keep, text_col, fields, lambda texts: _clean(texts, with_text))
    failed = f"(n_words < {min_words} OR n_repeat_words > {max_repeated} * n_words)"
    return out.selectExpr("*", f"{failed} AS base_failed", f"NOT {failed} AND lost_words <= {max_lost} * n_words AS kept")
