"""Per-text counts shared by the quality rules and the quality classifier."""

from __future__ import annotations

import numpy as np

from tessera.llm.text_blocks import IS_SPACE, TextBlock, chain, mix, windows

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CONTINUATION = (np.arange(256) & 0xC0) == 0x80
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_LOWER = np.isin(np.arange(256), np.arange(97, 123))
_DIGIT = np.isin(np.arange(256), np.arange(48, 58))
_PUNCTUATION = np.isin(np.arange(256), [c for c in range(33, 127) if not chr(c).isalnum()])

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_lower",
            "n_digits", "n_punctuation", "n_wide", "n_distinct_words", "n_stutters", "n_end_marks")


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def _later(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurred before."""
    order = np.argsort(keys, kind="stable")
    out = np.zeros(len(keys), bool)
    out[order[1:][keys[order][1:] == keys[order][:-1]]] = True
    return out


def measure(block: TextBlock) -> dict[str, np.ndarray]:
    """Counts per text of the block, one int64 array for each name in ``MEASURES``.

    ``n_repeat_words`` counts the words inside three-word windows found twice or more in the text,
    ``n_dup_lines`` the lines with a word that equal an earlier line, ``n_stutters`` the words equal to
    the word before, ``n_end_marks`` the words ending in two equal punctuation marks, ``n_wide`` the
    characters beyond ASCII. Word comparison is case-sensitive.
    """
    data, size = block.data, block.size
    starts, ends, owner = block.words()
    hashes = block.hashes(starts, ends, fold_case=False)
    salt = mix(np.arange(size, dtype=np.uint64) + np.uint64(1))
    per_text = lambda of, chosen: np.bincount(of[chosen], minlength=size)

    triples, first = windows(hashes, owner, 3)
    again = first[_repeated(chain(triples, salt[owner[first]]))]
    covered = np.zeros(len(starts) + 2, bool)
    for step in range(3):
        covered[again + step] = True

    line_starts, line_ends, line_owner = block.lines()
    word_line = np.searchsorted(line_starts, starts, "right") - 1
    filled = np.unique(word_line)
    line_keys = chain(block.hashes(line_starts[filled], line_ends[filled], fold_case=False), salt[line_owner[filled]])

    last, before = data[ends - 1], data[np.maximum(ends - 2, 0)]
    return {
        "n_words": np.bincount(owner, minlength=size),
        "word_chars": block.count(~(IS_SPACE | _CONTINUATION)[data]),
        "n_symbols": block.count(_SYMBOLS[data]),
        "n_dup_lines": per_text(line_owner[filled], _later(line_keys)),
        "n_repeat_words": per_text(owner, covered[: len(starts)]),
        "n_lines": np.bincount(line_owner[filled], minlength=size),
        "n_upper": block.count(_UPPER[data]),
        "n_lower": block.count(_LOWER[data]),
        "n_digits": block.count(_DIGIT[data]),
        "n_punctuation": block.count(_PUNCTUATION[data]),
        "n_wide": block.count(data >= 0xC0),
        "n_distinct_words": np.bincount(owner, minlength=size) - per_text(owner, _later(chain(hashes, salt[owner]))),
        "n_stutters": per_text(owner[1:], (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])),
        "n_end_marks": per_text(owner, (ends - starts > 2) & (last == before) & _PUNCTUATION[last]),
    }
