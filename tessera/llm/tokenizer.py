"""Batch encoding with a byte-level BPE file of the ``tokenizers`` library, one distinct word at a time.

Such a tokenizer never merges across a single space or newline before another character, so a text can be cut
there and a worker needs to encode each distinct piece only once. Texts with consecutive white space are
encoded whole. The ids are those of ``Tokenizer.encode`` without added special tokens.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Pieces that a worker remembers before it starts afresh.
MAX_PIECES = 1_000_000
_UNEVEN = re.compile(r"\s\s|^\s")


def _is_uneven(text: str) -> bool:
    """Whether the text begins with white space or has two such characters in a row.

    Splitting and joining again proves most texts even in a fraction of the time that the pattern takes."""
    return " ".join(text.split()) != text.replace("\n", " ") and bool(_UNEVEN.search(text))


class _Rows(dict):
    """Row number of each piece; an unknown piece gets the next number and is noted as new."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        row = self[piece] = len(self)
        self.new.append(piece)
        return row


class PieceEncoder:
    """Encodes texts piece by piece and remembers the ids of each piece."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, token_id in vocabulary.items():
            self.n_bytes[token_id] = len(token)  # the library spells each byte as one character
        self._reset()

    def _reset(self) -> None:
        self.rows = _Rows()
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, np.uint32) for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self) -> None:
        """Encodes the new pieces in one go; their byte lengths tell which ids belong to which piece."""
        pieces, self.rows.new = self.rows.new, []
        if not pieces:
            return
        spelled = [piece if piece[:1] == "\n" else " " + piece for piece in pieces]
        ids = np.concatenate(self._encode(["".join(spelled[i : i + 2000]) for i in range(0, len(spelled), 2000)]))
        ends = np.cumsum(pc.binary_length(pa.array(spelled, pa.large_string())).to_numpy())
        cuts = np.searchsorted(np.cumsum(self.n_bytes[ids]), ends) + 1
        self.starts = np.concatenate([self.starts, cuts + len(self.ids)])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        if len(self.rows) > MAX_PIECES:
            self._reset()
        whole = [i for i, text in enumerate(texts) if _is_uneven(text)]
        out: dict[int, np.ndarray] = dict(zip(whole, self._encode([texts[i] for i in whole])))
        rows: dict[int, np.ndarray] = {}
        for i, text in enumerate(texts):
            if i not in out:
                # A newline in front makes the first word a piece like those that start a line.
                pieces = ("\n" + text).replace("\n", " \n").split(" ")[1:] if text else []
                rows[i] = np.fromiter(map(self.rows.__getitem__, pieces), np.int64, len(pieces))
        self._learn()
        for i, own in rows.items():
            lengths = self.starts[own + 1] - self.starts[own]
            ends = np.cumsum(lengths)
            total = int(ends[-1]) if len(ends) else 0
            out[i] = self.ids[np.repeat(self.starts[own] - ends + lengths, lengths) + np.arange(total)][1:]
        return [out[i] for i in range(len(texts))]


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of this worker process."""
    return PieceEncoder(path)
