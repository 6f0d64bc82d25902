"""Fill-in-the-middle transformation: a text's middle part moves behind its suffix, so that a model learns to infill.

Texts are cut by code points, but stored as UTF-8. To find a cut without decoding the text, its bytes are split into
chunks where a rolling hash of the last ``WINDOW`` bytes says so, which gives shared passages the same chunks in every document. Each
worker remembers the chunks it met, compared by their whole content, with the places of their characters. Adding up the chunks' character
counts leads to the chunk that holds a cut, and its summary to the byte.

Forms: ``plain`` (the text itself), ``psm`` (prefix, suffix, middle) and ``spm`` (suffix, prefix, middle), with a marker before
each part. A text that is empty or contains a marker stays plain, so the original can always be restored. NULL counts as an
empty text and a NULL id as an empty one; repeated ids are cut at the same draws.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.llm.text_blocks import TextBlock, text_blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
WINDOW = 16
#: A chunk ends where this many bits of the rolling hash are zero, on average every 1,024 bytes.
CHUNK_BITS = 10
#: Bytes of chunks that a worker remembers.
REMEMBERED = 32 << 20
RESULT = "struct<n: bigint, form: string, prefix_chars: bigint, middle_chars: bigint, output: string>"
_MARKERS = [marker.encode() for marker in (PREFIX, SUFFIX, MIDDLE)]


class ChunkSummaries:
    """Number of characters of a chunk and the byte at which each starts, remembered by content."""

    def __init__(self, most_bytes: int = REMEMBERED):
        self.most_bytes, self.size = most_bytes, 0
        self._known: dict[bytes, tuple[int, np.ndarray | None]] = {}

    def of(self, chunk: bytes) -> tuple[int, np.ndarray | None]:
        """Character count and starts; no starts for ASCII, where they equal the positions."""
        found = self._known.get(chunk)
        if found is None:
            found = (len(chunk), None)
            if not chunk.isascii():
                starts = np.flatnonzero((np.frombuffer(chunk, np.uint8) & 0xC0) != 0x80).astype(np.uint32)
                found = (len(starts), starts)
            self.size += len(chunk) + (0 if found[1] is None else found[1].nbytes)
            if self.size > self.most_bytes:
                self._known.clear()
                self.size = len(chunk)
            self._known[chunk] = found
        return found


def chunk_ends(block: TextBlock) -> np.ndarray:
    """Where chunks end, as byte positions between characters: by content, and at the end of each text."""
    data = block.data
    starts = np.arange(max(len(data) - WINDOW, 0))
    rolled = block.hashes(starts, starts + WINDOW, fold_case=False)
    ends = starts[rolled >> np.uint64(64 - CHUNK_BITS) == 0] + WINDOW
    ends = ends[(data[ends] & 0xC0) != 0x80]
    return np.union1d(ends, block.bounds[1:])


def _byte_of(cut: int, counts: np.ndarray, edges: list[int], summaries: list) -> int:
    """The byte at which a character starts, given the running character counts of the text's chunks."""
    chunk = int(np.searchsorted(counts, cut, "right")) - 1
    if chunk == len(summaries):
        return edges[-1]
    starts = summaries[chunk][1]
    inside = cut - int(counts[chunk])
    return edges[chunk] + (inside if starts is None else int(starts[inside]))


def _arranged(text: bytes, cuts: tuple[int, int], form: str) -> bytes:
    before, after = cuts
    prefix, middle, suffix = text[:before], text[before:after], text[after:]
    p, s, m = _MARKERS
    return p + prefix + s + suffix + m + middle if form == "psm" else s + suffix + p + prefix + m + middle


def _transform(texts: pa.Array, draws: pa.Array, used: int, suffix_first: int) -> pa.Array:
    known, rows, at = ChunkSummaries(), [], 0
    draws = draws.to_pylist()
    for block in text_blocks(texts):
        ends = chunk_ends(block)
        firsts = np.searchsorted(ends, block.bounds, "right")
        data = block.data.tobytes()
        for start, end, a, b in zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist(), firsts[:-1], firsts[1:]):
            text, edges = data[start:end], [start, *ends[a:b].tolist()]
            summaries = [known.of(data[i:j]) for i, j in zip(edges, edges[1:])]
            counts = np.cumsum([0, *(n for n, _ in summaries)])
            n = int(counts[-1])
            first, second, plain, order = (int(draws[at][i : i + 8], 16) for i in (0, 8, 16, 24))
            at += 1
            if not text or plain % 100 >= used or any(marker in text for marker in _MARKERS):
                rows.append((n, "plain", None, None, text))
                continue
            cuts = sorted((first % (n + 1), second % (n + 1)))
            form = "spm" if order % 100 < suffix_first else "psm"
            places = tuple(_byte_of(cut, counts, edges, summaries) - start for cut in cuts)
            rows.append((n, form, cuts[0], cuts[1] - cuts[0], _arranged(text, places, form)))
    columns = list(zip(*rows)) if rows else [()] * 5
    types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
    made = [pa.array(column, kind) for column, kind in zip(columns, types)]
    return pa.StructArray.from_arrays([*made[:4], made[4].cast(pa.string())],
                                      names=["n", "form", "prefix_chars", "middle_chars", "output"])


def transform(text: str = "text", doc_id: str = "doc_id", seed: int = 1, used: int = 90, suffix_first: int = 20) -> Column:
    """A struct of the character count, form, characters of prefix and middle (NULL if plain) and output.

    ``used`` percent of the texts are rearranged, ``suffix_first`` percent of those as ``spm``. The cuts are two even draws
    that depend on ``seed`` and the document's id alone.
    """
    draws = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)

    def transformed(texts: pa.Array, hashes: pa.Array) -> pa.Array:
        return _transform(texts, hashes, used, suffix_first)

    return F.arrow_udf(transformed, RESULT)(F.col(text), draws)


def restore(output: str | Column, form: str | Column) -> Column:
    """The original text of an output."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    part = lambda at: F.element_at(F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1), at)
    return (F.when(form == "plain", output).when(form == "psm", F.concat(part(2), part(4), part(3)))
            .when(form == "spm", F.concat(part(3), part(4), part(2))))
