"""Counts by 64-bit hash, kept as sorted arrays in the shared folder and memory-mapped by workers.

A table has many parts, so no task or worker needs it whole. A part keeps its hashes in ascending order: the
leading bits choose a range of about 16 entries, the next 32 bits are stored. The chance that an unknown hash
passes for a known one is therefore 16 in 2 ** 32, whatever the size of the table.

The number of parts grows with the table, but consecutive parts share a file once there are more than ``MAX_FILES``. Hashes are
looked up in all parts of a file at once, so the cost of a lookup does not grow with the number of parts.

Workers map the files that they look into and keep at most ``OPEN_FILES`` of them open. A file in a remote store is
copied to an unnamed local file for as long as it is open.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text that one part of a table stands for.
PART_BYTES = 8 << 20
#: Files of one table, and files that a worker keeps open: those of five tables.
MAX_FILES = 256
OPEN_FILES = 5 * MAX_FILES
PIECES = "part int, n int, body binary"
_HALF = np.uint64(32)


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def _joined(parts: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """The arrays of several parts end to end, each with the places where its parts start; a part may be empty."""
    kinds = {name: column.dtype for part in parts for name, column in part.items()}
    out = {}
    for name, kind in kinds.items():
        nothing = np.zeros(3 if name == "ranges" else 0, kind)  # two ranges without entries
        columns = [part.get(name, nothing) for part in parts]
        out[f"{name}_from"] = np.cumsum([0, *map(len, columns)])
        if name.endswith("_at"):  # places in another array
            columns = [column + kind.type(start) for column, start in zip(columns, out[f"{name[:-3]}_from"])]
        out[name] = np.concatenate(columns)
    return out


def save(path: str, *parts: dict[str, np.ndarray]) -> None:
    """Writes the named arrays of parts as one file that appears under its name in one step, so that a repeated task does no harm."""
    arrays = _joined(list(parts))
    whole = lambda values: pa.LargeListArray.from_arrays(pa.array([0, len(values)], pa.int64()), pa.array(values))
    batch = pa.RecordBatch.from_arrays([whole(values) for values in arrays.values()], names=list(arrays))
    system, target = _opened(path)
    system.create_dir(target.rpartition("/")[0])
    attempt = f"{target}.{uuid.uuid4().hex}"
    with system.open_output_stream(attempt) as out, pa.ipc.new_file(out, batch.schema) as writer:
        writer.write_batch(batch)
    system.move(attempt, target)


class TableWriter:
    """Saves the parts of a table, which come in ascending order, ``per_file`` to a file."""

    def __init__(self, folder: str, per_file: int):
        self.folder, self.per_file = folder, per_file
        self.file, self.held = None, []

    def add(self, part: int, arrays: dict[str, np.ndarray]) -> None:
        file, place = divmod(part, self.per_file)
        if file != self.file:
            self.flush()
            self.file, self.held = file, [{} for _ in range(self.per_file)]
        self.held[place] = arrays

    def flush(self) -> None:
        if self.held:
            save(f"{self.folder}/{self.file}", *self.held)
            self.held = []


@lru_cache(maxsize=OPEN_FILES)
def load(path: str) -> dict[str, np.ndarray] | None:
    """Maps the arrays of a file; None if there is no such file."""
    system, target = _opened(path)
    if system.get_file_info(target).type == fs.FileType.NotFound:
        return None
    if isinstance(system, fs.LocalFileSystem):
        return _mapped(target)
    handle, local = tempfile.mkstemp(suffix=".arrow")
    try:
        with os.fdopen(handle, "wb") as out, system.open_input_stream(target) as source:
            while piece := source.read(1 << 24):
                out.write(piece)
        return _mapped(local)
    finally:
        os.unlink(local)


def _mapped(path: str) -> dict[str, np.ndarray]:
    with pa.memory_map(path) as source:  # the arrays keep the mapping, not the file handle
        batch = pa.ipc.open_file(source).get_batch(0)
        return {name: column.values.to_numpy() for name, column in zip(batch.schema.names, batch.columns)}


def text_bits(docs: DataFrame, text: str = "text") -> int:
    """Over how many parts to deal the texts' n-grams, as a power of two, so that a part stays small."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(size // PART_BYTES, 1).bit_length()


def slim(values: np.ndarray, name: str = "count") -> dict[str, np.ndarray]:
    """Stores whole numbers in a byte each; those of 255 and more lie in a list of their own."""
    large = np.flatnonzero(values >= 255)
    return {name: np.minimum(values, 255).astype(np.uint8), f"{name}_at": large.astype(np.uint32),
            f"{name}_large": values[large].astype(np.uint64)}


def widen(held: dict[str, np.ndarray], at: np.ndarray, name: str = "count") -> np.ndarray:
    """The numbers that ``slim`` stored at some places."""
    values = held[name][at].astype(np.int64)
    large = np.flatnonzero(values == 255)
    values[large] = held[f"{name}_large"][np.searchsorted(held[f"{name}_at"], at[large])]
    return values


def index(hashes: np.ndarray) -> dict[str, np.ndarray]:
    """The arrays that find ascending hashes."""
    bits = max(len(hashes) // 16, 1).bit_length()
    ranges = np.searchsorted(hashes >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    return {"ranges": ranges.astype(np.uint32), "hashes": (hashes >> np.uint64(32 - bits)).astype(np.uint32)}


def _places(held: dict[str, np.ndarray], hashes: np.ndarray, within: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the hashes a file holds, and where. ``within`` tells in which of its parts to look."""
    ranges, stored = held["ranges"], held["hashes"]
    bits = np.log2(np.diff(held["ranges_from"]) - 1).astype(np.uint64)[within]
    group = (hashes >> (np.uint64(64) - bits)).astype(np.int64) + held["ranges_from"][within]
    wanted = (hashes >> (np.uint64(32) - bits)).astype(np.uint32)
    start = held["hashes_from"][within]
    low, end = ranges[group] + start, ranges[group + 1] + start
    high = end.copy()
    while (searching := low < high).any():
        middle = (low + high) >> 1
        below = searching & (stored[np.minimum(middle, len(stored) - 1)] < wanted)
        low = np.where(below, middle + 1, low)
        high = np.where(searching & ~below, middle, high)
    found = np.flatnonzero((low < end) & (stored[np.minimum(low, len(stored) - 1)] == wanted))
    return found, low[found]


def groups(parts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each part number with the positions at which it stands, in ascending order."""
    if len(parts) and parts.max() < 1 << 16:
        parts = parts.astype(np.uint16)  # sorted in linear time
    order = np.argsort(parts, kind="stable")
    ranked = parts[order]
    edges = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1], [True]])) if len(parts) else [0]
    for start, end in zip(edges[:-1], edges[1:]):
        yield int(ranked[start]), order[start:end]


def files(folder: str, parts: np.ndarray, per_file: int = 1) -> Iterator[tuple[np.ndarray, np.ndarray | int, dict[str, np.ndarray]]]:
    """The files that hold some parts: the positions of their parts, the places of these in the file, and its arrays."""
    for file, chosen in groups(parts // per_file if per_file > 1 else parts):
        held = load(f"{folder}/{file}")
        if held is not None:
            yield chosen, parts[chosen] % per_file if per_file > 1 else 0, held


def find(folder: str, parts: np.ndarray, hashes: np.ndarray, per_file: int = 1) -> Iterator[tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]]:
    """Looks hashes up in their parts: positions of the known ones, their places, and the arrays of the file."""
    for chosen, within, held in files(folder, parts, per_file):
        known, places = _places(held, hashes[chosen], within)
        yield chosen[known], places, held


def lookup(folder: str, parts: np.ndarray, hashes: np.ndarray, per_file: int = 1) -> np.ndarray:
    """The count of each hash, 0 for an unknown one."""
    out = np.zeros(len(hashes), np.int64)
    for known, places, held in find(folder, parts, hashes, per_file):
        out[known] = widen(held, places)
    return out


def _packed(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Fewer columns that sort rows alike: neighbours that fit into 64 bits together become one."""
    out, used = [], 0
    for column in columns:
        bits = int(column.max()).bit_length() if len(column) else 0
        if out and used + bits <= 64:
            out[-1] = (out[-1] << np.uint64(bits)) | column.astype(np.uint64)
            used += bits
        else:
            out.append(column.astype(np.uint64))
            used = bits
    return out


def distinct(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts rows by their columns (whole numbers from 0), and where in it each distinct row starts."""
    columns = _packed(columns)
    order = np.argsort(columns[0]) if len(columns) == 1 else np.lexsort(columns[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for column in columns:
        ranked = column[order]
        new[1:] |= ranked[1:] != ranked[:-1]
    return order, np.flatnonzero(new)


def totals(columns: list[np.ndarray], n_keys: int) -> list[np.ndarray]:
    """Distinct rows in ascending order of the first ``n_keys`` columns, with the sums of the other columns."""
    order, firsts = distinct(columns[:n_keys])
    return ([column[order[firsts]] for column in columns[:n_keys]]
            + [np.add.reduceat(column[order], firsts) if len(firsts) else column for column in columns[n_keys:]])


def pieces(parts: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
    """Rows dealt to their parts, one compressed record each; rows of a part should ascend in the first column.

    The first column is stored as differences, and each column byte by byte, so that leading zeros cost nothing.
    """
    rows = []
    for part, chosen in groups(parts):
        taken = np.stack([column[chosen].astype(np.uint64) for column in columns])
        taken[0] = np.diff(taken[0], prepend=np.uint64(0))
        planes = taken.view(np.uint8).reshape(len(columns), len(chosen), 8).transpose(0, 2, 1)
        rows.append((part, len(chosen), pa.compress(planes.tobytes(), "zstd", asbytes=True)))
    numbers, sizes, bodies = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(sizes, pa.int32()), pa.array(bodies, pa.binary())],
                                      names=["part", "n", "body"])


def _unpacked(n: int, body: bytes, n_columns: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(body, n * n_columns * 8, "zstd"), np.uint8).reshape(n_columns, 8, n)
    columns = np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.uint64).reshape(n_columns, n)
    columns[0] = np.cumsum(columns[0], dtype=np.uint64)
    return columns


def together(batches: Iterable[pa.RecordBatch], n_columns: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The columns of each part, from pieces that arrive in order of their part."""
    current, held = None, []
    for batch in batches:
        for part, n, body in zip(*(column.to_pylist() for column in batch.columns)):
            if held and part != current:
                yield current, list(np.concatenate(held, axis=1))
                held = []
            current = part
            held.append(_unpacked(n, body, n_columns))
    if held:
        yield current, list(np.concatenate(held, axis=1))


def by_part(dealt: DataFrame, per_file: int = 1) -> DataFrame:
    """Brings the pieces of each part, and the parts of each file, together in one task."""
    return dealt.repartition(F.floor(F.col("part") / per_file)).sortWithinPartitions("part")
