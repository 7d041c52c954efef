"""Build the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

Based on Bauer, Cox, Rosone and Sciortino, "Lightweight LCP construction for next-generation sequencing
datasets" (2012). Each row represents one suffix of one string, in sorted order. It stores the byte
preceding that suffix and its LCP length with the previous row. The arrays are built column by column:
each iteration inserts the next longer suffix of every string while copying both arrays to new files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
from pyarrow import fs

from wardlens.llm.arrays import lengths_to_offsets, stable_argsort
from wardlens.llm.blocks import TextBlock
from wardlens.llm.staging import resolve_filesystem

CHUNK_ROWS = 2**18
_ALPHABET_SIZE = 256


class BwtResult(NamedTuple):
    """The BWT and LCP arrays. `whole_rows[i]` is the row of the full string `i`, whose `bwt` entry is undefined."""

    bwt: np.ndarray
    lcp: np.ndarray
    whole_rows: np.ndarray

    def suffix_rows(
        self, strings: TextBlock, min_length: int = 1
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and row indices of suffixes of at least `min_length` bytes, column by column."""
        valid_rows = np.delete(
            np.arange(len(self.bwt), dtype=np.int32), self.whole_rows
        )
        inverse_lf = valid_rows[np.argsort(self.bwt[valid_rows], kind="stable")]
        positions = strings.offsets[:-1]
        ends = strings.offsets[1:]
        rows = self.whole_rows
        while (has_min_length := ends - positions >= min_length).any():
            positions = positions[has_min_length]
            ends = ends[has_min_length]
            rows = rows[has_min_length]
            yield positions, rows
            positions = positions + 1
            rows = inverse_lf[rows - len(self.whole_rows)]


def build_bwt(
    strings: TextBlock, max_lcp: int, folder: str, chunk_rows: int = CHUNK_ROWS
) -> BwtResult:
    """Build the BWT and LCP arrays for one or more `strings`, capping LCP values at `max_lcp`.

    Equal suffixes are ordered by descending string length, then by input order. Intermediate files are stored
    in a temporary subdirectory of `folder` that is deleted on exit. They are read and written sequentially,
    `chunk_rows` rows at a time.
    """
    lengths = strings.lengths
    preceding_bytes = np.concatenate([np.zeros(1, np.uint8), strings.data])
    symbol_counts = np.zeros(_ALPHABET_SIZE, np.int64)
    active_ids = empty = np.zeros(0, np.int64)
    changes = _Changes(empty, empty, empty)
    with _temp_directory(folder) as filesystem:
        bwt = _ArrayFile(filesystem, "bwt", np.dtype(np.uint8))
        lcp = _ArrayFile(filesystem, "lcp", np.min_scalar_type(max_lcp))
        for column in range(int(lengths.max()), -1, -1):
            # A string becomes active when `column` equals its length. `active_ids` follows the order of the new rows.
            new_ids = np.flatnonzero(lengths == column)
            changes = changes.with_empty_suffixes(len(active_ids), len(new_ids))
            active_ids = np.concatenate([new_ids, active_ids])
            symbols = preceding_bytes[strings.offsets[active_ids] + column]
            symbol_counts += np.bincount(symbols, minlength=_ALPHABET_SIZE)
            scanner = _InsertionScanner(symbol_counts, max_lcp)
            for chunk in _apply_insertions(
                bwt, lcp, changes, symbols, int(symbol_counts.sum()), chunk_rows
            ):
                scanner.add(*chunk)
            if column:
                active_ids, changes = (
                    active_ids[np.argsort(symbols, kind="stable")],
                    scanner.changes(),
                )
        return BwtResult(
            bwt.load(), lcp.load(), changes.new_rows[np.argsort(active_ids)]
        )


class _Changes(NamedTuple):
    """The row insertions and LCP updates for one iteration, both in ascending row order."""

    new_rows: np.ndarray
    lcp_rows: np.ndarray
    lcp_values: np.ndarray

    def with_empty_suffixes(self, n_existing: int, n_new: int) -> "_Changes":
        """Add rows for new empty suffixes and shift the other indices. Empty suffixes sort first and have LCP 0."""
        shift = n_existing + n_new
        new_rows = np.concatenate([np.arange(n_existing, shift), self.new_rows + shift])
        return _Changes(new_rows, self.lcp_rows + shift, self.lcp_values)


class _ArrayFile:
    """A file-backed array that is always rewritten in full, never updated in place."""

    def __init__(self, filesystem: fs.FileSystem, name: str, dtype: np.dtype):
        self.dtype = dtype
        self._files = filesystem
        self._current = f"{name}-even"
        self._next = f"{name}-odd"
        self._source = self._target = None
        filesystem.open_output_stream(self._current).close()

    @contextmanager
    def replacing(self) -> Iterator[None]:
        """Rewrite the array. Within this context, `read` streams the old values and `write` appends new ones."""
        with self._files.open_input_stream(self._current) as self._source:
            with self._files.open_output_stream(self._next) as self._target:
                yield
        self._files.delete_file(self._current)
        self._current, self._next = self._next, self._current

    def read(self, count: int) -> np.ndarray:
        return np.frombuffer(
            self._source.read(count * self.dtype.itemsize), self.dtype, count
        )

    def write(self, values: np.ndarray) -> None:
        self._target.write(values.data)

    def load(self) -> np.ndarray:
        with self._files.open_input_stream(self._current) as source:
            return np.frombuffer(source.readall(), self.dtype)


def _apply_insertions(
    bwt_file: _ArrayFile,
    lcp_file: _ArrayFile,
    changes: _Changes,
    symbols: np.ndarray,
    total_rows: int,
    chunk_rows: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Apply `changes` to both files, yielding each written chunk with the indices of its inserted rows."""
    with bwt_file.replacing(), lcp_file.replacing():
        for start in range(0, total_rows, chunk_rows):
            n_rows = min(chunk_rows, total_rows - start)
            insert_slice = slice(
                *np.searchsorted(changes.new_rows, (start, start + n_rows))
            )
            update_slice = slice(
                *np.searchsorted(changes.lcp_rows, (start, start + n_rows))
            )
            new_rows = changes.new_rows[insert_slice] - start
            is_old, bwt, lcp = (
                np.ones(n_rows, bool),
                np.empty(n_rows, np.uint8),
                np.zeros(n_rows, lcp_file.dtype),
            )
            is_old[new_rows] = False
            bwt[is_old], lcp[is_old] = bwt_file.read(
                n_rows - len(new_rows)
            ), lcp_file.read(n_rows - len(new_rows))
            bwt[new_rows] = symbols[insert_slice]
            lcp[changes.lcp_rows[update_slice] - start] = changes.lcp_values[
                update_slice
            ]
            bwt_file.write(bwt)
            lcp_file.write(lcp)
            yield bwt, lcp, new_rows


class _InsertionScanner:
    """Compute the next iteration's changes by scanning the current iteration's chunks.

    LF mapping takes the k-th occurrence of a symbol to the k-th suffix that starts with it. That suffix's
    LCP is one more than the minimum LCP since the symbol's previous occurrence.
    """

    def __init__(self, symbol_counts: np.ndarray, max_lcp: int):
        self._max_lcp = max_lcp
        self._next_row = lengths_to_offsets(symbol_counts)[:-1]
        self._least_since = np.full(_ALPHABET_SIZE, -1)
        self._parts: list[_Changes] = []

    def add(self, bwt: np.ndarray, lcp: np.ndarray, new_rows: np.ndarray) -> None:
        symbol_order = np.argsort(bwt, kind="stable")
        starts = np.searchsorted(
            bwt, np.arange(_ALPHABET_SIZE, dtype=np.uint8), sorter=symbol_order
        )
        counts = np.diff(starts, append=len(bwt))
        alphabet = np.flatnonzero(counts)
        buckets = np.split(symbol_order, starts[1:])
        new_symbols = bwt[new_rows]
        inserted = np.concatenate(
            [
                starts[s] + buckets[s].searchsorted(new_rows[new_symbols == s])
                for s in alphabet
            ]
        )

        # An insertion affects its own LCP and that of the symbol's next occurrence, which may be in a later chunk.
        affected = np.concatenate(
            [inserted, inserted[inserted + 1 < len(bwt)] + 1, starts[alphabet]]
        )
        rows = symbol_order[affected]
        symbols = bwt[rows]
        is_first = affected == starts[symbols]
        min_lcp = _range_minima(
            lcp, np.where(is_first, 0, symbol_order[affected - 1] + 1), rows + 1
        )
        min_lcp[is_first] = np.minimum(
            min_lcp[is_first], self._least_since[symbols[is_first]]
        )
        target_rows = affected + (self._next_row - starts)[symbols]
        self._parts.append(
            _Changes(
                target_rows[: len(inserted)],
                target_rows,
                np.minimum(min_lcp + 1, self._max_lcp),
            )
        )

        tail_starts = symbol_order[(starts + counts - 1)[alphabet]] + 1
        self._least_since = np.minimum(self._least_since, lcp.min())
        self._least_since[alphabet] = _range_minima(
            lcp, tail_starts, np.full(len(alphabet), len(lcp))
        )
        self._next_row += counts

    def changes(self) -> _Changes:
        new_rows, lcp_rows, lcp_values = map(np.concatenate, zip(*self._parts))
        row_order = stable_argsort(lcp_rows)
        return _Changes(np.sort(new_rows), lcp_rows[row_order], lcp_values[row_order])


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each `values[start:end]`.

    An empty range is allowed only at the end of `values`, where it gives the dtype's maximum.
    """
    padded = np.append(values, values.dtype.type(np.iinfo(values.dtype).max))
    # `reduceat` also reduces from each end to the next start. Sorting by descending start makes those ranges empty.
    descending = stable_argsort(starts)[::-1]
    minima = np.empty(len(starts), np.int64)
    minima[descending] = np.minimum.reduceat(
        padded, np.column_stack([starts, ends])[descending].ravel()
    )[::2]
    return minima


@contextmanager
def _temp_directory(parent: str) -> Iterator[fs.FileSystem]:
    filesystem, path = resolve_filesystem(f"{parent}/transform-{uuid.uuid4().hex}")
    filesystem.create_dir(path)
    try:
        yield fs.SubTreeFileSystem(path, filesystem)
    finally:
        filesystem.delete_dir(path)
