"""Vectorized text processing on flat arrays of a few megabytes, avoiding per-word Python loops in tasks."""

import string
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from wardlens.llm.arrays import slice_by_weight, lengths_to_offsets, is_run_start

BLOCK_BYTES = 2 * 2**20

# Word separator sets: whitespace, non-alphanumeric ASCII and non-alphabetic ASCII.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
NOT_ALPHABETIC = bytes(code for code in range(128) if not chr(code).isalpha())

_LOWER_CASE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)


class TokenizedBlock(NamedTuple):
    """A block's dictionary-encoded words. Text `i` is `ids[offsets[i]:offsets[i + 1]]`, indexing into `vocabulary`."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    def ids_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the index of each distinct word in another vocabulary, or -1 if it is missing."""
        return (
            pc.index_in(self.vocabulary, value_set=vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )

    def separated(self) -> np.ndarray:
        """Return the token IDs with a unique sentinel after each text, so that matches cannot span texts."""
        sentinels = len(self.vocabulary) + np.arange(len(self.offsets) - 1)
        return np.insert(self.ids, self.offsets[1:], sentinels)


class TextBlock(NamedTuple):
    """Complete texts in a flat byte array. Text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TextBlock":
        """Create a view of an Arrow string or binary array, treating nulls as empty texts."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def split(self, max_bytes: int) -> Iterator["TextBlock"]:
        """Split at text boundaries into blocks of at most `max_bytes`. An oversized text gets its own block."""
        for text_slice in slice_by_weight(self.lengths, max_bytes):
            offsets = self.offsets[text_slice.start : text_slice.stop + 1]
            yield TextBlock(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and inclusive end of each maximal run of true values in `mask`, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        return np.flatnonzero(mask & ~continues_run[:-1]), np.flatnonzero(
            mask & ~continues_run[1:]
        )

    def words(self, separators: bytes = WHITE_SPACE) -> TokenizedBlock:
        """Tokenize the texts on `separators`, lowercasing ASCII letters."""
        raw_bytes = self.data.tobytes()
        word_mask = raw_bytes.translate(
            bytes(code not in separators for code in range(256))
        )
        starts, inclusive_ends = self.runs(np.frombuffer(word_mask, bool))
        buffers = lengths_to_offsets(inclusive_ends + 1 - starts), raw_bytes.translate(
            _LOWER_CASE, separators
        )
        words = pa.Array.from_buffers(
            pa.large_binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
        )
        encoded = words.dictionary_encode()
        ids = encoded.indices.to_numpy().astype(np.int64)
        return TokenizedBlock(
            ids, np.searchsorted(starts, self.offsets), encoded.dictionary
        )


def apply_block_udf(
    block_func: Callable[[TextBlock], pa.Array],
    text: Column | str,
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply `block_func` to `text` as an Arrow UDF. It must take a block of texts and return one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [block_func(block) for block in TextBlock.of(texts).split(block_bytes)]
        )

    return arrow_udf(apply, result_type)(text)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[TextBlock]:
    """Yield blocks from the `text` column of a task's input batches."""
    for batch in batches:
        yield from TextBlock.of(batch["text"]).split(block_bytes)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by the integer `key`, ending each batch at the first key boundary after `min_rows` rows."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        is_new_key = is_run_start(keys)
        is_new_key[0] = bool(buffered) and buffered[-1][key][-1].as_py() != keys[0]
        boundaries, start = np.flatnonzero(is_new_key), 0
        while (
            index := np.searchsorted(
                boundaries, start + min_rows - sum(map(len, buffered))
            )
        ) < len(boundaries):
            yield pa.concat_batches(
                [*buffered, batch.slice(start, boundaries[index] - start)]
            )
            buffered, start = [], boundaries[index]
        buffered.append(batch.slice(start))
    if buffered:
        yield pa.concat_batches(buffered)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array with one field per keyword argument."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    values: np.ndarray | pa.Array, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group `values` into `n_lists` lists by `parent_indices`, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32), values
    )
