"""Boilerplate detection from repeated substrings in the token stream (tags and words) of a host's distinct pages.

Text is *loose* if it is inside `<main>` but outside any article, or on a page that marks up neither. A substring
is *repeated* if it occurs in loose text on at least two pages, and is part of the *template* if it occurs anywhere
on most of the host's pages. A *slot* is a position in the page layout, and gets either label if most of its text does.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame

from wardlens.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    offsets_to_segment_ids,
    rolling_hash,
)
from wardlens.llm.blocks import TextBlock
from wardlens.llm.html_blocks import Zone, parse_blocks
from wardlens.llm.suffix_array import SuffixArray

# Minimum fraction of words that must be covered for a block or a slot to count as covered.
COVERED_BLOCK_SHARE = 0.8
COVERED_SLOT_SHARE = 2 / 3

# A template substring must occur on at least this percentage and this number of a host's pages.
TEMPLATE_PERCENT = 60
MIN_TEMPLATE_PAGES = 3

# Sentinel key for tokens too close to the end of their page to start a substring. Slot keys are never negative.
NO_SUBSTRING = -1

_HEADING_TAGS = tuple(f"<h{level}>" for level in range(1, 7))

Counts = Mapping[str, np.ndarray] | DataFrame


class BoilerplateSignals(NamedTuple):
    """Values for the two boilerplate signals: repeated text and template text."""

    repeated: np.ndarray | Column
    template: np.ndarray | Column


def classify_substrings(
    counts: Counts, n_host_pages: int | Column
) -> BoilerplateSignals:
    """Classify substrings from host-level `substring_counts`, returning arrays or Spark expressions."""
    n_pages = counts["n_pages"]
    is_template = (n_pages >= MIN_TEMPLATE_PAGES) & (
        100 * n_pages >= TEMPLATE_PERCENT * n_host_pages
    )
    return BoilerplateSignals(counts["n_loose"] >= 2, is_template)


def classify_slots(counts: Counts) -> BoilerplateSignals:
    """Classify slots from host-level `slot_counts`, returning arrays or Spark expressions."""
    return BoilerplateSignals(
        counts["repeated_words"] >= COVERED_SLOT_SHARE * counts["loose_words"],
        counts["template_words"] >= COVERED_SLOT_SHARE * counts["words"],
    )


class HostPages:
    """Some or all distinct pages of a host. Substrings are `min_tokens` long and indexed by their first token."""

    def __init__(self, htmls: Sequence[str], min_tokens: int):
        self.min_tokens = min_tokens
        self._pages = [parse_blocks(html) for html in htmls]
        blocks = list(chain.from_iterable(self._pages))
        self._page_offsets = lengths_to_offsets(
            np.array([len(page) for page in self._pages])
        )
        self._page_of = offsets_to_segment_ids(self._page_offsets)
        tokens = TextBlock.of(
            pa.array([part for block in blocks for part in (block.tags, block.text)])
        ).words()
        self._stream = tokens._replace(offsets=tokens.offsets[2 * self._page_offsets])
        self._starts = tokens.offsets[1::2]
        self._ends = tokens.offsets[2::2]
        self._n_words = self._ends - self._starts
        self.slot_keys, self._slot_of = np.unique(
            [block.slot for block in blocks], return_inverse=True
        )
        self._in_article = np.isin(
            [block.zone for block in blocks], (Zone.MAIN, Zone.ARTICLE)
        )
        self._is_unmarked = np.bincount(self._page_of, self._in_article) == 0
        self._in_main = np.array([block.zone == Zone.MAIN for block in blocks])
        self._is_loose = self._in_main | self._is_unmarked[self._page_of]
        self._is_heading = np.array(
            [block.tags.endswith(_HEADING_TAGS) for block in blocks]
        )

    def __len__(self) -> int:
        return len(self._pages)

    def substring_keys(self) -> np.ndarray:
        """Return a 64-bit hash of each substring that is stable across tasks, or `NO_SUBSTRING`."""
        ids, offsets, vocabulary = self._stream
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary.to_pylist()),
            np.uint64,
            len(vocabulary),
        )
        keys = rolling_hash(
            np.pad(hashes[ids], (0, self.min_tokens - 1)), self.min_tokens
        ).view(np.int64)
        return np.where(
            np.arange(len(ids)) + self.min_tokens
            <= offsets[offsets_to_segment_ids(offsets) + 1],
            keys,
            NO_SUBSTRING,
        )

    def substring_counts(self) -> dict[str, np.ndarray]:
        """Compute statistics for each substring using a suffix array.

        `n_pages` counts the pages that contain it, and `n_loose` those that contain it in loose text. `in_article`
        is true if any occurrence has a word in an article or `<main>`. `is_first` marks the first occurrence.
        """
        suffix_array = SuffixArray.build(
            self._stream.separated(), depth=self.min_tokens
        )
        offsets = self._stream.offsets + np.arange(len(self._stream.offsets))
        # Separators sort last. The sort is stable, so tied suffixes stay ordered by position and therefore by page.
        order = suffix_array.order[: -len(self)]
        ranks = suffix_array.ranks[: -len(self)]
        page_ids = offsets_to_segment_ids(offsets)[order]
        token_ranks = np.empty_like(ranks)
        is_first = np.empty(len(ranks), bool)
        token_ranks[order - page_ids], is_first[order - page_ids] = ranks, is_run_start(
            ranks
        )

        def count_occurrences(match_ranks: np.ndarray) -> np.ndarray:
            return np.bincount(match_ranks, minlength=len(ranks) + 1)[token_ranks]

        block_ids = offsets_to_segment_ids(np.append(0, self._ends))
        positions = np.arange(len(ranks))

        def overlaps_blocks(block_mask: np.ndarray) -> np.ndarray:
            cumulative_words = lengths_to_offsets(
                block_mask[block_ids] & (positions >= self._starts[block_ids])
            )
            return (
                cumulative_words[
                    np.minimum(positions + self.min_tokens, len(positions))
                ]
                > cumulative_words[:-1]
            )

        def count_distinct_pages(
            match_ranks: np.ndarray, match_pages: np.ndarray
        ) -> np.ndarray:
            return count_occurrences(
                match_ranks[is_run_start(match_ranks) | is_run_start(match_pages)]
            )

        is_loose = (
            self._is_unmarked[page_ids]
            | overlaps_blocks(self._in_main)[order - page_ids]
        )
        return {
            "n_pages": count_distinct_pages(ranks, page_ids),
            "n_loose": count_distinct_pages(ranks[is_loose], page_ids[is_loose]),
            "in_article": count_occurrences(
                token_ranks[overlaps_blocks(self._in_article)]
            )
            > 0,
            "is_first": is_first,
        }

    def covered_blocks(
        self, substring_signals: BoilerplateSignals
    ) -> BoilerplateSignals:
        """Return masks of the blocks covered by flagged substrings. Only `template` applies outside loose text."""

        def is_covered(substring_mask: np.ndarray) -> np.ndarray:
            cumulative_starts = lengths_to_offsets(substring_mask)
            cumulative_covered = lengths_to_offsets(
                cumulative_starts[1:]
                > cumulative_starts[
                    np.maximum(
                        0, np.arange(1, len(cumulative_starts)) - self.min_tokens
                    )
                ]
            )
            n_covered = (
                cumulative_covered[self._ends] - cumulative_covered[self._starts]
            )
            return (n_covered > 0) & (n_covered >= COVERED_BLOCK_SHARE * self._n_words)

        return BoilerplateSignals(
            is_covered(substring_signals.repeated) & self._is_loose,
            is_covered(substring_signals.template),
        )

    def slot_counts(self, block_signals: BoilerplateSignals) -> dict[str, np.ndarray]:
        """Count total words, words in loose text and words in covered blocks for each of `slot_keys`."""
        masks = {
            "words": True,
            "loose_words": self._is_loose,
            "repeated_words": block_signals.repeated,
            "template_words": block_signals.template,
        }
        return {
            name: self._words_by(self._slot_of, mask) for name, mask in masks.items()
        }

    def main_texts(
        self, block_signals: BoilerplateSignals, slot_signals: BoilerplateSignals
    ) -> Iterator[tuple[str, int]]:
        """Yield each page's text with page chrome and boilerplate removed, and its boilerplate block count."""
        is_inline_template = (
            self._in_article
            & block_signals.template
            & slot_signals.template[self._slot_of]
        )
        is_repeated = block_signals.repeated & slot_signals.repeated[self._slot_of]
        is_shared = is_inline_template | (self._in_main & is_repeated)
        is_original_text = (
            self._in_article
            & ~is_shared
            & ~self._is_heading
            & (self._n_words >= self.min_tokens)
        )
        has_original_text = (self._words_by(self._page_of, is_original_text) > 0)[
            self._page_of
        ]
        # A mostly shared article is duplicated content, not boilerplate. So is a mostly shared `<main>` with no
        # original text.
        is_inline_boilerplate = (
            is_inline_template & self._is_minor(is_inline_template)
        ) | (is_repeated & (has_original_text | self._is_minor(is_shared)))
        is_boilerplate = np.where(
            self._in_article,
            is_inline_boilerplate,
            block_signals.template | is_repeated,
        )
        for page, removed_mask in zip(
            self._pages, np.split(is_boilerplate, self._page_offsets[1:-1])
        ):
            content_blocks = [
                block
                for block, is_removed in zip(page, removed_mask)
                if not is_removed and block.zone <= Zone.ARTICLE
            ]
            innermost_zone = max(
                (block.zone for block in content_blocks), default=Zone.UNMARKED
            )
            yield "\n\n".join(
                block.text for block in content_blocks if block.zone == innermost_zone
            ), int(removed_mask.sum())

    def _is_minor(self, block_mask: np.ndarray) -> np.ndarray:
        """Return, per block, whether `block_mask` selects under half of its page's article and `<main>` words."""
        n_marked_words = self._words_by(self._page_of, self._in_article)
        return (2 * self._words_by(self._page_of, block_mask) < n_marked_words)[
            self._page_of
        ]

    def _words_by(
        self, group_ids: np.ndarray, block_mask: np.ndarray | bool
    ) -> np.ndarray:
        return np.bincount(group_ids, self._n_words * block_mask).astype(np.int64)
