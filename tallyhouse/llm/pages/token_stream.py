"""Tokenize a host's pages into a single stream of words and block boundaries."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import lengths_to_offsets, to_list_array
from tallyhouse.llm.hashing import rolling_hashes, hash_words
from tallyhouse.llm.pages.markup import (
    ARTICLE,
    FURNITURE,
    UNMARKED,
    extract_visible_blocks,
)
from tallyhouse.llm.pages.suffix_array import find_repeated_substrings

# Sentinel placed before, between and after a page's blocks. Words never contain whitespace, so it cannot collide.
BLOCK_BOUNDARY = "\n"

PARSED_PAGE_SCHEMA = "tokens string, zones binary"


def parse_pages(htmls: pa.Array) -> pa.Array:
    """Parse each page into space-separated tokens and the zone of the block that starts at each boundary."""
    pages = []
    for html in htmls.to_pylist():
        blocks = extract_visible_blocks(html)
        tokens = (
            "".join([f"{BLOCK_BOUNDARY} {text} " for _, text in blocks])
            + BLOCK_BOUNDARY
        )
        pages.append((tokens, bytes([*[zone for zone, _ in blocks], FURNITURE])))
    return pa.array(pages, pa.struct([("tokens", pa.string()), ("zones", pa.binary())]))


class TokenStream:
    """Concatenated tokens of parsed pages. A substring is ``length`` consecutive tokens, identified by its hash."""

    def __init__(self, pages: pa.Table, length: int):
        token_lists = pc.split_pattern(pages["tokens"].combine_chunks(), " ")
        self.length, self.n_pages = length, len(pages)
        self._words = token_lists.values
        self._encoded = self._words.dictionary_encode()
        self._page = np.repeat(
            np.arange(len(pages), dtype=np.int32),
            token_lists.value_lengths().to_numpy(),
        )
        self._zones = np.frombuffer(b"".join(pages["zones"].to_pylist()), np.uint8)

    def repeats(self, min_pages: int) -> np.ndarray:
        """Return the hashes of repeated substrings that occur on at least ``min_pages`` distinct pages."""
        starts, page_counts = find_repeated_substrings(
            self._encoded.indices.to_numpy(), self._page, self.length
        )
        return self._hashes[starts[page_counts >= min_pages]]

    def page_counts(self, substrings: pa.Array) -> np.ndarray:
        """Count the distinct pages that contain each substring."""
        return self._distinct_pages(*self._find(substrings), len(substrings))

    def outside_articles(self) -> tuple[np.ndarray, np.ndarray]:
        """Return substring hashes and distinct page counts, considering only occurrences outside marked articles."""
        in_article = (
            self._is_word & (self._zones == ARTICLE)[np.cumsum(~self._is_word) - 1]
        )
        article_word_cumsum = np.append(0, np.cumsum(in_article))
        starts = np.flatnonzero(
            article_word_cumsum[self.length :] == article_word_cumsum[: -self.length]
        )
        starts = starts[self._page[starts] == self._page[starts + self.length - 1]]
        substrings, substring_ids = np.unique(self._hashes[starts], return_inverse=True)
        return substrings, self._distinct_pages(starts, substring_ids, len(substrings))

    def main_texts(
        self,
        template: pa.Array,
        page_counts: np.ndarray,
        min_pages: int,
        min_pages_in_article: int,
    ) -> tuple[pa.Array, np.ndarray]:
        """Return each page's text without boilerplate zones or ``template`` substrings, and its template word count."""
        is_word = self._is_word
        boundaries = np.flatnonzero(~is_word)
        block_ids = np.cumsum(~is_word) - 1
        block_page_ids = self._page[boundaries]
        best_zone = np.full(self.n_pages, UNMARKED, np.uint8)
        np.maximum.at(best_zone, block_page_ids, self._zones)
        is_content = self._zones == best_zone[block_page_ids]

        doc_freq = self._spread(template, page_counts) * is_word
        duplicate_counts = _count_page_duplicates(
            doc_freq, boundaries, block_page_ids, is_content
        )
        # On pages with fewer than ``min_pages`` duplicates, text that occurs on at least ``min_pages`` pages is not
        # exempt from removal, even within a duplicated block.
        is_rare = (
            _count_page_duplicates(
                doc_freq * (doc_freq >= min_pages),
                boundaries,
                block_page_ids,
                is_content,
            )
            == 0
        )
        duplicate_counts[is_rare] = np.minimum(duplicate_counts[is_rare], min_pages - 1)
        thresholds = np.maximum(
            duplicate_counts[block_page_ids] + 1,
            np.where(self._zones == ARTICLE, min_pages_in_article, 0),
        )
        is_template = _filter_long_or_full_block_runs(
            doc_freq >= thresholds[block_ids], is_word, self.length
        )
        keep_mask = is_word & is_content[block_ids] & ~is_template
        words = to_list_array(
            self._words.filter(keep_mask),
            lengths_to_offsets(
                np.bincount(self._page[keep_mask], minlength=self.n_pages)
            ),
        )
        n_template_words = np.bincount(self._page[is_template], minlength=self.n_pages)
        return pc.binary_join(words, pa.scalar(" ", self._words.type)), n_template_words

    @cached_property
    def _is_word(self) -> np.ndarray:
        return pc.not_equal(self._words, BLOCK_BOUNDARY).to_numpy(zero_copy_only=False)

    @cached_property
    def _hashes(self) -> np.ndarray:
        word_hashes = hash_words(
            self._encoded.dictionary.cast(pa.large_binary()).to_numpy(
                zero_copy_only=False
            )
        )
        return rolling_hashes(
            word_hashes[self._encoded.indices.to_numpy()], self.length
        ).view(np.int64)

    def _find(self, substrings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset of each occurrence and its index into ``substrings``."""
        substring_ids = pc.index_in(self._hashes, substrings).fill_null(-1).to_numpy()
        starts = np.flatnonzero(substring_ids >= 0)
        starts = starts[self._page[starts] == self._page[starts + self.length - 1]]
        return starts, substring_ids[starts].astype(np.int64)

    def _distinct_pages(
        self, starts: np.ndarray, substring_ids: np.ndarray, n_substrings: int
    ) -> np.ndarray:
        pair_keys = np.unique(substring_ids * self.n_pages + self._page[starts])
        return np.bincount(pair_keys // self.n_pages, minlength=n_substrings)

    def _spread(self, substrings: pa.Array, page_counts: np.ndarray) -> np.ndarray:
        """Return, for each token, the maximum document frequency (page count) of the substrings that cover it."""
        starts, substring_ids = self._find(substrings)
        doc_freq = np.zeros(len(self._page), np.int64)
        for offset in range(self.length):
            doc_freq[starts + offset] = np.maximum(
                doc_freq[starts + offset], page_counts[substring_ids]
            )
        return doc_freq


def _count_page_duplicates(
    doc_freq: np.ndarray,
    boundaries: np.ndarray,
    block_page_ids: np.ndarray,
    is_content: np.ndarray,
) -> np.ndarray:
    """Return the document frequency of each page's rarest content block, or 0 if any such block is mostly unique.

    A page with no unique content is a duplicate of other pages. Only text that occurs on more pages than this count is
    treated as its template.
    """
    mostly_covered = 2 * np.add.reduceat(
        doc_freq > 0, boundaries, dtype=np.int64
    ) >= np.diff(boundaries, append=len(doc_freq))
    block_doc_freq = np.maximum.reduceat(doc_freq, boundaries) * mostly_covered
    duplicate_counts = np.full(block_page_ids[-1] + 1, doc_freq.max())
    np.minimum.at(
        duplicate_counts, block_page_ids[is_content], block_doc_freq[is_content]
    )
    return duplicate_counts


def _filter_long_or_full_block_runs(
    is_covered: np.ndarray, is_word: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the covered runs that span a whole block or have at least ``length`` words.

    This excludes short fragments where a repeated substring extends into an adjacent block.
    """
    transitions = np.flatnonzero(np.diff(is_covered)) + 1
    starts, ends = transitions[::2], transitions[1::2]
    is_selected = (ends - starts >= length) | ~(is_word[starts - 1] | is_word[ends])
    deltas = np.zeros(len(is_covered), np.int8)
    deltas[starts[is_selected]], deltas[ends[is_selected]] = 1, -1
    return np.cumsum(deltas, dtype=np.int8) > 0
