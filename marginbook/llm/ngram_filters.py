"""Bit-sliced Bloom filters over the character n-grams of words.

All languages use the same hash functions, so a single table stores one bit per language in each
slot. ANDing an n-gram's slots gives a bitmask of the languages that contain it.
"""

import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marginbook.llm.arrays import binary_array, to_bytes_and_offsets, runs, hash_uint64

UNDETERMINED = "und"
LONGEST_NGRAM = 5
HASHES = 3

_SPACE = ord(" ")
_SLICE_BYTES = 2**21
#: Characters per lookup batch, sized so that their hashes and slots fit in the CPU cache.
_LOOKED_UP_AT_ONCE = 2**14


class LanguageFilters:
    """A trained model with one bit-packed Bloom filter per language. Earlier languages win ties."""

    def __init__(self, languages: Sequence[str], filters: np.ndarray):
        self.languages = list(languages)
        self.false_positive_rates = (
            np.bitwise_count(filters).mean(axis=1) / 8
        ) ** HASHES
        self._masks = np.zeros(
            (8 * filters.shape[1], (len(filters) + 7) // 8), np.uint8
        )
        for language, bits in enumerate(filters):
            self._masks[:, language // 8] |= (
                np.unpackbits(bits, bitorder="little") << language % 8
            )

    def filter_of(self, language: int) -> np.ndarray:
        """Return the bit-packed Bloom filter for one language."""
        return np.packbits(
            self._masks[:, language // 8] >> language % 8 & 1, bitorder="little"
        )

    def classify(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's language and the fraction of its n-grams found in that language."""
        labels = pa.array([*self.languages, UNDETERMINED])
        if not self.languages:
            return labels.take(np.zeros(len(texts), int)), np.zeros(len(texts))

        hits = np.zeros((len(self.languages), len(texts)))
        ngram_counts = np.zeros(len(texts))
        for words, word_indices, text_indices in _iter_words(texts):
            word_hits, word_ngram_counts = self._count_hits(words)
            for per_text, per_word in zip(
                [*hits, ngram_counts], [*word_hits, word_ngram_counts]
            ):
                per_text += np.bincount(
                    text_indices, per_word[word_indices], len(texts)
                )

        false_positive_rates = self.false_positive_rates[:, None]
        scores = (hits / np.maximum(ngram_counts, 1) - false_positive_rates) / (
            1 - false_positive_rates
        )
        label_indices = np.where(
            ngram_counts > 0, scores.argmax(axis=0), len(self.languages)
        )
        return labels.take(label_indices), scores.max(axis=0).clip(0, 1)

    def _count_hits(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's Bloom filter hits per language and its total n-gram count."""
        hits = np.zeros((len(self.languages), len(words)), np.int32)
        ngram_counts = np.zeros(len(words))
        for hashes, word_indices in _iter_ngram_hashes(words, _LOOKED_UP_AT_ONCE):
            slots = hashes_to_slots(hashes, len(self._masks))
            masks = np.bitwise_and.reduce(self._masks.take(slots, axis=0))
            starts, counts = runs(word_indices)
            unique_word_indices = word_indices[starts]
            ngram_counts[unique_word_indices] += counts
            for language, language_hits in enumerate(hits):
                bits = masks[:, language // 8] >> language % 8 & 1
                language_hits[unique_word_indices] += np.add.reduceat(
                    bits, starts, dtype=np.int32
                )
        return hits, ngram_counts


def hashes_to_slots(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    """Double-hash to one row of slots per hash function. ``n_slots`` must be a power of two."""
    base = hashes.view(np.int64)
    step = (hashes.view(np.int64) >> 32) | 1
    return (base + step * np.arange(HASHES)[:, None]) & (n_slots - 1)


def count_ngrams(texts: pa.Array) -> pa.Table:
    """Return ``ngram`` hashes with their ``count``, counting each distinct word once per text."""
    tables = [
        pa.table({"ngram": np.empty(0, np.int64), "count": np.empty(0, np.int64)})
    ]
    for words, word_indices, text_indices in _iter_words(texts):
        text_word_keys = np.sort(text_indices * len(words) + word_indices)
        doc_frequencies = np.bincount(
            text_word_keys[runs(text_word_keys)[0]] % len(words)
        )
        for hashes, ngram_word_indices in _iter_ngram_hashes(words, _SLICE_BYTES):
            ngrams = pa.table(
                {
                    "ngram": hashes.view(np.int64),
                    "count": doc_frequencies[ngram_word_indices],
                }
            )
            counts = ngrams.group_by("ngram", use_threads=False).aggregate(
                [("count", "sum")]
            )
            tables.append(counts.rename_columns({"count_sum": "count"}))
    return pa.concat_tables(tables)


def _iter_words(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield each slice's distinct words, with the word index and text index of every occurrence."""
    data, offsets = to_bytes_and_offsets(texts)
    start = 0
    while start < len(data):
        end = _find_slice_end(data, offsets, start)
        text_slice = binary_array(
            data[start:end], offsets.clip(start, end) - start
        ).view(pa.string())
        word_lists = pc.ascii_split_whitespace(text_slice)
        encoded = word_lists.flatten().dictionary_encode()
        yield encoded.dictionary, encoded.indices.to_numpy(), word_lists.value_parent_indices().to_numpy()
        start = end


def _find_slice_end(data: np.ndarray, offsets: np.ndarray, start: int) -> int:
    """Return the slice's end offset, preferring a text, then a word, then a character boundary."""
    limit = start + _SLICE_BYTES
    last_text_end = offsets[np.searchsorted(offsets, limit, "right") - 1]
    if last_text_end > start:
        return last_text_end
    lookahead = data[start + 1 : limit]
    spaces = np.flatnonzero(lookahead <= _SPACE)
    return (
        start
        + 1
        + (spaces if len(spaces) else np.flatnonzero(lookahead & 0xC0 != 0x80))[-1]
    )


def _iter_ngram_hashes(
    words: pa.Array, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram hashes and their word indices, ``batch_size`` start positions at a time.

    Characters other than letters and marks are treated as spaces, which may only appear at either
    end of an n-gram. Every n-gram contains at least one letter.
    """
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[
        0
    ].as_py()
    symbols, is_letter = _normalise_code_points(
        np.frombuffer(f" {joined} ".encode("utf-32-le"), np.uint32)
    )
    word_indices = np.repeat(
        np.arange(len(words)), pc.utf8_length(words).to_numpy() + 1
    )
    for batch_start in range(0, len(word_indices), batch_size):
        batch = slice(batch_start, batch_start + batch_size + LONGEST_NGRAM - 1)
        for hashes, is_ngram in _iter_window_hashes(
            symbols[batch].astype(np.uint64), is_letter[batch]
        ):
            starts = np.flatnonzero(is_ngram[:batch_size])
            yield hash_uint64(hashes[starts]), word_indices[batch][starts]


def _iter_window_hashes(
    symbols: np.ndarray, is_letter: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each window length, yield the sliding-window hashes and a mask of valid n-grams."""
    hashes = hash_uint64(symbols)
    has_letter = is_letter
    has_no_inner_space = np.ones(len(symbols), bool)
    yield hashes, has_letter
    for offset in range(1, LONGEST_NGRAM):
        hashes = hash_uint64(hashes[:-1] + symbols[offset:])
        has_letter = has_letter[:-1] | is_letter[offset:]
        has_no_inner_space = has_no_inner_space[:-1] & (
            offset == 1 or symbols[offset - 1 : -1] != _SPACE
        )
        yield hashes, has_no_inner_space & has_letter


def _normalise_code_points(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase letters and marks and replace the rest with spaces. Also return a letter mask."""
    counts = np.bincount(code_points)
    normalised = np.full(len(counts), _SPACE, np.uint32)
    is_letter = np.zeros(len(counts), bool)
    for code_point in np.flatnonzero(counts):
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            normalised[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    return normalised[code_points], is_letter[code_points]
