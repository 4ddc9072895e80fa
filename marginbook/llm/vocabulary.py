"""A byte-level BPE vocabulary that encodes pre-tokenised pieces in batches."""

import base64
from functools import cached_property
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

from marginbook.llm.arrays import (
    to_bytes_and_offsets,
    list_array,
    lengths_to_offsets,
    spans,
)

#: The pre-tokeniser of the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_MERGE = np.iinfo(np.int32).max
#: Vectorised merging is quadratic in piece length, so longer pieces fall back to tiktoken.
_MAX_VECTORIZED_LENGTH = 48


class Vocabulary:
    """BPE tokens with their ranks, which are also their ids, and a pre-tokenisation pattern.

    The pattern must match every character and must not use lookbehind. ``tokens`` holds the bytes
    for each id, or null where the ranks have a gap.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        self._too_new = _alphanumerics_unknown_to_tiktoken()
        self._byte_ids = np.array([ranks[bytes([value])] for value in range(256)])
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )
        merges = {
            ranks[token[:split_at]] << 32 | ranks[token[split_at:]]: rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        self._merged = np.array([*merges.values(), _NO_MERGE])

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a local rank file with a base64-encoded token and its rank on each line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def split(self, text: str) -> pa.BinaryArray:
        """Pre-tokenise text into pieces. Tokens never cross a piece boundary."""
        if text.isascii() or self._too_new.isdisjoint(text):
            return pa.array(self._pattern.findall(text), pa.binary())
        masked = "".join("\ufffd" if char in self._too_new else char for char in text)
        bounds = accumulate(map(len, self._pattern.findall(masked)), initial=0)
        return pa.array(
            [text[start:end] for start, end in pairwise(bounds)], pa.binary()
        )

    def encode(self, pieces: pa.BinaryArray, offsets: np.ndarray) -> pa.ListArray:
        """Return the token ids for each row of pieces, encoding each distinct piece only once."""
        dict_encoded = pieces.dictionary_encode()
        ids_by_piece = self._encode_each(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return list_array(ids_by_piece.values, ids_by_piece.offsets.to_numpy()[offsets])

    def _encode_each(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Encode each piece by merging its byte ids in place in its slice of a shared buffer."""
        data, offsets = to_bytes_and_offsets(pieces)
        ids = self._byte_ids[data]
        starts = offsets[:-1]
        lengths = np.diff(offsets)

        exact_match_ids = pc.index_in(pieces, self.tokens).fill_null(-1).to_numpy()
        is_token = exact_match_ids >= 0
        ids[starts[is_token]], lengths[is_token] = exact_match_ids[is_token], 1
        for row in np.flatnonzero(lengths > _MAX_VECTORIZED_LENGTH):
            merged = self._unsplit_encoding.encode_ordinary(
                pieces[row].as_py().decode()
            )
            ids[starts[row] : starts[row] + len(merged)], lengths[row] = merged, len(
                merged
            )
        for width in range(_MAX_VECTORIZED_LENGTH, 1, -1):
            rows = np.flatnonzero(lengths == width)
            lengths[rows] -= self._merge_best_pairs(
                ids, starts[rows, None] + np.arange(width)
            )
        return list_array(
            ids[spans(starts, lengths)].astype(np.int32), lengths_to_offsets(lengths)
        )

    def _merge_best_pairs(self, ids: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Merge the lowest-rank pair in each row of ``ids[indices]``; return a merged-row mask."""
        left = ids[indices[:, :-1]]
        right = ids[indices[:, 1:]]
        pair_indices = self._pairs.get_indexer((left << 32 | right).ravel())
        ranks = self._merged[pair_indices].reshape(left.shape)
        merge_positions = ranks.argmin(axis=1, keepdims=True)
        min_ranks = np.take_along_axis(ranks, merge_positions, axis=1)
        merged_ids = np.where(np.arange(left.shape[1]) < merge_positions, left, right)
        np.put_along_axis(merged_ids, merge_positions, min_ranks, axis=1)
        has_merged = min_ranks[:, 0] != _NO_MERGE
        ids[indices[has_merged, :-1]] = merged_ids[has_merged]
        return has_merged

    @cached_property
    def _unsplit_encoding(self) -> tiktoken.Encoding:
        return build_tiktoken_encoding(self._ranks, r"(?s).+")


def build_tiktoken_encoding(ranks: dict[bytes, int], pattern: str) -> tiktoken.Encoding:
    """Build a tiktoken encoding with no special tokens. It skips text not matching ``pattern``."""
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def _alphanumerics_unknown_to_tiktoken() -> frozenset[str]:
    """Return the alphanumerics that tiktoken treats as symbols, as its Unicode tables lack them."""
    all_chars = np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    alphanumerics = "".join(regex.findall(r"[\p{L}\p{N}]+", all_chars))
    symbol_encoding = build_tiktoken_encoding(
        {bytes([value]): value for value in range(256)}, r"[^\p{L}\p{N}]"
    )
    return frozenset(bytes(symbol_encoding.encode_ordinary(alphanumerics)).decode())
