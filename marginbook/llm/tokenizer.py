"""Token ids by a file of the ``tokenizers`` library."""

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from marginbook.llm.arrays import (
    binary_array,
    to_bytes_and_offsets,
    list_array,
    lengths_to_offsets,
)
from marginbook.llm.vocabulary import SPLIT_PATTERN, build_tiktoken_encoding

#: The bytes that byte-level vocabularies spell as themselves. The others follow from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
#: tiktoken's regular expressions overflow their stack on runs of about a million characters.
_MAX_TIKTOKEN_INPUT_LENGTH = 2**19
_SPACE = ord(" ")
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class TokenizerFile:
    """A tokenizer definition that is read once and can be sent to tasks.

    No special tokens are added, and their names within a text are ordinary text.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text("utf-8")
        self._ranks = _extract_bpe_ranks(json.loads(self._definition))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each of some texts, none of which is null.

        In plain byte-level BPE a space after a word always starts a new piece. So the texts are cut
        there, and only the distinct words are encoded, by tiktoken. That gives the same ids
        several times as fast.
        """
        if not self._ranks:
            return pa.array(map(self._encode_one, texts.to_pylist()), _TOKEN_IDS_TYPE)
        data, offsets = to_bytes_and_offsets(texts)
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[1:-1] = (data[1:] == _SPACE) & _is_visible_ascii(data[:-1])
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        coded = binary_array(data, cuts).view(pa.string()).dictionary_encode()
        by_word = self._encode_words(coded.dictionary).take(coded.indices)
        firsts = np.searchsorted(cuts, offsets)
        return list_array(by_word.values, by_word.offsets.to_numpy()[firsts])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Words from the middle of a text can follow one another, and so share a single call."""
        data, offsets = to_bytes_and_offsets(words)
        is_inner = (data[offsets[:-1]] == _SPACE) & _is_visible_ascii(
            data[offsets[1:] - 1]
        )
        is_inner &= np.diff(offsets) <= _MAX_TIKTOKEN_INPUT_LENGTH
        joined, bounds = to_bytes_and_offsets(words.filter(is_inner))
        ids = self._encoding.encode_to_numpy(
            joined.tobytes().decode(), disallowed_special=()
        )
        firsts = np.searchsorted(lengths_to_offsets(self._token_lengths[ids]), bounds)

        inner = list_array(ids.astype(np.int32), firsts)
        outer = pa.array(
            map(self._encode_one, words.filter(~is_inner).to_pylist()), _TOKEN_IDS_TYPE
        )
        places = (
            np.where(is_inner, np.cumsum(is_inner), len(inner) + np.cumsum(~is_inner))
            - 1
        )
        return pa.concat_arrays([inner, outer]).take(places)

    def _encode_one(self, text: str) -> list[int]:
        if self._ranks and len(text) <= _MAX_TIKTOKEN_INPUT_LENGTH:
            return self._encoding.encode_ordinary(text)
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    @cached_property
    def _token_lengths(self) -> np.ndarray:
        return np.bincount(
            list(self._ranks.values()), list(map(len, self._ranks))
        ).astype(np.int32)

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return build_tiktoken_encoding(self._ranks, SPLIT_PATTERN)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _is_visible_ascii(data: np.ndarray) -> np.ndarray:
    """Whether each byte is a printable ASCII character, and so surely not part of white space."""
    return (data > _SPACE) & (data < 0x7F)


def _extract_bpe_ranks(definition: dict) -> dict[bytes, int] | None:
    """Each token's id, if the file is GPT-2 style BPE whose ids follow the order of its merges."""
    model = definition["model"]
    splitter = definition["pre_tokenizer"] or {}
    extras = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    is_plain = (
        model.get("type") == "BPE"
        and not any(map(model.get, extras))
        and not definition["normalizer"]
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and all(token["special"] for token in definition["added_tokens"])
    )
    if not is_plain:
        return None
    others = [value for value in range(256) if value not in _PRINTABLE_BYTES]
    byte_of = {chr(value): value for value in _PRINTABLE_BYTES}
    byte_of |= {chr(0x100 + place): value for place, value in enumerate(others)}
    merged = ["".join(parts).replace(" ", "") for parts in model["merges"]]
    ids = [model["vocab"][token] for token in merged]
    if ids != sorted(set(ids)) or not byte_of.keys() <= model["vocab"].keys():
        return None
    return {
        bytes(map(byte_of.get, token)): model["vocab"][token]
        for token in (*byte_of, *merged)
    }
