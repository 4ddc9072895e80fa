"""Brute-force reference implementations that share no code with the operators under test."""

import base64
import math
import os
import re
from collections.abc import Iterable, Sequence
from fractions import Fraction
from hashlib import sha256
from itertools import groupby
from pathlib import Path

import tiktoken
import xxhash
from tokenizers import Tokenizer

from tests.llm.corpus import Document

_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def load_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(tokenizer_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def load_reference_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def remove_repeated_spans(rows: list[Document], window: int) -> list[tuple]:
    """Return each row's id, removed spans and remaining bytes after substring deduplication."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_ids: dict[bytes, int] = {}
    for doc_id, data in texts:
        for start in range(len(data) - window + 1) if doc_id is not None else ():
            substring = data[start : start + window]
            min_doc_ids[substring] = min(min_doc_ids.get(substring, doc_id), doc_id)

    results = []
    for doc_id, data in texts:
        removal_mask = [False] * len(data)
        for start in range(len(data) - window + 1) if doc_id is not None else ():
            if min_doc_ids[data[start : start + window]] < doc_id:
                removal_mask[start : start + window] = [True] * window
        runs = groupby(range(len(data)), removal_mask.__getitem__)
        spans = [list(offsets) for is_removed, offsets in runs if is_removed]
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append((doc_id, [(span[0], span[-1] + 1) for span in spans], remaining))
    return results


def simhash(text: str | None, shingle_size: int = 4) -> int:
    """Return the unsigned 64-bit SimHash fingerprint."""
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
    shingles = (" ".join(words[start : start + shingle_size]) for start in starts)
    hashes = [xxhash.xxh64(shingle.encode(), 42).intdigest() for shingle in shingles]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def hamming_groups(fingerprints: Iterable[int], max_distance: int) -> list[set[int]]:
    """Group unsigned fingerprints into connected components by Hamming distance."""
    groups: list[set[int]] = []
    for fp in set(fingerprints):
        linked = [
            g
            for g in groups
            if any((fp ^ other).bit_count() <= max_distance for other in g)
        ]
        groups = [group for group in groups if group not in linked] + [
            {fp}.union(*linked)
        ]
    return groups


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_periodic_runs(words: Sequence, min_words: int) -> list[tuple[int, int, int]]:
    """Return the start, length and period of each run, checking every period at every word."""
    periods: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for is_match, pairs in groupby(a == b for a, b in zip(words, words[period:])):
            count = len(list(pairs))
            if is_match and count + period >= max(min_words, 2 * period):
                periods.setdefault((start, count + period), period)
            start += count
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def collapsed(words: Sequence[str], runs: Iterable[tuple[int, int, int]]) -> str:
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def compute_mix_targets(
    sizes: Sequence[int], weights: Sequence[int], budget_ratio: int, max_epochs: int
) -> list[float]:
    """Allocate the budget by weight, cap sources at ``max_epochs`` and redistribute the excess."""
    targets: dict[int, Fraction] = {}
    while True:
        active = [i for i, weight in enumerate(weights) if weight and i not in targets]
        budget = budget_ratio * sum(sizes) - sum(targets.values())
        shares = {
            i: Fraction(budget * weights[i], sum(weights[j] for j in active))
            for i in active
        }
        capped = {
            i: Fraction(max_epochs * sizes[i])
            for i in active
            if shares[i] > max_epochs * sizes[i]
        }
        if not capped:
            return [float((targets | shares).get(i, 0)) for i in range(len(sizes))]
        targets |= capped


def k_means(
    rows: Iterable[tuple], n_clusters: int, seed: int, n_rounds: int
) -> tuple[list, list]:
    """Return the centroids and each row's id, cluster and distance, using exact Python integers."""
    points = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in rows
    ]

    def sampling_key(row: tuple) -> tuple:
        return (
            sha256(f"{seed}:{'' if row[0] is None else row[0]}".encode()).hexdigest(),
            row[1],
        )

    def find_nearest(point: list[int]) -> tuple[int, int]:
        distances = [
            sum((a - b) ** 2 for a, b in zip(point, centroid)) for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    centroids = [point for _, point in sorted(points, key=sampling_key)[:n_clusters]]
    for _ in range(n_rounds):
        labels = [find_nearest(point)[0] for _, point in points]
        for cluster_id in set(labels):
            members = [
                point
                for (_, point), label in zip(points, labels)
                if label == cluster_id
            ]
            centroids[cluster_id] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    return centroids, [(vec_id, *find_nearest(point)) for vec_id, point in points]


def spark_hash(*values: bytes) -> int:
    """Compute Spark's signed ``xxhash64``, seeding each value's hash with the previous hash."""
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(value, state)
    return state - 2**64 * (state >= 2**63)


def little_endian(number: int, width: int = 8) -> bytes:
    return number.to_bytes(width, "little", signed=True)
