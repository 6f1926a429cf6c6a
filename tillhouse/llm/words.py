"""Splitting a batch of texts into hashed words, as arrays. This runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Arrays derived from a text are many times its size, so tasks work on this much text at a time.
SLICE_BYTES = 2**19

_HASH_BASE = 0x9E3779B97F4A7C15
_NON_WHITESPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
_ASCII_SYMBOLS_TO_SPACE = bytes(
    byte if byte >= 0x80 or bytes([byte]).isalnum() else 0x20 for byte in range(256)
)
_NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7F\p{L}\p{N}\p{M}]+"


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of some texts, which lie in `data` with a separator around each.

    Text `i` begins at byte `text_starts[i]` and has the words `offsets[i]` to `offsets[i + 1]`. Word
    `j` is `data[starts[j]:ends[j]]`, belongs to text `owners[j]` and has the hash `hashes[j]`.
    """

    data: bytes
    text_starts: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    hashes: np.ndarray


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Consecutive ranges of rows with about `SLICE_BYTES` of text each. No text is cut."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    cuts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES)) + 1
    return (
        slice(start, stop) for start, stop in pairwise([0, *cuts.tolist(), len(texts)])
    )


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """The bytes of each text; none for a null."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Words as written: whatever stands between ASCII white space."""
    return _tokenize(encode_utf8(texts), None)


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Runs of letters and digits in lower case. In `data` everything else has become a space."""
    return _tokenize(
        encode_utf8(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), _NON_ASCII_SYMBOL_PATTERN, " "
            )
        ),
        _ASCII_SYMBOLS_TO_SPACE,
    )


def _tokenize(texts: list[bytes], translation: bytes | None) -> TokenizedTexts:
    data = b"\n".join([b"", *texts, b""]).translate(translation)
    text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
    inside = np.frombuffer(data.translate(_NON_WHITESPACE_TABLE), np.bool_)
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    offsets = np.searchsorted(starts, text_starts)
    return TokenizedTexts(
        data,
        text_starts,
        offsets,
        starts,
        ends,
        offsets_to_parent_indices(offsets),
        _word_hashes(data, starts, ends),
    )


def _word_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash words eight bytes at a time; most need no more."""
    windows = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)

    def mixed(places: np.ndarray, limits: np.ndarray) -> np.ndarray:
        left = (limits - places).view(np.uint64)
        return mix64(
            (windows[places] << 64 - 8 * np.minimum(left, 8))
            + left * np.uint64(_HASH_BASE)
        )

    hashes = mixed(starts, ends)
    long = np.flatnonzero(ends - starts > 8)
    counts = (ends[long] - starts[long] - 1) // 8
    owners = np.repeat(long, counts)
    np.add.at(
        hashes,
        owners,
        mixed(starts[owners] + 8 * ranges(np.ones_like(counts), counts), ends[owners]),
    )
    return hashes


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each `values[start:end]`, from the prefix sums of a polynomial."""
    count = len(values)
    powers = np.cumprod(np.broadcast_to(np.uint64(_HASH_BASE), count + 1))
    sums = np.zeros(count + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=sums[1:])
    aligned = (
        (sums[ends] - sums[starts])
        * powers[count - starts]
        * np.uint64(pow(_HASH_BASE, -count, 2**64))
    )
    return mix64(aligned + (ends - starts).astype(np.uint64))


def shingles(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of `length` consecutive words, by its first word."""
    starts = np.arange(max(len(hashes) - length + 1, 0))
    return span_hashes(hashes, starts, starts + length)


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, with the finalising step of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element of some consecutive lists, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """`counts[i]` consecutive numbers from each `starts[i]`, in one array."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def count_pairs(
    owners: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of two arrays of 31-bit numbers, in order, and how often each occurs."""
    pairs = np.sort(owners.astype(np.int64) << 32 | values)
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    distinct = pairs[first]
    return distinct >> 32, distinct.astype(np.int32), np.diff(first, append=len(pairs))


def to_list_array(
    owners: np.ndarray, values: np.ndarray | pa.Array, count: int
) -> pa.ListArray:
    """`count` Arrow lists of `values`, whose `owners` are in order."""
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(owners, np.arange(count + 1)), pa.int32()), values
    )
