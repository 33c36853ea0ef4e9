"""Texts as numbered words, so that whole batches can be compared with numpy.

Many texts are joined into one long string, cut at white space and numbered by
Arrow in a single pass. Number 0 marks the ends of texts, or of other stretches
that no window of words may cross. Written to a table, the numbers take about a
third of the space of the texts.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A byte that no UTF-8 text contains; a word of its own between two stretches.
BREAK = b" \xff "
# Work on hashes is dealt out in ranges, to each of which about so many words of the input belong.
RANGE_WORDS = 1_000_000


def _split(data: bytes) -> pa.Array:
    offsets = pa.py_buffer(np.array([0, len(data)], np.int64))
    return pc.ascii_split_whitespace(pa.Array.from_buffers(pa.large_string(), 1, [None, offsets, pa.py_buffer(data)])).flatten()


def numbered(stretches: bytes) -> tuple[np.ndarray, pa.Array]:
    """Numbers and distinct words of ``stretches`` joined by ``BREAK``.

    Number n > 0 stands for the word at n - 1. A break is put before the first
    stretch and after the last. Words are cut at ASCII white space.
    """
    found = _split(b"".join([b"\xff ", stretches, b" \xff"])).dictionary_encode()
    return found.indices.to_numpy(), found.dictionary[1:]


def packed(numbers: np.ndarray, words: pa.Array) -> tuple[bytes, bytes]:
    """Both as compressed bytes, each after its plain length."""
    text = " ".join(words.to_pylist()).encode()
    return tuple(len(b).to_bytes(8, "little") + pa.compress(b, "zstd", asbytes=True)
                 for b in (numbers.astype(np.int32).tobytes(), text))


def unpacked(numbers: bytes, words: bytes) -> tuple[np.ndarray, pa.Array]:
    """The inverse of :func:`packed`."""
    plain = [pa.decompress(b[8:], int.from_bytes(b[:8], "little"), "zstd", asbytes=True) if b[:8].strip(b"\0") else b""
             for b in (numbers, words)]
    return np.frombuffer(plain[0], np.int32), _split(plain[1]) if plain[1] else pa.array([], pa.large_string())


def word_hashes(words: pa.Array, seed: int = 0) -> np.ndarray:
    """A 64-bit hash for every number: 0 for breaks, then those of the words."""
    from xxhash import xxh64_intdigest

    return np.fromiter(map(xxh64_intdigest, ["", *words.to_pylist()], repeat(seed)), np.uint64, len(words) + 1)


def mixed(left: np.ndarray, right: np.ndarray, factor: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """Hashes of two neighbouring stretches made into one; the order counts."""
    out = left >> np.uint64(32)
    out ^= left
    out *= np.uint64(factor)
    out += right
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out


def window_hashes(hashes: np.ndarray, size: int, factor: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """The hash of the ``size`` words from each position on, built by doubling."""
    done, length, power, width = None, 0, hashes, 1
    while width <= size:
        if size & width:
            n = len(hashes) - length - width + 1
            if n <= 0:
                return np.empty(0, np.uint64)
            done = power[:n] if done is None else mixed(done[:n], power[length:length + n], factor)
            length += width
        if len(power) <= width:
            return done if length == size else np.empty(0, np.uint64)
        power, width = mixed(power[:-width], power[width:], factor), 2 * width
    return done


def hash_ranges(names: np.ndarray, bits: int) -> list[tuple[int, int, int]]:
    """``(range, from, to)``, the slices of sorted hashes that agree in their first ``bits`` bits."""
    if not len(names):
        return []
    of = (names >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(names), np.int64)
    starts = np.flatnonzero(np.diff(of, prepend=-1))
    return list(zip(of[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(of)]))
