"""Encoding a batch of texts by encoding each distinct stretch of text once.

Tokenizers never join characters across certain boundaries, so a text can be
cut there, each distinct stretch ("unit") of a batch encoded once, and the
ids put back in place with array operations.  The cut is a character that
the texts do not hold.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CUT = "\x00"
# Units placed at a time; bounds the memory of the index arrays.
UNITS_AT_ONCE = 200_000
# Texts cut at a time, in bytes; bounds the copies that cutting makes.
BYTES_AT_ONCE = 4_000_000


def take_ragged(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray, pick: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the stretches ``flat[starts[i]:][:lengths[i]]`` for i in ``pick``.

    Also returns the running length after each stretch, with 0 in front.
    """
    sizes = lengths[pick]
    ends = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
    place = np.arange(ends[-1], dtype=np.int64)
    place += np.repeat(starts[pick] - ends[:-1], sizes)
    return flat[place], ends


def pack(lists: Iterable[list[int]], n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of ``n`` lists in one array, and the length of each list."""
    flat, lengths = array("I"), np.zeros(n, dtype=np.int64)
    for i, ids in enumerate(lists):
        flat.extend(ids)
        lengths[i] = len(ids)
    return np.frombuffer(flat, dtype=np.uint32) if flat else np.zeros(0, dtype=np.uint32), lengths


def encode_texts(
    texts: pa.Array,
    cut: Callable[[pa.Array], pa.Array],
    encode_units: Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (ids, ends) for consecutive runs of ``texts``.

    ``cut`` puts :data:`CUT` at the boundaries of each text, ``encode_units``
    gives (ids, starts, lengths) for the distinct units: all their ids, and
    where those of each unit stand.  ``ends`` holds 0 and then the end of
    each text within the ``ids`` yielded.  Null texts count as empty.
    """
    if not len(texts):
        return
    texts = pc.fill_null(texts, "")
    run = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)) // BYTES_AT_ONCE
    bounds = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(texts)]
    counts, coded = [], []
    for a, b in zip(bounds[:-1], bounds[1:]):
        pieces = pc.split_pattern(cut(texts.slice(a, b - a)), CUT)
        counts.append(np.diff(pieces.offsets.to_numpy()))
        coded.append(pieces.flatten().dictionary_encode())
    coded = pa.chunked_array(coded).unify_dictionaries()
    units = coded.chunk(0).dictionary
    index = np.concatenate([c.indices.to_numpy(zero_copy_only=False) for c in coded.chunks])
    offsets = np.concatenate(([0], np.cumsum(np.concatenate(counts), dtype=np.int64)))
    joined, starts, lengths = encode_units(units)
    del coded, units
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + UNITS_AT_ONCE, side="right")) - 1)
        ids, ends = take_ragged(joined, starts, lengths, index[offsets[first] : offsets[last]])
        yield ids, ends[offsets[first : last + 1] - offsets[first]]
        first = last
