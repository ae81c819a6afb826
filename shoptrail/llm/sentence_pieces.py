"""SentencePiece encoding and decoding with a shared-prefix Viterbi pass.

The distinct marked words of a batch are sorted, which lays them out as the
depth-first walk of a trie, and one forward pass runs along it: the state
reached after a prefix is kept and reused by every later word that starts
with it.

The vocabulary is of the byte-pair kind, whose encoding is fixed by merge
order and not by a sum of scores.  Each prefix then has exactly one
surviving path: the piece that ends there and that merging would leave
standing next to the piece before it.  So the forward state is that last
piece, and a step to a piece is allowed when merging the two neighbours
gives the same two neighbours back.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.memory import released
from shoptrail.llm.units import CUT, encode_texts, pack, take_ragged

MARK = "▁"  # stands for a space inside pieces
MODEL_FILE = "piece_bpe_32k.model"
# Neighbour checks remembered by a Python worker before it starts afresh.
MAX_REMEMBERED = 400_000
# Sorted words held as Python strings at a time.
WORDS_AT_ONCE = 20_000


class PieceModel:
    """Vocabulary of a byte-pair SentencePiece model with byte fallback."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.vocab_size())
        self.pieces = [model.id_to_piece(i) for i in ids]
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self.ids = {self.pieces[i]: i for i in ids if i not in special}
        self.score = {i: model.get_score(i) for i in self.ids.values()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.longest = max(map(len, self.ids))
        if any(MARK in p.lstrip(MARK) or "\n" in p or CUT in p for p in self.ids):
            raise ValueError("pieces that span words or lines are not supported")
        value = {i: bytes([b]) for b, i in enumerate(self.bytes)}
        raw = [value.get(i, b"" if i in special else self.pieces[i].replace(MARK, " ").encode()) for i in ids]
        self.raw = np.frombuffer(b"".join(raw), dtype=np.uint8)
        self.raw_lengths = np.array([len(x) for x in raw], dtype=np.int64)
        self.raw_starts = np.cumsum(self.raw_lengths) - self.raw_lengths
        self._stable: dict[int, bool] = {}  # by left << 20 | right

    def merge(self, text: str) -> list[str]:
        """Merge neighbours by best score, leftmost first, until none can merge."""
        parts = list(text)
        while True:
            best = None
            for i in range(len(parts) - 1):
                piece = self.ids.get(parts[i] + parts[i + 1])
                if piece is not None and (best is None or self.score[piece] > best[0]):
                    best = (self.score[piece], i)
            if best is None:
                return parts
            i = best[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def stable(self, left: int, right: int) -> bool:
        """Whether merging leaves ``left`` followed by ``right`` as they are."""
        known = self._stable.get(left << 20 | right)
        if known is None:
            if len(self._stable) >= MAX_REMEMBERED:
                self._stable.clear()
            a, b = self.pieces[left], self.pieces[right]
            known = self._stable[left << 20 | right] = self.merge(a + b) == [a, b]
        return known

    def encode_words(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Ids of each marked word; ``words`` come sorted.  Characters without a piece become their UTF-8 bytes."""
        ids, longest, remembered = self.ids, self.longest, self._stable
        before = ""
        # last[i]: the piece that ends after i characters (-1: a character without a piece); back[i]: where it begins.
        last, back = [-1], [0]
        for word in words:
            shared = 0
            for x, y in zip(before, word):
                if x != y:
                    break
                shared += 1
            del last[shared + 1 :], back[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                piece, start = -1, end - 1
                for begin in range(end - 1, max(-1, end - longest - 1), -1):
                    here = ids.get(word[begin:end])
                    if here is None:
                        continue
                    left = last[begin]
                    if begin and left >= 0:
                        good = remembered.get(left << 20 | here)
                        if not (self.stable(left, here) if good is None else good):
                            continue
                    piece, start = here, begin
                    break
                last.append(piece)
                back.append(start)
            out: list[int] = []
            end = len(word)
            while end:
                if last[end] >= 0:
                    out.append(last[end])
                else:
                    out.extend(self.bytes[b] for b in reversed(word[end - 1].encode()))
                end = back[end]
            out.reverse()
            yield out
            before = word

    def encode_units(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, starts, lengths) of distinct marked words, walked in sorted order a slice at a time."""
        order = pc.sort_indices(words)
        slices = (words.take(order.slice(i, WORDS_AT_ONCE)).to_pylist() for i in range(0, len(order), WORDS_AT_ONCE))
        ids, sizes = pack(self.encode_words(chain.from_iterable(slices)), len(order))
        starts, lengths = np.zeros_like(sizes), np.zeros_like(sizes)
        starts[order.to_numpy()], lengths[order.to_numpy()] = np.cumsum(sizes) - sizes, sizes
        return ids, starts, lengths

    def cut(self, texts: pa.Array) -> pa.Array:
        """Mark spaces, put one in front of each text and cut before words and after line ends."""
        marked = pc.replace_substring(texts, "\n", "\n" + CUT)
        marked = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", marked, ""))
        return pc.replace_substring(pc.replace_substring_regex(marked, f"([^ {CUT}{MARK}]) ", f"\\1{CUT} "), " ", MARK)

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids, ends) for runs of texts.  Texts with a NUL character, the cut mark, are encoded whole."""
        held = pc.match_substring(pc.fill_null(texts, ""), CUT)
        if not pc.any(held).as_py():
            yield from encode_texts(texts, self.cut, self.encode_units)
            return
        for text in pc.fill_null(texts, "").to_pylist():
            ids = next(self.encode_words([MARK + text.replace(" ", MARK)])) if text else []
            yield np.asarray(ids, dtype=np.uint32), np.array([0, len(ids)])

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """Texts of the id runs that ``ends`` delimits; the space put in front is taken off."""
        raw, at = take_ragged(self.raw, self.raw_starts, self.raw_lengths, ids)
        data, at = raw.tobytes(), at[ends]
        return [data[a:b].decode("utf-8", "replace").removeprefix(" ") for a, b in zip(at[:-1], at[1:])]


@lru_cache(maxsize=2)
def load(model_file: str) -> PieceModel:
    """The model, read once per Python process."""
    return PieceModel(model_file)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", model_file: str | None = None) -> DataFrame:
    """Piece ids of every text, decoded again to check them.

    Returns the key column under its own name, ``ids`` (array<int>),
    ``n_ids`` and ``round_trip``: whether decoding gives the text back.  That fails only for
    texts holding the mark character itself, which decodes as a space.
    Null and empty texts have no ids.  One row per input row, repeats and
    null keys included; other columns are ignored.
    """
    model_file = model_file or default_model()
    kind = docs.schema[key].dataType.simpleString()

    @released
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load(model_file)
        for batch in batches:
            keys, texts = batch.column(0), pc.fill_null(batch.column(1), "")
            first = 0
            for ids, ends in model.encode(texts):
                n = len(ends) - 1
                back = pa.array(model.decode(ids, ends), pa.string())
                same = pc.equal(back, texts.slice(first, n).cast(pa.string()))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [keys.slice(first, n), lists, pa.array(np.diff(ends), pa.int64()), same], ["key", "ids", "n_ids", "round_trip"]
                )
                first += n

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        encode, f"key {kind}, ids array<int>, n_ids long, round_trip boolean"
    ).withColumnRenamed("key", key)


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every whole text of ``documents``."""
    return encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
