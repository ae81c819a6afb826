"""Token ids in binary shards with a minimal perfect hash index.

:func:`write_token_files` makes two Parquet tables under one folder, so any
store that Spark can write will do:

* ``shards`` - one row per shard: the raw little-endian ids of many
  documents in ascending key order, where each document ends, and the
  shard's place in its part (the parts, too, are in ascending key order);
* ``index`` - one row per key bucket: a minimal perfect hash of the bucket's
  keys and, in hash order, a 32-bit fingerprint and the place of the first
  record of each key.

:func:`find_records` resolves keys in constant time each: bucket, hash slot,
fingerprint check, place.  The keys themselves are not stored in the index.
A null key is filed as the smallest 64-bit integer.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.llm.units import CUT, encode_texts, pack
from shoptrail.session import scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
SHARD_IDS = 2_000_000  # a shard is closed when it holds this many ids
BUCKET_KEYS = 20_000  # keys per index row, on average
NO_KEY = -(1 << 63)
WORDS_PER_CALL = 2_000  # words handed to the tokenizer at a time
# A word of Latin letters with the space before it.
SPACED_WORD = "^ [A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+$"
LETTER, SPACE = r"\p{L}", r"\s\p{Z}\x{85}\x1c-\x1f"

SHARD_SCHEMA = "part int, first_record long, first_id long, n_ids long, width int, ids binary, ends array<int>, keys array<long>"
INDEX_SCHEMA = "bucket long, level_sizes array<int>, levels binary, fingerprints binary, parts binary, records binary, repeats binary"


# --- encoding -----------------------------------------------------------------


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def _cut(texts: pa.Array) -> pa.Array:
    """Cut where the tokenizer always splits: before a space after a word, and between a letter and a sign."""
    words = pc.replace_substring_regex(texts, f"([^{SPACE}]) ", f"\\1{CUT} ")
    return pc.replace_substring_regex(words, f"({LETTER})([^{LETTER}{SPACE}{CUT}])", f"\\1{CUT}\\2")


def _encode_units(units: pa.Array, tokenizer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, starts, lengths) of distinct units.

    Words with a space before them stay apart when joined, so many are
    encoded in one call; each id comes with the number of its word.
    """
    joinable = pc.match_substring_regex(units, SPACED_WORD).to_numpy(zero_copy_only=False)
    words, others = np.flatnonzero(joinable), np.flatnonzero(~joinable)
    lengths = np.zeros(len(units), dtype=np.int64)
    found = []
    for first in range(0, len(words), WORDS_PER_CALL):
        here = words[first : first + WORDS_PER_CALL]
        coded = tokenizer.encode("".join(units.take(pa.array(here)).to_pylist()), add_special_tokens=False)
        found.append(np.array(coded.ids, dtype=np.uint32))
        lengths[here] = np.bincount(coded.word_ids, minlength=len(here))
    single = (tokenizer.encode(units[i].as_py(), add_special_tokens=False).ids for i in others.tolist())
    ids, lengths[others] = pack(single, len(others))
    order = np.concatenate([words, others])
    starts = np.zeros_like(lengths)
    starts[order] = np.cumsum(lengths[order]) - lengths[order]
    return np.concatenate([*found, ids]), starts, lengths


def encode(texts: pa.Array, tokenizer_file: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, ends) for runs of texts, as the tokenizer encodes them without adding special tokens.

    An added token that a text itself holds, such as an end mark, gets its
    own id, as the library does.
    """
    tokenizer = _tokenizer(tokenizer_file)
    texts = pc.fill_null(texts, "")
    whole = pc.match_substring(texts, CUT)  # texts that cannot be cut
    for token in tokenizer.get_added_tokens_decoder().values():
        whole = pc.or_(whole, pc.match_substring(texts, token.content))
    first = 0
    for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)).tolist():
        yield from encode_texts(texts.slice(first, i - first), _cut, lambda units: _encode_units(units, tokenizer))
        ids = tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids
        yield np.asarray(ids, dtype=np.uint32), np.array([0, len(ids)])
        first = i + 1
    yield from encode_texts(texts.slice(first), _cut, lambda units: _encode_units(units, tokenizer))


# --- writing ------------------------------------------------------------------


def _shards(tokenizer_file: str, end_id: int):
    """Turns key-ordered (key, text) batches of one partition into shard rows."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = 2 if max(_tokenizer(tokenizer_file).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        part = TaskContext.get().partitionId()
        keys: list[int] = []
        sizes: list[int] = []
        held: list[bytes] = []
        record = first_id = in_shard = 0

        def shard() -> pa.RecordBatch:
            row = {"part": part, "first_record": record, "first_id": first_id, "n_ids": in_shard, "width": width,
                   "ids": b"".join(held), "ends": np.cumsum(sizes).tolist(), "keys": list(keys)}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("part", pa.int32()), ("first_record", pa.int64()), ("first_id", pa.int64()), ("n_ids", pa.int64()),
                ("width", pa.int32()), ("ids", pa.binary()), ("ends", pa.list_(pa.int32())), ("keys", pa.list_(pa.int64()))]))

        for batch in batches:
            names, at = batch.column(0).to_pylist(), 0
            for ids, ends in encode(batch.column(1), tokenizer_file):
                # Each document's end id goes in behind its own ids.
                data = np.insert(ids, ends[1:], end_id).astype(f"<u{width}")
                bounds = ends + np.arange(len(ends))
                for i in range(len(bounds) - 1):
                    held.append(data[bounds[i] : bounds[i + 1]].tobytes())
                    sizes.append(int(bounds[i + 1] - bounds[i]))
                    keys.append(names[at])
                    in_shard += sizes[-1]
                    at += 1
                    if in_shard >= SHARD_IDS:
                        yield shard()
                        record, first_id, in_shard = record + len(keys), first_id + in_shard, 0
                        keys.clear(), sizes.clear(), held.clear()
        if keys:
            yield shard()

    return write


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = 2,
                      key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text (null: empty), append ``end_id`` and write shards and index to ``path``.

    Records are in ascending order of the integer key, null first; repeated
    keys keep one record each, side by side.  Empty input gives empty tables.
    """
    spark = docs.sparkSession
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInArrow(_shards(tokenizer_file, end_id), SHARD_SCHEMA).write.parquet(f"{path}/shards")
    records = spark.read.parquet(f"{path}/shards").select("part", "first_record", F.posexplode("keys").alias("place", "key"))
    first = records.groupBy("key").agg(F.min(F.struct("part", (F.col("first_record") + F.col("place")).alias("record"))).alias("at"),
                                       F.count(F.lit(1)).alias("repeats"))
    buckets = -(-max(1, docs.count()) // BUCKET_KEYS)
    placed = first.select(_bucket(F.col("key"), buckets).alias("bucket"), "key", "at.part", "at.record", "repeats")
    placed.groupBy("bucket").applyInPandas(_index_row, INDEX_SCHEMA).withColumn("buckets", F.lit(buckets)).write.parquet(f"{path}/index")


# --- minimal perfect hash -------------------------------------------------------


def _bucket(key, buckets: int):
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("long")


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """One-to-one scrambling of 64-bit keys (so distinct keys stay distinct)."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15) & (2**64 - 1))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def build_hash(keys: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Bit arrays that place distinct keys one to one on 0 .. n-1.

    On each level the keys that fall alone on a bit take it; the others go
    on to the next level.  A key's slot is the number of bits set before its own.
    """
    sizes, bits = [], []
    while len(keys):
        size = 2 * len(keys) + 1
        at = (_mixed(keys, len(sizes) + 1) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        bits.append(alone)
        keys = keys[~alone[at]]
    return sizes, np.concatenate(bits) if bits else np.zeros(0, dtype=bool)


def hash_slots(keys: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """Slot of each key, or -1 for keys that no level holds."""
    rank = np.cumsum(bits) - 1
    slots = np.full(len(keys), -1, dtype=np.int64)
    left, base = np.arange(len(keys)), 0
    for level, size in enumerate(sizes):
        at = base + (_mixed(keys[left], level + 1) % np.uint64(size)).astype(np.int64)
        hit = bits[at]
        slots[left[hit]] = rank[at[hit]]
        left, base = left[~hit], base + size
    return slots


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (_mixed(keys, 0) >> np.uint64(32)).astype("<u4")


def _index_row(rows: pd.DataFrame) -> pd.DataFrame:
    keys = rows["key"].to_numpy()
    sizes, bits = build_hash(keys)
    order = np.argsort(hash_slots(keys, sizes, bits))
    column = lambda name, kind: rows[name].to_numpy()[order].astype(kind).tobytes()
    return pd.DataFrame([{
        "bucket": rows["bucket"].iloc[0], "level_sizes": sizes, "levels": np.packbits(bits).tobytes(),
        "fingerprints": _fingerprint(keys)[order].tobytes(), "parts": column("part", "<i4"),
        "records": column("record", "<i8"), "repeats": column("repeats", "<i8"),
    }])


# --- reading --------------------------------------------------------------------


def _look_up(asked: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    keys = asked["key"].to_numpy()
    if not len(keys) or not len(index):
        return pd.DataFrame({"key": [], "part": [], "record": [], "repeats": []})
    row = index.iloc[0]
    sizes = list(row["level_sizes"])
    slots = hash_slots(keys, sizes, np.unpackbits(np.frombuffer(row["levels"], np.uint8), count=sum(sizes)).astype(bool))
    read = lambda name, kind: np.frombuffer(row[name], kind)[slots]
    known = (slots >= 0) & (read("fingerprints", "<u4") == _fingerprint(keys))
    return pd.DataFrame({"key": keys, "part": read("parts", "<i4"), "record": read("records", "<i8"), "repeats": read("repeats", "<i8")})[known]


def find_records(keys: DataFrame, path: str, key: str = "doc_id") -> DataFrame:
    """Where each distinct key of ``keys`` is stored: ``key, part, record``, one row per record.

    Unknown keys have no row (but for one in 2^32 whose fingerprint agrees by chance).
    """
    index = keys.sparkSession.read.parquet(f"{path}/index")
    head = index.select("buckets").first()
    asked = keys.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key")).distinct()
    asked = asked.withColumn("bucket", _bucket(F.col("key"), head["buckets"] if head else 1))
    found = asked.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInPandas(_look_up, "key long, part int, record long, repeats long")
    return found.select("key", "part", F.explode(F.sequence("record", F.col("record") + F.col("repeats") - 1)).alias("record"))


def _unpacked(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        keys, widths, packed = batch.columns
        ids = [np.frombuffer(x, f"<u{width}").astype(np.int32) for x, width in zip(packed.to_pylist(), widths.to_pylist())]
        yield pa.RecordBatch.from_arrays([keys, pa.array(ids, pa.list_(pa.int32()))], ["key", "ids"])


def fetch_ids(keys: DataFrame, path: str, key: str = "doc_id") -> DataFrame:
    """Stored ids of the documents with the given keys: ``key, ids``, one row per record.

    The index names each record's place, and the shard's offsets cut its
    bytes out; other documents are not decoded.
    """
    found = find_records(keys, path, key)
    shards = keys.sparkSession.read.parquet(f"{path}/shards").select(F.col("part").alias("_part"), "first_record", "width", "ids", "ends")
    place = F.col("record") - F.col("first_record")
    here = found.join(shards, (F.col("part") == F.col("_part")) & (place >= 0) & (place < F.size("ends")))
    begin, end = F.coalesce(F.get("ends", (place - 1).cast("int")), F.lit(0)), F.get("ends", place.cast("int"))
    cut = F.substring(F.col("ids"), begin * F.col("width") + 1, (end - begin) * F.col("width"))
    return here.select("key", "width", cut.alias("ids")).mapInArrow(_unpacked, "key long, ids array<int>")


def _digests(shards: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in shards:
        for row in batch.to_pylist():
            ids = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4")
            ends = np.concatenate(([0], np.asarray(row["ends"], dtype=np.int64)))
            n = len(ends) - 1
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(n, row["part"], np.int32)), pa.array(row["first_record"] + np.arange(n)),
                pa.array(row["first_id"] + ends[:-1]), pa.array(np.diff(ends)),
                pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64()),
            ], ["part", "record", "in_part", "n_tokens", "ids_crc32"])


def record_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per record of the shards: ``part, record, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all records before it; the checksum covers
    its ids as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.parquet(f"{path}/shards")
    totals = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))  # one row per written partition
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    read = shards.select("part", "first_record", "first_id", "width", "ids", "ends").mapInArrow(
        _digests, "part int, record long, in_part long, n_tokens long, ids_crc32 long")
    return read.join(starts, "part").select("part", "record", (F.col("before") + F.col("in_part")).alias("start"), "n_tokens", "ids_crc32")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ``documents`` as token files and describe each document as read back through the index."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    path = scratch_path(spark, "tokens")
    write_token_files(docs, path)
    found = find_records(docs, path)
    return found.join(record_digests(spark, path), ["part", "record"]).select(
        F.when(F.col("key") != NO_KEY, F.col("key")).alias("doc_id"), "start", "n_tokens", "ids_crc32")
