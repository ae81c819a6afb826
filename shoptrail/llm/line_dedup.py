"""Deleting runs of lines that already stand in an earlier document.

Lines are hashed.  Every window of consecutive lines that together reach
``RUN_WORDS`` words picks one line, the longest and then the one with the
smallest hash, as its fingerprint.  The choice depends on the window alone,
so two copies of a run pick the same lines, and only windows around a
fingerprint that stands twice can be repeated.

These windows are compared as a whole.  The shortest window from each line on
and the shortest one up to each line together cover every run of enough
words, so a line is deleted exactly when one of its windows stands earlier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.memory import released
from shoptrail.llm.spans import computed_once
from shoptrail.llm.text import word_count
from shoptrail.session import materialize

RUN_WORDS = 50
NO_KEY = -(1 << 63)
_BASE = 0x9E3779B97F4A7C15
_LINES_AT_ONCE = 500_000  # lines whose windows are made together, but for longer texts


def _line_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` with at most ``_LINES_AT_ONCE`` lines, or one longer text."""
    ends = np.cumsum(pc.list_value_length(batch.column("hashes")).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(ends):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + _LINES_AT_ONCE, side="right")))
        yield batch.slice(first, last - first)
        first = last


def fingerprints(hashes: np.ndarray, words: np.ndarray, run_words: int = RUN_WORDS) -> list[int]:
    """Positions picked by the windows: the shortest run of ``run_words`` words from each line on."""
    picked: list[int] = []
    end = total = 0
    best = -1
    for start in range(len(hashes)):
        while end < len(hashes) and total < run_words:
            total += int(words[end])
            if best < start or (words[end], -hashes[end]) >= (words[best], -hashes[best]):
                best = end
            end += 1
        if total < run_words:
            break
        if not picked or picked[-1] != best:
            picked.append(best)
        total -= int(words[start])
        if best == start and start + 1 < end:
            best = max(range(start + 1, end), key=lambda i: (words[i], -hashes[i], i))
    return picked


def windows(hashes: np.ndarray, words: np.ndarray, texts: np.ndarray, run_words: int = RUN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First line, end and hash of the shortest windows of ``run_words`` words from each line on and up to each line.

    The lines of many texts stand in a row; text i has those from ``texts[i]``
    to ``texts[i + 1]``, and no window reaches over its ends.
    """
    total = np.concatenate(([0], np.cumsum(words, dtype=np.int64)))
    line, size = np.arange(len(words)), np.diff(texts)
    until = np.searchsorted(total, total[:-1] + run_words)
    down = until <= np.repeat(texts[1:], size)
    since = np.searchsorted(total, total[1:] - run_words, side="right") - 1
    up = since >= np.repeat(texts[:-1], size)
    both = np.concatenate((np.stack([line[down], until[down]]), np.stack([since[up], line[up] + 1])), axis=1)
    start, end = np.divmod(np.unique(both[0] * (len(words) + 1) + both[1]), len(words) + 1)
    # A polynomial of the line hashes, the same wherever the window stands.
    power = np.cumprod(np.full(len(words), _BASE, dtype=np.uint64), dtype=np.uint64)
    back = np.cumprod(np.full(len(words), pow(_BASE, -1, 1 << 64), dtype=np.uint64), dtype=np.uint64)
    summed = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(hashes.view(np.uint64) * power, dtype=np.uint64)))
    return start, end, ((summed[end] - summed[start]) * back[start]).view(np.int64)


def covered(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Numbers of all lines in the given windows."""
    change = np.zeros(int(ends.max()) + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.subtract.at(change, ends, 1)
    return np.flatnonzero(np.cumsum(change)).astype(np.int32)


def _repeats(docs: DataFrame, run_words: int) -> DataFrame:
    """``key, digest, repeated``: the line numbers to delete in each document that has any."""
    lines = computed_once(docs, F.col("key"), F.col("digest"), F.split("text", "\n", -1).alias("lines"))
    lines = lines.select("key", "digest", F.transform("lines", lambda x: F.xxhash64(x)).alias("hashes"), F.transform("lines", lambda x: word_count(x).cast("int")).alias("words"))
    lines = materialize(lines.dropDuplicates(["key", "digest"]))

    @F.pandas_udf("array<int>")
    def pick(hashes: pd.Series, words: pd.Series) -> pd.Series:
        return pd.Series([fingerprints(h, w, run_words) for h, w in zip(hashes, words)], dtype=object)

    picked = lines.select("key", "digest", "hashes", F.explode(pick("hashes", "words")).alias("at")).select("key", "digest", "at", F.get("hashes", F.col("at")).alias("line"))
    again = picked.groupBy("line").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("line")
    near = picked.join(again, "line").groupBy("key", "digest").agg(F.collect_set("at").alias("near"))

    @released
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _line_slices(whole)):
            key, digest, hashes, words, near = batch.columns
            texts = hashes.offsets.to_numpy().astype(np.int64)
            texts -= texts[0]
            start, end, window = windows(hashes.flatten().to_numpy(), words.flatten().to_numpy(), texts, run_words)
            marks = np.zeros(texts[-1] + 1, dtype=np.int64)
            marks[np.repeat(texts[:-1], np.diff(near.offsets.to_numpy())) + near.flatten().to_numpy() + 1] = 1
            marks = np.cumsum(marks)
            kept = marks[end] > marks[start]
            start, end, window = start[kept], end[kept], window[kept]
            text = np.searchsorted(texts, start, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [key.take(pa.array(text)), digest.take(pa.array(text)), pa.array(window), *[pa.array((x - texts[text]).astype(np.int32)) for x in (start, end)]],
                ["key", "digest", "window", "start", "end"])

    placed = materialize(lines.join(near, ["key", "digest"]).select("key", "digest", "hashes", "words", "near").mapInArrow(
        place, "key long, digest long, window long, start int, end int"))
    here = F.struct("key", "digest", "start")
    first = placed.groupBy("window").agg(F.min(here).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    met = placed.join(first, "window").where(here != F.col("first"))

    @F.pandas_udf("array<int>")
    def cover(starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([covered(a, b) for a, b in zip(starts, ends)], dtype=object)

    # Both lists are filled from the same rows in the same order.
    spans = met.groupBy("key", "digest").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    return spans.select("key", "digest", cover("starts", "ends").alias("repeated"))


def delete_repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", run_words: int = RUN_WORDS) -> DataFrame:
    """Delete every run of whole lines with ``run_words`` words or more that stands earlier.

    Earlier means in a document with a smaller key, or further up in the same
    one; null keys come first.  Returns ``row`` (the input row as a struct),
    ``text`` without the deleted lines and ``deleted``, their number.  A null
    text stays null.  Rows that repeat both key and text are one document
    and are treated alike.
    """
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"), F.xxhash64(text).alias("digest"), F.col(text).alias("text"))
    repeats = _repeats(rows.where(F.col("text").isNotNull()).select("key", "digest", "text"), run_words)
    marked = rows.join(repeats, ["key", "digest"], "left")
    split = computed_once(marked, F.col("row"), F.col("text"), F.col("repeated"), F.when(F.col("repeated").isNotNull(), F.split("text", "\n", -1)).alias("lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("repeated"))
    left = F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    return split.select("row", F.when(F.col("repeated").isNull(), F.col("text")).otherwise(left).alias("text"), F.coalesce(F.size("repeated"), F.lit(0)).alias("deleted"))


def without_repeated_runs(docs: DataFrame) -> DataFrame:
    """The documents with repeated runs deleted and ``n_chars`` set anew; a document left without any text goes."""
    cleaned = delete_repeated_runs(docs)
    emptied = (F.col("deleted") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    changed = F.when(F.col("deleted") > 0, F.length("text").cast("long")).otherwise(F.col("row.n_chars"))
    return cleaned.where(~emptied).select(*[{"text": F.col("text"), "n_chars": changed.alias("n_chars")}.get(c, F.col(f"row.`{c}`")) for c in docs.columns])


def line_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of ``documents`` without the runs of lines that stand earlier."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return delete_repeated_runs(docs).select(F.col("row.doc_id").alias("doc_id"), "text", "deleted")
