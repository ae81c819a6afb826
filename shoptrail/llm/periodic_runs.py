"""Finding stretches of text that repeat themselves word for word.

A run is a stretch of consecutive words with a smallest period q (words q
apart are equal) that reaches ``LEAST_WORDS`` words and ``LEAST_TIMES``
periods and that no neighbouring word extends.

Each word of a run stands in it at least ``LEAST_TIMES`` times.  So words that
are rarer within their segment split it, and the parts are looked at again by
their own counts, until nothing changes.  Ordinary text falls apart this way.
What survives is scanned for constant lags: where windows of 2^k words keep
finding their last copy q words back, with q no longer than the window, there
is a run of period q.  Every pass sorts, so the time for a text of n words
grows with n log(n)^2 at most, however long the text and its runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.text import text_slices

LEAST_WORDS, LEAST_TIMES = 24, 3
# A pass of splitting that drops a smaller share of the words than this is the
# last one: the scan finds the same runs in any case and then costs less.
WORTH_A_PASS = 0.01
_WHITE = " \t\n\v\f\r"
_AT_ONCE = 8_000_000  # bytes of text held as words at a time, but for longer texts


def frequent_segments(words: np.ndarray, segment: np.ndarray) -> np.ndarray:
    """Places of the words that survive splitting; ``segment`` numbers the text of each word, in rising order."""
    place = np.arange(len(words))
    while len(place):
        _, code, count = np.unique(segment * (words.max() + 1) + words[place], return_inverse=True, return_counts=True)
        kept = count[code] >= LEAST_TIMES
        place, segment = place[kept], segment[kept]
        if not len(place):
            break
        starts = np.flatnonzero(np.concatenate(([True], (np.diff(place) > 1) | (np.diff(segment) > 0))))
        sizes = np.diff(np.append(starts, len(place)))
        long = np.repeat(sizes >= LEAST_WORDS, sizes)
        segment = np.repeat(np.arange(len(starts)), sizes)[long]
        dropped = len(kept) - long.sum()
        place = place[long]
        if dropped <= WORTH_A_PASS * len(kept):
            break
    return place


def _windows(name: np.ndarray, length: int) -> np.ndarray:
    """Names of all windows of twice ``length`` words, given those of ``length``: equal for equal windows."""
    return np.unique(name[:-length] * (name.max() + 1) + name[length:], return_inverse=True)[1]


def lag_scan(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run in ``words``."""
    found = []
    name, length = np.unique(words, return_inverse=True)[1], 1
    while len(name):
        order = np.argsort(name, kind="stable")
        lag = np.zeros(len(name), dtype=np.int64)
        again = np.flatnonzero(np.diff(name[order]) == 0)
        lag[order[again + 1]] = order[again + 1] - order[again]
        # Windows at least as long as the lag overlap or touch their last copy, so the words
        # between are periodic; each period belongs to the shortest such window.
        lag[(lag > length) | (2 * lag <= length)] = 0
        starts = np.flatnonzero(np.concatenate(([True], np.diff(lag) != 0)))
        ends = np.append(starts[1:], len(lag))
        period = lag[starts]
        size = ends - starts - 1 + length + period
        good = (period > 0) & (size >= np.maximum(LEAST_WORDS, LEAST_TIMES * period))
        found.append(np.stack([starts[good] - period[good], size[good], period[good]]))
        if not len(again) or length >= len(name):
            break  # no longer window can repeat
        name, length = _windows(name, length), 2 * length
    return tuple(np.concatenate(found, axis=1)) if found else (np.zeros(0, dtype=np.int64),) * 3


def runs_of(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of several texts at once: coded ``words`` of all texts in a row, ``sizes`` words each.

    Start (in ``words``), length and period, ordered by start and period.
    """
    text = np.repeat(np.arange(len(sizes)), sizes)
    place = frequent_segments(words, text)
    if not len(place):
        return (np.zeros(0, dtype=np.int64),) * 3
    # A word of its own stands between segments, so that no run crosses them.
    cuts = np.flatnonzero((np.diff(place) > 1) | (np.diff(text[place]) > 0)) + 1
    joined = np.insert(words[place], cuts, words.max() + 1 + np.arange(len(cuts)))
    back = np.insert(place, cuts, -1)
    start, length, period = lag_scan(joined)
    start = back[start]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _covered(start: np.ndarray, length: np.ndarray, period: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words some run contains after its first period."""
    edge = np.zeros(n + 1, dtype=np.int64)
    np.add.at(edge, start + period, 1)
    np.add.at(edge, start + length, -1)
    return np.cumsum(edge[:-1]) > 0


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    for batch in (part for whole in batches for part in text_slices(whole, 1, _AT_ONCE)):
        plain = pc.ascii_trim(pc.fill_null(batch.column(1), ""), _WHITE)
        listed = pc.ascii_split_whitespace(plain)
        sizes = np.where(pc.equal(plain, "").to_numpy(zero_copy_only=False), 0, pc.list_value_length(listed).to_numpy())
        flat = pc.list_flatten(pc.if_else(pc.equal(plain, ""), pa.scalar([], listed.type), listed))
        coded = flat.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
        start, length, period = runs_of(coded, sizes)
        ends = np.cumsum(sizes)
        owner = np.searchsorted(ends, start, side="right")
        runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - (ends - sizes)[owner], length, period)], fields=list(kind))
        each = np.searchsorted(owner, np.arange(len(sizes) + 1)).astype(np.int32)
        stay = ~_covered(start, length, period, len(coded))
        left = np.concatenate(([0], np.cumsum(stay)))[np.concatenate(([0], ends))].astype(np.int32)
        collapsed = pc.binary_join(pa.ListArray.from_arrays(left, flat.filter(pa.array(stay))), " ")
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(each, runs), collapsed], ["key", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The runs of every whole text, and the text with each run cut to its first period.

    Returns per row ``key``, ``runs`` (``start, length, period`` in words from
    0, ordered by start and period) and ``collapsed`` (the words that stay,
    joined by single spaces).  Runs may overlap; a word goes when any run
    contains it after that run's first period.  Null and empty texts have no
    runs and collapse to an empty text.  Rows are handled one by one, so
    repeated and null keys give rows each; other columns are not read.
    """
    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(_search, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, its most repetitive one, and digests of all runs and of the collapsed text.

    The most repetitive run has the greatest ratio of length to period; of
    equal ones the first, then the one with the smaller period.
    """
    runs = F.col("runs")
    # Ratios are compared by cross-multiplication, so that equal ones stay equal.
    best = F.aggregate(runs, F.try_element_at(runs, F.lit(1)), lambda top, run: F.when(
        run["length"] * top["period"] > top["length"] * run["period"], run).otherwise(top))
    lines = F.array_join(F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = periodic_runs(docs).select(F.col("key").alias("doc_id"), F.size(runs).cast("long").alias("n_runs"), best.alias("best"),
                                       F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return found.select("doc_id", "n_runs", "best.start", "best.length", "best.period",
                        F.expr("best.length * 1000 div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
