"""Language identification with character language models.

One interpolated Kneser-Ney model per language is counted over all training
texts.  The models share one set of sorted hash arrays: for each order, the
hashes of the character sequences seen in any language and, beside them, one
log probability per language.  A sequence's hash joins 16 bits per symbol, so
the arrays grow with what the corpus holds and different sequences keep their
own entries, whatever the alphabet.  A text gets the language with the lowest
cross-entropy per character, and is rejected when even that one is far worse
than on the language's own training texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.memory import give_back, released

ORDER = 4  # longest character sequence; four symbols of 16 bits fill a hash
DISCOUNT = 0.75
UNKNOWN = "und"
# How far above the usual cross-entropy of its language a text may lie: this
# many standard deviations for its length, plus this much per symbol.
TOLERANCE, MARGIN = 6.0, 0.5
_GAP = " "  # everything that is not a letter counts as one gap between words
_AT_ONCE = 1_000_000  # characters prepared at a time, but for longer texts
_BITS = np.uint64(16)


def _chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive slices of ``texts`` of about ``_AT_ONCE`` characters."""
    ends = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        reached = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, reached + _AT_ONCE, side="right")))
        yield texts.slice(first, last - first)
        first = last


def _endings(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the last ``length`` symbols of each sequence."""
    return hashes & np.uint64((1 << 16 * length) - 1)


def _sequences(texts: pa.Array, order: int, at_once: int = _AT_ONCE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the ``order`` symbols that end at each position of the texts, and the text that each belongs to.

    Letters are lower-cased; each text starts with ``order - 1`` gaps, which
    are only looked back at, and ends with one.  At most ``at_once``
    positions are yielded together.
    """
    plain = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}]+", _GAP)
    padded = pc.binary_join_element_wise(_GAP * (order - 1), pc.utf8_trim(plain, _GAP), _GAP, "")
    sizes = pc.utf8_length(padded).to_numpy(zero_copy_only=False).astype(np.int64)
    points = np.frombuffer("".join(padded.to_pylist()).encode("utf-32-le"), dtype=np.uint32)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    gaps = (starts[:, None] + np.arange(order - 1)).ravel()
    for first in range(0, len(points), at_once):
        last, back = min(first + at_once, len(points)), min(first, order - 1)
        symbols = points[first - back : last]
        # Letters beyond 16 bits are folded into a range that holds no letters.
        symbols = np.where(symbols < 1 << 16, symbols, 0xD800 + symbols % 8191).astype(np.uint64)
        hashes = symbols.copy()
        for i in range(1, order):
            hashes[i:] |= symbols[:-i] << np.uint64(16 * i)
        ahead = np.ones(last - first, dtype=bool)
        ahead[gaps[np.searchsorted(gaps, first) : np.searchsorted(gaps, last)] - first] = False
        owner = np.repeat(np.arange(len(texts)), np.clip(ends, first, last) - np.clip(starts, first, last))
        yield hashes[back:][ahead], owner[ahead]


def count_sequences(labelled: DataFrame, order: int = ORDER) -> DataFrame:
    """How often each longest sequence stands in each language, over all texts: ``lang, hash, n``.

    Input ``lang, text``.  Shorter sequences are endings of these.
    """

    @released
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column(0)).to_pylist():
                for texts in _chunks(batch.column(1).filter(pc.equal(batch.column(0), lang))):
                    for hashes, _ in _sequences(texts, order):
                        hashes.sort()
                        new = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1]))[: len(hashes)])
                        counted = np.diff(np.append(new, len(hashes)))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([lang] * len(new), pa.string()), pa.array(hashes[new].view(np.int64)), pa.array(counted)], ["lang", "hash", "n"])

    counts = labelled.select("lang", "text").mapInArrow(count, "lang string, hash long, n long")
    return counts.groupBy("lang", "hash").agg(F.sum("n").alias("n"))


def _find(known: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``hashes`` in a sorted array, and whether they stand there."""
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return at, known[at] == hashes


@dataclass
class LanguageModels:
    """Sorted hash arrays of all languages.

    ``hashes[n]`` holds the known sequences of n symbols in ascending order
    and ``logp[n]`` their log probability in each language.  ``histories[n]``
    holds what stood before the last of n symbols, and ``backoff[n]`` the log
    share that each language leaves there to symbols not seen.  ``usual`` and
    ``spread`` describe the cross-entropy of training texts.
    """

    langs: list[str]
    hashes: dict[int, np.ndarray] = field(default_factory=dict)
    logp: dict[int, np.ndarray] = field(default_factory=dict)
    histories: dict[int, np.ndarray] = field(default_factory=dict)
    backoff: dict[int, np.ndarray] = field(default_factory=dict)
    floor: float = 0.0
    usual: np.ndarray | None = None
    spread: np.ndarray | None = None

    def log_probabilities(self, hashes: np.ndarray, order: int) -> np.ndarray:
        """Log probability of the last symbol of each sequence after the others; a column per language."""
        if order == 0:
            return np.full((len(hashes), len(self.langs)), self.floor, dtype=np.float32)
        place, hit = _find(self.hashes[order], hashes)
        out = self.logp[order][place]
        missed = np.flatnonzero(~hit)
        if len(missed):
            unseen = hashes[missed]
            place, hit = _find(self.histories[order], unseen >> _BITS)
            out[missed] = self.log_probabilities(_endings(unseen, order - 1), order - 1) + np.where(hit[:, None], self.backoff[order][place], np.float32(0))
        return out

    def cross_entropy(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Mean negative log probability per symbol (row: text, column: language), and the number of symbols."""
        top = max(self.hashes)
        totals, size = np.zeros((len(texts), len(self.langs))), np.zeros(len(texts), dtype=np.int64)
        for hashes, owner in _sequences(texts, top, 1 << 19):
            logp = self.log_probabilities(hashes, top)
            for i in range(len(self.langs)):
                totals[:, i] -= np.bincount(owner, weights=logp[:, i], minlength=len(texts))
            size += np.bincount(owner, minlength=len(texts))
        return totals / np.maximum(size, 1)[:, None], size


def build_models(counts: pa.Table, order: int = ORDER) -> LanguageModels:
    """Interpolated Kneser-Ney estimates from the counts of :func:`count_sequences`.

    The longest sequences use their counts.  Shorter ones use the number of
    different symbols seen before them, so a frequent ending that follows
    only one history stays unlikely elsewhere.
    """
    langs = sorted(pc.unique(counts["lang"]).to_pylist())
    models = LanguageModels(langs)
    lang = pc.index_in(counts["lang"], pa.array(langs, pa.string())).to_numpy().astype(np.uint64)
    levels = {order: (lang, counts["hash"].to_numpy().view(np.uint64), counts["n"].to_numpy())}
    tag = np.uint64(48)  # up to three symbols leave room for the language above them
    for n in range(order - 1, 0, -1):
        lang, longer, _ = levels[n + 1]
        own, votes = np.unique(lang << tag | _endings(longer, n), return_counts=True)
        levels[n] = (own >> tag, _endings(own, 3), votes)
    models.floor = float(-np.log(4 * len(np.unique(levels[1][1]))))
    for n in range(1, order + 1):
        lang, own, total = levels.pop(n)
        lang = lang.astype(np.int64)
        models.hashes[n] = np.unique(own)
        groups, inverse = np.unique(lang.astype(np.uint64) << tag | own >> _BITS, return_inverse=True)
        sums = np.bincount(inverse, weights=total)
        # What a history leaves to shorter sequences; all of it where a language does not know the history.
        models.histories[n] = np.unique(_endings(groups, 3))
        left_over = np.ones((len(models.histories[n]), len(langs)), dtype=np.float32)
        left_over[np.searchsorted(models.histories[n], _endings(groups, 3)), (groups >> tag).astype(np.int64)] = DISCOUNT * np.bincount(inverse) / sums
        models.backoff[n] = np.log(left_over)
        shorter = np.searchsorted(models.hashes[n - 1], _endings(models.hashes[n], n - 1)) if n > 1 else None
        p = np.exp(models.logp[n - 1][shorter]) if n > 1 else np.full((len(models.hashes[1]), len(langs)), np.exp(models.floor), dtype=np.float32)
        p *= left_over[np.searchsorted(models.histories[n], models.hashes[n] >> _BITS)]
        p[np.searchsorted(models.hashes[n], own), lang] += (total - DISCOUNT) / sums[inverse]
        models.logp[n] = np.log(p)
    return models


def _scores(models: LanguageModels, texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Per run of texts: best language (-1: no letter), its share of the evidence, its cross-entropy, number of symbols."""
    for run in _chunks(pc.fill_null(texts, "")):
        entropy, size = models.cross_entropy(run)
        letters = pc.match_substring_regex(run, r"\p{L}").to_numpy(zero_copy_only=False)
        best = np.argmin(entropy, axis=1)
        lowest = entropy.min(axis=1)
        behind = np.minimum((entropy - lowest[:, None]) * size[:, None], 700)
        yield np.where(letters, best, -1), np.where(letters, 1.0 / np.exp(-behind).sum(axis=1), 0.0), lowest, size


def calibrate(labelled: DataFrame, models: LanguageModels) -> None:
    """Set ``usual`` and ``spread`` of every language from all its labelled texts.

    Equal texts count once.  Texts that another language's model fits better
    are left out, since their label may be wrong; a language that has no
    others gets the figures of all languages together.
    """
    shared = labelled.sparkSession.sparkContext.broadcast(models)

    @released
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = pc.index_in(batch.column(0), pa.array(shared.value.langs, pa.string())).to_numpy(zero_copy_only=False)
            first = 0
            for best, _, entropy, size in _scores(shared.value, batch.column(2)):
                own = np.flatnonzero(best == label[first : first + len(best)])
                yield pa.RecordBatch.from_arrays([pa.array(best[own].astype(np.int32)), batch.column(1).take(pa.array(own + first)), pa.array(entropy[own]), pa.array(size[own].astype(np.float64))],
                                                 ["lang", "digest", "entropy", "size"])
                first += len(best)

    scored = labelled.select("lang", F.xxhash64("text").alias("digest"), "text").mapInArrow(score, "lang int, digest long, entropy double, size double")
    symbols = F.col("size")
    sums = scored.dropDuplicates(["lang", "digest"]).groupBy("lang").agg(
        F.count(F.lit(1)), F.sum(symbols), F.sum(symbols * F.col("entropy")), F.sum(symbols * F.col("entropy") ** 2)).collect()
    shared.unpersist()
    texts, size, total, squares = np.zeros((4, len(models.langs)))
    for lang, *found in sums:
        texts[lang], size[lang], total[lang], squares[lang] = found
    known = texts > 0
    models.usual = np.where(known, total / np.maximum(size, 1), total.sum() / max(size.sum(), 1))
    apart = np.maximum(squares - models.usual**2 * size, 0) * known
    pooled = apart.sum() / max(texts.sum(), 1)
    # The mean takes one text's worth of evidence, for which the pooled figure stands in.
    models.spread = np.sqrt((apart + pooled) / np.maximum(texts, 1))


def train(labelled: DataFrame, order: int = ORDER) -> LanguageModels | None:
    """Models of all languages in ``labelled`` (columns ``lang``, ``text``); None without any text with a letter.

    Rows without a language or text are left out.  All other texts are
    counted whole, and all of them calibrate the rejection.  The models are
    built on the driver and sent to all tasks: their size is the number of
    different sequences of ``order`` letters times that of languages, which
    levels off as texts are added.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text")
    counts = count_sequences(labelled, order).toArrow()
    if not counts.num_rows:
        return None
    models = build_models(counts, order)
    del counts
    calibrate(labelled, models)
    return models


def identify(docs: DataFrame, models: LanguageModels | None, text: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns ``row`` (the input row as a struct), ``lang_pred``, ``score`` (0
    to 1, the winner's share of the evidence) and ``accepted``.  Null texts
    and texts without a letter give ``und``, score 0, not accepted; so does
    every text when there are no models.  Other texts always get a language;
    they are not accepted when their cross-entropy is far above the usual.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    if models is None:
        return rows.select("row", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    shared = docs.sparkSession.sparkContext.broadcast(models)
    names = np.array([*models.langs, UNKNOWN], dtype=object)

    @F.arrow_udf("lang_pred string, score double, accepted boolean")
    def judge(texts: pa.Array) -> pa.Array:
        model, out = shared.value, []
        for best, share, entropy, size in _scores(model, texts):
            allowed = model.usual[best] + MARGIN + TOLERANCE * model.spread[best] / np.sqrt(np.maximum(size, 1))
            out.append((names[best], share, (best >= 0) & (entropy <= allowed)))
        give_back()
        columns = [np.concatenate(x) for x in zip(*out)] if out else [[], [], []]
        kinds = [pa.string(), pa.float64(), pa.bool_()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang_pred", "score", "accepted"])

    return rows.select("row", judge("text").alias("found")).select("row", "found.*")


def held_out(key: str | Column) -> Column:
    """Whether a document is kept from training: a fixed third of all keys."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """Documents in a language that the labelled ones among them establish; texts that fit none of these go.

    Texts with too few letters to judge (none at all) go too.  Without any
    labelled text nothing can be judged and every document stays.
    """
    models = train(docs)
    return docs if models is None else identify(docs, models).where("accepted").select("row.*")


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    models = train(docs.where(~held_out("doc_id") & F.col("doc_id").isNotNull()))
    return identify(docs.select("doc_id", "text"), models).select(
        F.col("row.doc_id").alias("doc_id"), held_out("row.doc_id").alias("held_out"), "lang_pred", "score", "accepted")
