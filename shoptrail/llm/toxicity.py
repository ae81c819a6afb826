"""Scoring texts for toxicity with a linear classifier over character n-grams.

Each n-gram that a text holds is a feature whose value is the n-gram's naive
Bayes log-count ratio: how much more often toxic texts hold it than others do.
Logistic regression weighs these values.  N-grams whose ratio could well be
chance are no features, so ordinary text adds nothing to a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.text import text_slices
from shoptrail.session import materialize

LENGTHS = (3, 4, 5)  # characters of an n-gram; word ends count as one
EVIDENCE = 4.0  # least distance of a log-count ratio from zero, in standard errors
FEATURES = 20_000  # size of the classifier: the n-grams with the most evidence
PENALTY = 1e-4
# Labelled documents that the classifier is fitted on, of each class at most:
# those with the lowest hash of their id.  A linear model of this size gains
# nothing from more, and the corpus need not be shuffled to meet its labels.
PER_CLASS = 25_000
TOXIC_FROM = 0.7
_AT_ONCE = 1_000_000  # bytes of text held as n-grams at a time, but for longer texts


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of n-gram: the hash of every one in ``texts`` and the text it stands in.

    Letters are lower-cased; whatever is no letter or digit counts as one gap.
    """
    plain = pc.utf8_trim(pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\p{L}\p{N}]+", " "), " ")
    plain = pc.binary_join_element_wise(" ", plain, " ", "")
    sizes = pc.utf8_length(plain).to_numpy(zero_copy_only=False)
    points = np.frombuffer("".join(plain.to_pylist()).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    rolled = np.zeros(len(points), dtype=np.uint64)
    for length in range(1, max(LENGTHS) + 1):
        rolled = rolled[: max(0, len(points) - length + 1)] * np.uint64(0x9E3779B97F4A7C15) + points[length - 1 :] + np.uint64(1)
        if length in LENGTHS:
            within = owner[: len(rolled)] == owner[length - 1 :]
            mixed = rolled[within]
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            yield mixed ^ (mixed >> np.uint64(32)), owner[: len(rolled)][within]


def count_grams(labelled: DataFrame) -> DataFrame:
    """``gram, toxic, other``: how many texts of each class hold each n-gram.  Input ``text, toxic``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, 0, _AT_ONCE)):
            classes = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for grams, owner in _grams(batch.column(0)):
                order = np.lexsort((owner, grams))
                grams, owner = grams[order], owner[order]
                first = np.ones(len(grams), dtype=bool)
                first[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
                grams, toxic = grams[first], classes[owner[first]]
                if len(grams):
                    starts = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
                    n, bad = np.diff(np.append(starts, len(grams))), np.add.reduceat(toxic.astype(np.int64), starts)
                    yield pa.RecordBatch.from_arrays([pa.array(grams[starts].view(np.int64)), pa.array(bad), pa.array(n - bad)], ["gram", "toxic", "other"])

    return labelled.select("text", "toxic").mapInArrow(count, "gram long, toxic long, other long").groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def log_count_ratios(counts: DataFrame, toxic: int, other: int) -> DataFrame:
    """``gram, ratio``: the n-grams that tell ``toxic`` toxic texts from ``other`` others, with their log-count ratios."""
    ratio = F.log((F.col("toxic") + 1) / F.lit(toxic + 2.0)) - F.log((F.col("other") + 1) / F.lit(other + 2.0))
    evidence = F.abs(ratio) / F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("other") + 1))
    rated = counts.select("gram", ratio.alias("ratio"), evidence.alias("evidence")).where(F.col("evidence") >= EVIDENCE)
    return rated.orderBy(F.desc("evidence"), "gram").limit(FEATURES).select("gram", "ratio")


@dataclass
class ToxicityModel:
    """Sorted n-gram hashes, what each adds to a text's log odds, and the log odds of a text with none."""

    grams: np.ndarray
    weights: np.ndarray
    base: float

    def __post_init__(self) -> None:
        self.marked = np.zeros(1 << 20, dtype=bool)  # most n-grams are no features; their top bits tell
        self.marked[self.grams >> np.uint64(44)] = True

    def held(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text with each feature it holds, once: the text's place and the feature's."""
        pairs = [np.zeros(0, dtype=np.int64)]
        for grams, owner in _grams(texts):
            likely = np.flatnonzero(self.marked[grams >> np.uint64(44)])
            at = np.minimum(np.searchsorted(self.grams, grams[likely]), len(self.grams) - 1)
            known = self.grams[at] == grams[likely] if len(self.grams) else np.zeros(0, dtype=bool)
            pairs.append(owner[likely][known].astype(np.int64) * len(self.grams) + at[known])
        return np.divmod(np.unique(np.concatenate(pairs)), max(len(self.grams), 1))

    def scores(self, texts: pa.Array) -> np.ndarray:
        owner, feature = self.held(texts)
        odds = self.base + np.bincount(owner, weights=self.weights[feature], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(odds, -700, 700)))


def train(labelled: DataFrame) -> ToxicityModel:
    """Fit on all rows of ``text, toxic`` (boolean, not null).

    Scores take both classes as equally frequent.  Without rows of both
    classes the model gives every text the share of toxic rows.
    """
    labelled = materialize(labelled.select("text", "toxic"))
    of_class = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, other = of_class.get(True, 0), of_class.get(False, 0)
    none = ToxicityModel(np.zeros(0, dtype=np.uint64), np.zeros(0), float(np.log((toxic + 1) / (other + 1))))
    if not toxic or not other:
        return none
    found = log_count_ratios(count_grams(labelled), toxic, other).toPandas()
    if not len(found):
        return none
    grams = found["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    ratios = found["ratio"].to_numpy()[order]
    features = ToxicityModel(grams[order], ratios, 0.0)

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, 0, _AT_ONCE)):
            owner, feature = features.held(batch.column(0))
            ends = np.searchsorted(owner, np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(1).cast(pa.float64()), pa.ListArray.from_arrays(ends, pa.array(feature).cast(pa.string()))], ["label", "held"])

    rows = labelled.mapInArrow(hold, "label double, held array<string>")
    present = CountVectorizerModel.from_vocabulary([str(i) for i in range(len(ratios))], "held", "present", binary=True)
    scaled = ElementwiseProduct(scalingVec=Vectors.dense(ratios), inputCol="present", outputCol="features").transform(present.transform(rows))
    fitted = LogisticRegression(regParam=PENALTY, standardization=False, maxIter=50).fit(materialize(scaled.select("label", "features")))
    # The intercept holds how rare toxic rows are among the labelled; scores are for even classes.
    return ToxicityModel(features.grams, fitted.coefficients.toArray() * ratios, fitted.intercept + float(np.log(other / toxic)))


def score(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, score`` (0 to 1) for every row's whole text; null and empty texts get the score of a text without features."""
    kind = docs.schema[key].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, 1, _AT_ONCE)):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.scores(batch.column(1)))], ["key", "score"])

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(rate, f"key {kind}, score double")


def held_out(key: Column) -> Column:
    """A third of all keys, told by their checksum, is kept from training.  Null keys are trained on."""
    return F.coalesce(F.crc32(key.cast("string")) % 3 == 1, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> DataFrame:
    """``text, toxic`` of the documents to train on, about ``per_class`` of each class at most.

    A document with conflicting labels counts as toxic.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(
        (F.max("toxic") > 0).alias("toxic"))
    known = materialize(known)
    drawn = [known.where(F.col("toxic") == F.lit(toxic)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for toxic in (False, True)]
    # Two bounded lists of ids: small enough to broadcast whatever the size of the corpus.
    return docs.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").select("text", "toxic")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from ``labels`` outside the held-out third."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train(labelled_texts(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))
    return score(docs, model).select(F.col("key").alias("doc_id"), held_out(F.col("key")).alias("held_out"), "score",
                                     (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
