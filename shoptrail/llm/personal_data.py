"""Finding personal data, and learning from it where more of it stands.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their form.  They are the seeds of a bootstrap: the words in front of a seed
are a lexical pattern, be it a label ("phone:", "card no =") or running text
("call me on"), and what else stands behind the same words is an instance.  Over a few rounds Spark scores patterns by the
share of their instances that are believed, and instances by their patterns;
trusted patterns then reveal identifiers whose form alone says nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.spans import computed_once, find_spans, span_list
from shoptrail.session import materialize

# A match starts where a run of its characters starts or where the last match
# ended; possessive repeats keep long runs linear.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
LEARNED = "learned"

# A label: up to three words, then a colon, equals or number sign, or in running text just a space; then a value
# with a digit or an at sign.
# A value may be written in groups with digits, such as "(645) 555-3399" or "GB29 NWBK 6016 1331".
GROUP = r"\(?[A-Z]{0,4}[0-9][0-9A-Z()-]++(?=[.,;!?\"')\]]*(?:\s|$))"
GROUPED = GROUP + r"(?:\x20(?:[A-Z]{2,4}\x20)?" + GROUP + ")++"
WORDS = r"(?:[\p{L}_.-]{1,30}\x20){0,2}[\p{L}_.-]{2,30}"
SEPARATOR = r"(?:\x20?[:=#]\x20?|\x20)"
LABELLED = r"(?<![^\s])" + WORDS + SEPARATOR + "(?:" + GROUPED + r"|[^\s:=#]*[0-9@][^\s]*)"
LABEL_PART = "^(" + WORDS + r"(?:\x20?[:=#])?)"
# What stands before the value; a bracket around its first digits belongs to it.
BEFORE_VALUE = "^" + WORDS + SEPARATOR + r"(?:[\"'\[]|\((?![0-9]+\)[\x20-]?[0-9]))*"
VALUE_PART = BEFORE_VALUE + r"(.*?)[\"')\].,;!?]*$"

ROUNDS = 3
LEAST_SEEDS = 3  # different believed instances that a trusted pattern needs
LEAST_TRUST = 0.6  # share of a pattern's instances that must be believed
LEAST_LENGTH = 5  # characters of a learned identifier


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check-digit test of payment card numbers."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.get(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int"))),
    )
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def seed_spans(text: Column) -> dict[str, Column]:
    """Spans of each kind of :data:`KINDS`, found by form alone."""

    def small(value: Column) -> Column:
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(F.regexp_replace(part, "^0+(?=[0-9])", "").try_cast("int") <= 255, F.lit(False)))

    def sized(value: Column, least: int, most: int) -> Column:
        return F.length(_digits(value)).between(least, most)

    none = F.filter(find_spans(F.lit(""), "x"), lambda s: F.lit(False))
    found = {
        "email": find_spans(text, EMAIL),
        "ip": F.filter(find_spans(text, IP), lambda s: small(s["value"])),
        "card": F.filter(find_spans(text, CARD), lambda s: sized(s["value"], 12, 19) & passes_luhn(_digits(s["value"]))),
        "phone": F.filter(find_spans(text, PHONE), lambda s: sized(s["value"], 9, 15)),
    }
    return found | {"email": F.when(F.contains(text, F.lit("@")), found["email"]).otherwise(none),
                    "phone": F.when(F.contains(text, F.lit("+")), found["phone"]).otherwise(none)}


def _patterns(label: Column) -> Column:
    """The patterns that the words in front of a value give.

    A label with its sign is one pattern.  Running text gives its last three
    and its last two words; one word alone says too little.
    """
    last_two = F.regexp_extract(label, r"[^\x20]+\x20[^\x20]+$", 0)
    return F.when(label.rlike("[:=#]$"), F.array(F.regexp_replace(label, r"\x20?[:=#]$", ":"))).otherwise(
        F.array_remove(F.array_distinct(F.array(F.when(last_two != "", label).otherwise(""), last_two)), ""))


def _trusted(edges: DataFrame) -> DataFrame:
    """``label``s whose instances are mostly believed, after a few rounds over the label-value graph.

    ``edges`` has one row per different ``label, value`` with ``seed``.  A
    value found behind a trusted label is believed in the next round behind
    every other label too, which is how one label leads to another.
    """
    believed = edges.groupBy("value").agg(F.max(F.col("seed").cast("double")).alias("belief"))
    for last in range(ROUNDS, 0, -1):
        scored = edges.join(believed, "value")
        patterns = scored.groupBy("label").agg(F.avg("belief").alias("trust"), F.sum(F.when(F.col("belief") >= LEAST_TRUST, 1)).alias("support"))
        patterns = patterns.where((F.col("support") >= LEAST_SEEDS) & (F.col("trust") >= LEAST_TRUST))
        if last > 1:
            reached = edges.join(patterns, "label", "left")
            believed = materialize(reached.groupBy("value").agg(
                F.greatest(F.max(F.col("seed").cast("double")), F.coalesce(F.max("trust"), F.lit(0.0))).alias("belief")))
    return patterns.select("label")


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Search every whole text.

    Returns ``key`` and columns of spans (start, end, value): one per kind of
    :data:`KINDS`, and ``learned`` for identifiers found through trusted
    labels.  Null texts count as empty.  Every input row gives one row,
    repeats and null keys included; other columns are ignored.
    """
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    labelled = F.transform(find_spans(F.col("text"), LABELLED), lambda s: F.struct(
        F.lower(F.regexp_extract(s["value"], LABEL_PART, 1)).alias("label"),
        F.regexp_extract(s["value"], VALUE_PART, 1).alias("value"),
        (s["start"] + F.length(F.regexp_extract(s["value"], BEFORE_VALUE, 0))).alias("start")))
    found = computed_once(texts, F.col("key"), *[c.alias(kind) for kind, c in seed_spans(F.col("text")).items()], labelled.alias("labelled"))
    found = materialize(found.withColumn("row", F.monotonically_increasing_id()))
    seeds = F.concat(*[F.col(kind) for kind in KINDS])
    # A seed behind a label starts where the label's value starts, since no seed holds a colon, equals or number sign.
    asked = F.transform("labelled", lambda at: F.struct(at["start"].alias("start"), at.alias("at"), F.lit(None).cast("struct<i:int,value:string>").alias("known")))
    given = F.transform(seeds, lambda s, i: F.struct(s["start"].alias("start"), F.lit(None).cast("struct<label:string,value:string,start:int>").alias("at"),
                                                     F.struct(i.alias("i"), s["value"].alias("value")).alias("known")))
    spots = found.where(F.size("labelled") > 0).select("row", F.inline(F.concat(asked, given))).groupBy("row", "start").agg(
        F.max("at").alias("at"), F.min("known").alias("known"))
    spots = spots.where("at is not null").select("row", "at.*", F.col("known.value").alias("known"))
    spots = spots.withColumn("seed", F.col("known").isNotNull()).withColumn("value", F.coalesce("known", "value"))
    spots = spots.where(F.length("value") >= LEAST_LENGTH)
    spots = spots.withColumn("label", F.explode(_patterns(F.col("label"))))
    edges = materialize(spots.groupBy("label", "value").agg(F.max("seed").alias("seed")))
    new = spots.where(~F.col("seed")).join(_trusted(edges), "label")
    span = F.struct("start", (F.col("start") + F.length("value")).alias("end"), "value")
    learned = new.groupBy("row").agg(F.sort_array(F.collect_set(span)).alias(LEARNED))
    return found.join(learned, "row", "left").select("key", *KINDS, F.coalesce(LEARNED, F.filter(F.col("email"), lambda s: F.lit(False))).alias(LEARNED))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    base = [(kind, F.col(kind)) for kind in KINDS]
    counts = [F.size(spans).cast("long").alias(f"n_{kind}") for kind, spans in base]
    return found.select(F.col("key").alias("doc_id"), *counts, F.sha2(span_list(base), 256).alias("base_sha256"),
                        span_list([*base, (LEARNED, F.col(LEARNED))]).alias("spans"))
