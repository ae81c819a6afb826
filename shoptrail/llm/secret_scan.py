"""Scanning documents for credentials through a trigram index.

Each rule's pattern is reduced to a Boolean query over the trigrams that any
match must hold.  An inverted index lists the documents of every trigram the
rules ask for; intersecting its postings leaves the candidates, and only
those are searched with the pattern.  A pattern without mandatory trigrams,
such as a run of hex digits, is searched for in every document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from re import _constants as sre
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.spans import SPANS, computed_once, find_spans, span_list


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds a secret; when ``group`` is given, that group must have ``at_least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    at_least: int = 1


ASSIGNED = Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8)
ACCESS_KEY = Rule("access", r"AKIA[A-Z0-9]+", 0, 16)
HEX_KEY = Rule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}")
BASE_RULES = (ASSIGNED, ACCESS_KEY, HEX_KEY)
# Token formats that their issuers document.
ISSUED_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment", r"sk_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)


def trigram_query(pattern: str) -> list[set[str]] | None:
    """Sets of lower-case trigrams; a match holds all trigrams of at least one set.  None: nothing is mandatory."""
    # A way through the pattern: the trigrams so far and the literal text it ends with.
    ways = _follow(regex_parser.parse(pattern), [(frozenset(), "")])
    sets = {grams for grams, _ in ways}
    return None if frozenset() in sets else [set(s) for s in sets if not any(other < s for other in sets)]


def _follow(nodes, ways):
    for op, value in nodes:
        if op is sre.LITERAL:
            letter = chr(value).lower()
            ways = [(grams | {(end + letter)[-3:]} if len(end) >= 2 else grams, (end + letter)[-2:]) for grams, end in ways]
        elif op is sre.SUBPATTERN:
            ways = _follow(value[-1], ways)
        elif op is sre.BRANCH:
            ways = [way for branch in value[1] for way in _follow(branch, ways)]
        elif op in (sre.MAX_REPEAT, sre.MIN_REPEAT, sre.POSSESSIVE_REPEAT):
            least, most, body = value
            once = _follow(body, ways)
            if most > 1:  # what follows the last repeat is not known to follow the first
                once = [(grams, "") for grams, _ in once]
            ways = once if least else (ways if most == 1 else [(grams, "") for grams, _ in ways]) + once
        elif op not in (sre.AT, sre.ASSERT, sre.ASSERT_NOT):
            ways = [(grams, "") for grams, _ in ways]
    return list(dict.fromkeys(ways))


def postings(docs: DataFrame, trigrams: Sequence[str], key: str, text: str) -> DataFrame:
    """Inverted index ``gram, key`` over whole texts, lower-cased, for the given trigrams."""
    lowered = computed_once(docs, F.col(key).alias("key"), F.lower(F.coalesce(F.col(text), F.lit(""))).alias("text"))
    held = F.filter(F.array(*[F.lit(g) for g in sorted(trigrams)]), lambda gram: F.contains(F.col("text"), gram))
    return lowered.select("key", F.explode(held).alias("gram"))


def candidates(docs: DataFrame, queries: dict[int, list[set[str]]], key: str, text: str) -> DataFrame:
    """``key, rules``: the numbers of the rules whose trigram query a document satisfies."""
    clauses = [(rule, f"{rule}.{i}", gram, len(grams)) for rule, sets in queries.items() for i, grams in enumerate(sets) for gram in sorted(grams)]
    asked = docs.sparkSession.createDataFrame(clauses, "rule int, clause string, gram string, needed int")
    index = postings(docs, {gram for _, _, gram, _ in clauses}, key, text).distinct()
    met = index.join(F.broadcast(asked), "gram").groupBy("key", "rule", "clause", "needed").agg(F.count(F.lit(1)).alias("n"))
    return met.where("n = needed").groupBy("key").agg(F.collect_set("rule").alias("rules"))


def _verified(rule: Rule, text: Column) -> Column:
    def holds(span: Column) -> Column:
        return F.length(F.regexp_extract(span["value"], rule.pattern, rule.group)) >= rule.at_least

    return F.filter(find_spans(text, rule.pattern), holds)


def scan(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + ISSUED_RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Search every whole text for every rule.

    Returns ``key`` and a column of spans (start, end, value) named after
    each rule's kind.  Null texts count as empty.  Repeated rows and keys,
    null ones included, give one row each; other columns are ignored.
    """
    queries = {i: trigram_query(rule.pattern) for i, rule in enumerate(rules)}
    found = candidates(docs, {i: q for i, q in queries.items() if q is not None}, key, text).withColumnRenamed("key", "held_by")
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    marked = texts.join(found, F.col("key").eqNullSafe(F.col("held_by")), "left")
    columns = []
    for i, rule in enumerate(rules):
        spans = _verified(rule, F.col("text"))
        if queries[i] is not None:
            spans = F.when(F.array_contains("rules", F.lit(i)), spans).otherwise(F.array().cast(SPANS))
        columns.append(spans.alias(rule.kind))
    return computed_once(marked, F.col("key"), *columns)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds assigned passwords, access keys, long hex keys and issued tokens."""
    found = scan(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    base = [(rule.kind, F.col(rule.kind)) for rule in BASE_RULES]
    every = base + [(rule.kind, F.col(rule.kind)) for rule in ISSUED_RULES]
    counts = [F.size(spans).cast("long").alias(f"n_{kind}") for kind, spans in base]
    return found.select(F.col("key").alias("doc_id"), *counts, F.sha2(span_list(base), 256).alias("base_sha256"), span_list(every).alias("spans"))
