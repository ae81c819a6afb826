"""Finding pattern matches with their places, in plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,value:string>>"
BLOCK = 256  # matches whose spans are gathered at a time


def find_spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches of a Java pattern: start, end (exclusive, in code points) and value.

    Splitting at the matches gives the text between them; the running length
    of both gives the places.
    """
    gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.array(F.arrays_zip(gaps.alias("gap"), hits.alias("hit")))
    return F.get(F.transform(pieces, _in_blocks), F.lit(0))  # as a function's argument the pieces are computed once


def _in_blocks(pieces: Column) -> Column:
    """Spans of the hits among ``pieces``, pairs of a gap and the hit behind it.

    Appending to an array copies it, so matches are gathered in blocks, and
    time does not grow with the square of the matches in one text.
    """

    def add(so_far: Column, piece: Column) -> Column:
        start = so_far["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        found = F.array(F.struct(start.alias("start"), end.alias("end"), piece["hit"].alias("value")))
        return F.struct(end.alias("at"), F.when(piece["hit"].isNull(), so_far["found"]).otherwise(F.concat(so_far["found"], found)).alias("found"))

    def add_block(so_far: Column, block: Column) -> Column:
        nothing = F.struct(so_far["at"].alias("at"), F.array().cast(SPANS).alias("found"))
        # The block's end and its spans come from one pass over it.
        return F.aggregate(block, nothing, add, lambda done: F.struct(done["at"].alias("at"), F.concat(so_far["blocks"], F.array(done["found"])).alias("blocks")))

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / BLOCK).cast("int")), lambda i: F.slice(pieces, i * BLOCK + 1, F.lit(BLOCK)))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("blocks"))
    return F.aggregate(blocks, start, add_block, lambda done: F.flatten(done["blocks"]))


def computed_once(df: DataFrame, *columns: Column) -> DataFrame:
    """Select costly columns so that later steps read them instead of repeating them.

    The optimizer merges plain projections and would copy an expression into
    each place that uses it; it does not do so across a generator.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def span_list(kinds: Sequence[tuple[str, Column]]) -> Column:
    """All spans as text, ``kind:start:end`` by start and then by order of ``kinds``, joined by commas."""
    names = F.array(*[F.lit(name) for name, _ in kinds])

    def tagged(kind: int, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"], F.lit(kind).alias("kind"), s["end"]))

    every = F.concat(*[tagged(i, spans) for i, (_, spans) in enumerate(kinds)])
    text = F.transform(F.array_sort(every), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]))
    return F.array_join(text, ",")
