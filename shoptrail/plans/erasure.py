"""Erasing what logs and counters hold about users who asked for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail import schema
from shoptrail.session import materialize
from shoptrail.sources import outputs, parse


def _filled(column: str) -> Column:
    return F.when(F.col(column) != "", F.col(column))


def erase_users(requests: DataFrame, logs: dict[str, DataFrame], counters: DataFrame, out: str) -> DataFrame:
    """Write logs and counters without the requesters' rows and report what was removed.

    ``requests`` has a ``user_id`` per request, ``logs`` maps a name to a raw
    line table.  A line belongs to the user it names.  A line without a user
    belongs to the one user its device is seen with in any of the logs; a
    device of several users keeps its anonymous lines.  Lines that cannot be
    read may name anyone and are left out.

    Writes ``<out>/<log name>`` and ``<out>/counters`` as committed versions.
    Returns ``user_id, log_lines, counter_rows`` for every requester.
    """
    requests = materialize(requests.select("user_id").where("user_id is not null").distinct())
    read = [parse.parse_lines(lines).select(F.lit(name).alias("log"), *schema.LINE_COLUMNS, "user_id", "anonymous_id") for name, lines in logs.items()]
    lines = read[0]
    for more in read[1:]:
        lines = lines.unionByName(more)
    lines = materialize(lines)

    user = _filled("user_id")
    owners = lines.where(user.isNotNull() & _filled("anonymous_id").isNotNull()).groupBy("anonymous_id").agg(F.min("user_id").alias("owner"), F.max("user_id").alias("other"))
    owners = owners.where("owner = other").join(requests.withColumnRenamed("user_id", "owner"), "owner", "left_semi").select("anonymous_id", "owner")
    # The lists of ids are hashed, so that the lines are neither sorted nor held in memory to meet them.
    asked = requests.select("user_id", F.col("user_id").alias("erased_for")).hint("shuffle_hash")
    named = lines.where(user.isNotNull()).join(asked, "user_id", "left")
    # A request for '' names the lines that carry ''.
    blank = F.when(F.col("user_id").isNotNull() & F.lit(not requests.where("user_id = ''").isEmpty()), F.lit(""))
    unnamed = lines.where(user.isNull()).join(owners.hint("shuffle_hash"), "anonymous_id", "left").withColumn("erased_for", F.coalesce(blank, "owner"))
    marked = materialize(named.select(*lines.columns, "erased_for").union(unnamed.select(*lines.columns, "erased_for")))
    for name in logs:
        outputs.write_version(marked.where((F.col("log") == name) & F.col("erased_for").isNull()).select(*schema.LINE_COLUMNS), f"{out}/{name}")
    outputs.write_version(counters.join(requests, "user_id", "left_anti").select(*counters.columns), f"{out}/counters")

    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    removed = marked.where("erased_for is not null").select(F.col("erased_for").alias("user_id"), one.alias("lines"), none.alias("rows")).union(
        counters.join(requests, "user_id", "left_semi").select("user_id", none, one)).union(requests.select("user_id", none, none))
    return removed.groupBy("user_id").agg(F.sum("lines").alias("log_lines"), F.sum("rows").alias("counter_rows"))
