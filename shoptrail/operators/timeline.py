"""Ordered per-visitor scans that stay parallel when one visitor is huge.

A visitor's timeline is walked in ``(received_at, file_name, line_no)`` order.
The input is first written to the checkpoint folder, so that the work before
it, typically parsing the log, runs once; callers select the columns they need.

A visitor with few rows is walked by one plain window.  A busy one, such as a
crawler holding a large share of the log, would put too much into one task,
so its rows are scanned in two levels:

1. a window over ``(visitor, time bucket)`` computes the running values inside
   each bucket;
2. one summary row per ``(visitor, bucket)`` is scanned over buckets in time
   order, giving the values carried into each bucket from earlier ones;

and the two are combined.  One scan carries any number of running values.

Buckets are a monotone function of the first order column, so bucket order
agrees with row order.  They are as wide as the visitor's density allows: a
bucket with too many rows is cut into finer ones, again and again down to a
microsecond, so the fullest one stays bounded however fast a crawler gets.
Level 1 holds one bucket of one visitor per task; level 2 holds one row per
visitor-bucket.

Null visitors form one visitor.  Internally the visitor is the pair
``(_visitor_null, _visitor)`` of non-null columns, so joins on it are plain
equi-joins that reuse the window's partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.session import materialize

# Log order of the events of one visitor.
LOG_ORDER = ("received_at", "file_name", "line_no")
VISITOR = ("_visitor_null", "_visitor")
# Width of a time bucket in seconds, and the rows from which one is cut finer.
SPLIT_SECONDS = 900
ROWS_PER_BUCKET = 50_000
_FINER = 30  # how many parts a crowded bucket is cut into at a time
# A list of crowded buckets up to this long is broadcast; a longer one is shuffled.
_SHORT_LIST = 100_000


def with_visitor_key(events: DataFrame, id_col: str = "anonymous_id") -> DataFrame:
    """Add the non-null visitor key columns ``_visitor_null`` and ``_visitor``."""
    return events.withColumn("_visitor_null", F.col(id_col).isNull()).withColumn(
        "_visitor", F.coalesce(F.col(id_col), F.lit(""))
    )


def order_key(cols: Sequence[str] = LOG_ORDER) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def with_buckets(rows: DataFrame, part: Sequence[str], at: str, seconds: int = SPLIT_SECONDS, most: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``_bucket``: when each row's time bucket starts, in microseconds.

    No bucket of a partition holds more than ``most`` rows, unless they share
    one microsecond.  ``rows`` is read once per level of cutting, and nearly
    always there is one.
    """
    time, width = F.unix_micros(at), seconds * 1_000_000
    rows = rows.withColumn("_bucket", F.floor(time / width) * width)
    key = [*part, "_bucket"]
    while width > 1:
        crowded = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most).select(*key, F.lit(True).alias("_crowded"))
        if crowded.isEmpty():
            break
        crowded = materialize(crowded)
        width = max(1, width // _FINER)
        # A finer bucket never starts before the one it is cut from, so order is kept.
        finer = F.greatest(F.floor(time / width) * width, F.col("_bucket"))
        rows = rows.join(F.broadcast(crowded) if crowded.count() <= _SHORT_LIST else crowded, key, "left").withColumn(
            "_bucket", F.when(F.col("_crowded"), finer).otherwise(F.col("_bucket"))).drop("_crowded")
    return rows


def scan(
    df: DataFrame,
    last: dict[str, Column] | None = None,
    count: dict[str, Column] | None = None,
    smallest: dict[str, Column] | None = None,
    session: tuple[str, int] | None = None,
    part: Sequence[str] = VISITOR,
    order: Sequence[str] = LOG_ORDER,
    split_seconds: int = SPLIT_SECONDS,
    most: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add running values over each partition's rows in ``order``, all in one scan.

    ``last`` maps a new column to a value: the non-null value of the latest
    earlier row, null when there is none.  ``count`` maps one to a condition:
    how many earlier rows satisfy it.  ``smallest`` maps one to a value whose
    minimum over the whole partition it gets.  ``session`` names a column that
    numbers the row's session from 1, where a new session starts after more
    than the given seconds without a row.  ``order[0]`` must be a timestamp.
    Partitions of more than ``most`` rows are cut into time buckets.
    """
    last, count, smallest = last or {}, count or {}, smallest or {}
    held = [*[v.alias(f"_last_{n}") for n, v in last.items()], *[F.when(c, 1).otherwise(0).alias(f"_count_{n}") for n, c in count.items()],
            *[v.alias(f"_least_{n}") for n, v in smallest.items()]]
    rows = materialize(df.select("*", *held))
    names = [*df.columns, *last, *count, *smallest, *([session[0]] if session else [])]
    values = list(last), list(count), list(smallest), session, part, order
    busy = materialize(rows.groupBy(*part).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most).select(*part))
    how_many = busy.count()
    if not how_many:
        return _scan_whole(rows, *values).select(*names)
    busy = F.broadcast(busy) if how_many <= _SHORT_LIST else busy
    crowded = with_buckets(materialize(rows.join(busy, list(part), "left_semi")), part, order[0], split_seconds, most)
    whole = _scan_whole(rows.join(busy, list(part), "left_anti"), *values)
    return whole.select(*names).unionByName(_scan_buckets(crowded, *values).select(*names))


def _scan_whole(rows: DataFrame, last: list[str], count: list[str], smallest: list[str], session: tuple[str, int] | None,
                part: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The running values of :func:`scan`, each partition walked by one task."""
    walk = Window.partitionBy(*part).orderBy(*order)
    before = walk.rowsBetween(Window.unboundedPreceding, -1)
    running = [*[F.last(f"_last_{n}", ignorenulls=True).over(before).alias(n) for n in last],
               *[F.coalesce(F.sum(f"_count_{n}").over(before), F.lit(0)).cast("long").alias(n) for n in count],
               *[F.min(f"_least_{n}").over(Window.partitionBy(*part)).alias(n) for n in smallest]]
    if session:
        at = F.unix_micros(order[0])
        rows = rows.withColumn("_opens", F.coalesce((at - F.lag(at).over(walk) > session[1] * 1_000_000).cast("long"), F.lit(0)))
        running.append((F.sum("_opens").over(walk.rowsBetween(Window.unboundedPreceding, Window.currentRow)) + 1).alias(session[0]))
    return rows.select("*", *running)


def _scan_buckets(x: DataFrame, last: list[str], count: list[str], smallest: list[str], session: tuple[str, int] | None,
                  part: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The running values of :func:`scan` for rows with a ``_bucket``, in two levels."""
    bucket = [*part, "_bucket"]
    walk = Window.partitionBy(*bucket).orderBy(*order)
    before = walk.rowsBetween(Window.unboundedPreceding, -1)
    local = [*[F.last(f"_last_{n}", ignorenulls=True).over(before).alias(f"_local_{n}") for n in last],
             *[F.coalesce(F.sum(f"_count_{n}").over(before), F.lit(0)).alias(f"_local_{n}") for n in count]]
    totals = [*[F.max_by(f"_last_{n}", F.when(F.col(f"_last_{n}").isNotNull(), order_key(order))).alias(n) for n in last],
              *[F.sum(f"_count_{n}").alias(n) for n in count], *[F.min(f"_least_{n}").alias(n) for n in smallest]]
    earlier = Window.partitionBy(*part).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = [*[F.last(n, ignorenulls=True).over(earlier).alias(f"_carry_{n}") for n in last],
               *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"_carry_{n}") for n in count],
               *[F.min(n).over(Window.partitionBy(*part)).alias(n) for n in smallest]]
    result = [*[F.coalesce(f"_local_{n}", f"_carry_{n}").alias(n) for n in last],
              *[(F.col(f"_local_{n}") + F.col(f"_carry_{n}")).cast("long").alias(n) for n in count], *smallest]
    if session:
        name, gap = session[0], session[1] * 1_000_000
        at = F.unix_micros(order[0])
        # Inside a bucket a gap opens a session; whether the bucket's first row does, its summary tells.
        x = x.withColumn("_opens", F.coalesce((at - F.lag(at).over(walk) > gap).cast("long"), F.lit(0)))
        local.append(F.sum("_opens").over(walk.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_local_session"))
        totals += [F.min(at).alias("_from"), F.max(at).alias("_to"), F.sum("_opens").alias("_opened")]
    summary = x.groupBy(*bucket).agg(*totals) if totals else x.select(*bucket).distinct()
    if session:
        silence = F.col("_from") - F.lag("_to").over(Window.partitionBy(*part).orderBy("_bucket"))
        summary = summary.withColumn("_first", F.coalesce((silence > gap).cast("long"), F.lit(1)))
        carried.append((F.coalesce(F.sum(F.col("_first") + F.col("_opened")).over(earlier), F.lit(0)) + F.col("_first")).alias("_carry_session"))
        result.append((F.col("_local_session") + F.col("_carry_session")).alias(name))
    return x.select("*", *local).join(summary.select(*bucket, *carried), bucket, "left").select(*x.columns, *result)


def last_before(df: DataFrame, value: Column, name: str, **how) -> DataFrame:
    """Add ``name``: the non-null ``value`` of the latest earlier row; see :func:`scan`."""
    return scan(df, last={name: value}, **how)


def count_before(df: DataFrame, condition: Column, name: str, **how) -> DataFrame:
    """Add ``name``: how many earlier rows satisfy ``condition``; see :func:`scan`."""
    return scan(df, count={name: condition}, **how)


def visitor_positions(events: DataFrame, split_seconds: int = SPLIT_SECONDS) -> DataFrame:
    """Number each visitor's events 1, 2, ... in log order (column ``position``)."""
    numbered = count_before(with_visitor_key(events), F.lit(True), "_before", split_seconds=split_seconds)
    return numbered.withColumn("position", F.col("_before") + 1).drop("_before")
