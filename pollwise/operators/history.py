"""Per-issue history: latest state, lifetimes, counter resets, and merges.

Every operator first collapses rows to one per (issue, poll instant) with
partial aggregation, so an issue that holds a large share of the rows costs
one row per poll after the map side; windows per issue then hold at most one
row per poll of that issue.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollwise.operators.series import with_category

#: What editors of an issue can change, as stored in the snapshots.
DETAILS = ("name", "slug", "reason", "script", "categories", "contactAreas", "outcomeModels", "createdAt")


def latest_issue_state(rows: DataFrame) -> DataFrame:
    """Per id: name and category at its latest instant, and its latest known counter.

    ``rows`` need id, name, categories, calls and the parsed instant ts.
    ``calls`` is the largest counter at the latest instant that has one, and
    ``calls_at`` that instant. When rows at the latest instant disagree, a
    non-null name or category wins, then the largest.
    """
    known = F.when(F.col("calls").isNotNull(), F.struct("ts", "calls"))
    def at_last_seen(c: str):
        # Among rows at the latest instant prefer a non-null value, then the largest.
        return F.max_by(c, F.struct("ts", F.col(c).isNotNull(), F.coalesce(F.col(c), F.lit(""))))

    return with_category(rows).groupBy("id").agg(
        at_last_seen("name").alias("name"),
        at_last_seen("category").alias("category"),
        F.max_by("calls", known).alias("calls"),
        F.max(F.when(F.col("calls").isNotNull(), F.col("ts"))).alias("calls_at"),
        F.max("ts").alias("last_seen"),
    )


def issue_lifetimes(rows: DataFrame) -> DataFrame:
    """Per id: first and last instant, number of distinct polls, largest counter."""
    per_poll = rows.groupBy("id", "ts").agg(F.max("calls").alias("calls"))
    return per_poll.groupBy("id").agg(
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.count(F.lit(1)).alias("n_polls"),
        F.max("calls").alias("max_calls"),
    )


def issue_versions(rows: DataFrame, details: Sequence[str] = DETAILS) -> DataFrame:
    """Each version of an issue's ``details`` with the time it held: id, valid_from, valid_to, details.

    ``rows`` need id, the details as text and the parsed instant ts. A version
    begins where the details differ from those of the poll before; the last
    one's valid_to is null. If a poll has several details for an issue, the first
    count, column by column, nulls last.

    Polls repeat texts far more often than issues are edited. Each text is
    therefore kept once per issue, and polls are compared by its number.
    """
    # Nulls leave a hash unchanged, so it covers which columns are null as well.
    mark = F.xxhash64(*details, *[F.col(c).isNull() for c in details])
    seen = rows.where("ts is not null").withColumn("mark", mark)
    in_order = Window.partitionBy("id").orderBy(*[F.col(c).asc_nulls_last() for c in details])
    texts = seen.select("id", "mark", *details).distinct().withColumn("number", F.row_number().over(in_order))
    numbers = texts.select(F.col("id").alias("of"), F.col("mark").alias("text"), "number")
    polls = (
        seen.select("id", "ts", "mark")
        .distinct()
        .join(numbers, F.col("id").eqNullSafe(F.col("of")) & (F.col("mark") == F.col("text")))
        .groupBy("id", "ts")
        .agg(F.min("number").alias("number"))
    )
    by_time = Window.partitionBy("id").orderBy("ts")
    changes = polls.withColumn("before", F.lag("number").over(by_time)).where("before is null or before != number")
    spans = changes.select(
        F.col("id").alias("of"), F.col("ts").alias("valid_from"), F.lead("ts").over(by_time).alias("valid_to"), F.col("number").alias("text")
    )
    held = spans.join(texts, F.col("id").eqNullSafe(F.col("of")) & (F.col("number") == F.col("text")))
    return held.select("id", "valid_from", "valid_to", *details)


def counter_resets(rows: DataFrame) -> DataFrame:
    """Polls where an issue's counter went below its previous observed value."""
    per_poll = rows.where(F.col("calls").isNotNull()).groupBy("id", "ts").agg(F.max("calls").alias("calls"))
    previous = F.lag("calls").over(Window.partitionBy("id").orderBy("ts"))
    steps = per_poll.select("id", F.col("ts").alias("at"), previous.alias("previous_calls"), "calls")
    return steps.where(F.col("calls") < F.col("previous_calls"))


def merge_snapshots(stored: DataFrame, replayed: DataFrame) -> DataFrame:
    """One row per (id, inserted_at_utc): the stored row when the key is stored, else the replayed one.

    Stored rows sharing a key give their largest non-null counter. The
    union is grouped once (a single shuffle on the key); a ``source`` column
    already present in ``stored`` is kept, so merging a merge's output again
    with the same archive changes nothing.
    """
    stored_source = F.col("source") if "source" in stored.columns else F.lit("stored")
    both = stored.select("id", "inserted_at_utc", "calls", stored_source.alias("source"),
                         F.lit(0).alias("rank")).unionByName(
        replayed.select("id", "inserted_at_utc", "calls", F.lit("replayed").alias("source"), F.lit(1).alias("rank")))
    best_rank = F.min("rank")
    merged = both.groupBy("id", "inserted_at_utc").agg(
        best_rank.alias("best"),
        F.max(F.when(F.col("rank") == 0, F.col("calls"))).alias("stored_calls"),
        F.max(F.when(F.col("rank") == 1, F.col("calls"))).alias("replayed_calls"),
        F.min_by("source", "rank").alias("source"),
    )
    calls = F.when(F.col("best") == 0, F.col("stored_calls")).otherwise(F.col("replayed_calls"))
    return merged.select("id", "inserted_at_utc", calls.alias("calls"), "source")


def category_switches(rows: DataFrame) -> DataFrame:
    """Instants at which an issue's category differs from its previous one: id, at, previous_category, category.

    ``rows`` need id, the parsed instant ts and category; no category (null) is
    a value of its own. Of several at one instant the first name counts.
    """
    polls = rows.where("ts is not null").groupBy("id", "ts").agg(F.min("category").alias("category"))
    order = Window.partitionBy("id").orderBy("ts")
    before = polls.withColumn("previous", F.lag(F.struct("category")).over(order))
    changed = before.where(F.col("previous").isNotNull() & ~F.col("category").eqNullSafe(F.col("previous.category")))
    return changed.select("id", F.col("ts").alias("at"), F.col("previous.category").alias("previous_category"), "category")
