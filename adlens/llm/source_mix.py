"""Mix the documents of several sources to target weights, by Pareto order sampling.

A source's target is its share of the mix by weight, but never more than a
fixed number of times its own size.  When a source should give 1.4 times its
words, every document is taken once for certain, and a sample takes the rest:
each document draws a random number, its odds are divided by the odds of the
chance it should have, and the documents with the lowest quotients are taken
until the source's words are used up.  The sample's size is therefore fixed,
where independent draws would scatter around it.  Chances differ within a
source: long texts, which teach a model to follow long contexts, have better
ones than fragments.

Everything is DataFrame functions.  A source may hold any share of all rows:
no task ever sorts a whole source, since sums over a fixed number of quotient
ranges tell in which range the sample ends, and only that range is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.tables import stored, words

RANGES = 4096
#: Bytes of a text that has its source's own chance, and how often the shortest and longest texts draw for it.
USUAL_BYTES = 2000
DRAWS = (0.5, 2.0)


def source_targets(sized: DataFrame, weights: Sequence[float], total_share: float, max_copies: float) -> DataFrame:
    """One row per source: its size and its target, from rows of (source, size).

    Sources take the weights in turn, in the order of their names (code points,
    a missing name last).  A target above ``max_copies`` times the source's size
    stops there, and the other sources share the excess by weight.  With a
    common level, each target is the smaller of level times weight and that
    limit.  Taking the sources in the order in which they reach their limits,
    and assuming that just the first few have, gives a level too low for every
    assumption but the right one, so the level is the highest.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    limits = sources.withColumn("weight", F.lit([float(w) for w in weights])[turn]).withColumn(
        "limit", F.col("source_size") * float(max_copies)
    )
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    stopped = F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("limit")
    sharing = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(every) * float(total_share)
    return (
        limits.withColumn("level", (total - stopped) / sharing)
        .withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(every)))
        .select("source", "source_size", "target")
    )


def _quotient(seed: int) -> Column:
    """Random odds over inclusion odds, as a number from 0 to 1 that keeps their order.

    A text of usual size has its source's chance.  Others have the chance of
    one success in as many draws as the root of their size says.
    """
    draw = (F.call_function("shiftrightunsigned", F.xxhash64("id", F.lit(seed)), F.lit(11)) + 0.5) / float(2**53)
    draws = F.greatest(F.lit(DRAWS[0]), F.least(F.lit(DRAWS[1]), F.sqrt(F.col("bytes") / USUAL_BYTES)))
    inclusion = F.pow(1 - F.col("chance"), -draws) - 1
    quotient = draw / (1 - draw) / inclusion
    return F.when(F.col("chance") > 0, quotient / (1 + quotient))


def _with_quotient(rows: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    same = rows["source"].eqNullSafe(sources["source"])
    joined = rows.join(sources, same, "left").drop(sources["source"])
    return joined.withColumn("quotient", _quotient(seed)).withColumn(
        "range", F.least(F.floor(F.col("quotient") * RANGES), F.lit(RANGES - 1))
    )


def sampling_plan(
    sized: DataFrame, weights: Sequence[float], total_share: float, max_copies: float, seed: int
) -> DataFrame:
    """One row per source that says which of its documents the mix takes, and how often.

    Every document is taken ``whole`` times, and once more up to the quotient
    and id in ``last``.  What is then still missing is a part of one document's
    words; ``filler`` is the document not yet taken whose length comes closest.
    """
    targets = source_targets(sized, weights, total_share, max_copies)
    copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    sources = stored(
        targets.withColumn("whole", F.floor(copies + 1e-9))
        .withColumn("chance", F.greatest(copies - F.col("whole"), F.lit(0.0)))
        .withColumn("rest", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0))),
        "source-targets",
    )
    drawn = _with_quotient(sized, sources, seed).where("quotient IS NOT NULL")

    per_range = drawn.groupBy("source", "rest", "range").agg(F.sum("size").alias("words"))
    up_to = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = (
        per_range.withColumn("reached", F.sum("words").over(up_to))
        .where(F.col("reached") > F.col("rest"))
        .groupBy("source")
        .agg(F.min_by(F.struct("range", (F.col("reached") - F.col("words")).alias("before")), "range").alias("end"))
    )
    last_range = drawn.join(ends, drawn["source"].eqNullSafe(ends["source"]) & (drawn["range"] == ends["end"]["range"]))
    last_range = last_range.drop(ends["source"])
    in_order = Window.partitionBy("source").orderBy("quotient", "id")
    taken = (
        last_range.withColumn("reached", F.col("end")["before"] + F.sum("size").over(in_order))
        .where(F.col("reached") <= F.col("rest"))
        .groupBy("source")
        .agg(F.max(F.struct("quotient", "id")).alias("last"), F.max("reached").alias("reached"))
    )
    cut = stored(
        sources.join(ends, sources["source"].eqNullSafe(ends["source"]), "left")
        .drop(ends["source"])
        .join(taken, sources["source"].eqNullSafe(taken["source"]), "left")
        .drop(taken["source"])
        .withColumn("missing", F.col("rest") - F.coalesce("reached", F.col("end")["before"], F.lit(0.0))),
        "sample-ends",
    )
    fit = F.abs(F.col("size") - F.col("missing"))
    fillers = (
        _with_quotient(sized, cut, seed)
        .where(~_sampled() & (fit < F.col("missing")))
        .groupBy("source")
        .agg(F.min(F.struct(fit.alias("fit"), "quotient", "id")).alias("filler"))
    )
    return cut.join(fillers, cut["source"].eqNullSafe(fillers["source"]), "left").drop(fillers["source"])


def _sampled() -> Column:
    """Whether the sample takes a document, from its quotient and its source's plan."""
    end = F.col("end")["range"]
    at_end = (F.col("range") == end) & (F.struct("quotient", "id") <= F.col("last"))
    in_sample = F.col("quotient").isNotNull() & (end.isNull() | (F.col("range") < end) | F.coalesce(at_end, F.lit(False)))
    return F.coalesce(in_sample, F.lit(False))


def with_copies(rows: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Add to rows of (id, source, bytes, ...) how many ``copies`` the mix takes."""
    fills = F.coalesce(F.struct("quotient", "id") == F.struct("filler.quotient", "filler.id"), F.lit(False))
    extra = (_sampled() | fills).cast("long")
    return _with_quotient(rows, plan, seed).withColumn("copies", F.col("whole") + extra)


def _sized(docs: DataFrame, id_col: str, source_col: str, text_col: str) -> DataFrame:
    size = F.size(words(F.col(text_col))).cast("long")
    return docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"), _bytes(text_col))


def _bytes(text_col: str) -> Column:
    return F.coalesce(F.octet_length(text_col), F.lit(0)).alias("bytes")


def source_mix(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    total_share: float = 1.5,
    max_copies: float = 2.0,
    seed: int = 7,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """How many copies of each document the mix takes.

    ``weights`` go to the sources in turn; the mix holds ``total_share`` times
    the words of all documents, and no source more than ``max_copies`` times
    its own.  Returns one row per input row: the id, ``source``, ``size`` (in
    words), ``source_size``, ``target``, ``copies`` and ``taken`` (words).  The
    same rows and seed give the same mix.

    A NULL source is a source of its own and the last in turn.  A NULL or empty
    text has size 0.  Repeated rows draw the same random number and are taken
    or left together.  An empty table gives an empty result.
    """
    sized = stored(_sized(docs, id_col, source_col, text_col), "document-sizes")
    plan = stored(sampling_plan(sized, weights, total_share, max_copies, seed), "sampling-plan")
    return with_copies(sized, plan, seed).select(
        F.col("id").alias(id_col),
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def mixed_documents(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    total_share: float = 1.5,
    max_copies: float = 2.0,
    seed: int = 7,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """The mix itself: each document's row as often as ``source_mix`` takes it, with its own columns."""
    sized = stored(_sized(docs, id_col, source_col, text_col), "document-sizes")
    plan = stored(sampling_plan(sized, weights, total_share, max_copies, seed), "sampling-plan")
    rows = docs.select(
        F.struct("*").alias("document"), F.col(id_col).alias("id"), F.col(source_col).alias("source"), _bytes(text_col)
    )
    repeated = with_copies(rows, plan, seed).where("copies > 0")
    return repeated.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")
