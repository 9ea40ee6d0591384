"""Mix sources to target weights by weighted fair queueing, on built-in functions only.

Each source queues its documents in shuffled order, over and over. A document's virtual finish
time is the number of words its source has queued up to and including it, divided by the
source's weight. Serving documents by finish time until the word budget is spent gives every
source words in proportion to its weight, and a source that runs out leaves its share to the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwise.llm.tables import free_name, saved

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def repeating_weights(docs: DataFrame, pattern: list[float], source_col: str = "source") -> DataFrame:
    """``source`` and ``weight``: the weights of ``pattern`` dealt in turn to the sources by name, NULL last."""
    names = docs.select(F.col(source_col).alias("source")).distinct()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in pattern])
    return names.select("source", F.get(weights, F.pmod(turn, F.lit(len(pattern)))).alias("weight"))


def source_targets(sources: DataFrame, total_share: float, max_passes: int) -> DataFrame:
    """Add ``target``, the words each source (``source_size``, ``weight``) gives to the mix, and
    ``last_finish``, the virtual time at which the mix is complete.

    All targets make up ``total_share`` of all words. None exceeds ``max_passes`` times its
    source; what such a source can't give is shared by weight among the others until none is
    above. Each turn of the loop closes at least one more source and reads one aggregate row.
    """
    limit = F.col("source_size") * F.lit(float(max_passes))
    budget = total_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        full = F.col("weight") * F.lit(level) >= limit
        given, open_weight = sources.agg(
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)), F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))
        ).first()
        reached = (budget - given) / open_weight if open_weight > 0 else level
        if reached <= level:
            return sources.withColumns({"target": F.least(limit, F.col("weight") * F.lit(level)), "last_finish": F.lit(level)})
        level = reached


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.5,
    max_passes: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Decide how often the mix takes each document.

    ``weights`` has one row per source (``source``, ``weight``); a source without a row gives
    nothing. Returns for each row of ``docs``: its id, ``source``, ``size`` (words), ``mark`` (a
    hash of id and text), ``source_size``, ``target``, ``copies`` (0 to ``max_passes``),
    ``taken`` (``size`` times ``copies``) and ``finish_times``, the virtual finish time of each copy
    taken. Every source queues all its documents up to ``max_passes`` times, and the mix is cut at one
    virtual time for all: a copy is taken when half of it is served by then, so a source
    misses its target by at most half a document. NULL is a source like any other; NULL texts
    have no words and are taken with their neighbours. Repeated rows are queued one by one. The
    order is a hash of id and text, so reruns agree.

    A source with n documents is cut into about sqrt(n) stretches of about sqrt(n) documents:
    running sums over the stretches and inside each give the queue position without putting a
    source into one task.
    """
    sized = saved(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
            F.xxhash64(F.col(id_col), F.col(text_col)).alias("mark"),
        )
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    given = weights.select(F.col("source").alias("named"), "weight")
    totals = saved(totals.join(given, F.col("source").eqNullSafe(F.col("named")), "left").drop("named").fillna(0.0, "weight"))
    sources = source_targets(totals, total_share, max_passes).withColumnRenamed("source", "named")

    place = F.shiftrightunsigned("mark", 1)
    stretch = F.floor(place / F.lit(2.0**63) * F.ceil(F.sqrt("rows"))).cast("long")
    queued = sized.join(sources, F.col("source").eqNullSafe(F.col("named"))).drop("named").withColumn("stretch", stretch)
    inside = Window.partitionBy("source", "stretch").orderBy(place, "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    queued = queued.withColumn("inside", F.sum("size").over(inside))
    earlier = Window.partitionBy("of").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = queued.groupBy(F.col("source").alias("of"), F.col("stretch").alias("part")).agg(F.sum("size").alias("words"))
    parts = parts.select("of", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    queued = queued.join(parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("stretch") == F.col("part")))

    served = F.col("before") + F.col("inside")
    weight = F.nullif("weight", F.lit(0.0))
    finish = F.transform(F.array(*[F.lit(k) for k in range(max_passes)]), lambda k: (served + k * F.col("source_size")) / weight)
    mixed = queued.withColumn("finish_times", F.filter(finish, lambda at: at - F.col("size") / 2 / weight < F.col("last_finish")))
    return mixed.withColumn("copies", F.size("finish_times")).select(
        F.col("id").alias(id_col), "source", "size", "mark", "source_size", "target", "copies",
        (F.col("size") * F.col("copies")).alias("taken"), "finish_times",
    )


def draw_mix(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` as often as ``mixed`` takes them, with the columns of ``docs``, in order of virtual finish time.

    Any stretch of the result holds the sources by weight, until one runs out. Repeated rows
    can't be told apart, so each is taken as often as the one taken most.
    """
    times, finish, mark, other = (free_name(docs, c) for c in ("finish_times", "finish", "mark", "other_id"))
    wanted = mixed.where("copies > 0").groupBy(F.col(id_col).alias(other), F.col("mark").alias(mark))
    wanted = wanted.agg(F.max(F.struct("copies", "finish_times"))["finish_times"].alias(times))
    marked = docs.withColumn(mark, F.xxhash64(F.col(id_col), F.col(text_col)))
    drawn = marked.join(wanted, mark).where(F.col(id_col).eqNullSafe(F.col(other)))
    drawn = drawn.withColumn(finish, F.explode(times)).orderBy(finish, mark)
    return drawn.select(*[F.col(f"`{c}`") for c in docs.columns])
