"""Mix sources to target weights by weighted sampling without replacement (Efraimidis and Spirakis, 2006).

A source is first taken whole as often as its budget allows. For the rest, each document draws an exponential key
divided by its quality weight, and documents are taken by rising key until their sizes add up to what is left.

Only the key at which that happens is needed. A histogram of the keys shows the range that holds it, a histogram of
that range shows the sliver, and just the sliver's keys are sorted. So no source is sorted by one task, the texts are
not shuffled, and all of it is SQL. The targets are worked out by a single task, from one row per source.
"""

import sys
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    try_mod,
    when,
    xxhash64,
)

from millrace.llm.expressions import SYMBOLS, let, split_words
from millrace.llm.frames import pack_rows, text, unpack_rows, with_fields
from millrace.operators.joins import Lookup, lookup_join
from millrace.sources.workspace import materialize, release

_MIN_QUALITY = 1e-9

# The histograms cut up the logarithm of the keys, so the scale of the qualities doesn't matter: a range holds at most
# about one in 700 of a source's documents, and each of its 65,536 slivers one in 45 million.
_BINS_PER_LOG_UNIT = {"range": 2**8, "sliver": 2**24}


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_epochs: int = 3,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Decide how many ``copies`` of each document make a mix of ``budget`` times the corpus's words.

    ``weight`` is computed on one row per source, from its ``source`` and ``source_size``. Sources share the budget by
    weight, but none gets more than ``max_epochs`` times its size; the excess goes to the others by weight. The higher
    a document's ``quality``, the likelier it is in the last, partial epoch. By default that is high for varied words
    and few symbols. Also adds ``size`` (its words), ``source_size``, its source's ``target`` and ``taken`` (``size``
    times ``copies``). A source misses its target by at most half a document. Equal ``seed``s give equal mixes.

    A document without words gets no copies, and nor does a source whose weight is null or not positive. A quality
    that is null or not positive comes last. A null source is a source of its own. Rows with the same id and text
    draw the same key and are taken together, like one larger document. An empty table gives an empty one, and the
    results replace input columns of their names.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "The budget must not be negative, and there must be at least one epoch."
        )
    rows = _with_sampling_keys(docs, quality, seed)
    log_key = log(greatest("key", lit(sys.float_info.min)))
    parts = (
        floor(log_key * count).alias(name) for name, count in _BINS_PER_LOG_UNIT.items()
    )
    draws = materialize(rows.select("origin", "size", "key", *parts))
    histogram = materialize(
        draws.groupBy("origin", "range").agg(F.sum("size").alias("size"))
    )
    targets = materialize(
        _compute_source_targets(histogram, weight, budget, max_epochs)
    )
    plan = Lookup.of(
        targets.join(_find_cutoff_keys(draws, histogram, targets), "origin", "left")
    )
    release(draws, histogram, targets)

    key, last_key = col("key"), col("last_key")
    in_partial_epoch = (key < last_key) | ((key == last_key) & col("takes_last"))
    copies = when(
        col("size") > 0, col("epochs") + in_partial_epoch.cast("bigint")
    ).otherwise(0)
    rows = plan.join_to(rows, ["origin"]).withColumns(
        {"copies": copies, "taken": copies * col("size")}
    )
    return unpack_rows(rows, "size", "source_size", "target", "taken", "copies")


def expand_mix(planned: DataFrame) -> DataFrame:
    """The mix itself: each row of ``plan_mix`` once per copy, with that copy's ``epoch`` from 1."""
    return planned.filter("copies > 0").withColumn(
        "epoch", explode(sequence(lit(1), col("copies")))
    )


def _with_sampling_keys(
    docs: DataFrame, quality: Column | None, seed: int
) -> DataFrame:
    """The boxed documents with their ``size``, their ``key`` and their source as ``origin``, which is never null."""
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "row.doc_id", text()), 12) + 0.5
    ) / 2.0**52

    def drawn(words: Column) -> Column:
        merit = (
            _prose_quality_weight(words)
            if quality is None
            else nanvl(col("quality"), lit(0.0))
        )
        key = -log(uniform) / greatest(merit, lit(_MIN_QUALITY))
        return struct(F.size(words).cast("bigint").alias("size"), key.alias("key"))

    rows = (
        pack_rows(docs)
        if quality is None
        else pack_rows(docs, quality=quality.cast("double"))
    )
    origin = struct(col("row.source").cast("string").alias("source"))
    return with_fields(
        rows.withColumn("origin", origin), let(split_words(text()), drawn)
    )


def _prose_quality_weight(words: Column) -> Column:
    """A weight from 0 to 1: the variety of the words (Herdan's C), lowered by the number of symbols per word."""
    count = F.size(words) + 1
    variety = log(F.size(array_distinct(words)) + 1) / log(count + 1)
    return variety * count / (count + regexp_count(text(), lit(f"[{SYMBOLS}]")))


def _compute_source_targets(
    histogram: DataFrame, weight: Column, budget: float, max_epochs: int
) -> DataFrame:
    """Each source's ``target``, as whole ``epochs`` and a ``remainder`` of words.

    Sources fill up in the order of their limit per weight. If those before one are full, the others share what is
    left at some number of words per weight; the true number is the highest of these.
    """
    sources = (
        histogram.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .select("*", "origin.source")
    )
    sources = sources.withColumn(
        "weight", greatest(nanvl(weight.cast("double"), lit(0.0)), lit(0.0))
    )

    size = col("source_size")
    share = col("weight")
    everything = Window.partitionBy()
    limit = size * max_epochs
    filling = Window.orderBy(try_divide(limit, share).asc_nulls_last(), "source")
    full = F.sum(limit).over(filling.rowsBetween(Window.unboundedPreceding, 0)) - limit
    open_weight = F.sum(share).over(Window.orderBy(desc("place")))
    left = F.sum(size).over(everything) * float(budget) - full
    words = F.round("target").cast("bigint")
    return (
        sources.withColumns({"left": left, "place": row_number().over(filling)})
        .withColumn("level", try_divide("left", open_weight))
        .withColumn(
            "target",
            least(limit, share * coalesce(F.max("level").over(everything), lit(0.0))),
        )
        .withColumn("remainder", try_mod(words, size))
        .withColumn(
            "epochs", F.round(try_divide(words - col("remainder"), size)).cast("bigint")
        )
        .select("origin", "source_size", "target", "epochs", "remainder")
    )


def _find_cutoff_keys(
    draws: DataFrame, histogram: DataFrame, targets: DataFrame
) -> DataFrame:
    """The ``last_key`` of each source's partial epoch, and whether it ``takes_last`` to come nearer to its target."""

    def crossing(parts: DataFrame, order: str) -> DataFrame:
        """The part in which the running size passes the ``remainder``, and what remains of that when it starts."""
        before = F.sum("size").over(Window.partitionBy("origin").orderBy(order)) - col(
            "size"
        )
        return parts.withColumn("remainder", col("remainder") - before).filter(
            "remainder >= 0 AND remainder < size"
        )

    last = crossing(
        histogram.join(targets.select("origin", "remainder"), "origin"), "range"
    )
    for coarse, fine in pairwise([*_BINS_PER_LOG_UNIT, "key"]):
        inside = lookup_join(draws, last.drop("size"), ["origin", coarse])
        last = crossing(
            inside.groupBy("origin", fine, "remainder").agg(
                F.sum("size").alias("size")
            ),
            fine,
        )
    return last.selectExpr(
        "origin", "key AS last_key", "2 * remainder >= size AS takes_last"
    )
