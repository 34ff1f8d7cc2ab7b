"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents.  A document's virtual finish
time is the words its source has served once the document is through, divided
by the source's target.  Serving all queues in order of finish time keeps the
mix on target at every point, and at virtual time 1 each source has given
exactly its target, so the mix ends there: it holds the total budget.  A source
whose target exceeds its size starts over, up to MAX_EPOCHS times.

A null text has size 0 and is never taken.  Null sources form one source of
their own, the last in order.  Repeated rows are documents of their own.
Without any words all targets are 0.  Columns named like an added one are
replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_EPOCHS = 3
# Documents in one slice of a source's queue; queues are cut so that none lies in one task.
SLICE_ROWS = 2_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weight 1, 2, ... `cycle`, repeating, for sources in code-point order, null last."""
    order = Window.orderBy(F.col("source").isNull(), "source")
    return sources.withColumn("weight", ((F.row_number().over(order) - 1) % cycle + 1).cast("double"))


def share_budget(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Targets by weight that sum to all sizes; input: source, source_size, weight.

    No target exceeds `max_epochs` times its source's size; what is cut off goes
    to the others by weight.  In order of size per weight the cut sources come
    first, so running sums over the table of sources (one row each) find them.
    """
    sources = sources.withColumn("limit", F.col("source_size") * float(max_epochs))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # What one unit of weight gets if exactly the sources before this one are cut.
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    # The level rises as long as sources must be cut and falls afterwards.
    leveled = sources.withColumn("level", level)
    unit = F.max("level").over(everything)
    return (leveled.withColumn("target", F.least(F.col("limit"), F.coalesce(unit, F.lit(0.0)) * F.col("weight")))
            .select("source", "source_size", "target"))


def mix_sources(documents: DataFrame, weigh=cyclic_weights, max_epochs: int = MAX_EPOCHS, seed: int = 7) -> DataFrame:
    """The documents with size, source_size, target, taken and virtual_finish.

    `taken` counts the words the mix takes, repeats included; virtual_finish is
    when the document's first copy is through (above 1: not or not wholly
    taken).  `weigh` adds a column weight to the table of sources.  The shuffle
    is a hash of id and text, so reruns agree.
    """
    sized = documents.drop("size", "source_size", "target", "taken", "virtual_finish").withColumns({
        "size": word_count(F.col("text")),
        "_order": F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")),
    })
    # Queues are cut into slices by the leading bits of the shuffled order.
    rows = documents.count()
    slices = max(1, rows // SLICE_ROWS)
    sized = sized.withColumn("_slice", F.pmod(F.shiftright(F.col("_order"), 20), F.lit(slices)))
    parts = (sized.select("source", "_slice", "size").groupBy("source", "_slice")
             .agg(F.sum("size").alias("_part")))
    queue = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    targets = share_budget(weigh(parts.groupBy("source").agg(F.sum("_part").alias("source_size"))), max_epochs)
    starts = (parts.withColumn("_before", F.coalesce(F.sum("_part").over(queue), F.lit(0)))
              .join(targets, parts["source"].eqNullSafe(targets["source"])).drop(targets["source"])
              .select(F.col("source").alias("_source"), F.col("_slice").alias("_at"), "_before", "source_size", "target"))
    within = (Window.partitionBy("source", "_slice").orderBy("_order", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    queued = (sized.withColumn("_inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_at"))))
    start = F.col("_before") + F.col("_inside")
    budget = F.round("target").cast("long")
    taken = sum((F.greatest(F.lit(0), F.least(F.col("size"), budget - epoch * F.col("source_size") - start))
                 for epoch in range(max_epochs)), F.lit(0))
    return (queued.withColumn("taken", taken.cast("long"))
            .withColumn("virtual_finish", F.when(F.col("target") > 0, (start + F.col("size")) / F.col("target")))
            .drop("_order", "_slice", "_inside", "_source", "_at", "_before"))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: the documents' own columns, one row per whole copy taken, in serving order.

    A copy cut off by the end of the mix counts if at least half of it is taken.
    Copies of a document stand at their own finish times.
    """
    mixed = mix_sources(documents, **options)
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    return (mixed.where((F.col("size") > 0) & (copies > 0))
            .withColumn("_epoch", F.explode(F.sequence(F.lit(0), copies - 1)))
            .withColumn("_finish", F.col("virtual_finish") + F.col("_epoch") * F.col("source_size") / F.col("target"))
            .sort("_finish").select(*documents.columns))
