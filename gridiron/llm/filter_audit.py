"""How document filters overlap, and what their order changes.

Every document is reduced to the set of filters that it fails. Counts of these
sets are additive: from at most 32 of them for each source follow all 120 orders
of the five filters, what each filter removes in its place, and its fair share.

One filter is failed by repeated texts, which takes the whole table to decide. A
counting Bloom filter goes first: each task counts its texts in a few slots each,
and the sums over all tasks show which texts are alone in one of their slots.
These are certainly unique. Only the others are shuffled, and grouped by their
full text.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations
from math import factorial
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.llm.bitmaps import bits_for, bitmap, is_set
from gridiron.llm.storage import store
from gridiron.sources.tables import read_table

#: The filters, by what a text fails them for: few words, few different words,
#: many capitals, symbols, and being a repeated text.
FILTERS = "ABCDE"
#: Slots that a text is counted in, and slots for each text. From 33 million documents on slots
#: get scarcer and more texts are shuffled; the result stays the same.
PROBES, SLOTS_PER_TEXT = 3, 16


def failures() -> list[Column]:
    """Letters of the filters that a ``text`` fails by itself, else null. Words are separated by ASCII white space."""
    words = F.array_remove(F.split("text", r"[ \t-\r]+"), "")
    capitals = F.length("text") - F.length(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return [
        F.when(F.size(words) < 50, "A"),
        F.when(100 * F.size(F.array_distinct(words)) < 65 * F.size(words), "B"),
        F.when(100 * capitals > 5 * F.length("text"), "C"),
        F.when(F.col("text").rlike("[#$%&*|]"), "D"),
    ]


def _slots(size: int) -> list[Column]:
    return [F.pmod(F.xxhash64("key", F.lit(i)), F.lit(size)) for i in range(PROBES)]


def counting_sketch(keys: DataFrame) -> np.ndarray:
    """Which slots more than one ``key`` of ``keys`` was counted in, one bit for each slot."""
    size = bits_for(keys.count(), SLOTS_PER_TEXT)
    counted = keys.select(F.explode(F.array(*_slots(size))).alias("slot")).groupBy("slot").count()
    return bitmap(counted.where("count > 1").select("slot"), size)


def possible_repeat(sketch: np.ndarray) -> Column:
    """Whether a row's ``key`` shares all its slots, as every repeated one does."""
    return reduce(and_, [is_set(sketch, slot) for slot in _slots(8 * len(sketch))])


def failed_filters(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``part``, ``fails``) of every row of ``docs``; ``fails`` has the letters of FILTERS that it fails."""
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    keyed = texts.withColumn("key", F.xxhash64("text"))
    alone = store(keyed.select("doc_id", "part", "key", F.concat_ws("", *failures()).alias("fails")), "filter-failures")
    repeat = possible_repeat(counting_sketch(alone.select("key")))
    firsts = keyed.where(repeat).groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.first("key").alias("key"))
    first = firsts.select("doc_id", "key", F.lit(True).alias("first"))
    copied = repeat & F.col("first").isNull() & F.col("doc_id").isNotNull()
    return alone.join(first, ["doc_id", "key"], "left").select("doc_id", "part", F.concat("fails", F.when(copied, "E").otherwise("")).alias("fails"))


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each place of every order, for each ``source`` of ``docs``.

    ``docs`` has ``doc_id``, ``source`` and ``text``, ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``; other columns are ignored. One row per ``part``
    (the source, null as empty), ``filter_order`` and ``step``, with the number of
    documents that are ``kept`` after the step, ``removed`` in it, ``redundant``
    (removed before, though they fail this filter too), ``unique_fails`` (fail
    this filter alone), ``good_lost`` and ``toxic_lost`` (removed in it, with that
    label) and ``shapley`` (what the filter removes, summed over all orders).

    A null text counts as empty. A text is repeated if a smaller id has it;
    rows that agree in id and text are not copies of each other, and rows
    without an id neither are copies nor have any. An id with several labels
    has them all. Empty tables give no rows.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    counts = [F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")]
    masks = failed_filters(docs).join(marks, "doc_id", "left").groupBy("part", "fails").agg(*counts)
    parts = masks.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("masks"))
    orders = ["".join(order) for order in permutations(FILTERS)]
    steps = (
        parts.select("part", "masks", F.explode(F.lit(orders)).alias("filter_order"))
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
        .selectExpr("*", "substring(filter_order, step, 1) AS own", "substring(filter_order, 1, step - 1) AS before")
    )
    count = lambda which, value="m.n": f"aggregate(filter(masks, m -> {which}), 0L, (total, m) -> total + {value})"
    untouched = "translate(m.fails, before, '') = m.fails"
    removed = f"contains(m.fails, own) AND {untouched}"
    return steps.selectExpr(
        "part",
        "filter_order",
        "step",
        f"{count(f'{untouched} AND NOT contains(m.fails, own)')} AS kept",
        f"{count(removed)} AS removed",
        f"{count(f'contains(m.fails, own) AND NOT ({untouched})')} AS redundant",
        f"{count('m.fails = own')} AS unique_fails",
        f"{count(removed, 'm.good')} AS good_lost",
        f"{count(removed, 'm.toxic')} AS toxic_lost",
        # Of the filters that a document fails, each comes first in an equal share of all orders.
        f"{count('contains(m.fails, own)', f'm.n * {factorial(len(FILTERS))} div length(m.fails)')} AS shapley",
    )


def run_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the filters overlap in each source of the documents."""
    return filter_audit(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
