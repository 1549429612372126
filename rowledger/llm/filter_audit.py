"""How filters for training text interact: what each removes in every order of application."""

from __future__ import annotations

import json
from collections.abc import Mapping
from itertools import permutations
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shards import kept_table
from .term_matrix import word_totals
from .text_batches import quoted


def with_failures(df: DataFrame, key: str = "doc_id", text: str = "text", keep=()) -> DataFrame:
    """``key``, the columns ``keep`` and which of five filters each text fails (``A`` to ``E``).

    * ``A``: under 100 words; ``B``: under 80 % of its words are distinct;
    * ``C``: over 10 % of its characters are A-Z; ``D``: it holds one of ``#$%&*|``;
    * ``E``: a row with a smaller key has the same text.

    Words come from the document-term matrix. A null text counts as empty. Rows of equal
    key don't fail ``E`` for each other; a null key neither fails it nor makes others fail.
    An empty table gives no rows.
    """
    whole = F.coalesce(quoted(text), F.lit(""))
    docs = df.select(
        quoted(key).alias("__key"), *[quoted(c) for c in keep], whole.alias("__text"),
        F.sha2(whole, 256).alias("__digest"), F.length(whole).alias("__length"),
    )
    signs = {"__capitals": ascii_uppercase, "__signs": "#$%&*|"}
    totals = kept_table(word_totals(docs, "__text", ["__key", "__digest", "__length", *keep], signs), "totals")
    first = totals.groupBy("__digest").agg(F.min("__key").alias("__key"), F.lit(True).alias("__first"))
    # Joined by key and text together, a text that many rows share is no hot key.
    found = totals.join(first, ["__key", "__digest"], "left")
    return found.select(
        F.col("__key").alias(key), *[quoted(c) for c in keep],
        (F.col("n_words") < 100).alias("A"), (100 * F.col("n_distinct") < 80 * F.col("n_words")).alias("B"),
        (100 * F.col("__capitals") > 10 * F.col("__length")).alias("C"), (F.col("__signs") > 0).alias("D"),
        (F.col("__first").isNull() & F.col("__key").isNotNull()).alias("E"),
    )


def audit_orders(df: DataFrame, filters: str, part: Column, lost: Mapping[str, Column] | None = None) -> DataFrame:
    """What each filter removes from each part, for all orders of the filters.

    ``filters`` names boolean columns of one letter that are true for rows failing a filter.
    One row comes back for each ``part``, ``filter_order`` and ``step``, with the rows

    * ``kept`` after the step, ``removed`` by it, and ``redundant``: failing its filter, but removed before;
    * failing its filter alone (``unique_fails``), and for each of the conditions ``lost``, those removed that fulfil it;
    * ``shapley``: removed by its filter, summed over all orders.

    Rows are counted once by the set of filters that they fail; the orders are worked out
    from these few counts. A null part is the empty string. An empty table gives no rows.
    """
    lost = lost or {}
    bits = {name: 1 << i for i, name in enumerate(filters)}
    failed = sum((F.when(F.col(name), bit).otherwise(0) for name, bit in bits.items()), F.lit(0))
    marks = [F.count_if(condition).alias(name) for name, condition in lost.items()]
    sets = df.groupBy(F.coalesce(part, F.lit("")).alias("part"), failed.alias("failed")).agg(F.count("*").alias("n"), *marks)
    parts = sets.groupBy("part").agg(F.collect_list(F.struct("failed", "n", *lost)).alias("sets"))
    steps = [
        {"filter_order": "".join(order), "step": i + 1, "own": bits[name], "before": sum(bits[x] for x in order[:i])}
        for order in permutations(filters)
        for i, name in enumerate(order)
    ]
    listed = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, own int, before int>>")
    own, before = F.col("own"), F.col("before")

    def total(condition, value=lambda s: s["n"]) -> Column:
        return F.aggregate(F.filter("sets", condition), F.lit(0).cast("long"), lambda n, s: n + value(s))

    fails = lambda s: s["failed"].bitwiseAND(own) != 0
    earlier = lambda s: s["failed"].bitwiseAND(before) != 0
    removed = lambda s: fails(s) & ~earlier(s)
    orders = len(steps) // max(1, len(filters))
    # Each of the filters that a row fails comes first among them in as many orders.
    share = lambda s: F.round(s["n"] * orders / F.bit_count(s["failed"])).cast("long")
    return parts.select("part", "sets", F.inline(listed)).select(
        "part", "filter_order", "step",
        total(lambda s: ~fails(s) & ~earlier(s)).alias("kept"),
        total(removed).alias("removed"),
        total(lambda s: fails(s) & earlier(s)).alias("redundant"),
        total(lambda s: s["failed"] == own).alias("unique_fails"),
        *[total(removed, lambda s, name=name: s[name]).alias(name) for name in lost],
        total(fails, share).alias("shapley"),
    )
