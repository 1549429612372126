"""Quality rules learned from labels: an ordered list of threshold conditions.

Sequential covering finds one rule at a time. A rule grows on two thirds of the
labelled rows, condition by condition, while that tells junk from good text; it
is then pruned on the last third. Rows that it covers are set aside before the
next rule. The list becomes one Spark expression, ``when(...).when(...)``.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text_batches import map_texts

#: Signs that mark up code, tables or junk rather than prose.
SYMBOLS = "#*$%&|<>"
#: Labelled rows that the rules are learned from, at most about this many.
LABELLED_ROWS = 20_000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capital_words", "n_shouts"]


def repeated_words(words: list) -> int:
    """Words that lie in a three-word window found twice or more, its first place included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    often = Counter(windows)
    covered, reach = 0, 0
    for i, window in enumerate(windows):
        if often[window] > 1:
            covered += i + 3 - max(i, reach)
            reach = i + 3
    return covered


def text_counts(text: str) -> tuple[int, ...]:
    """The counts :data:`COUNTS` of one text. Words are runs without ASCII white space."""
    words = text.encode().split()
    lines = [x for x in text.split("\n") if x.strip(" \t\r\v\f")]
    return (
        len(words),
        len(text) - sum(map(text.count, " \t\n\r\v\f")),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        sum(map(bytes.isupper, words)),
        text.count("!"),
    )


def with_text_counts(df: DataFrame, text: str = "text", keep=None) -> DataFrame:
    """Add the columns :data:`COUNTS` (long) for each whole text; a null text counts as empty."""
    added = T.StructType([T.StructField(c, T.LongType(), False) for c in COUNTS])
    return map_texts(df, text, added, lambda texts: [pa.array(c, pa.int64()) for c in zip(*map(text_counts, texts))], keep)


def shares() -> dict[str, Column]:
    """Statistics that do not depend on the length of the text, so rules hold at any length."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "symbol_share": F.col("n_symbols") / chars,
        "dup_line_share": F.col("n_dup_lines") / words,
        "repeat_share": F.col("n_repeat_words") / words,
        "capital_share": F.col("n_capital_words") / words,
        "shout_share": F.col("n_shouts") / words,
        "word_length": F.col("word_chars") / words,
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, columns: dict[str, np.ndarray]) -> np.ndarray:
        values = columns[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def expression(self, features: dict[str, Column]) -> Column:
        return features[self.feature] > self.threshold if self.above else features[self.feature] <= self.threshold


def _covered(rule: list[Condition], columns: dict[str, np.ndarray], rows: int) -> np.ndarray:
    inside = np.ones(rows, bool)
    for condition in rule:
        inside &= condition.holds(columns)
    return inside


def _best_condition(columns: dict[str, np.ndarray], junk: np.ndarray) -> tuple[float, Condition | None]:
    """The condition of highest information gain on the rows that the rule covers so far."""
    bits = lambda p, n: np.log2((p + 1) / (p + n + 2))
    best, found = 0.0, None
    for feature, values in columns.items():
        order = np.argsort(values, kind="stable")
        values, hits = values[order], np.cumsum(junk[order])
        cuts = np.flatnonzero(np.diff(values))
        if not len(cuts):
            continue
        low_junk, low_all, all_junk = hits[cuts], cuts + 1, hits[-1]
        for above, p, n in (
            (False, low_junk, low_all - low_junk),
            (True, all_junk - low_junk, len(values) - all_junk - low_all + low_junk),
        ):
            gain = p * (bits(p, n) - bits(all_junk, len(values) - all_junk))
            i = int(np.argmax(gain))
            if gain[i] > best + 1e-9:
                middle = float(values[cuts[i]] + values[cuts[i] + 1]) / 2
                best, found = float(gain[i]), Condition(feature, above, middle)
    return best, found


def learn_rules(columns: dict[str, np.ndarray], junk: np.ndarray, precision: float = 0.8, max_rules: int = 16) -> list[list[Condition]]:
    """Ordered rules for junk rows; none if nothing tells them apart.

    A rule is kept if at least ``precision`` of the rows that it covers in the
    pruning part are junk. Rows with equal statistics are never told apart.
    """
    junk = np.asarray(junk, bool)
    place = np.arange(len(junk))
    rules: list[list[Condition]] = []
    while len(rules) < max_rules:
        growing, pruning = place[place % 3 > 0], place[place % 3 == 0]
        rule, inside = [], growing
        while junk[inside].any() and not junk[inside].all() and len(rule) < 4:
            _, condition = _best_condition({k: v[inside] for k, v in columns.items()}, junk[inside])
            if condition is None:
                break
            rule.append(condition)
            inside = inside[condition.holds({k: v[inside] for k, v in columns.items()})]
        own = {k: v[pruning] for k, v in columns.items()}

        def worth(rule: list[Condition]) -> float:
            covered = _covered(rule, own, len(pruning))
            p, n = (covered & junk[pruning]).sum(), (covered & ~junk[pruning]).sum()
            return (p - n) / (p + n) if p + n else -1.0

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule.pop()
        if not rule or worth(rule) < 2 * precision - 1:
            break
        rules.append(rule)
        place = place[~_covered(rule, {k: v[place] for k, v in columns.items()}, len(place))]
    return rules


def verdict(rules: list[list[Condition]], features: dict[str, Column]) -> Column:
    """The rules as one ordered conditional expression: false for junk, else true."""
    found = F
    for rule in rules:
        condition = rule[0].expression(features)
        for other in rule[1:]:
            condition &= other.expression(features)
        found = found.when(condition, False)
    return found.otherwise(True) if rules else F.lit(True)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, bound: int) -> DataFrame:
    """Texts with a 0/1 ``label``, about ``bound`` rows at most, chosen by a hash of the id.

    Labels without id or value are left out; of several for one id the highest
    counts. The choice does not depend on how the tables are stored.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    share = min(1.0, bound / max(1, known.count()))
    spread = 1 << 30
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(spread)) < math.ceil(share * spread))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most about `bound` short rows


def fit_quality_rules(docs: DataFrame, labels: DataFrame, bound: int = LABELLED_ROWS) -> list[list[Condition]]:
    """Learn rules from ``labels.quality`` (0 is junk) over about ``bound`` labelled rows at most."""
    sample = with_text_counts(labelled_sample(docs, labels, "quality", bound), keep=["doc_id", "label"])
    features = shares()
    table = sample.select("doc_id", "label", *[c.alias(k) for k, c in features.items()]).toPandas()
    table = table.sort_values([*table.columns], ignore_index=True).sample(frac=1, random_state=0)
    return learn_rules({k: table[k].to_numpy() for k in features}, table["label"].to_numpy() == 0)


def judge_quality(df: DataFrame, rules: list[list[Condition]], text: str = "text", min_words: int = 50, keep=None) -> DataFrame:
    """Add the counts, ``base_failed`` and ``kept`` to each row.

    ``base_failed`` holds for texts under ``min_words`` words or with over half
    of their words in repeated windows; the others are kept unless a rule finds
    junk. Null and empty texts fail. Every row comes back, repeated rows included.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = with_text_counts(df, text, keep)
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & verdict(rules, shares()))
