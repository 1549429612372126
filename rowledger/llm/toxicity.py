"""Toxicity scores learned from confirmed toxic texts and unlabelled text.

Few toxic texts are confirmed, and the rest of the corpus holds more of them.
Calling all of it clean would bias a classifier, so the risk of the unlabelled
part is corrected by the share of toxic texts (the class prior), and kept from
turning negative: non-negative positive-unlabelled learning.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text_batches import map_texts

#: Texts that the classifier is fitted on: confirmed toxic ones and unlabelled ones, at most about so many.
TOXIC_ROWS, UNLABELLED_ROWS = 4_000, 8_000
#: A word that fewer toxic texts hold is no evidence.
LEAST_TEXTS = 5
_EDGES = ".,;:!?\"'()[]{}<>|#*$%&-_/\\"


def words_of(text: str) -> set[str]:
    """The different words of a text in lower case, without signs at their ends."""
    return {w.strip(_EDGES) for w in set(text.lower().split())} - {""}


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of words that a text holds; ``bias`` scores a text with none of them."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str) -> float:
        found = self.weights.keys() & words_of(text)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.bias + sum(map(self.weights.__getitem__, sorted(found)))))))


def frequent_words(texts: pa.ChunkedArray, least: int = LEAST_TEXTS) -> list[list[str]]:
    """The words of each text, without those that fewer than ``least`` of the texts hold."""
    sizes = pc.list_value_length(texts).to_numpy()
    words = pc.list_flatten(texts).combine_chunks().dictionary_encode()
    codes = words.indices.to_numpy()
    often = np.bincount(codes, minlength=len(words.dictionary)) >= least
    kept = often[codes]
    names = words.dictionary.filter(pa.array(often)).to_pylist()
    found = [names[i] for i in (np.cumsum(often) - 1)[codes[kept]].tolist()]
    ends = np.append(0, np.cumsum(kept))[np.append(0, np.cumsum(sizes, dtype=np.int64))].tolist()
    return [found[start:end] for start, end in zip(ends, ends[1:])]


def train(toxic: list[list[str]], unlabelled: list[list[str]], prior: float, least: float = 0.005, steps: int = 300,
          rate: float = 0.05, decay: float = 1e-4) -> ToxicityModel:
    """Fit a linear classifier on word sets by the non-negative risk estimator.

    ``prior`` is the share of toxic texts. A word found in toxic texts alone is
    ``1 / prior`` times as frequent in them as in the unlabelled part, a neutral
    word just as frequent. Words nearer to the first are used, if five toxic
    texts and a share of ``least`` of them hold them.
    """
    prior = min(max(prior, 1e-4), 0.5)
    inside, around = (Counter(w for text in texts for w in text) for texts in (toxic, unlabelled))
    lift = prior**-0.5
    words = sorted(w for w, n in inside.items() if n >= max(LEAST_TEXTS, least * len(toxic)) and n / len(toxic) > lift * (around[w] + 1) / (len(unlabelled) + 1))
    place = {w: i for i, w in enumerate(words)}

    def cells(texts):
        pairs = [(row, place[w]) for row, text in enumerate(texts) for w in text if w in place]
        return np.array(pairs, np.int64).reshape(-1, 2).T

    positive, other = cells(toxic), cells(unlabelled)
    w = np.zeros(len(words) + 1)  # the last is the bias
    w[-1] = math.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)

    def output(at, rows):
        return 1 / (1 + np.exp(-np.clip(w[-1] + np.bincount(at[0], w[at[1]], rows), -30, 30)))

    def pull(at, by):
        return np.append(np.bincount(at[1], by[at[0]], len(words)), by.sum())

    for step in range(1, steps + 1):
        p, u = output(positive, len(toxic)), output(other, len(unlabelled))
        # Logistic losses: -log p for toxic, -log(1 - p) for clean.
        clean_risk = -np.log1p(-np.minimum(u, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-12)).mean()
        clean_pull = pull(other, u / len(u)) - prior * pull(positive, p / len(p))
        slope = prior * pull(positive, (p - 1) / len(p)) + clean_pull if clean_risk >= 0 else -clean_pull
        slope[:-1] += decay * w[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(dict(zip(words, w[:-1].tolist())), float(w[-1]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, toxic_rows: int = TOXIC_ROWS, unlabelled_rows: int = UNLABELLED_ROWS) -> ToxicityModel:
    """Fit a model on samples of bounded size: texts with ``labels.toxic`` 1, and any others.

    ``docs`` has only texts that may be learned from. Rows without id are left
    out. The samples are chosen by a hash of the id, so they do not depend on how
    the tables are stored. Without any toxic text the scores are those of a prior
    of one in ten thousand.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    ids = docs.where("doc_id is not null").select("doc_id").join(known, "doc_id", "left")
    total, labelled, toxic = ids.agg(F.count("*"), F.count("toxic"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    spread = 1 << 30
    place = F.pmod(F.xxhash64("doc_id"), F.lit(spread))
    is_toxic = F.coalesce(F.col("toxic"), F.lit(0)) == 1
    cut = lambda bound, rows: math.ceil(min(1.0, bound / max(1, rows)) * spread)
    chosen = ids.where(F.when(is_toxic, place < cut(toxic_rows, toxic)).otherwise(place < cut(unlabelled_rows, total - toxic)))
    chosen = chosen.select("doc_id", is_toxic.alias("is_toxic")).distinct()
    # The sample is bounded, and so are the words that a text adds to it.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = map_texts(
        texts, "text", T.StructType([T.StructField("words", T.ArrayType(T.StringType()), False)]),
        lambda batch: [pa.array([sorted(words_of(t)) for t in batch], pa.list_(pa.string()))], keep=["doc_id", "is_toxic"],
    ).toArrow().sort_by("doc_id")
    words, flags = frequent_words(rows["words"]), rows["is_toxic"].to_pylist()
    positive = [w for w, flag in zip(words, flags) if flag]
    # The unlabelled part stands for the whole corpus, so toxic texts are in it at their share.
    prior = toxic / max(1, labelled)
    others = [w for w, flag in zip(words, flags) if not flag]
    others += positive[: round(len(others) * toxic / max(1, total - toxic))]
    if not positive or not others:
        return ToxicityModel({}, math.log(1e-4))
    return train(positive, others, prior)


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", keep=None) -> DataFrame:
    """Add ``score`` (0 to 1) for each whole text; null and empty texts get the score of a text without toxic words."""
    added = T.StructType([T.StructField("score", T.DoubleType(), False)])
    return map_texts(df, text, added, lambda texts: [pa.array([model.score(t) for t in texts], pa.float64())], keep)
