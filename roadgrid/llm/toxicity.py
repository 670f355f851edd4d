"""Toxicity scores from averaged subword vectors and a softmax layer, trained together."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadgrid.llm.ngrams import hashed_ngrams
from roadgrid.llm.samples import label_sample

ORDERS = (4,)
BITS = 18
#: Zero vectors that join every average, so that a few n-grams decide little.
PADDING = 500
#: Averages are multiplied by this before the softmax: a few words of many make a text toxic.
GAIN = 60.0


@dataclass
class ToxicityModel:
    """Subword vectors (2**BITS x dimensions), softmax weights (dimensions x 2) and biases (2)."""

    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def subword_logits(self) -> np.ndarray:
        """Each subword's part in the toxic class's lead; a last zero stands for "no n-gram"."""
        return np.append(self.vectors @ (self.weights[:, 1] - self.weights[:, 0]), 0.0)


def text_bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A text's subwords and their shares in its average."""
    found = np.concatenate([ids for _, _, ngrams in hashed_ngrams([text], ORDERS, BITS) for ids in ngrams])
    ids, counts = np.unique(found[found < 1 << BITS], return_counts=True)
    return ids.astype(np.int32), (counts * GAIN / (counts.sum() + PADDING)).astype(np.float32)


def train(
    text: np.ndarray, ids: np.ndarray, shares: np.ndarray, labels: np.ndarray, row_weights: np.ndarray,
    dimensions: int = 8, steps: int = 60, rate: float = 0.05, decay: float = 3e-5,
) -> ToxicityModel:
    """Fit vectors, weights and biases together by full-batch Adam on the weighted cross-entropy.

    `text`, `ids` and `shares` list every subword of every text, by text.
    """
    random = np.random.default_rng(7)
    parameters = [
        random.normal(0, 0.01, (1 << BITS, dimensions)).astype(np.float32),
        random.normal(0, 0.3, (dimensions, 2)).astype(np.float32), np.zeros(2, dtype=np.float32),
    ]
    means, squares = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    for step in range(1, steps + 1):
        vectors, weights, biases = parameters
        lead = weights[:, 1] - weights[:, 0]
        logits = np.bincount(text, (vectors @ lead)[ids] * shares, len(labels)) + biases[1] - biases[0]
        error = ((1 / (1 + np.exp(-np.clip(logits, -50, 50))) - labels) * row_weights).astype(np.float32)
        by_subword = np.bincount(ids, shares * error[text], 1 << BITS).astype(np.float32)
        by_lead = vectors.T @ by_subword
        gradients = [
            np.outer(by_subword, lead) + np.float32(decay) * vectors,
            np.stack([-by_lead, by_lead], axis=1), np.array([-error.sum(), error.sum()]),
        ]
        for parameter, mean, square, gradient in zip(parameters, means, squares, gradients):
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient * gradient - square)
            parameter -= rate / (1 - 0.9**step) * mean / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(*parameters)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample: int = 1500, id_col: str = "doc_id", text_col: str = "text",
) -> ToxicityModel:
    """Learn from about `sample` toxic and three times as many other documents.

    `labels` has `id_col` and `toxic` (0 or 1; other rows are ignored). Only
    the sampled ids, a bounded number, are broadcast to the documents, and the
    driver gets the sampled texts' subwords.
    """
    known = labels.where("toxic in (0, 1)").groupBy(id_col).agg(F.max("toxic").alias("toxic"))
    chosen, counts = label_sample(known, "toxic", id_col, {0: 3 * sample, 1: sample})

    def bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [text_bag(text) for text in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "ids": [b[0] for b in found], "shares": [b[1] for b in found]})

    rows = (
        docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .join(F.broadcast(chosen), id_col).select("text", "toxic")
        .mapInPandas(bags, "toxic int, ids array<int>, shares array<float>").toArrow()
    )
    toxic = rows["toxic"].to_numpy()
    share = float(toxic.mean()) if len(toxic) else 0.0
    if share in (0.0, 1.0):
        lead = np.log((share + 0.01) / (1.01 - share))
        return ToxicityModel(np.zeros((1 << BITS, 1)), np.zeros((1, 2)), np.array([0.0, lead]))
    lists = rows["ids"].combine_chunks()
    text = np.repeat(np.arange(len(toxic), dtype=np.int32), lists.value_lengths().to_numpy())
    weight = [counts[k] / sum(counts.values()) / (toxic == k).sum() for k in (0, 1)]
    return train(
        text, lists.flatten().to_numpy(), rows["shares"].combine_chunks().flatten().to_numpy(), toxic,
        np.where(toxic == 1, weight[1], weight[0]),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """Add `score`, the probability that the text is toxic, and `predicted` (1 from `threshold` on).

    Columns of these names are replaced. Null and empty texts get the score of
    a text without subwords. The broadcast is one number for each of 2**18
    subword buckets.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.subword_logits(), float(model.biases[1] - model.biases[0]))
    )

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        logits, bias = shared.value
        for texts in batches:
            total, count = np.zeros(len(texts)), np.full(len(texts), float(PADDING))
            for owners, starts, ngrams in hashed_ngrams(texts, ORDERS, BITS):
                for ids in ngrams:
                    np.add.at(total, owners, np.add.reduceat(logits[ids], starts))
                    np.add.at(count, owners, np.add.reduceat(ids < 1 << BITS, starts, dtype=np.int64))
            yield pd.Series(1 / (1 + np.exp(-np.clip(GAIN * total / count + bias, -50, 50))))

    return docs.withColumn("score", score(F.col(text_col))).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
