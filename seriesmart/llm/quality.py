"""Text quality by a small convolutional network over bytes, written in numpy.

Filters a few bytes wide slide over a document's UTF-8 bytes. The bytes are taken in chunks that
overlap by a filter's width, so no position is lost; each filter's strongest response in a chunk is
kept, the chunks are averaged, and a logistic unit turns the result into one probability. The whole
document is read, whatever its length, in blocks of bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.llm.labelled import fold, training_texts
from seriesmart.sources import read_table

CHUNK = 256
WIDTH = 7
FILTERS = 16
EMBEDDING = 8
BLOCK = 16
"""Chunks whose responses are held at once."""


@dataclass(frozen=True)
class QualityModel:
    """`table[k, b]` is what byte b at offset k adds to each filter's response."""

    table: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float


def _padded(text: str) -> np.ndarray:
    """The text's bytes, zero-padded to whole chunks and the WIDTH - 1 bytes after them."""
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    rows = max(1, -(-len(data) // CHUNK))
    padded = np.zeros(rows * CHUNK + WIDTH - 1, dtype=np.uint8)
    padded[: len(data)] = data
    return padded


def _chunks(text: str) -> np.ndarray:
    """The padded text as rows of CHUNK positions and the WIDTH - 1 bytes after them."""
    padded = _padded(text)
    return np.lib.stride_tricks.as_strided(padded, (len(padded) // CHUNK, CHUNK + WIDTH - 1), (CHUNK, 1))


def _responses(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Each filter's response at each position along the last axis of `data` but the last WIDTH - 1."""
    data = data.astype(np.intp)  # once, or every lookup would convert the bytes again
    count = data.shape[-1] - WIDTH + 1
    response = table[0].take(data[..., :count], axis=0)
    for k in range(1, WIDTH):
        response += table[k].take(data[..., k : k + count], axis=0)
    return response


def _strongest(chunks: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's largest response in each chunk, and where it lies."""
    best, where = [], []
    for start in range(0, len(chunks), BLOCK):
        response = _responses(chunks[start : start + BLOCK], table)
        at = response.argmax(axis=1)
        where.append(at)
        best.append(np.take_along_axis(response, at[:, None], axis=1)[:, 0])
    return np.concatenate(best), np.concatenate(where)


def _probability(model: QualityModel, text: str) -> float:
    """Score one text; where in a chunk a filter responds most does not matter here, so only the maximum is taken."""
    padded, step = _padded(text), BLOCK * CHUNK
    best = np.concatenate([
        _responses(padded[start : start + step + WIDTH - 1], model.table).reshape(-1, CHUNK, FILTERS).max(axis=1)
        for start in range(0, len(padded) - WIDTH + 1, step)
    ])
    pooled = np.maximum(best + model.bias, 0).mean(axis=0)
    return float(1 / (1 + np.exp(-np.clip(pooled @ model.weights + model.offset, -30, 30))))


def train(good: list[str], poor: list[str], epochs: int = 8, batch: int = 32, seed: int = 7) -> QualityModel:
    """Fit the filters with Adam on labelled texts; both classes weigh the same.

    With texts of one class only, every text scores near that class's label.
    """
    random = np.random.default_rng(seed)
    theta = {
        "embed": random.normal(0, 0.5, (256, EMBEDDING)),
        "conv": random.normal(0, 0.3, (WIDTH, EMBEDDING, FILTERS)),
        "bias": np.zeros(FILTERS),
        "out": random.normal(0, 0.3, FILTERS),
        "offset": np.zeros(1),
    }
    moments = {name: (np.zeros_like(value), np.zeros_like(value)) for name, value in theta.items()}
    examples = [(_chunks(text), 1.0, 0.5 / len(good)) for text in good]
    examples += [(_chunks(text), 0.0, 0.5 / len(poor)) for text in poor]
    step = 0
    for epoch in range(epochs if examples else 0):
        order = random.permutation(len(examples))
        for start in range(0, len(order), batch):
            step += 1
            gradients = _gradients(theta, [examples[i] for i in order[start : start + batch]], len(examples))
            rate = 0.02 * (1 - epoch / epochs)
            for name, gradient in gradients.items():
                mean, square = moments[name]
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient**2 - square)
                corrected = np.sqrt(square / (1 - 0.99**step)) + 1e-8
                theta[name] -= rate * mean / (1 - 0.9**step) / corrected
    table = np.einsum("be,kef->kbf", theta["embed"], theta["conv"]).astype(np.float32)
    return QualityModel(table, theta["bias"], theta["out"], float(theta["offset"][0]))


def _gradients(theta: dict[str, np.ndarray], examples: list, total: int) -> dict[str, np.ndarray]:
    """Gradients of the weighted log loss; only the strongest position of a chunk passes one on."""
    table = np.einsum("be,kef->kbf", theta["embed"], theta["conv"]).astype(np.float32)
    sizes = np.array([len(chunks) for chunks, _, _ in examples])
    chunks = np.concatenate([chunks for chunks, _, _ in examples])
    owner = np.repeat(np.arange(len(examples)), sizes)
    best, where = _strongest(chunks, table)
    active = np.maximum(best + theta["bias"], 0)
    pooled = np.add.reduceat(active, np.concatenate([[0], np.cumsum(sizes)[:-1]])) / sizes[:, None]
    p = 1 / (1 + np.exp(-np.clip(pooled @ theta["out"] + theta["offset"], -30, 30)))
    error = (p - [label for _, label, _ in examples]) * [weight * total for _, _, weight in examples] / len(examples)
    passed = (error / sizes)[owner][:, None] * theta["out"] * (active > 0)
    change = np.zeros((WIDTH, 256, FILTERS))
    rows, filters = np.arange(len(chunks))[:, None], np.arange(FILTERS)
    for k in range(WIDTH):
        np.add.at(change[k], (chunks[rows, where + k], np.broadcast_to(filters, where.shape)), passed)
    return {
        "embed": np.einsum("kbf,kef->be", change, theta["conv"]),
        "conv": np.einsum("kbf,be->kef", change, theta["embed"]),
        "bias": passed.sum(axis=0),
        "out": error @ pooled,
        "offset": np.array([error.sum()]),
    }


def with_quality(documents: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """Add the probability that each whole text is of good quality; null counts as an empty text."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([_probability(model, text or "") for text in texts], dtype=float)

    return documents.withColumn(column, score(F.col("text")))


def train_on_labels(
    documents: DataFrame, labels: DataFrame, per_class: int = 1200, max_chars: int = 20_000
) -> QualityModel:
    """Train on a bounded sample of the rows of `labels` whose `quality` is 1 or 0."""
    return train(*training_texts(documents, labels, "quality", per_class, max_chars))


def quality_scores_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Score every document, learning from two of three folds of the labels."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = train_on_labels(documents, labels.where(fold(F.col("doc_id"), 3) != 1))
    return with_quality(documents.select("doc_id", "text"), model).select(
        "doc_id",
        (fold(F.col("doc_id"), 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
