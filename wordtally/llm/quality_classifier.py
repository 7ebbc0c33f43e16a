"""Text quality from supervised subword embeddings.

Every word and every character n-gram of it has a learned vector in a hashed table, and so has
every pair of neighbouring words. A document is the mean of its vectors, with a softmax over
the two labels. The model is linear in the vectors, so scoring needs one number per table
row instead of a vector.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.llm.tables import map_column

TABLE_ROWS = 1 << 18
DIMENSIONS = 12
SAMPLE_DOCUMENTS = 3000
KEPT_WORDS = 200_000


def word_features(word: str) -> list[int]:
    """Table rows of a word and of its character n-grams of 3 and 4, with marked word ends."""
    marked = f"<{word}>".encode()
    grams = [marked[i:i + n] for n in (3, 4) for i in range(len(marked) - n + 1)]
    return [crc32(gram) % TABLE_ROWS for gram in (b"w" + marked, *grams)]


def pair_features(words: np.ndarray) -> np.ndarray:
    """Table rows of neighbouring words, from the hashes of the words in order."""
    mixed = words[:-1] * np.uint64(0x9E3779B1) + words[1:] * np.uint64(0x85EBCA77)
    return ((mixed >> np.uint64(13)) % np.uint64(TABLE_ROWS)).astype(np.int64)


@dataclass(frozen=True)
class QualityModel:
    """``weights``: what each table row adds to the log-odds of label 1, before the mean."""

    weights: np.ndarray
    bias: float


def document_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct table rows of a text and how often each occurs."""
    words = text.split()
    single = [row for word in words for row in word_features(word)]
    hashes = np.array([crc32(w.encode()) for w in words], dtype=np.uint64)
    return np.unique(np.concatenate([np.array(single, dtype=np.int64), pair_features(hashes)]),
                     return_counts=True)


def train(texts: list[str], labels: list[int], epochs: int = 8, rate: float = 0.5,
          seed: int = 7) -> QualityModel:
    """Fit the embeddings and the softmax layer by stochastic gradient descent.

    Without labelled texts the model gives every document the score 1, so that nothing is
    rejected.
    """
    if not texts:
        return QualityModel(np.zeros(TABLE_ROWS), np.inf)
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (TABLE_ROWS, DIMENSIONS)) / DIMENSIONS
    output, bias = np.zeros((DIMENSIONS, 2)), np.zeros(2)
    documents = [document_features(text) for text in texts]
    steps, done = epochs * len(texts), 0
    for _ in range(epochs):
        for i in random.permutation(len(texts)):
            step = rate * (1 - done / steps)
            done += 1
            rows, counts = documents[i]
            share = counts / max(counts.sum(), 1)
            own = vectors[rows]
            mean = share @ own
            scores = mean @ output + bias
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = output @ error
            output -= step * np.outer(mean, error)
            bias -= step * error
            # A mean over many rows leaves each a tiny share of the gradient; the root of
            # their number makes up for part of that.
            vectors[rows] = own - step * len(rows) ** 0.5 * share[:, None] * back
    return QualityModel(vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality", sample: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """A model learned from at most ``sample`` labelled documents, chosen by a hash of their id.

    ``labels`` must hold only rows that may be learned from. Labels other than 0 and 1 are
    left out, as are null ids. Only this bounded sample of texts reaches Spark's driver.
    """
    chosen = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("__id")).agg(F.min(label_col).alias("__label"))
              .orderBy(F.xxhash64("__id"), "__id").limit(sample))
    rows = (docs.join(F.broadcast(chosen), docs[id_col] == F.col("__id"))
            .select("__id", "__label", docs[text_col].alias("__text"))
            .dropDuplicates(["__id"]).orderBy("__id").limit(sample).collect())
    return train([r["__text"] or "" for r in rows], [r["__label"] for r in rows])


def score(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score",
          keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the probability of label 1 for each whole text in ``score_col``.

    Null and empty texts get the score of a text without features, which is the model's bias.
    A column already named ``score_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        weights, bias = shared.value.weights, shared.value.bias
        known: dict[str, int] = {}
        sums, counts = np.zeros(KEPT_WORDS), np.zeros(KEPT_WORDS)
        hashes = np.zeros(KEPT_WORDS, dtype=np.uint64)

        def add(word: str) -> int:
            rows, at = word_features(word), len(known)
            sums[at], counts[at] = weights[rows].sum(), len(rows)
            hashes[at] = crc32(word.encode())
            known[word] = at
            return at

        def log_odds(words: list[str]) -> tuple[float, float, np.ndarray]:
            """Of at most KEPT_WORDS words: summed weights, number of features, word hashes."""
            if len(known) + len(words) > KEPT_WORDS:
                known.clear()
            at = np.array([known[w] if w in known else add(w) for w in words], dtype=np.int64)
            return sums[at].sum(), counts[at].sum(), hashes[at]

        def one(text: str) -> float:
            words = text.split()
            parts = [log_odds(words[i:i + KEPT_WORDS]) for i in range(0, len(words), KEPT_WORDS)]
            if not parts:
                return bias
            pairs = pair_features(np.concatenate([p[2] for p in parts]))
            total = sum(p[0] for p in parts) + weights[pairs].sum()
            return bias + total / (sum(p[1] for p in parts) + len(pairs))

        def work(texts: pa.Array) -> list[pa.Array]:
            odds = np.array([one(t.as_py() or "") for t in texts])
            return [pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))))]

        return work

    return map_column(docs, text_col, f"`{score_col}` double", start, keep)
