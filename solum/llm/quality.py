"""Quality classifier with supervised subword embeddings.

Words and character n-grams are hashed to learned vectors. A document is the
average of its vectors, followed by a softmax over the two labels. Training is
stochastic gradient descent in numpy on a bounded sample of labelled documents.

With the output layer fixed, averaging vectors and then projecting them equals
averaging one number per feature, so scoring looks up a single value for each
word and n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solum.llm.sampling import MAX_TEXT_BYTES
from solum.llm.texthash import ngram_buckets, text_blocks, word_hashes

BITS = 16
SIZES = (2, 3, 5)


@dataclass
class QualityModel:
    """Feature vectors (one row per bucket), output weights and bias."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def margins(self) -> np.ndarray:
        """What each bucket adds to the margin of label 1 over label 0."""
        return (self.vectors @ (self.output[1] - self.output[0])).astype(np.float64)


def features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Feature buckets of a block of texts, with the range that belongs to each text.

    One item for the words and one for each n-gram size. Case is kept. N-grams
    do not cross texts.
    """
    hashes, per_text = word_hashes(data, offsets, fold_case=False)
    yield (hashes >> np.uint64(64 - BITS)).astype(np.int32), per_text[:-1], per_text[1:]
    for size in SIZES:
        buckets = ngram_buckets(data, size, BITS)
        yield buckets, np.minimum(offsets[:-1], len(buckets)), np.maximum(offsets[1:] - size + 1, offsets[:-1]).clip(
            0, len(buckets)
        )


def fit(texts: pa.Array, labels: np.ndarray, dim: int = 8, epochs: int = 8, rate: float = 4.0) -> QualityModel:
    """Train on labelled texts; a fixed seed makes the result repeatable."""
    bags = []
    for _, data, offsets in text_blocks(texts):
        kinds = list(features(data, offsets))
        for i in range(len(offsets) - 1):
            own = np.concatenate([buckets[a[i] : max(a[i], b[i])] for buckets, a, b in kinds])
            ids, counts = np.unique(own, return_counts=True)
            bags.append((ids, (counts / max(1, len(own))).astype(np.float32)))
    random = np.random.default_rng(7)
    vectors = random.uniform(-1 / dim, 1 / dim, (1 << BITS, dim)).astype(np.float32)
    output, bias = np.zeros((2, dim), dtype=np.float32), np.zeros(2, dtype=np.float32)
    steps, step = max(1, epochs * len(bags)), 0
    for _ in range(epochs):
        for i in random.permutation(len(bags)):
            ids, weights = bags[i]
            now = rate * (1 - step / steps)
            average = weights @ vectors[ids]
            scores = output @ average + bias
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = error @ output
            output -= now * 0.1 * np.outer(error, average)
            bias -= now * 0.01 * error
            vectors[ids] -= now * np.outer(weights, back)
            step += 1
    return QualityModel(vectors, output, bias)


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_documents: int = 5000,
) -> QualityModel:
    """Fit on at most ``max_documents`` labelled documents, those with the least id hashes.

    ``label_col`` holds 0 or 1. Rows with a null id, text or label are ignored,
    and so are texts of over ``sampling.MAX_TEXT_BYTES``. An id with several
    texts gives its least text. The texts of the sample are gathered on the driver.
    """
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    chosen = marked.orderBy(F.xxhash64("id"), "id", "label").limit(max_documents)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
    labelled = rows.where(F.octet_length("text") <= MAX_TEXT_BYTES).join(F.broadcast(chosen), "id")
    sample = labelled.groupBy("id", "label").agg(F.min("text").alias("text")).orderBy("id", "label").toArrow()
    return fit(sample["text"].combine_chunks(), sample["label"].to_numpy())


def scorer(model: QualityModel):
    """A column function: the probability of label 1 for a text."""
    margins, bias = model.margins(), float(model.bias[1] - model.bias[0])

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts))
        for first, data, offsets in text_blocks(texts):
            total, count = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
            for buckets, start, end in features(data, offsets):
                sums = np.concatenate(([0.0], np.cumsum(margins[buckets])))
                total += sums[end] - sums[start]
                count += end - start
            out[first : first + len(total)] = total / np.maximum(count, 1)
        return pa.array(1 / (1 + np.exp(-(out + bias))))

    return score


def score_quality(
    docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.3
) -> DataFrame:
    """One row per document: its id, ``score`` and ``predicted``.

    A null text counts as empty, and an empty text scores as the model's bias.
    Repeated rows each get their score; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return (
        docs.select(F.col(id_col), text.alias("_text"))
        .withColumn("score", scorer(model)("_text"))
        .drop("_text")
        .withColumn("predicted", F.when(F.col("score") >= threshold, 1).otherwise(0))
    )
