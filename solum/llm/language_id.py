"""Language identification by nearest centroid.

A text is a normalised TF-IDF vector of hashed byte n-grams. Each language has
several centroids, found by clustering its training vectors, so that one
language may hold different kinds of text. The language of the most similar
centroid by cosine wins.

A text in an unknown language, or of random letters, is about as similar to
shuffled text as to any language. The training texts with their bytes shuffled
give one more centroid, and a text that is clearly closer to it than to any
language is rejected. How clear that must be depends on the length of the text,
since the similarities of short texts vary by chance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solum.llm.sampling import labelled_sample
from solum.llm.texthash import ngram_buckets, text_blocks

BITS = 12
SIZES = (2, 3, 4)
UNKNOWN = "und"
#: A text of n bytes may be less similar to a language than to shuffled text by this share over the root of n.
CHANCE = 2.5


@dataclass
class LanguageModel:
    """Centroids as unit vectors, the language of each, n-gram weights, and the centroid of shuffled text."""

    languages: np.ndarray
    centroids: np.ndarray
    idf: np.ndarray
    shuffled: np.ndarray


def ngram_counts(column: pa.Array) -> np.ndarray:
    """Counts of the hashed n-grams of every text, one row each; A-Z equal a-z."""
    blocks = [np.zeros((0, 1 << BITS), dtype=np.float32)]
    for _, data, offsets in text_blocks(column, block_texts=512):
        rows = len(offsets) - 1
        text = np.repeat(np.arange(rows, dtype=np.int64), np.diff(offsets))
        counts = np.zeros(rows << BITS, dtype=np.int64)
        for size in SIZES:
            cells = ngram_buckets(data, size, BITS, fold_case=True) + (text[: len(data) - size + 1] << BITS)
            within = text[: len(cells)] == text[size - 1 :][: len(cells)]
            counts += np.bincount(cells[within], minlength=rows << BITS)
        blocks.append(counts.reshape(rows, -1).astype(np.float32))
    return np.concatenate(blocks)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Up to ``k`` unit centroids by spherical k-means from evenly spaced starting rows."""
    centroids = vectors[np.linspace(0, len(vectors) - 1, min(k, len(vectors))).astype(int)]
    for _ in range(rounds):
        own = (vectors @ centroids.T).argmax(axis=1)
        sums = [vectors[own == c].sum(axis=0) for c in range(len(centroids)) if (own == c).any()]
        centroids = unit(np.stack(sums))
    return centroids


def shuffled_centroid(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    """Unit centroid of the texts with the bytes of each in random order, the same order in every run."""
    rng, total = np.random.default_rng(0), np.zeros((1, 1 << BITS), dtype=np.float32)
    for at in range(0, len(texts), 512):
        data = [np.frombuffer(text.encode(), dtype=np.uint8) for text in texts.slice(at, 512).to_pylist()]
        mixed = pa.array([rng.permutation(own).tobytes() for own in data], pa.binary())
        total += unit(ngram_counts(mixed) * idf).sum(axis=0)
    return unit(total)[0]


def fit(texts: pa.Array, languages: list[str], clusters: int = 4) -> LanguageModel:
    """Learn idf weights and the centroids of every language, and of shuffled text, from labelled texts."""
    counts = ngram_counts(texts)
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    vectors, names = unit(counts * idf), np.array(languages)
    centroids = {lang: cluster(vectors[names == lang], clusters) for lang in sorted(set(languages))}
    return LanguageModel(
        np.array([lang for lang, rows in centroids.items() for _ in rows], dtype=object),
        np.concatenate([np.zeros((0, 1 << BITS), dtype=np.float32), *centroids.values()]),
        idf,
        shuffled_centroid(texts, idf),
    )


def train(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = 1000,
) -> LanguageModel:
    """Fit on at most ``per_language`` documents of each language, those with the least id hashes.

    Rows with a null id, text or language are ignored, and so are texts without
    a letter or of over ``sampling.MAX_TEXT_BYTES``. The texts of the sample are
    gathered on the driver; languages are expected to be a short list.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("label"))
    sample = labelled_sample(rows.where(F.col("text").rlike(r"\p{L}")), per_language).toArrow()
    return fit(sample["text"].combine_chunks(), sample["label"].to_pylist())


def least_ratio(sizes: np.ndarray) -> np.ndarray:
    """Share of its similarity to shuffled text that a text of so many bytes must reach with a language."""
    return 1 - CHANCE / np.sqrt(np.maximum(sizes, 1))


def detector(model: LanguageModel):
    """A column function giving ``lang`` and ``similarity`` of a text, and whether it is ``unlike`` all languages."""

    @F.arrow_udf("lang string, similarity double, unlike boolean")
    def detect(texts: pa.Array) -> pa.Array:
        best, score, unlike = [], [], []
        for at in range(0, len(texts), 512):
            some = texts.slice(at, 512)
            sizes = pc.fill_null(pc.binary_length(some), 0).to_numpy(zero_copy_only=False)
            vectors = unit(ngram_counts(some) * model.idf)
            similar = vectors @ model.centroids.T
            best.append(similar.argmax(axis=1))
            score.append(similar.max(axis=1))
            unlike.append(score[-1] < least_ratio(sizes) * (vectors @ model.shuffled))
        best, score = np.concatenate(best or [[]]).astype(int), np.concatenate(score or [[]])
        return pa.StructArray.from_arrays(
            [
                pa.array(model.languages[best], pa.string()),
                pa.array(np.clip(score, 0, 1), pa.float64()),
                pa.array(np.concatenate(unlike or [[]]).astype(bool)),
            ],
            ["lang", "similarity", "unlike"],
        )

    return detect


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def with_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", name: str = "language", min_similarity: float = 0.02
) -> DataFrame:
    """Add the struct column ``name`` with ``lang``, ``score`` and ``rejected``.

    ``score`` is the cosine to the nearest centroid. A null text, or one without
    a letter, is ``und`` with score 0 and rejected; so is any text if the model
    knows no language. A text less similar than ``min_similarity``, or clearly
    more like shuffled text than like any language, keeps its nearest language but is
    rejected. All rows and columns of ``docs`` stay.
    """
    text = F.col(text_col)
    if not len(model.languages):
        none = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
        return docs.withColumn(name, none)
    found = docs.withColumn(name, detector(model)(text))
    lang, score = F.col(f"{name}.lang"), F.col(f"{name}.similarity")
    return found.withColumn(
        name,
        F.struct(
            F.when(has_letter(text), lang).otherwise(UNKNOWN).alias("lang"),
            F.when(has_letter(text), score).otherwise(0.0).alias("score"),
            (~has_letter(text) | (score < min_similarity) | F.col(f"{name}.unlike")).alias("rejected"),
        ),
    )
