"""Word embeddings learned from word-context co-occurrence counts.

The method is Hellinger PCA (Lebret and Collobert, 2014): the square roots of each word's context
distribution are projected onto their principal components. These are found by a randomised power iteration
(Halko, Martinsson and Tropp, 2011) implemented with joins and aggregations, so neither the lexicon nor the
vectors have to fit on one machine.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmine.operators.joins import Lookup
from lexmine.operators.partitioning import cores
from lexmine.operators.relatives import find_containing_words
from lexmine.session import materialize

MAX_VECTOR_SIZE = 64


def train_word_vectors(
    tokenized: DataFrame, lexicon: Lookup, size: int = 32
) -> DataFrame:
    """Train on records of ``tokens`` and return each lexicon ``word`` with its ``freq`` and a unit-length ``vector``.

    A word that only occurs inside longer words falls back to the vector of the most frequent of them.
    A word with no context data at all gets a zero vector.
    """
    if not 1 <= size <= MAX_VECTOR_SIZE:
        raise ValueError(f"size must be from 1 to {MAX_VECTOR_SIZE}, got {size}")
    matrix = _build_context_matrix(tokenized)
    # Contexts are hashes, so their bits serve as the signs of a random projection.
    signs = F.array(*(2 * F.getbit("context", F.lit(axis)) - 1 for axis in range(size)))
    random_vectors = Lookup.of(
        matrix.select("context")
        .distinct()
        .withColumn("vector", signs.cast("array<double>"))
    )
    sketch = Lookup.of(
        _sum_weighted_vectors(random_vectors.join(matrix, ["context"]), "word", size)
    )
    basis = Lookup.of(
        _sum_weighted_vectors(sketch.join(matrix, ["word"]), "context", size)
    )
    projected = _sum_weighted_vectors(basis.join(matrix, ["context"]), "word", size)
    embeddings = materialize(
        projected.withColumn(
            "vector",
            _project_and_normalize(
                "vector", _compute_whitening_matrix(basis.table, size)
            ),
        )
    )

    containers = find_containing_words(lexicon).join(
        embeddings.withColumnRenamed("word", "container"), "container"
    )
    fallbacks = containers.groupBy("word").agg(
        F.max_by("vector", F.struct("container_freq", "container")).alias("borrowed")
    )
    vectors = lexicon.table.join(embeddings, "word", "left").join(
        fallbacks, "word", "left"
    )
    return vectors.select(
        "word",
        "freq",
        F.coalesce("vector", "borrowed", F.array_repeat(F.lit(0.0), size)).alias(
            "vector"
        ),
    )


def _build_context_matrix(tokenized: DataFrame) -> DataFrame:
    """Build the sparse co-occurrence matrix as rows of ``word``, ``context`` and ``weight``.

    A context is the adjacent token on one side. Grammatical particles are the most informative contexts.
    """
    # Use posexplode_outer: posexplode would add a filter for empty arrays, tokenizing every record twice.
    tokens = tokenized.select(
        "tokens", F.posexplode_outer("tokens").alias("place", "word")
    ).filter(F.length("word") > 1)
    contexts = F.array(
        *(
            F.xxhash64(F.lit(side), F.get("tokens", F.col("place") + side))
            for side in (-1, 1)
        )
    )
    counts = materialize(
        tokens.select("word", F.explode(contexts).alias("context"))
        .groupBy("word", "context")
        .count()
    )
    totals = Lookup.of(counts.groupBy("word").agg(F.sum("count").alias("total")))
    return totals.join(counts, ["word"]).select(
        "word", "context", F.sqrt(F.col("count") / F.col("total")).alias("weight")
    )


def _sum_weighted_vectors(df: DataFrame, key_col: str, size: int) -> DataFrame:
    sums = (F.sum(F.col("weight") * F.col("vector")[axis]) for axis in range(size))
    # Every task shuffles a vector for nearly every key, so the partition count must not grow with the corpus.
    return df.coalesce(cores(df)).groupBy(key_col).agg(F.array(*sums).alias("vector"))


def _compute_whitening_matrix(basis: DataFrame, size: int) -> np.ndarray:
    """Compute the square matrix that orthonormalises the columns of a tall matrix, using its Gram matrix."""
    gram_matrix = np.zeros((size, size))
    entries = basis.select("vector", F.posexplode("vector").alias("axis", "weight"))
    for axis, inner_products in _sum_weighted_vectors(entries, "axis", size).collect():
        gram_matrix[axis] = inner_products
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    is_significant = eigenvalues > eigenvalues.max() * 1e-10
    return (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    ) @ eigenvectors[:, is_significant].T


def _project_and_normalize(vector_col: str, matrix: np.ndarray) -> Column:
    def project(vectors: pa.Array) -> pa.Array:
        product = vectors.flatten().to_numpy().reshape(-1, len(matrix)) @ matrix
        norms = np.linalg.norm(product, axis=1, keepdims=True)
        return pa.array(
            list(np.round(product / np.where(norms > 0, norms, 1), 6)),
            pa.list_(pa.float64()),
        )

    return F.arrow_udf(project, "array<double>")(vector_col)
