"""Find cliques of mutually similar texts without pairwise comparison.

Jaccard distance is a metric, so texts within half the maximum distance of one n-gram set are within
the maximum distance of each other. Each candidate cluster (``crowd``) uses its *consensus* as that
set: the n-grams found in the majority of a small sample of its texts. For edited copies of one
document, this recovers the original. A poor consensus shrinks the clique but never causes false
positives.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panewise.llm.frames import stored
from panewise.llm.minhash import ngram_sets
from panewise.operators.lookup import lookup

_CONSENSUS_SAMPLE_SIZE = 7


def find_clique_members(docs: DataFrame, n: int, threshold: float) -> DataFrame:
    """Return the rows (``node``, ``crowd``, ``text``) that are close to their cluster's consensus.

    Adds ``clique``, a non-negative ID shared by clusters with the same consensus. Any two rows in a
    clique have a Jaccard similarity of at least ``threshold``. Each text must contain at least one
    word and is compared once, using its full n-gram set.
    """

    @F.arrow_udf("array<long>")
    def consensus(samples: pa.Array) -> pa.Array:
        return pa.array(
            [_consensus_ngrams(s.values, n) for s in samples], pa.list_(pa.int64())
        )

    @F.arrow_udf("double")
    def similarity(texts: pa.Array, centres: pa.Array) -> pa.Array:
        centre_ngrams = (centre.values.to_numpy() for centre in centres)
        return pa.array(
            map(_jaccard, ngram_sets(texts, n), centre_ngrams), pa.float64()
        )

    centres = (
        docs.withColumn(
            "place", F.row_number().over(Window.partitionBy("crowd").orderBy("node"))
        )
        .filter(F.col("place") <= _CONSENSUS_SAMPLE_SIZE)
        .groupBy("crowd")
        .agg(F.collect_list("text").alias("voters"))
        .select("crowd", consensus("voters").alias("centre"))
    )
    clique_id = F.shiftrightunsigned(F.xxhash64("centre"), 1)
    joined = lookup(
        docs, stored(centres.withColumn("clique", clique_id), "consensus"), ["crowd"]
    )
    return joined.filter(similarity("text", "centre") >= (1 + threshold) / 2).drop(
        "centre"
    )


def _consensus_ngrams(sample: pa.Array, n: int) -> np.ndarray:
    ngrams, counts = np.unique(
        np.concatenate(list(ngram_sets(sample, n))), return_counts=True
    )
    return ngrams[2 * counts > len(sample)]


def _jaccard(one: np.ndarray, other: np.ndarray) -> float:
    intersection_size = len(np.intersect1d(one, other, assume_unique=True))
    return intersection_size / (len(one) + len(other) - intersection_size)
