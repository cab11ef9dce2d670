"""Set-similarity joins: which items (movies) have strongly overlapping element sets (people).

Comparing every pair of items is quadratic, and grouping items by a shared
element is quadratic in the most popular element (one person may be credited
in a tenth of all movies).  Both joins here avoid that:

* ``jaccard_pairs`` is exact.  Elements are ordered globally from rarest to
  most common and each item only indexes the short prefix of its sorted set
  that any partner must overlap (prefix filtering); common elements sit at
  the end of every set, so they are almost never indexed.  Candidates are
  verified with exact set intersection.
* ``jaccard_pairs_minhash`` trades exactness of recall for speed: MinHash
  signatures computed in-row with Spark's hash functions, banded locality
  sensitive hashing for candidates, then exact verification.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestflow.session import cut_lineage

_EPS = 1e-9


def item_sets(pairs: DataFrame, item: str, element: str, min_size: int) -> DataFrame:
    """``(item, elems, n)``: each item's sorted distinct non-null elements, if at least ``min_size``."""
    sets = (
        pairs.where(F.col(element).isNotNull())
        .groupBy(item)
        .agg(F.sort_array(F.collect_set(element)).alias("elems"))
        .withColumn("n", F.size("elems"))
    )
    return sets.where(F.col("n") >= min_size)


def _verify(cands: DataFrame, sets: DataFrame, item: str, threshold: float) -> DataFrame:
    a = sets.select(F.col(item).alias("item_a"), F.col("elems").alias("ea"))
    b = sets.select(F.col(item).alias("item_b"), F.col("elems").alias("eb"))
    inter = F.size(F.array_intersect("ea", "eb"))
    scored = cands.join(a, "item_a").join(b, "item_b").select(
        "item_a", "item_b", (inter / (F.size("ea") + F.size("eb") - inter)).alias("jaccard")
    )
    return scored.where(F.col("jaccard") >= F.lit(threshold - _EPS))


def jaccard_pairs(pairs: DataFrame, item: str, element: str, threshold: float, min_size: int = 1) -> DataFrame:
    """Exact ``(item_a, item_b, jaccard)`` with ``item_a < item_b`` and Jaccard at least ``threshold``."""
    sets = cut_lineage(item_sets(pairs, item, element, min_size))
    flat = sets.select(item, "n", F.explode("elems").alias(element))
    freq = flat.groupBy(element).agg(F.count(F.lit(1)).alias("freq"))
    ranked = flat.join(freq, element)
    w = Window.partitionBy(item).orderBy("freq", element)
    prefix_len = F.col("n") - F.ceil(F.col("n") * F.lit(threshold) - F.lit(_EPS)) + 1
    prefix = ranked.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= prefix_len)
    a = prefix.select(F.col(item).alias("item_a"), F.col("n").alias("na"), element)
    b = prefix.select(F.col(item).alias("item_b"), F.col("n").alias("nb"), element)
    cands = (
        a.join(b, element)
        .where(
            (F.col("item_a") < F.col("item_b"))
            & (F.col("nb") >= F.col("na") * F.lit(threshold) - F.lit(_EPS))
            & (F.col("na") >= F.col("nb") * F.lit(threshold) - F.lit(_EPS))
        )
        .select("item_a", "item_b")
        .distinct()
    )
    return _verify(cands, sets, item, threshold)


def minhash_signature(elems: Column, num_hashes: int, seed: int) -> Column:
    """Array of ``num_hashes`` MinHash values of an array of elements."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(num_hashes - 1)),
        lambda i: F.array_min(F.transform(elems, lambda e: F.xxhash64(e, i + F.lit(seed)))),
    )


def jaccard_pairs_minhash(
    pairs: DataFrame,
    item: str,
    element: str,
    threshold: float,
    min_size: int = 1,
    bands: int = 50,
    rows_per_band: int = 4,
    seed: int = 17,
) -> DataFrame:
    """Approximate ``(item_a, item_b, jaccard)`` by banded MinHash, verified exactly.

    A pair with Jaccard ``j`` becomes a candidate with probability
    ``1 - (1 - j**rows_per_band) ** bands``; with the defaults that is above
    0.999998 at ``j = 0.7`` and about ``50 * j**4`` for dissimilar pairs.  Every
    reported pair is verified, so none falls below ``threshold`` and the
    reported Jaccard is exact.
    """
    sets = cut_lineage(item_sets(pairs, item, element, min_size))
    sig = sets.select(item, minhash_signature(F.col("elems"), bands * rows_per_band, seed).alias("sig"))
    banded = sig.select(
        item,
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(bands - 1)),
                lambda j: F.xxhash64(F.slice("sig", j * rows_per_band + 1, rows_per_band)),
            )
        ).alias("band", "bucket"),
    )
    a = banded.select(F.col(item).alias("item_a"), "band", "bucket")
    b = banded.select(F.col(item).alias("item_b"), "band", "bucket")
    cands = a.join(b, ["band", "bucket"]).where(F.col("item_a") < F.col("item_b")).select("item_a", "item_b").distinct()
    return _verify(cands, sets, item, threshold)
