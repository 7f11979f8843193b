"""Near-duplicate detection: group documents by the Jaccard similarity of their word shingle sets.

1. Compute every document's circulant MinHash buckets in one pass, and deduplicate documents with identical sets.
2. Compare each document's full set with the pivot of each of its buckets. The pivot is the member with the most bucket
   collisions, which in a cluster of duplicates is the one closest to the original. A bucket of n costs n - 1 comparisons.
3. If a bucket still spans several groups, two non-pivot members may be similar. An exact prefix filter over the
   documents of those buckets generates a small set of candidate pairs, which are verified too.

The groups match those of an all-pairs comparison within every bucket, but no bucket is ever self-joined or collected.
"""

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftmetrics.llm.batches import with_computed_columns, share
from shiftmetrics.llm.frames import checkpoint_frame, checkpoint_narrow_rows
from shiftmetrics.llm.minhash import CirculantMinHash, build_shingle_sets
from shiftmetrics.operators.components import find_component_roots, replace_with_roots
from shiftmetrics.operators.lookup import Lookup

_MAX_MISS_PROBABILITY = 1e-4
_SIZE_CLASS_RATIO = 1.03


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    percent: int = 75,
    minhash: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Two documents share an edge if the Jaccard similarity of their sets is at least ``percent``. ``component_id`` is the
    minimum id in the connected component, and that document is the one ``kept``. The default bands miss a pair at
    75 percent about once in four million; bands that exceed ``_MAX_MISS_PROBABILITY`` at ``percent`` are rejected.

    Rows without words or without an id have no edges. A row without an id is kept, with a null ``component_id``.
    Rows that share an id are treated as versions of one document, which has the union of their edges.
    """
    if (
        not 0 < percent <= 100
        or minhash.miss_probability(percent / 100) > _MAX_MISS_PROBABILITY
    ):
        raise ValueError(
            f"{minhash} doesn't reliably find pairs that are {percent} percent alike"
        )
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = checkpoint_frame(_compute_sketches(texts, shingle_words, minhash))
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct_sketches = valid_sketches.groupBy("fingerprint", "buckets").agg(
        F.min("doc_id").alias("doc_id")
    )

    members = checkpoint_narrow_rows(_find_shared_buckets(distinct_sketches))
    centrality = members.groupBy("doc_id").agg(F.sum("bucket_size").alias("centrality"))
    shingle_sets = checkpoint_frame(
        _compute_shingle_sets(texts.join(centrality, "doc_id"), shingle_words)
    )
    pivot_pairs = checkpoint_narrow_rows(
        _build_pivot_pairs(members.join(centrality, "doc_id"))
    )
    groups = find_component_roots(
        checkpoint_narrow_rows(
            _find_exact_duplicates(valid_sketches).union(
                _verify_pairs(pivot_pairs, shingle_sets, percent)
            )
        )
    )

    unresolved_sets = checkpoint_frame(
        shingle_sets.join(_find_docs_in_mixed_buckets(pivot_pairs, groups), "doc_id")
    )
    cross_group_edges = _verify_pairs(
        _generate_candidate_pairs(unresolved_sets, percent),
        unresolved_sets,
        percent,
        name="group",
    )
    merged_groups = find_component_roots(checkpoint_narrow_rows(cross_group_edges))

    result = sketches.select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id")
    )
    for roots in (groups, merged_groups):
        result = replace_with_roots(result, "component_id", roots)
    return result.withColumn("kept", F.expr("doc_id <=> component_id"))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` keeps. Rows that share an id are kept or dropped together."""
    duplicates = (
        near_duplicate_groups(docs, **options)
        .filter("NOT kept")
        .select("doc_id")
        .alias("copy")
    )
    return docs.alias("document").join(
        duplicates, F.expr("document.doc_id = copy.doc_id"), "left_anti"
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, minhash: CirculantMinHash
) -> DataFrame:
    shared_minhash = share(texts.sparkSession, minhash)

    def sketch_batch(batch: list[bytes]) -> dict:
        shingle_sets = build_shingle_sets(batch, shingle_words)
        return {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "fingerprint": [
                xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
            ],
            "buckets": list(shared_minhash.value.buckets(shingle_sets)),
        }

    return with_computed_columns(
        texts, sketch_batch, "n_shingles long, fingerprint binary, buckets array<long>"
    ).drop("text")


def _compute_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def build_signed_sets(batch: list[bytes]) -> dict:
        return {
            "shingles": [
                shingles.view(np.int64)
                for shingles in build_shingle_sets(batch, shingle_words)
            ]
        }

    return with_computed_columns(texts, build_signed_sets, "shingles array<long>").drop(
        "text"
    )


def _join_aggregate(df: DataFrame, agg_df: DataFrame, join_key: str) -> DataFrame:
    """Join a DataFrame to its own aggregate. Spark splits a skewed key only if the aggregate is materialized first."""
    return df.join(checkpoint_narrow_rows(agg_df), join_key)


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    canonical_docs = sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("b"), F.count("*").alias("copies")
    )
    return _join_aggregate(
        sketches, canonical_docs.filter("copies > 1"), "fingerprint"
    ).selectExpr("doc_id AS a", "b")


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    members = sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    bucket_sizes = members.groupBy("bucket").agg(F.count("*").alias("bucket_size"))
    return _join_aggregate(members, bucket_sizes.filter("bucket_size > 1"), "bucket")


def _build_pivot_pairs(members: DataFrame) -> DataFrame:
    """Pair each document ``a`` with the pivot ``b`` of each of its buckets, including self-pairs."""
    pivots = members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "doc_id"))["doc_id"].alias("b")
    )
    return (
        _join_aggregate(members, pivots, "bucket")
        .selectExpr("doc_id AS a", "b")
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, percent: int, name: str = "doc_id"
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity is at least ``percent``, identified by the ``name`` column."""
    pairs = pairs.filter("a != b")
    for side in "ab":
        pairs = pairs.join(
            shingle_sets.selectExpr(
                f"doc_id AS {side}", f"{name} AS name_{side}", f"shingles AS set_{side}"
            ),
            side,
        )
    intersection_size = F.size(F.array_intersect("set_a", "set_b")).cast("long")
    total_size = F.size("set_a").cast("long") + F.size("set_b")
    return pairs.filter(
        (100 + percent) * intersection_size >= percent * total_size
    ).selectExpr("name_a AS a", "name_b AS b")


def _find_docs_in_mixed_buckets(pivot_pairs: DataFrame, groups: Lookup) -> DataFrame:
    """Return the documents, with their current ``group``, that share a pivot with a document of another group."""
    members = replace_with_roots(
        pivot_pairs.selectExpr("a AS doc_id", "a AS group", "b AS pivot"),
        "group",
        groups,
    )
    mixed_pivots = (
        members.groupBy("pivot")
        .agg((F.min("group") != F.max("group")).alias("split"))
        .filter("split")
    )
    return (
        _join_aggregate(members, mixed_pivots, "pivot")
        .select("doc_id", "group")
        .distinct()
    )


def _generate_candidate_pairs(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return a superset of the similar cross-group pairs, using prefix and position filters (Xiao et al., WWW 2008).

    Each set probes for sets that are no larger, joining on each prefix shingle and each size class within ``reach``.
    A shingle's ``home`` group (that of its most central document) probes a ``lane`` that indexes only other groups,
    which avoids a self-join of a large group.
    """
    prefixes = checkpoint_narrow_rows(_select_prefix_shingles(shingle_sets, percent))
    index_lanes = F.expr("if(at_home, array('all'), array('all', 'strangers'))")
    index_df = prefixes.filter("reach >= size").withColumn(
        "size_class", _size_class(F.col("size"))
    )
    size_classes = F.sequence(
        _size_class(F.col("size") * percent / 100),
        _size_class(F.least("size", "reach")),
    )
    probe_df = prefixes.withColumn("lane", F.expr("if(at_home, 'strangers', 'all')"))
    return (
        probe_df.withColumn("size_class", F.explode(size_classes))
        .alias("x")
        .join(
            index_df.withColumn("lane", F.explode(index_lanes)).alias("y"),
            ["shingle", "size_class", "lane"],
        )
        .filter(
            "x.group != y.group AND y.size <= least(x.size, x.reach) AND x.size <= y.reach"
        )
        .selectExpr(
            "greatest(x.doc_id, y.doc_id) AS a", "least(x.doc_id, y.doc_id) AS b"
        )
        .distinct()
    )


def _select_prefix_shingles(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Select the shingles that could be the rarest one a set shares with a similar set of another group.

    The overlap then consists of that shingle and more frequent ones, so ``reach`` bounds the size of the other set.
    """
    sized_sets = shingle_sets.withColumn("size", F.size("shingles").cast("long"))
    postings = sized_sets.select(
        "doc_id", "group", "centrality", "size", F.explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("frequency"),
        F.max_by("group", "centrality").alias("home"),
        (F.min("group") != F.max("group")).alias("bridges"),
    )
    max_overlap = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("frequency"), "shingle")
    )
    return (
        _join_aggregate(postings, shingle_stats.filter("bridges"), "shingle")
        .withColumn("overlap", max_overlap.cast("long"))
        .withColumn(
            "reach", F.expr(f"(overlap * {100 + percent}) div {percent} - size")
        )
        .filter(f"100 * reach >= {percent} * size")
        .selectExpr(
            "shingle", "doc_id", "group", "size", "reach", "group = home AS at_home"
        )
    )


def _size_class(size: Column) -> Column:
    return F.floor(F.log(_SIZE_CLASS_RATIO, size))
