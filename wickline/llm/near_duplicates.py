"""Near-duplicate detection using connected components of documents with similar shingle sets.

1. Documents with identical shingle sets are collapsed into one node, so exact duplicates add no further cost.
2. Each MinHash bucket produces a star graph of candidate edges with its smallest node as the hub: at most one
   edge per member, regardless of bucket size. Each edge is verified against the two full shingle sets.
3. A star graph can miss an edge between two members that are both dissimilar to the hub, so members of buckets
   that still span multiple components go through an exact similarity join. They are re-bucketed by their rarest
   shared shingles (prefix filtering, with the positional bound of Xiao et al., "Efficient Similarity Joins for
   Near Duplicate Detection", 2008), which prunes texts that only share boilerplate. Star graphs are then built
   around new hubs until no remaining pair in a bucket could connect different components.

As a result, every pair that shares a MinHash bucket and meets the threshold ends up in the same component.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from wickline.llm.minhash import MinHash
from wickline.llm.tasks import with_computed_columns
from wickline.operators.graph import connected_components
from wickline.operators.keyed import MAX_BROADCAST_KEYS
from wickline.scratch import (
    coalesce_for_workload,
    materialize,
    materialize_and_clean_up,
    materialize_and_measure,
)
from wickline.session import configure

# Hubs per bucket in the first iteration of the exact join, and the growth factor for each later iteration.
_HUB_GROWTH = 16


def near_duplicate_groups(
    docs: DataFrame, min_percent: int = 75, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Documents are connected if the Jaccard similarity of their shingle sets is at least ``min_percent``. Shingles
    are word n-grams over the whole ``text``, with A-Z lowercased. ``component_id`` is the smallest ``doc_id`` in
    the connected component, and that document is marked as ``kept``.

    Text that is null or has no words has an empty set and no edges. A row with a null ``doc_id`` also has no
    edges; it is kept, with a null component. Duplicate rows each get the same result. Other columns are ignored,
    and empty input produces empty output.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    texts = docs.select(col("doc_id").cast("long"), "text")
    return materialize_and_clean_up(
        configure(docs.sparkSession),
        lambda: _find_duplicate_groups(texts, min_percent, minhash),
    )


def drop_near_duplicates(
    docs: DataFrame, min_percent: int = 75, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the rows of ``docs`` kept by ``near_duplicate_groups``, deduplicated by non-null ``doc_id``."""
    canonical_docs = near_duplicate_groups(docs, min_percent, minhash).filter(
        "kept AND doc_id IS NOT NULL"
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    duplicate_ids = materialize(
        docs.groupBy("doc_id")
        .count()
        .filter("count > 1")
        .join(canonical_docs, "doc_id", "left_semi")
    )
    deduplicated_rows = (
        _semi_join(rows, duplicate_ids, "doc_id")
        .groupBy("doc_id")
        .agg(min_by("row", struct("row.text")))
    )
    unique_rows = _semi_join(
        rows, canonical_docs.join(duplicate_ids, "doc_id", "left_anti"), "doc_id"
    )
    return (
        unique_rows.union(deduplicated_rows)
        .union(rows.filter(isnull("doc_id")))
        .select("row.*")
    )


def _find_duplicate_groups(
    texts: DataFrame, min_percent: int, minhash: MinHash
) -> DataFrame:
    sketched = with_computed_columns(
        texts,
        minhash.sketch,
        "n_shingles long, fingerprint binary, buckets array<long>",
    )
    sketches, workload_size = materialize_and_measure(
        sketched.drop("text"), F.sum(col("n_shingles") + minhash.bands)
    )
    linker = _SimilarityLinker(min_percent, workload_size or 0)
    by_fingerprint = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(
        "fingerprint"
    )
    node = F.min("doc_id").alias("node")

    star_edges = linker.stars(
        by_fingerprint.agg(node, first("buckets").alias("buckets"))
    )
    candidates = _semi_join(
        texts.withColumnRenamed("doc_id", "node"), star_edges, "node"
    )
    shingle_sets = materialize(
        with_computed_columns(candidates, minhash.full_sets, "shingles array<long>")
        .drop("text")
        .distinct()
    )
    roots, _ = linker.stored(
        _with_component_roots(
            by_fingerprint.agg(node), linker.components(star_edges, shingle_sets)
        )
    )

    component = when(isnotnull("doc_id"), coalesce("root", "doc_id"))
    return sketches.join(roots, "fingerprint", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _semi_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Semi-join ``df`` with ``lookup_df`` on ``key``, broadcasting small key sets to avoid a shuffle."""
    keys, key_count = materialize_and_measure(
        lookup_df.select(key).distinct(), count("*")
    )
    if not key_count:
        return df.limit(0)
    return df.join(
        broadcast(keys) if key_count <= MAX_BROADCAST_KEYS else keys, key, "left_semi"
    )


def _with_component_roots(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Set ``root`` to the smallest node of each ``node``'s component."""
    return (
        df.drop("root")
        .join(labels, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )


@dataclass(frozen=True)
class _SimilarityLinker:
    """Connects shingle sets whose Jaccard similarity is at least ``percent``.

    ``work`` is the total number of shingles and bucket memberships in the corpus, used to size partitions.
    """

    percent: int
    work: int

    def stars(self, nodes: DataFrame) -> DataFrame:
        """Return each ``node`` of each multi-node ``bucket``, with the hub as ``peer`` and the size as ``members``."""
        members = nodes.select("node", explode("buckets").alias("bucket"))
        hubs = members.groupBy("bucket").agg(
            F.min("node").alias("peer"), count("*").alias("members")
        )
        return self.stored(self._with_summary(members, hubs.filter("members > 1")))[0]

    def components(self, star_edges: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Return the component ``root`` of each connected ``node``."""
        verified_edges, _ = self._confirmed(
            star_edges.filter("node != peer"), shingle_sets
        )
        labels = connected_components(verified_edges)
        # Skip two-member buckets: the star edge already covers their only pair.
        members = _with_component_roots(star_edges.filter("members > 2"), labels)
        unresolved_buckets = (
            members.groupBy("bucket")
            .agg((F.min("root") < F.max("root")).alias("split"))
            .filter("split")
        )
        unresolved_sets = shingle_sets.join(
            self._with_summary(members, unresolved_buckets)
            .select("node", "root")
            .distinct(),
            "node",
        )
        return self._settle(
            self._rare_shingle_buckets(materialize(unresolved_sets)),
            shingle_sets,
            labels,
        )

    def stored(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Materialize a narrow DataFrame as a scratch table and return it with its row count."""
        return materialize_and_measure(coalesce_for_workload(df, self.work), count("*"))

    def _with_summary(self, df: DataFrame, bucket_stats: DataFrame) -> DataFrame:
        """Join per-bucket aggregates, materialized first: Spark can't split a skewed bucket in an aggregation stage."""
        return df.join(self.stored(bucket_stats)[0], "bucket")

    def _confirmed(
        self, edges: DataFrame, shingle_sets: DataFrame
    ) -> tuple[DataFrame, int]:
        """Return the distinct ``edges`` (``node``, ``peer``) that meet the similarity threshold, and their count.

        Spark splits the skewed partition of a high-degree hub.
        """
        pairs = (
            edges.select("node", "peer")
            .distinct()
            .join(shingle_sets, "node")
            .join(shingle_sets.toDF("peer", "others"), "peer")
        )
        overlap = size(array_intersect("shingles", "others")).cast("long")
        total_size = size("shingles").cast("long") + size("others")
        return self.stored(
            pairs.filter(
                overlap * (100 + self.percent) >= total_size * self.percent
            ).select("node", "peer")
        )

    def _rare_shingle_buckets(self, shingle_sets: DataFrame) -> DataFrame:
        """Apply prefix filtering: bucket each node by every shingle that could be the rarest it shares with a match.

        Only shingles that also occur in another component are considered. In ascending frequency order, the suffix
        starting at a shingle bounds the overlap. ``reach`` is the largest set size for which that overlap would
        still meet the threshold.
        """
        postings = shingle_sets.select(
            "node",
            "root",
            size("shingles").alias("size"),
            explode("shingles").alias("bucket"),
        )
        shared_shingles = (
            postings.groupBy("bucket")
            .agg(
                count("*").alias("holders"),
                (F.min("root") < F.max("root")).alias("shared"),
            )
            .filter("shared")
        )
        suffix_length = (
            row_number()
            .over(Window.partitionBy("node").orderBy(desc("holders"), "bucket"))
            .cast("long")
        )
        members = (
            self._with_summary(postings, shared_shingles)
            .withColumn("left", suffix_length)
            .filter(col("left") * 100 >= col("size").cast("long") * self.percent)
            .withColumn(
                "reach",
                expr(f"`left` * {100 + self.percent} div {self.percent} - size"),
            )
        )
        return self.stored(members.select("bucket", "node", "root", "size", "reach"))[0]

    def _settle(
        self, members: DataFrame, shingle_sets: DataFrame, labels: DataFrame
    ) -> DataFrame:
        """Merge the components in ``labels`` that are connected by similar ``members`` of the same bucket.

        Each iteration compares hubs with all members of other components where each set's size is within the
        other's ``reach``, then removes the hubs from the bucket. The bucket's largest component needs no hub for
        correctness, but its member with the highest ``reach / size`` is used as one, because that usually merges
        most of the other components in a single iteration.
        """
        hub_count = _HUB_GROWTH
        while True:
            members, remaining_count = self.stored(self._contenders(members))
            if not remaining_count:
                return labels
            salt = when(
                expr("root != leader"),
                pmod(xxhash64("node", lit(hub_count)), lit(hub_count)),
            )
            hub = F.max(
                struct(
                    expr("reach / size").alias("spread"),
                    "node",
                    "root",
                    "size",
                    "reach",
                )
            )
            hubs = (
                members.groupBy("bucket", salt)
                .agg(hub.alias("hub"))
                .select("bucket", "hub")
            )
            candidate_edges = members.join(hubs, "bucket").filter(
                "root != hub.root AND size <= hub.reach AND hub.size <= reach"
            )
            verified_edges, edge_count = self._confirmed(
                candidate_edges.select("node", col("hub.node").alias("peer")),
                shingle_sets,
            )
            members = members.join(
                hubs.select("bucket", "hub.node"), ["bucket", "node"], "left_anti"
            ).drop("leader")
            if edge_count:
                labels = connected_components(verified_edges.union(labels))
                members = _with_component_roots(members, labels)
            hub_count = min(hub_count * _HUB_GROWTH, 1 << 60)

    def _contenders(self, members: DataFrame) -> DataFrame:
        """Return members that may still match another component, with the bucket's largest component as ``leader``."""
        bucket_stats = (
            members.groupBy("bucket", "root")
            .agg(
                count("*").alias("members"),
                F.min("size").alias("size"),
                F.max("reach").alias("reach"),
            )
            .groupBy("bucket")
            .agg(
                count("*").alias("components"),
                max_by("root", struct("members", "root")).alias("leader"),
                F.min("size").alias("smallest"),
                F.max("reach").alias("farthest"),
            )
            .filter("components > 1")
        )
        candidates = self._with_summary(members, bucket_stats).filter(
            "smallest <= reach AND size <= farthest"
        )
        return candidates.select(*members.columns, "leader")
