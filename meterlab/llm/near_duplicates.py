"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard similarity.

Exact duplicates are first collapsed into one *node*; an *edge* connects two nodes that are near-duplicates.
Each node's signature uses just two permutations, the second shifted circularly for every coordinate (Li and
Li, 2022), and nodes that match on a band share a bucket. A bucket may hold a third of the corpus, so its pairs
are never enumerated:

1. Every member is compared with its bucket's most central node. This connects a cluster of near-duplicates
   with about one comparison per member.
2. In buckets that still span multiple components, an exact prefix filter (Xiao et al., 2008) drops the nodes
   that cannot gain another edge, and splits the rest into *candidate groups* that cover all remaining edges.
3. Templated texts form a large candidate group with few edges. Groups are therefore filtered in tiles, using
   short bitmaps that give a lower bound on the symmetric difference of two sets (Sandes, Teodoro and Melo, 2020).
   The filter has no false negatives and few false positives, so few texts need to be shuffled.
4. One edge is enough to merge two components. In a large group each node is therefore first compared with only
   a few others, then with eight times as many in each pass, until the components merge or all pairs are covered.

Every edge is verified against the two full shingle sets rather than their hashes.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    log2,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from meterlab.llm import arrays
from meterlab.llm.texts import NON_SPACE, rebatch_by_size, split_words
from meterlab.models.groups import Batches, Columns, map_cogrouped_blocks
from meterlab.runtime import (
    checkpoint_and_release,
    ensure_checkpoint_dir,
    make_scratch_path,
    spread,
)

# Size of the shingle hash space that the two permutations operate on.
MINHASH_SLOTS = 1 << 20
SHINGLES_PER_STEP = 2048
# Minimum bitmap bits per shingle. Two differing shingles that collide on a bit cancel out.
PARITY_BITS = 8
# Approximate number of shingles on each side of a tile, and number of 64-bit bitmap words compared per step.
TILE_SHINGLES, WORDS_PER_STEP = 1 << 20, 1 << 17


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate generation settings.

    Attributes:
        shingle_words: Words per shingle. A text with fewer words becomes a single shingle.
        min_percent: Minimum Jaccard similarity for two texts to be near-duplicates, in percent.
        bands: Number of LSH bands per signature. A pair with similarity s shares no bucket with probability
            ``(1 - s ** band_size) ** bands``, which by default is 5e-8 at s = 0.8 and 1e-15 at s = 0.9.
        band_size: Signature coordinates per band.
        seed: Random seed for the two permutations.
        first_partners: Approximate number of texts from other components that each text is compared with in the
            first pass. Later passes cover the rest, so this does not affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    band_size: int = 4
    seed: int = 42
    first_partners: int = 64

    def __post_init__(self) -> None:
        sizes = self.shingle_words, self.bands, self.band_size, self.first_partners
        if min(sizes) < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "Sizes must be at least 1, and min_percent between 1 and 100."
            )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using 4-word shingles and a similarity threshold of 0.8."""
    docs_df = spread(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    )
    clustered_docs = find_near_duplicates(
        docs_df, SimilarityConfig(shingle_words=4, min_percent=80)
    )
    return clustered_docs.select("doc_id", "n_shingles", "component_id", "kept")


def find_near_duplicates(
    docs_df: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the cluster's smallest ``doc_id``) and ``kept`` (the row has that id).

    ``text`` is split into words on ASCII whitespace, with A-Z lower-cased and no length limit.
    A text that is null or has no words has no shingles and matches nothing. Each input row produces one output
    row, and all rows sharing a cluster's smallest id are marked ``kept``. Null ids sort last, so
    ``component_id`` is null only if every id in the cluster is null. Empty input returns no rows. Other columns
    pass through, nulls included, unless their name collides with an output column.
    """
    rows = docs_df.drop("n_shingles", "component_id", "kept").select(
        _text_digest(), struct("*").alias("row")
    )
    doc_id = col("row.doc_id")
    component_id = when(col("n_shingles") > 0, col("keeper.doc_id")).otherwise(doc_id)
    return rows.join(_cluster_texts(docs_df, similarity), "digest").select(
        "row.*",
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs_df: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to exactly one row per ``find_near_duplicates`` cluster, keeping one with the smallest ``doc_id``.

    All rows without words are retained. The columns are unchanged.
    """
    representatives = _cluster_texts(docs_df, similarity).where(
        col("digest") == col("keeper.digest")
    )
    has_words = coalesce(col("text").rlike(NON_SPACE.decode()), lit(False))
    deduplicated = (
        docs_df.where(has_words)
        .select(_text_digest(), struct("*").alias("row"))
        .groupBy("digest")
        .agg(min_by("row", struct(isnull("row.doc_id"), "row.doc_id")).alias("row"))
        .join(representatives, "digest", "left_semi")
    )
    return deduplicated.select("row.*").union(docs_df.where(~has_words))


def _text_digest() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256)).alias("digest")


def _cluster_texts(docs_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each distinct text's ``digest``, ``n_shingles`` and cluster representative (``keeper``: id and digest).

    Aggregates are checkpointed before being joined back to their source rows. Both sides of the join are then
    plain shuffles, so adaptive query execution can split the skewed partition of a hot bucket, shingle or component.
    """
    ensure_checkpoint_dir(docs_df.sparkSession)
    corpus = docs_df.select(
        col("doc_id").cast("long"), _text_digest(), col("text").cast("binary")
    )
    sketches = corpus.mapInArrow(
        functools.partial(_compute_lsh_buckets, similarity),
        "doc_id bigint, digest binary, n_shingles bigint, buckets array<bigint>",
    )
    nodes = checkpoint_and_release(
        sketches.groupBy("digest", "n_shingles", "buckets")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("node", monotonically_increasing_id())
    )

    # The node with the most collisions across its buckets (``company``) is most likely the cluster's original text.
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = checkpoint_and_release(
        node_buckets.groupBy("bucket").count().where(col("count") > 1)
    )
    members = checkpoint_and_release(
        node_buckets.join(shared_buckets, "bucket").withColumn(
            "company", F.sum("count").over(Window.partitionBy("node"))
        )
    )
    candidate_nodes = nodes.join(members, "node", "left_semi").select("node", "digest")
    texts = checkpoint_and_release(
        corpus.join(candidate_nodes, "digest")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    centres = (
        members.groupBy("bucket")
        .agg(max_by("node", struct("company", "node")).alias("other"))
        .checkpoint()
    )
    centre_pairs = checkpoint_and_release(
        _deduplicate_pairs(members.join(centres, "bucket"))
    )
    components = connected_components(_confirm(centre_pairs, texts, similarity))

    # Skip buckets that are already resolved: those with only two members or with a single component.
    labelled_members = members.where(col("count") > 2).join(components, "node", "left")
    labelled_members = labelled_members.select(
        "bucket", "node", coalesce("component", "node").alias("component")
    )
    unresolved_buckets = (
        labelled_members.groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("divided"))
        .where(col("divided"))
        .checkpoint()
    )
    unresolved_members = checkpoint_and_release(
        labelled_members.join(unresolved_buckets, "bucket", "left_semi")
    )
    components = _merge_linked_components(
        components, unresolved_members, texts, similarity, compared=[centre_pairs]
    )

    doc_key = struct(isnull("doc_id").alias("no_id"), "doc_id", "digest")
    labelled_nodes = nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    representatives = (
        nodes.join(components, "node")
        .groupBy("component")
        .agg(F.min(doc_key).alias("keeper"))
        .checkpoint()
    )
    return checkpoint_and_release(
        labelled_nodes.join(representatives, "component", "left").select(
            "digest", "n_shingles", coalesce("keeper", doc_key).alias("keeper")
        )
    )


def _find_cross_component_prefixes(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each node's prefix shingles, such that any two near-duplicates in different components share one.

    Such a pair can only share shingles that occur in multiple components. With those sorted by ascending
    frequency, the overlap of two sets is at most the number each has remaining (``left``) from their first common
    shingle onwards. Texts that share a passage but have too much unique content are pruned before any join on it.
    """
    percent = similarity.min_percent
    shingle_sets = checkpoint_and_release(
        texts.mapInArrow(
            functools.partial(_list_shingles, similarity),
            "node bigint, component bigint, shingles array<bigint>",
        )
    )
    shingles = shingle_sets.select(
        "node",
        "component",
        size("shingles").cast("long").alias("size"),
        explode("shingles").alias("shingle"),
    )
    cross_component_shingles = checkpoint_and_release(
        shingles.groupBy("shingle")
        .agg(
            count("*").alias("frequency"),
            (F.min("component") < F.max("component")).alias("contested"),
        )
        .where(col("contested"))
    )
    frequency_window = Window.partitionBy("node").orderBy(
        desc("frequency"), desc("shingle")
    )
    prefixes = checkpoint_and_release(
        shingles.join(cross_component_shingles, "shingle")
        .select(
            "shingle",
            "node",
            "component",
            "size",
            row_number().over(frequency_window).cast("long").alias("left"),
        )
        .where(100 * col("left") >= percent * col("size"))
    )
    min_sizes = (
        prefixes.groupBy("shingle").agg(F.min("size").alias("smallest")).checkpoint()
    )
    return checkpoint_and_release(
        prefixes.join(min_sizes, "shingle")
        .where(
            (100 + percent) * col("left") >= percent * (col("size") + col("smallest"))
        )
        .drop("smallest")
    )


def _build_candidate_groups(
    members: DataFrame, prefixes: DataFrame
) -> DataFrame | None:
    """Assign each ``node`` to candidate groups (``circle``) so that every remaining edge lies within a group.

    The endpoints of such an edge share a bucket and a prefix shingle. Nodes transitively connected by prefix
    shingles form a neighbourhood, which is split by bucket only if that reduces the number of pairs (heavily
    overlapping buckets can increase it).
    """
    shingle_representatives = (
        prefixes.groupBy("shingle")
        .agg(
            F.min("node").alias("other"),
            (F.min("component") < F.max("component")).alias("contested"),
        )
        .where(col("contested"))
        .checkpoint()
    )
    if shingle_representatives.isEmpty():
        return None
    prefix_edges = checkpoint_and_release(
        prefixes.join(shingle_representatives, "shingle")
        .select("node", "other")
        .distinct()
    )
    neighbourhoods = connected_components(prefix_edges).toDF("node", "neighbourhood")
    labelled_members = checkpoint_and_release(
        members.join(neighbourhoods, "node").select("neighbourhood", "bucket", "node")
    )
    signed_pair_count = (
        when(col("bucket").isNull(), 1).otherwise(-1) * col("count") ** 2
    )
    split_savings = (
        labelled_members.unionByName(neighbourhoods, allowMissingColumns=True)
        .groupBy("neighbourhood", "bucket")
        .count()
        .groupBy("neighbourhood")
        .agg(F.sum(signed_pair_count).alias("pairs_saved"))
        .checkpoint()
    )
    group_id = xxhash64("neighbourhood", when(col("pairs_saved") > 0, col("bucket")))
    return (
        labelled_members.join(split_savings, "neighbourhood")
        .select(group_id.alias("circle"), "node")
        .distinct()
    )


def _merge_linked_components(
    components: DataFrame,
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    compared: list[DataFrame],
) -> DataFrame:
    """Merge ``components`` wherever two ``members`` (``bucket``, ``node``, ``component``) of a bucket match.

    A large candidate group is hash-partitioned, and nodes are only compared within a partition. Each later pass
    uses partitions eight times as large for the groups that still span multiple components. Pairs in
    ``compared`` are not verified again.
    """
    spark = texts.sparkSession
    partition_size = similarity.first_partners
    candidate_groups = _build_candidate_groups(
        members,
        _find_cross_component_prefixes(
            texts.join(members.drop("bucket").distinct(), "node"), similarity
        ),
    )
    if candidate_groups is None:
        return components
    candidate_groups = checkpoint_and_release(candidate_groups)
    bitmaps = checkpoint_and_release(
        texts.join(candidate_groups, "node", "left_semi").mapInArrow(
            functools.partial(_compute_parity_bitmaps, similarity),
            "node bigint, size bigint, parities binary",
        )
    )
    scratch_dir = make_scratch_path(spark, "circles")
    group_members = candidate_groups.join(bitmaps.drop("parities"), "node")
    while not group_members.isEmpty():
        group_members = group_members.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
        group_members.write.parquet(f"{scratch_dir}/{partition_size}")
        group_members = spark.read.schema(group_members.schema).parquet(
            f"{scratch_dir}/{partition_size}"
        )
        partitioned_members = checkpoint_and_release(
            _partition_candidate_groups(group_members, partition_size)
        )
        pairs = _find_candidate_pairs(
            partitioned_members.join(bitmaps.drop("size"), "node"),
            similarity.min_percent,
        )
        for previous_pairs in compared:
            pairs = pairs.join(previous_pairs, ["node", "other"], "left_anti")
        compared = [*compared, checkpoint_and_release(pairs)]
        new_edges = _confirm(compared[-1], texts, similarity)
        if not new_edges.isEmpty():
            components = connected_components(
                components.withColumnRenamed("component", "other").unionByName(
                    new_edges
                )
            )
        group_members = partitioned_members.where(col("rooms") > 1).select(
            "circle", "node", "size"
        )
        partition_size = 8 * partition_size
    return components


def _partition_candidate_groups(
    group_members: DataFrame, partition_size: int
) -> DataFrame:
    """Return the members of multi-component groups, with their group's partition count (``rooms``) and tile layout.

    Every candidate pair has a node outside the group's largest (``main``) component, so partitions are sized to
    hold about ``partition_size`` such nodes (``outsiders``). Within a partition, those nodes are split into
    ``blocks`` and all members into ``lanes``; each (block, lane) combination is one tile.
    """
    largest_component = F.max(struct("nodes", "shingles", "component"))
    n_outside_main = col("outsiders")
    n_partitions = col("rooms")
    group_layouts = (
        group_members.groupBy("circle", "component")
        .agg(count("*").alias("nodes"), F.sum("size").alias("shingles"))
        .groupBy("circle")
        .agg(
            largest_component["component"].alias("main"),
            (F.sum("nodes") - largest_component["nodes"]).alias("outsiders"),
            (F.sum("shingles") - largest_component["shingles"]).alias("blocks"),
            F.sum("shingles").alias("lanes"),
        )
        .where(n_outside_main > 0)
        .withColumn(
            "rooms",
            F.pow(2, ceil(log2(ceil(n_outside_main / partition_size)))).cast("long"),
        )
        .withColumns(
            {
                axis: ceil(col(axis) / n_partitions / TILE_SHINGLES)
                for axis in ("blocks", "lanes")
            }
        )
    )
    return group_members.join(group_layouts.checkpoint(), "circle")


def _find_candidate_pairs(partitioned_members: DataFrame, percent: int) -> DataFrame:
    """Return distinct cross-component pairs (``node``, ``other``) that share a partition and pass the bitmap filter."""

    def assign_tiles(
        nodes: DataFrame, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        return nodes.select(
            "circle",
            pmod(xxhash64("node"), col("rooms")).alias("room"),
            pmod(xxhash64("node", lit(hash_axis)), col(hash_axis)).alias(hash_axis),
            explode(sequence(lit(0).cast("long"), col(replicate_axis) - 1)).alias(
                replicate_axis
            ),
            "node",
            when(is_main, -1).otherwise(col("component")).alias("component"),
            "size",
            "parities",
        )

    is_main = col("component") == col("main")
    cogroup_inputs = assign_tiles(
        partitioned_members.where(~is_main), "blocks", "lanes"
    ), assign_tiles(partitioned_members, "lanes", "blocks")
    filter_pairs = functools.partial(_filter_tile_pairs, percent)
    return _deduplicate_pairs(
        map_cogrouped_blocks(
            *cogroup_inputs,
            ["circle", "room", "blocks", "lanes"],
            filter_pairs,
            "node bigint, other bigint",
        )
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate unordered (``node``, ``other``) pairs and drop self-pairs."""
    ordered = pairs.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    return ordered.where(col("node") != col("other")).distinct()


def _filter_tile_pairs(
    percent: int, block: pa.RecordBatch, lane: Batches
) -> Iterator[Columns]:
    """Yield a tile's cross-component pairs that could reach the similarity threshold.

    The Hamming distance of two bitmaps is a lower bound on their sets' symmetric difference, even after XOR-folding.
    """
    left_groups = list(_group_by_bitmap_width(block))
    for right in itertools.chain.from_iterable(map(_group_by_bitmap_width, lane)):
        for left in left_groups:
            width = min(left["parities"].shape[1], right["parities"].shape[1])
            segments = (
                side["parities"].reshape(len(side["node"]), -1, width)
                for side in (left, right)
            )
            left_bitmaps, right_bitmaps = (
                np.bitwise_xor.reduce(words, axis=1) for words in segments
            )
            step = max(1, WORDS_PER_STEP // right_bitmaps.size)
            for rows in (
                slice(start, start + step)
                for start in range(0, len(left_bitmaps), step)
            ):
                left_sizes = left["size"][rows, None]
                bit_counts = np.bitwise_count(left_bitmaps[rows, None] ^ right_bitmaps)
                min_difference = np.maximum(
                    bit_counts.sum(axis=2, dtype=np.int64),
                    np.abs(left_sizes - right["size"]),
                )
                is_candidate = (100 + percent) * min_difference <= (100 - percent) * (
                    left_sizes + right["size"]
                )
                left_indices, right_indices = np.nonzero(
                    is_candidate & (right["component"] < left["component"][rows, None])
                )
                yield {
                    "node": left["node"][rows][left_indices],
                    "other": right["node"][right_indices],
                }


def _group_by_bitmap_width(nodes: pa.RecordBatch) -> Iterator[dict[str, np.ndarray]]:
    """Group nodes by bitmap width and yield each group's columns, with the bitmaps as a matrix of 64-bit words."""
    data, offsets = arrays.flatten_bytes(nodes["parities"])
    for length in arrays.distinct(np.diff(offsets)):
        rows = np.flatnonzero(np.diff(offsets) == length)
        columns = {
            name: nodes[name].to_numpy()[rows] for name in ("node", "component", "size")
        }
        yield columns | {
            "parities": sliding_window_view(data, length)[offsets[rows]].view(np.uint64)
        }


def _confirm(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs (``node``, ``other``) whose exact Jaccard similarity meets the threshold."""

    def filter_by_jaccard(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, columns=["text", "other_text"]):
            pair_texts = pa.concat_arrays([batch["text"], batch["other_text"]])
            shingles, offsets, _ = _build_shingle_sets(
                pair_texts, similarity.shingle_words
            )
            union_keys = arrays.distinct(
                arrays.offsets_to_row_indices(offsets) % len(batch) << 32 | shingles
            )
            union_sizes = np.bincount(union_keys >> 32, minlength=len(batch))
            intersection_sizes = (
                np.diff(offsets).reshape(2, -1).sum(axis=0) - union_sizes
            )
            yield batch.select(["node", "other"]).filter(
                100 * intersection_sizes >= similarity.min_percent * union_sizes
            )

    other_texts = texts.select(
        col("node").alias("other"), col("text").alias("other_text")
    )
    pairs_with_texts = pairs.join(texts, "node").join(other_texts, "other")
    return checkpoint_and_release(
        pairs_with_texts.mapInArrow(filter_by_jaccard, "node bigint, other bigint")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` (``node``, ``other``) with a representative node of its ``component``.

    In every round, each node picks as its parent the first of itself and its neighbours in a pseudo-random order,
    and the graph is contracted onto those parents (Łącki et al., 2018). Even a path of n nodes needs only
    O(log n) rounds. Each ordering is used for two rounds, which is enough to contract any star.

    Each round's edges are written to Parquet. A checkpoint would retain Spark's size estimate, which is cubed
    every round, until the planner spent all its time multiplying numbers with millions of digits.
    """
    spark = edges.sparkSession
    scratch_dir = make_scratch_path(spark, "links")
    parents_by_round = []
    while not parents_by_round or not edges.isEmpty():
        endpoints = explode(array("node", "other"))
        parents = (
            edges.select("node", "other", endpoints.alias("neighbour"))
            .select(endpoints.alias("node"), "neighbour")
            .groupBy("node")
            .agg(
                min_by(
                    "neighbour", xxhash64("neighbour", lit(len(parents_by_round) // 2))
                ).alias("parent")
            )
            .checkpoint()
        )
        contracted_edges = (
            edges.join(parents, "node")
            .join(parents.toDF("other", "other_parent"), "other")
            .where(col("parent") != col("other_parent"))
            .select(least("parent", "other_parent"), greatest("parent", "other_parent"))
            .toDF("node", "other")
            .distinct()
        )
        contracted_edges.write.parquet(f"{scratch_dir}/{len(parents_by_round)}")
        edges = spark.read.schema(contracted_edges.schema).parquet(
            f"{scratch_dir}/{len(parents_by_round)}"
        )
        parents_by_round.append(parents)

    components = parents_by_round.pop().toDF("node", "component")
    for parents in reversed(parents_by_round):
        parent_components = parents.join(
            components.toDF("parent", "component"), "parent", "left"
        )
        components = parent_components.select(
            "node", coalesce("component", "parent").alias("component")
        )
    return components.checkpoint()


def _compute_lsh_buckets(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each text's shingle count and one LSH bucket per band. Texts without words get no buckets."""
    minhash = CirculantMinHash(similarity.bands * similarity.band_size, similarity.seed)
    for batch in rebatch_by_size(batches):
        shingles, offsets, hashes = _build_shingle_sets(
            batch["text"], similarity.shingle_words
        )
        sizes = np.diff(offsets)
        bands = minhash.signatures(hashes[shingles], offsets)[sizes > 0].astype(
            np.uint64
        )
        bands = bands.reshape(-1, similarity.bands, similarity.band_size)
        buckets = functools.reduce(
            arrays.chain,
            bands.transpose(2, 0, 1),
            np.arange(similarity.bands, dtype=np.uint64),
        )
        buckets = arrays.to_list_array(
            buckets.ravel().view(np.int64),
            arrays.lengths_to_offsets(sizes > 0) * similarity.bands,
        )
        yield batch.select(["doc_id", "digest"]).append_column(
            "n_shingles", sizes
        ).append_column("buckets", buckets)


def _list_shingles(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        shingles, offsets, hashes = _build_shingle_sets(
            batch["text"], similarity.shingle_words
        )
        shingle_lists = arrays.to_list_array(hashes[shingles].view(np.int64), offsets)
        yield batch.select(["node", "component"]).append_column(
            "shingles", shingle_lists
        )


def _compute_parity_bitmaps(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build each node's bitmap by flipping one bit per shingle. Its width in 64-bit words is a power of two."""
    for batch in rebatch_by_size(batches):
        shingles, offsets, hashes = _build_shingle_sets(
            batch["text"], similarity.shingle_words
        )
        sizes = np.diff(offsets)
        row_indices = arrays.offsets_to_row_indices(offsets)
        hashes = hashes[shingles]
        widths = np.int64(1) << np.frexp(sizes * PARITY_BITS // 64)[1]
        bitmap_offsets = arrays.lengths_to_offsets(widths)
        bitmap_words = np.zeros(widths.sum(), np.uint64)
        np.bitwise_xor.at(
            bitmap_words,
            bitmap_offsets[row_indices]
            + (hashes >> 6).view(np.int64) % widths[row_indices],
            1 << (hashes & 63),
        )
        yield pa.record_batch(
            {
                "node": batch["node"],
                "size": sizes,
                "parities": arrays.to_binary_array(bitmap_words, bitmap_offsets),
            }
        )


def _build_shingle_sets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as collision-free batch-local codes, their offsets and each code's hash."""
    words = split_words(texts)
    lengths = np.diff(words.bounds)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    starts = arrays.concat_ranges(words.bounds[:-1], counts)
    ends = np.repeat(words.bounds[1:], counts)
    windows = sliding_window_view(
        np.append(words.codes, np.zeros(width, np.int32)), width
    )[starts]
    short_rows = np.flatnonzero(starts + width > ends)
    windows[short_rows] = np.where(
        np.arange(width) < (ends - starts)[short_rows, None], windows[short_rows], -1
    )

    encoded = arrays.to_binary_array(
        windows.ravel(), np.arange(len(windows) + 1) * width
    ).dictionary_encode()
    text_shingle_keys = arrays.distinct(
        np.repeat(np.arange(len(texts)), counts) << 32 | encoded.indices.to_numpy()
    )
    word_hashes = np.append(words.vocabulary_hashes(), np.uint64(0))
    hashes_by_position = word_hashes[
        arrays.flatten_bytes(encoded.dictionary)[0].view(np.int32).reshape(-1, width).T
    ]
    offsets = np.searchsorted(text_shingle_keys, np.arange(len(texts) + 1) << 32)
    return (
        text_shingle_keys & 0xFFFFFFFF,
        offsets,
        functools.reduce(arrays.chain, hashes_by_position),
    )


class CirculantMinHash:
    """MinHash where signature coordinate k is the minimum over a set of ``second[(first[x] + k) mod MINHASH_SLOTS]``."""

    def __init__(self, signature_length: int, seed: int):
        random_keys = arrays.chain(
            np.array([[2 * seed], [2 * seed + 1]], np.uint64),
            np.arange(MINHASH_SLOTS, dtype=np.uint64),
        )
        self._first, second = np.argsort(random_keys).astype(np.int32)
        # All shifts of an element are contiguous in memory, so a single read returns all its coordinates.
        self._shifted = sliding_window_view(
            np.append(second, second[: signature_length - 1]), signature_length
        )

    def signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one signature per row of a ragged array of 64-bit hashes."""
        slots = self._first[hashes % MINHASH_SLOTS]
        signatures = np.full(
            (len(offsets) - 1, self._shifted.shape[1]), MINHASH_SLOTS, np.int32
        )
        for signature, (start, end) in zip(
            signatures, itertools.pairwise(offsets.tolist())
        ):
            for chunk_start in range(start, end, SHINGLES_PER_STEP):
                permuted = self._shifted[
                    slots[chunk_start : min(chunk_start + SHINGLES_PER_STEP, end)]
                ]
                np.minimum(signature, permuted.min(axis=0), out=signature)
        return signatures
