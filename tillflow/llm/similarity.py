"""Cluster and deduplicate documents by the Jaccard similarity of their word n-gram sets, using MinHash LSH.

1. Documents with identical word sequences are deduplicated to one text with a MinHash signature.
2. Texts whose signatures match on a band share a bucket. Large buckets are split into blocks, and each pair of
   blocks forms a tile of bounded size, so task size does not depend on how many near duplicates a text has.
3. Within a tile, signatures are compared incrementally, and a pair is pruned as soon as it is almost certainly
   below the threshold. A pair that shares several buckets is counted only in the first.
4. Text is joined to the tiles only for the remaining candidate pairs, which are then compared exactly.
5. Each tile emits a link count and the minimum linked id per text, never the pairs themselves. These results are
   merged into clusters (connected components).

The number of pairs is quadratic in bucket size, so no tiles are generated for pairs whose result is already known.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm import tiles
from tillflow.llm.batches import compute_text_metrics, sanitize_text, with_struct_fields
from tillflow.llm.classes import find_component_roots
from tillflow.llm.cliques import find_cliques
from tillflow.llm.minhash import SIGNATURE_TYPE, Screen
from tillflow.llm.selection import bloom_prefilter, exclude_documents
from tillflow.operators.joins import lookup_join
from tillflow.operators.unions import union_by_name
from tillflow.scratch import scratch_table


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose word n-gram sets (n = `ngram`) have a Jaccard similarity >= `threshold`.

    There are no false positives. The false negative rate is a small multiple of `tolerance` at the threshold, and
    much lower for more similar pairs. The block sizes limit the work per task and do not affect the result.
    """

    ngram: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-5
    signature_length: int = 160
    block_texts: int = 512
    block_bytes: int = 4 * 2**20


def jaccard_join(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Run a similarity self-join and return `doc_id`, `class_id`, `n_links` and `n_copies` for each input row.

    `n_links` is the number of other similar rows, of which `n_copies` are exact duplicates (same word sequence).
    `class_id` is the minimum id in the row's connected component. Text is lowercased and split on ASCII whitespace.
    A text with fewer than `ngram` words is a single n-gram, so it only matches its exact duplicates. Null and blank
    texts are duplicates of each other. Repeated rows also count as duplicates, and different texts that share an id
    are all treated as one of those texts. Rows with a null id are not compared and get null results. Other columns
    are ignored, and empty input returns no rows.

    Large buckets are first compared within each block to find preliminary clusters. Texts near a cluster's centre
    provably form a clique, so the links between them are counted without pairwise comparison.
    """
    corpus = _Corpus(documents, config)
    block_pairs = _pair_within_blocks(corpus.places.filter(F.col("blocks") == 1))
    large_buckets = corpus.places.filter(F.col("blocks") > 1)
    if large_buckets.count():
        cliques = corpus.cliques(
            _roots_from_links(corpus.compare(_pair_within_blocks(large_buckets)))
        )
        links = union_by_name(
            cliques,
            corpus.compare(
                union_by_name(
                    block_pairs, _pair_across_clusters(large_buckets, cliques, config)
                ),
                cliques,
            ),
        )
    else:
        links = corpus.compare(block_pairs)
    link_stats = union_by_name(links.drop("leader"), _roots_from_links(links)).groupBy(
        F.col("member").alias("doc_id")
    )
    link_stats = link_stats.agg(
        F.sum("links").alias("links"), F.min("leader").alias("leader")
    )
    num_copies = F.col("rows") - 1
    return corpus.per_row(
        link_stats,
        (F.zeroifnull("links") + num_copies).alias("n_links"),
        num_copies.alias("n_copies"),
    )


def cluster_by_similarity(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the same `doc_id` and `class_id` as `jaccard_join`, much faster when a text has many near duplicates.

    A first pass compares texts within each block, which already merges most of a large bucket into one cluster. More
    links within that cluster are redundant, so a second pass compares only the remaining texts with the whole bucket.
    """
    corpus = _Corpus(documents, config)
    roots = _roots_from_links(corpus.compare(_pair_within_blocks(corpus.places)))
    large_buckets = corpus.places.filter(F.col("blocks") > 1)
    if large_buckets.count():
        roots = _roots_from_links(
            union_by_name(
                roots,
                corpus.compare(
                    _pair_across_clusters(large_buckets, roots, config), roots
                ),
            )
        )
    return corpus.per_row(roots.withColumnRenamed("member", "doc_id"))


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the minimum id from each `cluster_by_similarity` cluster. Rows with a null id are kept."""
    clusters = cluster_by_similarity(documents, config).filter(
        F.col("doc_id").isNotNull()
    )
    id_stats = scratch_table(
        clusters.groupBy("doc_id").agg(
            F.max("class_id").alias("class_id"), F.count("*").alias("rows")
        )
    )
    is_root = F.col("doc_id") == F.col("class_id")
    is_duplicate_id = F.col("rows") > 1
    unique_documents = exclude_documents(
        documents, id_stats.filter(~is_root | is_duplicate_id)
    )
    duplicate_root_ids = id_stats.filter(is_root & is_duplicate_id).select("doc_id")
    if duplicate_root_ids.count() == 0:
        return unique_documents
    packed = documents.select("doc_id", F.struct("*").alias("document"))
    return unique_documents.union(
        packed.join(duplicate_root_ids, "doc_id", "semi")
        .dropDuplicates(["doc_id"])
        .select("document.*")
    )


class _Corpus:
    """An LSH index of the distinct texts in a set of documents, each keyed by its minimum `doc_id`.

    `places` has one row per text and `bucket`, excluding single-text buckets. `blocks` is the bucket's block count.
    """

    def __init__(self, documents: DataFrame, config: SimilarityConfig):
        self._similarity = config
        self._screen = Screen.of(
            config.threshold, config.tolerance, config.signature_length
        )
        self._bodies = documents.select(
            F.col("doc_id").cast("long"), sanitize_text().alias("text")
        )
        compute_fingerprints = partial(
            tiles.fingerprints, config.ngram, config.signature_length
        )
        fingerprints = with_struct_fields(
            self._bodies,
            compute_text_metrics(compute_fingerprints, tiles.FINGERPRINT_SCHEMA),
        )
        self._prints = scratch_table(fingerprints.drop("text"))
        self._texts = scratch_table(
            self._prints.filter(F.col("doc_id").isNotNull())
            .groupBy("digest", "signature")
            .agg(
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias("rows"),
                F.max("bytes").alias("bytes"),
            )
        )
        self.places = scratch_table(self._shared_places())

    def compare(
        self, block_pairs: DataFrame, known_clusters: DataFrame | None = None
    ) -> DataFrame:
        """Find the links in each tile, given bucket entries with their `own` block and an `other` block to compare.

        Pairs of texts (`member`) that share a `leader` in `known_clusters` are skipped.
        """
        texts = self._texts.withColumn("settled", F.col("doc_id"))
        own_block = F.col("own")
        other_block = F.col("other")
        if known_clusters is not None:
            texts = _with_component_roots(
                self._texts, known_clusters
            ).withColumnRenamed("leader", "settled")
        with_signatures = block_pairs.join(
            texts.select("doc_id", "rows", "settled", "signature"), "doc_id"
        ).select(
            F.xxhash64(
                "bucket",
                F.least(own_block, other_block),
                F.greatest(own_block, other_block),
            ).alias("tile"),
            F.when(own_block == other_block, 0)
            .when(own_block < other_block, 1)
            .otherwise(2)
            .alias("side"),
            *("band", "doc_id", "rows", "settled", "signature"),
        )
        find_candidates = partial(tiles.screen_tiles, self._screen)
        candidates = scratch_table(
            _partition_and_sort_by_tile(with_signatures).mapInArrow(
                find_candidates, tiles.CANDIDATE_SCHEMA
            )
        )
        # Force a sort-merge join: `partners` arrays compress so well that their on-disk size could trigger a broadcast.
        with_texts = bloom_prefilter(self._bodies, candidates, "doc_id").join(
            candidates.hint("merge"), "doc_id"
        )
        verify_candidates = partial(
            tiles.verify_tiles, self._similarity.ngram, self._similarity.threshold
        )
        return scratch_table(
            _partition_and_sort_by_tile(with_texts).mapInArrow(
                verify_candidates, tiles.LINK_SCHEMA
            )
        )

    def cliques(self, roots: DataFrame) -> DataFrame:
        """Find a clique in each cluster and return its links, using the same schema as `compare`."""
        clustered = roots.select(
            F.explode(F.array("member", "leader")).alias("doc_id"), "leader"
        ).distinct()
        clustered = scratch_table(
            clustered.join(self._texts.select("doc_id", "rows"), "doc_id")
        )
        texts = bloom_prefilter(self._bodies, clustered, "doc_id").join(
            clustered, "doc_id"
        )
        hashed = compute_text_metrics(
            partial(tiles.hashed_ngrams, self._similarity.ngram), tiles.NGRAM_SCHEMA
        )
        ngrams = F.array_distinct(hashed["ngrams"]).alias("ngrams")
        members = scratch_table(
            texts.select(F.col("doc_id").alias("member"), "leader", "rows", ngrams)
        )
        return scratch_table(find_cliques(members, self._similarity.threshold))

    def per_row(self, text_results: DataFrame, *columns: Column) -> DataFrame:
        """Return `doc_id`, `class_id` and `columns` per input row, given results such as `leader` for some texts."""
        class_id = F.coalesce("leader", "doc_id").alias("class_id")
        results = self._texts.join(text_results, "doc_id", "left").select(
            "digest", class_id, *columns
        )
        row_digests = self._prints.select(
            "doc_id",
            F.when(F.col("doc_id").isNotNull(), F.col("digest")).alias("digest"),
        )
        return lookup_join(row_digests, results, ["digest"]).drop("digest")

    def _shared_places(self) -> DataFrame:
        band_bytes = self._screen.band_width * SIGNATURE_TYPE.itemsize
        buckets = [
            F.xxhash64(
                F.lit(band), F.substring("signature", 1 + band * band_bytes, band_bytes)
            )
            for band in range(self._screen.bands)
        ]
        bucket_entries = self._texts.select(
            "doc_id", "bytes", F.posexplode(F.array(*buckets)).alias("band", "bucket")
        )
        bucket_sizes = bucket_entries.groupBy("band", "bucket").agg(
            F.count("*").alias("texts"), F.sum("bytes").alias("bytes")
        )
        num_blocks = _block_count(
            F.col("texts"), F.col("bytes"), self._similarity
        ).alias("blocks")
        shared_buckets = scratch_table(
            bucket_sizes.filter(F.col("texts") > 1).select("band", "bucket", num_blocks)
        )
        return lookup_join(
            bloom_prefilter(bucket_entries, shared_buckets, "bucket"),
            shared_buckets,
            ["band", "bucket"],
            "inner",
        )


def _block_count(
    num_texts: Column, num_bytes: Column, config: SimilarityConfig
) -> Column:
    return F.least(
        num_texts,
        F.ceil(
            F.greatest(num_texts / config.block_texts, num_bytes / config.block_bytes)
        ),
    )


def _block_id(num_blocks: Column) -> Column:
    """Hash a text to one of `num_blocks` blocks. The hash includes the bucket, so each bucket is split differently."""
    return F.pmod(F.xxhash64("doc_id", "bucket"), num_blocks)


def _pair_within_blocks(bucket_entries: DataFrame) -> DataFrame:
    """Pair each bucket entry with its own block only."""
    block = _block_id(F.col("blocks"))
    return bucket_entries.withColumns({"own": block, "other": block})


def _pair_blocks(
    bucket_entries: DataFrame, own_block: Column, num_paired_blocks: Column
) -> DataFrame:
    """Assign each entry to `own_block` and pair it with each of the first `num_paired_blocks` blocks in its bucket."""
    return bucket_entries.withColumn("own", own_block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1))
    )


def _pair_across_clusters(
    bucket_entries: DataFrame, roots: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Pair all blocks in each bucket, skipping pairs within its largest cluster, which gets the highest block ids."""
    clustered = scratch_table(_with_component_roots(bucket_entries, roots))
    cluster_sizes = clustered.groupBy("bucket", "leader").agg(
        F.count("*").alias("texts"), F.sum("bytes").alias("bytes")
    )
    largest = F.max(F.struct("texts", "bytes", "leader"))
    buckets = cluster_sizes.groupBy("bucket").agg(
        largest["leader"].alias("largest"),
        _block_count(largest["texts"], largest["bytes"], config).alias("inside"),
        _block_count(
            F.sum("texts") - largest["texts"], F.sum("bytes") - largest["bytes"], config
        ).alias("outside"),
    )
    inside_blocks = F.col("inside")
    outside_blocks = F.col("outside")
    in_largest_cluster = F.col("leader") == F.col("largest")
    own_block = F.when(
        in_largest_cluster, outside_blocks + _block_id(inside_blocks)
    ).otherwise(_block_id(outside_blocks))
    num_paired_blocks = F.when(in_largest_cluster, outside_blocks).otherwise(
        outside_blocks + inside_blocks
    )
    return _pair_blocks(
        lookup_join(
            clustered,
            scratch_table(buckets.filter(outside_blocks > 0)),
            ["bucket"],
            "inner",
        ),
        own_block,
        num_paired_blocks,
    )


def _with_component_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each row's component root as `leader`, defaulting to its own `doc_id` if it is not a `member` in `roots`."""
    with_roots = df.join(
        roots.select(F.col("member").alias("doc_id"), "leader"), "doc_id", "left"
    )
    return with_roots.withColumn("leader", F.coalesce("leader", "doc_id"))


def _partition_and_sort_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile", "doc_id")


def _roots_from_links(links: DataFrame) -> DataFrame:
    return find_component_roots(
        links.filter(F.col("leader") < F.col("member")).select("member", "leader")
    )
