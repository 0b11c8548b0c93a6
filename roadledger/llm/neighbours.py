"""Approximate nearest neighbour search by cosine similarity, using balanced posting lists.

The design follows Chen et al., "SPANN: Highly-efficient Billion-scale Approximate Nearest Neighbor Search" (2021).
Centroids and their graph are broadcast, and the posting lists are a Spark table. Vectors near a cluster boundary are
replicated to several lists. A query probes the lists whose centroids are within a distance ratio of its nearest ones.
This pruning ratio is increased until recall, measured against brute-force search, meets the target.

The posting lists are concatenated and partitioned into equal-sized blocks. Small lists share a block, while a list
skewed by duplicate vectors spans many, so no task holds more than one block and one batch of queries.

Input tables have an integer ``vec_id`` and an array ``embedding``. Rows are ignored if the id is null or the vector is
null, is zero, contains a null or non-finite value, or does not have the most common dimension. Rows are deduplicated
by id, keeping the vector that sorts first.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadledger import settings
from roadledger.llm.arrays import (
    lengths_to_offsets,
    lists,
    positions_in_runs,
    concat_ranges,
    run_start_mask,
    make_struct_array,
)
from roadledger.llm.centroid_graph import CentroidGraph, fit_balanced_centroids
from roadledger.llm.frames import bounded_sample
from roadledger.llm.tasks import make_arrow_udf, iter_chunk_slices, map_batches
from roadledger.llm.words import mix
from roadledger.sources import files
from roadledger.sources.scratch import StagedTable, stage, stage_with_metrics
from roadledger.sources.tables import create_small_df

_SCORED_SCHEMA = "query_id long, vec_id long, score double"
_INVERTED_LISTS_SCHEMA = "list int, centroid array<float>, links array<int>, size long"
_STORED_TABLES = ("vectors", "lists", "layout")
_QUERIES_PER_BATCH = 1024
_COMPONENTS_PER_CHUNK = 1 << 17
_PRUNING_RATIOS = (1.0, *(1 + 0.03 * 1.2**step for step in range(26)), math.inf)
# Rounding in a matrix product varies by position, so scores within this tolerance are recomputed pair by pair.
_ROUNDING_TOLERANCE = 1e-12

# Maps a batch of vectors to the row index, list id and block id of every posting or probe.
_Router = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class IndexLayout:
    """Parameters for building and searching an index.

    There is one posting list per ``list_size`` vectors, up to ``max_lists``. Centroids are fitted on at most
    ``sample_size`` vectors, sampled by id hash. Each vector is then assigned to at most ``replicas`` lists whose
    centroids are within ``closure_ratio`` times the distance to its nearest centroid. Graph searches keep at least
    ``beam`` centroids. A query's pruning ratio is relative to its ``anchor``-th nearest centroid, because the nearest
    one may have been fitted to the query itself.
    """

    list_size: int = 24
    max_lists: int = 8192
    sample_size: int = 65_536
    replicas: int = 3
    closure_ratio: float = 1.3
    beam: int = 12
    anchor: int = 4
    block_size: int = 2048


@dataclass(frozen=True)
class NeighbourSearchResult:
    """Result rows (``query_id``, ``rank``, ``vec_id``, ``score``), with the pruning ratio used and measured recall."""

    table: DataFrame
    ratio: float
    recall: float


@dataclass(frozen=True)
class PostingIndex:
    """Inverted index. ``vectors`` holds each vector with its assigned ``lists``; ``sizes`` holds the list lengths."""

    layout: IndexLayout
    vectors: DataFrame
    graph: CentroidGraph | None
    sizes: np.ndarray

    @classmethod
    def build(
        cls, embeddings: DataFrame, layout: IndexLayout = IndexLayout()
    ) -> "PostingIndex":
        spark = embeddings.sparkSession
        valid_vectors = stage_with_metrics(
            _clean_embeddings(embeddings, _infer_dimension(embeddings))
        )
        if not valid_vectors.rows:
            return cls(layout, valid_vectors.table, None, np.zeros(0, np.int64))
        sample = _l2_normalise(
            _collect_sample(valid_vectors, layout.sample_size)["embedding"]
        ).astype(np.float32)
        n_lists = min(
            math.ceil(valid_vectors.rows / layout.list_size),
            layout.max_lists,
            len(sample),
        )
        graph = CentroidGraph.over(fit_balanced_centroids(sample, n_lists))
        broadcast_graph = spark.sparkContext.broadcast(graph)

        def assign_lists(vectors: pa.Array) -> pa.Array:
            points = _l2_normalise(vectors)
            rows, list_ids = broadcast_graph.value.assign(
                points, layout.beam, layout.replicas, layout.closure_ratio
            )
            return lists(list_ids, np.searchsorted(rows, np.arange(len(points) + 1)))

        assign_lists_udf = make_arrow_udf(
            spark, assign_lists, "array<long>", _COMPONENTS_PER_CHUNK
        )
        vectors = stage(
            valid_vectors.table.withColumn("lists", assign_lists_udf("embedding"))
        )
        valid_vectors.discard()
        list_counts = (
            vectors.select(F.explode("lists").alias("list"))
            .groupBy("list")
            .count()
            .toArrow()
        )
        sizes = np.bincount(
            list_counts["list"].to_numpy(), list_counts["count"].to_numpy(), n_lists
        ).astype(np.int64)
        return cls(layout, vectors, graph, sizes)

    def save(self, path: str) -> None:
        """Write the index as three Parquet tables in a new directory."""
        spark = self.vectors.sparkSession
        graph = self.graph
        list_metadata = (
            zip(graph.centroids.tolist(), graph.links.tolist(), self.sizes.tolist())
            if graph
            else ()
        )
        list_rows = ((list_id, *values) for list_id, values in enumerate(list_metadata))
        layout_df = spark.createDataFrame(pa.Table.from_pylist([asdict(self.layout)]))
        for name, table in zip(
            _STORED_TABLES,
            (
                self.vectors,
                create_small_df(spark, list_rows, _INVERTED_LISTS_SCHEMA),
                layout_df,
            ),
        ):
            table.write.parquet(files.join(path, name))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PostingIndex":
        vectors, lists_df, layout_df = (
            spark.read.parquet(files.join(path, name)) for name in _STORED_TABLES
        )
        rows = sorted(lists_df.collect())
        centroids = np.array([row.centroid for row in rows], np.float32)
        links = np.array([row.links for row in rows])
        graph = CentroidGraph(centroids, links) if rows else None
        return cls(
            IndexLayout(**layout_df.first().asDict()),
            vectors,
            graph,
            np.array([row.size for row in rows]),
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        recall: float = 0.96,
        test_queries: int = 512,
    ) -> NeighbourSearchResult:
        """Find each query's approximate ``k`` nearest neighbours, excluding its own id. Ties go to the smaller id.

        Scores are exact cosine similarities in double precision, and a query returns fewer than ``k`` results only if
        no more exist. Up to ``test_queries`` queries are also searched by brute force, to select the smallest pruning
        ratio that achieves ``recall`` on them.
        """
        spark = queries.sparkSession
        valid_queries = stage_with_metrics(
            _clean_embeddings(
                queries, self.graph.centroids.shape[1] if self.graph else 0
            )
        )
        if not valid_queries.rows:
            return NeighbourSearchResult(
                _best(create_small_df(spark, [], _SCORED_SCHEMA), k), 1.0, 1.0
            )
        ratio, measured_recall = self._calibrate(
            _collect_sample(valid_queries, test_queries), k, recall
        )

        def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for members, block_queries in zip(batch["members"], batch["askers"]):
                    yield _scan_block(members.values, block_queries.values, k)

        pairs = self._member_blocks().join(
            self._query_batches(valid_queries.table, ratio, k).hint("merge"), "block"
        )
        return NeighbourSearchResult(
            _best(
                map_batches(
                    pairs.select("members", "askers"), scan_blocks, _SCORED_SCHEMA
                ),
                k,
            ),
            ratio,
            measured_recall,
        )

    def _calibrate(
        self, queries: pa.RecordBatch, k: int, target_recall: float
    ) -> tuple[float, float]:
        """Return the smallest pruning ratio that achieves ``target_recall``, and the recall measured at that ratio."""
        ground_truth = _best(_brute_force_search(self.vectors, queries, k), k)
        ground_truth = (
            self.vectors.join(F.broadcast(ground_truth), "vec_id")
            .select("query_id", "lists")
            .collect()
        )
        row_by_query_id = {
            query_id: row for row, query_id in enumerate(queries["vec_id"].to_pylist())
        }
        query_vectors = _l2_normalise(queries["embedding"])
        for ratio in _PRUNING_RATIOS:
            probe_mask = _build_probe_mask(
                self.graph, self.layout, self.sizes, query_vectors, ratio, k
            )
            hits = sum(
                bool(probe_mask[row_by_query_id[query_id], list_ids].any())
                for query_id, list_ids in ground_truth
            )
            if hits >= target_recall * len(ground_truth):
                break
        return ratio, hits / len(ground_truth) if ground_truth else 1.0

    def _member_blocks(self) -> DataFrame:
        """Return one row per block with its ``members``. A posting's position in its list is a hash of its id."""
        sizes = self.sizes
        offsets = lengths_to_offsets(self.sizes)
        block_size = self.layout.block_size

        def route(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            rows, list_ids = _flatten_postings(batch["lists"])
            id_hashes = mix(batch["vec_id"].to_numpy().astype(np.uint64)).view(
                np.int64
            )[rows]
            return (
                rows,
                list_ids,
                (offsets[list_ids] + id_hashes % sizes[list_ids]) // block_size,
            )

        return (
            _shuffle_to_blocks(self.vectors, route)
            .groupBy("block")
            .agg(F.collect_list("entry").alias("members"))
        )

    def _query_batches(self, queries: DataFrame, ratio: float, k: int) -> DataFrame:
        """Group queries into bounded batches (``askers``) for each block that overlaps a list they probe."""
        broadcast_graph = queries.sparkSession.sparkContext.broadcast(self.graph)
        layout = self.layout
        sizes = self.sizes
        offsets = lengths_to_offsets(self.sizes)
        first_blocks = offsets[:-1] // layout.block_size
        n_blocks = np.where(
            sizes > 0, (offsets[1:] - 1) // layout.block_size - first_blocks + 1, 0
        )

        def route(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            rows, list_ids = np.nonzero(
                _build_probe_mask(
                    broadcast_graph.value,
                    layout,
                    sizes,
                    _l2_normalise(batch["embedding"]),
                    ratio,
                    k,
                )
            )
            fanout = n_blocks[list_ids]
            return (
                np.repeat(rows, fanout),
                np.repeat(list_ids, fanout),
                concat_ranges(first_blocks[list_ids], fanout),
            )

        row_number = F.row_number().over(
            Window.partitionBy("block").orderBy("entry.vec_id")
        )
        entries = _shuffle_to_blocks(queries, route).withColumn(
            "batch", F.ceil(row_number / _QUERIES_PER_BATCH)
        )
        return entries.groupBy("block", "batch").agg(
            F.collect_list("entry").alias("askers")
        )


def _shuffle_to_blocks(vectors: DataFrame, route: _Router) -> DataFrame:
    """Shuffle each vector once to every block ``route`` assigns it, as an ``entry`` with its list ids in that block."""

    def emit_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunk_slices(
                batch["embedding"], _COMPONENTS_PER_CHUNK
            )
        ):
            rows, list_ids, blocks = route(chunk)
            order = np.lexsort((blocks, rows))
            group_starts = np.flatnonzero(
                run_start_mask(rows[order]) | run_start_mask(blocks[order])
            )
            replicated = chunk.take(rows[order[group_starts]])
            entry_lists = lists(
                list_ids[order].astype(np.int32), np.append(group_starts, len(order))
            )
            entries = make_struct_array(
                vec_id=replicated["vec_id"],
                embedding=replicated["embedding"],
                lists=entry_lists,
            )
            yield pa.record_batch(
                {"block": blocks[order[group_starts]], "entry": entries}
            )

    entry_type = f"struct<vec_id:long,embedding:{dict(vectors.dtypes)['embedding']},lists:array<int>>"
    n_partitions = settings.SHUFFLE_PARTITIONS.get(vectors.sparkSession)
    return map_batches(
        vectors, emit_entries, f"block long, entry {entry_type}"
    ).repartition(n_partitions, "block")


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return is_finite & F.exists(vector, lambda x: x != 0)


def _infer_dimension(embeddings: DataFrame) -> int:
    dimension_counts = (
        embeddings.where(_is_valid_vector(F.col("embedding")))
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    return (
        dimension_counts.agg(F.max_by("length", F.struct("count", "length"))).first()[0]
        or 0
    )


def _clean_embeddings(embeddings: DataFrame, dimension: int) -> DataFrame:
    vector = F.col("embedding")
    non_null_df = embeddings.select(F.col("vec_id").cast("long"), vector).dropna()
    valid_df = non_null_df.where(
        _is_valid_vector(vector) & (F.size(vector) == dimension)
    )
    return valid_df.groupBy("vec_id").agg(F.min(vector).alias("embedding"))


def _collect_sample(vectors: StagedTable, max_rows: int) -> pa.RecordBatch:
    return (
        bounded_sample(vectors, "vec_id", max_rows)
        .toArrow()
        .combine_chunks()
        .to_batches()[0]
    )


def _l2_normalise(vectors: pa.Array) -> np.ndarray:
    """Scale the vectors to unit length, in double precision."""
    points = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    points /= np.abs(points).max(axis=1, keepdims=True)
    return points / np.sqrt((points * points).sum(axis=1, keepdims=True))


def _flatten_postings(postings: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Explode the postings into parallel arrays of row indices and list ids."""
    return (
        np.repeat(np.arange(len(postings)), postings.value_lengths().to_numpy()),
        postings.flatten().to_numpy(),
    )


def _build_probe_mask(
    graph: CentroidGraph,
    layout: IndexLayout,
    sizes: np.ndarray,
    query_vectors: np.ndarray,
    ratio: float,
    k: int,
) -> np.ndarray:
    """Return a query-by-list mask of lists to probe. A query that might get under ``k`` neighbours probes all lists."""
    rows, list_ids, _ = graph.search(query_vectors, layout.beam, ratio, layout.anchor)
    probe_mask = np.zeros((len(query_vectors), len(sizes)), bool)
    probe_mask[rows, list_ids] = True
    probe_mask[
        np.bincount(rows, sizes[list_ids], len(query_vectors)) <= k * layout.replicas
    ] = True
    return probe_mask


def _scan_block(
    members: pa.StructArray, queries: pa.StructArray, k: int
) -> pa.RecordBatch:
    """Score each query against the members of the lists that it probes in this block."""
    query_vectors = _l2_normalise(queries.field("embedding"))
    index_vectors = _l2_normalise(members.field("embedding"))
    scores = np.full((len(query_vectors), len(index_vectors)), -np.inf)
    members_by_list = _group_rows_by_list(members)
    for list_id, rows in _group_rows_by_list(queries).items():
        if list_id in members_by_list:
            scores[np.ix_(rows, members_by_list[list_id])] = (
                query_vectors[rows] @ index_vectors[members_by_list[list_id]].T
            )
    return _select_top_k(
        scores,
        queries.field("vec_id").to_numpy(),
        query_vectors,
        members.field("vec_id").to_numpy(),
        index_vectors,
        k,
    )


def _group_rows_by_list(entries: pa.StructArray) -> dict[int, np.ndarray]:
    rows, list_ids = _flatten_postings(entries.field("lists"))
    order = np.argsort(list_ids)
    unique_list_ids, group_starts = np.unique(list_ids[order], return_index=True)
    return dict(zip(unique_list_ids.tolist(), np.split(rows[order], group_starts[1:])))


def _brute_force_search(
    vectors: DataFrame, queries: pa.RecordBatch, k: int
) -> DataFrame:
    """Broadcast a small set of queries and return their exact top ``k`` matches within each batch of vectors."""
    broadcast_queries = vectors.sparkSession.sparkContext.broadcast(queries)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids = broadcast_queries.value["vec_id"].to_numpy()
        query_vectors = _l2_normalise(broadcast_queries.value["embedding"])
        for batch in batches:
            index_vectors = _l2_normalise(batch["embedding"])
            yield _select_top_k(
                query_vectors @ index_vectors.T,
                query_ids,
                query_vectors,
                batch["vec_id"].to_numpy(),
                index_vectors,
                k,
            )

    return map_batches(
        vectors.select("vec_id", "embedding"), score_batches, _SCORED_SCHEMA
    )


def _select_top_k(
    scores: np.ndarray,
    query_ids: np.ndarray,
    query_vectors: np.ndarray,
    vec_ids: np.ndarray,
    index_vectors: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Select the top ``k`` columns in each row of ``scores``, where ``-inf`` marks a pair that was not compared."""
    scores[query_ids[:, None] == vec_ids] = -np.inf
    kth = max(len(vec_ids) - k, 0)
    cutoffs = np.maximum(
        np.partition(scores, kth, axis=1)[:, kth, None] - _ROUNDING_TOLERANCE, -2.0
    )
    rows, columns = np.nonzero(scores >= cutoffs)
    chunks = np.array_split(
        np.arange(len(rows)), len(rows) * query_vectors.shape[1] // (1 << 20) + 1
    )
    exact_scores = np.concatenate(
        [
            (query_vectors[rows[chunk]] * index_vectors[columns[chunk]]).sum(axis=1)
            for chunk in chunks
        ]
    )
    order = np.lexsort((vec_ids[columns], -exact_scores, rows))[
        positions_in_runs(rows) < k
    ]
    return pa.record_batch(
        {"query_id": query_ids[rows], "vec_id": vec_ids[columns], "score": exact_scores}
    ).take(order)


def _best(scored: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        scored.distinct()
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
    )
