"""Approximate nearest neighbour search by cosine similarity, using binary quantization.

Each vector is quantized and assigned to the cell of its nearest centroid (an IVF index). A query
probes enough cells to reach the target recall, as estimated from a sample. Within those cells the
codes give similarity estimates with error bounds, and a vector is scored exactly only if its upper
bound reaches the current top-k threshold.

Vectors and queries are cogrouped into tiles of bounded size, so a skewed cell is spread over many
tasks, and each tile returns only its top k per query. Neither side is collected or broadcast.
Duplicate vectors that cannot win a tie-break are pruned before tiling.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from coinsift.llm import arrays
from coinsift.llm.bit_codes import BinaryCodes, random_rotation
from coinsift.llm.columns import literal_array
from coinsift.llm.steps import stepwise
from coinsift.sources import files
from coinsift.sources.published import current_version_dir, new_edition, create_writer
from coinsift.sources.scratch import materialize

CELL_VECTORS = 1024
MAX_CELLS = 1024

# Maximum expected number of vectors per tile. The same limit applies to queries.
TILE_VECTORS = 8192

_QUERY_BATCH_SIZE = 256
_KMEANS_ITERATIONS = 8
_TRIAL_QUERIES, _TRIAL_NEIGHBOURS = 300, 10


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return one `embedding` per `vec_id`, keeping only finite, non-zero vectors."""
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid = vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    )
    by_id = valid.groupBy(col("vec_id").cast("bigint").alias("vec_id"))
    return by_id.agg(F.min("embedding").alias("embedding"))


def prune_candidates(entries: DataFrame, k: int) -> DataFrame:
    """Drop duplicate vectors that cannot be among any query's `k` nearest neighbours.

    Identical vectors tie and the smaller id wins, so only the first `k` are needed, plus one in
    case the query itself is among them. Each task drops the rest before the shuffle.
    """
    duplicate_rank = row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    return (
        entries.withColumn("copy", duplicate_rank)
        .filter(col("copy") <= k + 1)
        .drop("copy")
    )


def _normalize_embeddings(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    has_value = (
        np.arange(dimensions) < pc.list_value_length(embeddings).to_numpy()[:, None]
    )
    matrix = np.zeros(has_value.shape)
    matrix[has_value] = pc.list_flatten(embeddings).to_numpy()
    # Scale first to avoid overflow or underflow when squaring.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _centroid_distance_scores(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return scores that rank the centroids by distance from each unit vector (lower is nearer)."""
    return (centroids**2).sum(axis=1) / 2 - vectors @ centroids.T


def _nearest_cells(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(vectors, len(vectors) // _QUERY_BATCH_SIZE + 1)
    return np.concatenate(
        [
            _centroid_distance_scores(batch, centroids).argmin(axis=1)
            for batch in batches
        ]
    )


def _fit_centroids(sample: np.ndarray, num_cells: int) -> np.ndarray:
    centroids = (
        np.unique(sample[:num_cells], axis=0)
        if len(sample)
        else np.zeros((1, sample.shape[1]))
    )
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_cells(sample, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, sample)
        cell_sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        np.divide(sums, cell_sizes, out=centroids, where=cell_sizes > 0)
    return centroids


def _count_required_probes(sample: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Count the cells that trial queries must probe to find each true neighbour in the sample."""
    distinct = np.random.default_rng(0).permutation(np.unique(sample, axis=0))
    cells = _nearest_cells(distinct, centroids)
    probe_counts = [[1]]
    for query in distinct[:_TRIAL_QUERIES]:
        neighbours = np.argsort(-distinct @ query)[1 : _TRIAL_NEIGHBOURS + 1]
        probe_counts.append(
            _centroid_distance_scores(query, centroids)
            .argsort()
            .argsort()[cells[neighbours]]
            + 1
        )
    return np.concatenate(probe_counts)


def _quantize_vectors(
    vectors: DataFrame, centroids: np.ndarray, rotation: np.ndarray
) -> DataFrame:
    """Add each vector's `cell` and the binary code of its residual from that cell's centroid."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = _normalize_embeddings(batch["embedding"], len(rotation))
            cells = _nearest_cells(unit_vectors, centroids)
            codes = BinaryCodes.of(unit_vectors - centroids[cells], rotation)
            bits = arrays.to_binary(
                codes.bits, np.arange(len(batch) + 1) * codes.bits.shape[1]
            )
            code_columns = {
                "bits": bits,
                "radius": codes.radius,
                "alignment": codes.alignment,
            }
            for name, column in {
                "cell": cells.astype(np.int32),
                **code_columns,
            }.items():
                batch = batch.append_column(name, pa.array(column))
            yield batch

    code_schema = "cell int, bits binary, radius double, alignment double"
    return vectors.mapInArrow(encode, f"{vectors.schema.toDDL()}, {code_schema}")


def rerank(
    query: np.ndarray,
    vectors: np.ndarray,
    estimates: np.ndarray,
    error_bounds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and exact cosine similarities of the `k` nearest `vectors`.

    The top `k` rows by estimate are scored first. Other rows are scored only if their upper bound
    reaches the lowest of those scores. An estimate of -inf excludes a row. Ties go to the earlier
    row.
    """
    initial_rows = np.argpartition(-estimates, min(k, len(estimates)) - 1)[:k]
    threshold = (vectors[initial_rows] * query).sum(axis=1).min()
    candidates = np.union1d(
        initial_rows, np.flatnonzero(estimates + error_bounds >= threshold)
    )
    candidates = candidates[np.isfinite(estimates[candidates])]
    scores = (vectors[candidates] * query).sum(axis=1)
    top_k = np.argsort(-scores, kind="stable")[:k]
    return candidates[top_k], scores[top_k]


def _search_tile(
    query_table: pa.Table,
    entries: pa.Table,
    centroids: np.ndarray,
    rotation: np.ndarray,
    k: int,
    z_score: float,
) -> Iterator[tuple[int, int, float]]:
    entries = entries.sort_by("vec_id")
    ids = entries["vec_id"].to_numpy()
    vectors = _normalize_embeddings(entries["embedding"], len(rotation))
    bits = arrays.from_binary(entries["bits"], np.uint8)[0].reshape(len(entries), -1)
    codes = BinaryCodes(
        bits, entries["radius"].to_numpy(), entries["alignment"].to_numpy()
    )
    centroid = centroids[entries["cell"][0].as_py()]
    for batch in query_table.to_batches(_QUERY_BATCH_SIZE):
        queries = _normalize_embeddings(batch["embedding"], len(rotation))
        estimates, errors = codes.estimate(queries, centroid, rotation)
        estimates[batch["vec_id"].to_numpy()[:, None] == ids] = -np.inf
        for row, query_id in enumerate(batch["vec_id"].to_pylist()):
            error_bounds = z_score * errors[row] + 1e-9
            top_k, scores = rerank(
                queries[row], vectors, estimates[row], error_bounds, k
            )
            yield from (
                (query_id, *hit)
                for hit in zip(ids[top_k].tolist(), scores, strict=True)
            )


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index: the quantized `entries` and a small model fitted on a sample of the vectors."""

    entries: DataFrame
    centroids: np.ndarray
    rotation: np.ndarray
    visits_needed: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        sample_size: int = 20_000,
        cell_vectors: int = CELL_VECTORS,
    ) -> VectorIndex:
        """Build an index from `vec_id` and `embedding`, fitting centroids on `sample_size` rows.

        Rows are dropped if the id is null, or if the vector is null, empty, all zeros, or contains
        a null or non-finite value. Shorter vectors are treated as zero-padded. Rows are
        deduplicated by id, keeping the lexicographically smallest vector. Other columns are ignored.
        """
        with stepwise(vectors.sparkSession) as scratch:
            valid_vectors = scratch.hold(_get_valid_vectors(vectors))
            count, dimensions = valid_vectors.selectExpr(
                "count(*)", "max(size(embedding))"
            ).first()
            sampled = (
                valid_vectors.orderBy(xxhash64("vec_id")).limit(sample_size).toArrow()
            )
            sample = _normalize_embeddings(sampled["embedding"], dimensions or 1)
            centroids = _fit_centroids(
                sample, min(MAX_CELLS, count // cell_vectors + 1)
            )
            rotation = random_rotation(sample.shape[1])
            entries = materialize(_quantize_vectors(valid_vectors, centroids, rotation))
        return cls(
            entries, centroids, rotation, _count_required_probes(sample, centroids)
        )

    def save(self, path: str) -> None:
        """Save the index to `path`, replacing any existing index."""
        spark = self.entries.sparkSession
        model = {
            name: array.tolist()
            for name, array in vars(self).items()
            if name != "entries"
        }
        with new_edition(spark, path) as version_dir:
            create_writer(self.entries).save(f"{version_dir}/entries")
            files.write_json(spark, f"{version_dir}/model.json", model)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VectorIndex:
        """Load the index saved at `path`."""
        version_dir = current_version_dir(spark, path)
        model_json = files.read_json(spark, f"{version_dir}/model.json")
        model = {name: np.array(values) for name, values in model_json.items()}
        return cls(spark.read.parquet(f"{version_dir}/entries"), **model)

    def _cell_sizes(self, df: DataFrame) -> np.ndarray:
        sizes = dict(df.groupBy("cell").count().collect())
        return np.array([sizes.get(cell, 0) for cell in range(len(self.centroids))])

    def _visits(
        self, queries: DataFrame, cell_sizes: np.ndarray, k: int, recall: float
    ) -> DataFrame:
        """Return one row per query and `cell` to probe.

        Each query probes enough cells to meet `recall` and to cover `k` vectors besides itself.
        """
        centroids = self.centroids
        num_probes = np.quantile(self.visits_needed, recall)

        @arrow_udf("array<int>")
        def select_probe_cells(embeddings: pa.Array) -> pa.Array:
            order = _centroid_distance_scores(
                _normalize_embeddings(embeddings, centroids.shape[1]), centroids
            ).argsort()
            needs_candidates = cell_sizes[order].cumsum(axis=1) - cell_sizes[order] <= k
            should_probe = (np.arange(len(centroids)) < num_probes) | needs_candidates
            offsets = arrays.lengths_to_offsets(should_probe.sum(axis=1))
            return pa.ListArray.from_arrays(
                offsets, order[should_probe].astype(np.int32)
            )

        valid_queries = _get_valid_vectors(queries).filter(
            size("embedding") <= centroids.shape[1]
        )
        routed = materialize(
            valid_queries.withColumn("cell", select_probe_cells("embedding"))
        )
        return routed.withColumn("cell", explode("cell"))

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.98,
        z_score: float = 2.5,
        tile_vectors: int = TILE_VECTORS,
    ) -> DataFrame:
        """Find the approximate `k` nearest neighbours of each query.

        Returns `query_id`, `rank`, `vec_id` and the exact cosine similarity as `score`.

        Queries are validated and deduplicated like the indexed rows, and those with more dimensions
        than the index are dropped. A query never matches its own id. Ties go to the smaller id. If
        there are fewer than `k` candidates, all are returned, so an empty index returns no rows.

        Args:
            recall: The target fraction of true neighbours that lie in the probed cells.
            z_score: The width of the error bounds, in standard errors.
        """
        candidates = materialize(prune_candidates(self.entries, k))
        cell_sizes = self._cell_sizes(candidates)
        probes = self._visits(queries, cell_sizes, k, recall)

        def count_splits(sizes: np.ndarray) -> Column:
            return get(
                literal_array((sizes // tile_vectors + 1).tolist(), "int"), "cell"
            )

        def assign_tiles(
            df: DataFrame, salt_col: str, replica_col: str, **splits: Column
        ) -> DataFrame:
            df = df.withColumn(salt_col, pmod(F.hash("vec_id"), splits[salt_col]))
            return df.withColumn(
                replica_col, explode(sequence(lit(0), splits[replica_col] - 1))
            )

        splits = {
            "row": count_splits(self._cell_sizes(probes)),
            "column": count_splits(cell_sizes),
        }
        query_tiles = assign_tiles(probes, "row", "column", **splits).groupBy(
            "cell", *splits
        )
        entry_tiles = assign_tiles(candidates, "column", "row", **splits).groupBy(
            "cell", *splits
        )
        centroids = self.centroids
        rotation = self.rotation
        hit_type = pa.struct(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        )

        def search_tile(left: pa.Table, right: pa.Table) -> pa.Table:
            hits = (
                _search_tile(left, right, centroids, rotation, k, z_score)
                if right
                else []
            )
            return pa.Table.from_struct_array(pa.array(list(hits), hit_type))

        tile_hits = query_tiles.cogroup(entry_tiles).applyInArrow(
            search_tile, "query_id bigint, vec_id bigint, score double"
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window)
        ranked = tile_hits.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.filter(col("rank") <= k)
