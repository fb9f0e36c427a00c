"""An exact k-nearest-neighbour self-join that matches each row only against earlier epochs.

1. A k-d tree fitted on a bounded sample partitions each group's vector space into cells. Rows are
   shuffled to their cell once, in compressed batches. Duplicate vectors share one query per epoch,
   and only their earliest `k` copies are indexed.
2. A local search gives each query a search radius. The query is sent only to the other cells that
   intersect that radius, and these return only candidates inside it.
3. Each cell merges its local results with the remote candidates.

All three steps reuse the same shuffle. The results, which are several times as large as the input,
are never shuffled or stored. The sample affects only the amount and balance of the work. A task
holds one shard of a cell. This suits vectors of up to about ten dimensions, in few groups.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rand, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tickframe.operators.batches import (
    to_list_array,
    as_numpy,
    coalesce_batches,
    pack,
    split_by_label,
    unpack_packets,
)
from tickframe.operators.kdtree import (
    BoundingBoxTree,
    EpochIndex,
    NearestNeighbours,
    Splits,
    run_positions,
)
from tickframe.workspace import materialize

_SAMPLES_PER_CELL = 256
_SERIALIZE_BATCH_ROWS = 500_000
_QUERY_BATCH_SIZE = 10_000
_SHARD_BATCH_SCHEMA = "shard int, parcel binary"
_SHARD_BATCH_ARROW_SCHEMA = pa.schema([("shard", pa.int32()), ("parcel", pa.binary())])


def find_prior_neighbours(
    df: DataFrame,
    group: str,
    epoch: str,
    vector: Sequence[str],
    payload: Sequence[str],
    k: int,
    cell_rows: int = 400_000,
    max_sample: int = 1_000_000,
) -> DataFrame:
    """Add a `nearest` column with the `k` closest rows of the same `group` and a lower `epoch`.

    Each neighbour is a struct of the Euclidean `distance` over the `vector` columns, followed by
    the `payload` columns. Neighbours are sorted nearest first, may number fewer than `k`, and ties
    are broken arbitrarily. `epoch` is an integer, and only the payload may be null. `df` is read
    twice and must be deterministic. At most `max_sample` vectors are collected to the driver, and
    a task holds up to about `cell_rows` rows.
    """
    spec = _SearchSpec(group, epoch, list(vector), list(payload), k)
    cells = _fit_cells(df, spec, cell_rows, max_sample)
    num_partitions = max(1, sum(int(index.shards.sum()) for index in cells.values()))
    broadcast_cells = df.sparkSession.sparkContext.broadcast(cells)

    input_schema = df.schema.toNullable()
    neighbour_type = StructType(
        [StructField("distance", DoubleType()), *(input_schema[n] for n in payload)]
    )
    output_schema = StructType(
        [*input_schema, StructField("nearest", ArrayType(neighbour_type))]
    )
    arrow_schema = to_arrow_schema(input_schema)

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches, _SERIALIZE_BATCH_ROWS):
            for key, rows in spec.by_group(table):
                shard_ids = broadcast_cells.value[key].shards_of(
                    spec.points(rows), as_numpy(rows["_hash"])
                )
                yield from _serialize_by_shard(
                    rows.drop_columns("_hash").cast(arrow_schema), shard_ids
                ).to_batches()

    def route_queries(shard_batches: pa.Table) -> pa.Table:
        shard = _Shard(shard_batches, spec)
        return shard.visits(broadcast_cells.value[shard.group])

    def find_candidates(shard_batches: pa.Table, query_batches: pa.Table) -> pa.Table:
        if not len(shard_batches) or not len(query_batches):
            return _SHARD_BATCH_ARROW_SCHEMA.empty_table()
        return _Shard(shard_batches, spec).offers(query_batches)

    def merge_candidates(
        shard_batches: pa.Table, candidate_batches: pa.Table
    ) -> pa.Table:
        return _Shard(shard_batches, spec).answers(candidate_batches)

    def group_by_shard(batches_df: DataFrame) -> GroupedData:
        # Fresh attribute IDs let Spark cogroup a DataFrame with another derived from it.
        return (
            batches_df.repartitionById(num_partitions, "shard")
            .toDF("shard", "parcel")
            .groupBy("shard")
        )

    hashed = df.withColumn("_hash", xxhash64(epoch, *vector, *payload))
    sharded = hashed.mapInArrow(assign_shards, _SHARD_BATCH_SCHEMA)
    queries = group_by_shard(sharded).applyInArrow(route_queries, _SHARD_BATCH_SCHEMA)
    candidates = (
        group_by_shard(sharded)
        .cogroup(group_by_shard(queries))
        .applyInArrow(find_candidates, _SHARD_BATCH_SCHEMA)
    )
    return (
        group_by_shard(sharded)
        .cogroup(group_by_shard(candidates))
        .applyInArrow(merge_candidates, output_schema)
    )


@dataclass(frozen=True)
class _SearchSpec:
    """Search parameters, with helpers to read the search columns from Arrow tables."""

    group: str
    epoch: str
    vector: list[str]
    payload: list[str]
    k: int

    def points(self, rows: pa.Table) -> np.ndarray:
        """Return the vectors as a float64 matrix, normalising -0.0 to 0.0."""
        columns = [as_numpy(rows[name]) for name in self.vector]
        return np.stack(columns, axis=1, dtype=np.float64) + 0.0

    def located(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return self.points(rows), as_numpy(rows[self.epoch])

    def by_group(self, rows: pa.Table) -> Iterator[tuple]:
        for value in pc.unique(rows[self.group]):
            yield value.as_py(), rows.filter(pc.equal(rows[self.group], value))


class _CellIndex:
    """Spatial index of one group's cells, sharded by estimated size. Shard IDs start at `base`."""

    def __init__(self, sample: tuple, shares: float, first_epoch: int, base: int):
        self._sample, points = sample, sample[0]
        self._splits = Splits.fit(points, max(1, int(len(points) / shares)))
        self._tree = BoundingBoxTree.of_regions(
            self._splits, points.shape[1], first_epoch
        )
        is_leaf = self._splits.left == 0
        sample_counts = np.bincount(
            self._splits.leaves_of(points), minlength=len(is_leaf)
        )
        weights = np.maximum(sample_counts, is_leaf)
        self.shards = np.ceil(shares * weights / weights.sum()).astype(np.int64)
        self._bases = base + np.cumsum(self.shards) - self.shards

    def shards_of(self, points: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        leaves = self._splits.leaves_of(points)
        return self._bases[leaves] + hashes % self.shards[leaves]

    def limits(self, points: np.ndarray, epochs: np.ndarray, k: int) -> np.ndarray:
        """Return squared radii that contain `k` earlier sample rows, or infinity if too few exist."""
        squared_radii = EpochIndex(*self._sample, k).nearest(points, epochs).limits
        return squared_radii * (1 + 1e-9) + np.finfo(float).tiny

    def reached(
        self,
        points: np.ndarray,
        epochs: np.ndarray,
        limits: np.ndarray,
        source_shard: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, shard) pairs for remote shards that may hold a row in the search radius."""
        query_ids, leaves, _ = self._tree.within(points, epochs, limits)
        pairs = np.repeat(np.arange(len(query_ids)), self.shards[leaves])
        shard_ids = self._bases[leaves[pairs]] + run_positions(pairs)
        return (
            query_ids[pairs][shard_ids != source_shard],
            shard_ids[shard_ids != source_shard],
        )


class _Shard:
    """One task's rows and local index. Query IDs do not depend on batch arrival order."""

    def __init__(self, shard_batches: pa.Table, spec: _SearchSpec):
        self._number = shard_batches["shard"][0].as_py()
        self._space = spec
        rows = unpack_packets(shard_batches["parcel"]).combine_chunks()
        scalar_cols = [
            name for name in spec.payload if not pa.types.is_nested(rows[name].type)
        ]
        sort_cols = dict.fromkeys([spec.epoch, *scalar_cols, *spec.vector])
        self._rows = rows = rows.sort_by([(name, "ascending") for name in sort_cols])
        self.group = rows[spec.group][0].as_py()

        points, epochs = spec.located(rows)
        vector_ids = _factorize_rows(points)
        self._query_of = _factorize_rows(np.column_stack([vector_ids, epochs]))
        self._asking = np.unique(self._query_of, return_index=True)[1]
        self._points, self._epochs = points[self._asking], epochs[self._asking]
        vector_order = np.argsort(vector_ids, kind="stable")
        self._held = np.sort(
            vector_order[run_positions(vector_ids[vector_order]) < spec.k]
        )
        self._index = EpochIndex(points[self._held], epochs[self._held], spec.k)

    def visits(self, cells: _CellIndex) -> pa.Table:
        """Return serialized queries for the remote shards that may hold closer neighbours."""
        if cells.shards.sum() == 1:
            return _SHARD_BATCH_ARROW_SCHEMA.empty_table()
        spec = self._space
        points = self._points
        epochs = self._epochs

        def find_remote_queries(
            query_ids: np.ndarray, limits: np.ndarray
        ) -> np.ndarray:
            return np.unique(
                cells.reached(
                    points[query_ids], epochs[query_ids], limits, self._number
                )[0]
            )

        limits = self._index.nearest(points, epochs, refine=find_remote_queries).limits
        unbounded = np.isinf(limits)
        limits[unbounded] = cells.limits(points[unbounded], epochs[unbounded], spec.k)
        query_rows = self._rows.select([spec.epoch, *spec.vector])

        def route_batch(start: int) -> pa.Table:
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            query_ids, shard_ids = cells.reached(
                points[batch], epochs[batch], limits[batch], self._number
            )
            query_ids += start
            queries = query_rows.take(self._asking[query_ids])
            source_shard = np.full(len(query_ids), self._number, np.int32)
            metadata = {
                "_limit": limits[query_ids],
                "_query": query_ids.astype(np.int32),
                "_home": source_shard,
            }
            for name, values in metadata.items():
                queries = queries.append_column(name, pa.array(values))
            return _serialize_by_shard(queries, shard_ids)

        return pa.concat_tables(
            map(route_batch, range(0, len(points), _QUERY_BATCH_SIZE))
        )

    def offers(self, query_batches: pa.Table) -> pa.Table:
        """Return the nearest rows within each remote query's radius, serialized by source shard."""

        def search_batch(queries: pa.Table) -> pa.Table:
            matches = self._index.nearest(
                *self._space.located(queries), as_numpy(queries["_limit"])
            )
            query_indices, slots = np.nonzero(matches.rows >= 0)
            candidates = (
                self._payloads(matches.rows[query_indices, slots])
                .append_column(
                    "_square", pa.array(matches.squares[query_indices, slots])
                )
                .append_column("_query", queries["_query"].take(query_indices))
            )
            return _serialize_by_shard(
                candidates, as_numpy(queries["_home"])[query_indices]
            )

        batches = (
            batch
            for packet in query_batches["parcel"]
            for batch in unpack_packets([packet]).to_batches()
        )
        return pa.concat_tables(
            map(search_batch, coalesce_batches(batches, _SERIALIZE_BATCH_ROWS // 2))
        )

    def answers(self, candidate_batches: pa.Table) -> pa.Table:
        """Merge local and remote candidates, and return the rows with a `nearest` column."""
        matches = self._index.nearest(self._points, self._epochs)
        payloads = self._payloads(slice(None))
        if len(candidate_batches):
            candidates = unpack_packets(candidate_batches["parcel"])
            scalar_cols = [
                field.name
                for field in candidates.schema
                if not pa.types.is_nested(field.type)
            ]
            candidates = candidates.sort_by(
                [(name, "ascending") for name in scalar_cols]
            )
            candidate_ids = len(payloads) + np.arange(len(candidates))
            matches.consider(
                as_numpy(candidates["_query"]),
                as_numpy(candidates["_square"]),
                candidate_ids,
            )
            payloads = pa.concat_tables(
                [payloads, candidates.select(self._space.payload)]
            )
        payloads = [column.combine_chunks() for column in payloads.columns]

        def build_result_batch(start: int) -> pa.Table:
            query_ids = self._query_of[start : start + _QUERY_BATCH_SIZE]
            indices = matches.rows[query_ids]
            squared_distances = matches.squares[query_ids]
            valid = indices >= 0
            fields = [
                np.sqrt(squared_distances[valid]),
                *(column.take(indices[valid]) for column in payloads),
            ]
            neighbours = pa.StructArray.from_arrays(
                fields, ["distance", *self._space.payload]
            )
            nearest = to_list_array(valid.sum(axis=1), neighbours)
            return self._rows.slice(start, _QUERY_BATCH_SIZE).append_column(
                "nearest", nearest
            )

        return pa.concat_tables(
            map(build_result_batch, range(0, len(self._rows), _QUERY_BATCH_SIZE))
        )

    def _payloads(self, indices: np.ndarray | slice) -> pa.Table:
        return self._rows.take(self._held[indices]).select(self._space.payload)


def _fit_cells(
    df: DataFrame, spec: _SearchSpec, cell_rows: int, max_sample: int
) -> dict:
    """Fit a cell index for each group, sampling and counting the rows in a single pass."""
    sampled_cols = (
        when(col("_drawn"), col(n)).alias(n) for n in (spec.epoch, *spec.vector)
    )
    summary = materialize(
        df.withColumn("_drawn", rand(0) < _SAMPLES_PER_CELL / cell_rows)
        .groupBy(spec.group, *sampled_cols)
        .agg(F.count("*").alias("_rows"), F.min(spec.epoch).alias("_first"))
    )
    aggregates = F.sum("_rows"), F.min("_first"), F.count(spec.epoch)
    group_stats = sorted(summary.groupBy(spec.group).agg(*aggregates).collect())
    fraction = min(
        1.0, max_sample / max(1, sum(sample_count for *_, sample_count in group_stats))
    )
    sample = (
        summary.dropna(subset=spec.epoch)
        .sample(fraction, seed=0)
        .limit(max_sample)
        .toArrow()
    )
    samples = dict(spec.by_group(sample))
    cells = {}
    base = 0
    for key, count, first_epoch, _ in group_stats:
        group_sample = spec.located(samples.get(key, sample.slice(0, 0)))
        cells[key] = _CellIndex(group_sample, count / cell_rows, first_epoch, base)
        base += cells[key].shards.sum()
    return cells


def _serialize_by_shard(rows: pa.Table, shard_ids: np.ndarray) -> pa.Table:
    serialized = [
        {"shard": shard, "parcel": pack(batch)}
        for shard, batch in split_by_label(rows, shard_ids)
    ]
    return pa.Table.from_pylist(serialized, _SHARD_BATCH_ARROW_SCHEMA)


def _factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Encode matrix rows as integer IDs in order of first appearance; equal rows share an ID."""
    row_type = pa.binary(matrix.itemsize * matrix.shape[1])
    rows = pa.Array.from_buffers(row_type, len(matrix), [None, pa.py_buffer(matrix)])
    return as_numpy(rows.dictionary_encode().indices)
