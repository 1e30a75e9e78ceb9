"""Pack document pieces into a small number of training sequences using hierarchical bin packing.

Each partition packs its own pieces with best-fit decreasing and finalises its nearly full bins.
Underfilled (residual) bins are merged in a tree reduction, where each node packs them as the items of
another best-fit round. The reduction only needs bin sizes, so it does not shuffle the pieces.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, sort_array, struct
from pyspark.sql.types import StructType

from fundtally.llm.side_tables import materialise_side_table
from fundtally.llm.workers import prepare_workers
from fundtally.sources.scratch import materialize, materialize_with_metrics

# A bin id holds the partition id in its high bits and a per-partition counter in this many low bits.
_COUNTER_BITS = 36

_BLOCK_BYTES = 64 << 20

_PLACEMENT_SCHEMA = "sequence_id long, offset long, residual_fill long"
_RESIDUAL_SCHEMA = (
    "node long, first_bin long, fill long, bin long, shift long, open boolean"
)


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based bin and offset, placing items largest first into the fullest bin that fits."""
    bins, offsets = np.empty((2, len(sizes)), np.int64)
    free_sizes = []
    bins_by_free_size = defaultdict(list)
    num_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        index = bisect_left(free_sizes, size)
        if index == len(free_sizes):
            free_size = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        else:
            free_size = free_sizes[index]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[index]
        bins[item], offsets[item] = bin_id, capacity - free_size
        if remaining := free_size - size:
            if not bins_by_free_size[remaining]:
                insort(free_sizes, remaining)
            bins_by_free_size[remaining].append(bin_id)
    return bins, offsets


@dataclass(frozen=True)
class _Packer:
    capacity: int
    nearly_full: float
    fan_in: int
    block_rows: int

    def pack_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Append the `_PLACEMENT_SCHEMA` columns. Only the first piece of a residual bin has a `residual_fill`."""
        next_bin_id = TaskContext.get().partitionId() << _COUNTER_BITS
        for block in self._blocks(batches):
            bins, offsets, fills, is_residual = self._round(
                block["length"].to_numpy().astype(np.int64)
            )
            residual_fill = pa.array(
                fills[bins], mask=~is_residual[bins] | (offsets > 0)
            )
            packed = block.append_column("sequence_id", pa.array(bins + next_bin_id))
            packed = packed.append_column("offset", pa.array(offsets)).append_column(
                "residual_fill", residual_fill
            )
            yield from packed.to_batches()
            next_bin_id += len(fills)

    def merge_node(self, residuals: pa.Table) -> pa.Table:
        """Merge a tree node's residual bins. Each row maps a `first_bin` to its current `bin` and offset (`shift`)."""
        columns = {name: residuals[name].to_numpy() for name in residuals.column_names}
        item_ids, item_idx = np.unique(columns["bin"], return_inverse=True)
        bins, offsets, fills, is_residual = self._round(
            np.bincount(item_idx, columns["fill"]).astype(np.int64)
        )
        bin_ids = np.empty(len(fills), np.int64)
        bin_ids[bins[offsets == 0]] = item_ids[offsets == 0]
        updates = {
            "bin": bin_ids[bins[item_idx]],
            "shift": columns["shift"] + offsets[item_idx],
            "open": is_residual[bins[item_idx]],
        }
        return pa.table(columns | updates)

    def _round(self, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run one packing round and return each item's bin and offset, and each bin's fill and residual flag.

        Best fit leaves at most one bin half empty, so only the emptiest bins have a chance to merge.
        Capping residuals at `block_rows // fan_in` keeps every tree node within the size of a block.
        """
        bins, offsets = best_fit_decreasing(sizes, self.capacity)
        fills = np.bincount(bins, sizes).astype(np.int64)
        is_residual = fills < self.nearly_full * self.capacity
        is_residual[
            np.argsort(fills, kind="stable")[self.block_rows // self.fan_in :]
        ] = False
        return bins, offsets, fills, is_residual

    def _blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer, num_rows, num_bytes = [], 0, 0
        for batch in batches:
            buffer.append(batch)
            num_rows = num_rows + batch.num_rows
            num_bytes = num_bytes + batch.nbytes
            if num_rows >= self.block_rows or num_bytes >= _BLOCK_BYTES:
                yield pa.Table.from_batches(buffer)
                buffer, num_rows, num_bytes = [], 0, 0
        if num_rows:
            yield pa.Table.from_batches(buffer)


def _tree_merge_residuals(
    residuals: DataFrame, num_leaves: int, packer: _Packer
) -> DataFrame:
    """Return the final `bin` and `shift` of each `first_bin` that was merged into another bin."""
    levels, num_nodes = [], num_leaves
    while num_nodes > 1 or not levels:
        num_nodes = -(-num_nodes // packer.fan_in)
        parents = residuals.withColumn(
            "node", expr(f"node div {packer.fan_in}")
        ).groupBy("node")
        merged = materialize(
            parents.applyInArrow(
                lambda table: packer.merge_node(table), _RESIDUAL_SCHEMA
            ),
            "merged-bins",
        )
        levels.append(merged if num_nodes == 1 else merged.filter("NOT open"))
        residuals = merged.filter("open")
    return (
        reduce(DataFrame.union, levels)
        .filter("bin <> first_bin")
        .select("first_bin", "bin", "shift")
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 1024,
    fill_threshold: float = 0.98,
    fan_in: int = 16,
    block_rows: int = 100_000,
) -> DataFrame:
    """Bin-pack pieces into sequences of at most `capacity` tokens, adding `sequence_id` and `offset` columns.

    A piece is a row with a `length`. Pieces within a sequence are contiguous, starting at offset 0.
    A bin is final once its fill ratio reaches `fill_threshold`. Each task packs about `block_rows` items
    at a time, and each tree node merges the residual bins of `fan_in` children.

    Every row, including duplicates, is placed once; ties on length keep input order. Pieces with a null or
    zero length take no space and are dropped. A length that is negative or exceeds `capacity` raises an
    error. Input columns are preserved, except for `sequence_id`, `offset` and `residual_fill`.
    """
    if capacity < 1 or not 2 <= fan_in <= block_rows:
        raise ValueError(
            "capacity must be at least 1, and fan_in between 2 and block_rows"
        )
    prepare_workers(pieces.sparkSession)
    packer = _Packer(capacity, fill_threshold, fan_in, block_rows)
    placement_schema = StructType.fromDDL(_PLACEMENT_SCHEMA)
    error_expr = f"raise_error('a piece of length ' || length || ' fits no sequence of {capacity} tokens')"
    valid_pieces = pieces.drop(*placement_schema.names).filter(
        f"if(length NOT BETWEEN 0 AND {capacity}, {error_expr}, length > 0)"
    )
    aliases = [
        name if name == "length" else f"carried_{i}"
        for i, name in enumerate(valid_pieces.columns)
    ]
    aliased = valid_pieces.toDF(*aliases)
    packed, metrics = materialize_with_metrics(
        aliased.mapInArrow(
            packer.pack_partition,
            StructType(aliased.schema.fields + placement_schema.fields),
        ),
        "placed-pieces",
        leaves=f"coalesce(shiftright(max(sequence_id), {_COUNTER_BITS}), 0) + 1",
    )
    residuals = packed.filter("residual_fill IS NOT NULL").selectExpr(
        f"shiftright(sequence_id, {_COUNTER_BITS}) AS node",
        "sequence_id AS first_bin",
        "residual_fill AS fill",
        "sequence_id AS bin",
        "0L AS shift",
    )
    bin_mapping = materialise_side_table(
        _tree_merge_residuals(residuals, metrics.leaves, packer), "moved-bins"
    )
    return (
        packed.join(bin_mapping, col("sequence_id") == col("first_bin"), "left")
        .selectExpr(
            *aliases, "coalesce(bin, sequence_id)", "offset + coalesce(shift, 0)"
        )
        .toDF(*valid_pieces.columns, "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with the concatenated `token_ids` and start `offsets` of its pieces."""
    return (
        packed.groupBy("sequence_id")
        .agg(sort_array(collect_list(struct("offset", "token_ids"))).alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces, X'', (ids, piece) -> concat(ids, piece.token_ids)) AS token_ids",
            "pieces.offset AS offsets",
        )
    )
