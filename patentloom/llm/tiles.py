"""Tiled pairwise text comparison that avoids shuffling pairs or collecting a group in one task.

Each text belongs to one block of bounded size. A tile is a pair of blocks, or a block paired with
itself. Each text is replicated to every tile in which it needs to be compared.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode_outer, greatest, least

from patentloom.llm.arrays import (
    batch_by_size,
    distinct,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
)
from patentloom.llm.minhash import BayesianPruner
from patentloom.llm.words import RaggedArray
from patentloom.operators.sizes import shuffle_partitions

_MAX_PAIRS_PER_BATCH = 1 << 17
_MAX_MATRIX_CELLS = 1 << 21


def tiled(texts: DataFrame) -> DataFrame:
    """Replicate each row to its `block` x `partner_blocks` tiles; partition and sort by tile."""
    tile_keys = {"low": least("block", "partner"), "high": greatest("block", "partner")}
    return (
        texts.withColumn("partner", explode_outer("partner_blocks"))
        .withColumns(tile_keys)
        .drop("partner", "partner_blocks")
        .repartition(shuffle_partitions(texts), "low", "high")
        .sortWithinPartitions("low", "high", "block")
    )


def promising_cells(
    pruner: BayesianPruner, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield `node`, `cell` and `partner_cells` for each text with candidates left after pruning."""
    for rows in _align_batches_to_tiles(batches):
        sketches, _ = from_binary(rows["sketch"])
        _, first_rows, node_idx = np.unique(
            rows["node"], return_index=True, return_inverse=True
        )
        cells, cell_idx = np.unique(rows["cell"], return_inverse=True)
        node_cell_keys = [np.empty(0, np.int64)]
        for pairs in _iter_candidate_pairs(rows):
            left, right = pruner.survivors(sketches, *pairs)
            for src, dst in ((left, right), (right, left)):
                node_cell_keys.append(
                    distinct(node_idx[src] * len(cells) + cell_idx[dst])
                )
        src_nodes, dst_cells = np.divmod(
            distinct(np.concatenate(node_cell_keys)), len(cells)
        )
        src_nodes, counts = np.unique(src_nodes, return_counts=True)
        partner_cells = pa.ListArray.from_arrays(
            lengths_to_offsets(counts), cells[dst_cells]
        )
        matched_rows = rows.select(["node", "cell"]).take(first_rows[src_nodes])
        yield matched_rows.append_column("partner_cells", partner_cells)


def verified_links(
    pruner: BayesianPruner, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each matched `node` with its batch-local `links` count and component `root`."""
    for rows in _align_batches_to_tiles(batches):
        sketches, _ = from_binary(rows["sketch"])
        shingles = RaggedArray(*from_binary(rows["shingles"], np.uint64))
        sizes = shingles.lengths()
        copies = rows["copies"].to_numpy()
        tile_ids = _tile_ids(rows)
        nodes, node_idx = np.unique(rows["node"], return_inverse=True)
        link_counts = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        for pairs in _iter_candidate_pairs(rows):
            left, right = pruner.survivors(sketches, *pairs)
            if not len(left):
                continue
            split_points = 1 + np.flatnonzero(np.diff(tile_ids[left]))
            by_tile = zip(
                np.split(left, split_points), np.split(right, split_points), strict=True
            )
            overlap = np.concatenate(
                [_count_shared_shingles(shingles, *tile) for tile in by_tile]
            )
            is_match = overlap / (sizes[left] + sizes[right] - overlap) >= threshold
            left, right = left[is_match], right[is_match]
            np.add.at(link_counts, node_idx[left], copies[right])
            np.add.at(link_counts, node_idx[right], copies[left])
            roots = _union_sets(roots, node_idx[left], node_idx[right])
        has_links = link_counts > 0
        yield pa.record_batch(
            {
                "node": nodes[has_links],
                "links": link_counts[has_links],
                "root": nodes[roots[has_links]],
            }
        )


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no tile is split across batches."""
    buffered = None
    for batch in batches:
        if buffered is not None:
            tile_ids = _tile_ids(buffered)
            last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
            if last_tile_start:
                yield buffered[:last_tile_start]
            batch = pa.concat_batches([buffered[last_tile_start:], batch])
        buffered = batch
    if buffered is not None:
        yield buffered


def _tile_ids(rows: pa.RecordBatch) -> np.ndarray:
    low = rows["low"].to_numpy()
    high = rows["high"].to_numpy()
    return lengths_to_offsets((low[1:] != low[:-1]) | (high[1:] != high[:-1]))


def _iter_candidate_pairs(
    rows: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each low-block row with every later high-block row in its tile, in bounded batches."""
    tile_ids = _tile_ids(rows)
    block = rows["block"].to_numpy()
    is_low = block == rows["low"].to_numpy()
    is_high = block == rows["high"].to_numpy()
    stops = np.cumsum(np.bincount(tile_ids))[tile_ids]
    high_counts = np.bincount(tile_ids[is_high], minlength=tile_ids[-1] + 1)[tile_ids]
    row_idx = np.arange(len(rows))
    starts = np.maximum(row_idx + 1, stops - high_counts)
    counts = (stops - starts) * is_low
    for part in batch_by_size(counts, _MAX_PAIRS_PER_BATCH):
        yield np.repeat(row_idx[part], counts[part]), concat_ranges(
            starts[part], counts[part]
        )


def _count_shared_shingles(
    shingles: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count each pair's shared shingles exactly, using binary matrix products for dense tiles."""
    (left_rows, left), (right_rows, right) = (
        np.unique(side, return_inverse=True) for side in (left, right)
    )
    if len(left) <= len(left_rows) + len(right_rows):
        pairs = zip(
            map(shingles.row, left_rows[left]),
            map(shingles.row, right_rows[right]),
            strict=True,
        )
        return np.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
        )

    shingle_sets = [shingles.row(row) for row in (*left_rows, *right_rows)]
    row_idx = np.repeat(np.arange(len(shingle_sets)), [len(s) for s in shingle_sets])
    _, col_idx, counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[col_idx] > 1
    row_idx = row_idx[is_shared]
    col_idx = (np.cumsum(counts > 1) - 1)[col_idx[is_shared]]
    overlap = np.zeros(len(left), np.int64)
    n_cols = np.count_nonzero(counts > 1)
    width = _MAX_MATRIX_CELLS // len(shingle_sets) + 1
    for start in range(0, n_cols, width):
        in_chunk = (col_idx >= start) & (col_idx < start + width)
        matrix = np.zeros((len(shingle_sets), min(width, n_cols - start)), np.float32)
        matrix[row_idx[in_chunk], col_idx[in_chunk] - start] = 1
        overlap += (matrix[: len(left_rows)] @ matrix[len(left_rows) :].T)[
            left, right
        ].astype(np.int64)
    return overlap


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each pair's sets with full path compression. A set's root is its smallest member."""
    while not np.array_equal(left_roots := roots[left], right_roots := roots[right]):
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
