"""Multiply two blocks of the incidence matrix and immediately reduce to similarity links."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa

from quartermill.llm.arrays import sizes_to_offsets, concat_ranges, unpack_binary

# Columns that contribute to more pairs than this are multiplied together in dense panels.
MAX_SPARSE_PAIRS = 128
PANEL_COLUMNS = 2048

LINKS_SCHEMA = "doc_id long, other long, n_links long"


class Block(NamedTuple):
    """Documents and their nonzero entries, as block-local ``rows`` and hashed ``columns``."""

    doc_ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    rows: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, members: pa.StructArray) -> Self:
        """Build a block from structs of doc_id, n_shingles, copies and columns."""
        *numeric_fields, packed_columns = members.flatten()
        columns, offsets = unpack_binary(packed_columns, np.int64)
        rows = np.repeat(np.arange(len(members)), np.diff(offsets))
        return cls(*(values.to_numpy() for values in numeric_fields), rows, columns)

    def panel(self, places: np.ndarray, width: int) -> np.ndarray:
        """Build a dense panel of the entries whose column index in ``places`` is in [0, width)."""
        in_panel = (places >= 0) & (places < width)
        panel = np.zeros((len(self.doc_ids), width), np.float32)
        panel[self.rows[in_panel], places[in_panel]] = 1
        return panel


def count_overlaps(left: Block, right: Block) -> np.ndarray:
    """Count the columns that each left row shares with each right row."""
    shape = len(left.doc_ids), len(right.doc_ids)
    codes, uniques = pd.factorize(np.concatenate([left.columns, right.columns]))
    left_codes, right_codes = np.split(codes, [len(left.columns)])
    right_counts = np.bincount(right_codes, minlength=len(uniques))
    is_dense = (
        np.bincount(left_codes, minlength=len(uniques)) * right_counts
        > MAX_SPARSE_PAIRS
    )

    n_matches = np.where(is_dense, 0, right_counts)[left_codes]
    rows_by_column = right.rows[np.argsort(right_codes)]
    matches = rows_by_column[
        concat_ranges(sizes_to_offsets(right_counts)[left_codes], n_matches)
    ]
    pair_indices = np.repeat(left.rows, n_matches) * shape[1] + matches
    counts = np.bincount(pair_indices, minlength=shape[0] * shape[1]).reshape(shape)

    n_dense = np.count_nonzero(is_dense)
    dense_indices = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    for start in range(0, n_dense, PANEL_COLUMNS):
        width = min(PANEL_COLUMNS, n_dense - start)
        left_panel = left.panel(dense_indices[left_codes] - start, width)
        counts += (
            left_panel @ right.panel(dense_indices[right_codes] - start, width).T
        ).astype(np.int64)
    return counts


def _find_component_roots(
    n_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    roots = np.arange(n_nodes)
    while (roots_differ := roots[sources] != roots[targets]).any():
        sources = roots[sources[roots_differ]]
        targets = roots[targets[roots_differ]]
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _compute_links(left: Block, right: Block | None, min_percent: int) -> np.ndarray:
    """Return doc_id, other and n_links for documents linked across two blocks or within one."""
    is_self_join, right = right is None, right or left
    overlaps = count_overlaps(left, right)
    adjacency = 100 * overlaps >= min_percent * (
        left.sizes[:, None] + right.sizes - overlaps
    )
    if is_self_join:
        np.fill_diagonal(adjacency, False)
    sources, targets = np.nonzero(adjacency)
    doc_ids = left.doc_ids
    n_links = adjacency @ right.copies
    if not is_self_join:
        targets += len(doc_ids)
        doc_ids = np.append(doc_ids, right.doc_ids)
        n_links = np.append(n_links, left.copies @ adjacency)
    sorted_ids, nodes = np.unique(doc_ids, return_inverse=True)
    root_ids = sorted_ids[
        _find_component_roots(len(nodes), nodes[sources], nodes[targets])[nodes]
    ]
    return np.array([doc_ids, root_ids, n_links])[:, n_links > 0]


def multiply(
    min_percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Multiply each row's ``members`` block by its ``partners`` block, or by itself if null.

    Pairs are aggregated within the task. Each linked document is emitted once per product, with
    its link count and, as ``other``, the smallest doc_id in its connected component.
    """
    for batch in batches:
        links = [
            _compute_links(
                Block.of(members.values),
                Block.of(partners.values) if partners.is_valid else None,
                min_percent,
            )
            for members, partners in zip(
                batch["members"], batch["partners"], strict=True
            )
        ]
        columns = np.concatenate([np.zeros((3, 0), np.int64), *links], axis=1)
        yield pa.record_batch(list(columns), ["doc_id", "other", "n_links"])
