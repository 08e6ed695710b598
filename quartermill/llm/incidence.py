"""Sparse incidence matrix of documents by word n-grams, pruned to entries that can yield a match.

The matrix is partitioned into tiles. Each row block sends its column counts to the column blocks,
which respond with the columns shared by multiple documents. An n-gram that occurs in a third of all
documents is therefore shuffled once per row block, and one unique to a document is never returned.

With millions of blocks, a tile would hold only one n-gram. At that scale the blocks are grouped,
and a relay pre-aggregates the counts from one group of row blocks for one group of column blocks.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    pack_binary,
    run_offsets,
    unpack_binary,
)
from quartermill.llm.corpus import total_text_bytes, select_texts
from quartermill.llm.shuffles import choose_num_partitions
from quartermill.llm.words import Words

TEXT_BYTES_PER_BLOCK = 4 << 20
# Up to this many blocks, tiles hold enough n-grams to amortise per-row overhead without a relay.
MAX_DIRECT_BLOCKS = 1 << 16

_TILE_SCHEMA = "sender long, receiver long, keys binary"
_COUNTS = f"{_TILE_SCHEMA}, counts binary"
_ANSWERS = f"{_TILE_SCHEMA}, tiers binary"


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-grams as sorted 64-bit hashes, with per-text offsets."""
    words = Words.of(pc.ascii_lower(texts))
    is_shingle_start = words.starts_window(width)
    is_shingle_start[run_offsets(words.rows)[:-1]] = True
    hashes = words.window_hashes(width)[is_shingle_start]
    rows = words.rows[is_shingle_start]
    for start, stop in pairwise(run_offsets(rows).tolist()):
        hashes[start:stop].sort()
    is_first = np.ones(len(rows), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[is_first], sizes_to_offsets(
        np.bincount(rows[is_first], minlength=len(texts))
    )


@dataclass(frozen=True)
class _ExchangeStage:
    """An exchange of count tiles and responses where each receiver covers ``span`` column blocks."""

    span: int

    @property
    def _key(self) -> type:
        return np.uint32 if self.span == 1 else np.int64

    def _read(self, tiles: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys, offsets = unpack_binary(tiles["keys"].combine_chunks(), self._key)
        if self.span == 1:
            keys = (
                np.repeat(tiles["receiver"].to_numpy(), np.diff(offsets)) << 32 | keys
            )
        return keys, offsets

    def send(self, sender: int, addresses: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Partition ascending addresses and their counts into one tile per receiver."""
        receivers = (addresses >> 32) // self.span
        tiles = run_offsets(receivers)
        return pa.table(
            {
                "sender": np.full(len(tiles) - 1, sender),
                "receiver": receivers[tiles[:-1]],
                "keys": pack_binary(addresses.astype(self._key), tiles),
                "counts": pack_binary(
                    counts.clip(max=2**16 - 1).astype(np.uint16), tiles
                ),
            }
        )

    def add_up(self, tiles: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct addresses, their summed counts and each entry's index into them."""
        columns, addresses = pd.factorize(self._read(tiles)[0])
        counts, _ = unpack_binary(tiles["counts"].combine_chunks(), np.uint16)
        return addresses, np.bincount(columns, counts), columns

    def answer(self, tiles: pa.Table, tiers: np.ndarray) -> pa.Table:
        """Filter tiles to the entries shared by multiple documents (frequency tier above 0)."""
        keys, offsets = unpack_binary(tiles["keys"].combine_chunks(), self._key)
        shared_indices = np.flatnonzero(tiers)
        offsets = np.searchsorted(shared_indices, offsets)
        return (
            tiles.select(["sender", "receiver"])
            .append_column("keys", pack_binary(keys[shared_indices], offsets))
            .append_column(
                "tiers", pack_binary(tiers[shared_indices].astype(np.uint8), offsets)
            )
            .filter(np.diff(offsets) > 0)
        )

    def tiers_of(self, addresses: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Look up each address's frequency tier in the responses, defaulting to 0."""
        tiers, _ = unpack_binary(responses["tiers"].combine_chunks(), np.uint8)
        return np.append(tiers, 0)[
            pd.Index(self._read(responses)[0]).get_indexer(addresses)
        ]


_DIRECT_EXCHANGE = _ExchangeStage(1)


def _find_shared_columns(tiles: pa.Table) -> pa.Table:
    """Return the shared columns in a column block's tiles, with their log2 frequency tiers."""
    _, totals, columns = _DIRECT_EXCHANGE.add_up(tiles)
    return _DIRECT_EXCHANGE.answer(tiles, (np.frexp(totals)[1] - 1)[columns])


def _exchange_column_counts(counts: DataFrame, stage: _ExchangeStage) -> DataFrame:
    """Return the column blocks' responses to count tiles, using relays for multi-block tiles."""
    if stage == _DIRECT_EXCHANGE:
        return counts.groupBy("receiver").applyInArrow(_find_shared_columns, _ANSWERS)

    def aggregate_counts(relay_key: tuple, tiles: pa.Table) -> pa.Table:
        addresses, totals, _ = stage.add_up(tiles)
        order = addresses.argsort()
        return _DIRECT_EXCHANGE.send(
            relay_key[0].as_py(), addresses[order], totals[order]
        )

    def forward_responses(tiles: pa.Table, responses: pa.Table) -> pa.Table:
        addresses, _, columns = stage.add_up(tiles)
        return stage.answer(
            tiles, _DIRECT_EXCHANGE.tiers_of(addresses, responses)[columns]
        )

    relay_id = F.col("sender") - F.col("sender") % stage.span + F.col("receiver")
    relays = counts.withColumn("relay", relay_id).groupBy("relay")
    responses = _exchange_column_counts(
        relays.applyInArrow(aggregate_counts, _COUNTS), _DIRECT_EXCHANGE
    )
    return relays.cogroup(responses.groupBy("sender")).applyInArrow(
        forward_responses, _ANSWERS
    )


@dataclass(frozen=True)
class _RowBlockTiler:
    """Row block processing before and after the exchange with the column blocks."""

    n_blocks: int
    hop: _ExchangeStage
    width: int
    min_percent: int

    def _addresses(self, hashes: np.ndarray) -> np.ndarray:
        """Map n-gram hashes to a column block and a 32-bit key, which halves the shuffle size.

        Address collisions only overestimate n-gram frequencies, so they cause no false negatives.
        """
        blocks = (hashes >> np.uint64(32)).astype(np.int64) * self.n_blocks >> 32
        return blocks << 32 | hashes.astype(np.uint32)

    def count_columns(self, block_key: tuple, docs: pa.Table) -> pa.Table:
        """Compute each column's document frequency within a row block."""
        hashes, _ = shingle_sets(docs["text"].combine_chunks(), self.width)
        addresses, counts = np.unique(self._addresses(hashes), return_counts=True)
        return self.hop.send(block_key[0].as_py(), addresses, counts)

    def build_rows(self, docs: pa.Table, responses: pa.Table) -> pa.Table:
        """Build a block's rows, populating shared columns for documents with enough to match."""
        hashes, offsets = shingle_sets(docs["text"].combine_chunks(), self.width)
        tiers = self.hop.tiers_of(self._addresses(hashes), responses)

        sizes = np.diff(offsets)
        min_overlap = -(-sizes * self.min_percent // 100)
        slack = np.diff(sizes_to_offsets(tiers > 0)[offsets]) - min_overlap
        is_candidate = (sizes > 0) & (slack >= 0)
        digests, leaders, columns = ([None] * len(docs) for _ in range(3))
        prefixes = [np.zeros(0, np.int64)]
        for row in np.flatnonzero(is_candidate):
            row_slice = slice(offsets[row], offsets[row + 1])
            row_hashes = hashes[row_slice].view(np.int64)
            is_shared = tiers[row_slice] > 0
            shared_hashes = row_hashes[is_shared]
            shared_tiers = tiers[row_slice][is_shared]
            prefix_indices = np.argsort(shared_tiers, kind="stable")[: slack[row] + 1]
            digests[row], columns[row] = (
                xxhash.xxh3_128_digest(row_hashes),
                shared_hashes.tobytes(),
            )
            leaders[row] = shared_hashes[
                prefix_indices[shared_tiers[prefix_indices].argmax()]
            ]
            prefixes.append(shared_hashes[prefix_indices])
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "columns": pa.array(columns, pa.binary()),
                "prefix": to_list_array(
                    np.concatenate(prefixes),
                    sizes_to_offsets((slack + 1) * is_candidate),
                ),
                "leader": pa.array(leaders, pa.int64()),
            }
        )


def incidence_rows(docs: DataFrame, width: int, min_percent: int) -> DataFrame:
    """Return each document's n_shingles, plus its incidence matrix row if it is a match candidate.

    A match requires an overlap of ``min_percent`` of the document's n-grams, so a document with
    fewer shared n-grams cannot match and has a null ``digest``. For the other documents:

    * ``digest`` is equal for identical n-gram sets, and ``columns`` packs the shared n-gram hashes.
    * ``prefix`` holds the rarest of these for prefix filtering: just enough to guarantee that
      matching documents have one in common (Chaudhuri et al. 2006).
    * ``leader`` is the first column in the prefix's highest frequency tier, which near duplicates
      usually agree on.
    """
    n_blocks = choose_num_partitions(docs, total_text_bytes(docs), TEXT_BYTES_PER_BLOCK)
    stage = (
        _DIRECT_EXCHANGE
        if n_blocks <= MAX_DIRECT_BLOCKS
        else _ExchangeStage(math.isqrt(n_blocks - 1) + 1)
    )
    tiler = _RowBlockTiler(n_blocks, stage, width, min_percent)
    row_block = F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks))
    row_blocks = (
        select_texts(docs).withColumn("row_block", row_block).groupBy("row_block")
    )
    counts = row_blocks.applyInArrow(
        lambda key, rows: tiler.count_columns(key, rows), _COUNTS
    )
    return row_blocks.cogroup(
        _exchange_column_counts(counts, stage).groupBy("sender")
    ).applyInArrow(
        lambda rows, tiles: tiler.build_rows(rows, tiles),
        "doc_id long, n_shingles long, digest binary, columns binary, prefix array<long>, "
        "leader long",
    )
