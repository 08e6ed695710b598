"""Byte-level BPE encoding with overlapping chunks, and decoding back to bytes.

Long texts are split into overlapping chunks that are pre-tokenised in parallel. A chunk that starts
inside a pre-token has incorrect boundaries at first, but once it shares a boundary with the
previous chunk, all later boundaries agree. The chunks are joined at that boundary, and BPE merges
are applied to each pre-token in rank order. A text that fits in one chunk is encoded directly,
without a shuffle.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermill.llm.arrays import (
    group_by_size,
    slice_batches,
    to_list_array,
    sizes_to_offsets,
    pack_binary,
    get_string_buffers,
)
from quartermill.llm.corpus import deduplicate_by_id, select_texts
from quartermill.llm.pre_tokens import Splitter, build_pre_tokeniser
from quartermill.llm.vocabulary import PieceEncoder, read_ranks

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# Splitting can break a contraction or lookahead, so boundaries this near a split are unreliable.
BOUNDARY_MARGIN_CHARS = 3
IDS_PER_SLICE = 1 << 20

_CHUNKS_SCHEMA = "doc_id long, start int, text string, lengths array<int>"


def merge_chunk_boundaries(
    chunks: Iterable[tuple[int, np.ndarray]], n_chars: int
) -> np.ndarray:
    """Return a text's pre-token boundaries from each chunk's start offset and pre-token lengths.

    Each chunk is joined to the previous one at their first shared boundary. If there is none, a
    single pre-token spans the whole overlap and ends at the chunk's first reliable boundary.
    """
    confirmed = [[0]]
    pending = np.zeros(0, np.int64)
    reliable_end = 0
    for start, lengths in chunks:
        pending = pending[pending <= reliable_end]
        boundaries = start + np.cumsum(lengths, dtype=np.int64)
        shared = np.intersect1d(pending, boundaries)
        sync_point = shared[0] if len(shared) else reliable_end
        confirmed.append(pending[pending <= sync_point])
        pending = boundaries[boundaries > sync_point]
        reliable_end = boundaries[-1] - BOUNDARY_MARGIN_CHARS
        if boundaries[-1] == n_chars:
            break
    return np.concatenate([*confirmed, pending])


def _split_into_chunks(
    texts: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Split texts into one row per chunk, with a prefix of the next chunk as its ``overlap``."""
    chunk_texts = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk_chars}}}+"), 0)
    next_texts = F.slice("cores", 2, F.size("cores"))
    chunks = F.zip_with(
        "cores",
        next_texts,
        lambda chunk_text, next_text: F.struct(
            chunk_text.alias("text"),
            F.coalesce(F.substring(next_text, 1, overlap_chars), F.lit("")).alias(
                "overlap"
            ),
        ),
    )
    exploded_df = texts.withColumn("cores", chunk_texts).select(
        "doc_id", F.posexplode(chunks)
    )
    return exploded_df.select(
        "doc_id", (F.col("pos") * chunk_chars).alias("start"), "col.*"
    )


def _pre_tokenise(
    split: Splitter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        chunks = pc.binary_join_element_wise(
            batch["text"], batch["overlap"], ""
        ).to_pylist()
        lengths = [list(map(len, split(chunk))) for chunk in chunks]
        yield batch.drop_columns("overlap").append_column(
            "lengths", pa.array(lengths, pa.list_(pa.int32()))
        )


def _split_whole_texts(split: Splitter, batch: pa.RecordBatch) -> Iterator[list[str]]:
    return map(split, batch["text"].to_pylist())


def _split_chunked_texts(batch: pa.RecordBatch) -> Iterator[list[str]]:
    for text, chunks in zip(batch["text"].to_pylist(), batch["chunks"], strict=True):
        parts = (
            (chunk["start"].as_py(), chunk["lengths"].values.to_numpy())
            for chunk in chunks
        )
        yield [
            text[start:end]
            for start, end in pairwise(
                merge_chunk_boundaries(parts, len(text)).tolist()
            )
        ]


class _Decoder:
    """Decodes arrays of token IDs to bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._unknown = max(tokens_by_id) + 1
        self._tokens = pa.array(
            map(tokens_by_id.get, range(self._unknown + 1)), pa.binary()
        )

    def __call__(self, sequences: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(sequences).fill_null(0).to_numpy()
        decoded_slices = [
            self._concatenate(sequences[start:end], sizes_to_offsets(sizes[start:end]))
            for start, end in group_by_size(sizes, IDS_PER_SLICE)
        ]
        return pa.chunked_array(decoded_slices, pa.binary()).combine_chunks()

    def _concatenate(
        self, sequences: pa.Array, sequence_offsets: np.ndarray
    ) -> pa.Array:
        ids = sequences.flatten().fill_null(self._unknown).to_numpy()
        tokens = self._tokens.take(
            np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
        )
        data, offsets = get_string_buffers(tokens.fill_null(b""))
        n_unknown = np.diff(
            np.searchsorted(np.flatnonzero(tokens.is_null()), sequence_offsets)
        )
        is_valid = np.asarray(sequences.is_valid()) & (n_unknown == 0)
        return pc.if_else(is_valid, pack_binary(data, offsets[sequence_offsets]), None)


def _encode_pieces(
    ranks: dict[bytes, int],
    decoder: _Decoder | None,
    pieces_of,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    bpe = tiktoken.Encoding(
        "pieces", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
    )
    encoder = PieceEncoder(partial(map, bpe.encode_ordinary))
    for batch in slice_batches(batches):
        pieces = list(pieces_of(batch))
        ids, offsets = encoder(
            pa.array(list(chain.from_iterable(pieces)), pa.large_string())
        )
        doc_offsets = offsets[
            sizes_to_offsets([len(doc_pieces) for doc_pieces in pieces])
        ]
        encoded = pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": to_list_array(ids, doc_offsets)}
        )
        yield (
            encoded.append_column("decoded", decoder(encoded["ids"]))
            if decoder
            else encoded
        )


def encode(
    docs: DataFrame,
    ranks_file: str = DEFAULT_RANKS,
    chunk_chars: int = 1 << 15,
    overlap_chars: int = 256,
    round_trip: bool = False,
) -> DataFrame:
    """Encode each document without special tokens, returning ``doc_id`` and ``ids``.

    ``round_trip`` adds a ``decoded`` column, equivalent to `decode` but computed in the same task.
    Token IDs do not depend on the chunk sizes, and null or empty texts produce none. Rows with a
    null doc_id are dropped and the rest are deduplicated by doc_id (see `deduplicate_by_id`).
    Chunks of a long text are distributed across tasks. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    if not 2 * BOUNDARY_MARGIN_CHARS < overlap_chars <= chunk_chars:
        raise ValueError(
            f"the overlap must be above {2 * BOUNDARY_MARGIN_CHARS} and fit in a chunk"
        )
    ranks = read_ranks(ranks_file)
    split = build_pre_tokeniser()
    encode_batches = partial(
        _encode_pieces, ranks, _Decoder(ranks) if round_trip else None
    )
    schema = "doc_id long, ids array<int>" + (", decoded binary" if round_trip else "")
    texts = select_texts(deduplicate_by_id(docs))
    fits_in_chunk = F.octet_length("text") <= chunk_chars
    split_texts = partial(_split_whole_texts, split)
    short_df = texts.filter(fits_in_chunk).mapInArrow(
        partial(encode_batches, split_texts), schema
    )

    sorted_chunks = F.sort_array(F.collect_list(F.struct("start", "text", "lengths")))
    long_df = (
        _split_into_chunks(texts.filter(~fits_in_chunk), chunk_chars, overlap_chars)
        .repartition("doc_id", "start")
        .mapInArrow(partial(_pre_tokenise, split), _CHUNKS_SCHEMA)
        .groupBy("doc_id")
        .agg(sorted_chunks.alias("chunks"))
        .select(
            "doc_id",
            F.array_join("chunks.text", "").alias("text"),
            F.transform("chunks", lambda chunk: chunk.dropFields("text")).alias(
                "chunks"
            ),
        )
        .mapInArrow(partial(encode_batches, _split_chunked_texts), schema)
    )
    return short_df.unionByName(long_df)


def decode(ids: Column | str, ranks_file: str = DEFAULT_RANKS) -> Column:
    """Decode an array of token IDs by concatenating the tokens' raw bytes.

    The result is binary, since a partial sequence may end in the middle of a character. It is null
    if the array is null or contains a null or unknown ID.
    """
    decoder = _Decoder(read_ranks(ranks_file))

    @F.arrow_udf("binary")
    def token_bytes(sequences: pa.Array) -> pa.Array:
        return decoder(sequences)

    return token_bytes(ids)
