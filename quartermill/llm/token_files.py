"""Store a corpus as binary files of token ids in doc_id order, written and read by the executors.

Each task writes one uniquely named file (see `plane_file`), and Spark then commits a manifest that
lists the files from successful task attempts. Readers open only the files in the manifest, so
output left by a failed or speculative attempt is never read.
"""

import codecs
import re
import string
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quartermill.llm.arrays import (
    group_by_size,
    slice_batches,
    pack_binary,
    get_string_buffers,
)
from quartermill.llm.corpus import deduplicate_by_id, total_text_bytes, select_texts
from quartermill.llm.plane_file import PlaneLayout, PlaneReader, PlaneWriter
from quartermill.llm.shuffles import choose_num_partitions
from quartermill.llm.vocabulary import PieceEncoder, read_tokenizer_file
from quartermill.storage import qualify_path

TEXT_BYTES_PER_FILE = 64 << 20
IDS_PER_BATCH = 1 << 21
# All possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3")


def _build_boundary_table() -> np.ndarray:
    """Build a lookup table of guaranteed pre-token boundaries, indexed by little-endian byte pair.

    Row 0 flags a boundary before the pair, and row 1 a boundary between its two bytes.
    """
    before, between = np.zeros((2, 256, 256), bool)
    before[:, ord(" ")] = ~np.isin(range(256), _WHITESPACE_LEAD_BYTES)
    between[
        np.ix_(list(string.punctuation.encode()), list(string.ascii_letters.encode()))
    ] = True
    return np.array([before.ravel(), between.ravel()])


def _byte_alphabet() -> str:
    """Return the byte-level vocabulary's character for each byte; non-printables map to 256 and up."""
    printable = set(ByteLevel.alphabet())
    substitutes = map(chr, count(256))
    return "".join(
        char if char in printable else next(substitutes)
        for char in map(chr, range(256))
    )


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    """Check that only the standard byte-level regex splits text, so words encode independently."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


class TextEncoder:
    """Encodes texts with a tokenizer, using a per-word cache when that gives identical output."""

    def __init__(self, definition: bytes):
        tokenizer = Tokenizer.from_buffer(definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        tokenizer.encode_special_tokens = True
        self._tokenizer = tokenizer
        self._by_word = _splits_at_spaces(tokenizer)
        self._encode_pieces = PieceEncoder(self._encode_each)
        self._boundaries = _build_boundary_table()

    def _encode_each(self, pieces: list[str]) -> Iterator[list[int]]:
        """Yield the token ids of each piece.

        An alphabetic word is a single pre-token, so it is passed directly to the model at a third
        of the cost.
        """
        tokenize = self._tokenizer.model.tokenize
        alphabet = _byte_alphabet()
        for piece in pieces:
            if self._by_word and piece.removeprefix(" ").isalpha():
                pre_token, _ = codecs.charmap_decode(piece.encode(), "strict", alphabet)
                yield [token.id for token in tokenize(pre_token)]
            else:
                yield self._tokenizer.encode(piece, add_special_tokens=False).ids

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, offsets = get_string_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._by_word:
            before, between = self._boundaries.take(
                data[:-1] | data[1:].astype(int) << 8, axis=1
            )
            is_boundary[:-2] |= before & ~is_boundary[1:-1]
            is_boundary[1:-1] |= between
        boundaries = np.flatnonzero(is_boundary)
        ids, piece_offsets = self._encode_pieces(
            pack_binary(data, boundaries).view(pa.string())
        )
        return ids, piece_offsets[np.searchsorted(boundaries, offsets)]


def _to_arrow_uri(spark: SparkSession, folder: str) -> str:
    """Convert a folder path on cluster storage to a URI that Arrow filesystems accept."""
    return re.sub("^s3[an]:", "s3:", qualify_path(spark, folder))


def _write_file(
    folder: str, definition: bytes, end_id: int, layout: PlaneLayout, batches
) -> Iterator[pa.RecordBatch]:
    slices = slice_batches(batches)
    if (first_batch := next(slices, None)) is None:
        return
    encoder = TextEncoder(definition)
    filesystem, path = FileSystem.from_uri(folder)
    filesystem.create_dir(path)
    file_name = f"{first_batch['doc_id'][0].as_py():020d}-{uuid.uuid4().hex}.planes"
    with filesystem.open_output_stream(f"{path}/{file_name}") as sink:
        writer = PlaneWriter(sink, layout)
        for batch in chain([first_batch], slices):
            ids, offsets = encoder(batch["text"])
            terminated_ids = np.insert(ids, offsets[1:], end_id)
            writer.add(batch["doc_id"].to_numpy(), np.diff(offsets) + 1, terminated_ids)
        writer.finish()
        entry = {
            "file": file_name,
            "first_doc_id": writer.doc_ids[0],
            "n_docs": len(writer.doc_ids),
            "n_tokens": sum(writer.lengths),
            "n_bytes": sink.tell(),
        }
    yield pa.RecordBatch.from_pylist([entry])


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_file: str = "byte_bpe_50k.json",
    block_ids: int = 1 << 16,
    plane_bits: int = 8,
) -> DataFrame:
    """Write each document's token ids plus ``end_id`` in doc_id order, and return the manifest.

    Texts are never truncated, so a document's ids may span many blocks. Other columns are ignored.

    ``plane_bits`` is 1 for bit planes and 8 for byte planes. A null or empty text is written as
    just ``end_id``, and special token strings are encoded as ordinary text. Rows with a null id are
    dropped and the rest are deduplicated by id (see `deduplicate_by_id`). Empty input produces an
    empty manifest. The write fails if the folder already contains a manifest.
    """
    spark = docs.sparkSession
    if not 0 <= end_id < 2**31:
        raise ValueError(f"no such token id: {end_id}")
    definition = read_tokenizer_file(tokenizer_file)
    max_id = max(end_id, *Tokenizer.from_buffer(definition).get_vocab().values())
    layout = PlaneLayout(block_ids, -(-max_id.bit_length() // 8), plane_bits)
    texts = select_texts(deduplicate_by_id(docs))
    n_files = choose_num_partitions(texts, total_text_bytes(docs), TEXT_BYTES_PER_FILE)
    files = (
        texts.repartitionByRange(n_files, "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(
            partial(
                _write_file, _to_arrow_uri(spark, folder), definition, end_id, layout
            ),
            "file string, first_doc_id long, n_docs long, n_tokens long, n_bytes long",
        )
    )
    # The unpartitioned window is cheap because it has one row per file, not per document.
    running_total = F.sum("n_tokens").over(Window.orderBy("first_doc_id"))
    files.withColumn("start", running_total - F.col("n_tokens")).write.parquet(
        f"{folder}/manifest"
    )
    return spark.read.parquet(f"{folder}/manifest")


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = FileSystem.from_uri(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with filesystem.open_input_file(f"{path}/{entry['file']}") as source:
            reader = PlaneReader(source)
            for first, last in group_by_size(np.diff(reader.offsets), IDS_PER_BATCH):
                offsets = reader.offsets[first : last + 1]
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[first:last],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": pack_binary(
                            reader.read(offsets[0], offsets[-1]), offsets - offsets[0]
                        ),
                    }
                )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files into one row per document with doc_id, start, n_tokens and ids.

    ``start`` is the total token count of all preceding documents. ``ids`` holds little-endian
    unsigned 32-bit integers, ready for ``numpy.frombuffer``. A corrupt file fails the job.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        partial(_read_files, _to_arrow_uri(spark, folder)),
        "doc_id long, start long, n_tokens long, ids binary",
    )
