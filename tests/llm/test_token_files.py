import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from quartermill.llm.plane_file import PlaneLayout, PlaneReader, PlaneWriter
from quartermill.llm.queries import stored_token_digests
from quartermill.llm.token_files import TextEncoder, read_token_files, write_token_files
from quartermill.llm.vocabulary import read_tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_dirty_documents,
)

BYTE_LEVEL_TOKENIZER_FILE = "byte_bpe_50k.json"


def load_reference_encoder(tokenizer_file):
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(tokenizer_file))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def expected_rows(texts, tokenizer_file, eos_id):
    encode = load_reference_encoder(tokenizer_file)
    offset = 0
    for doc_id, text in enumerate(texts):
        ids = np.array([*encode(text), eos_id], "<u4")
        yield doc_id, offset, len(ids), ids.tobytes()
        offset += len(ids)


def serialize_token_ids(ids, layout):
    sink = pa.BufferOutputStream()
    writer = PlaneWriter(sink, layout)
    writer.add(np.array([5, 9]), np.array([1, len(ids) - 1]), ids)
    writer.finish()
    return sink.getvalue().to_pybytes()


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("id_bytes", [1, 2, 3])
def test_range_reads_return_written_ids(id_bytes, plane_bits):
    ids = np.random.default_rng(0).integers(0, 256**id_bytes, 45, np.int32)
    reader = PlaneReader(
        pa.BufferReader(serialize_token_ids(ids, PlaneLayout(10, id_bytes, plane_bits)))
    )
    assert (reader.doc_ids.tolist(), reader.offsets.tolist()) == ([5, 9], [0, 1, 45])
    for start, stop in [(0, 45), (10, 20), (9, 31), (44, 45), (40, 40)]:
        np.testing.assert_array_equal(reader.read(start, stop), ids[start:stop])


def test_corruption_is_detected_and_isolated_to_its_block():
    ids = np.arange(1000, 1040, dtype=np.int32)
    # Deliberately corrupt the file by flipping one bit in its first frame.
    data = bytearray(serialize_token_ids(ids, PlaneLayout(20, 2, 8)))
    data[12] ^= 1
    reader = PlaneReader(pa.BufferReader(data))
    np.testing.assert_array_equal(reader.read(20, 40), ids[20:])
    with pytest.raises(zstandard.ZstdError):
        reader.read(0, 1)
    with pytest.raises(ValueError, match="not a complete file"):
        PlaneReader(pa.BufferReader(data[:-1]))


def test_per_word_encoding_matches_full_text_encoding():
    encoder = TextEncoder(read_tokenizer_file(BYTE_LEVEL_TOKENIZER_FILE))
    reference_encoder = load_reference_encoder(BYTE_LEVEL_TOKENIZER_FILE)

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(st.text("as'l1.é   \n\t\x1c\x85\xa0  　€", max_size=12), min_size=1)
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder(pa.array(texts))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
            map(reference_encoder, texts)
        )

    assert_matches_reference()


@pytest.mark.parametrize(
    "file, plane_bits", [(BYTE_LEVEL_TOKENIZER_FILE, 1), ("word_bpe_49k.json", 8)]
)
def test_edge_cases_round_trip_in_doc_id_order(spark, tmp_path, file, plane_bits):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 40_000), "last"]
    output_dir = str(tmp_path / "two words")
    docs = make_dirty_documents(spark, texts)
    manifest = write_token_files(
        docs, output_dir, 70_000, file, block_ids=999, plane_bits=plane_bits
    )
    assert manifest.count() > 1
    (tmp_path / "two words" / "left-by-a-lost-task.planes").write_bytes(b"half a file")
    actual = sorted(read_token_files(spark, output_dir).collect())
    assert actual == list(expected_rows(texts, file, 70_000))
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs, output_dir, 2)


def test_sample_checksums_match_reference_tokenizer(spark, sample_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in expected_rows(texts, BYTE_LEVEL_TOKENIZER_FILE, 2)
    ]
    assert sorted(stored_token_digests(spark, sample_dir).collect()) == expected


def test_empty_input_round_trips(spark, tmp_path):
    assert write_token_files(documents(spark, []), str(tmp_path), 2).collect() == []
    assert read_token_files(spark, str(tmp_path)).collect() == []
