"""Readers for public tokenizer files, and a per-task cache that avoids re-encoding common pieces."""

import base64
import os
from array import array
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa

from quartermill.llm.arrays import unpack_binary

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Together these limits cap the cache at a few tens of megabytes.
MAX_CACHED_PIECES = 400_000
MAX_CACHED_CHARS = 32


def read_tokenizer_file(file: str) -> bytes:
    """Read a tokenizer file, resolving a bare file name against ``$TOKENIZER_DIR``.

    Only the driver needs the file, because its contents are serialised with the tasks.
    """
    path = Path(file)
    return (
        path if path.name != file else Path(os.environ[TOKENIZER_DIR_ENV_VAR], file)
    ).read_bytes()


def read_ranks(file: str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its id per line."""
    lines = (line.split() for line in read_tokenizer_file(file).splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class PieceEncoder:
    """Encodes text pieces as token ids, caching the first pieces seen, which tend to be common."""

    def __init__(self, encode_each: Callable[[list[str]], Iterable[list[int]]]):
        self._encode_each = encode_each
        self._known: dict[str, bytes] = {}

    def __call__(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all pieces and the offsets that delimit each piece."""
        dict_array = pieces.dictionary_encode()
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, distinct))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        uncached = [distinct[index] for index in cache_misses]
        for index, piece, ids in zip(
            cache_misses, uncached, self._encode_each(uncached), strict=True
        ):
            encoded[index] = array("i", ids).tobytes()
            if len(self._known) < MAX_CACHED_PIECES and len(piece) <= MAX_CACHED_CHARS:
                self._known[piece] = encoded[index]
        return unpack_binary(
            pa.array(encoded, pa.large_binary()).take(dict_array.indices), np.int32
        )
