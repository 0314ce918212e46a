"""Encode and decode text with a SentencePiece BPE vocabulary that uses byte fallback.

Encoding starts from single characters. A priority queue holds each adjacent pair that forms a piece, ordered by score
and then by position, and the top pair is merged until the queue is empty (Kudo and Richardson, EMNLP 2018).

A merge cannot span two adjacent bytes that never occur together in a piece. Each batch is therefore first split at
those boundaries into *segments*, mostly words, and only segments missing from the task's cache are merged. Each of
them is validated against the sentencepiece library, as is one full text per batch. A mismatch fails the job.
"""

from array import array
from heapq import heapify, heappop, heappush
from itertools import pairwise
from operator import add
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, coalesce, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from ticklake.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    unpack_binary,
    with_computed_columns,
)
from ticklake.llm.documents import text

# The marker for a space within a piece, and the substitute for an invalid byte sequence.
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
# Normaliser fields that, when appended to a serialised model, disable the character map, the leading space and
# whitespace collapsing, so that the library encodes a segment as is.
_NO_NORMALISATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
# A task clears its segment cache once it exceeds this many entries (about 100 MB).
_MAX_CACHED_SEGMENTS = 600_000
_MAX_CACHED_SEGMENT_BYTES = 64
# Maximum length of a text that is validated in full, since the library uses about 100 bytes per character.
_MAX_FULL_CHECK_LENGTH = 262_144


def encode(documents: DataFrame, model_file: str) -> DataFrame:
    """Add ``token_ids``, without BOS or EOS ids. A null or empty text produces no tokens.

    Invalid UTF-8 bytes are read as the replacement character.
    """
    tokenizer = Tokenizer.load(model_file)
    return with_computed_columns(
        documents,
        _valid_utf8_bytes(),
        "token_ids array<int>",
        lambda texts: [tokenizer.encode(texts)],
    )


def decode(df: DataFrame, model_file: str) -> DataFrame:
    """Decode ``token_ids`` into a new ``decoded`` column. Null lists decode to an empty string; null ids are skipped.

    An out-of-vocabulary id is decoded as the unknown piece.
    """
    tokenizer = Tokenizer.load(model_file)
    ids = coalesce(array_compact("token_ids"), F.array()).cast("array<int>")
    return with_computed_columns(
        df, ids, "decoded string", lambda id_lists: [tokenizer.decode(id_lists)]
    )


def round_trip(documents: DataFrame, model_file: str) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single pass through the Python worker."""
    tokenizer = Tokenizer.load(model_file)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer.encode(texts)
        return [ids, tokenizer.decode(ids)]

    return with_computed_columns(
        documents,
        _valid_utf8_bytes(),
        "token_ids array<int>, decoded string",
        encode_and_decode,
    )


def _valid_utf8_bytes() -> Column:
    return make_valid_utf8(text()).cast("binary")


class TokenizerMismatchError(RuntimeError):
    """Raised when a result differs from the sentencepiece library's, e.g. with a non-BPE vocabulary."""


class Tokenizer:
    """BPE tokenizer for Arrow arrays. Only the model is pickled; each task rebuilds the lookup tables."""

    def __init__(self, model: bytes):
        self._model = model
        self._library = processor = SentencePieceProcessor(model_proto=model)
        self._segment_library = SentencePieceProcessor(
            model_proto=model + _NO_NORMALISATION
        )
        ids = list(range(processor.vocab_size()))
        pieces = processor.id_to_piece(ids)
        self._is_control = np.array(processor.is_control(ids))
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if not all(processor.is_byte(self._byte_ids)):
            raise ValueError("the vocabulary has no byte fallback")

        special_ids = {
            processor.unk_id(),
            *self._byte_ids,
            *np.flatnonzero(self._is_control).tolist(),
        }
        self._ids = {
            piece: token_id
            for token_id, piece in enumerate(pieces)
            if token_id not in special_ids
        }
        ranks = np.unique(-np.array(processor.get_score(ids)), return_inverse=True)[
            1
        ].tolist()
        self._ranks = {piece: ranks[token_id] for piece, token_id in self._ids.items()}
        self._known: dict[bytes, bytes] = {}

        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        for byte_pair in {
            byte_pair for piece in self._ids for byte_pair in pairwise(piece.encode())
        }:
            self._may_cut[byte_pair] = False

        inner_bytes = [piece.replace(_SPACE_MARKER, " ").encode() for piece in pieces]
        initial_bytes = [
            decoded.encode()
            for decoded in processor.decode(
                [[token_id] for token_id in ids], num_threads=1
            )
        ]
        inner_bytes[processor.unk_id()] = initial_bytes[processor.unk_id()]
        for byte, token_id in enumerate(self._byte_ids):
            inner_bytes[token_id] = initial_bytes[token_id] = bytes([byte])
        # Each id's decoded bytes within a text, followed by its bytes as the first token, where a space may be dropped.
        self._spellings = pa.array(inner_bytes + initial_bytes)
        self._opens_empty = np.array([not decoded for decoded in initial_bytes])

    @classmethod
    def load(cls, model_file: str) -> "Tokenizer":
        """Load a model from a local file. The file does not need to exist on the executors."""
        return cls(Path(model_file).read_bytes())

    def __reduce__(self) -> tuple:
        return type(self), (self._model,)

    def encode(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Encode a non-empty batch of UTF-8 texts into lists of token ids."""
        strings = texts.view(pa.string()).to_pylist()
        data, text_offsets = unpack_binary(
            pa.array(map(self._library.normalize, strings), pa.binary())
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut.ravel()[
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        ]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pack_binary(data, boundaries).dictionary_encode()

        ids_by_segment = self._encode_segments(
            segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids_by_segment = ids_by_segment.take(segments.indices)
        token_offsets = ids_by_segment.offsets.to_numpy()[
            np.searchsorted(boundaries, text_offsets)
        ]
        ids = to_list_array(ids_by_segment.flatten(), np.diff(token_offsets))
        for row in _rows_to_check(strings):
            _check_matches_library(
                strings[row],
                ids[row].values.to_numpy().tolist(),
                self._library.encode(strings[row]),
            )
        return ids

    def _encode_segments(self, segments: list[bytes]) -> pa.ListArray:
        if len(self._known) > _MAX_CACHED_SEGMENTS:
            self._known.clear()
        packed_ids = list(map(self._known.get, segments))
        cache_misses = {
            index: segments[index].decode()
            for index, ids in enumerate(packed_ids)
            if ids is None
        }
        expected = (
            self._segment_library.encode(list(cache_misses.values()), num_threads=1)
            if cache_misses
            else []
        )
        for (index, segment), expected_ids in zip(cache_misses.items(), expected):
            ids = self.merge(segment)
            _check_matches_library(segment, ids, expected_ids)
            packed_ids[index] = array("i", ids).tobytes()
            if len(segments[index]) <= _MAX_CACHED_SEGMENT_BYTES:
                self._known[segments[index]] = packed_ids[index]
        lengths = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // 4
        return to_list_array(np.frombuffer(b"".join(packed_ids), np.int32), lengths)

    def merge(self, segment: str) -> list[int]:
        """Apply BPE merges to normalised text and return its token ids, in O(n log n) time.

        A symbol is a span of the text: ``ends`` maps its start to its end, and ``starts`` maps its end to its start. A
        heap entry identifies a pair by its three boundaries, and is stale if either symbol has since changed.
        """
        get_rank, length = self._ranks.get, len(segment)
        ends = list(range(1, length + 1))
        starts = list(range(-1, length))
        pair_ranks = enumerate(map(get_rank, map(add, segment, segment[1:])))
        heap = [
            (rank, start, start + 1, start + 2)
            for start, rank in pair_ranks
            if rank is not None
        ]
        heapify(heap)
        while heap:
            _, start, middle, end = heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], starts[end] = end, 0, start
            if start and (rank := get_rank(segment[starts[start] : end])) is not None:
                heappush(heap, (rank, starts[start], start, end))
            if (
                end < length
                and (rank := get_rank(segment[start : ends[end]])) is not None
            ):
                heappush(heap, (rank, start, end, ends[end]))

        ids, start = [], 0
        while start < length:
            symbol, start = segment[start : ends[start]], ends[start]
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            else:
                ids += [self._byte_ids[byte] for byte in symbol.encode()]
        return ids

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode a non-empty batch of token id lists into texts."""
        vocab_size = len(self._is_control)
        lengths = id_lists.value_lengths().to_numpy()
        ids = id_lists.flatten().to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._library.unk_id())
        offsets = lengths_to_offsets(lengths)
        starts = offsets[:-1][lengths > 0]
        lookup_indices = ids.copy()
        lookup_indices[starts] += vocab_size
        raw_texts = pc.binary_join(
            to_list_array(self._spellings.take(lookup_indices), lengths), b""
        ).to_pylist()

        def decode_with_library(row: int) -> str:
            return self._library.decode(ids[offsets[row] : offsets[row + 1]].tolist())

        # Control ids, empty first tokens and invalid byte sequences affect adjacent tokens, so fall back to the library.
        fallback_positions = np.concatenate(
            [
                np.flatnonzero(self._is_control[ids]),
                starts[self._opens_empty[ids[starts]]],
            ]
        )
        fallback_rows = set(np.searchsorted(offsets, fallback_positions, "right") - 1)
        decoded = [content.decode(errors="replace") for content in raw_texts]
        decoded = [
            (
                decode_with_library(row)
                if row in fallback_rows or _REPLACEMENT_CHAR in value
                else value
            )
            for row, value in enumerate(decoded)
        ]
        for row in _rows_to_check(decoded):
            _check_matches_library(decoded[row], decoded[row], decode_with_library(row))
        return pa.array(decoded, pa.string())


def _rows_to_check(texts: list[str]) -> list[int]:
    return [
        row
        for row, content in enumerate(texts)
        if 0 < len(content) <= _MAX_FULL_CHECK_LENGTH
    ][:1]


def _check_matches_library(content: str, actual: object, expected: object) -> None:
    if actual != expected:
        raise TokenizerMismatchError(
            f"the sentencepiece library disagrees on {content[:80]!r}"
        )
