"""Byte-level BPE encoding and decoding, with merges driven by a bitmap queue of ranks (see `merges`)."""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.llm.columns import text_or_empty
from basketlift.llm.merges import TokenLinkedList, build_merge_table
from basketlift.llm.tables import limit_arrow_batches, with_struct_fields

# The pre-tokenization pattern that the 50k byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16. They are split like unassigned code points, matching
# tiktoken, so that newer versions of the `regex` module produce the same token ids.
_RECENT_UNICODE_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
    16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191
    191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE
    1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479
    3D000-3FC3F
"""
_RECENT_UNICODE_CLASS = (
    "["
    + regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _RECENT_UNICODE_RANGES
    )
    + "]"
)

# Bytes of text per merge round. Larger rounds need fewer steps but more memory.
_ROUND_BYTES = 2 * 2**20
# Bytes of text per slice. Splitting and decoding need about 20 times the text size in memory.
_SLICE_BYTES = 2**17


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary from a rank file with one base64-encoded token and its rank per line."""
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode_texts(
    docs_df: DataFrame,
    ranks: Mapping[bytes, int],
    *,
    pattern: str = SPLIT_PATTERN,
    packed: bool = False,
    decode: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add a `token_ids` column by encoding each match of `pattern` independently, without special tokens.

    The lowest-ranked pair merges first, with ties going to the leftmost. The ids are an array or, if `packed`,
    concatenated little-endian 32-bit integers. With `decode`, the same Python worker also decodes them into
    a `decoded` column, avoiding the second worker that `decode_tokens` would need.

    Null or empty text yields no ids. Rows are encoded independently and without a shuffle, so duplicate
    rows and empty DataFrames are supported.
    """
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    limit_arrow_batches(docs_df.sparkSession)
    ranks_bc, merges_bc = map(
        docs_df.sparkSession.sparkContext.broadcast,
        (dict(ranks), build_merge_table(ranks)),
    )
    fields = {"token_ids": "binary" if packed else "array<int>"} | (
        {"decoded": "binary"} if decode else {}
    )

    @F.arrow_udf(", ".join(map(" ".join, fields.items())))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(ranks_bc.value, pattern, merges_bc.value)
        decoder = Decoder(ranks_bc.value)
        for ids in encoder.encode_stream(batches):
            columns = [_pack_token_ids(ids) if packed else ids] + (
                [decoder.decode(ids)] if decode else []
            )
            yield pa.StructArray.from_arrays(columns, list(fields))
        # Executors keep idle Python workers alive, and each would otherwise retain its peak Arrow memory.
        pa.default_memory_pool().release_unused()

    return with_struct_fields(docs_df, encode(text_or_empty(text_column)))


def decode_tokens(
    rows: DataFrame, ranks: Mapping[bytes, int], ids_column: str = "token_ids"
) -> DataFrame:
    """Add a `decoded` column with the bytes for each token id array; a truncated array may yield invalid UTF-8.

    The result is null if the array is null, or contains a null or an out-of-vocabulary id.
    """
    limit_arrow_batches(rows.sparkSession)
    ranks_bc = rows.sparkSession.sparkContext.broadcast(dict(ranks))

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(Decoder(ranks_bc.value).decode, batches)

    return rows.withColumn("decoded", decode(ids_column))


def _slice_batches(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split batches into slices of about `_SLICE_BYTES` without splitting individual texts."""
    for texts in batches:
        sizes = pc.binary_length(texts).to_numpy()
        starts = np.unique((sizes.cumsum() - sizes) // _SLICE_BYTES, return_index=True)[
            1
        ]
        yield from (texts[start:end] for start, end in pairwise([*starts, len(texts)]))


def _pack_token_ids(id_lists: pa.ListArray) -> pa.Array:
    return pa.array(
        [ids.values.to_numpy().astype("<u4").tobytes() for ids in id_lists], pa.binary()
    )


class Decoder:
    """Decodes batches of token id lists."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ids = pa.array(ranks.values(), pa.int32())
        self._tokens = pa.array(ranks.keys(), pa.binary())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        offsets = np.cumsum(np.r_[0, id_lists.value_lengths().fill_null(0)])
        token_bytes = self._tokens.take(pc.index_in(id_lists.flatten(), self._ids))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes, mask=id_lists.is_null()), b""
        )


class Encoder:
    """Encodes batches of texts in rounds, merging each distinct pre-token once per round."""

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
        merges: np.ndarray | None = None,
    ):
        self._ids = pa.array(ranks.values(), pa.int32())
        self._tokens = pa.array(ranks.keys(), pa.binary())
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        self._merges = build_merge_table(ranks) if merges is None else merges
        self._pattern = regex.compile(pattern)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return pa.chunked_array(
            self.encode_stream([texts]), pa.list_(pa.int32())
        ).combine_chunks()

    def encode_stream(self, batches: Iterable[pa.Array]) -> Iterator[pa.ListArray]:
        """Yield the token ids of each text in small slices, preserving input order."""
        buffer, buffered_bytes = [], 0
        for texts in _slice_batches(batches):
            buffer.append(self._pre_tokens(texts))
            if (buffered_bytes := buffered_bytes + texts.nbytes) >= _ROUND_BYTES:
                yield from self._encode_round(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from self._encode_round(buffer)

    def _pre_tokens(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into dictionary-encoded pre-tokens."""
        has_recent_unicode = pc.match_substring_regex(
            texts, _RECENT_UNICODE_CLASS
        ).to_pylist()
        pre_tokens = pa.array(
            list(map(self._split, texts.to_pylist(), has_recent_unicode)),
            pa.list_(pa.binary()),
        )
        return pa.ListArray.from_arrays(
            pre_tokens.offsets, pre_tokens.values.dictionary_encode()
        )

    def _encode_round(self, slices: list[pa.ListArray]) -> Iterator[pa.ListArray]:
        pre_tokens = pa.concat_arrays(
            [batch.values.dictionary for batch in slices]
        ).dictionary_encode()
        # Merging allocates through NumPy, which cannot reuse freed memory held by Arrow's pool.
        pa.default_memory_pool().release_unused()
        encoded = self._encode_pieces(pre_tokens.dictionary)
        offset = 0
        for batch in slices:
            ids = encoded.take(pre_tokens.indices[offset:].take(batch.values.indices))
            yield pa.ListArray.from_arrays(ids.offsets.take(batch.offsets), ids.values)
            offset += len(batch.values.dictionary)

    def _split(self, text: str, has_recent_unicode: bool) -> list[str]:
        if not has_recent_unicode:
            return self._pattern.findall(text, concurrent=False)
        masked = regex.sub(_RECENT_UNICODE_CLASS, "\N{REPLACEMENT CHARACTER}", text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def _encode_pieces(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Encode pre-tokens. Any found in the vocabulary map to a single id, even if no merges produce it."""
        vocab_ids = self._ids.take(pc.index_in(pre_tokens, self._tokens))
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(pre_tokens)], pre_tokens), b""
        )[0].as_py()
        byte_ids = self._byte_ids[np.frombuffer(joined, np.uint8)]
        merged = TokenLinkedList(
            byte_ids, pc.binary_length(pre_tokens).to_numpy(), self._merges
        ).merge_all()
        single_token_lists = pa.ListArray.from_arrays(
            np.arange(len(pre_tokens) + 1), vocab_ids
        )
        return pc.if_else(vocab_ids.is_null(), merged, single_token_lists)
