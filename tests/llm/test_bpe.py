"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from __future__ import annotations

import random
import struct
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from basketlift.llm import bpe, merges
from basketlift.llm.bpe import SPLIT_PATTERN, Encoder, decode_tokens, encode_texts
from basketlift.llm.merges import RankQueue
from basketlift.llm.queries import token_round_trip
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_extra_columns_preserved,
    make_df_with_extra_columns,
    add_ids,
    make_random_sentence,
    read_stored_rows,
)
from tests.support import assert_rows_equal, make_dataframe, collect_rows

BYTE_RANKS = {bytes([value]): value for value in range(256)}
WORD_BOUNDARY_RANKS = [0, 1, 63, 64, 4095, 4096, 299_999]


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.none() | st.tuples(st.sampled_from(WORD_BOUNDARY_RANKS), st.integers(0, 9))
    )
)
def test_rank_queue_pops_lowest_rank_with_sorted_positions(actions):
    queue, pending = RankQueue(300_000), {}
    for action in actions:
        if action:
            rank, position = action
            queue.push(rank, np.array([position]))
            pending.setdefault(rank, []).append(position)
        elif pending:
            min_rank, (rank, positions) = min(pending), queue.pop()
            assert (rank, positions.tolist()) == (
                min_rank,
                sorted(pending.pop(min_rank)),
            )
        assert bool(queue) == bool(pending)


def test_merges_match_tiktoken_for_any_rank_order():
    rng = random.Random(0)
    for _ in range(30):
        tokens = dict.fromkeys(
            bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)
        )
        ranks = BYTE_RANKS | {token: 256 + rank for rank, token in enumerate(tokens)}
        texts = ["".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(30)]

        encoded = Encoder(ranks).encode(pa.array(texts))

        assert encoded.to_pylist() == list(
            map(make_tiktoken_encoder(ranks).encode_ordinary, texts)
        )


@pytest.mark.parametrize(
    "tokens", ["aa aaaa aaa ab", "aaa aab aa ab", "aba bab abab ab ba"]
)
def test_bucket_spanning_multiple_steps_merges_left_to_right(tokens):
    ranks = BYTE_RANKS | {
        token: 256 + rank for rank, token in enumerate(tokens.encode().split())
    }
    texts = [
        "a" * 9001,
        "ab" * 4500,
        "".join(random.Random(0).choices("aab", k=20_000)),
    ]

    encoded = Encoder(ranks).encode(pa.array(texts))

    assert encoded.to_pylist() == list(
        map(make_tiktoken_encoder(ranks).encode_ordinary, texts)
    )


def test_batch_without_pre_tokens_encodes_to_empty_lists():
    assert Encoder(BYTE_RANKS).encode(pa.array(["", ""])).to_pylist() == [[], []]


@pytest.mark.parametrize(
    ("slice_bytes", "round_bytes"), [(1, 1), (50, 700), (700, 10**6)]
)
def test_token_ids_are_independent_of_slice_and_round_size(
    monkeypatch, ranks, slice_bytes, round_bytes
):
    monkeypatch.setattr(bpe, "_SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(bpe, "_ROUND_BYTES", round_bytes)
    monkeypatch.setattr(merges, "_POSITIONS_QUEUED_AT_ONCE", 7)
    texts = [
        "",
        "",
        *[make_random_sentence(seed, 1 + seed**2) for seed in range(20)],
        "",
        " ",
        "",
    ]
    batches = [
        pa.array(chunk, pa.string())
        for chunk in (texts[:2], [], texts[2:15], texts[15:])
    ]

    slices = list(Encoder(ranks).encode_stream(batches))

    assert len(slices) > len(batches)
    assert pa.chunked_array(slices).to_pylist() == list(
        map(make_tiktoken_encoder(ranks).encode_ordinary, texts)
    )


def test_edge_case_texts_match_tiktoken_and_round_trip(ranks):
    rng = random.Random(0)
    fragments = [
        *"aZé9٣ß中😀'.",
        "'s",
        "'LL",
        *" \t\n\r\x0b\x1c\x85\u00a0\u2028\u200b\0",
        "  ",
        "\u0301",
    ]
    texts = [
        None,
        "",
        " ",
        "<|endoftext|>",
        "a" * 30_000,
        make_random_sentence(1, 5000).replace(" ", ""),
        " " * 5000 + "x",
    ]
    texts += ["".join(rng.choices(fragments, k=200)) for _ in range(50)]
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    texts += [
        "".join(
            f"a{chr(code_point)}'s{chr(code_point)}1" for code_point in code_points[::7]
        )
    ]
    rows = [*add_ids(texts), (None, "twice"), (None, "twice")]

    result_df = decode_tokens(
        encode_texts(make_df_with_extra_columns(rows, DOCS_SCHEMA, "token_ids"), ranks),
        ranks,
    )

    actual = collect_rows(result_df.select("text", "token_ids", "decoded"))
    reference_encoder = make_tiktoken_encoder(ranks)
    assert len(actual) == len(rows)
    for text, token_ids, decoded in actual:
        assert (token_ids, decoded) == (
            reference_encoder.encode_ordinary(text or ""),
            (text or "").encode(),
        )
    assert_extra_columns_preserved(result_df)


def test_token_ids_stay_aligned_with_rows_when_batches_are_combined():
    texts = [f"{number} " * 100_000 for number in range(40)]

    result_df = encode_texts(
        make_dataframe(add_ids(texts), DOCS_SCHEMA).coalesce(1),
        BYTE_RANKS,
        packed=True,
        decode=True,
    )

    assert result_df.filter("decoded = binary(text)").count() == len(texts)


def test_unknown_token_ids_decode_to_null():
    token_id_lists = [[104, 105], [], [195], None, [104, None], [104, 256], [-1]]

    result_df = decode_tokens(
        make_dataframe(add_ids(token_id_lists), "n long, token_ids array<int>"),
        BYTE_RANKS,
    )

    assert_rows_equal(
        result_df.select("n", "decoded"),
        add_ids([b"hi", b"", b"\xc3", None, None, None, None]),
    )


def test_accepts_empty_input_and_rejects_incomplete_vocabulary():
    assert encode_texts(make_dataframe([], DOCS_SCHEMA), BYTE_RANKS).isEmpty()
    with pytest.raises(ValueError, match="256 bytes"):
        encode_texts(make_dataframe([], DOCS_SCHEMA), {b"a": 0})


def test_sample_documents_match_tiktoken_and_round_trip(spark, sample_dir, ranks):
    reference_encoder = make_tiktoken_encoder(ranks)
    expected = []
    for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text"):
        token_ids = reference_encoder.encode_ordinary(text)
        digests = (
            sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode())
        )
        expected.append((doc_id, len(token_ids), *digests))

    assert_rows_equal(token_round_trip(spark, sample_dir), expected)
