from __future__ import annotations

import os
import struct
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketkin.llm.bpe import decode_ids, encode_texts, load_tokenizer
from tests.llm.support import EDGE_CASE_DOCS, sort_rows
from tests.support import rows_of, table

FRAGMENTS = [
    *" \n\t'sa!1é \u0085　漢😀",
    "'ll",
    " the",
    "<|endoftext|>",
    "<|",
    "a" * 333,
    " " * 150,
]
tricky_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(texts=st.lists(tricky_texts | st.text(), max_size=5))
def test_encoding_deduplicated_words_matches_reference_tokenizer(
    codec, tokenizer, texts
):
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@no_deadline
@given(
    unit=tricky_texts,
    repeats=st.integers(1, 12),
    cuts=st.lists(st.floats(0, 1), max_size=6),
)
def test_concatenated_chunks_match_full_text_encoding(
    codec, tokenizer, unit, repeats, cuts
):
    text = unit * repeats
    offsets = sorted(round(fraction * len(text)) for fraction in (0, *cuts, 1))
    chunks = [
        codec.encode(pa.array([text[start:end]]))[0] for start, end in pairwise(offsets)
    ]
    assert (
        codec.concatenate(chunks).tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_concatenate_retokenizes_long_word_split_across_chunks(codec, tokenizer):
    halves = [codec.encode(pa.array(["a" * size]))[0] for size in (4001, 4002)]
    assert codec.concatenate(halves).tolist() == tokenizer.encode("a" * 8003).ids


def test_edge_case_rows_match_reference_and_round_trip(
    awkward, nothing, codec, tokenizer
):
    actual = rows_of(
        encode_texts(awkward, codec, ("ids", "decoded", "packed"), leaf_chars=200)
    )
    texts = [(row[0], row[1] or "") for row in EDGE_CASE_DOCS]
    expected = sort_rows(
        (doc_id, tokenizer.encode(text).ids, text) for doc_id, text in texts
    )
    assert actual == [
        (*row, struct.pack(f"<{len(row[1])}I", *row[1])) for row in expected
    ]
    assert rows_of(encode_texts(nothing, codec)) == []


def test_decoding_invalid_ids_matches_reference_tokenizer(spark, codec, tokenizer):
    invalid_ids = [*tokenizer.encode("😀").ids[:1], 50256, 10**6]
    ids_df = table(
        spark, [(1, invalid_ids), (2, None), (3, [None, 64])], "n long, ids array<int>"
    )
    assert rows_of(ids_df.select("n", decode_ids("ids", codec))) == [
        (1, tokenizer.decode(invalid_ids, skip_special_tokens=False)),
        (2, ""),
        (3, "a"),
    ]


def test_load_tokenizer_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
