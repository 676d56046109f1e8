"""Test the pair-index BPE codec and the chunk encoder against the tokenizers library run on unchunked texts."""

import json
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import (
    documents,
    library,
    reference_token_ids,
    make_edge_case_rows,
    prose,
    rows_equal,
)
from tillcast.llm import bpe, jobs, tokens
from tillcast.llm.corpus import read_documents

FRAGMENTS = [
    *" \n\t\u00a0\u2009'a1.!",
    "  ",
    "'s",
    "aa",
    " word",
    " İd",
    "e\u0301",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
    min_size=1,
    max_size=8,
)


@pytest.fixture(scope="module")
def codec(byte_file):
    return bpe.codec_for(Path(byte_file).read_text())


@pytest.fixture(scope="module")
def chunked(byte_file, word_file):
    return {
        path: tokens.library_encoder(Path(path).read_text())
        for path in (byte_file, word_file)
    }


@settings(deadline=None, max_examples=300)
@given(texts=TEXTS)
def test_encode_matches_reference_tokenizer(codec, chunked, byte_file, texts):
    for path, encode in [(byte_file, codec.encode), *chunked.items()]:
        assert isinstance(encode, tokens.ChunkEncoder)
        assert encode(pa.array(texts)).to_pylist() == [
            reference_token_ids(path, text) for text in texts
        ]


@settings(deadline=None)
@given(ids=st.lists(st.integers(0, 400) | st.integers(50_000, 50_300)))
def test_decode_matches_reference_tokenizer(codec, byte_file, ids):
    decoded = codec.decode(pa.array([ids, None, [None, -1]], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        library(byte_file).decode(ids, skip_special_tokens=False),
        "",
        "",
    ]


def test_chunk_cache_eviction_does_not_change_token_ids(codec, byte_file):
    small_cache_encoder = tokens.ChunkEncoder(codec.encode, remembered=20)
    for text in map(prose, range(5)):
        assert small_cache_encoder(pa.array([text])).to_pylist() == [
            reference_token_ids(byte_file, text)
        ]


def test_unsupported_tokenizers_skip_chunking_or_raise(byte_file):
    spec = json.loads(Path(byte_file).read_text())
    prefix_space_json = json.dumps(
        {**spec, "pre_tokenizer": {**spec["pre_tokenizer"], "add_prefix_space": True}}
    )
    (ids,) = tokens.library_encoder(prefix_space_json)(pa.array(["a\nb."])).to_pylist()
    assert ids == Tokenizer.from_str(prefix_space_json).encode("a\nb.").ids
    with pytest.raises(ValueError, match="plain byte-level"):
        bpe.Vocabulary(prefix_space_json)
    spec["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="ranked before"):
        bpe.Vocabulary(json.dumps(spec))


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_round_trip_preserves_documents(spark, byte_file, rows):
    docs = documents(spark, rows)
    expected = [
        (doc_id, reference_token_ids(byte_file, text), text or "", "mine")
        for doc_id, text, *_ in rows
    ]
    for result_df in (
        bpe.round_trip(docs, byte_file),
        bpe.decode(bpe.encode(docs, byte_file), byte_file),
    ):
        assert rows_equal(
            result_df.select("doc_id", "ids", "decoded", "_both").collect(), expected
        )


def test_report_contains_token_id_and_text_digests(spark, sample_dir, byte_file):
    expected = []
    for doc in read_documents(spark, sample_dir).collect():
        ids = reference_token_ids(byte_file, doc.text)
        digests = [
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), doc.text or "")
        ]
        expected.append((doc.doc_id, len(ids), *digests))
    assert rows_equal(jobs.bpe_round_trip(spark, sample_dir).collect(), expected)
