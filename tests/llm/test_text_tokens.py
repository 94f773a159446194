"""Token counts and BPE codec against the tokenizer libraries, and odd rows for both."""

import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from listkeeper.llm.byte_bpe import codec, decode_ids, encode_texts, read_ranks, round_trip_digests
from listkeeper.llm.token_counts import TokenCounter, count_tokens, single_token_strings

FOLDER = os.environ["TOKENIZER_DIR"]
JSON = os.path.join(FOLDER, "byte_bpe_50k.json")
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
TEXTS = [None, "", "Hello  world", "a<|endoftext|>b", "don't\n\n  stop", "naïve 中文 🙂", "word " * 200_000, " " * 40_000 + "x"]


@pytest.fixture(scope="module")
def counter():
    tokenizer = Tokenizer.from_file(JSON)
    return tokenizer, TokenCounter(tokenizer.to_str(), single_token_strings(tokenizer))


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("ab Z19'\n\t.,!sé中½🙂 ") | st.characters(exclude_categories=["Cs"]), max_size=40))
def test_counts_equal_the_tokenizer(counter, text):
    tokenizer, fast = counter
    assert fast.count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_count_tokens_takes_odd_rows(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(2, TEXTS[2], "x"), (None, "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = count_tokens(docs, JSON).collect()
    tokenizer = Tokenizer.from_file(JSON)
    want = sorted((len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for _, t, _ in rows)
    assert sorted((r.n_bytes, r.n_tokens) for r in got) == want
    assert all(r.over_limit == (r.n_tokens > 512) for r in got)
    assert count_tokens(docs.limit(0), JSON).count() == 0


def test_long_texts_encode_as_whole_ones():
    bpe = codec(read_ranks(RANKS))
    text = "one two, three 45 " * 40_000
    assert bpe.encode(text) == bpe.encoding.encode_ordinary(text)


def test_round_trip_is_exact(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    encoded = encode_texts(docs, RANKS)
    assert all(r.exact for r in encoded.collect())
    back = {r.doc_id: r.data for r in decode_ids(encoded, RANKS).collect()}
    assert {i: bytes(d) if d is not None else None for i, d in back.items()} == {
        i: None if t is None else t.encode() for i, t in enumerate(TEXTS)}
    ids = {r.doc_id: r.ids for r in encoded.collect()}
    for r in round_trip_digests(docs, RANKS).collect():
        joined = ",".join(map(str, ids[r.doc_id] or []))
        assert r.exact and r.ids_sha256 == hashlib.sha256(joined.encode()).hexdigest()
