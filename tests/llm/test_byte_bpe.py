"""Tests for byte-pair encoding: parity with tiktoken and encode/decode round trips."""

import base64
import heapq
import random
import time

import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridemeter.llm import byte_bpe, corpus
from ridemeter.llm.byte_bpe import SPLIT_PATTERN
from ridemeter.llm.rank_queue import RankQueue
from ridemeter.llm.tokenizing import pack_ids, trim_cache
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    preserves_input_columns,
    unpacked,
    with_conflicting_columns,
)
from tests.support import make_df, collect_records, values

TOKENIZER = corpus.load_byte_tokenizer()


def build_reference_encoder(tokenizer):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, tokenizer.vocabulary.splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


REFERENCE_ENCODER = build_reference_encoder(TOKENIZER)


def encode_text(text, tokenizer=TOKENIZER):
    return unpacked(tokenizer.encode_all([text.encode()])[0])


def test_rank_queue_yields_minimum_even_after_lower_rank_is_pushed():
    rng = random.Random(1)
    queue = RankQueue(1_000)
    heap = []

    def push_random_entry():
        entry = (
            rng.choice([0, 255, 256, 999, rng.randrange(1_000)]),
            rng.randrange(20),
        )
        queue.push(*entry)
        heapq.heappush(heap, entry)

    for _ in range(200):
        push_random_entry()
    for entry in queue.drain():
        assert entry == heapq.heappop(heap)
        if rng.random() < 0.8:
            push_random_entry()
    assert heap == [] and list(queue.drain()) == []


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.text()
        | st.text("ab 's\n\t1é.!")
        | st.text("a \x1c\x85\xa0\u1680\u2003\u3000…"),
        max_size=4,
    )
)
def test_arbitrary_texts_match_tiktoken_and_round_trip(texts):
    encoded = TOKENIZER.encode_all([text.encode() for text in texts])
    assert list(map(unpacked, encoded)) == list(map(REFERENCE_ENCODER, texts))
    assert TOKENIZER.decode_all(encoded) == [text.encode() for text in texts]


def test_merges_apply_by_rank_then_left_to_right_for_random_vocabularies():
    rng = random.Random(2)
    for _ in range(20):
        merged_tokens = sorted(
            {
                "".join(rng.choices("ab", k=rng.randint(2, 5))).encode()
                for _ in range(25)
            }
        )
        tokens = [bytes([byte]) for byte in range(256)] + rng.sample(
            merged_tokens, len(merged_tokens)
        )
        ranks = b"\n".join(
            b"%s %d" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
        tokenizer = byte_bpe.BytePairTokenizer("shuffled", ranks)
        text = " ".join(
            "".join(rng.choices("aab", k=rng.randint(1, 60))) for _ in range(30)
        )
        assert encode_text(text, tokenizer) == build_reference_encoder(tokenizer)(text)


def test_long_pre_token_encodes_in_linear_time():
    def time_round_trip(length):
        text = "".join(random.Random(3).choices("aaetn", k=length))
        start_time = time.process_time()
        assert TOKENIZER.decode_all([pack_ids(encode_text(text))]) == [text.encode()]
        return time.process_time() - start_time

    assert encode_text("a" * 20_001) == REFERENCE_ENCODER("a" * 20_001)
    assert time_round_trip(400_000) < 40 * time_round_trip(40_000)


def test_cache_eviction_keeps_oldest_entries(monkeypatch):
    monkeypatch.setattr("ridemeter.llm.tokenizing.CACHED_PIECES", 4)
    cache = dict.fromkeys("abcde")
    trim_cache(cache)
    assert list(cache) == ["a", "b"]
    assert encode_text("one two three four five six one") == REFERENCE_ENCODER(
        "one two three four five six one"
    )


def test_edge_case_and_duplicate_rows_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "long text " * 150_000,
        {"doc_id": None, "text": "no id"},
        {"doc_id": 3, "text": "x"},
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts))
    two_step_df = byte_bpe.decode(byte_bpe.encode(docs_df, TOKENIZER), TOKENIZER)
    for result_df in (two_step_df, byte_bpe.encode_and_decode(docs_df, TOKENIZER)):
        rows = collect_records(result_df)
        assert len(rows) == len(texts)
        for row in rows:
            assert unpacked(row["ids"]) == REFERENCE_ENCODER(row["text"] or "")
            assert row["decoded"] == (row["text"] or "").encode()
            assert preserves_input_columns(row, "ids", "decoded")
    assert byte_bpe.encode_and_decode(make_documents_df(spark, []), TOKENIZER).isEmpty()


def test_handles_malformed_text_and_token_ids(spark):
    # The bytes and ids are corrupted on purpose.
    malformed_text_df = spark.range(1).select(
        F.lit(b"a\xffb").cast("string").alias("text")
    )
    assert values(
        byte_bpe.encode_and_decode(malformed_text_df, TOKENIZER), "decoded"
    ) == [("a�b".encode(),)]
    malformed_ids_df = make_df(
        spark,
        "ids binary",
        [(None,), (pack_ids([*encode_text("ok"), 2**32 - 1]) + b"\x01",)],
    )
    assert values(byte_bpe.decode(malformed_ids_df, TOKENIZER), "decoded") == [
        (b"",),
        ("ok�".encode(),),
    ]
