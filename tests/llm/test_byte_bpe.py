import hashlib
import os
import random
import time

import pytest
import tiktoken

from postflow.llm import byte_bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TEXTS = [None, "", " ", "It's 12 o'clock,  isn't it?\n\n  Yes\t!", "日本語のテキスト 👩‍👩‍👧 é́", "a" * 50_000, "ab " * 9_000,
         "\x00\x01 <|endoftext|>", "Donaudampfschifffahrtsgesellschaft" * 40, "It's 12 o'clock,  isn't it?\n\n  Yes\t!"]


#: As published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={})


def test_every_character_is_cut_as_by_the_library(library):
    characters = [*map(chr, range(1, 0xD800)), *map(chr, range(0xE000, 0x20000)), *map(chr, range(0x2A000, 0x110000, 97))]
    # Between letters and before a number, so that a wrong class joins or parts a word.
    texts = ["".join(f"an{c}on {c}9\n" for c in characters[at:at + 2000]) for at in range(0, len(characters), 2000)]
    codec = byte_bpe.Codec(byte_bpe.read_ranks(RANKS))
    for ids, text in zip(codec.encode(texts), texts, strict=True):
        assert ids.tolist() == library.encode_ordinary(text)


def test_random_texts_equal_the_library(library):
    draw = random.Random(3)
    alphabet = "eeetaoin shrdlu'  .,\n0123ABCéüß中あ\U0001f600"
    texts = ["".join(draw.choices(alphabet, k=draw.randrange(60))) for _ in range(2000)]
    codec = byte_bpe.Codec(byte_bpe.read_ranks(RANKS))
    ids = list(codec.encode(texts))
    assert [i.tolist() for i in ids] == [library.encode_ordinary(t) for t in texts]
    assert codec.decode(ids) == [t.encode() for t in texts]


def test_a_worker_holds_few_pieces_and_keeps_the_most_used(library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "KEPT_PIECES", 100)
    monkeypatch.setattr(byte_bpe, "SLICE_CHARS", 400)
    texts = [f"common words recur {i * 7919} zq{i:x}xj" for i in range(2000)]
    codec = byte_bpe.Codec(byte_bpe.read_ranks(RANKS))
    for ids, text in zip(codec.encode(texts), texts, strict=True):
        assert ids.tolist() == library.encode_ordinary(text)
        assert len(codec.numbers) < 200
    codec.forget(4)
    assert {" words", " recur"} <= set(codec.numbers) and len(codec.numbers) == 4


def test_accented_text_takes_little_more_time_than_ascii(library):
    codec = byte_bpe.Codec(byte_bpe.read_ranks(RANKS))

    def seconds(text):
        begun = time.process_time()
        [ids] = codec.encode([text])
        assert ids.tolist() == library.encode_ordinary(text)
        return time.process_time() - begun

    assert seconds("l'été dernier " * 50_000) < 10 * seconds("last summer day " * 50_000)


def test_columns_and_round_trip(spark, library):
    df = spark.createDataFrame([(i, t, "own") for i, t in enumerate(TEXTS)], "doc_id int, text string, n_tokens string")
    ids = byte_bpe.with_token_ids(df, RANKS)
    assert {r.doc_id: list(r.token_ids) for r in ids.collect()} == {
        i: library.encode_ordinary(t or "") for i, t in enumerate(TEXTS)}
    back = byte_bpe.with_decoded(ids, RANKS)
    assert {r.doc_id: r.decoded for r in back.collect()} == {i: t or "" for i, t in enumerate(TEXTS)}
    for r in byte_bpe.with_round_trip(df, RANKS).collect():
        want = library.encode_ordinary(r.text or "")
        assert r.n_tokens == len(want)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, want)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()
    assert byte_bpe.with_round_trip(df.limit(0), RANKS).count() == 0
