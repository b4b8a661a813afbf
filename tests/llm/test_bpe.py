"""Token ids against the tiktoken library, and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from ledgerwatch.llm import bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(rank_file):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bpe.read_ranks(rank_file), special_tokens={})


def check(rows, library):
    for r in rows:
        text = r.text or ""
        ids = library.encode_ordinary(text)
        assert np.frombuffer(r.ids, "<u4").tolist() == ids, text[:80]
        assert r.n_tokens == len(ids) and bytes(r.decoded) == text.encode()


def test_all_documents(spark, data_dir, rank_file, library):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    done = bpe.decode(bpe.encode(docs, "text", rank_file), rank_file)
    check(done.join(docs, "doc_id").collect(), library)


def test_made_up_texts(spark, rank_file, library):
    """Texts put together at random from parts that the split rules treat differently."""
    rng = random.Random(3)
    parts = ["'", "'s", "'re", "'ll", "'LL", " ", "  ", "\n", "\t ", " ", " ", "\u001c", "a", "we", "ß", "日本", "é", "7", "½",
             "!", "--", "_", "\U0001f600", "́", "<|endoftext|>", "\x00", "'d"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(4000)]
    texts += [None, "", " ", "'", "a" * 70_000, "ab" * 40_000, " " * 9_999, "=-" * 20_000 + "x",
              "".join(rng.choices("etaoinshr", k=60_000))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    done = bpe.decode(bpe.encode(df, "text", rank_file), rank_file)
    check(done.join(df, "doc_id").collect(), library)
    assert bpe.token_digests(df.limit(0), rank_file).count() == 0
    row = bpe.token_digests(df.filter("text is null"), rank_file).first()
    assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (0, *[hashlib.sha256(b"").hexdigest()] * 2)


def test_long_texts_in_pieces(rank_file, library, monkeypatch):
    """Cut after every few bytes, texts have the same tokens; so has one of many megabytes."""
    rng = random.Random(5)
    parts = ["'", "'s", " ", "  ", "\n", "\t", "a", "we", "é", "7", "!", " ", "日本", "x "]
    encoder = bpe.Encoder(bpe.Vocabulary(bpe.read_ranks(rank_file)))
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(500)] + ["we're  here. " * 900_000]
    for text, limit in zip(texts, [3] * 500 + [1 << 20]):
        pieces = [data.tobytes() for _, data, _ in bpe.whole_pre_tokens(pa.array([text], pa.large_string()), limit)]
        assert b"".join(pieces).decode() == text
        assert [i for p in pieces for i in library.encode_ordinary(p.decode())] == library.encode_ordinary(text)
    ids, offsets = encoder.encode(pa.array(["a b", texts[-1], "", "c"], pa.large_string()))
    assert offsets.tolist()[-1] == len(ids) and ids[offsets[1]:offsets[2]].tolist() == library.encode_ordinary(texts[-1])


def test_strings_whose_polynomial_hashes_collide(rank_file, library):
    """Thue-Morse strings have equal hashes under every polynomial modulo a power of two."""
    morse = [bin(i).count("1") % 2 for i in range(2048)]
    texts = ["".join("ab"[m ^ flip] for m in morse) for flip in (0, 1)]
    ids, offsets = bpe.Encoder(bpe.Vocabulary(bpe.read_ranks(rank_file))).encode(pa.array(texts, pa.large_string()))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [library.encode_ordinary(t) for t in texts]


def test_lower_rank_appears_after_a_merge():
    """A vocabulary whose merges are not in order of training, so merging a whole rank at once would differ."""
    ranks = {bytes([b]): b for b in range(256)} | {b"abab": 300, b"aba": 301, b"ab": 302, b"ba": 303}
    library = tiktoken.Encoding("odd", pat_str=r"\S+|\s+", mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(4)
    pieces = ["".join(rng.choices("ab", k=rng.randint(1, 30))).encode() for _ in range(2000)]
    pieces = [p for p in pieces if p not in ranks]
    for piece, ids in zip(pieces, bpe.merge(pieces, bpe.Vocabulary(ranks))):
        assert ids.tolist() == library.encode_ordinary(piece.decode())
