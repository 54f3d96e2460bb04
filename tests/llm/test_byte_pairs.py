import base64
import random

import pytest
import tiktoken

from refundline.llm import byte_pairs

# How the vocabulary's texts are split, as its publisher states it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def library():
    ranks = byte_pairs.ByteVocabulary(byte_pairs.read_ranks()).ranks
    return tiktoken.Encoding("library", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_are_those_of_the_library(spark, library):
    # Made-up texts of signs that the split pattern treats in different ways.
    signs = ["a", "b", "'s", "'", " ", "  ", "\n", "\t", "é", "𝒜", "😀", "1", "٣", "中", "\x1c", "　", "՘", ".", "aaaa", "the", "ing",
             "<|endoftext|>", "\xa0", "q"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(3000)]
    texts += [None, "", "a" * 30_000, "".join(rng.choices("abcdefgh", k=30_000)), " " * 5000, texts[0], texts[0]]
    rows = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string, decoded string")
    ranks = byte_pairs.read_ranks()
    found = byte_pairs.decode_ids(byte_pairs.encode_texts(rows, ranks), ranks)
    assert found.columns == ["doc_id", "text", "token_ids", "decoded"]
    for r in found.collect():
        text = texts[r["doc_id"]] or ""
        assert r["token_ids"] == library.encode_ordinary(text) and bytes(r["decoded"]) == text.encode()


def test_a_join_of_lower_rank_comes_first():
    # Made up: joining b and c makes the pair of a and bc joinable at a lower rank than b and c.
    own = {bytes((b,)): b for b in range(256)} | {b"abc": 256, b"bc": 257, b"bb": 258}
    ranks_file = b"\n".join(base64.b64encode(t) + b" %d" % r for t, r in own.items())
    small = tiktoken.Encoding("small", pat_str=PATTERN, mergeable_ranks=own, special_tokens={})
    vocabulary = byte_pairs.ByteVocabulary(ranks_file)
    rng = random.Random(2)
    texts = ["".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(500)]
    assert [list(memoryview(f).cast("i")) for f in vocabulary.encode(texts)] == [small.encode_ordinary(t) for t in texts]


def test_missing_ids_decode_to_null(spark):
    ranks = byte_pairs.read_ranks()
    rows = spark.createDataFrame([(1, None), (2, []), (3, [10**6]), (4, [-1]), (5, [64])], "doc_id long, token_ids array<int>")
    assert [(r["doc_id"], r["decoded"] and bytes(r["decoded"])) for r in byte_pairs.decode_ids(rows, ranks).orderBy("doc_id").collect()] == [
        (1, None), (2, b""), (3, None), (4, None), (5, b"a")]
    assert byte_pairs.encode_texts(rows.selectExpr("doc_id", "'' AS text").limit(0), ranks).count() == 0
