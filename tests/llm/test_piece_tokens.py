import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from retailscope.llm.piece_tokens import PieceTokenizer, differing_texts, encode_texts, merge_by_score, vocabulary_file

MODEL = vocabulary_file(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def tokenizer():
    return PieceTokenizer(MODEL)


def test_best_score_merges_first_and_the_leftmost_of_equal_ones():
    assert merge_by_score(list("aaa"), {"aa": 0.0}) == ["aa", "a"]
    assert merge_by_score(list("abc"), {"ab": 2.0, "bc": 1.0, "abc": 3.0}) == ["abc"]
    assert merge_by_score(list("abcd"), {"ab": 2.0, "bc": 1.0}) == ["a", "bc", "d"]
    assert merge_by_score([], {}) == []


def test_ids_and_texts_equal_those_of_the_library(library, tokenizer):
    rng = random.Random(11)
    alphabet = ["a", "B", "é", "漢", "😀", "7", ",", " ", " ", "  ", "\n", "\t", " ", "▁", "the", " the", "ing", "<s>", "<0x0A>", "<unk>", "\x00", "́", "\r"]
    texts = ["", " ", "  ", "   a", "a   ", "▁", "<s> </s>"]
    texts += ["".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(4000)]
    for text in texts:
        ids = library.encode(text)
        assert tokenizer.encode(text).tolist() == ids, repr(text)
        assert tokenizer.decode(ids) == library.decode(ids), repr(text)


def test_any_ids_decode_as_in_the_library(library, tokenizer):
    rng = random.Random(12)
    few = [0, *range(3, 259), 259, 28705, 264, 1000]
    for _ in range(3000):
        ids = [1] * rng.randint(0, 1) + rng.choices(few, k=rng.randint(0, 12)) + [2] * rng.randint(0, 1)
        assert tokenizer.decode(ids) == library.decode(ids), ids


def test_very_long_texts_without_spaces(library, tokenizer):
    rng = random.Random(13)
    for text in ("x" * 100_000, " " * 50_000 + "a", "".join(rng.choices("abcde漢字", k=200_000))):
        assert tokenizer.encode(text).tolist() == library.encode(text)


def test_every_row_is_encoded(spark, sf001):
    rows = [(1, "a b c"), (2, None), (3, ""), (3, ""), (None, "x  y")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS ids", "'z' AS decoded")
    found = {(r.doc_id, r.decoded): len(r.ids) for r in encode_texts(documents, MODEL).collect()}
    assert found == {(1, "a b c"): 3, (2, ""): 0, (3, ""): 0, (None, "x  y"): 3}
    assert encode_texts(documents, MODEL).count() == 5
    assert encode_texts(documents.limit(0), MODEL).count() == 0
    stored = spark.read.parquet(f"{sf001}/documents.parquet")
    assert differing_texts(stored, MODEL).count() == 0
