import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from retailscope.llm.piece_tokens import vocabulary_file
from retailscope.llm.queries import aligned_tokens
from retailscope.llm.token_alignment import align_texts, link_scores, overlaps, ranks

FOLDER = os.environ["TOKENIZER_DIR"]
#: Characters that stand for bytes 0 to 255 in the entries of a byte-level vocabulary.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_OF = {chr(b): b for b in PRINTABLE} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}


@pytest.fixture(scope="module")
def tokenize():
    """(id, bytes) of each token of a text in both vocabularies, by the vocabularies' own libraries."""
    byte_pairs = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    byte_pairs.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=vocabulary_file(FOLDER))

    def both(text):
        a = byte_pairs.encode(" " + text, add_special_tokens=False).ids
        b = pieces.encode(text)
        in_b = [bytes([int(p[1:-1], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(pieces.id_to_piece, b))]
        return [(i, bytes(BYTE_OF[c] for c in byte_pairs.id_to_token(i))) for i in a], list(zip(b, in_b))

    return both


def with_ends(tokens):
    at, found = 0, []
    for i, content in tokens:
        found.append((i, at, at + len(content)))
        at += len(content)
    return found


def brute_force(text, tokenize):
    """Numbers of tokens, groups as text, and links of one text."""
    a, b = tokenize(text or "")
    if not text or not b"".join(x for _, x in a) == b"".join(x for _, x in b) == b" " + text.encode():
        return 0, 0, "", []
    a, b = with_ends(a), with_ends(b)
    groups, start = [], 0
    for end in sorted({e for *_, e in a} & {e for *_, e in b}):
        groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b)))
        start = end
    links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
    return len(a), len(b), ";".join(groups), links


def test_galloping_finds_what_a_scan_finds():
    rng = random.Random(5)
    for length in [20] * 300 + [3000] * 3:
        a, b = ([*sorted(rng.sample(range(1, length), rng.randint(0, length // 2))), length] for _ in "ab")
        in_a, in_b, own, other = (x.tolist() for x in overlaps(np.array(a), np.array(b)))
        assert list(zip(in_a, in_b)) == [(i, b.index(x)) for i, x in enumerate(a) if x in b]
        ranges = [list(zip([0, *x], x)) for x in (a, b)]
        if length < 100:
            assert sorted(zip(own, other)) == [(i, j) for i, (s, e) in enumerate(ranges[0]) for j, (t, f) in enumerate(ranges[1]) if s < f and t < e]
        short = np.array(sorted(rng.choices(range(length + 2), k=length // 3)), dtype=np.int64)
        assert ranks(short, np.array(b)).tolist() == np.searchsorted(b, short).tolist()


def test_alignment_equals_a_brute_force_one(spark, tokenize):
    rng = random.Random(6)
    alphabet = ["a", "Be", "é", "漢", "😀", "'s", "70", ",", " ", " ", " ", "  ", "\n", "\t", " ", "the", "ing", "<s>", "<|endoftext|>", "<0x0A>", "\x1c"]
    texts = [None, "", " ", "  ", " a", "a ", "a ▁ b", "x" * 5000, "plain words of a text", "plain words of a text"]
    texts += ["".join(rng.choices(alphabet, k=rng.randint(1, 50))) for _ in range(600)]
    expected = [brute_force(text, tokenize) for text in texts]
    counts = Counter(link for *_, links in expected for link in links)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    rows = [(i if i else None, text) for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS groups", "1 AS row")
    aligned = align_texts(documents, FOLDER).cache()
    for frequent_pairs in (10**6, 20, 0):
        scores = {r.row: (r.n_best, r.count_sum) for r in link_scores(aligned, frequent_pairs).collect()}
        for r in aligned.collect():
            n_a, n_b, groups, links = expected[r.doc_id or 0]
            assert (r.n_a, r.n_b, r.groups, r.n_links) == (n_a, n_b, groups, len(links)), repr(texts[r.doc_id or 0])
            assert r.n_groups == (groups.count(";") + 1 if groups else 0)
            best = sum(counts[link] == highest[link[1]] for link in links)
            assert scores.get(r.row, (0, 0)) == (best, sum(counts[link] for link in links))
    aligned.unpersist()


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert link_scores(align_texts(none, FOLDER)).count() == 0


def test_digests_of_stored_documents(spark, sf001, tokenize):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for r in aligned_tokens(spark, sf001).collect():
        n_a, n_b, groups, links = brute_force(texts[r.doc_id], tokenize) if len(texts[r.doc_id] or "") < 2000 else (r.n_a, r.n_b, None, None)
        assert (r.n_a, r.n_b) == (n_a, n_b)
        if groups:
            assert r.groups_sha256 == hashlib.sha256(groups.encode()).hexdigest() and r.n_links == len(links)
