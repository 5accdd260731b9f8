"""Packed sequences: every id once, no gaps, little padding."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from postpulse.llm.packing import LINES, WordIds, corpus_packing, pack, packing_patterns, token_pieces

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs TOKENIZER_DIR")


def check_layout(rows, capacity):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    return sum(r.length for r in rows) / (len(sequences) * capacity)


def test_corpus_ids_and_layout(spark, corpus, sf_small):
    rows = corpus_packing(spark, sf_small).collect()
    assert check_layout(rows, 2048) > 0.95
    tokenizer = Tokenizer.from_file(TOKENIZER)
    got = {(r.doc_id, r.start): r for r in rows}
    assert len(got) == len(rows)
    for doc_id, text in corpus.select("doc_id", "text").collect():
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [1]
        for k in range(0, len(ids), 2048):
            r = got.pop((doc_id, k))
            piece = np.array(ids[k:k + 2048], "<u4")
            assert (r.length, r.doc_tokens, r.ids_crc32) == (len(piece), len(ids), zlib.crc32(piece.tobytes()))
    assert not got


def test_odd_texts(frame):
    rows = [(1, None), (2, ""), (3, " \x1c a\x1db  c\xa0d <|endoftext|> it's ΣΑΣ é"), (4, "ab " * 5000), (4, "ab " * 5000)]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces = token_pieces(frame(rows), TOKENIZER).collect()
    ids = defaultdict(bytes)
    for r in sorted(pieces, key=lambda r: r.start):
        ids[r.doc_id] += r.ids
    for i, text in rows[:3]:
        assert ids[i] == np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4").tobytes()
    packed = pack(token_pieces(frame(rows), TOKENIZER).drop("ids")).collect()
    assert len(packed) == len(pieces)
    check_layout(packed, 2048)
    assert pack(token_pieces(frame([]), TOKENIZER)).count() == 0


def test_patterns_place_every_length():
    histogram = {n: 1 + n * 7 % 50 for n in range(1, 2049)}
    placed = defaultdict(int)
    for count, pattern in packing_patterns(histogram, 2048):
        assert count > 0 and sum(pattern) <= 2048
        for n in pattern:
            placed[n] += count
    assert placed == histogram


def test_words_are_encoded_many_at_a_time_with_their_own_ids():
    """A call for each word would cost more than its ids. The words are made up, some with marks that combine or stand for a token."""
    odd = ["", "\u0301a", "e\u0301", "<|endoftext|>", "<|startoftext|>x", "a\tb", "a\rb", "x\x85y", "\0", "'s", "\u0130", "\u1100", "\u1161"]
    words = odd + [f"word{n}!" for n in range(2 * LINES)] + odd[::-1]
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = WordIds(file.read())
    plain = Tokenizer.from_file(TOKENIZER)

    class Counted:
        texts = 0

        def encode_batch_fast(self, texts, **options):
            self.texts += len(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    tokenizer, encoder.tokenizer = encoder.tokenizer, Counted()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(words)] == [plain.encode(w, add_special_tokens=False).ids for w in words]
    assert encoder.tokenizer.texts == 3
    assert encoder.encode([]) == []
