"""Packing: exact round trip of the token ids, sequence limits and little padding."""

import os
import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from tickstream.llm.packing import best_fit, pack_documents


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def odd_texts():
    rng = random.Random(3)
    signs = ["it's", "I'LL", " ", "  ", "\n", "\n\n ", "\t", "\xe9", "e\u0301", "\xdf12", "3.5kg", "!!", "a_b", "__x", "$$the", "\xa0",
             "\u3000", "\x1c", "\u6f22\u5b57", "\U0001f642", "\xbd", "<|endoftext|>", "'s", " 're", "...", "don't.\n"]
    return [None, "", " ", "plain words here", "x" * 5000, "word " * 30_000, "a  <|endoftext|>  b<|endoftext|><|endoftext|",
            *("".join(rng.choice(signs) for _ in range(rng.randint(1, 60))) for _ in range(300))]


def test_every_id_lies_in_one_piece_and_one_place(documents, encode):
    texts = odd_texts()
    table = documents([(i if i else None, text) for i, text in enumerate(texts)]).withColumnRenamed("n_chars", "offset")
    rows = pack_documents(table, length=256, keep_ids=True).collect()
    ids, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: r.start):
        assert r.start == len(ids[r.doc_id]) and r.length == len(r.ids) <= 256
        ids[r.doc_id] += r.ids
        sequences[r.sequence_id].append((r.offset, r.length))
    assert {i or 0: x for i, x in ids.items()} == {i: encode(text) for i, text in enumerate(texts)}
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256
    total = sum(map(len, ids.values()))
    assert len(sequences) <= total / 256 * 1.01 + 1


def test_best_fit_takes_the_tightest_window():
    lengths = sorted((random.Random(1).randint(1, 50) for _ in range(500)), reverse=True)
    windows, offsets = best_fit(lengths, 50)
    room = []
    for length, window, offset in zip(lengths, windows, offsets, strict=True):
        fitting = [r for r in room if r >= length]
        if fitting:
            assert room[window] == min(fitting)
        else:
            assert window == len(room)
            room.append(50)
        assert offset == 50 - room[window]
        room[window] -= length


def test_no_documents(documents):
    assert pack_documents(documents([])).count() == 0
