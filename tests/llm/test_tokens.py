"""Token files and packing: exact round trips with the tokenizers library."""

from __future__ import annotations

import os
import random
import uuid
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from leadlens.llm import entropy
from leadlens.llm.packing import best_fit, complete, pack_documents
from leadlens.llm.tables import new_folder
from leadlens.llm.token_files import read_tokens, write_tokens
from leadlens.llm.tokens import encoder, tokenizer_definition


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_by_word_encoding_equals_the_whole(name):
    draw, library = random.Random(3), Tokenizer.from_file(_path(name))
    parts = ["a", "Word", "b,", "it's", "\n", " ", "  ", "\t", ".", "\x1c", "é", "\xa0", "12", "!", "Été", "\n", "'S", "<|endoftext|>"]
    encode = encoder(tokenizer_definition(_path(name)))
    for text in ["", *("".join(draw.choices(parts, k=12)) for _ in range(3000))]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encode(text), np.uint32).tolist() == ids, repr(text)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_every_letter_before_a_mark_keeps_its_ids(name):
    library, encode = Tokenizer.from_file(_path(name)), encoder(tokenizer_definition(_path(name)))
    letters = [c for c in map(chr, range(0x2FA20)) if c.isalpha() and not 0x3400 <= ord(c) < 0xD7A4]
    texts = [f"x{c}{mark} {c}{mark}b {c}e{c}" for c, mark in zip(letters, ",.;:!?" * len(letters), strict=False)]
    for text, found in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(encode(text), np.uint32).tolist() == found.ids, repr(text)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_very_many_lines_without_blanks(name):
    text = "\n".join(f"line{k % 700}" if k % 3 else "word," for k in range(100_000))
    ids = Tokenizer.from_file(_path(name)).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder(tokenizer_definition(_path(name)))(text), np.uint32).tolist() == ids


@pytest.mark.parametrize(("name", "n"), [("word_bpe_49k.json", 3), ("byte_bpe_50k.json", 4)])
def test_added_tokens_in_a_text_keep_their_ids(name, n):
    text = "a <|endoftext|> b"
    ids = Tokenizer.from_file(_path(name)).encode(text, add_special_tokens=False).ids
    assert len(ids) == n and np.frombuffer(encoder(tokenizer_definition(_path(name)))(text), np.uint32).tolist() == ids


@pytest.mark.parametrize("n", [1, 7, 3000, entropy.STRETCH + 5])
def test_coder_gives_symbols_back_and_starts_at_checkpoints(n):
    symbols = np.minimum(np.random.default_rng(n).zipf(1.4, n), 40_000).astype(np.uint32)
    table = entropy.Table.of(symbols)
    block, slots = entropy.encode(symbols, table), table.symbols()
    assert (entropy.decode(block, table, slots) == symbols).all()
    last = len(block.offsets) - 1
    assert (entropy.decode(block, table, slots, range(last, last + 1)) == symbols[last * entropy.STRETCH :]).all()


def test_damage_is_noticed():
    symbols = np.random.default_rng(1).integers(0, 500, 5000).astype(np.uint32)
    table = entropy.Table.of(symbols)
    block = entropy.encode(symbols, table)
    broken = block._replace(payload=bytes([block.payload[0] ^ 1]) + block.payload[1:])
    with pytest.raises(ValueError, match="damaged"):
        entropy.decode(broken, table, table.symbols())


def test_files_hold_all_documents_in_order(spark, odd_documents, no_documents):
    path, library = new_folder(spark, f"test-{uuid.uuid4().hex}"), Tokenizer.from_file(_path("word_bpe_49k.json"))
    write_tokens(odd_documents, path, _path("word_bpe_49k.json"), end_id=2)
    found = read_tokens(spark, path).orderBy("start").collect()
    texts = sorted(odd_documents.select("doc_id", "text").collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    assert [r.doc_id for r in found] == [r.doc_id for r in texts]
    assert [r.ids for r in found] == [library.encode(r.text or "", add_special_tokens=False).ids + [2] for r in texts]
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found[:-1])]).tolist()
    empty = new_folder(spark, "test-empty")
    write_tokens(no_documents, empty, _path("word_bpe_49k.json"), end_id=2)
    assert read_tokens(spark, empty).count() == 0


def test_packing_has_no_gaps_and_few_sequences(odd_documents, no_documents):
    found = pack_documents(odd_documents, _path("byte_bpe_50k.json"), end_id=0, capacity=256).collect()
    ends: dict[int, int] = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256 and len(ends) <= -(-sum(ends.values()) // 256) + 1
    assert {r.length for r in found if r.piece > 0} == {256}
    assert pack_documents(no_documents, _path("byte_bpe_50k.json"), end_id=0).count() == 0


def test_search_beats_best_fit():
    # two of 6, 4 and 5, 5 fill sequences of 10 only together
    assert sum(n for _, n in complete({6: 2, 4: 2, 5: 2}, 10)) == 3
    draw = random.Random(1)
    lengths = Counter(draw.randint(25, 50) for _ in range(300))
    plan = complete(lengths, 100)
    assert sum(n for _, n in plan) < sum(n for _, n in best_fit(lengths, 100))
    packed = Counter()
    for pattern, n in plan:
        assert sum(pattern) <= 100
        packed.update({length: n * pattern.count(length) for length in set(pattern)})
    assert packed == lengths


def _fewest(lengths, capacity):
    """The least number of sequences, by trying every place for every piece."""
    best = len(lengths)

    def place(k, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if k == len(lengths):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= lengths[k]}:
            rest = list(rooms)
            rest.remove(room)
            place(k + 1, [*rest, room - lengths[k]])
        place(k + 1, [*rooms, capacity - lengths[k]])

    place(0, [])
    return best


def test_small_plans_are_the_best_there_are():
    for seed in range(60):
        draw = random.Random(seed)
        lengths = sorted((draw.randint(3, 30) for _ in range(10)), reverse=True)
        assert sum(n for _, n in complete(Counter(lengths), 40)) == _fewest(lengths, 40), lengths


def test_pieces_that_fill_all_sequences_need_few_more():
    draw, lengths = random.Random(1), []
    while len(lengths) < 900:
        a, b = draw.randint(513, 1000), draw.randint(513, 1000)
        if 512 < 2048 - a - b < 1024:
            lengths += [a, b, 2048 - a - b]
    assert 300 <= sum(n for _, n in complete(Counter(lengths), 2048)) <= 303
