import os
import random
import struct

from tokenizers import Tokenizer

from courtbase.llm import packing
from courtbase.llm.word_pieces import WordEncoder
from tests.llm.rows import ODD, prose, table


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_id_lies_in_one_gapless_piece(spark):
    texts = [*ODD, *((10 + i, prose(i, 10 + i * 37)) for i in range(60)), (99, "It's <|endoftext|> A\x1cB 12½ ΑΣ́ don't")]
    rows = packing.pack_documents(table(spark, texts).coalesce(2), vocabulary()).collect()
    tokenizer = Tokenizer.from_file(vocabulary())
    expected = sorted(
        (i or -1, tuple([*tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END_ID])) for i, t in texts
    )
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append(r)
    for pieces in sequences.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at and r.length > 0 and len(r.tokens) == 4 * r.length
            at += r.length
        assert at <= packing.WINDOW and at & (at - 1) == 0
    joined, part = [], []
    for r in sorted(rows, key=lambda r: (r.doc_id or -1, r.start)):
        part += struct.unpack(f"<{r.length}I", r.tokens)
        if len(part) == r.doc_tokens:
            joined.append(((r.doc_id or -1), tuple(part)))
            part = []
    unique = [x for x in expected if x[0] != 4]
    assert sorted(x for x in joined if x[0] != 4) == unique


def test_ids_of_random_signs_are_the_tokenisers():
    draw = random.Random(6)
    signs = ["İ", "AL", "ß", "é", "e\u0301", ".", ",", " ", "'s", "12", "Σ", "ǅ", "字", "\x1c", "\n", "<|endoftext|>", "½", "ſ", "…"]
    texts = ["".join(draw.choices(signs, k=draw.randint(1, 7))) for _ in range(20_000)]
    encoder, tokenizer = WordEncoder(vocabulary()), Tokenizer.from_file(vocabulary())
    for text, expected in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False), strict=True):
        assert encoder.encode(text) == struct.pack(f"<{len(expected.ids)}I", *expected.ids), text


def test_level_has_the_smallest_sum_of_squares():
    packer = packing.Packer(0, window=16)
    packer.counts[[3, 5, 8, 12]] = [2, 1, 3, 1]
    for length in range(1, 16):
        sums = {}
        for level in (0, 3, 5, 8, 12):
            counts = packer.counts.copy()
            if level + length <= 16:
                counts[level] -= level > 0
                counts[level + length] += level + length < 16
                sums[level] = int((counts**2).sum())
        assert sums[packer.level_for(length)] == min(sums.values())


def test_few_open_windows():
    packer = packing.Packer(0, window=100, open_windows=5)
    for i in range(500):
        packer.add(i, bytes(4 * 60))
        assert packer.n_open <= 6
    packer.finish()
    assert sum(r[2] for r in packer.done) == 500 * 60


def test_empty_table(spark):
    assert packing.pack_documents(table(spark, []), vocabulary()).count() == 0
