"""Encoding, token files and packing against the tokenizer libraries themselves."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor, SentencePieceTrainer

from loanmart.llm import packing, sentencepieces, tokenfile
from loanmart.llm.wordpieces import Encoder, encoder, word_tokenizer

SCHEMA = "doc_id long, text string, source string, ids string, row long"
#: Made up: short, empty, null, long and repeated texts, with columns that clash with the operators' own.
ROWS = [
    (5, "One short text, with signs!", "a", "x", 1),
    (2, None, "a", "x", 1),
    (9, "", None, None, None),
    (7, "word " * 5000, "b", "x", 1),
    (3, "Ünïcode 日本 🙂 \x1c don't", None, "x", 1),
    (3, "Ünïcode 日本 🙂 \x1c don't", None, "x", 1),
] + [(100 + k, f"text number {k} of the large source " * (k % 7), "big", "x", k) for k in range(60)]


def expected_ids(text, end):
    return np.array([*encoder(word_tokenizer()).tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_packing_covers_every_id_once_and_fills_windows(spark):
    pieces = packing.checked_pieces(packing.pack(spark.createDataFrame(ROWS, SCHEMA), word_tokenizer(), window=64, packet=16)).collect()
    covered = {}
    for piece in pieces:
        ids = next(expected_ids(r[1], 1) for r in ROWS if r[0] == piece.doc_id)
        assert piece.doc_tokens == len(ids)
        part = ids[piece.start : piece.start + piece.length]
        assert zlib.crc32(part.tobytes()) == piece.ids_crc32
        covered.setdefault(piece.doc_id, []).extend(range(piece.start, piece.start + piece.length))
    for doc, text, *_ in ROWS:
        copies = sum(r[0] == doc for r in ROWS)
        assert sorted(covered[doc]) == sorted(list(range(len(expected_ids(text, 1)))) * copies)
    sequences = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == sequences.get(piece.sequence_id, 0)
        sequences[piece.sequence_id] = piece.offset + piece.length
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(length == 64 for number, length in sequences.items() if number < len(sequences) - 1)


def test_packing_keeps_target_proportions_while_both_sources_last(spark):
    rows = [(k, "one two three four five six seven", "a" if k % 2 else "b", "", 0) for k in range(2000)]
    pieces = packing.pack(spark.createDataFrame(rows, SCHEMA), word_tokenizer(), window=256, packet=8, shares={"a": 0.75, "b": 0.25}).collect()
    early = [p for p in pieces if p.sequence_id < 30]
    for first in range(0, 30, 3):
        window = [p for p in early if first <= p.sequence_id < first + 3]
        share = sum(p.length for p in window if p.source == "a") / sum(p.length for p in window)
        assert abs(share - 0.75) < 0.05


def test_token_file_round_trip(spark, tmp_path):
    tokenfile.write_token_file(spark.createDataFrame(ROWS, SCHEMA), f"{tmp_path}/file", word_tokenizer())
    found = sorted(tokenfile.read_token_file(spark, f"{tmp_path}/file").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted(r[0] for r in ROWS)
    start = 0
    for row in found:
        ids = expected_ids(next(r[1] for r in ROWS if r[0] == row.doc_id), 2)
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(ids), ids.tobytes())
        start += len(ids)


@pytest.mark.parametrize("bits", [1, 7, 12, 16, 17, 31, 32])
def test_bit_packing_reads_any_stretch(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001, dtype=np.uint64).astype(np.uint32)
    payload = tokenfile.packed_bits(ids, bits)
    assert len(payload) == (1001 * bits + 7) // 8
    for start, stop in [(0, 1001), (3, 4), (500, 777), (1000, 1001), (5, 5)]:
        assert np.array_equal(tokenfile.unpacked_bits(payload, bits, start, stop), ids[start:stop])


def test_sentencepieces_equal_the_library():
    model = sentencepieces.piece_model()
    tool, library = sentencepieces.piece_encoder(model), SentencePieceProcessor(model_file=model)
    rng = random.Random(4)
    parts = [*" ab.,\n\té日🙂x▁12!?-_", "  ", "   ", "the", "ing", "ation", "\x00", "²."]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 15))) for _ in range(3000)]
    # Words longer than a batch takes together, between short ones.
    texts += ["".join(rng.choice("abeiste日") for _ in range(length)) + " the end" for length in (499, 500, 501, 3000)]
    ids, ends = tool.encode(pa.array(texts))
    for text, a, b in zip(texts, ends, ends[1:]):
        assert ids[a:b].tolist() == library.encode(text)
        assert tool.decode(ids[a:b].tolist()) == library.decode(library.encode(text))


def test_unigram_models_give_the_likeliest_pieces(tmp_path):
    rng = random.Random(5)
    words = ["".join(rng.choice(["ab", "cde", "a", "e", "fgh", "bc"]) for _ in range(rng.randint(1, 5))) for _ in range(300)]
    lines = [" ".join(rng.choices(words, k=12)) for _ in range(500)]
    SentencePieceTrainer.train(
        sentence_iterator=iter(lines), model_prefix=f"{tmp_path}/unigram", model_type="unigram", vocab_size=400, byte_fallback=True,
        normalization_rule_name="identity", remove_extra_whitespaces=False, hard_vocab_limit=False, minloglevel=2,
    )
    tool, library = (make(f"{tmp_path}/unigram.model") for make in (sentencepieces.PieceEncoder, lambda x: SentencePieceProcessor(model_file=x)))
    texts = [*lines[:200], "", "abé cde  日本", *("".join(rng.choices("abcdefgh z", k=20)) for _ in range(300))]
    ids, ends = tool.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == library.encode(texts)


def test_sentencepiece_operator_on_odd_rows(spark):
    model = sentencepieces.piece_model()
    found = sentencepieces.decode_pieces(sentencepieces.encode_pieces(spark.createDataFrame(ROWS, SCHEMA), model), model).collect()
    texts = {r[0]: r[1] or "" for r in ROWS}
    assert len(found) == len(ROWS) and all(row.text == texts[row.doc_id] for row in found)


def test_empty_tables(spark, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    assert packing.pack(empty, word_tokenizer()).count() == 0
    tokenfile.write_token_file(empty, f"{tmp_path}/none", word_tokenizer())
    assert tokenfile.read_token_file(spark, f"{tmp_path}/none").count() == 0
    assert sentencepieces.encode_pieces(empty, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).count() == 0


def test_every_letter_before_every_sign_is_encoded_as_the_library_does():
    tool = Encoder(word_tokenizer())
    letters = [chr(c) for c in range(0x41, 0x20000) if chr(c).isalpha() and not 0x4E00 <= c < 0x9FFF and not 0xAC00 <= c < 0xD7A4]
    texts = [f"{c}{sign}" for c in letters for sign in ".,!?"] + [f"Ab{c}c {c}{c}'s 1{c}" for c in letters]
    want = [x.ids for x in tool.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    for begin in range(0, len(texts), 20_000):
        ids, ends = tool.encode(pa.array(texts[begin : begin + 20_000]))
        found = [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])]
        assert found == want[begin : begin + 20_000]
