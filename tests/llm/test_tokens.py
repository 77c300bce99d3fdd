"""Token files, SentencePiece parity and the token coder: exact round trips."""

from __future__ import annotations

import os
import zlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillroll.llm import piece_tokens, token_files
from tillroll.llm.token_coder import _Contexts, decode_block, encode_block
from tillroll.session import new_work_dir

from .rows import corpus, prose, table

FOLDER = Path(os.environ["TOKENIZER_DIR"])
ODD = [" lead", "tail ", "a  b   c", "\n\n x\ty\r\n", "▁a▁ b", "it's 'tis", "e\u0301 \u0301x", "<|endoftext|> <s> </s>", "日本語テキスト", "😀😀 ok", "\u00a0\u2003x\x1cy", "A" * 3000, "."]


@given(st.lists(st.integers(0, 30), max_size=300), st.sampled_from([31, 50_000]))
@settings(max_examples=40, deadline=None)
def test_coder_round_trip(ids, vocabulary):
    assert decode_block(encode_block(np.array(ids, np.uint32), vocabulary)).tolist() == ids


def test_predictions_are_mixed():
    """Made-up ids in a loop: an id's share is the sum of what the three predictions give it."""
    known, loop = _Contexts(40), np.tile([5, 9, 5, 7], 200)
    for i in range(0, 700, 50):
        known.learn(loop[i:i + 50], loop[i + 1:i + 51], loop[i + 2:i + 52])
    every, at = np.arange(40), lambda v: np.full(40, v)
    for two, one in ((7, 9), (9, 9), (0, 39)):
        seen = (at(two), at(one), at(known.look(np.array([9]), np.array([5]))[2][0]))
        start, *parts = known.shares(every, *seen)
        size = sum(parts)
        assert (start == np.cumsum(size) - size).all() and size.sum() == known.total
        for place in (start, start + size - 1, start + size // 2):
            assert (known.find(place, *seen) == every).all()
        assert all((p > 0).sum() == n for p, n in zip(parts, (1, 1, 40)))
    # After 9, 5 comes 7, which only order 2 knows.
    two, one, state = known.look(np.array([9]), np.array([5]))
    start, *parts = known.shares(np.array([7]), two, one, state)
    assert two[0] == 7 and parts[0][0] > 0.8 * known.total


def test_coder_learns_and_notices_damage():
    rng = np.random.default_rng(1)
    ids = np.concatenate([np.tile(rng.integers(0, 49_000, 50), 600), rng.integers(0, 49_000, 5000)])
    block = encode_block(ids, 49_408)
    assert (decode_block(block) == ids).all() and len(block) < 1.2 * len(ids)
    for at in (3, 30, len(block) // 2, len(block) - 1):
        broken = bytearray(block)
        broken[at] ^= 1
        with pytest.raises(ValueError):
            decode_block(bytes(broken))


def test_token_files_hold_the_tokenizers_ids(spark, monkeypatch):
    rows = corpus() + [(300 + i, t) for i, t in enumerate(ODD)] + [(None, "no id"), (7, "again")]
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 5000)
    source = (FOLDER / "word_bpe_49k.json").read_text()
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(table(spark, rows), path, source, end_id=1)
    own = Tokenizer.from_str(source)
    want = sorted((i or -1, *own.encode(t or "", add_special_tokens=False).ids, 1) for i, t in rows)
    got = sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: r.start)
    assert sorted((r.doc_id or -1, *r.ids) for r in got) == want
    assert [r.doc_id or -1 for r in got] == sorted(i or -1 for i, _ in rows)
    assert [r.start for r in got] == np.cumsum([0, *(len(r.ids) for r in got)])[:-1].tolist()
    crcs = {r.start: (r.n_tokens, r.ids_crc32) for r in token_files.token_digests(spark, path).collect()}
    assert crcs == {r.start: (len(r.ids), zlib.crc32(np.array(r.ids, "<u4").tobytes())) for r in got}
    empty = new_work_dir(spark, "token-files")
    token_files.write_token_files(table(spark, []), empty, source)
    assert token_files.token_digests(spark, empty).count() == 0


def test_pieces_equal_the_librarys(spark):
    model = (FOLDER / "piece_bpe_32k.model").read_bytes()
    rows = corpus() + [(300 + i, t) for i, t in enumerate(ODD)] + [(None, "no id")]
    got = piece_tokens.encode_and_verify(table(spark, rows), model).collect()
    library = SentencePieceProcessor(model_proto=model)
    texts = {i: t or "" for i, t in rows}
    assert len(got) == len(rows) and all(r.same_ids for r in got), [texts[r.doc_id] for r in got if not r.same_ids]
    assert all(r.round_trip for r in got if "▁" not in texts[r.doc_id])
    assert {r.doc_id: r.n_tokens for r in got} == {i: len(library.encode(t)) for i, t in texts.items()}


def test_whole_texts_and_unigram_models():
    """A made-up unigram model with a character that only its byte pieces cover."""
    proto = piece_tokens.parsed(b"")
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback, proto.trainer_spec.unk_id = 1, True, 0
    proto.normalizer_spec.name = "identity"
    proto.normalizer_spec.remove_extra_whitespaces = True
    for piece, score, kind in [("<unk>", 0, 2), *((f"<0x{i:02X}>", 0, 6) for i in range(256)), ("▁", -3, 1), ("a", -4, 1), ("b", -4, 1), ("▁ab", -2, 1), ("ab▁a", -9, 1)]:
        proto.pieces.add(piece=piece, score=score, type=kind)
    model = proto.SerializeToString()
    codec, library = piece_tokens.PieceCodec(model), SentencePieceProcessor(model_proto=model)
    for text in ("ab ab", "  ab   a ", "aéb", ""):
        assert codec.encode([text])[0].tolist() == library.encode(text), text


def test_very_long_text(spark):
    model = (FOLDER / "piece_bpe_32k.model").read_bytes()
    assert piece_tokens.encode_and_verify(table(spark, [(1, prose(1, 60_000))]), model).first().same_ids
