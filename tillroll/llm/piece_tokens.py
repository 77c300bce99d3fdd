"""SentencePiece models run by the ``tokenizers`` library.

The model file is a protocol buffer.  From it come the normaliser, the marker
that stands for a blank, the pieces with their scores, and the byte pieces for
characters that no piece holds.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Regex, Tokenizer, models, normalizers

from .word_cache import WordTokens

BLANK = "▁"
_BYTE, _CONTROL = 6, 3
_UNIGRAM, _BPE = 1, 2
_CHUNKS = re.compile(f"{BLANK}+[^{BLANK}]*")
_TEXTS_TOGETHER = 256


def parsed(model: bytes) -> sentencepiece_model_pb2.ModelProto:
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    return proto


def normaliser(proto: sentencepiece_model_pb2.ModelProto) -> normalizers.Normalizer:
    """The model's character map and treatment of blanks, with blanks as BLANK."""
    spec, steps = proto.normalizer_spec, []
    if spec.precompiled_charsmap:
        steps.append(normalizers.Precompiled(spec.precompiled_charsmap))
    if spec.remove_extra_whitespaces:
        steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    if spec.add_dummy_prefix:
        steps.append(normalizers.Prepend(BLANK))
    return normalizers.Sequence([*steps, normalizers.Replace(" ", BLANK)])


def tokenizer(proto: sentencepiece_model_pb2.ModelProto) -> Tokenizer:
    """A tokenizer with the model's pieces: unigram scores as they are, or, for a
    byte-pair model, the merges that its scores rank."""
    pieces, unknown = [p.piece for p in proto.pieces], proto.trainer_spec.unk_id
    if proto.trainer_spec.model_type == _UNIGRAM:
        model = models.Unigram([(p.piece, p.score) for p in proto.pieces], unk_id=unknown, byte_fallback=proto.trainer_spec.byte_fallback)
    elif proto.trainer_spec.model_type == _BPE:
        number = {p: i for i, p in enumerate(pieces)}
        merges = []
        for p in proto.pieces:
            if p.type not in (_BYTE, _CONTROL):
                cuts = [(p.piece[:k], p.piece[k:]) for k in range(1, len(p.piece))]
                merges += [(-p.score, number[a], number[b], a, b) for a, b in cuts if a in number and b in number]
        model = models.BPE(number, [m[3:] for m in sorted(merges)], unk_token=pieces[unknown], fuse_unk=True, byte_fallback=proto.trainer_spec.byte_fallback)
    else:
        raise ValueError("only unigram and byte-pair models are supported")
    out = Tokenizer(model)
    out.normalizer = normaliser(proto)
    return out


class PieceCodec:
    """Encodes and decodes batches of texts as the model's own library does."""

    def __init__(self, model: bytes):
        proto = parsed(model)
        self.whole = tokenizer(proto)
        self.normal, self.whole_pieces = self.whole.normalizer, Tokenizer(self.whole.model)
        # If no piece has a blank after another character, tokens never cross the blanks before a word.
        self.by_word = proto.normalizer_spec.add_dummy_prefix and not any(BLANK in p.piece.lstrip(BLANK) for p in proto.pieces)
        plain = not proto.normalizer_spec.precompiled_charsmap and not proto.normalizer_spec.remove_extra_whitespaces
        self.simple = plain and self.by_word
        self.prefix = proto.normalizer_spec.add_dummy_prefix
        self.words = WordTokens(lambda words: [e.ids for e in self.whole_pieces.encode_batch_fast([BLANK + w for w in words], add_special_tokens=False)])
        hidden = (_CONTROL,)
        self.bytes = [b"" if p.type in hidden else bytes([int(p.piece[3:5], 16)]) if p.type == _BYTE else p.piece.replace(BLANK, " ").encode() for p in proto.pieces]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts and each text's number of ids."""
        if not self.by_word:
            ids = [e.ids for e in self.whole.encode_batch_fast(texts, add_special_tokens=False)]
            return np.array([i for x in ids for i in x], np.uint32), np.array([len(x) for x in ids], np.int64)
        return self.words([self._split(t) for t in texts])

    def _split(self, text: str) -> list[str]:
        """Words with the blanks before them, each without its first one."""
        if self.simple and text and "  " not in text and BLANK not in text and text[0] != " " != text[-1]:
            return text.split(" ")
        marked = (BLANK + text.replace(" ", BLANK) if text else "") if self.simple else self.normal.normalize_str(text)
        return [c[1:] for c in _CHUNKS.findall(marked)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that form no character become U+FFFD."""
        text = b"".join(map(self.bytes.__getitem__, ids.tolist())).decode(errors="replace")
        return text[1:] if self.prefix and text[:1] == " " else text


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    """One codec per worker, so that later tasks find the words of earlier ones."""
    return PieceCodec(model)


def encode_and_verify(docs: DataFrame, model: bytes, threads: int | None = None) -> DataFrame:
    """Encodes every whole text, and compares the ids with those of the model's own library.

    Returns ``doc_id``, ``n_tokens``, ``ids_crc32`` (of the ids as little-endian
    unsigned 32-bit integers), ``same_ids`` (equal to the library's) and
    ``round_trip`` (decoding gives the text back).  Null texts count as empty
    and have no tokens.  Batches are encoded by ``threads`` threads, by default as
    many as a task has cores.
    """
    threads = threads or int(docs.sparkSession.conf.get("spark.task.cpus", "1"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.update(TOKENIZERS_PARALLELISM=str(threads > 1).lower(), RAYON_NUM_THREADS=str(threads))
        codec, library = _codec(model), SentencePieceProcessor(model_proto=model)
        for batch in batches:
            for i in range(0, batch.num_rows, _TEXTS_TOGETHER):
                few = batch.slice(i, _TEXTS_TOGETHER)
                texts = few.column(1).to_pylist()
                ids, counts = codec.encode(texts)
                each = np.split(ids, np.cumsum(counts)[:-1])
                same = [len(a) == len(b) and np.array_equal(a, b) for a, b in zip(each, library.encode(texts, num_threads=threads))]
                back = [codec.decode(a) == t for a, t in zip(each, texts)]
                crcs = [zlib.crc32(a.astype("<u4").tobytes()) for a in each]
                yield pa.RecordBatch.from_arrays([few.column(0), pa.array(counts), pa.array(crcs, pa.int64()), pa.array(same, pa.bool_()), pa.array(back, pa.bool_())],
                                                 ["doc_id", "n_tokens", "ids_crc32", "same_ids", "round_trip"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long, ids_crc32 long, same_ids boolean, round_trip boolean")
