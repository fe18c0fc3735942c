"""SentencePiece encoding that keeps the place of every piece in the original text.

The model's normaliser replaces the longest entry of its compiled character
map that the text continues with, and each byte it writes remembers the byte
it came from.  Pieces lie end to end in the normalised text, so their
lengths and that record give the span of original bytes behind each piece.

A piece never holds a space after another letter, so no merge crosses the
start of a word: words are encoded by themselves and remembered.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edscoring.llm.words import BoundedCache
from edscoring.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
#: Longer words are encoded anew each time.
REMEMBERED_LETTERS = 64

_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_CROSSING = re.compile(f"[^{SPACE}]{SPACE}")


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of the fields of a protocol-buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = number()
        if tag & 7 == 0:
            yield tag >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or number()
            yield tag >> 3, message[at : at + size]
            at += size


class CharacterMap:
    """Longest-prefix replacement through a compiled map: a double-array trie and its texts."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.texts = compiled[4 + size :]

    def longest(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """Length of the longest entry that ``text`` continues with, and what replaces it."""
        if not self.units:
            return None
        found, unit, node = None, self.units[0], 0
        node ^= (unit >> 10) << ((unit & 512) >> 6)
        for at in range(start, len(text)):
            node ^= text[at]
            unit = self.units[node]
            if unit & 0x800000FF != text[at]:
                break
            node ^= (unit >> 10) << ((unit & 512) >> 6)
            if unit >> 8 & 1:
                place = self.units[node] & 0x7FFFFFFF
                found = at + 1 - start, self.texts[place : self.texts.index(b"\0", place)]
        return found


class Normaliser:
    """The model's normalisation, with the original byte behind every byte written."""

    def __init__(self, model: bytes):
        spec = next((v for k, v in _fields(model) if k == 3), b"")
        values = {2: b"", 3: 1, 4: 1, 5: 1} | dict(_fields(spec))
        self.map = CharacterMap(values[2])
        self.prefix, self.squeeze, self.escape = bool(values[3]), bool(values[4]), bool(values[5])
        self.space = (SPACE if self.escape else " ").encode()

    def normalise(self, text: str) -> tuple[bytes, np.ndarray]:
        """Normalised bytes and their origins; a last origin is the end of what was read."""
        source = text.encode()
        if not self.map.units and not self.squeeze:
            return self._spaces_only(source)
        written, origins, at = bytearray(), [], 0
        pieces = []
        while at < len(source):
            size, new = self.map.longest(source, at) or (0, b"")
            if not size:
                size = 1 + sum(source[at] >= limit for limit in (0xC0, 0xE0, 0xF0))
                new = source[at : at + size]
            pieces.append((at, new))
            at += size
        end = at
        if self.squeeze:
            while pieces and not pieces[0][1].strip(b" "):
                pieces.pop(0)
            while pieces and not pieces[-1][1].strip(b" "):
                end = pieces.pop()[0]
        if pieces and self.prefix:
            written += self.space
            origins += [pieces[0][0]] * len(self.space)
        after_space = self.squeeze
        for at, new in pieces:
            for byte in new.lstrip(b" ") if after_space else new:
                if byte == 32:
                    if self.squeeze and written.endswith(self.space):
                        continue
                    written += self.space
                    origins += [at] * len(self.space)
                else:
                    written.append(byte)
                    origins.append(at)
            after_space = self.squeeze and written.endswith(self.space)
        while self.squeeze and written.endswith(self.space) and len(written) > len(self.space):
            end = origins[-1]
            del written[-len(self.space) :], origins[-len(self.space) :]
        return bytes(written), np.array([*origins, end], np.int64)

    def _spaces_only(self, source: bytes) -> tuple[bytes, np.ndarray]:
        prefix = self.space if source and self.prefix else b""
        sizes = np.where(np.frombuffer(source, np.uint8) == 32, len(self.space), 1)
        origins = np.repeat(np.arange(len(source)), sizes)
        return (
            prefix + source.replace(b" ", self.space),
            np.concatenate([np.zeros(len(prefix), np.int64), origins, [len(source)]]),
        )


class PieceCodec:
    """Encodes texts exactly as the library does, and maps pieces to original bytes."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        with open(path, "rb") as file:
            self.normaliser = Normaliser(file.read())
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.by_word = (
            self.normaliser.prefix
            and not self.normaliser.squeeze
            and not self.normaliser.map.units
            and not any(map(_CROSSING.search, pieces))
        )
        self.sizes = np.array(
            [1 if self.model.is_byte(i) else len(p.encode()) for i, p in enumerate(pieces)], np.int64
        )
        self.unknown = self.model.unk_id()
        self.space_id = self.model.piece_to_id(SPACE)
        self.words = BoundedCache(self._encode_word)

    def _encode_word(self, word: str) -> bytes:
        # The library puts a space before what it encodes, which stands for the first one here.
        ids = self.model.encode(word[1:]) if len(word) > 1 else [self.space_id]
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text`` without begin and end."""
        if not self.by_word:
            return np.array(self.model.encode(text), "<u4")
        if not text:
            return np.empty(0, "<u4")
        words = _WORD.findall(SPACE + text.replace(" ", SPACE))
        if len(max(words, key=len)) <= REMEMBERED_LETTERS:
            parts = map(self.words.__getitem__, words)
        else:
            parts = (self.words[w] if len(w) <= REMEMBERED_LETTERS else self._encode_word(w) for w in words)
        return np.frombuffer(b"".join(parts), "<u4")

    def spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First original byte of every piece, and the byte after its last."""
        sizes = self.sizes[ids]
        if self.unknown in ids:
            pieces = self.model.encode(text, out_type=str)
            sizes = np.array([1 if self.model.is_byte(int(i)) else len(p.encode()) for i, p in zip(ids, pieces)])
        _, origins = self.normaliser.normalise(text)
        ends = np.cumsum(sizes)
        return origins[ends - sizes], origins[ends]


    def encode_marked(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids with begin and end, which are empty spans, and the first and last byte of each."""
        inner = self.encode(text)
        starts, ends = self.spans(text, inner)
        size = len(text.encode())
        ids = np.concatenate([[self.model.bos_id()], inner, [self.model.eos_id()]]).astype("<u4")
        return ids, np.concatenate([[0], starts, [size]]), np.concatenate([[0], ends, [size]])


@functools.lru_cache(maxsize=1)
def codec_of(path: str) -> PieceCodec:
    """One codec for all tasks that a worker process runs, with what it remembers."""
    return PieceCodec(path)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*rows, np.empty(0, np.int32)]).astype(np.int32))


def encode_texts(text: Column, model_path: str) -> Column:
    """Struct of ``ids`` with begin and end, their ``offsets`` and the ``decoded`` text.

    Id k stands for the original bytes from ``offsets[k]`` to
    ``offsets[k + 1]``.  A null text is encoded as the empty one.
    """

    @F.arrow_udf("struct<ids array<int>, offsets array<int>, decoded string>")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_of(model_path)
        for column in columns:
            all_ids, all_offsets, decoded = [], [], []
            for value in column:
                text = value.as_py() or ""
                ids, starts, ends = codec.encode_marked(text)
                all_ids.append(ids)
                all_offsets.append(np.append(starts, ends[-1]))
                decoded.append(codec.model.decode(ids.tolist()))
            yield pa.StructArray.from_arrays(
                [_lists(all_ids), _lists(all_offsets), pa.array(decoded, pa.string())], names=["ids", "offsets", "decoded"]
            )

    return encode(text)


def digest_texts(text: Column, model_path: str) -> Column:
    """Struct of digests of both directions, which need far less room than the ids."""
    kinds = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string(), "covered_bytes": pa.int64()}

    @F.arrow_udf("struct<n_tokens bigint, ids_sha256 string, decoded_sha256 string, covered_bytes bigint>")
    def digest(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_of(model_path)
        for column in columns:
            rows = []
            for value in column:
                ids, starts, ends = codec.encode_marked(value.as_py() or "")
                decoded = codec.model.decode(ids.tolist())
                digests = (hashlib.sha256(x).hexdigest() for x in (ids.tobytes(), decoded.encode()))
                rows.append((len(ids), *digests, int((ends - starts).sum())))
            columns_of = list(zip(*rows)) or [[]] * len(kinds)
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns_of, kinds.values())], names=list(kinds))

    return digest(text)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def encoding_digests(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Encode and decode every text, and return digests of both directions.

    Returns ``doc_id``, ``n_tokens`` (begin and end included),
    ``ids_sha256``, ``decoded_sha256`` and ``covered_bytes``, the original
    bytes behind all pieces.  A null text counts as empty: two ids.
    """
    found = digest_texts(F.col("text"), model_path or default_model())
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def document_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Encoding digests of the whole ``documents`` table."""
    return encoding_digests(read_table(spark, root, "documents"))
