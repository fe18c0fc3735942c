"""Token ids on disk as compressed planes.

A file holds the ids of consecutive documents in blocks of equal size.  Each
block is transposed: first the lowest byte (or bit) of every id, then the
next one, so that bytes that resemble each other stand together, and every
plane is compressed by itself with Zstandard.  After the planes follow an
index of their places, the documents' ids and token counts, both as Arrow
streams, and the two streams' sizes.  A reader can fetch any block, or only
some planes of it, without reading the rest.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edscoring.llm.files import new_file, open_file
from edscoring.llm.ordered import in_buckets
from edscoring.llm.stored import bound_batches, stored
from edscoring.llm.words import BoundedCache
from edscoring.session import run_folder
from edscoring.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
BLOCK_IDS = 1 << 16
#: A file is closed after the document that reaches this many ids.
FILE_IDS = 1 << 26

#: Words that a worker process remembers, and cuts of texts with other white space than single spaces.
REMEMBERED = 700_000
REMEMBERED_CUTS = 200_000
#: New words that one call of the library encodes.
LEARNED_TOGETHER = 500
#: How the vocabulary writes a space.
SPACE = "Ġ"

#: How the vocabulary's tokenizer cuts a text before it merges bytes.
_CUTS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


class TokenEncoder:
    """Ids of texts by the tokenizers library, which sees every distinct word once.

    No cut holds a space that follows another character, unless white space
    follows too.  Texts are therefore split at spaces, and the ids of what
    stands between them are remembered.  Each distinct word of a batch of texts
    is looked up once.  A call of the library costs more than a word, so many
    new words go into one; a token that begins with a space then begins a word.
    """

    def __init__(self, path: str):
        import tokenizers

        # Spark already has a task for each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = tokenizers.Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.width = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        tokens = self.tokenizer.get_vocab()
        self.opens_word = np.zeros(max(tokens.values()) + 1, bool)
        self.opens_word[[number for token, number in tokens.items() if token.startswith(SPACE)]] = True
        self.cuts = BoundedCache(self._encode, REMEMBERED_CUTS)
        self.words = BoundedCache(lambda word: self._encode(f" {word}"), REMEMBERED)

    def _ids(self, text: str) -> np.ndarray:
        # Unlike encode(), this doesn't work out where in the text each token stands.
        (found,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found.ids, self.width)

    def _encode(self, text: str) -> bytes:
        return self._ids(text).tobytes()

    def _encode_cuts(self, text: str) -> bytes:
        return b"".join(map(self.cuts.__getitem__, _CUTS.findall(text)))

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of ``words``, none of which is empty or begins with white space."""
        ids = self._ids("".join([f" {word}" for word in words]))
        starts = np.flatnonzero(self.opens_word[ids])
        if len(starts) == len(words):
            found, places = ids.tobytes(), [*(starts * ids.itemsize).tolist(), ids.nbytes]
            self.words.update(zip(words, [found[a:b] for a, b in zip(places, places[1:])]))

    def _word_ids(self, words: list[str]) -> list[bytes | None]:
        """Ids of each of the distinct ``words`` after a space; none if that space belongs to other white space."""
        if len(self.words) >= REMEMBERED:
            self.words.clear()
        found = [*map(self.words.get, words)]
        new = [k for k, ids in enumerate(found) if ids is None and words[k] and not words[k][0].isspace()]
        for first in range(0, len(new), LEARNED_TOGETHER):
            places = new[first : first + LEARNED_TOGETHER]
            self._learn([words[k] for k in places])
            for k in places:
                found[k] = self.words[words[k]]
        return found

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """The ids of each of ``texts``, none of which is null."""
        special = np.zeros(len(texts), bool)
        for token in self.special:
            special |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        parts = pc.split_pattern(pc.if_else(pa.array(special), "", texts), " ")
        words, starts = parts.flatten(), parts.offsets.to_numpy()
        firsts = [self._encode_cuts(first) for first in words.take(parts.offsets[:-1]).to_pylist()]
        words = words.dictionary_encode()
        ids = self._word_ids(words.dictionary.to_pylist())
        # No space stands before the first word of a text.
        places = words.indices.to_numpy().copy()
        places[starts[:-1]] = len(ids) + np.arange(len(texts))
        words = pa.array(ids + firsts, pa.binary()).take(pa.array(places))
        encoded = pc.binary_join(pa.ListArray.from_arrays(parts.offsets, words), b"")
        # A text is null now if one of its words is.
        apart = special | encoded.is_null().to_numpy(zero_copy_only=False)
        if apart.any():
            rest = [
                self._encode(texts[k].as_py()) if special[k] else self._encode_cuts(texts[k].as_py())
                for k in np.flatnonzero(apart).tolist()
            ]
            encoded = pc.replace_with_mask(encoded, pa.array(apart), pa.array(rest, pa.binary()))
        return encoded

    def encode(self, text: str) -> bytes:
        return self.encode_all(pa.array([text]))[0].as_py()


@functools.lru_cache(maxsize=1)
def encoder_of(path: str) -> TokenEncoder:
    """One encoder for all tasks that a worker process runs, with what it remembers."""
    return TokenEncoder(path)


def _encoder(path: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(path)
        end = pa.scalar(np.array([END_ID], encoder.width).tobytes())
        for batch in batches:
            ids = pc.binary_join_element_wise(encoder.encode_all(batch.column(2).fill_null("")), end, b"")
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), ids], names=["bucket", "doc_id", "ids"])

    return encode


def transpose(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """Byte or bit planes of ``ids``, the lowest first."""
    planes = ids.view(np.uint8).reshape(len(ids), -1).T
    if bits:
        rows = np.unpackbits(np.ascontiguousarray(planes.T), axis=1, bitorder="little")
        planes = np.packbits(rows.T, axis=1, bitorder="little")
    return [p.tobytes() for p in planes]


def restore(planes: list[bytes], count: int, width: str, bits: bool = False) -> np.ndarray:
    """Undo ``transpose`` for ``count`` ids."""
    rows = np.stack([np.frombuffer(p, np.uint8) for p in planes])
    if bits:
        rows = np.packbits(np.unpackbits(rows, axis=1, count=count, bitorder="little").T, axis=1, bitorder="little").T
    return np.ascontiguousarray(rows.T).view(width).reshape(count)


def _stream(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


class PlaneWriter:
    """Writes one file; ids wait until a block is full."""

    def __init__(self, out, width: str, bits: bool = False):
        self.out, self.width, self.bits = out, width, bits
        self.press = zstandard.ZstdCompressor(level=3)
        self.waiting, self.waiting_bytes = [], 0
        self.docs, self.counts, self.index = [], [], []
        self.at = self.total = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        size = np.dtype(self.width).itemsize
        self.docs.append(doc_id)
        self.counts.append(len(ids) // size)
        self.total += self.counts[-1]
        self.waiting.append(ids)
        self.waiting_bytes += len(ids)
        if self.waiting_bytes >= BLOCK_IDS * size:
            self._write(BLOCK_IDS)

    def _write(self, least: int) -> None:
        ids = np.frombuffer(b"".join(self.waiting), self.width)
        first = 0
        while len(ids) - first >= least and first < len(ids):
            block = ids[first : first + BLOCK_IDS]
            for plane in transpose(block, self.bits):
                pressed = self.press.compress(plane)
                self.out.write(pressed)
                self.index.append((self.at, len(pressed), len(block)))
                self.at += len(pressed)
            first += len(block)
        self.waiting = [ids[first:].tobytes()]
        self.waiting_bytes = len(self.waiting[0])

    def close(self) -> None:
        self._write(1)
        columns = list(zip(*self.index)) or [[], [], []]
        index = pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("offset", "bytes", "ids"), columns)})
        index = index.replace_schema_metadata({"width": self.width, "bits": str(int(self.bits))})
        docs = pa.table({"doc_id": pa.array(self.docs, pa.int64()), "ids": pa.array(self.counts, pa.int64())})
        streams = [_stream(index), _stream(docs)]
        self.out.write(b"".join(streams))
        self.out.write(np.array([len(s) for s in streams], "<u8").tobytes())


def read_planes(source) -> Iterator[tuple[int | None, np.ndarray]]:
    """Documents of one file with their ids, in the order written, a block at a time."""
    end = source.size() - 16
    source.seek(end)
    sizes = np.frombuffer(source.read(16), "<u8").astype(int)
    source.seek(end - sizes.sum())
    index, docs = (pa.ipc.open_stream(source.read(int(s))).read_all() for s in sizes)
    width, bits = index.schema.metadata[b"width"].decode(), index.schema.metadata[b"bits"] == b"1"
    planes = np.dtype(width).itemsize * (8 if bits else 1)
    press, places = zstandard.ZstdDecompressor(), index.to_pylist()
    block, following = np.empty(0, width), 0
    for doc_id, count in zip(docs["doc_id"].to_pylist(), docs["ids"].to_pylist()):
        parts = []
        while count > len(block):
            parts.append(block)
            count -= len(block)
            found = places[following : following + planes]
            source.seek(found[0]["offset"])
            pressed = [source.read(p["bytes"]) for p in found]
            block = restore([press.decompress(p) for p in pressed], found[0]["ids"], width, bits)
            following += planes
        parts.append(block[:count])
        block = block[count:]
        yield doc_id, np.concatenate(parts)


def _writer(folder: str, width: str, bits: bool):
    names = ["first_id", "path", "n_ids"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (tuple(x.as_py() for x in row) for batch in batches for row in zip(*batch.columns))
        row = next(rows, None)
        while row:
            bucket, first, _ = row
            with new_file(folder, ".planes") as (path, out):
                writer = PlaneWriter(out, width, bits)
                while row and row[0] == bucket and writer.total < FILE_IDS:
                    writer.add(*row[1:])
                    row = next(rows, None)
                writer.close()
            columns = [pa.array([first], pa.int64()), pa.array([path]), pa.array([writer.total], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return write


def write_token_files(docs: DataFrame, folder: str, vocabulary: str | None = None, bits: bool = False) -> DataFrame:
    """Encode every text, close it with id 0 and write all ids in ascending ``doc_id`` order.

    Returns a row for each file: ``first_id``, ``path``, ``n_ids`` and
    ``start``, the ids in all files before it.  Null ids come first, a null
    text has only the closing id, and no rows give no files.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    encoded = (
        in_buckets(texts)
        .select("bucket", "doc_id", "text")
        .mapInArrow(_encoder(path), "bucket double, doc_id bigint, ids binary")
    )
    files = stored(
        encoded.repartition("bucket")
        .sortWithinPartitions("bucket", "doc_id")
        .mapInArrow(_writer(folder, encoder_of(path).width, bits), "first_id bigint, path string, n_ids bigint"),
        "token_files",
    )
    # One row for each file, so a single ordered window holds them.
    before = Window.orderBy(F.asc_nulls_first("first_id"), "path").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.to_pylist():
            start, rows = file["start"], []
            with open_file(file["path"]) as source:
                for doc_id, ids in read_planes(source):
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(files: DataFrame) -> DataFrame:
    """Read files back: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document."""
    columns = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    files = stored(files.select("path", "start"), "file_places")
    return files.repartition(max(1, files.count())).mapInArrow(_read_files, columns)


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the token files of the whole ``documents`` table and read them back."""
    bound_batches(spark)
    folder = run_folder(spark, "token_planes")
    return read_token_files(write_token_files(read_table(spark, root, "documents"), folder))
