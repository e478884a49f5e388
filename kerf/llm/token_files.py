"""Token files: one zstandard frame per document, found through a seek table at the end.

Layout, in the order of the file:

* per document a zstandard frame of its ids as little-endian unsigned 32-bit
  integers (a document of over 2**28 tokens takes several frames);
* a skippable frame with the document id of each frame (signed 64-bit);
* a skippable frame in zstandard's seekable format: per frame the compressed
  and decompressed size and a checksum of the decompressed bytes (the low 32
  bits of their XXH64), then the number of frames, a flag byte and a magic
  number.

Any zstandard tool can decompress a file as a whole, and ``TokenFile``
decompresses only the documents that are asked for.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerf.llm.batches import pieces
from kerf.llm.tokens import byte_level_encoder
from kerf.session import new_location

FRAME_TOKENS = 1 << 28
_SKIPPABLE, _TABLE, _SEEKABLE, _CHECKSUMS = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1, 0x80
_ENTRY = np.dtype([("compressed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])


def open_path(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it, for a URI or an absolute path."""
    return fs.FileSystem.from_uri(path)


class TokenFileWriter:
    """Write documents one after another; ``close`` adds the index and the seek table."""

    def __init__(self, path: str):
        system, name = open_path(path)
        system.create_dir(name.rpartition("/")[0], recursive=True)
        self._out, self._compress = system.open_output_stream(name, compression=None), zstandard.ZstdCompressor().compress
        self._keys: list[int] = []
        self._frames: list[tuple[int, int, int]] = []

    def write(self, doc_id: int, ids: np.ndarray) -> None:
        for start in range(0, max(len(ids), 1), FRAME_TOKENS):
            plain = ids[start:start + FRAME_TOKENS].astype("<u4").tobytes()
            frame = self._compress(plain)
            self._out.write(frame)
            self._keys.append(doc_id)
            self._frames.append((len(frame), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))

    def close(self) -> None:
        keys, table = np.array(self._keys, "<i8").tobytes(), np.array(self._frames, _ENTRY).tobytes()
        self._out.write(struct.pack("<II", _SKIPPABLE, len(keys)) + keys)
        self._out.write(struct.pack("<II", _TABLE, len(table) + 9) + table + struct.pack("<IBI", len(self._frames), _CHECKSUMS, _SEEKABLE))
        self._out.close()


class TokenFile:
    """Read documents of a token file; only their own frames are read and decompressed."""

    def __init__(self, path: str):
        system, name = open_path(path)
        self._path, self._in = path, system.open_input_file(name)
        size = self._in.size()
        n, flags, magic = struct.unpack("<IBI", self._in.read_at(9, size - 9))
        if magic != _SEEKABLE or flags != _CHECKSUMS:
            raise ValueError(f"{path} has no seek table")
        at = size - 9 - n * _ENTRY.itemsize
        self._table = np.frombuffer(self._in.read_at(n * _ENTRY.itemsize, at), _ENTRY)
        self._keys = np.frombuffer(self._in.read_at(8 * n, at - 8 - 8 * n), "<i8")
        self._starts = np.concatenate(([0], np.cumsum(self._table["compressed"], dtype=np.int64)))
        self._decompress = zstandard.ZstdDecompressor().decompress

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_: object) -> None:
        self._in.close()

    @property
    def doc_ids(self) -> np.ndarray:
        """The documents in the file, in its order."""
        return self._keys[np.insert(self._keys[1:] != self._keys[:-1], 0, True)] if len(self._keys) else self._keys

    def ids(self, doc_id: int) -> np.ndarray:
        """The token ids of one document; the file must be in ascending order of document ids."""
        first, last = np.searchsorted(self._keys, doc_id), np.searchsorted(self._keys, doc_id, side="right")
        if first == last:
            raise KeyError(doc_id)
        return np.concatenate([self._frame(k) for k in range(first, last)])

    def _frame(self, k: int) -> np.ndarray:
        sizes = self._table[k]
        plain = self._decompress(self._in.read_at(int(sizes["compressed"]), int(self._starts[k])), max_output_size=int(sizes["plain"]))
        if len(plain) != sizes["plain"] or xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != sizes["checksum"]:
            raise ValueError(f"frame {k} of {self._path} is damaged")
        return np.frombuffer(plain, "<u4")


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, *, end_id: int = 0) -> DataFrame:
    """Write the ids of whole documents in ascending order of doc_id (unique, a long).

    Each document is encoded without added special tokens and ends with
    ``end_id``; a null text counts as empty.  Returns per file: path,
    first_id, start (ids in the files before it), n_tokens.  The files that
    the result names are the valid ones: a repeated task writes a file of its
    own and its first attempt is never named.  An empty table makes no file.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, out, first, total = byte_level_encoder(tokenizer), None, None, 0
        path = f"{folder}/{uuid.uuid4().hex}.tokens.zst"
        for batch in batches:
            for part in pieces(batch):
                keys = part.column("doc_id").to_pylist()
                for key, ids in zip(keys, encode(part.column("text").cast(pa.binary()).to_pylist()), strict=True):
                    if out is None:
                        out, first = TokenFileWriter(path), key
                    out.write(key, np.append(ids, np.uint32(end_id)))
                    total += len(ids) + 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([first], pa.int64()), pa.array([total], pa.int64())],
                                             ["path", "first_id", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    files = (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
             .mapInArrow(write, "path string, first_id long, n_tokens long").checkpoint())
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", "first_id", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"), "n_tokens")


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document in token files (path, start): doc_id, start, n_tokens, ids_crc32, read from the files.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                with TokenFile(path) as file:
                    keys = file.doc_ids
                    ids = [(len(x), zlib.crc32(x.tobytes())) for x in map(file.ids, keys.tolist())]
                lengths, sums = np.array(ids, dtype=np.int64).reshape(-1, 2).T
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(start + np.cumsum(lengths) - lengths), pa.array(lengths), pa.array(sums)],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    rows = files.select("path", "start").repartition(max(1, files.count()))
    return rows.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def store_tokens(docs: DataFrame, tokenizer: str, folder: str | None = None, *, end_id: int = 0) -> DataFrame:
    """Write the documents' token files to a shared ``folder`` and return what is read back from them.

    See ``write_token_files`` and ``read_token_files``.  Without a folder, a
    new one is made in the session's shared checkpoint folder.
    """
    folder = folder or new_location(docs.sparkSession, "tokens")
    return read_token_files(write_token_files(docs, tokenizer, folder, end_id=end_id))
