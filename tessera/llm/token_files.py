"""Token files in directly addressable codes.

Ids are split into chunks of eight bits. The first level holds every id's lowest
chunk; a bitmap marks the ids that go on, and the next level holds only theirs.
A directory of running counts over each bitmap gives an id's place on the next
level, so any token is read by itself, without decoding a block.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tessera.llm.files import read_file, write_file
from tessera.llm.tokenize import tokenizer_file, word_tokenizer
from tessera.session import materialize, scratch_path
from tessera.sources.tables import read_table

MAGIC = b"TOKDAC1\n"
#: Bits of a bitmap between two entries of its directory.
STRIDE = 512
#: Tokens after which a file is closed.
FILE_TOKENS = 2_000_000
TEXTS_AT_ONCE = 256
#: Stands for a missing id in a file.
NO_ID = (1 << 63) - 1


class TokenFile:
    """``doc_ids`` and ``starts`` say which document begins where; ``starts`` has
    one more entry, the number of tokens."""

    def __init__(self, doc_ids: np.ndarray, starts: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        self.doc_ids, self.starts, self.levels = doc_ids, starts, levels

    @classmethod
    def of(cls, doc_ids: list[int], documents: list[np.ndarray]) -> "TokenFile":
        """Encode documents' ids (unsigned 32-bit)."""
        rest = np.concatenate(documents) if documents else np.zeros(0, np.uint32)
        starts = np.concatenate([[0], np.cumsum([len(d) for d in documents])]).astype(np.int64)
        levels = []
        while len(rest):
            further = rest >> 8
            goes_on = further != 0
            levels.append(cls._level((rest & 255).astype(np.uint8), np.packbits(goes_on, bitorder="little")))
            rest = further[goes_on]
        return cls(np.array(doc_ids, np.int64), starts, levels)

    @staticmethod
    def _level(chunks: np.ndarray, bitmap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        padded = np.pad(bitmap, (0, -len(bitmap) % (STRIDE // 8)))
        ones = np.bitwise_count(padded).reshape(-1, STRIDE // 8).sum(axis=1, dtype=np.int64)
        return chunks, bitmap, np.concatenate([[0], np.cumsum(ones)[:-1]]).astype(np.uint32)

    def token(self, i: int) -> int:
        """The token at position ``i``, by one look at each level it reaches."""
        value, shift = 0, 0
        for chunks, bitmap, directory in self.levels:
            value |= int(chunks[i]) << shift
            if not bitmap[i >> 3] >> (i & 7) & 1:
                break
            block = i // STRIDE
            before = bitmap[block * STRIDE // 8:i >> 3]
            within = int(np.bitwise_count(before).sum()) + (int(bitmap[i >> 3]) & ((1 << (i & 7)) - 1)).bit_count()
            i, shift = int(directory[block]) + within, shift + 8
        return value

    def tokens(self) -> np.ndarray:
        """All tokens in order."""
        values = np.zeros(0, np.uint32)
        for chunks, bitmap, _ in reversed(self.levels):
            level = chunks.astype(np.uint32)
            level[np.unpackbits(bitmap, count=len(chunks), bitorder="little").astype(bool)] |= values << np.uint32(8)
            values = level
        return values

    def to_bytes(self) -> bytes:
        parts = [MAGIC, struct.pack("<qq", len(self.doc_ids), len(self.levels)), self.doc_ids.tobytes(), self.starts.tobytes()]
        for chunks, bitmap, directory in self.levels:
            parts += [struct.pack("<q", len(chunks)), chunks.tobytes(), bitmap.tobytes(), directory.tobytes()]
        return b"".join(parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> "TokenFile":
        if data[:8] != MAGIC:
            raise ValueError("not a token file")
        at = 8

        def take(kind: str, n: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(data, kind, n, at)
            at += found.nbytes
            return found

        n_docs, n_levels = take("<i8", 2)
        doc_ids, starts, levels = take("<i8", n_docs), take("<i8", n_docs + 1), []
        for _ in range(n_levels):
            n = int(take("<i8", 1)[0])
            levels.append((take("u1", n), take("u1", -(-n // 8)), take("<u4", -(-n // STRIDE))))
        return cls(doc_ids, starts, levels)


def write_token_files(docs: DataFrame, id_col: str, text_col: str, definition: str, folder: str) -> DataFrame:
    """Encode every text and write token files in ascending id order under
    ``folder``. Returns a row for each file: name, its place in the order (part,
    number) and its tokens. Null texts count as empty. Rows that share an id follow
    each other by text; those without one come last. An empty table writes no file."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encoder = TaskContext.get().partitionId(), word_tokenizer(definition)
        ids, tokens, held, files = [], [], 0, []

        def close() -> None:
            nonlocal ids, tokens, held
            name = f"tokens-{part:06d}-{len(files):06d}.dac"
            write_file(f"{folder}/{name}", TokenFile.of(ids, tokens).to_bytes())
            files.append({"name": name, "part": part, "number": len(files), "n_tokens": held})
            ids, tokens, held = [], [], 0

        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(start, TEXTS_AT_ONCE)
                for doc_id, encoded in zip(some.column(0).to_pylist(), encoder.encode(some.column(1).to_pylist())):
                    ids.append(doc_id)
                    tokens.append(np.frombuffer(encoded, "<u4"))
                    held += len(tokens[-1])
                    if held >= FILE_TOKENS:
                        close()
        if ids:
            close()
        yield pa.RecordBatch.from_pylist(files, pa.schema(
            [("name", pa.string()), ("part", pa.int32()), ("number", pa.int32()), ("n_tokens", pa.int64())]))

    # Texts without an id are dealt out by their hash, so that many of them don't meet in one task.
    spread = F.when(F.col(id_col).isNull(), F.xxhash64(text_col))
    ordered = (docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_col).alias("text"), spread.alias("spread"))
               .repartitionByRange("id", "spread").sortWithinPartitions("id", "spread", "text").select("id", "text"))
    return materialize(ordered.mapInArrow(write, "name string, part int, number int, n_tokens long"), "token-file-list")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Documents found in the listed files: doc_id, start (tokens of all documents
    before it), n_tokens and the CRC-32 of its ids."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file = TokenFile.from_bytes(read_file(f"{folder}/{name}"))
                tokens, starts = file.tokens().astype("<u4"), file.starts
                crcs = [zlib.crc32(tokens[a:b]) for a, b in zip(starts[:-1], starts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.doc_ids, mask=file.doc_ids == NO_ID), pa.array(starts[:-1] + base), pa.array(np.diff(starts)), pa.array(crcs, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row for each file: the running total is over a short list.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("name", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))
    spread = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(spread, "name").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenize_documents(spark: SparkSession, data_dir: str, tokenizer: str = "byte_bpe_50k.json",
                       tokenizer_dir: str | None = None, folder: str | None = None) -> DataFrame:
    """Write every document's tokens to files and list the documents as read back from them."""
    folder = folder or scratch_path(spark, "tokens")
    files = write_token_files(read_table(spark, data_dir, "documents"), "doc_id", "text",
                              tokenizer_file(tokenizer, tokenizer_dir), folder)
    return read_token_files(files, folder)
