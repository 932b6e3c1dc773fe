"""Binary files of token ids in document order, and their reader.

Texts are sorted by document id over all partitions, encoded with a
``tokenizers`` file, closed by an end id, and written as 64-bit words in
Simple-8b coding (``word_packing``). A file is a row of sections, each with

- a head of ``HEAD`` words: the format's mark, then the numbers of documents,
  ids, blocks and data words,
- the document ids and their numbers of ids, with a word of null flags before,
- the number of data words of each block, then the data words.

The manifest gives the files in order with their numbers of ids, so a reader
knows where each file starts in the whole sequence.

Null texts count as empty and have only the end id. Documents without an id come
first; documents with equal ids stay side by side. An empty table gives no rows.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition

from inboxlens.llm import files, word_packing
from inboxlens.llm.columnar import pieces
from inboxlens.llm.text_parts import PartTokens

FORMAT = "packed_token_ids"
MARK = int.from_bytes(b"TOKENS8B", "little")
HEAD = 5
COLUMNS = ["doc_id", "start", "n_tokens", "ids_crc32", "ids"]


@lru_cache(maxsize=2)
def part_tokens(tokenizer_file: str) -> PartTokens:
    """Tokens by parts for a tokenizer whose splitting rule drops white space."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file)
    joined = np.ones((256, 256), bool)
    plain = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    split = lambda text: tokenizer.pre_tokenizer.pre_tokenize_str(plain(text))
    for a in range(33, 127):
        joined[a, [9, 10, 11, 12, 13, 32]] = False
        for b in range(33, 127):
            joined[a, b] = len(split(chr(a) + chr(b))) == 1
    joined[128:, [9, 10, 11, 12, 13, 32]] = False
    for token in tokenizer.get_added_tokens_decoder().values():  # found in the text before it is split
        held = token.content.encode()
        joined[list(held[:-1]), list(held[1:])] = True
    encode = getattr(tokenizer, "encode_batch_fast", tokenizer.encode_batch)
    return PartTokens(joined, lambda parts: [e.ids for e in encode(parts, add_special_tokens=False)])


def section(doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray) -> bytes:
    """One section of a file."""
    words, blocks = word_packing.pack(ids)
    known = doc_ids.is_valid().to_numpy(zero_copy_only=False).astype("<i8")
    head = np.array([MARK, len(counts), len(ids), len(blocks), len(words)], "<u8")
    parts = [head, known, doc_ids.fill_null(0).to_numpy().astype("<i8"), counts.astype("<i8"), blocks.astype("<i8")]
    return b"".join(p.tobytes() for p in (*parts, words.astype("<u8")))


def read_sections(file) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Document ids, token ids and numbers of ids of each section."""
    numbers = lambda n, kind: np.frombuffer(file.read(8 * n), kind)
    while len(head := numbers(HEAD, "<u8")):
        mark, docs, count, blocks, size = map(int, head)
        if mark != MARK:
            raise ValueError("not a file of packed token ids, or a damaged one")
        known, doc_ids, counts = numbers(docs, "<i8"), numbers(docs, "<i8"), numbers(docs, "<i8")
        lengths = numbers(blocks, "<i8")
        yield pa.array(doc_ids, mask=known == 0), word_packing.unpack(numbers(size, "<u8"), lengths, count), counts


class TokenWriter(DataSourceArrowWriter):
    """Encodes sorted texts and writes one file for each task."""

    def __init__(self, options: dict):
        self.folder = options["path"]
        self.tokenizer_file = options["tokenizer"]
        self.end_id = int(options["end_id"])

    def write(self, iterator: Iterator[pa.RecordBatch]) -> files.WrittenFile:
        store, path = files.opened(self.folder)
        store.create_dir(path, recursive=True)
        partition, name = files.new_name(".s8b")
        total = 0
        with store.open_output_stream(f"{path}/{name}") as out:
            for batch in iterator:
                for piece in pieces(batch):
                    own, bounds = part_tokens(self.tokenizer_file).encode(piece.column("text"))
                    counts = np.diff(bounds) + 1
                    ids = np.insert(own, bounds[1:], self.end_id)
                    out.write(section(piece.column("doc_id"), ids, counts))
                    total += len(ids)
        return files.WrittenFile(partition, name, total)

    def commit(self, messages: list[files.WrittenFile | None]) -> None:
        files.write_manifest(self.folder, [m for m in messages if m is not None])


class TokenFile(InputPartition):
    def __init__(self, name: str, start: int):
        self.name = name
        self.start = start


class TokenReader(DataSourceReader):
    """One partition for each file; a row for each document."""

    def __init__(self, options: dict):
        self.folder = options["path"]
        self.with_ids = options.get("ids", "true") == "true"

    def partitions(self) -> list[TokenFile]:
        out, start = [], 0
        for file in files.read_manifest(self.folder):
            out.append(TokenFile(file.name, start))
            start += file.items
        return out

    def read(self, partition: TokenFile) -> Iterator[pa.RecordBatch]:
        store, path = files.opened(self.folder)
        start = partition.start
        with store.open_input_stream(f"{path}/{partition.name}", buffer_size=1 << 20) as file:
            for doc_ids, ids, counts in read_sections(file):
                bounds = np.concatenate([[0], np.cumsum(counts)])
                data = ids.astype("<u4")
                sums = [zlib.crc32(data[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                columns = [doc_ids, pa.array(start + bounds[:-1]), pa.array(counts), pa.array(sums, pa.int64())]
                if self.with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int64))))
                yield pa.RecordBatch.from_arrays(columns, COLUMNS[: len(columns)])
                start += int(bounds[-1])


class PackedTokens(DataSource):
    """Spark data source ``packed_token_ids``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        with_ids = self.options.get("ids", "true") == "true"
        return "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<bigint>" * with_ids

    def reader(self, schema) -> TokenReader:
        return TokenReader(self.options)

    def writer(self, schema, overwrite: bool) -> TokenWriter:
        return TokenWriter(self.options)


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Write the ids of every whole text to ``folder``, in the order of ``doc_id``."""
    docs.sparkSession.dataSource.register(PackedTokens)
    ordered = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), docs["text"]).orderBy(
        "doc_id", F.xxhash64("text")  # the hash lets many rows of one id go to several tasks
    )
    options = {"tokenizer": tokenizer_file, "end_id": str(end_id)}
    ordered.write.format(FORMAT).options(**options).mode("append").save(folder)


def read_tokens(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """One row for each document: where its ids start in the whole sequence, their number, checksum, and the ids."""
    spark.dataSource.register(PackedTokens)
    return spark.read.format(FORMAT).option("ids", str(with_ids).lower()).load(folder)
