"""Token ids of whole texts in bit-packed files.

A token file holds blocks of whole documents in order. Each id takes as many bits
as the largest id of the vocabulary needs, lowest bit first, without gaps. A block
is one Parquet row:

    shard, block   the file's place among the files, the block's place in the file
    start, n_ids   ids before the block in its file, ids in the block
    bits, packed   width of an id, the packed ids
    doc_ids, doc_starts   the block's documents and where each starts in it

so a reader finds a document by ``start`` and ``doc_starts`` and unpacks its block
with numpy in one step, without reading the others.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.llm.bytewords import hash_spans, word_spans
from wordtally.llm.common import read_table
from wordtally.session import new_run_dir

BLOCK_IDS = 1 << 16
BLOCK_DOCS = 1 << 12
# Bytes of text that are split into words at once.
PIECE = 4 << 20
# Distinct words whose ids a Python worker remembers.
MEMO_WORDS = 2_000_000

BLOCK_SCHEMA = ("shard int, block int, start long, n_ids int, bits int, packed binary, "
                "doc_ids array<bigint>, doc_starts array<int>")


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """The ids in ``bits`` bits each, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    return np.packbits((ids[:, None] >> np.arange(bits, dtype=np.uint32)) & 1, bitorder="little").tobytes()


def unpack_ids(packed: bytes, bits: int, n_ids: int, start: int = 0) -> np.ndarray:
    """``n_ids`` ids from the id at place ``start`` on."""
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f"<u{bits // 8}", n_ids, start * bits // 8).astype(np.uint32)
    skip = start * bits % 8
    raw = np.frombuffer(packed, np.uint8)[start * bits // 8: (start + n_ids) * bits // 8 + 1]
    flat = np.unpackbits(raw, bitorder="little")[skip: skip + n_ids * bits].reshape(n_ids, bits)
    return flat.astype(np.uint32) @ (np.uint32(1) << np.arange(bits, dtype=np.uint32))


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, each distinct word once.

    For such a tokenizer the ids of a text are those of its words in a row.
    ``breaks`` names ASCII characters that the tokenizer always separates from an
    ASCII letter or digit before them; words are cut there too, so that "word," and
    "word" share their ids.
    """

    def __init__(self, definition: str, breaks: str = ""):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self._forget()
        special = self.tokenizer.get_added_tokens_decoder()
        self.mark_id, self.mark = next(((k, v.content) for k, v in special.items()), (None, None))
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.is_break = np.zeros(256, bool)
        self.is_break[list(breaks.encode())] = True
        self.is_plain = np.zeros(256, bool)
        self.is_plain[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True

    def _forget(self) -> None:
        """Known words: their hashes in order, where their ids start in ``ids``, and how many."""
        self.known = np.zeros(0, np.uint64)
        self.first = self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and the number of ids of each word."""
        if self.mark is None or any(self.mark in w for w in words):
            found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
            return np.array([i for x in found for i in x.ids], np.uint32), np.array([len(x.ids) for x in found])
        # A special token between the words marks where they end.
        joined = self.tokenizer.encode_batch_fast([self.mark.join(words)], add_special_tokens=False)
        ids = np.array(joined[0].ids, np.uint32)
        marks = ids == self.mark_id
        ends = np.append(np.flatnonzero(marks), len(ids))
        return ids[~marks], np.diff(ends, prepend=-1) - 1

    def _encode_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of letters only, each of which ends with an id that ends a word."""
        joined = self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)
        ids = np.array(joined[0].ids, np.uint32)
        ends = np.flatnonzero(self.ends_word[ids])
        if len(ends) != len(words):
            return self._encode_words(words)
        return ids, np.diff(ends, prepend=-1)

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        """Add new words, given with their hashes in ascending order."""
        letters = np.array([w.isalpha() for w in words])
        for some, encode in ((letters, self._encode_letters), (~letters, self._encode_words)):
            if some.any():
                ids, sizes = encode([words[i] for i in np.flatnonzero(some)])
                at = np.searchsorted(self.known, keys[some])
                self.first = np.insert(self.first, at, len(self.ids) + np.cumsum(sizes) - sizes)
                self.sizes = np.insert(self.sizes, at, sizes)
                self.known = np.insert(self.known, at, keys[some])
                self.ids = np.concatenate((self.ids, ids))

    def encode(self, text: bytes) -> np.ndarray:
        """The ids of a text, or of several in a row parted by white space."""
        parts, at = [], 0
        while at < len(text):
            end = at + PIECE
            if end < len(text):  # cut at white space; a longer word stays whole
                space = text.rfind(b" ", at, end)
                end = space if space > at else text.find(b" ", end)
                end = len(text) if end < 0 else end
            parts.append(self._encode_piece(text[at:end])[0])
            at = end
        return np.concatenate(parts) if parts else np.zeros(0, np.uint32)

    def encode_all(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each text; short texts are encoded together."""
        if sum(map(len, texts)) > PIECE:
            return [self.encode(x) for x in texts]
        ids, word_ends, per_word = self._encode_piece(b"\n".join(texts))
        text_ends = np.cumsum([len(x) + 1 for x in texts])
        before = np.concatenate(([0], np.cumsum(per_word)))
        return np.split(ids, before[np.searchsorted(word_ends, text_ends[:-1])]) if len(texts) > 1 else [ids]

    def _encode_piece(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and each word's end and number of ids."""
        raw = np.frombuffer(text, np.uint8)
        breaks = np.zeros(len(raw), bool)
        breaks[1:] = self.is_break[raw[1:]] & self.is_plain[raw[:-1]]
        starts, ends = word_spans(raw, breaks)
        if not len(starts):
            return np.zeros(0, np.uint32), ends, ends
        distinct, where, which = np.unique(hash_spans(raw, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > MEMO_WORDS:
            self._forget()
        at = np.minimum(np.searchsorted(self.known, distinct), max(len(self.known) - 1, 0))
        new = self.known[at] != distinct if len(self.known) else np.ones(len(distinct), bool)
        if new.any():
            spans = zip(starts[where[new]].tolist(), ends[where[new]].tolist())
            self._learn(distinct[new], [text[a:b].decode("utf-8", "replace") for a, b in spans])
            at = np.searchsorted(self.known, distinct)
        per_word = self.sizes[at][which]
        first = self.first[at][which] - (np.cumsum(per_word) - per_word)
        return self.ids[np.repeat(first, per_word) + np.arange(per_word.sum())], ends, per_word


_ENCODERS: dict[tuple[int, str], WordEncoder] = {}


def _encoder(definition: str, breaks: str) -> WordEncoder:
    """The worker's encoder, kept from task to task with the words it knows."""
    key = (hash(definition), breaks)
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(definition, breaks)
    return _ENCODERS[key]


def _blocks(batches: Iterator[pa.RecordBatch], definition: str, breaks: str, end_id: int,
            bits: int) -> Iterator[pa.RecordBatch]:
    encoder, shard = _encoder(definition, breaks), TaskContext.get().partitionId()
    end = np.array([end_id], np.uint32)
    block = start = size = 0
    docs: list[int | None] = []
    parts: list[np.ndarray] = []

    def close() -> pa.RecordBatch:
        nonlocal block, start, size, docs, parts
        lengths = np.array([len(x) for x in parts])
        row = {"shard": shard, "block": block, "start": start, "n_ids": size, "bits": bits,
               "packed": pack_ids(np.concatenate(parts), bits), "doc_ids": docs,
               "doc_starts": (np.cumsum(lengths) - lengths).tolist()}
        block, start, size, docs, parts = block + 1, start + size, 0, [], []
        return pa.RecordBatch.from_pylist([row], pa.schema([
            ("shard", pa.int32()), ("block", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int32()),
            ("bits", pa.int32()), ("packed", pa.binary()), ("doc_ids", pa.list_(pa.int64())),
            ("doc_starts", pa.list_(pa.int32()))]))

    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            rows = batch.slice(at, 1024)
            texts = rows.column(1).cast(pa.binary()).fill_null(b"").to_pylist()
            for doc_id, ids in zip(rows.column(0).to_pylist(), encoder.encode_all(texts)):
                docs.append(doc_id)
                parts.append(np.concatenate((ids, end)))
                size += len(ids) + 1
                if size >= BLOCK_IDS or len(docs) >= BLOCK_DOCS:
                    yield close()
    if docs:
        yield close()


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, breaks: str = "",
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text and write the ids in ascending order of ``doc_id``, null ids first.

    Each document ends with ``end_id``. A null text is empty; rows that share an id
    stand side by side, each with its own ids; an empty table writes no blocks. Only the
    named columns are read. The tokenizer has to drop white space (see ``WordEncoder``).
    """
    from tokenizers import Tokenizer
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    largest = max(Tokenizer.from_str(definition).get_vocab().values())
    bits = max(largest, end_id).bit_length()
    ordered = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
               .withColumn("tie", F.xxhash64("text"))
               .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie"))
    blocks = ordered.mapInArrow(lambda x: _blocks(x, definition, breaks, end_id, bits), BLOCK_SCHEMA)
    blocks.write.option("compression", "none").parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = unpack_ids(row["packed"], row["bits"], row["n_ids"]).astype("<u4")
            starts = np.array(row["doc_starts"])
            ends = np.append(starts[1:], row["n_ids"])
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array([row["shard"]] * len(sums), pa.int32()),
                 pa.array(starts + row["start"], pa.int64()), pa.array(ends - starts, pa.int64()),
                 pa.array(sums, pa.int64())], ["doc_id", "shard", "shard_start", "n_tokens", "ids_crc32"])


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: where each document starts among all ids, its length and checksum.

    ``ids_crc32`` is the checksum of the ids as little-endian 32-bit integers. The
    running sum over files goes over one row per file.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    docs = blocks.mapInArrow(_documents, "doc_id long, shard int, shard_start long, n_tokens long, ids_crc32 long")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    files = (blocks.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
             .select("shard", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before")))
    return docs.join(files, "shard").select(
        "doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32", "shard")


def token_corpus(docs: DataFrame) -> DataFrame:
    """Write the documents' token files with the lower-casing word BPE and read their index."""
    spark = docs.sparkSession
    path = new_run_dir(spark, "token-files")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
                      end_id=2, breaks=".,!?;:")
    return read_token_index(spark, path)


def token_index(spark: SparkSession, root: str) -> DataFrame:
    """Token files of all documents: start, length and checksum of each document's ids."""
    return token_corpus(read_table(spark, root, "documents"))
