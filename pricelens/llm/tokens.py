"""Token-id files: whole texts encoded in document order, kept as Re-Pair grammars."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelens.llm.repair import Grammar, compress

END_ID = 0
#: Ids that share one grammar.
BLOCK_IDS = 1 << 20
_KNOWN_WORDS = 1_000_000
#: How byte-level tokenizers cut a text before they merge bytes.
_PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_PARTS = {"symbols": np.uint32, "ends": np.int64, "rules": np.uint32, "levels": np.int64, "lengths": np.int64}
_SCHEMA = "shard int, before long, doc_ids array<long>, n_tokens long, base long, " + ", ".join(f"{p} binary" for p in _PARTS)


class WordEncoder:
    """Encodes texts with a byte-level tokenizer that splits before every space.

    Such a tokenizer encodes a word and the space before it by themselves, so
    each distinct word is cut into its pieces and encoded once.  Texts with double spaces or special
    tokens, where this doesn't hold, are encoded as a whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.size = self.tokenizer.get_vocab_size()
        # the characters that stand for bytes, read off a text in which every byte of UTF-8 occurs
        text = "".join(map(chr, (*range(128), *range(0x80, 0x800, 0x20), *range(0x80, 0xC0), *range(0x800, 0xD800, 0x800),
                                 *range(0xE000, 0x110000, 0x1000))))
        marks = "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))
        self.marks = dict(zip(text.encode(), marks))
        self.stops = {stop: self._piece(stop)[0] for stop in ".,"}
        self.number: dict[str, int] = {}
        self.starts = np.zeros(1, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _forget(self) -> None:
        """Keep the words that came first, the frequent ones among them."""
        kept = _KNOWN_WORDS // 2
        self.number = dict(islice(self.number.items(), kept))
        self.starts = self.starts[:kept + 1].copy()
        self.ids = self.ids[:self.starts[-1]].copy()

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _piece(self, piece: str) -> list[int]:
        if not (piece.isascii() and piece[1:].isalnum()):
            piece = piece.encode().decode("latin-1").translate(self.marks)
        elif piece[0] == " ":  # most marks of ASCII are the characters themselves
            piece = self.marks[32] + piece[1:]
        return [t.id for t in self.model.tokenize(piece)]

    def _encode_word(self, word: str) -> list[int]:
        if word.isalpha():
            return self._piece(" " + word)
        if word[-1:] in self.stops and word[:-1].isalpha():
            number = self.number.get(word[:-1])
            if number is not None and number + 1 < len(self.starts):
                return [*self.ids[self.starts[number]:self.starts[number + 1]].tolist(), self.stops[word[-1]]]
            return [*self._piece(" " + word[:-1]), self.stops[word[-1]]]
        return [i for piece in _PIECES.findall(" " + word) for i in self._piece(piece)]

    def _learn(self, words: list[str]) -> None:
        new = list(map(self._encode_word, words))
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))
        ends = np.cumsum(np.fromiter(map(len, new), np.int64, len(new)))
        self.starts = np.concatenate((self.starts, self.starts[-1] + ends))
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(new), np.uint32, int(ends[-1]))))

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        plain = [not ("  " in t or any(s in t for s in self.special)) for t in texts]
        split = [t.split(" ") if p else [t] for t, p in zip(texts, plain)]
        heads = self._encode([words[0] for words in split])
        if len(self.number) > _KNOWN_WORDS:
            self._forget()
        sizes = [len(words) - 1 for words in split]
        words = [w for words in split for w in words[1:]]
        word = np.fromiter(map(self.number.get, words, repeat(-1)), np.int64, len(words))
        if len(missing := np.flatnonzero(word < 0)):
            unknown = [words[n] for n in missing.tolist()]
            self._learn(list(dict.fromkeys(unknown)))
            word[missing] = np.fromiter(map(self.number.__getitem__, unknown), np.int64, len(unknown))
        start, size = self.starts[word], self.starts[word + 1] - self.starts[word]
        ends = np.cumsum(size)
        ids = self.ids[np.repeat(start - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]
        cuts = np.concatenate(([0], ends))[np.cumsum([0, *sizes])].tolist()
        return [np.concatenate((np.array(head, np.uint32), ids[a:b])) for head, a, b in zip(heads, cuts, cuts[1:])]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    return WordEncoder(definition)


def _small_lists(values: list, texts: list[str], most: int = 1 << 21) -> Iterator[tuple[list, list[str]]]:
    """Cut parallel lists where the texts reach ``most`` characters."""
    begin = size = 0
    for n, text in enumerate(texts, 1):
        size += len(text)
        if size >= most or n == len(texts):
            yield values[begin:n], texts[begin:n]
            begin, size = n, 0


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode every whole text, append ``end_id`` to each document and write the ids to ``path``.

    The files are Parquet, in ascending doc_id order; every row is a block of
    documents with its own grammar (see repair.Grammar), so a reader can expand
    any document alone.  Null texts count as empty, repeated ids stay apart,
    and an empty table writes files without rows.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def block(shard: int, before: int, doc_ids: list, parts: list[np.ndarray], base: int) -> pa.RecordBatch:
        ids = np.concatenate(parts)
        made = compress(ids, np.cumsum([len(p) for p in parts]), base)
        columns = [shard, before, doc_ids, len(ids), base] + [getattr(made, p).astype(t).tobytes() for p, t in _PARTS.items()]
        kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.int64(), pa.int64()] + [pa.binary()] * len(_PARTS)
        names = ["shard", "before", "doc_ids", "n_tokens", "base", *_PARTS]
        return pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(columns, kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard, encoder = TaskContext.get().partitionId(), _encoder(definition)
        base, before, held = max(encoder.size, end_id + 1), 0, 0
        doc_ids, parts = [], []
        for batch in batches:
            for some, texts in _small_lists(batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]):
                for doc_id, ids in zip(some, encoder.encode_all(texts)):
                    doc_ids.append(doc_id)
                    parts.append(np.append(ids, np.uint32(end_id)))
                    held += len(ids) + 1
                    if held >= BLOCK_IDS:
                        yield block(shard, before, doc_ids, parts, base)
                        doc_ids, parts, held, before = [], [], 0, before + held
        if parts:
            yield block(shard, before, doc_ids, parts, base)

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, _SCHEMA).write.option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: ``doc_id``, ``start`` (ids before it) and ``ids``, in file order within a block."""
    return _expanded(spark, path, "ids array<long>", lambda ids: pa.array([x.astype(np.int64) for x in ids], pa.list_(pa.int64())))


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Like read_tokens, with ``n_tokens`` and ``ids_crc32`` (over little-endian 32-bit ids) instead of the ids."""
    return _expanded(
        spark, path, "n_tokens long, ids_crc32 long", lambda ids: pa.array([len(x) for x in ids], pa.int64()),
        lambda ids: pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in ids], pa.int64()))


def _expanded(spark: SparkSession, path: str, columns: str, *make) -> DataFrame:
    blocks = spark.read.schema(_SCHEMA).parquet(path)
    # a block knows the ids before it in its shard; those of earlier shards are summed, one row per file
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("shard_start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch.column(name)[row] for name in batch.schema.names}
                held = {p: np.frombuffer(one[p].as_buffer(), t) for p, t in _PARTS.items()}
                held["rules"] = held["rules"].reshape(-1, 2)
                grammar = Grammar(one["base"].as_py(), **held)
                counts = grammar.token_counts()
                ends = np.cumsum(counts)
                ids = np.split(grammar.expand(), ends[:-1])
                doc_ids, start = one["doc_ids"].values, one["shard_start"].as_py() + one["before"].as_py()
                names = ["doc_id", "start", *(c.split()[0] for c in columns.split(", "))]
                yield pa.RecordBatch.from_arrays([doc_ids, pa.array(start + ends - counts), *(f(ids) for f in make)], names)

    return blocks.join(F.broadcast(starts), "shard").mapInArrow(run, f"doc_id long, start long, {columns}")
