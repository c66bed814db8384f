"""Token ids in files of separately compressed documents that share one trained dictionary.

A file's rows are segments: the compressed id arrays of some hundred documents one after the other, with the
documents' ids, where each one ends, how many tokens it has, and the digest of the dictionary needed to read them.
Documents stand in ascending order of their ids, so one document is read by its segment's range and its offset.
"""

from __future__ import annotations

import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tokenizers
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hacienda.llm.storage import sampled_texts, shared_folder
from hacienda.llm.words import split_words, text_slices

#: Documents and characters of each that the dictionary is trained on; its size in bytes.
SAMPLED_DOCUMENTS, SAMPLED_CHARACTERS, DICTIONARY_BYTES = 1_000, 10_000, 64 << 10
SEGMENT_DOCUMENTS, SEGMENT_BYTES = 512, 4 << 20
#: Words whose ids a Python worker keeps at hand.
REMEMBERED_WORDS = 800_000
WORDS_AT_ONCE = 2_000
#: Signs that may follow a word; an apostrophe can belong to it.
SIGNS = string.punctuation.replace("'", "")

SEGMENT = """part int, segment int, first_id bigint, last_id bigint, segment_tokens bigint, dictionary_sha256 string,
    doc_ids array<bigint>, ends array<int>, tokens array<int>, payload binary"""


class WordEncoder:
    """Encodes each distinct word once, for tokenizers that lower-case, drop white space and never look across it.

    The tokenizer cuts words where letters or digits meet other signs, and closes each piece with a token that ends
    in `</w>`. So signs after a word are encoded apart from it, and many plain words are encoded in one call.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.closing = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closing[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        plain, other = [w for w in words if w.isalpha()], [w for w in words if not w.isalpha()]
        for i in range(0, len(plain), WORDS_AT_ONCE):
            some = plain[i : i + WORDS_AT_ONCE]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(self.closing[ids]) + 1
            if len(ends) != len(some):  # lower case has put a sign into a word
                other += some
                continue
            coded = ids.tobytes()
            self.known.update((w, coded[4 * a : 4 * b]) for w, a, b in zip(some, [0, *ends.tolist()], ends.tolist()))
        for i in range(0, len(other), WORDS_AT_ONCE):
            some = other[i : i + WORDS_AT_ONCE]
            for word, coded in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self.known[word] = np.array(coded.ids, "<u4").tobytes()

    def words(self, names: list[str]) -> list[bytes]:
        """The ids of every word, as little-endian unsigned 32-bit integers."""
        parts = []
        for name in names:
            word = name.rstrip(SIGNS)
            if "<|" in name or not word or not word[-1].isalnum():
                parts.append((name if "<|" in name else name.lower() if name.isascii() else name, ""))
            else:
                parts.append((word.lower() if word.isascii() else word, name[len(word) :]))
        needed = {w for pair in parts for w in pair}
        known = self.known
        new = [w for w in needed if w not in known]
        if len(known) + len(new) > REMEMBERED_WORDS:
            known.clear()
            new = list(needed)
        self._learn(new)
        return [known[word] + known[signs] if signs else known[word] for word, signs in parts]

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after the other, and the number of ids of each text."""
        words = split_words(texts, lower=False)
        table = self.words(words.vocabulary.to_pylist())
        sizes = np.fromiter(map(len, table), np.int64, len(table)) // 4
        flat, starts = np.frombuffer(b"".join(table), "<u4"), np.cumsum(sizes) - sizes
        each = sizes[words.codes]
        ends = np.cumsum(each)
        places = np.repeat(starts[words.codes] - (ends - each), each) + np.arange(ends[-1] if len(ends) else 0)
        return flat[places], np.bincount(words.rows, each, len(texts)).astype(np.int64)


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """Kept by a Python worker for its later tasks."""
    return WordEncoder(tokenizer_json)


def train_dictionary(tokenizer: tokenizers.Tokenizer, texts: list[str], end_id: int) -> bytes:
    """A compression dictionary from serialised id arrays; too few of them serve as the dictionary themselves."""
    coded = [np.array([*e.ids, end_id], "<u4").tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, coded).as_bytes()
    except zstandard.ZstdError:
        return (b"".join(coded) or np.array([end_id] * 2, "<u4").tobytes())[-DICTIONARY_BYTES:]


def write_tokens(documents: DataFrame, tokenizer_json: str, end_id: int, folder: str) -> bytes:
    """Encode every document, end it with `end_id`, write all to a new folder, and return the dictionary.

    NULL texts are empty and hold the end alone. Rows with a NULL id come first; rows of one id keep no order.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sample = sampled_texts(documents, SAMPLED_DOCUMENTS, SAMPLED_CHARACTERS)
    dictionary = train_dictionary(tokenizers.Tokenizer.from_str(tokenizer_json), sample, end_id)
    name = hashlib.sha256(dictionary).hexdigest()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = word_encoder(tokenizer_json), TaskContext.get().partitionId(), 0
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        ids: list[int | None] = []
        sizes: list[int] = []
        packed: list[bytes] = []

        def full() -> pa.RecordBatch:
            nonlocal number
            real = [i for i in ids if i is not None]
            row = {
                "part": part, "segment": number, "first_id": min(real, default=None), "last_id": max(real, default=None), "segment_tokens": sum(sizes),
                "dictionary_sha256": name, "doc_ids": list(ids), "ends": np.cumsum([len(p) for p in packed]).tolist(), "tokens": list(sizes), "payload": b"".join(packed),
            }
            number += 1
            for held in (ids, sizes, packed):
                held.clear()
            return pa.RecordBatch.from_pylist([row], schema=SEGMENT_ARROW)

        for batch in (piece for whole in batches for piece in text_slices(whole)):
            flat, lengths = encoder.texts(batch.column("text"))
            stops = np.cumsum(lengths)
            for doc_id, stop, length in zip(batch.column("doc_id").to_pylist(), stops.tolist(), lengths.tolist()):
                ids.append(doc_id)
                sizes.append(length + 1)
                packed.append(packer.compress(flat[stop - length : stop].tobytes() + end_id.to_bytes(4, "little")))
                if len(ids) >= SEGMENT_DOCUMENTS or sum(map(len, packed[-8:])) > SEGMENT_BYTES:
                    yield full()
        if ids:
            yield full()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = documents.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(segments, SEGMENT).write.parquet(folder)
    return dictionary


SEGMENT_ARROW = pa.schema([
    ("part", pa.int32()), ("segment", pa.int32()), ("first_id", pa.int64()), ("last_id", pa.int64()), ("segment_tokens", pa.int64()),
    ("dictionary_sha256", pa.string()), ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32())), ("payload", pa.binary()),
])


def _reader(dictionary: bytes) -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))


def read_document(files: DataFrame, dictionary: bytes, doc_id: int) -> list[int] | None:
    """The ids of one document, with its end; None if there is no such document."""
    for row in files.where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id)).toLocalIterator():
        if doc_id in row["doc_ids"]:
            i = row["doc_ids"].index(doc_id)
            start = row["ends"][i - 1] if i else 0
            return np.frombuffer(_reader(dictionary).decompress(bytes(row["payload"][start : row["ends"][i]])), "<u4").tolist()
    return None


def read_digests(files: DataFrame, dictionary: bytes) -> DataFrame:
    """Per document of the files: `doc_id`, `start` (ids before it), `n_tokens` and `ids_crc32` of its ids' bytes."""
    name = hashlib.sha256(dictionary).hexdigest()
    sizes = files.select("part", "segment", "segment_tokens")
    before = lambda w: F.coalesce(F.sum("segment_tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.groupBy("part").agg(F.sum("segment_tokens").alias("segment_tokens")).select("part", before(Window.orderBy("part")).alias("part_start"))
    starts = sizes.join(F.broadcast(parts), "part").select("part", "segment", (F.col("part_start") + before(Window.partitionBy("part").orderBy("segment"))).alias("start"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _reader(dictionary)
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary_sha256"] != name:
                    raise ValueError(f"segment {row['segment']} of part {row['part']} needs dictionary {row['dictionary_sha256']}")
                cuts, payload = [0, *row["ends"]], row["payload"]
                sums = [zlib.crc32(reader.decompress(payload[a:b])) for a, b in zip(cuts, cuts[1:])]
                place = np.cumsum([0, *row["tokens"][:-1]])
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(place), pa.array(row["tokens"], pa.int64()), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array([row["part"]] * len(sums), pa.int32()), pa.array([row["segment"]] * len(sums), pa.int32()), *columns], ["part", "segment", "doc_id", "place", "n_tokens", "ids_crc32"])

    read = files.select("part", "segment", "dictionary_sha256", "doc_ids", "ends", "tokens", "payload").mapInArrow(
        digests, "part int, segment int, doc_id bigint, place bigint, n_tokens bigint, ids_crc32 bigint"
    )
    return read.join(starts, ["part", "segment"]).select("doc_id", (F.col("start") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def new_folder(spark: SparkSession) -> str:
    """A name below the shared checkpoint folder that nothing else uses."""
    return f"{shared_folder(spark)}/tokens-{uuid.uuid4().hex}"
