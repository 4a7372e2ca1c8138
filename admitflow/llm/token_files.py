"""Token ids of a corpus in binary files, each document compressed on its own.

A shared zstandard dictionary is trained on serialized id arrays, so short documents compress well
and can still be read alone. A folder holds

- `dictionary-<hash>.zstd`: the dictionary, named by the first 16 hex digits of its SHA-256;
- `<n>-<unique>.ids`: the frames of one range of documents, in ascending doc_id order, then the
  index (per document: doc_id, position of its frame, ids before it in the file, as 64-bit
  integers; a last row closes the last document), the number of documents as a 64-bit integer
  and the 16 hex digits of the dictionary;
- `manifest`: a Parquet table of the files that count, with the number of ids before each.

Ids are little-endian unsigned 32-bit integers. Every file has a unique name, so a task that runs
twice leaves a file that no manifest lists. Null and empty texts hold the end id alone. An empty
table has an empty manifest. Repeated rows are written as often as they occur; other columns are not
used. Files are written and read through Arrow's file systems.
"""

import hashlib
import json
import os
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CACHED_WORDS = 400_000
PLAIN_SPACES = bytes.maketrans(b"\t\n\x0b\x0c\r", b" " * 5)
# The rules of a tokenizer file under which words can be encoded one by one.
NORMALIZER = {
    "type": "Sequence",
    "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}],
}
WORDS = "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"
PRE_TOKENIZER = {
    "type": "Sequence",
    "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": WORDS}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    ],
}
WORDS_AT_ONCE = 500
DICTIONARY_BYTES = 32_768
SAMPLE_DOCUMENTS = 1_000
# Stands for a missing doc_id in the files.
NO_ID = -(2**63)
FRAMES = "doc_id long, n_tokens long, frame binary"


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and case: every distinct run between
    ASCII spaces is encoded by the library once and remembered, and Arrow puts the ids together."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        if [parsed["normalizer"], parsed["pre_tokenizer"]] != [NORMALIZER, PRE_TOKENIZER]:
            raise ValueError("only tokenizers that drop case and white space by the usual word rules can be used")
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocab = parsed["model"]["vocab"]
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        self.ends_word[[i for token, i in vocab.items() if token.endswith(parsed["model"]["end_of_word_suffix"])]] = True
        # A search for one fixed byte is several times faster than one for a class of them.
        self.commas = re.compile(rb",(?=\s)(?<=[A-Za-z0-9],)").sub
        self.stops = re.compile(rb"\.(?=\s)(?<=[A-Za-z0-9]\.)").sub
        self.known: dict[bytes, bytes] = {}

    def ids_of(self, words: list[bytes]) -> list[bytes]:
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        plain = [w for w in new if w.decode().lower().isalpha()]
        self.known |= self.encode_letters([plain[i : i + WORDS_AT_ONCE] for i in range(0, len(plain), WORDS_AT_ONCE)])
        new = [w for w in new if w not in self.known]
        self.known |= {w: array("I", ids).tobytes() for w, ids in zip(new, self.library_ids(new))}
        return [self.known[w] for w in words]

    def library_ids(self, texts: list[bytes]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)]

    def encode_letters(self, groups: list[list[bytes]]) -> dict[bytes, bytes]:
        """Words of letters only, each group encoded as one text: every word ends with a token that
        ends words. A group whose tokens tell another number of words apart is left out."""
        found: dict[bytes, bytes] = {}
        for words, ids in zip(groups, self.library_ids([b" ".join(words) for words in groups])):
            ids = np.array(ids, "<u4")
            cuts = [0, *(4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()]
            packed = ids.tobytes()
            if len(cuts) == len(words) + 1:
                found |= {w: packed[a:b] for w, a, b in zip(words, cuts, cuts[1:])}
        return found

    def encode(self, texts: list[bytes], end_id: int) -> list[bytes]:
        # Case and a comma or stop after a letter don't change a word's ids, so they are set apart
        # and fewer words differ. Texts that may hold an added token keep their case.
        apart = [self.stops(b" .", self.commas(b" ,", t if b"<|" in t else t.lower())).translate(PLAIN_SPACES) for t in texts]
        split = pc.split_pattern(pa.array(apart, pa.large_binary()), b" ")
        words = split.values.dictionary_encode()
        ids = pa.array(self.ids_of(words.dictionary.to_pylist()), pa.large_binary()).take(words.indices)
        places = np.frombuffer(ids.buffers()[1], np.int64)[split.offsets.to_numpy()].tolist()
        packed, end = ids.buffers()[2] or b"", np.array([end_id], "<u4").tobytes()
        packed = memoryview(packed)
        return [bytes(packed[start:stop]) + end for start, stop in zip(places, places[1:])]


@lru_cache(maxsize=2)
def load(spec: str) -> WordEncoder:
    # Spark runs a task per core already.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(spec)


def _open(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(path)


def _encoded(spec, end_id: int, dictionary: bytes | None, first_ids: int | None = None):
    """Rows of FRAMES; without a dictionary, frames are plain ids, cut after `first_ids`."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load(spec.value)
        pack = (lambda ids: ids[: 4 * first_ids]) if dictionary is None else zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                ids = encoder.encode([t or b"" for t in part["text"].cast(pa.binary()).to_pylist()], end_id)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(map(pack, ids), pa.binary())], ["doc_id", "n_tokens", "frame"])

    return encode


def train_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary for id arrays; too few samples serve as the dictionary themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"\0" * 8 + b"".join(samples)[-DICTIONARY_BYTES:]


def _write_range(folder: str, digest: str):
    """Writes a partition's sorted frames to one file and describes it in one row."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, at, tokens, sink, shard = [], 0, 0, None, None
        for batch in batches:
            for shard, doc, n, frame in zip(*(c.to_pylist() for c in batch.columns)):
                if sink is None:
                    name = f"{folder}/{shard:06d}-{uuid.uuid4().hex}.ids"
                    system, path = _open(name)
                    sink = system.open_output_stream(path)
                index.append((doc, at, tokens))
                sink.write(frame)
                at, tokens = at + len(frame), tokens + n
        if sink is not None:
            sink.write(np.array([*index, (-1, at, tokens)], "<i8").tobytes())
            sink.write(np.array([len(index)], "<i8").tobytes() + digest.encode())
            sink.close()
            yield pa.RecordBatch.from_pylist([{"shard": shard, "path": name, "n_documents": len(index), "n_tokens": tokens}])

    return write


def write(docs: DataFrame, folder: str, tokenizer: str, end_id: int, n_files: int | None = None) -> DataFrame:
    """Encodes every text, appends `end_id` and writes the ids to a new `folder` in ascending
    doc_id order, documents without an id first. Returns the manifest: shard, path, n_documents, n_tokens, start (ids before the
    file), dictionary. `docs`: doc_id (integer), text."""
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    chosen = [r["doc_id"] for r in texts.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS).collect()]
    sample = texts.where(F.col("doc_id").isin(chosen)).limit(SAMPLE_DOCUMENTS)
    dictionary = train_dictionary([bytes(r["frame"]) for r in sample.mapInArrow(_encoded(spec, end_id, None, 4096), FRAMES).collect()])
    digest = hashlib.sha256(dictionary).hexdigest()[:16]
    system, path = _open(folder)
    system.create_dir(path)
    with system.open_output_stream(f"{path}/dictionary-{digest}.zstd") as sink:
        sink.write(dictionary)

    n_files = n_files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted({int(c) for c in texts.approxQuantile("doc_id", [i / n_files for i in range(1, n_files)], 0.2 / n_files)}) if n_files > 1 else []
    shard = F.size(F.filter(F.lit(cuts).cast("array<long>"), lambda cut: cut < F.col("doc_id")))
    frames = texts.mapInArrow(_encoded(spec, end_id, dictionary), FRAMES).select(shard.alias("shard"), "*")
    ranges = frames.repartitionById(len(cuts) + 1, F.col("shard")).sortWithinPartitions("doc_id")
    files = sorted(ranges.mapInArrow(_write_range(folder, digest), "shard long, path string, n_documents long, n_tokens long").collect())
    starts = np.cumsum([0, *(f["n_tokens"] for f in files)]).tolist()
    rows = [(*f, start, digest) for f, start in zip(files, starts)]
    spark.createDataFrame(rows, "shard long, path string, n_documents long, n_tokens long, start long, dictionary string").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


class TokenFile:
    """One file of ids, opened for reading single documents by position or by doc_id."""

    def __init__(self, path: str):
        system, name = _open(path)
        self.file = system.open_input_file(name)
        size = self.file.size()
        tail = self.file.read_at(24, size - 24)
        n, digest = int(np.frombuffer(tail[:8], "<i8")[0]), tail[8:].decode()
        self.index = np.frombuffer(self.file.read_at(24 * (n + 1), size - 24 * (n + 2)), "<i8").reshape(-1, 3)
        with system.open_input_stream(f"{name.rpartition('/')[0]}/dictionary-{digest}.zstd") as source:
            self.decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(source.read()))

    def __len__(self) -> int:
        return len(self.index) - 1

    def ids(self, i: int) -> bytes:
        """The packed ids of the i-th document."""
        return self.decompressor.decompress(self.file.read_at(int(self.index[i + 1, 1] - self.index[i, 1]), int(self.index[i, 1])))

    def find(self, doc_id: int) -> bytes | None:
        """The packed ids of a document, read alone."""
        i = int(np.searchsorted(self.index[:-1, 0], doc_id))
        return self.ids(i) if i < len(self) and self.index[i, 0] == doc_id else None


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
            file = TokenFile(path)
            for i in range(0, len(file), 500):
                some = range(i, min(i + 500, len(file)))
                yield pa.RecordBatch.from_arrays([pa.array(file.index[some, 0]), pa.array(file.index[some, 2] + start), pa.array([file.ids(j) for j in some], pa.binary())], ["doc_id", "start", "ids"])


def read(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder: doc_id, start (ids of all documents before it), packed ids."""
    files = spark.read.parquet(f"{folder}/manifest").select("shard", "path", "start")
    n = max(1, files.count())
    return files.repartitionById(n, F.col("shard").cast("int")).mapInArrow(_read_files, "doc_id long, start long, ids binary").withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
