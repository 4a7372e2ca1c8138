"""Byte-level BPE encoding and decoding of whole texts.

The tokenizer is a `tokenizers` JSON file; the driver reads it and broadcasts it (its size does
not depend on the data), so executors need no copy. Merging holds the parts of a word and the
ranks of adjacent parts in contiguous arrays, one row per word, scans for the smallest rank,
deletes that boundary and refreshes the two neighbouring ranks. Words too long for repeated
scans keep the same ranks in a heap. Ids travel as packed little-endian unsigned 32-bit integers, one binary value per text.

Null texts count as empty and have no ids. Strings of added tokens inside a text become those
tokens. Ids outside the vocabulary decode to nothing. Repeated rows are encoded as often as they
occur; other columns are not used.
"""

import heapq
import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Split pattern of the byte-level vocabularies: contractions, words, numbers, symbols, spaces.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
LONG_WORD = 256
TEXTS_AT_ONCE = 500
CACHED_WORDS = 250_000
UNMERGED = np.int32(2**31 - 1)
# White space other than the plain space. Between two white-space characters a space does not
# start a word.
OTHER_SPACES = "\t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
UNEVEN_SPACES = ["  ", *(" " + c for c in OTHER_SPACES)]


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabulary files: visible
    Latin-1 characters stand for themselves, the other bytes for characters from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(others)) for b in range(256)]


class RankTable:
    """Merge ranks by pair of adjacent ids, for whole arrays at once: open addressing in numpy."""

    BITS = 18

    def __init__(self, merges: list[tuple[int, int]]):
        self.bits = max(self.BITS, len(merges).bit_length() + 2)
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, UNMERGED, np.int32)
        for rank, (a, b) in enumerate(merges):
            slot = int(self.slots(np.array([a << 32 | b]))[0])
            while self.keys[slot] >= 0:
                slot = (slot + 1) % len(self.keys)
            self.keys[slot], self.ranks[slot] = a << 32 | b, rank

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or UNMERGED. Ids below zero (padding) never merge."""
        keys = left.astype(np.int64) << 32 | right
        slots = self.slots(keys)
        found = self.keys[slots]
        ranks = np.where(found == keys, self.ranks[slots], UNMERGED)
        again = np.flatnonzero((found != keys) & (found >= 0))
        while len(again):
            slots[again] = (slots[again] + 1) % len(self.keys)
            found = self.keys[slots[again]]
            hit = found == keys[again]
            ranks[again[hit]] = self.ranks[slots[again[hit]]]
            again = again[~hit & (found >= 0)]
        return np.where((left >= 0) & (right >= 0), ranks, UNMERGED)


class ByteBPE:
    def __init__(self, spec: str):
        parsed = json.loads(spec)
        rules = parsed["pre_tokenizer"] or {}
        if parsed["normalizer"] or (rules.get("type"), rules.get("add_prefix_space"), rules.get("use_regex")) != ("ByteLevel", False, True):
            raise ValueError("only tokenizers that split plain text by the byte-level rules can be used")
        vocab, merges = parsed["model"]["vocab"], parsed["model"]["merges"]
        letters = byte_alphabet()
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.byte_ids = np.array([vocab[letter] for letter in letters], np.int32)
        self.pairs = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(merges)}
        self.ranks = RankTable(list(self.pairs))
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        self.added = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        by_length = sorted(self.added, key=len, reverse=True)
        self.split_added = re.compile("(" + "|".join(map(re.escape, by_length)) + ")" if by_length else "((?!))")
        self.split_words = regex.compile(PATTERN).findall
        self.stretches: dict[str, bytes] = {}

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Packed ids of short words of similar length: one merge per word and step, the lowest
        rank first, the leftmost among equals."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        parts = np.full((len(words), max(2, lengths.max())), -1, np.int32)
        parts[np.arange(parts.shape[1]) < lengths[:, None]] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        ranks, rows, done = self.ranks(parts[:, :-1].ravel(), parts[:, 1:].ravel()).reshape(len(words), -1), np.arange(len(words)), [b""] * len(words)
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            ended = best == UNMERGED
            for row, ids in zip(rows[ended].tolist(), parts[ended]):
                done[row] = ids[ids >= 0].tobytes()
            rows, at, best, parts, ranks = rows[~ended], at[~ended], best[~ended], parts[~ended], ranks[~ended]
            if len(rows):
                every = np.arange(len(rows))
                parts[every, at] = self.merged[best]
                parts = parts[np.arange(parts.shape[1]) != at[:, None] + 1].reshape(len(rows), -1)
                parts = np.pad(parts, ((0, 0), (0, 1)), constant_values=-1)
                ranks = ranks[np.arange(ranks.shape[1]) != at[:, None]].reshape(len(rows), -1)
                ranks = np.pad(ranks, ((0, 0), (0, 1)), constant_values=UNMERGED)
                ranks[every, at] = self.ranks(parts[every, at], parts[every, at + 1])
                inner = np.flatnonzero(at)
                ranks[inner, at[inner] - 1] = self.ranks(parts[inner, at[inner] - 1], parts[inner, at[inner]])
        return done

    def merge_long(self, word: bytes) -> bytes:
        """The same result in n log n steps: a heap of ranks over a linked list of parts."""
        parts = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        after, before = [*range(1, len(parts)), -1], list(range(-1, len(parts) - 1))
        heap = [(self.pairs[p], i) for i, p in enumerate(zip(parts, parts[1:])) if p in self.pairs]
        heapq.heapify(heap)
        while heap:
            rank, at = heapq.heappop(heap)
            right = after[at]
            if right < 0 or parts[at] < 0 or self.pairs.get((parts[at], parts[right])) != rank:
                continue
            parts[at], parts[right] = int(self.merged[rank]), -1
            after[at] = after[right]
            if after[at] >= 0:
                before[after[at]] = at
            for left in (before[at], at):
                pair = (parts[left], parts[after[left]]) if left >= 0 and after[left] >= 0 else None
                if pair in self.pairs:
                    heapq.heappush(heap, (self.pairs[pair], left))
        return np.array([p for p in parts if p >= 0], "<u4").tobytes()

    def encode_words(self, words: set[str]) -> dict[str, bytes]:
        """Packed ids of distinct words, merged in groups of similar length."""
        ids = {w: np.array([self.added[w]], "<u4").tobytes() for w in words if w in self.added}
        groups: dict[int, list[str]] = {}
        for word in words - ids.keys():
            groups.setdefault((len(word.encode()) + 3) // 4, []).append(word)
        for length, group in groups.items():
            if length * 4 > LONG_WORD:
                ids |= {w: self.merge_long(w.encode()) for w in group}
            else:
                ids |= zip(group, self.merge([w.encode() for w in group]))
        return ids

    def split(self, stretch: str) -> list[str]:
        """The words of a stretch of text, strings of added tokens among them."""
        if "<" not in stretch and stretch[1:].isalpha() and stretch[0] == " ":
            return [stretch]
        out = []
        for i, piece in enumerate(self.split_added.split(stretch)):
            out += [piece] if i % 2 else self.split_words(piece)
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text. A space after a word starts the next word, so each stretch from
        a space to the next is encoded once and remembered. A text where a space stands inside a
        longer run of white space is one stretch, since there the run decides."""
        cut = []
        for text in texts:
            if any(s in text for s in UNEVEN_SPACES):
                cut.append([text])
            else:
                first, *rest = text.split(" ")
                cut.append([first, *[" " + r for r in rest]])
        if len(self.stretches) > CACHED_WORDS:
            self.stretches.clear()
        known = self.stretches
        new = {s: self.split(s) for s in {s for stretches in cut for s in stretches if s not in known} if s}
        ids = self.encode_words({w for ws in new.values() for w in ws})
        known |= {s: ids[ws[0]] if len(ws) == 1 else b"".join(map(ids.__getitem__, ws)) for s, ws in new.items()}
        known[""] = b""
        out = [b"".join(map(known.__getitem__, stretches)) for stretches in cut]
        for stretches in cut:
            if len(stretches) == 1:
                known.pop(stretches[0], None)
        return out


@lru_cache(maxsize=2)
def token_bytes(spec: str) -> list[bytes]:
    """The bytes that each id of a tokenizer stands for: all that decoding needs."""
    parsed = json.loads(spec)
    vocab, added = parsed["model"]["vocab"], {t["content"]: t["id"] for t in parsed["added_tokens"]}
    byte_of = {letter: b for b, letter in enumerate(byte_alphabet())}
    table = [b""] * (1 + max([*vocab.values(), *added.values()]))
    for token, i in vocab.items():
        table[i] = bytes(byte_of[c] for c in token if c in byte_of)
    for token, i in added.items():
        table[i] = token.encode()
    return table


def decode_ids(table: list[bytes], ids: bytes) -> str:
    known = [i for i in np.frombuffer(ids, "<u4").tolist() if i < len(table)]
    return b"".join(map(table.__getitem__, known)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load(spec: str) -> ByteBPE:
    """The tokenizer of a JSON text; a Python worker builds it once and keeps its word cache."""
    return ByteBPE(spec)


def _spec(spark: SparkSession, tokenizer: str):
    with open(tokenizer, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encoder(spark: SparkSession, tokenizer: str):
    """A function from a text column to its packed ids, for the tokenizer file's path."""
    spec = _spec(spark, tokenizer)

    def encode(texts: pa.Array) -> pa.Array:
        bpe = load(spec.value)
        texts = [t or "" for t in texts.to_pylist()]
        cuts = range(0, len(texts), TEXTS_AT_ONCE)
        return pa.array([ids for i in cuts for ids in bpe.encode(texts[i : i + TEXTS_AT_ONCE])], pa.binary())

    return F.arrow_udf(encode, "binary").asNondeterministic()


def decoder(spark: SparkSession, tokenizer: str):
    """A function from packed ids to their text."""
    spec = _spec(spark, tokenizer)

    def decode(ids: pa.Array) -> pa.Array:
        table = token_bytes(spec.value)
        return pa.array([decode_ids(table, i or b"") for i in ids.to_pylist()], pa.string())

    return F.arrow_udf(decode, "string").asNondeterministic()


def n_ids(packed: Column) -> Column:
    """How many ids a packed value holds."""
    return F.floor(F.octet_length(packed) / 4).cast("long")


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Each document's packed ids: doc_id, ids."""
    encode = encoder(docs.sparkSession, tokenizer)
    return docs.select("doc_id", encode("text").alias("ids"))


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """The encoded documents with their text read back from the ids: doc_id, ids, text."""
    decode = decoder(encoded.sparkSession, tokenizer)
    return encoded.select("doc_id", "ids", decode("ids").alias("text"))
