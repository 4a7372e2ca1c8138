"""Phrases of two to four words that occur together more often than their parts suggest.

Words are counted per language. A task turns its texts into blocks of word codes; the words frequent
enough to be part of a phrase get ids by falling frequency. Pairs of neighbouring ids are counted by
direct address: the id square is cut into tiles, crowded tiles (those of frequent words) are counted
in a dense array, all other pairs as sorted coordinates. Spark adds up the blocks' counts. Frequent
pairs are ranked again and become the ids of the next round, in which two neighbouring pairs that
share a word are a phrase of three, then of four. Every count is exact, since a phrase is never more
frequent than its parts.

Texts are lower-cased (A-Z only) and cut into pieces at `[.,;:!?]` and line ends; words are runs of
anything but spaces and tabs; phrases stay within a piece. Null and empty texts hold no words. A
null language is `und`. Repeated rows count as often as they occur. Other columns are not used. An
empty table gives no rows. A block holds whole texts, so memory grows with the longest text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admitflow.operators.materialize import materialize
from admitflow.operators.ranking import number_rows

BLOCK_BYTES = 12_000_000
ROWS_AT_ONCE = 200_000
TILE = 1_024
# Tiles are told apart up to this many along each side; further out, none is crowded.
TILES = 16
LONGEST = 4
# Up to this many frequent words or pairs are sent to every task (12 to 30 bytes each); more are
# joined to the blocks.
SHARED = 2_000_000
BREAKS = b".,;:!?\n\x0b\x0c\r"
LETTERS = bytes.maketrans(bytes(range(65, 91)) + BREAKS + b"\t", bytes(range(97, 123)) + b"\n" * len(BREAKS) + b" ")


def pack(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(values.astype(np.int32).tobytes())


def unpack(value: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(value), np.int32)


def unpack_words(value: bytes) -> pa.Array:
    return pa.array(zstandard.ZstdDecompressor().decompress(value).split(b" ")).cast(pa.string())


def coded(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """Distinct words, and the texts as their codes with -1 between pieces."""
    spaced = b"\n".join(texts).translate(LETTERS).replace(b"\n", b" \n ")
    tokens = pc.split_pattern(pa.array([spaced], pa.large_binary()), b" ").values.dictionary_encode()
    words = tokens.dictionary.to_pylist()
    codes = tokens.indices.to_numpy()
    if b"" in words:
        codes = codes[codes != words.index(b"")]
    return words, np.where(codes == words.index(b"\n"), -1, codes) if b"\n" in words else codes


def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of one language as rows: block, lang, n (words), ids (packed word codes), words (packed)."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        by_lang: dict[str, list[list[bytes]]] = {}
        room: dict[str, int] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
            if text:
                if room.get(lang, 0) <= 0:
                    by_lang.setdefault(lang, []).append([])
                    room[lang] = BLOCK_BYTES
                by_lang[lang][-1].append(text)
                room[lang] -= len(text)
        for lang, texts in ((lang, texts) for lang, blocks in by_lang.items() for texts in blocks):
            words, codes = coded(texts)
            listed = zstandard.ZstdCompressor(level=1).compress(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([lang]), pa.array([int((codes >= 0).sum())]), pa.array([pack(codes)]), pa.array([listed])],
                ["block", "lang", "n", "ids", "words"],
            )
            number += 1


def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each block with their codes and counts."""
    for batch in batches:
        for block, lang, ids, listed in zip(*(batch[c].to_pylist() for c in ("block", "lang", "ids", "words"))):
            words = unpack_words(listed)
            codes = unpack(ids)
            counts = np.bincount(codes[codes >= 0], minlength=len(words))
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), block)), pa.array(used), pa.array([lang] * len(used), pa.string()), words.take(pa.array(used)), pa.array(counts[used])],
                ["block", "key", "lang", "word", "count"],
            )


def pair_keys(ids: np.ndarray) -> np.ndarray:
    """One number for each id and its right neighbour, -1 where either is missing."""
    left, right = ids[:-1].astype(np.int64), ids[1:]
    return np.where((left >= 0) & (right >= 0), left << 32 | right, -1)


def count_pairs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of neighbouring ids with their counts, tile by tile."""
    keys = keys[keys >= 0]
    left, right = keys >> 32, keys & 0xFFFFFFFF
    near = (left < TILE * TILES) & (right < TILE * TILES)
    tile = np.where(near, left // TILE * TILES + right // TILE, TILES * TILES)
    crowded = np.bincount(tile, minlength=TILES * TILES + 1)[:-1]
    found, counts, rest = [], [], np.ones(len(keys), bool)
    for t in np.flatnonzero(crowded >= TILE * TILE // 16).tolist():
        own = tile == t
        cells = np.bincount(left[own] % TILE * TILE + right[own] % TILE)
        used = np.flatnonzero(cells)
        found.append((t // TILES * TILE + used // TILE) << 32 | (t % TILES * TILE + used % TILE))
        counts.append(cells[used])
        rest &= ~own
    sparse, n = np.unique(keys[rest], return_counts=True)
    return np.concatenate([*found, sparse]), np.concatenate([*counts, n])


def pairs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of neighbouring ids of each block with their counts."""
    for batch in batches:
        for block, ids in zip(batch["block"].to_pylist(), batch["ids"].to_pylist()):
            keys, counts = count_pairs(pair_keys(unpack(ids)))
            for i in range(0, len(keys), ROWS_AT_ONCE):
                some = keys[i : i + ROWS_AT_ONCE]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), block)), pa.array(some), pa.array(counts[i : i + ROWS_AT_ONCE])], ["block", "key", "count"])


def relabel(keys: np.ndarray, known: pa.Table) -> np.ndarray:
    """The new id of each key, -1 for keys that are not known."""
    order = known["key"].to_numpy().argsort()
    sorted_keys, ids = known["key"].to_numpy()[order], known["id"].to_numpy()[order]
    if not len(ids):
        return np.full(len(keys), -1)
    place = np.minimum(np.searchsorted(sorted_keys, keys), len(ids) - 1)
    return np.where(sorted_keys[place] == keys, ids[place], -1)


def relabelled(blocks: DataFrame, known: DataFrame, pairs: bool) -> DataFrame:
    """Blocks whose codes, or pairs of ids, are replaced by the ids of `known` (block, key, id)."""

    def replace(block: pa.Table, known: pa.Table) -> pa.Table:
        ids = [unpack(v) for v in block["ids"].to_pylist()]
        new = [pack(relabel(pair_keys(i) if pairs else i, known)) for i in ids]
        return pa.table({"block": block["block"], "ids": pa.array(new, pa.binary())})

    by_block = blocks.select("block", "ids").groupBy("block").cogroup(known.select("block", "key", "id").groupBy("block"))
    return materialize(by_block.applyInArrow(replace, "block long, ids binary"))


def relabelled_by_lookup(blocks: DataFrame, frequent: DataFrame, pairs: bool) -> DataFrame:
    """The same when `frequent` (key, or lang and word, with id) is small enough for every task."""
    known = blocks.sparkSession.sparkContext.broadcast(frequent.select(*(["key"] if pairs else ["lang", "word"]), "id").toArrow())

    def word_ids(codes: np.ndarray, lang: str, words: pa.Array) -> np.ndarray:
        own = known.value.filter(pc.equal(known.value["lang"], lang))
        place = pc.index_in(words, own["word"]).fill_null(-1).to_numpy(zero_copy_only=False)
        # The last entry serves places and codes of -1.
        ids = np.append(own["id"].to_numpy(), -1)[place]
        return np.append(ids, -1)[codes]

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = map(unpack, batch["ids"].to_pylist())
            if pairs:
                new = [relabel(pair_keys(i), known.value) for i in ids]
            else:
                new = [word_ids(i, lang, unpack_words(words)) for i, lang, words in zip(ids, batch["lang"].to_pylist(), batch["words"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["block"], pa.array(map(pack, new), pa.binary())], ["block", "ids"])

    return materialize(blocks.mapInArrow(replace, "block long, ids binary"))


def ranked(frequent: DataFrame, keys: list[str]) -> DataFrame:
    """Adds `id`, numbered from 0 by falling count."""
    numbered, _ = number_rows(frequent, [F.desc("count"), *map(F.asc, keys)], "number")
    return materialize(numbered.withColumn("id", (F.col("number") - 1).cast("int")).drop("number", "_range"))


def whole(c: str | Column) -> Column:
    """A count as a decimal, whose products with small factors can't overflow."""
    return (F.col(c) if isinstance(c, str) else c).cast("decimal(20,0)")


def cut_score(a: Column, left: Column, right: Column) -> Column:
    return F.call_function("div", whole(a) * F.lit(2_000_000).cast("decimal(10,0)"), whole(left) + whole(right))


def longer_phrases(pairs: DataFrame, parts: DataFrame, length: int) -> DataFrame:
    """Describes ranked pairs of the phrases `parts`: text, last word, the counts of the first and of
    the last 1, 2, ... words, and the cut with the lowest score."""
    first = parts.select(F.col("id").alias("left"), "lang", "text", "starts")
    second = parts.select(F.col("id").alias("right"), "last", "ends")
    joined = pairs.join(first, "left").join(second, "right")
    cuts = []
    for k in range(1, length):
        l, r = F.col("starts")[k - 1], F.col("ends")[length - k - 1]
        cuts.append(F.struct(cut_score(F.col("count"), l, r).alias("score"), F.lit(k).alias("k"), l.alias("l"), r.alias("r")))
    return materialize(
        joined.select(
            "id", "left", "right", "lang", "count", "last",
            F.concat_ws(" ", "text", "last").alias("text"),
            F.concat("starts", F.array("count")).alias("starts"),
            F.concat("ends", F.array("count")).alias("ends"),
            (F.least(*cuts) if len(cuts) > 1 else cuts[0]).alias("cut"),
        )
    )


def without_parts(phrases: DataFrame, longer: DataFrame | None) -> DataFrame:
    """Leaves out phrases that lie in a longer one at least 0.8 times as frequent. The phrases one
    word longer decide, as any still longer one is at most as frequent as one of those."""
    if longer is None:
        return phrases
    around = longer.select(F.explode(F.array_distinct(F.array("left", "right"))).alias("id"), F.col("count").alias("around"))
    return phrases.join(around.groupBy("id").agg(F.max("around").alias("around")), "id", "left").where(
        F.col("around").isNull() | (whole("around") * 100 < whole("count") * 80)
    )


def collocations(docs: DataFrame, min_count: int = 30, top: int = 2_000) -> DataFrame:
    """Each language's `top` phrases: lang, rank, phrase, a (its count), l and r (counts of the two
    parts of its lowest-scoring cut), n (all words of the language), score = 2,000,000 a / (l + r),
    rounded down."""
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    blocks = materialize(texts.mapInArrow(blocks_of, "block long, lang string, n long, ids binary, words binary"))
    n_words = materialize(blocks.groupBy("lang").agg(F.sum("n").alias("n")))
    words = blocks.mapInArrow(words_of, "block long, key long, lang string, word string, count long")
    frequent = words.groupBy("lang", "word").agg(F.sum("count").alias("count")).where(F.col("count") >= min_count)
    frequent = ranked(frequent, ["lang", "word"])
    if frequent.count() <= SHARED:
        blocks = relabelled_by_lookup(blocks, frequent, pairs=False)
    else:
        blocks = relabelled(blocks, words.drop("count").join(frequent, ["lang", "word"]), pairs=False)
    one = F.array("count")
    phrases = [frequent.select("id", "lang", "count", F.col("word").alias("text"), F.col("word").alias("last"), one.alias("starts"), one.alias("ends"))]
    for length in range(2, LONGEST + 1):
        pairs = blocks.mapInArrow(pairs_of, "block long, key long, count long")
        frequent = pairs.groupBy("key").agg(F.sum("count").alias("count")).where(F.col("count") >= min_count)
        frequent = ranked(frequent, ["key"])
        if length < LONGEST and frequent.count() <= SHARED:
            blocks = relabelled_by_lookup(blocks, frequent, pairs=True)
        elif length < LONGEST:
            blocks = relabelled(blocks, pairs.drop("count").join(frequent, "key"), pairs=True)
        sides = frequent.select("id", "count", F.shiftright("key", 32).cast("int").alias("left"), F.col("key").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("right"))
        phrases.append(longer_phrases(sides, phrases[-1], length))
    kept = None
    for shorter, longer in zip(phrases[1:], [*phrases[2:], None]):
        own = without_parts(shorter, longer).select("lang", F.col("text").alias("phrase"), F.col("count").alias("a"), "cut.l", "cut.r", "cut.score")
        kept = own if kept is None else kept.unionByName(own)
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    first = kept.withColumn("rank", place).where(F.col("rank") <= top)
    return first.join(n_words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
