"""Near-duplicate documents by SimHash: fingerprints that differ in few bits belong together.

A fingerprint is the bitwise majority of the hashes of a text's word shingles. The bits are cut
into blocks, so many that close fingerprints must agree on three of them whichever bits differ.
Rows are sorted by each choice of three blocks, and the Hamming distance is verified within a
group of equal blocks. A group yields links that connect its close members and not every pair,
so thousands of near copies stay cheap. Equal fingerprints are one row from the start.

Null and blank texts have fingerprint 0 and link like any other. Texts shorter than a shingle
are one shingle. Repeated rows have equal fingerprints, so they meet in one component.
"""

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitflow.llm.components import components
from admitflow.operators.materialize import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHARED_BLOCKS = 3
SEED = 42
SMALL_GROUP = 12


def simhash(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one text: a bit is set if over half the shingle hashes set it."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = map(b" ".join, zip(*(words[i:] for i in range(size))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, SEED) for s in joined), "<u8", len(words) - size + 1)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 100_000):
        octets = hashes[start : start + 100_000].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column, as a signed 64-bit integer."""

    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t, shingle) for t in texts.to_pylist()], pa.int64())

    return F.arrow_udf(fingerprints, "long").asNondeterministic()(text)


def block_masks(max_distance: int) -> list[int]:
    """Bit masks, one for each choice of SHARED_BLOCKS blocks: two fingerprints within the
    distance are equal under at least one of them."""
    n = max_distance + SHARED_BLOCKS
    blocks = [sum(1 << bit for bit in range(64 * i // n, 64 * (i + 1) // n)) for i in range(n)]
    masks = [sum(chosen) for chosen in combinations(blocks, SHARED_BLOCKS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def distance(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    """The number of differing bits. Counted unsigned: numpy counts the bits of a negative number's
    absolute value."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def close_links(group: np.ndarray, max_distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect the fingerprints of one group as all close pairs would."""
    left, links = group, []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            near = distance(left, reached[-1]) <= max_distance
            links.append((np.full(near.sum(), reached.pop()), left[near]))
            reached += links[-1][1].tolist()
            left = left[~near]
    return links


def _link_sorted(max_distance: int):
    """Reads rows sorted by (choice, block) and writes links between fingerprints."""

    def close_pairs(key: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]).any(axis=1)])
        sizes = np.diff(np.r_[starts, len(key)])
        room = np.repeat(starts + sizes, sizes) - np.arange(len(key))
        room[np.repeat(sizes > SMALL_GROUP, sizes)] = 0
        links = []
        for step in range(1, SMALL_GROUP):
            at = np.flatnonzero(room > step)
            at = at[distance(prints[at], prints[at + step]) <= max_distance]
            links.append((prints[at], prints[at + step]))
        for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
            links += close_links(prints[start : start + size], max_distance)
        a, b = (np.concatenate(side) for side in zip(*links))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in chain(batches, [None]):
            if batch is not None and not batch.num_rows:
                continue
            if batch is None:
                ended = 0
            else:
                choice, block, prints = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
                key = np.column_stack([choice.astype(np.int64), block])
                ended = np.flatnonzero((key != key[-1]).any(axis=1))
                ended = ended[-1] + 1 if len(ended) else 0
                if held and not ended and (held[-1][0][-1] == key[-1]).all():
                    held.append((key, prints))
                    continue
            if batch is not None:
                held.append((key[:ended], prints[:ended]))
            if sum(len(k) for k, _ in held):
                yield close_pairs(*(np.concatenate(part) for part in zip(*held)))
            held = [] if batch is None else [(key[ended:], prints[ended:])]

    return link


def linked_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) between the distinct values of the column `fingerprint`."""
    blocks = F.array(*(F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("block")) for i, mask in enumerate(block_masks(max_distance))))
    rows = prints.select("fingerprint", F.explode(blocks).alias("b")).select("b.choice", "b.block", "fingerprint")
    return rows.repartition("choice", "block").sortWithinPartitions("choice", "block").mapInArrow(_link_sorted(max_distance), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: doc_id, fingerprint (signed 64 bits) and component_id, the smallest
    doc_id that can be reached over links of at most `max_distance` differing bits."""
    prints = materialize(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    member = components(linked_fingerprints(distinct, max_distance)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(member, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    first = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(first, "component").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")
