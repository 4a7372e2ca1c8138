"""Removes long passages that occur more than once in the corpus, exactly, word by word.

A window is a fixed number of consecutive words. Windows are dealt to shards by content: each goes
with its smallest hashed word group (its anchor), so equal windows always meet in one shard, and
neighbouring windows with one anchor travel as one stretch of words. Anchors that occur once in
the corpus cannot belong to a repeated window; their stretches stay where they are. Each shard
builds a compressed FM-index over its stretches and streams them against it by backward search,
which reports the intervals that occur twice or more. The covered words are then removed.

An anchor with very many stretches would make one shard large. Its windows are named by a 128-bit
digest and dealt one by one, over as many shards as they need. A window that a task meets again is
known to repeat, so however common a window is, its shard gets two rows from a task.

Null, empty and short texts have no window and keep all their words. Repeated rows repeat each
other's windows, so a text of at least a window that occurs twice goes entirely, in both places.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitflow.llm.fm_index import repeats
from admitflow.operators.materialize import work_path

WINDOW_WORDS = 35
ANCHOR_WORDS = 6
LONGEST_RUN = 64
SHARD_WORDS = 400_000
HOT_ANCHOR = 10_000
REMEMBERED = 200_000


def word_hashes(text: str | None) -> np.ndarray:
    words = (text or "").encode().split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def word_groups(words: np.ndarray, window: int) -> np.ndarray:
    """The hash of each group of adjacent words from which anchors are chosen."""
    size = min(ANCHOR_WORDS, window)
    groups = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        groups = (groups ^ words[i : i + len(groups)]) * np.uint64(0x9E3779B97F4A7C15)
        groups ^= groups >> np.uint64(32)
    return groups


def anchor_runs(groups: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: the anchor's hash, the first window and the end."""
    per_window, covered, least = window - min(ANCHOR_WORDS, window) + 1, 1, groups
    if len(groups) < per_window:
        return groups[:0], np.zeros(0, np.int64), np.zeros(0, np.int64)
    while covered < per_window:
        step = min(covered, per_window - covered)
        least, covered = np.minimum(least[:-step], least[step:]), covered + step
    place = np.arange(len(least))
    new = np.r_[True, least[1:] != least[:-1]]
    since = place - np.maximum.accumulate(np.where(new, place, 0))
    starts = np.flatnonzero(since % LONGEST_RUN == 0)
    return least[starts], starts, np.r_[starts[1:], len(least)]


def _anchors(window: int):
    """Each text's anchors, and how many times the text holds their word group."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [], [], []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                groups = word_groups(word_hashes(text), window)
                anchor = np.unique(anchor_runs(groups, window)[0])
                if doc is not None and len(anchor):
                    at = np.minimum(np.searchsorted(anchor, groups), len(anchor) - 1)
                    times = np.bincount(at[anchor[at] == groups], minlength=len(anchor))
                    for column, values in zip(columns, (np.full(len(anchor), doc), anchor.view(np.int64), times)):
                        column.append(values)
            if columns[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["doc_id", "anchor", "times"])

    return anchors


def _stretches(window: int):
    """The stretches of words around anchors that repeat in the corpus."""

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int, int | None, int, bytes]] = []
        seen: dict[bytes, bool] = {}
        for batch in batches:
            for doc, text, repeated in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "repeated"))):
                if not repeated:
                    continue
                words = word_hashes(text)
                hot = {r["anchor"]: r["hot"] for r in repeated}
                anchors, starts, ends = anchor_runs(word_groups(words, window), window)
                for anchor, start, end in zip(anchors.view(np.int64).tolist(), starts.tolist(), ends.tolist()):
                    if anchor not in hot:
                        continue
                    if not hot[anchor]:
                        rows.append((anchor, doc, start, words[start : end + window - 1].tobytes()))
                        continue
                    for at in range(start, end):
                        name = xxhash.xxh3_128_digest(words[at : at + window].tobytes()) + NAMED
                        shard = int.from_bytes(name[:8], "little", signed=True)
                        if name in seen:
                            # Known to repeat: it needs no shard. The first one's shard hears once.
                            rows.append((hash((doc, at)), doc, at, KNOWN))
                            if not seen[name]:
                                rows.append((shard, None, at, name))
                            seen[name] = True
                        else:
                            rows.append((shard, doc, at, name))
                            seen[name] = False
                if len(seen) > REMEMBERED:
                    seen.clear()
                if len(rows) > 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), STRETCH.types)], STRETCH.names)
                    rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), STRETCH.types)], STRETCH.names)

    return stretches


KNOWN = b"k"
NAMED = b"w"  # ends the digest of a window, so its length tells it from a stretch of word hashes
STRETCH = pa.schema([("shard", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("words", pa.binary())])


def _repeated_intervals(window: int):
    """Streams sorted stretches through one index after another, cut between shard keys."""

    def search(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        places: dict[bytes, list[tuple[int, int]]] = {}
        for doc, start, words in rows:
            places.setdefault(words, []).append((doc, start))
        found = [(doc, start, start + window) for doc, start in places.pop(KNOWN, [])]
        named = [w for w in places if len(w) % 8]
        texts = [w for w in places if not len(w) % 8]
        found += [(doc, start, start + window) for w in named if len(places[w]) > 1 for doc, start in places[w] if doc is not None]
        intervals = repeats([np.frombuffer(w, np.uint64) for w in texts], window) if texts else []
        for words, some in zip(texts, intervals):
            some = [(0, len(words) // 8)] if len(places[words]) > 1 else some
            found += [(doc, start + a, start + b) for doc, start in places[words] for a, b in some]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], [], []))], ["doc_id", "low", "high"])

    def intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            for shard, doc, start, words in zip(*(c.to_pylist() for c in batch.columns)):
                if size > 8 * SHARD_WORDS and shard != last:
                    yield search(held)
                    held, size = [], 0
                held.append((doc, start, words))
                size, last = size + len(words), shard
        if held:
            yield search(held)

    return intervals


def _remove(texts: pa.Array, intervals: pa.Array) -> pa.Array:
    out = []
    for text, some in zip(texts.to_pylist(), intervals.to_pylist()):
        words = (text or "").encode().split()
        keep = np.ones(len(words), bool)
        for interval in some or []:
            keep[interval["low"] : interval["high"]] = False
        kept = b" ".join(w for w, k in zip(words, keep.tolist()) if k) if some else b" ".join(words)
        out.append({"n_words": len(words), "n_removed": int((~keep).sum()), "kept": kept.decode()})
    return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))


def repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, hot: int = HOT_ANCHOR) -> DataFrame:
    """Per document with repeated windows: doc_id and `intervals`, a list of word ranges (low,
    high) that cover them. A document's ranges may overlap. `docs`: doc_id (integer), text. Other
    columns are not used, but travel with the text: a caller that joins `docs` to the result by doc_id
    then reads the same shuffle again, and texts cross the network once."""
    spark = docs.sparkSession
    path = work_path(spark, "anchors")
    docs.select("doc_id", "text").mapInArrow(_anchors(window), "doc_id long, anchor long, times long").write.parquet(path)
    anchors = spark.read.parquet(path)
    often = anchors.groupBy("anchor").agg(F.sum("times").alias("n")).where("n > 1").select("anchor", (F.col("n") > hot).alias("hot"))
    repeated = anchors.join(often, "anchor").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "hot")).alias("repeated"))
    around = docs.join(repeated, "doc_id", "left")
    dealt = around.mapInArrow(_stretches(window), "shard long, doc_id long, start long, words binary").repartition("shard").sortWithinPartitions("shard")
    found = dealt.mapInArrow(_repeated_intervals(window), "doc_id long, low long, high long")
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("intervals"))


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, hot: int = HOT_ANCHOR) -> DataFrame:
    """Each document without the words of repeated windows: doc_id, n_words, n_removed and kept,
    the remaining words joined by single spaces."""
    remove = F.arrow_udf(_remove, "struct<n_words: long, n_removed: long, kept: string>").asNondeterministic()
    # A digest of id and text tells rows apart, as two texts may share an id or have none.
    rows = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text", F.col("doc_id").alias("id"))
    joined = rows.join(repeated_passages(rows, window, hot), "doc_id", "left")
    return joined.select(F.col("id").alias("doc_id"), remove("text", "intervals").alias("r")).select("doc_id", "r.*")
