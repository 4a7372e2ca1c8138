"""Fingerprints of whole documents as invertible Bloom lookup sketches of their paragraphs.

Each paragraph's digest is added to three cells of a sketch; a cell keeps a count, the XOR of its
digests and the XOR of their check hashes. Two sketches subtract cell by cell, which cancels what
both texts share. Peeling then recovers the differing digests: a cell with one digest left gives
it away, it is taken out of its other cells, and so on. If cells remain, the difference was too
large for the sketch, and both texts are sketched again with more cells. All of it is Spark
expressions over arrays within a row; no row depends on another.

Paragraphs are lines, in pieces of at most PIECE_WORDS words, so that an edit in a long line
leaves the rest of it comparable. Repeated paragraphs count once each, numbered by occurrence.
Null and blank texts have no paragraph and an empty sketch, and two of them are alike (1.0).
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

PIECE_WORDS = 24
HASHES = 3
BASE_CELLS = 8
ROUNDS = 12
FIRST_WIDTH = 4
SECTION_DIGESTS = 16
RETRIES = 5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def paragraph_digests(text: Column) -> Column:
    """The sorted digests of a text's paragraphs."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"(?:[^\x20\x09-\x0D]+[\x20\x09\x0B-\x0D]*){1,%d}" % PIECE_WORDS), F.lit(0))
    plain = F.sort_array(F.transform(pieces, lambda p: F.xxhash64(F.rtrim(p))))
    # Later copies of a paragraph get a digest of their own, so that the sketch holds a set.
    numbered = lambda all_: F.transform(all_, lambda d, i: F.when(F.coalesce(F.get(all_, i - 1) == d, F.lit(False)), F.xxhash64(d, i - F.array_position(all_, d))).otherwise(d))
    return _let(plain, numbered)


def _check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit(1))


def _places(digest: Column, width: Column) -> list[Column]:
    """The digest's cell in each of the three parts of a sketch."""
    return [(F.pmod(F.xxhash64(digest, F.lit(2 + k)), width) + k * width).cast("int") for k in range(HASHES)]


def _xor(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))


def sketch(digests: Column, width: Column) -> Column:
    """The cells of a sketch with three parts of `width` cells: n, key, check."""
    placed = F.transform(digests, lambda d: F.struct(d.alias("key"), _check(d).alias("check"), F.array(*_places(d, width)).alias("cells")))

    def cell(entries: Column) -> Column:
        return F.struct(F.size(entries).alias("n"), _xor(F.transform(entries, lambda e: e["key"])).alias("key"), _xor(F.transform(entries, lambda e: e["check"])).alias("check"))

    cells = F.sequence(F.lit(0), (HASHES * width - 1).cast("int"))
    return _let(placed, lambda all_: F.transform(cells, lambda at: _let(F.filter(all_, lambda e: F.get(e["cells"], (at / width).cast("int")) == at), cell)))


def subtract(a: Column, b: Column) -> Column:
    """The sketch of what two texts don't share: counts are 1 for the first's, -1 for the second's."""
    return F.zip_with(a, b, lambda x, y: F.struct((x["n"] - y["n"]).alias("n"), x["key"].bitwiseXOR(y["key"]).alias("key"), x["check"].bitwiseXOR(y["check"]).alias("check")))


def peel(cells: Column, width: Column) -> Column:
    """The digests that a difference holds, as rows of n (1 or -1) and key; null if cells remain."""
    pure = lambda c: (F.abs(c["n"]) == 1) & (c["check"] == _check(c["key"]))

    def take_out(state: Column, keys: Column) -> Column:
        placed = F.transform(keys, lambda k: F.struct(k["n"].alias("n"), k["key"].alias("key"), _check(k["key"]).alias("check"), F.array(*_places(k["key"], width)).alias("cells")))

        def without(cell: Column, gone: Column) -> Column:
            n = F.aggregate(gone, cell["n"], lambda sum_, g: sum_ - g["n"])
            return F.struct(n.alias("n"), cell["key"].bitwiseXOR(_xor(F.transform(gone, lambda g: g["key"]))).alias("key"), cell["check"].bitwiseXOR(_xor(F.transform(gone, lambda g: g["check"]))).alias("check"))

        left = _let(placed, lambda all_: F.transform(state["cells"], lambda c, at: _let(F.filter(all_, lambda e: F.get(e["cells"], (at / width).cast("int")) == at), lambda gone: without(c, gone))))
        return F.struct(left.alias("cells"), F.concat(state["found"], keys).alias("found"))

    def round_(state: Column, _: Column) -> Column:
        keys = F.array_distinct(F.transform(F.filter(state["cells"], pure), lambda c: F.struct(c["n"].alias("n"), c["key"].alias("key"))))
        return _let(keys, lambda k: F.when(F.size(k) == 0, state).otherwise(take_out(state, k)))

    nothing = F.array().cast("array<struct<n: int, key: bigint>>")
    end = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), F.struct(cells.alias("cells"), nothing.alias("found")), round_)
    clean = lambda s: ~F.exists(s["cells"], lambda c: (c["n"] != 0) | (c["key"] != 0))
    return _let(end, lambda s: F.when(clean(s), s["found"]))


def _section_difference(a: Column, b: Column) -> Column:
    """The differing digests of one section, from sketches that grow until peeling succeeds. The
    first is small, for near versions; the next has room for texts that share nothing."""
    fitted = ((F.size(a) + F.size(b)) / 2 + FIRST_WIDTH).cast("int")
    widths = F.array(F.lit(FIRST_WIDTH), *(fitted * (1 << i) for i in range(RETRIES)))
    attempt = lambda width: peel(subtract(sketch(a, width), sketch(b, width)), width)
    unknown = F.lit(None).cast("array<struct<n: int, key: bigint>>")
    return F.aggregate(widths, unknown, lambda found, width: F.when(found.isNotNull(), found).otherwise(attempt(width)))


def difference(a: Column, b: Column) -> Column:
    """The digests in which two texts differ. Long texts are compared in sections, by the range
    that a digest falls in, so that the work grows with their length and not its square."""
    n = F.greatest(F.lit(1), ((F.size(a) + F.size(b)) / SECTION_DIGESTS).cast("int"))

    def section(n: Column, at: Column) -> Column:
        own = lambda digests: F.filter(digests, lambda d: F.pmod(d, n) == at)
        return _let(F.struct(own(a).alias("a"), own(b).alias("b")), lambda s: _section_difference(s["a"], s["b"]))

    return _let(n, lambda n: F.flatten(F.transform(F.sequence(F.lit(0), n - 1), lambda at: section(n, at))))


def likeness(a: Column, b: Column) -> Column:
    """Shared paragraphs by all paragraphs of two texts (their digests), 0 to 1."""
    total = F.size(a) + F.size(b)
    shared = lambda differing: (total - differing) / (total + differing)
    return F.when(total == 0, F.lit(1.0)).otherwise(_let(F.size(difference(a, b)), shared))


def fingerprint(digests: Column) -> Column:
    """A text's smallest sketch as hexadecimal text: per cell its count, digests and checks."""
    cells = F.transform(sketch(digests, F.lit(BASE_CELLS)), lambda c: F.concat(F.lpad(F.hex(c["n"]), 8, "0"), F.lpad(F.hex(c["key"]), 16, "0"), F.lpad(F.hex(c["check"]), 16, "0")))
    return F.lower(F.array_join(cells, ""))
