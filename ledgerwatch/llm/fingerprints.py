"""Document fingerprints by one-permutation MinHash, in SQL functions only.

Every five-word shingle is hashed once. The top bits of the hash name a bin, and each
bin keeps its smallest hash. An empty bin probes the other bins in a random order of
its own until it meets a filled one and takes that value (optimal densification; the
order is the same for all documents). The lowest four bits of each bin are stored as
one hexadecimal digit, and the likeness of two fingerprints is corrected for digits
that agree by chance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
CHANCE = 1 / 16  # two unrelated digits agree this often
SEPARATORS = r"[\x20\x09-\x0D]+"
LOW = (1 << 64 - BIN_BITS) - 1  # the bits of a hash below its bin


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def shingle_hashes(words: Column) -> Column:
    """A hash per five words in a row; one for all words if there are fewer; none without words."""
    rolled = lambda h: F.transform(F.sequence(F.lit(0), F.size(h) - SHINGLE),
                                   lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(SHINGLE)]))
    short = lambda h: F.when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(F.array().cast("array<bigint>"))
    return bound(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.when(F.size(h) >= SHINGLE, rolled(h)).otherwise(short(h)))


def _bin(h: Column) -> Column:
    return F.shiftrightunsigned(h, 64 - BIN_BITS)


def fingerprint(text: Column) -> Column:
    """128 hexadecimal digits, equal for equal texts; an empty string for a null text or one without words."""
    # One mark for each bin, above all other hashes of the bin, so that every bin has a first entry in the sorted array.
    marks = F.transform(F.sequence(F.lit(0).cast("bigint"), F.lit(BINS - 1).cast("bigint")),
                        lambda b: F.shiftleft(b, 64 - BIN_BITS).bitwiseOR(F.lit(LOW)))

    def lowest(ordered: Column) -> Column:
        first = F.filter(ordered, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(ordered, i - 1))))
        return F.transform(first, lambda h: F.when(h.bitwiseAND(F.lit(LOW)) != LOW, h))

    def probed(bins: Column, at: Column) -> Column:
        # Seven bits of the bin's own hash name each probe; after the ninth, the filled bins are taken in an order drawn from it.
        order = F.xxhash64(at)
        probes = [F.get(bins, F.shiftright(order, BIN_BITS * k).bitwiseAND(F.lit(BINS - 1)).cast("int")) for k in range(9)]
        rest = F.array_min(F.transform(F.array_compact(bins), lambda h: F.struct(F.xxhash64(at, _bin(h)), h.alias("h")))).h
        return F.coalesce(F.get(bins, at), *probes, rest)

    def digits(bins: Column) -> Column:
        # The bin's number goes into the digit, so bins that share a value still differ by chance alone.
        digit = lambda h, at: F.hex(F.xxhash64(probed(bins, at), at).bitwiseAND(F.lit(15)))
        return F.array_join(F.transform(bins, digit), "")

    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")
    return bound(shingle_hashes(words), lambda hashes: F.when(F.size(hashes) == 0, "").otherwise(
        bound(bound(F.sort_array(F.concat(hashes, marks)), lowest), digits)))


def likeness(a: Column, b: Column) -> Column:
    """The estimated Jaccard similarity of two fingerprints, from 0 to 1. Two empty ones are alike."""
    same = F.size(F.filter(F.sequence(F.lit(1), F.lit(BINS)), lambda i: F.substr(a, i, F.lit(1)) == F.substr(b, i, F.lit(1))))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(
        F.greatest(F.lit(0.0), (same / BINS - CHANCE) / (1 - CHANCE)))


def document_fingerprints(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the column ``fingerprint``; an existing column of this name is replaced."""
    return docs.withColumn("fingerprint", fingerprint(F.col(text_col)))
