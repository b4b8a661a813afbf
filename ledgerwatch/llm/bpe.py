"""Byte-level BPE encoding and decoding with ranks from a ``.tiktoken`` file.

Texts are split into pre-tokens by character class. The distinct pre-tokens of a
slice are merged together: they share one linked list of symbols and one queue of
merge ranks. The queue keeps a bucket of list positions for each rank and a
hierarchical bitmap of the filled buckets, so a find-first-set in three words gives
the next rank. Entries whose pair has changed since are skipped. A pre-token of any
length therefore costs one queue entry per symbol and merge.
"""

from __future__ import annotations

import base64
import os
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm import columnar as C

LETTER, NUMBER, SPACE, OTHER = range(4)
# Unicode's White_Space property.
SPACES = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
NO_RANK = 1 << 30
VOCABULARY = "byte_bpe_multi_50k.tiktoken"  # for many languages
SLICE = 4 * C.SLICE_BYTES  # the more pre-tokens merge together, the fewer steps each one costs
KEPT = 300_000  # pre-tokens whose ids a task remembers


def character_classes() -> np.ndarray:
    """The class of each code point: letter, number, white space or other."""
    kinds = {"L": LETTER, "N": NUMBER}
    out = np.array([kinds.get(unicodedata.category(chr(i))[0], OTHER) for i in range(sys.maxunicode + 1)], np.uint8)
    out[SPACES] = SPACE
    return out


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Vocabulary:
    """Ranks, and for every pair of tokens that merges, the merged token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        size = max(ranks.values()) + 1
        self.tokens = [b""] * size
        pairs = {}
        for token, rank in ranks.items():
            self.tokens[rank] = token
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], np.int64)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.classes = character_classes()

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each merged pair; NO_RANK where a pair doesn't merge."""
        if not len(self.keys):
            return np.full(len(left), NO_RANK)
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.merged[at], NO_RANK)


class RankQueue:
    """Buckets of positions per merge rank, under a bitmap of three levels."""

    def __init__(self, size: int):
        self.words = [[0] * (size // 64 ** k + 1) for k in (1, 2, 3)]
        self.buckets: dict[int, list[np.ndarray]] = {}

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(np.diff(ranks, prepend=-1, append=-1)).tolist()
        for a, b in zip(cuts[:-1], cuts[1:]):
            rank = int(ranks[a])
            if rank == NO_RANK:
                break
            if rank not in self.buckets:
                self.buckets[rank] = []
                bit = rank
                for level in self.words:
                    level[bit >> 6] |= 1 << (bit & 63)
                    bit >>= 6
            self.buckets[rank].append(positions[a:b])

    def pop(self) -> tuple[int, np.ndarray] | None:
        """The lowest rank and its positions in ascending order."""
        at = next((i for i, word in enumerate(self.words[2]) if word), None)
        if at is None:
            return None
        for level in reversed(self.words):
            word = level[at]
            at = at << 6 | (word & -word).bit_length() - 1
        rank, bit = at, at
        for level in self.words:
            level[bit >> 6] &= ~(1 << (bit & 63))
            if level[bit >> 6]:
                break
            bit >>= 6
        parts = self.buckets.pop(rank)
        return rank, parts[0] if len(parts) == 1 else np.unique(np.concatenate(parts))


def merge(pieces: list[bytes], vocabulary: Vocabulary, single: bool = False) -> list[np.ndarray]:
    """The token ids of each pre-token.

    All positions of a rank merge at once. That is the same as merging them from left
    to right unless a merge makes a pair of a lower rank; pre-tokens in which this
    happens are done again with one merge at a time (``single``).
    """
    data = np.frombuffer(b"".join(pieces), np.uint8)
    lengths = np.array([len(p) for p in pieces], np.int64)
    piece = np.repeat(np.arange(len(pieces), dtype=np.int32), lengths)
    n = len(data)
    symbol = np.append(vocabulary.bytes[data], -1).astype(np.int32)
    after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
    alive, again = np.ones(n + 1, bool), np.zeros(len(pieces), bool)
    own = np.append(piece, np.int32(-1))

    def ranks_at(positions: np.ndarray) -> np.ndarray:
        following = after[positions]
        ranks = vocabulary.rank(symbol[positions], symbol[following])
        return np.where(own[positions] == own[following], ranks, NO_RANK)

    current = np.full(n + 1, NO_RANK, np.int32)
    every = np.arange(n, dtype=np.int32)
    current[:n] = ranks_at(every)
    queue = RankQueue(len(vocabulary.tokens))
    queue.push(current[:n], every)
    while (entry := queue.pop()) is not None:
        rank, at = entry
        at = at[alive[at] & (current[at] == rank)]
        if not len(at):
            continue
        if single:
            first = np.append(True, own[at[1:]] != own[at[:-1]])
            queue.push(np.full(int((~first).sum()), rank), at[~first])
            at = at[first]
        else:  # of pairs that overlap, every other one merges, from the left
            start = np.append(True, before[at[1:]] != at[:-1])
            run = np.arange(len(at))
            at = at[(run - np.maximum.accumulate(np.where(start, run, 0))) % 2 == 0]
        gone = after[at]
        symbol[at] = rank
        alive[gone] = False
        after[at] = after[gone]
        inner = after[at] <= n
        before[after[at][inner]] = at[inner]
        left = before[at]
        changed = np.unique(np.concatenate([at, left[left >= 0]]))
        current[changed] = ranks_at(changed)
        if not single:
            again[own[changed[current[changed] < rank]]] = True
        queue.push(current[changed], changed)
    ids = symbol[:n][alive[:n]]
    counts = np.bincount(piece[alive[:n]], minlength=len(pieces))
    out = np.split(ids, np.cumsum(counts)[:-1]) if pieces else []
    redo = np.flatnonzero(again).tolist()
    for i, one in zip(redo, merge([pieces[i] for i in redo], vocabulary, True) if redo else []):
        out[i] = one
    return out


def pre_token_starts(points: np.ndarray, first: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where pre-tokens start in code points ``points``; ``first`` marks each text's first one.

    A pre-token is a contraction ('s 't 're 've 'm 'll 'd), or a run of letters, of
    numbers or of other characters with at most one blank before it, or white space.
    White space leaves its last character to what follows.
    """
    n = len(points)
    kind = classes[points]
    start = first.copy()
    start[1:] |= kind[1:] != kind[:-1]
    space, blank = kind == SPACE, points == 32
    follows = np.append(~space[1:] & ~first[1:], False)  # something other than white space comes next in the text
    start[1:] |= (space & follows)[1:]                   # the last white space before it stands alone
    joined = np.append(False, (blank & follows)[:-1])
    start[joined] = False                                # or, if it is a blank, belongs to it
    quote = np.flatnonzero((points == 39) & start)
    if len(quote):
        ends = np.append(np.flatnonzero(first)[1:], n)
        limit = ends[np.searchsorted(ends, quote, "right")]
        padded = np.append(points, [0, 0, 0])
        for word in CONTRACTIONS:
            hit = quote + len(word) < limit
            for k, letter in enumerate(word, 1):
                hit &= padded[np.minimum(quote + k, n)] == ord(letter)
            at = quote[hit]
            start[at + 1] = False
            stop = at + len(word) + 1
            start[stop[stop < n]] = True
            quote, limit = quote[~hit], limit[~hit]
    return np.flatnonzero(start)


def whole_pre_tokens(texts: pa.Array, limit: int = C.SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Pieces of texts as ``columnar.pieces`` gives them, but cut only where white space follows other characters.

    A pre-token always ends there, so a long text has the same pre-tokens as its pieces.
    """
    for a, b in C.slices(texts, limit):
        data, offsets = C.utf8(texts.slice(a, b - a))
        if len(data) <= limit:
            yield a, data, offsets
            continue
        start = 0
        while start < len(data):
            stop = start + limit
            while stop < len(data):
                near = data[stop:stop + limit]
                cuts = np.flatnonzero((near[:-1] > 32) & (near[:-1] < 127) & ((near[1:] == 32) | (near[1:] == 10)))
                if len(cuts):
                    stop += int(cuts[0]) + 1
                    break
                stop += limit
            yield a, data[start:stop], np.array([0, min(stop, len(data)) - start])
            start = stop


class Encoder:
    """Encodes slices of texts; remembers the ids of pre-tokens it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.known = vocabulary, {}

    def split(self, data: np.ndarray, offsets: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """The distinct pre-tokens, the number of each one in turn, and how many lie before each text."""
        lead = np.flatnonzero((data & 0xC0) != 0x80).astype(np.int32)  # the first byte of each code point
        points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        first = np.zeros(len(data) + 1, bool)
        first[offsets[:-1]] = True
        starts = lead[pre_token_starts(points, first[lead], self.vocabulary.classes)]
        ends = np.append(starts, len(data)).astype(np.int64)
        coded = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
        return coded.dictionary.to_pylist(), coded.indices.to_numpy(), np.searchsorted(starts, offsets)

    def learn(self, pieces: list[bytes]) -> None:
        """Find the ids of pre-tokens, about ``SLICE_BYTES`` of them at a time."""
        rest, size = [], 0
        for i, piece in enumerate(pieces):
            whole = self.vocabulary.ranks.get(piece)
            if whole is not None:
                self.known[piece] = np.array([whole], np.uint32).tobytes()
            else:
                rest.append(piece)
                size += len(piece)
            if rest and (size >= C.SLICE_BYTES or i == len(pieces) - 1):
                self.known.update((p, ids.astype(np.uint32).tobytes()) for p, ids in zip(rest, merge(rest, self.vocabulary)))
                rest, size = [], 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offset of each text's ids."""
        parts = [(row, *self.split(data, offsets)) for row, data, offsets in whole_pre_tokens(texts) if len(data)]
        if len(self.known) > KEPT:
            self.known.clear()
        self.learn(list({name for _, names, _, _ in parts for name in names if name not in self.known}))
        out, counts = [np.zeros(0, np.uint32)], np.zeros(len(texts) + 1, np.int64)
        for row, names, which, before in parts:
            found = [self.known[name] for name in names]
            sizes = np.array([len(f) for f in found], np.int64) // 4
            ids = np.frombuffer(b"".join(found), np.uint32)
            out.append(ids[C.ranges((np.cumsum(sizes) - sizes)[which], sizes[which])])
            counts[row + 1:row + len(before)] += np.diff(np.append(0, np.cumsum(sizes[which]))[before])
        return np.concatenate(out), np.cumsum(counts)


def encode(docs: DataFrame, text_col: str, rank_file: str, id_col: str = "doc_id") -> DataFrame:
    """``doc_id, n_tokens, ids`` for each row; ``ids`` holds the token ids as little-endian unsigned 32-bit integers.

    A null or empty text has no tokens. Strings that look like special tokens are
    ordinary text. Rows are independent: repeated ids give repeated rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(read_ranks(rank_file)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            texts = C.as_text(batch.column(1))
            for a, b in C.slices(texts, SLICE):
                ids, offsets = encoder.encode(texts.slice(a, b - a))
                packed = pa.Array.from_buffers(pa.large_binary(), b - a, [
                    None, pa.py_buffer((offsets * 4).astype(np.int64)), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(np.diff(offsets)),
                                                  packed.cast(pa.binary())], names=[id_col, "n_tokens", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(run, f"`{id_col}` {kind}, n_tokens long, ids binary")


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` with the bytes its ``ids`` stand for in the column ``decoded``, which replaces one of that name."""
    encoded = encoded.drop("decoded")
    tokens = Vocabulary(read_ranks(rank_file)).tokens
    lengths = np.array([len(t) for t in tokens], np.int64)
    shared = encoded.sparkSession.sparkContext.broadcast((np.frombuffer(b"".join(tokens), np.uint8), lengths))
    at = encoded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, sizes = shared.value
        begins = np.cumsum(sizes) - sizes
        for batch in batches:
            out = []
            for packed in batch.column(at):
                ids = np.frombuffer(packed.as_buffer(), "<u4") if packed.is_valid else np.zeros(0, np.uint32)
                out.append(text[C.ranges(begins[ids], sizes[ids])].tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())], names=[*batch.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{fields}, decoded binary")


def token_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of each row of ``doc_id, text``, encoded and decoded again."""
    both = decode(encode(docs, "text", rank_file), rank_file)
    return both.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, root: str, rank_file: str | None = None) -> DataFrame:
    """Token digests of the table ``documents`` in folder ``root``.

    The rank file defaults to the vocabulary for many languages in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return token_digests(spark.read.parquet(f"{root}/documents.parquet"), rank_file)
