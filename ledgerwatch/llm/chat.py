r"""Conversations as training texts, assembled column by column.

Every turn becomes ``<turn>role<text>text</turn>`` and a line break. Inside roles and
texts, ``\`` and ``<`` get a backslash before them, so no text can imitate a marker and
every text can be read back exactly. The lengths of all segments of a slice give their
offsets; one gather and one scatter then fill a single preallocated Arrow buffer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm import columnar as C
from ledgerwatch.llm.groups import whole_groups

MARKERS = (b"<turn>", b"<text>", b"</turn>\n")
ESCAPE, OPEN = ord("\\"), ord("<")
TURN = re.compile(r"<turn>((?:[^<\\]|\\.)*)<text>((?:[^<\\]|\\.)*)</turn>\n", re.DOTALL)
LEARNED = "assistant"  # the role whose texts count in the loss


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all formatted turns, where each turn starts (and the last one ends), and where each text starts and stops."""
    (role_data, role_at), (text_data, text_at) = C.utf8(roles), C.utf8(texts)
    source = np.concatenate([np.frombuffer(b"".join(MARKERS), np.uint8), role_data, text_data])
    sizes = [len(m) for m in MARKERS]
    base, n = sum(sizes), len(roles)
    starts = np.stack([np.zeros(n, np.int64), base + role_at[:-1], np.full(n, sizes[0]),
                       base + len(role_data) + text_at[:-1], np.full(n, sizes[0] + sizes[1])], 1).ravel()
    lengths = np.stack([np.full(n, sizes[0]), np.diff(role_at), np.full(n, sizes[1]), np.diff(text_at),
                        np.full(n, sizes[2])], 1).ravel()
    taken = C.ranges(starts, lengths)
    copied = source[taken]
    escaped = (taken >= base) & ((copied == ESCAPE) | (copied == OPEN))
    shift = np.cumsum(escaped)
    # The buffer is filled with backslashes; what the scatter leaves free are the escapes.
    out = np.full(len(copied) + int(shift[-1] if n else 0), ESCAPE, np.uint8)
    out[np.arange(len(copied)) + shift] = copied
    ends = np.cumsum(lengths)
    ends = np.append(0, ends + np.append(0, shift)[ends])
    return out, ends[::5], np.stack([ends[3:-1:5], ends[4::5]], 1)


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss_starts, loss_stops`` for each conversation of ``conv_id, turn, role, text``.

    Turns are ordered by ``turn`` (ties by role and text; null first). A null role or text is
    empty. The loss mask is given as spans of code points in ``formatted``, one for each
    assistant text. Rows with a null ``conv_id`` are one conversation. No rows give no rows.
    """
    rows = turns.select(F.xxhash64("conv_id").alias("key"), F.col("conv_id").cast("long").alias("conv_id"), "turn",
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.repartition("key").sortWithinPartitions("key", "conv_id", "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            ids = table.column("conv_id").combine_chunks()
            number, missing = ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)
            new = np.append(True, (number[1:] != number[:-1]) | (missing[1:] != missing[:-1]))
            cuts = np.append(np.flatnonzero(new), len(ids))
            roles, texts = C.as_text(table.column("role")), C.as_text(table.column("text"))
            reached = C.utf8(texts)[1][cuts]
            a = 0
            while a < len(cuts) - 1:  # slices of whole conversations
                b = max(a + 1, int(np.searchsorted(reached, reached[a] + C.SLICE_BYTES, "right")) - 1)
                i, j = int(cuts[a]), int(cuts[b])
                yield formatted(ids, roles.slice(i, j - i), texts.slice(i, j - i), cuts[a:b + 1])
                a = b

    def formatted(ids: pa.Array, roles: pa.Array, texts: pa.Array, cuts: np.ndarray) -> pa.RecordBatch:
        data, turn_at, spans = assemble(roles, texts)
        at = turn_at[cuts - cuts[0]]
        joined = pa.Array.from_buffers(pa.large_string(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data)])
        points = np.append(0, np.cumsum((data & 0xC0) != 0x80))  # code points before each byte
        learned = np.array([r == LEARNED for r in roles.to_pylist()], bool)
        conversation = np.repeat(np.arange(len(at) - 1), np.diff(cuts))[learned]
        inside = points[spans[learned]] - points[at[:-1]][conversation][:, None]
        offsets = pa.array(np.searchsorted(conversation, np.arange(len(at))), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(inside[:, k], pa.int64())) for k in (0, 1)]
        return pa.RecordBatch.from_arrays([ids.take(pa.array(cuts[:-1])), joined.cast(pa.string()), *lists],
                                          names=["conv_id", "formatted", "loss_starts", "loss_stops"])

    return rows.mapInArrow(run, "conv_id long, formatted string, loss_starts array<long>, loss_stops array<long>")


def plain(escaped: str) -> str:
    """A role or text as it was before escaping."""
    return re.sub(r"\\(.)", r"\1", escaped, flags=re.DOTALL)


def read_conversations(formatted: DataFrame) -> DataFrame:
    """``conv_id, turns, loss_text, formatted_chars`` from the output of ``format_conversations``.

    ``turns`` holds the roles and texts as they were, and ``loss_text`` all text under the loss mask.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text = row["formatted"]
                rows.append({"conv_id": row["conv_id"], "formatted_chars": len(text),
                             "turns": [{"role": plain(r), "text": plain(t)} for r, t in TURN.findall(text)],
                             "loss_text": "".join(plain(text[a:b]) for a, b in zip(row["loss_starts"], row["loss_stops"]))})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("conv_id", pa.int64()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                ("loss_text", pa.string()), ("formatted_chars", pa.int64())]))

    return formatted.select("conv_id", "formatted", "loss_starts", "loss_stops").mapInArrow(
        run, "conv_id long, turns array<struct<role:string,text:string>>, loss_text string, formatted_chars long")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, read them back and return counts and digests of what was read.

    Columns: ``conv_id, n_turns, turns_sha256`` (of role, line break, text, line break per turn),
    ``loss_chars, loss_sha256, formatted_chars``.
    """
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read_conversations(format_conversations(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
