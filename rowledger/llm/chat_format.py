"""Conversations as one training text each, with marks for the parts to learn from.

A turn reads ``<|role|>``, a line break, its text, ``</s>`` and a line break. Strings that
steer a model can also occur in what people wrote. There a backslash goes in after their
first character, so no text can end its own turn or open another, and reading back takes it out.

Turns are laid out column by column: the lengths of all headers, texts and ends give the place of
each in one buffer, which is filled by index arrays without a loop over rows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text_batches import quoted, slices

#: What must not stand in a text as it is: the marks of this format, and those of other common ones.
CONTROL = (r"(<)(BACK(?:\||/?s>))", r"(\[)(BACK/?INST\])")
#: In a role, also what ends it.
ROLE_CONTROL = (*CONTROL, r"(\|)(BACK>)")
TURN_END = b"</s>\n"
_TURN = re.compile(rb"<\|(.*?)\|>\n(.*?)</s>\n", re.DOTALL)

#: Longer conversations go on in another piece, between turns.
PIECE_BYTES = 16 << 20
#: Turns of one conversation that stay in one task; a longer one is dealt out.
BLOCK_TURNS = 1024


def escape(texts: pa.Array, control: Sequence[str] = CONTROL) -> pa.Array:
    for pattern in control:
        texts = pc.replace_substring_regex(texts, pattern.replace("BACK", r"\\*"), r"\1\\\2")
    return texts


def unescape(text: bytes, control: Sequence[str] = CONTROL) -> bytes:
    if b"\\" in text:
        for pattern in control:
            text = re.sub(pattern.replace("(BACK", r"\\(\\*").encode(), rb"\1\2", text)
    return text


def _copy(into: np.ndarray, places: np.ndarray, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
    """Copy ``data[starts[i] : starts[i] + sizes[i]]`` to ``places[i]``, for all i at once."""
    step = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    into[np.repeat(places, sizes) + step] = data[np.repeat(starts, sizes) + step]


def lay_out(roles: pa.Array, texts: pa.Array) -> tuple[pa.Buffer, np.ndarray, np.ndarray]:
    """All turns one after the other in one buffer, and where in it each text and each turn ends."""
    coded = roles.dictionary_encode()
    headers = [b"<|" + role.encode() + b"|>\n" for role in escape(coded.dictionary, ROLE_CONTROL).to_pylist()]
    fixed, role = np.frombuffer(b"".join([*headers, TURN_END]), np.uint8), coded.indices.to_numpy()
    fixed_sizes = np.array([*map(len, headers), len(TURN_END)])
    fixed_starts = np.cumsum(fixed_sizes) - fixed_sizes
    texts = escape(texts).cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    own = np.frombuffer(texts.buffers()[2] or b"", np.uint8)

    sizes = np.stack([fixed_sizes[role], np.diff(bounds), np.full(len(texts), len(TURN_END))], axis=1)
    ends = np.cumsum(sizes).reshape(-1, 3)
    places = ends - sizes
    buffer = pa.allocate_buffer(int(ends[-1, 2]))
    into = np.frombuffer(buffer, np.uint8)
    _copy(into, places[:, 0], fixed, fixed_starts[role], sizes[:, 0])
    _copy(into, places[:, 1], own, bounds[:-1], sizes[:, 1])
    _copy(into, places[:, 2], fixed, np.full(len(texts), fixed_starts[-1]), sizes[:, 2])
    return buffer, ends[:, 1], ends[:, 2]


def format_conversations(
    df: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", learned: Sequence[str] = ("assistant",)
) -> DataFrame:
    """One training text for each conversation: ``key``, ``piece``, ``formatted`` and ``loss``.

    ``loss`` lists the byte ranges of ``formatted`` to learn from: the texts of the roles
    ``learned``, without header and end. Turns are ordered by ``turn``, nulls first; equal ones
    by role, then text. Repeated rows are turns of their own. A null role or text is
    empty; rows with a null key form one conversation. Only a conversation of over 1,024 turns or 16 MB comes in several
    rows, in order of ``piece``, never cut within a turn. An empty table gives no rows.
    """
    columns = [quoted(key).alias("key"), quoted(turn).alias("turn"), *[F.coalesce(quoted(c), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))]]
    block = F.floor(F.coalesce(F.col("turn").cast("double"), F.lit(0)) / BLOCK_TURNS)
    rows = df.select(*columns).repartitionByRange("key", block).sortWithinPartitions("key", "turn", "role", "text")
    span = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
    schema = T.StructType(
        [
            T.StructField(key, df.schema[key].dataType),
            T.StructField("piece", T.LongType()),
            T.StructField("formatted", T.StringType()),
            T.StructField("loss", T.ArrayType(span)),
        ]
    )

    def result(batch: pa.RecordBatch, cuts: np.ndarray, piece: int) -> pa.RecordBatch:
        """One row for the turns from each cut to the next."""
        buffer, text_ends, turn_ends = lay_out(batch.column(2), batch.column(3))
        starts = np.append(0, turn_ends)[cuts]
        texts = pa.Array.from_buffers(pa.string(), len(cuts) - 1, [None, pa.py_buffer(starts.astype(np.int32)), buffer])
        marked = np.flatnonzero(pc.is_in(batch.column(2), pa.array(learned)).to_numpy(zero_copy_only=False))
        own = np.searchsorted(cuts, marked, "right") - 1
        ends = text_ends[marked] - starts[own]
        begins = ends - pc.binary_length(escape(batch.column(3).take(pa.array(marked)))).to_numpy(zero_copy_only=False)
        spans = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (begins, ends)], ["start", "end"])
        loss = pa.ListArray.from_arrays(pa.array(np.searchsorted(marked, cuts).astype(np.int32)), spans)
        keys = batch.column(0).take(pa.array(cuts[:-1]))
        return pa.RecordBatch.from_arrays([keys, pa.array(np.arange(piece, piece + len(cuts) - 1)), texts, loss], names=schema.fieldNames())

    def run(batches):
        piece, rest = TaskContext.get().partitionId() << 33, None
        for part in slices(batches, "text"):
            if rest is not None:
                part = pa.Table.from_batches([rest, part]).combine_chunks().to_batches()[0]
            keys = part.column(0).dictionary_encode("encode").indices.to_numpy()
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1])
            # The last conversation may go on in the next batch.
            if part.slice(int(cuts[-1])).nbytes >= PIECE_BYTES:
                cuts = np.append(cuts, part.num_rows)
            rest = part.slice(int(cuts[-1])) if cuts[-1] < part.num_rows else None
            if len(cuts) > 1:
                yield result(part.slice(0, int(cuts[-1])), cuts, piece)
                piece += len(cuts) - 1
        if rest is not None:
            yield result(rest, np.array([0, rest.num_rows]), piece)

    return rows.mapInArrow(run, schema)


def turns_of(formatted: bytes, loss: Sequence[dict]) -> Iterator[tuple[str, str, str | None, int]]:
    """Role, text, text to learn from (None if none is marked) and code points taken up by each turn."""
    spans, end = iter(loss), 0
    span = next(spans, None)
    for turn in _TURN.finditer(formatted):
        if turn.start() != end:
            raise ValueError(f"no turn starts at byte {end}")
        end, marked = turn.end(), None
        while span and span["end"] <= end:
            marked = (marked or b"") + formatted[span["start"] : span["end"]]
            span = next(spans, None)
        role, text = unescape(turn[1], ROLE_CONTROL).decode(), unescape(turn[2]).decode()
        yield role, text, None if marked is None else unescape(marked).decode(), len(turn[0].decode())
    if end != len(formatted):
        raise ValueError(f"no turn starts at byte {end}")


def read_turns(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """The turns of formatted conversations: ``key``, ``piece``, ``place`` in it, ``role``, ``text``, ``learned`` and ``n_chars``.

    ``learned`` is the text under the loss ranges, null where there is none, and ``n_chars`` counts the code
    points of the formatted turn.
    """
    fields = "piece long, place int, role string, text string, learned string, n_chars long"
    schema = T.StructType([T.StructField(key, formatted.schema[key].dataType), *T._parse_datatype_string(fields).fields])
    kinds = [pa.int32(), pa.string(), pa.string(), pa.string(), pa.int64()]

    def run(batches):
        for part in slices(batches, "formatted"):
            texts = part.column(2).cast(pa.binary()).to_pylist()
            turns = [[(i, *turn) for i, turn in enumerate(turns_of(t, loss))] for t, loss in zip(texts, part.column(3).to_pylist())]
            own = part.select([0, 1]).take(pa.array(np.repeat(np.arange(len(turns)), list(map(len, turns)))))
            columns = list(zip(*(t for own_turns in turns for t in own_turns))) or [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([*own.columns, *map(pa.array, columns, kinds)], names=schema.fieldNames())

    return formatted.select(quoted(key), "piece", "formatted", "loss").mapInArrow(run, schema)


def digest_turns(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """Digests of each conversation's turns (``role``, line break, ``text``, line break) and of its learned texts.

    Turns stream through in order, so a long conversation takes no more memory than a short one.
    """
    fields = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    schema = T.StructType([T.StructField(key, turns.schema[key].dataType), *T._parse_datatype_string(fields).fields])
    dealt = turns.select(quoted(key).alias("key"), "piece", "place", "role", "text", "learned", "n_chars").repartition("key")

    def run(batches):
        last, state = None, None

        def result(done):
            columns = [pa.array(c, k) for c, k in zip(list(zip(*done))[1:], [pa.int64(), pa.string()] * 2 + [pa.int64()])]
            return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), *columns], names=schema.fieldNames())

        def closed():
            return last, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]

        for batch in slices(batches, "text"):
            kind, done = batch.column(0).type, []
            for own, _, _, role, text, learned, chars in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or own != last:
                    if state is not None:
                        done.append(closed())
                    last, state = own, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(learned or "")
                state[3].update((learned or "").encode())
                state[4] += chars
            if done:
                yield result(done)
        if state is not None:
            yield result([closed()])

    return dealt.sortWithinPartitions("key", "piece", "place").mapInArrow(run, schema)
