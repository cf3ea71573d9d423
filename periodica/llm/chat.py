r"""Chat formatting at the level of tokens.

A turn becomes ``<turn>role<says>text</turn>``. The three control strings are reserved
ids beyond the vocabulary; role and text are encoded on their own and the reserved ids are
spliced in between, so no text can ever produce one. For readers of the decoded text,
control strings that occur inside a text are escaped by one more backslash after their
``<`` (``</turn>`` becomes ``<\/turn>``), which one removal undoes exactly.

Every turn is formatted by itself, whatever the length of its conversation; a
conversation's sequence is its turns' ids in order.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodica.llm.tokens import encoder

CONTROLS = ("<turn>", "<says>", "</turn>")
LEARNED_ROLES = ("assistant",)

_control = re.compile(r"<(\\*)(/?turn|says)>")
_escaped = re.compile(r"<\\(\\*)(/?turn|says)>")


def escape(text: str) -> str:
    """Text in which no control string is left."""
    return _control.sub(r"<\\\1\2>", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _escaped.sub(r"<\1\2>", text)


def _splice(parts: list[np.ndarray], vocabulary_size: int) -> np.ndarray:
    """Role and text ids of all turns with the reserved ids between them."""
    turn, says, end = (np.array([vocabulary_size + k], dtype=np.uint32) for k in range(3))
    spliced = []
    for role, text in zip(parts[::2], parts[1::2]):
        spliced += [turn, role, says, text, end]
    return np.concatenate(spliced)


def format_turns(conversations: DataFrame, vocabulary: str) -> DataFrame:
    """``conv_id, turn, input_ids, loss_mask``: one row per row of ``conversations``.

    Reads ``conv_id, turn, role, text``; null role or text counts as empty. The loss mask
    is 1 on the ids of texts that a learned role says, 0 elsewhere.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(vocabulary)
        for batch in batches:
            roles = [r or "" for r in batch.column(2).to_pylist()]
            texts = [t or "" for t in batch.column(3).to_pylist()]
            segments = [escape(s) for pair in zip(roles, texts) for s in pair]
            parts = [np.frombuffer(ids, dtype="<u4") for ids in enc.encode_all(segments, spell_out=True)]
            if not parts:
                continue
            ids = _splice(parts, enc.size)
            lengths = np.array([len(p) for p in parts]).reshape(-1, 2)
            ends = np.cumsum(lengths.sum(axis=1) + 3)
            learned = np.isin(roles, LEARNED_ROLES)
            # +1 where a learned text begins, -1 behind it: the running sum is the mask.
            steps = np.zeros(len(ids) + 1, dtype=np.int8)
            np.add.at(steps, (ends - 1 - lengths[:, 1])[learned], 1)
            np.add.at(steps, (ends - 1)[learned], -1)
            mask = np.cumsum(steps[:-1], dtype=np.int8)
            offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int32))),
                    pa.ListArray.from_arrays(offsets, pa.array(mask)),
                ],
                ["conv_id", "turn", "input_ids", "loss_mask"],
            )

    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    return rows.mapInArrow(build, "conv_id long, turn long, input_ids array<int>, loss_mask array<byte>")


def read_turns(formatted: DataFrame, vocabulary: str) -> DataFrame:
    """The turns read back from ids and masks alone.

    ``conv_id, turn, role, text``, ``learned`` (all text under the loss mask, unescaped)
    and ``formatted_chars`` (length of the turn as readers of the decoded text see it).
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(vocabulary)
        for batch in batches:
            segments = []
            for ids, mask in zip(batch.column(2), batch.column(3)):
                ids = ids.values.to_numpy()
                under = ids[mask.values.to_numpy().astype(bool)]
                says = int(np.flatnonzero(ids == enc.size + 1)[0])
                segments += [ids[1:says].tolist(), ids[says + 1 : -1].tolist(), under.tolist()]
            read = enc.tokenizer.decode_batch(segments, skip_special_tokens=False)
            roles, texts, learned = read[::3], read[1::3], read[2::3]
            extra = sum(map(len, CONTROLS))
            yield pa.RecordBatch.from_pydict(
                {
                    "conv_id": batch.column(0),
                    "turn": batch.column(1),
                    "role": pa.array(map(unescape, roles), pa.string()),
                    "text": pa.array(map(unescape, texts), pa.string()),
                    "learned": pa.array(map(unescape, learned), pa.string()),
                    "formatted_chars": pa.array([len(r) + len(t) + extra for r, t in zip(roles, texts)], pa.int64()),
                }
            )

    schema = "conv_id long, turn long, role string, text string, learned string, formatted_chars long"
    return formatted.mapInArrow(decode, schema)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """One row per conversation with digests of its turns and of its learned text.

    ``turns`` is what ``read_turns`` returns. Turns are taken in the order of ``turn``,
    equal ones by role, then text. Digests are updated turn by turn from the sorted
    stream, so a conversation of any length takes constant memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        conv: object = ...
        said = learned = hashlib.sha256()
        n = chars = formatted = 0

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            done: list[tuple] = []
            for row in batch.to_pylist():
                if row["conv_id"] != conv or conv is ...:
                    if conv is not ...:
                        done.append((conv, n, said.hexdigest(), chars, learned.hexdigest(), formatted))
                    conv, n, chars, formatted = row["conv_id"], 0, 0, 0
                    said, learned = hashlib.sha256(), hashlib.sha256()
                said.update(f"{row['role']}\n{row['text']}\n".encode())
                learned.update(row["learned"].encode())
                n, chars, formatted = n + 1, chars + len(row["learned"]), formatted + row["formatted_chars"]
            if done:
                yield batch_of(done)
        if conv is not ...:
            yield batch_of([(conv, n, said.hexdigest(), chars, learned.hexdigest(), formatted)])

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(digest, schema)
