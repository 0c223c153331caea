"""Format conversations as training text.

A turn is ``<|turn|>role<|text|>content</s>``.  Control strings that occur in a role or a text
get a backslash after their first character; one more is added to any already there, so
taking one away restores the text.

A batch is assembled as bytes: the lengths of all marks, roles and contents give the place of
each in one buffer that holds every conversation end to end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "</s>"
#: The strings above and those that other common templates give a meaning.
CONTROL = (TURN, TEXT, END, "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|eot_id|>")
_FIRST, _REST = "([<\\[])", "(" + "|".join(re.escape(c[1:]) for c in CONTROL) + ")"
_PARTS = re.compile("|".join(map(re.escape, (TURN, TEXT, END))))


def escaped(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, _FIRST + r"(\\*)" + _REST, r"\1\\\2\3")


def restored(text: str) -> str:
    """The text that was escaped."""
    return re.sub(_FIRST + r"\\(\\*)" + _REST, r"\1\2\3", text)


def _scatter(out: np.ndarray, source: pa.Array, places: np.ndarray) -> None:
    """Copy the bytes of each string to its place in ``out``."""
    _, offsets, data = source.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets, np.int64)[source.offset:source.offset + len(source) + 1]
    sizes = np.diff(offsets)
    starts = np.cumsum(sizes) - sizes
    out[np.arange(sizes.sum()) + np.repeat(places - starts, sizes)] = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if sizes.sum() else 0


def assemble(rows: pa.RecordBatch) -> pa.RecordBatch:
    """One row for each run of equal conv_id: the text, and where its loss applies."""
    role = escaped(rows["role"].fill_null("").cast(pa.large_string()))
    text = escaped(rows["text"].fill_null("").cast(pa.large_string()))
    parts = [pa.repeat(pa.scalar(TURN, pa.large_string()), len(rows)), role, pa.repeat(pa.scalar(TEXT, pa.large_string()), len(rows)), text,
             pa.repeat(pa.scalar(END, pa.large_string()), len(rows))]
    sizes = np.stack([pc.binary_length(p).to_numpy() for p in parts], axis=1)
    ends = np.cumsum(sizes).reshape(sizes.shape)
    buffer = np.empty(ends[-1, -1], np.uint8)
    for i, part in enumerate(parts):
        _scatter(buffer, part, ends[:, i] - sizes[:, i])
    ids = rows["conv_id"].to_numpy()
    first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
    offsets = np.append(ends[first, 0] - sizes[first, 0], ends[-1, -1])
    formatted = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(buffer)])
    chars = np.stack([pc.utf8_length(p).to_numpy() for p in parts], axis=1)
    until = np.cumsum(chars).reshape(chars.shape)
    until -= np.repeat(until[first, 0] - chars[first, 0], np.diff([*first, len(rows)]))[:, None]
    learnt = pc.equal(rows["role"].fill_null(""), "assistant").to_numpy(zero_copy_only=False)
    spans = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(2 * learnt)])[[*first, len(rows)]].astype(np.int32)),
                                     pa.array(np.stack([until[learnt, 2], until[learnt, 3]], axis=1).ravel()))
    return pa.RecordBatch.from_arrays([rows["conv_id"].take(pa.array(first)), formatted.cast(pa.string()), spans], ["conv_id", "formatted", "loss"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss) of every conversation.

    ``turns`` has conv_id, turn, role and text.  Turns come in the order of ``turn``, nulls
    first, ties by role and text; repeated rows are repeated turns.  A null role or text is
    empty.  ``loss`` lists starts and ends, alternating and in code points of ``formatted``,
    of what the assistant says.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if rest is not None:
                batch = pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
            ids = batch["conv_id"].to_numpy()
            last = int(np.flatnonzero(ids != ids[-1])[-1]) + 1 if len(ids) and ids[0] != ids[-1] else 0
            if last:
                yield assemble(batch.slice(0, last))
            rest = batch.slice(last)
        if rest is not None and len(rest):
            yield assemble(rest)

    rows = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text").where("conv_id IS NOT NULL")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn") \
               .mapInArrow(run, "conv_id long, formatted string, loss array<long>")


def turns_of(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn, read back from a formatted conversation."""
    parts = _PARTS.split(formatted)
    return [(restored(role), restored(text)) for role, text in zip(parts[1::3], parts[2::3])]
