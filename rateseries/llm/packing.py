"""Packing tokenized documents into fixed-length training sequences.

Each partition packs its own documents with bounded space: it keeps ``open_windows``
sequences open, puts a piece where it leaves the least room, and when it fits nowhere
fills the fullest sequence with the piece's head and closes it. At the end the sequences
still open are merged into full ones. Nothing is shuffled, and a task that runs again
gives the same sequences.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateseries.llm.words import bound_batches

SEQUENCE_TOKENS = 1024
OPEN_WINDOWS = 64

#: How the byte-level vocabulary splits text before merging bytes, and its control token.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CONTROL_TOKENS = {"<|endoftext|>": 50256}

#: Closes each document.
END_ID = 0

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)


@functools.lru_cache(1)
def load_tokenizer(ranks: bytes):
    """The tokenizer of a rank file's content (one base64 token and its id per line)."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding(
        "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens=CONTROL_TOKENS
    )


class Packer:
    """Packs pieces of token streams into sequences of at most ``size`` tokens.

    ``done`` collects ``(document, start, sequence, offset, ids)`` of the closed sequences.
    """

    def __init__(self, size: int, open_windows: int, first_sequence: int = 0):
        self.size, self.limit, self.next_id = size, open_windows, first_sequence
        self.open: list[tuple[int, list]] = []  # (tokens, pieces), fullest last
        self.done: list[tuple] = []

    def add(self, document, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.size
        for start in range(0, whole, self.size):
            self._close([(document, start, ids[start : start + self.size])])
        if whole < len(ids):
            self._place(document, whole, ids[whole:])

    def _place(self, document, start: int, ids: np.ndarray) -> None:
        fits = [i for i, (used, _) in enumerate(self.open) if used + len(ids) <= self.size]
        if fits:
            used, pieces = self.open.pop(fits[-1])  # the fullest that has room: the best fit
        elif len(self.open) < self.limit:
            used, pieces = 0, []
        else:
            used, pieces = self.open.pop()
            room = self.size - used
            self._close([*pieces, (document, start, ids[:room])])
            return self._place(document, start + room, ids[room:])
        pieces.append((document, start, ids))
        if used + len(ids) == self.size:
            return self._close(pieces)
        self.open.append((used + len(ids), pieces))
        self.open.sort(key=lambda window: window[0])

    def _close(self, pieces: list) -> None:
        offset = 0
        for document, start, ids in pieces:
            self.done.append((document, start, self.next_id, offset, ids))
            offset += len(ids)
        self.next_id += 1

    def finish(self) -> None:
        """Merge the open sequences into full ones; what is left over, less than one
        sequence, goes into sequences whose lengths are powers of two, so none needs padding."""
        left = [piece for _, pieces in reversed(self.open) for piece in pieces]
        self.open, total = [], sum(len(ids) for *_, ids in left)
        while total:
            want = self.size if total >= self.size else 1 << (total.bit_length() - 1)
            total -= want
            taken = []
            while want:
                document, start, ids = left.pop(0)
                taken.append((document, start, ids[:want]))
                if len(ids) > want:
                    left.insert(0, (document, start + want, ids[want:]))
                want -= len(taken[-1][2])
            self._close(taken)


def pack(
    documents: DataFrame,
    tokenizer_dir: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    open_windows: int = OPEN_WINDOWS,
) -> DataFrame:
    """Pack ``documents`` (``doc_id``, ``text``; other columns are ignored).

    Returns one row per piece: its document, its place there and in its sequence, and its
    token ids as little-endian unsigned 32-bit integers. Each document ends with id 0; a
    null or empty text has that id only. Rows that repeat a ``doc_id`` are packed each on
    their own. ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken`` and defaults to the
    environment variable TOKENIZER_DIR; the file's content travels with the tasks.
    """
    bound_batches(documents.sparkSession)
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())

    def rows(packer: Packer) -> pa.RecordBatch:
        done, packer.done = packer.done, []
        columns = [
            pa.array([document[0] for document, *_ in done], pa.int64()),
            pa.array([start for _, start, *_ in done], pa.int64()),
            pa.array([len(ids) for *_, ids in done], pa.int64()),
            pa.array([document[1] for document, *_ in done], pa.int64()),
            pa.array([sequence for _, _, sequence, *_ in done], pa.int64()),
            pa.array([offset for *_, offset, _ in done], pa.int64()),
            pa.array([ids.tobytes() for *_, ids in done], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in PIECES.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(ranks.value)
        packer = Packer(sequence_tokens, open_windows, TaskContext.get().partitionId() << 40)
        waiting = 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids = tokenizer.encode_to_numpy(text.as_py() or "", allowed_special="all", disallowed_special=())
                ids = np.append(ids, END_ID).astype("<u4")
                packer.add((doc_id.as_py(), len(ids)), ids)
                waiting += len(ids)
                if waiting > 1 << 20:
                    yield rows(packer)
                    waiting = 0
        packer.finish()
        yield rows(packer)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)
