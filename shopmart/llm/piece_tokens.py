"""Encoding and decoding with a SentencePiece vocabulary of the merge type.

A text is cut where no piece can reach across: before white space and around line feeds. In each part
the adjacent pairs of symbols wait in an agenda ordered by the score of the piece they would make, the
leftmost first among equals; the best pair is merged and its new neighbours join the agenda, until no
pair makes a piece. For short parts the agenda is a plain list, which is searched faster than a heap is kept. Parts are remembered, since words repeat. Every part that is new in an Arrow batch
is also encoded by the sentencepiece library; a difference is an error.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shopmart.llm.text_arrays import slices

BLANK = "▁"
PARTS = re.compile(f"{BLANK}+[^{BLANK}\n]*|[^{BLANK}\n]+|\n")
#: So many parts are remembered at most; then the memory starts afresh.
MOST_PARTS = 500_000
#: Parts of up to so many characters have a plain list as their agenda.
SHORT = 48
NO_PIECE = float("inf")


class PieceEncoder:
    """Encodes and decodes texts with the model whose file has these bytes."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = range(self.library.get_piece_size())
        special = {i for i in names if any(f(i) for f in (self.library.is_control, self.library.is_unknown, self.library.is_byte, self.library.is_unused))}
        self.ids = {self.library.id_to_piece(i): i for i in names if i not in special}
        self.order = {piece: -self.library.get_score(i) for piece, i in self.ids.items() if len(piece) > 1}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(BLANK in piece.lstrip(BLANK) or "\n" in piece for piece in self.order):
            raise ValueError("the vocabulary has pieces that reach across words")
        self.known: dict[str, bytes] = {"": b""}

    def merge(self, part: str) -> list[int]:
        """The ids of one part of a text."""
        symbols = self.merged_short(part) if len(part) <= SHORT else self.merged_long(part)
        found = list(map(self.ids.get, symbols))
        if None not in found:
            return found
        return [i for symbol, known in zip(symbols, found, strict=True) for i in ([self.bytes[b] for b in symbol.encode()] if known is None else [known])]

    def merged_short(self, part: str) -> list[str]:
        """The symbols left of a part, with the scores of its pairs in a list: its first minimum is the next pair."""
        symbols, score = list(part), self.order.get
        agenda = [score(part[i : i + 2], NO_PIECE) for i in range(len(part) - 1)]
        while agenda and (best := min(agenda)) != NO_PIECE:
            i = agenda.index(best)
            piece = symbols[i] = symbols[i] + symbols.pop(i + 1)
            del agenda[i]
            if i < len(agenda):
                agenda[i] = score(piece + symbols[i + 1], NO_PIECE)
            if i:
                agenda[i - 1] = score(symbols[i - 1] + piece, NO_PIECE)
        return symbols

    def merged_long(self, part: str) -> list[str]:
        """The symbols left of a part, with its pairs in a heap."""
        symbols: list[str | None] = list(part)
        end = len(symbols)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        order = self.order
        pairs = ((i, symbols[i] + symbols[i + 1]) for i in range(end - 1))
        agenda = [(order[piece], i, piece) for i, piece in pairs if piece in order]
        heapify(agenda)
        while agenda:
            _, i, piece = heappop(agenda)
            j = after[i]
            if symbols[i] is None or j == end or symbols[i] + symbols[j] != piece:
                continue  # one of the two has been merged otherwise
            symbols[i], symbols[j] = piece, None
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (wider := piece + symbols[k]) in order:
                    heappush(agenda, (order[wider], i, wider))
            if (h := before[i]) >= 0 and (wider := symbols[h] + piece) in order:
                heappush(agenda, (order[wider], h, wider))
        return [symbol for symbol in symbols if symbol is not None]

    def learn(self, parts: set[str]) -> None:
        """Encodes new parts, and checks them against the library."""
        new = list(parts)
        # The library puts a blank before each text; the line feed keeps it apart from the part.
        checked = self.library.encode(["\n" + part.replace(BLANK, " ") for part in new], num_threads=1)
        for part, ids in zip(new, checked, strict=True):
            own = self.merge(part)
            if own != ids[2:]:
                raise ValueError(f"{part!r} is merged to {own}, the library has {ids[2:]}")
            self.known[part] = array("i", own).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, with the end id and no start id."""
        if len(self.known) > MOST_PARTS:
            self.known = {"": b""}
        cut = [parts_of(text) for text in texts]
        found = [list(map(self.known.get, parts)) for parts in cut]
        if open_ := [i for i, ids in enumerate(found) if None in ids]:
            self.learn({part for i in open_ for part, ids in zip(cut[i], found[i], strict=True) if ids is None})
            for i in open_:
                found[i] = map(self.known.__getitem__, cut[i])
        end = np.array([self.library.eos_id()], np.int32).tobytes()
        return [np.frombuffer(b"".join(ids) + end, np.int32) for ids in found]

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


def parts_of(text: str) -> list[str]:
    """The parts of a text, which no piece joins, with blanks for spaces and one at the start."""
    if text.startswith(" ") or "  " in text or BLANK in text:
        return PARTS.findall(BLANK + text.replace(" ", BLANK))
    return (BLANK + text.replace(" ", f" {BLANK}").replace("\n", " \n ")).split(" ") if text else []


@lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    """One encoder for each model and process, so later tasks find its parts again."""
    return PieceEncoder(model)


def encoded(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with ``token_ids`` (array of int, end id included) and ``decoded`` (the text of the ids).

    A NULL or empty text has the end id alone and decodes to an empty text. Input columns of these two
    names are replaced; all others stay as they are, repeated rows too. An empty table gives an empty
    result. The model file is read where this is called and its bytes go along with the tasks.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    docs = docs.drop("token_ids", "decoded")
    schema = T.StructType(
        [*docs.schema.fields, T.StructField("token_ids", T.ArrayType(T.IntegerType(), False)), T.StructField("decoded", T.StringType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(model)
        for batch in batches:
            for rows in slices(batch, "text"):
                ids = tool.encode([text or "" for text in rows.column("text").to_pylist()])
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(ends, np.concatenate(ids))
                columns = [*rows.columns, lists, pa.array([tool.decode(x) for x in ids], pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.mapInArrow(run, schema)
