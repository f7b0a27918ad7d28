"""SentencePiece encoding and decoding of whole texts by a streaming lattice.

The texts run through a Viterbi lattice one character at a time.  A path may
step from one piece to the next only where the model's merge order would leave
the two pieces apart; for every prefix that admits exactly one last piece, so
the surviving path gives the same ids as the model's own merges.  Only the back
pointers of a window as long as the longest piece are needed to go on.  As soon
as all surviving paths run through one boundary, the ids before it are final.

No piece crosses the start of a word, so paths always meet there; ids of words
are kept in a table of bounded size, as words repeat often.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
OUTSIDE = -1
WORD_TABLE = 600_000
LONGEST_KEPT = 64
PAIR_TABLE = 1_000_000
# A word with the blanks before it: only there can paths fail to meet.
_UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class _Words(dict):
    """Ids by word.  Missing words are encoded when they are looked up."""

    def __init__(self, model: PieceModel):
        super().__init__()
        self.model = model

    def __missing__(self, unit: str) -> tuple[int, ...]:
        ids = tuple(i for group in self.model.stream(unit) for i in group)
        if len(self) >= WORD_TABLE:
            self.clear()
        if len(unit) <= LONGEST_KEPT:
            self[unit] = ids
        return ids


class PieceModel:
    """The vocabulary of a SentencePiece model with merge scores."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            model = SentencePieceProcessor(model_proto=file.read())
        self.pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        plain = [i for i in range(len(self.pieces))
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        ids = {self.pieces[i]: i for i in plain}
        self.scores = {self.pieces[i]: model.get_score(i) for i in plain}
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in range(len(self.pieces)) if model.is_byte(i)}
        # What each id adds to a text, as UTF-8.
        self.raw = [p.encode() for p in self.pieces]
        for byte, i in self.bytes.items():
            self.raw[i] = bytes([byte])
        for i in range(len(self.pieces)):
            if model.is_control(i):
                self.raw[i] = b""
        self.longest = max(map(len, ids))
        # Every start of a piece; those that are no piece themselves map to OUTSIDE.
        self.starting = {p[:n]: OUTSIDE for p in ids for n in range(1, len(p))} | ids
        self.words = _Words(self)
        self.apart: dict[int, bool] = {}

    def __reduce__(self):
        return _restored, ({k: v for k, v in vars(self).items() if k != "words"},)

    def _merged(self, text: str) -> list[str]:
        """Pieces of a short text: the best-scored neighbours merge first, the
        leftmost of equal ones."""
        parts, scores = list(text), self.scores
        joined = [scores.get(text[i:i + 2]) for i in range(len(text) - 1)]
        while found := [s for s in joined if s is not None]:
            at = joined.index(max(found))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del joined[at]
            if at:
                joined[at - 1] = scores.get(parts[at - 1] + parts[at])
            if at < len(joined):
                joined[at] = scores.get(parts[at] + parts[at + 1])
        return parts

    def _stays_apart(self, pair: int) -> bool:
        """Whether the merges of two joined pieces end in the same two."""
        left, right = (self.pieces[i] for i in divmod(pair, len(self.pieces)))
        if len(self.apart) >= PAIR_TABLE:
            self.apart.clear()
        known = self.apart[pair] = self._merged(left + right) == [left, right]
        return known

    def stream(self, text: str) -> Iterator[list[int]]:
        """Ids of ``text`` in order, each group given out once it is final."""
        size, n_pieces, starting, apart = len(text), len(self.pieces), self.starting, self.apart
        # By boundary: the last piece of the path there and where it starts.
        last: dict[int, tuple[int, int]] = {0: (OUTSIDE, 0)}
        done = 0
        for start in range(size):
            if start not in last:  # only a character outside the vocabulary ends here
                last[start] = OUTSIDE, start - 1
            before = last[start][0]
            for end in range(start + 1, size + 1):
                piece = starting.get(text[start:end])
                if piece is None:
                    break
                if piece != OUTSIDE and end not in last:
                    pair = before * n_pieces + piece
                    if before == OUTSIDE or (apart[pair] if pair in apart else self._stays_apart(pair)):
                        last[end] = piece, start
            if start - done >= 4 * self.longest:
                meeting = self._meeting(last, start)
                if meeting > done:
                    yield self._path(text, last, done, meeting)
                    done = meeting
                    last = {at: p for at, p in last.items() if at >= done}
        last.setdefault(size, (OUTSIDE, size - 1))
        yield self._path(text, last, done, size)

    def _meeting(self, last: dict[int, tuple[int, int]], end: int) -> int:
        """The last boundary on the paths to all boundaries that a further piece
        can start from."""
        paths = {at for at in last if at > end - self.longest}
        while len(paths) > 1:
            furthest = max(paths)
            paths.remove(furthest)
            paths.add(last[furthest][1])
        return paths.pop()

    def _path(self, text: str, last: dict[int, tuple[int, int]], start: int, end: int) -> list[int]:
        ids: list[int] = []
        while end > start:
            piece, begin = last[end]
            if piece == OUTSIDE:
                ids += [self.bytes[b] for b in reversed(text[begin:end].encode("utf-8", "replace"))]
            else:
                ids.append(piece)
            end = begin
        return ids[::-1]

    def encode(self, text: str | None) -> list[int] | None:
        """Ids of a whole text; none for an empty text, null for null."""
        if not text:
            return None if text is None else []
        units = _UNIT.findall(SPACE + text.replace(" ", SPACE))
        return list(chain.from_iterable(map(self.words.__getitem__, units)))

    def decode(self, ids: Iterable[int] | None) -> str | None:
        """The text of ``ids``; control ids are silent."""
        if ids is None:
            return None
        data = b"".join(map(self.raw.__getitem__, ids))
        return data.decode("utf-8", "replace").replace(SPACE, " ")[1:]


def _restored(state: dict) -> PieceModel:
    """A model sent to a task; each process fills its own table of words."""
    model = PieceModel.__new__(PieceModel)
    vars(model).update(state)
    model.words = _Words(model)
    return model


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with ``piece_ids``, the ids of each whole text (null for null).

    The model file is read once, where the job is started, and travels to the
    tasks.  A column named ``piece_ids`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(PieceModel(model_path))

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.encode)

    return docs.withColumn("piece_ids", encode("text"))


def encode_with_proof(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with ``encoded``: piece_ids, the ids of each whole text (null for null),
    and round_trip, whether they decode to it.  Each text is encoded once."""
    shared = docs.sparkSession.sparkContext.broadcast(PieceModel(model_path))

    @F.pandas_udf("piece_ids array<int>, round_trip boolean")
    def encode(texts: pd.Series) -> pd.DataFrame:
        model, ids = shared.value, [shared.value.encode(text) for text in texts]
        same = [model.decode(i) == text for i, text in zip(ids, texts)]
        return pd.DataFrame({"piece_ids": pd.Series(ids, dtype=object), "round_trip": pd.Series(same, dtype=bool)})

    return docs.withColumn("encoded", encode("text"))


def decode_ids(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with ``decoded``, the text of its ``piece_ids``."""
    shared = docs.sparkSession.sparkContext.broadcast(PieceModel(model_path))

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(shared.value.decode)

    return docs.withColumn("decoded", decode("piece_ids"))
