"""SentencePiece encoding by streaming Viterbi, and exact decoding.

A position's best path ends in the one piece that the merge rules allow after the path before
it.  The encoder keeps the positions of the last ``max_length`` characters, which is as far
back as any piece reaches, and hands out ids as soon as all paths from there meet.  The new
words of a batch are searched in alphabetical order, each from where it differs from the word
before it.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from featurelake.session import ship_package

SPACE = "▁"
#: Distinct words whose ids a worker remembers.
REMEMBERED_WORDS = 400_000
#: Characters of the texts whose new words are searched together.
TOGETHER = 4_000_000


class PackedPieces(dict):
    """Ids of each piece met so far, as the bytes of 32-bit integers."""

    def __init__(self, ids_of: Callable[[str], Iterable[int]]):
        super().__init__()
        self.ids_of = ids_of

    def __missing__(self, piece: str) -> bytes:
        found = self[piece] = array("i", self.ids_of(piece)).tobytes()
        return found


class RememberedWords(dict):
    """Ids of each word met so far, as the bytes of 32-bit integers."""

    def __init__(self, ids_of: Callable[[str], Iterable[int]], longest: int):
        super().__init__()
        self.ids_of, self.longest = ids_of, longest

    def __missing__(self, word: str) -> bytes:
        found = array("i", self.ids_of(word)).tobytes()
        if len(word) <= self.longest:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = found
        return found


class PieceModel:
    """Vocabulary and merge rules of one BPE model file with byte fallback."""

    def __init__(self, path: str):
        library = sentencepiece.SentencePieceProcessor(model_file=path)
        size = library.get_piece_size()
        self.ids, self.scores, self.bytes = {}, {}, {}
        self.raw = [b""] * size
        for i in range(size):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                value = int(piece[3:5], 16)
                self.bytes[value], self.raw[i] = i, bytes([value])
            elif not (library.is_control(i) or library.is_unknown(i) or library.is_unused(i)):
                self.ids[piece], self.scores[piece] = i, library.get_score(i)
                self.raw[i] = piece.replace(SPACE, " ").encode()
        self.pieces = pa.array(self.raw, pa.large_binary())
        if len(self.bytes) != 256 or any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("the model needs byte fallback and pieces that do not cross words")
        self.max_length = max(map(len, self.ids))
        # For each piece, whether it may stand behind the pieces met before it so far.
        # Longer ends of pieces that are no pieces themselves have False: a piece may still end like that.
        self._after: dict[str, dict[str, bool] | bool] = {piece[at:]: False for piece in self.ids for at in range(1, len(piece) - 1)}
        self._after |= {piece[-1]: {} for piece in self.ids} | {piece: {} for piece in self.ids}
        self._learnt = 0
        lines = not any("\n" in piece for piece in self.ids)
        self.chunks = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+" if lines else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self._packed = PackedPieces(self._spelled)
        self._words = RememberedWords(self.stream, 4 * self.max_length)
        probe = " Ａ  fiﬁ  x\n"
        if np.frombuffer(self.encode(probe), np.int32).tolist() != library.encode(probe):
            raise ValueError("only BPE models without text normalisation and with a leading space are supported")

    def _merged(self, text: str) -> list[str]:
        """The text's pieces by the merge rules: best score first, leftmost on a tie."""
        parts = list(text)
        while True:
            found = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self.scores]
            if not found:
                return parts
            at = min(found)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _learn(self, before: str, piece: str) -> bool:
        """Find out whether the merge rules leave these two pieces side by side, and remember it."""
        if self._learnt > 2 * REMEMBERED_WORDS:
            for known in filter(None, self._after.values()):
                known.clear()
            self._learnt = 0
        joined = before + piece
        fits = not (before and joined in self.ids) and self._merged(joined) == ([before, piece] if before else [piece])
        self._after[piece][before] = fits
        self._learnt += 1
        return fits

    def _last_piece(self, window: str, size: int, back: list[tuple[int, str] | None]) -> tuple[int, str] | None:
        """Where the last piece of the window's first ``size`` characters begins, and that piece."""
        after = self._after
        # The merge rules allow one last piece only, so the search may begin with the shortest.
        for start in range(size - 1, -1, -1):
            piece = window[start:size]
            known = after.get(piece)
            if known is None:
                if start < size - 1:
                    return None  # no piece ends like this
                known = after[piece] = {}  # a character without a piece, spelled in bytes
            if known is not False and back[start]:
                before = back[start][1]
                fits = known.get(before)
                if fits or fits is None and self._learn(before, piece):
                    return start, piece
        return None

    def stream(self, text: Iterable[str]) -> Iterator[int]:
        """Ids of a text given character by character, held back only until paths meet."""
        reach = self.max_length
        window, first = "", 0  # the characters from position ``first`` on
        back: list[tuple[int, str] | None] = [(0, "")]  # for each position of the window, where its last piece begins
        for char in text:
            window += char
            size = len(window)
            found = self._last_piece(window, size, back)
            back.append(found and (first + found[0], found[1]))
            if size >= 4 * reach:
                live = {first + at for at in range(size - reach + 1, size + 1) if back[at]}
                while len(live) > 1:
                    last = max(live)
                    live = live - {last} | {back[last - first][0]}
                meet = live.pop() - first
                if meet > 0:
                    yield from self._path(back, first, meet)
                    back, window, first = back[meet:], window[meet:], first + meet
        yield from self._path(back, first, len(window))

    def _path(self, back: list[tuple[int, str] | None], first: int, last: int) -> list[int]:
        """Ids of the pieces that lead from the window's start to its position ``last``."""
        pieces = []
        while last > 0:
            start, piece = back[last]
            pieces.append(piece)
            last = start - first
        return [i for piece in reversed(pieces) for i in self._spelled(piece)]

    def _spelled(self, piece: str) -> list[int]:
        return [self.ids[piece]] if piece in self.ids else [self.bytes[value] for value in piece.encode()]

    def _remember(self, words: set[str]) -> None:
        """Find the ids of these words, as far as they are short and new."""
        known = self._words
        new = sorted(word for word in words if word not in known and len(word) <= known.longest)
        if len(known) + len(new) > REMEMBERED_WORDS:
            kept = {word: known[word] for word in words if word in known}
            known.clear()
            known.update(kept)
        last = ""
        back: list[tuple[int, str] | None] = [(0, "")]
        ids = [b""]  # for each position, the ids up to there
        for word in new:
            same = 0
            for a, b in zip(last, word, strict=False):
                if a != b:
                    break
                same += 1
            del back[same + 1:], ids[same + 1:]
            for size in range(same + 1, len(word) + 1):
                found = self._last_piece(word, size, back)
                back.append(found)
                ids.append(ids[found[0]] + self._packed[found[1]] if found else b"")
            known[word], last = ids[-1], word

    def _words_of(self, text: str) -> list[str]:
        """The text in words.  No piece crosses from one word into the next, so paths meet there."""
        return self.chunks.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def encode(self, text: str) -> bytes:
        """Ids of a text as 32-bit integers."""
        return b"".join(map(self._words.__getitem__, self._words_of(text)))

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """``encode`` for many texts, whose new words are searched together, some ``TOGETHER`` characters at a time."""
        split, size = [], 0
        for text in chain(texts, [None]):
            if split and (text is None or size + len(text) > TOGETHER):
                self._remember(set(chain.from_iterable(split)))
                yield from (b"".join(map(self._words.__getitem__, words)) for words in split)
                split, size = [], 0
            if text is not None:
                split.append(self._words_of(text))
                size += len(text)

    def decode(self, encoded: pa.ListArray) -> list[str | None]:
        """The texts that these lists of ids encode, without the space put before each; NULL stays NULL."""
        ends = encoded.offsets.to_numpy()
        raw = self.pieces.take(encoded.values.slice(ends[0], ends[-1] - ends[0]))
        _, places, data = raw.buffers()
        at = np.frombuffer(places, np.int64)[ends - ends[0]].tolist() if len(raw) else [0] * len(ends)
        data = memoryview(data or b"")
        return [str(data[a:b], "utf-8", "replace")[1:] if known else None
                for a, b, known in zip(at, at[1:], encoded.is_valid().to_pylist(), strict=False)]


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """The model of a file, loaded once per worker."""
    return PieceModel(path)


def _with_column(df: DataFrame, name: str, data_type, column) -> DataFrame:
    """``df`` with a column that ``column(batch)`` makes from each Arrow batch."""
    kept = df.drop(name)
    schema = StructType([*kept.schema.fields, StructField(name, data_type)])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                yield part.append_column(name, column(part))

    ship_package(df.sparkSession)
    return kept.mapInArrow(add, schema)


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with ``ids``, the SentencePiece ids of ``text``.

    The ids are those of the model's own library; every executor reads the model file at
    ``model_path``.  NULL and empty texts have no ids.  A text that itself holds the
    character U+2581 decodes to a space there, as the format has no other sign for one.  An
    input column called ``ids`` is replaced.
    """

    def encode(batch: pa.RecordBatch) -> pa.Array:
        model = piece_model(model_path)
        flat = list(model.encode_all(text.as_py() or "" for text in batch.column("text")))
        ends = np.cumsum([0, *map(len, flat)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(flat))]))

    return _with_column(docs, "ids", ArrayType(IntegerType()), encode)


def decode_texts(encoded: DataFrame, model_path: str, column: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its ``ids`` in ``column``; NULL ids stay NULL."""

    def decode(batch: pa.RecordBatch) -> pa.Array:
        return pa.array(piece_model(model_path).decode(batch.column("ids")), pa.string())

    return _with_column(encoded, column, StringType(), decode)
