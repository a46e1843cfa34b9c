"""Encode texts as pieces of a SentencePiece vocabulary, with the source bytes of every piece, and decode them.

A text is first normalised: at each place the longest text that the
vocabulary's compiled character map knows gives way to its replacement, and
white space is marked.  An array keeps the source offset of every normalised
byte, which projects the pieces back onto the text as it was.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tessera.llm import texts

SPACE = "▁"
"""Stands for a space in pieces."""
SEGMENT = regex.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
"""No piece has a space mark after another character, so the merges of a segment never reach the next one."""
KNOWN_BYTES = 8 << 20
"""Distinct segments that a task remembers before it starts afresh."""
TEXTS_AT_ONCE = 200

# Numbers of the fields read from a vocabulary file, and the values that mark a byte-pair model, a byte piece and a symbol of the user.
TRAINER, NORMALIZER, MODEL_TYPE, BYTE_FALLBACK, SPACE_AS_SUFFIX = 2, 3, 3, 35, 24
CHARACTER_MAP, DUMMY_PREFIX, REMOVE_SPACES, ESCAPE_SPACES = 2, 3, 4, 5
BYTE_PAIRS = 2
AS_IT_IS = bytes([NORMALIZER << 3 | 2, 8, CHARACTER_MAP << 3 | 2, 0, DUMMY_PREFIX << 3, 0, REMOVE_SPACES << 3, 0, ESCAPE_SPACES << 3, 0])
"""Appended to a vocabulary, it overrides the fields so that texts are encoded as they are."""


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary file and what it says about normalising."""

    proto: bytes
    character_map: bytes
    dummy_prefix: bool
    remove_spaces: bool


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary in a ``.model`` file; only byte-pair models that spell unknown characters as bytes will do."""
    with open(path, "rb") as file:
        proto = file.read()
    specs = {number: dict(_fields(value)) for number, value in _fields(proto) if number in (TRAINER, NORMALIZER)}
    trainer, normalizer = specs[TRAINER], specs.get(NORMALIZER, {})
    pieces = sentencepiece.SentencePieceProcessor(model_proto=proto)
    inner = any(SPACE in pieces.id_to_piece(i).lstrip(SPACE) for i in range(pieces.get_piece_size()))
    if trainer.get(MODEL_TYPE) != BYTE_PAIRS or not trainer.get(BYTE_FALLBACK) or trainer.get(SPACE_AS_SUFFIX) or not normalizer.get(ESCAPE_SPACES, 1) or inner:
        raise ValueError(f"{path} is no byte-pair vocabulary with byte pieces and spaces in front")
    return Vocabulary(proto, normalizer.get(CHARACTER_MAP, b""), bool(normalizer.get(DUMMY_PREFIX, 1)), bool(normalizer.get(REMOVE_SPACES, 1)))


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The numbered fields of a protocol-buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = number()
        if tag & 7 == 0:
            yield tag >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(tag & 7) or number()
        yield tag >> 3, message[at : at + size]
        at += size


class CharacterMap:
    """The compiled map: a double-array trie of texts, and the replacements that its values point to."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size :]
        begins = [c for c in range(256) if self.units and self._step(self._below(0), c) is not None]
        self.begins = np.isin(np.arange(256), begins)

    def _below(self, at: int) -> int:
        unit = self.units[at]
        return at ^ ((unit >> 10) << ((unit & 0x200) >> 6))

    def _step(self, base: int, byte: int) -> int | None:
        at = base ^ byte
        return at if at < len(self.units) and self.units[at] & 0x800000FF == byte else None

    def longest(self, data: bytes, start: int) -> tuple[int, bytes] | None:
        """Where the longest known text from ``start`` ends, and its replacement."""
        found, base = None, self._below(0)
        for end in range(start, len(data)):
            at = self._step(base, data[end])
            if at is None:
                break
            base = self._below(at)
            if self.units[at] >> 8 & 1:
                found = end + 1, self.units[base] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.replacements[found[1] : self.replacements.index(0, found[1])]

    def replace(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``data`` with every longest known text replaced, and each byte's source offset."""
        raw, done, parts, sources = data.tobytes(), 0, [], []
        for start in np.flatnonzero(self.begins[data]).tolist():
            match = self.longest(raw, start) if start >= done else None
            if match is None:
                continue
            end, new = match
            parts += [data[done:start], np.frombuffer(new, np.uint8)]
            sources += [np.arange(done, start, dtype=np.int32), np.full(len(new), start, np.int32)]
            done = end
        return np.concatenate([*parts, data[done:]]), np.concatenate([*sources, np.arange(done, len(data), dtype=np.int32)])


def normalise(data: np.ndarray, vocabulary: Vocabulary, characters: CharacterMap) -> tuple[np.ndarray, np.ndarray]:
    """A text's bytes as the pieces see them, and the source offset of each byte and of the end."""
    end = len(data)
    data, source = characters.replace(data) if characters.units else (data, np.arange(end, dtype=np.int32))
    space = data == 32
    if vocabulary.remove_spaces:
        held = np.flatnonzero(~space)
        if not len(held):
            return np.zeros(0, np.uint8), np.full(1, end, np.int32)
        if held[-1] + 1 < len(data):
            end = source[held[-1] + 1]
        keep = ~space
        keep[1:] |= ~space[:-1]
        keep[: held[0]] = keep[held[-1] + 1 :] = False
        data, source, space = data[keep], source[keep], space[keep]
    if not len(data):
        return data, np.full(1, end, np.int32)
    if vocabulary.dummy_prefix:
        data, source, space = (np.concatenate((first, rest)) for first, rest in (([np.uint8(32)], data), (source[:1], source), ([True], space)))
    sizes = np.where(space, 3, 1)
    marked, places = np.repeat(data, sizes), np.cumsum(sizes)[space]
    for back, byte in enumerate(reversed(SPACE.encode()), 1):
        marked[places - back] = byte
    return marked, np.append(np.repeat(source, sizes), np.int32(end))


class _Encoder:
    """Encodes texts in a task; a distinct segment is merged into pieces once."""

    def __init__(self, vocabulary, end: bool):
        self.vocabulary, self.end, self.limit, self.pieces = vocabulary, end, KNOWN_BYTES, None

    def _load(self) -> None:
        vocabulary = self.vocabulary.value
        self.characters = CharacterMap(vocabulary.character_map)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.proto + AS_IT_IS)
        ids = range(self.pieces.get_piece_size())
        self.sizes = np.array([1 if self.pieces.is_byte(i) else len(self.pieces.id_to_piece(i).encode()) for i in ids])
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = defaultdict(count().__next__)
        self.ids, self.counts, self.held = np.zeros(0, np.int32), np.zeros(0, np.int64), 0

    def _learn(self, segments: list[str]) -> None:
        """Encode the segments numbered since the last call."""
        found = self.pieces.encode(segments, num_threads=1)
        self.counts = np.concatenate((self.counts, np.fromiter(map(len, found), np.int64, len(found))))
        self.ids = np.concatenate((self.ids, np.fromiter((i for ids in found for i in ids), np.int32)))
        self.held += sum(map(len, segments))

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        if self.pieces is None:
            self._load()
        if self.held > self.limit:
            self._forget()
        vocabulary, before = self.vocabulary.value, len(self.known)
        seen = []
        for start, stop in zip(offsets[:-1], offsets[1:], strict=True):
            marked, source = normalise(data[start:stop], vocabulary, self.characters)
            segments = SEGMENT.findall(marked.tobytes().decode())
            seen.append((np.fromiter(map(self.known.__getitem__, segments), np.int64, len(segments)), source))
        self._learn(list(self.known)[before:])
        starts = np.cumsum(self.counts) - self.counts
        tokens, places, last = [], [], [self.pieces.eos_id()] * self.end
        for numbers, source in seen:
            ids = self.ids[texts.ranges(starts[numbers], self.counts[numbers])]
            ends = np.cumsum(self.sizes[ids])
            tokens.append(np.append(ids, last))
            places.append(np.concatenate((source[:1], source[ends], source[-1:].repeat(self.end))))
        return [texts.lists(pa.array(np.concatenate(part).astype(np.int32)), np.array([len(p) for p in part])) for part in (tokens, places)]


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", keep: Sequence[str] | None = None, end: bool = True) -> DataFrame:
    """``docs`` with the piece numbers of each whole text as ``tokens`` and their places as ``offsets``.

    Piece i stands for the UTF-8 bytes from ``offsets[i]`` up to
    ``offsets[i + 1]`` of the text as it was, so ``offsets`` has one entry more
    than ``tokens``.  With ``end`` the vocabulary's end number follows, with no
    bytes of its own.  NULL counts as empty.  All rows stay, in their
    partitions and without a shuffle; ``keep`` limits the other columns, and
    columns named as the results are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return texts.map_texts(docs, text, "tokens array<int>, offsets array<int>", _Encoder(shared, end), keep)


def decode(encoded: DataFrame, vocabulary: Vocabulary, tokens: str = "tokens") -> DataFrame:
    """``encoded`` with the text that its tokens stand for as ``decoded`` (replacing a column of that name).

    NULL tokens give the empty text; a number outside the vocabulary is an error.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    source = encoded.select(*[encoded[f"`{c}`"] for c in encoded.columns if c.lower() != "decoded"])
    at = source.columns.index(tokens)

    def run(batches):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=shared.value.proto)
        for batch in (whole.slice(i, TEXTS_AT_ONCE) for whole in batches for i in range(0, whole.num_rows, TEXTS_AT_ONCE)):
            decoded = [pieces.decode(ids.as_py() or []) if len(ids.values or ()) else "" for ids in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.string())], [*batch.schema.names, "decoded"])

    return source.mapInArrow(run, T.StructType([*source.schema, T.StructField("decoded", T.StringType())]))
