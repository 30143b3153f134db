"""SentencePiece encoding that keeps every piece's place in the original text.

Text is normalised here, by the model's own compiled character map, so the
source of every normalised byte is known. Pieces never reach over the start of
a word, which lets each distinct word be encoded once and reused.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promoscope.llm.text_hashing import text_blocks

SPACE_MARK = "▁"
# Words kept with their pieces in each worker; beyond it, the memory starts anew.
_REMEMBERED_WORDS = 400_000
_LONGEST_REMEMBERED = 64


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes, bytes]]:
    """Number, value and raw bytes of each field of a protocol-buffer message."""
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
        begin = at
        key = number()
        if key & 7 == 0:
            value = number()
        else:
            size = {1: 8, 5: 4}[key & 7] if key & 7 != 2 else number()
            value = message[at:at + size]
            at += size
        yield key >> 3, value, message[begin:at]


class CharacterMap:
    """The compiled map of a normaliser: byte prefixes and what replaces them.

    The file format is a double-array trie followed by the replacements, each
    ended by a zero byte.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled, np.uint32, size // 4, 4).tolist() if size else []
        self.replacements = compiled[4 + size:]

    def longest_prefix(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped prefix of ``text[start:]``."""
        if not self.units:
            return None

        def children(unit: int) -> int:
            return (unit >> 10) << (8 if unit & 0x200 else 0)

        found, node = None, children(self.units[0])
        for at in range(start, len(text)):
            node ^= text[at]
            unit = self.units[node] if node < len(self.units) else 0
            if unit & 0x800000FF != text[at]:
                break
            node ^= children(unit)
            if unit & 0x100:
                found = at + 1 - start, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        size, begin = found
        return size, self.replacements[begin:self.replacements.index(b"\0", begin)]


class SpanEncoder:
    """Encodes texts with one model, keeping piece positions in the source bytes."""

    def __init__(self, model: bytes):
        spec, rest = {}, b""
        for field, value, raw in _fields(model):
            if field == 3:
                spec = {number: content for number, content, _ in _fields(value)}
            else:
                rest += raw
        self.map = CharacterMap(spec.get(2, b""))
        self.leading_space, self.squeeze, self.mark_spaces = (bool(spec.get(n, 1)) for n in (3, 4, 5))
        # The same pieces behind a normaliser that changes nothing.
        unchanged = b"\x0a\x08identity\x18\x00\x20\x00\x28\x00"
        self.pieces = sentencepiece.SentencePieceProcessor(
            model_proto=rest + b"\x1a" + bytes([len(unchanged)]) + unchanged)
        self.end_id, self.unknown_id = self.pieces.eos_id(), self.pieces.unk_id()
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        splits = not any(SPACE_MARK in name.lstrip(SPACE_MARK) for name in names)
        self.words = re.compile(f"{SPACE_MARK}*[^{SPACE_MARK}]+|{SPACE_MARK}+" if splits else r"(?s).+")
        # A byte piece such as <0x0A> stands for one byte.
        self.sizes = np.array([1 if self.pieces.is_byte(i) else len(name.encode()) for i, name in enumerate(names)])
        self.known: dict[str, bytes] = {}

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text and, for each of its bytes and its end, the source byte it comes from."""
        source = text.encode("utf-8")
        mark = SPACE_MARK.encode() if self.mark_spaces else b" "
        if not self.map.units and not self.squeeze:
            data = np.frombuffer(source, np.uint8)
            widths = np.where(data == 32, len(mark), 1)
            lead = len(mark) if self.leading_space and text else 0
            at = np.concatenate([np.zeros(lead, np.int64), np.repeat(np.arange(len(data)), widths), [len(data)]])
            marked = text.replace(" ", SPACE_MARK) if self.mark_spaces else text
            return (mark.decode() if lead else "") + marked, at
        out, places, at = [], [], 0
        while at < len(source):
            width = 1 + (source[at] >= 0xC0) + (source[at] >= 0xE0) + (source[at] >= 0xF0)
            size, new = self.map.longest_prefix(source, at) or (width, source[at:at + width])
            for character in new.decode("utf-8"):
                out.append(character.encode())
                places.append(at)
            at += size
        end = len(source)
        if self.squeeze:
            while out and out[0] == b" ":
                out.pop(0), places.pop(0)
            while out and out[-1] == b" ":
                out.pop()
                end = places.pop()
            kept = [i for i, c in enumerate(out) if c != b" " or out[i - 1] != b" "]
            out, places = [out[i] for i in kept], [places[i] for i in kept]
        if self.leading_space and out:
            out.insert(0, b" ")
            places.insert(0, places[0])
        out = [mark if c == b" " else c for c in out]
        return b"".join(out).decode(), np.repeat([*places, end], [*map(len, out), 1])

    def _learn(self, texts: list[list[str]]) -> list[str]:
        """Encode the words that are not known yet; returns those too long to be kept."""
        words = set().union(*texts)
        new = list(words - self.known.keys())
        if len(self.known) + len(new) > _REMEMBERED_WORDS:
            self.known.clear()
            new = list(words)
        found = self.pieces.encode(new, num_threads=1)
        flat = np.fromiter(chain.from_iterable(found), np.int32).tobytes()
        ends = [4 * end for end in accumulate(map(len, found))]
        self.known.update(zip(new, map(flat.__getitem__, map(slice, [0, *ends], ends))))
        return [word for word in new if len(word) > _LONGEST_REMEMBERED]

    def _measure(self, words: list[str]) -> np.ndarray:
        """Sizes of the pieces of words in which some characters are unknown to the model."""
        return np.array([len(piece.surface.encode()) for word in words
                         for piece in self.pieces.encode(word, out_type="immutable_proto").pieces])

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each text its ids, the end id last, and the source byte where each piece begins and ends."""
        normal = [self.normalise(text) for text in texts]
        words = [self.words.findall(text) for text, _ in normal]
        long_words = self._learn(words)
        found = []
        for (_, source), own in zip(normal, words):
            ids = np.frombuffer(b"".join(map(self.known.__getitem__, own)), np.int32)
            sizes = self._measure(own) if self.unknown_id in ids else self.sizes[ids]
            places = source[np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)] if len(ids) else source[-1:]
            found.append((np.append(ids, np.int32(self.end_id)), np.append(places[:-1], source[-1]),
                          np.append(places[1:], source[-1])))
        for word in long_words:
            del self.known[word]
        return found


_tools: dict[bytes, tuple[SpanEncoder, sentencepiece.SentencePieceProcessor]] = {}


def _tools_for(model: bytes) -> tuple[SpanEncoder, sentencepiece.SentencePieceProcessor]:
    """The model's encoder and the library's processor, which decodes: one pair for each worker."""
    if model not in _tools:
        _tools[model] = SpanEncoder(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    return _tools[model]


def _encoded(model: bytes, text_col: str, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, processor = _tools_for(model)
        for batch in batches:
            column = batch.column(names.index(text_col))
            first = 0
            for block in text_blocks(column):
                rows = batch.slice(first, len(block))
                found = encoder.encode([text or "" for text in column.slice(first, len(block)).to_pylist()])
                bounds = pa.array(np.concatenate([[0], np.cumsum([len(ids) for ids, _, _ in found])]).astype(np.int32))
                lists = [pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(part).astype(np.int32)))
                         for part in zip(*found)]
                decoded = pa.array([processor.decode(ids.tolist()) for ids, _, _ in found], pa.string())
                yield pa.RecordBatch.from_arrays([*rows.columns, *lists, decoded], [*names, *NEW_COLUMNS])
                first += len(block)
    return run


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


NEW_COLUMNS = ("piece_ids", "piece_starts", "piece_ends", "decoded")


def encoded_documents(documents: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """Documents with their pieces, the pieces' places, and the text that the pieces decode to.

    Adds ``piece_ids`` (the end id last), ``piece_starts`` and ``piece_ends``
    (byte positions in the UTF-8 form of the original text; empty for the end
    id) and ``decoded``, replacing columns of these names. A null text counts
    as empty.
    """
    kept = documents.drop(*NEW_COLUMNS)
    schema = T.StructType([*kept.schema.fields, *(T.StructField(name, T.ArrayType(T.IntegerType()))
                                                  for name in NEW_COLUMNS[:3]), T.StructField("decoded", T.StringType())])
    return kept.mapInArrow(_encoded(model, text_col, kept.columns), schema)


def encoding_digest(documents: DataFrame, model: bytes) -> DataFrame:
    """Per document: token count, and digests of its ids and of the decoded text."""
    return encoded_documents(documents.select("doc_id", "text"), model).select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def piece_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode all documents with the 32k-piece model in the folder that TOKENIZER_DIR names."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encoding_digest(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_model(model))
