"""SentencePiece encoding that keeps track of the source: every piece is projected to bytes of the original text.

A text is normalized with the model's own compiled character map: at each place the longest entry that the
text begins with is replaced. Along with the normalized bytes goes, for each, the source byte that it stems
from, so the places where pieces end in the normalized text lead back to the original. Pieces never reach
across the front of a word, so each distinct word is looked up once and remembered.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from encore.llm.words import chunks, in_small_batches, kept_for_stage, texts

BLANK, MARK = 0x20, "\u2581"  # a blank, and what stands for it in the vocabulary
PIECES = "doc_id long, ids array<int>, starts array<long>, ends array<long>"
BYTE_PIECE = 6  # the type of a piece that stands for one byte


class CharacterMap:
    """The compiled character map of a model: a double-array trie of UTF-8 keys, then the texts they become."""

    def __init__(self, compiled: bytes) -> None:
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.values = compiled[4 + size:]
        root = self.below(0, self.units[0]) if self.units else 0
        first = [b for b in range(256) if self.units and self.units[root ^ b] & 0x800000FF == b]
        # Only these bytes can begin an entry; everything between them stays as it is.
        self.begins = re.compile(b"[" + b"".join(re.escape(bytes([b])) for b in first) + b"]") if first else None

    @staticmethod
    def below(at: int, unit: int) -> int:
        return at ^ ((unit >> 10) << ((unit & 0x200) >> 6))

    def longest(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """The end of the longest entry that lies at ``start``, and what replaces it."""
        at, found = self.below(0, self.units[0]), None
        for i in range(start, len(text)):
            at ^= text[i]
            unit = self.units[at]
            if unit & 0x800000FF != text[i]:
                break
            at = self.below(at, unit)
            if unit & 0x100:
                found = i + 1, self.units[at] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.values[found[1]:self.values.index(b"\0", found[1])]

    def apply(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The text's bytes after replacement, and the source byte of each."""
        source = np.frombuffer(text, np.uint8)
        if self.begins is None:
            return source, np.arange(len(text))
        parts, origins, copied, at = [], [], 0, 0
        while begin := self.begins.search(text, at):
            found = self.longest(text, begin.start())
            if found is None:  # no entry here: go on behind this character
                at = begin.end()
                while at < len(text) and text[at] & 0xC0 == 0x80:
                    at += 1
                continue
            at, new = found
            parts += [source[copied:begin.start()], np.frombuffer(new, np.uint8)]
            origins += [np.arange(copied, begin.start()), np.full(len(new), begin.start())]
            copied = at
        return (np.concatenate([*parts, source[copied:]]),
                np.concatenate([*origins, np.arange(copied, len(text))]).astype(np.int64))


class PieceEncoder:
    """Encodes texts with a model that falls back to bytes; about ``max_cached`` words are remembered."""

    def __init__(self, path: str, max_cached: int = 200_000) -> None:
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        if not model.trainer_spec.byte_fallback or model.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError(f"{path}: only models with byte fallback and blanks in front of words are supported")
        rules = model.normalizer_spec
        self.map = CharacterMap(rules.precompiled_charsmap)
        self.prefix, self.squeeze = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.mark = MARK if rules.escape_whitespaces else " "
        self.sizes = np.array([1 if p.type == BYTE_PIECE else len(p.piece.encode()) for p in model.pieces])
        self.decoder = SentencePieceProcessor(model_file=path)
        # Texts reach the pieces already normalized.
        rules.precompiled_charsmap, rules.add_dummy_prefix, rules.remove_extra_whitespaces = b"", False, False
        self.processor = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.ids: dict[str, bytes] = {}  # of words met so far
        self.max_cached = max_cached
        inner = {c for p in model.pieces for c in p.piece.lstrip(self.mark)[:len(p.piece) - 1] if len(p.piece) > 1}
        inner |= {p.piece[-1] for p in model.pieces if len(p.piece) > 1}
        stop = "" if "\n" in inner else "\n"  # line breaks stand alone, unless a piece holds one
        self.word = None if self.mark in {c for p in model.pieces for c in p.piece.lstrip(self.mark)} else re.compile(
            f"{self.mark}+[^{self.mark}{stop}]*|[^{self.mark}{stop}]+" + f"|{stop}" * bool(stop))

    def normalized(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalized text, and for each of its bytes and its end the source byte there."""
        new, origin = self.map.apply(text)
        blank = new == BLANK
        if self.squeeze:  # no blanks at either end and none behind another
            kept = ~(blank & np.concatenate([[True], blank[:-1]]))
            new, origin, blank = new[kept], origin[kept], blank[kept]
            if len(new) and blank[-1]:
                new, origin, blank = new[:-1], origin[:-1], blank[:-1]
        if self.prefix and len(new):
            new, origin = np.concatenate([[BLANK], new]).astype(np.uint8), np.concatenate([origin[:1], origin])
            blank = np.concatenate([[True], blank])
        origin = np.append(np.repeat(origin, np.where(blank, len(self.mark.encode()), 1)), len(text))
        return new.tobytes().replace(b" ", self.mark.encode()), origin

    def encode(self, batch: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each text the ids of its pieces, and the bytes of the UTF-8 text at which each starts and ends."""
        found = [self.normalized(text.encode("utf-8", "replace")) for text in batch]
        split = [self.word.findall(new.decode()) if self.word else [new.decode()] for new, _ in found]
        used = set().union(*split)
        if len(self.ids) > self.max_cached:  # keep what is in use
            self.ids = {word: self.ids[word] for word in used & self.ids.keys()}
        unknown = list(used - self.ids.keys())
        self.ids.update(zip(unknown, (array("i", ids).tobytes() for ids in self.processor.encode(unknown, num_threads=1))))
        return [self.located(b"".join(map(self.ids.__getitem__, words)), origin) for words, (_, origin) in zip(split, found)]

    def located(self, packed: bytes, origin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids = np.frombuffer(packed, np.intc)
        borders = origin[np.concatenate([[0], np.cumsum(self.sizes[ids])])]
        return ids, borders[:-1], borders[1:]


def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of this Python process, kept for further tasks of the stage."""
    return kept_for_stage((path,), lambda: PieceEncoder(path))


def encode_pieces(documents: DataFrame, model: str) -> DataFrame:
    """The pieces of each row of ``documents`` (doc_id, text): doc_id, ids, and the byte spans ``starts``, ``ends``.

    The ids are those that the sentencepiece library gives for the whole text, without begin or end ids. The
    spans count bytes of the UTF-8 text, ends exclusive; a piece that stands for an added blank is empty. A
    null or empty text has no pieces. Repeated rows and rows without doc_id are encoded like any other,
    other columns play no part, and an empty table gives no rows. No row is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in chunks(batches, max_bytes=1 << 20):
            found = encoder.encode(texts(batch))
            offsets = np.concatenate([[0], np.cumsum([len(ids) for ids, _, _ in found])]).astype(np.int32)
            columns = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(values), kind))
                       for values, kind in zip(zip(*found), (pa.int32(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *columns],
                                             names=["doc_id", "ids", "starts", "ends"])

    return in_small_batches(documents).select("doc_id", "text").mapInArrow(run, PIECES)


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the text that the sentencepiece library decodes: doc_id, ids, text.

    Missing or empty ids give an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = piece_encoder(model).decoder
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                decoded = [decoder.decode(ids) if ids else "" for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.string())],
                                                 names=["doc_id", "ids", "text"])

    return in_small_batches(encoded).select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
