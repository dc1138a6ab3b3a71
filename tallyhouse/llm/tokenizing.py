"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import re
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyhouse.llm.batches import (
    broadcast,
    iter_chunks,
    limit_arrow_batch_size,
    to_utf8_bytes,
)

_ID_FORMATS = {2: "H", 4: "I"}
_WORD_AND_PUNCTUATION_RE = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]++)([.,:;!?#$%&*)]*+)")
_MAX_REMEMBERED_WORDS = 650_000
_MAX_CACHED_WORD_LENGTH = 64


class _TokenIdCache(dict):
    """Cache of packed token ids by word. Words are encoded on a cache miss."""

    def __init__(self, tokenizer: Tokenizer, pack: Callable[[list[int]], bytes]):
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._pack = pack
        normalize = tokenizer.normalizer.normalize_str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        letters = filter(_WORD_AND_PUNCTUATION_RE.match, map(chr, range(256)))
        self._spelling = {
            ord(letter): pre_tokenize(normalize(letter))[0][0] for letter in letters
        }

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        match = _WORD_AND_PUNCTUATION_RE.fullmatch(text)
        if not match:
            ids = self._pack(self._tokenizer.encode(text, add_special_tokens=False).ids)
        elif match[2]:
            ids = self[match[1].encode()] + self[match[2].encode()]
        else:
            # Normalization and pre-tokenization cost more than merging, so use precomputed results.
            ids = self._pack(
                [token.id for token in self._merge(text.translate(self._spelling))]
            )
        if len(self) >= _MAX_REMEMBERED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached early.
            for _ in range(len(self) // 4):
                self.popitem()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


@dataclass
class Encoder:
    """Encodes text using a `tokenizers` JSON definition and an end-of-document token id.

    Set `word_by_word` only if the tokenizer drops whitespace and treats each run of letters as a
    separate word. Each worker then caches token ids per word, which is many times faster. Ids are
    stored as little-endian unsigned integers of `id_bytes` bytes: 4, or 2 if the vocabulary is
    small enough.
    """

    definition: str = field(repr=False)
    end_id: int
    word_by_word: bool = False
    id_bytes: int = 4
    _tokenizer: Tokenizer | None = field(default=None, repr=False)
    _words: _TokenIdCache | None = field(default=None, repr=False)

    @classmethod
    def from_file(cls, path: str | Path, end_id: int, **options) -> "Encoder":
        """Load the tokenizer definition eagerly, so executors do not need the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, **options)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return each text's packed token ids, without special tokens, followed by `end_id`."""
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self.definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
            self._words = (
                _TokenIdCache(self._tokenizer, self._packed)
                if self.word_by_word
                else None
            )
        return [self._ids_of(text) + self._packed([self.end_id]) for text in texts]

    def _ids_of(self, text: bytes) -> bytes:
        if self.word_by_word:
            return b"".join(map(self._words.__getitem__, text.split()))
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return self._packed(encoding.ids)

    def _packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{_ID_FORMATS[self.id_bytes]}", *ids)


def tokenize_pieces(docs: DataFrame, encoder: Encoder, max_length: int) -> DataFrame:
    """Tokenize documents and return one row per piece of at most `max_length` tokens.

    The columns are doc_id, `piece` (zero-based), `start` (token offset in the document), `length`
    and `ids`. Only documents longer than `max_length` are split, into full pieces and a remainder.
    Null or empty text produces one piece containing just the end id. Duplicate rows each produce
    their own pieces.
    """
    if max_length < 1:
        raise ValueError("a sequence must hold at least one token")
    limit_arrow_batch_size(docs.sparkSession)
    encoder_bc = broadcast(docs.sparkSession, encoder)
    id_bytes = encoder.id_bytes
    piece_bytes = max_length * id_bytes

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            pieces = [
                (row_index, piece_index, ids[start : start + piece_bytes])
                for row_index, ids in enumerate(
                    encoder_bc.value.encode(to_utf8_bytes(chunk["text"]))
                )
                for piece_index, start in enumerate(range(0, len(ids), piece_bytes))
            ]
            row_indices, piece_indices, ids = map(list, zip(*pieces, strict=True))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].cast(pa.int64()).take(row_indices),
                    "piece": pa.array(piece_indices, pa.int32()),
                    "start": [
                        piece_index * max_length for piece_index in piece_indices
                    ],
                    "length": [len(packed_ids) // id_bytes for packed_ids in ids],
                    "ids": ids,
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(tokenize_batches, schema)
