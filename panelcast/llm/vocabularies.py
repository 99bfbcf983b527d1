"""A common interface to ``tokenizers`` JSON files and SentencePiece models: texts to token ids, and ids to bytes."""

import os
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from panelcast.llm.batches import (
    list_array,
    lengths_to_offsets,
    slices_by_weight,
    text_buffer,
)
from panelcast.llm.tokens import resolve_vocabulary_path

_CHUNK_BYTES = 1 << 14
_WORDS_PER_GROUP = 32
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
# UTF-8 lead bytes of multi-byte whitespace characters. Single-byte whitespace is at most 0x20.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the single spaces that are guaranteed to start a word."""
    spaces = np.flatnonzero(data[1:-1] == ord(" ")) + 1
    prev_bytes = data[spaces - 1]
    next_bytes = data[spaces + 1]
    return spaces[
        (prev_bytes != ord(" "))
        & (next_bytes > ord(" "))
        & ~np.isin(next_bytes, _WHITESPACE_LEAD_BYTES)
    ]


class Vocabulary(ABC):
    """The contents of a tokenizer file, serialized to tasks as raw bytes and loaded lazily on first use."""

    def __init__(self, content: bytes):
        self.content = content

    def __getstate__(self) -> dict:
        return {"content": self.content}

    @abstractmethod
    def _encode(self, texts: list[str]) -> list[list[int]]: ...

    @abstractmethod
    def _spellings(self) -> list[bytes]: ...

    @cached_property
    def token_bytes(self) -> pa.Array:
        return pa.array(self._spellings(), pa.large_binary())

    @cached_property
    def widths(self) -> np.ndarray:
        return pc.binary_length(self.token_bytes).to_numpy()

    @cached_property
    def stops_at_words(self) -> bool:
        """Whether no token spans a boundary from ``find_word_starts``, so that words can be encoded independently."""
        data, offsets = text_buffer(self.token_bytes)
        return bool(np.isin(find_word_starts(data), offsets).all())

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Encode texts that begin with a space. Return their token ids and whether each text round-trips exactly.

        Texts that do not round-trip get no ids. No special tokens are added, and any in the input are plain text.
        """
        data, offsets = text_buffer(texts)
        # The libraries' per-text overhead is about the cost of encoding a word, so merge adjacent texts where safe.
        can_merge = (
            np.isin(offsets, find_word_starts(data))
            & (np.arange(len(offsets)) % _WORDS_PER_GROUP > 0)
            & self.stops_at_words
        )
        ids, is_lossless = self._encode_between(data, offsets[~can_merge])
        if not is_lossless.all():
            can_merge[:-1] &= is_lossless[np.cumsum(~can_merge[:-1]) - 1]
            ids, is_lossless = self._encode_between(data, offsets[~can_merge])
        ids = ids.filter(is_lossless).flatten()
        is_lossless = is_lossless[np.cumsum(~can_merge[:-1]) - 1]
        token_offsets = np.searchsorted(
            lengths_to_offsets(self.widths[ids.to_numpy()]),
            lengths_to_offsets(np.diff(offsets) * is_lossless),
        )
        return list_array(ids, np.diff(token_offsets)), is_lossless

    def _encode_between(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[pa.ListArray, np.ndarray]:
        texts = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        ids = [pa.array([], _TOKEN_IDS_TYPE)]
        is_lossless = np.zeros(len(texts), bool)
        # The libraries' result objects take hundreds of bytes per token, so encode in small chunks to bound memory.
        for rows in slices_by_weight(np.diff(offsets), _CHUNK_BYTES):
            ids.append(pa.array(self._encode(texts[rows].to_pylist()), _TOKEN_IDS_TYPE))
            decoded = pa.ListArray.from_arrays(
                ids[-1].offsets, self.token_bytes.take(ids[-1].values)
            )
            is_lossless[rows] = pc.equal(
                pc.binary_join(decoded, pa.scalar(b"", pa.large_binary())), texts[rows]
            )
        return pa.concat_arrays(ids), is_lossless


class ByteLevelVocabulary(Vocabulary):
    """A byte-level BPE in the JSON format of the ``tokenizers`` library."""

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _spellings(self) -> list[bytes]:
        # Vocabulary entries store visible Latin-1 bytes as is, and map all other bytes to code points starting at 256.
        remapped_bytes = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        byte_decoder = {256 + i: byte for i, byte in enumerate(remapped_bytes)}
        entries = (
            self._tokenizer.id_to_token(token_id) or ""
            for token_id in range(self._tokenizer.get_vocab_size())
        )
        return [
            entry.translate(byte_decoder).encode("latin-1", "replace")
            for entry in entries
        ]


class PieceVocabulary(Vocabulary):
    """A SentencePiece model."""

    @cached_property
    def _tokenizer(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        adds_prefix_space = self._tokenizer.normalize("a").startswith("▁")
        return self._tokenizer.encode(
            [text[1:] for text in texts] if adds_prefix_space else texts, num_threads=1
        )

    def _spellings(self) -> list[bytes]:
        model = self._tokenizer
        return [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )
            for token_id, piece in enumerate(model.id_to_piece(list(range(len(model)))))
        ]


class Lexicon:
    """Several vocabularies with a shared LRU cache of token ids per word, limited to about ``size`` bytes."""

    def __init__(self, vocabularies: Sequence[Vocabulary], size: int = 48 << 20):
        self.sides, self.size = vocabularies, size
        self._recent: list[pa.RecordBatch] = []

    def encode(self, words: pa.Array) -> tuple[list[pa.ListArray], np.ndarray]:
        """Return each vocabulary's token ids for distinct words, and whether each word round-trips in all of them."""
        cache_hits, entries = self._take_out(words)
        cache_misses = np.setdiff1d(
            np.arange(len(words)), cache_hits, assume_unique=True
        )
        ids, is_lossless = zip(
            *(vocab.encode(words.take(cache_misses)) for vocab in self.sides)
        )
        column_names = ["word", "exact", *map(str, range(len(ids)))]
        entries = pa.concat_batches(
            [
                *entries,
                pa.record_batch(
                    [
                        words.take(cache_misses),
                        np.logical_and.reduce(is_lossless),
                        *ids,
                    ],
                    column_names,
                ),
            ]
        )
        self._recent = [entries, *filter(len, self._recent)]
        while sum(batch.nbytes for batch in self._recent) > self.size:
            self._recent.pop()
        is_lossless, *ids = (
            entries.drop_columns("word")
            .take(np.argsort(np.append(cache_hits, cache_misses)))
            .columns
        )
        return ids, is_lossless.to_numpy(zero_copy_only=False)

    def _take_out(self, words: pa.Array) -> tuple[np.ndarray, list[pa.RecordBatch]]:
        """Pop the cache entries for ``words``. Return the indices of the hits in ``words``, and their entries."""
        cached_words = pa.chunked_array(
            [batch["word"] for batch in self._recent], words.type
        )
        indices = pc.index_in(cached_words, words).fill_null(-1).to_numpy()
        start = 0
        entries = []
        for i, batch in enumerate(self._recent):
            is_hit = indices[start : start + len(batch)] >= 0
            entries.append(batch.filter(is_hit))
            self._recent[i], start = batch.filter(~is_hit), start + len(batch)
        return indices[indices >= 0], entries


def load_vocabulary(path: str) -> Vocabulary:
    """Load a local ``.json`` or ``.model`` file. A bare file name is resolved against ``$TOKENIZER_DIR``."""
    class_by_extension = {".json": ByteLevelVocabulary, ".model": PieceVocabulary}
    extension = os.path.splitext(path)[1]
    if extension not in class_by_extension:
        raise ValueError(f"{path} is none of {sorted(class_by_extension)}")
    with open(
        resolve_vocabulary_path(path if os.path.dirname(path) else None, path), "rb"
    ) as file:
        return class_by_extension[extension](file.read())
