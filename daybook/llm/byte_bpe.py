"""Byte-level BPE encoding and decoding, without a shuffle.

Encoding runs the `tokenizers` library over Arrow batches. Because words repeat often, each batch
is split into chunks at boundaries no token can span, and each distinct chunk is encoded only once.
Decoding is a lookup that runs in the JVM.
"""

import base64
import codecs
import string
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from daybook.llm.batches import split_batches
from daybook.llm.columns import WHITESPACE, array_literal, bind_once, text_or_empty

# Target text size per encoding batch, and size limit of each task's chunk cache.
_BATCH_BYTES = 4 * 2**20
_MEMO_BYTES = 32 * 2**20
_CHUNKS_PER_CALL = 4096
_ALPHANUMERIC = string.ascii_letters + string.digits
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()


def build_byte_alphabet() -> list[str]:
    """Build the byte-to-character mapping used by a byte-level vocabulary.

    Visible Latin-1 characters map to themselves; other bytes map to code points from U+0100 up.
    """
    unused = iter(range(256, 512))
    return [
        chr(b if chr(b).isprintable() and b != ord(" ") else next(unused))
        for b in range(256)
    ]


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer, serialized in the `tokenizers` JSON format."""

    definition: str

    @classmethod
    def from_ranks(cls, path: str) -> "Vocabulary":
        """Read a `.tiktoken` file: one base64 token and its rank per line.

        The format lists no merges, so each pair is ranked by its concatenated token. Texts are
        pre-tokenized with the GPT-2 pattern, and there are no special tokens.
        """
        alphabet = build_byte_alphabet()
        lines = (line.split() for line in Path(path).read_text().splitlines() if line)
        ranks = {
            "".join(alphabet[byte] for byte in base64.b64decode(token)): int(rank)
            for token, rank in lines
        }
        merges = [
            (token[:split_index], token[split_index:])
            for token in sorted(ranks, key=ranks.get)
            for split_index in range(1, len(token))
            if token[:split_index] in ranks and token[split_index:] in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        tokenizer.decoder = decoders.ByteLevel()
        return cls(tokenizer.to_str())

    def token_bytes(self) -> list[bytes]:
        """Return each token's bytes, indexed by id, by inverting the byte-to-character mapping."""
        char_to_byte = {
            character: byte for byte, character in enumerate(build_byte_alphabet())
        }
        vocab = Tokenizer.from_str(self.definition).get_vocab()
        by_id = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
        }
        return [by_id.get(token_id, _REPLACEMENT) for token_id in range(max(by_id) + 1)]


def encode(docs: DataFrame, vocabulary: Vocabulary, offsets: bool = True) -> DataFrame:
    """Tokenize every row, including duplicates, returning its `doc_id` and token `ids`.

    With `offsets`, `starts` and `ends` give each token's end-exclusive span in code points. If a
    character is split across tokens, it is included in each of their spans. Null and empty texts
    produce no tokens, and invalid UTF-8 is replaced with U+FFFD.
    Texts are never truncated, other columns are ignored, and empty input gives an empty result.
    """
    texts = docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    array_cols = ["ids", "starts", "ends"] if offsets else ["ids"]
    schema = StructType(
        [
            texts.schema["doc_id"],
            *[StructField(c, ArrayType(IntegerType())) for c in array_cols],
        ]
    )
    definition = vocabulary.definition
    token_lengths = np.array(
        [len(token) for token in vocabulary.token_bytes()], np.int32
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ChunkEncoder(definition)
        for batch in split_batches(batches, _BATCH_BYTES):
            data, bounds = _concat_text_bytes(batch["text"])
            ids = encoder.encode(data, bounds)
            spans = (
                _compute_character_spans(data, bounds, ids, token_lengths)
                if offsets
                else []
            )
            yield pa.record_batch(
                [batch["doc_id"], ids, *spans], names=["doc_id", *array_cols]
            )

    return texts.mapInArrow(encode_batches, schema)


def decode_bytes(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Null or unknown ids decode to the bytes of U+FFFD."""
    # Latin-1 has one character per byte, so tokens can be joined without being valid UTF-8.
    latin1_tokens = [token.decode("latin-1") for token in vocabulary.token_bytes()]
    lookup = array_literal(latin1_tokens, "string")
    tokens = bind_once(
        lookup, lambda table: F.transform(ids, lambda id_: F.get(table, id_))
    )
    return F.encode(
        F.array_join(tokens, "", _REPLACEMENT.decode("latin-1")), "ISO-8859-1"
    )


def decode_text(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text; return null for a null array.

    Characters split across tokens are reassembled. An incomplete character, such as one at the
    edge of a truncated sequence, becomes U+FFFD.
    """
    return F.make_valid_utf8(decode_bytes(ids, vocabulary).cast("string"))


class _ChunkEncoder:
    """Encodes texts in chunks, calling the tokenizer only on cache misses."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._merge = self._tokenizer.model.tokenize
        self._characters = "".join(build_byte_alphabet())
        self._forget()

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
        """Return the token ids of each text in `data`, delimited by consecutive `bounds`."""
        chunk_bounds = _find_chunk_bounds(data, bounds)
        chunks = pa.LargeStringArray.from_buffers(
            len(chunk_bounds) - 1, pa.py_buffer(chunk_bounds), pa.py_buffer(data)
        )
        ids_by_chunk = self._look_up(chunks)
        token_offsets = ids_by_chunk.offsets.to_numpy()[
            np.searchsorted(chunk_bounds, bounds)
        ]
        return pa.ListArray.from_arrays(token_offsets, ids_by_chunk.values)

    def _look_up(self, chunks: pa.Array) -> pa.ListArray:
        if self._chunks.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._forget()
        num_cached = len(self._chunks)
        dict_array = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        self._chunks = dict_array.dictionary
        batch_starts = range(num_cached, len(self._chunks), _CHUNKS_PER_CALL)
        new_ids = [
            self._ask_library(self._chunks.slice(i, _CHUNKS_PER_CALL))
            for i in batch_starts
        ]
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(dict_array.indices[num_cached:])

    def _ask_library(self, chunks: pa.Array) -> pa.ListArray:
        """Tokenize chunks, skipping pre-tokenization in the common single-word case."""

        def encode_chunk(chunk: bytes, is_word: bool) -> list[int]:
            if not is_word:
                return self._tokenizer.encode(
                    chunk.decode(), add_special_tokens=False
                ).ids
            characters, _ = codecs.charmap_decode(chunk, "strict", self._characters)
            return [token.id for token in self._merge(characters)]

        word_mask = pc.match_substring_regex(chunks, r"^ ?\pL+$").to_numpy(
            zero_copy_only=False
        )
        chunk_bytes = chunks.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return pa.array(map(encode_chunk, chunk_bytes, word_mask), self._ids.type)

    def _forget(self) -> None:
        self._chunks = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))


def _concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the byte offsets of their boundaries."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def _find_chunk_bounds(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Find offsets between ASCII characters where the pre-tokenizer pattern always starts a match.

    Splitting at these offsets gives the same matches as running the pattern on the whole text.
    """
    visible, alnum, whitespace = (
        np.isin(np.arange(256), list(characters.encode()))[data]
        for characters in (
            _ALPHANUMERIC + string.punctuation,
            _ALPHANUMERIC,
            WHITESPACE,
        )
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[bounds] = True
    word_ends = visible[:-1] & whitespace[1:] | alnum[:-1] & visible[1:] & ~alnum[1:]
    # The last whitespace before a word starts a match; if it is a space, the word is included.
    last_whitespace = whitespace[:-1] & visible[1:] & ~is_boundary[1:-1]
    is_boundary[1:-1] |= word_ends | last_whitespace & (data[:-1] != ord(" "))
    is_boundary[:-2] |= last_whitespace
    return np.flatnonzero(is_boundary)


def _compute_character_spans(
    data: np.ndarray, bounds: np.ndarray, ids: pa.ListArray, token_lengths: np.ndarray
) -> list[pa.ListArray]:
    char_counts = np.zeros(len(data) + 1, np.int32)
    # Every byte except a UTF-8 continuation byte (10xxxxxx) starts a character.
    np.cumsum(data >> 6 != 0b10, out=char_counts[1:])
    lengths = token_lengths[ids.values.to_numpy()]
    byte_ends = np.cumsum(lengths)
    text_char_offsets = np.repeat(
        char_counts[bounds[:-1]], np.diff(ids.offsets.to_numpy())
    )
    starts = char_counts[byte_ends - lengths + 1] - 1 - text_char_offsets
    ends = char_counts[byte_ends] - text_char_offsets
    return [pa.ListArray.from_arrays(ids.offsets, values) for values in (starts, ends)]
