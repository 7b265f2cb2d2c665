"""Byte-level BPE encoding and decoding with the ``tokenizers`` library. Neither requires a shuffle."""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from feedmill.llm.arrays import from_binary, from_lists, to_binary, to_lists
from feedmill.llm.batches import MEBIBYTE, map_slices
from feedmill.llm.words import SPACE

ENCODING_SLICE_BYTES = 2 * MEBIBYTE
CHUNKS_PER_CALL = 512
# Memory limit for each task's cache of chunks and their token ids.
MEMO_BYTES = 8 * MEBIBYTE


def default_tokenizer_file() -> str:
    """Return the path of the 50,000-token vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    *,
    offsets: bool = True,
    round_trip: bool = False,
    keep: Iterable[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each row's full ``text`` and return the ``keep`` columns with the token ``ids``.

    With ``offsets``, token i spans code points ``starts[i]:ends[i]``; a character split across tokens is included
    in each of their spans. With ``round_trip``, ``decoded`` holds the text decoded from the ids.

    Null or empty text yields no tokens and decodes to an empty string. Special token strings are treated as plain
    text. Duplicate rows are encoded identically, and other columns are ignored.
    """
    codec = ByteCodec.from_file(tokenizer_file)
    keep = list(keep)

    def encode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        ids = codec.encode(batch["text"])
        return [
            ids,
            *(codec.offsets(ids) if offsets else []),
            *([codec.decode(ids)] if round_trip else []),
        ]

    schema = (
        "ids array<int>"
        + ", starts array<int>, ends array<int>" * offsets
        + ", decoded string" * round_trip
    )
    return map_slices(
        docs.select(*dict.fromkeys([*keep, "text"])),
        encode_batch,
        schema,
        keep,
        ENCODING_SLICE_BYTES,
    )


def decode(
    rows: DataFrame,
    tokenizer_file: str | None = None,
    keep: Iterable[str] = ("doc_id",),
) -> DataFrame:
    """Decode each row's ``ids`` and return the ``keep`` columns with the resulting ``text``.

    Characters split across tokens are reassembled. Incomplete characters and null or unknown ids become U+FFFD.
    A null or empty list decodes to an empty string.
    """
    codec = ByteCodec.from_file(tokenizer_file)
    keep = list(keep)
    projected_df = rows.select(*dict.fromkeys([*keep, "ids"]))
    return map_slices(
        projected_df, lambda batch: [codec.decode(batch["ids"])], "text string", keep
    )


def bytes_to_unicode() -> dict[int, str]:
    """Map each byte to its vocabulary character: itself if printable, else the next free code point from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {
        byte: chr(256 + i) for i, byte in enumerate(non_printable)
    }


class ByteCodec:
    """A tokenizer for Arrow columns, serialized as its JSON definition so that executors do not need the file."""

    def __init__(self, definition: str) -> None:
        self.definition = definition
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    @classmethod
    def from_file(cls, tokenizer_file: str | None = None) -> ByteCodec:
        definition = Path(tokenizer_file or default_tokenizer_file()).read_text(
            encoding="utf-8"
        )
        tokenizer = Tokenizer.from_str(definition)
        pre_tokenizer = tokenizer.pre_tokenizer
        if (
            tokenizer.normalizer
            or not getattr(pre_tokenizer, "use_regex", False)
            or pre_tokenizer.add_prefix_space
        ):
            raise ValueError(
                f"{tokenizer_file} is not a byte-level tokenizer that leaves its input unchanged."
            )
        return cls(definition)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> pa.Array:
        """Raw bytes by token id, built by inverting the byte mapping. The last entry is used for unknown ids."""
        char_to_byte = {
            ord(character): byte for byte, character in bytes_to_unicode().items()
        }
        tokens = {
            id_: added.content.encode()
            for id_, added in self._tokenizer.get_added_tokens_decoder().items()
        }
        for token, id_ in self._tokenizer.get_vocab().items():
            if id_ not in tokens:
                tokens[id_] = token.translate(char_to_byte).encode("latin-1")
        return pa.array(
            [tokens.get(id_, "�".encode()) for id_ in range(max(tokens) + 2)],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts are split into chunks, and each distinct chunk is encoded once."""
        data, text_offsets = from_binary(texts)
        chunk_offsets = _find_chunk_offsets(data, text_offsets)
        chunks = to_binary(data, chunk_offsets).dictionary_encode()
        ids, id_offsets = from_lists(
            self._ids_of(chunks.dictionary).take(chunks.indices)
        )
        return to_lists(ids, id_offsets[np.searchsorted(chunk_offsets, text_offsets)])

    def _ids_of(self, chunks: pa.Array) -> pa.ListArray:
        indices = pc.index_in(chunks, self._known).fill_null(-1).to_numpy().copy()
        uncached = chunks.filter(indices < 0)
        indices[indices < 0] = len(self._known) + np.arange(len(uncached))
        ids = pa.concat_arrays([self._known_ids, self._encode_chunks(uncached)])
        if self._known.nbytes + uncached.nbytes + ids.nbytes <= MEMO_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, uncached]),
                ids,
            )
        return ids.take(indices)

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        chunks = _decode_utf8(chunks)
        ids = []
        for start in range(0, len(chunks), CHUNKS_PER_CALL):
            batch = (
                chunks[start : start + CHUNKS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            ids += self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            ).ids
        ids = pa.array(ids, pa.int32())
        _, token_offsets = from_binary(self._token_bytes.take(ids))
        return to_lists(ids, np.searchsorted(token_offsets, from_binary(chunks)[1]))

    def offsets(self, id_lists: pa.ListArray) -> tuple[pa.ListArray, pa.ListArray]:
        """Return the start and end offsets of each token within its text, in code points."""
        ids, list_offsets = from_lists(id_lists)
        data, token_offsets = from_binary(self._token_bytes.take(ids))
        char_counts = np.zeros(len(data) + 1, np.int32)
        np.cumsum((data & 0xC0) != 0x80, dtype=np.int32, out=char_counts[1:])
        text_start = np.repeat(
            char_counts[token_offsets[list_offsets[:-1]]], np.diff(list_offsets)
        )
        starts = char_counts[1:][token_offsets[:-1]] - 1 - text_start
        ends = char_counts[token_offsets[1:]] - text_start
        return to_lists(starts, list_offsets), to_lists(ends, list_offsets)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, concatenating the token bytes before UTF-8 decoding."""
        ids, list_offsets = from_lists(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        unk_id = len(self._token_bytes) - 1
        data, token_offsets = from_binary(
            self._token_bytes.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
        )
        return _decode_utf8(to_binary(data, token_offsets[list_offsets]))


def _find_chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find text boundaries and spaces next to a visible ASCII character, where the pre-tokenizer always splits."""
    is_visible = (data > SPACE) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == SPACE) & (is_visible[:-2] | is_visible[2:])
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _decode_utf8(values: pa.Array) -> pa.Array:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    try:
        return values.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array(
            [value.decode(errors="replace") for value in values.to_pylist()],
            pa.large_string(),
        )
