"""Byte-level BPE with the ``tokenizers`` library over Arrow batches, and decoding by the reversed byte table.

The library works on characters, so each byte stands in for one printable character. A token may therefore hold only a
part of a character of the text. Offsets give such a token the whole character, and decoding joins the tokens' bytes
before it reads them as UTF-8. There are no special tokens: their strings in a text are ordinary text.
"""

import base64
import os
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from gleanery.llm.batches import unflatten_bytes, flatten_bytes, is_space, iter_slices
from gleanery.llm.rows import text_or_empty, with_struct_fields
from gleanery.shipping import broadcast

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# How much text is searched for repeated chunks at a time.
GROUP_BYTES = 40 << 20
CHUNKS_PER_CALL = 1000

# What `encode_texts` can add.
OUTPUTS = {
    "n_tokens": "bigint",
    "token_ids": "array<int>",
    "packed_ids": "binary",
    "token_starts": "array<int>",
    "token_ends": "array<int>",
    "decoded": "binary",
}

# The bytes that stand for themselves: the visible characters of Latin-1.
VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def build_byte_to_char_map() -> dict[int, str]:
    """The character that stands for each byte. The invisible bytes take the code points from 256 on, in order."""
    invisible = sorted(set(range(256)) - set(VISIBLE_BYTES))
    return {byte: chr(byte) for byte in VISIBLE_BYTES} | {
        byte: chr(256 + n) for n, byte in enumerate(invisible)
    }


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts cut where no match of the split pattern crosses or looks across, and where each one's chunks start.

    Cuts lie before ASCII white space that follows something else, and before a comma or full stop that follows a to z.
    Other white space is encoded with a first byte of C2 or E1 to E3, so nothing is cut after such characters.
    """
    data, offsets = flatten_bytes(texts)
    spaces = is_space(data)
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = spaces[1:] & ~spaces[:-1]
    starts[2:-1] &= data[:-2] != 0xC2
    starts[3:-1] &= data[:-3] - np.uint8(0xE1) > 2
    starts[1:-1] |= ((data[1:] == ord(",")) | (data[1:] == ord("."))) & (
        data[:-1] - np.uint8(ord("a")) < 26
    )
    starts[offsets] = True
    starts = np.flatnonzero(starts)
    return unflatten_bytes(data, starts).cast(pa.binary()), np.searchsorted(
        starts, offsets
    )


def _flatten_ids(ids: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return ids.flatten().fill_null(-1).to_numpy(), np.append(
        0, np.cumsum(ids.value_lengths().fill_null(0))
    )


class ByteBpe:
    """A vocabulary, given as the id and merge rank of each token's bytes, with GPT-2's split pattern."""

    def __init__(self, ranks: dict[bytes, int]):
        characters = build_byte_to_char_map()
        vocabulary = {
            token.decode("latin-1").translate(characters): rank
            for token, rank in ranks.items()
        }
        if missing := set(characters.values()) - vocabulary.keys():
            raise ValueError(
                f"a byte-level vocabulary needs every single byte, but lacks {len(missing)}"
            )
        merges = [
            (token[:cut], token[cut:])
            for token in sorted(vocabulary, key=vocabulary.get)
            for cut in range(1, len(token))
            if token[:cut] in vocabulary and token[cut:] in vocabulary
        ]
        self.tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
        self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)

        byte_of = {ord(character): byte for byte, character in characters.items()}
        by_id = {
            rank: token.translate(byte_of).encode("latin-1")
            for token, rank in vocabulary.items()
        }
        unknown = "\N{REPLACEMENT CHARACTER}".encode()
        self.token_bytes = pa.array(
            [by_id.get(rank, unknown) for rank in range(max(by_id) + 2)],
            pa.large_binary(),
        )
        data, offsets = flatten_bytes(self.token_bytes)
        begins_character = data & 0xC0 != 0x80
        self.n_begun = np.add.reduceat(begins_character, offsets[:-1], dtype=np.int32)
        self.n_touched = self.n_begun + ~begins_character[offsets[:-1]]

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Read a file with a base64 token and its rank on each line; by default `DEFAULT_RANKS` in $TOKENIZER_DIR."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS))
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, filter(None, lines))
            }
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        ids, counts = [np.zeros(0, np.int32)], [[0]]
        for start in range(0, len(chunks), CHUNKS_PER_CALL):
            some = (
                chunks[start : start + CHUNKS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self.tokenizer.encode(
                some, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            counts.append(np.bincount(encoding.word_ids))
        return pa.ListArray.from_arrays(
            np.cumsum(np.concatenate(counts)), np.concatenate(ids)
        )

    def encode_slices(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Each text's ids, by `slices`. Texts are cut into chunks of about a word, each encoded only once."""
        chunks, bounds = zip(*map(_split_into_chunks, iter_slices(texts)))
        chunks = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
        known = self._encode_chunks(chunks.dictionary.cast(pa.string()))
        numbers = chunks.indices
        for first_chunks in bounds:
            ids = known.take(numbers[: first_chunks[-1]])
            numbers = numbers[first_chunks[-1] :]
            yield pa.ListArray.from_arrays(ids.offsets.take(first_chunks), ids.values)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Each text's ids."""
        return pa.concat_arrays(list(self.encode_slices(texts)))

    def offsets(self, ids: pa.ListArray) -> tuple[pa.ListArray, pa.ListArray]:
        """Where each token of encoded texts starts and ends, in code points."""
        flat, offsets = _flatten_ids(ids)
        begun = np.append(0, np.cumsum(self.n_begun[flat]))
        ends = (begun[1:] - np.repeat(begun[offsets[:-1]], np.diff(offsets))).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, ends - self.n_touched[flat]
        ), pa.ListArray.from_arrays(offsets, ends)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each list of ids. An unknown or null id gives U+FFFD, and a null list nothing."""
        flat, offsets = _flatten_ids(ids)
        unknown = len(self.token_bytes) - 1
        data, token_offsets = flatten_bytes(
            self.token_bytes.take(
                np.where((flat < 0) | (flat > unknown), unknown, flat)
            )
        )
        return unflatten_bytes(data, token_offsets[offsets]).cast(pa.binary())


def _build_output_struct(
    bpe: ByteBpe, ids: pa.ListArray, outputs: Sequence[str]
) -> pa.StructArray:
    fields = {"token_ids": ids, "n_tokens": ids.value_lengths().cast(pa.int64())}
    if "packed_ids" in outputs:
        flat, offsets = _flatten_ids(ids)
        fields["packed_ids"] = unflatten_bytes(
            flat.astype("<u4").view(np.uint8), 4 * offsets
        ).cast(pa.binary())
    if {"token_starts", "token_ends"} & set(outputs):
        fields["token_starts"], fields["token_ends"] = bpe.offsets(ids)
    if "decoded" in outputs:
        fields["decoded"] = bpe.decode(ids)
    return pa.StructArray.from_arrays([fields[name] for name in outputs], outputs)


def encode_texts(
    docs: DataFrame,
    bpe: ByteBpe,
    outputs: Sequence[str] = ("n_tokens", "token_ids", "token_starts", "token_ends"),
) -> DataFrame:
    """Tokenise every row's ``text`` by itself, without a shuffle, and add the chosen `OUTPUTS`.

    ``packed_ids`` holds the ids as little-endian unsigned 32-bit integers. ``token_starts`` and ``token_ends`` are
    offsets in code points. ``decoded`` holds the bytes that the ids decode to, for checking a round trip in the same
    pass. A null text has no tokens, and bytes that are not UTF-8 are read as U+FFFD.
    """
    shared, outputs = broadcast(docs.sparkSession, bpe), list(outputs)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_slices(batch, GROUP_BYTES):
                yield from (
                    _build_output_struct(shared.value, ids, outputs)
                    for ids in shared.value.encode_slices(texts)
                )

    returns = ", ".join(f"{name} {OUTPUTS[name]}" for name in outputs)
    return with_struct_fields(
        docs, arrow_udf(encode, returns)(make_valid_utf8(text_or_empty()))
    )


def decode_tokens(rows: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Add the exact bytes of each row's ``token_ids`` as ``decoded``, and their reading as ``decoded_text``.

    Where the ids begin or end inside a character, as a window cut from a longer text may, the reading has U+FFFD.
    """
    shared = broadcast(rows.sparkSession, bpe)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(shared.value.decode, iter_slices(batch))

    decoded = arrow_udf(decode, "binary")("token_ids")
    return rows.withColumns(
        {"decoded": decoded, "decoded_text": make_valid_utf8(decoded.cast("string"))}
    )
