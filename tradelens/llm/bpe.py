"""Byte-pair encoding (BPE) and decoding of text using a compiled automaton.

Each document's token IDs are packed into one binary value of little-endian uint32s, ready for a training data loader.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.columns import quoted
from tradelens.llm.arrays import lengths_to_offsets
from tradelens.llm.automaton import (
    LabelMatcher,
    Merge,
    TokenAutomaton,
    compile_labels,
    compile_merges,
    encode_words,
)
from tradelens.llm.batches import to_binary_array, buffers, map_texts
from tradelens.llm.words import character_classes, pre_tokenize

ID_TYPE = np.dtype("<u4")

# Each distinct word is encoded once per chunk, so larger chunks reduce repeated work.
_CHUNK_BYTES = 4 * 1024**2


@dataclass(frozen=True)
class BytePairCodec:
    """A compiled BPE vocabulary. ``special`` maps each special token to the single ID it always encodes to."""

    automaton: TokenAutomaton
    matcher: LabelMatcher
    spellings: pa.Array
    special: dict[bytes, int]
    classes: np.ndarray

    def _special_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start offsets, end offsets and IDs of the special tokens in the texts."""
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
        )
        text_spans = pairwise(offsets.tolist()) if self.special else ()
        matches = [
            match
            for start, end in text_spans
            for match in pattern.finditer(data.data, start, end)
        ]
        return (
            np.array(
                [(*match.span(), self.special[match[0]]) for match in matches], np.int64
            )
            .reshape(-1, 3)
            .T
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token IDs."""
        data, offsets = buffers(texts)
        special_starts, special_ends, special_ids = self._special_spans(data, offsets)
        is_start = pre_tokenize(
            data, np.concatenate([offsets, special_starts, special_ends]), self.classes
        )
        for start, end in zip(special_starts, special_ends):
            is_start[start + 1 : end] = False
        word_offsets = np.flatnonzero(is_start)

        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = encode_words(
            self.automaton, self.matcher, *buffers(words.dictionary)
        )
        lengths = np.append(np.diff(id_offsets), np.ones_like(special_ids))
        encodings = to_binary_array(
            np.append(ids, special_ids).astype(ID_TYPE), lengths_to_offsets(lengths)
        )
        indices = words.indices.to_numpy().copy()
        indices[np.searchsorted(word_offsets, special_starts)] = np.arange(
            len(words.dictionary), len(encodings)
        )
        packed, packed_offsets = buffers(encodings.take(indices))
        return to_binary_array(
            packed, packed_offsets[np.searchsorted(word_offsets, offsets)]
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed token IDs to text by concatenating the tokens' bytes."""
        packed, offsets = buffers(packed_ids)
        token_ids = np.minimum(packed.view(ID_TYPE), len(self.spellings) - 1)
        data, token_offsets = buffers(self.spellings.take(token_ids))
        texts = to_binary_array(data, token_offsets[offsets // ID_TYPE.itemsize])
        try:
            return texts.cast(pa.large_string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )


def _build_char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 bytes keep their code points; the rest use U+0100 onward."""
    visible = [byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    options += [model.get(name) for name in model_options]
    options += [
        token[name]
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(options)
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normaliser, prefix space, word marks or dropout"
        )


def _validate_merges(byte_tokens: set[int], merges: list[Merge]) -> None:
    if len(byte_tokens) != 256:
        raise ValueError("The vocabulary must have a token for every byte")
    known_tokens = set(byte_tokens)
    for merge in merges:
        if (
            merge.merged in known_tokens
            or not {merge.left, merge.right} <= known_tokens
        ):
            raise ValueError(f"{merge} must make a new token out of two earlier ones")
        known_tokens.add(merge.merged)


def load_codec(path: str) -> BytePairCodec:
    """Load and compile a byte-level BPE file in the ``tokenizers`` JSON format. Only the driver reads the file."""
    config = json.loads(Path(path).read_text("utf-8"))
    _check_supported(config)
    vocab = config["model"]["vocab"]
    char_to_byte = _build_char_to_byte_map()
    special_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    id_to_bytes = {token: content for content, token in special_tokens.items()}
    id_to_bytes |= {
        token: bytes(map(char_to_byte.get, text))
        for text, token in vocab.items()
        if token not in id_to_bytes
    }
    token_bytes = [id_to_bytes.get(token, b"") for token in range(max(id_to_bytes) + 1)]

    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"].pop("merges")
    )
    merges = [
        Merge(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
    ]
    base_tokens = {vocab[char] for char in char_to_byte if char in vocab}
    _validate_merges(base_tokens, merges)
    automaton, unreachable = compile_merges(len(token_bytes), merges)
    matcher = compile_labels(
        token_bytes,
        sorted((base_tokens | {merge.merged for merge in merges}) - unreachable),
    )
    decode_table = pa.array([*token_bytes, b""], pa.large_binary())
    return BytePairCodec(
        automaton, matcher, decode_table, special_tokens, character_classes()
    )


def encode(
    df: DataFrame,
    codec: BytePairCodec,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document without a shuffle, returning only the ID column, ``ids`` and ``n_tokens``.

    Texts are never truncated, and null or empty texts produce no tokens. Special tokens are not added, but any that
    appear in the text are encoded as their IDs. Duplicate rows and rows with a null document ID are preserved.
    """
    encoded_df = map_texts(
        df,
        text_column,
        lambda texts: [codec.encode(texts)],
        "ids binary",
        [id_column],
        _CHUNK_BYTES,
    )
    return encoded_df.withColumn(
        "n_tokens", (F.octet_length("ids") / ID_TYPE.itemsize).cast("bigint")
    )


def decode(
    df: DataFrame, codec: BytePairCodec, token_ids_column: str = "ids"
) -> DataFrame:
    """Replace the packed token IDs with a decoded ``text`` column, overwriting any existing column of that name.

    Null values decode to empty strings, unknown IDs are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    passthrough_columns = [
        quoted(name) for name in df.drop(token_ids_column, "text").columns
    ]
    return map_texts(
        df,
        token_ids_column,
        lambda packed: [codec.decode(packed)],
        "text string",
        passthrough_columns,
    )
