"""Byte-level BPE encoding of text to token ids, and decoding back to text.

The vocabulary is a JSON file in the ``tokenizers`` format. That library is used only for the
normalization and pre-tokenization configured in the file. Merges are applied by ``merge_tree``,
once per distinct word in a batch.
"""

from __future__ import annotations

import json
import os
import re
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, sha2
from tokenizers import Tokenizer

from clipmill.llm.arrays import sizes_to_offsets, pack, unpack
from clipmill.llm.corpus import with_arrow_columns, sanitize_text, read_documents
from clipmill.llm.merge_tree import MergeTable

DEFAULT_VOCABULARY = "word_bpe_49k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")
# Larger slices deduplicate more words, but a worker needs about 25x the slice size in memory.
ENCODE_SLICE_BYTES = 2 << 20

ENCODED_FIELDS = {"n_tokens": pa.int64(), "token_ids": pa.binary()}
DECODED_FIELDS = {"decoded": pa.string()}

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNICODE_TO_BYTE = {
    **{byte: byte for byte in _PRINTABLE_BYTES},
    **dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)),
}
_BYTE_TO_UNICODE = "".join(map(chr, sorted(_UNICODE_TO_BYTE, key=_UNICODE_TO_BYTE.get)))
# This byte never occurs in valid UTF-8, so it is a safe prefix for marking special tokens.
_SPECIAL_MARKER = b"\xff"
# Fast path: most whitespace-delimited pieces are a Latin-1 word with optional trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PUNCTUATION = ".,:;!?"
_PLAIN_PIECE_PATTERN = f"^[{_LETTERS}]*[{_PUNCTUATION}]*$"


def resolve_vocabulary_path(
    name: str = DEFAULT_VOCABULARY, folder: str | None = None
) -> str:
    """Return the path of a vocabulary file in ``folder``, falling back to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "give the folder of the vocabulary files, or set TOKENIZER_DIR"
        )
    return os.path.join(folder, name)


class Vocabulary:
    """A vocabulary loaded on the driver and serialized with the tasks."""

    def __init__(self, path: str) -> None:
        definition = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(definition)
        self.encoder = Encoder(definition)
        self.decoder = Decoder(definition)


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids`` (packed little-endian 32-bit integers) to ``docs``.

    The ids match those of the ``tokenizers`` library. No special tokens are added, but any that
    appear literally in the text are mapped to their ids. There is no truncation or padding,
    regardless of text or word length.

    Null or empty text produces no tokens. All rows are preserved, including duplicates, and
    existing columns with the output names are replaced.
    """
    encode = partial(_encode_batch, vocabulary.encoder)
    return with_arrow_columns(
        docs,
        sanitize_text(text_col),
        pa.schema(ENCODED_FIELDS),
        encode,
        ENCODE_SLICE_BYTES,
    )


def decode_tokens(
    df: DataFrame,
    vocabulary: Vocabulary,
    token_ids_col: str = "token_ids",
    readable: bool = False,
) -> DataFrame:
    """Decode packed token ids, including special tokens, into a ``decoded`` column.

    If the vocabulary defines no decoder, the raw tokens are joined with spaces, unless ``readable``
    is set to convert them back to text. Unknown ids are skipped, and null or empty input decodes to
    an empty string. All rows are preserved, and an existing ``decoded`` column is replaced.
    """
    decoder = vocabulary.decoder
    schema = pa.schema(DECODED_FIELDS)
    ids = coalesce(token_ids_col, lit(b""))
    return with_arrow_columns(
        df, ids, schema, lambda batch: [decoder.decode(batch, readable)]
    )


def encode_and_decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    readable: bool = False,
) -> DataFrame:
    """Fuse ``encode_texts`` and ``decode_tokens`` to use one Python worker per task, not two."""

    def round_trip(texts: pa.Array) -> list:
        counts, ids = _encode_batch(vocabulary.encoder, texts)
        return [counts, ids, vocabulary.decoder.decode(ids, readable)]

    return with_arrow_columns(
        docs,
        sanitize_text(text_col),
        pa.schema(ENCODED_FIELDS | DECODED_FIELDS),
        round_trip,
        ENCODE_SLICE_BYTES,
    )


def _encode_batch(encoder: Encoder, texts: pa.Array) -> list:
    ids = encoder.encode(texts)
    return [pc.binary_length(ids).to_numpy() // TOKEN_ID_DTYPE.itemsize, ids]


class Encoder:
    """Encodes batches of text as packed token ids."""

    def __init__(self, definition: dict) -> None:
        model = definition["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )
        self._inner_ids = np.array([vocab[char] for char in _BYTE_TO_UNICODE], np.int32)
        self._final_ids = np.array(
            [vocab[char + suffix] for char in _BYTE_TO_UNICODE], np.int32
        )

        added_tokens = sorted(
            definition["added_tokens"], key=lambda token: -len(token["content"])
        )
        self._special_words = [
            _SPECIAL_MARKER + token["content"].encode() for token in added_tokens
        ]
        self._special_ids = np.array(
            [token["id"] for token in added_tokens], TOKEN_ID_DTYPE
        )
        alternation = "|".join(re.escape(token["content"]) for token in added_tokens)
        self._special_pattern = re.compile(f"({alternation or '(?!)'})")

        overrides = {"model": {**model, "vocab": {}, "merges": []}, "added_tokens": []}
        tokenizer = Tokenizer.from_str(json.dumps({**definition, **overrides}))
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        probe = self._words(f"{_LETTERS}{_PUNCTUATION} \t\n\v\f\r" * 2)
        self._splits_plainly = (
            probe == [_LETTERS.lower().encode(), _PUNCTUATION.encode()] * 2
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text.

        If the tokenizer lowercases and drops whitespace, each distinct whitespace-delimited piece
        is pre-tokenized only once per batch.
        """
        if not self._splits_plainly:
            return self._encode_pieces(texts[:0], texts)
        pieces_by_text = pc.ascii_split_whitespace(texts)
        pieces = pieces_by_text.flatten().dictionary_encode()
        unique_pieces = pieces.dictionary
        is_plain = np.asarray(
            pc.match_substring_regex(unique_pieces, _PLAIN_PIECE_PATTERN)
        )
        ids = self._encode_pieces(
            unique_pieces.filter(is_plain), unique_pieces.filter(~is_plain)
        )
        positions = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        return _join_by_offsets(
            ids.take(positions).take(pieces.indices), pieces_by_text.offsets
        )

    def _encode_pieces(
        self, plain_pieces: pa.Array, other_pieces: pa.Array
    ) -> pa.Array:
        """Return the ids of ``plain_pieces`` (fast path), followed by those of ``other_pieces``."""
        letters = pc.utf8_lower(pc.ascii_rtrim(plain_pieces, _PUNCTUATION)).cast(
            pa.binary()
        )
        punctuation = pc.utf8_ltrim(plain_pieces, _LETTERS).cast(pa.binary())
        words_by_piece = [self._words(piece) for piece in other_pieces.to_pylist()]
        words = pa.array(list(chain.from_iterable(words_by_piece)), pa.binary())
        ids = self._encode_words([letters, punctuation, words])
        num_plain = len(plain_pieces)
        plain_ids = pc.binary_join_element_wise(
            ids[:num_plain], ids[num_plain : 2 * num_plain], b""
        )
        other_ids = _join_by_offsets(
            ids[2 * num_plain :],
            sizes_to_offsets([len(piece) for piece in words_by_piece]),
        )
        return pa.concat_arrays([plain_ids, other_ids])

    def _encode_words(self, words: list[pa.Array]) -> pa.Array:
        specials = pa.array(self._special_words, pa.binary())
        dict_encoded = pa.concat_arrays([specials, *words]).dictionary_encode()
        data, offsets = unpack(dict_encoded.dictionary[len(specials) :])
        symbols = self._inner_ids[data]
        last_indices = offsets[1:][np.diff(offsets) > 0] - 1
        symbols[last_indices] = self._final_ids[data[last_indices]]
        tokens, offsets = self._merges.apply(symbols, offsets)
        special_ids = pack(self._special_ids, np.arange(len(specials) + 1))
        ids = pa.concat_arrays(
            [special_ids, pack(tokens.astype(TOKEN_ID_DTYPE), offsets)]
        )
        return ids.take(dict_encoded.indices[len(specials) :])

    def _words(self, text: str) -> list[bytes]:
        words = []
        for index, part in enumerate(self._special_pattern.split(text)):
            if index % 2:
                words.append(_SPECIAL_MARKER + part.encode())
            elif part:
                part = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                for word, _ in self._splitter.pre_tokenize_str(part):
                    words.append(_token_to_bytes(word))
        return words


class Decoder:
    """Decodes batches of packed token ids to text."""

    def __init__(self, definition: dict) -> None:
        model = definition["model"]
        suffix = model.get("end_of_word_suffix")
        added_tokens = {
            token["id"]: token["content"] for token in definition["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in model["vocab"].items()
        } | added_tokens

        def decode_token(token_id: int, token: str) -> bytes:
            if token_id in added_tokens:
                return token.encode()
            if suffix and token.endswith(suffix):
                return _token_to_bytes(token.removesuffix(suffix)) + b" "
            return _token_to_bytes(token)

        raw_tokens = [
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 2)
        ]
        self._written = pa.array(raw_tokens, pa.binary())
        self._meant = pa.array(
            map(decode_token, range(len(raw_tokens)), raw_tokens), pa.binary()
        )
        self._known = np.array([bool(token) for token in raw_tokens])
        self._always_readable = definition["decoder"] is not None

    def decode(self, token_ids: pa.Array, readable: bool = False) -> pa.Array:
        ids, offsets = unpack(token_ids, TOKEN_ID_DTYPE)
        is_known = self._known.take(ids, mode="clip")
        ids = ids[is_known]
        offsets = sizes_to_offsets(is_known)[offsets]
        if readable or self._always_readable:
            texts = _join_by_offsets(self._meant.take(ids), offsets).to_pylist()
            return pa.array(
                [text.decode(errors="replace") for text in texts], pa.string()
            )
        return _join_by_offsets(self._written.take(ids), offsets, b" ").cast(
            pa.string()
        )


def _token_to_bytes(token: str) -> bytes:
    return (
        token.encode()
        if token.isascii()
        else token.translate(_UNICODE_TO_BYTE).encode("latin-1")
    )


def _join_by_offsets(
    values: pa.Array, offsets: np.ndarray | pa.Array, separator: bytes = b""
) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(offsets, values), separator)


def _check_supported(definition: dict) -> None:
    model = definition["model"]
    decoder = definition["decoder"]
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    unsupported_options += [
        token[name]
        for token in definition["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip", "normalized")
    ]
    if (
        model["type"] != "BPE"
        or '"ByteLevel"' not in json.dumps(definition["pre_tokenizer"])
        or (
            decoder
            and (decoder["type"] != "ByteLevel" or model.get("end_of_word_suffix"))
        )
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its ids and decoded text."""
    vocabulary = Vocabulary(resolve_vocabulary_path(folder=tokenizer_dir))
    return encode_and_decode(read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
