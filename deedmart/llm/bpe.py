"""Byte-level BPE for documents: exact encoding by ``backtracking``, decoding by offset table."""

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from deedmart.llm.arrays import (
    binary_array,
    get_byte_buffers,
    list_array,
    counts_to_offsets,
)
from deedmart.llm.backtracking import N_BYTES, NO_TOKEN, Encoder, MergeRules
from deedmart.llm.frames import with_arrow_columns

DEFAULT_FILE = "byte_bpe_50k.json"
# Bytes of text encoded per batch. Encoding uses more memory per byte than the other operators.
ENCODE_BYTES = 2**20
# Splits text into the pre-tokens used by byte-level tokenizers; no token spans two pre-tokens.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and numbers newer than Unicode 16, which the tokenizers library treats as symbols.
RECENT_UNICODE_RANGES = (
    "558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D"
    " 107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F"
    " 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA"
    " 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24"
    " 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED"
    " 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"
)

_RECENT_UNICODE_PATTERN = (
    "["
    + re.sub(r" ?(\w+)", lambda match: chr(int(match[1], 16)), RECENT_UNICODE_RANGES)
    + "]"
)
_PUNCTUATION = ".,!?;:"
# Byte lookup tables: possible first byte of UTF-8 whitespace, ASCII letter, and punctuation.
_MAY_BEGIN_SPACE = np.isin(np.arange(N_BYTES), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(N_BYTES)])
_IS_PUNCTUATION = np.isin(np.arange(N_BYTES), list(_PUNCTUATION.encode()))


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer.

    ``ids`` maps ranks to public token ids. ``special`` maps special tokens to the ranks after the
    merges. ``offset_table`` stores all token bytes in one buffer, indexed by id, followed by an
    empty entry for unknown ids.
    """

    rules: MergeRules
    ids: np.ndarray
    special: dict[str, int]
    offset_table: pa.LargeBinaryArray

    @classmethod
    def from_file(cls, path: str | None = None) -> "Tokenizer":
        """Load a ``tokenizers`` JSON file; defaults to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        config = json.loads(file.read_text(encoding="utf-8"))
        _require_plain_byte_bpe(config)
        # The file stores printable bytes as is and maps the rest to code points from U+0100.
        unprintable = [
            byte
            for byte in range(N_BYTES)
            if byte == 0x20 or not chr(byte).isprintable()
        ]
        byte_to_char = {byte: chr(N_BYTES + i) for i, byte in enumerate(unprintable)}
        ranks = {byte_to_char.get(byte, chr(byte)): byte for byte in range(N_BYTES)}
        token_bytes = [bytes([byte]) for byte in range(N_BYTES)]
        merges = []
        for merge in config["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left + right in ranks or left not in ranks or right not in ranks:
                raise ValueError(
                    "Each merge must make a new token from two earlier ones."
                )
            ranks[left + right] = len(token_bytes)
            merges.append((ranks[left], ranks[right]))
            token_bytes.append(token_bytes[ranks[left]] + token_bytes[ranks[right]])

        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        ids = [
            *(config["model"]["vocab"][token] for token in ranks),
            *added_tokens.values(),
        ]
        bytes_by_id = dict(zip(ids, [*token_bytes, *map(str.encode, added_tokens)]))
        return cls(
            MergeRules(token_bytes, merges),
            np.array(ids, np.int32),
            {
                content: rank
                for rank, content in enumerate(added_tokens, len(token_bytes))
            },
            pa.array(
                [bytes_by_id.get(id_, b"") for id_ in range(max(ids) + 2)],
                pa.large_binary(),
            ),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoding each distinct chunk only once."""
        data, offsets = get_byte_buffers(texts)
        split_offsets = _find_safe_split_offsets(data, offsets)
        chunks = binary_array(data, split_offsets).dictionary_encode()
        packed, ends = get_byte_buffers(
            self._encode_chunks(chunks.dictionary).take(chunks.indices)
        )
        counts = (
            np.diff(ends[np.searchsorted(split_offsets, offsets)]) // self.ids.itemsize
        )
        return list_array(packed.view(self.ids.dtype), counts)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.offset_table) - 1
        lookup_ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        data, ends = get_byte_buffers(self.offset_table.take(lookup_ids))
        counts = token_ids.value_lengths().fill_null(0).to_numpy()
        texts = binary_array(data, ends[counts_to_offsets(counts)]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_chunks(self, chunks: pa.BinaryArray) -> pa.BinaryArray:
        """Return each chunk's token ids as raw bytes, which Arrow gathers faster than lists."""
        (data, offsets), texts = get_byte_buffers(chunks), chunks.cast(pa.string())
        is_word = pc.and_not(
            pc.match_substring_regex(texts, r"^ ?\pL+$"),
            pc.match_substring_regex(texts, _RECENT_UNICODE_PATTERN),
        ).to_numpy(zero_copy_only=False)
        non_words = zip(
            texts.filter(~is_word).to_pylist(), offsets[:-1][~is_word].tolist()
        )
        pretokens = (
            span for text, start in non_words for span in self._pieces(text, start)
        )
        starts, stops, ranks = np.fromiter(pretokens, (np.int64, 3)).T

        is_ordinary = ranks == NO_TOKEN
        token_by_end = self._encoder.token_ends(
            data,
            np.append(offsets[:-1][is_word], starts[is_ordinary]),
            np.append(offsets[1:][is_word], stops[is_ordinary]),
        )
        token_by_end[stops[~is_ordinary]] = ranks[~is_ordinary]
        ends = np.flatnonzero(token_by_end >= 0)
        output_offsets = np.searchsorted(ends, offsets, "right") * self.ids.itemsize
        return binary_array(self.ids[token_by_end[ends]].view(np.uint8), output_offsets)

    def _pieces(self, text: str, start: int) -> Iterator[tuple[int, int, int]]:
        """Yield the byte span of each pre-token, with its rank if it is a special token."""
        special_re, pretoken_re, recent_unicode_re = self._patterns
        for i, part in enumerate(special_re.split(text)):
            spans = (
                match.span()
                for match in pretoken_re.finditer(recent_unicode_re.sub("#", part))
            )
            for char_start, char_end in [(0, len(part))] if i % 2 else spans:
                stop = start + len(part[char_start:char_end].encode())
                yield start, stop, self.special[part] if i % 2 else NO_TOKEN
                start = stop

    @cached_property
    def _patterns(self) -> tuple:
        """Compiled regexes for special tokens, pre-tokens and recent Unicode characters."""
        special_pattern = "|".join(
            map(re.escape, sorted(self.special, key=len, reverse=True))
        )
        return (
            re.compile(f"({special_pattern or '(?!)'})"),
            regex.compile(PRETOKENIZE_PATTERN),
            re.compile(_RECENT_UNICODE_PATTERN),
        )

    @cached_property
    def _encoder(self) -> Encoder:
        return Encoder(self.rules)

    def __getstate__(self) -> dict:
        """Pickle only the vocabulary; each task rebuilds its own caches."""
        return {
            name: value
            for name, value in vars(self).items()
            if not name.startswith("_")
        }


def encode_texts(
    docs: DataFrame, tokenizer: Tokenizer, decode: bool = False
) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, without a shuffle.

    The ids match the ``tokenizers`` library with no special tokens added, no truncation and no
    padding; a special token that appears in the text is encoded as its id. Null or empty text has
    no tokens. With ``decode``, the same pass also decodes the ids into ``decoded_text``, and
    ``round_trips`` indicates whether it equals the original text.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        token_ids = tokenizer.encode(texts)
        columns = [token_ids, token_ids.value_lengths().cast(pa.int64())]
        if decode:
            decoded = tokenizer.decode(token_ids)
            columns += [decoded, pc.equal(decoded, texts.fill_null(""))]
        return columns

    output_schema = "token_ids array<int>, n_tokens long"
    output_schema += ", decoded_text string, round_trips boolean" if decode else ""
    return with_arrow_columns(
        docs,
        encode_batch,
        ["text"],
        output_schema,
        drop=["text"],
        slice_bytes=ENCODE_BYTES,
    )


def decode_tokens(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace ``token_ids`` with ``text``. Null lists decode as empty; null ids are skipped."""
    return with_arrow_columns(
        df,
        lambda ids: [tokenizer.decode(ids)],
        ["token_ids"],
        "text string",
        drop=["token_ids"],
    )


def _find_safe_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find pre-token boundaries at text starts, spaces before words, punctuation after letters."""
    is_boundary = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(data[1:-1] <= max(_PUNCTUATION.encode())) + 1
    before_word = (data[candidates] == 0x20) & ~_MAY_BEGIN_SPACE[data[candidates + 1]]
    is_boundary[candidates] = before_word | (
        _IS_PUNCTUATION[data[candidates]] & _IS_LETTER[data[candidates - 1]]
    )
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _require_plain_byte_bpe(config: dict) -> None:
    """Raise ``ValueError`` if the config has options that this encoder would silently ignore."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    special_tokens_supported = all(
        not (token["lstrip"] or token["rstrip"] or token["single_word"])
        and set(token["content"]).isdisjoint(" " + _PUNCTUATION)
        for token in config["added_tokens"]
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or config["normalizer"]
        or any(map(model.get, unsupported))
        or not special_tokens_supported
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")
