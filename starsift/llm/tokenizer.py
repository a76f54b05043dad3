"""Batch tokenization from a ``tokenizers`` vocabulary file, encoding each distinct word only once."""

import json
import os
import re
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from starsift.llm.merges import MergeRules, PrefixTable
from starsift.llm.ragged import MemoizedFunction, RaggedArray, lengths_to_offsets
from starsift.llm.word_rules import PreTokenizedBatch, pre_tokenize

# Preprocessing steps used by the public byte-level and word-level BPE files. None crosses a word boundary.
_BYTE_LEVEL_PRE_TOKENIZERS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
_WORD_SPLIT_PRE_TOKENIZERS = [
    {
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = (0xC2, 0x80, 0x81, 0x9A)
_TEXTS_PER_CALL = 1024


class Tokenizer:
    """Encodes text as ``tokenizers`` does with ``add_special_tokens=False`` and no truncation or padding.

    The file's contents are stored on the instance, so executors do not need access to the file. Vocabularies that
    are not ``wordwise`` (one of the two supported BPE configurations) fall back to the library for each whole text.
    """

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        self._special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        splitters = _steps(config["pre_tokenizer"])
        normalizers = _steps(config["normalizer"])
        self.keeps_bytes = (
            _steps_match(splitters, _BYTE_LEVEL_PRE_TOKENIZERS) and not normalizers
        )
        is_uncased = _steps_match(
            splitters, _WORD_SPLIT_PRE_TOKENIZERS
        ) and _steps_match(normalizers, _LOWERCASE_NORMALIZERS)
        self.wordwise = (self.keeps_bytes or is_uncased) and _is_plain_bpe(config)

    @classmethod
    def from_file(cls, name: str, folder: str | None = None) -> Self:
        """Load a vocabulary file. A relative name is resolved against ``folder``, by default ``$TOKENIZER_DIR``."""
        return cls(
            Path(folder or os.environ.get("TOKENIZER_DIR", ""), name).read_text(
                encoding="utf-8"
            )
        )

    def segments(self, texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """Split texts into independently encodable segments, and return them with each text's segment offsets.

        A segment is a word with its leading whitespace, or the whole text if the vocabulary is not ``wordwise``.
        """
        utf8 = texts.values
        is_boundary = np.zeros(len(utf8) + 1, bool)
        if self.wordwise:
            is_boundary[1:-1] = ((utf8[1:] == ord(" ")) | (utf8[1:] == ord("\n"))) & (
                utf8[:-1] > ord(" ")
            )
            after_multibyte = (
                np.flatnonzero(is_boundary[1:-1] & (utf8[:-1] >= 0x80)) + 1
            )
            is_boundary[after_multibyte] = ~np.isin(
                utf8[after_multibyte - 2], _MULTIBYTE_SPACE_BYTES
            )
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return RaggedArray(utf8, boundaries), np.searchsorted(boundaries, texts.offsets)

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Return the token ids of each text."""
        segments, text_offsets = self.segments(texts)
        return self.encode_segments(segments).joined(text_offsets)

    @cached_property
    def encode_segments(self) -> MemoizedFunction:
        """A function that encodes segments to token ids, memoized across batches."""
        return MemoizedFunction(
            self._encode_by_table if self.wordwise else self.encode_by_library
        )

    def encode_by_library(self, texts: RaggedArray) -> RaggedArray:
        """Encode each text directly with the ``tokenizers`` library."""
        strings = texts.as_texts()
        chunks = (
            strings[start : start + _TEXTS_PER_CALL]
            for start in range(0, len(strings), _TEXTS_PER_CALL)
        )
        encode = self._library.encode_batch_fast
        return RaggedArray.of_rows(
            result.ids
            for chunk in chunks
            for result in encode(chunk, add_special_tokens=False)
        )

    def solve(self, texts: RaggedArray) -> tuple[PreTokenizedBatch, PrefixTable]:
        """Pre-tokenize the texts and compute the last token and token count for every prefix of each word."""
        parts, text_offsets, special_ids = self._apart_from_specials(texts)
        batch = pre_tokenize(
            parts if self.keeps_bytes else self._normalized(parts),
            special_ids >= 0,
            self.keeps_bytes,
        )
        merges, inner_symbols, final_symbols = self._model
        symbols = inner_symbols[batch.words.values]
        ends = batch.words.offsets[1:] - 1
        symbols[ends] = final_symbols[batch.words.values[ends]]
        table = merges.table(RaggedArray(symbols, batch.words.offsets))

        special_ends = ends[batch.by_text[:-1][special_ids >= 0]]
        table.last[special_ends], table.counts[special_ends] = (
            special_ids[special_ids >= 0],
            1,
        )
        return batch._replace(by_text=batch.by_text[text_offsets]), table

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of ids to text, including special tokens. Out-of-vocabulary ids are skipped."""
        ids = ids.where((ids.values >= 0) & (ids.values < len(self._spellings)))
        if self._library.decoder or self._spellings.null_count:
            rows = (
                self._library.decode(row.as_py(), skip_special_tokens=False)
                for row in ids.as_lists()
            )
            return pa.array(rows, pa.string())
        tokens = pa.ListArray.from_arrays(
            pa.array(ids.offsets, pa.int32()), self._spellings.take(ids.values)
        )
        return pc.binary_join(tokens, " ")

    def _encode_by_table(self, texts: RaggedArray) -> RaggedArray:
        batch, table = self.solve(texts)
        return self._model[0].tokens(table).joined(batch.by_text)

    def _apart_from_specials(
        self, texts: RaggedArray
    ) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
        """Split on special tokens. Return the parts, each text's part offsets, and each part's special id or -1."""
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self._special_ids, key=len, reverse=True)))
            or b"(?!)"
        )
        matches = []
        if pattern.search(texts.values.tobytes()):
            for offset, text in zip(texts.offsets.tolist(), texts.as_bytes()):
                for match in pattern.finditer(text):
                    matches.append(
                        (
                            offset + match.start(),
                            offset + match.end(),
                            self._special_ids[match[0]],
                        )
                    )
        starts, ends, ids = np.array(matches, np.int64).reshape(-1, 3).T
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        is_boundary[texts.offsets] = is_boundary[starts] = is_boundary[ends] = True
        boundaries = np.flatnonzero(is_boundary)
        special_ids = np.full(len(boundaries) - 1, -1)
        special_ids[np.searchsorted(boundaries, starts)] = ids
        return (
            RaggedArray(texts.values, boundaries),
            np.searchsorted(boundaries, texts.offsets),
            special_ids,
        )

    def _normalized(self, texts: RaggedArray) -> RaggedArray:
        """Normalize many texts per call by terminating each with a NUL, which no normalizer changes or crosses."""
        delimited = RaggedArray.of_lengths(
            np.insert(texts.values, texts.offsets[1:], 0), texts.lengths + 1
        )
        chunks = delimited.joined(
            np.append(np.arange(0, len(texts), _TEXTS_PER_CALL), len(texts))
        ).as_texts()
        utf8 = np.frombuffer(
            "".join(map(self._library.normalizer.normalize_str, chunks)).encode(),
            np.uint8,
        )
        nul_cumsum = lengths_to_offsets(
            RaggedArray(delimited.values == 0, delimited.offsets).reduce(
                np.add, np.int64
            )
        )[1:]
        terminators = np.flatnonzero(utf8 == 0)[nul_cumsum - 1]
        return RaggedArray.of_lengths(
            np.delete(utf8, terminators), np.diff(terminators, prepend=-1) - 1
        )

    @cached_property
    def _model(self) -> tuple[MergeRules, np.ndarray, np.ndarray]:
        """The merge rules, and each byte's word-internal and word-final token id."""
        model = json.loads(self._definition)["model"]
        inner_ids, final_ids = (
            [model["vocab"][symbol] for symbol in symbols]
            for symbols in _get_byte_symbols(model)
        )
        return (
            MergeRules(model["vocab"], _parse_merge_rules(model)),
            np.array(inner_ids),
            np.array(final_ids),
        )

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        hf_tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        hf_tokenizer.no_truncation()
        hf_tokenizer.no_padding()
        return hf_tokenizer

    @cached_property
    def _spellings(self) -> pa.Array:
        vocab_size = max(self._library.get_vocab().values()) + 1
        return pa.array(map(self._library.id_to_token, range(vocab_size)), pa.string())


def _steps(config: dict | None) -> list[dict]:
    return (
        (config.get("normalizers") or config.get("pretokenizers") or [config])
        if config
        else []
    )


def _steps_match(steps: list[dict], specs: list[dict]) -> bool:
    return len(steps) == len(specs) and all(
        spec.items() <= step.items() for step, spec in zip(steps, specs)
    )


def _parse_merge_rules(model: dict) -> list[list[str]]:
    return [
        rule.split(" ") if isinstance(rule, str) else rule for rule in model["merges"]
    ]


def _get_byte_symbols(model: dict) -> tuple[list[str], list[str]]:
    replacement_codes = iter(range(0x100, 0x200))
    symbols = [
        chr(byte if byte in _PRINTABLE_BYTES else next(replacement_codes))
        for byte in range(256)
    ]
    return symbols, [
        symbol + (model.get("end_of_word_suffix") or "") for symbol in symbols
    ]


def _is_plain_bpe(config: dict) -> bool:
    model = config["model"]
    unsupported_flags = ["lstrip", "rstrip", "single_word"] + ["normalized"] * bool(
        config["normalizer"]
    )
    return (
        model["type"] == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and all(
            symbol in model["vocab"]
            for symbols in _get_byte_symbols(model)
            for symbol in symbols
        )
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
        and not any(
            re.search(r"\s", token["content"]) for token in config["added_tokens"]
        )
        and MergeRules.are_ordered(_parse_merge_rules(model))
    )
