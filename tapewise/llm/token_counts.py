"""Token counting with the tokenizers and sentencepiece libraries.

The libraries run inside an Arrow UDF that returns only token counts to Spark. They need about 100 bytes of memory
per input byte, so texts are first split at *safe boundaries*: positions that no token of the given tokenizer can
span and where splitting changes no token. Each task caches the token counts of a bounded number of segments and
encodes cache misses in batches sized by bytes rather than rows. No shuffle is required.
"""

import codecs
import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tapewise.llm.batches import (
    Characters,
    batch_by_bytes,
    all_code_points,
    sizes_to_offsets,
)
from tapewise.llm.expressions import sanitize_text

TokenLengthsFn = Callable[[list[str]], list[int]]

# Batch sizes for splitting texts, deduplicating segments and calling the tokenizer, respectively.
_SPLIT_BYTES = 2**20
_SHARING_BYTES = 16 * 2**20
_ENCODING_BYTES = 2**15
_CACHE_BYTES = 8 * 2**20
# Line breaks and punctuation that end a run of letters, including in scripts written without spaces.
_CLAUSE_DELIMITERS = "\n,.、。，"
_SENTENCEPIECE_SPACE = "▁"
# Matches text that a byte-level tokenizer treats as a single pre-token in every Unicode version: an optional space
# followed by Latin, Greek, Cyrillic, kana, Han or Hangul letters.
_SINGLE_PIECE_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁぁ-ゖァ-ヺ一-龥가-힣]*")
# Byte-level models map printable Latin-1 bytes to themselves and all other bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_LEVEL_ALPHABET = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(0x100)
)


@dataclass(frozen=True)
class SafeBoundaries:
    """Positions where text can be split without changing a tokenizer's output.

    Attributes:
        at_spaces: Before a single space between two letters, digits or ASCII punctuation characters.
        at_clause_ends: Between a letter and a line break, comma or full stop.
    """

    at_spaces: bool = False
    at_clause_ends: bool = False


@dataclass(frozen=True)
class JsonTokenizer:
    """A tokenizer from the tokenizers library, used without padding, truncation or added special tokens."""

    definition: str

    def load(self) -> TokenLengthsFn:
        """Load the tokenizer and return a function that counts the tokens of each text in a list."""
        # Each task has one core, and every library thread would hold its own cache for the lifetime of the worker.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        tokenize = tokenizer.model.tokenize

        def count_with_pipeline(texts: list[str]) -> list[int]:
            return list(
                map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
            )

        def count_with_fast_path(texts: list[str]) -> list[int]:
            """Count tokens, skipping pre-tokenization for single words because it costs more than encoding them."""
            word_matches = list(map(_SINGLE_PIECE_PATTERN.fullmatch, texts))
            fallback_counts = iter(
                count_with_pipeline(
                    [text for text, is_word in zip(texts, word_matches) if not is_word]
                )
            )
            return [
                (
                    len(tokenize(_to_byte_level(text)))
                    if is_word
                    else next(fallback_counts)
                )
                for text, is_word in zip(texts, word_matches)
            ]

        has_added_words = any(
            _SINGLE_PIECE_PATTERN.fullmatch(token.content) for token in added_tokens
        )
        # Clause ends are safe only for a byte-level tokenizer with no normalizer and no prefix space.
        return (
            count_with_fast_path
            if self.boundaries().at_clause_ends and not has_added_words
            else count_with_pipeline
        )

    def boundaries(self) -> SafeBoundaries:
        """Infer safe boundaries from the tokenizer config. Texts are not split for unrecognised configs."""
        config = json.loads(self.definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added_tokens = config.get("added_tokens") or []
        if config.get("normalizer") or any(
            token["lstrip"] or token["rstrip"] for token in added_tokens
        ):
            return SafeBoundaries()
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        splits_words = is_byte_level or pre_tokenizer.get("type") in (
            "Whitespace",
            "WhitespaceSplit",
            "BertPreTokenizer",
        )
        added_token_chars = {
            character for token in added_tokens for character in token["content"]
        }
        return SafeBoundaries(
            at_spaces=splits_words and " " not in added_token_chars,
            at_clause_ends=is_byte_level
            and not pre_tokenizer["add_prefix_space"]
            and added_token_chars.isdisjoint(_CLAUSE_DELIMITERS),
        )


@dataclass(frozen=True)
class PieceTokenizer:
    """A sentencepiece model, used without BOS and EOS tokens."""

    model: bytes

    def load(self) -> TokenLengthsFn:
        """Load the model and return a function that counts the tokens of each text in a list."""
        processor = SentencePieceProcessor(model_proto=self.model)
        return lambda texts: list(map(len, processor.encode(texts, num_threads=1)))

    def boundaries(self) -> SafeBoundaries:
        """Allow splitting at spaces if no piece spans a word boundary and the model adds a prefix space."""
        processor = SentencePieceProcessor(model_proto=self.model)
        pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
        spans_words = any(
            _SENTENCEPIECE_SPACE in piece.lstrip(_SENTENCEPIECE_SPACE)
            for piece in pieces
        )
        return SafeBoundaries(
            at_spaces=not spans_words
            and processor.normalize("a") == f"{_SENTENCEPIECE_SPACE}a"
        )


def read_tokenizer(path: str) -> JsonTokenizer | PieceTokenizer:
    """Read a local ``.json`` or ``.model`` file. It is serialised with the tasks, so executors need no local copy."""
    file = Path(path)
    if file.suffix == ".json":
        return JsonTokenizer(file.read_text("utf-8"))
    if file.suffix == ".model":
        return PieceTokenizer(file.read_bytes())
    raise ValueError(f"a tokenizer is a .json or a .model file, not {path}")


def count_tokens(
    docs: DataFrame, tokenizer: JsonTokenizer | PieceTokenizer, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 size) and ``n_tokens``, which equals the library's token count for the unsplit text.

    Special-token strings inside a text follow the library's default handling. Null and empty texts have zero bytes
    and zero tokens. A span with no safe boundary is encoded whole, regardless of length. Each row is counted
    independently, including duplicates, and existing columns with the output names are overwritten.
    """
    # A sentencepiece model adds a prefix space to every input, which replaces the space dropped at each split.
    splitter = _TextSplitter(
        tokenizer.boundaries(), drops_space=isinstance(tokenizer, PieceTokenizer)
    )

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = SegmentLengthCache(tokenizer.load())
        for batch in batches:
            for texts in batch_by_bytes(batch, _SHARING_BYTES):
                splits = [
                    splitter.split(chunk)
                    for chunk in batch_by_bytes(texts, _SPLIT_BYTES)
                ]
                token_offsets = sizes_to_offsets(
                    cache.of(*(segments for segments, _ in splits))
                )
                yield pa.array(
                    np.diff(
                        token_offsets[
                            sizes_to_offsets(
                                np.concatenate([counts for _, counts in splits])
                            )
                        ]
                    )
                )

    sanitized = sanitize_text(text_col)
    return docs.withColumns(
        {
            "n_bytes": octet_length(sanitized).cast("long"),
            "n_tokens": count_tokens_udf(sanitized),
        }
    )


class SegmentLengthCache:
    """A cache of token counts for the first ``max_bytes`` of distinct segments.

    Frequent segments tend to appear early, so no frequency tracking or eviction is needed.
    """

    def __init__(
        self, token_lengths_fn: TokenLengthsFn, max_bytes: int = _CACHE_BYTES
    ) -> None:
        self._lengths_of = token_lengths_fn
        self._max_bytes = max_bytes
        self._segments = pa.array([], pa.large_string())
        self._lengths = np.zeros(0, np.int32)

    def of(self, *segments: pa.Array) -> np.ndarray:
        """Return the token count of every segment in the given arrays, encoding each distinct cache miss once."""
        n_cached = len(self._segments)
        # Dictionary encoding preserves first-occurrence order, so the cached segments come first.
        dict_encoded = pa.concat_arrays([self._segments, *segments]).dictionary_encode()
        uncached_batches = batch_by_bytes(
            dict_encoded.dictionary[n_cached:], _ENCODING_BYTES
        )
        new_lengths = [
            length
            for batch in uncached_batches
            for length in self._lengths_of(batch.to_pylist())
        ]
        lengths = np.append(self._lengths, np.array(new_lengths, np.int32))

        byte_sizes = pc.binary_length(dict_encoded.dictionary).to_numpy()
        is_cacheable = byte_sizes <= _ENCODING_BYTES
        cache_mask = is_cacheable & (
            np.cumsum(byte_sizes * is_cacheable) <= self._max_bytes
        )
        self._segments, self._lengths = (
            dict_encoded.dictionary.filter(cache_mask),
            lengths[cache_mask],
        )
        return lengths[dict_encoded.indices.to_numpy()[n_cached:]]


class _TextSplitter:
    def __init__(self, boundaries: SafeBoundaries, drops_space: bool) -> None:
        self._boundaries = boundaries
        self._drops_space = drops_space
        self._is_letter = pc.utf8_is_alpha(all_code_points()).to_numpy(
            zero_copy_only=False
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at safe boundaries and return the flattened segments and the segment count per text."""
        characters = Characters.of(texts)
        code_points = characters.points
        is_letter = self._is_letter[code_points]
        is_word_char = is_letter | ((code_points > 0x20) & (code_points < 0x7F))
        split_after = np.zeros(len(code_points), bool)
        if self._boundaries.at_spaces:
            starts_word = (code_points == 0x20) & characters.following(
                is_word_char, False
            )
            split_after |= is_word_char & characters.following(starts_word, False)
        if self._boundaries.at_clause_ends:
            split_after |= is_letter & characters.following(
                np.isin(code_points, list(map(ord, _CLAUSE_DELIMITERS))), False
            )

        segments, offsets = characters.cut(np.roll(split_after, 1))
        segments = segments.cast(pa.large_string())
        if self._drops_space:
            is_first_segment = np.isin(np.arange(len(segments)), offsets)
            segments = pc.if_else(
                is_first_segment, segments, pc.utf8_slice_codeunits(segments, 1)
            )
        return segments, np.diff(offsets)


def _to_byte_level(text: str) -> str:
    """Map a text's UTF-8 bytes to the byte-level alphabet."""
    return codecs.charmap_decode(text.encode(), "strict", _BYTE_LEVEL_ALPHABET)[0]
