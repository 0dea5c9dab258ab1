"""Byte-pair encoding (BPE) using dynamic programming over prefixes, plus decoding.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of its own text. So among the tokens that end a prefix, exactly one is compatible with the last
token of the preceding text. An automaton lists the candidates, the compatible one is stored for
each prefix, and back-pointers recover the ids (Berglund and van der Merwe, Formalizing BPE
Tokenization, 2023). Neither encoding nor decoding shuffles; only the tokenizer file is broadcast.
"""

from __future__ import annotations

import json
import math
import os
import re
import string
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from itertools import chain
from pathlib import Path
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, size
from tokenizers import Tokenizer

from topictide.kernels.arrow import to_list_array
from topictide.llm.columns import text_or_empty, with_outputs
from topictide.llm.tasks import WorkerSingleton, make_batch_udf

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_REMEMBERED = 250_000
_REMEMBERED_BYTES = 16 * 1024 * 1024
# A prime larger than any token id, used to pack an id pair into one well-distributed dict key.
_ID_MODULUS = 12_345_701
# Byte-level symbols lie below this code point; adding it marks the last symbol of a word.
_WORD_END_OFFSET = 0x200
_BEFORE_SPACE = re.compile("(?<=[!-~])(?= )")


def encode(
    documents: DataFrame, tokenizer: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Tokenize the full text of each document, adding `token_ids` and `n_tokens`.

    `tokenizer` is the path to a byte-level BPE `tokenizer.json`, with or without an end-of-word
    suffix. It defaults to `DEFAULT_TOKENIZER` in `TOKENIZER_DIR`. Special tokens in the text map to
    their ids, but none are inserted. Null and empty texts produce no tokens, invalid UTF-8 is
    treated as U+FFFD, and duplicate rows are encoded identically.
    """
    return with_outputs(
        documents,
        token_ids(documents.sparkSession, text_col, tokenizer),
        lambda ids: {"token_ids": ids, "n_tokens": size(ids).cast("long")},
    )


def token_ids(
    spark: SparkSession, text_col: str = "text", tokenizer: str | None = None
) -> Column:
    """Return the token ids of `text_col` as a column expression. See `encode`."""
    encoder = WorkerSingleton(spark, Encoder, read_tokenizer(tokenizer))
    encode_udf = make_batch_udf(
        spark, lambda texts: encoder.get().encode(texts), "array<int>"
    )
    return encode_udf(make_valid_utf8(text_or_empty(text_col)))


def decode(
    rows: DataFrame, tokenizer: str | None = None, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each list of token ids into a `decoded` column, keeping special tokens.

    If the tokenizer defines no decoder, the raw token strings are joined with spaces.
    Null and unknown ids are skipped, and a null list decodes to an empty string.
    """
    spark = rows.sparkSession
    decoder = WorkerSingleton(spark, Decoder, read_tokenizer(tokenizer))
    decode_udf = make_batch_udf(
        spark, lambda id_lists: decoder.get().decode(id_lists), "string"
    )
    return rows.withColumn("decoded", decode_udf(col(ids_col)))


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file, rejecting configurations this module cannot reproduce exactly."""
    content = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    spec = json.loads(content)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    options = [
        model.get(key)
        for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in spec["added_tokens"]:
        options += [token["single_word"], token["lstrip"], token["rstrip"]]
    if (
        model.get("type", "BPE") != "BPE"
        or last_step.get("type") != "ByteLevel"
        or any(options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return content


class _BoundedCache(dict):
    """Memoizes a function, clearing all entries when the cache is full."""

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key: Hashable):
        if len(self) >= _REMEMBERED:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class _BatchCache:
    """Maps strings to id lists, computing only the distinct cache misses, in sorted order.

    Results are stored in Arrow arrays, which use far less memory than a dict. When the cache is
    full, the newer half is evicted, since frequent strings tend to appear early.
    """

    def __init__(self, compute: Callable[[np.ndarray], pa.ListArray]) -> None:
        self._compute = compute
        self._keys = pa.array([], pa.string())
        self._ids = _build_list_array([], pa.int32())

    def __call__(self, keys: pa.StringArray) -> pa.ListArray:
        while self._keys.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            half = len(self._keys) // 2
            self._keys, self._ids = self._keys[:half], self._ids[:half]
        encoded = keys.dictionary_encode()
        hits = pc.index_in(self._keys, encoded.dictionary)
        slots = np.full(len(encoded.dictionary), -1)
        slots[hits.drop_null().to_numpy()] = np.flatnonzero(hits.is_valid())

        misses = np.flatnonzero(slots < 0)
        misses = misses[pc.sort_indices(encoded.dictionary.take(misses)).to_numpy()]
        slots[misses], new_keys = len(self._keys) + np.arange(
            len(misses)
        ), encoded.dictionary.take(misses)
        self._ids = pa.concat_arrays([self._ids, self._compute(np.asarray(new_keys))])
        self._keys = pa.concat_arrays([self._keys, new_keys])
        return self._ids.take(slots).take(encoded.indices)


class SuffixAutomaton:
    """Finds the tokens that are suffixes of the input read so far, one symbol at a time.

    A state is the longest suffix of the input that is a prefix of some token. `moves` maps a state
    concatenated with a symbol to the next state and its (token id, length) matches, longest first.
    """

    def __init__(self, vocab: Mapping[str, int]) -> None:
        """Index `vocab`, which maps token strings to ids. Transitions are computed lazily."""
        self._matches = {
            symbols: (token_id, len(symbols)) for symbols, token_id in vocab.items()
        }
        self._states = {
            symbols[:end] for symbols in vocab for end in range(len(symbols) + 1)
        }
        self.moves = _BoundedCache(self._move)

    def _move(self, suffix: str) -> tuple[str, tuple[tuple[int, int], ...]]:
        fallback = self.moves[suffix[1:]] if suffix else ("", ())
        if suffix not in self._states:
            return fallback
        return suffix, (
            (self._matches[suffix], *fallback[1])
            if suffix in self._matches
            else fallback[1]
        )


class PrefixCoder:
    """Encodes words of byte-level symbols as token ids."""

    def __init__(self, model: dict) -> None:
        """Index the `model` section of a tokenizer file."""
        vocab = model["vocab"]
        self._suffix = model.get("end_of_word_suffix")
        self._merges, self._origins = {}, {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocab[left], vocab[right]
            self._merges[pair] = rank
            self._origins[vocab[left + right]] = (rank, *pair)
        if len(self._origins) != len(model["merges"]):
            raise ValueError("every merge must make a token of its own")

        symbols_by_id = {
            token_id: self._symbols(token) for token, token_id in vocab.items()
        }
        reachable = {
            token_id for token_id, symbols in symbols_by_id.items() if len(symbols) == 1
        }
        for token_id, (rank, left, right) in self._origins.items():
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(left, right, rank)
            ):
                reachable.add(token_id)
        self._automaton = SuffixAutomaton(
            {symbols_by_id[token_id]: token_id for token_id in reachable}
        )
        self._compatible = _BoundedCache(
            lambda pair: self._stay_apart(*divmod(pair, _ID_MODULUS))
        )

    def _symbols(self, token: str) -> str:
        if self._suffix and token.endswith(self._suffix):
            return _mark_word_end(token.removesuffix(self._suffix))
        return token

    def _stay_apart(self, left: int, right: int, until: float = math.inf) -> bool:
        """Check that no earlier merge crosses the token boundary, undoing merges latest first."""
        while self._merges.get((left, right), math.inf) >= until:
            left_rank, _, left_end = self._origins.get(left, (-1, left, left))
            right_rank, right_start, _ = self._origins.get(right, (-1, right, right))
            if left_rank > right_rank:
                left, until = left_end, left_rank
            elif right_rank >= 0:
                # Rank ties go to the leftmost position, which here is the token boundary.
                right, until = right_start, right_rank + 1
            else:
                return True
        return False

    def encode(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yield each word's token ids, reusing the prefix it shares with the previous word."""
        transitions = self._automaton.moves
        compatible = self._compatible
        # One entry per prefix: (last token id, start offset of that token, automaton state).
        dp, prev_word = [(None, 0, "")], ""
        for word in map(_mark_word_end, words) if self._suffix else words:
            end = min(len(prev_word), len(word))
            while not word.startswith(prev_word[:end]):
                end -= 1
            del dp[end + 1 :]
            state, prev_word = dp[end][2], word
            for symbol in word[end:]:
                end += 1
                state, matches = transitions[state + symbol]
                for token_id, length in matches:
                    if (
                        length == end
                        or compatible[dp[end - length][0] * _ID_MODULUS + token_id]
                    ):
                        dp.append((token_id, end - length, state))
                        break
            ids = []
            while end:
                token_id, end, _ = dp[end]
                ids.append(token_id)
            yield ids[::-1]


def _mark_word_end(word: str) -> str:
    return word[:-1] + chr(ord(word[-1]) + _WORD_END_OFFSET)


class WordSplitter:
    """Applies a tokenizer's normalizer and pre-tokenizer, using their own Unicode tables."""

    def __init__(self, spec: dict) -> None:
        """Load the normalizer and pre-tokenizer from `spec`, without the BPE model."""
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(spec | empty_model))
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pieces = tokenizer.pre_tokenizer.pre_tokenize_str
        self._letters, self._endings = _BoundedCache(self._letter), _BoundedCache(
            self._by_rules
        )

    def _by_rules(self, text: str) -> list[str]:
        return [word for word, _ in self._pieces(self._normalize(text))]

    def _letter(self, code_point: int) -> str:
        """Return the byte-level symbols for a letter that does not split a word, else a space."""
        match self._by_rules(f"a{chr(code_point)}a."):
            case [word, "."] if (
                chr(code_point).isalpha() and word[0] == word[-1] == "a"
            ):
                return word[1:-1]
        return " "

    def chunks(self, texts: pa.StringArray) -> pa.ListArray:
        """Split texts into chunks at whitespace that is always a word boundary."""
        if self._by_rules(string.whitespace):
            return pa.array(
                map(_BEFORE_SPACE.split, texts.to_pylist()), pa.list_(pa.string())
            )
        return pc.ascii_split_whitespace(texts)

    def words(self, chunk: str) -> list[str]:
        """Split a chunk into words. The common case, letters then short punctuation, uses caches."""
        letters = chunk.rstrip(string.punctuation)
        word = letters.translate(self._letters)
        suffix = chunk[len(letters) :]
        if (
            word
            and " " not in word
            and len(suffix) < 8
            and is_normalized("NFKC", letters)
        ):
            return [word, *self._endings[suffix]]
        return self._by_rules(chunk)


class Encoder:
    """Splits texts into chunks and then words, caching token ids at both levels."""

    def __init__(self, tokenizer_json: str) -> None:
        """Build the encoder from the contents of a tokenizer file."""
        spec = json.loads(tokenizer_json)
        self._coder = PrefixCoder(spec["model"])
        self._splitter = WordSplitter(spec)
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        special_pattern = "|".join(
            map(re.escape, sorted(self._special, key=len, reverse=True))
        )
        self._around_special = re.compile(f"({special_pattern or '(?!)'})").split
        self._chunk_ids = _BatchCache(self._encode_chunks)
        self._word_ids = _BatchCache(self._encode_words)

    def _words(self, chunk: str) -> list[str]:
        """Split into words, prefixing special tokens with a space (not a symbol; sorts first)."""
        first, *rest = self._around_special(chunk)
        words = self._splitter.words(first)
        for part in rest:
            words += (
                [f" {part}"] if part in self._special else self._splitter.words(part)
            )
        return words

    def _encode_words(self, sorted_words: np.ndarray) -> pa.ListArray:
        special, regular = np.split(sorted_words, [sorted_words.searchsorted("!")])
        special_ids = ([self._special[word[1:]]] for word in special)
        return _build_list_array(
            chain(special_ids, self._coder.encode(regular)), pa.int32()
        )

    def _encode_chunks(self, chunks: np.ndarray) -> pa.ListArray:
        words = _build_list_array(map(self._words, chunks), pa.string())
        return _concat_by_group(self._word_ids(words.flatten()), words)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each text."""
        chunks = self._splitter.chunks(texts)
        return _concat_by_group(self._chunk_ids(chunks.flatten()), chunks)


def _build_list_array(lists: Iterable[list], kind: pa.DataType) -> pa.ListArray:
    values, lengths = [], []
    for items in lists:
        values += items
        lengths.append(len(items))
    return to_list_array(pa.array(values, kind), lengths)


def _concat_by_group(lists: pa.ListArray, groups: pa.ListArray) -> pa.ListArray:
    """Concatenate `lists` within each group, given one list per flattened item of `groups`."""
    return pa.ListArray.from_arrays(lists.offsets.take(groups.offsets), lists.values)


class Decoder:
    """Decodes token ids by looking up and concatenating their bytes."""

    def __init__(self, tokenizer_json: str) -> None:
        """Build the decoder from the contents of a tokenizer file."""
        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"]
        if spec["decoder"] is None:
            self._separator, to_bytes = b" ", str.encode
        elif spec["decoder"]["type"] == "ByteLevel":
            table = _symbol_bytes()
            self._separator, to_bytes = b"", lambda token: token.translate(
                table
            ).encode("latin-1")
        else:
            raise ValueError(f"unsupported decoder {spec['decoder']['type']}")
        bytes_by_id = {token_id: to_bytes(token) for token, token_id in vocab.items()}
        bytes_by_id |= {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        self._ids = pa.array(bytes_by_id.keys(), pa.int32())
        self._spellings = pa.array(bytes_by_id.values(), pa.binary())

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Return the decoded text for each list of token ids."""
        vocab_indices = pc.index_in(pc.list_flatten(id_lists), self._ids)
        row_indices = (
            pc.list_parent_indices(id_lists).filter(vocab_indices.is_valid()).to_numpy()
        )
        lengths = np.bincount(row_indices, minlength=len(id_lists))
        tokens = to_list_array(self._spellings.take(vocab_indices.drop_null()), lengths)
        joined = pc.binary_join(tokens, self._separator)
        return [text.decode(errors="replace") for text in joined.to_pylist()]


def _symbol_bytes() -> dict[int, int]:
    """Map symbols from U+0100 onward back to bytes. Visible Latin-1 bytes represent themselves."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return dict(enumerate(remapped_bytes, 256))
