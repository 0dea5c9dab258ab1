"""Encoders that convert a batch of texts to an embedding matrix inside a Spark task."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark import SparkFiles

_CODE_POINTS = 0x110000
# Small enough for a batch's characters to fit in the CPU cache.
_TEXTS_PER_BATCH = 256


class Encoder(Protocol):
    """A picklable, deterministic callable that maps texts to vectors of length `dimension`."""

    dimension: int

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        """Return an embedding matrix with one row per text."""


@dataclass(frozen=True)
class BigramEncoder:
    """Encode texts using signed feature hashing of lowercased character bigrams.

    Requires no model weights and captures spelling rather than meaning.

    Attributes:
        dimension: Number of hash buckets.
        never_zero: Replace zero vectors (e.g. from empty texts) with the unit vector along the
            first axis, so that those texts are clustered instead of quarantined.
    """

    dimension: int = 64
    never_zero: bool = False

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        hash_bigram = cache(_pair_hash)
        counts = np.empty((len(texts), self.dimension))
        for start in range(0, len(texts), _TEXTS_PER_BATCH):
            batch_slice = slice(start, start + _TEXTS_PER_BATCH)
            counts[batch_slice] = self._count(
                [text.lower() for text in texts[batch_slice]], hash_bigram
            )
        if self.never_zero:
            counts[~counts.any(axis=1), 0] = 1
        return counts

    def _count(self, texts: list[str], hash_bigram: Callable[[int], int]) -> np.ndarray:
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(
            np.int64
        )
        row_offsets = np.repeat(
            np.arange(len(texts)) * self.dimension, [len(text) for text in texts]
        )
        bigram_ids, unique_bigrams = pd.factorize(
            code_points[:-1] * _CODE_POINTS + code_points[1:]
        )
        hashes = np.fromiter(map(hash_bigram, unique_bigrams.tolist()), np.int64)
        signs = np.where(hashes >= 2**31, -1.0, 1.0)[bigram_ids] * (
            row_offsets[:-1] == row_offsets[1:]
        )
        flat_indices = row_offsets[1:] + (hashes % self.dimension)[bigram_ids]
        return np.bincount(flat_indices, signs, len(texts) * self.dimension).reshape(
            len(texts), -1
        )


def _pair_hash(pair: int) -> int:
    """Return the first 32 bits of the MD5 digest of a code point pair encoded as UTF-8."""
    bigram = "".join(map(chr, divmod(pair, _CODE_POINTS)))
    return int.from_bytes(
        hashlib.md5(bigram.encode(), usedforsecurity=False).digest()[:4], "big"
    )


@dataclass(frozen=True)
class SentenceEncoder:
    """Encode texts using an ONNX sentence transformer with mean pooling over tokens.

    The model is loaded lazily on the executors, once per task.

    Attributes:
        folder: Directory containing `model.onnx` and `tokenizer.json`. Either an absolute path on
            every executor, or the name of a directory distributed with `--archives` or `addFile`.
        dimension: Size of the model's token embeddings.
        max_tokens: Maximum sequence length. Longer texts are split into windows and pooled.
        batch_size: Number of texts per forward pass.
    """

    folder: str
    dimension: int = 384
    max_tokens: int = 256
    batch_size: int = 32

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        vectors = np.empty((len(texts), self.dimension), np.float32)
        # Batch texts of similar length together to minimize padding.
        sorted_indices = np.argsort([len(text) for text in texts], kind="stable")
        for start in range(0, len(texts), self.batch_size):
            batch_indices = sorted_indices[start : start + self.batch_size]
            vectors[batch_indices] = self._forward(
                [texts[index] for index in batch_indices]
            )
        return vectors

    def _forward(self, texts: list[str]) -> np.ndarray:
        windows_by_text = [
            [encoding, *encoding.overflowing]
            for encoding in self._tokenizer.encode_batch(texts)
        ]
        windows = [
            window for text_windows in windows_by_text for window in text_windows
        ]
        ids = np.array([window.ids for window in windows], np.int64)
        mask = np.array([window.attention_mask for window in windows], np.int64)
        available_inputs = {
            "input_ids": ids,
            "attention_mask": mask,
            "token_type_ids": np.zeros_like(ids),
        }
        inputs = {
            spec.name: available_inputs[spec.name] for spec in self._model.get_inputs()
        }
        token_embeddings = self._model.run(None, inputs)[0]
        window_sums = (mask.astype(token_embeddings.dtype)[:, None] @ token_embeddings)[
            :, 0
        ]
        text_offsets = np.cumsum([0, *map(len, windows_by_text[:-1])])
        token_counts = np.add.reduceat(mask.sum(axis=1, keepdims=True), text_offsets)
        return np.add.reduceat(window_sums, text_offsets) / np.maximum(token_counts, 1)

    @cached_property
    def _tokenizer(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(self._file("tokenizer.json"))
        tokenizer.enable_truncation(self.max_tokens)
        tokenizer.enable_padding(pad_id=(tokenizer.padding or {}).get("pad_id", 0))
        return tokenizer

    @cached_property
    def _model(self):
        import onnxruntime

        options = onnxruntime.SessionOptions()
        # Spark sets OMP_NUM_THREADS to the number of cores allocated to each task.
        options.intra_op_num_threads = int(os.environ.get("OMP_NUM_THREADS", "1"))
        return onnxruntime.InferenceSession(self._file("model.onnx"), options)

    def _file(self, filename: str) -> str:
        model_dir = (
            self.folder if os.path.isabs(self.folder) else SparkFiles.get(self.folder)
        )
        return os.path.join(model_dir, filename)
