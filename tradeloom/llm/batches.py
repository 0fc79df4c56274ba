"""Helpers for applying Python functions to a text column in size-bounded Arrow batches."""

import io
import os
import zipfile
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, TaskContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tradeloom.sources.files import resolve_hadoop_path
from tradeloom.sources.scratch import new_scratch_folder

# Approximate amount of text per transform call. A longer document is passed whole.
SLICE_BYTES = 4 * 2**20

BatchTransform = Callable[[pa.Array], pa.Array]

_PACKAGE_DIR = Path(__file__).parents[1]
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not have to be installed there."""
    if spark.sparkContext in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in _PACKAGE_DIR.rglob("*.py"):
            zip_file.writestr(
                str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
            )
    fs, path = resolve_hadoop_path(
        spark, f"{new_scratch_folder(spark, 'library').path}.zip"
    )
    stream = fs.create(path, False)
    try:
        stream.write(archive.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(fs.makeQualified(path).toString())
    _contexts_with_package.add(spark.sparkContext)


def make_batch_udf(
    spark: SparkSession, transform: BatchTransform, result_type: str
) -> Callable[[Column], Column]:
    """Build an Arrow UDF from ``transform``, which takes non-null values and returns one result per value.

    The transform is a model of bounded size. It is broadcast, so each Python worker deserialises it once and
    reuses its compiled state and caches across tasks. Results must not depend on cached state.
    """
    distribute_package(spark)
    broadcast_transform = spark.sparkContext.broadcast(transform)

    @arrow_udf(result_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(broadcast_transform.value, iter_slices(batch))

    return apply


def configure_tokenizer_threads() -> None:
    """Limit the ``tokenizers`` library to the cores allocated to this task rather than all cores on the machine."""
    if task_context := TaskContext.get():
        os.environ.setdefault("RAYON_NUM_THREADS", str(task_context.cpus()))
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", str(task_context.cpus() > 1).lower()
        )


def iter_slices(values: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of a string or list array, each with about ``target_size`` bytes or elements."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    slice_ids = lengths_to_offsets(lengths.to_numpy())[:-1] // target_size
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(values)]
    for start, end in zip(boundaries, boundaries[1:]):
        yield values.slice(start, end - start)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes of non-null texts, and the texts' offsets into it."""
    offset_dtype = (
        np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, offset_dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets.astype(np.int64) - offsets[0],
    )


def to_token_id_array(sequences: list[list[int]]) -> pa.ListArray:
    """Convert Python lists of token ids to an Arrow list array."""
    ids = np.fromiter(chain.from_iterable(sequences), np.int32)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(list(map(len, sequences))).astype(np.int32), ids
    )


class WordMemo:
    """Encodes texts word by word, caching the token ids of each distinct word until the cache is full."""

    MAX_BYTES = 48 * 2**20
    # Keep encode calls small: a tokenizer needs about 100 times its input size in memory.
    ENCODE_BYTES = 2**16

    def __init__(self, encode: Callable[[list[str]], pa.ListArray]):
        self._encode = encode
        self._words = pa.array([], pa.string())
        self._ids = to_token_id_array([])

    def __call__(self, words: pa.ListArray) -> pa.ListArray:
        """Return the concatenated token ids for each list of words."""
        dict_encoded = words.flatten().cast(pa.string()).dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        word_offsets = lengths_to_offsets(pc.list_value_length(words).to_numpy())
        return pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        # Arrow hashes the value set on every call, so pass the smaller array as the value set.
        match_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        encoded = (
            self._encode(batch.to_pylist())
            for batch in iter_slices(new_words, self.ENCODE_BYTES)
        )
        ids = pa.concat_arrays([self._ids, *encoded])
        if self._words.nbytes + new_words.nbytes + ids.nbytes <= self.MAX_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)
