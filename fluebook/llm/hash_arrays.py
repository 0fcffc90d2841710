"""Read-only lookup tables from 64-bit hashes to integer tuples, stored as sorted arrays that tasks memory-map.

The top bits of a hash select its shard, an Arrow file in which keys are sorted by their remaining bits. About a
dozen adjacent keys share a prefix, so a directory holds the start offset of each prefix and each key stores only
its suffix. Value tuples are dictionary-encoded, since few of them are distinct. Tasks read only the pages that
their binary searches touch, and those pages are shared by all tasks on a machine.
"""

import uuid
from dataclasses import dataclass, field, replace
from pathlib import Path
from urllib.parse import quote, unquote, urlsplit

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from fluebook.llm.batches import iter_runs
from fluebook.llm.words import hash_tuples
from fluebook.operators.lineage import new_scratch_dir
from fluebook.sources.files import qualify_path

# Limit on the average; the prefix directory doubles in size when a shard exceeds it.
_MAX_KEYS_PER_PREFIX = 16


@dataclass(frozen=True)
class HashArrays:
    """A lookup table with ``width`` values per key, stored in its own folder. Only ``n_stored`` shards are non-empty."""

    folder: str
    n_shards: int
    n_stored: int
    width: int
    is_fetched: bool = False
    _mapped: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    def on_executors(self, spark: SparkSession) -> "HashArrays":
        """Make the table available for tasks to memory-map. Spark copies it to each executor unless it is on a mounted disk."""
        if not self.n_stored or urlsplit(self.folder).scheme in ("", "file"):
            return self
        spark.sparkContext.addFile(self.folder, recursive=True)
        return replace(self, is_fetched=True)

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return a row of values for each key, or zeros if the key is missing."""
        shards = assign_shards(keys, self.n_shards).astype(
            np.min_scalar_type(self.n_shards)
        )
        order = np.argsort(shards, kind="stable")
        result = np.zeros((len(keys), self.width), np.int64)
        # Viewing each row as a single item makes copying several times faster than element by element.
        row_dtype = np.dtype((np.void, result.itemsize * self.width))
        for shard, start, end in iter_runs(shards[order]):
            if shard not in self._mapped:
                self._mapped[shard] = self._opened(shard)
            if self._mapped[shard]:
                directory, suffixes, codes, values = self._mapped[shard]
                matched_indices, positions = _binary_search(
                    directory, suffixes, keys[order[start:end]]
                )
                result.view(row_dtype).put(
                    order[start + matched_indices],
                    values.view(row_dtype).take(codes[positions]),
                )
        return result

    def _opened(self, shard: int) -> tuple[np.ndarray, ...]:
        folder = Path(unquote(urlsplit(self.folder).path))
        path = Path(
            SparkFiles.get(folder.name) if self.is_fetched else folder, f"{shard}.arrow"
        )
        if self.n_stored < self.n_shards and not path.exists():
            if self.n_stored and not path.parent.exists():
                raise FileNotFoundError(f"This executor cannot reach {path.parent}")
            return ()
        with pa.memory_map(str(path)) as source:
            *arrays, values = [
                column.values.to_numpy()
                for column in pa.ipc.open_file(source).get_batch(0).columns
            ]
        return *arrays, values.reshape(-1, self.width)


def new_shared_dir_uri(spark: SparkSession, name: str) -> str:
    """Return a fully qualified URI in the shared scratch folder that PyArrow and Spark resolve to the same location."""
    return quote(qualify_path(spark, new_scratch_dir(spark, name)), safe="/:@")


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition keys into shards. Shard ids are non-decreasing in key order."""
    return ((keys >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)).view(
        np.int64
    )


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize keys, returning the position of one occurrence of each distinct key and the code of every key."""
    codes, uniques = pd.factorize(keys, size_hint=len(keys) // 4)
    positions = np.empty(len(uniques), np.int64)
    positions[codes] = np.arange(len(keys))
    return positions, codes


def write_shard(
    folder: str,
    shard: int,
    keys: np.ndarray,
    values: np.ndarray,
    suffix_type: type = np.uint64,
) -> None:
    """Write a shard from keys and one array per value column. The file is renamed once complete, so task retries are safe.

    The default suffix type preserves all 64 bits. With 32-bit suffixes, the false positive rate for missing keys
    is below one in 250 million lookups, regardless of shard size.
    """
    prefix_bits = (len(keys) // _MAX_KEYS_PER_PREFIX).bit_length()
    order = np.argsort(_swap_key_halves(keys))
    prefixes, suffixes = _split_keys(keys[order], prefix_bits, np.dtype(suffix_type))
    directory = np.searchsorted(prefixes, np.arange(2**prefix_bits + 1))
    positions, codes = distinct(hash_tuples(values))
    arrays = {
        "directory": directory.astype(np.min_scalar_type(len(keys))),
        "suffixes": suffixes,
        "codes": codes[order].astype(np.min_scalar_type(len(positions))),
        "values": values[:, positions].T.ravel(),
    }
    batch = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )

    file_system, path = FileSystem.from_uri(folder)
    file_system.create_dir(path)
    temp_path = f"{path}/{shard}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write_batch(batch)
    file_system.move(temp_path, f"{path}/{shard}.arrow")


def _swap_key_halves(keys: np.ndarray) -> np.ndarray:
    """Swap the high and low 32 bits of each key, so that the bits shared across a shard are not the leading bits."""
    return keys << np.uint64(32) | keys >> np.uint64(32)


def _split_keys(
    keys: np.ndarray, prefix_bits: int, suffix_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    swapped = _swap_key_halves(keys)
    prefixes = (swapped >> np.uint64(32)).view(np.int64) >> 32 - prefix_bits
    suffixes = (
        swapped << np.uint64(prefix_bits) >> np.uint64(64 - 8 * suffix_type.itemsize)
    )
    return prefixes, suffixes.astype(suffix_type)


def _binary_search(
    directory: np.ndarray, suffixes: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run a vectorized binary search within each key's prefix range. Return the matched key indices and their positions."""
    prefixes, target_suffixes = _split_keys(
        keys, (len(directory) - 2).bit_length(), suffixes.dtype
    )
    positions = directory[prefixes].astype(np.int64)
    last = directory[prefixes + 1].astype(np.int64) - 1
    for power in reversed(range(int((last - positions).max() + 1).bit_length())):
        positions += (
            suffixes[np.minimum(positions + (2**power - 1), last)] < target_suffixes
        ) * 2**power
    in_bounds = np.flatnonzero(positions <= last)
    matched_indices = in_bounds[
        suffixes[positions[in_bounds]] == target_suffixes[in_bounds]
    ]
    return matched_indices, positions[matched_indices]
