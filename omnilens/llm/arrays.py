"""Large sorted arrays in the shared folder, memory-mapped by the tasks that read them."""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import urlsplit

import numpy as np
from pyspark.sql import SparkSession

from omnilens.session import run_folder

# Keys are dealt to shards by their top 32 bits, so shards follow each other in key order.
TOP = np.uint64(32)


def mapped_folder(spark: SparkSession, name: str) -> str:
    """A new folder for arrays below the shared checkpoint folder.

    Memory-mapping needs a shared folder that is mounted on every machine.
    """
    at = urlsplit(run_folder(spark, name))
    if at.scheme not in ("", "file"):
        raise ValueError(f"arrays are memory-mapped; spark.checkpoint.dir must be a mounted folder, not {at.scheme}://")
    os.makedirs(at.path)
    return at.path


def save(folder: str, name: str, shard: int, values: np.ndarray) -> None:
    """Write one shard; a task that is run again replaces it by an equal file."""
    path = f"{folder}/{name}-{shard}.npy"
    part = f"{path}.{uuid.uuid4().hex}"
    with open(part, "wb") as out:
        np.save(out, values)
    os.replace(part, path)


@lru_cache(maxsize=4096)
def _open(path: str) -> np.ndarray:
    return np.load(path, mmap_mode="r")


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> TOP) * np.uint64(shards)) >> TOP


@dataclass(frozen=True)
class Shards:
    """Arrays of one name; ``starts`` holds the first position of each shard and the total."""

    folder: str
    name: str
    starts: np.ndarray

    def shard(self, i: int, name: str | None = None) -> np.ndarray:
        return _open(f"{self.folder}/{name or self.name}-{i}.npy")

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Positions of sorted ``keys``, or -1 where they are missing."""
        shards = len(self.starts) - 1
        out = np.full(len(keys), -1, np.int64)
        of = shard_of(keys, shards)
        cuts = np.searchsorted(of, np.arange(shards + 1, dtype=np.uint64))
        for i in np.flatnonzero((np.diff(cuts) > 0) & (np.diff(self.starts) > 0)):
            part, held = keys[cuts[i] : cuts[i + 1]], self.shard(i)
            at = np.minimum(np.searchsorted(held, part), len(held) - 1)
            out[cuts[i] : cuts[i + 1]] = np.where(held[at] == part, at + self.starts[i], -1)
        return out

    def take(self, positions: np.ndarray, name: str) -> np.ndarray:
        """Values of the array ``name`` at sorted positions, at least one."""
        cuts = np.searchsorted(positions, self.starts)
        parts = [self.shard(i, name)[positions[cuts[i] : cuts[i + 1]] - self.starts[i]] for i in np.flatnonzero(np.diff(cuts))]
        return np.concatenate(parts)
