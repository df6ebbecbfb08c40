"""Read-only arrays for all workers: one file, sent to each machine once and memory-mapped there.

Workers on a machine share the mapped pages, and a worker on a new machine
fetches the file when it first needs it. Callers keep the arrays small or
bounded; they pass through the session's own process.
"""

from __future__ import annotations

import json
import os
import tempfile
import uuid
from functools import lru_cache

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

_folders: list[tempfile.TemporaryDirectory] = []  # served until the process ends, then removed


def publish(spark: SparkSession, arrays: dict[str, np.ndarray]) -> str:
    """Send ``arrays`` to the machines that will ask for them; returns the name for ``arrays_of``."""
    _folders.append(tempfile.TemporaryDirectory(prefix="relata-arrays-"))
    name = f"arrays-{uuid.uuid4().hex}"
    header = [(key, a.dtype.str, a.shape) for key, a in arrays.items()]
    with open(os.path.join(_folders[-1].name, name), "wb") as f:
        f.write(json.dumps(header).encode() + b"\n")
        for a in arrays.values():
            f.write(b"\0" * (-f.tell() % 64))
            f.write(np.ascontiguousarray(a).data)
        f.write(b"\0")
    spark.sparkContext.addFile(os.path.join(_folders[-1].name, name))
    return name


@lru_cache(maxsize=4)
def arrays_of(name: str) -> dict[str, np.ndarray]:
    """The arrays published under ``name``, for use inside tasks."""
    path = SparkFiles.get(name)
    with open(path, "rb") as f:
        header, at = json.loads(f.readline()), f.tell()
    data, out = np.memmap(path, dtype=np.uint8, mode="r"), {}
    for key, dtype, shape in header:
        at += -at % 64
        size = int(np.prod(shape)) * np.dtype(dtype).itemsize
        out[key] = data[at:at + size].view(dtype).reshape(shape)
        at += size
    return out
