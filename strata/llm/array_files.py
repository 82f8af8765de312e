"""Named arrays in one file of the shared folder, written by one task and mapped into memory by others."""

from __future__ import annotations

import os
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import SparkFiles


def write_arrays(uri: str, arrays: dict[str, np.ndarray]) -> None:
    """Write the bytes of ``arrays`` to the file ``uri``, which appears only when it is whole."""
    table = pa.table({k: pa.array([v.tobytes()], pa.large_binary()) for k, v in arrays.items()})
    store, path = pafs.FileSystem.from_uri(uri)
    folder, _, name = path.rpartition("/")
    store.create_dir(folder, recursive=True)
    own = f"{folder}/.{uuid.uuid4().hex}"  # a task that runs twice never leaves half a file
    with store.open_output_stream(own) as out, pa.ipc.new_file(out, table.schema) as writer:
        writer.write_table(table)
    store.move(own, f"{folder}/{name}")


def map_arrays(uri: str, kinds: dict[str, type], default: type = np.uint8) -> dict[str, np.ndarray]:
    """Map the arrays of a file into memory; from a remote store it is first copied to the executor's own folder."""
    store, path = pafs.FileSystem.from_uri(uri)
    if not isinstance(store, pafs.LocalFileSystem):
        local = os.path.join(SparkFiles.getRootDirectory(), path.replace("/", "_"))
        if not os.path.exists(local):
            own = f"{local}.{uuid.uuid4().hex}"
            pafs.copy_files(path, own, source_filesystem=store, destination_filesystem=pafs.LocalFileSystem())
            os.replace(own, local)
        path = local
    table = pa.ipc.open_file(pa.memory_map(path)).read_all()
    return {k: np.frombuffer(table[k][0].as_buffer(), kinds.get(k, default)) for k in table.column_names}
