"""Exchange large arrays between tasks through a single copy in the shared directory."""

from dataclasses import dataclass
from uuid import uuid4

import numpy as np

from logloom.storage.task_files import resolve_file_system


@dataclass(frozen=True)
class StoredArray:
    """The URI of a stored array and the metadata needed to read it."""

    uri: str
    dtype: np.dtype
    shape: tuple[int, ...]

    def read(self) -> np.ndarray:
        """Load the array. The result is read-only."""
        fs, path = resolve_file_system(self.uri)
        with fs.open_input_stream(path) as stream:
            return np.frombuffer(stream.read(), self.dtype).reshape(self.shape)


def store_array(array: np.ndarray, dir_uri: str) -> StoredArray:
    """Write the array to a uniquely named compressed file in an existing directory."""
    stored_array = StoredArray(
        f"{dir_uri.rstrip('/')}/{uuid4().hex}.zst", array.dtype, array.shape
    )
    fs, path = resolve_file_system(stored_array.uri)
    with fs.open_output_stream(path) as stream:
        stream.write(array.tobytes())
    return stored_array
