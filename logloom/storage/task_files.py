"""File access from within tasks, for the few jobs that need exact byte offsets.

PyArrow supports local and mounted file systems, HDFS and object stores.
"""

from pyarrow.fs import FileSystem, LocalFileSystem


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and a path within it."""
    if uri.startswith("file:"):
        return LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
