"""Executor-side file I/O for the landing and delivery jobs, which need byte-for-byte copies.

Spark's writers re-encode data and generate their own file names. To avoid both, these jobs
transfer raw bytes using PyArrow file systems instead.
"""

from __future__ import annotations

import posixpath
import shutil
import uuid
from functools import cached_property
from typing import Any, BinaryIO

from pyarrow import fs

from gridpanel.session import register_pickle_by_value

register_pickle_by_value(__name__)

S3_SCHEMES = ("s3", "s3a", "s3n")
S3_ENCRYPTION = "AES256"
COPY_BUFFER_BYTES = 8 * 1024 * 1024


class TaskFileSystems:
    """A per-task cache of file system connections, each opened once and reused across files."""

    def __init__(self) -> None:
        self._systems: dict[str, tuple[fs.FileSystem, str]] = {}

    def open(self, uri: str) -> BinaryIO:
        """Open a file for reading, raising ``FileNotFoundError`` if it does not exist."""
        filesystem, path = self._resolve(uri)
        return filesystem.open_input_file(path)

    def put(self, content: BinaryIO, uri: str) -> None:
        """Write a file atomically, so task retries never expose a partial file."""
        scheme, _, bucket_and_key = uri.partition("://")
        if scheme in S3_SCHEMES:
            encryption_args = {"ServerSideEncryption": S3_ENCRYPTION}
            self._s3.upload_fileobj(
                content, *bucket_and_key.split("/", 1), ExtraArgs=encryption_args
            )
            return
        filesystem, path = self._resolve(uri)
        parent_dir = posixpath.dirname(path)
        temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
        filesystem.create_dir(parent_dir)
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            shutil.copyfileobj(content, stream, COPY_BUFFER_BYTES)
        filesystem.move(temp_path, path)

    def move(self, src_uri: str, dst_uri: str) -> None:
        """Move a file within its file system. A missing source is ignored, so retries are safe."""
        (filesystem, src_path), (_, dst_path) = self._resolve(src_uri), self._resolve(
            dst_uri
        )
        if filesystem.get_file_info(src_path).is_file:
            filesystem.create_dir(posixpath.dirname(dst_path))
            filesystem.move(src_path, dst_path)

    def _resolve(self, uri: str) -> tuple[fs.FileSystem, str]:
        scheme, _, rest = uri.partition(":")
        host, _, path = (
            rest[2:].partition("/") if rest.startswith("//") else ("", "", rest[1:])
        )
        root_uri = f"{'s3' if scheme in S3_SCHEMES else scheme}://{host}/"
        if root_uri not in self._systems:
            self._systems[root_uri] = fs.FileSystem.from_uri(root_uri)
        filesystem, base_path = self._systems[root_uri]
        return filesystem, f"{base_path.rstrip('/')}/{path}"

    @cached_property
    def _s3(self) -> Any:
        """The boto3 client for S3 uploads, since PyArrow cannot request server-side encryption."""
        try:
            import boto3
        except ImportError as error:
            raise ImportError("writing to S3 needs boto3 on the executors") from error
        return boto3.client("s3")
