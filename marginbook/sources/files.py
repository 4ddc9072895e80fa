"""Small-file operations on any Hadoop file system available to the Spark session."""

import errno
import logging
import os
from hashlib import sha256
from itertools import groupby
from posixpath import basename, dirname
from urllib.parse import unquote
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

#: Hadoop option for a conditional object store write that fails if the object already exists.
_CREATE_IF_ABSENT = "fs.option.create.conditional.overwrite"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, location = locate(spark, path)
    return file_system.exists(location)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a folder. False for files, glob patterns and missing paths."""
    file_system, location = locate(spark, path)
    return file_system.isDirectory(location)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a folder, or an empty list if it does not exist."""
    file_system, location = locate(spark, folder)
    if not file_system.exists(location):
        return []
    names = (status.getPath().getName() for status in file_system.listStatus(location))
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    file_system, location = locate(spark, path)
    stream = file_system.open(location)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a UTF-8 file.

    With concurrent writers to a path, exactly one succeeds and the others get ``FileExistsError``.
    This relies on an atomic storage operation: a conditional write on object stores, a hard link on
    local or mounted disks, and a non-overwriting rename on HDFS and similar file systems.
    """
    file_system, location = locate(spark, path)
    if file_system.hasPathCapability(location, _CREATE_IF_ABSENT):
        created = _put_if_absent(file_system, location, text)
    else:
        _, staged = locate(spark, f"{location.getParent().toString()}/.{uuid4().hex}")
        try:
            _write_and_close(file_system.create(staged, False), text)
            created = _claim(file_system, staged, location)
        finally:
            file_system.delete(staged, False)
    if not created:
        raise FileExistsError(path)


def fingerprint(df: DataFrame) -> str | None:
    """Hash the paths, sizes and modification times of the input files. Return None without files.

    Whole folders are listed because per-file requests would be slow on an object store.
    """
    spark, digest = df.sparkSession, sha256()
    uris = sorted(df.inputFiles())
    for _, (*uris_in_folder,) in groupby(uris, dirname):
        file_system, first_path = locate(spark, unquote(uris_in_folder[0]))
        listing = file_system.listStatus(first_path.getParent())
        statuses = {status.getPath().getName(): status for status in listing}
        for uri in uris_in_folder:
            status = statuses[unquote(basename(uri))]
            digest.update(
                f"{uri} {status.getLen()} {status.getModificationTime()}\n".encode()
            )
    return digest.hexdigest() if uris else None


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Resolve a path string to its Hadoop ``FileSystem`` and ``Path``."""
    location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def _write_and_close(stream: JavaObject, text: str) -> None:
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def _put_if_absent(file_system: JavaObject, location: JavaObject, text: str) -> bool:
    try:
        _write_and_close(
            file_system.createFile(location).must(_CREATE_IF_ABSENT, True).build(), text
        )
    except Py4JJavaError:
        if not file_system.exists(location):
            raise
        return False
    return True


def _claim(file_system: JavaObject, staged: JavaObject, location: JavaObject) -> bool:
    """Commit a staged file to its final path, unless that path already exists.

    Local file systems use a hard link because a rename would overwrite the target.
    """
    if file_system.getUri().getScheme() == "file":
        paths = [
            file_system.makeQualified(path).toUri().getPath()
            for path in (staged, location)
        ]
        try:
            os.link(*paths)
            return True
        except FileExistsError:
            return False
        except OSError as error:
            if error.errno not in (errno.EPERM, errno.ENOSYS, errno.ENOTSUP):
                raise
            log.warning(
                "no hard links at %s, so racing writers cannot be told apart", paths[1]
            )
    return not file_system.exists(location) and file_system.rename(staged, location)
