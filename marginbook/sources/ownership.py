"""Track the folders created by this process. The library never deletes any other folder.

Each folder gets a random name, and its path is stored in an in-memory registry. Deletion uses only
this registry, so a mistyped argument or a corrupt manifest cannot delete anything else.
"""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from marginbook.sources import files

_owned_folders: dict[str, tuple[JavaObject, JavaObject]] = {}


def allocate_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Register and return a unique folder name under ``parent``. The caller creates the folder."""
    name = f"{prefix}-{uuid4().hex}"
    _owned_folders[name] = files.locate(spark, f"{parent}/{name}")
    return name


def is_owned_folder(name: str) -> bool:
    """Return whether this process got ``name`` from :func:`allocate_folder` and still owns it."""
    return name in _owned_folders


def remove_own(name: str) -> None:
    """Delete a folder owned by this process. Unregistered names are ignored."""
    if entry := _owned_folders.get(name):
        file_system, location = entry
        if not file_system.delete(location, True) and file_system.exists(location):
            raise OSError(f"could not remove {location.toString()}")
        _owned_folders.pop(name, None)


def remove_owned_partitions(name: str, partitions: set[str]) -> None:
    """Delete the named partition folders, at any depth, from a folder owned by this process."""
    if entry := _owned_folders.get(name):
        file_system, unvisited = entry[0], [entry[1]]
        while unvisited:
            for status in file_system.listStatus(unvisited.pop()):
                if status.getPath().getName() in partitions:
                    file_system.delete(status.getPath(), True)
                elif status.isDirectory():
                    unvisited.append(status.getPath())
