"""Staged overwrites of an entire directory, on any file system that Spark can write to.

New files are written under the sibling directory ``<folder>.staged`` and renamed into place once complete. The previous
contents are backed up to ``<folder>.earlier/<number>`` rather than deleted. The ``_SUCCESS`` marker is written last.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from capturelake import storage

_MARKER, _NUMBER = "_SUCCESS", "[0-9]" * 10


@contextmanager
def replacing(spark: SparkSession, folder: str, own_files: str) -> Iterator[str]:
    """Yield a staging directory that replaces ``folder`` if the ``with`` block succeeds.

    Raise ``FileExistsError`` if ``folder`` is a file or contains entries that do not match the glob ``own_files``,
    ignoring dotfiles and the success marker.
    """
    folder = folder.rstrip("/")
    expected_names = storage.list_child_names(
        spark, folder, f"{{{_MARKER},{own_files}}}"
    )
    if storage.exists(spark, folder) and not storage.is_folder(spark, folder):
        raise FileExistsError(f"{folder} is a file")
    if unexpected_names := set(storage.list_child_names(spark, folder, "[!.]*")) - set(
        expected_names
    ):
        raise FileExistsError(
            f"{folder} holds {min(unexpected_names)}, which is no part of an export"
        )

    staging_dir = f"{folder}.staged/{uuid.uuid4().hex}"
    yield staging_dir
    if storage.exists(spark, folder):
        backup_number = 1 + max(map(int, _earlier(spark, folder)), default=0)
        _rename(spark, folder, f"{folder}.earlier/{backup_number:010}")
    _rename(spark, staging_dir, folder)
    file_system, marker_path = storage.resolve_hadoop_path(spark, f"{folder}/{_MARKER}")
    file_system.createNewFile(marker_path)


@contextmanager
def new_generation(spark: SparkSession, parent: str) -> Iterator[tuple[str, str]]:
    """Yield a staging directory and the next numbered subdirectory of ``parent``, which it is renamed to on success."""
    generation = 1 + max(
        map(int, storage.list_child_names(spark, parent, _NUMBER)), default=0
    )
    staging_dir = f"{parent}/staged-{uuid.uuid4().hex}"
    target_dir = f"{parent}/{generation:010}"
    yield staging_dir, target_dir
    _rename(spark, staging_dir, target_dir)


def get_last_committed_path(spark: SparkSession, folder: str) -> str:
    """Return ``folder``, or its latest committed backup if a run was interrupted during the directory swap."""
    folder = folder.rstrip("/")
    for candidate in (
        folder,
        *(f"{folder}.earlier/{number}" for number in reversed(_earlier(spark, folder))),
    ):
        if storage.exists(spark, f"{candidate}/{_MARKER}"):
            return candidate
    raise FileNotFoundError(f"No complete write to {folder} was found")


def _earlier(spark: SparkSession, folder: str) -> list[str]:
    return storage.list_child_names(spark, f"{folder}.earlier", _NUMBER)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    (file_system, source_path), (_, target_path) = storage.resolve_hadoop_path(
        spark, source
    ), storage.resolve_hadoop_path(spark, target)
    if not (
        file_system.mkdirs(target_path.getParent())
        and file_system.rename(source_path, target_path)
    ):
        raise OSError(f"Could not rename {source} to {target}")
