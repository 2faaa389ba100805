"""Download or copy log files into the log folder."""

import logging
import re
import shutil
import string
import uuid
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote, unquote, urlsplit
from urllib.request import urlopen

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from logtally.sources.filesystem import list_file_names, to_uri

logger = logging.getLogger(__name__)

_DOWNLOAD_PREFIXES = ("http://", "https://", "ftp://")
_DOWNLOAD_TIMEOUT_SECONDS = 60
_COPY_BUFFER_BYTES = 4 * 1024 * 1024


def deliver_logs(
    spark: SparkSession, sources: Iterable[str], log_folder: str
) -> list[str]:
    """Copy files into ``log_folder`` under their base names and return the newly added names.

    Files whose names already exist in the folder are skipped, so the call is idempotent. Executors
    copy each file to a hidden temporary name and rename it on completion, so a report never reads
    a partial file. A failed copy leaves its temporary file behind.

    Args:
        spark: The Spark session.
        sources: HTTP or FTP URLs, or storage paths that executors can access through PyArrow.
        log_folder: The destination folder, created if it does not exist.
    """
    existing_names = set(list_file_names(spark, log_folder))
    new_files: dict[str, str] = {}
    for source in map(str, sources):
        uri = source if source.startswith(_DOWNLOAD_PREFIXES) else to_uri(spark, source)
        name = unquote(urlsplit(uri).path).rpartition("/")[2]
        if name in ("", ".", ".."):
            raise ValueError(f"Not the address of a file: {source}")
        if name not in existing_names:
            new_files.setdefault(name, uri)
    if new_files:
        _copy_files(spark, new_files, to_uri(spark, log_folder))
    logger.info("%s: %d files delivered", log_folder, len(new_files))
    return list(new_files)


def _copy_files(spark: SparkSession, sources: dict[str, str], folder_uri: str) -> None:
    # Nested functions are serialized with the task, so executors don't need this package installed.
    def resolve_uri(uri: str) -> tuple[FileSystem, str]:
        ascii_uri = quote(uri, safe=string.punctuation)
        return FileSystem.from_uri(re.sub("^s3a:", "s3:", ascii_uri))

    def open_source(uri: str) -> BinaryIO:
        if uri.startswith(_DOWNLOAD_PREFIXES):
            return urlopen(uri, timeout=_DOWNLOAD_TIMEOUT_SECONDS)
        fs, path = resolve_uri(uri)
        return fs.open_input_stream(path, compression=None)

    def copy_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, folder = resolve_uri(folder_uri)
        fs.create_dir(folder)
        for batch in batches:
            for name, uri in batch.itertuples(index=False):
                temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
                with open_source(uri) as source, fs.open_output_stream(
                    temp_path
                ) as target:
                    shutil.copyfileobj(source, target, _COPY_BUFFER_BYTES)
                    # A dropped HTTP connection ends the stream silently; check for missing bytes.
                    if getattr(source, "length", None):
                        raise OSError(f"The download of {uri} was cut off")
                fs.move(temp_path, f"{folder}/{name}")
            yield batch

    files = spark.createDataFrame(list(sources.items()), "name string, uri string")
    files.mapInPandas(copy_files, files.schema).write.format("noop").mode(
        "append"
    ).save()
