"""Read and write chunk files: JSON arrays stored under ``SPECIES_KEY/yyyy/MM/dd/*.json``."""

import datetime
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    sort_array,
    substring_index,
    translate,
)

from shoalmark.functions.dates import parse_day
from shoalmark.operators.joins import repartition_across_cores
from shoalmark.sources.filesystem import Folder

# Require exactly five segments, none "." or "..", to prevent path traversal and file/directory conflicts.
_SAFE_PATH_PATTERN = r"\A(?!\.\.?/)[^/\x00]+/\d{4}/\d\d/\d\d/(?!\.\.?\z)[^/\x00]+\z"
_PATHS_PER_BATCH = 10_000
_BYTES_PER_BATCH = 8 * 1024 * 1024
_DATE_DIR_GLOB = "*/[0-9][0-9][0-9][0-9]/[0-9][0-9]/[0-9][0-9]"


def _open(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path, for use on executors."""
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), uri.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))


def unpack_files(files: DataFrame, root: str) -> None:
    """Write each row of a file archive (``file_path``, ``file_text``) as a file under ``root``, from the executors.

    Each file is written to a temporary path and then renamed, so task retries never leave a partial target file.
    """
    uri = Folder(files.sparkSession, root).uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = _open(uri)
        for batch in batches:
            paths = [f"{base_path}/{path}" for path in batch["file_path"].to_pylist()]
            for folder in set(map(posixpath.dirname, paths)):
                fs.create_dir(folder)
            for path, text in zip(paths, batch["file_text"]):
                temp_path = f"{posixpath.dirname(path)}/.draft-{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(text.as_py().encode())
                fs.move(temp_path, path)
            yield batch.select(["file_path"])

    safe_files = files.select("file_path", "file_text").filter(
        col("file_path").rlike(_SAFE_PATH_PATTERN)
    )
    safe_files.mapInArrow(write_partition, "file_path string").write.format(
        "noop"
    ).mode("append").save()


def _list_chunks(
    uri: str, choices: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each row, yield the chunk file paths from the first entry in ``folders`` that contains chunk files."""
    fs, base_path = _open(uri)
    for candidate_folders in (
        folders for batch in choices for folders in batch["folders"].to_pylist()
    ):
        for folder in candidate_folders:
            listing = fs.get_file_info(pyarrow.fs.FileSelector(f"{base_path}/{folder}"))
            if names := [
                file.base_name
                for file in listing
                if file.is_file and file.base_name.endswith(".json")
            ]:
                yield from pa.table(
                    {"file_path": [f"{folder}/{name}" for name in names]}
                ).to_batches(_PATHS_PER_BATCH)
                break


def _read_files(uri: str, paths: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each file's path and content, in batches of roughly ``_BYTES_PER_BATCH`` bytes."""
    fs, base_path = _open(uri)
    files, batch_bytes = [], 0
    for path in (path for batch in paths for path in batch["file_path"].to_pylist()):
        with fs.open_input_stream(f"{base_path}/{path}") as stream:
            files.append({"file_path": path, "content": stream.read()})
        batch_bytes += len(path) + len(files[-1]["content"])
        if batch_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(files)
            files, batch_bytes = [], 0
    if files:
        yield pa.RecordBatch.from_pylist(files)


def read_chunks(
    spark: SparkSession,
    root: str,
    species: Sequence[str],
    run_date: datetime.date | None = None,
    latest: bool = False,
) -> DataFrame:
    """Read the species' chunk files (``file_path``, ``file_text``) for all dates, one date, or each species' latest.

    The file list is never collected to the driver. Executors list the folders, and the paths are repartitioned
    evenly across the read tasks.
    """
    root_folder = Folder(spark, root)
    folder_names = root_folder.subfolders(
        f"*/{run_date.isoformat().replace('-', '/')}" if run_date else _DATE_DIR_GLOB
    )
    date_folders = (
        spark.createDataFrame(pa.table({"folder": pa.array(folder_names, pa.string())}))
        .withColumn("species_key", substring_index("folder", "/", 1))
        .filter(col("species_key").isin(list(species)))
        .filter(
            parse_day(
                translate(substring_index("folder", "/", -3), "/", "-")
            ).isNotNull()
        )
    )
    folders_desc = sort_array(collect_list("folder"), asc=False).alias("folders")
    group_key = "species_key" if latest else "folder"
    candidate_folders = (
        repartition_across_cores(date_folders, group_key)
        .groupBy(group_key)
        .agg(folders_desc)
    )
    paths = candidate_folders.mapInArrow(
        partial(_list_chunks, root_folder.uri()), "file_path string"
    )
    read_partition = partial(_read_files, root_folder.uri())
    files = repartition_across_cores(paths, "file_path").mapInArrow(
        read_partition, "file_path string, content binary"
    )
    return files.select("file_path", col("content").cast("string").alias("file_text"))
