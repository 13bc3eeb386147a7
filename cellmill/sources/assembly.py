"""Concatenate staged part files into large files without routing their data through the driver."""

from __future__ import annotations

import shutil
import uuid
from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from cellmill.operators.joins import create_small_table
from cellmill.sources import filesystem
from cellmill.workspace import run_concurrently

_BLOCK_BYTES = 2**22


def concat_parts(
    spark: SparkSession, staged_parts: Mapping[str, list[str]]
) -> dict[str, str]:
    """Concatenate each name's parts in order and return the output paths, each in its first part's folder.

    Uses in-place concatenation if the file system supports it. Otherwise, one task per file copies the parts
    with pyarrow. Every attempt writes a new file, so a failed or duplicate task cannot corrupt the result.
    """
    output_paths = {name: parts[0] for name, parts in staged_parts.items()}
    multipart_files = {
        name: parts for name, parts in staged_parts.items() if len(parts) > 1
    }
    in_place_results = run_concurrently(
        spark, partial(filesystem.append_in_place, spark), multipart_files.values()
    )
    names_to_copy = [
        name
        for name, succeeded in zip(multipart_files, in_place_results)
        if not succeeded
    ]
    if names_to_copy:
        rows = [
            (i, [filesystem.to_uri(spark, part) for part in multipart_files[name]])
            for i, name in enumerate(names_to_copy)
        ]
        files = create_small_table(
            spark, rows, "number int, parts array<string>"
        ).repartitionById(len(names_to_copy), "number")
        for i, suffix in files.mapInArrow(
            _concat_by_copying, "number int, ending string"
        ).collect():
            output_paths[names_to_copy[i]] += suffix
    return output_paths


def _concat_by_copying(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        suffixes = [f".{uuid.uuid4().hex}" for _ in range(len(batch))]
        for uris, suffix in zip(batch["parts"].to_pylist(), suffixes):
            (arrow_fs, *_), paths = zip(
                *(
                    fs.FileSystem.from_uri(uri.replace("s3a://", "s3://"))
                    for uri in uris
                )
            )
            with arrow_fs.open_output_stream(
                paths[0] + suffix, compression=None
            ) as sink:
                for path in paths:
                    with arrow_fs.open_input_stream(path, compression=None) as source:
                        shutil.copyfileobj(source, sink, _BLOCK_BYTES)
        yield pa.record_batch(
            {"number": batch["number"], "ending": pa.array(suffixes, pa.string())}
        )
