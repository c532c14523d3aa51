"""Read and write WACZ packages: ZIP files with WARC files under ``archive/`` and CDXJ indexes under ``indexes/``.

The index and records are read in separate steps, so filtering the index also reduces I/O::

    entries = read_index(packages).where("url like '%.org/%'")
    records = read_records(entries)
"""

import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kilnbook.llm import zip_directory
from kilnbook.llm.warc_records import Capture, parse_record
from kilnbook.session import get_shuffle_partitions, stored
from kilnbook.sources.filesystem import resolve_file_system

ARCHIVE_NAME = "data.warc.gz"
RECORDS_PER_PACKAGE = 200_000
ROWS_PER_BATCH = 256
READ_BYTES = 2 * 1024**2
SPLIT_BYTES = 4 * 1024**2

INDEX_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("package", "url", "timestamp", "mime", "digest"), pa.string()),
        **dict.fromkeys(("offset", "length"), pa.int64()),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            (
                "record_id",
                "record_type",
                "url",
                "date",
                "refers_to_record",
                "payload_digest",
            ),
            pa.string(),
        ),
        **dict.fromkeys(("page_id", "refers_to", "payload_bytes"), pa.int64()),
        "payload": pa.binary(),
    }
)


def write_packages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    package_bytes: int = 1024**3,
    capture_time: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) and return the ``package`` paths.

    The payload is the full HTML encoded as UTF-8, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the highest ID becomes the response record and the rest
    become revisit records. Null IDs sort lowest, and rows tied for the highest ID are all written as responses.
    Spaces and control characters in URLs are percent-encoded, and a missing URL becomes ``about:blank``. Other
    columns are ignored. Empty input produces no packages.

    The paths are also written as Parquet to ``folder/manifest``, which must not already exist. Each task attempt
    uses unique filenames, and the manifest lists only packages from attempts that Spark commits.
    """
    spark = pages.sparkSession
    capture_time = (capture_time or datetime.now()).astimezone(UTC)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = (
            Capture(
                row["page_id"],
                row["url"],
                row["payload"],
                row["original"] and (*row["original"].values(),),
                capture_time,
            )
            for row in _rows(batches)
        )
        for first in captures:
            yield pa.record_batch(
                {
                    "package": [
                        _write_package(chain([first], captures), folder, package_bytes)
                    ]
                }
            )

    manifest = _with_revisit_targets(pages, min_revisit_bytes).mapInArrow(
        write_partition, "package string"
    )
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/manifest")


def read_index(packages: DataFrame) -> DataFrame:
    """Read the index entries of each distinct ``package`` path, with record offsets relative to the ZIP file.

    Null paths are skipped. The job fails if a package is corrupt, has no index or uses ZIP compression for its
    WARC files.
    """
    spark = packages.sparkSession

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            for entries in batched(
                _read_index_entries(row["package"]), 16 * ROWS_PER_BATCH
            ):
                yield pa.RecordBatch.from_pylist(list(entries), INDEX_SCHEMA)

    paths = (
        packages.select("package")
        .dropna()
        .repartition(get_shuffle_partitions(spark), "package")
        .distinct()
    )
    return paths.mapInArrow(read_partition, from_arrow_schema(INDEX_SCHEMA))


def read_records(entries: DataFrame) -> DataFrame:
    """Read the records referenced by :func:`read_index` entries without extracting any ZIP member.

    Large packages are split across tasks, and nearby records are coalesced into one range read. Payloads are
    validated against their digests. A revisit record has a null ``payload`` but reports the original's size and digest.
    """
    spark = entries.sparkSession

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for package, locations in groupby(_rows(batches), itemgetter("package")):
            fs, path = resolve_file_system(package)
            with fs.open_input_file(path) as file:
                for _, read_group in groupby(
                    locations, lambda entry: entry["offset"] // READ_BYTES
                ):
                    yield _read_range(
                        file,
                        [
                            (entry["offset"], entry["offset"] + entry["length"])
                            for entry in read_group
                        ],
                    )

    split_id = F.floor(F.col("offset") / SPLIT_BYTES)
    locations = entries.select("package", "offset", "length").repartition(
        get_shuffle_partitions(spark), "package", split_id
    )
    return locations.sortWithinPartitions("package", "offset").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            yield from batch.slice(start, ROWS_PER_BATCH).to_pylist()


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``original`` page for each revisit. Duplicate payloads are salted across partitions to avoid skew."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    salt = F.pmod(
        F.xxhash64("page_id", "url"), F.lit(get_shuffle_partitions(pages.sparkSession))
    )
    content_hash = F.unhex(F.sha2(payload, 256))
    salted_pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        content_hash.alias("content"),
        salt.alias("salt"),
    )

    eligible_pages = salted_pages.where(F.length("payload") >= min_revisit_bytes)
    max_page = F.max(F.struct("page_id", "url")).alias("last")
    partial_aggs = eligible_pages.groupBy("content", "salt").agg(
        max_page, F.count("*").alias("n")
    )
    content_window = Window.partitionBy("content")
    groups = partial_aggs.select(
        "content",
        "salt",
        F.max("last").over(content_window).alias("last"),
        F.sum("n").over(content_window).alias("n"),
    )
    joined = salted_pages.join(
        stored(groups.where("n > 1").drop("n")), ["content", "salt"], "left"
    )
    original = F.when(
        ~F.col("page_id").eqNullSafe(F.col("last.page_id")), F.col("last")
    )
    return joined.select("page_id", "url", "payload", original.alias("original"))


def _write_package(captures: Iterator[Capture], folder: str, package_bytes: int) -> str:
    """Stream captures into a new package until it reaches the size or record limit, and return its path."""
    filename = f"{uuid.uuid4().hex}.wacz"
    fs, path = resolve_file_system(folder)
    fs.create_dir(path)
    sink = fs.open_output_stream(f"{path}/{filename}", buffer_size=READ_BYTES)
    with sink, zipfile.ZipFile(sink, "w") as package:
        index_lines, size, checksum = [], 0, hashlib.sha256()
        with package.open(f"archive/{ARCHIVE_NAME}", "w", force_zip64=True) as archive:
            for capture in captures:
                record = capture.record()
                index_lines.append(capture.index_line(ARCHIVE_NAME, size, len(record)))
                size += archive.write(record)
                checksum.update(record)
                if size >= package_bytes or len(index_lines) >= RECORDS_PER_PACKAGE:
                    break
        index = "".join(sorted(index_lines)).encode()
        package.writestr(
            "indexes/index.cdxj", index, zipfile.ZIP_DEFLATED, compresslevel=1
        )
        resources = [
            _build_resource_descriptor(
                f"archive/{ARCHIVE_NAME}", size, checksum.hexdigest()
            ),
            _build_resource_descriptor(
                "indexes/index.cdxj", len(index), hashlib.sha256(index).hexdigest()
            ),
        ]
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(descriptor))
    return f"{folder}/{filename}"


def _build_resource_descriptor(path: str, size: int, sha256: str) -> dict:
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "bytes": size,
        "hash": f"sha256:{sha256}",
    }


def _read_index_entries(package: str) -> Iterator[dict]:
    fs, path = resolve_file_system(package)
    with fs.open_input_file(path) as file:
        members = zip_directory.list_members(file)
        archives = {
            member.name.removeprefix("archive/"): (
                zip_directory.data_offset(file, member),
                member.size,
            )
            for member in members
            if member.name.startswith("archive/")
            and member.method == zip_directory.STORED
        }
        indexes = [
            member
            for member in members
            if member.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
        ]
        if not indexes:
            raise ValueError(f"{package} has no index")
        for line in chain.from_iterable(
            zip_directory.iter_member_lines(file, index) for index in indexes
        ):
            prefix, separator, json_tail = line.partition(b" {")
            timestamp = prefix.rpartition(b" ")[2]
            if not line.strip() or prefix.startswith(b"!") and len(timestamp) < 14:
                continue
            fields = json.loads(separator + json_tail)
            offset, length = int(fields["offset"]), int(fields["length"])
            start, size = archives.get(fields["filename"], (0, -1))
            if not 0 <= offset <= offset + length <= size:
                raise ValueError(
                    f"The index of {package} points outside its uncompressed WARC members"
                )
            location = {"package": package, "offset": start + offset, "length": length}
            yield fields | location | {"timestamp": timestamp.decode()}


def _read_range(
    file: pa.NativeFile, byte_ranges: list[tuple[int, int]]
) -> pa.RecordBatch:
    base_offset = byte_ranges[0][0]
    data = file.read_at(max(end for _, end in byte_ranges) - base_offset, base_offset)
    records = [
        parse_record(data[start - base_offset : end - base_offset])
        for start, end in byte_ranges
    ]
    return pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
