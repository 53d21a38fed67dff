"""Message logs stored as folders of Parquet files.

A log folder stands in for a topic: each committed write is one batch
folder ``batch=<id>`` holding messages with a binary ``value``.  Writes are
idempotent per batch id, as Structured Streaming requires of a sink: a batch
whose folder is already committed is skipped, so a retried or repeated write
never duplicates messages.  Nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

MESSAGE_SCHEMA = "partition int, offset bigint, timestamp timestamp, key binary, value binary"

#: How many small files a task holds at once.
FILES_AT_ONCE = 100


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(conf)


def _committed(spark: SparkSession, folder: str) -> bool:
    path, fs = _hadoop_path(spark, f"{folder}/_SUCCESS")
    return fs.exists(path)


def is_committed(spark: SparkSession, log_dir: str, batch_id: int | str) -> bool:
    """True when batch ``batch_id`` of a log folder is committed."""
    return _committed(spark, f"{log_dir.rstrip('/')}/batch={batch_id}")


def has_batches(spark: SparkSession, log_dir: str) -> bool:
    """True when a log folder holds at least one committed batch."""
    path, fs = _hadoop_path(spark, f"{log_dir.rstrip('/')}/batch=*/_SUCCESS")
    found = fs.globStatus(path)
    return found is not None and len(found) > 0


def _arrow_folder(spark: SparkSession, folder: str) -> tuple[fs.FileSystem, str, str]:
    """A folder's Arrow file system, its place there and its path as Spark names it."""
    path, hadoop = _hadoop_path(spark, folder)
    path = hadoop.makeQualified(path)
    uri = path.toUri().toString()
    system, place = fs.FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if hadoop.getScheme() == "file" else uri)
    return system, place, path.toString()


def file_status(spark: SparkSession, folder: str) -> pa.Table:
    """Path, length and modification time of the files directly in ``folder``, as Spark names them.

    Python lists the folder itself: Spark's file index takes about ten times
    as long, and asking the JVM about each file longer still.
    """
    path, hadoop = _hadoop_path(spark, folder)
    found, base = [], ""
    if hadoop.exists(path):
        system, place, base = _arrow_folder(spark, folder)
        found = [f for f in system.get_file_info(fs.FileSelector(place)) if f.is_file]
    millis = pa.array([f.mtime_ns // 1_000_000 for f in found], pa.timestamp("ms", "UTC"))
    return pa.table({"path": pa.array([f"{base}/{f.base_name}" for f in found], pa.string()),
                     "length": pa.array([f.size for f in found], pa.int64()), "modificationTime": millis.cast(pa.timestamp("us", "UTC"))})


def file_reader(spark: SparkSession, folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task function that adds ``content`` to rows of ``file_status``.

    Leaves out files that are gone or have another modification time by the
    end of their reading.
    """
    system, place, base = _arrow_folder(spark, folder)

    def read(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, FILES_AT_ONCE):
                part = batch.slice(start, FILES_AT_ONCE)
                names = [place + path[len(base):] for path in part["path"].to_pylist()]
                contents = [_content(system, name) for name in names]
                now = pa.array([f.mtime_ns // 1_000_000 if f.is_file else None for f in system.get_file_info(names)], pa.int64())
                same = pc.equal(now, pc.divide(part["modificationTime"].cast(pa.int64()), 1000))
                whole = pa.RecordBatch.from_arrays([part["path"], part["modificationTime"], pa.array(contents, pa.binary())],
                                                   ["path", "modificationTime", "content"])
                yield whole.filter(pc.and_(same, pc.is_valid(whole["content"])))
    return read


def _content(system: fs.FileSystem, name: str) -> bytes | None:
    try:
        with system.open_input_stream(name, compression=None) as file:
            return file.read()
    except FileNotFoundError:
        return None


def empty_file_status(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """(path, modification time in ms) of the zero-length files directly in ``folder``.

    Spark's file scans skip zero-length files, so jobs that must see every
    file list these from file metadata (no content is read).
    """
    files = file_status(spark, folder)
    empty = files.filter(pc.equal(files["length"], 0))
    return [(path, micros // 1000) for path, micros in zip(empty["path"].to_pylist(), empty["modificationTime"].cast(pa.int64()).to_pylist())]


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder if it is not there yet, so that a stream can start on it."""
    path, fs = _hadoop_path(spark, folder)
    fs.mkdirs(path)
    return folder


def next_batch(spark: SparkSession, log_dir: str) -> int:
    """The number after that of the last committed batch of a log with one writer."""
    path, fs = _hadoop_path(spark, f"{log_dir.rstrip('/')}/batch=*/_SUCCESS")
    names = [status.getPath().getParent().getName() for status in fs.globStatus(path) or []]
    return max((int(name.removeprefix("batch=")) for name in names), default=-1) + 1


def write_batch(messages: DataFrame, log_dir: str, batch_id: int | str, divided_by: tuple[str, ...] = ()) -> str:
    """Add one batch of messages to a log folder, once, in subfolders for the values of ``divided_by``.

    Returns the batch folder.  If that batch is already committed, nothing
    is written.  The messages go to a hidden folder first, which gets the
    batch's name when it is complete; so a write that stops halfway leaves
    nothing that readers see, and a retry starts afresh.  A batch folder
    without a commit mark is set aside, not deleted.
    """
    spark = messages.sparkSession
    log_dir = log_dir.rstrip("/")
    folder = f"{log_dir}/batch={batch_id}"
    if _committed(spark, folder):
        return folder
    draft = f"{log_dir}/_draft-{uuid.uuid4().hex}"
    messages.write.partitionBy(*divided_by).parquet(draft)
    target, fs = _hadoop_path(spark, folder)
    if fs.exists(target):
        _rename(spark, folder, f"{log_dir}/_uncommitted-{uuid.uuid4().hex}")
    _rename(spark, draft, folder)
    return folder


def _rename(spark: SparkSession, old: str, new: str) -> None:
    source, fs = _hadoop_path(spark, old)
    if not fs.rename(source, _hadoop_path(spark, new)[0]):
        raise OSError(f"cannot rename {old} to {new}")


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """All committed batches of a log folder (``batch`` is a column)."""
    pattern, fs = _hadoop_path(spark, f"{log_dir.rstrip('/')}/batch=*/_SUCCESS")
    committed = [status.getPath().getParent().toString() for status in fs.globStatus(pattern) or []]
    if not committed:
        raise FileNotFoundError(f"no committed batch in {log_dir}")
    return spark.read.option("basePath", log_dir).parquet(*committed)


def read_batch(spark: SparkSession, log_dir: str, batch_id: int | str) -> DataFrame:
    """The messages of one committed batch."""
    return spark.read.parquet(f"{log_dir.rstrip('/')}/batch={batch_id}")


def as_ingress(messages: DataFrame) -> DataFrame:
    """Unkeyed ingress messages from JSON text: key null, value as bytes."""
    return messages.withColumns({"key": F.lit(None).cast("binary"), "value": F.col("value").cast("binary")})
