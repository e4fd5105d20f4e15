"""Table sinks and readers: Parquet tables with numbered versions, insert-only merges and JDBC tables.

A table is a folder. Every write puts its files into a new sub-folder of ``_rows``, which no reader
sees until a version of the table names it. A version is a small file that lists the table's
sub-folders and the batches of every load that it holds; versions are numbered, and a number can be
taken only once. So readers always see one whole version, an interrupted write leaves nothing
visible, a batch that a version holds is never added again, and rewriting files
(:func:`rewrite`, :func:`compact`) keeps what others append in the meantime.

Parquet files that another writer put into the folder belong to the table as well. They are read
in place and never rewritten.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

FILE_BYTES = 128 << 20  # size of a compacted file, about
_PER_FOLDER = 1000  # version files in one folder, so that listing the newest stays cheap


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def _names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, in order; none if there is no such folder."""
    p, fs = _fs_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created for itself (a staging folder), never a given one."""
    p, fs = _fs_path(spark, path)
    fs.delete(p, True)


@contextmanager
def staged(df: DataFrame, table: str) -> Iterator[DataFrame]:
    """``df`` written once to a hidden folder of the table and read back; the folder goes at the end.

    A written table survives the loss of an executor, and adaptive execution sizes its files.
    """
    spark, folder = df.sparkSession, f"{table.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    try:
        df.write.parquet(folder)
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        remove_own(spark, folder)


@dataclass(frozen=True)
class Version:
    """What a table holds: sub-folders of ``_rows``, and per load the first and last number of each run of batches."""

    number: int = 0
    folders: Sequence[str] = ()
    batches: Mapping[str, Sequence[Sequence[int]]] = field(default_factory=dict)

    def holds(self, load: str, batch: int) -> bool:
        return any(first <= batch <= last for first, last in self.batches.get(load, ()))

    def plus(self, load: str, batch: int, folders: Sequence[str]) -> Version:
        """The table with one more batch, whose rows are in ``folders``."""
        runs: list[list[int]] = []
        for first, last in sorted([*self.batches.get(load, []), [batch, batch]]):
            if runs and first <= runs[-1][1] + 1:
                runs[-1][1] = max(last, runs[-1][1])
            else:
                runs.append([first, last])
        return replace(self, folders=[*self.folders, *folders], batches={**self.batches, load: runs})


def current(spark: SparkSession, table: str) -> Version:
    """The newest version of the table."""
    log = f"{table.rstrip('/')}/_versions"
    for folder in reversed(_names(spark, log)):
        names = _names(spark, f"{log}/{folder}") if folder.isdigit() else []
        if names:
            path, fs = _fs_path(spark, f"{log}/{folder}/{names[-1]}")
            stream = fs.open(path)
            try:
                text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            return Version(int(folder) * _PER_FOLDER + int(names[-1]), **json.loads(text))
    return Version()


def _publish(spark: SparkSession, table: str, version: Version) -> bool:
    """Make ``version`` the table's next one; False if another writer has taken its number."""
    log, jvm = f"{table.rstrip('/')}/_versions", spark.sparkContext._jvm
    folder = f"{log}/{version.number // _PER_FOLDER:09d}"
    draft, fs = _fs_path(spark, f"{log}/drafts/{uuid.uuid4().hex}")
    final, _ = _fs_path(spark, f"{folder}/{version.number % _PER_FOLDER:03d}")
    fs.mkdirs(final.getParent())
    out = fs.create(draft, False)
    out.write(json.dumps({"folders": list(version.folders), "batches": dict(version.batches)}).encode())
    out.close()
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    keep_existing = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        files.rename(draft, final, keep_existing)
        return True
    except Py4JJavaError:
        if not fs.exists(final):
            raise
        fs.delete(draft, False)
        return False


def _commit(spark: SparkSession, table: str, change: Callable[[Version], Version | None]) -> bool:
    """Apply ``change`` to the newest version until no other writer comes in between; None gives up."""
    while True:
        now = current(spark, table)
        after = change(now)
        if after is None:
            return False
        if _publish(spark, table, replace(after, number=now.number + 1)):
            return True


def _write(df: DataFrame, table: str, name: str) -> str:
    folder = f"{name}-{uuid.uuid4().hex[:16]}"
    df.write.parquet(f"{table.rstrip('/')}/_rows/{folder}")
    return folder


def append_batch(df: DataFrame, table: str, load: str, batch: int = 0) -> bool:
    """Append ``df`` to the table as batch ``batch`` of load ``load``; False if already there."""
    spark = df.sparkSession
    if current(spark, table).holds(load, batch):
        return False
    folder = _write(df, table, _batch_name(load, batch))
    return _commit(spark, table, lambda now: None if now.holds(load, batch) else now.plus(load, batch, [folder]))


def _batch_name(load: str, batch: int) -> str:
    return f"{load}-{batch:010d}"


def rewrite(
    spark: SparkSession,
    table: str,
    change: Callable[[DataFrame], DataFrame],
    load: str | None = None,
    batch: int = 0,
    schema: StructType | None = None,
) -> bool:
    """Replace the rows that loads have appended to the table by ``change`` of them, in one step.

    Readers see the rows from before or from after. Batches stay known, and rows appended while
    ``change`` runs are kept as they are. If another rewrite comes first, this one starts again.
    With a ``load``, the change counts as one of its batches and is made once. ``schema`` is needed
    for a table that may be empty, which is otherwise left alone. Returns whether anything was done.
    """
    while True:
        old = current(spark, table)
        if (load is not None and old.holds(load, batch)) or not (old.folders or schema):
            return False
        if schema is not None:
            rows = _read(spark, _paths(table, old), schema)
        else:
            rows = spark.read.options(recursiveFileLookup="true", mergeSchema="true").parquet(*_paths(table, old))
        folder = _write(change(rows), table, "rewritten")

        def swap(now: Version) -> Version | None:
            rest = [f for f in now.folders if f not in old.folders]
            if len(rest) + len(old.folders) != len(now.folders) or (load is not None and now.holds(load, batch)):
                return None
            now = replace(now, folders=[folder, *rest])
            return now if load is None else now.plus(load, batch, [])

        if _commit(spark, table, swap):
            return True


def compact(spark: SparkSession, table: str, file_bytes: int = FILE_BYTES) -> None:
    """Merge the table's small files into files of about ``file_bytes``, without changing its rows.

    The old files stay in the folder, for readers that still use them.
    """

    def merged(rows: DataFrame) -> DataFrame:
        sizes = [_fs_path(spark, f) for f in _paths(table, current(spark, table))]
        return rows.coalesce(1 + sum(fs.getContentSummary(p).getLength() for p, fs in sizes) // file_bytes)

    rewrite(spark, table, merged)


def load_id(spark: SparkSession, checkpoint: str, new: str) -> str:
    """The id of the load that runs on ``checkpoint``: ``new`` at its first start, the same ever after."""
    path, fs = _fs_path(spark, f"{checkpoint.rstrip('/')}-load")
    if fs.exists(path):
        return fs.listStatus(path)[0].getPath().getName()
    if not fs.mkdirs(_fs_path(spark, f"{checkpoint.rstrip('/')}-load/{new}")[0]):
        raise OSError(f"could not keep the load id beside {checkpoint}")
    return new


def _paths(table: str, version: Version) -> list[str]:
    return [f"{table.rstrip('/')}/_rows/{f}" for f in version.folders]


def _read(spark: SparkSession, paths: list[str], schema: StructType | None) -> DataFrame:
    if schema is not None and not paths:
        return spark.createDataFrame([], schema)
    reader = spark.read.option("recursiveFileLookup", "true")
    df = (reader.schema(schema) if schema is not None else reader).parquet(*paths)
    return df.select(*schema.fieldNames()) if schema is not None else df


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """All rows of the table's newest version, and those of files that other writers put into its folder."""
    others = [path] if any(n[0] not in "_." for n in _names(spark, path)) else []
    return _read(spark, [*others, *_paths(path, current(spark, path))], schema)


def read_batch(spark: SparkSession, table: str, load: str, batch: int, schema: StructType | None = None) -> DataFrame:
    """The rows that one batch appended to a table, which must not have been rewritten since."""
    now = current(spark, table)
    own = [f for f in now.folders if f.rsplit("-", 1)[0] == _batch_name(load, batch)]
    if not own:
        raise ValueError(f"{table} has no files of batch {batch} of {load}")
    return _read(spark, _paths(table, replace(now, folders=own)), schema)


def merge_insert_only(
    spark: SparkSession,
    rows: DataFrame,
    table: str,
    keys: Sequence[str],
    load: str,
    batch: int = 0,
) -> bool:
    """Insert the rows whose key is not in the table yet; rows already present stay as they are.

    The anti-join shuffles both sides on the key (or broadcasts a side Spark measured as
    small), so it scales with the table; running the merge again inserts nothing.
    """
    schema = StructType([f for f in rows.schema.fields])
    current = read_table(spark, table, schema).select(*keys)
    fresh = rows.join(current, on=list(keys), how="left_anti")
    return append_batch(fresh, table, load, batch)


def lists_as_json(df: DataFrame) -> DataFrame:
    """Store list columns as compact JSON text, for targets without array columns."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, ArrayType):
            cols.append(F.when(F.col(f.name).isNotNull(), F.to_json(F.col(f.name))).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def append_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Append rows to a database table over JDBC (at-least-once: a retried batch may repeat).

    ``properties`` carries the driver class and the caller's credentials; they go to the
    JDBC writer and are never logged.
    """
    df.write.jdbc(url=url, table=table, mode="append", properties=dict(properties or {}))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url=url, table=table, properties=dict(properties or {}))
