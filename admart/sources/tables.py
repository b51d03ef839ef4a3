"""Published tables: where they live, how they are replaced, packed and read back.

Tables are folders under a warehouse root.  The root comes from the caller or,
by default, from the session's ``spark.sql.warehouse.dir`` (shared storage on a
cluster).  Tables built from one landing folder of raw exports live in a
namespace of their own, so incremental and streaming state of one source never
mixes with another's.

Nothing is overwritten in place.  Every run writes its rows to a new folder and
then adds a small version file that lists the folders of the table.  Readers
take the latest version, and keep reading its folders while later runs write
theirs; a run that stops halfway leaves the table as it was.

Versions are numbered, and of several writers only one can add the next number.
The others see the newer version, and apply their change to that one or, where
it rests on rows that have changed meanwhile, work it out again.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
import weakref
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
MOST_RUNS = 16
_stored_at: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()
_written: set[str] = set()


@dataclass(frozen=True)
class Version:
    """The folders a table consists of, by run, and how far its sources are loaded.

    ``runs`` maps a run's folder to its partition folders in use, or to None
    where the run is not partitioned.  ``marks`` holds one number per source,
    ``inputs`` the folders that list the source files loaded so far, and
    ``tags`` the numbers of versions that were given a name, oldest first.
    """

    runs: dict[str, list[str] | None] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)
    inputs: list[str] = field(default_factory=list)
    tags: dict[str, int] = field(default_factory=dict)

    def places(self, partition: Callable[[str], bool]) -> set[tuple[str, str]]:
        """Where the partitions with a value that ``partition`` accepts are stored."""
        return {(run, f) for run, folders in self.runs.items() for f in folders or () if partition(f.split("=", 1)[1])}


class Warehouse:
    """A folder of published tables, streaming checkpoints and load state."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, raw_dir: str, root: str | None = None) -> Warehouse:
        """The namespace for tables derived from the raw exports in ``raw_dir``."""
        base = (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
        tail = re.sub(r"[^A-Za-z0-9_.-]+", "_", raw_dir.rstrip("/").rsplit("/", 1)[-1])[:40]
        digest = hashlib.sha1(raw_dir.rstrip("/").encode()).hexdigest()[:10]
        return cls(spark, f"{base}/admart/{tail}-{digest}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def child(self, name: str) -> Warehouse:
        """A sub-namespace, for a deployment whose tables must not mix with the batch ones."""
        return Warehouse(self.spark, self.path(name))

    def checkpoint_location(self, name: str) -> str:
        """Streaming checkpoint folder of the query ``name``."""
        return f"{self.root}/_checkpoints/{name}"

    # --- versions ---------------------------------------------------------

    def latest(self, name: str) -> tuple[int, Version]:
        """The latest version of a table and its number: 0 and an empty one where none was published."""
        numbers = self._numbers(name)
        return (numbers[-1], self.version(name, numbers[-1])) if numbers else (0, Version())

    def version(self, name: str, number: int) -> Version:
        fs, file = _file_system(self.spark, self._version_file(name, number))
        stream = fs.open(file)
        try:
            return Version(**json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
        finally:
            stream.close()

    def exists(self, name: str) -> bool:
        return bool(self._numbers(name))

    def publish(self, name: str, version: Version, after: int) -> bool:
        """Make ``version`` the one that follows number ``after``, unless another writer has published that one."""
        fs, draft = _file_system(self.spark, f"{self.path(name)}/_versions/{uuid.uuid4().hex}.draft")
        stream = fs.create(draft, False)
        stream.write(json.dumps(version.__dict__).encode())
        stream.close()
        final = self._version_file(name, after + 1)
        won = _name_once(self.spark, draft.toString(), final)
        fs.delete(draft, False)
        if won:
            _written.add(final)
        return won

    def update(self, name: str, change: Callable[[Version], Version | None]) -> bool:
        """Publish what ``change`` makes of the latest version, whichever that is by then.

        ``change`` may return None, if what it rests on is gone: then nothing
        is published and the result is False.
        """
        while True:
            number, latest = self.latest(name)
            changed = change(latest)
            if changed is None:
                return False
            if self.publish(name, changed, number):
                return True

    def tag(self, name: str, tag: str) -> None:
        """Name the latest version, so that it can be read after later ones."""
        while True:
            number, latest = self.latest(name)
            others = {t: n for t, n in latest.tags.items() if t != tag}
            if self.publish(name, replace(latest, tags=others | {tag: number}), number):
                return

    def expire(self, name: str, keep: int) -> list[str]:
        """Keep the latest version with the last ``keep`` named ones (or with the ``keep`` versions before it, if none has a name).

        Files and folders that only other versions need are deleted if this
        process wrote them.  The rest comes back as a list of paths, for the
        storage's own clean-up once no job reads them.
        """
        self.update(name, lambda latest: replace(latest, tags=dict(list(latest.tags.items())[-keep:])))
        number, latest = self.latest(name)
        numbers = self._numbers(name)
        kept = {number, *(latest.tags.values() or numbers[-keep - 1 :])}
        versions = {n: self.version(name, n) for n in numbers}
        used = {folder for n in kept for folder in (*versions[n].runs, *versions[n].inputs)}
        unused = {folder for v in versions.values() for folder in (*v.runs, *v.inputs)} - used
        paths = [self._version_file(name, n) for n in numbers if n not in kept] + [f"{self.path(name)}/{f}" for f in sorted(unused)]
        return [path for path in paths if not _delete_written(self.spark, path)]

    def _version_file(self, name: str, number: int) -> str:
        return f"{self.path(name)}/_versions/{number:020d}.json"

    def _numbers(self, name: str) -> list[int]:
        fs, folder = _file_system(self.spark, f"{self.path(name)}/_versions")
        files = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(int(f.removesuffix(".json")) for f in files if f.endswith(".json"))

    # --- rows -------------------------------------------------------------

    def write(self, df: DataFrame, name: str, partition_by: tuple[str, ...] | list[str] = ()) -> DataFrame:
        """Replace a table in full and return the rows that this run wrote."""
        run = self.write_run(df, name, partition_by)
        self.update(name, lambda latest: Version({run: None}, tags=latest.tags))
        return read_table(self.spark, f"{self.path(name)}/{run}", df.columns, df.schema)

    def replace_partitions(
        self,
        df: DataFrame,
        name: str,
        column: str,
        replaced: Callable[[str], bool],
        read: Version | None = None,
        inputs: list[str] | None = None,
        marks: dict[str, int] | None = None,
    ) -> bool:
        """Write ``df`` as partitions by ``column`` in place of those for whose value (as in folder names) ``replaced`` holds.

        Other partitions stay as they are and are neither read nor written.  A
        replaced partition for which ``df`` has no rows is gone afterwards.
        Where ``df`` was made from the replaced partitions of version ``read``,
        and another writer has changed one of them since, nothing is published
        and the result is False.  The same holds for its load marks, if there
        are new ``marks``.
        """
        run = self.write_run(df, name, (column,))
        written = self._partitions(name, run)

        def change(latest: Version) -> Version | None:
            if read is not None and latest.places(replaced) != read.places(replaced):
                return None
            if marks is not None and latest.marks != read.marks:
                return None
            runs = {}
            for old, folders in latest.runs.items():
                kept = [f for f in (folders if folders is not None else self._partitions(name, old)) if not replaced(f.split("=", 1)[1])]
                if kept:
                    runs[old] = kept
            return replace(
                latest,
                runs=runs | ({run: written} if written else {}),
                marks=latest.marks if marks is None else marks,
                inputs=latest.inputs + (inputs or []),
            )

        return self.update(name, change) or self.drop_run(name, run)

    def write_run(self, df: DataFrame, name: str, partition_by: tuple[str, ...] | list[str] = ()) -> str:
        """Write rows to a new folder of the table, which no reader sees before it is published."""
        run = f"run-{uuid.uuid4().hex}"
        writer = df.write.option("compression", "zstd")
        writer = writer.partitionBy(*partition_by) if partition_by else writer
        _written.add(f"{self.path(name)}/{run}")
        writer.parquet(f"{self.path(name)}/{run}")
        return run

    def drop_run(self, name: str, run: str) -> bool:
        """Delete a folder that this process wrote and did not publish; always False."""
        _delete_written(self.spark, f"{self.path(name)}/{run}")
        return False

    def pack(self, name: str, most: int = MOST_RUNS, shape: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
        """Rewrite the smaller half of a table's unpartitioned runs as one if it has more than ``most``, and so its file lists.

        So a row moves again only when about as many rows have come after it,
        and a table loaded in any number of runs is read from few folders.
        ``shape`` may drop packed rows that others of them replace.
        """
        _, version = self.latest(name)
        runs = self._packed(name, [run for run, folders in version.runs.items() if folders is None], most, shape)
        inputs = self._packed(name, version.inputs, most)

        def change(latest: Version) -> Version | None:
            if not runs.keys() <= latest.runs.keys() or not inputs.keys() <= set(latest.inputs):
                return None
            kept = {run: folders for run, folders in latest.runs.items() if run not in runs}
            lists = [folder for folder in latest.inputs if folder not in inputs]
            return replace(latest, runs=dict.fromkeys(runs.values()) | kept, inputs=[*set(inputs.values()), *lists])

        if (runs or inputs) and not self.update(name, change):
            for folder in {*runs.values(), *inputs.values()}:
                self.drop_run(name, folder)

    def _packed(self, name: str, folders: list[str], most: int, shape: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> dict[str, str]:
        """The folder that now holds the rows of each of the smaller ``folders``; none where these are few."""
        if len(folders) <= most:
            return {}
        path = lambda folder: f"{self.path(name)}/{folder}"
        fs, _ = _file_system(self.spark, self.path(name))
        size = {f: fs.getContentSummary(_file_system(self.spark, path(f))[1]).getLength() for f in folders}
        small = sorted(folders, key=size.__getitem__)[: len(folders) // 2 + 1]
        return dict.fromkeys(small, self.write_run(shape(self.spark.read.parquet(*map(path, small))), name))

    def read(
        self,
        name: str,
        columns: list[str] | None = None,
        schema: StructType | None = None,
        tag: str | None = None,
        version: Version | None = None,
    ) -> DataFrame:
        """The latest version of a table, or the one named ``tag``, or a given one."""
        if version is None:
            number, version = self.latest(name)
            if not number:
                raise FileNotFoundError(f"no table was published at {self.path(name)}")
            if tag is not None:
                version = self.version(name, version.tags[tag])
        reader = lambda: self.spark.read.schema(schema) if schema is not None else self.spark.read
        whole = [f"{self.path(name)}/{run}" for run, folders in version.runs.items() if folders is None]
        single = whole[0] if len(whole) == 1 else None
        parts = [(reader().option("basePath", single) if single else reader()).parquet(*whole)] if whole else []
        for run, folders in version.runs.items():
            if folders is not None:
                base = f"{self.path(name)}/{run}"
                parts.append(reader().option("basePath", base).parquet(*(f"{base}/{f}" for f in folders)))
        if not parts:
            return self.spark.createDataFrame([], schema).select(*(columns or schema.names))
        table = parts[0]
        for part in parts[1:]:
            table = table.unionByName(part)
        return table.select(*(columns or (schema.names if schema is not None else table.columns)))

    def name_table(self, name: str, database: str | None = None) -> str:
        """Let the catalog table ``name`` read the latest version, which must be written in full; returns its full name.

        The table is an external one and moves on with the next call, while
        queries that have begun stay on the folder before.  A table of that
        name which was not made here is left alone, with an error.
        """
        table = f"`{database or self.spark.catalog.currentDatabase()}`.`{name}`"
        _, version = self.latest(name)
        (run,) = version.runs
        folder = f"{self.path(name)}/{run}".replace("'", "\\'")
        columns = self.read(name).schema
        if self.spark.catalog.tableExists(table):
            if "admart.published" not in {r.key for r in self.spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}:
                raise ValueError(f"table {table} exists and is not a published one")
            if self.spark.table(table).schema == columns:
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
                self.spark.catalog.refreshTable(table)
                return table
            self.spark.sql(f"DROP TABLE {table}")  # an external table's files stay
        types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)
        self.spark.sql(f"CREATE TABLE {table} ({types}) USING parquet LOCATION '{folder}' TBLPROPERTIES ('admart.published' = 'true')")
        return table

    def inputs(self, name: str) -> DataFrame | None:
        """The source files loaded into a table, or None before its first load."""
        _, version = self.latest(name)
        return self.spark.read.parquet(*(f"{self.path(name)}/{folder}" for folder in version.inputs)) if version.inputs else None

    def _partitions(self, name: str, run: str) -> list[str]:
        fs, folder = _file_system(self.spark, f"{self.path(name)}/{run}")
        return [s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory() and "=" in s.getPath().getName()]


def _name_once(spark: SparkSession, draft: str, final: str) -> bool:
    """Give a file its final name, which of several writers only the first can."""
    fs, folder = _file_system(spark, final.rsplit("/", 1)[0])
    folder = fs.resolvePath(folder).toString()
    names = [f"{folder}/{path.rsplit('/', 1)[1]}" for path in (draft, final)]
    fs, target = _file_system(spark, names[1])
    if fs.getScheme() != "file":
        return not fs.exists(target) and fs.rename(_file_system(spark, names[0])[1], target)
    # A local rename would replace the other writer's file; a link never does.
    source, target = (spark.sparkContext._jvm.java.io.File(_file_system(spark, n)[1].toUri().getPath()).toPath() for n in names)
    try:
        spark.sparkContext._jvm.java.nio.file.Files.createLink(target, source)
        return True
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" not in error.java_exception.toString():
            raise
        return False


def _delete_written(spark: SparkSession, path: str) -> bool:
    """Delete a file or folder if this process wrote it."""
    if path not in _written:
        return False
    fs, target = _file_system(spark, path)
    fs.delete(target, True)
    _written.discard(path)
    return True


def _file_system(spark: SparkSession, path: str):
    """The cluster's file system for a path, and the path as that system takes it."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def read_table(
    spark: SparkSession, path: str, columns: list[str] | None = None, schema: StructType | None = None
) -> DataFrame:
    """Read a folder of Parquet files, in the given column order when ``columns`` is set.

    A ``schema`` skips footer inference and types partition folders exactly.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    return df.select(*columns) if columns else df


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to the shared checkpoint folder and read back.

    Cuts the lineage, so that later steps neither repeat the work nor depend
    on executors that may be lost.  The folder has a new name on every call;
    ``discard`` removes it once nothing reads the result any more.
    """
    spark = df.sparkSession
    fallback = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    path = f"{checkpoint_dir(spark, fallback).rstrip('/')}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    result = spark.read.schema(df.schema).parquet(path)
    _stored_at[result] = path
    return result


def discard(df: DataFrame) -> None:
    """Remove the folder that ``stored`` wrote for this very DataFrame; what was derived from it cannot be read afterwards."""
    path = _stored_at.pop(df)
    fs, folder = _file_system(df.sparkSession, path)
    fs.delete(folder, True)


def checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """The session's reliable checkpoint folder, set from ``fallback`` only when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    sc.setCheckpointDir(configured or fallback)
    return sc.getCheckpointDir()
