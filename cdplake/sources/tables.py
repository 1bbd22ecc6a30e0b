"""Keyed, versioned tables kept as plain Parquet.

A table is two datasets under one root:

* ``base/``: the stored rows in ``column=value`` folders: those of the table's
  partition columns, or buckets of the first key where it has none, so that a
  small change rewrites few folders of either kind;
* ``changes/writer=<w>/batch=<n>/``: pending change batches.  A batch folder is
  named by its writer and batch id, so a replayed batch overwrites itself and
  two writers never share a folder.

Both datasets store the ordering columns ``_commit`` and ``_seq`` next to the
data, so the winner of an identity is the same whether changes are read as
pending or after they were compacted into the base.  Compaction (``compact``)
stages the merged rows of the touched folders, overwrites only those
folders and then marks the applied batches as retired; until the mark is
written the batches are still read, which changes nothing because applying a
change twice equals applying it once.

A small marker under ``loaded/`` names the folder of the stored rows once their
first load has ended.  What a load that broke off left behind is never read; the
next load goes to a folder of its own.  A marker under ``switches/`` makes staged
rows current before the overwrite starts.  Readers take the touched folders from
the stage until a second marker says that the base has them, so an overwrite that
breaks off loses nothing; the next merge finishes it.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdplake.functions.columns import all_blank, blank
from cdplake.operators.merge import ORDER_COLUMNS, split_by_keys, upsert, with_order
from cdplake.operators.skew import balanced_join, key_in
from cdplake.schemas import TableSpec
from cdplake.session import run_dir, scratch_root

# Folder column of tables without partition columns, and how many rows a bucket should hold.
BUCKET = "_bucket"
BUCKET_ROWS = 1_000_000
LEAST_BUCKETS = 16
# Most rows of one folder that a task should sort and write.
TASK_ROWS = 100_000


def fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def folders(spark: SparkSession, path: str, depth: int) -> list[str]:
    """Paths of the folders ``depth`` levels below ``path``."""
    if not depth:
        return [""]
    return [f"{name}/{rest}".rstrip("/") for name in list_dirs(spark, path) if "=" in name for rest in folders(spark, f"{path}/{name}", depth - 1)]


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = fs_path(spark, path)
    return fs.exists(p)


def list_files(spark: SparkSession, path: str) -> dict[str, tuple[int, int]]:
    """Data files under ``path`` (recursively) with their length and modification time."""
    fs, p = fs_path(spark, path)
    out = {}
    if not fs.exists(p):
        return out
    it = fs.listFiles(p, True)
    while it.hasNext():
        s = it.next()
        name = s.getPath().toString()
        if not s.getPath().getName().startswith(("_", ".")):
            out[name] = (s.getLen(), s.getModificationTime())
    return out


def _touch(spark: SparkSession, path: str) -> None:
    fs, p = fs_path(spark, path)
    fs.create(p, True).close()


def _remove(spark: SparkSession, path: str) -> None:
    fs, p = fs_path(spark, path)
    fs.delete(p, True)


def key_guard(df: DataFrame, spec: TableSpec, what: str = "row") -> DataFrame:
    """Make the job fail on a row whose key is entirely blank or whose required
    partition value is blank.  The check runs inside the write itself, so a bad
    input costs no extra pass and leaves no committed output."""
    bad = all_blank(spec.keys)
    for c in spec.required:
        bad = bad | blank(c)
    first = spec.keys[0]
    guarded = F.when(bad, F.raise_error(F.lit(f"{spec.name}: {what} with a blank key or partition")))
    return df.withColumn(first, guarded.otherwise(F.col(first)))


def stage(df: DataFrame, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Materialise ``df`` as Parquet at ``path`` and return it read back.

    Staging cuts the lineage before a table is overwritten: Spark cannot
    overwrite a dataset that the same job reads.
    """
    df.write.mode("overwrite").parquet(path)
    reader = df.sparkSession.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path).select(df.columns)


class KeyedTable:
    """One keyed table under ``root``; see the module docstring for the layout."""

    def __init__(self, spark: SparkSession, spec: TableSpec, root: str):
        self.spark = spark
        self.spec = spec
        self.root = root.rstrip("/")
        self._added: set[tuple[str, str]] = set()  # batches that this object wrote, which it may remove
        self._layout: tuple[str, int] | None = None

    # ------------------------------------------------------------------ paths
    def _loaded(self) -> tuple[str, int] | None:
        """Folder of the stored rows and number of buckets, or None before the first load has ended."""
        if self._layout is None:
            fs, p = fs_path(self.spark, f"{self.root}/loaded")
            marks = sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []
            if marks:
                folder, buckets = marks[0].rsplit(".", 1)
                self._layout = folder, int(buckets)
        return self._layout

    @property
    def base_path(self) -> str:
        return f"{self.root}/{(self._loaded() or ['base'])[0]}"

    @property
    def changes_path(self) -> str:
        return f"{self.root}/changes"

    @property
    def retired_path(self) -> str:
        return f"{self.root}/retired"

    @property
    def is_new(self) -> bool:
        """Whether no load into the table has ended yet."""
        return self._loaded() is None

    @property
    def folders_by(self) -> list[str]:
        """The columns whose values name the folders of the stored rows."""
        return list(self.spec.partition_by) or [BUCKET]

    @property
    def stored_schema(self) -> T.StructType:
        return self.spec.change_schema(*[(c, T.LongType()) for c in ORDER_COLUMNS])

    @property
    def base_schema(self) -> T.StructType:
        """The stored rows' columns, with that of the buckets if there are any."""
        extra = [] if self.spec.partition_by else [(BUCKET, T.IntegerType())]
        return self.spec.change_schema(*[(c, T.LongType()) for c in ORDER_COLUMNS], *extra)

    # ------------------------------------------------------------------ writes
    def _prepare(self, df: DataFrame, commit=0, seq=0) -> DataFrame:
        if "_commit" not in df.columns:
            df = with_order(df, commit, seq)
        return key_guard(df, self.spec).select(self.stored_schema.fieldNames())

    def _placed(self, df: DataFrame, buckets: int) -> DataFrame:
        """``df`` with the columns that name its rows' folders."""
        if self.spec.partition_by:
            return df
        return df.withColumn(BUCKET, F.pmod(F.xxhash64(self.spec.keys[0]), F.lit(buckets)).cast("int"))

    def _sizes(self, df: DataFrame) -> dict[tuple, int]:
        """Number of rows in each folder."""
        return {tuple(r)[:-1]: r[-1] for r in df.groupBy(*self.folders_by).agg(F.count(F.lit(1))).collect()}

    def _dealt(self, df: DataFrame, columns: list[str], largest: int) -> DataFrame:
        """``df`` dealt out to the tasks that write a folder for each value of ``columns``, the largest of ``largest`` rows."""
        # cluster rows by folder so each folder gets few files; adaptive execution
        # cannot split what one task sends to a folder, so large folders are dealt out in slices
        slices = max(1, -(-largest // TASK_ROWS))
        sliced = df.withColumn("__slice", F.pmod(F.xxhash64(*self.spec.columns), F.lit(slices)) if slices > 1 else F.lit(0))
        return sliced.hint("rebalance", *columns, "__slice").drop("__slice")

    def _writer(self, df: DataFrame, largest: int):
        """A writer of ``df``, whose largest folder has ``largest`` rows."""
        return self._dealt(df, self.folders_by, largest).write.format("parquet").partitionBy(*self.folders_by)

    def bulk_insert(self, df: DataFrame, commit: int = 0) -> None:
        """Append rows with no key lookup; duplicates stay until an upsert touches them.

        The first load fixes the number of buckets by the number of rows."""
        if self.is_new:
            buckets = 0 if self.spec.partition_by else max(LEAST_BUCKETS, -(-df.count() // BUCKET_ROWS))
            folder = "base" if not exists(self.spark, f"{self.root}/base") else f"base-{uuid.uuid4().hex}"
            self._load(self._placed(self._prepare(df, commit), buckets), f"{self.root}/{folder}", "errorifexists")
            _touch(self.spark, f"{self.root}/loaded/{folder}.{buckets}")
        else:
            self._load(self._placed(self._prepare(df, commit), self._loaded()[1]), self.base_path, "append")

    def _load(self, placed: DataFrame, path: str, mode: str) -> None:
        self._writer(placed, max(self._sizes(placed).values(), default=0)).mode(mode).save(path)

    def next_commit(self) -> int:
        """One more than the greatest commit of the stored rows and pending changes."""
        rows = self.read_base(True).select("_commit").unionByName(self.read_changes().select("_commit"))
        return (rows.agg(F.max("_commit")).first()[0] or 0) + 1

    def add_changes(self, df: DataFrame, writer: str, batch_id: int, commit=None, seq=0) -> str:
        """Write one change batch; writing the same writer and batch again replaces it."""
        path = f"{self.changes_path}/writer={writer}/batch={batch_id}"
        out = self._prepare(df, commit if commit is not None else batch_id, seq)
        is_new = not exists(self.spark, path)
        out.write.mode("overwrite").parquet(path)
        if is_new:
            self._added.add((f"writer={writer}", f"batch={batch_id}"))
        return path

    def add_batches(self, df: DataFrame) -> list[tuple[str, int]]:
        """Write the change batches of ``df`` in one job; its columns ``writer`` and ``batch`` tell which row belongs to which."""
        sizes = {(w, b): n for w, b, n in df.groupBy("writer", "batch").agg(F.count(F.lit(1))).collect()}
        pairs = sorted(sizes)
        new = [(f"writer={w}", f"batch={b}") for w, b in pairs if not exists(self.spark, f"{self.changes_path}/writer={w}/batch={b}")]
        named = key_guard(df, self.spec).select(*self.stored_schema.fieldNames(), "writer", "batch")
        (self._dealt(named, ["writer", "batch"], max(sizes.values(), default=0)).write.partitionBy("writer", "batch")
         .option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(self.changes_path))
        for w, b in pairs:
            _touch(self.spark, f"{self.changes_path}/writer={w}/batch={b}/_SUCCESS")
        self._added.update(new)
        return pairs

    # ------------------------------------------------------------------ reads
    def _stored(self) -> DataFrame:
        """Stored rows with the columns that name their folders."""
        schema = self.base_schema
        df = self.spark.createDataFrame([], schema) if self.is_new else self.spark.read.schema(schema).parquet(self.base_path)
        for name in self._unfinished():
            df = df.where(~key_in(self.folders_by, self._touched(name))).select(schema.fieldNames()).unionByName(self._staged(name))
        return df.select(schema.fieldNames())

    def read_base(self, with_order_columns: bool = False) -> DataFrame:
        """Stored rows only (a read-optimized view that ignores pending changes)."""
        return self._stored().select(self.stored_schema.fieldNames() if with_order_columns else self.spec.columns)

    def _written(self, writer: str, batch: str) -> int:
        """When a batch was completed (milliseconds); a batch written again has a new time."""
        fs, p = fs_path(self.spark, f"{self.changes_path}/{writer}/{batch}/_SUCCESS")
        return fs.getFileStatus(p).getModificationTime()

    def pending_batches(self) -> list[tuple[str, str]]:
        """Batches not yet in the base; one that was rewritten since counts again."""
        return [(w, b) for w, b in self.all_batches()
                if not exists(self.spark, f"{self.retired_path}/{w}/{b}/{self._written(w, b)}")]

    def pending_share(self) -> float:
        """Bytes of the pending batches as a share of the stored rows' bytes."""
        def size(path):
            fs, p = fs_path(self.spark, path)
            return fs.getContentSummary(p).getLength() if fs.exists(p) else 0
        pending = sum(size(f"{self.changes_path}/{w}/{b}") for w, b in self.pending_batches())
        return pending / max(size(self.base_path), 1)

    def all_batches(self) -> list[tuple[str, str]]:
        """Every written change batch, pending or already compacted."""
        return [(w, b) for w in list_dirs(self.spark, self.changes_path)
                for b in list_dirs(self.spark, f"{self.changes_path}/{w}")
                if exists(self.spark, f"{self.changes_path}/{w}/{b}/_SUCCESS")]

    def read_changes(self, batches=None) -> DataFrame:
        batches = self.pending_batches() if batches is None else batches
        if not batches:
            return self.spark.createDataFrame([], self.stored_schema)
        paths = [f"{self.changes_path}/{w}/{b}" for w, b in batches]
        return self.spark.read.schema(self.stored_schema).parquet(*paths).select(self.stored_schema.fieldNames())

    def snapshot(self, with_order_columns: bool = False) -> DataFrame:
        """Current state: stored rows with all pending batches applied, nothing rewritten."""
        merged = upsert(self.read_base(True), self.read_changes(), self.spec.identity, self.spec.order_by)
        cols = self.stored_schema.fieldNames() if with_order_columns else self.spec.columns
        return merged.select(cols)

    # ------------------------------------------------------------------ compaction
    def _stage_merge(self, changes: DataFrame) -> str | None:
        """Merge ``changes`` into the stored rows of the folders they touch and
        stage the result; returns the stage's name, or None when there is nothing to merge."""
        self._finish()
        if self.is_new:
            self.bulk_insert(self.spark.createDataFrame([], self.stored_schema))
        placed = self._placed(changes, self._loaded()[1])
        touched = [tuple(r) for r in placed.select(*self.folders_by).distinct().collect()]
        if not touched:
            return None
        base = self._stored().where(key_in(self.folders_by, touched)).select(self.stored_schema.fieldNames())
        merged = upsert(base, changes.select(base.columns), self.spec.identity, self.spec.order_by)
        return self._stage(merged, touched)

    def _stage(self, rows: DataFrame, touched: list[tuple]) -> str:
        """Write the new rows of the folders ``touched`` to a stage of their own."""
        name = uuid.uuid4().hex
        self._placed(rows, self._loaded()[1]).write.parquet(f"{self.root}/staging/{name}/rows")
        folders = T.StructType([self.base_schema[c] for c in self.folders_by])
        self.spark.createDataFrame(touched, folders).coalesce(1).write.parquet(f"{self.root}/staging/{name}/folders")
        return name

    def _staged(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.base_schema).parquet(f"{self.root}/staging/{name}/rows")

    def _touched(self, name: str) -> list[tuple]:
        return [tuple(r) for r in self.spark.read.parquet(f"{self.root}/staging/{name}/folders").select(*self.folders_by).collect()]

    def _finish(self) -> None:
        """Bring stages of merges that broke off into the base."""
        for name in self._unfinished():
            self._copy_to_base(name)

    def _unfinished(self) -> list[str]:
        """Stages that are current but not yet (wholly) in the base."""
        fs, p = fs_path(self.spark, f"{self.root}/switches")
        marks = {s.getPath().getName() for s in fs.listStatus(p)} if fs.exists(p) else set()
        return sorted(m.removesuffix(".ready") for m in marks if m.endswith(".ready") and m.replace(".ready", ".done") not in marks)

    def _overwrite(self, name: str) -> None:
        """Replace the stored rows of the staged folders, then remove the stage, which this run made."""
        _touch(self.spark, f"{self.root}/switches/{name}.ready")
        self._copy_to_base(name)
        for used in (f"staging/{name}", f"switches/{name}.ready", f"switches/{name}.done"):
            _remove(self.spark, f"{self.root}/{used}")

    def _copy_to_base(self, name: str) -> None:
        staged = self._staged(name)
        filled = self._sizes(staged)
        self._writer(staged, max(filled.values(), default=0)).option("partitionOverwriteMode", "dynamic").mode("overwrite").save(self.base_path)
        # a folder that keeps no row is not part of that write
        empty = ["/".join(f"{c}={v}" for c, v in zip(self.folders_by, values)) for values in self._touched(name) if values not in filled]
        if empty:
            none = self.spark.createDataFrame([], self.base_schema).drop(*self.folders_by).coalesce(1)
            for folder in folders(self.spark, self.base_path, len(self.folders_by)):
                if unquote(folder) in empty:
                    none.write.mode("overwrite").parquet(f"{self.base_path}/{folder}")
        _touch(self.spark, f"{self.root}/switches/{name}.done")

    def compact(self, stop_after: str | None = None) -> list[tuple[str, str]]:
        """Fold the pending batches into the base, rewriting only touched partitions.

        Steps: fix the list of batches, stage the merged rows of the touched
        partitions, overwrite those partitions from the stage, then retire the
        batches and remove those that this object wrote.  ``stop_after`` ("stage" or "overwrite") stops part way, to show
        that an interrupted compaction leaves the snapshot unchanged.
        """
        batches = self.pending_batches()
        if not batches:
            return []
        written = {(w, b): self._written(w, b) for w, b in batches}
        staged = self._stage_merge(self.read_changes(batches))
        if stop_after == "stage":
            return batches
        if staged is not None:
            self._overwrite(staged)
        if stop_after == "overwrite":
            return batches
        for (w, b), at in written.items():
            _touch(self.spark, f"{self.retired_path}/{w}/{b}/{at}")
            if (w, b) in self._added:
                _remove(self.spark, f"{self.changes_path}/{w}/{b}")
        return batches

    # ------------------------------------------------------------------ upsert in one step
    def merge_into_base(self, changes: DataFrame, commit=None) -> None:
        """Upsert ``changes`` straight into the base, rewriting only the folders they touch.

        Changes without a commit of their own get ``commit``, by default the table's
        next one, so that a later merge wins over an earlier one of equal version.
        They are written once before the merge, which reads them several times.  A
        change with an entirely blank key (or blank partition) fails the job.
        """
        if "_commit" not in changes.columns:
            changes = with_order(changes, self.next_commit() if commit is None else commit)
        guarded = key_guard(changes, self.spec, "change").select(self.stored_schema.fieldNames())
        staged = self._stage_merge(stage(guarded, run_dir(self.spark, f"{self.spec.name}-changes"), self.stored_schema))
        if staged is not None:
            self._overwrite(staged)

    def replace_folder(self, values: tuple, rows: DataFrame) -> None:
        """Let ``rows`` be all stored rows of one folder, which may be new; no other folder is touched."""
        self._finish()
        self._overwrite(self._stage(self._prepare(rows, self.next_commit()), [values]))

    # ------------------------------------------------------------------ removal
    def remove(self, keys: DataFrame, column: str) -> list[tuple]:
        """Remove the stored rows whose ``column`` is among ``keys`` (one column of distinct values).

        Only folders that lose a row are rewritten.  Returns for each folder its
        values, the number of rows removed and the number kept.  ``keys`` must not be
        read from this table while its rows change.
        """
        self._finish()
        key = keys.select(F.col(keys.columns[0]).alias("__key"), F.lit(True).alias("__gone"))
        # rows are counted per folder and value first, so a value with many rows joins as one
        held = self._stored().groupBy(*self.folders_by, column).agg(F.count(F.lit(1)).alias("__n"))
        gone = F.coalesce(F.sum(F.when(F.col("__gone"), F.col("__n"))), F.lit(0))
        counts = [tuple(r) for r in balanced_join(held, key, [column], ["__key"], "left", hot=[])
                  .groupBy(*self.folders_by).agg(gone, F.sum("__n") - gone).collect()]
        touched = [r[:-2] for r in counts if r[-2]]
        if touched:
            rows = self._stored().where(key_in(self.folders_by, touched)).select(self.stored_schema.fieldNames())
            self._overwrite(self._stage(split_by_keys(rows, key.select(F.col("__key").alias(column)), [column])[1], touched))
        return counts

    # ------------------------------------------------------------------ catalog
    def register(self, database: str = "cdp") -> str:
        """Create a catalog table over the base folder, if it has none yet, and discover its folders."""
        spark, columns = self.spark, self.spec.schema.fields + ([] if self.spec.partition_by else [self.base_schema[BUCKET]])
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{scratch_root(spark)}/warehouse/{database}.db'")
        name = f"`{database}`.`{self.spec.name}`"
        if spark.catalog.tableExists(name):
            about = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
            fs, path = fs_path(spark, self.base_path)
            if fs_path(spark, about.get("Location", "/"))[1].toUri().getPath() != fs.makeQualified(path).toUri().getPath():
                spark.sql(f"DROP TABLE {name}")
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet PARTITIONED BY ({', '.join(self.folders_by)}) LOCATION '{self.base_path}'")
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        spark.catalog.refreshTable(name)
        return f"{database}.{self.spec.name}"
