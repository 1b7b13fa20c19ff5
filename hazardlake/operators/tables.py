"""Table upkeep on Parquet folders: appends, slot overwrites, upserts,
conditional updates and partitioned landing.

Parquet has no row-level MERGE, so every mutation is a function from the old
state to the new one. Writers compute the new state in a fresh folder, then
replace only the partitions it touches (dynamic partition overwrite) or the
whole table, which keeps reruns idempotent. One writer per table is assumed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from hazardlake.operators.aggregates import latest_per_key
from hazardlake.session import scratch_path


# ---------------------------------------------------------------- pure state

def upsert(target: DataFrame | None, source: DataFrame, keys: list[str],
           order_by: list[Column | str] | None = None) -> DataFrame:
    """Matched rows are replaced by the source's and new rows inserted.

    Keys compare null-safely. When the source holds several rows for a key,
    ``order_by`` picks the greatest; without it, such duplicates are an error
    the caller must resolve first.
    """
    src = latest_per_key(source, keys, order_by) if order_by else source
    if target is None:
        return src
    tgt = target.select(*src.columns)
    o = src.select(*[F.col(k).alias(f"__s_{k}") for k in keys])
    cond = reduce(lambda a, b: a & b, [tgt[k].eqNullSafe(o[f"__s_{k}"]) for k in keys])
    return tgt.join(o, cond, "left_anti").unionByName(src)


def upsert_preserving(target: DataFrame | None, source: DataFrame, keys: list[str],
                      keep: list[str] = ("created_at",),
                      order_by: list[Column | str] | None = None) -> DataFrame:
    """Upsert in which matched rows keep the target's ``keep`` columns.

    Every other column takes the source value, NULL included.
    """
    src = latest_per_key(source, keys, order_by) if order_by else source
    if target is None:
        return src
    tgt = target.select(*src.columns)
    s = src.withColumn("__in_src", F.lit(True))
    t = tgt.select(*[F.col(c).alias(f"__t_{c}") for c in tgt.columns]).withColumn("__in_tgt", F.lit(True))
    cond = reduce(lambda a, b: a & b, [s[k].eqNullSafe(t[f"__t_{k}"]) for k in keys])
    j = s.join(t, cond, "full_outer")
    in_src = F.coalesce(F.col("__in_src"), F.lit(False))
    in_tgt = F.coalesce(F.col("__in_tgt"), F.lit(False))
    out = []
    for c in src.columns:
        if c in keep:
            out.append(F.when(in_tgt, F.col(f"__t_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.when(in_src, F.col(c)).otherwise(F.col(f"__t_{c}")).alias(c))
    return j.select(*out)


def update_where(df: DataFrame, cond: Column, values: dict[str, Column]) -> DataFrame:
    """Set columns on rows where ``cond`` holds; other rows are unchanged."""
    c = F.coalesce(cond, F.lit(False))
    return df.withColumns({k: F.when(c, v).otherwise(F.col(k)) for k, v in values.items()})


def increment_counters(df: DataFrame, deltas: DataFrame, keys: list[str],
                       counters: list[str]) -> DataFrame:
    """``counter = COALESCE(counter, 0) + delta`` for keys present in ``deltas``;
    rows without a delta keep their counters."""
    d = deltas.groupBy(*keys).agg(*[F.sum(c).alias(f"__d_{c}") for c in counters])
    j = df.join(d, keys, "left")
    return j.select(
        *[
            F.when(F.col(f"__d_{c}").isNotNull(),
                   F.coalesce(F.col(c), F.lit(0)) + F.col(f"__d_{c}")).otherwise(F.col(c)).alias(c)
            if c in counters else F.col(c)
            for c in df.columns
        ]
    )


# ---------------------------------------------------------------- storage

def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a table written from frames shaped like ``like``, with that
    schema, so an empty result (no data files, or nothing written yet)
    reads back as an empty table instead of failing."""
    try:
        return spark.read.schema(like.schema).parquet(path).select(*like.columns)
    except AnalysisException as error:
        if not nothing_stored(error):
            raise
        return spark.createDataFrame([], like.schema)


def nothing_stored(error: AnalysisException) -> bool:
    """Whether a read failed because no data lies at the path."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table stored at ``path``, or None when nothing is stored there yet."""
    if not _Folders(spark, path).settle():
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if not nothing_stored(error):
            raise
        return None


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None, sort_by: list[str] | None = None) -> None:
    """Full refresh: the stored table becomes exactly ``df``, which may be computed from it.

    The new rows are written beside the old ones, and only when all of them are
    there do both folders change names. So a write that fails leaves the old
    rows as they were. They stay in a hidden folder beside the table until the
    refresh after this one writes over them. ``sort_by`` orders the rows of
    each file, which lets readers skip blocks that a filter on these columns
    rules out. Object stores copy a folder to rename it.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    if sort_by:
        df = df.sortWithinPartitions(*(partition_by or []), *sort_by)
    folders = _Folders(df.sparkSession, path)
    replaces = folders.settle()
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(folders.spare if replaces else path)
    if replaces:
        folders.switch()


class _Folders:
    """A table's folder, and the two hidden ones beside it that a replacement uses."""

    def __init__(self, spark: SparkSession, path: str):
        parent, _, name = path.rstrip("/").rpartition("/")
        self.spark, self.table = spark, path.rstrip("/")
        self.spare, self.moved = (f"{parent}/_{name}.{role}" if parent else f"_{name}.{role}" for role in ("spare", "moved"))
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(path).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())

    def settle(self) -> bool:
        """Whether a table is stored; a switch that was cut short is undone or finished first."""
        if self._exists(self.moved):
            self._rename(self.moved, self.spare if self._exists(self.table) else self.table)
        return self._exists(self.table)

    def switch(self) -> None:
        """The new rows take the table's place, and the old ones theirs."""
        self._rename(self.table, self.moved)
        self._rename(self.spare, self.table)
        self._rename(self.moved, self.spare)
        self.spark.catalog.refreshByPath(self.table)

    def _exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def _rename(self, old: str, new: str) -> None:
        if not self._files.rename(self._path(old), self._path(new)):
            raise OSError(f"could not rename {old} to {new}")


def overwrite_slots(df: DataFrame, path: str, partition_by: list[str], sort_by: list[str] | None = None) -> None:
    """Append in slots: partitions present in ``df`` are replaced, others kept.

    A rerun of the same batch therefore replaces its own slot instead of
    adding its rows a second time. Rows are ordered by the partition columns
    over all tasks first, so each slot is written by few tasks (no file per
    task and slot), while a slot that holds a large share is still split.
    """
    # A table not stored yet has no slots to keep: a plain write skips the
    # staging pass of a dynamic partition overwrite.
    mode = "dynamic" if read_or_none(df.sparkSession, path) is not None else "static"
    # Many small slots cost time by their number, not their bytes, so the number
    # of tasks is given here instead of left to AQE, which goes by bytes.
    spark = df.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)
    hashed = [c for c, kind in df.dtypes if "map<" not in kind and "variant" not in kind]
    rows = df.repartitionByRange(tasks, *partition_by, F.xxhash64(*hashed))
    if sort_by:
        rows = rows.sortWithinPartitions(*partition_by, *sort_by)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", mode)
     .partitionBy(*partition_by).parquet(path))


def append_rows(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def merge_into(spark: SparkSession, source: DataFrame, path: str, keys: list[str],
               order_by: list[Column | str] | None = None,
               partition_by: list[str] | None = None,
               keep: list[str] | None = None,
               base: DataFrame | None = None, sort_by: list[str] | None = None) -> DataFrame:
    """Upsert ``source`` into the Parquet table at ``path`` and return it.

    When nothing is stored at ``path`` yet, ``base`` (if given) stands for
    the table's current state, e.g. state derived from a landing log, and
    the whole new state is written in one pass. When a partitioned table is
    stored, only the partitions the source touches are read, merged, staged in
    a fresh folder (partitions cannot be overwritten while they are read) and
    written back over those partitions.
    """
    def merged(target):
        if keep:
            return upsert_preserving(target, source, keys, keep, order_by)
        return upsert(target, source, keys, order_by)

    stored = read_or_none(spark, path)
    if stored is None:
        first = merged(base)
        replace_table(first, path, partition_by, sort_by)
        return read_back(spark, path, first)
    target = stored
    if partition_by:
        target = target.where(in_partitions_of(source, partition_by))
    new_state = merged(target)
    if partition_by:
        stage = scratch_path(spark, "stage")
        new_state.write.parquet(stage)
        overwrite_slots(read_back(spark, stage, new_state), path, partition_by, sort_by)
    else:
        replace_table(new_state, path, sort_by=sort_by)
    return read_back(spark, path, new_state)


def in_partitions_of(source: DataFrame, columns: list[str]) -> Column:
    """Holds for rows in the partitions that ``source`` has rows in.

    The partitions' values are listed in the condition, so only their files
    are read. There are as many as the source touches.
    """
    rows = source.select(*columns).distinct().collect()
    if len(columns) > 1:
        each = [reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(r[c]) for c in columns]) for r in rows]
        return reduce(lambda a, b: a | b, each, F.lit(False))
    values = [r[0] for r in rows]
    listed = F.col(columns[0]).isin([v for v in values if v is not None])
    return listed | F.col(columns[0]).isNull() if None in values else listed


def write_time_partitioned(df: DataFrame, path: str, ts: str, grain: str = "hour",
                           prefix: list[str] | None = None, drop_time: bool = False) -> None:
    """Land rows under ``[prefix...]/yyyy/mm/dd[/hh]`` of ``ts``; a rerun
    replaces only the slots it writes."""
    parts = {
        "yyyy": F.date_format(ts, "yyyy"),
        "mm": F.date_format(ts, "MM"),
        "dd": F.date_format(ts, "dd"),
    }
    if grain == "hour":
        parts["hh"] = F.date_format(ts, "HH")
    out = df.withColumns(parts)
    if drop_time:
        out = out.drop(ts)
    overwrite_slots(out, path, [*(prefix or []), *parts.keys()])


def safe_name(c: Column | str, unknown: str = "unknown") -> Column:
    """A value usable as a path part: spaces and ``/`` become ``_``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.translate(col, " /", "__"), F.lit(unknown))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a session view other queries can read by name."""
    df.createOrReplaceTempView(name)
    return df


class EmptyLoadError(RuntimeError):
    """A load that must not be empty was empty."""


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail when ``df`` is empty; reads at most one row."""
    if df.limit(1).count() == 0:
        raise EmptyLoadError(f"{what}: no row was loaded")
    return df


def write_by_group(df: DataFrame, path: str, day: Column, key: Column, names=("day", "group"),
                   batch: str | None = None) -> DataFrame:
    """One output per day and group: the group's value is made path-safe
    (spaces and ``/`` become ``_``, NULL becomes ``unknown``). A rerun
    replaces only the outputs it writes, or, with ``batch``, only the rows
    with the same value there, so that other batches add to an output.
    Returns the rows as stored."""
    out = df.withColumns({names[0]: day, names[1]: safe_name(key)})
    if batch:
        return merge_into(df.sparkSession, out, path, [batch], partition_by=list(names))
    overwrite_slots(out, path, list(names))
    return read_back(df.sparkSession, path, out)


def publish_latest(latest: DataFrame, latest_path: str, fresh: DataFrame | None, archive_path: str, keys: list[str],
                   order_by: list[Column | str] | None = None, partition_by: list[str] | None = None) -> None:
    """Always refresh the latest copy; merge ``fresh`` rows into the archive
    only when the feed brought some (None: nothing new)."""
    replace_table(latest, latest_path)
    if fresh is not None:
        merge_into(latest.sparkSession, fresh, archive_path, keys, order_by, partition_by)
