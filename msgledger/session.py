"""Session settings and the shared folder that jobs write into."""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: zone-free clock arithmetic, adaptive execution
# with skew splitting (hot senders and bulk messages), and no web UI.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "msgledger", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Snapshot bytes one initial shuffle partition is sized for.  Adaptive execution
# then merges small neighbouring partitions down to its advisory size.
BYTES_PER_SHUFFLE_PARTITION = 256 * 1024 * 1024
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SIZED_KEY = "spark.msgledger.sizedPartitions"      # the count this module set last


def file_system(spark: SparkSession, path: str):
    """(the file system that holds ``path``, the path as it takes it)."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def snapshot_bytes(spark: SparkSession, root: str) -> int:
    """Total size of the files under a snapshot folder (one metadata call)."""
    fs, path = file_system(spark, root)
    return int(fs.getContentSummary(path).getLength())


def size_shuffles(spark: SparkSession, root: str,
                  bytes_per_partition: int = BYTES_PER_SHUFFLE_PARTITION) -> int:
    """Start shuffles with one partition per ``bytes_per_partition`` of the snapshot.

    Adaptive execution only merges shuffle partitions, so the initial count has to
    cover the largest input: Spark's default of 200 would put half a terabyte into
    each partition of a 100 TB snapshot.  The count is never below
    ``spark.sql.shuffle.partitions``.  A count that the user has set is left as it is; one
    set here for another snapshot is replaced.
    Returns the initial count in force.
    """
    current = spark.conf.get(INITIAL_PARTITIONS_KEY, None)
    if current and current != spark.conf.get(SIZED_KEY, None):
        return int(current)
    floor = int(spark.conf.get("spark.sql.shuffle.partitions"))
    count = max(floor, math.ceil(snapshot_bytes(spark, root) / bytes_per_partition))
    spark.conf.set(INITIAL_PARTITIONS_KEY, str(count))
    spark.conf.set(SIZED_KEY, str(count))
    return count


def shuffle_partitions(spark: SparkSession) -> int:
    """The number of partitions a shuffle starts with under the session's settings."""
    initial = spark.conf.get(INITIAL_PARTITIONS_KEY, None)
    return int(initial) if initial else int(spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared folder; it gets a fresh local one.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write snapshots or cut "
            "lineage need a shared folder the whole cluster can reach")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder; return it."""
    return checkpoint_root(spark)


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, inside the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/msgledger/{label}-{uuid.uuid4().hex[:12]}"


def checkpointed(df):
    """``df.checkpoint()`` into the session's reliable checkpoint folder (never a local one on a cluster)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


class WorkSets:
    """Intermediate results of one job, kept as Parquet in the session's shared work folder.

    A checkpoint is read row by row and whole.  A work set is read by columns: each later step
    takes those it needs and skips row groups that its filter rules out, and Spark knows the
    size of the set when it plans a join.  Like a checkpoint it survives lost executors.  The
    order and partitioning of the rows are not kept.

    The sets are removed when the session ends, so results may still read them until then;
    ``keep`` removes those that nothing reads any more before.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = work_dir(spark, label)
        self._held: list[tuple[DataFrame, str]] = []
        self._written = 0

    def store(self, rows: DataFrame) -> DataFrame:
        self._written += 1
        path = f"{self._folder}/{self._written}"
        rows.write.parquet(path)
        fs, folder = file_system(self._spark, path)
        fs.deleteOnExit(folder)
        stored = self._spark.read.schema(rows.schema).parquet(path)
        self._held.append((stored, path))
        return stored

    def keep(self, *needed: DataFrame) -> None:
        """Remove all sets of this job but ``needed``, as ``store`` returned them."""
        held, self._held = self._held, []
        for stored, path in held:
            if any(stored is rows for rows in needed):
                self._held.append((stored, path))
            else:
                fs, folder = file_system(self._spark, path)
                fs.delete(folder, True)


def output_dir(spark: SparkSession, root: str, out_dir: str | None, label: str) -> str:
    """The folder a job writes into: ``out_dir``, or a fresh one in the checkpoint folder.

    Writing a snapshot over the folder it is read from would destroy the input
    while it is being read, so an ``out_dir`` equal to the input folder is refused.
    """
    if out_dir is None:
        return work_dir(spark, label)
    if out_dir.rstrip("/") == root.rstrip("/"):
        raise ValueError(f"output folder {out_dir} is the input folder; choose a new one")
    return out_dir
