"""Where the job keeps its state: Parquet folders with commit markers.

Two kinds of table live under one root folder:

* **append-only** tables (the suppression ledgers, side tables): each append
  is a new ``batch-*`` folder; only folders holding ``_SUCCESS`` are read, so
  a write that died half-way is invisible and a rerun simply appends again.
  Compaction writes the merged rows as one more batch and a ``merged-*`` list
  of the batches it stands for, which readers then leave out. A batch can carry
  a mark that says how far its source was read; both are committed at once.
* **snapshot** tables (segments, registry, segment definitions): each
  replacement is a new ``v00000001``-style folder, with the tag of the run that
  wrote it; readers take the highest committed version, so a failed replacement
  leaves the previous one readable and nothing is ever deleted before its
  successor exists. A version is written under a name of its own and then
  renamed, which only one of several writers can do; a writer that names the
  version it started from is refused if another one came first.

Renaming a folder must be atomic and must fail if the new name exists, as in
HDFS and in local folders. Object stores without such a rename are safe for one
writer at a time only.

In test mode every table name is redirected to a ``<name>_test`` twin.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SUCCESS = "_SUCCESS"
TAG = "_tag."
MARK = "_read."
_VERSION = re.compile(r"^v(\d{8})$")


class OutdatedSnapshotError(RuntimeError):
    """Another writer replaced the table since the version that a change was worked out from."""


class TableStore:
    def __init__(self, spark: SparkSession, root: str, test: bool = False) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.test = test

    def for_test(self) -> "TableStore":
        return TableStore(self.spark, self.root, test=True)

    # -- file system helpers (Hadoop API, so HDFS and object stores work too) --
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def _children(self, path: str) -> list[str]:
        fs, p = self._fs_path(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())

    def _committed_children(self, base: str, prefix: str) -> list[str]:
        """Names of ``base``'s sub-folders starting with ``prefix`` that hold a commit marker.

        One glob listing, however many folders there are.
        """
        fs, pattern = self._fs_path(f"{base}/{prefix}*/{SUCCESS}")
        found = fs.globStatus(pattern)
        if found is None:
            return []
        return sorted(s.getPath().getParent().getName() for s in found)

    # -- naming --
    def path(self, name: str) -> str:
        return f"{self.root}/{name}_test" if self.test else f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self._exists(self.path(name))

    # -- append-only tables --
    def batches(self, name: str) -> list[str]:
        """Folders of the committed batches, without those that a compaction replaced."""
        base = self.path(name)
        committed = self._committed_children(base, "batch-")
        lists = [c for c in self._committed_children(base, "merged-")
                 if c.replace("merged-", "batch-", 1) in committed]
        replaced = set()
        if lists:
            replaced = {r["value"] for r in self.spark.read.text([f"{base}/{c}" for c in lists]).collect()}
        return [f"{base}/{c}" for c in committed if c not in replaced]

    def ensure(self, name: str, schema: StructType | str) -> bool:
        """Create an empty append-only table if absent; True when it was created."""
        if self.batches(name):
            return False
        empty = self.spark.createDataFrame([], schema)
        self.append(name, empty)
        return True

    def read_all(self, name: str, schema: StructType | str) -> DataFrame:
        """Every committed row of an append-only table (file listing fixed now)."""
        dirs = self.batches(name)
        if not dirs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*dirs)

    def append(self, name: str, df: DataFrame, mark: str | None = None) -> str:
        """Write ``df`` as one new committed batch and return its folder.

        Every append has a folder of its own, so no writer can replace what
        another one committed. An attempt that fails leaves no commit marker
        and is never read. With ``mark`` the batch is written under another
        name first, so that its rows and the mark appear together.
        """
        folder = f"{self.path(name)}/batch-{self._new_token()}"
        if mark is None:
            df.write.mode("errorifexists").parquet(folder)
            return folder
        draft = folder.replace("/batch-", "/draft-")
        df.write.mode("errorifexists").parquet(draft)
        fs, file = self._fs_path(f"{draft}/{MARK}{mark}")
        fs.create(file, False).close()
        if not self._renamed(draft, folder):
            raise FileExistsError(folder)
        return folder

    def latest_mark(self, name: str) -> str | None:
        """The greatest mark of any committed batch, compacted ones included."""
        fs, pattern = self._fs_path(f"{self.path(name)}/batch-*/{MARK}*")
        return max((s.getPath().getName()[len(MARK):] for s in fs.globStatus(pattern) or []), default=None)

    @staticmethod
    def _new_token() -> str:
        return f"{datetime.now(timezone.utc):%Y%m%d%H%M%S%f}-{uuid.uuid4().hex}"

    def compact(self, name: str, schema: StructType | str, merge: Callable[[DataFrame], DataFrame]) -> bool:
        """Replace the table's batches by one that holds ``merge`` of their rows.

        The list of replaced batches is written first and counts only once the
        merged batch of the same name is committed, so a reader sees either the
        old batches or the merged one. Batches committed meanwhile are not on
        the list and stay. Two compactions at once lose nothing, but leave rows
        twice until the next one. Returns False when there is nothing to merge.
        """
        folders = self.batches(name)
        if not folders:
            return False
        token = self._new_token()
        names = self.spark.createDataFrame([(f.rsplit("/", 1)[1],) for f in folders], "value string")
        names.coalesce(1).write.mode("errorifexists").text(f"{self.path(name)}/merged-{token}")
        merged = merge(self.spark.read.schema(schema).parquet(*folders))
        merged.write.mode("errorifexists").parquet(f"{self.path(name)}/batch-{token}")
        return True

    def replace_all(self, name: str, schema: StructType | str, df: DataFrame) -> None:
        """Let the table hold exactly ``df``, whatever its batches held; readers see one or the other."""
        if not self.compact(name, schema, lambda _: df):
            self.append(name, df)

    def stage(self, name: str, df: DataFrame) -> tuple[DataFrame, int]:
        """Materialise ``df`` in this store's staging area; returns it read back, and its rows.

        The row count is observed while writing, so staging costs one job.
        """
        token = uuid.uuid4().hex[:12]
        obs = Observation(f"stage_{name}_{token}")
        folder = f"{self.path('_staging')}/{name}-{token}"
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(folder)
        rows = int(obs.get["rows"])
        return self.spark.read.schema(df.schema).parquet(folder), rows

    # -- snapshot tables --
    def versions(self, name: str) -> list[int]:
        """Numbers of the committed versions, ascending."""
        found = (_VERSION.match(c) for c in self._committed_children(self.path(name), "v"))
        return sorted(int(m.group(1)) for m in found if m)

    def tags(self, name: str) -> dict[int, str]:
        """The tag of every version that has one."""
        fs, pattern = self._fs_path(f"{self.path(name)}/v*/{TAG}*")
        found = fs.globStatus(pattern) or []
        return {int(s.getPath().getParent().getName()[1:]): s.getPath().getName()[len(TAG):] for s in found}

    def latest_tag(self, name: str) -> tuple[int, str | None] | None:
        """The latest committed version and the run tag it was written with."""
        versions = self.versions(name)
        return (versions[-1], self.tags(name).get(versions[-1])) if versions else None

    def write_snapshot(self, name: str, df: DataFrame, tag: str | None = None, base: int | None = None) -> int:
        """Store ``df`` as the next version; readers switch only once it is committed.

        ``tag`` records which run wrote the snapshot, so a retried run can
        tell that its own step already completed. ``base`` is the version that
        ``df`` was worked out from: if it is no longer the latest one, nothing is
        committed and ``OutdatedSnapshotError`` is raised. Without ``base`` the
        rows replace whatever is there.
        """
        root = self.path(name)
        draft = f"{root}/draft-{self._new_token()}"
        df.write.mode("errorifexists").parquet(draft)
        if tag:
            fs, mark = self._fs_path(f"{draft}/{TAG}{tag}")
            fs.create(mark, False).close()
        while True:
            latest = max(self.versions(name), default=None)
            if base is not None and latest != base:
                fs, path = self._fs_path(draft)
                fs.delete(path, True)
                raise OutdatedSnapshotError(f"{root}: worked out from version {base}, but {latest} is the latest")
            taken = (_VERSION.match(c) for c in self._children(root))
            version = max((int(m.group(1)) for m in taken if m), default=0) + 1
            if self._renamed(draft, f"{root}/v{version:08d}"):
                return version

    def _renamed(self, source: str, target: str) -> bool:
        """Rename a folder; False if another writer has taken the new name."""
        jvm = self.spark.sparkContext._jvm
        _, old = self._fs_path(source)
        fs, new = self._fs_path(target)
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            fs.getUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        option = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
        try:
            files.rename(old, new, self.spark.sparkContext._gateway.new_array(option, 0))
        except Py4JJavaError:
            if fs.exists(new):
                return False
            raise
        return True

    def change_snapshot(self, name: str, change: Callable[[DataFrame], DataFrame], tag: str | None = None,
                        attempts: int = 10) -> int:
        """Replace the table by ``change`` of its latest version, and lose no other writer's change.

        If another version was committed meanwhile, ``change`` is applied again,
        to that one. Without ``tag`` the version keeps the tag of the one before,
        so that a job in between doesn't hide that a run has done its step.
        """
        for left in range(attempts - 1, -1, -1):
            base, kept = self.latest_tag(name) or (None, None)
            if base is None:
                raise FileNotFoundError(f"no committed snapshot of {self.path(name)}")
            try:
                return self.write_snapshot(name, change(self.read_snapshot(name, base)), tag or kept, base)
            except OutdatedSnapshotError:
                if not left:
                    raise

    def snapshot_path(self, name: str, version: int | None = None) -> str:
        versions = self.versions(name)
        if not versions:
            raise FileNotFoundError(f"no committed snapshot of {self.path(name)}")
        return f"{self.path(name)}/v{versions[-1] if version is None else version:08d}"

    def read_snapshot(self, name: str, version: int | None = None) -> DataFrame:
        return self.spark.read.parquet(self.snapshot_path(name, version))

    def has_snapshot(self, name: str) -> bool:
        return bool(self.versions(name))
