"""Named Parquet tables with atomic writes.

Every write goes to a new version folder and is committed by a small manifest listing the folders
that make up the table. Readers use the latest manifest, so an interrupted job never exposes a
partial write, and existing data files are immutable. Each table supports one writer at a time.
"""

import json
import re
from collections import Counter
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.operators.selection import find_new_rows
from tillbook.sources.files import Folder
from tillbook.sources.scratch import create_scratch_folder

MANIFEST = "_manifest.json"
NULL_PARTITION = "none"
CATALOG_NAMES = "_published"
# Lookups of up to this many keys use predicate pushdown, which skips most row groups.
MAX_PUSHDOWN_KEYS = 500
# Metadata columns of unique-key tables: the version that wrote the row, and its tombstone flag.
_WRITTEN, _DELETED = "_written", "_deleted"

# Bucket count for new keyed tables. It does not limit parallelism: a bucket may have many files.
BUCKETS_SETTING = "spark.tillbook.buckets"
DEFAULT_BUCKETS = 16


class Partitioning(NamedTuple):
    """Partition spec: one ``name=value`` sub-folder per value of a date or numeric SQL expression.

    Files are sorted by ``key``, if set. If ``unique``, only the latest row per key is visible.
    """

    name: str
    expression: str
    key: str | None = None
    unique: bool = False

    def value(self) -> Column:
        """Return a row's partition value as it appears in the folder name."""
        return F.coalesce(F.expr(self.expression).cast("string"), F.lit(NULL_PARTITION))


BY_ORDER_MONTH = Partitioning("order_month", "trunc(order_date, 'month')")


def hash_partitioning(
    spark: SparkSession, column: str, unique: bool = False
) -> Partitioning:
    """Partition by a key's hash. More buckets mean less data scanned for small key lookups."""
    num_buckets = int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
    return Partitioning(
        "bucket", f"pmod(xxhash64({column}), {num_buckets})", column, unique
    )


class _Part(NamedTuple):
    folder: str
    partition: str
    label: str | None


@dataclass(frozen=True)
class _Manifest:
    version: int
    label: str | None
    schema: dict
    partitioning: Partitioning | None
    parts: list[_Part]
    rows_version: int
    last_labels: dict[str, str]

    @classmethod
    def parse(cls, text: str) -> "_Manifest":
        fields = json.loads(text)
        fields["partitioning"] = fields["partitioning"] and Partitioning(
            *fields["partitioning"]
        )
        fields["parts"] = [_Part(*part) for part in fields["parts"]]
        return cls(**{"rows_version": fields["version"], "last_labels": {}} | fields)

    def is_current(self, parts: Collection[_Part]) -> str | None:
        """Return a SQL predicate for the current rows of ``parts``, or None if all are current."""
        if not (self.partitioning and self.partitioning.unique):
            return None
        if len(parts) == len({part.partition for part in parts}):
            return f"NOT {_DELETED}"
        latest_version = f"max({_WRITTEN}) OVER (PARTITION BY {self.partitioning.key})"
        return f"NOT {_DELETED} AND {_WRITTEN} = {latest_version}"


class Table:
    """A versioned table. A write may carry a ``label``, which is its idempotency key on reruns.

    Labels such as ``feed#7`` and ``feed#8`` form a series. The last label of each series is
    retained across appends and compactions, until the table is replaced.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._written: _Manifest | None = None
        self._own_versions: set[int] = set()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._newest() is not None

    def version(self) -> int:
        """Return the version of the last committed write, excluding compactions."""
        return self._current().rows_version

    def last_labels(self) -> dict[str, str]:
        """Return the label of the last write in each series."""
        manifest = self._newest()
        return manifest.last_labels if manifest else {}

    def holds(self, label: str) -> bool:
        """Return whether ``label`` is the last of its series or still has uncompacted data."""
        manifest = self._newest()
        if manifest is None:
            return False
        known_labels = [manifest.label, *manifest.last_labels.values()]
        return label in known_labels or any(
            label == part.label for part in manifest.parts
        )

    def read(
        self, partitions: Collection[str] | None = None, label: str | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally filtered by partition or write label."""
        manifest = self._current()
        parts = [
            part
            for part in manifest.parts
            if (partitions is None or part.partition in partitions)
            and label in (None, part.label)
        ]
        return self._read(manifest, parts)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows of a hash-partitioned table whose key appears in ``df``."""
        key = self.partitioning().key
        keys_df = df.select(key).distinct()
        return self._near(df, lambda stored_df: stored_df.join(keys_df, key, "semi"))

    def partitioning(self) -> Partitioning | None:
        """Return the partition spec, or None if the table is unpartitioned."""
        return self._current().partitioning

    def partition_value(self) -> Column:
        """Return a row's partition value, which is constant for an unpartitioned table."""
        partitioning = self.partitioning()
        return partitioning.value() if partitioning else F.lit(NULL_PARTITION)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the partition values of ``df``: months or buckets, so the set is small."""
        if not self.partitioning():
            return {NULL_PARTITION}
        return {
            value for (value,) in df.select(self.partition_value()).distinct().collect()
        }

    def replace(
        self,
        df: DataFrame,
        label: str | None = None,
        partitioning: Partitioning | None = None,
        included_labels: Iterable[str] = (),
    ) -> None:
        """Overwrite the table. ``included_labels`` names earlier writes that ``df`` contains."""
        self._write(df, label, partitioning, [], included_labels)

    def create_if_absent(
        self,
        df: DataFrame,
        label: str | None = None,
        partitioning: Partitioning | None = None,
    ) -> bool:
        """Create the table from ``df`` unless it exists, and return whether it was created."""
        is_absent = not self.exists()
        if is_absent:
            self.replace(df, label, partitioning)
        return is_absent

    def append(
        self, df: DataFrame, label: str, partitioning: Partitioning | None = None
    ) -> None:
        """Append ``df`` unless ``label`` is committed. ``partitioning`` applies to a new table."""
        if not self.create_if_absent(df, label, partitioning) and not self.holds(label):
            self.replace_partitions(df, (), label)

    def append_unseen(
        self, df: DataFrame, label: str, partitioning: Partitioning | None = None
    ) -> DataFrame:
        """Append the rows of a deduplicated ``df`` not yet in the table, and return them as stored.

        Only files that could contain those rows are scanned. A retry with the same label appends
        nothing and returns the same rows, so an interrupted job can resume its downstream steps.
        """
        if self.exists() and not self.holds(label):
            df = find_new_rows(df, self._near(df))
        self.append(df, label, partitioning)
        return self.read(label=label)

    def upsert(
        self,
        df: DataFrame,
        key: str,
        label: str | None = None,
        deleted: Column | None = None,
    ) -> None:
        """Upsert ``df`` by ``key``, deleting the keys for which ``deleted`` is true.

        Only these rows are written. They are merged on read until ``compact`` rewrites them.
        """
        spec = (
            self.partitioning()
            if self.exists()
            else hash_partitioning(self.spark, key, unique=True)
        )
        if not (spec and spec.unique and spec.key == key):
            raise ValueError(f"{self.folder.path} is not stored with one row per {key}")
        if not (label and self.holds(label)):
            df = df if deleted is None else df.withColumn(_DELETED, deleted)
            if not self.create_if_absent(df, label, spec):
                self.replace_partitions(df, (), label)

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        label: str | None = None,
        partitioning: Partitioning | None = None,
    ) -> None:
        """Merge ``df`` into the affected partitions, unless ``label`` is already committed.

        ``combine`` receives the union of those partitions' existing rows and the new ones, and
        reduces it to one row per key. ``df`` must already be reduced in the same way.
        """
        if self.create_if_absent(df, label, partitioning) or (
            label and self.holds(label)
        ):
            return
        partitions = self.partitions_of(df)
        self.replace_partitions(
            combine(self.read(partitions).unionByName(df)), partitions, label
        )

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[str], label: str | None = None
    ) -> None:
        """Truncate ``partitions`` and append ``df``, leaving all other files unchanged."""
        manifest = self._current()
        retained = [part for part in manifest.parts if part.partition not in partitions]
        schema = StructType.fromJson(manifest.schema)
        conformed = df.to(
            schema.add(_DELETED, "boolean") if _DELETED in df.columns else schema
        )
        self._write(
            conformed,
            label,
            manifest.partitioning,
            retained,
            manifest.last_labels.values(),
        )

    def compact(self) -> None:
        """Compact the folders left by appends and upserts into one per partition.

        The last append is excluded, so that a job retrying it can still read the rows it added.
        """
        manifest = self._current()
        partitioning = manifest.partitioning
        label = manifest.label
        skip_last_append = label and not (partitioning and partitioning.unique)
        candidates = [
            part
            for part in manifest.parts
            if not (skip_last_append and part.label == label)
        ]
        folder_counts = Counter(part.partition for part in candidates)
        if fragmented := {
            part for part in candidates if folder_counts[part.partition] > 1
        }:
            retained = [part for part in manifest.parts if part not in fragmented]
            df = self._read(manifest, fragmented)
            labels = manifest.last_labels.values()
            self._write(df, None, partitioning, retained, labels, same_rows_as=manifest)

    def publish(self, name: str) -> None:
        """Register the table as a permanent catalog view that is updated on every write."""
        if not self.folder.has(f"{CATALOG_NAMES}/{name}"):
            self.folder.write_text(f"{CATALOG_NAMES}/{name}", "")
        self._update_catalog(self._current())

    def remove_superseded(self) -> None:
        """Delete the ``unused_folders`` this instance wrote. Readers of old snapshots will fail."""
        for path in self.unused_folders():
            name = path.rpartition("/")[2]
            if int(name[1:]) in self._own_versions:
                self.folder.remove(name)

    def unused_folders(self) -> list[str]:
        """List folders of superseded or aborted writes that a retention policy may delete."""
        manifest = self._current()
        referenced = {part.folder.split("/")[0] for part in manifest.parts}
        older_folders = [
            _folder_name(v) for v in self._started() if v < manifest.version
        ]
        return [
            f"{self.folder.path}/{name}"
            for name in older_folders
            if name not in referenced
        ]

    def _read(
        self,
        manifest: _Manifest,
        parts: Collection[_Part],
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read ``parts``, applying ``key_filter`` before resolving the latest row per key."""
        schema, is_current = StructType.fromJson(manifest.schema), manifest.is_current(
            parts
        )
        columns = [f"`{name}`" for name in schema.names]
        if is_current:
            schema = schema.add(_WRITTEN, "integer").add(_DELETED, "boolean")
        paths = [f"{self.folder.path}/{part.folder}" for part in parts]
        df = key_filter(self.spark.read.schema(schema).parquet(*paths))
        if is_current:
            df = df.withColumn("_current", F.expr(is_current)).filter("_current")
        return df.select(columns)

    def _near(
        self,
        df: DataFrame,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read all rows that may match the keys of ``df``, using partition pruning and pushdown."""
        manifest = self._current()
        key = manifest.partitioning and manifest.partitioning.key
        key_rows = key and df.select(key, self.partition_value()).distinct().take(
            MAX_PUSHDOWN_KEYS + 1
        )
        if key and len(key_rows) <= MAX_PUSHDOWN_KEYS:
            partitions = {partition for _, partition in key_rows}
            predicate = F.col(key).isin(
                [value for value, _ in key_rows if value is not None]
            )
            if any(value is None for value, _ in key_rows):
                predicate |= F.col(key).isNull()
        else:
            partitions, predicate = self.partitions_of(df), F.lit(True)
        parts = [part for part in manifest.parts if part.partition in partitions]
        return self._read(
            manifest, parts, lambda stored_df: key_filter(stored_df.filter(predicate))
        )

    def _write(
        self,
        df: DataFrame,
        label: str | None,
        partitioning: Partitioning | None,
        retained: list[_Part],
        previous_labels: Iterable[str],
        same_rows_as: _Manifest | None = None,
    ) -> None:
        is_last_writer = self._wrote_last()
        version = 1 + (
            self._written.version if is_last_writer else max(self._started(), default=0)
        )
        new_parts = self._write_files(df, version, label, partitioning)
        # Never clean up the version after another writer's: it tells that writer its cache is stale.
        if is_last_writer or version == 1:
            self._own_versions.add(version)
        manifest = _Manifest(
            version,
            same_rows_as.label if same_rows_as else label,
            df.drop(_DELETED).schema.toNullable().jsonValue(),
            partitioning,
            retained + new_parts,
            same_rows_as.rows_version if same_rows_as else version,
            {lbl.partition("#")[0]: lbl for lbl in [*previous_labels, label] if lbl},
        )
        self.folder.write_text(
            f"{_folder_name(version)}/{MANIFEST}", json.dumps(asdict(manifest))
        )
        self._written = manifest
        self._update_catalog(manifest)

    def _write_files(
        self,
        df: DataFrame,
        version: int,
        label: str | None,
        partitioning: Partitioning | None,
    ) -> list[_Part]:
        name = _folder_name(version)
        path = f"{self.folder.path}/{name}"
        if not partitioning:
            df.write.parquet(path)
            return [_Part(name, NULL_PARTITION, label)]
        if partitioning.unique:
            deleted = (
                F.col(_DELETED).eqNullSafe(True)
                if _DELETED in df.columns
                else F.lit(False)
            )
            df = df.withColumns({_WRITTEN: F.lit(version), _DELETED: deleted})
        # Rebalancing gives small partitions one file each and splits large ones across tasks.
        df = df.withColumn(partitioning.name, partitioning.value())
        df = df.hint("rebalance", partitioning.name)
        if partitioning.key:
            df = df.sortWithinPartitions(partitioning.name, partitioning.key)
        df.write.parquet(path, partitionBy=partitioning.name)
        return [
            _Part(f"{name}/{entry}", entry.partition("=")[2], label)
            for entry in self.folder.names(name)
            if entry.startswith(f"{partitioning.name}=")
        ]

    def _update_catalog(self, manifest: _Manifest) -> None:
        """Point each published view at the table's folders. Sessions never cache a view's files."""
        views = [
            name
            for name in self.folder.names(CATALOG_NAMES)
            if not name.endswith(".draft")
        ]
        if not views:
            return
        schema = StructType.fromJson(manifest.schema)
        folders = ",".join(part.folder for part in manifest.parts)
        source = f"parquet.`{self.folder.uri}/{{{folders}}}`"
        if not manifest.parts:
            nulls = (
                f"NULL::{column.dataType.simpleString()} `{column.name}`"
                for column in schema
            )
            source = f"(SELECT {', '.join(nulls)}) WHERE false"
        elif is_current := manifest.is_current(manifest.parts):
            source = (
                f"(SELECT *, {is_current} AS _current FROM {source}) WHERE _current"
            )
        query = f"SELECT {', '.join(f'`{column}`' for column in schema.names)} FROM {source}"
        for name in views:
            command = "ALTER" if self.spark.catalog.tableExists(name) else "CREATE"
            self.spark.sql(f"{command} VIEW {name} AS {query}")

    def _started(self) -> list[int]:
        return sorted(
            int(name[1:]) for name in self.folder.names() if re.fullmatch(r"v\d+", name)
        )

    def _wrote_last(self) -> bool:
        """Return whether this instance wrote last, without listing the growing set of folders."""
        return bool(self._written) and not self.folder.has(
            _folder_name(self._written.version + 1)
        )

    def _newest(self) -> _Manifest | None:
        if self._wrote_last():
            return self._written
        for version in reversed(self._started()):
            manifest_path = f"{_folder_name(version)}/{MANIFEST}"
            if self.folder.has(manifest_path):
                return _Manifest.parse(self.folder.read_text(manifest_path))
        return None

    def _current(self) -> _Manifest:
        manifest = self._newest()
        if manifest is None:
            raise FileNotFoundError(f"no finished table at {self.folder.path}")
        return manifest


def _folder_name(version: int) -> str:
    return f"v{version:06d}"


@dataclass(frozen=True)
class Warehouse:
    """A folder of named tables."""

    spark: SparkSession
    root: str
    _tables: dict[str, Table] = field(default_factory=dict, repr=False, compare=False)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse on shared storage that lasts until the application ends."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the warehouse root."""
        return f"{self.root.rstrip('/')}/{name}"

    def table(self, name: str) -> Table:
        """Return the named table, which need not exist yet."""
        if name not in self._tables:
            self._tables[name] = Table(self.spark, self.path(name))
        return self._tables[name]

    def register_views(self, *names: str) -> None:
        """Register each table's current snapshot as a temporary view for ``spark.sql``."""
        for name in names:
            self.table(name).read().createOrReplaceTempView(name)

    def publish(self, namespace: str, *names: str) -> None:
        """Publish the tables as ``namespace.name`` views for every session on this catalog."""
        location = self.path("catalog").replace("'", "\\'")
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{location}'"
        )
        for name in names:
            self.table(name).publish(f"{namespace}.{name.rpartition('/')[2]}")
