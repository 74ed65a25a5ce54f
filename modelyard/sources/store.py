"""Store job output as numbered versions of plain Spark datasets.

::

    <root>/store_version=000002-5c1e07aa/dataset=<relation>/part-...
    <root>/published/000002.json
    <root>/runs/<digest of a run id>

Each version is written to its own directory and becomes visible only once its commit record exists in
``published``. A failure at any point therefore leaves the previous state readable, and nothing is ever
overwritten or deleted. A version can replace a subset of keys, such as one area or the routes in one
batch, so small changes need only small writes. A store assumes a single writer at a time.

Each commit record also lists the live versions, so opening a store does not replay its history. Looking up
a run's versions also avoids a full replay: each run records its starting version number before its first commit.
"""

from __future__ import annotations

import json
import logging
import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from hashlib import sha256

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import AtomicType, StructType

from modelyard.operators.frames import union_all
from modelyard.operators.joins import SaltedJoin
from modelyard.sources.filesystem import FileSystem
from modelyard.sources.formats import PARQUET, Format
from modelyard.sources.tables import create_empty_df

logger = logging.getLogger(__name__)

# Maximum number of versions that a reader of an incremental store has to merge.
MAX_LIVE_VERSIONS = 32

# Target bucket size. An incremental store hash-partitions larger versions by key.
BUCKET_BYTES = 128 << 20

# Key sets within both limits are broadcast. Larger ones use a join that salts hot keys.
MAX_BROADCAST_KEYS = 200_000
MAX_BROADCAST_KEY_BYTES = 8 << 20

_VERSION = "store_version"
_DATASET = "dataset"
_SCOPE = "scope"
_BUCKET = "key_bucket"


@dataclass(frozen=True)
class DatasetSpec:
    """Schema and storage options for one dataset in a store.

    ``partition_by`` creates partition directories and suits low-cardinality columns. ``sort_by`` sorts rows
    within each file, so Parquet statistics allow data skipping by area or model without partitioning on them.
    """

    schema: str
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    format: Format = PARQUET


@dataclass(frozen=True)
class StoreLayout:
    """The relations that are published together, and the key used to replace their rows.

    An ``incremental`` store supports an unbounded series of versions. It compacts small versions and
    buckets large ones, so a batch reads only the data it affects instead of the whole store.
    """

    name: str
    relations: Mapping[str, DatasetSpec]
    key_schema: str = "area string"
    incremental: bool = False


@dataclass(frozen=True)
class Version:
    """Commit record for a fully written version.

    Attributes:
        replaced: Relations whose earlier rows are replaced, either in full or, if ``scoped``, for a subset of keys.
        scope_size: Row count and size in bytes of the keys in scope.
        n_buckets: Number of hash buckets the rows are partitioned into by key.
        live: Live version numbers for each relation in the store as of this commit.
    """

    number: int
    folder: str
    run_id: str
    published_at: str
    rows: dict[str, int]
    size_bytes: dict[str, int]
    replaced: list[str]
    scoped: bool
    scope_size: list[int] | None = None
    n_buckets: int = 1
    live: dict[str, list[int]] | None = None


class VersionedStore:
    """Versioned storage for one :class:`StoreLayout`, rooted at ``<parent>/<layout.name>``."""

    def __init__(self, spark: SparkSession, parent: str, layout: StoreLayout) -> None:
        self.spark = spark
        self.layout = layout
        self.root = f"{parent.rstrip('/')}/{layout.name}"
        self._relations = {**layout.relations, _SCOPE: DatasetSpec(layout.key_schema)}
        self._files = FileSystem(spark, self.root)
        self._versions: dict[int, Version] = {}

    def newest(self) -> Version | None:
        """Return the latest published version, if any, using O(log n) file existence checks."""
        number, stride = max(self._versions, default=0), 1
        while self._files.exists(self._record_path(number + stride)):
            number, stride = number + stride, 2 * stride
        while stride := stride // 2:
            if self._files.exists(self._record_path(number + stride)):
                number += stride
        return self._version(number) if number else None

    def next_number(self) -> int:
        """Return the next version number."""
        return latest.number + 1 if (latest := self.newest()) else 1

    def versions(self) -> list[Version]:
        """Return the full version history, oldest first."""
        return list(map(self._version, range(1, self.next_number())))

    def version_of(self, run_id: str) -> Version | None:
        """Return the latest version published by a run, if any."""
        newest_first = map(
            self._version,
            reversed(range(self._first_number_of(run_id), self.next_number())),
        )
        return next(
            (version for version in newest_first if version.run_id == run_id), None
        )

    def live_versions(self, relation: str) -> list[Version]:
        """Return the versions that make up a relation's current state, oldest first."""
        return list(map(self._version, self._live().get(relation, [])))

    def holds(self, relation: str, key: Mapping[str, str] | None = None) -> bool:
        """Return whether the relation has been published, even if empty, optionally for a specific ``key``."""
        versions = self.live_versions(relation)
        if not key or not versions or not all(version.scoped for version in versions):
            return bool(versions)
        scopes_df = self._scan(_SCOPE, [version.folder for version in versions])
        for column, value in key.items():
            scopes_df = scopes_df.filter(col(column) == value)
        return not scopes_df.isEmpty()

    def read(self, relation: str, version_column: str | None = None) -> DataFrame:
        """Read a relation's current rows with its declared schema. The result is empty if it was never written.

        If set, ``version_column`` names an extra column holding the version number that wrote each row.
        """
        df = self._merge(relation, self.live_versions(relation))
        return (
            df.withColumnRenamed(_VERSION, version_column)
            if version_column
            else df.drop(_VERSION)
        )

    def read_version(self, relation: str, version: Version) -> DataFrame:
        """Read only the rows written by the given version."""
        return self._merge(
            relation, [version] if relation in version.rows else []
        ).drop(_VERSION)

    def newest_version_by_key(
        self, keys_df: DataFrame, versions: Sequence[Version]
    ) -> DataFrame:
        """Return each key covered by ``versions``, with the ``number`` of the latest version that covers it."""
        scopes_df = self._scan(
            _SCOPE, [version.folder for version in versions if version.scoped]
        )
        latest_unscoped = max(
            (version.number for version in versions if not version.scoped), default=None
        )
        latest_df = scopes_df.groupBy(*keys_df.columns).agg(
            F.max(_VERSION).alias("number")
        )
        versioned_df = keys_df.join(latest_df, keys_df.columns, "left").withColumn(
            "number", greatest("number", lit(latest_unscoped))
        )
        return versioned_df.filter("number IS NOT NULL")

    @contextmanager
    def new_version(
        self, run_id: str, scope: DataFrame | None = None
    ) -> Iterator[PendingVersion]:
        """Stage writes and publish them together if the block exits without an error.

        ``scope`` lists the keys whose existing rows :meth:`PendingVersion.replace` replaces, even if the
        version has no new rows for them. Without a scope, all existing rows are replaced.
        """
        with self._drafting(run_id, scope) as pending:
            yield pending
        if self.layout.incremental:
            for relation in self.newest().rows:
                self._tidy(relation, f"{run_id}-compaction")

    def publish(
        self,
        run_id: str,
        relations: Mapping[str, DataFrame],
        scope: DataFrame | None = None,
    ) -> Version:
        """Replace the given relations in a single new version."""
        with self.new_version(run_id, scope) as pending:
            pending.replace(**relations)
        return self.version_of(run_id)

    def compact(self, run_id: str, relations: Sequence[str] = ()) -> Version:
        """Publish a full snapshot of the given relations (default: all), so readers need no earlier version."""
        stored_relations = filter(self.holds, relations or self.layout.relations)
        return self.publish(
            run_id, {name: self.read(name) for name in stored_relations}
        )

    def dataset_path(self, relation: str, folder: str) -> str:
        """Return the path of a relation within the version directory ``folder``."""
        return f"{self.root}/{folder}/{_DATASET}={relation}"

    def _record_path(self, number: int) -> str:
        return f"{self.root}/published/{number:06d}.json"

    def _run_path(self, run_id: str) -> str:
        return f"{self.root}/runs/{sha256(run_id.encode()).hexdigest()}"

    def _noted_start(self, run_id: str) -> int | None:
        path = self._run_path(run_id)
        return int(self._files.read_text(path)) if self._files.exists(path) else None

    def _first_number_of(self, run_id: str) -> int:
        """Return a lower bound on a run's version numbers, or 1 if the store predates run start markers."""
        if self.newest() and self._noted_start(self._version(1).run_id) == 1:
            return self._noted_start(run_id) or self.next_number()
        return 1

    def _version(self, number: int) -> Version:
        if number not in self._versions:
            self._versions[number] = Version(
                **json.loads(self._files.read_text(self._record_path(number)))
            )
        return self._versions[number]

    def _live(self) -> dict[str, list[int]]:
        """Return the live versions from the latest commit record, replaying history if a legacy record omits them."""
        if (latest := self.newest()) and latest.live is not None:
            return latest.live
        live: dict[str, list[int]] = {}
        for version in self.versions():
            live = _active_versions_after_publish(live, version)
        return live

    @contextmanager
    def _drafting(
        self,
        run_id: str,
        scope: DataFrame | None,
        n_buckets: int = 1,
        compacted: Sequence[Version] = (),
    ) -> Iterator[PendingVersion]:
        with ThreadPoolExecutor(len(self._relations)) as pool:
            pending = PendingVersion(self, self.next_number(), pool, scope, n_buckets)
            yield pending
            version = pending.finish(run_id)
        record = {
            **asdict(version),
            "live": _active_versions_after_publish(self._live(), version, compacted),
        }
        if not self._files.exists(self._run_path(run_id)):
            self._files.write_text(self._run_path(run_id), str(version.number))
        self._files.write_text(self._record_path(version.number), json.dumps(record))
        logger.info(
            "Published %s version %d with rows %s",
            self.layout.name,
            version.number,
            version.rows,
        )

    def _tidy(self, relation: str, run_id: str) -> None:
        """Compact the latest versions if too many are live, or rewrite only the last one if it needs bucketing.

        A version is compacted once the combined size of later versions reaches its own. Sizes therefore decrease
        geometrically, and each row is rewritten O(log n) times regardless of how small the batches are.
        """
        live = self.live_versions(relation)
        sizes = [version.size_bytes[relation] for version in live]
        if len(live) > MAX_LIVE_VERSIONS:
            start = next(
                (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
                len(live) - 2,
            )
        elif self._n_buckets(relation, sizes[-1]) > 1:
            start = len(live) - 1
        else:
            return
        to_compact = live[start:]
        n_buckets = self._n_buckets(relation, sum(sizes[start:]))
        patch_folders = [
            version.folder
            for version in to_compact
            if start and relation in version.replaced
        ]
        scope = (
            self._scan(_SCOPE, patch_folders).drop(_VERSION).distinct()
            if patch_folders
            else None
        )
        with self._drafting(run_id, scope, n_buckets, to_compact) as pending:
            (pending.replace if patch_folders else pending.append)(
                **{relation: self._merge(relation, to_compact)}
            )

    def _n_buckets(self, relation: str, size_bytes: int) -> int:
        """Return the bucket count, a power of two. Partitioned relations are read by partition and not bucketed."""
        if self._relations[relation].partition_by or size_bytes <= BUCKET_BYTES:
            return 1
        return 2 ** math.ceil(math.log2(size_bytes / BUCKET_BYTES))

    def _bucket(self, n_buckets: int) -> Column:
        """Return the key's bucket ID, offset by ``n_buckets`` so IDs do not collide across bucket counts."""
        return (
            pmod(
                xxhash64(*StructType.fromDDL(self.layout.key_schema).names),
                lit(n_buckets),
            )
            + n_buckets
        )

    def _merge(
        self, relation: str, versions: Sequence[Version], near: DataFrame | None = None
    ) -> DataFrame:
        """Merge versions, dropping superseded rows. If ``near`` is given, prune to the buckets of its keys."""
        dfs = [
            self._scan(
                relation,
                [version.folder for version in versions if version.n_buckets == 1],
            )
        ]
        if bucketed := [version for version in versions if version.n_buckets > 1]:
            df = self._scan(
                relation, [version.folder for version in bucketed], bucketed=True
            )
            if near is not None:
                key_buckets = array(
                    *map(self._bucket, {version.n_buckets for version in bucketed})
                )
                matching_buckets = (
                    near.select(explode(key_buckets)).distinct().collect()
                )
                df = df.filter(
                    col(_BUCKET).isin([bucket for (bucket,) in matching_buckets])
                )
            dfs.append(df.drop(_BUCKET))
        df = union_all(dfs)
        if patches := [
            version for version in versions[1:] if relation in version.replaced
        ]:
            scopes_df = self._scan(_SCOPE, [version.folder for version in patches])
            latest_df = scopes_df.groupBy(*scopes_df.drop(_VERSION).columns).agg(
                F.max(_VERSION).alias("replaced_in")
            )
            joined_df = self._join_keys(
                df, latest_df, [version.scope_size for version in patches], "left"
            )
            return joined_df.filter(
                f"replaced_in IS NULL OR replaced_in <= {_VERSION}"
            ).select(*df.columns)
        return df

    def _join_keys(
        self,
        df: DataFrame,
        keys_df: DataFrame,
        scope_sizes: Sequence[Sequence[int] | None],
        how: str,
    ) -> DataFrame:
        """Join potentially skewed rows to scope keys, choosing a broadcast or salted join from ``scope_sizes``."""
        key_columns = StructType.fromDDL(self.layout.key_schema).names
        n_keys, n_bytes = map(
            sum, zip(*(size or (math.inf, math.inf) for size in scope_sizes))
        )
        if n_keys <= MAX_BROADCAST_KEYS and n_bytes <= MAX_BROADCAST_KEY_BYTES:
            return df.join(broadcast(keys_df), key_columns, how)
        atomic_columns = (
            field.name for field in df.schema if isinstance(field.dataType, AtomicType)
        )
        hashed_df = df.withColumn("_spread", xxhash64(*atomic_columns))
        return (
            SaltedJoin.fitted_to(df, key_columns, "_spread")
            .lookup(hashed_df, keys_df, how)
            .drop("_spread")
        )

    def _scan(
        self, relation: str, folders: Sequence[str], bucketed: bool = False
    ) -> DataFrame:
        spec = self._relations[relation]
        schema = f"{spec.schema}, {_BUCKET} bigint" if bucketed else spec.schema
        if not folders:
            return create_empty_df(self.spark, f"{schema}, {_VERSION} int")
        reader = spec.format.reader(
            self.spark, f"{schema}, {_VERSION} string, {_DATASET} string"
        )
        df = reader.load(
            [self.dataset_path(relation, folder) for folder in folders],
            basePath=self.root,
        )
        columns = StructType.fromDDL(schema).names
        return df.selectExpr(
            *columns, f"int(substring_index({_VERSION}, '-', 1)) AS {_VERSION}"
        )

    def _write(
        self, relation: str, folder: str, df: DataFrame, n_buckets: int
    ) -> tuple[int, int]:
        """Write one dataset and return its row count and size in bytes."""
        spec = self._relations[relation]
        schema = StructType.fromDDL(spec.schema)
        partition_by = spec.partition_by
        df = df.selectExpr(*schema.names).to(schema)
        if n_buckets > 1 and relation != _SCOPE:
            df = df.withColumn(_BUCKET, self._bucket(n_buckets)).hint(
                "rebalance", _BUCKET
            )
            partition_by = (_BUCKET,)
        if spec.sort_by:
            df = df.sortWithinPartitions(*partition_by, *spec.sort_by)
        observation = Observation()
        path = self.dataset_path(relation, folder)
        spec.format.write(
            df.observe(observation, expr("count(*) AS n_rows")), path, partition_by
        )
        return observation.get["n_rows"], self._files.size(path)


def _active_versions_after_publish(
    live: Mapping[str, list[int]], version: Version, compacted: Sequence[Version] = ()
) -> dict[str, list[int]]:
    """Return each relation's live version numbers after ``version`` is published in place of ``compacted``."""
    compacted_numbers = {old_version.number for old_version in compacted}
    updated_live = dict(live)
    for relation in version.rows:
        previous = (
            []
            if relation in version.replaced and not version.scoped
            else live.get(relation, [])
        )
        updated_live[relation] = [
            *(number for number in previous if number not in compacted_numbers),
            version.number,
        ]
    return updated_live


class PendingVersion:
    """An uncommitted version whose writes run as concurrent Spark jobs."""

    def __init__(
        self,
        store: VersionedStore,
        number: int,
        pool: ThreadPoolExecutor,
        scope: DataFrame | None,
        n_buckets: int,
    ) -> None:
        self._store = store
        self._number = number
        self._folder = f"{_VERSION}={number:06d}-{uuid.uuid4().hex[:8]}"
        self._pool = pool
        self._n_buckets = n_buckets
        self._writes: dict[str, Future[tuple[int, int]]] = {}
        self._replaced: list[str] = []
        if scope is not None:
            self.append(**{_SCOPE: scope})

    def append(self, **relations: DataFrame) -> None:
        """Append rows to the given relations."""
        for name, df in relations.items():
            write = inheritable_thread_target(df.sparkSession)(self._store._write)
            self._writes[name] = self._pool.submit(
                write, name, self._folder, df, self._n_buckets
            )

    def replace(self, **relations: DataFrame) -> None:
        """Replace the given relations' existing rows within this version's scope."""
        self._replaced.extend(relations)
        self.append(**relations)

    def read(self, relation: str) -> DataFrame:
        """Read back the rows staged for a relation, so others can be derived without recomputing it."""
        self._writes[relation].result()
        return self._store._scan(relation, [self._folder]).drop(_VERSION)

    def path(self, relation: str) -> str:
        """Return this version's output path for a relation."""
        return self._store.dataset_path(relation, self._folder)

    def stored(self, relation: str) -> DataFrame:
        """Read a relation's published rows for the keys in this version's scope, scanning only their buckets."""
        if not self._store.holds(relation):
            return self._store.read(relation)
        store, scope = self._store, self.read(_SCOPE)
        df = store._merge(relation, store.live_versions(relation), near=scope).drop(
            _VERSION
        )
        return store._join_keys(
            df, scope, [self._writes[_SCOPE].result()], "left_semi"
        ).select(*df.columns)

    def finish(self, run_id: str) -> Version:
        """Wait for all writes to complete and return the version's metadata."""
        write_stats = {name: future.result() for name, future in self._writes.items()}
        scope_size = write_stats.pop(_SCOPE, None)
        return Version(
            number=self._number,
            folder=self._folder,
            run_id=run_id,
            published_at=datetime.now(timezone.utc).replace(tzinfo=None).isoformat(),
            rows={name: n_rows for name, (n_rows, _) in write_stats.items()},
            size_bytes={name: size for name, (_, size) in write_stats.items()},
            replaced=self._replaced,
            scoped=scope_size is not None,
            scope_size=scope_size and list(scope_size),
            n_buckets=self._n_buckets,
        )
