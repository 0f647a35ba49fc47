"""The star-schema warehouse: Parquet tables under one root folder.

Parquet has no primary keys and no ``MERGE``, so uniqueness is kept by the
writer: every append is a left-anti join of the batch against the target's key
column (only that column is read), and the first write of a key wins. Loads run
in a fixed order so that a replay repairs a crash at any step:

1. quarantine the rejects (keyed, so a replay adds nothing);
2. freeze the batch's *new* incidents (those whose key the fact lacks) into a
   staging table in the shared checkpoint folder, which also cuts lineage;
3. append each dimension from the staged incidents, skipping existing keys;
4. append the fact **last**.

A crash before step 4 leaves the fact unchanged, so re-running the same batch
stages the same incidents again; dimension keys already written are skipped.
Readers may see dimension rows before their fact rows, never the reverse.
There must be one writer per warehouse at a time.

Tables that only grow are appended to. Jobs that change rows (corrections,
compaction) write whole new copies beside the old ones, and a single marker file
makes all of them current at once (:meth:`Warehouse.replace`). Old copies stay, so
queries that still read them finish; remove them when none does.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashstar import schemas as S
from crashstar.functions.frames import empty_frame
from crashstar.operators import star
from crashstar.operators.dedup import keep_first
from crashstar.session import checkpoint_dir


@dataclass(frozen=True)
class TableSpec:
    schema: T.StructType
    key: tuple[str, ...]


#: When a quarantined row was found to be loadable after all.
REPAIRED_AT = "repaired_at"
TRAFFIC_QUARANTINE_SCHEMA = S.with_reason(S.COLLISION_RECORDS_SCHEMA)
QUARANTINE_SCHEMA = T.StructType([*TRAFFIC_QUARANTINE_SCHEMA.fields, T.StructField(REPAIRED_AT, T.TimestampNTZType())])
FEED_QUARANTINE_SCHEMA = S.with_reason(
    T.StructType([T.StructField("page_id", T.LongType()), T.StructField("position", T.IntegerType())] + S.RAW_SCHEMA.fields)
)
TOPIC_QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)
FAILED_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("poll_id", T.LongType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("problem", T.StringType()),
    ]
)
PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("increment", T.LongType()),
        T.StructField("first_poll", T.LongType()),
        T.StructField("last_poll", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

PROCESSED_PAGES_SCHEMA = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("quarter_start", T.DateType())])
LOAD_LOG_SCHEMA = T.StructType(
    [T.StructField("quarter_start", T.DateType())]
    + [T.StructField(n, T.LongType()) for n in ("pages", "failed_pages", "records", "rejected", "new_incidents")]
)

TABLES: dict[str, TableSpec] = {
    "fact_incidents": TableSpec(S.FACT_SCHEMA, ("incident_id",)),
    "dim_date": TableSpec(S.DIM_DATE_SCHEMA, ("date_id",)),
    "dim_location": TableSpec(S.DIM_LOCATION_SCHEMA, ("location_id",)),
    "dim_vehicle": TableSpec(S.DIM_VEHICLE_SCHEMA, ("vehicle_id",)),
    "dim_contributing_factor": TableSpec(S.DIM_FACTOR_SCHEMA, ("factor_id",)),
    "traffic_incidents": TableSpec(S.TRAFFIC_INCIDENTS_SCHEMA, ("id",)),
    # Pages and topic messages are quarantined by their place. Landed records have
    # none: their poll only narrows down which held rows to compare.
    "quarantine": TableSpec(QUARANTINE_SCHEMA, ("poll_id",)),
    "traffic_quarantine": TableSpec(TRAFFIC_QUARANTINE_SCHEMA, ("poll_id",)),
    "feed_quarantine": TableSpec(FEED_QUARANTINE_SCHEMA, ("page_id", "position")),
    "topic_quarantine": TableSpec(TOPIC_QUARANTINE_SCHEMA, ("partition", "offset")),
    "landed_pages": TableSpec(S.FEED_PAGES_SCHEMA, ("page_id",)),
    "failed_pages": TableSpec(FAILED_PAGES_SCHEMA, ("page_id",)),
    "load_progress": TableSpec(PROGRESS_SCHEMA, ("increment",)),
    "processed_pages": TableSpec(PROCESSED_PAGES_SCHEMA, ("page_id",)),
    "load_log": TableSpec(LOAD_LOG_SCHEMA, ("quarter_start",)),
}

#: Most bytes of the tables are hexadecimal keys, which Spark's default codec hardly compresses.
CODEC = "zstd"
#: Incidents up to which a batch may be sent to every worker to be compared with a table.
SMALL_BATCH = 50_000

STAR_TABLES = ["dim_date", "dim_location", "dim_vehicle", "dim_contributing_factor", "fact_incidents"]


class Warehouse:
    """Tables of one warehouse rooted at ``root`` (any Hadoop file system URI)."""

    def __init__(self, spark: SparkSession, root: str, staging_root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._staging_root = staging_root
        self._made: list[str] = []
        self._large_batch = False

    # Files -----------------------------------------------------------------------

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf), p

    def path_exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def _delete_own(self, path: str) -> None:
        # Only folders this object created in this run are ever removed.
        if path in self._made:
            fs, p = self._fs(path)
            fs.delete(p, True)
            self._made.remove(path)

    def path(self, name: str) -> str:
        """The folder with the current copy of table ``name``."""
        versions = [version for version, names in self._versions() if name in names]
        return f"{self.root}/{name}.{max(versions)}" if versions else f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self.path_exists(self.path(name))

    def data_files(self, name: str) -> tuple[int, int]:
        """(number, bytes) of the files that hold table ``name``."""
        fs, pattern = self._fs(f"{self.path(name)}/part-*")
        sizes = [found.getLen() for found in fs.globStatus(pattern) or []]
        return len(sizes), sum(sizes)

    # Replaced tables -----------------------------------------------------------------

    def _versions(self) -> list[tuple[str, list[str]]]:
        """(version, its tables) of every replacement. The marker files' names hold both."""
        fs, pattern = self._fs(f"{self.root}/_versions/*")
        names = [found.getPath().getName() for found in fs.globStatus(pattern) or []]
        return [(version, tables.split("+")) for version, _, tables in (n.partition("=") for n in names)]

    def replace(self, tables: dict[str, DataFrame]) -> None:
        """Make each frame the content of the table it is named after, all at the same moment.

        A crash before that moment leaves every table as it was. Frames may read
        the tables they replace.
        """
        if not tables:
            return
        last = max((version for version, _ in self._versions()), default="0")
        version = f"{int(last.split('-')[0]) + 1:06d}-{uuid.uuid4().hex[:8]}"
        for name, df in tables.items():
            df.select(*TABLES[name].schema.fieldNames()).write.option("compression", CODEC).parquet(f"{self.root}/{name}.{version}")
        fs, marker = self._fs(f"{self.root}/_versions/{version}={'+'.join(tables)}")
        fs.create(marker, False).close()

    # Tables ------------------------------------------------------------------------

    def create(self) -> None:
        """Create those of the star's and the flat table that are missing, empty."""
        for name in [*STAR_TABLES, "traffic_incidents"]:
            if not self.exists(name):
                empty_frame(self.spark, TABLES[name].schema).write.option("compression", CODEC).mode("append").parquet(self.path(name))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        spec_schema = schema or TABLES[name].schema
        if not self.exists(name):
            return empty_frame(self.spark, spec_schema)
        return self.spark.read.schema(spec_schema).parquet(self.path(name))

    def append_new(
        self, name: str, batch: DataFrame, key: tuple[str, ...] | None = None, returning: bool = False
    ) -> DataFrame | None:
        """Append the rows of ``batch`` whose key ``name`` does not hold yet.

        ``batch`` must already be unique on the key (builders guarantee it;
        ``append_first`` makes it so). Rows with a null key part are never
        written. With ``returning`` the appended rows are staged first and returned.
        """
        spec = TABLES[name]
        key = key or spec.key
        rows = batch.select(*spec.schema.fieldNames())
        for k in key:
            rows = rows.where(F.col(k).isNotNull())
        rows = self._without_held(name, rows, list(key))
        rows = rows.select(*spec.schema.fieldNames())
        if not returning:
            rows.write.option("compression", CODEC).mode("append").parquet(self.path(name))
            return None
        staged, _ = self.stage(rows, f"append-{name}")
        staged.write.option("compression", CODEC).mode("append").parquet(self.path(name))
        return staged

    def _without_held(self, name: str, rows: DataFrame, key: list[str]) -> DataFrame:
        """``rows`` whose key ``name`` lacks.

        The keys already held are found first, by a semi-join whose small side is
        the batch. So a small batch is sent to the target's key column, which
        is neither shuffled nor sorted however large it has grown.

        Spark guesses a batch's size from its compressed files, and would send
        millions of keys through the driver. The keys of a large batch are shuffled
        instead, and those found are staged, so that their true number is known:
        many of them are shuffled too.
        """
        if not self.exists(name):
            return rows
        keys = rows.select(*key)
        held = self.read(name).select(*key).join(keys.hint("merge") if self._large_batch else keys, key, "left_semi")
        if self._large_batch:
            held, _ = self.stage(held, f"held-{name}")
            if held.count() > SMALL_BATCH:
                held = held.hint("merge")
        return rows.join(held, key, "left_anti")

    def append_rejects(self, name: str, rejects: DataFrame) -> None:
        """Quarantine rejected records of landed polls.

        Rows that ``name`` already holds for these polls are not added again, so a
        reload adds nothing; later rejects of a known poll and equal rows are kept.
        """
        rejects = rejects.select(*TRAFFIC_QUARANTINE_SCHEMA.fieldNames())
        if not self.exists(name):
            rejects.write.option("compression", CODEC).mode("append").parquet(self.path(name))
            return
        staged, path = self.stage(rejects, f"rejects-{name}")
        held = self.read(name).join(staged.select("poll_id").distinct(), "poll_id", "left_semi")
        staged.exceptAll(held.select(*staged.columns)).write.option("compression", CODEC).mode("append").parquet(self.path(name))
        self.release(path)

    def append_first(self, name: str, batch: DataFrame, order: list[str]) -> DataFrame:
        """Append a batch that may repeat keys: per key the first row by ``order`` wins.

        Keys the table already holds are skipped. Returns the rows appended. Keys are
        compared before whole rows are, so a repeated append reads nothing but keys.
        """
        spec = TABLES[name]
        key = list(spec.key)
        keys, keys_path = self.stage(batch.select(*key).dropna().distinct(), f"keys-{name}")
        with self._sized_for(keys):
            new, new_path = self.stage(self._without_held(name, keys, key), f"new-{name}")
        n = new.count()
        firsts = keep_first(batch, key, order).join(new.hint("merge") if n > SMALL_BATCH else new, key, "left_semi")
        rows = firsts.select(*spec.schema.fieldNames()) if n else empty_frame(self.spark, spec.schema)
        appended, _ = self.stage(rows, f"append-{name}")
        appended.write.option("compression", CODEC).mode("append").parquet(self.path(name))
        self.release(keys_path)
        self.release(new_path)
        return appended

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace a derived table (a view) with ``df``."""
        df.write.option("compression", CODEC).mode("overwrite").parquet(self.path(name))

    def read_derived(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    # Staging ---------------------------------------------------------------------

    @property
    def staging_root(self) -> str:
        if self._staging_root is None:
            self._staging_root = f"{checkpoint_dir(self.spark)}/crashstar-staging"
        return self._staging_root

    def stage(self, df: DataFrame, label: str) -> tuple[DataFrame, str]:
        """Write ``df`` to a new staging folder and read it back (cuts lineage)."""
        path = f"{self.staging_root}/{label}-{uuid.uuid4().hex[:12]}"
        self._made.append(path)
        df.write.option("compression", CODEC).mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path), path

    def _complete(self, path: str) -> list[str]:
        fs, pattern = self._fs(f"{path}/*/_SUCCESS")
        return sorted(found.getPath().getParent().toString() for found in fs.globStatus(pattern) or [])

    def frozen(self, path: str) -> bool:
        """Whether :meth:`stage_once` has completed a copy below ``path``."""
        return bool(self._complete(path))

    def stage_once(self, df: DataFrame, path: str) -> DataFrame:
        """Stage ``df`` below ``path`` unless a complete copy is already there.

        Used for replays: a micro-batch re-run after a crash reuses the set it
        froze the first time instead of recomputing it against tables it has
        since changed.
        """
        complete = self._complete(path)
        if complete:
            return self.spark.read.schema(df.schema).parquet(complete[0])
        # An attempt that a crash cut short stays where it is; this one gets its own folder.
        attempt = f"{path}/{uuid.uuid4().hex[:12]}"
        self._made.append(attempt)
        df.write.option("compression", CODEC).mode("errorifexists").parquet(attempt)
        return self.spark.read.schema(df.schema).parquet(attempt)

    def release(self, path: str) -> None:
        """Remove the staging folders at or below ``path`` that were made in this run."""
        for made in [m for m in self._made if m == path or m.startswith(f"{path}/")]:
            self._delete_own(made)

    # Loading ----------------------------------------------------------------------

    def new_incidents(self, incidents: DataFrame) -> DataFrame:
        """Incidents whose key the fact does not hold yet."""
        return self._without_held("fact_incidents", incidents, ["incident_id"])

    def freeze_new(self, incidents: DataFrame, path: str) -> DataFrame:
        """The new ones of ``incidents``, the same ones again if a crashed run froze them below ``path``."""
        if self.exists("fact_incidents") and not self.frozen(f"{path}/new"):
            incidents = self.stage_once(incidents, f"{path}/batch")
            with self._sized_for(incidents):
                return self.stage_once(self.new_incidents(incidents), f"{path}/new")
        return self.stage_once(self.new_incidents(incidents), f"{path}/new")

    @contextmanager
    def _sized_for(self, staged: DataFrame) -> Iterator[None]:
        """Tables are compared with the incidents of ``staged`` in a way that suits their number."""
        self._large_batch = staged.count() > SMALL_BATCH
        try:
            yield
        finally:
            self._large_batch = False

    def load_staged(self, staged: DataFrame) -> None:
        """Append the four dimensions, then the fact, from staged new incidents.

        The dimension appends are independent Spark jobs submitted together, so
        small batches keep the cluster busy; the fact is written only after all
        of them have committed.
        """
        dims = {
            "dim_date": star.dim_date(staged),
            "dim_location": star.dim_location(staged),
            "dim_vehicle": star.dim_vehicle(staged),
            "dim_contributing_factor": star.dim_contributing_factor(staged),
        }
        with self._sized_for(staged):
            with ThreadPoolExecutor(max_workers=len(dims)) as pool:
                for done in [pool.submit(self.append_new, name, df) for name, df in dims.items()]:
                    done.result()
            self.append_new("fact_incidents", star.fact_incidents(staged))

    def load_incidents(self, incidents: DataFrame, label: str = "incidents", keep: bool = False) -> DataFrame | None:
        """Load one row per incident_id: stage the new ones, then dimensions, then fact.

        The batch is computed once and staged before it is compared with the fact.
        With ``keep`` the staged new incidents stay and are returned.
        """
        path = f"{self.staging_root}/{label}-{uuid.uuid4().hex[:12]}"
        fresh = self.freeze_new(incidents, path)
        self.load_staged(fresh)
        if keep:
            return fresh
        self.release(path)
        return None

    # Readers ------------------------------------------------------------------------

    def fact(self) -> DataFrame:
        return self.read("fact_incidents")

    def dims(self) -> dict[str, DataFrame]:
        return {n: self.read(n) for n in STAR_TABLES if n != "fact_incidents"}
