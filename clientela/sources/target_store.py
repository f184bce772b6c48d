"""Versioned store of campaign targets.

Targets are replaced one ``(account, campaign)`` scope at a time. Each commit
holds the whole new content of the scopes that it replaces, and nothing else:

    {root}/seed/campaignType=<c>/...               what the store started from
    {root}/slices/<c>/v=<n>-<unique>/targets/...   rows of the replaced scopes
    {root}/slices/<c>/v=<n>-<unique>/scopes/...    those scopes and their row counts
    {root}/packs/p=<n>-<unique>/...                what clean-up kept of other folders

A commit counts once its ``scopes`` table has Spark's ``_SUCCESS`` marker, so a
write that stops part way is never read. The current targets of a scope are
those of its latest commit, or of the seed. Every commit has a folder of its
own and depends on no earlier rows, so publishers that overlap cannot lose or
bring back each other's targets: a scope that both replace holds all of one
audience, that of the later commit.

``clean_up`` removes superseded versions. Folders that hold both superseded and
current versions are first copied, without the former, to a pack that names the
folders it replaces. From the moment that list is complete, readers take the
pack instead of them, so a stop at any point leaves every current target
readable. Only then are the replaced folders deleted.
"""

from __future__ import annotations

import datetime
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientela import schemas
from clientela.operators.sizing import broadcast_if_small
from clientela.session import materialize
from clientela.sources import fs

_SAFE = re.compile(r"^[A-Za-z0-9_.-]+$")
_SCOPES = (
    T.StructType().add("account_id", T.StringType()).add("campaignType", T.StringType())
    .add("n_targets", T.LongType()).add("committed_at", T.TimestampNTZType())
)
_SCOPE = ["account_id", "campaignType"]
_CLEANED = "account_id string, campaignType string, n_cleaned int"
_COLUMNS = [f.name for f in schemas.TARGETS.fields]


def _encode(campaign: str) -> str:
    if _SAFE.match(campaign) and not campaign.startswith("x-"):
        return campaign
    return "x-" + campaign.encode("utf-8").hex()


def encode_name(campaign: str) -> str:
    """A folder-safe form of a campaign name."""
    return _encode(campaign)


class TargetStore:
    """Campaign targets, as commits that each replace some scopes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Folders that this object wrote and is done with; it deletes no others.
        self._written: set[str] = set()

    def _exists(self, path: str) -> bool:
        return fs.exists(self.spark, path)

    def _children(self, path: str) -> list[str]:
        return fs.child_dirs(self.spark, path)

    def _commit_names(self, campaign: str | None = None) -> list[str]:
        """Folders of all commits below the store's root, finished or not, of one campaign or all."""
        names = self._children(f"{self.root}/slices") if campaign is None else [_encode(campaign)]
        return [f"slices/{name}/{v}" for name in names for v in self._children(f"{self.root}/slices/{name}") if v.startswith("v=")]

    def _replaced(self, packs: list[str]) -> set[str]:
        """Folders that finished packs stand for."""
        if not packs:
            return set()
        return {r[0] for r in self.spark.read.schema("folder string").parquet(*(f"{self.root}/{p}/replaces" for p in packs)).collect()}

    def _parts(self, campaign: str | None = None) -> list[str]:
        """The folders that make up the table: the seed, finished commits and packs, without those that a pack replaces."""
        # Commits are listed before packs: what clean-up deletes in between is then known to be replaced.
        commits = self._commit_names(campaign)
        packs = [p for p in self._packs() if fs.is_committed(self.spark, f"{self.root}/{p}/replaces")]
        gone = self._replaced(packs)
        return [p for p in [*self._seed(), *packs] if p not in gone] + [
            c for c in commits if c not in gone and fs.is_committed(self.spark, f"{self.root}/{c}/scopes")
        ]

    def _seed(self) -> list[str]:
        return ["seed"] if self._exists(f"{self.root}/seed") else []

    def _packs(self) -> list[str]:
        return [f"packs/{p}" for p in self._children(f"{self.root}/packs")]

    def staging_path(self, name: str) -> str:
        """A new folder for rows a job stages before committing them."""
        return f"{self.root}/staging/{_encode(name)}-{uuid.uuid4().hex[:12]}"

    def new_run_dir(self) -> str:
        """A new folder for one run's record: accounts, counts and report."""
        stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S.%f")
        return f"{self.root}/runs/{stamp}-{uuid.uuid4().hex[:8]}"

    def end_run(self, run_dir: str) -> None:
        """The run of ``run_dir`` is over; clean-up may delete its record."""
        self._written.add(run_dir)

    def discard(self, path: str) -> None:
        """Remove a staging folder this process created, once nothing reads it."""
        if path.startswith(f"{self.root}/staging/") and fs.exists(self.spark, path):
            fs.delete_tree(self.spark, path)

    def new_commit_path(self, campaign: str) -> str:
        """A new folder that comes after all commits of the campaign so far."""
        numbers = [int(c.rpartition("/v=")[2][:8]) for c in self._commit_names(campaign)]
        packs = [p for p in self._parts(campaign) if p.startswith("packs/")]
        if packs:
            last = self._scopes(packs).where((F.col("campaignType") == F.lit(campaign)) & (F.col("version") != "")).agg(F.max("version")).first()[0]
            numbers.append(int(last[:8]) if last else 0)
        return f"{self.root}/slices/{_encode(campaign)}/v={max(numbers, default=0) + 1:08d}-{uuid.uuid4().hex[:12]}"

    # -- public API ----------------------------------------------------------
    @classmethod
    def create(cls, spark: SparkSession, root: str, initial: DataFrame | None = None) -> "TargetStore":
        """A new store at ``root`` holding ``initial`` (or nothing)."""
        store = cls(spark, root)
        if initial is None:
            initial = spark.createDataFrame([], schemas.TARGETS)
        (
            initial.select(*_COLUMNS)
            .write.mode("errorifexists")
            .partitionBy("campaignType")
            .parquet(f"{store.root}/seed")
        )
        store._written.add(f"{store.root}/seed")
        return store

    def _rows(self, parts: list[str]) -> DataFrame:
        """The targets of ``parts``, with each row's ``version`` (empty for those of the seed)."""
        rows = self.spark.createDataFrame([], schemas.TARGETS).withColumn("version", F.lit(""))
        in_path = F.regexp_extract(F.col("_metadata.file_path"), "/v=([^/]+)/", 1)
        for kind, part, version in (("seed", "", F.lit("")), ("slices/", "/targets", in_path), ("packs/", "/targets", F.col("version"))):
            paths = [f"{self.root}/{p}{part}" for p in parts if p.startswith(kind)]
            if paths:
                schema = schemas.TARGETS if kind != "packs/" else T.StructType([*schemas.TARGETS.fields, T.StructField("version", T.StringType())])
                rows = rows.unionByName(self.spark.read.schema(schema).parquet(*paths).select(*_COLUMNS, version.alias("version")))
        return rows

    def _scopes(self, parts: list[str]) -> DataFrame:
        """The versions that ``parts`` hold: scope, row count, time, ``version`` and ``folder``."""
        folder = lambda kind: F.regexp_extract(F.col("_metadata.file_path"), f"/({kind}[^/]*(?:/v=[^/]+)?)/scopes/", 1)
        found = self._rows([p for p in parts if p == "seed"]).groupBy(*_SCOPE).agg(F.count(F.lit(1)).alias("n_targets")).select(
            *_SCOPE, "n_targets", F.lit(None).cast("timestamp_ntz").alias("committed_at"), F.lit("").alias("version"),
            F.lit("seed").alias("folder"),
        )
        commits = [f"{self.root}/{p}/scopes" for p in parts if p.startswith("slices/")]
        if commits:
            rows = self.spark.read.schema(_SCOPES).parquet(*commits).select("*", folder("slices/").alias("folder"))
            found = found.unionByName(rows.withColumn("version", F.substring_index("folder", "/v=", -1)))
        packs = [f"{self.root}/{p}/scopes" for p in parts if p.startswith("packs/")]
        if packs:
            schema = T.StructType([*_SCOPES.fields, T.StructField("version", T.StringType())])
            found = found.unionByName(self.spark.read.schema(schema).parquet(*packs).select("*", folder("packs/").alias("folder")))
        return found

    def read(self, campaign: str | None = None) -> DataFrame:
        """The current targets table, or one campaign's part of it."""
        parts = self._parts(campaign)
        of_campaign = F.lit(True) if campaign is None else F.col("campaignType") == F.lit(campaign)
        seed = self._rows([p for p in parts if p == "seed"]).where(of_campaign)
        later = [p for p in parts if p != "seed"]
        if not later:
            return seed.select(*_COLUMNS)
        latest = self._scopes(later).where(of_campaign).groupBy(*_SCOPE).agg(F.max_by(F.struct("version", "folder"), "version").alias("last")).select(*_SCOPE, "last.*")
        # Folders of which every scope has been replaced since are not read.
        current = {r["folder"] for r in latest.select("folder").distinct().collect()}
        targets = self._rows([p for p in later if p in current])
        latest = broadcast_if_small(latest.drop("folder"))
        kept = seed.join(latest, _SCOPE, "left_anti").select(*_COLUMNS)
        return kept.unionByName(targets.join(latest, [*_SCOPE, "version"], "left_semi").select(*_COLUMNS))

    def _versions(self) -> DataFrame:
        """All versions of all scopes, with their ``number`` within the scope and their ``place`` from the newest."""
        scope = Window.partitionBy(*_SCOPE)
        rows = self._scopes(self._parts())
        packs = [p for p in self._packs() if fs.is_committed(self.spark, f"{self.root}/{p}/replaces")]
        number, place = F.row_number().over(scope.orderBy("version")), F.row_number().over(scope.orderBy(F.desc("version")))
        if packs:
            # Versions that were cleaned up still count. The latest pack knows all of them.
            cleaned = self.spark.read.schema(_CLEANED).parquet(f"{self.root}/{max(packs)}/cleaned")
            rows, number = rows.join(cleaned, _SCOPE, "left"), number + F.coalesce("n_cleaned", F.lit(0))
        return rows.withColumns({"number": number, "place": place}).drop("n_cleaned")

    def history(self) -> DataFrame:
        """``(account_id, campaignType, version, committed_at, n_targets, is_current)`` of all versions.

        Versions count from 1 within each scope and keep their number when
        earlier ones are cleaned up. Those of the seed have no ``committed_at``.
        """
        return self._versions().select(
            *_SCOPE, F.col("number").alias("version"), "committed_at", "n_targets", (F.col("place") == 1).alias("is_current")
        )

    def clean_up(self, keep: int = 1) -> DataFrame:
        """Remove all but the ``keep`` newest versions of every scope, and what ended runs left behind.

        Returns per scope ``(account_id, campaignType, removed_versions,
        removed_targets, kept_versions, kept_targets)``. Publishers and readers
        may go on meanwhile; a table read before must be read anew. Run one
        clean-up at a time.

        Only folders that this object wrote are deleted. Superseded folders of
        earlier processes no longer belong to the table; ``unused_folders``
        lists them.
        """
        if keep < 1:
            raise ValueError("keep must be at least 1")
        versions = materialize(
            self._versions().withColumn("removed", F.col("place") > keep), f"{self.root}/cleanups/{uuid.uuid4().hex}"
        )
        crowded = sorted(r[0] for r in versions.where("removed").select("folder").distinct().collect())
        if crowded:
            self._pack(versions, crowded)
        runs = sorted(p for p in self._written if p.startswith(f"{self.root}/runs/"))
        for path in {f"{self.root}/{p}" for p in self.unused_folders()} & self._written | set(runs[:-keep]):
            fs.delete_tree(self.spark, path)
            self._written.discard(path)
        count = lambda condition, value: F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).cast("long")
        gone = F.col("removed")
        return versions.groupBy(*_SCOPE).agg(
            count(gone, 1).alias("removed_versions"), count(gone, F.col("n_targets")).alias("removed_targets"),
            count(~gone, 1).alias("kept_versions"), count(~gone, F.col("n_targets")).alias("kept_targets"),
        )

    def _pack(self, versions: DataFrame, folders: list[str]) -> None:
        """Copy those of ``versions`` in ``folders`` that are not ``removed`` to a pack that replaces the folders."""
        older = self._packs()
        name = f"packs/p={max((int(p[8:16]) for p in older), default=0) + 1:08d}-{uuid.uuid4().hex[:12]}"
        kept = versions.where(~F.col("removed") & F.col("folder").isin(folders))
        wanted = broadcast_if_small(kept.select(*_SCOPE, "version"))
        self._rows(folders).join(wanted, [*_SCOPE, "version"], "left_semi").select(*_COLUMNS, "version").write.parquet(f"{self.root}/{name}/targets")
        kept.select(*[f.name for f in _SCOPES.fields], "version").write.parquet(f"{self.root}/{name}/scopes")
        cleaned = versions.groupBy(*_SCOPE).agg((F.max("number") - F.count_if(~F.col("removed"))).cast("int").alias("n_cleaned"))
        cleaned.write.parquet(f"{self.root}/{name}/cleaned")
        # What older packs replace stays replaced, also once they are gone themselves.
        before = self._replaced([p for p in older if fs.is_committed(self.spark, f"{self.root}/{p}/replaces")])
        folders = folders + [p for p in before if self._exists(f"{self.root}/{p}")]
        self.spark.createDataFrame([(p,) for p in folders], "folder string").write.parquet(f"{self.root}/{name}/replaces")
        self._written.add(f"{self.root}/{name}")

    def unused_folders(self) -> list[str]:
        """Folders below the root that belong to no version: replaced by a pack, or left by a write that failed or still goes on."""
        every = [*self._seed(), *self._packs(), *self._commit_names()]
        live = set(self._parts())
        return [p for p in every if p not in live]

    def commit(
        self, campaign: str, rows: DataFrame, cleared: DataFrame | None = None, committed_at: Column | None = None
    ) -> str:
        """Replace the scopes that have ``rows`` (all of one campaign), and empty those of ``cleared`` that have none.

        Returns the commit's folder. Without rows and ``cleared`` scopes the
        stored targets stay as they are.
        """
        path = self.new_commit_path(campaign)
        try:
            rows.where(F.col("campaignType") == F.lit(campaign)).select(*_COLUMNS).write.mode("errorifexists").parquet(f"{path}/targets")
            scopes = self.spark.read.schema(schemas.TARGETS).parquet(f"{path}/targets").select(*_SCOPE, F.lit(1).alias("n"))
            if cleared is not None:
                scopes = scopes.unionByName(cleared.select("account_id", F.lit(campaign).alias("campaignType"), F.lit(0).alias("n")))
            at = F.lit(None) if committed_at is None else committed_at
            scopes.groupBy(*_SCOPE).agg(F.sum("n").alias("n_targets")).withColumn("committed_at", at.cast("timestamp_ntz")).write.parquet(f"{path}/scopes")
        finally:
            self._written.add(path)
        return path
