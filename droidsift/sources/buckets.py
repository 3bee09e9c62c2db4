"""A corpus in hash buckets of app_id, with a manifest of the folders each bucket now has.

    <root>/manifests/00000004.json                        the current version
    <root>/data/run=<id>/bucket=17/content_mode=text/...  files, never changed once written

A change writes new folders for the buckets of the apps it touches and then one new manifest,
which takes over the folders of all other buckets. Readers follow the manifest they started
with, so they see the corpus before or after a change, never a mix, and a change costs no more
than its buckets. A failed change leaves files that no manifest names. Folders of earlier
versions stay readable until the corpus' owner removes them.

There is one writer at a time; a second one that works on the same version is refused.
"""

from __future__ import annotations

import json
import uuid

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from droidsift.schema import APP_FILES, CORPUS_COLUMNS
from droidsift.sources.folders import open_root
from droidsift.sources.store import new_releases, replace_apps, require_corpus_columns

# Appends add a folder to their buckets. A bucket with this many is rewritten as one instead.
FOLDERS_PER_BUCKET = 8


class BucketedCorpus:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # --------------------------------------------------------------- manifests

    def versions(self) -> list[int]:
        """Numbers of all versions, oldest first."""
        system, base = open_root(self.root)
        found = system.get_file_info(fs.FileSelector(f"{base}/manifests", allow_not_found=True))
        return sorted(int(entry.base_name[:-5]) for entry in found if entry.base_name.endswith(".json"))

    def manifest(self, version: int | None = None) -> dict:
        """`buckets` (their number), `folders` (runs per bucket) and `version`; the newest by default."""
        if version is None:
            versions = self.versions()
            if not versions:
                raise FileNotFoundError(f"no corpus at {self.root}")
            version = versions[-1]
        system, base = open_root(self.root)
        with system.open_input_stream(f"{base}/manifests/{version:08}.json") as file:
            return json.loads(file.read()) | {"version": version}

    def _publish(self, version: int, n_buckets: int, folders: dict[str, list[str]]) -> int:
        system, base = open_root(self.root)
        system.create_dir(f"{base}/manifests", recursive=True)
        target, draft = f"{base}/manifests/{version:08}.json", f"{base}/manifests/{uuid.uuid4().hex}.draft"
        if system.get_file_info(target).type != fs.FileType.NotFound:
            raise RuntimeError(f"version {version} of {self.root} was written by another job")
        with system.open_output_stream(draft) as file:
            file.write(json.dumps({"buckets": n_buckets, "folders": folders}).encode())
        system.move(draft, target)
        return version

    # ----------------------------------------------------------------- reading

    def read(self, version: int | None = None, app_ids: list[str] | None = None) -> DataFrame:
        """Corpus rows of a version; with `app_ids`, of these apps only, from their buckets only."""
        manifest = self.manifest(version)
        if app_ids is None:
            return self._read(manifest)
        wanted = self.spark.createDataFrame([(a,) for a in app_ids], "app_id string")
        return self._read(manifest, self._buckets(wanted, manifest["buckets"])).where(F.col("app_id").isin(app_ids))

    def _read(self, manifest: dict, buckets: list[int] | None = None) -> DataFrame:
        chosen = manifest["folders"] if buckets is None else {str(b): manifest["folders"].get(str(b), []) for b in buckets}
        paths = [f"{self.root}/data/run={run}/bucket={bucket}" for bucket, runs in chosen.items() for run in runs]
        if not paths:
            return self.spark.createDataFrame([], APP_FILES)
        reader = self.spark.read.schema(APP_FILES).option("basePath", f"{self.root}/data")
        return reader.parquet(*paths).select(*CORPUS_COLUMNS)

    # ----------------------------------------------------------------- writing

    @staticmethod
    def _bucket(n_buckets: int) -> Column:
        return F.pmod(F.xxhash64("app_id"), F.lit(n_buckets)).cast("int")

    def _buckets(self, rows: DataFrame, n_buckets: int) -> list[int]:
        """Buckets of the apps in `rows`; there are never more than the corpus has."""
        return sorted(row[0] for row in rows.select(self._bucket(n_buckets)).distinct().collect())

    def _write(self, rows: DataFrame, n_buckets: int) -> str:
        """Write rows to the buckets of a new run. A very large app is split over many writers."""
        run = uuid.uuid4().hex
        keys = ["bucket", "content_mode", "apk_sha256", "relative_path"]
        placed = rows.select(*CORPUS_COLUMNS, self._bucket(n_buckets).alias("bucket"))
        placed.repartitionByRange(*keys).sortWithinPartitions(*keys).write.partitionBy("bucket", "content_mode").parquet(
            f"{self.root}/data/run={run}"
        )
        return run

    def create(self, rows: DataFrame, n_buckets: int = 256) -> int:
        """Store `rows` as the first version. Take buckets small enough to rewrite for one app."""
        require_corpus_columns(rows)
        run = self._write(rows, n_buckets)
        return self._publish(1, n_buckets, {str(b): [run] for b in self._buckets(rows, n_buckets)})

    def replace_apps(self, arriving: DataFrame) -> int:
        """Replace all stored rows of each arriving app by its arriving rows; returns the new version.

        Only the buckets of arriving apps are read and rewritten. Without arrivals the
        version stays.
        """
        manifest = self.manifest()
        touched = self._buckets(arriving, manifest["buckets"])
        if not touched:
            return manifest["version"]
        run = self._write(replace_apps(self._read(manifest, touched), arriving), manifest["buckets"])
        return self._publish(manifest["version"] + 1, manifest["buckets"], manifest["folders"] | {str(b): [run] for b in touched})

    def append_new_releases(self, arriving: DataFrame) -> int:
        """Add the arriving releases that aren't stored yet; returns the new version.

        Only keys are read of the buckets concerned, and stored files stay as they are, except
        in a bucket that has gathered many folders, which is rewritten as one. Appending the
        same releases again leaves the version as it is.
        """
        manifest = self.manifest()
        n_buckets, folders = manifest["buckets"], dict(manifest["folders"])
        fresh = new_releases(self._read(manifest, self._buckets(arriving, n_buckets)), arriving.select(*CORPUS_COLUMNS))
        touched = self._buckets(fresh, n_buckets)
        if not touched:
            return manifest["version"]
        full = [b for b in touched if len(folders.get(str(b), [])) >= FOLDERS_PER_BUCKET]
        run = self._write(fresh.unionByName(self._read(manifest, full)) if full else fresh, n_buckets)
        for bucket in touched:
            folders[str(bucket)] = [run] if bucket in full else [*folders.get(str(bucket), []), run]
        return self._publish(manifest["version"] + 1, n_buckets, folders)
