"""A versioned Parquet table in which each version is derived from the previous one."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse import storage

_VERSION_MARKER_PREFIX = "_VERSION_"
_VERSION_DIRS = ("even", "odd")


@dataclass(frozen=True)
class VersionedTable:
    """Stores consecutive versions in two alternating directories, committing each with a marker file.

    The latest committed version stays readable while the next is written, and remains current if that write fails.
    """

    spark: SparkSession
    location: str

    def _folder(self, version: int) -> str:
        return f"{self.location}/{_VERSION_DIRS[version % 2]}"

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        names = (
            name
            for subdir in _VERSION_DIRS
            for name in storage.list_dir(self.spark, f"{self.location}/{subdir}")
        )
        return sorted(
            int(name.removeprefix(_VERSION_MARKER_PREFIX))
            for name in names
            if name.startswith(_VERSION_MARKER_PREFIX)
        )

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def read(self, version: int | None = None) -> DataFrame:
        """Read ``version``, defaulting to the latest committed version."""
        matching_versions = [
            committed for committed in self.versions() if version in (None, committed)
        ]
        if not matching_versions:
            raise FileNotFoundError(
                f"{self.location} has no complete version {'yet' if version is None else version}"
            )
        return self.spark.read.parquet(self._folder(matching_versions[-1]))

    def with_previous(self, df: DataFrame, version: int) -> DataFrame:
        """Union ``df`` with the version before ``version``, if there is one."""
        return df if version == 0 else df.unionByName(self.read(version - 1))

    def write(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as ``version``, unless an earlier attempt already committed it."""
        if version not in self.versions():
            df.write.mode("overwrite").parquet(self._folder(version))
            storage.touch(
                self.spark, f"{self._folder(version)}/{_VERSION_MARKER_PREFIX}{version}"
            )
