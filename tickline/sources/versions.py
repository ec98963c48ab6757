"""Tables that are replaced as a whole: every write is a new version, which readers see once it is complete.

A version is a folder of its own. An empty marker file, written last, commits
it, so a reader never meets half of one, and finds the newest by listing the
markers alone. A failed attempt leaves a folder without a marker, which nobody
reads.

Nothing that another run wrote is ever removed. A writer that is told to
``keep`` so many versions removes the older ones of its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Folder of the markers; Spark's readers skip names that start with an underscore.
MARKERS = "_committed"


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and ``path`` in its terms, so that every store Spark can write to will do."""
    context = spark.sparkContext
    place = context._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(context._jsc.hadoopConfiguration()), place


def committed_versions(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder of every complete version, by number."""
    files, markers = _file_system(spark, f"{path}/{MARKERS}")
    if not files.exists(markers):
        return {}
    names = sorted(found.getPath().getName() for found in files.listStatus(markers))
    return {int(name.split("-")[0]): f"{path}/version-{name}" for name in names}


def newest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete version, or none."""
    found = committed_versions(spark, path)
    return found[max(found)] if found else None


def read_newest(spark: SparkSession, path: str, schema: StructType, part: str = "") -> DataFrame:
    """Rows of the newest complete version (of its table ``part``, if it holds several); empty when there is none."""
    folder = newest_version(spark, path)
    if folder is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/{part}".rstrip("/"))


class VersionWriter:
    """Publishes versions of the table at ``path``; one writer at a time.

    With ``keep``, only so many of the versions that this writer published
    stay. A reader that is slower than that loses its files, so keep more
    versions than are published during the longest read.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int | None = None):
        self.spark, self.path, self.keep = spark, path.rstrip("/"), keep
        self.published: list[str] = []

    def publish(self, write: Callable[[str], None], number: int | None = None) -> int:
        """Let ``write`` fill a new folder, then commit it as version ``number`` (the next one when not given).

        A number that is committed already is left as it is, so a repeated
        micro-batch changes nothing.
        """
        known = committed_versions(self.spark, self.path)
        if number is None:
            number = max(known, default=-1) + 1
        elif number in known:
            return number
        name = f"{number}-{uuid.uuid4().hex[:12]}"
        write(f"{self.path}/version-{name}")
        files, marker = _file_system(self.spark, f"{self.path}/{MARKERS}/{name}")
        files.create(marker).close()
        self.published.append(name)
        while self.keep and len(self.published) > self.keep:
            self._remove(self.published.pop(0))
        return number

    def _remove(self, name: str) -> None:
        """Remove a version of this writer, its marker first."""
        for place in (f"{self.path}/{MARKERS}/{name}", f"{self.path}/version-{name}"):
            files, found = _file_system(self.spark, place)
            files.delete(found, True)


def replace_table(df: DataFrame, path: str) -> None:
    """Make ``df`` the newest version of the table at ``path``."""
    VersionWriter(df.sparkSession, path).publish(df.write.parquet)
