"""Small file-system operations through Hadoop's FileSystem API.

Used for the warehouse's commit records and for moving committed files into
place. Works the same on a local disk, HDFS or an object store connector.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors share.

    A local session without one gets a temporary folder. On a cluster that would
    be a different disk for every machine, so there the setting is required.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not context.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir().rstrip("/")


def write_shared(df: DataFrame, **options: str | int) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it from there.

    Cuts the lineage and lets later steps use the rows again without computing
    them twice. The copy survives lost executors, and Spark knows its real size
    when it decides on broadcasts.
    """
    folder = f"{shared_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.options(**options).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class HadoopFs:
    def __init__(self, spark: SparkSession, any_path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(any_path).getFileSystem(self._conf)

    def _p(self, path: str):
        return self._Path(path)

    def qualify(self, path: str) -> str:
        """The path with scheme and authority, as file listings report it."""
        return str(self._fs.makeQualified(self._p(path)).toString())

    def uri(self, path: str) -> str:
        """The path with special characters escaped, as the ``_metadata.file_path`` column has it.

        The number of slashes after the scheme may differ.
        """
        return str(self._fs.makeQualified(self._p(path)).toUri().toString())

    def file_bytes(self, path: str) -> int | None:
        """The size of a plain file; None for a folder, a pattern or a missing file."""
        if not self.exists(path):
            return None
        status = self._fs.getFileStatus(self._p(path))
        return None if status.isDirectory() else int(status.getLen())

    def folder_bytes(self, path: str) -> int:
        """The size of all files below a folder."""
        return int(self._fs.getContentSummary(self._p(path)).getLength())

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._p(path)))

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._p(path))

    def list(self, path: str) -> list[str]:
        """Full paths of the direct children of a folder; empty if it does not exist."""
        if not self.exists(path):
            return []
        return [str(s.getPath().toString()) for s in self._fs.listStatus(self._p(path))]

    def plain_names(self, path: str) -> list[str]:
        """Entry names of a folder whose names hold no ", " (such as ids and part files).

        The listing is rendered as one string on the JVM side, so a folder of
        thousands of commit records costs a few calls instead of one per entry.
        """
        if not self.exists(path):
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(self._fs.listStatus(self._p(path)))
        text = str(self._jvm.scala.runtime.ScalaRunTime.stringOf(paths))
        inner = text[len("Array("):-1]
        if not inner:
            return []
        # Every entry is the folder's qualified path, a slash and the name.
        prefix = str(paths[0].getParent().toString()).rstrip("/") + "/"
        return inner[len(prefix):].split(", " + prefix)

    def list_files(self, path: str) -> list[tuple[str, int]]:
        """(path, bytes) of every file below a folder, recursively."""
        out = []
        if not self.exists(path):
            return out
        it = self._fs.listFiles(self._p(path), True)
        while it.hasNext():
            s = it.next()
            out.append((str(s.getPath().toString()), int(s.getLen())))
        return out

    def rename(self, src: str, dst: str) -> None:
        """Move a file or folder, creating the target's parent; raises if it stays where it is."""
        self._fs.mkdirs(self._p(dst).getParent())
        if not self._fs.rename(self._p(src), self._p(dst)):
            raise IOError(f"could not move {src} to {dst}")

    def write_text(self, path: str, text: str) -> None:
        """Write a small file atomically: write a hidden temp file, then rename it."""
        p = self._p(path)
        tmp = self._Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}.tmp")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(tmp, p):
            raise IOError(f"could not commit {path}")

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._p(path))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def unescape_partition(self, value: str) -> str:
        return str(self._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName(value))

    def set_modified(self, path: str, millis: int) -> None:
        self._fs.setTimes(self._p(path), millis, -1)

    def copy(self, src: str, dst: str) -> None:
        self._jvm.org.apache.hadoop.fs.FileUtil.copy(
            self._fs, self._p(src), self._fs, self._p(dst), False, self._conf
        )
