"""A store of text lines that takes each batch as a whole, exactly once.

Tasks write their lines to staged files, and the driver then names the files of
all tasks in one manifest. Only named files count. Lines of a task that failed
and ran again, or of a batch that was never finished, are therefore not in the
store, and a batch sent again takes the place of its earlier copy.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

FORMAT = "line_store"
#: Lines that a task holds before it writes them.
CHUNK_LINES = 5000


@dataclass
class Staged(WriterCommitMessage):
    file: str
    lines: int


class LineWriter(DataSourceWriter):
    """Writes the first column of one batch."""

    def __init__(self, path: str, batch: str) -> None:
        self.path, self.batch = path.rstrip("/"), batch

    def _files(self) -> tuple[pyarrow.fs.FileSystem, str]:
        return pyarrow.fs.FileSystem.from_uri(self.path)

    def write(self, iterator: Iterator) -> Staged:
        system, root = self._files()
        system.create_dir(f"{root}/staged", recursive=True)
        name, count, held = f"staged/{uuid.uuid4().hex}.lp", 0, []
        with system.open_output_stream(f"{root}/{name}") as out:
            for row in iterator:
                held.append(row[0])
                count += 1
                if len(held) == CHUNK_LINES:
                    out.write(("\n".join(held) + "\n").encode())
                    held = []
            if held:
                out.write(("\n".join(held) + "\n").encode())
        return Staged(name, count)

    def commit(self, messages: list[Staged | None]) -> None:
        system, root = self._files()
        system.create_dir(f"{root}/commits", recursive=True)
        # Appears under its name in one step.
        hidden = f"{root}/commits/_{uuid.uuid4().hex}"
        with system.open_output_stream(hidden) as out:
            out.write("".join(json.dumps({"file": m.file, "lines": m.lines}) + "\n" for m in messages if m and m.lines).encode())
        system.move(hidden, f"{root}/commits/{self.batch}.json")

    def abort(self, messages: list[Staged | None]) -> None:
        system, root = self._files()
        for message in messages:
            if message:
                system.delete_file(f"{root}/{message.file}")


class LineStore(DataSource):
    """Spark's view of the store, for writing: options ``path`` and ``batch``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def writer(self, schema, overwrite: bool) -> LineWriter:
        return LineWriter(self.options["path"], self.options["batch"])


def commit_lines(lines: DataFrame, path: str, batch: str) -> None:
    """Put the ``line`` column into the store at ``path`` under the name of a batch, in place of an earlier batch of that name."""
    spark = lines.sparkSession
    spark.dataSource.register(LineStore)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    whole = folder.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(folder).toUri().toString()
    uri = whole.replace("file:/", "file:///", 1) if whole.startswith("file:/") and not whole.startswith("file://") else whole
    lines.select("line").write.format(FORMAT).mode("append").option("path", uri).option("batch", batch).save()


def stored_lines(spark: SparkSession, path: str) -> DataFrame:
    """All lines of complete batches, as a ``line`` column."""
    manifests = spark.read.schema("file string, lines long").json(f"{path}/commits")
    files = [f"{path}/{r['file']}" for r in manifests.collect()]  # one for each task that wrote
    return spark.read.text(files).withColumnRenamed("value", "line") if files else spark.createDataFrame([], "line string")
