"""A user-defined source through the Python data source API: one split per
file, read in parallel by the executors."""

from __future__ import annotations

import glob
import os

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition


class _FileSplit(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


class LineFilesReader(DataSourceReader):
    def __init__(self, pattern: str):
        self.pattern = pattern

    def partitions(self):
        return [_FileSplit(p) for p in sorted(glob.glob(self.pattern))]

    def read(self, partition):
        with open(partition.path, encoding="utf-8") as fh:
            for number, line in enumerate(fh, start=1):
                yield os.path.basename(partition.path), number, line.rstrip("\n")


class LineFilesSource(DataSource):
    """``spark.read.format("line_files").load(pattern)``: ``file, line_no, line``."""

    @classmethod
    def name(cls):
        return "line_files"

    def schema(self):
        return "file string, line_no int, line string"

    def reader(self, schema):
        return LineFilesReader(self.options.get("path"))


def register_line_files(spark) -> None:
    spark.dataSource.register(LineFilesSource)
