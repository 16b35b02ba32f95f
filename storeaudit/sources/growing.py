"""Text files that are still being written, as a stream of their complete lines."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SPLIT = 64 << 20  # bytes that one task reads
BLOCK = 1 << 16


def whole_lines(path: str) -> int:
    """Bytes of the file up to the end of its last complete line."""
    with open(path, "rb") as file:
        end = file.seek(0, os.SEEK_END)
        while end > 0:
            start = max(0, end - BLOCK)
            file.seek(start)
            found = file.read(end - start).rfind(b"\n")
            if found >= 0:
                return start + found + 1
            end = start
    return 0


@dataclass
class Stretch(InputPartition):
    """Part of a file; ``first`` tells that a line begins at its start."""
    source: str
    start: int
    end: int
    first: bool


class GrowingFilesReader(DataSourceStreamReader):
    """Reads what was added to the files since the last batch; the offset holds each file's length in whole lines."""

    def __init__(self, folder: str, split: int = SPLIT):
        self.folder, self.split = folder, split

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        found = {}
        for place, _, names in os.walk(self.folder):
            for name in names:
                if not name.startswith((".", "_")):
                    path = os.path.join(place, name)
                    found[os.path.relpath(path, self.folder)] = whole_lines(path)
        return dict(sorted(found.items()))

    def partitions(self, start: dict, end: dict) -> list[Stretch]:
        return [Stretch(source, at, min(at + self.split, length), at == start.get(source, 0))
                for source, length in end.items() for at in range(start.get(source, 0), length, self.split)]

    def read(self, partition: Stretch) -> Iterator[tuple]:
        with open(os.path.join(self.folder, partition.source), "rb") as file:
            if partition.first:
                file.seek(partition.start)
            else:  # the line that runs into this part belongs to the one before
                file.seek(partition.start - 1)
                file.readline()
            row = 0
            while file.tell() < partition.end:
                yield partition.source, partition.start, row, file.readline().rstrip(b"\n").decode("utf-8", "replace")
                row += 1


class GrowingFiles(DataSource):
    """Stream source ``growing_files``: the complete lines of all files below ``path``, as they are added.

    Each row tells its file, the part of it that was read together and its place there, from
    which ``with_line_numbers`` works out its number.  Option ``split`` sets the bytes of a part.
    """

    @classmethod
    def name(cls) -> str:
        return "growing_files"

    def schema(self) -> str:
        return "source string, split bigint, row bigint, line string"

    def streamReader(self, schema) -> GrowingFilesReader:
        return GrowingFilesReader(self.options["path"], int(self.options.get("split", SPLIT)))
