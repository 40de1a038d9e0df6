"""Atomic, write-once output.

Tables are written to a hidden staging folder and committed with a single rename. Published data is
never overwritten, so a job can be stopped at any point and safely rerun.
"""

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from crosstally.sources.files import Location, ManagedFolder
from crosstally.sources.parallel import run_in_parallel

_MANIFEST_FILE = "_contents.json"


class OutputConflict(RuntimeError):
    """Raised when the output was already published with different parameters or input."""


class StagedPublication:
    """Staging area for a publication's tables before they are committed."""

    def __init__(self, folder: Location):
        self.folder = folder
        self.schemas: dict[str, dict] = {}

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Stage a table. The returned DataFrame is readable only until the commit."""
        path = f"{self.folder.path}/{name}.parquet"
        df.write.parquet(path, partitionBy=list(partition_by))
        self.schemas[name] = df.schema.jsonValue()
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write independent tables in parallel."""
        run_in_parallel(
            self.folder.spark, lambda table: self.write(*table), tables.items()
        )


class Publication:
    """A folder of Parquet tables that are committed atomically.

    ``recipe`` identifies what determines the content, usually job parameters and input
    fingerprints. Its ``repr`` is stored in the manifest to distinguish a rerun from a different
    job writing to the same folder.
    """

    def __init__(self, parent: Location, name: str, recipe: object = None):
        self._parent = parent
        self._recipe = repr(recipe)
        self._own: ManagedFolder | None = None
        self.folder = parent / validate_folder_name(name)

    def is_published(self) -> bool:
        if not (self.folder / _MANIFEST_FILE).exists():
            return False
        stored_recipe = self.stored_recipe()
        if stored_recipe != self._recipe:
            raise OutputConflict(
                f"{self.folder.path} holds {stored_recipe}, not {self._recipe}"
            )
        return True

    @contextmanager
    def draft(self) -> Iterator[StagedPublication]:
        """Stage the tables written inside the block and commit them if it succeeds."""
        staging_folder = ManagedFolder(self._parent, "_draft")
        staged = StagedPublication(staging_folder)
        try:
            yield staged
            manifest = {"recipe": self._recipe, "tables": staged.schemas}
            (staging_folder / _MANIFEST_FILE).write_text(json.dumps(manifest))
            staging_folder.move_to(self.folder)
        except Exception:
            staging_folder.remove()
            raise
        # Raises if a concurrent job with a different recipe committed to the folder first.
        self.is_published()
        self._own = staging_folder

    def withdraw(self) -> None:
        """Delete the publication only if this instance wrote it."""
        if self._own:
            self._own.withdraw()
            self._own = None

    def ensure(self, **tables: DataFrame) -> "Publication":
        """Publish the tables unless they are already published."""
        if not self.is_published():
            with self.draft() as staged:
                staged.write_all(tables)
        return self

    def read(self, table: str) -> DataFrame:
        schema = StructType.fromJson(self._contents()["tables"][table])
        return self.folder.spark.read.schema(schema).parquet(
            f"{self.folder.path}/{table}.parquet"
        )

    def stored_recipe(self) -> str:
        return self._contents()["recipe"]

    def _contents(self) -> dict:
        return json.loads((self.folder / _MANIFEST_FILE).read_text())


class PublicationSeries:
    """Tables stored as one publication per run or batch, in folders named ``<prefix>-<label>``."""

    def __init__(self, folder: Location, prefix: str):
        self.folder = folder
        self._prefix = f"{prefix}-"

    def part(self, label: str | int, recipe: object = None) -> Publication:
        return Publication(self.folder, f"{self._prefix}{label}", recipe)

    def next_number(self) -> int:
        return max(self.numbers(), default=0) + 1

    def next_part(self) -> Publication:
        return self.part(self.next_number())

    def labels(self) -> list[str]:
        return [
            name.removeprefix(self._prefix)
            for name in self.folder.names(f"{self._prefix}*")
        ]

    def numbers(self) -> list[int]:
        """Return the labels of a numbered series as sorted integers."""
        return sorted(int(label) for label in self.labels())

    def read(
        self,
        table: str,
        schema: StructType | str,
        labels: Sequence[str | int] | None = None,
    ) -> DataFrame:
        """Read a table from the publications with the given labels, or from all by default."""
        spark = self.folder.spark
        labels = self.labels() if labels is None else labels
        paths = [
            f"{self.folder.path}/{self._prefix}{label}/{table}.parquet"
            for label in labels
        ]
        df = spark.read.schema(schema).parquet(*paths)
        # limit(0) marks the relation as empty, so the optimizer can prune joins and unions with it.
        return df if paths else df.limit(0)


def validate_folder_name(name: str) -> str:
    """Reject names, such as run ids, that could allow path traversal or create a hidden folder."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise ValueError(f"{name!r} may only hold letters, digits, '_', '.' and '-'")
    return name
