"""Read input tables from a folder with one ``<table>.parquet`` file or subfolder per table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from crosstally.codes import INBOUND, OUTBOUND
from crosstally.session import apply_job_defaults
from crosstally.sources.files import Location
from crosstally.sources.parallel import run_in_parallel
from crosstally.sources.schemas import SCHEMAS, validate_schemas

BOTH_DIRECTIONS = (INBOUND, OUTBOUND)

# Maximum input size per micro-batch, regardless of the stream's backlog.
MICRO_BATCH_BYTES = 8 * 1024**3

_TABLE_PREFIX = {INBOUND: "inbound", OUTBOUND: "outbound"}

# (table, path, fingerprint) for each input whose schema this process has validated.
_validation_cache: set[tuple[str, str, str]] = set()


@dataclass(frozen=True)
class Extract:
    """Input table reader. Every job creates one, so it also applies the session defaults."""

    spark: SparkSession
    folder: str
    newer: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        apply_job_defaults(self.spark)

    def after(self, changes_dir: str | None) -> "Extract":
        """Return a copy in which the tables published in ``changes_dir`` override the originals."""
        names = (
            Location(self.spark, changes_dir).names("*.parquet") if changes_dir else []
        )
        if changes_dir and not names:
            raise ValueError(f"{changes_dir} holds no tables")
        overrides = {name.removesuffix(".parquet"): changes_dir for name in names}
        return replace(self, newer={**self.newer, **overrides})

    def path(self, table: str) -> str:
        return f"{self.newer.get(table, self.folder)}/{table}.parquet"

    def has(self, table: str) -> bool:
        return Location(self.spark, self.path(table)).exists()

    def table(self, table: str) -> DataFrame:
        """Validate a table against its declared schema and read it with that schema."""
        self.verify(table)
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def headers(self, directions: Sequence[str] = BOTH_DIRECTIONS) -> DataFrame:
        """Read document headers with a ``direction`` column.

        Inbound-only columns are null in outbound rows.
        """
        return self._directed("headers", directions)

    def items(self, directions: Sequence[str] = BOTH_DIRECTIONS) -> DataFrame:
        """Read document line items with a ``direction`` column."""
        return self._directed("items", directions)

    def stream(self, table: str) -> DataFrame:
        """Read a table as a streaming file source."""
        path = self.path(table)
        location = Location(self.spark, path)
        if location.is_file() or location.holds("[^_.]*"):
            self.verify(table)
        if location.is_file():
            # The file source requires a folder or a glob, so match the single file with a glob.
            path = f"{path.rpartition('/')[0]}/{{{table}}}.parquet"
        reader = self.spark.readStream.schema(SCHEMAS[table])
        return reader.option("maxBytesPerTrigger", MICRO_BATCH_BYTES).parquet(path)

    def verify(self, *tables: str) -> dict[str, str]:
        """Validate table schemas, since Spark would silently read a missing column as null.

        Returns a fingerprint of each table's files, which lets a restarted job confirm that its
        input is unchanged. A table is revalidated only when its fingerprint changes.
        """
        fingerprints = {
            table: Location(self.spark, self.path(table)).stamp() for table in tables
        }
        cache_keys = {
            (table, self.path(table), fingerprint)
            for table, fingerprint in fingerprints.items()
        }
        if unvalidated := sorted(cache_keys - _validation_cache):
            names, paths, _ = zip(*unvalidated)
            schemas = run_in_parallel(
                self.spark, lambda path: self.spark.read.parquet(path).schema, paths
            )
            validate_schemas(zip(names, schemas))
            _validation_cache.update(unvalidated)
        return fingerprints

    def _directed(self, table_suffix: str, directions: Sequence[str]) -> DataFrame:
        dfs = (
            self.table(f"{_TABLE_PREFIX[d]}_{table_suffix}").select(
                lit(d).alias("direction"), "*"
            )
            for d in directions
        )
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        )
