"""Warehouse storage: the six star schema tables and their layout, versioned by generation.

A job that replaces the star schema writes a new generation alongside the current one, then switches
atomically by creating an empty marker file. Readers see the old or new generation, never a mix.
Superseded and abandoned generations remain until an operator deletes their folders.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from hashlib import sha256

from pyspark.sql import SparkSession

from deedmart import schemas
from deedmart.operators.star import Star
from deedmart.runtime import run_concurrently_by_name
from deedmart.sources import filesystem
from deedmart.sources.fingerprint_index import FingerprintIndex
from deedmart.sources.table import LOAD_ID, Table

_GENERATION_PREFIX = "generation_"


@dataclass(frozen=True)
class FactLayout:
    """Per-warehouse schema configuration.

    ``identity`` lists the export columns that form the line item deduplication key.
    ``extra_columns`` lists additional string columns on the fact table; only those also listed in
    ``identifying`` distinguish line items. ``member_columns`` holds the dimension, name and staging
    source of each non-key dimension attribute. ``adopted_keys`` indicates that some members have
    surrogate keys imported from another system, which cannot be derived from their labels.
    """

    identity: tuple[str, ...] = schemas.TRACKED_COLUMNS
    extra_columns: tuple[str, ...] = ()
    identifying: tuple[str, ...] = ()
    member_columns: tuple[tuple[str, str, str], ...] = ()
    adopted_keys: bool = False

    def __post_init__(self) -> None:
        if "instance_date" not in self.identity or set(self.identity) - set(
            schemas.RECORD
        ):
            raise ValueError(
                "An identity consists of export columns, instance_date among them."
            )
        if not set(self.identifying) <= set(self.extra_columns):
            raise ValueError(
                "An identifying column must be one of the fact's extra columns."
            )
        reserved = {
            *schemas.STORED_FACT,
            *schemas.LABELS,
            *schemas.TRACKED_COLUMNS,
            LOAD_ID,
        }
        schemas.validate_new_column_names(self.extra_columns, reserved)
        schemas.validate_new_column_names(
            (name for _, name, _ in self.member_columns), reserved
        )
        schemas.validate_new_column_names(
            (source for *_, source in self.member_columns), ()
        )

    @property
    def staged_columns(self) -> list[str]:
        """The staging columns that a refresh reads."""
        sources = (source for *_, source in self.member_columns)
        names = (
            *schemas.TRACKED_COLUMNS,
            *self.identity,
            *self.extra_columns,
            *sources,
        )
        return list(dict.fromkeys(names))

    def describing(self, dimension: schemas.Dimension) -> dict[str, str]:
        """Map a dimension's non-key attributes to their source columns."""
        return {
            name: source
            for dim, name, source in self.member_columns
            if dim == dimension.name
        }


class Warehouse:
    """The warehouse tables under ``root``. ``generation`` defaults to the current one.

    A missing table reads as empty. The layout is stored with the tables, because a refresh that
    fingerprinted rows differently from the build would duplicate every line item.
    """

    def __init__(
        self, spark: SparkSession, root: str, generation: int | None = None
    ) -> None:
        self.spark = spark
        self.root = root
        self._generation = generation

    @property
    def generation(self) -> int:
        if self._generation is not None:
            return self._generation
        return max(
            map(int, filesystem.list_child_names(self.spark, f"{self.root}/_current")),
            default=0,
        )

    @property
    def folder(self) -> str:
        """The folder containing this generation's tables and derived data."""
        return f"{self.root}/{_GENERATION_PREFIX}{self.generation}"

    @property
    def origin(self) -> int:
        """The generation in which the current data originated. Rewrites preserve this value."""
        return int(
            filesystem.read_text(self.spark, f"{self.folder}/_origin")
            or self.generation
        )

    @contextmanager
    def next_generation(
        self, layout: FactLayout, rewrite: bool = False
    ) -> Iterator["Warehouse"]:
        """Yield a new, empty generation and make it current if the block succeeds."""
        names = filesystem.list_child_names(self.spark, self.root)
        generations = [
            int(name[len(_GENERATION_PREFIX) :])
            for name in names
            if name.startswith(_GENERATION_PREFIX)
        ]
        pending = Warehouse(
            self.spark, self.root, max([self.generation, *generations]) + 1
        )
        origin = self.origin if rewrite else pending.generation
        filesystem.write_text(self.spark, f"{pending.folder}/_origin", str(origin))
        pending.save_layout(layout)
        yield pending
        filesystem.write_text(
            self.spark, f"{self.root}/_current/{pending.generation}", ""
        )

    @property
    def layout(self) -> FactLayout:
        layout_json = filesystem.read_text(self.spark, f"{self.folder}/_layout.json")
        fields = {} if layout_json is None else json.loads(layout_json)
        return FactLayout(
            **{name: _lists_to_tuples(value) for name, value in fields.items()}
        )

    def save_layout(self, layout: FactLayout) -> None:
        """Save ``layout`` for subsequent reads and refreshes."""
        if layout != self.layout:
            layout_json = json.dumps(asdict(layout))
            filesystem.write_text(
                self.spark, f"{self.folder}/_layout.json", layout_json
            )

    @property
    def fact(self) -> Table:
        columns = {
            **schemas.STORED_FACT,
            **dict.fromkeys(self.layout.extra_columns, "string"),
        }
        return month_partitioned_table(
            self.spark, f"{self.folder}/{schemas.FACT_TABLE}", columns
        )

    @property
    def fingerprints(self) -> FingerprintIndex:
        """The fact table's fingerprint index. Each deduplication key has a separate index."""
        identity_hash = sha256(" ".join(self.layout.identity).encode()).hexdigest()[:16]
        return FingerprintIndex(
            self.fact, f"{self.folder}/fingerprints/{identity_hash}"
        )

    def dimension(self, dimension: schemas.Dimension) -> Table:
        """Return the stored table for ``dimension``."""
        attributes = dict.fromkeys(self.layout.describing(dimension), "string")
        return Table(
            self.spark,
            f"{self.folder}/{dimension.name}",
            {**dimension.columns, **attributes},
        )

    def star_tables(self) -> dict[str, Table]:
        """Return the five dimension tables and the fact table, keyed by name."""
        tables = {
            dimension.name: self.dimension(dimension)
            for dimension in schemas.DIMENSIONS
        }
        return {**tables, schemas.FACT_TABLE: self.fact}

    def row_counts(self) -> dict[str, int]:
        """Return the row count of each dimension table and the fact table."""
        count_fns = {
            name: table.read().count
            for name, table in self.pinned().star_tables().items()
        }
        return run_concurrently_by_name(self.spark, count_fns)

    def star(self) -> Star:
        """Return the star schema for checks and reports, with all tables from one generation."""
        pinned = self.pinned()
        return Star(
            fact=pinned.fact.read(),
            members=lambda dimension: pinned.dimension(dimension).read().drop(LOAD_ID),
        )

    def pinned(self) -> "Warehouse":
        """Return this warehouse pinned to its current generation."""
        return Warehouse(self.spark, self.root, self.generation)


def month_partitioned_table(
    spark: SparkSession, path: str, columns: schemas.Columns
) -> Table:
    """Return a fact table partitioned by load and month, with files sorted by transaction date."""
    return Table(
        spark, path, columns, period=schemas.FACT_MONTH, order=("transaction_date",)
    )


def _lists_to_tuples(value: object) -> object:
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value
