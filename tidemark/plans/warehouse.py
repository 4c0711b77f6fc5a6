"""The warehouse: reads the raw exports once and builds every model lazily.

``Warehouse.table(name)`` builds a model (and, through it, the models it
depends on) at most once per instance.  Shared intermediates that several
models read -- the bridges, the settled-sales lines, the serviced
customer-days and the gated month-to-date sums -- are materialised into the
session's shared checkpoint folder when it names one, which cuts their
lineage so later plans stay short and survive the loss of executors.
"""

from __future__ import annotations

import datetime as dt
import importlib
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.distribution import checkpoint_dir, cut_lineage
from tidemark.operators.fiscal import FiscalSpec, fiscal_calendar, freeze_calendar
from tidemark.sources.storage import path_exists
from tidemark.sources.tables import known_before, read_source, source_path

Builder = Callable[["Warehouse"], DataFrame]

# name -> builder; filled by the ``model`` decorator in the plan modules.
MODELS: dict[str, Builder] = {}
# Models worth materialising because several others read them.
SHARED: set[str] = set()


def model(name: str, shared: bool = False) -> Callable[[Builder], Builder]:
    """Register a builder of one warehouse table."""

    def register(fn: Builder) -> Builder:
        MODELS[name] = fn
        if shared:
            SHARED.add(name)
        return fn

    return register


@dataclass(frozen=True)
class WarehouseConfig:
    """Business parameters of one warehouse build.

    ``as_of`` is the run date: the first day the warehouse knows nothing of.  With
    ``known_only`` the exports are read as they were known on that morning, which
    repeats an earlier refresh from later exports.
    """

    as_of: dt.date = dt.date(2025, 6, 30)
    fiscal: FiscalSpec = field(default_factory=FiscalSpec)
    country: str = "VN"
    customer_prefix: str = "00"
    freeze_day: int = 6
    segment_codes: tuple[str, ...] = ("COR", "REG", "STR", "EDR")
    materialize: bool = True
    known_only: bool = False

    def __post_init__(self) -> None:
        first, last = self.fiscal.start + dt.timedelta(days=1), self.fiscal.end + dt.timedelta(days=1)
        if not first <= self.as_of <= last:
            raise ValueError(f"run date {self.as_of} lies outside the calendar: {first} to {last}")

    @property
    def last_export_day(self) -> dt.date:
        """The day before ``as_of``: the last day a daily export can cover."""
        return self.as_of - dt.timedelta(days=1)


class Warehouse:
    """Builds the warehouse tables from the raw exports in ``source_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str,
                 config: WarehouseConfig | None = None,
                 overrides: dict[str, DataFrame] | None = None):
        importlib.import_module("tidemark.plans")  # registers the models
        self.spark = spark
        self.source_dir = source_dir
        self.config = config or WarehouseConfig()
        self._sources: dict[str, DataFrame] = dict(overrides or {})
        self._tables: dict[str, DataFrame] = {}
        self._scratch: str | None = None

    # -- inputs ---------------------------------------------------------------
    def source(self, name: str) -> DataFrame:
        if name not in self._sources:
            df = read_source(self.spark, self.source_dir, name)
            if self.config.known_only:
                df = known_before(df, name, self.config.as_of)
            self._sources[name] = df
        return self._sources[name]

    def optional_source(self, name: str) -> DataFrame | None:
        """An input that only some deployments supply; None where there is none."""
        if name in self._sources or path_exists(self.spark, source_path(self.source_dir, name)):
            return self.source(name)
        return None

    def calendar(self) -> DataFrame:
        """The fiscal calendar with the month-end freeze date (``SOL_date``)."""
        if "__calendar" not in self._tables:
            cal = fiscal_calendar(self.spark, self.config.fiscal)
            self._tables["__calendar"] = freeze_calendar(cal, self.config.freeze_day).cache()
        return self._tables["__calendar"]

    # -- models ---------------------------------------------------------------
    def scratch_dir(self) -> str | None:
        """This warehouse's own folder inside the shared checkpoint folder."""
        if self._scratch is None:
            root = checkpoint_dir(self.spark)
            if root:
                self._scratch = f"{root.rstrip('/')}/tidemark-{uuid.uuid4().hex}"
        return self._scratch

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            df = MODELS[name](self)
            if name in SHARED and self.config.materialize:
                scratch = self.scratch_dir()
                if scratch:
                    df = cut_lineage(df, f"{scratch}/{name}")
            self._tables[name] = df
        return self._tables[name]

    def has(self, name: str) -> bool:
        """Whether table ``name`` is built or stored already."""
        return name in self._tables

    def planned(self, name: str) -> DataFrame:
        """Table ``name`` for a caller that stores it: not materialised a second time."""
        return self._tables[name] if name in self._tables else MODELS[name](self)

    def use_stored(self, name: str, df: DataFrame) -> None:
        """Serve table ``name`` from ``df`` (e.g. its stored copy) from now on."""
        self._tables[name] = df

    def names(self) -> list[str]:
        return sorted(MODELS)
