"""Tables kept up to date key by key: after a change in the master data only the keys it
reaches are built again, and the whole table equals a full build.

* the relationship: a changed customer, distributor or route version reaches the customers
  that refer to it;
* the sales hierarchy: a changed area manager reaches the territory managers below, and
  these (like a changed route) the sales reps below them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import active_flag
from tidemark.operators.fiscal import expand_periods
from tidemark.operators.scd import scd2_from_snapshots
from tidemark.plans import dimensions as dims
from tidemark.plans.bridges import relationship_periods, route_versions, vendor_versions
from tidemark.plans.warehouse import Warehouse
from tidemark.sources.storage import DerivedTable, input_digest


def _with_digest(rows: DataFrame, column: str, versions: DataFrame, code: str, name: str) -> DataFrame:
    """Rows with a digest (``name``) of all versions that their ``column`` refers to."""
    digests = input_digest(versions, code, versions.columns, name)
    return rows.join(digests.withColumnRenamed(code, f"{name}_of"), F.col(column) == F.col(f"{name}_of"), "left").drop(f"{name}_of")


class RelationshipStore:
    """The customer-distributor-route relationship, rebuilt for affected customers only."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = DerivedTable(spark, root, "customer_code")

    def refresh(self, wh: Warehouse) -> DataFrame:
        """Take in the warehouse's present versions; returns the customers rebuilt."""
        links, vendors, routes = wh.table("active_customer_links"), vendor_versions(wh), route_versions(wh)
        inputs = _with_digest(links, "c_vendor", vendors, "vendor_code", "_vendor")
        inputs = _with_digest(inputs, "c_route", routes, "route_code", "_route")

        def build(customers: DataFrame) -> DataFrame:
            affected = links.join(customers.withColumnRenamed("customer_code", "_affected"),
                                  F.col("customer_code").eqNullSafe(F.col("_affected")), "left_semi")
            return relationship_periods(affected, vendors, routes)

        return self.table.refresh(input_digest(inputs, "customer_code", inputs.columns), build)

    def relationship(self, wh: Warehouse) -> DataFrame:
        return self.table.read().select(
            "rel_code", "customer_code_sid", "vendor_code_sid", "route_code_sid", "__start_date", "__end_date",
            active_flag("__end_date", wh.config.as_of).alias("__is_active"))


# Per dimension of the hierarchy: its code, attributes and version key.
LEVELS = {
    "dim_asm": ("asm_code", dims.ASM_ATTRS, "asm_code_sid"),
    "dim_route": ("route_code", dims.ROUTE_ATTRS, "route_code_sid"),
    "dim_tsm": ("tsm_code", dims.TSM_ATTRS, "tsm_code_sid"),
    "dim_sales_rep": ("sr_code", dims.REP_ATTRS, "sr_code_sid"),
}


class HierarchyStore:
    """Versions of area managers, routes, territory managers and sales reps."""

    def __init__(self, spark: SparkSession, root: str):
        self.tables = {name: DerivedTable(spark, f"{root}/{name}", code, buckets=1)
                       for name, (code, _, _) in LEVELS.items()}

    def refresh(self, wh: Warehouse) -> dict[str, DataFrame]:
        """Take in the present org chart, from the top down; returns the codes rebuilt per level."""
        # Another calendar gives the same org-chart rows other days.
        chart = wh.source("org_chart").withColumn("_calendar", F.lit(repr(wh.config.fiscal)))
        regions = dims.region_names(wh)
        rebuilt = {}

        def level(name: str, column: str, inputs: DataFrame, used: list[str], observe: Callable[[DataFrame], DataFrame]) -> DataFrame:
            code, attrs, _ = LEVELS[name]
            named = inputs.filter(F.col(column).isNotNull()).withColumnRenamed(column, code)
            digests = input_digest(named, code, ["year", "month", "week", "_calendar", *used])

            def build(codes: DataFrame) -> DataFrame:
                rows = chart.drop("_calendar").join(codes.withColumnRenamed(code, "_code"), F.col(column) == F.col("_code"), "left_semi")
                return scd2_from_snapshots(observe(expand_periods(wh.calendar(), rows)), code, attrs)

            rebuilt[name] = self.tables[name].refresh(digests, build)
            return self.dimension(wh, name)

        asm = level("dim_asm", "asm_code", chart, ["asm_name"], dims.asm_observations)
        placed = _with_digest(chart, "region", regions, "_short", "_regions")
        route = level("dim_route", "route_id", placed, ["is_using", "channel", "target_new_customer", "_regions"],
                      lambda daily: dims.route_observations(daily, regions))
        # Levels below refer to version keys and their days only.
        periods = lambda versions, code: versions.select(code, f"{code}_sid", "__start_date", "__end_date")
        led = _with_digest(chart, "asm_code", periods(asm, "asm_code"), "asm_code", "_asm")
        tsm = level("dim_tsm", "tsm_code", led, ["tsm_name", "asm_code", "_asm"],
                    lambda daily: dims.tsm_observations(daily, asm))
        led = _with_digest(chart, "tsm_code", periods(tsm, "tsm_code"), "tsm_code", "_tsm")
        led = _with_digest(led, "route_id_pace", periods(route, "route_code"), "route_code", "_route")
        level("dim_sales_rep", "sales_rep_code", led,
              ["sales_rep_name", "email", "tsm_code", "route_id_pace", "_tsm", "_route"],
              lambda daily: dims.rep_observations(daily, tsm, route))
        return rebuilt

    def dimension(self, wh: Warehouse, name: str) -> DataFrame:
        code, attrs, sid = LEVELS[name]
        return dims.keyed_versions(self.tables[name].read(), code, attrs, sid, wh.config.as_of)
