"""Sales models: the typed export load, the latest export of each line, the
settled-sales lines with their versions resolved, and the header/line facts.

Line key: (customer_code, vendor_code, order_code, sku_code, isgift,
quantity_sold) -- a corrected quantity is therefore a second line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import SALES_DATE, parse_date
from tidemark.operators.scd import latest_record
from tidemark.operators.temporal import point_in_time_join, split_at_boundaries
from tidemark.plans.bridges import BRIDGE_CTES
from tidemark.plans.dimensions import DIM_PRODUCT_BODY, PRODUCT_OBS
from tidemark.plans.reference_sql import with_ctes
from tidemark.plans.warehouse import Warehouse, model

LINE_KEY = ["customer_code", "vendor_code", "order_code", "sku_code", "isgift", "quantity_sold"]

LATEST_LINE_COLUMNS = [
    *LINE_KEY, "__export_date", "order_date", "settlement_date", "invoice_code",
    "invoice_date", "net_revenue",
]

SALES_TEXT_DATES = ["order_date", "settlement_date", "invoice_date"]


def typed_sales(raw: DataFrame) -> DataFrame:
    """Parse the three ``dd-MM-yyyy`` text dates; NULL when empty or malformed."""
    return raw.withColumns({c: parse_date(c, SALES_DATE) for c in SALES_TEXT_DATES})


@model("sales_export_load")
def sales_export_load(wh: Warehouse) -> DataFrame:
    """Every export row whose order date parses, dates typed, repeats kept."""
    raw = wh.source("sales_data")
    good = raw.filter(parse_date("order_date", SALES_DATE).isNotNull())
    return typed_sales(good).select(*raw.columns)


@model("sales_export_quarantine")
def sales_export_quarantine(wh: Warehouse) -> DataFrame:
    """Export rows set aside because the order date is missing or malformed."""
    raw = wh.source("sales_data")
    bad = raw.filter(parse_date("order_date", SALES_DATE).isNull())
    return bad.withColumn("reason", F.lit("bad_order_date"))


# One customer can hold a large share of all lines, which are dealt to this many groups by their order.
ORDER_GROUPS = 8
DEALT_BY = ["customer_code", "order_group"]


def dealt_by_order(lines: DataFrame, order: str = "order_code") -> DataFrame:
    """Lines shuffled by customer and ``order_group``.  All exports of a line, and all lines of a
    customer's order, are in one partition, so the steps that follow need no further shuffle."""
    group = F.pmod(F.hash(order), F.lit(ORDER_GROUPS))
    return lines.withColumn("order_group", group).repartition(*DEALT_BY)


def newest_exports(raw: DataFrame) -> DataFrame:
    """Latest export of each line, as exported; dealt by order.

    Ties on the export day keep the greatest row by the remaining columns in
    table order (raw text), NULL lowest.

    Few lines are exported more than once, and the maximum of text columns is found by
    sorting: exports are dealt out first, so that they are sorted once and in small parts.
    """
    keys = [*DEALT_BY, *(c for c in LINE_KEY if c not in DEALT_BY)]
    return latest_record(dealt_by_order(raw), keys, ["__export_date"])


def latest_lines(raw: DataFrame) -> DataFrame:
    """``newest_exports`` with the text dates parsed."""
    return typed_sales(newest_exports(raw)).select(*LATEST_LINE_COLUMNS, "order_group")


@model("latest_sales_lines", shared=True)
def latest_sales_lines(wh: Warehouse) -> DataFrame:
    return latest_lines(wh.source("sales_data")).select(*LATEST_LINE_COLUMNS)


INT_SALES_COLUMNS = [
    "order_no", "rel_customer_vendor_code", "rel_customer_route_code", "order_date",
    "settle_date", "invoice_code", "invoice_date", "product_code_sid", "quantity", "nsr",
    "is_gift",
]

# Rows of a customer that are equal in these count once in the gated measures.
COUNTED_ONCE = ["order_no", "product_code_sid", "order_date", "settle_date", "quantity", "nsr"]


@model("customer_links", shared=True)
def customer_links(wh: Warehouse) -> DataFrame:
    """Per customer and piece of time, the distributor and route relationships of each
    version valid then (NULL where a version has none).

    Sales need one join with this small table, which adaptive execution can split
    when one customer holds a large share of them.
    """
    sid = "customer_code_sid"
    versions = wh.table("dim_customer").select(
        "customer_code", sid, "__start_date", "__end_date").distinct()
    vendors, routes = wh.table("bridge_customer_vendor"), wh.table("bridge_customer_route")
    pieces = split_at_boundaries([versions, vendors, routes], "customer_code")

    def valid_then(x: DataFrame, table: DataFrame, key: str, keep: str, how: str) -> DataFrame:
        other = table.select(F.col(key).alias("_key"), F.col(keep).alias("_keep"),
                             F.col("__start_date").alias("_from"), F.col("__end_date").alias("_to"))
        return (point_in_time_join(x, other, [(key, "_key")], "__start_date", "_from", "_to", how)
                .drop("_key", "_from", "_to").withColumnRenamed("_keep", keep))

    x = valid_then(pieces, versions, "customer_code", sid, "inner")
    x = valid_then(x, vendors, sid, "rel_customer_vendor_code", "left")
    x = valid_then(x, routes, sid, "rel_customer_route_code", "left")
    return x.drop(sid).distinct()


def with_sale_versions(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Latest line exports with the product, customer-vendor and customer-route versions of their
    order date, under the names of ``int_sales_settled``; other columns stay.

    Lines of unknown customers stay with NULL keys; several matching versions
    give one row each.
    """
    products = wh.table("dim_product").select(
        F.col("product_code").alias("_p_code"), "product_code_sid", "product_code", "sku_group_code",
        F.col("__start_date").alias("_p_start"), F.col("__end_date").alias("_p_end"),
    )
    links = wh.table("customer_links").select(
        F.col("customer_code").alias("_c_code"), "rel_customer_vendor_code",
        "rel_customer_route_code", "__start_date", "__end_date",
    )
    on = [("customer_code", "_c_code")]
    if "order_group" in lines.columns:
        groups = F.explode(F.sequence(F.lit(0), F.lit(ORDER_GROUPS - 1)))
        links = links.withColumn("_c_group", groups).hint("merge")
        on.append(("order_group", "_c_group"))
    x = point_in_time_join(lines, links, on, "order_date")
    x = point_in_time_join(x, products, [("sku_code", "_p_code")], "order_date", "_p_start", "_p_end")
    return x.withColumnsRenamed({
        "order_code": "order_no", "settlement_date": "settle_date", "quantity_sold": "quantity",
        "net_revenue": "nsr", "isgift": "is_gift"})


@model("settled_lines", shared=True)
def settled_lines(wh: Warehouse) -> DataFrame:
    """The rows of ``int_sales_settled`` per customer, with the customer, product and SKU group.

    ``counted`` marks one of the rows that are equal but for gift, route and invoice: the
    gated measures count these once.  The exports are shuffled once for all of this.
    """
    if wh.has("int_sales_settled"):  # stored by an earlier refresh; its other rows are of no use here
        x = dealt_by_order(with_bridge(wh, wh.table("int_sales_settled")), "order_no")
    else:
        lines = (dealt_by_order(wh.table("latest_sales_lines")) if wh.has("latest_sales_lines")
                 else latest_lines(wh.source("sales_data")))
        x = with_sale_versions(wh, lines).select(
            *DEALT_BY, "product_code", "sku_group_code", *INT_SALES_COLUMNS).distinct()
    alike = Window.partitionBy(*DEALT_BY, *COUNTED_ONCE).orderBy(F.col("rel_customer_vendor_code").desc_nulls_last())
    return x.withColumn("counted", F.row_number().over(alike) == 1).drop("order_group")


@model("int_sales_settled", shared=True)
def int_sales_settled(wh: Warehouse) -> DataFrame:
    """Latest line exports with product, customer-vendor and customer-route
    versions resolved at the order date; distinct rows.

    The relationship codes hold the customer, so only rows without any can be equal
    between customers.
    """
    lines = wh.table("settled_lines")
    unknown = F.col("rel_customer_vendor_code").isNull() & F.col("rel_customer_route_code").isNull()
    return lines.filter(~unknown).select(*INT_SALES_COLUMNS).union(
        lines.filter(unknown).select(*INT_SALES_COLUMNS).distinct())


def settle_lines(wh: Warehouse, latest: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """The rows of ``int_sales_settled`` for some latest line exports.  Rows that differ
    in a column of ``also`` are kept apart."""
    return with_sale_versions(wh, latest).select(*also, *INT_SALES_COLUMNS).distinct()


@model("fact_sales_settled")
def fact_sales_settled(wh: Warehouse) -> DataFrame:
    """Distinct order headers of the settled-sales lines."""
    return wh.table("int_sales_settled").select(
        "rel_customer_vendor_code", "rel_customer_route_code", "order_no", "invoice_code",
        "order_date", "settle_date", "invoice_date",
    ).distinct()


@model("detailed_sales_product")
def detailed_sales_product(wh: Warehouse) -> DataFrame:
    """Order lines of the settled sales, not made distinct."""
    return wh.table("int_sales_settled").select(
        "order_no", "product_code_sid", "quantity", "nsr", "is_gift"
    )


@model("bridged_sales")
def bridged_sales(wh: Warehouse) -> DataFrame:
    """Settled-sales lines covered by a customer-vendor bridge row, with the
    bridge's customer code and the product's code and SKU group.

    Lines without such a bridge row drop out of every KPI.  ``counted`` is as in
    ``settled_lines``.
    """
    return wh.table("settled_lines").filter(F.col("rel_customer_vendor_code").isNotNull())


def with_bridge(wh: Warehouse, sales: DataFrame) -> DataFrame:
    """The covered ones of some settled-sales lines (see ``bridged_sales``)."""
    codes = wh.table("bridge_customer_vendor").select(
        "rel_customer_vendor_code", "customer_code"
    ).distinct()
    covered = sales.join(codes, "rel_customer_vendor_code", "inner")
    products = wh.table("dim_product").select(
        "product_code_sid", "product_code", "sku_group_code"
    )
    return covered.join(products, "product_code_sid", "left")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw exports) stating what these return.
# --------------------------------------------------------------------------

LATEST_SALES_LINES_BODY = """
SELECT customer_code, vendor_code, order_code, sku_code, isgift, quantity_sold, __export_date,
       CAST(try_strptime(order_date, '%d-%m-%Y') AS DATE) AS order_date,
       CAST(try_strptime(settlement_date, '%d-%m-%Y') AS DATE) AS settlement_date,
       invoice_code,
       CAST(try_strptime(invoice_date, '%d-%m-%Y') AS DATE) AS invoice_date,
       net_revenue
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY customer_code, vendor_code, order_code, sku_code, isgift, quantity_sold
    ORDER BY __export_date DESC, order_date DESC NULLS LAST, settlement_date DESC NULLS LAST,
             invoice_code DESC NULLS LAST, invoice_date DESC NULLS LAST,
             net_revenue DESC NULLS LAST) AS rn
  FROM sales_data
) WHERE rn = 1
"""

INT_SALES_SETTLED_BODY = """
SELECT DISTINCT l.order_code AS order_no, cv.rel_customer_vendor_code,
       cr.rel_customer_route_code, l.order_date, l.settlement_date AS settle_date,
       l.invoice_code, l.invoice_date, p.product_code_sid, l.quantity_sold AS quantity,
       l.net_revenue AS nsr, l.isgift AS is_gift
FROM latest_sales_lines l
LEFT JOIN dim_product p
  ON p.product_code = l.sku_code AND l.order_date BETWEEN p.__start_date AND p.__end_date
LEFT JOIN (SELECT DISTINCT customer_code, customer_code_sid, __start_date, __end_date
           FROM dim_customer) c
  ON c.customer_code = l.customer_code AND l.order_date BETWEEN c.__start_date AND c.__end_date
LEFT JOIN relationship_customer_vendor cv
  ON cv.customer_code_sid = c.customer_code_sid
 AND l.order_date BETWEEN cv.__start_date AND cv.__end_date
LEFT JOIN relationship_customer_route cr
  ON cr.customer_code_sid = c.customer_code_sid
 AND l.order_date BETWEEN cr.__start_date AND cr.__end_date
"""

SALES_CTES = [
    *BRIDGE_CTES,
    ("product_obs", PRODUCT_OBS),
    ("dim_product", DIM_PRODUCT_BODY),
    ("latest_sales_lines", LATEST_SALES_LINES_BODY),
    ("int_sales_settled", INT_SALES_SETTLED_BODY),
]

LATEST_SALES_LINES_SQL = LATEST_SALES_LINES_BODY
INT_SALES_SETTLED_SQL = with_ctes(SALES_CTES, "SELECT * FROM int_sales_settled")
FACT_SALES_SETTLED_SQL = with_ctes(SALES_CTES, """
SELECT DISTINCT rel_customer_vendor_code, rel_customer_route_code, order_no, invoice_code,
       order_date, settle_date, invoice_date
FROM int_sales_settled""")
DETAILED_SALES_PRODUCT_SQL = with_ctes(SALES_CTES, """
SELECT order_no, product_code_sid, quantity, nsr, is_gift FROM int_sales_settled""")

SALES_EXPORT_LOAD_SQL = """
SELECT order_code, customer_code, vendor_code,
       CAST(try_strptime(order_date, '%d-%m-%Y') AS DATE) AS order_date,
       CAST(try_strptime(settlement_date, '%d-%m-%Y') AS DATE) AS settlement_date,
       invoice_code, CAST(try_strptime(invoice_date, '%d-%m-%Y') AS DATE) AS invoice_date,
       sku_code, quantity_sold, net_revenue, isgift, __export_date
FROM sales_data WHERE try_strptime(order_date, '%d-%m-%Y') IS NOT NULL
"""

SALES_EXPORT_QUARANTINE_SQL = """
SELECT *, 'bad_order_date' AS reason
FROM sales_data WHERE try_strptime(order_date, '%d-%m-%Y') IS NULL
"""
