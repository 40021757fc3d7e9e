"""Reports over document lines: returns, reversals, unbilled and pending work,
parts issued to an order, technician hours, item revenue, monthly billing,
business lines of items and the tracing of warranty invoice lines.

Lines are read once per job and repeated extracts are collapsed by ``id``
(``dropDuplicates`` aggregates map-side before the shuffle). Line-to-line links
(a credit line's original line, an invoice line's order line) are equi-joins on
line ids; sums per order, item or month are partial aggregations, so a popular
order, item or branch never has to sit in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postventa.functions import month_start, text_after_dash
from postventa.operators.documents import (
    CREDIT_NOTE,
    INVOICE,
    SUB_ORDER,
    WORK_ORDER,
    is_valid_billing,
)
from postventa.operators.restrict import only
from postventa.operators.versions import current_headers, shared_stage, unique_lines
from postventa.plans.documents import order_family
from postventa.session import output_location, stored
from postventa.sources import read_table
from postventa.sources.sinks import read_written, write_table

# Item groups of the body-shop business lines: groups named after themselves,
# the group shown as 'TOT', and the groups split by their subgroup name.
NAMED_GROUPS = (1321, 1322, 1323, 1326)
TOT_GROUP = 1337
SPLIT_GROUPS = (1332, 1341)
# Transaction classes of order lines that are not billable work.
EXCLUDED_TRANSACTIONS = (2, -1, 46, 47)

SPARE_PARTS = "REPUESTOS"
LABOUR = "MANO DE OBRA"
SHOP_SUPPLY = "S"

LINE_AMOUNT = "decimal(27,6)"


def vat_factor(pct: str | Column = "porcentaje_iva") -> Column:
    """1 + VAT percent / 100, exact (percent is decimal(5,2), so at most 10.9999)."""
    col = F.col(pct) if isinstance(pct, str) else pct
    return (F.lit(1) + col * F.lit(Decimal("0.01"))).cast("decimal(7,4)")


def net_amount() -> Column:
    """abs(price) * abs(quantity), exact."""
    return (F.abs("precio_cotizado") * F.abs("cantidad_und")).cast(LINE_AMOUNT)


def is_work() -> Column:
    """Billable work: ``facturar_a`` set and not a shop supply."""
    return F.col("facturar_a").isNotNull() & (F.col("facturar_a") != SHOP_SUPPLY)


def is_supply() -> Column:
    return F.col("facturar_a") == SHOP_SUPPLY


def billed_line_ids(lines: DataFrame) -> DataFrame:
    """Distinct order-line ids that some line bills (``id_componenteprincipalest``)."""
    return (
        lines.filter(F.col("id_componenteprincipalest").isNotNull())
        .select(F.col("id_componenteprincipalest").alias("id"))
        .distinct()
    )


def returned_quantities(lines: DataFrame) -> DataFrame:
    """Per line id, the quantity returned by lines pointing to it (sum of abs)."""
    return (
        lines.filter(F.col("id_cot_cotizacion_item_dev").isNotNull())
        .groupBy(F.col("id_cot_cotizacion_item_dev").alias("id"))
        .agg(F.sum(F.abs("cantidad")).alias("devuelta"))
    )


def lines_of(lines: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Lines, without repeats, whose ``key`` is one of ``ids``' single column.

    The restriction is a semi join applied before repeats are removed (repeats
    are exact copies, so they share every key), so only the lines asked for are
    shuffled, however large the line table is."""
    wanted = ids.select(ids.columns[0]).withColumnRenamed(ids.columns[0], key)
    return unique_lines(lines.join(wanted, key, "left_semi"))


def _valid_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of valid invoices and credit notes, with the header's sw, branch and date."""
    valid = current_headers(headers).filter(is_valid_billing()).select(
        F.col("id").alias("id_cot_cotizacion"),
        F.col("sw").alias("doc_sw"),
        F.col("id_cot_bodega").alias("doc_bodega"),
        F.col("id_emp").alias("doc_empresa"),
        F.col("fecha").alias("doc_fecha"),
    )
    # Join first, then drop repeats: one shuffle of the lines on the document
    # id, and only the valid documents' lines reach the de-duplication.
    return unique_lines(lines.join(valid, "id_cot_cotizacion"))


# --- line-level reports -----------------------------------------------------


def credit_reversal(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Credit-note lines with minus the hours and minus the price of the invoice
    line they reverse (null when the link or the line is missing)."""
    notes = current_headers(headers).filter(F.col("sw") == CREDIT_NOTE).select(F.col("id").alias("id_cot_cotizacion"))
    credit_lines = lines_of(lines, notes, "id_cot_cotizacion").select(
        "id", F.col("id_cot_cotizacion_item_dev").alias("id_original")
    )
    reversed_ids = credit_lines.select("id_original").filter(F.col("id_original").isNotNull())
    originals = lines_of(lines, reversed_ids, "id").select(
        F.col("id").alias("id_original"), F.col("tiempo").alias("o_tiempo"), F.col("precio_cotizado").alias("o_precio")
    )
    joined = credit_lines.join(originals, "id_original", "left")
    return joined.select(
        "id",
        "id_original",
        (-F.col("o_tiempo")).cast("decimal(10,2)").alias("tiempo"),
        (-F.col("o_precio")).cast("decimal(16,4)").alias("valor_hora"),
    )


def lines_net_of_returns(lines: DataFrame) -> DataFrame:
    """Lines with quantity left after their returns: returned and remaining quantity."""
    # One narrow projection for both uses, so Spark reuses a single shuffle.
    unique = unique_lines(lines.select("id", "cantidad", "id_cot_cotizacion_item_dev"))
    joined = unique.select("id", "cantidad").join(returned_quantities(unique), "id", "left")
    devuelta = F.coalesce(F.col("devuelta"), F.lit(0)).cast("decimal(20,2)")
    restante = (F.col("cantidad") - devuelta).cast("decimal(21,2)")
    return joined.select("id", "cantidad", devuelta.alias("devuelta"), restante.alias("restante")).filter(
        F.col("restante") > 0
    )


def unbilled_order_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of work orders and sub-orders that no line bills yet (``NOT EXISTS``)."""
    order_docs = current_headers(headers).filter(F.col("sw").isin(SUB_ORDER, WORK_ORDER)).select(
        F.col("id").alias("id_cot_cotizacion")
    )
    order_lines = lines_of(lines, order_docs, "id_cot_cotizacion")
    return order_lines.join(billed_line_ids(lines), "id", "left_anti").select(
        "id", "id_cot_cotizacion", "facturar_a"
    )


def invoice_price_deviation(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Valid invoice lines billed at another price, or a larger quantity, than
    the order line they bill."""
    invoices = current_headers(headers).filter(is_valid_billing() & (F.col("sw") == INVOICE)).select(
        F.col("id").alias("id_cot_cotizacion")
    )
    billed = lines_of(lines, invoices, "id_cot_cotizacion").select(
        "id",
        F.col("id_componenteprincipalest").alias("id_linea_orden"),
        F.col("precio_cotizado").alias("precio_factura"),
        F.col("cantidad_und").alias("cantidad_factura"),
    )
    named = billed.select("id_linea_orden").filter(F.col("id_linea_orden").isNotNull())
    order_lines = lines_of(lines, named, "id").select(
        F.col("id").alias("id_linea_orden"),
        F.col("precio_cotizado").alias("precio_orden"),
        F.col("cantidad_und").alias("cantidad_orden"),
    )
    joined = billed.join(order_lines, "id_linea_orden")
    differs = (F.col("precio_factura") != F.col("precio_orden")) | (F.col("cantidad_factura") > F.col("cantidad_orden"))
    return joined.filter(differs).select(
        "id", "id_linea_orden", "precio_factura", "precio_orden", "cantidad_factura", "cantidad_orden"
    )


def double_billed_work(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Order lines billed for more than was ordered, after the credits of the invoice
    lines that bill them, with the excess quantity and its value at the ordered price."""
    billing = _valid_lines(headers, lines)
    quantity = F.abs("cantidad_und")
    credited = (
        billing.filter((F.col("doc_sw") == CREDIT_NOTE) & F.col("id_cot_cotizacion_item_dev").isNotNull())
        .groupBy(F.col("id_cot_cotizacion_item_dev").alias("id"))
        .agg(F.sum(quantity).alias("devuelto"))
    )
    billed = (
        billing.filter((F.col("doc_sw") == INVOICE) & F.col("id_componenteprincipalest").isNotNull())
        .select("id", "id_cot_cotizacion", F.col("id_componenteprincipalest").alias("id_linea_orden"), quantity.alias("cantidad"))
        .join(credited, "id", "left")
        .groupBy("id_linea_orden")
        .agg(
            F.countDistinct("id_cot_cotizacion").alias("facturas"),
            F.sum("cantidad").cast("decimal(20,2)").alias("facturado"),
            F.coalesce(F.sum("devuelto"), F.lit(0)).cast("decimal(20,2)").alias("acreditado"),
        )
    )
    order_docs = current_headers(headers).filter(F.col("sw").isin(SUB_ORDER, WORK_ORDER)).select(
        F.col("id").alias("id_cot_cotizacion")
    )
    ordered = lines_of(lines, order_docs, "id_cot_cotizacion").select(
        F.col("id").alias("id_linea_orden"), F.col("id_cot_cotizacion").alias("id_orden"),
        quantity.cast("decimal(10,2)").alias("pedido"), F.abs("precio_cotizado").alias("precio"),
    )
    excess = (F.col("facturado") - F.col("acreditado") - F.col("pedido")).cast("decimal(22,2)")
    return (
        ordered.join(billed, "id_linea_orden")
        .withColumn("exceso", excess)
        .filter(F.col("exceso") > 0)
        .select(
            "id_linea_orden", "id_orden", "facturas", "pedido", "facturado", "acreditado", "exceso",
            (F.col("exceso") * F.col("precio")).cast("decimal(38,6)").alias("valor"),
        )
    )


def ordinary_billing_lines(headers: DataFrame, lines: DataFrame, warranty: DataFrame) -> DataFrame:
    """Lines of valid invoices and credit notes whose document is ``NOT IN`` the
    warranty/consolidated list, with SQL's null rule: one null id in the list
    empties the result.

    Written as an anti join on the non-null ids plus a filter on a scalar
    subquery ("the list holds a null"), so the list is never broadcast whole
    (a null-aware anti join would have to broadcast it)."""
    listed = warranty.filter(F.col("id_factura").isNotNull()).select(F.col("id_factura").alias("id_cot_cotizacion"))
    has_null = warranty.select(F.count(F.when(F.col("id_factura").isNull(), 1))).scalar()
    rows = _valid_lines(headers, lines).join(listed, "id_cot_cotizacion", "left_anti").filter(has_null == 0)
    return rows.select(
        "id",
        "id_cot_cotizacion",
        F.col("doc_sw").alias("sw"),
        (F.col("cantidad_und") * F.col("doc_sw")).cast("decimal(16,2)").alias("cantidad_signada"),
    )


# --- per order ---------------------------------------------------------------


def pending_work_by_order(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Unbilled work and supplies of each work order and its direct sub-orders,
    net (abs(p) * abs(q)) and with VAT (p * q * (1 + VAT/100)), exact."""
    family = order_family(headers).withColumnRenamed("id_documento", "id_cot_cotizacion")
    candidates = lines_of(lines, family.select("id_cot_cotizacion"), "id_cot_cotizacion")
    billed = billed_line_ids(
        lines.join(candidates.select(F.col("id").alias("id_componenteprincipalest")), "id_componenteprincipalest", "left_semi")
    )
    rows = candidates.join(billed, "id", "left_anti").join(family, "id_cot_cotizacion")
    gross = (F.col("precio_cotizado") * F.col("cantidad_und")).cast(LINE_AMOUNT) * vat_factor()
    zero = F.lit(0).cast("decimal(38,10)")

    def total(cond: Column, amount: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, amount)), zero).cast("decimal(38,10)")

    sums = rows.groupBy("id_orden").agg(
        total(is_work(), net_amount()).alias("trabajo_neto"),
        total(is_work(), gross).alias("trabajo_total"),
        total(is_supply(), net_amount()).alias("insumo_neto"),
        total(is_supply(), gross).alias("insumo_total"),
    )
    orders = family.select("id_orden").distinct()
    out = orders.join(sums, "id_orden", "left")
    return out.select("id_orden", *[F.coalesce(F.col(c), zero).alias(c) for c in (
        "trabajo_neto", "trabajo_total", "insumo_neto", "insumo_total")])


def served_anchor(current: DataFrame, parties: DataFrame) -> DataFrame:
    """Anchor time of each work order: the insurer's authorisation when the order
    names an insurer with a non-blank name, else the order's date."""
    orders = current.filter(F.col("sw") == WORK_ORDER)
    insurers = parties.filter(F.trim("razon_social") != "").select(
        F.col("id").alias("id_cot_cliente2"), F.lit(True).alias("__named")
    )
    joined = orders.join(insurers, "id_cot_cliente2", "left")
    anchor = F.when(F.col("__named").isNotNull(), F.col("fecha_cartera")).otherwise(F.col("fecha"))
    return joined.select(F.col("id").alias("id_orden"), anchor.alias("ancla"))


def parts_served(headers: DataFrame, lines: DataFrame, parties: DataFrame, days: int = 2) -> DataFrame:
    """Parts served from the raw header and line extracts (see :func:`served_by_order`)."""
    current = current_headers(headers).select(
        "id", "sw", "id_cot_cotizacion_sig", "id_cot_cliente2", "fecha", "fecha_cartera"
    )
    return served_by_order(stored(current), lines, parties, days)


def served_by_order(
    current: DataFrame, lines: DataFrame, parties: DataFrame, days: int = 2, orders: DataFrame | None = None
) -> DataFrame:
    """Parts quantity issued to each work order (on the order or on documents
    linked to it) within ``days`` days of its anchor, and since the anchor.
    ``current`` holds the current header versions; with ``orders`` (one id column)
    only those orders are computed."""
    anchors = served_anchor(current, parties)
    if orders is not None:
        anchors = only(anchors, orders, "id_orden")
    linked = current.filter(F.col("id_cot_cotizacion_sig").isNotNull()).select(
        F.col("id").alias("id_cot_cotizacion"), F.col("id_cot_cotizacion_sig").alias("id_orden")
    )
    itself = anchors.select(F.col("id_orden").alias("id_cot_cotizacion"), "id_orden")
    # An order linked to itself is one document.
    docs = itself.unionByName(linked.join(anchors.select("id_orden"), "id_orden", "left_semi")).distinct()
    parts = lines_of(lines.filter(F.col("tipo_operacion") == SPARE_PARTS), docs, "id_cot_cotizacion").select(
        "id_cot_cotizacion", "cantidad", "fecha_tran"
    )
    rows = parts.join(docs, "id_cot_cotizacion").join(anchors, "id_orden")
    window_end = F.col("ancla") + F.make_interval(days=F.lit(days))
    first = (F.col("fecha_tran") >= F.col("ancla")) & (F.col("fecha_tran") <= window_end)
    since = F.col("fecha_tran") >= F.col("ancla")
    sums = rows.groupBy("id_orden").agg(
        F.sum(F.when(first, F.col("cantidad"))).alias("primer_servido"),
        F.sum(F.when(since, F.col("cantidad"))).alias("servido_actual"),
    )
    zero = F.lit(0).cast("decimal(20,2)")
    return anchors.select("id_orden").join(sums, "id_orden", "left").select(
        "id_orden",
        F.coalesce(F.col("primer_servido").cast("decimal(20,2)"), zero).alias("primer_servido"),
        F.coalesce(F.col("servido_actual").cast("decimal(20,2)"), zero).alias("servido_actual"),
    )


# --- per technician, item, branch ---------------------------------------------


def labour_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Billed labour lines of a technician with their month and hours, negative on credit notes."""
    rows = _valid_lines(headers, lines).filter(
        (F.col("tipo_operacion") == LABOUR) & F.col("id_operario").isNotNull()
    )
    hours = F.abs(F.coalesce(F.col("tiempo"), F.lit(0))) * F.col("doc_sw")
    return rows.select(
        "id_operario", "doc_empresa", "doc_bodega", month_start("fecha_tran").alias("mes"), hours.alias("horas")
    )


def technician_hours(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Labour hours billed per technician and month, credit notes subtracted."""
    return labour_lines(headers, lines).groupBy("id_operario", "mes").agg(
        F.sum("horas").cast("decimal(20,2)").alias("horas"), F.count(F.lit(1)).alias("lineas")
    )


def item_revenue(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Net billed amount per item over valid invoices less credit notes."""
    rows = _valid_lines(headers, lines)
    return rows.groupBy("id_cot_item").agg(
        F.sum(net_amount() * F.col("doc_sw")).cast("decimal(38,6)").alias("neto")
    )


def top_items_by_revenue(headers: DataFrame, lines: DataFrame, catalog: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` items with the highest net billed amount (ties: smaller id).

    Spark plans ``orderBy().limit(n)`` as a per-partition top-n followed by a
    merge of n rows per partition, so the ranking never sorts the whole set."""
    top = item_revenue(headers, lines).orderBy(F.col("neto").desc(), F.col("id_cot_item").asc()).limit(n)
    items = catalog.select(F.col("id").alias("id_cot_item"), "codigo", "descripcion")
    ranked = top.join(items, "id_cot_item", "left")
    # At most n rows remain here, so a global window is cheap.
    order = Window.orderBy(F.col("neto").desc(), F.col("id_cot_item").asc())
    return ranked.select(
        F.row_number().over(order).cast("int").alias("puesto"), "id_cot_item", "codigo", "descripcion", "neto"
    )


def monthly_billing_by_branch(headers: DataFrame, lines: DataFrame, branches: DataFrame) -> DataFrame:
    """Net billed work and supplies per branch and month: abs(price) * abs(qty)
    signed by the document class, so a credit note offsets its invoice."""
    rows = _valid_lines(headers, lines)
    signed = net_amount() * F.col("doc_sw")
    zero = F.lit(0).cast("decimal(38,6)")
    sums = rows.groupBy(F.col("doc_bodega").alias("id_cot_bodega"), month_start("doc_fecha").alias("mes")).agg(
        F.coalesce(F.sum(F.when(is_work(), signed)), zero).cast("decimal(38,6)").alias("trabajo"),
        F.coalesce(F.sum(F.when(is_supply(), signed)), zero).cast("decimal(38,6)").alias("insumos"),
        F.count(F.lit(1)).alias("lineas"),
    )
    names = branches.select(F.col("id").alias("id_cot_bodega"), F.col("descripcion").alias("bodega"))
    return sums.join(names, "id_cot_bodega", "left").select(
        "id_cot_bodega", "bodega", "mes", "trabajo", "insumos", "lineas"
    )


def classify_items(catalog: DataFrame) -> DataFrame:
    """Body-shop business line of every catalogue item of the listed groups."""
    group = F.col("id_cot_grupo")
    split = F.when(F.upper("subgrupo").contains("TAL"), text_after_dash("subgrupo")).otherwise(F.lit("VEHICULOS"))
    linea = (
        F.when(group.isin(*NAMED_GROUPS), F.col("grupo"))
        .when(group == TOT_GROUP, F.lit("TOT"))
        .when(group.isin(*SPLIT_GROUPS), split)
    )
    return catalog.filter(group.isin(*NAMED_GROUPS, TOT_GROUP, *SPLIT_GROUPS)).select(
        F.col("id").alias("id_cot_item"), linea.alias("linea")
    )


def item_business_line(catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """Body-shop business line of every item used on a line; other groups drop out."""
    used = lines.select("id_cot_item").distinct()
    return classify_items(catalog).join(used, "id_cot_item", "left_semi")


# --- warranty invoices ------------------------------------------------------


def warranty_lineage(warranty: DataFrame, headers: DataFrame, lines: DataFrame) -> DataFrame:
    """The lines of warranty or consolidated invoices, traced to their work orders (see
    :func:`trace_invoice_lines`)."""
    current = stored(current_headers(headers).select("id", "sw", "id_cot_cotizacion_sig", "idv"))
    invoices = only(current, warranty.select("id_factura"), "id").select(
        F.col("id").alias("id_cot_cotizacion"), F.col("id_cot_cotizacion_sig").alias("orden_final")
    )
    invoice_lines = unique_lines(lines.join(invoices, "id_cot_cotizacion")).select(
        F.col("id_cot_cotizacion").alias("id_factura"),
        F.col("id").alias("id_linea_factura"),
        F.col("id_componenteprincipalest").alias("id_linea_orden"),
        "orden_final",
    )
    return trace_invoice_lines(stored(invoice_lines), current, lines)


def trace_invoice_lines(invoice_lines: DataFrame, current: DataFrame, lines: DataFrame) -> DataFrame:
    """Trace invoice lines to the order line each one bills, that line's original
    order and the final order.

    ``invoice_lines`` has ``id_factura``, ``id_linea_factura``, ``id_linea_orden`` (the
    order line it names) and ``orden_final`` (the invoice's link). The link must name
    the order line's document, that document's parent, or one of the two
    production-order links, a residual condition evaluated on the joined row.
    ``current`` holds the current header versions; ``lines`` may hold repeats. Only
    the order lines named and their returns are read from ``lines``."""
    order_line_ids = invoice_lines.select("id_linea_orden").filter(F.col("id_linea_orden").isNotNull())
    named = lines_of(lines, order_line_ids, "id")
    returns = returned_quantities(lines_of(lines, order_line_ids, "id_cot_cotizacion_item_dev"))
    order_lines = (
        named.join(returns, "id", "left")
        .filter(
            (F.col("id_cot_tipo_tran").isNull() | ~F.col("id_cot_tipo_tran").isin(*EXCLUDED_TRANSACTIONS))
            & F.col("tipo_operacion").isNotNull()
            & (F.col("cantidad") > F.coalesce(F.col("devuelta"), F.lit(0)))
        )
        .select(
            F.col("id").alias("id_linea_orden"),
            F.col("id_cot_cotizacion").alias("h_id"),
            "id_prd_orden_estruc",
            "id_prd_orden_estructurapt",
        )
    )
    known = current.select(F.col("id").alias("h_parent"), F.lit(True).alias("parent_found"))
    order_docs = (
        current.filter(F.col("sw") != INVOICE)
        .select(F.col("id").alias("h_id"), F.col("id_cot_cotizacion_sig").alias("h_parent"), F.col("idv").alias("h_idv"))
        .join(known, "h_parent", "left")
    )
    traced = invoice_lines.join(order_lines, "id_linea_orden").join(order_docs, "h_id")
    link = F.col("orden_final")
    matches = (
        (link == F.col("h_id"))
        | (link == F.col("h_parent"))
        | (link == F.col("id_prd_orden_estruc"))
        | (link == F.col("id_prd_orden_estructurapt"))
    )
    original = (
        F.when(F.col("h_idv").isNotNull(), F.col("h_idv"))
        .when(F.col("h_parent").isNotNull(), F.when(F.col("parent_found"), F.col("h_parent")))
        .otherwise(F.col("h_id"))
    )
    return traced.filter(matches).select(
        "id_factura", "id_linea_factura", "id_linea_orden", original.alias("orden_original"), "orden_final"
    )


# --- jobs -------------------------------------------------------------------


def _hl(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "doc_headers"), read_table(spark, root, "doc_lines")


def credit_reversal_job(spark: SparkSession, root: str) -> DataFrame:
    return credit_reversal(*_hl(spark, root))


def lines_net_of_returns_job(spark: SparkSession, root: str) -> DataFrame:
    return lines_net_of_returns(read_table(spark, root, "doc_lines"))


def unbilled_order_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return unbilled_order_lines(*_hl(spark, root))


def invoice_price_deviation_job(spark: SparkSession, root: str) -> DataFrame:
    return invoice_price_deviation(*_hl(spark, root))


def ordinary_billing_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return ordinary_billing_lines(*_hl(spark, root), read_table(spark, root, "warranty_invoices"))


def pending_work_by_order_job(spark: SparkSession, root: str) -> DataFrame:
    return pending_work_by_order(*_hl(spark, root))


def parts_served_job(spark: SparkSession, root: str) -> DataFrame:
    return parts_served(*_hl(spark, root), read_table(spark, root, "parties"))


def technician_hours_job(spark: SparkSession, root: str) -> DataFrame:
    return technician_hours(*_hl(spark, root))


def top_items_by_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return top_items_by_revenue(*_hl(spark, root), read_table(spark, root, "catalog"))


def monthly_billing_by_branch_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_billing_by_branch(*_hl(spark, root), read_table(spark, root, "branches"))


def item_business_line_job(spark: SparkSession, root: str) -> DataFrame:
    return item_business_line(read_table(spark, root, "catalog"), read_table(spark, root, "doc_lines"))


def warranty_lineage_job(spark: SparkSession, root: str) -> DataFrame:
    return warranty_lineage(read_table(spark, root, "warranty_invoices"), *_hl(spark, root))


def doc_lines_clean_job(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Write document lines without repeats as a clean table, and lines whose
    document is unknown to a quarantine table beside it; return the clean table."""
    headers = read_table(spark, root, "doc_headers").select(F.col("id").alias("id_cot_cotizacion")).distinct()
    unique = shared_stage(unique_lines(read_table(spark, root, "doc_lines")))
    clean = unique.join(headers, "id_cot_cotizacion", "left_semi").select(
        "id",
        "id_cot_cotizacion",
        "id_cot_item",
        "facturar_a",
        "tipo_operacion",
        "cantidad_und",
        "precio_cotizado",
        "porcentaje_iva",
        "fecha_tran",
        (F.col("precio_cotizado") * F.col("cantidad_und")).cast("decimal(27,6)").alias("neto"),
    )
    orphans = unique.join(headers, "id_cot_cotizacion", "left_anti").withColumn(
        "motivo", F.lit("documento desconocido")
    )
    target = output_location(spark, "doc_lines_clean", location)
    write_table(clean, target)
    write_table(orphans, target + "_cuarentena")
    unique.unpersist()
    return read_written(spark, target)


def double_billed_work_job(spark: SparkSession, root: str) -> DataFrame:
    return double_billed_work(read_table(spark, root, "doc_headers"), read_table(spark, root, "doc_lines"))
