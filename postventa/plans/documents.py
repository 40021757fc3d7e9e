"""Reports over document headers: validity, balances, fiscal numbers, links
between documents, milestones and per-party or per-branch summaries.

Every job starts from the current version of each header (the row with the
greatest ``fecha_modificacion``). Aggregations are plain ``groupBy`` with
partial aggregation before the shuffle, so a branch, adviser or insurer that
holds a large share of the documents is combined map-side instead of being sent
whole to one task. "Pick one row per group" steps are written as ``max`` of a
struct rather than as a ranking window for the same reason.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postventa.functions import days_between, fiscal_number, hours_between, month_start, normalized_vin, ntz_literal
from postventa.operators.documents import (
    CREDIT_NOTE,
    INVOICE,
    SUB_ORDER,
    WORK_ORDER,
    is_credit_note_type,
    is_valid_billing,
    not_remittance_or_transfer,
    not_voided,
)
from postventa.operators.graph import follow_links
from postventa.operators.versions import current_headers
from postventa.sources import read_table

# Moment used by the jobs whose result depends on "now" when none is given.
DEFAULT_AS_OF = dt.datetime(2024, 1, 1)
# Moment of the default backlog snapshot.
DEFAULT_BACKLOG_AT = dt.datetime(2023, 6, 30, 18, 0)

MONEY_SUM = "decimal(26,4)"


def valid_billing_headers(headers: DataFrame) -> DataFrame:
    """Current headers of invoices and credit notes that count."""
    return current_headers(headers).filter(is_valid_billing())


# --- validity, balances, fiscal numbers ------------------------------------


def valid_documents(headers: DataFrame) -> DataFrame:
    """Invoices and credit notes that are not voided, remittances or transfers."""
    return valid_billing_headers(headers).select("id", "sw", "id_cot_bodega", "fecha")


def outstanding_balance(headers: DataFrame) -> DataFrame:
    """Unpaid balance of every invoice and credit note: total less applied payments."""
    docs = current_headers(headers).filter(F.col("sw").isin(INVOICE, CREDIT_NOTE))
    aplicado = F.coalesce(F.col("valor_aplicado"), F.lit(0).cast("decimal(16,4)")).cast("decimal(16,4)")
    return docs.select(
        "id",
        F.col("total_total").alias("total"),
        aplicado.alias("aplicado"),
        (F.col("total_total") - aplicado).cast("decimal(17,4)").alias("saldo"),
    )


def fiscal_numbers(headers: DataFrame, branches: DataFrame) -> DataFrame:
    """Printed fiscal number of every valid invoice and credit note."""
    docs = valid_billing_headers(headers).select("id", "id_cot_bodega", "ecu_emision", "numero_cotizacion")
    sites = branches.select(F.col("id").alias("id_cot_bodega"), "ecu_establecimiento")
    joined = docs.join(sites, "id_cot_bodega", "left")
    return joined.select(
        "id", fiscal_number("ecu_establecimiento", "ecu_emision", "numero_cotizacion").alias("factura")
    )


def credit_note_links(headers: DataFrame, branches: DataFrame) -> DataFrame:
    """Each credit note with its original invoice's id, fiscal number and type
    ('' for both texts when the link is null or the invoice is missing)."""
    current = current_headers(headers)
    notes = current.filter(F.col("sw") == CREDIT_NOTE).select("id", F.col("id_factura_origen").alias("id_factura"))
    invoices = current.select(
        F.col("id").alias("id_factura"),
        F.col("id_cot_bodega").alias("inv_bodega"),
        F.col("ecu_emision").alias("inv_emision"),
        F.col("numero_cotizacion").alias("inv_numero"),
        F.col("tipo_descripcion").alias("inv_tipo"),
        F.lit(True).alias("inv_found"),
    )
    sites = branches.select(F.col("id").alias("inv_bodega"), "ecu_establecimiento")
    joined = notes.join(invoices, "id_factura", "left").join(sites, "inv_bodega", "left")
    found = F.coalesce(F.col("inv_found"), F.lit(False))
    return joined.select(
        "id",
        "id_factura",
        F.when(found, fiscal_number("ecu_establecimiento", "inv_emision", "inv_numero"))
        .otherwise(F.lit(""))
        .alias("factura"),
        F.when(found, F.coalesce(F.col("inv_tipo"), F.lit(""))).otherwise(F.lit("")).alias("concepto"),
    )


def invoice_credit_netting(headers: DataFrame) -> DataFrame:
    """Per valid invoice: what its valid credit notes credit, the net left, and
    whether it is fully ('TOTAL'), partly ('PARCIAL') or not ('SIN_NC') credited."""
    valid = current_headers(headers).filter(not_voided() & not_remittance_or_transfer())
    invoices = valid.filter(F.col("sw") == INVOICE).select("id", F.col("total_total").alias("facturado"))
    credits = (
        valid.filter((F.col("sw") == CREDIT_NOTE) & F.col("id_factura_origen").isNotNull())
        .groupBy(F.col("id_factura_origen").alias("id"))
        .agg(F.count(F.lit(1)).alias("notas"), F.sum(F.abs("total_total")).alias("acreditado"))
    )
    joined = invoices.join(credits, "id", "left")
    notas = F.coalesce(F.col("notas"), F.lit(0)).cast("bigint")
    acreditado = F.coalesce(F.col("acreditado"), F.lit(0)).cast(MONEY_SUM)
    estado = (
        F.when(notas == 0, "SIN_NC")
        .when(F.col("facturado").isNotNull() & (acreditado >= F.col("facturado")), "TOTAL")
        .otherwise("PARCIAL")
    )
    return joined.select(
        "id",
        "facturado",
        notas.alias("notas"),
        acreditado.alias("acreditado"),
        (F.col("facturado") - acreditado).cast("decimal(27,4)").alias("neto"),
        estado.alias("estado"),
    )


# --- per party, per branch, per adviser --------------------------------------


def customer_value(headers: DataFrame, parties: DataFrame) -> DataFrame:
    """Per paying party: invoices, credit notes, net billed total, first and last date."""
    docs = valid_billing_headers(headers)
    per_party = docs.groupBy(F.col("id_cot_cliente").alias("id_cliente")).agg(
        F.count(F.when(F.col("sw") == INVOICE, 1)).alias("facturas"),
        F.count(F.when(F.col("sw") == CREDIT_NOTE, 1)).alias("notas"),
        F.sum(F.col("sw") * F.abs("total_total")).cast("decimal(27,4)").alias("neto"),
        F.min("fecha").alias("primera"),
        F.max("fecha").alias("ultima"),
    )
    names = parties.select(F.col("id").alias("id_cliente"), "razon_social")
    return per_party.join(names, "id_cliente", "left").select(
        "id_cliente", "razon_social", "facturas", "notas", "neto", "primera", "ultima"
    )


def _work_orders(headers: DataFrame) -> DataFrame:
    return current_headers(headers).filter(F.col("sw") == WORK_ORDER)


def adviser_performance(headers: DataFrame) -> DataFrame:
    """Per adviser and month of opening: orders opened, delivered, and mean stay
    in days of the delivered ones."""
    orders = _work_orders(headers).filter(not_voided())
    delivered = F.col("fecha_cambio_status_final").isNotNull()
    return orders.groupBy("id_usuario_vende", month_start("fecha").alias("mes")).agg(
        F.max(F.rtrim("usuario_vende")).alias("asesor"),
        F.count(F.lit(1)).alias("abiertas"),
        F.count(F.when(delivered, 1)).alias("entregadas"),
        F.avg(F.when(delivered, days_between("fecha", "fecha_cambio_status_final"))).alias("dias_promedio"),
    ).select("id_usuario_vende", "asesor", "mes", "abiertas", "entregadas", "dias_promedio")


def insurer_turnaround(headers: DataFrame, parties: DataFrame) -> DataFrame:
    """Per insurer: orders covered, orders authorised, mean and greatest hours
    from quote sent to authorisation."""
    orders = _work_orders(headers).filter(F.col("id_cot_cliente2").isNotNull())
    authorised = F.col("fecha_envio_ase").isNotNull() & F.col("fecha_cartera").isNotNull()
    hours = F.when(authorised, hours_between("fecha_envio_ase", "fecha_cartera"))
    per_insurer = orders.groupBy(F.col("id_cot_cliente2").alias("id_aseguradora")).agg(
        F.count(F.lit(1)).alias("ordenes"),
        F.count(F.when(authorised, 1)).alias("autorizadas"),
        F.avg(hours).alias("horas_promedio"),
        F.max(hours).alias("horas_max"),
    )
    names = parties.select(F.col("id").alias("id_aseguradora"), F.col("razon_social").alias("aseguradora"))
    return per_insurer.join(names, "id_aseguradora", "left").select(
        "id_aseguradora", "aseguradora", "ordenes", "autorizadas", "horas_promedio", "horas_max"
    )


def order_milestone_checks(headers: DataFrame) -> DataFrame:
    """Per branch: work orders whose milestone dates are missing or out of order."""
    orders = _work_orders(headers)

    def before(a: str, b: str) -> Column:
        return F.count(F.when(F.col(a) < F.col(b), 1))

    return orders.groupBy("id_cot_bodega").agg(
        F.count(F.lit(1)).alias("ordenes"),
        F.count(F.when(F.col("fecha_estimada").isNull(), 1)).alias("sin_promesa"),
        before("fecha_envio_ase", "fecha").alias("cotizacion_antes"),
        before("fecha_cambio_status_final", "fecha").alias("entrega_antes"),
        F.count(F.when(F.col("fecha_cartera").isNotNull() & F.col("id_cot_cliente2").isNull(), 1)).alias(
            "autorizacion_sin_aseguradora"
        ),
        before("fecha", "fecha_creacion").alias("apertura_despues"),
    )


def distinct_vehicles_approx(headers: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct vehicles billed per branch and month.

    A DataSketches HLL sketch per group (``2^lg_k`` buckets, about 0.8%
    relative standard error at the default) is built map-side and merged, so
    no vehicle id is shuffled. Small groups stay in the sketch's exact list
    mode, so they come out exact rather than off by a collision."""
    docs = valid_billing_headers(headers)
    return docs.groupBy("id_cot_bodega", month_start("fecha").alias("mes")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id_cot_item_lote", lg_k)).cast("double").alias("vehiculos")
    )


def stay_time_quantiles(headers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of hours in the workshop per branch
    and month of opening (rank error at most 1/``accuracy`` of the group size)."""
    delivered = _work_orders(headers).filter(F.col("fecha_cambio_status_final").isNotNull())
    stay = hours_between("fecha", "fecha_cambio_status_final")
    out = delivered.groupBy("id_cot_bodega", month_start("fecha").alias("mes")).agg(
        F.count(F.lit(1)).alias("ordenes"),
        F.percentile_approx(stay, [0.5, 0.9], accuracy).alias("__q"),
    )
    return out.select(
        "id_cot_bodega",
        "mes",
        "ordenes",
        F.col("__q")[0].cast("bigint").alias("p50"),
        F.col("__q")[1].cast("bigint").alias("p90"),
    )


def workshop_backlog(headers: DataFrame, branches: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Vehicles in the workshop at ``as_of`` (now unless given) per branch: count, oldest opening,
    mean age in days and how many are past their promised date."""
    at = ntz_literal(as_of or dt.datetime.now())
    open_orders = _work_orders(headers).filter(
        not_voided()
        & (F.col("fecha") <= at)
        & (F.col("fecha_cambio_status_final").isNull() | (F.col("fecha_cambio_status_final") > at))
    )
    per_branch = open_orders.groupBy("id_cot_bodega").agg(
        F.count(F.lit(1)).alias("abiertas"),
        F.min("fecha").alias("mas_antigua"),
        F.avg(days_between("fecha", at)).alias("edad_promedio"),
        F.count(F.when(F.col("fecha_estimada") < at, 1)).alias("vencidas"),
    )
    names = branches.select(F.col("id").alias("id_cot_bodega"), F.col("descripcion").alias("bodega"))
    return per_branch.join(names, "id_cot_bodega", "left").select(
        "id_cot_bodega", "bodega", "abiertas", "mas_antigua", "edad_promedio", "vencidas"
    )


# --- milestones of one order -------------------------------------------------


def first_invoice_dates(headers: DataFrame) -> DataFrame:
    """Earliest invoice date per work order (invoices linked by ``id_cot_cotizacion_sig``)."""
    invoices = current_headers(headers).filter(
        (F.col("sw") == INVOICE) & F.col("id_cot_cotizacion_sig").isNotNull()
    )
    return invoices.groupBy(F.col("id_cot_cotizacion_sig").alias("id")).agg(
        F.min("fecha").alias("primera_factura")
    )


def cycle_times(headers: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Hours and days between a work order's milestones. Hours count hour
    boundaries crossed, days count midnights; open orders run to
    ``as_of``, now unless given."""
    orders = current_headers(headers).filter(F.col("sw") == WORK_ORDER)
    joined = orders.join(first_invoice_dates(headers), "id", "left")
    end = F.coalesce(F.col("fecha_cambio_status_final"), ntz_literal(as_of or dt.datetime.now()))
    return joined.select(
        F.col("id").alias("id_orden"),
        F.coalesce(hours_between("fecha", "fecha_envio_ase"), F.lit(0).cast("bigint")).alias("h_cotizacion"),
        F.coalesce(hours_between("fecha_envio_ase", "fecha_cartera"), F.lit(0).cast("bigint")).alias(
            "h_autorizacion"
        ),
        hours_between("fecha_estimada", "fecha_cambio_status_final").alias("h_entrega"),
        hours_between("fecha", end).alias("h_permanencia"),
        days_between("fecha", end).alias("d_permanencia"),
        days_between("fecha_estimada", "primera_factura").alias("d_retraso"),
    )


def repeat_visits(headers: DataFrame, within_days: int = 30) -> DataFrame:
    """Work orders opened for a vehicle at most ``within_days`` after the delivery
    of that vehicle's previous order.

    The previous order is the one with the latest ``fecha`` before this order's
    (ties: larger id). Orders are first reduced to one row per vehicle and
    opening time; the "previous" step then runs in two levels, within a vehicle
    and day, and across the days of a vehicle on a per-day summary, so no task
    ever has to hold all orders of one vehicle, however many it has.
    """
    orders = current_headers(headers).filter(
        (F.col("sw") == WORK_ORDER) & F.col("id_cot_item_lote").isNotNull()
    ).select(
        "id", F.col("id_cot_item_lote").alias("veh"), "fecha", F.col("fecha_cambio_status_final").alias("entrega")
    )
    # One row per (vehicle, opening time): the order that wins ties (larger id).
    slots = orders.groupBy("veh", "fecha").agg(F.max(F.struct("id", "entrega")).alias("w"))
    slots = slots.withColumn("dia", F.to_date("fecha"))
    in_day = Window.partitionBy("veh", "dia").orderBy("fecha")
    slots = slots.withColumn("prev_in_day", F.lag("w").over(in_day))
    # Last slot of every (vehicle, day), and the one of the vehicle's previous day with orders.
    days = slots.groupBy("veh", "dia").agg(F.max(F.struct("fecha", "w")).alias("last"))
    across = Window.partitionBy("veh").orderBy("dia")
    days = days.select("veh", "dia", F.lag(F.col("last")["w"]).over(across).alias("prev_day_last"))
    prev = slots.join(days, ["veh", "dia"]).select(
        "veh", "fecha", F.coalesce("prev_in_day", "prev_day_last").alias("p")
    )
    joined = orders.join(prev, ["veh", "fecha"])
    delivered = F.col("p.entrega")
    keep = (delivered <= F.col("fecha")) & (F.col("fecha") <= delivered + F.make_interval(days=F.lit(within_days)))
    return joined.filter(keep).select(
        F.col("id").alias("id_orden"),
        F.col("veh").alias("id_vehiculo"),
        F.col("p.id").alias("id_orden_previa"),
        days_between(F.col("p.entrega"), F.col("fecha")).alias("dias"),
    )


# --- document links ----------------------------------------------------------


def order_family(headers: DataFrame) -> DataFrame:
    """Each work order with itself and its direct sub-orders (sw 2 or 46 linked to it)."""
    current = current_headers(headers)
    orders = current.filter(F.col("sw") == WORK_ORDER).select(F.col("id").alias("id_orden"))
    children = current.filter(
        F.col("sw").isin(SUB_ORDER, WORK_ORDER) & F.col("id_cot_cotizacion_sig").isNotNull()
    ).select(F.col("id_cot_cotizacion_sig").alias("id_orden"), F.col("id").alias("id_documento"))
    linked = children.join(orders, "id_orden", "left_semi")
    itself = orders.select("id_orden", F.col("id_orden").alias("id_documento"))
    return itself.unionByName(linked).distinct()


def top_document_per_order(headers: DataFrame) -> DataFrame:
    """Per work order, its invoice or credit note (not typed 'NC...') with the
    greatest type description; ties go to the smallest id."""
    candidates = current_headers(headers).filter(
        F.col("sw").isin(INVOICE, CREDIT_NOTE)
        & F.col("id_cot_cotizacion_sig").isNotNull()
        & ~is_credit_note_type()
    )
    best = candidates.groupBy(F.col("id_cot_cotizacion_sig").alias("id_orden")).agg(
        F.max(F.struct("tipo_descripcion", (-F.col("id")).alias("neg_id"))).alias("b")
    )
    return best.select(
        "id_orden", (-F.col("b.neg_id")).alias("id_documento"), F.col("b.tipo_descripcion").alias("tipo_descripcion")
    )


def credit_note_per_order(headers: DataFrame) -> DataFrame:
    """Per work order, one of the linked documents typed as credit note ('NC...').
    Any candidate would do; this takes the smallest id so reruns agree."""
    candidates = current_headers(headers).filter(
        F.col("id_cot_cotizacion_sig").isNotNull() & is_credit_note_type()
    )
    return candidates.groupBy(F.col("id_cot_cotizacion_sig").alias("id_orden")).agg(
        F.min("id").alias("id_documento")
    )


def order_contact_email(headers: DataFrame, parties: DataFrame) -> DataFrame:
    """Contact e-mail of each work order: the insurer's unless null or '0', else the customer's."""
    orders = _work_orders(headers).select("id", "id_cot_cliente", "id_cot_cliente2")
    insurer = parties.select(F.col("id").alias("id_cot_cliente2"), F.col("url").alias("url_aseguradora"))
    customer = parties.select(F.col("id").alias("id_cot_cliente"), F.col("url").alias("url_cliente"))
    joined = orders.join(insurer, "id_cot_cliente2", "left").join(customer, "id_cot_cliente", "left")
    use_insurer = (
        F.col("id_cot_cliente2").isNotNull()
        & F.col("url_aseguradora").isNotNull()
        & (F.col("url_aseguradora") != "0")
    )
    return joined.select(
        F.col("id").alias("id_orden"),
        F.when(use_insurer, F.col("url_aseguradora")).otherwise(F.col("url_cliente")).alias("email"),
        F.when(use_insurer, F.lit("ASEGURADORA")).otherwise(F.lit("CLIENTE")).alias("fuente"),
    )


def document_chain_roots(headers: DataFrame) -> DataFrame:
    """Root document and number of hops of every header's upward link chain
    (``id_cot_cotizacion_sig``); both null for chains that run into a cycle."""
    links = current_headers(headers).select("id", F.col("id_cot_cotizacion_sig").alias("next"))
    return follow_links(links).select("id", F.col("root").alias("raiz"), F.col("hops").alias("saltos"))


def bodyshop_order_scope(headers: DataFrame, attributes: DataFrame, prefix: str = "02") -> DataFrame:
    """Work orders whose order-class attribute starts with ``prefix`` (body shop),
    with the number of attribute rows that say so."""
    backing = (
        attributes.filter(F.col("id_cot_cotizacion").isNotNull() & F.col("campo_1").startswith(prefix))
        .groupBy(F.col("id_cot_cotizacion").alias("id_orden"))
        .agg(F.count(F.lit(1)).alias("filas"))
    )
    orders = _work_orders(headers).select(F.col("id").alias("id_orden"))
    return orders.join(backing, "id_orden")


def warranty_list_checks(warranty: DataFrame, headers: DataFrame) -> DataFrame:
    """Each distinct entry of the warranty/consolidated invoice list with how
    often it is listed and whether it names a real invoice of the right order."""
    entries = warranty.groupBy("id_factura", "id_orden").agg(F.count(F.lit(1)).alias("veces"))
    docs = current_headers(headers).select(
        F.col("id").alias("id_factura"), F.col("sw").alias("doc_sw"), F.col("id_cot_cotizacion_sig").alias("doc_orden"),
        F.lit(True).alias("found"),
    )
    joined = entries.join(docs, "id_factura", "left")
    estado = (
        F.when(F.col("id_factura").isNull(), "SIN_FACTURA")
        .when(F.col("found").isNull(), "DESCONOCIDA")
        .when(F.col("doc_sw") != INVOICE, "NO_FACTURA")
        .when(F.col("id_orden").isNotNull() & ~F.col("id_orden").eqNullSafe(F.col("doc_orden")), "ORDEN_DISTINTA")
        .otherwise("OK")
    )
    return joined.select("id_factura", "id_orden", "veces", estado.alias("estado"))


def billing_restatement(headers: DataFrame) -> DataFrame:
    """Billing of each branch and month as its documents stood when the month closed,
    next to what they say now, with the documents that joined or left it since.

    A version was the document's state at the close of its own month if it was
    written by then and the next version came later. One window over a document's
    versions tells this for every month at once. Repeated versions count once."""
    versions = (
        headers.filter(F.col("id").isNotNull() & F.col("fecha_modificacion").isNotNull())
        .select("id", "fecha_modificacion", "sw", "anulada", "es_remision", "es_traslado", "id_cot_bodega", "fecha", "total_total")
        .dropDuplicates(["id", "fecha_modificacion"])
    )
    month = month_start("fecha")
    close = F.add_months(month, 1).cast("timestamp_ntz")
    following = F.lead("fecha_modificacion").over(Window.partitionBy("id").orderBy("fecha_modificacion"))
    states = (
        versions.withColumn("siguiente", following)
        .filter(is_valid_billing())
        .select(
            "id", "id_cot_bodega", month.alias("mes"),
            (F.col("sw") * F.abs(F.coalesce("total_total", F.lit(0)))).cast("decimal(17,4)").alias("importe"),
            ((F.col("fecha_modificacion") <= close) & (F.col("siguiente").isNull() | (F.col("siguiente") > close))).alias("al_cierre"),
            F.col("siguiente").isNull().alias("actual"),
        )
        .filter(F.col("al_cierre") | F.col("actual"))
    )

    def amount(state: str) -> Column:
        return F.sum(F.when(F.col(state), F.col("importe")).otherwise(F.lit(0))).cast("decimal(27,4)")

    documents = states.groupBy("id", "id_cot_bodega", "mes").agg(
        amount("al_cierre").alias("cierre"), amount("actual").alias("ahora"),
        F.max("al_cierre").alias("al_cierre"), F.max("actual").alias("actual"),
    )
    out = documents.groupBy("id_cot_bodega", "mes").agg(
        F.sum("cierre").cast("decimal(27,4)").alias("neto_cierre"),
        F.sum("ahora").cast("decimal(27,4)").alias("neto_actual"),
        F.count(F.when(F.col("actual") & ~F.col("al_cierre"), 1)).alias("agregados"),
        F.count(F.when(F.col("al_cierre") & ~F.col("actual"), 1)).alias("retirados"),
    )
    return out.select(
        "id_cot_bodega", "mes", "neto_cierre", "neto_actual",
        (F.col("neto_actual") - F.col("neto_cierre")).cast("decimal(28,4)").alias("ajuste"), "agregados", "retirados",
    )


# Ages in days, both ends included, that open invoices are reported under.
AGE_BANDS = {"dias_0_30": (0, 30), "dias_31_60": (31, 60), "dias_61_90": (61, 90), "dias_91_mas": (91, None)}


def receivables_ageing(headers: DataFrame, parties: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """What each payer owes at ``as_of`` (now unless given) on invoices dated before it, by age of the
    invoice, less the payer's open credit notes. Settled documents don't count."""
    at = ntz_literal(as_of or dt.datetime.now())
    saldo = F.col("total_total") - F.coalesce(F.col("valor_aplicado"), F.lit(0))
    open_documents = (
        valid_billing_headers(headers)
        .filter(F.col("fecha") < at)
        .select(F.col("id_cot_cliente").alias("id_cliente"), "sw", "fecha", saldo.cast("decimal(17,4)").alias("saldo"))
        .filter(F.col("saldo") != 0)
    )
    invoice = F.col("sw") == INVOICE
    age = days_between("fecha", at)

    def total(condition: Column, amount: Column) -> Column:
        return F.sum(F.when(condition, amount).otherwise(F.lit(0))).cast("decimal(27,4)")

    bands = [
        total(invoice & (age >= low) & (F.lit(True) if high is None else age <= high), F.col("saldo")).alias(name)
        for name, (low, high) in AGE_BANDS.items()
    ]
    owed = open_documents.groupBy("id_cliente").agg(
        *bands,
        total(F.col("sw") == CREDIT_NOTE, F.abs("saldo")).alias("creditos"),
        F.min(F.when(invoice & (F.col("saldo") > 0), F.col("fecha"))).alias("mas_antigua"),
    )
    names = parties.select(F.col("id").alias("id_cliente"), "razon_social")
    invoiced = reduce(Column.__add__, [F.col(name) for name in AGE_BANDS])
    return owed.join(names, "id_cliente", "left").select(
        "id_cliente", "razon_social", *AGE_BANDS, "creditos",
        (invoiced - F.col("creditos")).cast("decimal(30,4)").alias("neto"), "mas_antigua",
    )


def vehicle_retention(headers: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Of the vehicles first seen in a quarter, how many visit the workshop in that and
    every later quarter, also where none do.

    Vehicle records with the same VIN are one vehicle. A vehicle is reduced to its set
    of visited quarters, so one that visits often takes no more room than others."""
    known = vehicles.select(F.col("id").alias("id_cot_item_lote"), normalized_vin("vin").alias("vin"))
    visits = (
        current_headers(headers)
        .filter((F.col("sw") == WORK_ORDER) & not_voided() & F.col("id_cot_item_lote").isNotNull())
        .select("id_cot_item_lote", F.trunc(F.to_date("fecha"), "quarter").alias("trimestre"))
        .join(known, "id_cot_item_lote", "left")
    )
    unknown_id = F.when(F.col("vin").isNull(), F.col("id_cot_item_lote"))
    seen = visits.groupBy("vin", unknown_id.alias("sin_vin")).agg(F.collect_set("trimestre").alias("trimestres"))
    returns = (
        seen.select(F.array_min("trimestres").alias("cohorte"), F.explode("trimestres").alias("visita"))
        .groupBy("cohorte", "visita")
        .agg(F.count(F.lit(1)).alias("vehiculos"))
    )
    last = returns.select(F.max("visita")).scalar()
    cohorts = returns.filter(F.col("visita") == F.col("cohorte")).select(
        "cohorte", F.col("vehiculos").alias("todos"),
        F.explode(F.sequence("cohorte", last, F.expr("INTERVAL 3 MONTHS"))).alias("visita"),
    )
    vehiculos = F.coalesce("vehiculos", F.lit(0).cast("bigint"))
    return cohorts.join(returns, ["cohorte", "visita"], "left").select(
        "cohorte",
        (F.months_between("visita", "cohorte") / 3).cast("int").alias("trimestre"),
        vehiculos.alias("vehiculos"),
        (vehiculos / F.col("todos")).alias("tasa"),
    )


# --- jobs -------------------------------------------------------------------


def valid_documents_job(spark: SparkSession, root: str) -> DataFrame:
    return valid_documents(read_table(spark, root, "doc_headers"))


def outstanding_balance_job(spark: SparkSession, root: str) -> DataFrame:
    return outstanding_balance(read_table(spark, root, "doc_headers"))


def fiscal_numbers_job(spark: SparkSession, root: str) -> DataFrame:
    return fiscal_numbers(read_table(spark, root, "doc_headers"), read_table(spark, root, "branches"))


def credit_note_links_job(spark: SparkSession, root: str) -> DataFrame:
    return credit_note_links(read_table(spark, root, "doc_headers"), read_table(spark, root, "branches"))


def invoice_credit_netting_job(spark: SparkSession, root: str) -> DataFrame:
    return invoice_credit_netting(read_table(spark, root, "doc_headers"))


def customer_value_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_value(read_table(spark, root, "doc_headers"), read_table(spark, root, "parties"))


def adviser_performance_job(spark: SparkSession, root: str) -> DataFrame:
    return adviser_performance(read_table(spark, root, "doc_headers"))


def insurer_turnaround_job(spark: SparkSession, root: str) -> DataFrame:
    return insurer_turnaround(read_table(spark, root, "doc_headers"), read_table(spark, root, "parties"))


def order_milestone_checks_job(spark: SparkSession, root: str) -> DataFrame:
    return order_milestone_checks(read_table(spark, root, "doc_headers"))


def distinct_vehicles_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_vehicles_approx(read_table(spark, root, "doc_headers"))


def stay_time_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return stay_time_quantiles(read_table(spark, root, "doc_headers"))


def workshop_backlog_job(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_BACKLOG_AT) -> DataFrame:
    return workshop_backlog(read_table(spark, root, "doc_headers"), read_table(spark, root, "branches"), as_of)


def cycle_times_job(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return cycle_times(read_table(spark, root, "doc_headers"), as_of)


def repeat_visits_job(spark: SparkSession, root: str) -> DataFrame:
    return repeat_visits(read_table(spark, root, "doc_headers"))


def order_family_job(spark: SparkSession, root: str) -> DataFrame:
    return order_family(read_table(spark, root, "doc_headers"))


def top_document_per_order_job(spark: SparkSession, root: str) -> DataFrame:
    return top_document_per_order(read_table(spark, root, "doc_headers"))


def credit_note_per_order_job(spark: SparkSession, root: str) -> DataFrame:
    return credit_note_per_order(read_table(spark, root, "doc_headers"))


def order_contact_email_job(spark: SparkSession, root: str) -> DataFrame:
    return order_contact_email(read_table(spark, root, "doc_headers"), read_table(spark, root, "parties"))


def document_chain_roots_job(spark: SparkSession, root: str) -> DataFrame:
    return document_chain_roots(read_table(spark, root, "doc_headers"))


def bodyshop_order_scope_job(spark: SparkSession, root: str) -> DataFrame:
    return bodyshop_order_scope(read_table(spark, root, "doc_headers"), read_table(spark, root, "doc_attributes"))


def warranty_list_checks_job(spark: SparkSession, root: str) -> DataFrame:
    return warranty_list_checks(read_table(spark, root, "warranty_invoices"), read_table(spark, root, "doc_headers"))


def billing_restatement_job(spark: SparkSession, root: str) -> DataFrame:
    return billing_restatement(read_table(spark, root, "doc_headers"))


def receivables_ageing_job(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return receivables_ageing(read_table(spark, root, "doc_headers"), read_table(spark, root, "parties"), as_of)


def vehicle_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return vehicle_retention(read_table(spark, root, "doc_headers"), read_table(spark, root, "vehicles"))
