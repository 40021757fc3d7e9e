"""Declared schemas of the input tables and a typed reader.

Every table is one Parquet dataset named after the table under a root folder.
Reading with the declared schema (instead of inferring it) keeps the types
stable across extracts and lets Spark prune columns and push filters into the
scan before any row is decoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Money is decimal(16,4), quantities decimal(10,2), percentages decimal(5,2);
# times are timestamps without a zone.
_DDL = {
    "branches": """
        id BIGINT, id_emp BIGINT, descripcion STRING, ecu_establecimiento STRING,
        zona STRING, activa BOOLEAN""",
    "catalog": """
        id BIGINT, codigo STRING, descripcion STRING, id_cot_grupo_sub BIGINT,
        subgrupo STRING, id_cot_grupo BIGINT, grupo STRING, id_veh_linea BIGINT,
        marca STRING, id_veh_ano INT""",
    "parties": """
        id BIGINT, nit STRING, razon_social STRING, tel_1 STRING, tel_2 STRING,
        url STRING""",
    "vehicles": """
        id BIGINT, id_cot_item BIGINT, vin STRING, placa STRING, color STRING""",
    "doc_headers": """
        id BIGINT, id_emp BIGINT, id_cot_tipo BIGINT, sw SMALLINT,
        tipo_descripcion STRING, ecu_emision STRING, es_remision INT,
        es_traslado INT, id_cot_bodega BIGINT, id_cot_cliente BIGINT,
        id_cot_cliente2 BIGINT, id_cot_cotizacion_sig BIGINT, idv BIGINT,
        id_factura_origen BIGINT, id_cot_item_lote BIGINT,
        id_usuario_vende BIGINT, usuario_vende STRING, numero_cotizacion BIGINT,
        anulada INT, total_total DECIMAL(16,4), valor_aplicado DECIMAL(16,4),
        notas STRING, docref_tipo STRING, docref_numero STRING,
        fecha TIMESTAMP_NTZ, fecha_creacion TIMESTAMP_NTZ,
        fecha_estimada TIMESTAMP_NTZ, fecha_envio_ase TIMESTAMP_NTZ,
        fecha_cartera TIMESTAMP_NTZ, fecha_cambio_status_final TIMESTAMP_NTZ,
        fecha_modificacion TIMESTAMP_NTZ""",
    "doc_lines": """
        id BIGINT, id_cot_cotizacion BIGINT, id_cot_item BIGINT,
        id_cot_item_lote BIGINT, id_cot_tipo_tran INT,
        id_cot_cotizacion_item_dev BIGINT, id_componenteprincipalest BIGINT,
        id_prd_orden_estruc BIGINT, id_prd_orden_estructurapt BIGINT,
        id_operario BIGINT, renglon INT, cantidad DECIMAL(10,2),
        cantidad_und DECIMAL(10,2), tiempo DECIMAL(10,2),
        precio_lista DECIMAL(16,4), precio_cotizado DECIMAL(16,4),
        costo_und DECIMAL(16,4), valor_hora DECIMAL(16,4),
        porcentaje_descuento DECIMAL(5,2), porcentaje_iva DECIMAL(5,2),
        facturar_a STRING, tipo_operacion STRING, notas STRING,
        fecha_tran TIMESTAMP_NTZ""",
    "doc_attributes": """
        id_cot_cotizacion BIGINT, id_cot_item_lote BIGINT, campo_1 STRING,
        campo_11 STRING, campo_12 STRING, campo_13 STRING""",
    "warranty_invoices": "id_factura BIGINT, id_orden BIGINT",
    "consolidated_invoices": "id_factura BIGINT, id_orden BIGINT",
    "order_locations": "id_orden BIGINT, ubicacion STRING",
    "staff_months": """
        cod_mf BIGINT, fecha_cierre TIMESTAMP_NTZ, nom_mf STRING,
        numero_doc STRING, provincia STRING, fec_ing_mf TIMESTAMP_NTZ,
        cod_emp SMALLINT, nom_emp STRING, u_departamento BIGINT,
        tipo_contrato BIGINT, u_linea_dist STRING, u_linea_negocio STRING,
        cod_pue BIGINT, unidad_organizativa STRING, desc_fco STRING,
        desc_tag STRING, homologado BIGINT, sucursal STRING, zona STRING,
        u_marca STRING, cedide_mf STRING""",
    "ledger_entries": """
        anio INT, mes INT, codigo_nivel6 STRING, codigo_nivel8 STRING,
        cuenta STRING, centro_costo STRING, descripcion_nivel6 STRING,
        descripcion_nivel8 STRING, suma_debito DECIMAL(16,4),
        suma_credito DECIMAL(16,4)""",
    "parts_feed": """
        fecha TIMESTAMP_NTZ, registrado TIMESTAMP_NTZ, zona STRING,
        id_factura BIGINT, linea_negocio STRING, original_alt STRING,
        marca STRING, canal STRING, neto DECIMAL(16,4)""",
    "workshop_feed": """
        sw SMALLINT, nro_orden BIGINT, zona STRING, marca_vh STRING,
        tipo_orden STRING, linea_vh STRING, fecha TIMESTAMP_NTZ""",
}

# Declared schema of every table, as a DDL string.
SCHEMAS: dict[str, str] = {name: " ".join(ddl.split()) for name, ddl in _DDL.items()}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}; known: {sorted(SCHEMAS)}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def typed_stage(df: DataFrame, name: str) -> DataFrame:
    """Rows of ``df`` loaded into table ``name``'s declared schema: columns are
    matched by name ignoring case, cast to the declared types (text that does
    not fit gives null), and declared columns that ``df`` lacks are null."""
    schema = StructType.fromDDL(SCHEMAS[name])
    by_name = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        source = by_name.get(field.name.lower())
        value = F.col(f"`{source}`").try_cast(field.dataType) if source else F.lit(None).cast(field.dataType)
        cols.append(value.alias(field.name))
    return df.select(*cols)
