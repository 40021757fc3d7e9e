"""Reports over parties, vehicles and branches: name search under the operational
database's Spanish collation, identity clusters, VIN conflicts, vehicle identity and the
branch scope of a report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postventa.functions import compared_text, normalized_vin, spanish_text, year_from_text
from postventa.operators.graph import connected_components
from postventa.session import stored
from postventa.sources import read_table

DEFAULT_NAME = "ramirez lopez lucia"
DEFAULT_COMPANY = 1
ALL_BRANCHES = "0"
# Markers of catalogue models whose make, model and year come from the
# vehicle's custom attributes: multi-brand makes and generic model codes.
MULTI_BRAND = "MULTIMARCA"
GENERIC_CODE = "ALL"


def party_name_search(parties: DataFrame, nombre: str = DEFAULT_NAME) -> DataFrame:
    """Parties whose name equals ``nombre`` ignoring case, accents on vowels and
    trailing blanks (ñ stays distinct from n)."""
    return parties.filter(spanish_text("razon_social") == F.lit(nombre)).select("id", "razon_social")


def identity_keys(parties: DataFrame) -> DataFrame:
    """(party id, key) pairs: the trimmed tax id, and the trimmed first phone when
    it is not blank. Parties sharing a key are the same customer."""
    nit = parties.select("id", F.concat(F.lit("N:"), F.trim("nit")).alias("key"))
    tel = parties.filter(F.trim("tel_1") != "").select("id", F.concat(F.lit("T:"), F.trim("tel_1")).alias("key"))
    return nit.unionByName(tel)


def party_identity_clusters(parties: DataFrame) -> DataFrame:
    """Cluster of every party (the smallest id among the parties linked to it
    through shared tax ids or phones, by any chain) and the cluster's size."""
    labels = connected_components(identity_keys(parties))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("tamano"))
    return labels.join(sizes, "label").select("id", F.col("label").alias("cluster"), "tamano")


def shortened(name: str) -> Column:
    """Hashes of a text as it is and without any one or two of its characters.

    Texts that are at most two edits apart have one in common. There are about half as
    many as the square of the length, which is small for names."""
    text, n = F.col(name), F.char_length(name)

    def without(i: Column, j: Column) -> Column:
        # Places 0 and n + 1 hold no character, so they stand for leaving out one less.
        return F.xxhash64(F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1, j - i - 1), F.substr(text, j + 1)))

    pairs = F.transform(F.sequence(F.lit(0), n), lambda i: F.transform(F.sequence(i + 1, n + 1), lambda j: without(i, j)))
    return F.array_distinct(F.flatten(pairs))


def similar_party_names(parties: DataFrame) -> DataFrame:
    """Pairs of names that are one or two edits apart: customers probably entered twice.

    Case, vowel accents and trailing blanks don't count. Parties with equal names hold
    one name, shown by the one with the least id; ``registros`` counts the parties that
    hold either. Only names that agree but for two characters on each side are compared."""
    named = parties.filter(F.col("razon_social").isNotNull())
    names = stored(
        named.groupBy(compared_text("razon_social").alias("texto")).agg(
            F.min("id").alias("id"), F.min_by("razon_social", "id").alias("nombre"), F.count(F.lit(1)).alias("partes")
        )
    )
    keys = names.select("id", F.explode(shortened("texto")).alias("clave"))
    one, other = keys.select("clave", F.col("id").alias("id_1")), keys.select("clave", F.col("id").alias("id_2"))
    pairs = one.join(other, "clave").filter("id_1 < id_2").select("id_1", "id_2").distinct()

    def side(k: int) -> DataFrame:
        return names.select(*(F.col(c).alias(f"{c}_{k}") for c in names.columns))

    compared = pairs.join(side(1), "id_1").join(side(2), "id_2").withColumn("distancia", F.levenshtein("texto_1", "texto_2"))
    registros = (F.col("partes_1") + F.col("partes_2")).alias("registros")
    return compared.filter("distancia <= 2").select("id_1", "id_2", "nombre_1", "nombre_2", "distancia", registros)


def vin_conflicts(vehicles: DataFrame) -> DataFrame:
    """VINs (case and outer blanks ignored) held by two or more vehicle records."""
    plate = F.upper(F.regexp_replace("placa", r"[-\s]", ""))
    out = vehicles.groupBy(normalized_vin("vin").alias("vin_norm")).agg(
        F.count(F.lit(1)).alias("registros"),
        F.min("id").alias("primer_id"),
        F.max("id").alias("ultimo_id"),
        F.countDistinct(plate).alias("placas"),
    )
    return out.filter(F.col("registros") >= 2)


def vehicle_identity(vehicles: DataFrame, catalog: DataFrame, attributes: DataFrame) -> DataFrame:
    """Year, make and model of each vehicle. For multi-brand makes or generic
    model codes the vehicle's custom attributes override the catalogue: year
    from ``campo_13`` (rounded; 0 or unreadable falls back), make from
    ``campo_11`` without its 2-character prefix, model from ``campo_12``
    (null or '' falls back). A vehicle with several differing attribute rows
    takes the greatest (campo_11, campo_12, campo_13) triple."""
    attrs = attributes.filter(F.col("id_cot_item_lote").isNotNull()).groupBy(
        F.col("id_cot_item_lote").alias("id")
    ).agg(F.max(F.struct("campo_11", "campo_12", "campo_13")).alias("a"))
    items = catalog.select(
        F.col("id").alias("id_cot_item"),
        F.col("codigo").alias("c_codigo"),
        F.col("marca").alias("c_marca"),
        F.col("descripcion").alias("c_modelo"),
        F.col("id_veh_ano").alias("c_anio"),
    )
    joined = vehicles.select("id", "id_cot_item").join(items, "id_cot_item", "left").join(attrs, "id", "left")
    override = F.coalesce(
        F.col("c_marca").contains(MULTI_BRAND) | F.col("c_codigo").contains(GENERIC_CODE), F.lit(False)
    )
    year_text = year_from_text(F.col("a.campo_13"))
    year = F.when(year_text.isNotNull() & (year_text != 0), year_text).otherwise(F.col("c_anio"))
    make = F.when(F.col("a.campo_11").isNotNull(), F.substring(F.col("a.campo_11"), 3, 1 << 30)).otherwise(
        F.col("c_marca")
    )
    model = F.when(
        F.col("a.campo_12").isNotNull() & (F.col("a.campo_12") != ""), F.col("a.campo_12")
    ).otherwise(F.col("c_modelo"))
    return joined.select(
        "id",
        F.when(override, year).otherwise(F.col("c_anio")).cast("int").alias("anio"),
        F.when(override, make).otherwise(F.col("c_marca")).alias("marca"),
        F.when(override, model).otherwise(F.col("c_modelo")).alias("modelo"),
    )


def branch_scope(branches: DataFrame, company: int | None = DEFAULT_COMPANY, lista: str = ALL_BRANCHES) -> DataFrame:
    """Branch ids a report covers: all of ``company``'s branches for '0' (every
    branch when ``company`` is None), otherwise the integer tokens of the
    comma-separated ``lista``, each once (listed ids are taken as given, as the
    original report does)."""
    if lista.replace(" ", "") == ALL_BRANCHES:
        rows = branches if company is None else branches.filter(F.col("id_emp") == company)
        return rows.select(F.col("id").alias("id_bodega")).distinct()
    tokens = branches.sparkSession.range(1).select(F.explode(F.split(F.lit(lista), ",")).alias("t"))
    ids = tokens.select(F.trim("t").alias("t")).filter(F.col("t").rlike(r"^[+-]?[0-9]+$"))
    return ids.select(F.col("t").try_cast("bigint").alias("id_bodega")).filter(
        F.col("id_bodega").isNotNull()
    ).distinct()


# --- jobs -------------------------------------------------------------------


def party_name_search_job(spark: SparkSession, root: str, nombre: str = DEFAULT_NAME) -> DataFrame:
    return party_name_search(read_table(spark, root, "parties"), nombre)


def similar_party_names_job(spark: SparkSession, root: str) -> DataFrame:
    return similar_party_names(read_table(spark, root, "parties"))


def party_identity_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    return party_identity_clusters(read_table(spark, root, "parties"))


def vin_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return vin_conflicts(read_table(spark, root, "vehicles"))


def vehicle_identity_job(spark: SparkSession, root: str) -> DataFrame:
    return vehicle_identity(
        read_table(spark, root, "vehicles"), read_table(spark, root, "catalog"), read_table(spark, root, "doc_attributes")
    )


def branch_scope_job(spark: SparkSession, root: str, company: int = DEFAULT_COMPANY, lista: str = ALL_BRANCHES) -> DataFrame:
    return branch_scope(read_table(spark, root, "branches"), company, lista)
