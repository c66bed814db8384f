"""Builders for small raw tables written as Parquet in row order.

Table-order rules read the row index of the Parquet file, so test rows are
written from one partition, in the order given.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from hacienda.config import TAX_AMOUNT_COLUMNS

S, I, L = T.StringType(), T.IntegerType(), T.LongType()

TAX_FIELDS = [("SEC_EJEC", L), ("UBIGEO", S), ("DEPARTAMENTO_NOMBRE", S), ("PROVINCIA_NOMBRE", S),
              ("DISTRITO_NOMBRE", S), ("MUNICIPALIDAD_NOMBRE", S), ("ANO_APLICACION", I), ("PERIODO", I),
              ("ANO_ESTADISTICA", I), ("MES_ESTADISTICA", I), ("FORMULARIO_ID", I)] + [
    (a, S) for a in TAX_AMOUNT_COLUMNS]
FORM_FIELDS = [("ANO_APLICACION", I), ("PERIODO", I), ("FORMULARIO_ID", I), ("TITULO", S)]
STATUS_FIELDS = [("SEC_EJEC", L), ("ANO_APLICACION", I), ("CLASIFICACION", S), ("TIPO_META", I)]
REVENUE_FIELDS = [("ANO_DOC", I), ("MES_DOC", I), ("NIVEL_GOBIERNO_NOMBRE", S), ("SEC_EJEC", L),
                  ("DEPARTAMENTO_EJECUTORA", S), ("DEPARTAMENTO_EJECUTORA_NOMBRE", S),
                  ("PROVINCIA_EJECUTORA", S), ("PROVINCIA_EJECUTORA_NOMBRE", S),
                  ("DISTRITO_EJECUTORA", S), ("DISTRITO_EJECUTORA_NOMBRE", S), ("RUBRO_NOMBRE", S),
                  ("MONTO_PIA", S), ("MONTO_PIM", S), ("MONTO_RECAUDADO", S)]


def schema(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def write_table(spark: SparkSession, raw_dir: str, name: str, fields, rows) -> None:
    df = spark.createDataFrame(rows, schema(fields))
    df.coalesce(1).write.mode("overwrite").parquet(f"{raw_dir}/{name}.parquet")


def tax_row(sec, ap, per, year, month, form, issued="0", ordinary="0", coercive="0", ubigeo="120101",
            name="MUNI", province="PROV", others=("0",) * 6):
    return (sec, ubigeo, "DEP", province, "DIST", name, ap, per, year, month, form,
            issued, others[0], others[1], ordinary, coercive, *others[2:])


def revenue_row(year, level, dep, prov, dist, rubro, collected, pia="1.00", pim="1.00", month=1,
                dep_name="DEP", prov_name="PROV"):
    return (year, month, level, 1, dep, dep_name, prov, prov_name, dist, "DIST", rubro, pia, pim, collected)
