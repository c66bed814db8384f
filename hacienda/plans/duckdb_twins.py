"""DuckDB statements that restate what the tables and reports contain.

They are an independent second implementation used by the tests: each runs in
DuckDB over views named after the raw tables and must return the same rows as
the Spark job.  Each relation is a SELECT over raw views or other relations;
``relation_sql`` prefixes the WITH clauses a statement depends on.  Table
order is the order DuckDB scans a view in, numbered with ``row_number() OVER
()``.  Composite orderings are packed into one BIGINT (round year, period,
non-fee, position), which is exact for the value ranges of these tables.
"""

from __future__ import annotations

_AMOUNTS = (
    "MON_EMISIONPREDIAL_AFECTO", "MON_EMISIONPREDIAL_EXON", "MON_BASEIMPONIBLE_AFECTO",
    "MON_RECAUDACTUAL_ORDIN", "MON_RECAUDACTUAL_COAC", "MON_RECAUDANTER_ORDI",
    "MON_RECAUDANTER_COAC", "MON_SALDOPREDIAL_ORD", "MON_SALDOPREDIAL_COAC",
)
_IDENTITY = ("UBIGEO", "DEPARTAMENTO_NOMBRE", "PROVINCIA_NOMBRE", "DISTRITO_NOMBRE", "MUNICIPALIDAD_NOMBRE")
_PLAIN_NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?"
_COUNTS = ("P19D_T", "P19D_NM", "P19D_NH", "P19D_CM", "P19D_CH", "P19D_LM", "P19D_LH", "P19D_VM", "P19D_VH",
           "P19_1_T", "P19_2_T", "P19_3_T", "P19_4_T", "P19_5_T", "P19_6_T", "P32_1_T", "P32_1_M", "P32_1_H")
_INSTRUMENTS = [f"P23_{i}" for i in range(1, 17) if i != 4]

RELATIONS: dict[str, tuple[tuple[str, ...], str]] = {}


def _relation(name: str, deps: tuple[str, ...], body: str) -> None:
    RELATIONS[name] = (deps, body)


def with_relations(*names: str) -> str:
    """A WITH clause defining ``names`` and everything they depend on, in order."""
    ordered: list[str] = []

    def visit(n: str) -> None:
        for dep in RELATIONS[n][0]:
            visit(dep)
        if n not in ordered:
            ordered.append(n)

    for n in names:
        visit(n)
    return "WITH " + ",\n".join(f"{n} AS (\n{RELATIONS[n][1]}\n)" for n in ordered)


def relation_sql(name: str) -> str:
    return with_relations(name) + f"\nSELECT * FROM {name}"


def query_sql(deps: tuple[str, ...], select: str) -> str:
    """``select`` over the relations in ``deps``; a leading WITH of its own is merged in."""
    body = select.lstrip()
    if body.upper().startswith("WITH "):
        return with_relations(*deps) + ",\n" + body[5:]
    return with_relations(*deps) + "\n" + body


def _money(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_PLAIN_NUMBER}') THEN TRY_CAST({c} AS DECIMAL(18,2)) END"


def _count(c: str) -> str:
    return f"CAST(TRUNC(TRY_CAST({c} AS DECIMAL(38,6))) AS INTEGER)"


# ------------------------------------------------------------------ clean layer

_relation("silver_revenue", (), """
SELECT CAST(ANO_DOC AS INTEGER) AS ANO_DOC, CAST(MES_DOC AS INTEGER) AS MES_DOC,
       DEPARTAMENTO_EJECUTORA || PROVINCIA_EJECUTORA || DISTRITO_EJECUTORA AS UBIGEO,
       DEPARTAMENTO_EJECUTORA_NOMBRE, PROVINCIA_EJECUTORA_NOMBRE, DISTRITO_EJECUTORA_NOMBRE,
       NIVEL_GOBIERNO_NOMBRE, RUBRO_NOMBRE,
       CAST(MONTO_PIA AS DECIMAL(18,2)) AS MONTO_PIA,
       CAST(MONTO_PIM AS DECIMAL(18,2)) AS MONTO_PIM,
       CAST(MONTO_RECAUDADO AS DECIMAL(18,2)) AS MONTO_RECAUDADO
FROM revenue_lines
WHERE NIVEL_GOBIERNO_NOMBRE IS DISTINCT FROM 'GOBIERNO NACIONAL'
  AND NOT (CAST(MONTO_PIA AS DECIMAL(18,2)) IS NOT DISTINCT FROM 0
       AND CAST(MONTO_PIM AS DECIMAL(18,2)) IS NOT DISTINCT FROM 0
       AND CAST(MONTO_RECAUDADO AS DECIMAL(18,2)) IS NOT DISTINCT FROM 0)""")

_relation("tax_fee_rows", (), f"""
SELECT s.SEC_EJEC, s.ANO_APLICACION, s.PERIODO, s.ANO_ESTADISTICA, s.FORMULARIO_ID,
       {', '.join('s.' + c for c in _IDENTITY)}, s.pos, COALESCE(f.fee, FALSE) AS fee,
       {', '.join(f'{_money("s." + a)} AS {a}' for a in _AMOUNTS)},
       CAST(s.ANO_APLICACION AS BIGINT) * 1000000000000 + CAST(s.PERIODO AS BIGINT) * 10000000000
         + CAST(CASE WHEN COALESCE(f.fee, FALSE) THEN 0 ELSE 1 END AS BIGINT) * 1000000000 + s.pos AS cand_key,
       CAST(s.ANO_APLICACION AS BIGINT) * 1000000000000 + CAST(s.PERIODO AS BIGINT) * 10000000000 + s.pos AS id_key
FROM (SELECT *, row_number() OVER () - 1 AS pos FROM tax_statistics) s
LEFT JOIN (
  SELECT ANO_APLICACION, PERIODO, FORMULARIO_ID, COALESCE(upper(TITULO) LIKE '%ARBITRIO%', FALSE) AS fee
  FROM (SELECT *, row_number() OVER () - 1 AS pos FROM tax_forms)
  QUALIFY row_number() OVER (PARTITION BY ANO_APLICACION, PERIODO, FORMULARIO_ID ORDER BY pos) = 1
) f USING (ANO_APLICACION, PERIODO, FORMULARIO_ID)
WHERE s.MES_ESTADISTICA = 13 AND s.ANO_ESTADISTICA BETWEEN 2022 AND 2025""")

_relation("entity_classes", (), """
SELECT SEC_EJEC, ANO_APLICACION, CLASIFICACION, TIPO_META FROM (
  SELECT * FROM (SELECT *, row_number() OVER () - 1 AS pos FROM entity_status)
  QUALIFY row_number() OVER (PARTITION BY SEC_EJEC, ANO_APLICACION ORDER BY pos) = 1
) WHERE CLASIFICACION IS NOT NULL""")

_relation("tax_records", ("tax_fee_rows",), f"""
SELECT SEC_EJEC, ANO_ESTADISTICA,
       {', '.join(f'arg_max({c}, id_key) FILTER (WHERE {c} IS NOT NULL) AS {c}' for c in _IDENTITY)},
       {', '.join(f'COALESCE(arg_max({a}, cand_key) FILTER (WHERE {a} IS NOT NULL AND {a} <> 0), 0)::DECIMAL(18,2) AS {a}' for a in _AMOUNTS)}
FROM tax_fee_rows GROUP BY SEC_EJEC, ANO_ESTADISTICA""")

_relation("silver_property_tax", ("tax_records", "entity_classes"), f"""
SELECT CAST(r.ANO_ESTADISTICA AS INTEGER) AS ANO_ESTADISTICA, CAST(r.SEC_EJEC AS VARCHAR) AS SEC_EJEC,
       {', '.join('r.' + c for c in _IDENTITY)}, {', '.join('r.' + a for a in _AMOUNTS)},
       CAST(r.MON_RECAUDACTUAL_ORDIN + r.MON_RECAUDACTUAL_COAC AS DOUBLE)
         / NULLIF(CAST(r.MON_EMISIONPREDIAL_AFECTO AS DOUBLE), 0) AS CUMPLIMIENTO_META_PREDIAL,
       COALESCE(CAST(r.MON_RECAUDACTUAL_ORDIN + r.MON_RECAUDACTUAL_COAC AS DOUBLE)
         / NULLIF(CAST(r.MON_EMISIONPREDIAL_AFECTO AS DOUBLE), 0) > 2.0, FALSE) AS FLAG_CUMPLIMIENTO_ATIPICO,
       (r.MON_EMISIONPREDIAL_AFECTO > 0 AND r.MON_EMISIONPREDIAL_AFECTO < 10000) AS FLAG_EMISION_SOSPECHOSA,
       c.CLASIFICACION, CAST(c.TIPO_META AS INTEGER) AS TIPO_META,
       CAST(c.ANO_APLICACION AS INTEGER) AS ANO_CLASIFICACION
FROM tax_records r LEFT JOIN entity_classes c
  ON c.SEC_EJEC = r.SEC_EJEC AND c.ANO_APLICACION BETWEEN r.ANO_ESTADISTICA AND r.ANO_ESTADISTICA + 2
QUALIFY row_number() OVER (PARTITION BY r.SEC_EJEC, r.ANO_ESTADISTICA ORDER BY c.ANO_APLICACION NULLS LAST) = 1""")

_relation("silver_census", (), "SELECT ANO, UBIGEO, TIPOMUNI, P32, P17_8, " + ", ".join(
    f"{_count(c)} AS {c}" for c in _COUNTS) + ", " + " + ".join(
    f"CASE WHEN {'trim' if c == 'P23_14' else 'rtrim'}({c}) = '1' THEN 1 ELSE 0 END" for c in _INSTRUMENTS
) + f""" AS CANTIDAD_INSTRUMENTOS_GESTION,
  CAST({_count('P19D_NM')} + {_count('P19D_NH')} AS DOUBLE) / NULLIF(CAST({_count('P19D_T')} AS DOUBLE), 0)
    AS PCT_PERSONAL_NOMBRADO
FROM municipal_census""")

# ------------------------------------------------------------- analytic layer

_relation("revenue_classes", (), """
SELECT * FROM (VALUES
  ('FONDO DE COMPENSACION REGIONAL - FONCOR', 'TRANSFERENCIA', FALSE, TRUE),
  ('RECURSOS DIRECTAMENTE RECAUDADOS', 'RECURSOS_PROPIOS', TRUE, TRUE),
  ('DONACIONES Y TRANSFERENCIAS', 'TRANSFERENCIA', FALSE, TRUE),
  ('CANON Y SOBRECANON, REGALIAS, RENTA DE ADUANAS Y PARTICIPACIONES', 'CANON', FALSE, TRUE),
  ('FONDO DE COMPENSACION MUNICIPAL', 'TRANSFERENCIA', FALSE, TRUE),
  ('IMPUESTOS MUNICIPALES', 'RECURSOS_PROPIOS', TRUE, TRUE),
  ('RECURSOS POR OPERACIONES OFICIALES DE CREDITO', 'DEUDA', FALSE, FALSE)
) AS t(RUBRO_NOMBRE, CATEGORIA, ES_NUMERADOR_AUTONOMIA, ENTRA_EN_DENOMINADOR)""")

_relation("fiscal_autonomy", ("silver_revenue", "revenue_classes"), """
SELECT UBIGEO, ANO, substr(UBIGEO, 1, 4) AS PREFIJO_UBIGEO, MONTO_RECURSOS_PROPIOS, MONTO_TRANSFERENCIAS,
       MONTO_CANON, MONTO_DEUDA, MONTO_TOTAL_SIN_DEUDA,
       CAST(MONTO_RECURSOS_PROPIOS AS DOUBLE) / NULLIF(CAST(MONTO_TOTAL_SIN_DEUDA AS DOUBLE), 0) AS RATIO_AUTONOMIA,
       MONTO_TOTAL_SIN_DEUDA < 0 AS FLAG_DENOMINADOR_NEGATIVO
FROM (
  SELECT s.UBIGEO, s.ANO_DOC AS ANO,
    CAST(SUM(CASE WHEN c.ES_NUMERADOR_AUTONOMIA THEN s.MONTO_RECAUDADO ELSE 0 END) AS DECIMAL(18,2)) AS MONTO_RECURSOS_PROPIOS,
    CAST(SUM(CASE WHEN c.CATEGORIA = 'TRANSFERENCIA' THEN s.MONTO_RECAUDADO ELSE 0 END) AS DECIMAL(18,2)) AS MONTO_TRANSFERENCIAS,
    CAST(SUM(CASE WHEN c.CATEGORIA = 'CANON' THEN s.MONTO_RECAUDADO ELSE 0 END) AS DECIMAL(18,2)) AS MONTO_CANON,
    CAST(SUM(CASE WHEN c.CATEGORIA = 'DEUDA' THEN s.MONTO_RECAUDADO ELSE 0 END) AS DECIMAL(18,2)) AS MONTO_DEUDA,
    CAST(SUM(CASE WHEN c.ENTRA_EN_DENOMINADOR THEN s.MONTO_RECAUDADO ELSE 0 END) AS DECIMAL(18,2)) AS MONTO_TOTAL_SIN_DEUDA
  FROM silver_revenue s JOIN revenue_classes c ON s.RUBRO_NOMBRE = c.RUBRO_NOMBRE
  WHERE s.NIVEL_GOBIERNO_NOMBRE = 'GOBIERNOS LOCALES'
  GROUP BY s.UBIGEO, s.ANO_DOC
)""")

_relation("dim_location", ("silver_revenue",), """
SELECT PREFIJO_UBIGEO, NOMBRE_DEPARTAMENTO, NOMBRE_PROVINCIA,
  CASE WHEN PREFIJO_UBIGEO IN ('1501', '0701') THEN 'Lima Metropolitana'
       WHEN substr(PREFIJO_UBIGEO, 1, 2) = '15' THEN 'Lima Provincias'
       WHEN substr(PREFIJO_UBIGEO, 1, 2) IN ('02', '06', '13', '14', '20', '24') THEN 'Norte'
       WHEN substr(PREFIJO_UBIGEO, 1, 2) IN ('09', '10', '11', '12', '19') THEN 'Centro'
       WHEN substr(PREFIJO_UBIGEO, 1, 2) IN ('03', '04', '05', '08', '18', '21', '23') THEN 'Sur'
       WHEN substr(PREFIJO_UBIGEO, 1, 2) IN ('01', '16', '17', '22', '25') THEN 'Oriente'
  END AS MACRO_REGION
FROM (SELECT DISTINCT substr(UBIGEO, 1, 4) AS PREFIJO_UBIGEO,
             DEPARTAMENTO_EJECUTORA_NOMBRE AS NOMBRE_DEPARTAMENTO,
             PROVINCIA_EJECUTORA_NOMBRE AS NOMBRE_PROVINCIA
      FROM silver_revenue)""")

_relation("territorial_distribution", ("silver_revenue", "dim_location"), """
SELECT d.MACRO_REGION, d.NOMBRE_DEPARTAMENTO, s.NIVEL_GOBIERNO_NOMBRE, s.ANO_DOC AS ANO,
       CAST(SUM(s.MONTO_PIA) AS DECIMAL(18,2)) AS MONTO_PIA,
       CAST(SUM(s.MONTO_PIM) AS DECIMAL(18,2)) AS MONTO_PIM,
       CAST(SUM(s.MONTO_RECAUDADO) AS DECIMAL(18,2)) AS MONTO_RECAUDADO
FROM silver_revenue s JOIN dim_location d ON substr(s.UBIGEO, 1, 4) = d.PREFIJO_UBIGEO
GROUP BY 1, 2, 3, 4""")

_relation("level_distribution", (), """
SELECT NIVEL_GOBIERNO_NOMBRE, CAST(ANO_DOC AS INTEGER) AS ANO,
       CAST(SUM(CAST(MONTO_PIM AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS MONTO_PIM,
       CAST(SUM(CAST(MONTO_RECAUDADO AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS MONTO_RECAUDADO
FROM revenue_lines WHERE NIVEL_GOBIERNO_NOMBRE IS NOT NULL
GROUP BY 1, 2""")

_relation("tax_compliance_medians", ("silver_property_tax",), """
SELECT *, quantile_cont(CASE WHEN MON_EMISIONPREDIAL_AFECTO > 0 THEN CAST(MON_EMISIONPREDIAL_AFECTO AS DOUBLE) END, 0.5)
            OVER (PARTITION BY UBIGEO) AS own_median
FROM silver_property_tax""")

_relation("tax_compliance", ("tax_compliance_medians",), """
SELECT UBIGEO, ANO_ESTADISTICA AS ANO, substr(UBIGEO, 1, 4) AS PREFIJO_UBIGEO, MUNICIPALIDAD_NOMBRE,
       CASE WHEN MUNICIPALIDAD_NOMBRE IS NULL THEN NULL
            WHEN PROVINCIA_NOMBRE IS NULL THEN MUNICIPALIDAD_NOMBRE
            ELSE MUNICIPALIDAD_NOMBRE || ' (' || PROVINCIA_NOMBRE || ')' END AS MUNICIPIO_ETIQUETA,
       CLASIFICACION, MON_EMISIONPREDIAL_AFECTO, MON_RECAUDACTUAL_ORDIN, MON_RECAUDACTUAL_COAC,
       CAST(MON_RECAUDACTUAL_ORDIN + MON_RECAUDACTUAL_COAC AS DECIMAL(18,2)) AS MON_RECAUDACTUAL_TOTAL,
       CAST(MON_EMISIONPREDIAL_AFECTO - MON_RECAUDACTUAL_ORDIN - MON_RECAUDACTUAL_COAC AS DECIMAL(18,2))
         AS BRECHA_EMISION_RECAUDACION,
       CUMPLIMIENTO_META_PREDIAL, FLAG_CUMPLIMIENTO_ATIPICO, FLAG_EMISION_SOSPECHOSA,
       COALESCE(CAST(MON_EMISIONPREDIAL_AFECTO AS DOUBLE) / NULLIF(own_median, 0) > 20, FALSE)
         AS FLAG_EMISION_ATIPICA_ALTA,
       (MON_EMISIONPREDIAL_AFECTO > 0 AND MON_RECAUDACTUAL_ORDIN + MON_RECAUDACTUAL_COAC = 0)
         AS FLAG_SIN_REPORTE_RECAUDACION
FROM tax_compliance_medians""")

_relation("revenue_potential", ("tax_compliance",), """
SELECT t.UBIGEO, t.ANO, t.PREFIJO_UBIGEO, t.MUNICIPALIDAD_NOMBRE, t.MUNICIPIO_ETIQUETA, t.CLASIFICACION,
       t.CUMPLIMIENTO_META_PREDIAL, b.p75 AS P75_CUMPLIMIENTO_GRUPO,
       CASE WHEN t.MON_EMISIONPREDIAL_AFECTO <> 0 AND b.p75 IS NOT NULL
            THEN CAST(b.p75 * CAST(t.MON_EMISIONPREDIAL_AFECTO AS DOUBLE)
                      - CAST(t.MON_RECAUDACTUAL_TOTAL AS DOUBLE) AS DECIMAL(18,2)) END AS POTENCIAL_NO_APROVECHADO,
       t.FLAG_CUMPLIMIENTO_ATIPICO, COALESCE(b.p75 IS NULL OR b.p75 = 0, TRUE) AS FLAG_GRUPO_SIN_REFERENCIA,
       t.FLAG_EMISION_ATIPICA_ALTA
FROM tax_compliance t LEFT JOIN (
  SELECT CLASIFICACION, ANO, quantile_cont(CUMPLIMIENTO_META_PREDIAL, 0.75) AS p75
  FROM tax_compliance
  WHERE CLASIFICACION IS NOT NULL AND CUMPLIMIENTO_META_PREDIAL IS NOT NULL AND NOT FLAG_CUMPLIMIENTO_ATIPICO
  GROUP BY 1, 2
) b ON t.CLASIFICACION = b.CLASIFICACION AND t.ANO = b.ANO""")

_relation("municipal_structure", ("silver_census", "silver_property_tax", "fiscal_autonomy"), """
SELECT c.UBIGEO, c.ANO, substr(c.UBIGEO, 1, 4) AS PREFIJO_UBIGEO, c.TIPOMUNI, c.P32 AS TIENE_AREA_TRIBUTARIA,
       c.P32_1_T AS PERSONAL_AREA_TRIBUTARIA, c.P19D_T AS PERSONAL_TOTAL,
       CAST(c.P32_1_T AS DOUBLE) / NULLIF(CAST(c.P19D_T AS DOUBLE), 0) AS PCT_PERSONAL_TRIBUTARIO,
       c.PCT_PERSONAL_NOMBRADO, c.P17_8 AS TIENE_CATASTRO_DIGITAL, c.CANTIDAD_INSTRUMENTOS_GESTION,
       t.UBIGEO IS NOT NULL AS TIENE_DATO_PREDIAL, t.CLASIFICACION, t.CUMPLIMIENTO_META_PREDIAL,
       CASE WHEN f.MONTO_TOTAL_SIN_DEUDA > 0
            THEN CAST(f.MONTO_CANON AS DOUBLE) / CAST(f.MONTO_TOTAL_SIN_DEUDA AS DOUBLE) END AS PCT_CANON,
       COALESCE(t.FLAG_CUMPLIMIENTO_ATIPICO, FALSE) AS FLAG_CUMPLIMIENTO_ATIPICO,
       COALESCE(c.P32_1_T > c.P19D_T, FALSE) AS FLAG_PERSONAL_INCONSISTENTE
FROM silver_census c
LEFT JOIN silver_property_tax t ON t.UBIGEO = c.UBIGEO AND t.ANO_ESTADISTICA = c.ANO
LEFT JOIN fiscal_autonomy f ON f.UBIGEO = c.UBIGEO AND f.ANO = c.ANO""")

# --------------------------------------------------------------- statements

# Clean revenue lines, without the arbitrary row id.
SILVER_REVENUE_SQL = relation_sql("silver_revenue")
# One property-tax record per local government and statistic year.
SILVER_PROPERTY_TAX_SQL = relation_sql("silver_property_tax")
# Own-revenue share per district-year.
FISCAL_AUTONOMY_SQL = relation_sql("fiscal_autonomy")
# Province dimension (tables without ambiguous or uncovered prefixes).
DIM_LOCATION_SQL = relation_sql("dim_location")
# Budget and collections by macro-region, department, level and year.
TERRITORIAL_DISTRIBUTION_SQL = relation_sql("territorial_distribution")
# Budget and collections by government level and year, from the raw lines.
LEVEL_DISTRIBUTION_SQL = relation_sql("level_distribution")
# Compliance, gap, label and flags per district-year.
TAX_COMPLIANCE_SQL = relation_sql("tax_compliance")
# Uncollected potential against the peer-group quantile.
REVENUE_POTENTIAL_SQL = relation_sql("revenue_potential")
# Staffing and management beside compliance and royalty share.
MUNICIPAL_STRUCTURE_SQL = (
    with_relations("municipal_structure") + "\nSELECT " + ", ".join([
        "UBIGEO", "ANO", "PREFIJO_UBIGEO", "TIPOMUNI", "TIENE_AREA_TRIBUTARIA", "PERSONAL_AREA_TRIBUTARIA",
        "PERSONAL_TOTAL", "PCT_PERSONAL_TRIBUTARIO", "PCT_PERSONAL_NOMBRADO", "TIENE_CATASTRO_DIGITAL",
        "CANTIDAD_INSTRUMENTOS_GESTION", "TIENE_DATO_PREDIAL", "CLASIFICACION", "CUMPLIMIENTO_META_PREDIAL",
        "PCT_CANON", "FLAG_CUMPLIMIENTO_ATIPICO", "FLAG_PERSONAL_INCONSISTENTE"]) + " FROM municipal_structure"
)


def core_sql() -> dict[str, str]:
    """The table statements by table name."""
    return {
        "silver_property_tax": SILVER_PROPERTY_TAX_SQL,
        "fiscal_autonomy": FISCAL_AUTONOMY_SQL,
        "dim_location": DIM_LOCATION_SQL,
        "territorial_distribution": TERRITORIAL_DISTRIBUTION_SQL,
        "level_distribution": LEVEL_DISTRIBUTION_SQL,
        "tax_compliance": TAX_COMPLIANCE_SQL,
        "revenue_potential": REVENUE_POTENTIAL_SQL,
        "municipal_structure": MUNICIPAL_STRUCTURE_SQL,
    }


# ------------------------------------------------------------------ reports

def _report(deps: tuple[str, ...], select: str) -> str:
    return query_sql(deps, select)


REPORT_SQL: dict[str, str] = {
    # Mean, median and pooled autonomy by year and overall.
    "autonomy_summary": _report(("fiscal_autonomy",), """
SELECT ANO, COUNT(*) AS municipalities, COUNT(RATIO_AUTONOMIA) AS rated, AVG(RATIO_AUTONOMIA) AS mean_ratio,
       quantile_cont(RATIO_AUTONOMIA, 0.5) AS median_ratio,
       CAST(SUM(MONTO_RECURSOS_PROPIOS) AS DOUBLE) / NULLIF(CAST(SUM(MONTO_TOTAL_SIN_DEUDA) AS DOUBLE), 0)
         AS pooled_ratio
FROM fiscal_autonomy GROUP BY ROLLUP (ANO)"""),
    # Departments and macro-regions as shares of the year's total.
    "territorial_share": _report(("territorial_distribution",), """
SELECT ANO, MACRO_REGION, NOMBRE_DEPARTAMENTO, MONTO_PIM, MONTO_RECAUDADO,
       CAST(MONTO_PIM AS DOUBLE) / NULLIF(CAST(MAX(CASE WHEN g = 3 THEN MONTO_PIM END) OVER (PARTITION BY ANO) AS DOUBLE), 0)
         AS share_pim,
       CAST(MONTO_RECAUDADO AS DOUBLE)
         / NULLIF(CAST(MAX(CASE WHEN g = 3 THEN MONTO_RECAUDADO END) OVER (PARTITION BY ANO) AS DOUBLE), 0)
         AS share_recaudado
FROM (SELECT ANO, MACRO_REGION, NOMBRE_DEPARTAMENTO, CAST(SUM(MONTO_PIM) AS DECIMAL(38,2)) AS MONTO_PIM,
             CAST(SUM(MONTO_RECAUDADO) AS DECIMAL(38,2)) AS MONTO_RECAUDADO,
             GROUPING(ANO, MACRO_REGION, NOMBRE_DEPARTAMENTO) AS g
      FROM territorial_distribution
      GROUP BY GROUPING SETS ((ANO, MACRO_REGION, NOMBRE_DEPARTAMENTO), (ANO, MACRO_REGION), (ANO)))"""),
    # Own, transfer, royalty and debt mix by macro-region and year.
    "revenue_composition": _report(("fiscal_autonomy", "dim_location"), """
SELECT MACRO_REGION, ANO, component, amount,
       CAST(amount AS DOUBLE) / NULLIF(CAST(SUM(amount) OVER (PARTITION BY MACRO_REGION, ANO) AS DOUBLE), 0) AS share
FROM (
  SELECT d.MACRO_REGION, f.ANO,
         CAST(SUM(f.MONTO_RECURSOS_PROPIOS) AS DECIMAL(38,2)) AS own,
         CAST(SUM(f.MONTO_TRANSFERENCIAS) AS DECIMAL(38,2)) AS transfers,
         CAST(SUM(f.MONTO_CANON) AS DECIMAL(38,2)) AS canon,
         CAST(SUM(f.MONTO_DEUDA) AS DECIMAL(38,2)) AS debt
  FROM fiscal_autonomy f JOIN dim_location d USING (PREFIJO_UBIGEO) GROUP BY 1, 2
) UNPIVOT (amount FOR component IN (own, transfers, canon, debt))"""),
    # Five most and least autonomous departments.
    "autonomy_ranking": _report(("fiscal_autonomy", "dim_location"), """
WITH per AS (
  SELECT d.NOMBRE_DEPARTAMENTO, quantile_cont(f.RATIO_AUTONOMIA, 0.5) AS median_ratio, COUNT(*) AS municipality_years
  FROM fiscal_autonomy f JOIN dim_location d USING (PREFIJO_UBIGEO)
  WHERE f.RATIO_AUTONOMIA IS NOT NULL GROUP BY 1)
SELECT * FROM (
  SELECT 'top' AS "end", CAST(row_number() OVER (ORDER BY median_ratio DESC, NOMBRE_DEPARTAMENTO) AS INTEGER) AS rank,
         NOMBRE_DEPARTAMENTO, median_ratio, municipality_years FROM per
  UNION ALL
  SELECT 'bottom', CAST(row_number() OVER (ORDER BY median_ratio ASC, NOMBRE_DEPARTAMENTO) AS INTEGER),
         NOMBRE_DEPARTAMENTO, median_ratio, municipality_years FROM per
) WHERE rank <= 5"""),
    # Mean and median clean compliance by macro-region and by class.
    "compliance_by_group": _report(("tax_compliance", "dim_location"), """
WITH clean AS (
  SELECT t.*, d.MACRO_REGION FROM tax_compliance t LEFT JOIN dim_location d USING (PREFIJO_UBIGEO)
  WHERE t.CUMPLIMIENTO_META_PREDIAL IS NOT NULL AND NOT t.FLAG_CUMPLIMIENTO_ATIPICO)
SELECT 'macro_region' AS grouping, MACRO_REGION AS group_value, ANO, COUNT(*) AS rows,
       AVG(CUMPLIMIENTO_META_PREDIAL) AS mean_compliance, quantile_cont(CUMPLIMIENTO_META_PREDIAL, 0.5) AS median_compliance
FROM clean GROUP BY 2, 3
UNION ALL
SELECT 'class', CLASIFICACION, ANO, COUNT(*), AVG(CUMPLIMIENTO_META_PREDIAL), quantile_cont(CUMPLIMIENTO_META_PREDIAL, 0.5)
FROM clean GROUP BY 2, 3"""),
    # Yearly national compliance for all rows, the balanced panel and clean rows.
    "compliance_trend": _report(("tax_compliance",), """
WITH balanced AS (
  SELECT UBIGEO FROM tax_compliance WHERE ANO BETWEEN 2022 AND 2025 AND UBIGEO IS NOT NULL
  GROUP BY UBIGEO HAVING COUNT(DISTINCT ANO) = 4),
sub AS (
  SELECT 'all' AS subset, * FROM tax_compliance
  UNION ALL SELECT 'balanced', * FROM tax_compliance WHERE UBIGEO IN (SELECT UBIGEO FROM balanced)
  UNION ALL SELECT 'clean', * FROM tax_compliance WHERE NOT FLAG_CUMPLIMIENTO_ATIPICO AND NOT FLAG_EMISION_ATIPICA_ALTA)
SELECT subset, ANO, COUNT(*) AS rows, CAST(SUM(MON_EMISIONPREDIAL_AFECTO) AS DECIMAL(38,2)) AS issued,
       CAST(SUM(MON_RECAUDACTUAL_TOTAL) AS DECIMAL(38,2)) AS collected,
       CAST(SUM(MON_RECAUDACTUAL_TOTAL) AS DOUBLE) / NULLIF(CAST(SUM(MON_EMISIONPREDIAL_AFECTO) AS DOUBLE), 0) AS ratio
FROM sub GROUP BY 1, 2"""),
    # Years present per district.
    "balanced_panel": _report(("tax_compliance",), """
SELECT UBIGEO, CAST(COUNT(DISTINCT ANO) AS INTEGER) AS years_present,
       COUNT(DISTINCT ANO) = (SELECT COUNT(DISTINCT ANO) FROM tax_compliance) AS balanced
FROM tax_compliance WHERE UBIGEO IS NOT NULL GROUP BY UBIGEO"""),
    # Reporting status per year and class.
    "reporting_status": _report(("tax_compliance",), """
SELECT ANO, CASE WHEN GROUPING(CLASIFICACION) = 1 THEN 'ALL' ELSE CLASIFICACION END AS CLASIFICACION,
       COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE MON_EMISIONPREDIAL_AFECTO <= 0) AS not_issued,
       COUNT(*) FILTER (WHERE MON_EMISIONPREDIAL_AFECTO > 0 AND MON_RECAUDACTUAL_TOTAL = 0) AS issued_no_collection,
       COUNT(*) FILTER (WHERE MON_EMISIONPREDIAL_AFECTO > 0 AND MON_RECAUDACTUAL_TOTAL <> 0) AS issued_and_collected
FROM tax_compliance GROUP BY GROUPING SETS ((ANO, CLASIFICACION), (ANO))"""),
    # Zero issuance in some year and in every year.
    "zero_persistence": _report(("tax_compliance",), """
WITH per AS (
  SELECT UBIGEO, COUNT(*) FILTER (WHERE MON_EMISIONPREDIAL_AFECTO = 0) AS zero_rows,
         COUNT(DISTINCT ANO) FILTER (WHERE ANO BETWEEN 2022 AND 2025) AS years,
         COUNT(DISTINCT ANO) FILTER (WHERE ANO BETWEEN 2022 AND 2025 AND MON_EMISIONPREDIAL_AFECTO = 0) AS zero_years
  FROM tax_compliance WHERE UBIGEO IS NOT NULL GROUP BY UBIGEO)
SELECT COUNT(*) AS districts, COUNT(*) FILTER (WHERE zero_rows > 0) AS any_zero,
       COUNT(*) FILTER (WHERE years = 4 AND zero_years = 4) AS all_zero,
       CAST(COALESCE(SUM(zero_rows), 0) AS BIGINT) AS zero_rows
FROM per"""),
    # Total and yearly mean of positive potential.
    "potential_total": _report(("revenue_potential",), """
WITH rows AS (
  SELECT 'base' AS variant, * FROM revenue_potential
  WHERE POTENCIAL_NO_APROVECHADO > 0 AND NOT FLAG_GRUPO_SIN_REFERENCIA AND NOT FLAG_CUMPLIMIENTO_ATIPICO
  UNION ALL
  SELECT 'excl_high_issuance', * FROM revenue_potential
  WHERE POTENCIAL_NO_APROVECHADO > 0 AND NOT FLAG_GRUPO_SIN_REFERENCIA AND NOT FLAG_CUMPLIMIENTO_ATIPICO
    AND NOT FLAG_EMISION_ATIPICA_ALTA)
SELECT variant, ANO, COUNT(*) AS rows, CAST(SUM(POTENCIAL_NO_APROVECHADO) AS DECIMAL(38,2)) AS potential,
       CASE WHEN ANO IS NULL THEN CAST(SUM(POTENCIAL_NO_APROVECHADO) AS DOUBLE)
            / (SELECT COUNT(DISTINCT ANO) FROM revenue_potential) END AS yearly_mean
FROM rows GROUP BY GROUPING SETS ((variant, ANO), (variant))"""),
    # The ten largest potentials by district-year and by district.
    "potential_top_k": _report(("revenue_potential",), """
WITH usable AS (
  SELECT * FROM revenue_potential
  WHERE POTENCIAL_NO_APROVECHADO IS NOT NULL AND NOT FLAG_GRUPO_SIN_REFERENCIA AND NOT FLAG_CUMPLIMIENTO_ATIPICO),
totals AS (
  SELECT UBIGEO, CAST(SUM(POTENCIAL_NO_APROVECHADO) AS DECIMAL(38,2)) AS potential,
         arg_max(MUNICIPIO_ETIQUETA, ANO) AS MUNICIPIO_ETIQUETA
  FROM usable GROUP BY UBIGEO)
SELECT * FROM (
  SELECT 'year' AS mode, CAST(row_number() OVER (ORDER BY POTENCIAL_NO_APROVECHADO DESC, UBIGEO, ANO) AS INTEGER) AS rank,
         UBIGEO, ANO, MUNICIPIO_ETIQUETA, CAST(POTENCIAL_NO_APROVECHADO AS DECIMAL(38,2)) AS potential FROM usable
  UNION ALL
  SELECT 'total', CAST(row_number() OVER (ORDER BY potential DESC, UBIGEO) AS INTEGER), UBIGEO, CAST(NULL AS INTEGER),
         MUNICIPIO_ETIQUETA, potential FROM totals
) WHERE rank <= 10"""),
    # Class by macro-region counts.
    "class_region_crosstab": _report(("tax_compliance", "dim_location"), """
SELECT t.CLASIFICACION,
       COUNT(*) FILTER (WHERE d.MACRO_REGION = 'Lima Metropolitana') AS lima_metropolitana,
       COUNT(*) FILTER (WHERE d.MACRO_REGION = 'Lima Provincias') AS lima_provincias,
       COUNT(*) FILTER (WHERE d.MACRO_REGION = 'Norte') AS norte,
       COUNT(*) FILTER (WHERE d.MACRO_REGION = 'Centro') AS centro,
       COUNT(*) FILTER (WHERE d.MACRO_REGION = 'Sur') AS sur,
       COUNT(*) FILTER (WHERE d.MACRO_REGION = 'Oriente') AS oriente,
       COUNT(*) AS total
FROM tax_compliance t JOIN dim_location d USING (PREFIJO_UBIGEO) GROUP BY t.CLASIFICACION"""),
    # Tax office and staff by collection group.
    "collection_profile": _report(("municipal_structure",), """
SELECT CASE WHEN NOT TIENE_DATO_PREDIAL THEN 'no_report' WHEN CUMPLIMIENTO_META_PREDIAL IS NULL THEN 'no_issuance'
            WHEN CUMPLIMIENTO_META_PREDIAL < 0.5 THEN 'low' ELSE 'acceptable' END AS "group",
       COUNT(*) AS rows,
       AVG(CASE WHEN trim(TIENE_AREA_TRIBUTARIA) = '1' THEN 1.0 ELSE 0.0 END) AS share_with_office,
       AVG(CAST(PERSONAL_AREA_TRIBUTARIA AS DOUBLE)) AS mean_tax_staff
FROM municipal_structure WHERE NOT FLAG_CUMPLIMIENTO_ATIPICO GROUP BY 1"""),
    # Tenfold year-on-year issuance changes.
    "year_over_year_jumps": _report(("tax_compliance",), """
SELECT UBIGEO, ANO, previous_value, value, CAST(value AS DOUBLE) / CAST(previous_value AS DOUBLE) AS factor
FROM (SELECT UBIGEO, ANO, MON_EMISIONPREDIAL_AFECTO AS value,
             lag(MON_EMISIONPREDIAL_AFECTO) OVER (PARTITION BY UBIGEO ORDER BY ANO) AS previous_value,
             lag(ANO) OVER (PARTITION BY UBIGEO ORDER BY ANO) AS prev_year
      FROM tax_compliance WHERE UBIGEO IS NOT NULL)
WHERE prev_year = ANO - 1 AND value > 0 AND previous_value > 0
  AND (CAST(value AS DOUBLE) / CAST(previous_value AS DOUBLE) > 10
       OR CAST(value AS DOUBLE) / CAST(previous_value AS DOUBLE) < 0.1)"""),
    # Rows flagged at 20, 50 and 100 times the own median.
    "threshold_sweep": _report(("tax_compliance_medians",), """
SELECT f AS factor, COUNT(*) FILTER (WHERE own_median IS NOT NULL
         AND CAST(MON_EMISIONPREDIAL_AFECTO AS DOUBLE) / NULLIF(own_median, 0) > f) AS rows
FROM tax_compliance_medians, (VALUES (20), (50), (100)) AS v(f) GROUP BY f"""),
    # Names shared by several codes.
    "ambiguous_names": _report(("tax_compliance",), """
SELECT MUNICIPALIDAD_NOMBRE, COUNT(DISTINCT UBIGEO) AS codes, COUNT(*) AS rows,
       COUNT(DISTINCT MUNICIPIO_ETIQUETA) AS labels
FROM tax_compliance WHERE MUNICIPALIDAD_NOMBRE IS NOT NULL GROUP BY 1 HAVING COUNT(DISTINCT UBIGEO) >= 2"""),
    # Exact distinct district codes per year and overall.
    "distinct_district_count": _report(("silver_revenue",), """
SELECT ANO_DOC, COUNT(DISTINCT UBIGEO) AS districts, COUNT(*) AS rows FROM silver_revenue GROUP BY ROLLUP (ANO_DOC)"""),
    # Local revenue classes the autonomy formula drops.
    "unknown_revenue_classes": _report(("silver_revenue", "revenue_classes"), """
SELECT s.RUBRO_NOMBRE, COUNT(*) AS rows, COUNT(DISTINCT s.UBIGEO) AS districts,
       CAST(SUM(s.MONTO_RECAUDADO) AS DECIMAL(38,2)) AS MONTO_RECAUDADO
FROM silver_revenue s WHERE s.NIVEL_GOBIERNO_NOMBRE = 'GOBIERNOS LOCALES'
  AND NOT EXISTS (SELECT 1 FROM revenue_classes c WHERE c.RUBRO_NOMBRE = s.RUBRO_NOMBRE)
GROUP BY 1"""),
    # Year by level shares.
    "level_share_pivot": _report(("level_distribution",), """
WITH long AS (
  SELECT NIVEL_GOBIERNO_NOMBRE, ANO, 'MONTO_PIM' AS measure, MONTO_PIM AS amount FROM level_distribution
  UNION ALL SELECT NIVEL_GOBIERNO_NOMBRE, ANO, 'MONTO_RECAUDADO', MONTO_RECAUDADO FROM level_distribution),
shares AS (
  SELECT ANO, measure, NIVEL_GOBIERNO_NOMBRE,
         round_even(CAST(amount AS DOUBLE) * 100.0
                    / NULLIF(CAST(SUM(amount) OVER (PARTITION BY ANO, measure) AS DOUBLE), 0), 2) AS share
  FROM long)
SELECT ANO, measure,
       MAX(share) FILTER (WHERE NIVEL_GOBIERNO_NOMBRE = 'GOBIERNO NACIONAL') AS GOBIERNO_NACIONAL,
       MAX(share) FILTER (WHERE NIVEL_GOBIERNO_NOMBRE = 'GOBIERNOS REGIONALES') AS GOBIERNOS_REGIONALES,
       MAX(share) FILTER (WHERE NIVEL_GOBIERNO_NOMBRE = 'GOBIERNOS LOCALES') AS GOBIERNOS_LOCALES
FROM shares GROUP BY 1, 2"""),
    # How the class lookup matched.
    "class_fallback_breakdown": _report(("silver_property_tax",), """
SELECT outcome, rows, CAST(rows AS DOUBLE) / NULLIF((SELECT COUNT(*) FROM silver_property_tax), 0) AS share
FROM (
  SELECT 'offset_0' AS outcome, COUNT(*) FILTER (WHERE ANO_CLASIFICACION - ANO_ESTADISTICA = 0) AS rows FROM silver_property_tax
  UNION ALL SELECT 'offset_1', COUNT(*) FILTER (WHERE ANO_CLASIFICACION - ANO_ESTADISTICA = 1) FROM silver_property_tax
  UNION ALL SELECT 'offset_2', COUNT(*) FILTER (WHERE ANO_CLASIFICACION - ANO_ESTADISTICA = 2) FROM silver_property_tax
  UNION ALL SELECT 'none', COUNT(*) FILTER (WHERE ANO_CLASIFICACION IS NULL) FROM silver_property_tax)"""),
    # Rows per year of each clean source.
    "rows_per_year": _report(("silver_revenue", "silver_property_tax", "silver_census"), """
SELECT 'silver_revenue' AS source, ANO_DOC AS year, COUNT(*) AS rows FROM silver_revenue GROUP BY 2
UNION ALL SELECT 'silver_property_tax', ANO_ESTADISTICA, COUNT(*) FROM silver_property_tax GROUP BY 2
UNION ALL SELECT 'silver_census', ANO, COUNT(*) FROM silver_census GROUP BY 2"""),
    # District-years with several entities.
    "district_year_entities": _report(("silver_property_tax",), """
SELECT UBIGEO, ANO_ESTADISTICA, COUNT(DISTINCT SEC_EJEC) AS entities, COUNT(DISTINCT MUNICIPALIDAD_NOMBRE) AS names
FROM silver_property_tax WHERE UBIGEO IS NOT NULL GROUP BY 1, 2 HAVING COUNT(DISTINCT SEC_EJEC) >= 2"""),
    # Compliance rows whose prefix is missing from the dimension.
    "orphan_prefixes": _report(("tax_compliance", "dim_location"), """
SELECT PREFIJO_UBIGEO, COUNT(*) AS rows, COUNT(DISTINCT UBIGEO) AS codes FROM tax_compliance t
WHERE NOT EXISTS (SELECT 1 FROM dim_location d WHERE d.PREFIJO_UBIGEO = t.PREFIJO_UBIGEO) GROUP BY 1"""),
    # Yearly overlap of district codes between sources.
    "key_overlap": _report(("fiscal_autonomy", "tax_compliance", "silver_census"), """
WITH keys AS (
  SELECT DISTINCT 'fiscal_autonomy' AS src, UBIGEO, ANO FROM fiscal_autonomy WHERE UBIGEO IS NOT NULL
  UNION ALL SELECT DISTINCT 'tax_compliance', UBIGEO, ANO FROM tax_compliance WHERE UBIGEO IS NOT NULL
  UNION ALL SELECT DISTINCT 'silver_census', UBIGEO, ANO FROM silver_census WHERE UBIGEO IS NOT NULL)
SELECT s.src AS source, t.src AS target, s.ANO, COUNT(*) AS codes,
       COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM keys k WHERE k.src = t.src AND k.UBIGEO = s.UBIGEO
                                      AND k.ANO = s.ANO)) AS found,
       CAST(COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM keys k WHERE k.src = t.src AND k.UBIGEO = s.UBIGEO
                                           AND k.ANO = s.ANO)) AS DOUBLE) / COUNT(*) AS share
FROM keys s JOIN (SELECT DISTINCT src FROM keys) t ON s.src <> t.src GROUP BY 1, 2, 3"""),
    # Out-of-range values by table, check and year.
    "range_audit": _report(("fiscal_autonomy", "territorial_distribution", "tax_compliance", "revenue_potential",
                            "municipal_structure"), """
SELECT 'fiscal_autonomy' AS table_name, c AS "check", ANO, rows FROM (
  SELECT ANO, COUNT(*) FILTER (WHERE RATIO_AUTONOMIA < 0) AS ratio_below_0,
         COUNT(*) FILTER (WHERE RATIO_AUTONOMIA > 1) AS ratio_above_1,
         COUNT(*) FILTER (WHERE RATIO_AUTONOMIA IS NULL) AS ratio_null,
         COUNT(*) FILTER (WHERE MONTO_DEUDA < 0) AS negative_debt,
         COUNT(*) FILTER (WHERE MONTO_TOTAL_SIN_DEUDA < 0) AS negative_total
  FROM fiscal_autonomy GROUP BY ANO) UNPIVOT (rows FOR c IN (ratio_below_0, ratio_above_1, ratio_null, negative_debt, negative_total))
UNION ALL
SELECT 'territorial_distribution', c, ANO, rows FROM (
  SELECT ANO, COUNT(*) FILTER (WHERE MONTO_RECAUDADO > MONTO_PIM) AS collected_above_pim,
         COUNT(*) FILTER (WHERE MONTO_PIA > MONTO_PIM) AS pia_above_pim
  FROM territorial_distribution GROUP BY ANO) UNPIVOT (rows FOR c IN (collected_above_pim, pia_above_pim))
UNION ALL
SELECT 'tax_compliance', c, ANO, rows FROM (
  SELECT ANO, COUNT(*) FILTER (WHERE BRECHA_EMISION_RECAUDACION < 0) AS negative_gap,
         COUNT(*) FILTER (WHERE MON_EMISIONPREDIAL_AFECTO = 0) AS zero_issued,
         COUNT(*) FILTER (WHERE CUMPLIMIENTO_META_PREDIAL IS NULL) AS ratio_null,
         COUNT(*) FILTER (WHERE FLAG_CUMPLIMIENTO_ATIPICO) AS flag_atypical,
         COUNT(*) FILTER (WHERE FLAG_EMISION_SOSPECHOSA) AS flag_suspect_issuance,
         COUNT(*) FILTER (WHERE FLAG_EMISION_ATIPICA_ALTA) AS flag_high_issuance,
         COUNT(*) FILTER (WHERE FLAG_SIN_REPORTE_RECAUDACION) AS flag_no_collection
  FROM tax_compliance GROUP BY ANO)
  UNPIVOT (rows FOR c IN (negative_gap, zero_issued, ratio_null, flag_atypical, flag_suspect_issuance,
                          flag_high_issuance, flag_no_collection))
UNION ALL
SELECT 'revenue_potential', c, ANO, rows FROM (
  SELECT ANO, COUNT(*) FILTER (WHERE FLAG_GRUPO_SIN_REFERENCIA) AS no_benchmark,
         COUNT(*) FILTER (WHERE POTENCIAL_NO_APROVECHADO < 0) AS negative_potential
  FROM revenue_potential GROUP BY ANO) UNPIVOT (rows FOR c IN (no_benchmark, negative_potential))
UNION ALL
SELECT 'municipal_structure', c, ANO, rows FROM (
  SELECT ANO, COUNT(*) FILTER (WHERE FLAG_PERSONAL_INCONSISTENTE) AS staff_inconsistent,
         COUNT(*) FILTER (WHERE PCT_PERSONAL_TRIBUTARIO > 1) AS tax_share_above_1
  FROM municipal_structure GROUP BY ANO) UNPIVOT (rows FOR c IN (staff_inconsistent, tax_share_above_1))"""),
    # Counts and totals compared across layers.
    "reconcile_totals": _report(("silver_revenue", "territorial_distribution", "level_distribution",
                                 "tax_compliance", "revenue_potential", "silver_census", "municipal_structure"), """
WITH pairs AS (
  SELECT 'recaudado_silver_vs_territorial' AS "check", ANO_DOC AS ANO, SUM(MONTO_RECAUDADO) AS l, NULL AS r
    FROM silver_revenue GROUP BY 2
  UNION ALL SELECT 'recaudado_silver_vs_territorial', ANO, NULL, SUM(MONTO_RECAUDADO) FROM territorial_distribution GROUP BY 2
  UNION ALL SELECT 'pim_silver_vs_level', ANO_DOC, SUM(MONTO_PIM), NULL FROM silver_revenue GROUP BY 2
  UNION ALL SELECT 'pim_silver_vs_level', ANO, NULL, SUM(MONTO_PIM) FROM level_distribution
            WHERE NIVEL_GOBIERNO_NOMBRE <> 'GOBIERNO NACIONAL' GROUP BY 2
  UNION ALL SELECT 'rows_compliance_vs_potential', ANO, COUNT(*), NULL FROM tax_compliance GROUP BY 2
  UNION ALL SELECT 'rows_compliance_vs_potential', ANO, NULL, COUNT(*) FROM revenue_potential GROUP BY 2
  UNION ALL SELECT 'rows_census_vs_structure', ANO, COUNT(*), NULL FROM silver_census GROUP BY 2
  UNION ALL SELECT 'rows_census_vs_structure', ANO, NULL, COUNT(*) FROM municipal_structure GROUP BY 2)
SELECT "check", ANO, CAST(COALESCE(SUM(l), 0) AS DECIMAL(38,2)) AS left_value,
       CAST(COALESCE(SUM(r), 0) AS DECIMAL(38,2)) AS right_value,
       COALESCE(SUM(l), 0) = COALESCE(SUM(r), 0) AS equal
FROM pairs GROUP BY 1, 2"""),
    # Distinct levels and classes with required values.
    "value_domain_check": _report(("silver_revenue",), """
WITH found AS (
  SELECT 'revenue_lines' AS source, 'NIVEL_GOBIERNO_NOMBRE' AS column_name, NIVEL_GOBIERNO_NOMBRE AS value, COUNT(*) AS rows
  FROM revenue_lines GROUP BY 3
  UNION ALL SELECT 'silver_revenue', 'NIVEL_GOBIERNO_NOMBRE', NIVEL_GOBIERNO_NOMBRE, COUNT(*) FROM silver_revenue GROUP BY 3
  UNION ALL SELECT 'silver_revenue', 'RUBRO_NOMBRE', RUBRO_NOMBRE, COUNT(*) FROM silver_revenue GROUP BY 3),
req AS (SELECT * FROM (VALUES
  ('revenue_lines', 'NIVEL_GOBIERNO_NOMBRE', 'GOBIERNO NACIONAL'),
  ('revenue_lines', 'NIVEL_GOBIERNO_NOMBRE', 'GOBIERNOS REGIONALES'),
  ('revenue_lines', 'NIVEL_GOBIERNO_NOMBRE', 'GOBIERNOS LOCALES'),
  ('silver_revenue', 'NIVEL_GOBIERNO_NOMBRE', 'GOBIERNOS LOCALES'),
  ('silver_revenue', 'NIVEL_GOBIERNO_NOMBRE', 'GOBIERNOS REGIONALES'),
  ('silver_revenue', 'RUBRO_NOMBRE', 'RECURSOS DIRECTAMENTE RECAUDADOS'),
  ('silver_revenue', 'RUBRO_NOMBRE', 'IMPUESTOS MUNICIPALES')) AS t(source, column_name, value))
SELECT COALESCE(f.source, q.source) AS source, COALESCE(f.column_name, q.column_name) AS column_name,
       COALESCE(f.value, q.value) AS value, COALESCE(f.rows, 0) AS rows, q.value IS NOT NULL AS required
FROM found f FULL OUTER JOIN req q
  ON f.source = q.source AND f.column_name = q.column_name AND f.value IS NOT DISTINCT FROM q.value"""),
    # Per amount: entity-years whose latest round has several candidates.
    "count_tied_groups": _report(("tax_fee_rows",), f"""
WITH long AS (
  SELECT SEC_EJEC, ANO_ESTADISTICA, ANO_APLICACION, PERIODO, amount_column, value
  FROM tax_fee_rows UNPIVOT INCLUDE NULLS (value FOR amount_column IN ({', '.join(_AMOUNTS)}))),
per_round AS (
  SELECT amount_column, SEC_EJEC, ANO_ESTADISTICA, ANO_APLICACION, PERIODO, COUNT(*) AS n
  FROM long WHERE value IS NULL OR value <> 0 GROUP BY ALL),
latest AS (
  SELECT amount_column, SEC_EJEC, ANO_ESTADISTICA, arg_max(n, ANO_APLICACION * 10 + PERIODO) AS n
  FROM per_round GROUP BY ALL),
names AS (SELECT unnest([{', '.join(repr(a) for a in _AMOUNTS)}]) AS amount_column)
SELECT names.amount_column, COUNT(latest.n) FILTER (WHERE latest.n > 1) AS tied_groups
FROM names LEFT JOIN latest USING (amount_column) GROUP BY 1"""),
    # Monthly sums against the annual total of each form.
    "monthly_vs_annual_reconcile": """
WITH parsed AS (
  SELECT SEC_EJEC, ANO_ESTADISTICA, ANO_APLICACION, PERIODO, FORMULARIO_ID, MES_ESTADISTICA,
         """ + _money("MON_EMISIONPREDIAL_AFECTO") + """ AS MON_EMISIONPREDIAL_AFECTO,
         """ + _money("MON_RECAUDACTUAL_ORDIN") + """ AS MON_RECAUDACTUAL_ORDIN
  FROM tax_statistics),
groups AS (
  SELECT SEC_EJEC, ANO_ESTADISTICA, ANO_APLICACION, PERIODO, FORMULARIO_ID,
         CAST(COALESCE(SUM(MON_EMISIONPREDIAL_AFECTO) FILTER (WHERE MES_ESTADISTICA BETWEEN 1 AND 12), 0) AS DECIMAL(38,2)) AS m1,
         CAST(SUM(MON_EMISIONPREDIAL_AFECTO) FILTER (WHERE MES_ESTADISTICA = 13) AS DECIMAL(38,2)) AS a1,
         CAST(COALESCE(SUM(MON_RECAUDACTUAL_ORDIN) FILTER (WHERE MES_ESTADISTICA BETWEEN 1 AND 12), 0) AS DECIMAL(38,2)) AS m2,
         CAST(SUM(MON_RECAUDACTUAL_ORDIN) FILTER (WHERE MES_ESTADISTICA = 13) AS DECIMAL(38,2)) AS a2
  FROM parsed GROUP BY ALL
  HAVING COUNT(*) FILTER (WHERE MES_ESTADISTICA = 13) > 0 AND COUNT(*) FILTER (WHERE MES_ESTADISTICA BETWEEN 1 AND 12) > 0)
SELECT SEC_EJEC, ANO_ESTADISTICA, ANO_APLICACION, PERIODO, FORMULARIO_ID, 'MON_EMISIONPREDIAL_AFECTO' AS amount_column,
       m1 AS monthly_sum, a1 AS annual, COALESCE(m1 = a1, FALSE) AS equal FROM groups
UNION ALL
SELECT SEC_EJEC, ANO_ESTADISTICA, ANO_APLICACION, PERIODO, FORMULARIO_ID, 'MON_RECAUDACTUAL_ORDIN',
       m2, a2, COALESCE(m2 = a2, FALSE) FROM groups""",
}


_SILVER_REVENUE_COLUMNS = ("ANO_DOC", "MES_DOC", "UBIGEO", "DEPARTAMENTO_EJECUTORA_NOMBRE",
                           "PROVINCIA_EJECUTORA_NOMBRE", "DISTRITO_EJECUTORA_NOMBRE", "NIVEL_GOBIERNO_NOMBRE",
                           "RUBRO_NOMBRE", "MONTO_PIA", "MONTO_PIM", "MONTO_RECAUDADO")
_NOT_SIX_DIGITS = "(UBIGEO IS NULL OR NOT regexp_full_match(UBIGEO, '[0-9]{6}'))"

REPORT_SQL.update({
    # Every member of each set of identical clean lines.
    "duplicate_rows": _report(("silver_revenue",), f"""
SELECT {', '.join(_SILVER_REVENUE_COLUMNS)}, copies FROM (
  SELECT *, COUNT(*) OVER (PARTITION BY {', '.join(_SILVER_REVENUE_COLUMNS)}) AS copies FROM silver_revenue)
WHERE copies > 1"""),
    # First ten failing raw rows per check, in table order.
    "sample_violations": """
WITH pos AS (SELECT *, row_number() OVER () - 1 AS row_position FROM tax_statistics),
bad AS (
  SELECT 'ubigeo_format' AS "check", row_position, SEC_EJEC, UBIGEO, ANO_ESTADISTICA, UBIGEO AS value
  FROM pos WHERE """ + _NOT_SIX_DIGITS + f"""
  UNION ALL
  SELECT 'amount_not_numeric', row_position, SEC_EJEC, UBIGEO, ANO_ESTADISTICA, MON_EMISIONPREDIAL_AFECTO
  FROM pos WHERE MON_EMISIONPREDIAL_AFECTO IS NOT NULL
    AND NOT regexp_full_match(MON_EMISIONPREDIAL_AFECTO, '{_PLAIN_NUMBER}'))
SELECT * FROM bad QUALIFY row_number() OVER (PARTITION BY "check" ORDER BY row_position) <= 10""",
    # Census columns NULL throughout a year.
    "census_schema_drift": """
WITH long AS (
  FROM municipal_census UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (ANO)))))
SELECT column_name, ANO, COUNT(*) AS rows FROM long GROUP BY ALL HAVING COUNT(v) = 0""",
    # Malformed district codes per clean source.
    "key_format_check": _report(("silver_revenue", "silver_property_tax", "silver_census"), " UNION ALL ".join(
        f"""SELECT '{src}' AS source, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE UBIGEO IS NULL OR length(UBIGEO) <> 6) AS bad_length,
       COUNT(*) FILTER (WHERE {_NOT_SIX_DIGITS}) AS bad_format, COUNT(DISTINCT UBIGEO) AS distinct_codes
FROM {src}""" for src in ("silver_revenue", "silver_property_tax", "silver_census"))),
    # NULL counts of every numeric column of the clean sources.
    "null_count_report": _report(("silver_revenue", "silver_property_tax", "silver_census"), " UNION ALL ".join(
        [f"SELECT 'silver_revenue' AS source, '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count "
         f"FROM silver_revenue" for c in ("MONTO_PIA", "MONTO_PIM", "MONTO_RECAUDADO")]
        + [f"SELECT 'silver_property_tax', '{c}', COUNT(*) FILTER (WHERE {c} IS NULL) FROM silver_property_tax"
           for c in _AMOUNTS]
        + [f"SELECT 'silver_census', '{c}', COUNT(*) FILTER (WHERE {c} IS NULL) FROM silver_census" for c in _COUNTS])),
    # Counts and shares of suspect conditions.
    "predicate_rate_report": _report(("silver_revenue", "silver_property_tax", "tax_fee_rows", "silver_census"), """
WITH c AS (
  SELECT 'silver_revenue' AS source, 'negative_collected' AS "check",
         COUNT(*) FILTER (WHERE MONTO_RECAUDADO < 0) AS matches, COUNT(*) AS n FROM silver_revenue
  UNION ALL SELECT 'silver_property_tax', 'zero_issued', COUNT(*) FILTER (WHERE MON_EMISIONPREDIAL_AFECTO = 0), COUNT(*)
    FROM silver_property_tax
  UNION ALL SELECT 'silver_property_tax', 'atypical_compliance', COUNT(*) FILTER (WHERE FLAG_CUMPLIMIENTO_ATIPICO),
    COUNT(*) FROM silver_property_tax
  UNION ALL SELECT 'silver_property_tax', 'suspect_issuance', COUNT(*) FILTER (WHERE FLAG_EMISION_SOSPECHOSA), COUNT(*)
    FROM silver_property_tax
  UNION ALL SELECT 'tax_input', 'fee_rows', COUNT(*) FILTER (WHERE fee), COUNT(*) FROM tax_fee_rows
  UNION ALL SELECT 'silver_census', 'zero_staff', COUNT(*) FILTER (WHERE P19D_T = 0), COUNT(*) FROM silver_census
  UNION ALL SELECT 'silver_census', 'tenured_share_above_1', COUNT(*) FILTER (WHERE PCT_PERSONAL_NOMBRADO > 1), COUNT(*)
    FROM silver_census)
SELECT source, "check", matches, CAST(matches AS DOUBLE) / NULLIF(n, 0) AS share FROM c"""),
    # Rows through the stages of both cleaning jobs.
    "row_funnel": _report(("silver_revenue", "silver_property_tax"), """
SELECT 'silver_revenue' AS job, 'read' AS stage, 1 AS stage_order, COUNT(*) AS rows FROM revenue_lines
UNION ALL SELECT 'silver_revenue', 'non_national', 2, COUNT(*) FROM revenue_lines
  WHERE NIVEL_GOBIERNO_NOMBRE IS DISTINCT FROM 'GOBIERNO NACIONAL'
UNION ALL SELECT 'silver_revenue', 'with_movement', 3, COUNT(*) FROM silver_revenue
UNION ALL SELECT 'silver_revenue', 'written', 4, COUNT(*) FROM silver_revenue
UNION ALL SELECT 'silver_property_tax', 'read', 1, COUNT(*) FROM tax_statistics
UNION ALL SELECT 'silver_property_tax', 'annual_total', 2, COUNT(*) FROM tax_statistics WHERE MES_ESTADISTICA = 13
UNION ALL SELECT 'silver_property_tax', 'in_years', 3, COUNT(*) FROM tax_statistics
  WHERE MES_ESTADISTICA = 13 AND ANO_ESTADISTICA BETWEEN 2022 AND 2025
UNION ALL SELECT 'silver_property_tax', 'written', 4, COUNT(*) FROM silver_property_tax"""),
    # Prefixes that block the province dimension.
    "location_rule_conflicts": _report(("silver_revenue",), """
SELECT PREFIJO_UBIGEO, COUNT(*) AS spellings,
       COALESCE(PREFIJO_UBIGEO IN ('1501', '0701') OR substr(PREFIJO_UBIGEO, 1, 2) IN (
         '15', '02', '06', '13', '14', '20', '24', '09', '10', '11', '12', '19', '03', '04', '05', '08', '18', '21',
         '23', '01', '16', '17', '22', '25'), FALSE) AS covered,
       CAST(SUM(n) AS BIGINT) AS rows
FROM (SELECT substr(UBIGEO, 1, 4) AS PREFIJO_UBIGEO, DEPARTAMENTO_EJECUTORA_NOMBRE, PROVINCIA_EJECUTORA_NOMBRE,
             COUNT(*) AS n FROM silver_revenue GROUP BY 1, 2, 3)
GROUP BY 1
HAVING COUNT(*) > 1 OR NOT covered OR PREFIJO_UBIGEO IS NULL"""),
})


_relation("tax_amount_candidates", ("tax_fee_rows",), f"""
SELECT SEC_EJEC, ANO_ESTADISTICA, ANO_APLICACION, PERIODO, fee, pos, amount_column, value
FROM tax_fee_rows UNPIVOT (value FOR amount_column IN ({', '.join(_AMOUNTS)}))
WHERE value <> 0""")

_relation("tax_round_values", ("tax_amount_candidates",), """
SELECT SEC_EJEC, ANO_ESTADISTICA, amount_column, ANO_APLICACION, PERIODO,
       arg_max(value, CAST(CASE WHEN fee THEN 0 ELSE 1 END AS BIGINT) * 1000000000 + pos) AS best,
       MIN(value) <> MAX(value) AS differ,
       arg_max(value, pos) FILTER (WHERE fee) AS fee_value,
       arg_max(value, pos) FILTER (WHERE NOT fee) AS tax_value,
       row_number() OVER (PARTITION BY SEC_EJEC, ANO_ESTADISTICA, amount_column
                          ORDER BY ANO_APLICACION DESC, PERIODO DESC) AS recency
FROM tax_amount_candidates GROUP BY SEC_EJEC, ANO_ESTADISTICA, amount_column, ANO_APLICACION, PERIODO""")

REPORT_SQL.update({
    # Latest restatements a thousand times off the previous round.
    "restatement_audit": _report(("tax_round_values",), """
WITH pair AS (
  SELECT SEC_EJEC, ANO_ESTADISTICA, amount_column,
         MAX(best) FILTER (WHERE recency = 2) AS earlier_value, MAX(best) FILTER (WHERE recency = 1) AS latest_value
  FROM tax_round_values WHERE recency <= 2 GROUP BY ALL)
SELECT CAST(SEC_EJEC AS VARCHAR) AS SEC_EJEC, CAST(ANO_ESTADISTICA AS INTEGER) AS ANO_ESTADISTICA, amount_column,
       earlier_value, latest_value, abs(CAST(earlier_value AS DOUBLE)) / abs(CAST(latest_value AS DOUBLE)) AS factor
FROM pair
WHERE earlier_value IS NOT NULL AND latest_value IS NOT NULL
  AND (abs(earlier_value) >= 1000 * abs(latest_value) OR 1000 * abs(earlier_value) <= abs(latest_value))"""),
    # Latest rounds where a fee form and a tax form disagreed and the tax value was kept.
    "fee_form_tiebreaks": _report(("tax_round_values",), """
SELECT CAST(SEC_EJEC AS VARCHAR) AS SEC_EJEC, CAST(ANO_ESTADISTICA AS INTEGER) AS ANO_ESTADISTICA, amount_column,
       best AS kept_value, fee_value
FROM tax_round_values
WHERE recency = 1 AND fee_value IS NOT NULL AND tax_value IS NOT NULL AND differ"""),
    # One wide row per district-year from the four analytic tables.
    "municipal_scorecard": _report(("fiscal_autonomy", "tax_compliance", "revenue_potential", "municipal_structure",
                                    "dim_location"), """
WITH keys AS (
  SELECT UBIGEO, ANO FROM fiscal_autonomy UNION SELECT UBIGEO, ANO FROM tax_compliance
  UNION SELECT UBIGEO, ANO FROM revenue_potential UNION SELECT UBIGEO, ANO FROM municipal_structure)
SELECT k.UBIGEO, k.ANO, d.MACRO_REGION, f.RATIO_AUTONOMIA, f.MONTO_TOTAL_SIN_DEUDA, t.MUNICIPIO_ETIQUETA,
       t.CLASIFICACION, t.CUMPLIMIENTO_META_PREDIAL, t.FLAG_CUMPLIMIENTO_ATIPICO, p.P75_CUMPLIMIENTO_GRUPO,
       p.POTENCIAL_NO_APROVECHADO, m.PERSONAL_TOTAL, m.TIENE_AREA_TRIBUTARIA, m.CANTIDAD_INSTRUMENTOS_GESTION,
       f.UBIGEO IS NOT NULL AS in_autonomy, t.UBIGEO IS NOT NULL AS in_compliance, m.UBIGEO IS NOT NULL AS in_structure
FROM keys k
LEFT JOIN fiscal_autonomy f ON f.UBIGEO = k.UBIGEO AND f.ANO = k.ANO
LEFT JOIN tax_compliance t ON t.UBIGEO = k.UBIGEO AND t.ANO = k.ANO
LEFT JOIN revenue_potential p ON p.UBIGEO = k.UBIGEO AND p.ANO = k.ANO
LEFT JOIN municipal_structure m ON m.UBIGEO = k.UBIGEO AND m.ANO = k.ANO
LEFT JOIN dim_location d ON d.PREFIJO_UBIGEO = substr(k.UBIGEO, 1, 4)"""),
})


_KEYED_TABLES = (
    ("silver_property_tax", ("ANO_ESTADISTICA", "SEC_EJEC")),
    ("silver_census", ("ANO", "UBIGEO")),
    ("dim_location", ("PREFIJO_UBIGEO",)),
    ("revenue_classes", ("RUBRO_NOMBRE",)),
    ("fiscal_autonomy", ("UBIGEO", "ANO")),
    ("tax_compliance", ("UBIGEO", "ANO")),
    ("revenue_potential", ("UBIGEO", "ANO")),
    ("municipal_structure", ("UBIGEO", "ANO")),
    ("territorial_distribution", ("MACRO_REGION", "NOMBRE_DEPARTAMENTO", "NIVEL_GOBIERNO_NOMBRE", "ANO")),
    ("level_distribution", ("NIVEL_GOBIERNO_NOMBRE", "ANO")),
)


def _key_checks(relation: str, key: tuple[str, ...]) -> str:
    name = "dim_revenue_class" if relation == "revenue_classes" else relation
    cols = ", ".join(key)
    any_null = " OR ".join(f"{c} IS NULL" for c in key)
    return f"""SELECT '{name}' AS table_name, 'repeated_key' AS "check",
       (SELECT COUNT(*) FROM (SELECT {cols} FROM {relation} GROUP BY {cols} HAVING COUNT(*) > 1)) AS violations
UNION ALL SELECT '{name}', 'null_key', (SELECT COUNT(*) FROM {relation} WHERE {any_null})"""


REPORT_SQL["constraint_check"] = _report(
    ("silver_revenue", *[t for t, _ in _KEYED_TABLES]),
    """SELECT 'silver_revenue' AS table_name, 'null_required' AS "check",
       (SELECT COUNT(*) FROM silver_revenue WHERE ANO_DOC IS NULL OR MES_DOC IS NULL OR UBIGEO IS NULL
          OR MONTO_PIA IS NULL OR MONTO_PIM IS NULL OR MONTO_RECAUDADO IS NULL) AS violations
UNION ALL """ + "\nUNION ALL ".join(_key_checks(t, k) for t, k in _KEYED_TABLES))


def all_sql() -> dict[str, str]:
    """Every statement, tables and reports, by query name."""
    return {**core_sql(), **REPORT_SQL}
