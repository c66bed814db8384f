"""Business constants: study years, thresholds and the two rule tables.

Every operator takes its thresholds as parameters; these are the defaults the
table builders pass.  The values are part of the published method, so they are
kept together here and nowhere else.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Revenue classes and how they enter the autonomy ratio:
# (RUBRO_NOMBRE, CATEGORIA, in the numerator, in the denominator).
REVENUE_CLASS_RULES: tuple[tuple[str, str, bool, bool], ...] = (
    ("FONDO DE COMPENSACION REGIONAL - FONCOR", "TRANSFERENCIA", False, True),
    ("RECURSOS DIRECTAMENTE RECAUDADOS", "RECURSOS_PROPIOS", True, True),
    ("DONACIONES Y TRANSFERENCIAS", "TRANSFERENCIA", False, True),
    ("CANON Y SOBRECANON, REGALIAS, RENTA DE ADUANAS Y PARTICIPACIONES", "CANON", False, True),
    ("FONDO DE COMPENSACION MUNICIPAL", "TRANSFERENCIA", False, True),
    ("IMPUESTOS MUNICIPALES", "RECURSOS_PROPIOS", True, True),
    ("RECURSOS POR OPERACIONES OFICIALES DE CREDITO", "DEUDA", False, False),
)

# Macro-region of a province, first matching rule wins:
# (macro-region, 4-digit province prefixes, 2-digit department prefixes).
MACRO_REGION_RULES: tuple[tuple[str, tuple[str, ...], tuple[str, ...]], ...] = (
    ("Lima Metropolitana", ("1501", "0701"), ()),
    ("Lima Provincias", (), ("15",)),
    ("Norte", (), ("02", "06", "13", "14", "20", "24")),
    ("Centro", (), ("09", "10", "11", "12", "19")),
    ("Sur", (), ("03", "04", "05", "08", "18", "21", "23")),
    ("Oriente", (), ("01", "16", "17", "22", "25")),
)

# Government levels as the revenue extracts spell them.
LEVEL_NATIONAL = "GOBIERNO NACIONAL"
LEVEL_REGIONAL = "GOBIERNOS REGIONALES"
LEVEL_LOCAL = "GOBIERNOS LOCALES"
GOVERNMENT_LEVELS = (LEVEL_NATIONAL, LEVEL_REGIONAL, LEVEL_LOCAL)

# The nine property-tax amounts, in source order.
TAX_AMOUNT_COLUMNS: tuple[str, ...] = (
    "MON_EMISIONPREDIAL_AFECTO",
    "MON_EMISIONPREDIAL_EXON",
    "MON_BASEIMPONIBLE_AFECTO",
    "MON_RECAUDACTUAL_ORDIN",
    "MON_RECAUDACTUAL_COAC",
    "MON_RECAUDANTER_ORDI",
    "MON_RECAUDANTER_COAC",
    "MON_SALDOPREDIAL_ORD",
    "MON_SALDOPREDIAL_COAC",
)
TAX_IDENTITY_COLUMNS: tuple[str, ...] = (
    "UBIGEO",
    "DEPARTAMENTO_NOMBRE",
    "PROVINCIA_NOMBRE",
    "DISTRITO_NOMBRE",
    "MUNICIPALIDAD_NOMBRE",
)

# Census head counts (typed leniently) and identity columns.
CENSUS_IDENTITY_COLUMNS: tuple[str, ...] = (
    "ANO", "UBIGEO", "DEPARTAMENTO", "PROVINCIA", "DISTRITO", "TIPOMUNI",
)
CENSUS_COUNT_COLUMNS: tuple[str, ...] = (
    "P19D_T", "P19D_NM", "P19D_NH", "P19D_CM", "P19D_CH", "P19D_LM", "P19D_LH", "P19D_VM", "P19D_VH",
    "P19_1_T", "P19_2_T", "P19_3_T", "P19_4_T", "P19_5_T", "P19_6_T",
    "P32_1_T", "P32_1_M", "P32_1_H",
)
CENSUS_TAX_OFFICE_COLUMN = "P32"
CENSUS_CADASTRE_COLUMN = "P17_8"
CENSUS_INSTRUMENT_PREFIX = "P23"
# Management instruments counted for every municipality: P23_1..P23_16 without
# P23_4, which only provinces answer.  P23_14 is also trimmed on the left.
INSTRUMENT_COLUMNS: tuple[str, ...] = tuple(f"P23_{i}" for i in range(1, 17) if i != 4)
INSTRUMENT_LEFT_TRIMMED = ("P23_14",)

FEE_FORM_MARKER = "ARBITRIO"


@dataclass(frozen=True)
class Config:
    """Thresholds and scopes; override any field for a what-if run."""

    study_years: tuple[int, ...] = (2022, 2023, 2024, 2025)
    annual_month: int = 13
    class_lookahead_years: int = 2
    atypical_compliance_ratio: float = 2.0
    low_issuance_limit: float = 10000.0
    high_issuance_factor: float = 20.0
    peer_quantile: float = 0.75
    revenue_class_rules: tuple = field(default=REVENUE_CLASS_RULES)
    macro_region_rules: tuple = field(default=MACRO_REGION_RULES)
    export_batch_rows: int = 50000


DEFAULT_CONFIG = Config()
