"""Runnable jobs: each takes a Spark session and a landing directory of raw tables.

A job reads ``<raw_dir>/<table>.parquet`` for the raw tables it needs, builds
the clean and analytic layers it depends on, and returns its result as a lazy
DataFrame; nothing is collected to the driver.  Passing ``layers`` (for
example ``WrittenLayers`` over a refreshed warehouse) makes a report read
materialised tables instead of recomputing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hacienda.config import GOVERNMENT_LEVELS
from hacienda.plans import analyses, audits, comments, export, municipal, refresh
from hacienda.plans.layers import Layers
from hacienda.plans.silver import annual_tax_rows, mark_fee_rows
from hacienda.sources.tables import raw_path


def _layers(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> Layers:
    return layers if layers is not None else Layers(spark, raw_dir)


# clean layer
def silver_revenue(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Clean revenue lines with a district code and exact amounts."""
    return _layers(spark, raw_dir, layers).silver_revenue


def silver_property_tax(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """One property-tax record per local government and statistic year."""
    return _layers(spark, raw_dir, layers).silver_property_tax


def silver_census(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Narrowed and typed municipal census."""
    return _layers(spark, raw_dir, layers).silver_census


# analytic layer
def dim_location(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Province dimension with macro-region."""
    return _layers(spark, raw_dir, layers).dim_location


def dim_revenue_class(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Revenue-class rules of the autonomy formula."""
    return _layers(spark, raw_dir, layers).dim_revenue_class


def fiscal_autonomy(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Own-revenue share per district and year."""
    return _layers(spark, raw_dir, layers).fiscal_autonomy


def territorial_distribution(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Budget and collections by macro-region, department, level and year."""
    return _layers(spark, raw_dir, layers).territorial_distribution


def level_distribution(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Budget and collections by government level and year."""
    return _layers(spark, raw_dir, layers).level_distribution


def tax_compliance(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Property-tax compliance with gap, label and quality flags."""
    return _layers(spark, raw_dir, layers).tax_compliance


def revenue_potential(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Uncollected potential against the peer-group quantile."""
    return _layers(spark, raw_dir, layers).revenue_potential


def municipal_structure(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Staffing and management beside compliance and royalty share."""
    return _layers(spark, raw_dir, layers).municipal_structure


# analyses over the analytic tables
def autonomy_summary(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Mean, median and pooled autonomy by year and overall."""
    return analyses.autonomy_summary(_layers(spark, raw_dir, layers).fiscal_autonomy)


def territorial_share(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Departments and macro-regions as shares of each year's national total."""
    return analyses.territorial_share(_layers(spark, raw_dir, layers).territorial_distribution)


def revenue_composition(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Own, transfer, royalty and debt mix by macro-region and year."""
    layers = _layers(spark, raw_dir, layers)
    return analyses.revenue_composition(layers.fiscal_autonomy, layers.dim_location)


def autonomy_ranking(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Five most and five least autonomous departments by median ratio."""
    layers = _layers(spark, raw_dir, layers)
    return analyses.autonomy_ranking(layers.fiscal_autonomy, layers.dim_location, k=5)


def compliance_by_group(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Mean and median clean compliance by macro-region and by class, per year."""
    layers = _layers(spark, raw_dir, layers)
    return analyses.compliance_by_group(layers.tax_compliance, layers.dim_location)


def compliance_trend(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Yearly national compliance for all rows, the balanced panel and clean rows."""
    layers = _layers(spark, raw_dir, layers)
    return analyses.compliance_trend(layers.tax_compliance, layers.config)


def balanced_panel(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Years present per district and whether it appears in every year."""
    return analyses.balanced_panel(_layers(spark, raw_dir, layers).tax_compliance)


def reporting_status(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Non-issuers, issuers that collected nothing, and collectors, per year and class."""
    return analyses.reporting_status(_layers(spark, raw_dir, layers).tax_compliance)


def zero_persistence(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Districts with zero issuance in some year and in every year."""
    layers = _layers(spark, raw_dir, layers)
    return analyses.zero_persistence(layers.tax_compliance, layers.config)


def potential_total(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Total and yearly mean of positive uncollected potential."""
    return analyses.potential_total(_layers(spark, raw_dir, layers).revenue_potential)


def potential_top_k(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Ten largest uncollected potentials by district-year and by district."""
    return analyses.potential_top_k(_layers(spark, raw_dir, layers).revenue_potential, k=10)


def class_region_crosstab(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Peer class by macro-region counts of compliance rows."""
    layers = _layers(spark, raw_dir, layers)
    return analyses.class_region_crosstab(layers.tax_compliance, layers.dim_location, layers.config)


def stratified_comparison(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Compliance by royalty share and tax-office staffing, pooled and within class."""
    return analyses.stratified_comparison(_layers(spark, raw_dir, layers).municipal_structure)


def collection_profile(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Tax office and staff of non-reporters, low and acceptable collectors."""
    return analyses.collection_profile(_layers(spark, raw_dir, layers).municipal_structure, cutoff=0.5)


def compliance_staffing_model(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Least-squares fit of compliance on staffing, office, instruments and royalties."""
    return analyses.compliance_staffing_model(_layers(spark, raw_dir, layers).municipal_structure)


def year_over_year_jumps(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Tenfold year-on-year changes of a district's issuance."""
    return analyses.year_over_year_jumps(_layers(spark, raw_dir, layers).tax_compliance)


def threshold_sweep(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Rows the high-issuance flag would mark at 20, 50 and 100 times the median."""
    return analyses.threshold_sweep(_layers(spark, raw_dir, layers).tax_compliance)


def ambiguous_names(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Municipality names shared by several district codes."""
    return analyses.ambiguous_names(_layers(spark, raw_dir, layers).tax_compliance)


def approx_peer_percentile(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Approximate peer quantile of clean compliance per class and year."""
    layers = _layers(spark, raw_dir, layers)
    return analyses.approx_peer_percentile(layers.tax_compliance, config=layers.config)


def approx_distinct_districts(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Approximate distinct district codes per year and overall."""
    return analyses.approx_distinct_districts(_layers(spark, raw_dir, layers).silver_revenue)


def distinct_district_count(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Exact distinct district codes and rows per year and overall."""
    return analyses.distinct_district_count(_layers(spark, raw_dir, layers).silver_revenue)


def municipal_scorecard(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """One wide row per district-year from the four analytic tables."""
    layers = _layers(spark, raw_dir, layers)
    return analyses.municipal_scorecard(layers.fiscal_autonomy, layers.tax_compliance, layers.revenue_potential,
                                        layers.municipal_structure, layers.dim_location)


def unknown_revenue_classes(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Local revenue classes dropped by the autonomy formula."""
    layers = _layers(spark, raw_dir, layers)
    return analyses.unknown_revenue_classes(layers.silver_revenue, layers.dim_revenue_class)


def level_share_pivot(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Year by government-level shares of budget and collections."""
    return analyses.level_share_pivot(_layers(spark, raw_dir, layers).level_distribution, GOVERNMENT_LEVELS)


# data-quality reports
def key_format_check(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Malformed district codes in each clean source."""
    layers = _layers(spark, raw_dir, layers)
    return audits.key_format_check({"silver_revenue": layers.silver_revenue,
                                    "silver_property_tax": layers.silver_property_tax,
                                    "silver_census": layers.silver_census})


def null_count_report(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """NULL count of every numeric column of the clean sources."""
    layers = _layers(spark, raw_dir, layers)
    return audits.null_count_report(layers.silver_revenue, layers.silver_property_tax, layers.silver_census)


def predicate_rate_report(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Counts and shares of suspect conditions in the clean sources."""
    layers = _layers(spark, raw_dir, layers)
    fee_marked = mark_fee_rows(annual_tax_rows(layers.raw.tax_statistics, layers.config), layers.raw.tax_forms)
    return audits.predicate_rate_report(layers.silver_revenue, layers.silver_property_tax, fee_marked,
                                        layers.silver_census)


def value_domain_check(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Government levels and revenue classes present, and the required ones."""
    layers = _layers(spark, raw_dir, layers)
    return audits.value_domain_check(layers.raw.revenue_lines, layers.silver_revenue)


def class_fallback_breakdown(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """How the forward class lookup matched each property-tax record."""
    return audits.class_fallback_breakdown(_layers(spark, raw_dir, layers).silver_property_tax)


def row_funnel(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Rows read, kept by each filter and written by both cleaning jobs."""
    layers = _layers(spark, raw_dir, layers)
    return audits.row_funnel(layers.raw.revenue_lines, layers.silver_revenue, layers.raw.tax_statistics,
                             layers.silver_property_tax, layers.config)


def rows_per_year(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Rows per year of each clean source."""
    layers = _layers(spark, raw_dir, layers)
    return audits.rows_per_year(layers.silver_revenue, layers.silver_property_tax, layers.silver_census)


def constraint_check(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Repeated and NULL keys of every table, each built without its failure checks."""
    layers = layers if layers is not None else Layers(spark, raw_dir, strict=False)
    names = ["silver_revenue", *audits.TABLE_KEYS]
    return audits.constraint_check({n: layers.table(n) for n in names})


def duplicate_rows(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Every member of each set of identical clean revenue lines."""
    return audits.duplicate_rows(_layers(spark, raw_dir, layers).silver_revenue)


def sample_violations(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """First ten raw tax rows, in table order, failing each code or amount check."""
    return audits.sample_violations(_layers(spark, raw_dir, layers).raw.tax_statistics)


def count_tied_groups(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Entity-years whose latest round has several candidates, per amount."""
    layers = _layers(spark, raw_dir, layers)
    return audits.count_tied_groups(layers.raw.tax_statistics, layers.raw.tax_forms, layers.config)


def fee_form_tiebreaks(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Figures where the tax form's value beat a differing fee form's value."""
    layers = _layers(spark, raw_dir, layers)
    return audits.fee_form_tiebreaks(layers.raw.tax_statistics, layers.raw.tax_forms, layers.config)


def restatement_audit(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Latest restatements a thousand times off the previous round."""
    layers = _layers(spark, raw_dir, layers)
    return audits.restatement_audit(layers.raw.tax_statistics, layers.raw.tax_forms, config=layers.config)


def monthly_vs_annual_reconcile(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Monthly sums against the annual total of each reported form."""
    return audits.monthly_vs_annual_reconcile(_layers(spark, raw_dir, layers).raw.tax_statistics)


def census_schema_drift(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Census columns that are NULL throughout a year."""
    return audits.census_schema_drift(_layers(spark, raw_dir, layers).raw.municipal_census)


def location_rule_conflicts(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Prefixes that block the province dimension."""
    layers = _layers(spark, raw_dir, layers)
    return audits.location_rule_conflicts(layers.silver_revenue, layers.config)


def orphan_prefixes(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Compliance rows whose prefix is missing from the province dimension."""
    layers = _layers(spark, raw_dir, layers)
    return audits.orphan_prefixes(layers.tax_compliance, layers.dim_location)


def district_year_entities(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """District-years reported by more than one local government."""
    return audits.district_year_entities(_layers(spark, raw_dir, layers).silver_property_tax)


def key_overlap(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Yearly share of each source's district codes found in the others."""
    layers = _layers(spark, raw_dir, layers)
    return audits.key_overlap({"fiscal_autonomy": layers.fiscal_autonomy,
                               "tax_compliance": layers.tax_compliance,
                               "silver_census": layers.silver_census})


def reconcile_totals(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Counts and totals compared to the cent across layers."""
    layers = _layers(spark, raw_dir, layers)
    return audits.reconcile_totals(layers.silver_revenue, layers.territorial_distribution,
                                   layers.level_distribution, layers.tax_compliance, layers.revenue_potential,
                                   layers.silver_census, layers.municipal_structure)


def range_audit(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Out-of-range values, negatives, NULLs, zeros and flags by year."""
    layers = _layers(spark, raw_dir, layers)
    return audits.range_audit(layers.fiscal_autonomy, layers.territorial_distribution, layers.tax_compliance,
                              layers.revenue_potential, layers.municipal_structure)


def reporting_transitions(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Districts and amounts by reporting status in one year and the year before."""
    layers = _layers(spark, raw_dir, layers)
    return analyses.reporting_transitions(layers.tax_compliance, layers.config)


def arrears_recovery(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Collections for earlier years against the balance left the year before."""
    return analyses.arrears_recovery(_layers(spark, raw_dir, layers).silver_property_tax)


def revenue_by_source(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Collections by funding source, kind of revenue and government level per year."""
    layers = _layers(spark, raw_dir, layers)
    return analyses.revenue_by_source(layers.raw.revenue_lines, layers.dim_revenue_class)


def entity_code_crosswalk(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """The one district code of each local government."""
    raw = _layers(spark, raw_dir, layers).raw
    return audits.entity_code_crosswalk(raw.tax_statistics, raw.entity_status, raw.revenue_lines)


def monthly_collections(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Collections by month and for the year so far, against the year before."""
    layers = _layers(spark, raw_dir, layers)
    return municipal.monthly_collections(layers.raw.revenue_lines, layers.silver_revenue, layers.dim_revenue_class)


def management_instruments(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Plans and regulations of every municipality per census year."""
    return municipal.management_instruments(_layers(spark, raw_dir, layers).silver_census)


def closest_peers(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Ten most similar municipalities of each one, with their compliance."""
    layers = _layers(spark, raw_dir, layers)
    return municipal.closest_peers(layers.municipal_structure, layers.fiscal_autonomy)


def severity_labels(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """How toxic each citizen's comment is, on the raters' scale."""
    return comments.severity_labels(*(spark.read.parquet(raw_path(raw_dir, name)) for name in ("citizen_comments", "comment_ratings")))


def text_width_check(spark: SparkSession, raw_dir: str, layers: Layers | None = None) -> DataFrame:
    """Text of the clean tables that its database column could not hold."""
    layers = _layers(spark, raw_dir, layers)
    return audits.text_width_check({name: layers.table(name) for name in audits.TEXT_WIDTHS})


# loads
EMBEDDED_DATABASE_URL = "jdbc:derby:memory:hacienda;create=true"


def database_export(spark: SparkSession, raw_dir: str, url: str = EMBEDDED_DATABASE_URL,
                    layers: Layers | None = None) -> DataFrame:
    """Replace the clean tables in a relational database (an in-process one by default)."""
    layers = _layers(spark, raw_dir, layers)
    tables = {"silver_revenue": layers.silver_revenue, "silver_property_tax": layers.silver_property_tax,
              "silver_census": layers.silver_census}
    return export.database_export(spark, tables, url, config=layers.config)


def guarded_load(spark: SparkSession, raw_dir: str, url: str = "jdbc:derby:memory:hacienda_guarded;create=true",
                 layers: Layers | None = None) -> DataFrame:
    """Load the clean tables that fit their database columns; report what keeps the others out."""
    layers = _layers(spark, raw_dir, layers)
    tables = {name: layers.table(name) for name in ("silver_revenue", "silver_property_tax", "silver_census")}
    return export.guarded_load(spark, tables, url, config=layers.config)


def analytic_export(spark: SparkSession, raw_dir: str, url: str = EMBEDDED_DATABASE_URL,
                    layers: Layers | None = None) -> DataFrame:
    """Replace the dashboards' tables, dimensions included, in a relational database."""
    layers = _layers(spark, raw_dir, layers)
    names = ("dim_location", "dim_revenue_class", "fiscal_autonomy", "territorial_distribution", "level_distribution",
             "tax_compliance", "revenue_potential", "municipal_structure")
    return export.analytic_export(spark, {name: layers.table(name) for name in names}, url, config=layers.config)


def load_quality_report(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Write the clean tables and, with them, the quality figures of this load."""
    return refresh.load_quality_report(spark, raw_dir, warehouse_dir)


def full_refresh(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Rebuild and write every clean and analytic table under the warehouse folder."""
    return refresh.full_refresh(spark, raw_dir, warehouse_dir)
