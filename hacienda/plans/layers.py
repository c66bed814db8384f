"""All tables of one landing directory, each built once per session object.

``Layers`` wires the builders together in dependency order.  Each property
returns the same DataFrame object every time, so a report that reads one table
twice gives Spark identical sub-plans, which it plans once and reuses.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hacienda.config import DEFAULT_CONFIG, Config
from hacienda.plans import gold, silver
from hacienda.sources.sinks import current_folder
from hacienda.sources.tables import RawTables


class Layers:
    """Clean and analytic tables derived from the raw tables in ``raw_dir``."""

    def __init__(self, spark: SparkSession, raw_dir: str, config: Config = DEFAULT_CONFIG, strict: bool = True):
        """``strict`` off builds every table without its failure checks (for audits)."""
        self.spark = spark
        self.config = config
        self.strict = strict
        self.raw = RawTables(spark, raw_dir)

    # clean layer
    @cached_property
    def silver_revenue(self) -> DataFrame:
        return silver.silver_revenue(self.raw.revenue_lines)

    @cached_property
    def silver_property_tax(self) -> DataFrame:
        r = self.raw
        return silver.silver_property_tax(r.tax_statistics, r.tax_forms, r.entity_status, self.config)

    @cached_property
    def silver_census(self) -> DataFrame:
        return silver.silver_census(self.raw.municipal_census)

    # dimensions
    @cached_property
    def dim_revenue_class(self) -> DataFrame:
        return gold.dim_revenue_class(self.spark, self.config)

    @cached_property
    def dim_location(self) -> DataFrame:
        return gold.dim_location(self.silver_revenue, self.config, self.strict)

    # facts
    @cached_property
    def fiscal_autonomy(self) -> DataFrame:
        return gold.fiscal_autonomy(self.silver_revenue, self.dim_revenue_class, self.strict)

    @cached_property
    def territorial_distribution(self) -> DataFrame:
        return gold.territorial_distribution(self.silver_revenue, self.dim_location, self.strict)

    @cached_property
    def level_distribution(self) -> DataFrame:
        return gold.level_distribution(self.raw.revenue_lines)

    @cached_property
    def tax_compliance(self) -> DataFrame:
        return gold.tax_compliance(self.silver_property_tax, self.config, self.strict)

    @cached_property
    def revenue_potential(self) -> DataFrame:
        return gold.revenue_potential(self.tax_compliance, self.config)

    @cached_property
    def municipal_structure(self) -> DataFrame:
        return gold.municipal_structure(self.silver_census, self.silver_property_tax, self.fiscal_autonomy,
                                        self.strict)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


class WrittenLayers(Layers):
    """The same tables, read from where :func:`hacienda.plans.refresh.full_refresh` wrote them.

    Reports built on these read one materialised table each instead of
    recomputing every layer from the raw files, which is how they should run
    over large landings: the refresh pays for the heavy layers once.
    """

    SILVER = ("silver_revenue", "silver_property_tax", "silver_census")

    def __init__(self, spark: SparkSession, warehouse_dir: str, raw_dir: str | None = None,
                 config: Config = DEFAULT_CONFIG):
        super().__init__(spark, raw_dir or "", config)
        self.root = warehouse_dir.rstrip("/")

    def written(self, name: str) -> DataFrame:
        namespace = "silver" if name in self.SILVER else "gold"
        return self.spark.read.parquet(current_folder(self.spark, f"{self.root}/{namespace}/{name}"))

    @cached_property
    def silver_revenue(self) -> DataFrame:
        from hacienda.plans.silver import SILVER_REVENUE_COLUMNS

        return self.written("silver_revenue").select(*SILVER_REVENUE_COLUMNS)

    @cached_property
    def silver_property_tax(self) -> DataFrame:
        return self.written("silver_property_tax")

    @cached_property
    def silver_census(self) -> DataFrame:
        return self.written("silver_census")

    @cached_property
    def dim_revenue_class(self) -> DataFrame:
        return self.written("dim_revenue_class")

    @cached_property
    def dim_location(self) -> DataFrame:
        return self.written("dim_location")

    @cached_property
    def fiscal_autonomy(self) -> DataFrame:
        return self.written("fiscal_autonomy")

    @cached_property
    def territorial_distribution(self) -> DataFrame:
        return self.written("territorial_distribution")

    @cached_property
    def level_distribution(self) -> DataFrame:
        return self.written("level_distribution")

    @cached_property
    def tax_compliance(self) -> DataFrame:
        return self.written("tax_compliance")

    @cached_property
    def revenue_potential(self) -> DataFrame:
        return self.written("revenue_potential")

    @cached_property
    def municipal_structure(self) -> DataFrame:
        return self.written("municipal_structure")
