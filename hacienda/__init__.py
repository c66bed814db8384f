"""Municipal public-finance analytics on Spark.

Raw budget-revenue, property-tax and municipal-census tables go through a clean
(silver) layer into analytic (gold) tables and reports.  Every step is a
``DataFrame -> DataFrame`` function, so Catalyst plans each job as a whole.
"""

from hacienda.config import DEFAULT_CONFIG, Config

__all__ = ["Config", "DEFAULT_CONFIG"]
