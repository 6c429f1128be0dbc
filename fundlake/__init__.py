"""fundlake: a Spark-native analytics warehouse for mutual-fund distribution data.

The package turns the raw feeds of a fund distributor (investors, advisors,
schemes, folios, purchases, SIPs, redemptions, NAV prices and commissions)
into a cleaned silver layer, a star schema with a daily holdings fact, eight
business marts and the dashboards, look-ups, text documents, retrieval and
per-entity statements built on them.

Every operator is a pure ``DataFrame -> DataFrame`` function; the lazy
:class:`fundlake.plans.model.Model` wires them together from a folder of raw
Parquet files so that one Spark plan covers each result.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
