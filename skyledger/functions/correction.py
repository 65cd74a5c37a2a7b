"""Location correction: relabel places reported under the wrong country.

A rule (name, country, region) fires on a row whose location_name equals the
rule's name exactly and whose country is known and differs from the rule's
country.  The row then takes the rule's country and region.  Both outputs are
decided on the row's *original* country, so they are computed side by side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.schemas import DEFAULT_FIX_COUNTRY, DEFAULT_FIX_NAME, DEFAULT_FIX_REGION


def _fires(name: Column, country: Column, rule_name: Column, rule_country: Column) -> Column:
    return (name == rule_name) & country.isNotNull() & (country != rule_country)


def corrected_country(name: Column | None = None, country: Column | None = None,
                      rule_name: Column | None = None, rule_country: Column | None = None) -> Column:
    """The country after the correction; the default rule is Delhi -> India."""
    name = F.col("location_name") if name is None else name
    country = F.col("location_country") if country is None else country
    rule_name = F.lit(DEFAULT_FIX_NAME) if rule_name is None else rule_name
    rule_country = F.lit(DEFAULT_FIX_COUNTRY) if rule_country is None else rule_country
    fires = F.coalesce(_fires(name, country, rule_name, rule_country), F.lit(False))
    return F.when(fires, rule_country).otherwise(country)


def corrected_region(name: Column | None = None, country: Column | None = None,
                     region: Column | None = None, rule_name: Column | None = None,
                     rule_country: Column | None = None,
                     rule_region: Column | None = None) -> Column:
    """The region after the correction, tested on the original country."""
    name = F.col("location_name") if name is None else name
    country = F.col("location_country") if country is None else country
    region = F.col("location_region") if region is None else region
    rule_name = F.lit(DEFAULT_FIX_NAME) if rule_name is None else rule_name
    rule_country = F.lit(DEFAULT_FIX_COUNTRY) if rule_country is None else rule_country
    rule_region = F.lit(DEFAULT_FIX_REGION) if rule_region is None else rule_region
    fires = F.coalesce(_fires(name, country, rule_name, rule_country), F.lit(False))
    return F.when(fires, rule_region).otherwise(region)
