"""Jobs added beside the listed ones: combiner statistics, email domains, object inventory and a
risk-routed sale stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkwright.operators.extend import combine_stats, register_sql_function
from sparkwright.plans.retail import canonical_orders
from sparkwright.sources.tables import read_feeds, read_table


def order_stats_combined(spark: SparkSession, src: str) -> DataFrame:
    """Amount statistics per brand computed with a user-defined mergeable combiner."""
    s = combine_stats(canonical_orders(*read_feeds(spark, src)), "brand_id", "amount_usd")
    return s.withColumnRenamed("key", "brand_id")


def contact_email_domains(spark: SparkSession, src: str) -> DataFrame:
    """Contacts per brand and email domain, with the domain rule defined once as a SQL function."""
    register_sql_function(spark, "email_domain", "e STRING", "STRING",
                          "lower(trim(substring_index(e, '@', -1)))")
    contacts = read_table(spark, src, "customer_contacts")
    return spark.sql("""SELECT brand_id, email_domain(email) AS domain, count(*) AS contacts
                        FROM {c} WHERE email IS NOT NULL AND trim(email) <> '' GROUP BY 1, 2""", c=contacts)


CONTACT_EMAIL_DOMAINS_SQL = """
SELECT brand_id, lower(trim(regexp_extract(email, '[^@]*$'))) AS domain, count(*) AS contacts
FROM customer_contacts WHERE email IS NOT NULL AND trim(email) <> '' GROUP BY 1, 2
"""
