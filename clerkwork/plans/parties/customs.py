"""Build validation links for customs (EORI) numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clerkwork.functions.text import trim_whitespace

VALIDATION_URL = (
    "https://customs.example/eori_validation.jsp?Lang=en&Expand=true&EoriNumb="
)


def build_validation_links(
    parties: DataFrame, base_url: str = VALIDATION_URL
) -> DataFrame:
    """Return one link per customer with an EORI number, appending the number to ``base_url``."""
    return (
        parties.where("party_type = 'CUSTOMER' AND eori_no IS NOT NULL")
        .select("party_id", "party_name", trim_whitespace("eori_no").alias("eori_no"))
        .where("eori_no <> ''")
        .withColumn("link", F.concat(F.lit(base_url), F.url_encode("eori_no")))
    )
