"""Query public claims about who captures the farm-to-store price gap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, desc_nulls_last, explode

from pricetrail.functions.amounts import is_finite
from pricetrail.operators.ranking import with_row_number


def claims_for_staples(staples: DataFrame, public_claims: DataFrame) -> DataFrame:
    """Match claims to each staple by name or category, and number them newest first."""
    # Explode name and category into one join key to turn an OR condition into an equi-join.
    subjects = staples.select(
        "staple", explode(array_distinct(array("staple", "category"))).alias("subject")
    )
    claims = public_claims.withColumnRenamed("staple", "subject")
    matched = subjects.join(claims, "subject").selectExpr(
        "staple",
        "claim_id",
        "if(subject = staple, 'staple', 'category') AS matched_on",
        "claim_role",
        "suspect",
        "stage",
        "source_date",
    )
    return with_row_number(
        matched, [desc_nulls_last("source_date"), "claim_id"], within=["staple"]
    )


def fines_total(public_claims: DataFrame) -> DataFrame:
    """Return one row with the count, sum and latest date of fines against suspects."""
    fines = public_claims.where(f"claim_role = 'suspect' AND {is_finite('fine')}")
    return fines.selectExpr(
        "count(*) AS fines",
        "sum(fine) AS total_fine",
        "max(source_date) AS latest_date",
    )
