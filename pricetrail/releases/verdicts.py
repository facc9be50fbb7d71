"""Impact of new releases on the published verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame


def verdict_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare each staple's verdict across two builds of the verdict mart and classify the change."""

    def select_with_suffix(verdicts: DataFrame, suffix: str) -> DataFrame:
        return verdicts.selectExpr(
            "staple",
            f"verdict AS verdict_{suffix}",
            f"middle_change AS middle_change_{suffix}",
        )

    status_expr = """
        CASE
            WHEN verdict_before IS NULL THEN 'added'
            WHEN verdict_after IS NULL THEN 'dropped'
            WHEN verdict_before <> verdict_after THEN 'flipped'
            ELSE 'same'
        END AS status"""
    joined = select_with_suffix(before, "before").join(
        select_with_suffix(after, "after"), "staple", "full"
    )
    return joined.selectExpr(
        "staple",
        "verdict_before",
        "verdict_after",
        "middle_change_before",
        "middle_change_after",
        status_expr,
    )
