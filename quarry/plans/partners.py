"""Jobs over the requests to a site's id service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import partners as ops
from quarry.plans import inputs


def identity_groups(spark: SparkSession, base: str) -> DataFrame:
    return ops.identity_groups(inputs.table(spark, base, "partner_requests"))


def partner_match_report(spark: SparkSession, base: str) -> DataFrame:
    return ops.match_report(inputs.table(spark, base, "partner_requests"))


def resolve_partner_ids(spark: SparkSession, base: str) -> DataFrame:
    return ops.answer_lookups(inputs.table(spark, base, "partner_requests")).drop("synced")
