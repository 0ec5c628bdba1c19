"""Deduplicate policies and claims to their latest records, and build the SCD2 policy history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last, lit

from coverbook.operators.joins import lookup_join, drop_null_rows
from coverbook.operators.ranking import ascending_nulls_last, first_per_group
from coverbook.operators.versions import join_version_as_of, build_scd2_versions
from coverbook.staging.rules import CLAIM_RULES, first_violated_rule
from coverbook.staging.stage import normalize_policies
from coverbook.tables import POLICY_ATTRIBUTES


def last_loaded(df: DataFrame, key: str) -> DataFrame:
    """Return the latest row per non-null key by ``ingested_at``. Nulls rank oldest; other columns break ties."""
    tiebreak_cols = [name for name in df.columns if name not in (key, "ingested_at")]
    return first_per_group(
        drop_null_rows(df, key),
        [key],
        [desc_nulls_last("ingested_at"), *ascending_nulls_last(tiebreak_cols)],
    )


def current_policies(policies: DataFrame) -> DataFrame:
    """Return the latest normalized record for each policy, so that joins on ``policy_id`` don't fan out."""
    return last_loaded(normalize_policies(policies), "policy_id")


def current_claims(claims: DataFrame, latest_policies: DataFrame) -> DataFrame:
    """Return the latest record for each claim, validated against the current policy record."""
    return _validate_claims(last_loaded(claims, "claim_id"), latest_policies)


def policy_history(policies: DataFrame) -> DataFrame:
    """Build SCD2 policy versions, each valid from the load that changed the attributes until the next change."""
    normalized = normalize_policies(
        drop_null_rows(policies, "policy_id", "ingested_at")
    )
    deduplicated = first_per_group(
        normalized,
        ["policy_id", "ingested_at"],
        ascending_nulls_last(POLICY_ATTRIBUTES),
    )
    return build_scd2_versions(
        deduplicated, "policy_id", "ingested_at", POLICY_ATTRIBUTES
    )


def recheck_claims(
    claims: DataFrame, history: DataFrame, latest_policies: DataFrame
) -> DataFrame:
    """Validate each claim row against both the policy version as of its ingestion time and the current version."""
    claim_facts = claims.select(
        "claim_id", "policy_id", "loss_date", "paid_amount", "ingested_at"
    )
    validated_at_load = (
        join_version_as_of(
            claim_facts, history, "policy_id", "ingested_at", ["version", "issue_date"]
        )
        .withColumn("policy_known", col("version").isNotNull())
        .withColumns(
            {
                "policy_version": col("version"),
                "issue_at_load": first_violated_rule(CLAIM_RULES),
            }
        )
        .select(*claim_facts.columns, "policy_version", "issue_at_load")
    )
    return _validate_claims(validated_at_load, latest_policies).withColumnRenamed(
        "dq_issue", "issue_now"
    )


def _validate_claims(claims: DataFrame, latest_policies: DataFrame) -> DataFrame:
    """Add ``dq_issue`` by validating each claim against its policy's single current record."""
    policy_lookup = latest_policies.select(
        "policy_id", "issue_date", lit(True).alias("policy_known")
    )
    return lookup_join(claims, policy_lookup, ["policy_id"]).select(
        *claims.columns, first_violated_rule(CLAIM_RULES).alias("dq_issue")
    )
