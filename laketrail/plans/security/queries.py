"""Security analyses over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laketrail.plans.security import exposure, grants, peers, trails
from laketrail.plans.security.risk import DenialRiskModel, split_recent
from laketrail.session import new_scratch_path
from laketrail.sources.tables import DataFolder, read_table, read_tables


def user_sessions(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Sessionise each user's audit events, splitting at gaps longer than 30 minutes."""
    return trails.user_sessions(read_table(spark, data_dir, "audit_index"))


def denial_bursts(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Find each user's peak 10-minute denial burst per day, a sign of probing or a broken job."""
    return trails.denial_bursts(read_table(spark, data_dir, "audit_index"))


def denied_then_allowed(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Find accesses allowed within an hour of a denial for the same user and table."""
    return trails.denied_then_allowed(read_table(spark, data_dir, "audit_index"))


def user_volume_anomalies(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Find days on which a user's access count is far above their baseline."""
    return trails.user_volume_anomalies(read_table(spark, data_dir, "audit_index"))


def incident_user_activity(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Summarise each user's access to the affected data during each incident, and flag prior access."""
    return exposure.incident_user_activity(
        *read_tables(spark, data_dir, "incidents", "audit_index")
    )


def shared_address_groups(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Group accounts linked by shared client IPs to estimate the impact of a compromised account."""
    return exposure.shared_address_groups(read_table(spark, data_dir, "audit_index"))


def user_behaviour_clusters(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Cluster users into four peer groups by access behaviour."""
    profiles = peers.behaviour_profiles(read_table(spark, data_dir, "audit_index"))
    return peers.behaviour_clusters(profiles)


def unusual_access_scores(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Score each table a user accessed by how unusual it is among similar users."""
    return peers.unusual_access_scores(read_table(spark, data_dir, "audit_index"))


def denial_risk_model(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Train and save a denial model on earlier events, then score the last four days."""
    training_events, recent_events = split_recent(
        read_table(spark, data_dir, "audit_index")
    )
    path = new_scratch_path(spark, "denial-risk-model")
    DenialRiskModel.fit(training_events).save(path)
    scored = DenialRiskModel.load(spark, path).transform(recent_events)
    return scored.select("doc_id", "denied", "denial_probability")


def unused_grants(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """List current permissions that have never been used, as input to least-privilege reviews."""
    return grants.unused_permissions(
        *read_tables(spark, data_dir, "audit_index", "grants", "group_members")
    )
