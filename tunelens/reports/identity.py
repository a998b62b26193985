"""Identity resolution for receivers linked transitively by shared accounts or devices."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tunelens.functions.columns import alias_expressions
from tunelens.functions.measures import HAS_RECEIVER
from tunelens.operators.graph import find_nearest_sources, with_components
from tunelens.operators.joins import skew_aware_join
from tunelens.sources.workspace import materialize, materialize_and_clean_up


def identity_groups(devices: DataFrame) -> DataFrame:
    """Return each receiver's group ID (lowest member ID), with receiver and account counts."""
    links = _build_receiver_links(devices)
    members = materialize_and_clean_up(
        links.sparkSession, lambda: with_components(links, links.dropna())
    )
    groups = members.groupBy("component").agg(
        *alias_expressions(
            group_id="min(node)",
            n_receivers="count_if(link IS NULL)",
            n_accounts="count(DISTINCT if(startswith(link, 'account:'), link, NULL))",
        )
    )
    receivers = members.filter("link IS NULL").selectExpr(
        "node AS receiver_id", "component"
    )
    return skew_aware_join(
        receivers, groups, ["component"], salt_by=["receiver_id"]
    ).drop("component")


def hops_to_listed(devices: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return each receiver's nearest test receiver and hop count, or nulls if none is reachable."""
    links = _build_receiver_links(devices)
    excluded_nodes = exclusions.selectExpr("receiver_id AS node").distinct()
    return (
        links.filter("link IS NULL")
        .join(find_nearest_sources(links.dropna(), excluded_nodes), "node", "left")
        .join(excluded_nodes.selectExpr("node", "true AS listed"), "node", "left")
        .selectExpr(
            "node AS receiver_id",
            "if(listed, 0, hops) AS hops",
            "if(listed, node, source) AS nearest_listed",
        )
    )


def _build_receiver_links(devices: DataFrame) -> DataFrame:
    """Build distinct (node, link) rows, including exactly one null-link row per receiver."""
    link_exprs = "'account:' || nullif(account_number, ''), 'device:' || nullif(physical_device_id, '')"
    links = devices.filter(HAS_RECEIVER).selectExpr(
        "receiver_id AS node", f"explode(array({link_exprs}, NULL)) AS link"
    )
    return materialize(links.distinct())
