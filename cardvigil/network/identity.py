"""Link clients by shared passport or phone numbers, current or historical."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardvigil.operators.graphs import connected_components, find_nearest_sources
from cardvigil.operators.skew import allow_skew_split
from cardvigil.runtime.frames import aggregate_by
from cardvigil.runtime.scratch import materialize


def _build_memberships(client_rows: DataFrame) -> DataFrame:
    """Return each client's passport and phone numbers, prefixed by type so that equal values don't collide."""
    identifiers = client_rows.selectExpr(
        "client_id AS member",
        "explode(array('passport:' || passport_num, 'phone:' || phone)) AS tie",
    )
    return materialize(identifiers.filter("tie IS NOT NULL").distinct())


def find_client_groups(client_rows: DataFrame) -> DataFrame:
    """Return each client with the minimum client ID and the size of their connected component."""
    components = connected_components(_build_memberships(client_rows))
    group_sizes = aggregate_by(
        components, ["component"], "count(*) + 1 AS size"
    ).withColumnRenamed("component", "group_id")
    return (
        client_rows.selectExpr("client_id AS member")
        .distinct()
        .join(components, "member", "left")
        .selectExpr("member AS client_id", "nvl(component, member) AS group_id")
        .join(allow_skew_split(group_sizes), "group_id", "left")
        .selectExpr("client_id", "group_id", "nvl(size, 1) AS group_size")
    )


def compute_blacklist_distances(
    client_rows: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Return the nearest blacklisted client and the distance in hops for each client connected to one."""
    memberships = _build_memberships(client_rows)
    blacklisted_passports = allow_skew_split(
        blacklist.selectExpr("'passport:' || passport_num AS tie").distinct()
    )
    blacklisted_clients = (
        memberships.join(blacklisted_passports, "tie", "left_semi")
        .selectExpr("member")
        .distinct()
    )
    return find_nearest_sources(memberships, blacklisted_clients).selectExpr(
        "member AS client_id", "distance", "source AS nearest_client_id"
    )
