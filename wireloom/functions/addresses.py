"""Expressions that classify addresses as local or external."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Defaults: the regex for local addresses, and the substring that identifies local hosts in pseudonymized data.
LOCAL_NETWORK = r"10\.[0-9]+\.[0-9]+\.[0-9]+"
ENTITY_MARKER = "site_ip"


def is_local(address: Column, network: str = LOCAL_NETWORK) -> Column:
    """Return whether the address fully matches the network regex. A null address is not local."""
    return address.isNotNull() & address.rlike(rf"\A(?:{network})\z")


def local_endpoint(
    source: Column, destination: Column, network: str = LOCAL_NETWORK
) -> Column:
    """Return the host a record is attributed to: the source if it is local, otherwise the destination."""
    return F.when(is_local(source, network), source).otherwise(destination)


def peer_endpoint(
    source: Column, destination: Column, network: str = LOCAL_NETWORK
) -> Column:
    """Return the endpoint not selected by :func:`local_endpoint`."""
    return F.when(is_local(source, network), destination).otherwise(source)


def direction(
    source: Column, destination: Column, network: str = LOCAL_NETWORK
) -> Column:
    """Classify traffic as ``internal``, ``outbound``, ``inbound`` or ``transit`` (neither endpoint is local)."""
    is_local_destination = is_local(destination, network)
    local_source_direction = F.when(is_local_destination, "internal").otherwise(
        "outbound"
    )
    return (
        F.when(is_local(source, network), local_source_direction)
        .when(is_local_destination, "inbound")
        .otherwise("transit")
    )
