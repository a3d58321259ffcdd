"""Accounts that belong together because they use the same network addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions import ipv4_number, is_bot, loopback_from_number, private_from_number
from clickloom.operators.components import connected_components


def account_addresses(events: DataFrame) -> DataFrame:
    """(user_id, address, is_bot) once per user and public IPv4 address; other addresses are null.

    is_bot tells whether any of these rows came from a bot's agent.
    """
    rows = events.where("user_id != ''").select("user_id", ipv4_number().alias("number"), is_bot("user_agent").alias("is_bot"))
    public = F.when(~private_from_number("number") & ~loopback_from_number("number"), F.col("number"))
    return rows.groupBy("user_id", public.alias("address")).agg(F.max("is_bot").alias("is_bot"))


def linked_accounts(seen: DataFrame) -> DataFrame:
    """The group of each account of ``account_addresses`` rows: all that are linked by shared addresses.

    Users of one address are linked through the least of them, so an address gives as many
    links as it has users, however many those are.  Accounts without a public address give
    no row.
    """
    public = seen.where("address is not null").select("user_id", "address")
    hubs = public.groupBy("address").agg(F.min("user_id").alias("hub"))
    found = connected_components(public.join(hubs, "address"), "user_id", "hub")
    group = lambda user: F.coalesce("component", user).alias("group_id")
    users = seen.groupBy("user_id").agg(F.max("is_bot").alias("is_bot"), F.count("address").alias("n")).where("n > 0")
    members = users.join(found, F.col("user_id") == F.col("node"), "left").select("user_id", "is_bot", group("user_id"))
    # All users of an address are in one group, so addresses are counted by their hubs.
    addresses = hubs.join(found, F.col("hub") == F.col("node"), "left").groupBy(group("hub")).agg(F.count(F.lit(1)).alias("group_addresses"))
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_users")).join(addresses, "group_id")
    return members.join(sizes, "group_id").select("user_id", "group_id", "group_users", "group_addresses", "is_bot")
