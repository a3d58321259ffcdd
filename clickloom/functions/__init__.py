"""Column expressions shared by the operators; all are native Spark expressions."""

from clickloom.functions.addresses import (
    country_from_octet,
    ipv4_number,
    is_loopback_ip,
    is_private_ip,
    loopback_from_number,
    private_from_number,
)
from clickloom.functions.agents import (
    BOT_TOKENS,
    agent_browser,
    agent_device,
    agent_os,
    bot_in_lowered,
    is_bot,
    is_human,
    matched_bot_token,
    matched_token_in_lowered,
)
from clickloom.functions.parsing import cache_flag, cache_integer, decimal_text, integer_text
from clickloom.functions.payload import payload_value
from clickloom.functions.salt import salt_bucket
from clickloom.functions.time import event_time, millis_to_timestamp, timestamp_to_millis, utc_date, utc_millis

__all__ = [
    "BOT_TOKENS",
    "agent_browser",
    "agent_device",
    "agent_os",
    "bot_in_lowered",
    "cache_flag",
    "cache_integer",
    "country_from_octet",
    "decimal_text",
    "event_time",
    "integer_text",
    "ipv4_number",
    "is_bot",
    "is_human",
    "is_loopback_ip",
    "is_private_ip",
    "loopback_from_number",
    "matched_bot_token",
    "matched_token_in_lowered",
    "millis_to_timestamp",
    "payload_value",
    "private_from_number",
    "salt_bucket",
    "timestamp_to_millis",
    "utc_date",
    "utc_millis",
]
