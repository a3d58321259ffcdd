"""User-agent expressions: bot detection and device / OS / browser classes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-case agent substrings that mark automated traffic, in reporting priority order.
BOT_TOKENS = ("bot", "crawler", "spider", "scrape", "headless")

# Ordered first-match rules: (label, case-sensitive agent substrings).
OS_RULES = (
    ("iOS", ("iPhone", "iPad", "iOS")),
    ("Android", ("Android",)),
    ("Windows", ("Windows",)),
    ("macOS", ("Macintosh", "Mac OS X")),
    ("Linux", ("Linux",)),
)
BROWSER_RULES = (
    ("Edge", ("Edg/",)),
    ("Firefox", ("Firefox/",)),
    ("Chrome", ("Chrome/",)),
    ("Safari", ("Safari/",)),
)
DEVICE_RULES = (
    ("tablet", ("iPad",)),
    ("mobile", ("Mobile", "iPhone", "Android")),
    ("desktop", ("Windows", "Macintosh", "X11")),
)
OTHER = "Other"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bot_in_lowered(lowered: str | Column) -> Column:
    """``is_bot`` on an agent that is already lower-cased."""
    low = _col(lowered)
    hit = reduce(lambda a, b: a | b, [low.contains(t) for t in BOT_TOKENS])
    return F.coalesce(hit, F.lit(False))


def is_bot(agent: str | Column = "user_agent") -> Column:
    """True when the lower-cased agent contains a bot token; null or empty agents are human."""
    return bot_in_lowered(F.lower(_col(agent)))


def is_human(agent: str | Column = "user_agent") -> Column:
    return ~is_bot(agent)


def matched_token_in_lowered(lowered: str | Column) -> Column:
    """``matched_bot_token`` on an agent that is already lower-cased."""
    low = _col(lowered)
    return F.coalesce(*[F.when(low.contains(t), F.lit(t)) for t in BOT_TOKENS])


def matched_bot_token(agent: str | Column = "user_agent") -> Column:
    """The first token of BOT_TOKENS that the lower-cased agent contains, else null."""
    return matched_token_in_lowered(F.lower(_col(agent)))


def _first_match(agent: Column, rules) -> Column:
    expr = None
    for label, needles in rules:
        cond = reduce(lambda a, b: a | b, [agent.contains(n) for n in needles])
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.coalesce(expr.otherwise(F.lit(OTHER)), F.lit(OTHER))


def agent_os(agent: str | Column = "user_agent") -> Column:
    return _first_match(_col(agent), OS_RULES)


def agent_browser(agent: str | Column = "user_agent") -> Column:
    return _first_match(_col(agent), BROWSER_RULES)


def agent_device(agent: str | Column = "user_agent") -> Column:
    return _first_match(_col(agent), DEVICE_RULES)
