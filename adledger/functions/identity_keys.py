"""Column expressions for identity keys: ad click ids and browser fingerprints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLICK_PARAM = "gclid="
VISITOR = "Visitor"


def click_id(url: Column, param: str = CLICK_PARAM) -> Column:
    """The click id in ``url``: after the first ``param`` up to the last ``&`` that follows.

    With no ``&`` after it, the id runs to the end. Matching is case-sensitive and
    unanchored, and nothing is URL-decoded: ``gclid=A&x=1&y=2`` gives ``A&x=1``. NULL when
    ``param`` does not occur. Built from string functions, so it stays in generated code.
    """
    start = F.instr(url, param)
    rest = url.substr(start + F.lit(len(param)), F.length(url) + F.lit(1))
    after_last_amp = F.substring_index(rest, "&", -1)
    trimmed = rest.substr(F.lit(1), F.length(rest) - F.length(after_last_amp) - F.lit(1))
    return F.when(start > 0, F.when(F.instr(rest, "&") > 0, trimmed).otherwise(rest))


def fingerprint(ip: Column, agent: Column, language: Column, agent_chars: int = 60) -> Column:
    """Address, the first ``agent_chars`` characters of the agent, and language, unseparated.

    NULL when any part is NULL; blanks and case are kept.
    """
    return F.concat(ip, F.substring(agent, 1, agent_chars), language)


def route(category: Column, url: Column, visitor: str = VISITOR,
          param: str = CLICK_PARAM) -> Column:
    """``visitor_click``, ``visitor_plain``, ``other`` or NULL (no key row is made).

    NULL for a NULL category and for a visitor with a NULL URL. Exact, case-sensitive.
    """
    is_visitor = category == F.lit(visitor)
    has_click = url.contains(param)
    return (F.when(is_visitor & has_click, F.lit("visitor_click"))
            .when(is_visitor & ~has_click, F.lit("visitor_plain"))
            .when(~is_visitor, F.lit("other")))
