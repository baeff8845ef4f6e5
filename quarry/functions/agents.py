"""User-agent rules: segments by substring, and device, browser and OS families.

Rules are tried in order and the first that matches wins; matching is case-sensitive
substring search.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Overlapping audience segments: a request belongs to every segment whose text its agent contains.
SEGMENTS = ("iPhone", "Firefox", "Windows")

# Family rules per kind: (substrings, family), first match wins, else "Other".
FAMILY_RULES = {
    "device": [(("iPhone",), "iPhone"), (("iPad",), "iPad"), (("Android",), "Android"),
               (("Windows", "Macintosh", "Linux"), "Desktop")],
    "browser": [(("Edg/",), "Edge"), (("Firefox",), "Firefox"), (("Chrome",), "Chrome"), (("Safari",), "Safari")],
    "os": [(("iPhone", "iPad"), "iOS"), (("Android",), "Android"), (("Windows",), "Windows"),
           (("Mac OS X",), "Mac OS X"), (("Linux",), "Linux")],
}


def family(agent: Column, kind: str) -> Column:
    """The first matching family of ``kind`` for ``agent``, else ``Other``."""
    expr = None
    for needles, name in FAMILY_RULES[kind]:
        cond = None
        for needle in needles:
            hit = agent.contains(needle)
            cond = hit if cond is None else cond | hit
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("Other"))


def families(agent: Column) -> Column:
    """Array of ``struct(kind, family)`` for every kind."""
    return F.array(*[F.struct(F.lit(k).alias("kind"), family(agent, k).alias("family")) for k in FAMILY_RULES])


def segments(agent: Column, names=SEGMENTS) -> Column:
    """Array of the segment names whose text the agent contains."""
    return F.filter(F.array(*[F.lit(s) for s in names]), lambda s: agent.contains(s))
