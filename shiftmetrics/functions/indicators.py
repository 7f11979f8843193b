"""Indicator names and wildcard patterns. In a pattern, ``*`` matches any text and everything else is literal."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LOAD = "load.load.shortterm"
CPU_IDLE = "cpu-*.cpu-idle"
CPU_WAIT = "cpu-*.cpu-wait"
MEMORY_USED = "memory.memory-used"
MEMORY_FREE = "memory.memory-free"
SWAP_USED = "swap.swap-used"
DISK_PERCENT = "df-*.percent_bytes-used"
TEMPERATURE = "thermal-*.temperature"
NETWORK_BYTES = "*.if_octets.*"
DISK_OPERATIONS = "*.disk_ops.*"
# Monotonic counters, which reset when their node restarts.
COUNTERS = (NETWORK_BYTES, DISK_OPERATIONS)

# Replacements, applied in order, that convert a wildcard pattern to a LIKE pattern.
_MASK_TO_LIKE = (("\\", "\\\\"), ("%", "\\%"), ("_", "\\_"), ("*", "%"))


def indicator_matches(*patterns: str) -> Column:
    """Return whether ``indicador`` fully matches any of the wildcard patterns."""
    matches = F.lit(False)
    for pattern in patterns:
        for old, new in _MASK_TO_LIKE:
            pattern = pattern.replace(old, new)
        matches |= F.col("indicador").like(pattern)
    return matches


def like_pattern(pattern: Column) -> Column:
    """Convert a column of wildcard patterns to LIKE patterns."""
    for old, new in _MASK_TO_LIKE:
        pattern = F.replace(pattern, F.lit(old), F.lit(new))
    return pattern
