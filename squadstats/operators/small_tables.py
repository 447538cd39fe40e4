"""Broadcasting of per-key tables whose size is checked at run time.

Per-team tables (one row per national team, or per team and day) are tiny
next to the player rows, but their size is a property of the data, not a
promise. ``checked_broadcast`` materialises such a table once, measures it and
marks it for broadcast only under a size limit; above the limit the caller's
join stays a shuffle join, where adaptive execution splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadstats.scratch import ensure_checkpoint_dir

# Size, as JSON text, of a per-key table that may be sent to every task.
DEFAULT_BROADCAST_BYTES = 64_000_000


def checked_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``df`` computed once, hinted for broadcast when it has at most ``max_bytes``.

    The checkpoint belongs to this call alone: a later call over the same
    files computes anew and sees files that have arrived since.
    """
    ensure_checkpoint_dir(df.sparkSession)
    computed = df.checkpoint()
    size = computed.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(computed) if size <= max_bytes else computed
