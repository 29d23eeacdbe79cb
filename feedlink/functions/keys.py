"""Record keys derived from hashes, so that replays reproduce them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hashed_uuid(*parts: Column) -> Column:
    """A version-4-shaped UUID string from a SHA-256 of the given columns.

    Used where a record needs a fresh key: seeded with a per-run salt and the
    record's identity, the key is random-looking and distinct per record, yet a
    retried task or a replayed micro-batch derives the same key again.
    """
    h = F.sha2(F.concat_ws("\u001f", *[p.cast("string") for p in parts]), 256)
    variant = F.element_at(F.array(*[F.lit(c) for c in "89ab"]),
                           (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1)
    return F.concat(F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-4"),
                    F.substring(h, 14, 3), F.lit("-"), variant, F.substring(h, 18, 3), F.lit("-"),
                    F.substring(h, 21, 12))
