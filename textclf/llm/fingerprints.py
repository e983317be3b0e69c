"""Document fingerprints from a fixed share of all shingle hashes.

A fingerprint keeps every distinct hash of a text's word shingles that lies below one
threshold, which is the same for all texts. Its size therefore grows with the text, and a
short text can be looked for inside a very long one. So that short texts have something to
compare too, the ``LEAST`` smallest hashes stay whatever the threshold; a text with no more
shingles than that is kept whole.

Both rules still hold after a merge: the fingerprint of several texts read as one set of
shingles follows from their fingerprints alone.

All functions use built-in expressions only. A null or wordless text has an empty fingerprint.
Equal texts have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 5            # words in a shingle
KEPT_SHARE = 1 / 8   # share of all possible hashes below the threshold
LEAST = 32           # smallest hashes that stay in any case

_THRESHOLD = int(KEPT_SHARE * 2**63)
_ANY = 2**63 - 1


def with_fingerprint(df: DataFrame, text: str, name: str, words: int = WORDS) -> DataFrame:
    """Add column ``name``, the sorted fingerprint of column ``text``.

    A shingle is a run of ``words`` words; a text with fewer counts as a single run. Words end
    at spaces and ASCII characters 9 to 13. A column called ``name`` is replaced.
    """
    found, hashes = F.col(f"{name}_words_"), F.col(f"{name}_hashes_")
    runs = F.greatest(F.size(found) - (words - 1), F.lit(1))
    together = F.arrays_zip(*[F.slice(found, 1 + i, runs).alias(f"w{i}") for i in range(words)])
    each = F.transform(together, lambda run: F.shiftrightunsigned(F.xxhash64(run), 1))
    # one step for each column, as an expression used twice in one step is computed twice
    return (df.withColumn(f"{name}_words_", F.split(F.trim(F.translate(text, "\t\n\x0b\f\r", "     ")), " +"))
            .withColumn(f"{name}_hashes_", F.when(F.get(found, F.lit(0)) != "", each).otherwise(F.array().cast("array<bigint>")))
            .withColumn(name, _kept(hashes)).drop(f"{name}_words_", f"{name}_hashes_"))


def _kept(hashes: Column) -> Column:
    below = F.array_sort(F.array_distinct(F.filter(hashes, lambda h: h < _THRESHOLD)))
    return F.when(F.size(below) >= LEAST, below).otherwise(F.slice(F.array_sort(F.array_distinct(hashes)), 1, LEAST))


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of two texts taken together, from the fingerprint of each."""
    return _kept(F.array_union(a, b))


def _complete_to(a: Column) -> Column:
    """The greatest hash up to which a fingerprint holds every hash of its text."""
    return F.when(F.size(a) < LEAST, F.lit(_ANY)).otherwise(F.greatest(F.get(a, F.lit(LEAST - 1)), F.lit(_THRESHOLD - 1)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts, 0 to 1; two empty fingerprints are alike."""
    together = merged(a, b)
    common = F.size(F.array_intersect(together, F.array_intersect(a, b)))
    return F.when(F.size(together) == 0, 1.0).otherwise(common / F.size(together))


def _up_to(a: Column, limit: Column) -> Column:
    """How many hashes of a sorted fingerprint are not above ``limit``."""
    place = F.array_position(F.array_sort(F.array_union(a, F.array(limit))), limit)
    return place - F.when(F.array_contains(a, limit), 0).otherwise(1)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second one holds, 0 to 1, however
    much longer that is. Null if no hash of the first one can be compared."""
    limit = F.least(_complete_to(a), _complete_to(b))
    known = _up_to(a, limit)
    return F.when(known > 0, _up_to(F.array_sort(F.array_intersect(a, b)), limit) / known)


def as_text(a: Column) -> Column:
    """A fingerprint as a string: its hashes in hexadecimal, 16 digits each."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
