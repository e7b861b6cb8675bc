"""Document fingerprints that tell how much of one text another contains.

A fingerprint keeps the hashes of a text's five-word shingles that lie below a fixed threshold, every other one. The
same shingle is kept or left out in every text, so fingerprints of very unequal length can be compared, and that of
joined documents is the union of theirs. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
#: Signed 64-bit hashes below this are kept: the lower half. A smaller part would tell too little of short texts.
THRESHOLD = 0


def _scaled(hashes: Column) -> Column:
    """``hashes``, the only element of an array, that are kept. Lambdas bind values to names, so each is computed once."""
    kept = F.transform(hashes, lambda all_: F.transform(
        F.array(F.filter(all_, lambda h: h < THRESHOLD)), lambda low: F.when(F.size(low) > 0, low).otherwise(F.array(F.array_min(all_))))[0])
    return F.sort_array(F.array_distinct(kept[0]))


def sketch(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Sorted distinct shingle hashes below the threshold, or the smallest hash where none is.

    So no fingerprint is empty, and equal texts have equal ones. Words are separated by ASCII white space; fewer than
    ``shingle_words`` words make one shingle. NULL counts as empty, and all texts without words have the same fingerprint.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), lambda w: w != "")

    def shingles(hashes: Column) -> Column:
        last = F.greatest(F.size(hashes) - (shingle_words - 1), F.lit(1))
        return F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(hashes, i, shingle_words)))

    hashed = F.transform(F.array(F.transform(words, lambda w: F.xxhash64(w))), shingles)
    return _scaled(hashed)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the larger one holds, from 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.least(F.size(a), F.size(b))


def merged(a: Column, b: Column) -> Column:
    """Fingerprint of two documents taken together."""
    return _scaled(F.array(F.array_union(a, b)))


def as_text(found: Column) -> Column:
    """A fingerprint as a string: sixteen hexadecimal digits for each hash."""
    return F.array_join(F.transform(found, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
