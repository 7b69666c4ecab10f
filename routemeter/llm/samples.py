"""Bounded training samples, and the split into rows to learn from and held-out rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: Column) -> Column:
    """One document in five, by its id, is never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def _sampled(rows: DataFrame, label: str, per_label: int) -> tuple[DataFrame, list]:
    """About ``per_label`` rows of each label, by a hash of the id; and the labels."""
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    if not counts:
        return rows.limit(0), []
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_label / n))])
    chance = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) / float(1 << 20)
    return rows.where(chance < share[F.col(label)]), sorted(counts)


def sample_texts(docs: DataFrame, label: str, per_label: int, max_chars: int, labels: DataFrame | None = None) -> dict[object, list[str]]:
    """About ``per_label`` texts of each label, spread over all rows by a hash of the id.

    The label is a column of ``docs``, or of ``labels`` with the same ``doc_id``: then only
    the ids chosen there, at most twice ``per_label`` for each label, meet the texts. Texts
    over ``max_chars`` characters are not learned from."""
    chosen, known = _sampled(docs if labels is None else labels, label, per_label)
    most = 2 * per_label * len(known)
    if labels is not None:
        chosen = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", label).limit(most)), "doc_id")
    rows = chosen.where(F.length("text") <= max_chars).select(label, "text").limit(most)
    texts: dict[object, list[str]] = {k: [] for k in known}
    for key, text in rows.toLocalIterator():
        texts[key].append(text)
    return texts
