"""Guarded appends to the variant, HGVS and merge-history tables.

A load only ever adds rows whose key is not stored yet. Among candidates
with one key the first in load order wins; a key with a null part never
matches anything, so such rows always pass unless a null-safe key is asked
for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varloom.sources.tables import VARIANT_KEY

# Load order of candidates: file chromosome as text, record, locus, allele.
LOAD_ORDER = ["file_chr", "rec_ord", "locus_ord", "allele_ord"]
# Size of the filter that thins stored rows before they are compared: 8 MB of bits, in
# one million words of a broadcast table at most.
FILTER_BITS = 1 << 26


def _any_null(cols: list[str]):
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def first_per_key(rows: DataFrame, key: list[str], order_by: list[str],
                  null_safe: bool = False) -> DataFrame:
    """The first row per key in ``order_by`` order.

    An aggregate with a map-side partial step, so a key held by many rows is
    reduced before the shuffle. Unless ``null_safe``, rows whose key has a
    null part are all kept.
    """
    rest = [c for c in rows.columns if c not in key]
    if null_safe:
        keyed, loose = rows, None
    else:
        keyed, loose = rows.filter(~_any_null(key)), rows.filter(_any_null(key))
    firsts = keyed.groupBy(*key).agg(
        F.min_by(F.struct(*rest), F.struct(*order_by)).alias("_first")
    ).select(*key, "_first.*")
    firsts = firsts.select(*rows.columns)
    return firsts if loose is None else firsts.unionByName(loose)


def absent_from(rows: DataFrame, stored: DataFrame, key: list[str], null_safe: bool = False) -> DataFrame:
    """Rows whose key is not in ``stored``; a null key part never matches unless ``null_safe``."""
    s = stored.select(*[F.col(k).alias(f"_s_{k}") for k in key])
    conds = [(F.col(k).eqNullSafe(F.col(f"_s_{k}")) if null_safe else (F.col(k) == F.col(f"_s_{k}")))
             for k in key]
    return rows.join(s, reduce(lambda a, b: a & b, conds), "left_anti")


def _marked(rows: DataFrame, others: DataFrame, key: list[str]) -> DataFrame:
    """The rows with ``_f_hit``: whether the key may be among those of ``others``. It is true for all that are, and few more.

    A bitmap of the keys' hashes is broadcast. It has FILTER_BITS bits at most, however
    many rows there are. Keys with a null part are hashed too.
    """
    place = F.pmod(F.xxhash64(*key), F.lit(FILTER_BITS))
    word, bit = F.floor(place / 64).alias("_f_word"), (place % 64).cast("int")
    words = others.select(word, bit.alias("_f_bit")).groupBy("_f_word").agg(
        F.bit_or(F.expr("shiftleft(1L, _f_bit)")).alias("_f_bits"))
    hit = F.coalesce(F.getbit("_f_bits", F.col("_f_bit")) == 1, F.lit(False))
    return rows.withColumns({"_f_word": F.floor(place / 64), "_f_bit": bit}).join(F.broadcast(words), "_f_word", "left").withColumn(
        "_f_hit", hit).drop("_f_word", "_f_bit", "_f_bits")


def possibly_in(stored: DataFrame, rows: DataFrame, key: list[str]) -> DataFrame:
    """The stored rows whose key may be among those of ``rows``: all that are, and few others.

    So a comparison shuffles about as many stored rows as there are new ones, not the whole table.
    """
    return _marked(stored, rows, key).where("_f_hit").drop("_f_hit")


def split_by_key(rows: DataFrame, others: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows whose key may be among those of ``others`` (all that are, and few more), and all other rows.

    So a change to some rows shuffles about as many as it changes. Key columns have the
    same types on both sides.
    """
    marked = _marked(rows, others, key)
    return marked.where("_f_hit").drop("_f_hit"), marked.where("not _f_hit").drop("_f_hit")


def new_variant_numbers(candidates: DataFrame, stored: DataFrame, source: str, map_key: int,
                        order_by: list[str] = LOAD_ORDER, number: str = "_number") -> DataFrame:
    """Numbers of the candidates that a guarded append stores: the first for each key that isn't stored yet.

    Only keys, order and numbers are compared, not whole rows. Candidates all belong
    to one release and assembly, so only stored rows of that release and assembly are
    compared; on a partitioned table the filter prunes every other partition. A key
    with a null part never matches a stored key, so those rows go straight through.
    ``candidates`` are staged rows, read more than once.
    """
    in_scope = stored.filter((F.col("source") == source) & (F.col("map_key") == map_key))
    rows = candidates.select(*VARIANT_KEY, *order_by, number)
    complete = rows.filter(~_any_null(VARIANT_KEY))
    firsts = first_per_key(complete, VARIANT_KEY, order_by, null_safe=True)
    known = possibly_in(in_scope.select(*VARIANT_KEY), complete, VARIANT_KEY)
    return absent_from(firsts, known, VARIANT_KEY).unionByName(rows.filter(_any_null(VARIANT_KEY))).select(number)


def rows_numbered(rows: DataFrame, chosen: DataFrame, total: int, number: str = "_number") -> DataFrame:
    """Those of ``total`` numbered rows whose number is in ``chosen``.

    The chosen numbers or the others are looked for, whichever are fewer, so that
    most rows stay where they are. Both tables are staged.
    """
    if 2 * chosen.count() <= total:
        return possibly_in(rows, chosen, [number]).join(chosen, number, "left_semi")
    others = rows.select(number).join(chosen, number, "left_anti")
    marked = _marked(rows, others, [number])
    return marked.where("not _f_hit").unionByName(marked.where("_f_hit").join(others, number, "left_anti")).drop("_f_hit")


def new_pairs(pairs: DataFrame, stored: DataFrame, key: list[str], order_by: list[str] | None = None) -> DataFrame:
    """Distinct pairs (or first per key by ``order_by``) not stored yet. ``pairs`` comes from staged rows, read twice."""
    complete = pairs.filter(~_any_null(key))
    if order_by:
        firsts = first_per_key(complete, key, order_by, null_safe=True).drop(*order_by)
    else:
        firsts = complete.dropDuplicates(key)
    return absent_from(firsts, possibly_in(stored.select(*key), complete, key), key)
