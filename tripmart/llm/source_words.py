"""How far the sources of a language differ in the words they use.

Terms are runs of letters, with A-Z in lower case.  A source's terms are kept as
bitsets: one for each number of times that terms occur there, with a bit for
each term.  For two sources, the bits that a bitset of one shares with a
bitset of the other count the terms with that pair of occurrences, so a pair of
sources costs a few operations for 64 terms.  Terms that a source lacks need
no bitset: what the others leave over is theirs.

All numbers are whole, so results are exact and don't depend on partitioning.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.words import pieces
from tripmart.sources.workspace import checkpoint_root

#: Letters: A-Z, a-z and all characters beyond ASCII.  Other bytes end a term.
_TERMS = bytes(b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
#: Bytes of a text split at once, distinct terms counted before a task hands them on, and terms numbered together.
_SPLIT, _HELD, NUMBERED = 4 << 20, 1_000_000, 65_536
#: Shares are multiples of one in so many.
UNIT_DIGITS = 9


def _split(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, in lists of bounded size."""
    plain, start = text.translate(_TERMS), 0
    while start < len(plain):
        end = plain.find(b" ", start + _SPLIT)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end


def count_terms(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (its occurrences) and documents (that have it), for every group of ``docs``.

    Each group also has a row with an empty term and n = 0.  A null text, lang or source counts as empty.
    """
    schema = "lang string, source string, term string, n long, documents long"

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences, documents = defaultdict(Counter), defaultdict(Counter)

        def counted() -> pa.RecordBatch:
            rows = [(*group, term, n, documents[group][term]) for group, terms in occurrences.items() for term, n in terms.items()]
            rows += [(*group, b"", 0, 0) for group in occurrences]
            columns = zip(*rows) if rows else [[]] * 5
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.string()] * 3 + [pa.int64()] * 2)], ["lang", "source", "term", "n", "documents"])

        for batch in pieces(batches):
            for lang, source, text in zip(*(batch[name].to_pylist() for name in ("lang", "source", "text"))):
                own, seen = occurrences[lang, source], set()
                for terms in _split(text.encode()):
                    own.update(terms)
                    seen.update(terms)
                documents[lang, source].update(seen)
            if sum(map(len, occurrences.values())) > _HELD:
                yield counted()
                occurrences.clear()
                documents.clear()
        yield counted()

    read = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    return read.mapInArrow(count, schema).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _share(n: Column, total: Column, terms: Column, weight: int) -> Column:
    """1 + the share (n + weight) / (total + weight * terms) in units, rounded down.

    It is divided three digits at a time, so that no product overflows.
    """
    of = F.greatest(total + weight * terms, F.lit(1))
    units, rest = F.lit(0).cast("long"), n + weight
    for _ in range(UNIT_DIGITS // 3):
        units, rest = units * 1000 + F.call_function("div", rest * 1000, of), rest * 1000 % of
    return units + 1


def _numbered(kept: DataFrame) -> DataFrame:
    """Give each term a number in its part.

    Parts have about equal sizes.  Frequent terms come first, so that neighbours occur about as often.
    """
    parts = kept.count() // NUMBERED + 1
    in_part = kept.withColumn("part", F.pmod(F.xxhash64("term"), F.lit(parts)).cast("int"))
    return in_part.withColumn("number", F.row_number().over(Window.partitionBy("lang", "part").orderBy(F.desc("all_n"), "term")) - 1)


def _bitsets(terms: DataFrame) -> DataFrame:
    """For each group and each number of times that terms occur there: the terms' bitset, 64 terms a row."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("number") % 64).cast("int"))
    word = F.call_function("div", F.col("number"), F.lit(64)).alias("word")
    return terms.groupBy("lang", "source", "n", "p", "p0", "part", word).agg(F.bit_or(bit).alias("bits"))


def _pairs(bitsets: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, item (another source) and value: how far apart the shares of all kept terms are, added up.

    With p and q for the shares of a term in the two sources, and p0 and q0 for those of a term that
    is missing there, the sum of |p - q| over all terms is the sum of

    * |p - q| - |p - q0| - |p0 - q| + |p0 - q0| over the terms that both have, counted with the bitsets,
    * |p - q0| - |p0 - q0| over the terms of the one, and |p0 - q| - |p0 - q0| over those of the other,
    * |p0 - q0| for every term.
    """

    def apart(x: str, y: str) -> Column:
        return F.abs(F.col(x) - F.col(y))

    a, b = (bitsets.select("lang", "part", "word", *(F.col(c).alias(f"{c}_{side}") for c in ("source", "bits", "p", "p0"))) for side in "ab")
    shared = F.bit_count(F.col("bits_a").bitwiseAND(F.col("bits_b")))
    corner = apart("p_a", "p_b") - apart("p_a", "p0_b") - apart("p0_a", "p_b") + apart("p0_a", "p0_b")
    both = a.join(b, ["lang", "part", "word"]).where("source_a < source_b").groupBy("lang", "source_a", "source_b").agg(F.sum(shared * corner).alias("value"))

    # A group's terms by their share, and all kept terms, which count once for a pair.
    sizes = bitsets.groupBy("lang", "source", "p", "p0").agg(F.sum(F.bit_count("bits")).alias("size"))
    every = groups.select("lang", "source", F.lit(None).cast("long").alias("p"), "p0", F.col("terms").alias("size"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("p0").alias("q0"))
    first = F.col("source") < F.col("item")
    alone = F.when(F.col("p").isNotNull(), apart("p", "q0") - apart("p0", "q0")).when(first, apart("p0", "q0")).otherwise(0)
    single = (
        sizes.unionByName(every)
        .join(other, "lang")
        .where("source <> item")
        .groupBy("lang", F.least("source", "item").alias("source_a"), F.greatest("source", "item").alias("source_b"))
        .agg(F.sum(F.col("size") * alone).alias("value"))
    )
    total = both.unionByName(single).groupBy("lang", "source_a", "source_b").agg(F.sum("value").alias("value"))
    swapped = total.select("lang", F.col("source_b").alias("source_a"), F.col("source_a").alias("source_b"), "value")
    return total.unionByName(swapped).toDF("lang", "source", "item", "value")


def compare_sources(docs: DataFrame, least_documents: int = 30, weight: int = 5, most_terms: int = 50) -> DataFrame:
    """Compare the words of each source with those of its language's other sources, and with the language.

    ``docs`` has lang, source and text.  A language keeps the terms that at
    least ``least_documents`` of its documents have.  A term's share is
    1 + (n + weight) / (all + weight * kept terms) in billionths, rounded down.

    Returns lang, source, part, item, value and rank, largest value first:

    * part ``pair``: ``item`` is another source of the language, and ``value`` adds up how far apart
      the shares of all kept terms are;
    * part ``term``: ``item`` is one of the up to ``most_terms`` terms whose share in the source lies
      farthest above that in the language, and ``value`` says how far.

    A null text, lang or source counts as empty, and repeated rows all count.
    A source without terms is compared too.  In a language that keeps no term
    all values are 0.
    """
    checkpoint_root(docs.sparkSession)
    counts = count_terms(docs).checkpoint()
    kept = counts.where("n > 0").groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("all_n"))
    kept = _numbered(kept.where(F.col("documents") >= least_documents).checkpoint()).checkpoint()
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all_n").alias("lang_total"))
    terms = counts.where("n > 0").join(kept, ["lang", "term"])
    totals = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.where("n = 0").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    groups = groups.withColumn("p0", _share(F.lit(0).cast("long"), F.col("total"), F.col("terms"), weight)).checkpoint()
    terms = terms.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("total"), F.col("terms"), weight))

    pairs = _pairs(_bitsets(terms).checkpoint(), groups)
    above = F.col("p") - _share(F.col("all_n"), F.col("lang_total"), F.col("terms"), weight)
    best = terms.select("lang", "source", F.col("term").alias("item"), above.alias("value")).where("value > 0")
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    out = [rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", ranked) for part, rows in (("pair", pairs), ("term", best))]
    return out[0].unionByName(out[1].where(F.col("rank") <= most_terms))
