"""How the words of each source differ from those of the other sources of its language.

Terms are runs of letters and other characters outside ASCII's control, punctuation
and digit range, with A-Z in lower case.  Every task counts them with Arrow's string
and grouping functions and sends one row per language, source and term.  Merged by
term, the counts of one term in all sources are one row; tasks take such rows in
blocks, as a matrix of terms by sources, and add up the divergences of all pairs of
columns, so no task needs a whole language.

A language keeps the terms found in at least ``min_docs`` of its documents.  A group (a
source, or the whole language) gives a term the smoothed share
``1 + floor(10**9 * (count + 2) / (N + 2 * V))``, with N its occurrences of kept terms
and V their number.  Two shares p and q diverge by ``floor((p - q)**2 / (p + q))``.
All of this is whole-number arithmetic, exact up to 10**15 occurrences.

Null texts, languages and sources count as empty.  A source without any term still
has its shares; a language without kept terms has pairs of value 0.  Repeated rows
count as further documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
SLICE = 1 << 23  # bytes of text counted at once
HELD = 1 << 20  # rows of counts that a task merges before it sends them on
CELLS = 1 << 20  # terms times sources compared at once
KEYS = ["lang", "source", "term"]
COUNTS = "lang string, source string, term string, n long, docs long"
# what the divergence tasks send: a pair's part of the sum, or a term that may be listed
FOUND = "lang string, source string, part string, item string, value long"


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows of about ``SLICE`` bytes of text, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(), dtype=np.int64)
    first = 0
    while first < len(batch):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + SLICE, "right")))
        # a copy, since Arrow's ascii_lower misreads large strings that do not start at offset 0
        yield batch.take(pa.array(np.arange(first, last)))
        first = last


def _term_counts(rows: pa.RecordBatch) -> pa.Table:
    """Occurrences and documents per language, source and term; '' stands for no term."""
    lang, source, text = (pc.fill_null(rows[c], "") for c in ("lang", "source", "text"))
    split = pc.split_pattern_regex(pc.ascii_lower(text.cast(pa.large_string())), BETWEEN_TERMS)
    terms = pc.list_flatten(split).dictionary_encode()
    found = pa.table({"row": pc.list_parent_indices(split), "code": terms.indices})
    # each row also names the empty term, so that its source is known without any term
    every = pa.table({"row": pa.array(np.arange(len(rows)), found["row"].type),
                      "code": pa.array(np.full(len(rows), -1), pa.int32())})
    per_row = (pa.concat_tables([found, every]).group_by(["row", "code"], use_threads=False)
               .aggregate([([], "count_all")]))
    group = pa.table({"lang": lang, "source": source}).take(per_row["row"])
    per_group = (group.append_column("code", per_row["code"])
                 .append_column("n", per_row["count_all"])
                 .group_by(["lang", "source", "code"], use_threads=False)
                 .aggregate([("n", "sum"), ([], "count_all")]))
    code = per_group["code"].to_numpy()
    term = pc.fill_null(terms.dictionary.take(pa.array(np.maximum(code, 0), mask=code < 0)), "")
    return pa.table({"lang": per_group["lang"], "source": per_group["source"],
                     "term": term.cast(pa.string()), "n": per_group["n_sum"],
                     "docs": per_group["count_all"]})


def _merge(tables: list[pa.Table]) -> pa.Table:
    merged = (pa.concat_tables(tables).group_by(KEYS, use_threads=False)
              .aggregate([("n", "sum"), ("docs", "sum")]))
    return merged.rename_columns({"n_sum": "n", "docs_sum": "docs"}).select([*KEYS, "n", "docs"])


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.Table] = []
    for batch in batches:
        for rows in _slices(batch):
            held.append(_term_counts(rows))
            if sum(map(len, held)) > HELD:
                held = [_merge(held)]
                if len(held[0]) > HELD // 2:
                    yield from held.pop().to_batches()
    if held:
        yield from _merge(held).to_batches()


def merged_counts(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """One row per language and kept term: ``counts`` per source that has it.

    The row of the empty term lists all sources of its language, with count 0.
    """
    partial = docs.select("lang", "source", "text").mapInArrow(_partial_counts, COUNTS)
    # dealt by term once: both groupings below find their rows in place
    by_source = (partial.repartition("lang", "term").groupBy("lang", "term", "source")
                 .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    none = F.col("term") == ""
    return (by_source.groupBy("lang", "term")
            .agg(F.sum("docs").alias("docs"), F.collect_list(F.struct(
                "source", F.when(none, 0).otherwise(F.col("n")).alias("n"))).alias("counts"))
            .where(none | (F.col("docs") >= min_docs)).select("lang", "term", "counts"))


def shares(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * (count + 2) / total)``, three decimal digits at a time."""
    rest, share = count + 2, np.zeros_like(count)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        share = share * 1000 + digits
    return share + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class Language:
    """The sources of a language, their totals, and the pair sums of one task."""

    def __init__(self, sources: list[str], occurrences: list[int], terms: int):
        order = np.argsort(np.array(sources, object))
        self.sources = pa.array([sources[k] for k in order], pa.string())
        counted = np.array(occurrences, np.int64)[order]
        self.totals, self.total = counted + 2 * terms, counted.sum() + 2 * terms
        self.pairs = np.zeros((len(order), len(order)), np.int64)

    def add(self, terms: pa.Array, counts: pa.Array, listed: int) -> Iterator[tuple]:
        """Add a block of terms; yields source, term and value of those that may be listed."""
        source = pc.index_in(pc.struct_field(counts.flatten(), "source"), self.sources)
        table = np.zeros((len(terms), len(self.sources)), np.int64)
        table[pc.list_parent_indices(counts).to_numpy(), source.to_numpy()] = (
            pc.struct_field(counts.flatten(), "n").to_numpy())
        share = shares(table, self.totals)
        for k in range(len(self.sources) - 1):
            self.pairs[k, k + 1:] += divergence(share[:, k:k + 1], share[:, k + 1:]).sum(0)
        whole = shares(table.sum(1), self.total)
        for k, name in enumerate(self.sources.to_pylist()):
            at = np.flatnonzero((table[:, k] > 0) & (share[:, k] > whole))
            value = divergence(share[at, k], whole[at])
            if len(at) > listed:  # ties with the last one stay: their order is decided later
                best = value >= np.partition(value, -listed)[-listed]
                at, value = at[best], value[best]
            yield from zip([name] * len(at), terms.take(pa.array(at)).to_pylist(), value.tolist())


def _compare(batches: Iterator[pa.RecordBatch], languages: dict[str, tuple], listed: int
             ) -> Iterator[pa.RecordBatch]:
    def send(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * 5
        types = [pa.string()] * 4 + [pa.int64()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                               ["lang", "source", "part", "item", "value"])

    seen: dict[str, Language] = {}
    for batch in batches:
        for name in pc.unique(batch["lang"]).to_pylist():
            language = seen.setdefault(name, Language(*languages[name]))
            rows = batch.filter(pc.and_(pc.equal(batch["lang"], name),
                                        pc.not_equal(batch["term"], "")))
            step = max(1, CELLS // len(language.sources))
            for k in range(0, len(rows), step):
                block = rows.slice(k, step)
                yield send([(name, source, "term", term, value) for source, term, value
                            in language.add(block["term"], block["counts"], listed)])
    for name, language in seen.items():
        sources = language.sources.to_pylist()
        for k, source in enumerate(sources):
            yield send([(name, source, "pair", other, value) for other, value
                        in zip(sources[k + 1:], language.pairs[k, k + 1:].tolist())])


def source_divergences(docs: DataFrame, min_docs: int = 10, listed: int = 10) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` compares a source with every other one of its language; part
    ``term`` lists the ``listed`` terms that set it apart most from the whole language.
    The totals of all sources go to every task: one row per language and source, of
    which the result holds every pair.
    """
    merged = merged_counts(docs, min_docs).checkpoint()
    totals = (merged.select("lang", "term", F.inline("counts"))
              .groupBy("lang", "source").agg(F.sum("n").alias("n")).groupBy("lang")
              .agg(F.collect_list("source").alias("sources"), F.collect_list("n").alias("n")))
    terms = merged.groupBy("lang").agg(F.count_if(F.col("term") != "").alias("terms"))
    languages = {r.lang: (r.sources, r.n, r.terms) for r in totals.join(terms, "lang").collect()}
    found = merged.mapInArrow(lambda batches: _compare(batches, languages, listed), FOUND)
    pair = F.col("part") == "pair"
    sums = found.where(pair).groupBy("lang", "source", "part", "item").agg(
        F.sum("value").alias("value"))
    turned = sums.select("lang", F.col("item").alias("source"), "part",
                         F.col("source").alias("item"), "value")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = (sums.unionByName(turned).unionByName(found.where(~pair))
              .withColumn("rank", F.row_number().over(order)))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= listed))
