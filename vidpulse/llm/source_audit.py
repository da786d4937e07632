"""How the sources of each language differ in the words they use.

A term is a run of letters (A-Z in lower case, and any character outside ASCII).  A
language keeps the terms that at least ``LEAST_DOCUMENTS`` of its documents hold, and
gives each a smoothed chance in parts of a billion, overall and within every source.
The divergence of two chances p and q is (p - q)^2 / (p + q), rounded down; all
arithmetic is on whole numbers.

Two reports come from it.  ``pair`` compares each source with every other one of its
language, over all kept terms.  ``term`` lists the terms that a source uses most above
its language's rate.  Its best ones are found through a dominance skyband: a term that
``TOP_TERMS`` others beat in all of higher count in the source, lower count in the
language and earlier spelling can't be among the first ``TOP_TERMS``.  Each partition
keeps its own skyband, the skybands of a source are merged into one, and only what is
left is ranked.

Null texts, languages and sources count as empty ones.  Repeated rows count each time.
A source without any kept term still takes part in the pairs; a language without kept
terms has divergences of 0 and no terms.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidpulse.llm.tables import read_table, staged

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
TERMS_HELD = 500_000
"""Counts a task holds before it hands them on; Spark adds up what belongs together."""
SOURCES_PER_BLOCK, TERMS_PER_BLOCK = 128, 4096
"""About how many sources and terms are compared by one task."""

TERM_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if 97 <= byte <= 122 or byte >= 128 else 32 for byte in range(256)
)
"""Maps A-Z to lower case and all other ASCII characters but letters to a space."""


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences (``count``) and documents (``docs``) of each term by lang and source.

    A row with a null term stands for the group itself, so that none is lost.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict = defaultdict(Counter)
        holders: dict = defaultdict(Counter)

        def rows() -> pa.RecordBatch:
            found = [
                (lang, source, term, number, holders[lang, source][term])
                for (lang, source), terms in counts.items()
                for term, number in terms.items()
            ]
            kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
            columns = list(zip(*found, strict=True)) or [()] * len(kinds)
            arrays = [pa.array(values, kind) for values, kind in zip(columns, kinds, strict=True)]
            arrays[2] = arrays[2].cast(pa.string())
            counts.clear()
            holders.clear()
            return pa.RecordBatch.from_arrays(arrays, ["lang", "source", "term", "count", "docs"])

        held = 0
        for batch in batches:
            texts = batch.column(0).cast(pa.binary()).to_pylist()
            for text, lang, source in zip(texts, batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                group = lang or "", source or ""
                words = Counter((text or b"").translate(TERM_BYTES).split())
                terms = counts[group]
                held -= len(terms)
                terms[None] = 0
                terms.update(words)
                holders[group].update(words.keys())
                held += len(terms)
                if held > TERMS_HELD:
                    yield rows()
                    held = 0
        yield rows()

    counted = docs.select("text", "lang", "source").mapInArrow(
        count, "lang string, source string, term string, count long, docs long"
    )
    return counted.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def chance(count: str, total: str, terms: str) -> Column:
    """The smoothed chance of a term in parts of a billion, from 1; 1 where no term is kept."""
    whole = lambda text: f"CAST({text} AS DECIMAL(20, 0))"
    return F.expr(f"IF({terms} > 0, 1 + {whole('1000000000')} * {whole(f'{count} + 2')} div {whole(f'{total} + 2 * {terms}')}, 1)")


def skybands(terms: DataFrame, size: int = TOP_TERMS) -> DataFrame:
    """The rows of each partition that fewer than ``size`` others of their source dominate.

    Sorted as they are here, a row comes after all that dominate it.  As dominance is
    transitive, comparing it with the rows kept so far is enough.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, band = None, []
        for batch in batches:
            chosen = []
            columns = (batch.column(name).to_pylist() for name in ("lang", "source", "in_lang"))
            spelled = batch.column(batch.schema.get_field_index("term")).cast(pa.binary()).to_pylist()
            for place, (lang, source, in_lang, term) in enumerate(zip(*columns, spelled, strict=True)):
                if group != (lang, source):
                    group, band = (lang, source), []
                above = 0
                for other_in_lang, other in band:
                    if other_in_lang <= in_lang and other < term:
                        above += 1
                        if above == size:
                            break
                else:
                    band.append((in_lang, term))
                    chosen.append(place)
            yield batch.take(pa.array(chosen, pa.int64()))

    ordered = terms.sortWithinPartitions("lang", "source", F.desc("in_group"), "in_lang", "term")
    return ordered.mapInArrow(keep, terms.schema)


def compare_sources(terms: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Divergences between the sources of two blocks, summed over the terms given.

    ``terms`` has source, term and p; ``groups`` all sources with their block, the two
    blocks compared (low, high) and the chance of a term that they lack.
    """
    sources = pd.Index(groups["source"])
    absent = groups["absent"].to_numpy(np.int64)
    rows, different = pd.factorize(terms["term"])
    chances = np.tile(absent, (len(different), 1))
    chances[rows, sources.get_indexer(terms["source"])] = terms["p"]
    in_low = (groups["block"] == groups["low"]).to_numpy()
    in_high = np.nonzero((groups["block"] == groups["high"]).to_numpy())[0]
    found = []
    for one in np.nonzero(in_low)[0]:
        others = in_high[in_high != one]
        p, q = chances[:, [one]], chances[:, others]
        value = ((p - q) ** 2 // (p + q)).sum(axis=0)
        rest = (absent[one] - absent[others]) ** 2 // (absent[one] + absent[others])
        found.append(pd.DataFrame({"source": sources[one], "item": sources[others], "value": value, "rest": rest}))
    both = pd.concat(found) if found else pd.DataFrame(columns=["source", "item", "value", "rest"])
    if len(groups) and groups["low"].iloc[0] != groups["high"].iloc[0]:
        both = pd.concat([both, both.rename(columns={"source": "item", "item": "source"})])
    first = groups.iloc[0] if len(groups) else {"lang": "", "kept": 0}
    return both.assign(lang=first["lang"], kept=first["kept"], terms=len(different))[
        ["lang", "source", "item", "value", "rest", "kept", "terms"]
    ]


def source_pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, item (another source) and value, the divergence over all kept terms of the language.

    Sources lie in blocks, and each two blocks are compared by tasks of their own, for
    one part of the terms each.
    """
    blocks = groups.groupBy("lang").agg(F.ceil(F.count("*") / SOURCES_PER_BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("source"), F.col("blocks")).cast("int").alias("block")
    placed = groups.join(blocks, "lang").select(
        "lang", "source", "kept", chance("0", "total", "kept").alias("absent"), "blocks", block
    )
    met = placed.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "lang", "source", "kept", "absent", "block",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
    )
    parts = (F.floor(F.col("kept") / TERMS_PER_BLOCK) + 1).cast("int")
    of_terms = terms.join(met.select("lang", "source", "low", "high").toDF("lang", "source", "low", "high"), ["lang", "source"]).select(
        "lang", "low", "high", F.pmod(F.xxhash64("term"), parts).cast("int").alias("part"), "source", "term", "p"
    )
    of_groups = met.select("*", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    keys = ["lang", "low", "high", "part"]
    compared = of_terms.groupBy(*keys).cogroup(of_groups.groupBy(*keys)).applyInPandas(
        compare_sources, "lang string, source string, item string, value long, rest long, kept long, terms long"
    )
    value = F.sum("value") + (F.max("kept") - F.sum("terms")) * F.max("rest")
    return compared.groupBy("lang", "source", "item").agg(value.alias("value"))


def source_divergence(docs: DataFrame) -> DataFrame:
    """Both reports on documents (text, lang, source): lang, source, part, item, value, rank."""
    counts = staged(term_counts(docs), "audit-counts")
    found = counts.where("term IS NOT NULL")
    vocabulary = found.groupBy("lang", "term").agg(F.sum("count").alias("in_lang"), F.sum("docs").alias("docs"))
    vocabulary = staged(vocabulary.where(F.col("docs") >= LEAST_DOCUMENTS).drop("docs"), "audit-terms")
    langs = vocabulary.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("in_lang").alias("lang_total"))
    kept = found.join(vocabulary, ["lang", "term"]).select("lang", "source", "term", F.col("count").alias("in_group"), "in_lang")
    totals = kept.groupBy("lang", "source").agg(F.sum("in_group").alias("total"))
    groups = counts.where("term IS NULL").select("lang", "source").join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
    groups = staged(groups.na.fill(0), "audit-groups")
    terms = staged(
        kept.join(groups, ["lang", "source"]).select(
            "lang", "source", "term", "in_group", "in_lang", "kept",
            chance("in_group", "total", "kept").alias("p"), chance("in_lang", "lang_total", "kept").alias("q"),
        ),
        "audit-chances",
    )
    best = skybands(skybands(terms.where("p > q")).repartition("lang", "source"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    top = best.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), divergence("p", "q").alias("value"))
    top = top.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= TOP_TERMS)
    pairs = source_pairs(terms, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    return pairs.withColumn("rank", F.row_number().over(by_value)).unionByName(top)


def divergence(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def document_source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the sources of all documents differ, by pairs of sources and by their most telling terms."""
    return source_divergence(read_table(spark, base_dir, "documents", "text", "lang", "source"))


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), words AS (SELECT doc, lang, source, unnest(terms) AS term FROM docs),
vocabulary AS (
    SELECT lang, term, count(*) AS in_lang FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 10
), langs AS (SELECT lang, count(*) AS v, sum(in_lang) AS n FROM vocabulary GROUP BY lang),
grid AS (
    SELECT g.lang, g.source, t.term, t.in_lang, count(w.term) AS c
    FROM (SELECT DISTINCT lang, source FROM docs) g JOIN vocabulary t USING (lang)
    LEFT JOIN words w ON w.lang = g.lang AND w.source = g.source AND w.term = t.term
    GROUP BY ALL
), totals AS (SELECT lang, source, sum(c) AS n FROM grid GROUP BY ALL),
chances AS (
    SELECT grid.*, 1 + (1000000000::HUGEINT * (c + 2)) // (totals.n + 2 * v)::HUGEINT AS p,
        1 + (1000000000::HUGEINT * (in_lang + 2)) // (langs.n + 2 * v)::HUGEINT AS q
    FROM grid JOIN totals USING (lang, source) JOIN langs USING (lang)
), pairs AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
        coalesce((SELECT sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)) FROM chances x JOIN chances y USING (lang, term)
            WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
    FROM (SELECT DISTINCT lang, source FROM docs) a JOIN (SELECT DISTINCT lang, source FROM docs) b
        ON a.lang = b.lang AND a.source <> b.source
), terms AS (
    SELECT lang, source, 'term' AS part, term AS item, (p - q) * (p - q) // (p + q) AS value
    FROM chances WHERE c > 0 AND p > q
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
    FROM (SELECT * FROM pairs UNION ALL SELECT * FROM terms)
)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INT AS rank FROM ranked WHERE part = 'pair' OR rank <= 10
"""
"""What ``document_source_divergence`` returns, in DuckDB's dialect over a view documents."""
