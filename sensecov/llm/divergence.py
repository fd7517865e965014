"""How the word use of a corpus's sources differs from each other and from their language.

Terms are counted for batches of documents at once, then summed by source. A
language keeps those that enough of its documents hold. Only terms that a source
holds have rows; those it lacks share one smoothed value, filled in where blocks
of terms are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensecov.llm.shared import settled

# Terms consist of ASCII letters and all characters beyond ASCII. Byte by byte, this makes
# capitals small and puts a space for all that lies between terms.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()
PORTION = 2000  # documents whose terms are held in memory at once
MIN_DOCUMENTS = 30
TOP_TERMS = 50
BLOCK_TERMS = 5_000
SHARE_UNITS, SMOOTHING = 1_000_000_000, 5


def _share(count: Column, total: Column, terms: Column) -> Column:
    """A count's smoothed share of all counted terms, in billionths from 1 on; exact at any size."""
    part = (count + SMOOTHING).cast("decimal(19,0)") * F.lit(SHARE_UNITS).cast("decimal(10,0)")
    return 1 + F.call_function("div", part, (total + SMOOTHING * terms).cast("decimal(20,0)"))


def _portion_counts(docs: pa.RecordBatch) -> pa.Table:
    """(lang, source, text) to (lang, source, term, n, documents)."""
    plain = [text.translate(TERM_BYTES) for text in docs["text"].cast(pa.binary()).to_pylist()]
    split = pc.ascii_split_whitespace(pa.array(plain, pa.binary()).view(pa.string()))
    words = split.flatten().dictionary_encode()
    in_document = pa.table({"row": pc.list_parent_indices(split), "term": words.indices}).group_by(["row", "term"], use_threads=False)
    counts = in_document.aggregate([([], "count_all")])
    counts = pa.table({"lang": docs["lang"].take(counts["row"]), "source": docs["source"].take(counts["row"]), "term": counts["term"], "n": counts["count_all"]})
    counts = counts.group_by(["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ("n", "count")])
    counts = counts.set_column(counts.column_names.index("term"), "term", words.dictionary.take(counts["term"]))
    return counts.filter(pc.not_equal(counts["term"], "")).select(["lang", "source", "term", "n_sum", "n_count"])


def _batch_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, text) to (lang, source, term, n, documents), summed over each batch."""
    for batch in batches:
        portions = pa.concat_tables(_portion_counts(batch.slice(start, PORTION)) for start in range(0, max(len(batch), 1), PORTION))
        summed = portions.group_by(["lang", "source", "term"], use_threads=False).aggregate([("n_sum", "sum"), ("n_count", "sum")])
        yield from summed.select(["lang", "source", "term", "n_sum_sum", "n_count_sum"]).rename_columns(["lang", "source", "term", "n", "documents"]).to_batches()


def _term_counts(docs: DataFrame, min_documents: int) -> tuple[DataFrame, DataFrame]:
    """(lang, source, term, n) for kept terms that occur in a source, and each language's number of kept terms."""
    counted = docs.select("lang", "source", "text").mapInArrow(_batch_counts, "lang string, source string, term string, n long, documents long")
    # One shuffle by term serves both the sums by source and those over the language.
    counted = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    documents = F.sum("documents").over(Window.partitionBy("lang", "term"))
    counts = settled(counted.withColumn("documents", documents).where(F.col("documents") >= min_documents).select("lang", "source", "term", "n"))
    return counts, counts.select("lang", "term").distinct().groupBy("lang").agg(F.count("*").alias("terms"))


def source_divergence(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """For each source of a language: its distance to every other source, and the terms it overuses.

    Rows hold lang, source, part, item, value and rank. In part ``pair`` the item
    is another source and the value the sum of differences over all kept terms; in
    part ``term`` it is one of the ``top_terms`` whose share lies furthest above
    the language's. Ranks fall with the value; ties go to the lesser item.

    A language keeps the terms that ``min_documents`` of its documents hold. Null
    texts, languages and sources count as empty ones. Sources without terms are
    compared too. Repeated rows count as often as they occur; other columns are
    ignored.
    """
    plain = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))]
    docs = docs.select(*plain)
    counts, kept = _term_counts(docs, min_documents)
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(kept, "lang", "left")
    groups = groups.fillna(0, ["total", "terms"])
    # The share of a term that a source lacks; without any terms there is nothing to share.
    groups = settled(groups.withColumn("absent", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms")))))
    shares = counts.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("total"), F.col("terms")))
    shares = settled(shares.select("lang", "source", "term", "n", "p", "terms"))
    return _pairs(groups, shares).unionByName(_overused(groups, shares, top_terms))


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    best_first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(best_first).alias("rank"))


def _pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """Distances of all pairs of a language's sources, summed over blocks of its terms.

    A block becomes a table of terms by sources, filled up with the shares of
    absent terms. Every kept term occurs in some source, so all are in a block.
    """
    blocks = F.floor(F.col("terms") / BLOCK_TERMS) + 1
    held = shares.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), blocks).alias("block"))
    sources = groups.select("lang", "source", "absent", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("block"))

    def distances(held: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
        sources = sources.sort_values("source", ignore_index=True)
        names, terms = sources["source"], pd.factorize(held["term"])[0]
        table = np.repeat(sources["absent"].fillna(0).to_numpy(np.int64)[:, None], terms.max(initial=-1) + 1, axis=1)
        table[pd.Index(names).get_indexer(held["source"]), terms] = held["p"]
        found = [pd.DataFrame({"source": name, "item": names, "value": np.abs(table - row).sum(1)}) for name, row in zip(names, table)]
        return pd.concat(found).assign(lang=sources["lang"][0])

    schema = "lang string, source string, item string, value long"
    parts = held.groupBy("lang", "block").cogroup(sources.groupBy("lang", "block")).applyInPandas(lambda a, b: distances(a, b)[["lang", "source", "item", "value"]], schema)
    return _ranked(parts.where("source != item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), "pair")


def _overused(groups: DataFrame, shares: DataFrame, top_terms: int) -> DataFrame:
    """The terms of each source with the greatest lead over their share in the whole language."""
    whole = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("terms").alias("terms"))
    usual = shares.groupBy("lang", "term").agg(F.sum("n").alias("n")).join(whole, "lang")
    usual = usual.select("lang", "term", _share(F.col("n"), F.col("total"), F.col("terms")).alias("q"))
    rows = shares.join(usual, ["lang", "term"]).where("p > q")
    return _ranked(rows.select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value")), "term").where(F.col("rank") <= top_terms)
