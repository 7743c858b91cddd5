"""PII detection by bootstrapping: context patterns learned from known identifiers find new ones.

Seeds are the emails, IP addresses, card numbers and phone numbers matched by
:mod:`treemill.llm.pii_seeds`. Seeds and candidate identifiers are the instances in a bipartite
graph that links each instance to the lexical patterns it occurs in. Confidence propagates both
ways: a pattern is scored by its instances, and an instance by its highest-scoring pattern. For
example, ``call me on`` is learned from international numbers and then matches local ones, from
which ``my mobile is`` is learned in turn.

Only built-in expressions, aggregations and joins are used. Texts are scanned in place, and only
offsets and hashes are stored or shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treemill.frames import repartition_if_small
from treemill.llm import corpus
from treemill.llm.pii_seeds import RECOGNIZERS, find_mentions, is_seed
from treemill.llm.text_spans import replace_spans
from treemill.sinks.parquet import WrittenTable, write_table
from treemill.staging import new_folder, stage

KINDS = [recognizer.kind for recognizer in RECOGNIZERS]


@dataclass(frozen=True)
class PiiFinder:
    """Detects and redacts PII using seed matches and bootstrapped context patterns.

    A pattern is accepted when it has at least ``min_support`` known instances and reaches
    ``min_confidence``. Its confidence is the sum of its instances' confidences divided by
    (instance count + 1). Only distinct instances are counted, so duplicate texts add no support.
    Bootstrapping stops when no new instance is found, or after ``iterations`` rounds to limit
    semantic drift.
    """

    iterations: int = 3
    min_support: int = 3
    min_confidence: float = 0.7

    def find(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``) for each row.

        Spans are sorted by start, then in :data:`KINDS` order. Spans discovered by bootstrapping
        have the kind ``id`` and never overlap another span. Null or empty texts have no spans.
        Duplicate rows and rows with a null id each produce a row. Other columns are ignored.
        """
        mentions = _stage_mentions(docs)
        return self._with_spans(mentions).select("doc_id", "spans")

    def redact(self, docs: DataFrame, length_column: str | None = None) -> DataFrame:
        """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

        Overlapping spans are merged and take the first span's kind. If ``length_column`` exists, it
        is recomputed for redacted texts. Everything else is preserved, including null texts and
        duplicate rows.
        """
        pii_spans = self._with_spans(_stage_mentions(docs)).filter(F.size("spans") > 0)
        pii_spans = stage(pii_spans.select("digest", "spans").distinct())
        keyed_docs = docs.select(
            F.struct("*").alias("row"), "doc_id", "text", _digest().alias("digest")
        )
        redacted_text = replace_spans(
            corpus.sanitized_text(),
            F.col("spans"),
            lambda span: F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")),
        )
        redacted_row = F.col("row").withField("text", F.col("text"))
        if length_column in docs.columns:
            length = F.length("text").cast(docs.schema[length_column].dataType)
            redacted_row = redacted_row.withField(length_column, length)
        return (
            corpus.join_stored_table(keyed_docs, pii_spans, "digest", "doc_id", "left")
            .withColumn("text", redacted_text)
            .select(
                F.when(F.col("spans").isNull(), F.col("row"))
                .otherwise(redacted_row)
                .alias("row")
            )
            .select("row.*")
        )

    def _with_spans(self, mentions: DataFrame) -> DataFrame:
        exploded_mentions = mentions.select(
            "digest", F.explode("mentions").alias("mention")
        )
        exploded_mentions = exploded_mentions.select(
            "digest", "mention.*", is_seed(F.col("mention")).alias("is_seed")
        )
        known_instances = self._bootstrap(exploded_mentions)
        discovered = corpus.join_stored_table(
            exploded_mentions.filter("NOT is_seed"),
            known_instances,
            "instance",
            "digest",
        )
        discovered_spans = discovered.groupBy("digest").agg(
            F.collect_set(F.struct("start", "form", "end")).alias("additions")
        )
        seed_spans = F.transform(
            F.filter("mentions", is_seed),
            lambda seed: seed.dropFields("instance", "patterns"),
        )
        spans = F.transform(
            F.sort_array(F.concat(seed_spans, F.coalesce("additions", F.array()))),
            lambda span: F.struct(
                F.lit(KINDS)[span["form"]].alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            ),
        )
        joined = corpus.join_stored_table(
            mentions, stage(discovered_spans), "digest", "doc_id", "left"
        )
        return joined.withColumn("spans", spans)

    def _bootstrap(self, exploded_mentions: DataFrame) -> DataFrame:
        """Return every ``instance`` that is a seed or occurs in an accepted pattern."""
        edges = stage(
            exploded_mentions.select(
                "instance", F.explode("patterns").alias("pattern")
            ).distinct()
        )
        seeds = exploded_mentions.filter("is_seed").select(
            "instance", F.lit(1.0).alias("confidence")
        )
        known_instances = _write_instances(seeds.distinct())
        for _ in range(self.iterations):
            patterns = (
                corpus.join_stored_table(
                    edges, known_instances.rows, "instance", "pattern", "left"
                )
                .groupBy("pattern")
                .agg(
                    F.count("confidence").alias("support"),
                    # Decimal sums are order-independent, so reruns accept the same patterns.
                    F.sum(F.col("confidence").cast("decimal(10,9)")).alias("total"),
                    F.count("*").alias("instances"),
                )
                .withColumn(
                    "confidence",
                    F.col("total").cast("double") / (F.col("instances") + 1),
                )
                .filter(F.col("support") >= self.min_support)
                .filter(F.col("confidence") >= self.min_confidence)
            )
            accepted_patterns = stage(patterns.select("pattern", "confidence"))
            matched_instances = corpus.join_stored_table(
                edges, accepted_patterns, "pattern", "instance"
            ).drop("pattern")
            max_confidence = F.max("confidence").alias("confidence")
            previous_instances = known_instances
            known_instances = _write_instances(
                known_instances.rows.union(matched_instances)
                .groupBy("instance")
                .agg(max_confidence)
            )
            if known_instances.row_count == previous_instances.row_count:
                break
        return known_instances.rows.select("instance")


def _write_instances(instances: DataFrame) -> WrittenTable:
    return write_table(instances, new_folder(instances.sparkSession, "instances"))


def _digest() -> Column:
    """Hash the text to get a join key that does not depend on document ids."""
    return F.unhex(F.sha2(corpus.sanitized_text(), 256))


def _stage_mentions(docs: DataFrame) -> DataFrame:
    texts = repartition_if_small(corpus.select_id_and_text(docs))
    with_mentions = texts.withColumn("mentions", find_mentions(F.col("text")))
    digest = F.when(F.size("mentions") > 0, _digest()).alias("digest")
    return stage(with_mentions.select("doc_id", digest, "mentions"))
