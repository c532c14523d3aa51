"""Redacts personal data (PII), and terms that could re-identify it, using only built-in Spark functions.

This follows the information-theoretic model of Sánchez and Batet ("C-sanitized", 2016). Each identifier in a
document is a protected entity c with information content IC(c) = -log p(c), of which a term t discloses
PMI(c; t) = log(p(c, t) / (p(c) p(t))). All probabilities are relative document frequencies over the whole corpus. A
term that discloses too much is generalised if its generalisation is safe, and removed otherwise.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnbook.llm.frames import bind_once, row_key, text_or_empty, with_lookup_columns
from kilnbook.llm.identifiers import IDENTIFIER_TYPES, IdentifierType, find_mentions
from kilnbook.llm.spans import find_match_spans, replace_spans
from kilnbook.operators.tuning import evaluate_once, unique_column_name
from kilnbook.session import stored

TERM_PATTERN = r"[\p{L}\p{N}]++"
REDACTION_PLACEHOLDER = "[REMOVED]"
TERM_BUCKETS = 256


def initial(term: Column) -> Column:
    """Generalise a term to its first character: "okonkwo" becomes "o*"."""
    return F.concat(F.substring(term, 1, 1), F.lit("*"))


@dataclass(frozen=True)
class SanitisationPolicy:
    """The identifier types to protect and the thresholds for redacting related terms.

    A term co-occurs with an entity if it appears anywhere in the same document. It is unsafe if its disclosure PMI / IC
    exceeds ``max_disclosure`` and the number of distinct texts in which they co-occur is significant at level
    ``max_chance``. Every word trivially co-occurs once with the identifiers in its text, so the first shared text and
    its exact duplicates do not count as evidence. ``broader`` maps a lower-case term to its generalisation.
    """

    kinds: Sequence[IdentifierType] = IDENTIFIER_TYPES
    max_disclosure: float = 0.9
    max_chance: float = 0.05
    broader: Callable[[Column], Column] = initial


def with_sanitised_text(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Add ``spans`` (``kind``, ``start``, ``end``, ``replacement``; in code points, sorted by start) and ``sanitised``.

    Identifiers become placeholders such as ``[EMAIL]``. In every document that mentions an identifier, all occurrences
    of the terms that disclose it become spans of kind ``generalised`` or ``removed``. Documents without an identifier
    are unchanged; a null text has no spans and stays null. Texts are processed in full, ids may be null or non-unique,
    and duplicate rows get the same result.
    """
    doc_terms = _extract_entities_and_terms(docs, policy)
    pii_docs = stored(doc_terms.filter(F.size("entities") > 0))
    unsafe_terms = _find_unsafe_terms(
        pii_docs, stored(_document_frequencies(doc_terms, policy)), docs.count(), policy
    )
    buckets = unsafe_terms.groupBy(
        "text_hash", _term_bucket(F.col("term")).alias("slot")
    )
    buckets = buckets.agg(_collect_map("term", "remove").alias("terms"))
    terms_by_text = stored(
        buckets.groupBy("text_hash").agg(_collect_map("slot", "terms").alias("terms"))
    )
    terms_by_doc = stored(pii_docs.select("key", "key.text_hash").distinct()).join(
        terms_by_text, "text_hash"
    )

    mentions_col = unique_column_name(docs, "_found")
    terms_col = unique_column_name(docs, "_terms")
    df = evaluate_once(
        docs, **{mentions_col: find_mentions(text_or_empty(), policy.kinds)}
    )
    # Only texts with an identifier can have unsafe terms, so the rest bypass the join to avoid its shuffle.
    pii_rows = with_lookup_columns(
        df.filter(F.size(mentions_col) > 0),
        stored(terms_by_doc),
        lambda row: {terms_col: row["terms"]},
    )
    df = pii_rows.union(
        df.filter(F.size(mentions_col) == 0).withColumn(terms_col, F.lit(None))
    )
    df = evaluate_once(
        df, spans=_redaction_spans(F.col(mentions_col), F.col(terms_col), policy)
    )
    sanitised = replace_spans(
        F.col("text"), F.col("spans"), lambda span, _: span["replacement"]
    )
    return df.withColumn("sanitised", sanitised).drop(mentions_col, terms_col)


def _term_bucket(term: Column) -> Column:
    """Hash a term to a bucket. Spark map lookups are linear, so a document's terms are split across many small maps."""
    return F.pmod(F.hash(term), F.lit(TERM_BUCKETS))


def _collect_map(key: str, value: str) -> Column:
    return F.map_from_entries(F.collect_list(F.struct(key, value)))


def _redaction_spans(
    mentions: Column, unsafe_terms: Column, policy: SanitisationPolicy
) -> Column:
    """Return sorted spans for ``mentions`` and each occurrence of ``unsafe_terms`` (bucket -> term -> remove flag)."""

    def build_entry(
        match: Column, rank: Column, kind: Column, replacement: Column
    ) -> Column:
        start = match["start"].alias("start")
        end = match["end"].alias("end")
        span = F.struct(
            kind.alias("kind"), start, end, replacement.alias("replacement")
        )
        return F.struct(start, rank.alias("rank"), span.alias("span"))

    def build_identifier_entry(match: Column) -> Column:
        return build_entry(
            match,
            match["rank"],
            match["kind"],
            F.concat(F.lit("["), F.upper(match["kind"]), F.lit("]")),
        )

    def build_term_entry(match: Column) -> Column:
        term = F.lower(match["value"])
        rank = F.lit(len(policy.kinds))
        removed = build_entry(
            match, rank, F.lit("removed"), F.lit(REDACTION_PLACEHOLDER)
        )
        generalised = build_entry(
            match, rank, F.lit("generalised"), policy.broader(term)
        )
        return bind_once(
            unsafe_terms[_term_bucket(term)][term],
            lambda remove: F.when(remove, removed).when(~remove, generalised),
        )

    term_entries = F.array_compact(
        F.transform(
            bind_once(
                _mask_identifiers(mentions),
                lambda text: find_match_spans(text, TERM_PATTERN),
            ),
            build_term_entry,
        )
    )
    entries = F.concat(
        F.transform(mentions, build_identifier_entry),
        F.when(unsafe_terms.isNotNull(), term_entries).otherwise(F.array()),
    )
    return F.sort_array(entries)["span"]


def _mask_identifiers(mentions: Column) -> Column:
    """Replace the identifiers in the text with spaces so that their parts are not tokenised as terms."""
    return replace_spans(
        F.col("text"), mentions, lambda _, length: F.repeat(F.lit(" "), length)
    )


def _extract_entities_and_terms(
    docs: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return each row's ``key`` and the distinct ``entities`` and ``terms`` in its full text."""
    df = evaluate_once(
        docs.select("doc_id", "text"),
        found=find_mentions(text_or_empty(), policy.kinds),
    )
    entities = F.array_distinct(
        F.transform(
            "found", lambda span: F.xxhash64(span["kind"], F.lower(span["value"]))
        )
    )
    words = F.regexp_extract_all(
        _mask_identifiers(F.col("found")), F.lit(TERM_PATTERN), 0
    )
    terms = F.array_distinct(F.transform(words, lambda word: F.lower(word)))
    return df.select(
        row_key().alias("key"), entities.alias("entities"), terms.alias("terms")
    )


def _explode_terms(
    df: DataFrame, policy: SanitisationPolicy, *keep_cols: str
) -> DataFrame:
    """Explode ``terms`` into one row per term, plus one row flagged ``is_broad`` per distinct generalisation."""

    def add_generalisations(terms: Column) -> Column:
        return F.array(
            terms,
            F.array_distinct(F.transform(terms, lambda term: policy.broader(term))),
        )

    levels = df.select(
        *keep_cols,
        F.posexplode_outer(bind_once(F.col("terms"), add_generalisations)).alias(
            "level", "terms"
        )
    )
    return levels.select(
        *keep_cols,
        (F.col("level") == 1).alias("is_broad"),
        F.explode("terms").alias("term")
    )


def _document_frequencies(
    doc_terms: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return the document frequency of each term and generalisation that occurs in more than one document."""
    frequencies = (
        _explode_terms(doc_terms, policy)
        .groupBy("is_broad", "term")
        .agg(F.count("*").alias("n_term"))
    )
    return frequencies.filter(F.col("n_term") > 1)


def _find_recurring_entities(texts: DataFrame) -> DataFrame:
    """Return each text's recurring entities, with counts of the documents and distinct texts that mention them.

    Entities that occur in exactly the same texts are disclosed by the same terms, so only one representative is kept.
    This avoids a cross product of all the addresses and names in a long contact directory.
    """
    text_entities = texts.select(
        "text_hash", "copies", F.explode("entities").alias("entity")
    )
    entity_stats = text_entities.groupBy("entity").agg(
        F.sum("copies").alias("n_entity"),
        F.count("*").alias("entity_texts"),
        F.struct(F.bit_xor("text_hash"), F.bit_xor(F.xxhash64("text_hash"))).alias(
            "checksum"
        ),
    )
    by_text_set = entity_stats.filter(F.col("entity_texts") > 1).groupBy(
        "n_entity", "entity_texts", "checksum"
    )
    return text_entities.drop("copies").join(
        stored(by_text_set.agg(F.min("entity").alias("entity")).drop("checksum")),
        "entity",
    )


def _cooccurrence_p_value_bound(n_docs: int) -> Column:
    """Bound the probability that a term and an entity co-occur in ``shared_texts`` by chance, given one co-occurrence.

    This is a union bound: the hypergeometric probability that ``shared_texts - 1`` of the term's other texts all
    mention the entity, summed over all such subsets. The words of each of the entity's texts are tested, so the bound
    scales with the number of texts; without this multiple-testing correction, frequent entities would produce many
    false positives.
    """
    term_texts = F.col("n_term") - F.col("n_both") + F.col("shared_texts")

    def add_log_factor(acc: Column, k: Column) -> Column:
        return acc + F.log(
            (term_texts - k) / k * (F.col("entity_texts") - k) / (n_docs - k)
        )

    log_bound = F.aggregate(
        F.sequence(F.lit(1), F.col("shared_texts") - 1), F.lit(0.0), add_log_factor
    )
    correction = F.col("entity_texts") / F.col("shared_texts")
    return F.least(
        F.when(F.col("shared_texts") > 1, correction * F.exp(log_bound)), F.lit(1.0)
    )


def _find_unsafe_terms(
    pii_docs: DataFrame, frequencies: DataFrame, n_docs: int, policy: SanitisationPolicy
) -> DataFrame:
    """Return each unsafe ``term`` per ``text_hash``, with ``remove`` set if it has no safe generalisation."""
    by_text = pii_docs.groupBy("key.text_hash")
    texts = stored(
        by_text.agg(
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("entities", "terms"))
        )
    )
    entities = stored(_find_recurring_entities(texts))
    terms = _explode_terms(
        texts.join(entities, "text_hash", "left_semi"), policy, "text_hash", "copies"
    )
    terms = stored(terms.join(frequencies, ["is_broad", "term"]))

    # Smooth with one extra document that lacks the entity, so its information content stays above zero.
    information_content = F.log((n_docs + 1) / F.col("n_entity"))

    def exceeds_max_disclosure(joint_count_col: str) -> Column:
        return (
            information_content + F.log(F.col(joint_count_col) / F.col("n_term"))
            > policy.max_disclosure * information_content
        )

    # Prune pairs where the term would be safe even if it occurred in every document that mentions the entity.
    pairs = terms.join(entities, "text_hash").filter(exceeds_max_disclosure("n_entity"))
    cooccurrences = pairs.groupBy(
        "entity", "is_broad", "term", "n_entity", "entity_texts", "n_term"
    )
    cooccurrences = cooccurrences.agg(
        F.count("*").alias("shared_texts"), F.sum("copies").alias("n_both")
    )
    disclosing = stored(cooccurrences.filter(exceeds_max_disclosure("n_both")))

    unsafe_broad = disclosing.filter("is_broad").select(
        "entity", F.col("term").alias("broad"), F.lit(True).alias("reveals")
    )
    unsafe = disclosing.filter(
        ~F.col("is_broad") & (_cooccurrence_p_value_bound(n_docs) <= policy.max_chance)
    )
    unsafe = unsafe.withColumn("broad", policy.broader(F.col("term"))).join(
        unsafe_broad, ["entity", "broad"], "left"
    )
    unsafe = stored(
        unsafe.select(
            "entity",
            "term",
            F.coalesce("reveals", F.col("broad").isNull()).alias("remove"),
        )
    )
    redactions = pairs.filter(~F.col("is_broad")).join(unsafe, ["entity", "term"])
    # Removal takes precedence over generalisation when a term discloses several entities.
    return redactions.groupBy("text_hash", "term").agg(F.max("remove").alias("remove"))
